"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row text_hash lines size shard rank kept start fingerprint count _salt".split()
)


def make_text(seed, n_words, line_length=None):
    """Generate random words from a vocabulary large enough that different seeds share no phrase."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdeéßklmnoprst", k=rng.randint(2, 11)))
        for _ in range(n_words)
    ]
    step = line_length or n_words or 1
    return "\n".join(" ".join(words[n : n + step]) for n in range(0, n_words, step))


def make_documents(spark, rows):
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source), adding ``COLLIDING_COLUMNS``."""
    padded_rows = [
        (*row, *["web"] * (3 - len(row)), *COLLIDING_COLUMNS) for row in rows
    ]
    string_fields = [
        (name, pa.string()) for name in ["text", "source", *COLLIDING_COLUMNS]
    ]
    records = pa.array(padded_rows, pa.struct([("doc_id", pa.int64()), *string_fields]))
    return spark.createDataFrame(pa.Table.from_struct_array(records))


def edge_case_rows():
    """Return rows covering nulls, blank and very long text, duplicate rows and IDs, and special characters."""
    duplicate_text = make_text("twice", 70, 10)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c\n"),
        (903, "one"),
        (904, "ÀB É x\x85y \x1c z\0z 🙂🙂 #*$%&|<> <|endoftext|> ΟΔΟΣ it's \u0301e"),
        (905, make_text("long", 120_000, 12)),
        (906, "x" * 30_000),
        (907, duplicate_text),
        (907, duplicate_text),
        (908, make_text("one id", 60, 10)),
        (908, make_text("two texts", 60, 10)),
        (None, make_text("no id", 60, 10)),
        (None, None),
        (-5, make_text("negative", 55)),
    ]


def sample_rows(test_data, columns=("doc_id", "text")):
    table = pq.read_table(
        test_data / "sf0.01" / "documents.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def id_sort_key(doc_id):
    return float("inf") if doc_id is None else doc_id


def split_words(text):
    return (text or "").encode().split()


def sorted_rows(rows):
    """Return the rows as tuples in a deterministic order."""
    return sorted(map(tuple, rows), key=repr)


def assert_passed_through(result, docs):
    assert result.columns == docs.columns
    assert sorted_rows(result.select(*COLLIDING_COLUMNS).distinct().collect()) == [
        tuple(COLLIDING_COLUMNS)
    ]
