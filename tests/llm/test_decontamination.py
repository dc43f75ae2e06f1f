import random
from itertools import combinations

import pytest

from pricepanel.llm.decontamination import (
    OverlapConfig,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.corpora import (
    assert_passed_through,
    sorted_rows,
    make_documents,
    edge_case_rows,
    make_text,
)


def benchmark(spark, items):
    schema = "item_id long, text string, seed int"
    return spark.createDataFrame([(*item, 0) for item in items], schema)


def brute_force_contamination(text, items):
    doc_tokens = text.split()
    leaked_positions = set()
    item_ids = set()
    for item_id, item in items:
        item_tokens = item.split()
        for doc_start in range(len(doc_tokens) - 12):
            for item_start in range(len(item_tokens) - 12):
                if (
                    sum(
                        doc_tokens[doc_start + n] != item_tokens[item_start + n]
                        for n in range(13)
                    )
                    <= 2
                ):
                    leaked_positions.update(range(doc_start, doc_start + 13))
                    item_ids.add(item_id)
    return bool(leaked_positions), len(leaked_positions), sorted(item_ids)


def test_detects_overlaps_with_at_most_two_substitutions(spark):
    item = make_text("item", 13).split()
    substitutions = [
        positions for n in range(4) for positions in combinations(range(13), n)
    ]
    rows = [
        (
            n,
            " ".join(
                "other" if i in positions else word for i, word in enumerate(item)
            ),
        )
        for n, positions in enumerate(substitutions)
    ]
    report = contamination_report(
        make_documents(spark, rows), benchmark(spark, [(7, " ".join(item))])
    )
    assert {r.doc_id: r.contaminated for r in report.collect()} == {
        n: len(positions) <= 2 for n, positions in enumerate(substitutions)
    }


def test_matches_brute_force_on_small_vocabulary(spark):
    rng = random.Random(0)
    items = [
        (n, " ".join(rng.choices("abc", k=rng.randint(13, 40)))) for n in range(20)
    ]
    rows = [(n, " ".join(rng.choices("abc", k=rng.randint(0, 70)))) for n in range(80)]
    expected = [(n, *brute_force_contamination(text, items)) for n, text in rows]
    assert 10 < sum(row[1] for row in expected) < 70
    report = contamination_report(make_documents(spark, rows), benchmark(spark, items))
    assert sorted_rows(report.collect()) == sorted_rows(expected)


def test_handles_edge_case_documents_and_items(spark):
    # Synthetic benchmark questions.
    long_item = "which of the élan birds can fly over the three tall hills of the north before dawn"
    short_item = "how many legs has a quiet green table"
    null_id_item = make_text("unnamed", 20)
    items = [
        (1, long_item),
        (1, long_item),
        (2, short_item),
        (3, "one"),
        (4, None),
        (5, ""),
        (None, null_id_item),
    ]
    contaminated_rows = [
        (1, f"{make_text(1, 100_000)} “{long_item.upper().replace(' ', ',  ')}”?"),
        (2, f"Q: {short_item}?"),
        (2, f"Q: {short_item}?"),
        (None, null_id_item),
    ]
    clean_rows = [
        (2, "another text"),
        (3, short_item.replace("table", "chair")),
        *edge_case_rows(),
    ]
    docs = make_documents(spark, contaminated_rows + clean_rows)
    items = benchmark(spark, items)
    expected = [
        (1, True, 17, [1]),
        (2, True, 8, [2]),
        (2, True, 8, [2]),
        (None, True, 20, []),
    ]
    expected += [(doc_id, False, 0, []) for doc_id, _ in clean_rows]
    assert sorted_rows(contamination_report(docs, items).collect()) == sorted_rows(
        expected
    )
    clean_docs = drop_contaminated(docs, items)
    assert sorted_rows(clean_docs.select("doc_id", "text").collect()) == sorted_rows(
        clean_rows
    )
    assert_passed_through(clean_docs, docs)


def test_spans_are_maximal_and_list_matching_item_ids(spark):
    first = make_text("first", 40)
    second = make_text("second", 15)
    text = f"{make_text(1, 5)} {first} {second} {make_text(2, 30)} {first}"
    docs = make_documents(spark, [(1, text)] * 2)
    items = benchmark(spark, [(7, first), (8, second)])
    assert sorted(find_overlaps(docs, items).collect()) == [
        (1, 5, 60, [7, 8]),
        (1, 90, 130, [7]),
    ]


def test_handles_heavily_repeated_token_in_documents_and_items(spark):
    items = [(n, "la " * 40 + make_text(n, 5)) for n in range(200)]
    rows = [
        (1, "la " * 500_000),
        (2, "la " * 12),
        *((n, "la " * 13) for n in range(3, 1000)),
    ]
    report = contamination_report(
        make_documents(spark, rows), benchmark(spark, items)
    ).collect()
    expected = {1: 500_000, 2: 0} | dict.fromkeys(range(3, 1000), 13)
    assert {row.doc_id: row.n_leaked_tokens for row in report} == expected
    assert all(row.item_ids == list(range(200)) for row in report if row.contaminated)


def test_handles_empty_inputs(spark):
    rows = [(1, make_text(1, 30))]
    assert (
        contamination_report(
            make_documents(spark, []), benchmark(spark, rows)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(make_documents(spark, rows), benchmark(spark, [])).count()
        == 1
    )


@pytest.mark.parametrize("masks", [("111111",), ("1" * 14,)])
def test_rejects_masks_that_could_miss_an_overlap(masks):
    with pytest.raises(ValueError):
        OverlapConfig(masks=masks)
