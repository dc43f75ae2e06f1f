import hashlib
import random

import pytest

from pricepanel.llm.queries import deduplicated_words
from pricepanel.llm.substring_dedup import remove_repeated_words
from tests.llm.corpora import (
    sorted_rows,
    make_documents,
    id_sort_key,
    edge_case_rows,
    make_text,
    sample_rows,
    split_words,
)


def reference_substring_dedup(rows, window):
    def get_ngrams(text):
        words = split_words(text)
        return [
            b" ".join(words[n : n + window]) for n in range(len(words) - window + 1)
        ]

    min_id_by_ngram = {}
    for doc_id, text in sorted(rows, key=lambda row: -id_sort_key(row[0])):
        min_id_by_ngram.update(dict.fromkeys(get_ngrams(text), id_sort_key(doc_id)))
    for doc_id, text in rows:
        duplicate_starts = [
            n
            for n, ngram in enumerate(get_ngrams(text))
            if min_id_by_ngram[ngram] < id_sort_key(doc_id)
        ]
        removed_positions = {
            n + offset for n in duplicate_starts for offset in range(window)
        }
        deduplicated = b" ".join(
            word
            for n, word in enumerate(split_words(text))
            if n not in removed_positions
        )
        yield doc_id, len(split_words(text)), len(
            removed_positions
        ), deduplicated.decode()


def assert_matches_reference(spark, rows, window):
    result = remove_repeated_words(make_documents(spark, rows), window).collect()
    actual = [(row.doc_id, row.n_words, row.n_removed, row.text) for row in result]
    assert sorted_rows(actual) == sorted_rows(reference_substring_dedup(rows, window))
    return {row.doc_id: row.repeats for row in result}


def test_match_length_threshold_and_edge_cases(spark):
    words = make_text("shared", 600).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(["a", *words[3:52], "b"])),
        (3, "\n\t".join(["a", *words[61:111], "b"])),
        (4, " ".join(["a", "b", *words[207:590], "c"])),
        (5, " ".join(words[120:190]).upper()),
        (6, f"{make_text('own', 60)} {make_text('own', 60)}"),
        (7, "la " * 70),
        (8, "la " * 300),
        (9, " ".join(words)),
        (950, make_text("long", 20_000)),
        (None, make_text("negative", 55)),
    ]
    repeats = assert_matches_reference(spark, rows + edge_case_rows(), 50)
    assert [repeats[n] for n in (2, 3, 4, 9)] == [
        [],
        [(1, 51, 1)],
        [(2, 385, 1)],
        [(0, 600, 1)],
    ]


def test_detects_duplicate_span_whose_blocks_first_occur_in_other_documents(spark):
    words = make_text("passage", 50).split()
    rows = [
        (n, " ".join([*make_text(n, 30 + n).split(), *words[1:-1], "end"]))
        for n in range(25)
    ]
    rows += [
        (100 + n, " ".join([*make_text(-n, 20 + n).split(), *words, str(n)]))
        for n in range(1, 9)
    ]
    repeats = assert_matches_reference(spark, rows, 50)
    assert repeats[101] == [] and repeats[102] == [(22, 72, 101)]


@pytest.mark.parametrize("window", [1, 7, 12])
def test_small_vocabulary_matches_reference(spark, window):
    rng = random.Random(window)
    vocabulary = "abc" if window < 10 else "ab"
    rows = [
        (n // 2, " ".join(rng.choices(vocabulary, k=rng.randint(0, 80))))
        for n in range(80)
    ]
    assert_matches_reference(spark, rows, window)


def test_sample_matches_reference(spark, test_data, sample_dir):
    expected = [
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in reference_substring_dedup(sample_rows(test_data), 50)
    ]
    assert sorted_rows(deduplicated_words(spark, sample_dir).collect()) == sorted_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [], 50)
