import hashlib
import os
import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricepanel.llm.queries import deduplicated_bytes
from pricepanel.llm.suffix_array import (
    build_lcp_array,
    merge_sorted,
    build_suffix_array,
)
from pricepanel.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    sorted_rows,
    make_documents,
    edge_case_rows,
    make_text,
    sample_rows,
)


def reference_suffix_dedup(rows, length):
    def hash_substrings(text):
        return [hash(text[n : n + length]) for n in range(len(text) - length + 1)]

    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        substring_hash
        for _, text in set(rows)
        for substring_hash in hash_substrings(text)
    )
    for doc_id, text in rows:
        keep_mask = bytearray([1]) * len(text)
        for n, substring_hash in enumerate(hash_substrings(text)):
            if counts[substring_hash] > 1:
                keep_mask[n : n + length] = bytes(length)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        yield doc_id, len(text), spans, bytes(compress(text, keep_mask))


def assert_matches_reference(spark, rows, length, **options):
    result = remove_repeated_bytes(
        make_documents(spark, rows), length, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept))
        for r in result
    ]
    assert sorted_rows(actual) == sorted_rows(reference_suffix_dedup(rows, length))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"a", b"ab" * 9, bytes(9)]), min_size=1)
)
def test_suffix_and_lcp_arrays_match_brute_force(parts):
    data = b"".join(parts)
    suffix_array = build_suffix_array(data)
    suffixes = [data[start:] for start in suffix_array]
    assert suffixes == sorted(data[start:] for start in range(len(data)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array).tolist() == expected_lcp


def test_merge_sorted_returns_all_indices_in_key_order():
    keys = np.random.default_rng(0).integers(0, 40, 200)
    sorted_runs = [
        part[np.argsort(keys[part])] for part in np.array_split(np.arange(200), 7)
    ]
    merged = merge_sorted(keys, sorted_runs)
    assert sorted(merged) == list(range(200)) and keys[merged].tolist() == sorted(keys)


def test_match_length_threshold_and_edge_cases(spark):
    text = make_text("shared", 200).replace("é", "e").replace("ß", "s")
    rows = [
        (1, f"<{text[:199]}>"),
        (2, f"[{text[:199]}]"),
        (3, f"<{text[200:400]}>"),
        (4, text[200:400]),
        (5, f"{text[400:650]}|{text[400:650]}"),
        (6, "z" * 200),
        (7, "y" * 201),
        (8, "abc" * 67 + "ab"),
        (9, text[700:800]),
        (10, text[800:900]),
        (11, text[700:900]),
        (12, f"{text[900:1100]}é"),
        (13, f"{text[900:1100]}è"),
        (14, make_text("copy", 50)),
        (15, make_text("copy", 50)),
        (16, make_text("long", 60, 12)),
    ]
    assert_matches_reference(spark, rows + edge_case_rows(), 200)


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(9, 100), (16, 200), (24, 1 << 18)]
)
def test_small_alphabet_matches_reference(spark, length, shard_bytes):
    rng = random.Random(length)
    alphabet = {9: "abc", 16: "a\0", 24: ["aaa", "ab", "b"]}[length]
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randint(0, 150)))) for n in range(80)
    ]
    assert_matches_reference(spark, rows, length, shard_bytes=shard_bytes)


def test_detects_cross_shard_duplicates_around_frequent_passage(spark):
    passage = make_text("passage", 21)
    rows = [
        (n, f"{make_text(n % 47, 9)} {passage} {make_text(n % 31, 9)}")
        for n in range(60)
    ]
    assert_matches_reference(spark, rows, 200, shard_bytes=1000)


def test_sample_matches_reference(spark, test_data, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_suffix_dedup(
            sample_rows(test_data), 200
        )
    ]
    assert sorted_rows(deduplicated_bytes(spark, sample_dir).collect()) == sorted_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [], 200)
