import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pricepanel.llm.queries import simhash_groups
from pricepanel.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    assert_passed_through,
    sorted_rows,
    make_documents,
    id_sort_key,
    edge_case_rows,
    make_text,
    sample_rows,
    split_words,
)


def reference_simhash(text):
    words = [word.lower() for word in split_words(text)]
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array([xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_hamming_radius(fingerprints, radius=3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_groups(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    components = connected_components(distinct, pairs_within_hamming_radius(distinct))
    return [
        (
            doc_id,
            value,
            min(
                (n for n, other in fingerprints if other in components[value]),
                key=id_sort_key,
            ),
        )
        for doc_id, value in fingerprints
    ]


def test_masks_cover_every_three_bit_difference():
    flips = np.array(
        [sum(1 << b for b in bits) for bits in combinations(range(64), 3)], np.uint64
    )
    masks = covering_masks(3).view(np.uint64)
    assert len(masks) == 15 and np.bitwise_count(masks).min() >= 32
    assert ((flips[:, None] & masks) == 0).any(axis=1).all()


@pytest.mark.parametrize(("radius", "max_bucket"), [(3, 256), (3, 16), (1, 4), (0, 4)])
def test_oversized_buckets_preserve_connected_components(spark, radius, max_bucket):
    rng, fingerprints = random.Random(1), set()
    for centre, bit_positions in (
        (-(2**62) + 77, range(63)),
        (12345 << 40, range(0, 60, 4)),
    ):
        for _ in range(250):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(1, 7)))
            )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_hamming_edges(fingerprints_df, radius, max_bucket).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, pairs_within_hamming_radius(fingerprints, radius)
    )


def test_sample_matches_brute_force(spark, test_data, sample_dir):
    groups = brute_force_groups(sample_rows(test_data))
    expected = [
        (doc_id, f"{value:016x}", component) for doc_id, value, component in groups
    ]
    assert sorted_rows(simhash_groups(spark, sample_dir).collect()) == sorted_rows(
        expected
    )


def test_transitive_near_duplicates_and_edge_cases(spark):
    words = make_text("chain", 1500).split()
    rows = [
        (60 - n, " ".join(words[2 * n : 1200 + 2 * n])) for n in range(60)
    ] + edge_case_rows()
    result = near_duplicate_groups(make_documents(spark, rows)).collect()
    assert sorted_rows(
        (n, value % 2**64, c) for n, value, c in result
    ) == sorted_rows(brute_force_groups(rows))


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = make_text("original", 2000)
    docs = make_documents(
        spark, [(3, text + " more"), (2, text), (4, text), *edge_case_rows()]
    )
    deduplicated_docs = drop_near_duplicates(docs)
    expected = [-5, 2, 900, 903, 904, 905, 906, 907, 908, 908, None]
    assert (
        sorted((row.doc_id for row in deduplicated_docs.collect()), key=id_sort_key)
        == expected
    )
    assert_passed_through(deduplicated_docs, docs)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
