import bisect
import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from pricepanel.llm.queries import balanced_shards
from pricepanel.llm.search_tree import SearchTree
from pricepanel.llm.sharding import assign_shards, best_fit_decreasing, write_shards
from tests.llm.corpora import sorted_rows, make_documents, edge_case_rows, make_text


def reference_bin_packing(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [n for n, load in enumerate(loads) if load + size <= capacity]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    return loads


def shard_loads(rows):
    loads = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [loads[shard] for shard in range(len(loads))]


def test_search_tree_matches_sorted_list_and_stays_balanced():
    rng = random.Random(0)
    tree = SearchTree()
    keys = list(range(2000))
    for key in keys:
        tree.add(key)
    for _ in range(5000):
        key = rng.randrange(2200)
        if rng.random() < 0.4:
            tree.add(key)
            bisect.insort(keys, key)
        else:
            index = bisect.bisect_left(keys, key)
            assert tree.pop_ceiling(key) == (
                keys.pop(index) if index < len(keys) else None
            )
        assert tree.height <= 1.45 * math.log2(len(keys) + 2)


@pytest.mark.parametrize("seed", range(20))
def test_histogram_packing_matches_per_group_packing(seed):
    sizes = random.Random(seed).choices(range(1, 12 + 6 * seed), k=300)
    loads = Counter()
    for size, first, last, shard in best_fit_decreasing(
        list(Counter(sizes).items()), 100
    ):
        loads[shard] += size * (last - first + 1)
    assert [loads[n] for n in range(len(loads))] == reference_bin_packing(sizes, 100)


def test_sharding_matches_sequential_reference_on_edge_cases(spark, tmp_path):
    rows = [(n, make_text(n % 50, n % 50)) for n in range(120)] + edge_case_rows()
    rows += [(1000 + n, f"{n:05}") for n in range(700)]
    docs = make_documents(spark, rows)
    assignment = assign_shards(docs, capacity=2000)
    result = assignment.collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    group_sizes = Counter()
    for _, text in encoded:
        group_sizes[text] += len(text) + 1
    assert shard_loads(result) == reference_bin_packing(group_sizes.values(), 2000)
    assert sorted_rows(r[:3] for r in result) == sorted_rows(
        (n, len(t) + 1, zlib.crc32(t)) for n, t in encoded
    )
    assert len({(row.text_crc32, row.shard) for row in result}) == len(group_sizes)

    write_shards(docs, assignment, str(tmp_path / "shards"))
    written = (
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text").collect()
    )
    assert sorted_rows(written) == sorted_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_skewed_group_gets_own_shard_and_others_stay_balanced(spark):
    rows = [
        (n, "copied " * 30 if n % 3 == 0 else make_text(n, 1 + n % 40))
        for n in range(900)
    ]
    loads = shard_loads(
        assign_shards(make_documents(spark, rows), n_shards=8).collect()
    )
    assert len(loads) == 8 and loads[0] == 300 * 211
    assert max(loads[1:]) < 1.01 * min(loads[1:])


def test_sample_produces_eight_balanced_shards(spark, sample_dir):
    loads = shard_loads(balanced_shards(spark, sample_dir).collect())
    assert len(loads) == 8 and max(loads) < 1.01 * min(loads)


@pytest.mark.parametrize("n_docs", [0, 3])
def test_fewer_groups_than_shards(spark, n_docs):
    docs = make_documents(spark, [(n, "a" * n) for n in range(n_docs)])
    assert len(shard_loads(assign_shards(docs, n_shards=8).collect())) == n_docs


@pytest.mark.parametrize(
    "limits", [{}, {"capacity": 0}, {"capacity": 5, "n_shards": 2}]
)
def test_requires_exactly_one_of_capacity_or_n_shards(spark, limits):
    with pytest.raises(ValueError):
        assign_shards(make_documents(spark, []), **limits)
