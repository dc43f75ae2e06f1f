"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

Unlike random bit sampling, a covering family of masks has no false negatives: if two fingerprints
differ in at most ``radius`` bits, some mask excludes all of those bits, so the fingerprints collide
in that mask's hash table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricepanel.llm.arrays import concat_ranges
from pricepanel.llm.corpus import (
    DOC_KEY,
    to_keyed_rows,
    to_keyed_texts,
    map_texts,
    restore_doc_id,
    restore_rows,
)
from pricepanel.llm.words import Words
from pricepanel.operators.components import connected_components
from pricepanel.operators.skew import hot_key_salted_join, salted_join
from pricepanel.sources.storage import materialize

_SEED = 42
_BUCKET_KEY = ["mask", "masked"]


def _compute_fingerprints(shingle: int, texts: list[bytes], _: pa.RecordBatch) -> dict:
    words = Words([b" ".join(text.lower().split()) for text in texts])
    widths = np.minimum(words.counts, shingle)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    shingles = words.slices(starts, starts + np.repeat(widths, n_shingles))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingles)
    )

    # Counting byte values first takes 8 passes over the hashes instead of 64.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return {
        "fingerprint": np.packbits(majority, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def covering_masks(radius: int, fixed_bits: int = 0) -> np.ndarray:
    """Return masks containing ``fixed_bits``, such that any ``radius`` other bits are clear in one.

    Each free bit is labelled with a non-zero binary vector of length ``radius + 1``, and mask ``v``
    selects the bits whose label has an odd dot product with ``v``. No set of ``radius`` labels
    spans that space, so some ``v`` is orthogonal to all of them.
    """
    vectors = np.arange(1, 2 ** (radius + 1))
    free_bits = np.array(
        [1 << bit for bit in range(64) if not fixed_bits >> bit & 1], np.uint64
    )
    selected = (
        np.bitwise_count(vectors[:, None] & np.resize(vectors, len(free_bits))) & 1
    )
    return np.unique((selected * free_bits).sum(axis=1).view(np.int64) | fixed_bits)


def _assign_lsh_buckets(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pair each fingerprint with the covering masks for the bits outside its current mask."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        parent_masks = batch["mask"].to_numpy()
        for parent in np.unique(parent_masks).tolist():
            masks = covering_masks(radius, parent)
            members = fingerprints[parent_masks == parent]
            columns = [np.tile(members, len(masks)), np.repeat(masks, len(members))]
            yield pa.record_batch(columns, ["fingerprint", "mask"])


def _spanning_forest_edges(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Return a forest with the same connected components and at most one edge per node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    is_child = root != np.arange(len(nodes))
    return [nodes[is_child], nodes[root[is_child]]]


def _find_bucket_edges(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        max_offsets = np.repeat(sizes - 1, sizes) - concat_ranges(0, sizes)
        src, dst, left = [members[:0]], [members[:0]], np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = left[max_offsets[left] >= offset]
            distance = np.bitwise_count(
                (members[left] ^ members[left + offset]).view(np.uint64)
            )
            src.append(members[left[distance <= radius]])
            dst.append(members[left[distance <= radius] + offset])
            if sum(map(len, src)) > 2 * len(members):
                src, dst = (
                    [nodes]
                    for nodes in _spanning_forest_edges(
                        np.concatenate(src), np.concatenate(dst)
                    )
                )
        yield pa.record_batch(
            _spanning_forest_edges(np.concatenate(src), np.concatenate(dst)), ["a", "b"]
        )


def find_hamming_edges(
    fingerprints: DataFrame, radius: int = 3, max_bucket_size: int = 256
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting distinct near-duplicate fingerprints.

    The connected components are the same as if all pairs within Hamming distance ``radius`` were
    linked. Buckets larger than ``max_bucket_size`` skip pairwise comparison and are re-bucketed on
    the bits in which their members can still differ. Each round roughly halves those bits without
    introducing false negatives.
    """
    # With at most radius free bits a mask may not grow, but such buckets are within this limit.
    max_bucket_size = max(max_bucket_size, 2 ** (radius + 1))
    entries = fingerprints.selectExpr("fingerprint", "0L AS mask").distinct()
    edge_dfs = []
    while True:
        entries = entries.mapInArrow(
            partial(_assign_lsh_buckets, radius), "fingerprint long, mask long"
        )
        entries = materialize(entries, "tables").withColumn(
            "masked", F.expr("fingerprint & mask")
        )
        bucket_sizes = materialize(
            entries.groupBy(_BUCKET_KEY).count().filter("count > 1"), "buckets"
        )
        collisions = materialize(
            hot_key_salted_join(entries, bucket_sizes, _BUCKET_KEY, ["fingerprint"]),
            "collisions",
        )
        buckets = collisions.filter(F.col("count") <= max_bucket_size).groupBy(
            _BUCKET_KEY
        )
        members = buckets.agg(F.collect_list("fingerprint").alias("members")).select(
            "members"
        )
        edge_dfs.append(
            members.mapInArrow(partial(_find_bucket_edges, radius), "a long, b long")
        )
        oversized = collisions.filter(F.col("count") > max_bucket_size)
        if oversized.isEmpty():
            return materialize(reduce(DataFrame.union, edge_dfs), "links")
        entries = oversized.select("fingerprint", "mask").distinct()


def _assign_components(
    docs: DataFrame, shingle: int, radius: int, max_bucket_size: int
) -> DataFrame:
    fingerprints = map_texts(
        to_keyed_texts(docs),
        partial(_compute_fingerprints, shingle),
        "fingerprint long",
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    roots = connected_components(
        find_hamming_edges(fingerprints, radius, max_bucket_size)
    )
    nodes = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"))
        .join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    nodes = materialize(nodes, "roots")
    component_ids = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = salted_join(
        nodes.drop("first_id"), component_ids, ["root"], spread=["fingerprint"]
    )
    return salted_join(fingerprints, components, ["fingerprint"], spread=DOC_KEY)


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, radius: int = 3, max_bucket_size: int = 256
) -> DataFrame:
    """Return each row's 64-bit ``fingerprint`` and ``component_id``, the smallest id in its group.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes (seed 42) of the
    text's word shingles, after ASCII lowercasing; a tie leaves the bit clear. Groups are the
    connected components of the graph linking fingerprints within Hamming distance ``radius``.

    A text with fewer than ``shingle`` words is treated as one shingle. Null and blank texts have
    fingerprint 0 and are matched normally. See :mod:`pricepanel.llm.corpus` for other edge cases.
    """
    return _assign_components(docs, shingle, radius, max_bucket_size).select(
        restore_doc_id(), "fingerprint", restore_doc_id("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, max_bucket_size: int = 256
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`near_duplicate_groups`.

    If several rows share that id, keep only one, breaking ties by the smallest text hash.
    """
    canonical_keys = (
        _assign_components(docs, shingle, radius, max_bucket_size)
        .filter("doc_id = component_id")
        .groupBy("root", "doc_id")
        .agg(F.min("text_hash").alias("text_hash"))
    )
    row_number = F.row_number().over(Window.partitionBy(DOC_KEY).orderBy("doc_id"))
    unique_docs = to_keyed_rows(docs).withColumn("copy", row_number).filter("copy = 1")
    return restore_rows(unique_docs.join(canonical_keys, DOC_KEY))
