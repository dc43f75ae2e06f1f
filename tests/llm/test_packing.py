import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricepanel.llm.packing import OpenBins, assemble_sequences, pack_pieces
from pricepanel.llm.queries import packed_sequences, tokenize_with_defaults
from pricepanel.llm.tokenizing import tokenize_into_pieces
from tests.llm.corpora import (
    sorted_rows,
    make_documents,
    edge_case_rows,
    make_text,
    sample_rows,
)


def reference_token_chunks(path, rows):
    tokenizer = Tokenizer.from_file(str(path))
    encoded = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encoded):
        ids = np.array([*encoding.ids, 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk_ids = ids[start : start + 2048]
            yield doc_id, chunk_index, start, len(chunk_ids), chunk_ids.tobytes()


def sequence_lengths(packed):
    lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@pytest.mark.parametrize("limit", [1, 2, 5, 100])
def test_open_bins_bitset_matches_linear_scan(limit):
    rng = random.Random(limit)
    bins = OpenBins(50, limit)
    bin_loads = {}
    n_bins = 0
    for length in (rng.randint(1, 50) for _ in range(3000)):
        candidate_bins = [n for n in reversed(bin_loads) if bin_loads[n] + length <= 50]
        if candidate_bins:
            bin_id = max(candidate_bins, key=bin_loads.get)
        else:
            if len(bin_loads) == limit and length < 50:
                del bin_loads[max(reversed(bin_loads), key=bin_loads.get)]
            bin_id, n_bins = n_bins, n_bins + 1
        offset = bin_loads.pop(bin_id, 0)
        if offset + length < 50:
            bin_loads[bin_id] = offset + length
        assert bins.place(length) == (bin_id, offset)
        assert bins.n_open == len(bin_loads) <= limit


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError):
        OpenBins(50, 2).place(51)


def test_per_word_encoding_matches_full_text_encoding(spark, tokenizer_dir):
    rng = random.Random(0)
    fragments = [*"aZsTéÉİΣß1.,'!<|> \n\t\xa0\u0301\u0308\0"]
    fragments += ["'ll", "<|endoftext|>", "<|ENDOFTEXT|>"]
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=60))) for n in range(800)
    ]
    rows += [(800 + n, "a " * (2046 + n)) for n in range(3)]
    result = (
        tokenize_with_defaults(make_documents(spark, rows)).drop("ids_crc32").collect()
    )
    assert sorted_rows(result) == sorted_rows(
        reference_token_chunks(tokenizer_dir / "word_bpe_49k.json", rows)
    )


def test_whitespace_preserving_tokenizer_matches_reference(spark, tokenizer_dir):
    path = tokenizer_dir / "byte_bpe_50k.json"
    result = tokenize_into_pieces(
        make_documents(spark, edge_case_rows()), str(path)
    ).collect()
    assert sorted_rows(result) == sorted_rows(
        reference_token_chunks(path, edge_case_rows())
    )


def test_sample_packs_with_high_utilization(
    spark, test_data, sample_dir, tokenizer_dir
):
    packed = packed_sequences(spark, sample_dir).collect()
    chunks = reference_token_chunks(
        tokenizer_dir / "word_bpe_49k.json", sample_rows(test_data)
    )
    assert sorted_rows(row[:5] for row in packed) == sorted_rows(
        (*c[:4], zlib.crc32(c[4])) for c in chunks
    )
    lengths = sequence_lengths(packed)
    assert max(lengths) <= 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)


def test_packing_round_trips_and_is_independent_of_partitioning(spark):
    docs = make_documents(
        spark, edge_case_rows() + [(n, make_text(n, 3 * n)) for n in range(100)]
    )
    chunks = tokenize_with_defaults(docs).selectExpr(
        "*", "'old' AS offset", "'kept' AS lane"
    )
    packed = pack_pieces(chunks, n_lanes=3, open_bins=4)
    rows = packed.collect()
    assert sorted_rows(rows) == sorted_rows(
        pack_pieces(chunks.repartition(5), n_lanes=3, open_bins=4).collect()
    )
    assert max(sequence_lengths(rows)) <= 2048 and {row.lane for row in rows} == {
        "kept"
    }
    ids = {row.sequence_id: row.ids for row in assemble_sequences(packed).collect()}
    assert all(
        ids[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == r.ids
        for r in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_with_defaults(make_documents(spark, [])), n_lanes=1
        ).collect()
        == []
    )
