"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pricepanel.llm.arrays import lengths_to_offsets, concat_ranges
from pricepanel.llm.corpus import to_keyed_texts, map_texts, restore_doc_id
from pricepanel.llm.words import Words

_TOKEN_ID_DTYPE = np.dtype("<u4")
_WORDS_PER_CALL = 1000
# Each task clears its cache once the token ids exceed this size, about two million words.
_MAX_CACHE_BYTES = 48 << 20
# Coalesce small input splits into tasks of this size to improve the cache hit rate.
_DOCS_PER_TASK = 65_536


class _Encoder:
    """A tokenizer built lazily, once per task, from its broadcast definition."""

    def __init__(self, definition: Broadcast):
        self._definition = definition
        self._tokenizer = None

    def _build(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: bytes) -> np.ndarray:
        self._tokenizer = self._tokenizer or self._build()
        (encoded,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoded.ids, _TOKEN_ID_DTYPE)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        return [self._ids(text).tobytes() for text in texts]


class _CachingWordEncoder(_Encoder):
    """Encodes each distinct word once and caches its token ids, keyed by its 64-bit hash."""

    def __init__(self, definition: Broadcast):
        super().__init__(definition)
        self._forget()

    def _forget(self) -> None:
        self._memory = bytearray()
        # Sorted, with the maximum hash as a sentinel so every search returns a valid index.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._starts = self._lengths = np.zeros(1, np.int32)

    def _build(self) -> Tokenizer:
        # Words never contain a newline, so it can serve as a delimiter token after each word.
        tokenizer = super()._build()
        tokenizer.add_special_tokens(["\n"])
        return tokenizer

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        batches = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [self._ids(b"\n".join([*batch, b""])) for batch in batches]
        )
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        starts = np.append(0, ends[:-1] + 1)
        insert_idx = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_idx, hashes)
        self._starts = np.insert(
            self._starts,
            insert_idx,
            starts + len(self._memory) // _TOKEN_ID_DTYPE.itemsize,
        )
        self._lengths = np.insert(self._lengths, insert_idx, ends - starts)
        self._memory += ids.tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if len(self._memory) > _MAX_CACHE_BYTES:
            self._forget()
        words = Words(texts)
        codes, unique_hashes = pd.factorize(words.hashes(), sort=True)
        word_idx = np.empty(len(unique_hashes), int)
        word_idx[codes] = np.arange(len(words))
        cache_idx = np.searchsorted(self._hashes, unique_hashes)
        is_miss = self._hashes[cache_idx] != unique_hashes
        if is_miss.any():
            self._learn(
                unique_hashes[is_miss],
                words.slices(word_idx[is_miss], word_idx[is_miss] + 1),
            )
        cache_idx += lengths_to_offsets(is_miss)[:-1]
        starts = self._starts[cache_idx][codes]
        lengths = self._lengths[cache_idx][codes]
        ids = np.frombuffer(self._memory, _TOKEN_ID_DTYPE)[
            concat_ranges(starts, lengths)
        ]
        return [
            doc_tokens.tobytes()
            for doc_tokens in np.split(
                ids, lengths_to_offsets(lengths)[words.offsets[1:-1]]
            )
        ]


def _encode_pieces(
    encoder: _Encoder,
    max_length: int,
    end_id: int,
    texts: list[bytes],
    _: pa.RecordBatch,
) -> dict:
    end_token = np.array(end_id, _TOKEN_ID_DTYPE).tobytes()
    piece_bytes = max_length * _TOKEN_ID_DTYPE.itemsize
    encoded_docs = [ids + end_token for ids in encoder.encode(texts)]
    n_pieces = np.array([-(-len(ids) // piece_bytes) for ids in encoded_docs])
    pieces = [
        ids[i : i + piece_bytes]
        for ids in encoded_docs
        for i in range(0, len(ids), piece_bytes)
    ]
    return {
        "row": np.repeat(np.arange(len(texts)), n_pieces),
        "piece": concat_ranges(0, n_pieces),
        "start": concat_ranges(0, n_pieces) * max_length,
        "length": [len(ids) // _TOKEN_ID_DTYPE.itemsize for ids in pieces],
        "ids": pieces,
    }


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into pieces of at most ``max_length`` tokens.

    ``piece`` is the zero-based piece index, ``start`` is its token offset in the document, and
    ``ids`` holds its ``length`` token ids as little-endian uint32 values. ``tokenizer_file`` is a
    definition for the ``tokenizers`` library; only the driver needs access to it. ``by_word``
    encodes each distinct word once, which is several times faster and gives the same ids for a
    tokenizer that drops whitespace.

    Null or empty text produces one piece containing only ``end_id``, and duplicate rows produce
    duplicate pieces. See :mod:`pricepanel.llm.corpus` for other edge cases.
    """
    sc = docs.sparkSession.sparkContext
    n_tasks = max(sc.defaultParallelism, docs.count() // _DOCS_PER_TASK)
    definition = sc.broadcast(Path(tokenizer_file).read_text("utf-8"))
    encoder = _CachingWordEncoder(definition) if by_word else _Encoder(definition)
    pieces = map_texts(
        to_keyed_texts(docs).coalesce(n_tasks),
        partial(_encode_pieces, encoder, max_length, end_id),
        "piece int, start long, length long, ids binary",
        keep=["doc_id"],
    )
    return pieces.withColumn("doc_id", restore_doc_id())
