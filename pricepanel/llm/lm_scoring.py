"""Train a hashed maximum-entropy language model on a corpus, and score texts with it.

A text is tokenized into ASCII-lowercased words followed by one end-of-text token. Tokens are
identified by a 64-bit hash. The model in :mod:`pricepanel.llm.maxent` first predicts a symbol (a
token class) from the preceding tokens, and then the token within that symbol. The most frequent
tokens each have a dedicated symbol. All others are grouped into symbols by suffix and ranked within
their symbol by descending count, with rank 0 reserved for out-of-vocabulary tokens. Before training,
a token's probability is proportional to its count plus 0.5. The vocabulary table grows with the
corpus, so only its head (the most frequent tokens) is broadcast and the tail is joined. Texts are
encoded as their tokens' ranks in the head before they are shuffled for that join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.arrays import (
    mix64,
    to_float16,
    lengths_to_offsets,
    find_segment_ids,
    to_float32,
)
from pricepanel.llm.corpus import (
    DOC_KEY,
    split_batch_by_size,
    to_keyed_texts,
    map_texts,
    restore_doc_id,
    iter_text_chunks,
)
from pricepanel.llm.maxent import (
    N_SYMBOLS,
    BRANCHING_FACTOR,
    Features,
    MaxEnt,
    TokenTrees,
    history_hashes,
)
from pricepanel.llm.words import Words
from pricepanel.operators.skew import (
    hash_range_bucket,
    get_shuffle_partitions,
    with_exclusive_prefix_sum,
)
from pricepanel.sources.storage import materialize

# Bigram and trigram histories, plus two skip-gram histories.
FEATURES = ((1,), (1, 2), (2,), (3,))

_END_TOKEN = 0
_N_SUFFIX_SYMBOLS = N_SYMBOLS // 2
_N_DEDICATED_SYMBOLS = N_SYMBOLS - _N_SUFFIX_SYMBOLS
_PSEUDO_COUNT = 0.5
# Initialize AdaGrad as if each row had seen this many tokens, to damp updates to rare features.
_INITIAL_ACCUMULATOR = 16.0
_BLOCK_ROWS = 512
# Weight rows a task emits per Arrow batch, to amortize the fixed per-batch overhead.
_ROWS_PER_UPDATE_BATCH = 4 * _BLOCK_ROWS
# By default, the weight matrix has at least this many rows times sqrt(vocabulary size).
_ROWS_PER_ROOT = 512
# Number of task updates averaged together at each level of the tree aggregation.
_FAN_IN = 256
_UPDATE_SCHEMA = "first long, task long, moves binary, squares binary"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, score double"
)
_COUNT_BUFFER = 2_000_000
_N_SLOTS = 1 << 16
# The token hash, its count, and its zero-based rank among tokens with the same suffix symbol.
_VOCAB_ENTRY_COLUMNS = ["token", "n", "before"]
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _words(texts: list[bytes]) -> tuple[Words, np.ndarray]:
    """Tokenize the texts and return the lowercased words and their hashes."""
    words = Words([text.lower() for text in texts])
    return words, words.hashes().view(np.int64)


def _suffix_symbols(words: Words, word_idx: np.ndarray) -> np.ndarray:
    """Hash the last three bytes of each selected word to a suffix symbol."""
    return mix64(words.last_bytes(3, word_idx)).view(np.int64) & (_N_SUFFIX_SYMBOLS - 1)


def _sum_token_counts(
    tokens: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the distinct tokens, the index of one occurrence of each, and their total counts."""
    codes, unique_tokens = pd.factorize(tokens)
    unique_idx = np.empty_like(unique_tokens)
    unique_idx[codes] = np.arange(len(codes))
    return unique_tokens, unique_idx, np.bincount(codes, counts).astype(np.int64)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_buffered_counts() -> pa.RecordBatch:
        tokens, suffixes, counts = map(np.concatenate, zip(*buffer))
        tokens, unique_idx, counts = _sum_token_counts(tokens, counts)
        return pa.record_batch(
            [tokens, suffixes[unique_idx], counts], ["token", "ending", "n"]
        )

    buffer = []
    for texts, _ in iter_text_chunks(batches):
        words, hashes = _words(texts)
        unique_tokens, unique_idx, counts = _sum_token_counts(hashes)
        buffer += [
            (unique_tokens, _suffix_symbols(words, unique_idx), counts),
            ([_END_TOKEN], [0], [len(texts)]),
        ]
        if sum(len(tokens) for tokens, _, _ in buffer) > _COUNT_BUFFER:
            yield merge_buffered_counts()
            buffer = []
    if buffer:
        yield merge_buffered_counts()


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into one binary value, which Spark transfers as opaque bytes."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _unpack_binary(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a :func:`_pack_binary` column into its flattened values and per-row lengths."""
    segments = column.to_pylist()
    values = np.frombuffer(b"".join(segments), dtype)
    return values, np.fromiter(map(len, segments), np.int64) // values.itemsize


class _HeadVocabulary:
    """Executor-side lookup table for the most frequent tokens, in descending order of count.

    A head token is encoded as its rank. Other tokens use the subsequent codes, one per suffix symbol.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        n: np.ndarray,
        before: np.ndarray,
        suffixes: np.ndarray,
    ):
        self._size = len(tokens)
        ranks = np.arange(len(tokens))
        rank_offsets = 1 - np.bincount(
            suffixes[:_N_DEDICATED_SYMBOLS], minlength=_N_SUFFIX_SYMBOLS
        )
        symbols = np.where(
            ranks < _N_DEDICATED_SYMBOLS, _N_SUFFIX_SYMBOLS + ranks, suffixes
        )
        ranks_in_symbol = np.where(
            ranks < _N_DEDICATED_SYMBOLS, 0, rank_offsets[suffixes] + before
        )
        fallback_entries = np.broadcast_arrays(
            0, np.arange(_N_SUFFIX_SYMBOLS), rank_offsets, 0
        )
        self._table = np.hstack(
            [(tokens, symbols, ranks_in_symbol, n), fallback_entries]
        ).T.copy()

    @cached_property
    def _lookup(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        """Build an index of the head, and a direct-mapped cache of tokens and their ranks.

        Each slot is keyed by the low bits of the hash and holds the most frequent token mapped to it.
        """
        tokens = self._table[:, 0].copy()
        slot_ranks = np.full(_N_SLOTS, -1, np.int32)
        slots, first_idx = np.unique(
            tokens[: self._size][:_N_SLOTS] % _N_SLOTS, return_index=True
        )
        slot_ranks[slots] = first_idx
        # Fill each empty slot with a sentinel hash that maps to another slot, so it never matches.
        slot_tokens = np.where(slot_ranks < 0, ~np.arange(_N_SLOTS), tokens[slot_ranks])
        return pd.Index(tokens[: self._size]), slot_tokens, slot_ranks

    def _ranks(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's rank, or -1 if absent. Most lookups hit the slots, which fit in CPU cache."""
        (index, slot_tokens, slot_ranks), slots = self._lookup, tokens & (_N_SLOTS - 1)
        ranks = slot_ranks.take(slots)
        miss_idx = np.flatnonzero(slot_tokens.take(slots) != tokens)
        ranks[miss_idx] = index.get_indexer(tokens[miss_idx])
        return ranks

    def encode(self, texts: list[bytes], _: pa.RecordBatch) -> dict:
        """Encode each text as its byte size, token ``codes`` and hashes of tokens ``outside`` the head."""
        words, hashes = _words(texts)
        tokens = np.insert(hashes, words.offsets[1:], _END_TOKEN)
        offsets = lengths_to_offsets(words.counts + 1)
        codes = self._ranks(tokens)
        rare_idx = np.flatnonzero(codes < 0)
        rare_word_idx = rare_idx[tokens[rare_idx] != _END_TOKEN]
        codes[rare_idx] = self._size
        codes[rare_word_idx] += _suffix_symbols(
            words, rare_word_idx - find_segment_ids(offsets, rare_word_idx)
        )
        return {
            "n_bytes": np.fromiter(map(len, texts), np.int64),
            "codes": _pack_binary(codes, offsets),
            "outside": _pack_binary(
                tokens[rare_idx], np.searchsorted(rare_idx, offsets)
            ),
        }

    def read(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Decode a chunk into token hashes, symbols, within-symbol ranks, counts and text lengths."""
        codes, lengths = _unpack_binary(chunk["codes"], np.int32)
        tokens, symbols, ranks_in_symbol, counts = self._table.take(
            codes, axis=0
        ).T.copy()
        rare_idx = np.flatnonzero(codes >= self._size)
        entries = chunk["rare"].flatten()
        tokens[rare_idx] = _unpack_binary(chunk["outside"], np.int64)[0]
        known_tokens, unique_idx, _ = _sum_token_counts(
            entries.field("token").to_numpy()
        )
        match_idx = pd.Index(known_tokens).get_indexer(tokens[rare_idx])
        rare_counts, ranks_in_suffix = (
            np.append(entries.field(c).to_numpy()[unique_idx], 0)[match_idx]
            for c in _VOCAB_ENTRY_COLUMNS[1:]
        )
        counts[rare_idx], ranks_in_symbol[rare_idx] = rare_counts, np.where(
            rare_counts > 0, ranks_in_symbol[rare_idx] + ranks_in_suffix, 0
        )
        return tokens, symbols, ranks_in_symbol, counts, lengths


@dataclass(frozen=True)
class LanguageModel:
    """A model fitted by :func:`train_language_model`. ``counts`` holds the count ``n`` of each ``token``."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    head: Broadcast
    mass: np.ndarray
    trees: Broadcast
    weights: np.ndarray
    features: Features


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    """Build the vocabulary table: each token's count, suffix symbol (``ending``) and rank within it."""
    # Counts are pre-aggregated within each task, so skip Spark's map-side partial aggregation.
    counts = (
        texts.mapInArrow(_count_tokens, "token long, ending long, n long")
        .repartition("token")
        .groupBy("token")
        .agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))
    )
    counts = materialize(counts, "counts")
    # A single numeric key sorts faster than a pair. There are at most eight hash buckets per task.
    range_bucket = hash_range_bucket(counts, F.col("token")) - F.col("n") * (
        8 * get_shuffle_partitions(counts)
    )
    ranked = with_exclusive_prefix_sum(
        counts, "before", F.lit(1), "ending", range_bucket, ["token"]
    )
    return materialize(ranked, "vocabulary")


def _build_vocabulary_layout(
    counts: DataFrame, head_size: int
) -> tuple[int, int, Broadcast, np.ndarray, Broadcast]:
    """Return the total and distinct token counts, the head vocabulary, symbol masses and token trees."""
    sc = counts.sparkSession.sparkContext
    # The histogram is small: a suffix with N token occurrences has under sqrt(2N) distinct counts.
    histogram = counts.groupBy("ending", "n").count().toArrow()
    suffixes, n, sizes = (column.to_numpy() for column in histogram.columns)
    n_tokens = int(n @ sizes)
    n_distinct = int(sizes.sum())
    # Few tokens can meet this count threshold, which bounds the sort regardless of vocabulary size.
    frequent = counts.where(F.col("n") >= n_tokens // (40 * head_size)).select(
        *_VOCAB_ENTRY_COLUMNS, "ending"
    )
    head = frequent.orderBy(F.desc("n"), "token").limit(head_size).toArrow()
    tokens, head_counts, ranks_in_suffix, head_suffixes = (
        column.to_numpy() for column in head.columns
    )
    head = sc.broadcast(
        _HeadVocabulary(tokens, head_counts, ranks_in_suffix, head_suffixes)
    )

    dedicated_counts = head_counts[:_N_DEDICATED_SYMBOLS]
    dedicated_suffixes = head_suffixes[:_N_DEDICATED_SYMBOLS]
    # Group all tokens by suffix, move out those with a dedicated symbol, and add out-of-vocabulary entries.
    histogram_parts = [
        {"symbol": suffixes, "n": n, "size": sizes},
        {"symbol": dedicated_suffixes, "n": dedicated_counts, "size": -1},
        {
            "symbol": _N_SUFFIX_SYMBOLS + np.arange(len(dedicated_counts)),
            "n": dedicated_counts,
            "size": 1,
        },
        {"symbol": np.arange(_N_SUFFIX_SYMBOLS), "n": 0, "size": 1},
    ]
    runs = (
        pd.concat(map(pd.DataFrame, histogram_parts))
        .groupby(["symbol", "n"], as_index=False)
        .sum()
    )
    runs = runs[runs["size"] > 0]
    symbols, n, sizes = runs.to_numpy()[
        np.lexsort((-runs.n, runs.n > 0, runs.symbol))
    ].T
    mass = np.bincount(symbols, sizes * (n + _PSEUDO_COUNT), N_SYMBOLS)
    trees = sc.broadcast(TokenTrees(symbols, sizes, n + _PSEUDO_COUNT))
    return n_tokens, n_distinct, head, mass, trees


def _iter_encoded_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from split_batch_by_size(batch, batch["n_bytes"])


def _explode_rare_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, lengths = _unpack_binary(batch["outside"], np.int64)
        keys = [batch[name].to_numpy().repeat(lengths) for name in DOC_KEY]
        yield pa.record_batch([*keys, tokens], [*DOC_KEY, "token"])


def _encode_with_rare_entries(
    keyed_texts: DataFrame, counts: DataFrame, head: Broadcast, n_tasks: int
) -> DataFrame:
    """Encode each text and add a ``rare`` column with the vocabulary entries of its non-head tokens."""
    encoded = map_texts(
        keyed_texts,
        lambda texts, chunk: head.value.encode(texts, chunk),
        "n_bytes long, codes binary, outside binary",
    ).repartition(n_tasks, *DOC_KEY)
    # Both branches read all columns of that shuffle, so Spark reuses the exchange and encodes once.
    # The shuffle by token serves only this join, so Spark can split a token that is a hot key only here.
    rare_entries = (
        encoded.mapInArrow(
            _explode_rare_tokens, "doc_id long, text_hash long, token long"
        )
        .join(counts, "token")
        .repartition(n_tasks, *DOC_KEY)
        .groupBy(DOC_KEY)
        .agg(F.collect_set(F.struct(*_VOCAB_ENTRY_COLUMNS)).alias("rare"))
    )
    return encoded.join(rare_entries, DOC_KEY, "left")


def _hash_context_features(
    tokens: np.ndarray, symbols: np.ndarray, lengths: np.ndarray, features: Features
) -> np.ndarray:
    """Hash all features over tokens, and the first also over symbols as a backoff after unseen tokens."""
    symbol_histories = history_hashes(symbols + N_SYMBOLS, lengths, features[:1])
    return np.vstack([history_hashes(tokens, lengths, features), symbol_histories])


def _build_update_batch(
    start_row: int, task_id: int, deltas: np.ndarray, squared_grads: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of the changed blocks among the weight rows starting at ``start_row``."""
    block_starts = np.arange(0, len(squared_grads), _BLOCK_ROWS)
    offsets = np.append(block_starts, len(squared_grads))
    is_changed = np.logical_or.reduceat(squared_grads, block_starts)
    blocks = _pack_binary(to_float16(deltas), offsets * BRANCHING_FACTOR), _pack_binary(
        squared_grads, offsets
    )
    columns = [start_row + block_starts, np.full(len(block_starts), task_id), *blocks]
    updates = pa.record_batch(columns, ["first", "task", "moves", "squares"])
    return updates if is_changed.all() else updates.filter(is_changed)


def _train_partition(
    head: Broadcast,
    mass: np.ndarray,
    trees: Broadcast,
    features: Features,
    rate: float,
    start: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield the weight and AdaGrad accumulator deltas in blocks."""
    # A plain copy would keep the unpickled dtype, which makes NumPy scatter updates much slower.
    weights = to_float32(start.value[0])
    squared_grads = start.value[1].astype(np.float32)
    model = MaxEnt(weights, mass, trees.value)
    rng = np.random.default_rng(0)
    for chunk in _iter_encoded_chunks(batches):
        tokens, symbols, ranks_in_symbol, _, lengths = head.value.read(chunk)
        order = rng.permutation(len(symbols))
        histories = _hash_context_features(tokens, symbols, lengths, features).take(
            order, axis=1
        )
        model.learn(
            symbols[order], histories, ranks_in_symbol[order], squared_grads, rate, rng
        )
    squared_grads -= start.value[1]
    for start_row in range(0, len(squared_grads), _ROWS_PER_UPDATE_BATCH):
        rows = slice(start_row, start_row + _ROWS_PER_UPDATE_BATCH)
        if squared_grads[rows].any():
            deltas = weights[rows] - to_float32(start.value[0][rows])
            yield _build_update_batch(
                start_row, TaskContext.get().partitionId(), deltas, squared_grads[rows]
            )


def _average_block_updates(
    shares: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Average one block's deltas across tasks, weighting each row by the task's accumulator increase."""
    weighted_delta_sum, total_squared_grads = 0.0, 0.0
    for batch in shares:
        deltas = to_float32(
            _unpack_binary(batch["moves"], np.float16)[0].reshape(-1, BRANCHING_FACTOR)
        )
        squared_grads, _ = _unpack_binary(batch["squares"], np.float32)
        deltas *= squared_grads[:, None]
        weighted_delta_sum = sum(
            deltas.reshape(len(batch), -1, BRANCHING_FACTOR), weighted_delta_sum
        )
        total_squared_grads = sum(
            squared_grads.reshape(len(batch), -1), total_squared_grads
        )
    start_row, task_id = (batch[name][0].as_py() for name in ("first", "task"))
    yield _build_update_batch(
        start_row,
        task_id,
        weighted_delta_sum / np.maximum(total_squared_grads, 1e-20)[:, None],
        total_squared_grads,
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _collect_averaged_blocks(updates: DataFrame, n_tasks: int) -> Iterator[dict]:
    while n_tasks > 1:
        grouped_updates = updates.withColumn(
            "task", F.expr(f"task div {_FAN_IN}")
        ).groupBy("first", "task")
        updates = grouped_updates.applyInArrow(_average_block_updates, _UPDATE_SCHEMA)
        n_tasks = -(-n_tasks // _FAN_IN)
    with _eager_shuffle_cleanup(updates.sparkSession):
        blocks = updates.drop("task").toArrow()
    for batch in blocks.to_batches(64):
        yield from batch.to_pylist()


def train_language_model(
    docs: DataFrame,
    features: Features = FEATURES,
    hash_bits: int | None = None,
    rounds: int = 2,
    rate: float = 1.0,
    tokens_per_task: int = 4_000_000,
    head_size: int = 500_000,
) -> LanguageModel:
    """Train on every token of every row using iterative parameter mixing (McDonald et al., 2010).

    Documents are split by hash into ``rounds`` shards, one per round. In each round, tasks start
    from the same weights and apply gradient updates on their own partition, and the deltas are then
    averaged in a shuffle. Only the ``2 ** hash_bits`` weight rows, the trees' non-uniform nodes and
    the ``head_size`` most frequent tokens are broadcast; the remaining tokens are looked up with a
    join and modelled identically. Because every task holds a copy of the weights, the default row
    count scales with the square root of the vocabulary size. More rows reduce feature hash
    collisions and improve the model.

    A null or blank text is a single end-of-text token, and duplicate rows are each counted. Ties in
    token count are broken by hash. With empty input, all symbols are equally likely.
    """
    keyed_texts = to_keyed_texts(docs)
    sc = docs.sparkSession.sparkContext
    with _eager_shuffle_cleanup(docs.sparkSession):
        counts = _build_vocabulary(keyed_texts.select("text"))
    n_tokens, n_distinct, head, mass, trees = _build_vocabulary_layout(
        counts, head_size
    )
    if hash_bits is None:
        hash_bits = (_ROWS_PER_ROOT * math.isqrt(1 + n_distinct)).bit_length()
    weights = np.zeros((1 << hash_bits, BRANCHING_FACTOR), np.float32)
    squared_grads = np.full(len(weights), _INITIAL_ACCUMULATOR, np.float32)
    n_tasks = 1 + n_tokens // (rounds * tokens_per_task)
    for round_index in range(rounds):
        initial_state = sc.broadcast((weights.astype(np.float16), squared_grads))
        shard = keyed_texts.where(F.pmod(F.xxhash64(*DOC_KEY), rounds) == round_index)
        updates = (
            _encode_with_rare_entries(shard, counts, head, n_tasks)
            .drop(*DOC_KEY)
            .coalesce(n_tasks)
            .mapInArrow(
                partial(
                    _train_partition, head, mass, trees, features, rate, initial_state
                ),
                _UPDATE_SCHEMA,
            )
        )
        for block in _collect_averaged_blocks(updates, n_tasks):
            rows = slice(block["first"], block["first"] + _BLOCK_ROWS)
            weights[rows] += to_float32(
                np.frombuffer(block["moves"], np.float16).reshape(-1, BRANCHING_FACTOR)
            )
            squared_grads[rows] += np.frombuffer(block["squares"], np.float32)
        initial_state.destroy()
    return LanguageModel(
        counts, n_tokens, n_distinct, head, mass, trees, weights, features
    )


@dataclass
class _HalfPrecisionWeights:
    """Weights broadcast as float16, as in training, and upcast to float32 once per worker."""

    halves: np.ndarray

    @cached_property
    def floats(self) -> np.ndarray:
        return to_float32(self.halves)


def _score_partition(
    head: Broadcast,
    mass: np.ndarray,
    trees: Broadcast,
    features: Features,
    weights: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score the texts in one partition."""
    model = MaxEnt(weights.value.floats, mass, trees.value)
    for chunk in _iter_encoded_chunks(batches):
        tokens, symbols, ranks_in_symbol, counts, lengths = head.value.read(chunk)
        histories = _hash_context_features(tokens, symbols, lengths, features)
        log_probs = model.log10_probabilities(symbols, histories, ranks_in_symbol)
        starts = lengths_to_offsets(lengths)[:-1]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": lengths,
                "n_known": np.add.reduceat(counts > 0, starts, dtype=int),
                "log_counts": np.add.reduceat(np.log10(counts + _PSEUDO_COUNT), starts),
                "score": np.add.reduceat(log_probs, starts),
            }
        )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities.

    ``score`` comes from the trained model, and ``base_score`` from the smoothed unigram counts alone.
    A null or blank text is scored as a single end-of-text token. See :mod:`pricepanel.llm.corpus`
    for other edge cases.
    """
    weights = docs.sparkSession.sparkContext.broadcast(
        _HalfPrecisionWeights(model.weights.astype(np.float16))
    )
    score_fn = partial(
        _score_partition, model.head, model.mass, model.trees, model.features, weights
    )
    encoded = _encode_with_rare_entries(
        to_keyed_texts(docs), model.counts, model.head, get_shuffle_partitions(docs)
    )
    scored = materialize(encoded.mapInArrow(score_fn, _SCORES_SCHEMA), "scores")
    weights.destroy()
    log_total = math.log10(model.n_tokens + _PSEUDO_COUNT * (model.n_distinct + 1))
    base_score = F.col("log_counts") - F.col("n_tokens") * log_total
    return scored.select(
        restore_doc_id(), "n_tokens", "n_known", base_score.alias("base_score"), "score"
    )
