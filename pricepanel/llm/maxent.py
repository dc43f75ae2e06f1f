"""Maximum-entropy next-token model with hashed features and a class-factored softmax.

P(token | history) = P(class | history) P(symbol | class, history) P(token | symbol, history), as in
Goodman (2001) and Mikolov et al. (2011). The last factor is a hierarchical softmax with one leaf
per token, for any vocabulary. Each step is a softmax over :data:`BRANCHING_FACTOR` outcomes. Each
history feature hashes to one row of the weight table, which holds its contribution to the logit of
each outcome, so a token accesses only a few rows regardless of the table size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from pricepanel.llm.arrays import (
    empty_aligned_float32,
    mix64,
    lengths_to_offsets,
    find_segment_ids,
    concat_ranges,
)

# The branching factor is the number of classes, symbols per class and children per tree node.
_BITS = 5
BRANCHING_FACTOR = 1 << _BITS
N_SYMBOLS = BRANCHING_FACTOR * BRANCHING_FACTOR
# Subtree height and first leaf index for each branch of a tree's root.
_HEIGHTS = np.repeat(np.arange(8), [12, 8, 6, 2, 1, 1, 1, 1])
_BRANCH_OFFSETS = lengths_to_offsets(BRANCHING_FACTOR**_HEIGHTS)
_BOS_TOKEN = -1
_BATCH_SIZE = 2048
# Number of weight rows read at a time, sized to fit in the CPU cache along with their sums.
_CHUNK_SIZE = 1024

Features = Sequence[Sequence[int]]


def history_hashes(
    tokens: np.ndarray, lengths: np.ndarray, features: Features
) -> np.ndarray:
    """Return one hash per feature and token. A feature lists the lags of its context tokens."""
    starts = lengths_to_offsets(lengths)[:-1]
    tokens_by_lag = {}
    for lag in set().union(*features):
        shifted = np.roll(tokens.astype(np.int64, copy=False), lag)
        shifted[concat_ranges(starts, np.minimum(lengths, lag))] = _BOS_TOKEN
        tokens_by_lag[lag] = shifted.view(np.uint64)
    hashes = np.empty((len(features), len(tokens)), np.uint64)
    for feature_idx, feature in enumerate(features):
        combined = mix64(np.full(1, feature_idx + 1, np.uint64))
        for lag in feature:
            combined = mix64(combined + tokens_by_lag[lag])
        hashes[feature_idx] = combined
    return hashes


def _iter_tree_paths(symbols: np.ndarray, leaf_idx: np.ndarray) -> Iterator[tuple]:
    """Yield the active token indices, their node ids and their branches at each tree level.

    A node id encodes the node's first leaf index, its height (0 for a root) and its symbol.
    """
    token_idx = np.arange(len(leaf_idx))
    branches = find_segment_ids(_BRANCH_OFFSETS, leaf_idx)
    yield token_idx, symbols, branches
    heights = _HEIGHTS[branches]
    offsets = leaf_idx - _BRANCH_OFFSETS[branches]
    while len(active := np.flatnonzero(heights)):
        token_idx = token_idx[active]
        heights = heights[active]
        offsets = offsets[active] & ((1 << _BITS * heights) - 1)
        nodes = (
            (leaf_idx[token_idx] - offsets) * BRANCHING_FACTOR + heights
        ) * N_SYMBOLS + symbols[token_idx]
        heights = heights - 1
        yield token_idx, nodes, offsets >> _BITS * heights


class TokenTrees:
    """Hierarchical softmax trees, one per symbol, with that symbol's tokens as leaves.

    Lower leaf indices have shorter paths. The input is ordered by symbol and leaf index and is
    run-length encoded: each run has ``sizes`` tokens with the same per-token ``mass``. Nodes
    inside a run have a uniform distribution, so biases are stored only for the other nodes.
    """

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray, mass: np.ndarray):
        self.n_leaves = np.bincount(symbols, sizes, N_SYMBOLS).astype(np.int64)
        tree_offsets = lengths_to_offsets(self.n_leaves)
        run_offsets = lengths_to_offsets(sizes)
        run_end_paths = _iter_tree_paths(
            symbols, run_offsets[1:] - 1 - tree_offsets[symbols]
        )
        nonuniform_nodes = np.unique(
            np.concatenate([nodes for _, nodes, _ in run_end_paths])
        )
        local_id, symbol = np.divmod(nonuniform_nodes[:, None], N_SYMBOLS)
        first_leaf, height = np.divmod(local_id, BRANCHING_FACTOR)
        bounds = (
            first_leaf
            + np.arange(BRANCHING_FACTOR + 1)
            * BRANCHING_FACTOR**height
            // BRANCHING_FACTOR
        )
        bounds = np.minimum(
            np.where(height > 0, bounds, _BRANCH_OFFSETS), self.n_leaves[symbol]
        )
        cum_mass = np.append(0, sizes * mass).cumsum()
        branch_mass = np.diff(
            np.interp(tree_offsets[symbol] + bounds, run_offsets, cum_mass)
        )
        with np.errstate(divide="ignore"):
            bias = np.log(branch_mass / branch_mass.sum(axis=1, keepdims=True))
        self.bias = np.vstack([bias, np.zeros(BRANCHING_FACTOR)]).astype(np.float32)
        self._uneven = pd.Index(nonuniform_nodes)

    def steps(self, symbols: np.ndarray, leaf_idx: np.ndarray) -> Iterator[tuple]:
        """Yield token indices, node hashes, ``bias`` row indices and targets per tree level."""
        multi_leaf = np.flatnonzero(self.n_leaves[symbols] > 1)
        for token_idx, nodes, branches in _iter_tree_paths(
            symbols[multi_leaf], leaf_idx[multi_leaf]
        ):
            hashes = mix64(~nodes.view(np.uint64)).view(np.int64)
            yield multi_leaf[token_idx], hashes, self._uneven.get_indexer(
                nodes
            ), branches


def _adagrad_steps(
    sum_sq_grads: np.ndarray, rows: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Update ``sum_sq_grads`` for each feature's ``rows``; return positive and negative steps."""
    before, after = np.empty((2, *rows.shape), np.float32)
    for feature_rows, feature_before, feature_after in zip(rows, before, after):
        sum_sq_grads.take(feature_rows, out=feature_before, mode="clip")
        np.add.at(sum_sq_grads, feature_rows, np.float32(2))
        sum_sq_grads.take(feature_rows, out=feature_after, mode="clip")
    step_sizes = np.subtract(after, before, out=before)
    step_sizes *= 0.5
    step_sizes *= step_sizes
    step_sizes += after
    np.divide(learning_rate, np.sqrt(step_sizes, out=step_sizes), out=step_sizes)
    return np.concatenate([step_sizes, np.negative(step_sizes, out=after)], axis=1)


class MaxEnt:
    """Maximum-entropy model backed by a hashed weight table.

    The row count of ``weights`` must be a power of two. With zero weights, symbol probabilities are
    proportional to ``mass``. With ``trees``, the model predicts tokens, each identified by its
    symbol and its leaf index in that symbol's tree.
    """

    def __init__(
        self, weights: np.ndarray, mass: np.ndarray, trees: TokenTrees | None = None
    ):
        self.weights = weights
        self._trees = trees
        # Prefetch view: every 16th pair is the middle of a row and spans both of its cache lines.
        self._pairs = weights.reshape(-1)[BRANCHING_FACTOR // 2 - 1 : -1].reshape(-1, 2)
        priors = mass.reshape(BRANCHING_FACTOR, BRANCHING_FACTOR) / mass.sum()
        # Softmax 0 predicts the class; softmax 1 + c predicts the symbol within class c.
        with np.errstate(divide="ignore"):
            self._bias = np.log(np.vstack([priors.sum(axis=1), priors])).astype(
                np.float32
            )

    def _factors(
        self, symbols: np.ndarray, leaf_idx: np.ndarray | None
    ) -> Iterator[tuple]:
        classes = symbols >> _BITS
        members = symbols & (BRANCHING_FACTOR - 1)
        for softmax_ids, targets in ((0 * classes, classes), (1 + classes, members)):
            yield self._bias, np.arange(len(symbols)), softmax_ids, softmax_ids, targets
        if self._trees is not None:
            for step in self._trees.steps(symbols, leaf_idx):
                yield self._trees.bias, *step

    def _add_votes(
        self, rows: np.ndarray, logits: np.ndarray, buffer: np.ndarray
    ) -> None:
        for feature_rows, prefetch_idx in zip(rows, rows << (_BITS - 1)):
            # Prefetch the rows into the cache with short reads, whose memory latencies overlap.
            self._pairs.take(prefetch_idx, axis=0, mode="clip")
            logits += self.weights.take(feature_rows, axis=0, out=buffer, mode="clip")

    def _softmaxes(
        self, symbols: np.ndarray, histories: np.ndarray, leaf_idx: np.ndarray | None
    ) -> Iterator[tuple]:
        """Yield token indices, weight row indices, exp(logits) and targets per factor and batch.

        All batches reuse one buffer for exp(logits) so that it stays in the CPU cache.
        """
        logit_buffer = empty_aligned_float32(_BATCH_SIZE, BRANCHING_FACTOR)
        weight_buffer = empty_aligned_float32(_CHUNK_SIZE, BRANCHING_FACTOR)
        for bias, *columns in self._factors(symbols, leaf_idx):
            has_all_tokens = len(columns[0]) == len(symbols)
            for start in range(0, len(columns[0]), _BATCH_SIZE):
                batch = slice(start, start + _BATCH_SIZE)
                token_idx, softmax_ids, bias_rows, targets = (
                    column[batch] for column in columns
                )
                hashes = (
                    histories[:, batch]
                    if has_all_tokens
                    else histories.take(token_idx, axis=1)
                )
                rows = hashes.view(np.int64) + softmax_ids
                rows &= len(self.weights) - 1
                exp_logits = logit_buffer[: len(token_idx)]
                for chunk_start in range(0, len(token_idx), _CHUNK_SIZE):
                    chunk = slice(chunk_start, chunk_start + _CHUNK_SIZE)
                    # Avoid take's default mode, which writes to a copy of the buffer first.
                    logits = bias.take(
                        bias_rows[chunk], axis=0, out=exp_logits[chunk], mode="wrap"
                    )
                    self._add_votes(
                        rows[:, chunk], logits, weight_buffer[: len(logits)]
                    )
                    np.exp(logits, out=logits)
                yield token_idx, rows, exp_logits, targets

    def log10_probabilities(
        self,
        symbols: np.ndarray,
        histories: np.ndarray,
        leaf_idx: np.ndarray | None = None,
    ) -> np.ndarray:
        log_probs = np.zeros(len(symbols))
        offsets = np.arange(_BATCH_SIZE) * BRANCHING_FACTOR
        for token_idx, _, exp_logits, targets in self._softmaxes(
            symbols, histories, leaf_idx
        ):
            probs = exp_logits.take(offsets[: len(targets)] + targets) / np.einsum(
                "ij->i", exp_logits
            )
            np.add.at(
                log_probs, token_idx, np.log10(np.maximum(probs, 1e-37)).astype(float)
            )
        return log_probs

    def learn(
        self,
        symbols: np.ndarray,
        histories: np.ndarray,
        leaf_idx: np.ndarray | None,
        sum_sq_grads: np.ndarray,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Run one mini-batch AdaGrad pass, summing squared gradients per row in ``sum_sq_grads``.

        A token's gradient is its true outcome minus the expected one. Sampling an outcome from the
        softmax gives an unbiased estimate of that expectation and updates only two weights per row.
        Tokens in a batch that collide on a row share its step, so no weight changes by more than
        ``learning_rate``.
        """
        flat_weights = self.weights.reshape(-1)
        cumsum_matrix = np.tri(BRANCHING_FACTOR, dtype=np.float32)
        for _, rows, exp_logits, targets in self._softmaxes(
            symbols, histories, leaf_idx
        ):
            cumulative = cumsum_matrix @ exp_logits.T
            thresholds = cumulative[-1] * (1 - rng.random(len(targets), np.float32))
            sampled = (
                (cumulative < thresholds).view(np.uint8).sum(axis=0, dtype=np.uint8)
            )
            mismatches = np.flatnonzero(sampled != targets)
            rows = rows.take(mismatches, axis=1)
            steps = _adagrad_steps(sum_sq_grads, rows, learning_rate)
            rows <<= _BITS
            update_idx = np.concatenate([rows, rows], axis=1)
            update_idx += np.concatenate(
                [targets.take(mismatches), sampled.take(mismatches)]
            )
            np.add.at(flat_weights, update_idx.ravel(), steps.ravel())
