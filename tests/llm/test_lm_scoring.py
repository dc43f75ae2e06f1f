import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from pricepanel.llm.arrays import to_float16, to_float32
from pricepanel.llm.lm_scoring import FEATURES, score_texts, train_language_model
from pricepanel.llm.maxent import (
    N_SYMBOLS,
    BRANCHING_FACTOR,
    MaxEnt,
    TokenTrees,
    history_hashes,
)
from pricepanel.llm.queries import language_model_scores
from tests.llm.corpora import (
    sorted_rows,
    make_documents,
    edge_case_rows,
    make_text,
    sample_rows,
    split_words,
)


def tokenize(text):
    return [word.lower() for word in split_words(text)] + [None]


def reference_unigram_scores(train_rows, rows):
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = math.fsum(math.log10((n + 0.5) / total) for n in token_counts)
        yield doc_id, len(token_counts), sum(n > 0 for n in token_counts), round(
            base_score, 4
        )


def extract_unigram_scores(scores):
    return sorted_rows(
        (r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in scores
    )


def test_symbol_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    model = MaxEnt(
        rng.normal(size=(256, BRANCHING_FACTOR)).astype(np.float32),
        rng.uniform(1, 99, N_SYMBOLS),
    )
    history = history_hashes(np.array([5, 900, 17, 3]), np.array([4]), FEATURES)[:, 3:]
    log_probs = model.log10_probabilities(
        np.arange(N_SYMBOLS), history.repeat(N_SYMBOLS, axis=1)
    )
    assert (10**log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_leaf_probabilities_sum_to_one_and_match_prior_with_zero_weights():
    rng = np.random.default_rng(0)
    group_symbols = np.sort(np.append(np.arange(N_SYMBOLS), [3, 3, 3, 700]))
    sizes = np.ones(len(group_symbols), int)
    token_mass = rng.uniform(1, 99, len(group_symbols))
    sizes[4:7] = 40, 900, 80_000
    trees = TokenTrees(group_symbols, sizes, token_mass)
    mass = np.bincount(group_symbols, sizes * token_mass)
    symbols = group_symbols.repeat(sizes)
    leaf_indices = np.concatenate(list(map(np.arange, trees.n_leaves)))
    history = history_hashes(np.array([5, 900, 17, 3]), np.array([4]), FEATURES)[:, 3:]
    tokens = symbols, history.repeat(len(symbols), axis=1), leaf_indices
    weights = rng.normal(size=(256, BRANCHING_FACTOR)).astype(np.float32)
    log_probs = MaxEnt(weights, mass, trees).log10_probabilities(*tokens)
    assert (10**log_probs).sum() == pytest.approx(1, abs=1e-5)
    log_probs = MaxEnt(0 * weights, mass, trees).log10_probabilities(*tokens)
    assert np.allclose(
        log_probs, np.log10(token_mass.repeat(sizes) / mass.sum()), atol=1e-5
    )


def test_to_float32_is_exact_and_row_aligned_for_all_finite_values():
    float16_values = np.arange(1 << 16, dtype=np.uint16).view(np.float16)
    float16_values = float16_values[np.isfinite(float16_values)].reshape(
        -1, BRANCHING_FACTOR
    )
    float32_values = to_float32(float16_values)
    assert float32_values.tobytes() == float16_values.astype(np.float32).tobytes()
    assert float32_values.ctypes.data % float32_values[0].nbytes == 0


def test_to_float16_matches_numpy_rounding_at_and_around_ties():
    exact_values = (
        np.arange(0x7C00, dtype=np.uint16).view(np.float16).astype(np.float32)
    )
    ties = (exact_values[:-1] + exact_values[1:]) / 2
    magnitudes = np.concatenate(
        [exact_values, ties, np.nextafter(ties, 0), np.nextafter(ties, np.inf)]
    )
    float32_values = np.concatenate([magnitudes, -magnitudes])
    assert (
        to_float16(float32_values).tobytes()
        == float32_values.astype(np.float16).tobytes()
    )


def test_batched_probabilities_match_two_level_softmax_reference():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(256, BRANCHING_FACTOR)).astype(np.float32)
    symbols = rng.integers(N_SYMBOLS, size=5500)
    histories = history_hashes(symbols, np.array([1, 2, 5497]), FEATURES)
    (classes, members), expected = np.divmod(symbols, BRANCHING_FACTOR), 0
    for softmax_offset, targets in ((0, classes), (1 + classes, members)):
        exp_logits = np.exp(
            weights[(histories.view(np.int64) + softmax_offset) % len(weights)].sum(
                axis=0
            )
        )
        expected += np.log10(
            exp_logits[np.arange(len(exp_logits)), targets] / exp_logits.sum(axis=1)
        )
    log_probs = MaxEnt(weights, np.ones(N_SYMBOLS)).log10_probabilities(
        symbols, histories
    )
    assert np.allclose(log_probs, expected, atol=1e-5)


def test_softmax_reuses_buffer_across_batches():
    model = MaxEnt(np.zeros((8, BRANCHING_FACTOR), np.float32), np.ones(N_SYMBOLS))
    symbols = np.arange(9000)
    histories = history_hashes(symbols, np.array([len(symbols)]), FEATURES[:1])
    batches = model._softmaxes(symbols % N_SYMBOLS, histories, None)
    _, _, exp_logits, _ = next(batches)
    tracemalloc.start()
    next(batches)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < exp_logits.nbytes


def test_history_does_not_cross_document_boundaries():
    histories = history_hashes(np.array([1, 2, 3, 7, 8]), np.array([3, 2]), FEATURES)
    assert (
        histories[:, 3:] == history_hashes(np.array([7, 8]), np.array([2]), FEATURES)
    ).all()


def test_sample_counts_are_exact_and_model_beats_unigram_on_held_out_docs(
    spark, test_data, sample_dir
):
    rows = sample_rows(test_data)
    scores = language_model_scores(spark, sample_dir).collect()
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 5 != 1]
    assert extract_unigram_scores(scores) == sorted_rows(
        reference_unigram_scores(train_rows, rows)
    )
    assert {r.train_tokens for r in scores} == {
        sum(len(tokenize(t)) for _, t in train_rows)
    }
    assert {r.doc_id for r in scores if not r.held_out} == {
        doc_id for doc_id, _ in train_rows
    }
    held_out = [row for row in scores if row.held_out]
    assert sum(r.score - r.base_score for r in held_out) > 0.1 * sum(
        r.n_tokens for r in held_out
    )


def test_distributed_training_learns_skip_gram_dependency(spark):
    def generate_text(seed, follows_rule):
        rng = random.Random(seed)
        groups = [rng.choices("abcdefgh", k=4) for _ in range(50)]
        return " ".join(
            f"{a}1 {b}2 {c}3 {a if follows_rule else d}4" for a, b, c, d in groups
        )

    train_docs = make_documents(
        spark, [(n, generate_text(n, True)) for n in range(400)]
    )
    model = train_language_model(train_docs, hash_bits=14, tokens_per_task=10_000)
    eval_docs = make_documents(
        spark, [(0, generate_text("new", True)), (1, generate_text("new", False))]
    )
    with_rule, without_rule = sorted(score_texts(eval_docs, model).collect())
    assert with_rule.score - without_rule.score > 25
    assert with_rule.score < 150 * math.log10(1 / 8)


@pytest.mark.parametrize("head_size", [500_000, 20])
def test_learns_bigrams_of_rare_words_with_shared_suffix(spark, head_size):
    frequent_words = " ".join(f"word{n}" for n in range(600))
    phrases = [f"a{n}ing b{n}ing" for n in range(20)]
    mismatched_phrases = [f"a{n}ing b{(n + 1) % 20}ing" for n in range(20)]
    train_docs = make_documents(
        spark, list(enumerate([frequent_words] * 40 + phrases * 30))
    )
    model = train_language_model(train_docs, hash_bits=17, head_size=head_size)
    eval_docs = make_documents(spark, list(enumerate(phrases + mismatched_phrases)))
    rows = sorted(score_texts(eval_docs, model).collect())
    for matched, mismatched in zip(rows[:20], rows[20:]):
        assert matched.base_score == pytest.approx(mismatched.base_score)
        assert matched.score - mismatched.score > 1


def test_weight_table_scales_with_vocabulary_and_initial_scores_match_unigram(spark):
    rows = [(n, " ".join(f"{k}ing" for k in range(10**n))) for n in range(5)]
    small_model, large_model = (
        train_language_model(make_documents(spark, train_rows), rate=0.0, head_size=700)
        for train_rows in (rows[:3], rows)
    )
    assert len(large_model.weights) > len(small_model.weights)
    unseen_mass_correction = math.log10(
        1 - 0.5 * (N_SYMBOLS // 2 - 1) / large_model.mass.sum()
    )
    for row in score_texts(
        make_documents(spark, [*rows, (5, "nothing known")]), large_model
    ).collect():
        assert row.score == pytest.approx(
            row.base_score + row.n_tokens * unseen_mass_correction
        )


def test_scores_edge_case_rows_with_most_tokens_outside_broadcast_vocabulary(spark):
    rows = [
        *edge_case_rows(),
        (1, make_text("long", 300).upper()),
        (2, "never seen " * 50),
    ]
    model = train_language_model(
        make_documents(spark, edge_case_rows()), hash_bits=12, head_size=20
    )
    scores = score_texts(make_documents(spark, rows), model).collect()
    assert extract_unigram_scores(scores) == sorted_rows(
        reference_unigram_scores(edge_case_rows(), rows)
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_training_round_and_scoring_each_scan_input_once(spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    docs = make_documents(spark, [(n, make_text(n, 100)) for n in range(30)])
    docs = docs.mapInArrow(count_rows, docs.schema)
    model = train_language_model(
        docs, hash_bits=8, rounds=1, tokens_per_task=1000, head_size=20
    )
    # Building the vocabulary takes a separate scan.
    assert n_read.value == 2 * 30
    scores = score_texts(docs, model).collect()
    assert n_read.value == 3 * 30
    assert len(scores) == 30 and all(row.n_known == row.n_tokens for row in scores)


def test_handles_empty_inputs(spark):
    model = train_language_model(make_documents(spark, []), hash_bits=10)
    assert score_texts(make_documents(spark, []), model).collect() == []
    (row,) = score_texts(make_documents(spark, [(1, "two words")]), model).collect()
    assert row[:3] == (1, 3, 0) and row.base_score == pytest.approx(0)
    assert row.score == pytest.approx(3 * math.log10(2 / N_SYMBOLS))
