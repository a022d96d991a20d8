"""Tests for unigram baseline scores and the attention model's causality, gradients and training."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from classmill.llm import attention, learning, queries
from classmill.llm.language_model import (
    TokenizedCorpus,
    fit_language_model,
    tokenize_corpus,
)
from classmill.llm.subwords import id_bytes
from classmill.llm.unigram import fit_unigram
from tests.llm.corpus import (
    documents,
    write_corpus_folder,
    split_lowercase_words,
    edge_case_texts,
)
from tests.support import assert_same_rows


def reference_baseline(rows: list[tuple], train_rows: list[tuple]) -> list[tuple]:
    counts = Counter(
        token
        for _, text in train_rows
        for token in [*split_lowercase_words(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    doc_counts = [
        (doc_id, [counts[token] for token in [*split_lowercase_words(text), None]])
        for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            len(freqs),
            sum(n > 0 for n in freqs),
            sum(math.log10((n + 0.5) / total) for n in freqs),
        )
        for doc_id, freqs in doc_counts
    ]


def make_corpus(spark, sequences: list[list[int]], vocab_size: int) -> TokenizedCorpus:
    rows = [
        (doc_id, doc_id, id_bytes(ids), doc_id % 3)
        for doc_id, ids in enumerate(sequences)
    ]
    schema = "doc_id bigint, text_hash bigint, ids binary, round int"
    return TokenizedCorpus(spark.createDataFrame(rows, schema).coalesce(2), vocab_size)


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    return {
        name: rng.normal(0, 0.3, value.shape)
        for name, value in attention.init_weights(9, 4).items()
    }


def test_both_models_score_edge_case_rows(spark, tmp_path):
    rows = [
        *edge_case_texts(),
        *((doc_id, f"Only {doc_id} has this") for doc_id in range(10, 30)),
    ]
    train_rows = [
        row for row in rows if row[0] is None or zlib.crc32(b"%d" % row[0]) % 5 != 1
    ]
    folder = write_corpus_folder(documents(spark, rows), tmp_path)
    actual = queries.language_model_scores(spark, folder).collect()
    baseline = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in actual
    ]
    assert_same_rows(baseline, reference_baseline(rows, train_rows))
    assert sum(row.held_out for row in actual) == len(rows) - len(train_rows) > 0
    assert {row.train_tokens for row in actual} == {
        sum(r.n_tokens for r in actual if not r.held_out)
    }
    assert all(-math.inf < row.score < 0 for row in actual)


def test_unigram_joins_counts_for_words_too_rare_to_broadcast(spark):
    model = fit_unigram(documents(spark, edge_case_texts()[:8]))
    scores_df = model.score(
        documents(spark, edge_case_texts()), frequent_bytes=300
    ).drop("text_hash")
    assert_same_rows(
        scores_df.collect(),
        reference_baseline(edge_case_texts(), edge_case_texts()[:8]),
    )


def test_empty_input(spark, tmp_path):
    assert queries.language_model_scores(
        spark, write_corpus_folder(documents(spark, []), tmp_path)
    ).isEmpty()


def test_attention_learns_context_beyond_bigrams_and_probabilities_sum_to_one(spark):
    rng = random.Random(0)
    phrases = ["cat and dog", "sun and moon"]
    texts = [" ".join(rng.choices(phrases, k=200)) for _ in range(1_500)]
    path = queries.tokenizer_file(queries.WORD_TOKENIZER)
    model = fit_language_model(
        tokenize_corpus(documents(spark, list(enumerate(texts))), path)
    )

    eval_texts = ["cat and dog sun and moon " * 20, "cat and moon sun and dog " * 20]
    scores_df = model.score(
        tokenize_corpus(documents(spark, list(enumerate(eval_texts))), path)
    )
    original_score, swapped_score = (
        row.score for row in scores_df.orderBy("doc_id").collect()
    )
    assert original_score > swapped_score + 20

    vocab_ids = np.arange(len(model.slots))
    bigrams = np.column_stack([np.full(len(vocab_ids), 537), vocab_ids]).ravel()
    next_token_scores = model.token_scores(bigrams, np.full(len(vocab_ids), 2))[1::2]
    assert (10.0**next_token_scores).sum() == pytest.approx(1, abs=1e-4)


def test_learns_successor_and_embedding_per_token_in_large_vocabulary(spark):
    n = 2_000
    model = fit_language_model(make_corpus(spark, 6 * [list(range(n))], n + 50))

    next_ids = np.arange(1_400, 1_800)
    ids = np.column_stack([np.full(len(next_ids), 1_500), next_ids]).ravel()
    scores = model.token_scores(ids, np.full(len(next_ids), 2))[1::2]
    assert scores[next_ids == 1_501] > scores[next_ids != 1_501].max() + 1

    assert len(set(model.slots[:n])) == n
    embeddings = model.back_off.weights["embedding"]
    is_updated = (
        embeddings != attention.init_weights(len(embeddings), 1)["embedding"]
    ).any(axis=1)
    assert is_updated[model.slots[: n - 1]].all()


def test_scores_use_exact_bigram_counts_whether_broadcast_or_joined(spark):
    rng, vocab_size = random.Random(2), 70_000
    sampled_ids = rng.sample(range(vocab_size), 3_000)
    zipf_weights = [1 / rank for rank in range(1, 3_001)]
    sequences = [
        rng.choices(sampled_ids, zipf_weights, k=rng.choice([1, 17, 600]))
        for _ in range(60)
    ]
    model = fit_language_model(make_corpus(spark, sequences[:45], vocab_size))

    network = model.back_off
    classes = model.back_off.classes[model.slots]
    bigram_counts = Counter(
        bigram for ids in sequences[:45] for bigram in zip([None, *ids], ids)
    )
    next_class_counts = Counter(
        (prev, classes[token]) for prev, token in bigram_counts.elements()
    )
    token_counts = (
        np.bincount(
            [token for _, token in bigram_counts.elements()], minlength=vocab_size
        )
        + 1 / 32
    )
    in_class_prior = token_counts / np.bincount(classes, token_counts)[classes]

    def reference_score(ids: list[int]) -> float:
        inputs, targets, mask = network.windows(np.array(ids), np.array([len(ids)]))
        class_probs = attention.class_probabilities(
            network.weights, inputs, network.classes[targets]
        )
        token_probs = [
            (bigram_counts[prev, token] + 8 * in_class_prior[token])
            / (next_class_counts[prev, classes[token]] + 8)
            for prev, token in zip([None, *ids], ids)
        ]
        return np.log10(class_probs[mask] * token_probs).sum()

    assert model.pairs.count() == len(bigram_counts)
    for broadcast_bytes in (0, 3_000, 1 << 20):
        scores = model.score(
            make_corpus(spark, sequences, vocab_size), broadcast_bytes
        ).collect()
        actual = [row.score for row in sorted(scores)]
        assert actual == pytest.approx(list(map(reference_score, sequences)), rel=1e-6)


def test_model_fitted_on_empty_corpus_is_uniform(spark):
    model = fit_language_model(make_corpus(spark, [], 100))
    assert model.score(
        make_corpus(spark, [[3, 99, 0]], 100)
    ).first().score == pytest.approx(-6)


def test_row_adam_matches_independent_adam_per_row():
    rng = np.random.default_rng(3)
    table = rng.normal(size=(5, 4))
    expected = table.copy()
    optimiser = learning.RowAdam(table)
    reference_optimisers = [learning.Adam({"row": row}) for row in expected]
    for _ in range(20):
        rows = rng.choice(4, 2, replace=False)
        gradient = rng.normal(size=(2, 4))
        optimiser.step(rows, gradient, 0.1)
        for row, row_gradient in zip(rows, gradient):
            reference_optimisers[row].step({"row": row_gradient}, 0.1)
    assert table == pytest.approx(expected)


def test_windows_overlap_but_predict_each_token_once():
    doc_lengths = np.array([1, 16, 40])
    windows = attention.Windows.over(np.arange(57), doc_lengths, start=99)
    assert list(windows.targets[windows.is_real]) == list(range(57))
    assert list(windows.inputs[2]) == 9 * [99] + list(range(17, 32))
    assert list(windows.inputs[3]) == list(range(24, 48))


def test_attention_is_causal(weights):
    inputs = np.tile(np.arange(attention.WINDOW_TOKENS) % 9, (2, 1))
    inputs[1, attention.OVERLAP_TOKENS + 5] = 0
    original, perturbed = attention.class_probabilities(
        weights, inputs, np.zeros((2, attention.TARGET_TOKENS), int)
    )
    assert list(np.isclose(original, perturbed, rtol=1e-12, atol=0)) == 5 * [
        True
    ] + 11 * [False]


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(1)
    inputs = rng.integers(9, size=(3, 24))
    classes = rng.integers(4, size=(3, 16))
    mask = rng.random((3, 16)) < 0.8
    for name, gradient in attention.compute_gradients(
        weights, inputs, classes, mask
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        probs_plus, probs_minus = (
            attention.class_probabilities(weights | {name: perturbed}, inputs, classes)[
                mask
            ]
            for perturbed in (weights[name] + step, weights[name] - step)
        )
        assert np.log(probs_minus / probs_plus).sum() / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name
