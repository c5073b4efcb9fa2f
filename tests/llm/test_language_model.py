"""Test GRU numerics against reference implementations, token counts and held-out likelihood."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    with_conflicting_columns,
    documents,
    lower,
    words,
)
from tests.support import collect_column, collect_records
from tickwright.llm import gru
from tickwright.llm.language_model import (
    LanguageModel,
    ModelSettings,
    score_documents,
    train_language_model,
)
from tickwright.llm.queries import language_model_scores

SMALL_MODEL_SETTINGS = ModelSettings(
    n_hidden=8, n_classes=4, class_size=4, n_lanes=8, n_listed_words=14
)
CLASS_OFFSETS = np.array([0, 1, 5, 12])


@pytest.fixture
def weights():
    rng = np.random.default_rng(4)
    initial_weights = gru.initialize_weights(np.ones(12), CLASS_OFFSETS, 5, 0)
    return {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in initial_weights.items()
    }


def reference_log_likelihood(weights, tokens):
    state, total = np.zeros(5), 0.0
    for previous, token in zip([gru.END_TOKEN_ID, *tokens], tokens):
        input_proj = (
            weights["embedding"][previous] @ weights["input"]
            + weights["gate_bias"][:, 0]
        )
        hidden_proj = state @ weights["recurrent"]
        update, reset, _ = 1 / (1 + np.exp(-input_proj - hidden_proj))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = sum(CLASS_OFFSETS <= token) - 1
        members = weights["members"][
            CLASS_OFFSETS[class_id] : CLASS_OFFSETS[class_id + 1]
        ]
        for matrix, index in (
            (weights["classes"], class_id),
            (members, token - CLASS_OFFSETS[class_id]),
        ):
            exp_logits = np.exp(matrix @ [*state, 1])
            total += math.log(exp_logits[index] / exp_logits.sum())
    return total


def test_batched_scoring_keeps_hidden_state_per_document(weights):
    rng = random.Random(5)
    docs = [
        [*rng.choices(range(1, 12), k=n), gru.END_TOKEN_ID]
        for n in (3, 0, 9000, 40, 3, 700)
    ]
    lengths = np.array(list(map(len, docs)))
    scores = gru.log_likelihoods(weights, CLASS_OFFSETS, np.concatenate(docs), lengths)
    assert scores == pytest.approx(
        [reference_log_likelihood(weights, doc) for doc in docs]
    )


def test_large_logits_do_not_overflow(weights):
    weights["members"] *= 100
    weights_fp32 = {n: w.astype(np.float32) for n, w in weights.items()}
    tokens = np.arange(12)[::-1]
    [score] = gru.log_likelihoods(weights_fp32, CLASS_OFFSETS, tokens, np.array([12]))
    assert score == pytest.approx(reference_log_likelihood(weights, tokens), rel=1e-4)


def test_frequent_tokens_get_small_classes():
    assert gru.build_frequency_classes(
        np.array([16.0, 4, 4, 1, 1, 1, 1]), 3
    ).tolist() == [0, 1, 3, 7]


def test_backpropagation_matches_finite_differences(weights):
    targets = np.array([[3, 7, 0, 11, 2, 0], [5, 5, 9, 0, 0, 0]])
    mask = np.array([[True] * 6, [True] * 4 + [False] * 2])
    inputs = np.roll(targets, 1, axis=1)
    grads, _ = gru.gradients(
        weights, CLASS_OFFSETS, inputs.T, targets.T, mask.T, np.zeros((5, 2))
    )

    def compute_loss(name, delta):
        perturbed = weights | {name: weights[name] + delta}
        return -gru.log_likelihoods(
            perturbed, CLASS_OFFSETS, targets[mask], np.array([3, 3, 4])
        ).sum()

    for name, values in weights.items():
        step = np.random.default_rng(6).normal(0, 1e-6, values.shape)
        central_diff = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (grads[name] * step).sum() == pytest.approx(central_diff, rel=1e-5)


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_text(
    spark, corpus, corpus_dir
):
    tokens = {doc["doc_id"]: [*words(lower(doc["text"])), None] for doc in corpus}
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(t for doc_id in tokens.keys() - held_out for t in tokens[doc_id])
    n_tokens = counts.total()
    scored = collect_by_id(language_model_scores(spark, corpus_dir))
    for doc_id, doc_tokens in tokens.items():
        row = scored[doc_id]
        expected = (
            doc_id in held_out,
            len(doc_tokens),
            sum(t in counts for t in doc_tokens),
            n_tokens,
        )
        assert (
            row["held_out"],
            row["n_tokens"],
            row["n_known"],
            row["train_tokens"],
        ) == expected
        baseline = sum(
            math.log10((counts[t] + 1) / (n_tokens + len(counts) + 1))
            for t in doc_tokens
        )
        assert row["base_score"] == pytest.approx(baseline, rel=1e-10)
        assert -math.inf < row["score"] < 0
    gain = sum(
        scored[doc_id]["score"] - scored[doc_id]["base_score"] for doc_id in held_out
    )
    assert gain > 0.1 * sum(len(tokens[doc_id]) for doc_id in held_out)


def test_schedule_adds_sequential_steps_for_larger_corpus_without_growing_replicas():
    settings = ModelSettings()
    sizes = [n * settings.replica_tokens for n in (0, 1, 100, 1_000_000)]
    assert [settings.schedule(n) for n in sizes] == [
        (3, 1),
        (3, 1),
        (10, 10),
        (1000, 1000),
    ]


def test_learns_dependency_spanning_several_words(spark):
    texts = ["if a b c then", "while a b c do"] * 15_000
    model = train_language_model(
        documents(spark, texts).coalesce(1), SMALL_MODEL_SETTINGS
    )
    eval_docs = documents(spark, ["if a b c then", "if a b c do"])
    correct_score, wrong_score = collect_column(
        score_documents(eval_docs, model), "score", "doc_id"
    )
    assert correct_score > math.log10(0.4) and wrong_score < correct_score - 1


def test_model_is_independent_of_row_order_and_partitioning(spark, corpus):
    settings = replace(SMALL_MODEL_SETTINGS, n_shares=2, replica_tokens=2000)
    rows = corpus[:150]
    baseline_model = train_language_model(documents(spark, rows).coalesce(1), settings)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    other_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    repartitioned_model = train_language_model(
        documents(other_session, rows[::-1]).repartition(5), settings
    )
    assert baseline_model.lexicon.n_tokens > 8 * settings.replica_tokens
    np.testing.assert_equal(repartitioned_model.weights, baseline_model.weights)


def test_save_and_load_preserve_scores(spark, corpus, tmp_path):
    model = train_language_model(
        documents(spark, corpus[:30]), replace(SMALL_MODEL_SETTINGS, n_shares=1)
    )
    model.save(str(tmp_path))
    eval_docs = documents(spark, corpus[-20:])
    loaded_model = LanguageModel.load(spark, str(tmp_path))
    scores = collect_column(score_documents(eval_docs, model), "score", "doc_id")
    assert collect_column(
        score_documents(eval_docs, loaded_model), "score", "doc_id"
    ) == pytest.approx(scores)


def test_counts_out_of_vocabulary_words_and_duplicate_rows_exactly(spark):
    rare_text = " ".join(f"é{n}" for n in range(40))
    rows = [
        {"doc_id": 1, "text": rare_text},
        {"doc_id": 1, "text": rare_text},
        {"text": "L" * 999},
        {},
    ]
    model = train_language_model(
        with_conflicting_columns(documents(spark, rows)), SMALL_MODEL_SETTINGS
    )
    assert model.lexicon.mass.sum() == 85 + 42 + 4
    eval_docs = documents(spark, [*rows, {"doc_id": 2, "text": "é39 unseen"}])
    scored = collect_records(
        score_documents(with_conflicting_columns(eval_docs), model), "n_tokens"
    )
    assert [row["n_known"] for row in scored] == [1, 2, 2, 41, 41]
    assert scored[2]["unigram_score"] == pytest.approx(math.log10(3 * 1 * 5 / 128**3))


def test_empty_training_set_yields_no_known_tokens(spark):
    model = train_language_model(documents(spark, []), SMALL_MODEL_SETTINGS)
    assert score_documents(documents(spark, []), model).count() == 0
    [row] = collect_records(score_documents(documents(spark, ["a b"]), model))
    assert (row["n_known"], row["unigram_score"], row["perplexity"]) == (
        0,
        0,
        pytest.approx(16),
    )
