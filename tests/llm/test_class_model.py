"""Test the class-based language model against reference counts, a known grammar and held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import queries
from fleetpulse.llm.class_model import (
    ClassModelSettings,
    score_with_class_model,
    smooth_witten_bell,
)
from fleetpulse.llm.exchange import count_class_bigrams, cluster_by_exchange
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
    reference_words,
)

SMALL_SETTINGS = ClassModelSettings(classes=5, core_words=20)


def generate_sentences(seed: int, count: int) -> str:
    """Generate synthetic text with a repeating article-noun-verb pattern."""
    rng = random.Random(seed)
    return " ".join(
        f"{word_class}{int(rng.expovariate(0.3))}"
        for _ in range(count)
        for word_class in ("art", "noun", "verb")
    )


def log_likelihood(bigrams: np.ndarray, assignments: np.ndarray) -> float:
    class_bigrams = count_class_bigrams(bigrams, assignments, 6)
    class_counts = class_bigrams.sum(axis=0)
    return (class_bigrams * np.log(class_bigrams.clip(1))).sum() - 2 * (
        class_counts * np.log(class_counts.clip(1))
    ).sum()


def test_exchange_clustering_reaches_local_optimum():
    word_ids = np.random.default_rng(0).zipf(1.3, 3_000) % 14
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (word_ids, np.roll(word_ids, -1)), 1)
    assignments = cluster_by_exchange(bigrams, classes=6, fixed=2)
    moves = [
        np.where(np.arange(14) == word, target, assignments)
        for word in range(2, 14)
        for target in range(2, 6)
    ]
    assert assignments[:2].tolist() == [0, 1] and assignments[2:].min() >= 2
    assert (
        max(log_likelihood(bigrams, move) for move in moves)
        <= log_likelihood(bigrams, assignments) + 1e-6
    )


def test_smoothed_transitions_are_positive_and_sum_to_one():
    probabilities = smooth_witten_bell(np.random.default_rng(0).poisson(0.2, (5, 5, 5)))
    assert probabilities.min() > 0 and probabilities.sum(axis=-1) == pytest.approx(
        np.ones((5, 5))
    )


def test_counts_and_base_scores_match_reference_for_any_broadcast_size(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000),
        *(generate_sentences(seed, 30) for seed in range(20)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*texts, texts[3], "lost"], [*range(len(texts)), 3, None]
        )
    )
    tokens = [[*reference_words(text), None] for text in texts]
    counts = Counter(
        token
        for doc_id, doc_tokens in enumerate(tokens)
        if doc_id % 4 != 2
        for token in doc_tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    scores = []
    for broadcast_words in (0, 25, 100_000):
        settings = SMALL_SETTINGS._replace(broadcast_words=broadcast_words)
        rows = (
            score_with_class_model(docs, docs.doc_id % 4 == 2, settings)
            .orderBy("doc_id")
            .collect()
        )
        for row, doc_tokens in zip(rows, tokens, strict=True):
            assert row[2:5] == (
                len(doc_tokens),
                sum(token in counts for token in doc_tokens),
                counts.total(),
            )
            assert row.base_score == pytest.approx(
                sum(
                    math.log10((counts[token] + 1) / smoothed_total)
                    for token in doc_tokens
                )
            )
        scores.append([row.score for row in rows])
    assert scores[0] == pytest.approx(scores[1]) and scores[0] == pytest.approx(
        scores[2]
    )


def test_held_out_text_scores_higher_than_its_reverse(spark):
    fluent_text = generate_sentences(99, 100)
    texts = [
        fluent_text,
        " ".join(reversed(fluent_text.split())),
        *(generate_sentences(seed, 100) for seed in range(30)),
    ]
    docs = make_documents_df(spark, texts)
    forward, backward = (
        score_with_class_model(docs, docs.doc_id < 2, SMALL_SETTINGS)
        .orderBy("doc_id")
        .take(2)
    )
    assert forward.base_score == pytest.approx(backward.base_score)
    assert (
        forward.score - forward.base_score > 0.85 * 300 * math.log10(3)
        and backward.score < backward.base_score
    )


def test_unigram_word_and_end_token_probabilities_sum_to_one(spark):
    training_text = generate_sentences(0, 200)
    eval_texts = ["", "unseen", *set(training_text.split())]
    docs = make_documents_df(spark, [training_text, *eval_texts])
    _, end_row, *word_rows = (
        score_with_class_model(docs, docs.doc_id > 0, SMALL_SETTINGS._replace(order=1))
        .orderBy("doc_id")
        .collect()
    )
    assert 10**end_row.score + sum(
        10 ** (row.score - end_row.score) for row in word_rows
    ) == pytest.approx(1)


def test_scores_are_finite_without_training_data_and_empty_for_empty_input(spark):
    docs = make_documents_df(spark, ["two words"])
    (row,) = score_with_class_model(docs, F.lit(True)).collect()
    assert row[2:6] == (3, 0, 0, 0) and -10 < row.score < 0
    assert score_with_class_model(docs.limit(0), F.lit(None)).collect() == []


def test_model_beats_unigram_baseline_on_held_out_sample_corpus(spark, medium_dir):
    held_out_df = queries.language_model_scores(spark, medium_dir).filter("held_out")
    assert (
        held_out_df.agg(
            F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
        ).first()[0]
        > 0.1
    )
