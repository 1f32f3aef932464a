"""Test the byte-level quality classifier against numerical gradients and held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import queries, tables
from fleetpulse.llm.byte_network import PADDING_ID, STRIDE, ByteNetwork, chunk_texts
from fleetpulse.llm.quality import fit_quality_model, quality_score
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def shouted(text: str) -> str:
    """Create synthetic low-quality text by uppercasing it and adding exclamation marks."""
    return text.upper().replace(" ", "!! ")


def test_chunks_overlap_and_cover_every_byte():
    texts = [*EDGE_CASE_TEXTS, "x" * STRIDE, "y" * (STRIDE + 1)]
    byte_ids, weights, offsets = chunk_texts(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        text_bytes = byte_ids[start:end, :STRIDE].ravel()
        assert (
            bytes(text_bytes[text_bytes != PADDING_ID].tolist())
            == (text or "").encode()
        )
        assert (
            byte_ids[start : end - 1, STRIDE:]
            == byte_ids[start + 1 : end, : byte_ids.shape[1] - STRIDE]
        ).all()
        assert weights[start:end].sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(0, 0.3, param.shape) for param in ByteNetwork.untrained(0.5, rng))
    )
    chunks = chunk_texts(
        pa.array([generate_text(0, 80), "", shouted(generate_text(1, 30))])
    )
    targets = np.array([1, 1, 0])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        probs = network._replace(
            **{name: getattr(network, name) + delta}
        ).probabilities(chunks)
        return -np.log(np.where(targets, probs, 1 - probs)).mean()

    for name, grad in network.gradient(chunks, targets)._asdict().items():
        step = rng.normal(0, 1e-7, grad.shape)
        assert compute_loss(name, step) - compute_loss(name, -step) == pytest.approx(
            2 * (grad * step).sum(), rel=1e-3, abs=0
        ), name


def test_predicts_held_out_labels_on_sample_corpus(spark, medium_dir):
    held_out_df = queries.quality_scores(spark, medium_dir).filter("held_out")
    scored_df = held_out_df.join(tables.read_labels(spark, medium_dir), "doc_id")
    recall = dict(
        scored_df.groupBy("quality")
        .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
        .collect()
    )
    assert recall[1] >= 0.98 and recall[0] >= 0.9


def test_texts_are_scored_in_full_and_independently(spark):
    clean_texts = [generate_text(seed, 60) for seed in range(40)]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(80)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    train_df = make_documents_df(spark, clean_texts + list(map(shouted, clean_texts)))
    network = fit_quality_model(
        with_conflicting_columns(train_df),
        with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA)),
        60,
        steps=60,
    )
    texts = [
        generate_text(99, 5_000),
        generate_text(99, 5_000) + shouted(generate_text(98, 150_000)),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_documents_df(spark, texts)
    scores = [
        score
        for _, score in collect_sorted_rows(
            docs_df.select("doc_id", quality_score(docs_df.text, network))
        )
    ]
    assert scores[0] > 0.9 and scores[1] < 0.1 and scores[2] == scores[3]
    unbatched_scores = [
        network.probabilities(chunk_texts(pa.array([text or ""])))[0] for text in texts
    ]
    assert scores == pytest.approx(unbatched_scores, 1e-5)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0), (1, 0)], 0.25)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = make_documents_df(spark, ["a", None, "b"])
    score_col = quality_score(
        docs_df.text,
        fit_quality_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)),
    )
    assert [
        actual for (actual,) in docs_df.select(score_col).collect()
    ] == pytest.approx([score] * 3)
    assert docs_df.limit(0).select(score_col).collect() == []
