"""Test the selection of earlier documents as candidate sources for a text. All texts are synthetic."""

import numpy as np

from fleetpulse.llm.holders import INITIAL_SOURCE_LIMIT, SourceCandidates, SeedIndex
from tests.builders import collect_sorted_rows
from tests.llm.corpus import generate_text, make_documents_df

RANGES_TYPE = "array<struct<start: int, end: int>>"


def test_only_documents_unresolved_by_initial_sources_get_remaining_candidates(spark):
    empty_df = spark.createDataFrame(
        [], f"doc_id long, removed {RANGES_TYPE}, copied {RANGES_TYPE}"
    )
    candidates = SourceCandidates(
        make_documents_df(spark, [generate_text(0, 60)] * 60).select("doc_id", "text"),
        empty_df,
        4,
        50,
        0.8,
    )
    initial_pairs = [
        (doc_id, source_id)
        for doc_id in range(60)
        for source_id in range(min(doc_id, INITIAL_SOURCE_LIMIT))
    ]
    assert (
        collect_sorted_rows(candidates.first(), "doc_id", "source_id") == initial_pairs
    )
    resolved_df = spark.createDataFrame(
        [(doc_id, [(0, 60)]) for doc_id in range(1, 59)],
        f"doc_id long, removed {RANGES_TYPE}",
    )
    assert collect_sorted_rows(
        candidates.others(resolved_df), "doc_id", "source_id"
    ) == [(59, source_id) for source_id in range(INITIAL_SOURCE_LIMIT, 59)]


def test_batch_prefilter_keeps_every_source_with_anchors():
    rng = np.random.default_rng(0)
    words = rng.integers(1, 500, 300, np.uint32)
    fragments = (
        words[start : start + rng.integers(4, 120)]
        for start in rng.integers(0, 290, 400)
    )
    sources = [
        np.where(rng.random(len(fragment)) < rng.random() / 2, 999, fragment)
        for fragment in fragments
    ]
    index = SeedIndex(words, 4)
    keep_mask = np.ones(len(words), bool)
    anchored_ids = {
        source_id
        for source_id, source in enumerate(sources)
        if index.anchors(source, keep_mask, 50)
    }
    candidate_ids = set(index.promising(sources, 50).tolist())
    assert (
        anchored_ids
        and anchored_ids <= candidate_ids
        and len(candidate_ids) < 1.1 * len(anchored_ids)
    )
