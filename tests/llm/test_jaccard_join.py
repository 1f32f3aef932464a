"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.llm.jaccard_join import JaccardJoin
from fleetpulse.llm.jaccard_tiles import (
    BAND_MASK,
    SimilarityThreshold,
    generate_tile_keys,
)
from fleetpulse.llm.words import build_shingle_sets
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    reference_components,
    make_documents_df,
    with_conflicting_columns,
    reference_words,
)


def reference_shingles(text: str | None, width: int) -> frozenset:
    words = reference_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    sets: list[frozenset], threshold_percent: int
) -> list[tuple[int, int, float]]:
    sizes = (
        (b, a, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    return sorted(
        (b, a, overlap / union)
        for b, a, overlap, union in sizes
        if overlap and 100 * overlap >= threshold_percent * union
    )


def generate_varied_texts() -> list[str | None]:
    """Generate near-duplicates around thresholds and size band boundaries, a chain of cumulative edits and boilerplate."""
    texts = [
        apply_random_edits(generate_text(size, size), num_edits, num_edits)
        for size in (9, 33, 66, 130, 515)
        for num_edits in (0, *range(9))
    ]
    texts += [generate_text(1, size) for size in range(1, 40)]
    texts += [
        f"{generate_text(2, 90)} {generate_text(seed, seed % 20)}" for seed in range(50)
    ]
    texts += [
        generate_text(3, 12_000),
        apply_random_edits(generate_text(3, 12_000), 100),
        generate_text(4, 150),
    ]
    for step in range(25):
        texts.append(apply_random_edits(texts[-1], 2, step))
    random.Random(0).shuffle(texts)
    return texts + EDGE_CASE_TEXTS


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(0, 10**6),
    st.integers(4, 140),
    st.integers(0, 3),
    st.sampled_from([30, 50, 80, 90, 100]),
)
def test_similar_sets_share_required_key_count_in_at_least_one_band(
    seed, size, num_edits, threshold_percent
):
    texts = [
        generate_text(seed, size),
        apply_random_edits(generate_text(seed, size), num_edits, seed),
    ]
    keys, required_counts = ({}, {}), {}
    for batch in generate_tile_keys(
        *build_shingle_sets(pa.array(texts), 2), threshold_percent
    ):
        for key, doc_index, count in zip(*batch):
            keys[doc_index].setdefault(key & BAND_MASK, set()).add(key)
            required_counts[key & BAND_MASK] = max(
                required_counts.get(key & BAND_MASK, 0), count
            )
    if brute_force_similar_pairs(
        [reference_shingles(text, 2) for text in texts], threshold_percent
    ):
        assert any(
            len(band_keys & keys[1].get(band, set())) >= required_counts[band]
            for band, band_keys in keys[0].items()
        )


@pytest.mark.parametrize(
    ("similarity", "block_size"),
    [
        (SimilarityThreshold(3, 90), 1_024),
        (SimilarityThreshold(5, 80), 4),
        (SimilarityThreshold(1, 40), 16),
    ],
)
def test_links_and_classes_match_brute_force(spark, similarity, block_size):
    texts = generate_varied_texts()
    shingle_sets = [reference_shingles(text, similarity.width) for text in texts]
    links = brute_force_similar_pairs(shingle_sets, similarity.percent)
    component_ids = reference_components(
        range(len(texts)), [link[:2] for link in links]
    )
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    docs = make_documents_df(
        spark, [*texts, texts[0], texts[1]], [*range(len(texts)), 0, None]
    )
    join = JaccardJoin(with_conflicting_columns(docs), similarity, block_size)
    assert collect_sorted_rows(join.classes()) == [
        (doc_id, len(shingles), component_ids[doc_id], canonical_ids[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert collect_sorted_rows(join.links()) == [
        link for link in links if {*link[:2]} <= {*canonical_ids}
    ]


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    candidate_counts = []
    original_verified = JaccardJoin._verified

    def verified_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verified(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", verified_spy)
    docs = make_documents_df(
        spark,
        [apply_random_edits(generate_text(0, 200), 1, seed) for seed in range(1_500)]
        + [generate_text(0, 200)] * 1_500,
    )
    assert collect_sorted_rows(
        JaccardJoin(docs, block_size=200).classes().groupBy("component_id").count()
    ) == [(0, 3_000)]
    assert sum(candidate_counts) < 5 * 1_500


@pytest.mark.parametrize("texts", [[], [None, "", "alone"]])
def test_documents_without_similar_pairs_form_singleton_components(spark, texts):
    classes_df = JaccardJoin(make_documents_df(spark, texts)).classes()
    assert collect_sorted_rows(classes_df, "doc_id", "component_id") == [
        (doc_id, doc_id) for doc_id in range(len(texts))
    ]
