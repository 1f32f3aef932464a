"""Test spot signature fingerprints and near-duplicate detection against a pure Python reference."""

import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm.spot_signatures import (
    COMMON_WORDS,
    signature_fingerprint,
    jaccard_similarity,
    find_near_duplicates,
    compute_signatures,
)
from tests.builders import collect_sorted_rows
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)


def spots_of(text: str | None) -> frozenset:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    anchors = [pos for pos, word in enumerate(words) if word in COMMON_WORDS] or range(
        len(words)
    )
    chains = (
        [word for word in words[pos + 1 : pos + 40] if word not in COMMON_WORDS][:3]
        for pos in anchors
    )
    signatures = [(words[pos], *chain) for pos, chain in zip(anchors, chains)]
    return frozenset(signatures or ([text] if text else []))


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right) if left | right else 1.0


def test_signature_similarity_matches_reference_jaccard(spark):
    long_text = generate_text(0, 50_000)
    pairs = [
        *combinations([*EDGE_CASE_TEXTS, "?!", "the", "the of"], 2),
        (long_text, long_text + " the very end"),
    ]
    pairs += [
        (
            "Home News the cat sat on a red mat now",
            "Shop | the CAT, sat on a red mat now. Buy today",
        )
    ]
    left = compute_signatures(F.col("one"))
    right = compute_signatures(F.col("other"))
    metrics = (
        jaccard_similarity(left, right),
        signature_fingerprint(left) == signature_fingerprint(right),
        F.size(left),
    )
    result_df = spark.createDataFrame(pairs, "one string, other string").select(
        *metrics
    )
    signature_pairs = [tuple(map(spots_of, pair)) for pair in pairs]
    assert list(map(tuple, result_df.collect())) == [
        (jaccard(a, b), a == b, len(a)) for a, b in signature_pairs
    ]
    assert signature_pairs[-1][0] == signature_pairs[-1][
        1
    ] and "Python" not in get_physical_plan(result_df).replace("PythonRDD", "")


def test_chains_may_skip_content_words(spark):
    texts = "the p q r s", "the x q z s", "the p q r"
    signatures = [
        compute_signatures(F.lit(text), chain_length=2, distance=2) for text in texts
    ]
    assert tuple(
        spark.range(1)
        .select(signatures[0] == signatures[1], signatures[0] == signatures[2])
        .first()
    ) == (True, False)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, threshold):
    texts = [
        apply_random_edits(generate_text(size, size), edits, edits)
        for size in (12, 30, 75, 200)
        for edits in range(8)
    ]
    texts += EDGE_CASE_TEXTS
    canonical_ids = {
        spots_of(text): doc_id
        for doc_id, text in reversed(list(enumerate(texts)))
        if text
    }
    duplicates = [
        (doc_id, canonical_ids[spots_of(text)], 1.0)
        for doc_id, text in enumerate(texts)
        if text
    ]
    pairs = [
        (*sorted([canonical_ids[a], canonical_ids[b]], reverse=True), jaccard(a, b))
        for a, b in combinations(canonical_ids, 2)
    ]
    expected = sorted(
        pair
        for pair in duplicates + pairs
        if pair[0] != pair[1] and pair[2] >= threshold
    )
    docs_df = make_documents_df(
        spark, [*texts, texts[0], texts[0]], [*range(len(texts)), 0, None]
    )
    assert (
        collect_sorted_rows(
            find_near_duplicates(with_conflicting_columns(docs_df), threshold)
        )
        == expected
    )


def test_empty_input_returns_no_matches(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
