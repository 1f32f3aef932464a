"""Test chaining and alignment against quadratic references, and passage removal against a brute-force window lookup."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.llm.chaining import (
    MATCH_POINTS,
    Match,
    compute_chain_scores,
    chains,
    lcs_length,
)
from fleetpulse.llm.passages import remove_repeated_passages
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
    reference_words,
)

ANCHORS = st.lists(
    st.tuples(st.integers(0, 90), st.integers(0, 90), st.integers(1, 9)), max_size=25
)


def collect_deduplicated_docs(spark, texts: list[str | None]) -> list:
    return (
        remove_repeated_passages(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )


@settings(deadline=None, database=None)
@given(ANCHORS)
def test_chain_scores_match_quadratic_reference(anchor_specs):
    anchors = sorted(
        Match(start, start + size, source_start, source_start + size, size)
        for start, source_start, size in anchor_specs
    )
    expected = []
    for anchor in anchors:
        gaps = (
            (anchor.start - prev.end, anchor.source_start - prev.source_end)
            for prev in anchors
        )
        predecessor_scores = [
            score - sum(gap) for score, gap in zip(expected, gaps) if min(gap) >= 0
        ]
        expected.append(MATCH_POINTS * anchor.equal + max([0, *predecessor_scores]))
    assert compute_chain_scores(anchors)[0] == expected
    assert sorted(anchor for chain in chains(anchors) for anchor in chain) == anchors


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 3)))
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for j, right_word in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_word == right_word
                else max(row[-1], prev_row[j + 1])
            )
    assert lcs_length(left, right) == row[-1]


def test_earliest_document_keeps_passage_and_other_text_is_unchanged(spark):
    passage = generate_text(0, 50)
    short_passage = generate_text(1, 49)
    texts = [
        f"first {passage} end {short_passage}",
        f"Café  au\tlait {passage.upper()} \n 日本 ok",
        f"x {short_passage} y",
        passage,
    ]
    texts += [f"{generate_text(2, 80)} {generate_text(2, 80)}", *EDGE_CASE_TEXTS]
    rows = collect_deduplicated_docs(spark, texts)
    assert [row.text for row in rows] == [
        texts[0],
        "Café  au\tlait\n日本 ok",
        texts[2],
        "",
        *texts[4:],
    ]
    assert rows[1].removed_words == 50 and list(map(tuple, rows[1].passages)) == [
        (3, 53, 0, 1, 1.0)
    ]


def test_edited_passage_is_fully_aligned_and_inserted_text_is_preserved(spark):
    words = generate_text(0, 240).split()
    insertion = generate_text(9, 30)
    edited_text = " ".join(
        "changed" if pos % 25 == 7 else word
        for pos, word in enumerate(words)
        if pos != 100
    )
    text_with_insertion = " ".join([*words[:120], insertion, *words[120:]])
    _, edited_row, insertion_row = collect_deduplicated_docs(
        spark, [" ".join(words), f"before {edited_text} after", text_with_insertion]
    )
    assert edited_row.text == "before\nafter" and [
        passage.identity for passage in edited_row.passages
    ] == [229 / 240]
    assert insertion_row.text == insertion


def test_finds_all_exact_repeats_when_earlier_documents_contain_fragments(spark):
    rng = random.Random(0)
    pool = generate_text(0, 900).split()
    texts = [" ".join(pool[start : start + 45]) for start in range(0, 900, 15)]
    for seed in range(1, 60):
        starts = (rng.randrange(850) for _ in range(2))
        excerpts = (
            " ".join(pool[start : start + rng.randint(45, 70)]) for start in starts
        )
        texts.append(f" {generate_text(seed, 40)} ".join(excerpts))
    texts += [
        "again " * 300,
        "lead " + "again " * 700,
        generate_text(70, 7) * 40,
        generate_text(70, 7) * 90,
    ]
    texts += [
        generate_text(71, 40_000),
        apply_random_edits(generate_text(71, 40_000), 300),
    ]
    seen = set()
    for text, row in zip(texts, collect_deduplicated_docs(spark, texts), strict=True):
        words = reference_words(text)
        windows = [
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        ]
        repeated = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(50)
        }
        removed = {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        assert repeated == removed or (repeated < removed and text is texts[-1])
        assert reference_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        seen.update(windows)


def replace_words(words: list[str], positions: range) -> str:
    """Join ``words`` into a text, replacing those at ``positions`` with placeholders."""
    return " ".join(
        f"changed{pos}" if pos in positions else word for pos, word in enumerate(words)
    )


@pytest.mark.parametrize("copies", [1, 30])
def test_finds_edited_copy_when_earlier_documents_contain_fragments(spark, copies):
    pool = generate_text(0, 900).split()
    fragments = [
        " ".join(pool[start : start + 45]) for start in range(0, 900, 15)
    ] * copies
    *other_rows, copy_row = collect_deduplicated_docs(
        spark, [*fragments, " ".join(pool), replace_words(pool, range(10, 900, 40))]
    )
    assert list(map(tuple, copy_row.passages)) == [
        (0, 900, len(fragments), 0, 877 / 900)
    ]
    assert copy_row.text == "" and not any(row.removed_words for row in other_rows)


def test_finds_passages_down_to_min_identity(spark):
    steps = [4, 5, 6, 8, 10]
    originals = [generate_text(step, 7 * step + 39).split() for step in steps]
    copies = [
        replace_words(words, range(4, len(words) - 4, step))
        for step, words in zip(steps, originals)
    ]
    rows = collect_deduplicated_docs(spark, [*map(" ".join, originals), *copies])
    assert [row.removed_words for row in rows] == [0] * 6 + [
        len(words) for words in originals[1:]
    ]


def test_finds_high_identity_passage_within_low_identity_match(spark):
    words = generate_text(0, 304).split()
    low_identity_words = [
        word if pos % 8 < 4 else "other" for pos, word in enumerate(words[60:])
    ]
    _, copy_row = collect_deduplicated_docs(
        spark,
        [
            " ".join(words),
            " ".join([replace_words(words[:60], range(5, 56, 7)), *low_identity_words]),
        ],
    )
    assert 60 <= copy_row.removed_words < 100 and all(
        passage.identity >= 0.8 for passage in copy_row.passages
    )


def test_high_frequency_passage_is_kept_exactly_once(spark):
    texts = [
        f"{generate_text(seed, 30)} {seed} {generate_text(0, 60) if seed % 3 == 0 else ''}"
        for seed in range(1, 1_501)
    ]
    counts_df = (
        remove_repeated_passages(make_documents_df(spark, texts))
        .groupBy("removed_words", "passages.source_id")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [(0, [], 1_001), (60, [2], 499)]


@pytest.mark.parametrize(
    ("ids", "expected"),
    [([], []), ([None, 4, 4, 9], [(4, 0, "extra"), (9, 60, "extra")])],
)
def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(
    spark, ids, expected
):
    docs = with_conflicting_columns(
        make_documents_df(spark, [generate_text(0, 60)] * len(ids), ids)
    )
    assert (
        collect_sorted_rows(
            remove_repeated_passages(docs), "doc_id", "removed_words", "row"
        )
        == expected
    )
