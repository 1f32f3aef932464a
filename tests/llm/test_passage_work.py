"""Test that passage removal skips work that cannot affect its result. All texts are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from fleetpulse.llm import chaining, records, words
from fleetpulse.llm.arrays import enumerate_lists, splitmix64
from fleetpulse.llm.chaining import Match, align_chain, chains
from fleetpulse.llm.holders import SeedIndex
from fleetpulse.llm.passages import (
    PassageRule,
    _find_qualifying_matches,
    remove_repeated_passages,
)
from fleetpulse.llm.tasks import numbers
from tests.builders import collect_sorted_rows
from tests.llm.corpus import generate_text, make_documents_df


def generate_similar_texts(rng: random.Random) -> tuple[list[int], list[int]]:
    """Generate word IDs with varying repetition, and a copy with random substitutions, insertions and deletions."""
    vocab_size, max_run_length = rng.choice([(3, 1), (6, 12), (500, 1), (500, 4)])
    text = [
        word
        for _ in range(90)
        for word in [rng.randrange(vocab_size)] * rng.randint(1, max_run_length)
    ]
    copy = list(text := text[: rng.randint(20, 90)])
    for _ in range(rng.randrange(len(text) // 4)):
        pos = rng.randrange(len(copy))
        copy[pos : pos + rng.randrange(4)] = rng.choices(
            range(2 * vocab_size), k=rng.randrange(4)
        )
    return text, copy


def test_checkpoints_do_not_store_one_row_per_shared_seed(spark, monkeypatch):
    row_counts = []
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_spy(df, *args):
        row_counts.append((checkpointed_df := original_checkpoint(df, *args)).count())
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_spy)
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, [generate_text(0, 2_000)] * 20)
    )
    assert (
        collect_sorted_rows(deduplicated_df, "removed_words")
        == [(0,)] + [(2_000,)] * 19
    )
    assert max(row_counts) <= 20


def test_anchor_extension_stops_early_between_unrelated_words():
    accesses = []

    class AccessTrackingList(list):
        def __getitem__(self, index):
            accesses.append(index)
            return super().__getitem__(index)

    anchor = Match(20, 24, 20, 24, 4)
    source = [word if 20 <= word < 24 else -1 for word in range(44)]
    assert list(align_chain([anchor], AccessTrackingList(range(44)), source)) == [
        anchor
    ]
    assert len(accesses) <= 4


def test_early_termination_does_not_shorten_extensions(monkeypatch):
    rng = random.Random(0)
    cases = [(*generate_similar_texts(rng), rng.randrange(20)) for _ in range(3_000)]

    def extend_anchors() -> list[Match]:
        return [
            next(align_chain([Match(pos, pos, pos, pos, 0)], text, copy))
            for text, copy, pos in cases
        ]

    early_exit_matches = extend_anchors()
    monkeypatch.setattr(chaining, "_may_resume", lambda *_: True)
    assert early_exit_matches == extend_anchors()


def test_repeated_word_runs_that_cannot_form_a_passage_are_not_chained():
    text = np.repeat([1, 2, 3], 18)
    source = np.repeat([1, 4, 2, 5, 3], 18)
    index = SeedIndex(text, 4)
    keep_mask = np.ones(len(text), bool)
    assert len(index.anchors(source, keep_mask, 50)) == 87
    assert index.anchors(source, keep_mask, 50, 0.8) == []


@pytest.mark.parametrize(
    "rule", [PassageRule(), PassageRule(30, 0.7), PassageRule(25, 1.0)]
)
def test_prefilter_keeps_every_source_with_a_qualifying_passage(rule):
    rng, outcomes = random.Random(1), set()
    for text, source in (generate_similar_texts(rng) for _ in range(1_000)):
        index = SeedIndex(np.array(text), 4)
        keep_mask = np.ones(len(text), bool)
        anchors = index.anchors(np.array(source), keep_mask, rule.min_words)
        filtered_anchors = index.anchors(
            np.array(source), keep_mask, rule.min_words, rule.min_identity
        )
        has_passage = any(
            match
            for chain in chains(anchors)
            for match in _find_qualifying_matches(chain, text, source, rule)
        )
        outcomes.add((has_passage, filtered_anchors == anchors))
    assert outcomes == {(True, True), (False, True), (False, False)}


@pytest.mark.parametrize("size", [0, 3, 4, 50])
@pytest.mark.parametrize("width", [1, 4, 8])
def test_rolling_hashes_match_ngram_hashes(size, width):
    hashes = splitmix64(np.arange(size))
    starts = np.arange(size - width + 1)
    assert (
        splitmix64(words.rolling_hash_sums(hashes, width)).tolist()
        == words.hash_ngrams(hashes, starts, starts + width).tolist()
    )


def test_shared_key_records_include_count_and_first_occurrence(spark):
    rng = np.random.default_rng(0)
    keys = rng.zipf(1.2, (200, 30))
    keys[:, :2] = -np.arange(200)[:, None]

    def produce(batch):
        row_indices, starts = enumerate_lists(np.full(len(batch), 30))
        ids = numbers(batch["doc_id"])[row_indices]
        return [keys[ids, starts], ids, starts]

    def consume(shared_records, bounds):
        assert shared_records[["doc_id", "start"]].tolist() == sorted(
            shared_records[["doc_id", "start"]].tolist()
        )
        columns = [
            shared_records[name]
            for name in ("doc_id", "start", "count", "source_id", "source_start")
        ]
        return [*columns, np.repeat(np.diff(bounds), np.diff(bounds))]

    positions_by_key = defaultdict(list)
    counts_by_doc = defaultdict(int)
    for pos, key in np.ndenumerate(keys):
        positions_by_key[key].append(pos)
    expected = [
        (*pos, len(positions), *positions[0])
        for positions in positions_by_key.values()
        if positions[0][0] < positions[-1][0]
        for pos in positions
    ]
    for doc_id, *_ in expected:
        counts_by_doc[doc_id] += 1
    docs = make_documents_df(spark, ["text"] * 200).repartition(5, "doc_id")
    schema = "doc_id long, start int, count long, source_id long, source_start int, size long"
    result_df = records.map_shared_records(docs, produce, consume, schema, keys.size)
    assert collect_sorted_rows(result_df) == sorted(
        (*row, counts_by_doc[row[0]]) for row in expected
    )
