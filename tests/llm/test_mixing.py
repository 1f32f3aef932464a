"""Test that source mixing stays within one block of its targets at every slot."""

from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from fleetpulse.llm import mixing
from fleetpulse.llm.mixing import (
    compute_damped_targets,
    mix_sources,
    mix_to_targets,
    schedule_period,
)
from tests.builders import collect_sorted_rows
from tests.comparison import get_physical_plan
from tests.llm.corpus import with_conflicting_columns

DOC_SIZES_SCHEMA = "doc_id long, source string, n long"


def max_mixing_lag(schedule: list, weights: dict) -> Fraction:
    counts, max_lag = Counter(), Fraction(0)
    for num_slots, source in enumerate(schedule, start=1):
        counts[source] += 1
        expected = {
            name: Fraction(num_slots * weight, sum(weights.values()))
            for name, weight in weights.items()
        }
        max_lag = max(
            max_lag, *(abs(counts[name] - expected[name]) for name in weights)
        )
    return max_lag


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), max_size=8))
def test_schedule_stays_within_one_block_of_shares(shares):
    source_by_slot = {
        slot: source
        for source, slots in enumerate(schedule_period(shares))
        for slot in slots
    }
    assert (
        max_mixing_lag(
            [source_by_slot[slot] for slot in range(sum(shares))],
            dict(enumerate(shares)),
        )
        < 1
    )


def test_documents_are_interleaved_between_release_and_deadline(spark):
    weights = {"books": 7, "code": 1, "web": 3, None: 1}
    source = F.lit(["books"] * 7 + ["code", "web", "web", "web", "unnamed"])[
        (F.col("id") % 12).cast("int")
    ]
    docs = with_conflicting_columns(
        spark.range(600).select(F.col("id").alias("doc_id"), source.alias("source"))
    )
    mixed_df = mix_sources(docs, weights, F.lit(1), block_size=1)
    rows = mixed_df.orderBy("slot").collect()
    assert (
        [row.slot for row in rows]
        == sorted(row.doc_id for row in rows)
        == list(range(600))
    )
    assert all(
        row.release <= row.slot < row.deadline and row.size == "extra" for row in rows
    )
    assert (
        max_mixing_lag(
            [row.source if row.source in weights else None for row in rows], weights
        )
        < 1
    )
    assert [
        keyword
        for keyword in ("Python", "Arrow", "SinglePartition")
        if keyword in get_physical_plan(mixed_df)
    ] == []


def test_row_offsets_are_contiguous_and_independent_of_partitioning(spark, configure):
    rows = [(doc_id, "web", doc_id * 7 % 50) for doc_id in range(200)]
    rows += [(None, "web", None), (3, "web", 21), (200, "web", 10**9)]
    docs = spark.createDataFrame(rows, DOC_SIZES_SCHEMA)
    placements = collect_sorted_rows(
        mix_sources(docs, {"web": 0.3}, F.col("n"), 100),
        "block",
        "block_offset",
        "n",
        "doc_id",
    )
    starts = [100 * block + offset for block, offset, *_ in placements]
    assert len(placements) == len(rows) and starts[0] == 0
    assert [next_start - start for start, next_start in zip(starts, starts[1:])] == [
        row[2] or 1 for row in placements[:-1]
    ]
    configure({"shuffle.partitions": 17})
    repartitioned_df = mix_sources(docs.repartition(5), {"web": 0.3}, F.col("n"), 100)
    assert (
        collect_sorted_rows(repartitioned_df, "block", "block_offset", "n", "doc_id")
        == placements
    )


def test_unweighted_sources_get_no_slots_and_exhausted_sources_leave_gaps(spark):
    docs = spark.createDataFrame(
        [(0, "a", 1), (1, "a", 1), (2, "off", 1), (3, None, 1), (4, "other", 1)],
        DOC_SIZES_SCHEMA,
    )
    actual = collect_sorted_rows(
        mix_sources(docs, {"a": 0.5, "dry": 0.5, "off": 0}, F.col("n"), 1),
        "source",
        "slot",
    )
    assert actual == [(None, None), ("a", 0), ("a", 2), ("off", None), ("other", None)]
    assert mix_sources(docs.limit(0), {}, F.col("n")).collect() == []
    assert (
        mix_to_targets(
            docs.limit(0), compute_damped_targets(docs.limit(0), F.col("n")), F.col("n")
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs, {"a": -1}, F.col("n"))


def test_only_oversized_sources_are_damped(spark):
    docs = spark.createDataFrame(
        [(0, "web", 1_000), (1, "books", 150), (2, "code", 30), (3, None, 20)],
        DOC_SIZES_SCHEMA,
    )
    targets = dict(compute_damped_targets(docs, F.col("n"), block_size=10).collect())
    assert targets == {"web": 55, "books": 15, "code": 3, None: 2}


def test_large_null_source_is_damped_without_affecting_small_sources(spark):
    source = F.when(F.col("id") < 4_000, (F.col("id") % 2_000).cast("string"))
    docs = spark.range(6_000).select(
        "id", source, F.repeat(F.lit("x"), mixing.BLOCK_SIZE)
    )
    mixed_df = corpus_pipeline.mix_to_target_weights(
        spark, docs.toDF("doc_id", "source", "text"), ""
    )
    source_counts = dict(mixed_df.groupBy("source").count().collect())
    assert (source_counts.pop(None), sum(source_counts.values())) == (78, 4_000)


def test_hundreds_of_sources_each_stay_within_one_block_of_target(spark):
    weights = {None: 90, "": 7} | {f"site{i}": 1 + i % 3 for i in range(270)}
    sources = [
        source for source, blocks in weights.items() for _ in range(2 * blocks)
    ] + ["unlisted"]
    docs = with_conflicting_columns(
        spark.createDataFrame(
            pa.table({"doc_id": range(len(sources)), "source": sources})
        )
    )
    targets_df = spark.createDataFrame(
        pa.table({"source": list(weights), "blocks": list(weights.values())})
    )
    mixed_df = mix_to_targets(docs, targets_df, F.lit(1), block_size=1)
    num_slots = sum(weights.values())
    unlisted, *rows = mixed_df.orderBy("slot").collect()
    assert (unlisted.source, unlisted.slot, unlisted.selected) == (
        "unlisted",
        None,
        False,
    )
    assert [(row.slot, row.selected) for row in rows] == [
        (slot, slot < num_slots) for slot in range(2 * num_slots)
    ]
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert all(row.target_weight == weights[row.source] / num_slots for row in rows)
    assert max_mixing_lag([row.source for row in rows[:num_slots]], weights) < 1
    assert [
        keyword
        for keyword in ("Python", "Arrow", "SinglePartition")
        if keyword in get_physical_plan(mixed_df)
    ] == []


def test_long_tail_of_small_sources_is_not_damped_as_one_large_source(spark):
    docs = spark.range(2_000).select(
        F.col("id").alias("doc_id"), F.col("id").cast("string").alias("source")
    )
    assert (
        sum(
            row.blocks
            for row in compute_damped_targets(docs, F.lit(1), block_size=1).collect()
        )
        == 2_000
    )


def test_multi_period_schedule_meets_targets_and_fully_retains_small_sources(spark):
    source = (
        F.when(F.col("id") < 11, "rare")
        .when(F.col("id") < 30_018, "books")
        .otherwise("web")
    )
    docs = spark.range(100_003).select(
        F.col("id").alias("doc_id"), source.alias("source")
    )
    targets_df = compute_damped_targets(docs, F.lit(1), block_size=1)
    targets = dict(targets_df.collect())
    num_slots = sum(targets.values())
    selected_df = mix_to_targets(docs, targets_df, F.lit(1), block_size=1).filter(
        F.col("slot") < num_slots
    )
    lag_before, lag_after = (
        F.abs(F.col("block") + step - (F.col("slot") + step) * F.col("target_weight"))
        for step in (0, 1)
    )
    summary_df = selected_df.groupBy("source", "target_weight").agg(
        F.count("*"), F.max(F.greatest(lag_before, lag_after)) < 1
    )
    expected_counts = {"books": 30_007, "rare": 11, "web": targets["web"]}
    assert num_slots > 5 * mixing.MAX_PERIOD
    assert collect_sorted_rows(summary_df) == [
        (name, pytest.approx(targets[name] / num_slots), n, True)
        for name, n in expected_counts.items()
    ]


@pytest.mark.parametrize(
    ("weights", "shares"),
    [
        ([0.5, 0.25, 0], [2, 1, 0]),
        ([3 * 10**9, 4 * 10**9], [3, 4]),
        ([1, 1e-9], [10_000, 1]),
        ([0], [0]),
        ([], []),
    ],
)
def test_simple_weight_ratios_convert_to_exact_shares(weights, shares):
    assert mixing._shares(weights) == shares
