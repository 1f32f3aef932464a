"""Test partitioned and salted operators against brute-force results and check their physical plans."""

import itertools
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators.components import with_connected_components
from fleetpulse.operators.heartbeats import detect_outages, compute_uptime_intervals
from fleetpulse.operators.lookups import join_asof
from fleetpulse.operators.periods import Activity
from fleetpulse.operators.ranking import with_row_number, with_running_total
from fleetpulse.operators.readings import extract_readings
from fleetpulse.operators.sequences import (
    readings_to_spans,
    merge_nearby_spans,
    compute_state_runs,
    with_previous_row,
)
from fleetpulse.operators.spreading import spread_join
from fleetpulse.schemas import LONG, TIME, make_schema
from fleetpulse.sources import landed
from tests.builders import (
    time_at,
    make_telemetry_row,
    make_telemetry_rows,
    collect_sorted_rows,
)
from tests.comparison import get_physical_plan


@pytest.fixture(scope="module")
def history(spark):
    """Return (key, minute, value) rows around day boundaries, as a sorted list and as a DataFrame."""
    rng = random.Random(3)
    minutes = [time_at(minute, day) for day in (1, 2, 3, 9) for minute in range(-4, 4)]
    key_minutes = itertools.product(range(30), minutes)
    rows = [
        (key, minute, rng.choice([1, 1, 1, 2, None]))
        for key, minute in key_minutes
        if rng.random() < 0.5
    ]
    df = spark.createDataFrame(rows, "key long, minute_ts timestamp_ntz, value long")
    return rows, df.withColumn("report_date", F.col("minute_ts").cast("date"))


def test_previous_rows_are_found_across_days(history):
    rows, df = history
    lagged_rows = [
        (*row, previous[1:] if previous[0] == row[0] else None)
        for previous, row in zip([(None,), *rows], rows)
    ]
    columns = ("key", "minute_ts", "value", "previous")
    assert (
        collect_sorted_rows(with_previous_row(df, ["key"], ["value"]), *columns)
        == lagged_rows
    )
    value_increased = F.col("value") > F.col("previous.value")
    expected = [row for row in lagged_rows if row[2] == 2 and row[3] and row[3][1] == 1]
    assert (
        collect_sorted_rows(
            with_previous_row(df, ["key"], ["value"], where=value_increased), *columns
        )
        == expected
    )


def test_state_runs_continue_across_days(history):
    rows, df = history
    groups = [
        list(group)
        for _, group in itertools.groupby(rows, lambda row: (row[0], row[2]))
    ]
    result_df = compute_state_runs(readings_to_spans(df), ["key"], ["value"])
    assert collect_sorted_rows(
        result_df, "key", "first_minute", "value", "last_minute", "readings"
    ) == [(*group[0], group[-1][1], len(group)) for group in groups]


def test_nested_spans_do_not_split_enclosing_span(spark):
    spans = [
        (1, time_at(start), time_at(end), 1)
        for start, end in ((0, 50), (5, 6), (40, 41), (52, 53), (56, 56))
    ]
    df = spark.createDataFrame(
        spans, make_schema(key=LONG, first_minute=TIME, last_minute=TIME, readings=LONG)
    )
    assert collect_sorted_rows(merge_nearby_spans(df, ["key"], 2)) == [
        (1, time_at(0), time_at(53), 4),
        (1, time_at(56), time_at(56), 1),
    ]


def test_running_totals_and_row_numbers_continue_across_blocks(spark):
    rows = [
        (key, position // 7, position, position % 5 - 2)
        for key in (1, 2)
        for position in range(100)
    ]
    df = spark.createDataFrame(rows, "key long, block long, position long, value long")
    totals_df = with_running_total(
        df, "total", F.col("value"), ["key"], "block", ["position"]
    )
    expected_totals = list(itertools.accumulate(row[3] for row in rows[:100]))
    assert collect_sorted_rows(totals_df, "key", "position", "total") == [
        (key, *pair) for key in (1, 2) for pair in enumerate(expected_totals)
    ]
    sorted_positions = sorted(range(100), key=lambda position: (position % 5, position))
    ranked_df = with_row_number(df, "rank", ["key"], ["value", "position"])
    expected_ranks = [
        (key, *pair) for key in (1, 2) for pair in enumerate(sorted_positions, 1)
    ]
    assert collect_sorted_rows(ranked_df, "key", "rank", "position") == expected_ranks


def test_hot_key_joined_to_its_aggregate_uses_skew_join(spark, configure):
    configure(
        {
            "autoBroadcastJoinThreshold": -1,
            "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(20_000, numPartitions=4).withColumn(
        "key", F.least("id", F.lit(100))
    )
    joined_df = spread_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    result_df = joined_df.groupBy("key").agg(F.max("count"), F.max("id"))
    assert collect_sorted_rows(result_df) == [
        *((key, 1, key) for key in range(100)),
        (100, 19_900, 19_999),
    ]
    assert "skew=true" in get_physical_plan(result_df)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        (member, f"chain {index + step}")
        for index, member in enumerate(chain)
        for step in (0, 1)
    ]
    edges += [(member, "hub") for member in range(1000, 1500)]
    edges += [
        (rng.randrange(2000, 2200), f"tangle {rng.randrange(150)}") for _ in range(250)
    ]
    edges += [(3000, None), (3001, None)]
    components = {member: {member} for member, _ in edges}
    for shared_value in {shared_value for _, shared_value in edges if shared_value}:
        merged = set().union(
            *(components[member] for member, value in edges if value == shared_value)
        )
        components.update(dict.fromkeys(merged, merged))
    result_df = with_connected_components(
        spark.createDataFrame(edges, "member long, shared string"), "member", ["shared"]
    )
    assert collect_sorted_rows(result_df, "member", "group_id") == sorted(
        (member, min(components[member])) for member, _ in edges
    )


def test_asof_join_matches_latest_event_within_lookback_across_time_buckets(spark):
    events = [(1, time_at(minute)) for minute in (0, 4, 5, 19, 31)]
    left_rows = [
        (key, time_at(half_minutes / 2))
        for key in (1, 2)
        for half_minutes in range(-4, 80)
    ]
    result_df = join_asof(
        spark.createDataFrame(left_rows, "key long, moment timestamp_ntz"),
        "moment",
        spark.createDataFrame(events, "key long, minute timestamp_ntz"),
        "minute",
        ["key"],
        lookback_min=5,
    )

    def get_latest_event_time(key, as_of):
        window_start = as_of - timedelta(minutes=5)
        return max(
            (
                minute
                for event_key, minute in events
                if event_key == key and window_start <= minute <= as_of
            ),
            default=None,
        )

    assert collect_sorted_rows(result_df) == [
        (*row, get_latest_event_time(*row)) for row in left_rows
    ]


def test_two_minute_gap_is_not_an_outage(spark, land):
    telemetry_df = landed.read_telemetry(
        spark, land(raw_telemetry=make_telemetry_rows([0, 2, 5, 6, 1450]))
    )
    columns = ("started_at", "ended_at", "downtime_min")
    assert collect_sorted_rows(detect_outages(telemetry_df), *columns) == [
        (time_at(3), time_at(5), 2),
        (time_at(7), time_at(1450), 1443),
    ]
    assert collect_sorted_rows(
        detect_outages(telemetry_df, tolerance_min=3), *columns
    ) == [(time_at(7), time_at(1450), 1443)]


@pytest.mark.parametrize("broadcast_hours", [0, 100])
def test_duplicate_minute_across_zones_keeps_first_ingested_row(
    spark, land, monkeypatch, broadcast_hours
):
    monkeypatch.setattr(
        "fleetpulse.operators.heartbeats.BROADCAST_HOURS", broadcast_hours
    )
    rows = [
        *make_telemetry_rows([59], id_zona=2),
        *make_telemetry_rows(range(57, 63)),
        *make_telemetry_rows([60], id_zona=2),
    ]
    intervals_df = compute_uptime_intervals(
        landed.read_telemetry(spark, land(raw_telemetry=rows))
    )
    assert collect_sorted_rows(
        intervals_df, "id_zona", "first_minute", "last_minute", "readings"
    ) == [
        (1, time_at(57), time_at(58), 2),
        (1, time_at(60), time_at(62), 3),
        (2, time_at(59), time_at(59), 1),
    ]


def test_periods_end_at_as_of_time(spark, land):
    rows = [
        make_telemetry_row(time_at(minute, day))
        for day, minute in ((0, 29), (0, 30), (1, 29), (1, 30), (2, 30), (2, 31))
    ]
    activity = Activity(
        landed.read_reading_masks(spark, land(raw_telemetry=rows)),
        {"day": 1},
        as_of=time_at(30.5, day=2),
    )
    metric_columns = (
        "readings",
        "downtime_min",
        "previous_readings",
        "previous_downtime_min",
    )
    assert collect_sorted_rows(activity.totals(), *metric_columns) == [
        (2, 1439, 2, 1438)
    ]


def test_deduplicates_before_shuffle_and_prunes_unused_columns(spark, small_dir):
    plan = get_physical_plan(
        extract_readings(landed.read_telemetry(spark, small_dir)).select(
            "id_zona", "minute_ts"
        )
    )
    assert "row_number(), 1, Partial" in plan
    assert "IsNotNull(id_display)" in plan
    assert (
        "ReadSchema: struct<seq:bigint,data_hora:string,id_empresa:bigint,id_display:bigint,id_zona:bigint>"
        in plan
    )
