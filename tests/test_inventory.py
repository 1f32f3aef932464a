"""The fleet inventory sorts only its latest readings. All test data is synthetic."""

from pyspark.sql.classic.dataframe import DataFrame

from fleetpulse.operators import spreading
from fleetpulse.plans.hardware import display_latest_state
from tests.builders import time_at, make_telemetry_rows, collect_sorted_rows
from tests.comparison import get_physical_plan


def test_latest_state_avoids_sort_aggregate_and_is_correct_with_saturated_filter(
    spark, land, monkeypatch
):
    plans = []
    original_checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    monkeypatch.setattr(spreading, "FILTER_MASKS", 1)
    rows = [
        row
        for display_id in range(99)
        for row in make_telemetry_rows([70, 3], display_id)
        + make_telemetry_rows([70], display_id, ip="later")
    ]
    result_df = display_latest_state(spark, land(raw_telemetry=rows))
    assert (
        collect_sorted_rows(result_df, "minute_ts", "ip", "readings", "first_minute")
        == [(time_at(70), "192.0.2.1", 2, time_at(3))] * 99
    )
    assert not any(
        "SortAggregate" in plan for plan in [*plans, get_physical_plan(result_df)]
    )
