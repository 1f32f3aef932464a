"""Test the alert threshold backtest. All test data is synthetic."""

from fleetpulse.plans.backtest import alert_limit_backtest
from tests.builders import time_at, make_telemetry_row, collect_sorted_rows
from tests.comparison import get_physical_plan


def test_overlapping_alerts_count_outage_once_without_collect_list(spark, land):
    cpu_readings = [(0, 45.0), (1, 55.0), (2, 48.0), (3, 101.0), (9, 0.0)]
    data_dir = land(
        raw_telemetry=[
            make_telemetry_row(time_at(minute), cpu_percentual=cpu)
            for minute, cpu in cpu_readings
        ]
    )
    result_df = alert_limit_backtest(spark, data_dir)
    expected = [
        (threshold, 1 + (48 <= threshold < 55), 1, 1) for threshold in range(1, 101)
    ]
    assert (
        collect_sorted_rows(
            result_df.filter("metric = 'cpu'"),
            "limit_value",
            "alerts",
            "outages",
            "warned_outages",
        )
        == expected
    )
    assert "collect_list" not in get_physical_plan(result_df)
