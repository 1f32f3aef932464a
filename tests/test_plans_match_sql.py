"""Test that each analysis returns exactly the same result as its reference SQL query."""

import pytest
from fleetpulse.plans.hardware import display_latest_state
from fleetpulse.plans.quality import telemetry_quality_daily
from fleetpulse.plans.registry import unregistered_macs
from tests.builders import time_at, make_telemetry_row
from tests.comparison import assert_matches_sql, query_name


@pytest.mark.parametrize(
    "query",
    [telemetry_quality_daily, unregistered_macs, display_latest_state],
    ids=query_name,
)
def test_matches_sql_with_sequence_numbers_across_full_bigint_range(spark, land, query):
    sequence_numbers = [
        -(2**63),
        -65,
        -1,
        0,
        63,
        64,
        2**31,
        2**40,
        2**40 + 64,
        2**63 - 1,
    ]
    rows = [
        make_telemetry_row(time_at(0), seq=seq, cpu_percentual=float(index))
        for index, seq in enumerate(sequence_numbers)
    ]
    data_dir = land(raw_telemetry=rows + rows[::2])
    assert assert_matches_sql(query(spark, data_dir), query.__name__, data_dir) == 1
