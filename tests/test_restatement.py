"""Test merging of late-arriving readings. All test data is synthetic."""

from pathlib import Path

from fleetpulse.jobs.restatement import select_candidate_readings, merge_readings
from fleetpulse.sources import landed
from tests.builders import time_at, make_telemetry_rows, collect_sorted_rows


def test_merge_reads_only_company_day_partitions_with_late_rows(spark, land, out):
    def run_merge(rows: list[dict]) -> None:
        merge_readings(
            select_candidate_readings(
                landed.read_telemetry(spark, land(raw_telemetry=rows))
            ),
            out,
        )

    run_merge(make_telemetry_rows([0]) + make_telemetry_rows([0], 2, id_empresa=2))
    # Deliberately corrupt this file so that any attempt to read it fails.
    next(Path(out).glob("*/id_empresa=2/part-*")).write_text("damaged")
    run_merge(make_telemetry_rows([5], received_at=time_at(0, day=2)))
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/*/id_empresa=1"), "minute_ts", "late"
    ) == [(time_at(0), False), (time_at(5), True)]
