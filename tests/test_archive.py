"""Test that archiving changes where rows are stored without changing query results. All test data is synthetic."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from fleetpulse.jobs import archive
from fleetpulse.jobs.archive import archive_closed_months, trusted_layer_archive
from tests.builders import make_telemetry_rows, list_data_files, collect_sorted_rows

JANUARY = date(2026, 1, 1)


def make_january_rows() -> list[dict]:
    """Build rows for three (company, date) partitions, including one exact duplicate."""
    rows = (
        make_telemetry_rows([0, 1])
        + make_telemetry_rows([5], 2, id_empresa=2)
        + make_telemetry_rows([7], day=30)
    )
    return rows + rows[:1]


def test_archiving_is_idempotent(spark, land, out):
    data_dir = land(
        raw_telemetry=make_january_rows() + make_telemetry_rows([0], day=40)
    )
    first_result = collect_sorted_rows(trusted_layer_archive(spark, data_dir, out))
    files = list_data_files(out)
    assert (
        collect_sorted_rows(trusted_layer_archive(spark, data_dir, out)) == first_result
        and list_data_files(out) == files
    )
    assert [row[3:6] for row in first_result] == [
        ("archive", 3, 2),
        ("archive", 1, 1),
        ("live", 1, 1),
        ("archive", 1, 1),
    ]


def test_spark_does_not_list_live_files_for_archiving_or_inventory(
    spark, land, out, scanned_paths
):
    inventory_df = trusted_layer_archive(
        spark,
        land(raw_telemetry=make_january_rows() + make_telemetry_rows([0], day=40)),
        out,
    )
    assert collect_sorted_rows(inventory_df, "store") == [("archive",)] * 3 + [
        ("live",)
    ]
    assert [path for path in scanned_paths if "/trusted/" in path] == []
