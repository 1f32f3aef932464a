"""Test the JSON that report jobs publish and the state they persist between runs."""

import json
from datetime import date
from functools import reduce
from pathlib import Path

import pytest

from fleetpulse.jobs import row_uptime
from tests.builders import (
    time_at,
    make_telemetry_rows,
    document,
    read_published_documents,
)

DAY_1, DAY_2 = date(2026, 1, 1), date(2026, 1, 2)


def test_row_uptime_publishes_one_report_per_period(spark, land, out):
    row_uptime.row_uptime_report(
        spark, land(raw_telemetry=make_telemetry_rows([1438, 1439, 1440, 1444])), out
    )
    reports = {
        report["periodo"]: report for report in read_published_documents(out).values()
    }
    assert reports.keys() == {"semanal", "quinzenal", "mensal"}
    expected_chart = {
        "labels": ["2026-01-01", "2026-01-02"],
        "real": [100, -50],
        "projecao": [-200, -350, -500, -650],
    }
    assert reports["semanal"]["disponibilidade"] == expected_chart
    assert reports["semanal"]["kpis"]["uptime"] == {
        "atual": 25,
        "meta": 99,
        "anterior": 0,
    }
    assert reports["semanal"]["zonas"][0]["displays"] == {
        "afetados": 1,
        "total": 1,
        "percentual": 100,
    }
