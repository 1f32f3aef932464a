"""Test that incremental runs and reruns match a full run on the latest input. All test data is synthetic."""

from datetime import date
from pathlib import Path

from fleetpulse.jobs import tickets, upload_dashboards
from fleetpulse.jobs.publishing import Publisher
from fleetpulse.sources import landed
from tests.builders import (
    time_at,
    make_telemetry_rows,
    make_issue,
    make_page,
    read_published_documents,
    make_registry_entry,
    collect_sorted_rows,
    make_ticket,
    make_upload,
)

DAY_1, DAY_2, DAY_3 = (date(2026, 1, day) for day in (1, 2, 3))


def test_changed_uploads_overwrite_all_output_for_their_date(spark, land, out):
    def make_csv_upload(
        kind: str, name: str, column: str, company_id: int, value: int
    ) -> dict:
        content = f"data_hora,id_empresa,mac,ip,{column}\n01-01-2026 23:59:10,{company_id},0A:1,192.0.2.1,{value}\n"
        return make_upload(f"{kind}_{name}_01_2026.csv", content)

    def run_job(uploads: list[dict], dates: list[date] | None) -> list[tuple]:
        data_dir = land(raw_files=uploads, displays=[make_registry_entry(1, company=9)])
        inputs = landed.table(spark, data_dir, "raw_files"), landed.read_displays(
            spark, data_dir
        )
        result = upload_dashboards.run(*inputs, out, dates)
        assert result.missing_dates == ([DAY_3] if dates else [])
        return collect_sorted_rows(
            result.rows, "file_date", "id_empresa", "cpu_percentual"
        )

    process_uploads = [
        make_csv_upload("processos", day, "pid", 1, 7) for day in ("01", "02")
    ]
    telemetry_uploads = [
        make_csv_upload("dados", name, "cpu_percentual", 1, cpu)
        for name, cpu in (("b_01", 20), ("b_02", 30))
    ]
    first_by_name = make_csv_upload("dados", "a_01", "cpu_percentual", 2, 10) | {
        "uploaded_at": time_at(99)
    }
    assert run_job([*process_uploads, *telemetry_uploads, first_by_name], None) == [
        (DAY_1, 9, 10),
        (DAY_2, 9, 30),
    ]
    assert run_job(process_uploads + telemetry_uploads, [DAY_1, DAY_3]) == [
        (DAY_1, 9, 20)
    ]
    assert [
        entries[0]["cpu%"]
        for entries in read_published_documents(out, "client/*").values()
    ] == [20, 30]


def test_skipped_nightly_run_and_late_rows_do_not_count_as_outage(spark, land, out):
    rows = make_telemetry_rows(range(3 * 1_440))
    Publisher(spark, land(raw_telemetry=rows[:1_000]), out, dates=[DAY_1]).fortnight()
    zones_df = Publisher(
        spark, land(raw_telemetry=rows), out, dates=[DAY_3]
    ).fortnight()
    assert collect_sorted_rows(zones_df, "downtime_min", "availability") == [(0, 100)]


def test_upsert_applies_newer_export_but_polled_versions_take_precedence(
    spark, land, out
):
    polled_pages = [
        make_page(
            1,
            time_at(9),
            [make_issue("A", time_at(0), zone=8), make_issue("D", time_at(0), zone=8)],
        )
    ]
    for keys, zone_id in (("ABE", 1), ("BCD", 2)):
        data_dir = land(
            tickets=[make_ticket(key, time_at(0), zone=zone_id) for key in keys],
            ticket_pages=polled_pages,
        )
        merged_df = tickets.ticket_upsert(spark, data_dir, out)
    expected = [
        ("A", "inserted", 8),
        ("B", "kept", 2),
        ("C", "kept", 2),
        ("D", "updated", 8),
    ]
    assert collect_sorted_rows(merged_df, "issue_key", "outcome", "id_zona") == expected
