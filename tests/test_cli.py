"""Test the CLI end to end, from agent files to published documents. All test data is synthetic."""

from datetime import UTC, datetime
from pathlib import Path

import pytest

from fleetpulse import catalog
from fleetpulse.cli import main
from fleetpulse.jobs.publishing import REPORTS, Publisher
from tests.builders import (
    time_at,
    make_telemetry_rows,
    document,
    list_data_files,
    make_issue,
    make_page,
    make_process_row,
    read_published_documents,
    make_registry_entry,
    collect_sorted_rows,
    make_ticket,
)

CSV_HEADER = (
    "data_hora,id_empresa,id_zona,id_display,upload,download,cpu_percentual,mac\n"
)


def cli(command: str, data_dir: object, output_dir: str | None = None) -> None:
    main(
        [
            *command.split(),
            "--input",
            str(data_dir),
            *(["--output", output_dir] if output_dir else []),
        ]
    )


def read_fortnight_downtime(output_dir: str) -> list[str]:
    report = document(output_dir, "client/metricas_dashboard.json")
    return [
        zone["status_atual"]["downtime_total"] for zone in report["dashboard_zonas"]
    ]


def test_list_shows_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert descriptions.keys() == catalog.QUERIES.keys()


def test_run_prints_or_saves_result(spark, land, out, capsys):
    data_dir = land(raw_telemetry=make_telemetry_rows([0, 9]))
    cli("run outage_events", data_dir)
    assert "2026-01-01 00:09:00" in capsys.readouterr().out
    cli(f"run outage_events --save {out}", data_dir)
    assert collect_sorted_rows(
        spark.read.parquet(out), "started_at", "downtime_min"
    ) == [(time_at(1), 8)]


def test_publishes_all_dashboards_from_batch_output(spark, land, out, caplog):
    tables = {
        "raw_processes": [make_process_row(time_at(0))],
        "displays": [make_registry_entry(1)],
        "tickets": [make_ticket("T-1", time_at(3), time_at(8))],
    }
    data_dir = land(
        raw_telemetry=make_telemetry_rows([0, 9]) + make_telemetry_rows([0], day=5),
        **tables,
    )
    cli("batch --date 2026-01-01 --through 2026-01-02", data_dir, out)
    assert "no input for 2026-01-02" in caplog.text
    cli("publish all --source trusted --hour 7 --limit cpu=5", data_dir, out)
    assert list(read_published_documents(out)) == [
        "client/dados_dashboard_empresa_1_01_01_2026.json",
        "client/dashZonas_Empresa1.json",
        "client/json_Rede1_01_01_2026.json",
        "client/metricas_dashboard.json",
        "client/operacao.json",
        "reports/hardware/01_01_2026/Empresa1/1.json",
        "reports/incidents/01_01_2026/Empresa1.json",
        *(
            f"reports/row_uptime/{period}.json"
            for period in ("mensal", "quinzenal", "semanal")
        ),
    ]
    assert read_fortnight_downtime(out) == ["0h 8min"]
    assert list(document(out, "reports/incidents/*/*")["01_01_2026"]) == ["07:00"]
    zones = document(out, "client/dashZonas_Empresa1.json")
    assert zones["dias"]["01-01-2026"]["zonas"]["1"]["alertas"]["cpu"] == 1


def test_publish_from_uploads_includes_rows_past_midnight(spark, tmp_path, out):
    lines = [
        "01-01-2026 23:59:10,1,1,1,0,0,1,m",
        *(f"02-01-2026 00:00:{s},1,1,1,0,0,{s},m" for s in (40, 20)),
    ]
    Path(tmp_path, "raw").mkdir()
    Path(tmp_path, "raw", "dados_01_01_2026.csv").write_text(
        CSV_HEADER + "\n".join(lines)
    )
    Path(tmp_path, "raw", "dados_09_01_2026.csv").write_text(
        CSV_HEADER + "09-01-2026 10:00:00,1,1,1,0,0,1,m"
    )
    cli("uploads --date 2026-01-01", tmp_path / "raw", out)
    assert [name.split("/")[1] for name in list_data_files(f"{out}/trusted")] == [
        "file_date=2026-01-01"
    ]
    cli("publish hardware --source uploads --date 2026-01-02", tmp_path, out)
    report = document(out, "reports/hardware/**/*.json")
    assert [reading["cpu_porcentagem"] for reading in report["historico_dados"]] == [40]


def test_dashboards_show_polled_ticket_state_after_upsert(spark, land, out):
    poll = make_page(1, time_at(20), [make_issue("T-1", time_at(0), time_at(5))])
    data_dir = land(
        tickets=[make_ticket("T-1", time_at(0)), make_ticket("T-2", time_at(0))],
        ticket_pages=[poll],
    )
    cli("run ticket_upsert", data_dir, out)
    cli("publish fortnight", data_dir, out)
    report = document(out, "client/*")
    assert (report["jira"]["abertos"], report["jira"]["fechados"]) == (1, 1)


def test_period_reports_read_older_dates_from_index(spark, land, out):
    cli(
        "publish fortnight --date 2026-01-02",
        land(raw_telemetry=make_telemetry_rows([1430, 1440])),
        out,
    )
    assert read_fortnight_downtime(out) == ["0h 9min"]
    next_day_dir = land(raw_telemetry=make_telemetry_rows([1, 30], day=2))
    cli(
        "publish fortnight --date 2026-01-03 --as-of 2026-01-03T00:29",
        next_day_dir,
        out,
    )
    assert read_fortnight_downtime(out) == ["24h 9min"]


def test_company_filter_restricts_reads_and_writes(spark, land, out):
    data_dir = land(
        raw_telemetry=make_telemetry_rows([0])
        + make_telemetry_rows([0], 2, id_empresa=2)
    )
    cli("run trusted_telemetry", data_dir, out)
    # Deliberately corrupt the other company's file so that reading it would fail.
    Path(out, "trusted", min(list_data_files(f"{out}/trusted"))).write_text(
        "no longer Parquet"
    )
    cli("publish network fortnight --source trusted --company 2", data_dir, out)
    assert list(read_published_documents(out)) == ["client/json_Rede2_01_01_2026.json"]


def test_publish_all_can_be_combined_with_csv_export(
    spark, empty_dir, out, monkeypatch
):
    published = []
    monkeypatch.setattr(Publisher, "publish", published.extend)
    cli("publish zones all trusted_csv", empty_dir, out)
    assert sorted(published) == sorted([*REPORTS, "trusted_csv"])


def test_run_for_today_skips_future_hours(spark, land, out, monkeypatch):
    class FrozenDatetime(datetime):
        @classmethod
        def now(cls, tz=None):
            return datetime(2026, 1, 2, 1, 30, tzinfo=UTC).astimezone(tz)

    monkeypatch.setattr("fleetpulse.cli.datetime", FrozenDatetime)
    data_dir = land(
        raw_telemetry=make_telemetry_rows([0]), displays=[make_registry_entry(1)]
    )
    cli("publish incidents --date today --timezone America/Sao_Paulo", data_dir, out)
    assert max(document(out, "reports/incidents/*/*")["01_01_2026"]) == "22:00"


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("run nothing", "unknown query"),
        ("run outage_events", "use --save"),
        ("run zone_report --every 1", "need a stream"),
        ("run zone_report --company 1", "all companies"),
        ("batch --through today", "needs --date"),
        ("batch --date today --through yesterday", "lies before"),
        ("batch --date 2026-02-30", "not a date"),
        ("batch --timezone Nowhere", "invalid time_zone"),
        ("publish zones --limit fan=3", "invalid alert_limit"),
        ("batch", "no folder missing"),
    ],
)
def test_invalid_arguments_are_rejected_before_execution(
    spark, capsys, out, command, complaint
):
    with pytest.raises(SystemExit, match="2"):
        cli(command, "missing", out)
    assert complaint in capsys.readouterr().err
