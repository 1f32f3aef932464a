"""Test ingestion job output: file layouts, quarantine, reruns and restarts."""

import gzip
from datetime import date
from pathlib import Path

import pytest

from fleetpulse.jobs import csv_history, restatement, tickets
from fleetpulse.sources import landed
from tests.builders import (
    START,
    time_at,
    make_telemetry_rows,
    list_data_files,
    make_issue,
    make_page,
    make_process_row,
    collect_sorted_rows,
    make_ticket,
)

DAY_1, DAY_2, DAY_3 = (date(2026, 1, day) for day in (1, 2, 3))


def get_parent_dirs(files: set[str]) -> set[str]:
    return {str(Path(name).parent) for name in files}


def test_restatement_rerun_rewrites_only_partitions_with_new_rows(spark, land, out):
    on_time_rows = [
        *make_telemetry_rows([0, 9]),
        *make_telemetry_rows([0], day=1),
        *make_telemetry_rows([0], display=2, id_empresa=2),
    ]
    restatement.late_rows_restatement(spark, land(raw_telemetry=on_time_rows), out)
    data_dir = land(
        raw_telemetry=on_time_rows
        + make_telemetry_rows([5, 9], received_at=time_at(0, day=2))
    )
    for rewritten_partitions in (
        {"readings/report_date=2026-01-01/id_empresa=1"},
        set(),
    ):
        files_before = list_data_files(f"{out}/trusted")
        restated_df = restatement.late_rows_restatement(spark, data_dir, out)
        assert collect_sorted_rows(restated_df.filter("restated")) == [
            (1, DAY_1, 2, 3, 8, 7, True)
        ]
        assert (
            get_parent_dirs(files_before - list_data_files(f"{out}/trusted"))
            == rewritten_partitions
        )


def test_csv_history_preserves_special_characters_and_reads_legacy_files(
    spark, land, out
):
    Path(out, "history").mkdir(parents=True)
    Path(out, "history", "older.csv").write_text(
        "idZona, data_hora,idDisplay,idEmpresa\n1,01-01-2026 00:10,1,1\n"
    )
    edge_case_rows = [
        make_process_row(time_at(1), nome=name, usuario=name)
        for name in ('a\nb,"c"', "\\", '"', "x\r\n", "")
    ]
    data_dir = land(
        raw_telemetry=make_telemetry_rows([0, 0]), raw_processes=edge_case_rows
    )
    assert collect_sorted_rows(
        csv_history.trusted_history_scan(spark, data_dir, out)
    ) == [(1, 1, 1, 3, 5, 3, 1, time_at(0), time_at(10), 8)]


def test_invalid_pages_are_quarantined_once(spark, land, out):
    issues = [make_issue("T-1", START)]
    data_dir = land(
        ticket_pages=[
            make_page(1, START, issues),
            make_page(2, START, issues, http_status=500),
        ]
    )
    tickets.ticket_json_ingest(spark, data_dir, out)
    assert collect_sorted_rows(
        tickets.ticket_json_ingest(spark, data_dir, out), "page_id", "issue_key"
    ) == [(1, "T-1")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/quarantine/ticket_pages"), "page_id", "reason"
    ) == [(2, "failed_request")]


def test_ticket_merge_handles_out_of_order_polls_replays_and_interruption(
    spark, land, out, monkeypatch
):
    newer = make_page(
        1, time_at(20), [make_issue("T-1", START, zone=5), make_issue("T-3", START)]
    )
    older = make_page(2, time_at(10), [make_issue("T-1", START, time_at(5), zone=4)])
    newer, older = (
        landed.table(spark, land(ticket_pages=[poll]), "ticket_pages")
        for poll in (newer, older)
    )
    store = tickets.TicketStore(spark, out)
    store.start_from(
        landed.tickets(
            spark,
            land(
                tickets=[
                    make_ticket("T-1", START, time_at(1)),
                    make_ticket("T-2", START),
                ]
            ),
        )
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.table, "upsert", raise_interrupted)
        store.merge(newer)
    assert collect_sorted_rows(store.tickets(), "outcome") == [("kept",), ("kept",)]
    for poll in (newer, older, older):
        store.merge(poll)
    assert collect_sorted_rows(
        store.tickets(), "issue_key", "outcome", "versions", "id_zona", "resolved_at"
    ) == [
        ("T-1", "updated", 2, 5, None),
        ("T-2", "kept", 0, 1, None),
        ("T-3", "inserted", 1, 1, None),
    ]


def test_history_is_written_as_gzipped_csv_with_headers(spark, land, out):
    result_df = csv_history.trusted_history_scan(
        spark, land(raw_telemetry=make_telemetry_rows(range(200))), out
    )
    (file,) = Path(out).glob("history/telemetry/*/part-*")
    text = gzip.decompress(file.read_bytes()).decode()
    assert "data_hora" in text.splitlines()[0] and 4 * file.stat().st_size < len(text)
    assert collect_sorted_rows(result_df, "telemetry_rows") == [(200,)]
