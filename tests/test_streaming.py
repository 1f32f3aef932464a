"""Test that streams produce the same tables regardless of micro-batch boundaries, restarts and replays."""

from contextlib import contextmanager, nullcontext
from pathlib import Path
from unittest.mock import Mock

import pytest

from fleetpulse.schemas import TELEMETRY
from fleetpulse.sources import landed
from fleetpulse.streaming import alarms, boards, on_time, readings, uploads
from fleetpulse.streaming.runner import Pace
from tests.builders import (
    time_at,
    make_telemetry_row,
    make_telemetry_rows,
    make_issue,
    make_page,
    make_process_row,
    collect_sorted_rows,
    make_upload,
    write_rows,
)
from tests.comparison import assert_matches_sql, query_name

# Maps each stream to the column that defines its input arrival order, followed by its source tables.
STREAMS = {
    readings.stream_trusted_readings: ("seq", "raw_telemetry"),
    readings.stream_hourly_stability: ("seq", "raw_telemetry"),
    readings.stream_online_sessions: ("seq", "raw_telemetry"),
    readings.stream_outages: ("seq", "raw_telemetry"),
    alarms.stream_threshold_alerts: ("seq", "raw_telemetry"),
    alarms.stream_silence_alarms: ("received_at", "raw_telemetry"),
    boards.stream_latest_cards: ("seq", "raw_telemetry"),
    boards.stream_ticket_board: ("page_id", "ticket_pages"),
    on_time.stream_zone_latency: ("received_at", "raw_telemetry"),
    on_time.stream_process_enrichment: (
        "received_at",
        "raw_telemetry",
        "raw_processes",
    ),
    uploads.stream_upload_ledger: ("object_key", "raw_files"),
}


class FileStreamFeeder:
    """Write files one at a time to a streaming source directory."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.files = 0

    def land(self, rows: list[dict], table: str = "raw_telemetry") -> str:
        self.files += 1
        path = self.folder / f"{table}.parquet" / f"{self.files}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        staging_path = path.with_name("_unfinished")
        write_rows(staging_path, table, rows)
        staging_path.rename(path)
        return str(self.folder)


@pytest.fixture
def feed(tmp_path):
    return FileStreamFeeder(tmp_path / "landed")


@contextmanager
def dying_before_the_commit(spark, out: str):
    """Simulate the enclosed stream crashing after writing its batch but before committing it."""
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", False)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")
    for commits_dir in Path(out).glob("checkpoint/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("query", STREAMS, ids=query_name)
def test_stream_matches_batch_result_after_restarts_and_replay(
    spark, messy, messy_dir, tmp_path_factory, query
):
    base_dir = tmp_path_factory.mktemp(query.__name__)
    spark = spark.newSession()
    feed = FileStreamFeeder(base_dir / "landed")
    out = str(base_dir / "output")
    order_col, *tables = STREAMS[query]
    for run_index in range(3):
        for table in tables:
            rows = sorted(messy[table], key=lambda row: row[order_col])
            data_dir = feed.land(
                rows[len(rows) * run_index // 3 : len(rows) * (run_index + 1) // 3],
                table,
            )
        with dying_before_the_commit(spark, out) if run_index == 1 else nullcontext():
            result_df = query(spark, data_dir, out)
    assert assert_matches_sql(result_df, query.__name__, messy_dir) > 0


@pytest.mark.parametrize("query", STREAMS, ids=query_name)
def test_stream_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), query.__name__, empty_dir)


def test_single_file_table_is_streamed_and_invalid_rows_are_quarantined(
    spark, land, out
):
    data_dir = land(
        raw_telemetry=[
            *make_telemetry_rows([0, 0]),
            make_telemetry_row(time_at(1), id_zona=None),
            make_telemetry_row(time_at(2), data_hora=""),
        ]
    )
    assert collect_sorted_rows(
        readings.stream_trusted_readings(spark, data_dir, out), "minute_ts"
    ) == [(time_at(0),)]
    assert collect_sorted_rows(spark.read.parquet(f"{out}/quarantine"), "reason") == [
        ("invalid_data_hora",),
        ("missing_id_zona",),
    ]


def test_single_run_can_process_one_file_per_micro_batch(spark, feed, out):
    for day, minutes in (
        (0, [0, 1]),
        (2, [0]),
        (9, []),
        (1, [1439]),
        (2, [0, 7]),
        (0, [3]),
    ):
        data_dir = feed.land(make_telemetry_rows(minutes, day=day))
    sessions_df = readings.stream_online_sessions(
        spark, data_dir, out, Pace(files_per_batch=1)
    )
    assert collect_sorted_rows(sessions_df, "started_at", "readings") == [
        (time_at(0), 3),
        (time_at(1439, day=1), 2),
        (time_at(7, day=2), 1),
    ]
    assert len(list(Path(out).glob("checkpoint/0/commits/[0-9]*"))) == 6


def test_running_stream_picks_up_new_files(spark, feed, out):
    job = boards.LatestCards(spark, out)
    (query,) = job.start(
        landed.read_stream(spark, feed.land(make_telemetry_rows([0])), "raw_telemetry"),
        interval="100 milliseconds",
    )
    try:
        for minute in (1, 2):
            feed.land(make_telemetry_rows([minute]))
            query.processAllAvailable()
            assert collect_sorted_rows(job.result(), "minute_ts") == [
                (time_at(minute),)
            ]
    finally:
        query.stop()


def test_query_failure_stops_other_queries_in_job(spark, feed, out, monkeypatch):
    monkeypatch.setattr(
        readings.TrustedReadings, "absorb", Mock(side_effect=InterruptedError)
    )
    with pytest.raises(Exception, match="InterruptedError"):
        readings.stream_trusted_readings(
            spark, feed.land(make_telemetry_rows([0])), out, Pace("100 milliseconds")
        )
    assert spark.streams.active == []


def test_late_heartbeats_split_and_retract_outages(spark, feed, out):
    def ingest_and_get_outages(minutes):
        return collect_sorted_rows(
            readings.stream_outages(
                spark, feed.land(make_telemetry_rows(minutes)), out
            ),
            "started_at",
            "ended_at",
        )

    assert ingest_and_get_outages([0, 10, 14]) == [
        (time_at(1), time_at(10)),
        (time_at(11), time_at(14)),
    ]
    assert ingest_and_get_outages([5, 12]) == [
        (time_at(1), time_at(5)),
        (time_at(6), time_at(10)),
    ]


def test_ongoing_breach_raises_no_duplicate_alert_after_restart(spark, feed, out):
    def ingest_and_get_alerts(cpu_readings):
        rows = [
            make_telemetry_row(time_at(minute), cpu_percentual=cpu)
            for minute, cpu in cpu_readings
        ]
        return collect_sorted_rows(
            alarms.stream_threshold_alerts(spark, feed.land(rows), out), "raised_at"
        )

    assert ingest_and_get_alerts([(5, 90.0)]) == [(time_at(5),)]
    assert ingest_and_get_alerts(
        [(4, 1.0), (6, 90.0), (8, 1.0), (7, 90.0), (9, 90.0)]
    ) == [(time_at(5),), (time_at(9),)]
    assert ingest_and_get_alerts([(10, float("inf")), (11, 90.0)]) == [
        (time_at(5),),
        (time_at(9),),
    ]


def test_alarm_is_stored_on_heartbeat_timeout_and_cleared_on_recovery(spark, feed, out):
    def ingest_and_get_alarms(*heartbeats):
        rows = [
            make_telemetry_row(time_at(minute), display_id, received_at=time_at(minute))
            for display_id, minute in heartbeats
        ]
        return collect_sorted_rows(
            alarms.stream_silence_alarms(spark, feed.land(rows), out)
        )

    assert ingest_and_get_alarms((1, 0), (None, 2)) == []
    assert ingest_and_get_alarms((None, 2.5)) == [(1, time_at(0), time_at(2), None)]
    assert ingest_and_get_alarms((1, 7)) == [(1, time_at(0), time_at(2), time_at(7))]
    assert ingest_and_get_alarms((None, 9.5))[1:] == [(1, time_at(7), time_at(9), None)]
    assert (
        ingest_and_get_alarms((1, 8))[1:] == []
    ), "a delayed sign of life withdraws the alarm that it disproves"


def test_ticket_zone_change_updates_only_old_and_new_zones(spark, feed, out):
    initial_issues = [
        make_issue("T-1", time_at(0)),
        make_issue("T-2", time_at(0), zone=2),
        make_issue("T-3", time_at(0), zone="none"),
    ]
    for page_id, issues in enumerate(
        [initial_issues, [make_issue("T-1", time_at(0), time_at(45), zone="none")]]
    ):
        board_df = boards.stream_ticket_board(
            spark,
            feed.land([make_page(page_id, time_at(page_id), issues)], "ticket_pages"),
            out,
        )
    assert collect_sorted_rows(board_df) == [(None, 1, 1, 1, 45.0), (2, 1, 0, 0, None)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/board/*-changes-*"), "id_zona"
    ) == [(None,), (1,)]


def test_process_join_for_cloned_mac_is_distributed_across_tasks(spark, land, out):
    data_dir = land(
        raw_telemetry=make_telemetry_rows([0]),
        raw_processes=[make_process_row(time_at(0), pid=pid) for pid in range(100)],
    )
    enriched_df = on_time.stream_process_enrichment(spark, data_dir, out)
    rows_per_task = [
        count
        for _, count in enriched_df.select("_metadata.file_name")
        .groupBy("file_name")
        .count()
        .collect()
    ]
    assert len(rows_per_task) > 1 and sum(rows_per_task) == 100


def test_uploads_are_deduplicated_across_restarts(spark, feed, out):
    # The last line is deliberately malformed.
    content = (
        "data_hora,id_empresa\n02-01-2026 00:01:30,4\n01-01-2026 23:59:00,4\nsoon,4\n"
    )
    for names in (
        ["dados_m_01_01_2026", "dados_n_01_01_2026", "log"],
        ["dados_a_01_01_2026", "dados_z_02_01_2026"],
    ):
        data_dir = feed.land(
            [make_upload(name, content) for name in names], "raw_files"
        )
        ledger_df = uploads.stream_upload_ledger(spark, data_dir, out)
    loaded = ("loaded", None, 2, 1, [time_at(0).date(), time_at(0, day=1).date()])
    duplicate = ("duplicate", "raw/dados_m_01_01_2026", 0, 0, [])
    assert [row[3:] for row in collect_sorted_rows(ledger_df)] == [
        duplicate,
        loaded,
        duplicate,
        loaded,
        ("ignored", None, 0, 0, []),
    ]
    assert uploads.UploadLedger(spark, out).trusted_rows(TELEMETRY).count() == 4


def test_unmatched_rows_are_buffered_on_disk_instead_of_in_state_store(
    spark, feed, out
):
    job = on_time.ProcessEnrichment(spark, out)
    early_process = make_process_row(time_at(0))
    for telemetry_rows, process_rows in (
        (make_telemetry_rows([600]), [early_process, make_process_row(time_at(600))]),
        (make_telemetry_rows([0]), [early_process]),
    ):
        feed.land(telemetry_rows)
        data_dir = feed.land(process_rows, "raw_processes")
        (query,) = job.start(
            *(landed.read_stream(spark, data_dir, table) for table in job.tables)
        )
        query.awaitTermination()
        assert [progress.stateOperators for progress in query.recentProgress] == [[]]
    assert collect_sorted_rows(job.result(), "minute_ts") == [
        (time_at(0),),
        (time_at(600),),
    ]
