"""Row builders for the landed tables and readers for job output. All test data is synthetic."""

import itertools
import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from fleetpulse.schemas import LANDED_SCHEMAS

START = datetime(2026, 1, 1)
MB = 1024**2

_seq = itertools.count(1)


def time_at(minute: float, day: int = 0) -> datetime:
    """Return ``START`` offset by the given number of minutes and days."""
    return START + timedelta(days=day, minutes=minute)


def make_agent_row(time: datetime, display: int | None = 1, **overrides) -> dict:
    """Build the columns shared by telemetry and process rows. ``seq`` increases in creation order."""
    return {
        "seq": next(_seq),
        "received_at": time + timedelta(seconds=5),
        "data_hora": time.strftime("%d-%m-%Y %H:%M:%S"),
        "id_empresa": 1,
        "id_zona": 1,
        "id_display": display,
        "mac": f"0A:{display}",
        "ip": "192.0.2.1",
        **overrides,
    }


def make_telemetry_row(time: datetime, display: int | None = 1, **overrides) -> dict:
    """Build a telemetry row for a healthy machine under low load."""
    metric_defaults = {
        "cpu_percentual": 10.0,
        "ram_percentual": 20.0,
        "disco_percentual": 30.0,
        "latencia": 5.0,
    }
    network_defaults = {
        "upload": MB,
        "download": MB,
        "errin": 0,
        "dropin": 0,
        "mtu": 1500,
        "boot_time": "1, 0, 0",
    }
    return make_agent_row(
        time, display, **{**metric_defaults, **network_defaults, **overrides}
    )


def make_telemetry_rows(
    minutes: Iterable[int], display: int = 1, day: int = 0, **overrides
) -> list[dict]:
    return [
        make_telemetry_row(time_at(minute, day), display, **overrides)
        for minute in minutes
    ]


def make_process_row(
    time: datetime, display: int | None = 1, pid: int | None = 1, **overrides
) -> dict:
    return make_agent_row(
        time,
        display,
        **{"pid": pid, "nome": "player", "memoria": MB, "uso_cpu": 1.0, **overrides},
    )


def format_tracker_time(time: datetime | None) -> str | None:
    """Format a UTC time as the issue tracker does: ISO 8601 with a UTC-3 offset."""
    return (
        time
        and (time - timedelta(hours=3)).isoformat(timespec="milliseconds") + "-0300"
    )


def issue_fields(
    created: datetime | None,
    resolved: datetime | None = None,
    zone: object = 1,
    **overrides,
) -> dict:
    return {
        "summary": "Painel sem sinal",
        "status": {"name": "Concluído" if resolved else "Aberto"},
        "priority": {"name": "High"},
        "created": format_tracker_time(created),
        "resolutiondate": format_tracker_time(resolved),
        "description": f"Zona: {zone}",
        **overrides,
    }


def make_ticket(key: str, *times: datetime | None, **overrides) -> dict:
    return {"issue_key": key, "issue_fields": issue_fields(*times, **overrides)}


def make_issue(key: str, *times: datetime | None, **overrides) -> dict:
    return {"key": key, "fields": issue_fields(*times, **overrides)}


def make_page(page_id: int, fetched_at: datetime, issues: list, **overrides) -> dict:
    body = json.dumps({"issues": issues})
    return {
        "page_id": page_id,
        "fetched_at": fetched_at,
        "http_status": 200,
        "body": body,
        **overrides,
    }


def make_upload(name: str, content: str) -> dict:
    return {"object_key": f"raw/{name}", "uploaded_at": START, "content": content}


def make_registry_entry(display: int, company: int | None = 1) -> dict:
    return {"id_display": display, "mac_addres": f"0A:{display}", "fk_empresa": company}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(LANDED_SCHEMAS[table])), path
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all landed tables. Tables that are not provided are written empty."""
    for name in LANDED_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_data_files(folder: str) -> set[str]:
    """Return the relative paths of the data files under ``folder``."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}


def read_documents(folder: str) -> list[dict]:
    """Read the documents from the JSON Lines data files under ``folder``."""
    lines = (
        line
        for name in sorted(list_data_files(folder))
        for line in Path(folder, name).read_text("utf-8").splitlines()
    )
    return [json.loads(line) for line in lines if line]


def read_published_documents(
    folder: str, pattern: str = "**/*.json"
) -> dict[str, dict | list]:
    """Read each matching JSON file under ``folder`` as one document, keyed by relative path."""
    paths = sorted(Path(folder).glob(pattern))
    return {
        str(path.relative_to(folder)): json.loads(path.read_text("utf-8"))
        for path in paths
    }


def document(folder: str, pattern: str) -> dict | list:
    """Read the single JSON document whose path matches ``pattern``."""
    (doc,) = read_published_documents(folder, pattern).values()
    return doc
