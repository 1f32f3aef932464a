"""Test source readers against hand-written input. The malformed CSV and JSON samples are synthetic."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetpulse.schemas import AGENT_PROCESS, LANDED_SCHEMAS, LONG, TEXT, make_schema
from fleetpulse.sources import landed, tracker, uploads
from fleetpulse.sources.csv_folders import read_csv_by_name
from fleetpulse.sources.database import read_dimension
from tests.builders import (
    START,
    make_issue,
    make_page,
    collect_sorted_rows,
    make_upload,
)

RAW_TIMESTAMP = "01-01-2026 10:00:30"


def test_upload_lines_are_parsed_cast_and_validated(spark, land):
    cases = {
        f'{RAW_TIMESTAMP}, 1,  2.5,  "a, ""b"""': ('a, "b"', None),
        f"{RAW_TIMESTAMP},1,1e3,trailing  ": ("trailing  ", None),
        f'{RAW_TIMESTAMP},1,nan," padded "': (" padded ", None),
        f'{RAW_TIMESTAMP},"1",,""': (None, None),
        f'{RAW_TIMESTAMP},1,,5" screen': ('5" screen', None),
        f'{RAW_TIMESTAMP},1,,"{"x," * 20_000}"': ("x," * 20_000, None),
        f'{RAW_TIMESTAMP},1,,"two\r\n\nlines"': ("two\r\n\nlines", None),
        f'{RAW_TIMESTAMP},1,"stray': (None, "wrong_field_count"),
        f'{RAW_TIMESTAMP},1,,12"': ('12"', None),
        f"{RAW_TIMESTAMP},1,,x{',' * 30_000}": (None, "wrong_field_count"),
        f'{RAW_TIMESTAMP},1,,"cut off': (None, "wrong_field_count"),
        f'{RAW_TIMESTAMP},1,,x,"cut off': (None, "wrong_field_count"),
        f"{RAW_TIMESTAMP},1,,x,": (None, "wrong_field_count"),
        f"{RAW_TIMESTAMP},1,12f,x": ("x", "invalid_uso_cpu"),
        f"{RAW_TIMESTAMP},1.5,,x": ("x", "invalid_id_empresa"),
        f"{RAW_TIMESTAMP},,,x": ("x", "missing_id_empresa"),
        "31-11-2026 10:00:30,1,,x": ("x", "invalid_data_hora"),
    }
    content = (
        '\ufeff\r\n data_hora , "id_empresa",uso_cpu,"nome"\r\n\r\n'
        + "\r\n".join(cases)
    )
    files_df = landed.table(
        spark,
        land(raw_files=[make_upload("processos_01_01_2026.csv", content)]),
        "raw_files",
    )
    lines_df = uploads.parse_lines(
        uploads.filter_uploads(files_df, "processos"), AGENT_PROCESS
    )
    assert {
        line: (name, reason)
        for line, name, reason in collect_sorted_rows(
            lines_df, "line", "nome", "reason"
        )
    } == cases


def test_uploads_are_filtered_by_basename_and_first_date_in_name(spark, tmp_path):
    included_names = ["dados_d1_05_12_2025.csv", "old/dados_d12_05_12_2025 (cópia).tmp"]
    excluded_names = ["DADOS_05_12_2025.csv", "dados_x/log_05_12_2025.csv"]
    excluded_names += ["dados_31_11_2025_05_12_2025.csv", "dados_06_12_2025"]
    for name in included_names + excluded_names:
        Path(tmp_path, name).parent.mkdir(exist_ok=True)
        Path(tmp_path, name.replace("ó", "o")).write_text(name, "utf-8")
    files_df = uploads.read_upload_folder(spark, str(tmp_path))
    assert (
        files_df.drop("lines_before").schema.simpleString()
        == LANDED_SCHEMAS["raw_files"].simpleString()
    )
    result_df = uploads.filter_uploads(files_df, "dados", [date(2025, 12, 5)])
    assert collect_sorted_rows(result_df, "content") == [
        (f"{name}\n",) for name in included_names
    ]


def test_large_upload_is_chunked_on_record_boundaries(spark, tmp_path, configure):
    configure({"files.maxPartitionBytes": 1_000})
    names = ["one\ntwo\nthree" if pid % 3 == 0 else "a, b" for pid in range(60)]
    lines = "".join(
        f'{RAW_TIMESTAMP},1,{pid},"{name}"\r\n' for pid, name in enumerate(names)
    )
    (tmp_path / "processos_01_01_2026.csv").write_bytes(
        f"\r\ndata_hora,id_empresa,pid,nome\r\n{lines}".encode()
    )
    chunks_df = uploads.read_upload_folder(spark, str(tmp_path), piece_size=7)
    result_df = uploads.parse_lines(
        uploads.classify_uploads(chunks_df), AGENT_PROCESS
    ).orderBy("line_no")
    assert chunks_df.count() == 6 and [
        (row.pid, row.nome) for row in result_df.collect()
    ] == list(enumerate(names))


def test_only_complete_well_formed_pages_are_used(spark, land):
    body = json.dumps({"issues": [make_issue("T-1", START), make_issue("T-2", START)]})
    expected_reasons = {
        body: None,
        '{"issues": []}': None,
        body[:-2]: "malformed_body",
        body + "]": "malformed_body",
        f"{body},{body}": "malformed_body",
        body.replace('"', "'"): "malformed_body",
        None: "malformed_body",
        '{"errorMessages": []}': "no_issue_list",
    }
    rows = [
        make_page(page_id, START, [], body=text)
        for page_id, text in enumerate(expected_reasons)
    ]
    pages_df = landed.table(spark, land(ticket_pages=rows), "ticket_pages")
    assert (
        dict(collect_sorted_rows(tracker.parse_pages(pages_df), "body", "reason"))
        == expected_reasons
    )
    assert collect_sorted_rows(
        tracker.explode_issues(pages_df), "page_id", "issue_no", "issue_key"
    ) == [(0, 1, "T-1"), (0, 2, "T-2")]


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "first.csv").write_text('id,name\n1,"two\nlines, ""quoted"""\n')
    (tmp_path / "second.csv").write_text(
        "\ufeff name , extra, Id\r\nb,x,2\r\n", "utf-8"
    )
    (tmp_path / "third.csv").write_text("id\n3\n")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "notes.txt").write_text("id\n4\n")
    schema = make_schema(id=LONG, name=TEXT)
    result_df = read_csv_by_name(spark, str(tmp_path), schema, {"Id": "id"})
    assert collect_sorted_rows(result_df, "id", "name") == [
        (1, 'two\nlines, "quoted"'),
        (2, "b"),
        (3, None),
    ]
    assert read_csv_by_name(spark, str(tmp_path / "missing"), schema).collect() == []


def test_table_with_schema_mismatch_is_rejected(spark, tmp_path):
    pq.write_table(pa.table({"id_zona": ["1"]}), tmp_path / "zones.parquet")
    expected_error = (
        "id_zona should be bigint but is string; nome should be string but is missing"
    )
    with pytest.raises(ValueError, match=expected_error):
        landed.read_validated_table(spark, str(tmp_path), "zones")


def test_jdbc_rows_conform_to_landed_schema(spark):
    source_df = spark.createDataFrame(
        [(7, 1, Decimal("99.50"), 45, None, None, date(2026, 1, 1), "unused")],
        "idContrato int, fkEmpresa int, metaDisponibilidade decimal(5,2), sla int, periodo_inicial date, "
        "periodo_final date, ultima_referencia date, nota string",
    )
    session = Mock()
    mock_options = session.read.format.return_value.options
    mock_options.return_value.load.return_value = source_df
    contracts_df = read_dimension(
        session, "service_contracts", "jdbc:example", {"fetchsize": "100"}
    )
    assert mock_options.call_args.kwargs == {
        "url": "jdbc:example",
        "dbtable": "contrato",
        "fetchsize": "100",
    }
    assert contracts_df.schema == LANDED_SCHEMAS["service_contracts"]
    assert collect_sorted_rows(contracts_df) == [(7, 1, 99.5, 45, None, None, START)]
