"""Generate a small fleet dataset with frequent data quality issues. All data, including corrupted text, is synthetic."""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from fleetpulse.schemas import AGENT_PROCESS, AGENT_TELEMETRY
from tests.builders import (
    MB,
    make_telemetry_row,
    issue_fields,
    make_page,
    make_process_row,
    make_upload,
)

END_TIME = datetime(2026, 3, 22, 2, 30)

# Readings cluster around every reporting period boundary, around midnight and around a daylight saving gap.
ANCHOR_TIMESTAMPS = [
    END_TIME - timedelta(days=days) for days in (0, 1, 2, 7, 14, 28, 30, 60)
] + [
    datetime(2026, month, day)
    for month, day in ((1, 1), (2, 28), (3, 1), (3, 2), (3, 19), (3, 20), (3, 21))
]
BAD_TIME_FORMATS = (
    "%d-%m-%Y %H:%M",
    "%d/%m/%Y %H:%M:%S",
    "%d/%m/%Y %H:%M",
    "%Y-%m-%d %H:%M:%S",
    " %d-%m-%Y %H:%M:%S",
    "%d-%m-%Y %H:%M:%S\n",
    "%d-%m-%Y 24:%M:%S",
    "%d-%m-%Y %H:%M:60",
    "29-02-%Y %H:%M:%S",
    "31/04/%Y %H:%M",
    "1-1-%Y %H:%M:%S",
    "",
)
PROCESS_NAMES = (
    "player",
    "Player",
    "cache ",
    'vídeo, "hd"',
    "coletor",
    "índice",
    "zelador",
)
MAC_ADDRESSES = [f"0A:0{i}" for i in range(1, 10)] + ["0a:01", "0A-02", " 0A:03", "::"]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    telemetry, processes = _generate_agent_rows(rng)
    return {
        "raw_telemetry": _simulate_ingestion(rng, telemetry),
        "raw_processes": _simulate_ingestion(rng, processes),
        "raw_files": _generate_file_records(rng, telemetry, processes),
        "displays": [
            {
                "id_display": n,
                "mac_addres": rng.choice([*MAC_ADDRESSES, None]),
                "fk_empresa": rng.choice([1, 1, 2, 3, None]),
            }
            for n in range(2, 22)
        ],
        "zones": [
            {"id_zona": 1, "nome": " Centro "},
            {"id_zona": 2, "nome": None},
            {"id_zona": 3, "nome": ""},
        ],
        "service_contracts": [
            _generate_contract(rng, contract_id) for contract_id in range(1, 16)
        ],
        "tickets": [
            {
                "issue_key": f"T-{n}",
                "issue_fields": _generate_fields(rng) if n % 20 else None,
            }
            for n in range(120)
        ],
        "ticket_pages": [_generate_page(rng, page_id) for page_id in range(40)],
    }


def _generate_agent_rows(rng: random.Random) -> tuple[list[dict], list[dict]]:
    telemetry, processes = [], []
    for display_id in range(1, 10):
        for anchor in rng.sample(ANCHOR_TIMESTAMPS, 11):
            identity = {
                "id_empresa": display_id % 3 + 1,
                "id_zona": display_id % 4 + 1,
                "mac": MAC_ADDRESSES[display_id - 1],
            }
            event_time = anchor - timedelta(minutes=rng.choice([0, 3, 9, 70]))
            boot_time = f"{anchor.day}, 1"
            for step in range(rng.choice([1, 6, 14, 25])):
                if event_time > END_TIME:
                    break
                if rng.random() < 0.06:
                    identity = {
                        "id_empresa": rng.randint(1, 3),
                        "id_zona": rng.randint(1, 5),
                        "mac": rng.choice(MAC_ADDRESSES),
                    }
                if rng.random() < 0.08:
                    boot_time = f"{event_time.day}, {rng.randint(0, 23)}"
                for reported_identity in [identity, {**identity, "id_empresa": 4}][
                    : 1 + (rng.random() < 0.1)
                ]:
                    captured_at = event_time + timedelta(
                        seconds=rng.choice([0, 30, 59])
                    )
                    telemetry.append(
                        _corrupt_row(
                            rng,
                            make_telemetry_row(
                                captured_at,
                                display_id,
                                **reported_identity,
                                **_generate_machine_metrics(rng, step, boot_time),
                            ),
                        )
                    )
                if display_id % 2:
                    processes += _generate_process_rows(
                        rng, event_time, display_id, identity, step
                    )
                event_time += timedelta(minutes=rng.choice([1] * 9 + [2, 2, 3, 4, 61]))
    return [*telemetry, make_telemetry_row(END_TIME, 1)], processes


def _generate_machine_metrics(rng: random.Random, step: int, boot_time: str) -> dict:
    return {
        "boot_time": rng.choice(
            [f"{boot_time}, 7"] * 8 + [f"{boot_time}, 8", boot_time]
        ),
        "cpu_percentual": rng.choice([10.5, 49.0, 49.1, 80.0, 140.0, -3.0]),
        "ram_percentual": rng.choice([30.0, 59.0, 60.0, 61.0]),
        "disco_percentual": 58.0 + step % 5,
        "latencia": rng.choice([-1.0, 0.05, 0.15, 12.25, 20.0, 20.1, 99.96, 100.0]),
        "total_disco": 2**33,
        "disco_usado": step * 2**27 + rng.choice([0, 2**33]),
        "disco_livre": rng.randrange(2**35),
        "processador_nome": rng.choice(['K8 "Lumo"', "Aro 7, rev. B"]),
        "frequencia_max": rng.choice([2995.0, 2985.0, 0.0]),
        "frequencia_atual": rng.choice([1005.0, 1015.0, 1512.5, 2545.8]),
        "ram_total": rng.choice([2.0**32, 3 * 2.0**27, 0.0]),
        "ram_disponivel": float(rng.randrange(2**31)),
        "download": rng.choice(
            [step * MB // 8, step * 60 * MB, 2**40, 20_000, 63_229_133]
        ),
        "upload": rng.randrange(9 * MB),
        "dropin": step + rng.randint(-2, 2),
        "errin": step // 2,
        "mtu": rng.choice([1500, 9000, 65536, 1420]),
        "conn_syn_sent": rng.randint(0, 3),
        "temperatura_atual": rng.choice([50.0, 80.0, 95.0]),
        "temperatura_alta": 80.0,
        "temperatura_critica": rng.choice([70.0, 95.0]),
    }


def _generate_process_rows(
    rng: random.Random, event_time: datetime, display_id: int, identity: dict, step: int
) -> list[dict]:
    rows = [
        make_process_row(
            event_time,
            display_id,
            99,
            **identity,
            nome="vazando",
            memoria=(event_time.hour * 60 + event_time.minute) * 3 * MB + step,
        )
    ]
    for _ in range(rng.choice([0, 0, 2, 9])):
        usage = {
            "memoria": rng.choice([MB // 8, MB, MB + 1, 7 * MB]),
            "uso_cpu": rng.choice([0.0, 5.5, 130.0]),
        }
        rows.append(
            make_process_row(
                event_time,
                display_id,
                rng.randint(1, 9),
                **identity,
                nome=rng.choice(PROCESS_NAMES),
                **usage,
            )
        )
    return [_corrupt_row(rng, row) for row in rows]


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    captured_at = datetime.strptime(row["data_hora"], "%d-%m-%Y %H:%M:%S")
    delay = rng.choice(
        [0, 0, 0, 0, 1, 1, 60, 60.000001, 600, 600.5, -0.5, -600, -601, 90_000]
    )
    row["received_at"] = captured_at + timedelta(seconds=delay)
    if rng.random() < 0.04:
        row["data_hora"] = captured_at.strftime(rng.choice(BAD_TIME_FORMATS))
    for name, value in row.items():
        if name not in ("seq", "received_at") and rng.random() < 0.02:
            invalid_values = (
                [None, float("nan"), float("inf"), float("-inf")]
                if isinstance(value, float)
                else [None]
            )
            row[name] = rng.choice(invalid_values)
    return row


def _simulate_ingestion(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Assign sequence numbers in approximate arrival order, add duplicates and shuffle the rows."""
    delivered = [dict(row) for row in rows + rng.sample(rows, len(rows) // 20)]
    delivered.sort(
        key=lambda row: row["received_at"]
        + timedelta(days=rng.choice([0] * 12 + [-2, 2]))
    )
    sequenced = [{**row, "seq": seq} for seq, row in enumerate(delivered, 1)]
    with_duplicates = sequenced + rng.sample(sequenced, len(rows) // 20)
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_file_records(
    rng: random.Random, telemetry: list[dict], processes: list[dict]
) -> list[dict]:
    files = [
        make_upload("dados_vazio_01_03_2026.csv", ""),
        make_upload("agente_01_03_2026.log", "ligado\n"),
    ]
    sources = [
        ("dados", telemetry, AGENT_TELEMETRY),
        ("processos", processes, AGENT_PROCESS),
    ]
    name_templates = ["{}_d{}_01_03_2026.csv"] * 3 + [
        "{}_d{}_02_03_2026.tmp",
        "{}_d{}_30_02_2026.csv",
        "x_{}_{}",
    ]
    for file_index in range(16):
        prefix, rows, schema = rng.choice(sources)
        columns = rng.choice(
            [
                schema.names,
                schema.names[:-3],
                [*schema.names, "extra"],
                schema.names[::-1],
            ]
        )
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow([f" {column} " for column in columns])
        for row in (
            rng.sample(rows, 25) + [row for row in rows if row["id_display"] == 1][:60]
        ):
            cells = [
                row.get(column) if rng.random() > 0.004 else "12 MB"
                for column in columns
            ]
            writer.writerows(
                rng.choice(
                    [[cells]] * 9
                    + [[cells, cells], [[], cells], [columns], [cells[:-1]]]
                )
            )
        template = rng.choice(name_templates)
        files.append(
            make_upload(
                template.format(prefix, file_index),
                rng.choice(["", "\ufeff"]) + buffer.getvalue(),
            )
        )
    return files


def _generate_contract(rng: random.Random, contract_id: int) -> dict:
    bounds = [
        datetime(2025, 1, 1),
        datetime(2026, 3, 1, 12),
        END_TIME,
        datetime(2027, 1, 1),
    ]
    return {
        "id_contrato": contract_id,
        "fk_empresa": rng.choice([1, 1, 2, 2, 3, None]),
        "meta_disponibilidade": rng.choice([10.0, 50.5, 90.1, 99.995, None]),
        "sla": rng.choice([30, 240, None]),
        "periodo_inicial": rng.choice([*bounds[:3], bounds[0], None]),
        "periodo_final": rng.choice([*bounds[1:], bounds[3], None]),
        "ultima_referencia": rng.choice([*bounds[:2], None]),
    }


def _generate_fields(rng: random.Random) -> dict:
    created_at = min(
        rng.choice(ANCHOR_TIMESTAMPS)
        + timedelta(seconds=rng.choice([0, 0, 60, 90.5, 3600, 3660])),
        END_TIME,
    )
    time_to_resolve = timedelta(
        seconds=rng.choice([0, 3, 9, 2700, 2700.001, 200_000, -100_000])
    )
    fields = issue_fields(
        created_at,
        rng.choice([min(created_at + time_to_resolve, END_TIME)] * 3 + [None]),
    )
    zone_text = rng.choice(
        [
            "Zona: 1",
            "ZONA:   2",
            "zona:003",
            "Zona: ? Zona: 4",
            "Zona: 5, Zona: 1",
            "Zona: " + "9" * 24,
        ]
    )
    fields["description"] = json.dumps(
        {"content": [{"text": rng.choice([zone_text] * 6 + ["Zona 1"])}]}
    )
    for name in fields:
        if rng.random() < 0.05:
            invalid_timestamps = [
                "",
                "ontem",
                "2026-02-30T10:00:00.000-0300",
                "2026-03-01T10:00:00-0300",
            ]
            fields[name] = (
                rng.choice([None, *invalid_timestamps])
                if name in ("created", "resolutiondate")
                else None
            )
    return fields


def _generate_page(rng: random.Random, page_id: int) -> dict:
    issues = []
    for _ in range(rng.randint(0, 8)):
        fields = _generate_fields(rng)
        key = f"T-{rng.randint(100, 140)}"
        fields["description"] = fields["description"] and json.loads(
            fields["description"]
        )
        malformed_issues = [
            {"key": key},
            {"fields": fields},
            {"key": key, "fields": {}},
            {"key": key, "fields": "x"},
            None,
            7,
        ]
        issues.append(
            rng.choice([{"key": key, "fields": fields}] * 20 + malformed_issues)
        )
    body = json.dumps({"issues": issues, "isLast": True}, indent=rng.choice([None, 1]))
    malformed_bodies = [
        None,
        "",
        "<html>",
        body[:-1],
        body[: len(body) // 2],
        body + " x",
        f"[{body}]",
        '{"issues": {}}',
        "{}",
    ]
    fetched_at = END_TIME + timedelta(hours=rng.randint(1, 5))
    return make_page(
        page_id,
        fetched_at,
        [],
        body=rng.choice([body] * 20 + malformed_bodies),
        http_status=rng.choice([200] * 8 + [500]),
    )
