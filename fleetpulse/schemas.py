"""Schemas of the landed tables and the trusted layer, and their shared key columns."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE, TIME = DateType(), TimestampNTZType()

# A series is one display's readings while it is assigned to a given company and zone.
SERIES_KEYS = ("id_empresa", "id_zona", "id_display")
ZONE_SERIES_KEYS = ("id_zona", "id_display")
COMPANY_ZONE_KEYS = ("id_empresa", "id_zona")
COMPANY_DAY_KEYS = ("report_date", "id_empresa")


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas, in order."""
    return StructType([field for schema in schemas for field in schema])


def enforce_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the ``schema`` columns from ``df``, raising ``ValueError`` if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"{table_name} does not match its declared schema: {'; '.join(mismatches)}"
        )
    return df.select(*schema.names)


# Schema of one machine telemetry capture sent by an agent, in CSV header order.
AGENT_TELEMETRY = make_schema(
    data_hora=TEXT,
    id_empresa=LONG,
    id_display=LONG,
    id_zona=LONG,
    total_disco=LONG,
    disco_usado=LONG,
    disco_livre=LONG,
    disco_percentual=DOUBLE,
    processador_nome=TEXT,
    nucleos_fiscos=LONG,
    nucleos_totais=LONG,
    frequencia_max=DOUBLE,
    frequencia_atual=DOUBLE,
    cpu_percentual=DOUBLE,
    ram_total=DOUBLE,
    ram_disponivel=DOUBLE,
    ram_percentual=DOUBLE,
    upload=LONG,
    download=LONG,
    errin=LONG,
    dropin=LONG,
    mtu=LONG,
    latencia=DOUBLE,
    conn_established=LONG,
    conn_listen=LONG,
    conn_time_wait=LONG,
    conn_close_wait=LONG,
    conn_syn_sent=LONG,
    mac=TEXT,
    ip=TEXT,
    boot_time=TEXT,
    temperatura_atual=DOUBLE,
    temperatura_alta=DOUBLE,
    temperatura_critica=DOUBLE,
)

# Schema of one running-process record sent by an agent, in CSV header order.
AGENT_PROCESS = make_schema(
    data_hora=TEXT,
    id_empresa=LONG,
    id_display=LONG,
    id_zona=LONG,
    pid=LONG,
    usuario=TEXT,
    nome=TEXT,
    memoria=LONG,
    uso_cpu=DOUBLE,
    mac=TEXT,
    ip=TEXT,
)

# Agent columns converted to a larger unit in the trusted layer. The unit becomes a column name suffix.
TRUSTED_UNITS = {
    "total_disco": "gb",
    "disco_usado": "gb",
    "disco_livre": "gb",
    "frequencia_max": "ghz",
    "frequencia_atual": "ghz",
    "ram_total": "gb",
    "ram_disponivel": "gb",
    "upload": "mb",
    "download": "mb",
    "memoria": "mb",
}


def to_trusted_schema(agent_schema: StructType) -> StructType:
    """Map an agent schema to its trusted-layer column names and types."""
    columns = {}
    for field in agent_schema:
        if field.name == "data_hora":
            columns["minute_ts"] = TIME
        elif field.name in TRUSTED_UNITS:
            columns[f"{field.name}_{TRUSTED_UNITS[field.name]}"] = DOUBLE
        else:
            columns[field.name] = field.dataType
    return make_schema(**columns)


RAW_TELEMETRY = concat_schemas(make_schema(seq=LONG, received_at=TIME), AGENT_TELEMETRY)
RAW_PROCESSES = concat_schemas(make_schema(seq=LONG, received_at=TIME), AGENT_PROCESS)
TRUSTED_TELEMETRY = concat_schemas(
    make_schema(seq=LONG, report_date=DATE), to_trusted_schema(AGENT_TELEMETRY)
)
TRUSTED_PROCESSES = concat_schemas(
    make_schema(seq=LONG, report_date=DATE), to_trusted_schema(AGENT_PROCESS)
)


def reading_schema(value_cols: Sequence[str] = ()) -> StructType:
    """Return the trusted telemetry schema narrowed to a reading's key columns, ``value_cols`` and ``report_date``."""
    key_cols = ("id_display", "minute_ts", "seq", "id_empresa", "id_zona")
    return StructType(
        [TRUSTED_TELEMETRY[name] for name in (*key_cols, *value_cols, "report_date")]
    )


class Layer(NamedTuple):
    """An agent dataset: its landed table, upload file name prefix and trusted schema."""

    name: str
    landed_table: str
    upload_kind: str
    schema: StructType


TELEMETRY = Layer("telemetry", "raw_telemetry", "dados", TRUSTED_TELEMETRY)
PROCESSES = Layer("processes", "raw_processes", "processos", TRUSTED_PROCESSES)

ISSUE_FIELDS = make_schema(
    summary=TEXT,
    status=make_schema(name=TEXT),
    priority=make_schema(name=TEXT),
    created=TEXT,
    resolutiondate=TEXT,
    description=TEXT,
)

LANDED_SCHEMAS = {
    "raw_telemetry": RAW_TELEMETRY,
    "raw_processes": RAW_PROCESSES,
    "raw_files": make_schema(object_key=TEXT, uploaded_at=TIME, content=TEXT),
    "displays": make_schema(id_display=LONG, mac_addres=TEXT, fk_empresa=LONG),
    "zones": make_schema(id_zona=LONG, nome=TEXT),
    "service_contracts": make_schema(
        id_contrato=LONG,
        fk_empresa=LONG,
        meta_disponibilidade=DOUBLE,
        sla=INT,
        periodo_inicial=TIME,
        periodo_final=TIME,
        ultima_referencia=TIME,
    ),
    "tickets": make_schema(issue_key=TEXT, issue_fields=ISSUE_FIELDS),
    "ticket_pages": make_schema(
        page_id=LONG, fetched_at=TIME, http_status=INT, body=TEXT
    ),
}
