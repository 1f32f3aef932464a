"""Readers for the landed tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse import schemas
from fleetpulse.functions.columns import any_of
from fleetpulse.operators.heartbeats import build_reading_masks
from fleetpulse.operators.normalize import OWNER_COLUMNS, normalize_valid_rows
from fleetpulse.sources.tracker import parse_tickets
from fleetpulse.workspace import is_file


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(schemas.LANDED_SCHEMAS[table_name]).parquet(
        _table_path(data_dir, table_name)
    )


def read_validated_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a landed table, raising if its file schema does not match the declared schema."""
    return schemas.enforce_schema(
        spark.read.parquet(_table_path(data_dir, table_name)),
        schemas.LANDED_SCHEMAS[table_name],
        table_name,
    )


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a landed table as a file stream with its declared schema, oldest file first."""
    reader = spark.readStream.schema(schemas.LANDED_SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = _table_path(data_dir, table_name)
    # The file source requires a directory or a glob, so address a single file with a glob that matches only that file.
    return reader.parquet(
        f"{data_dir}/{{{table_name}}}.parquet" if is_file(spark, path) else path
    )


def read_telemetry(
    spark: SparkSession, data_dir: str, required: Sequence[str] = OWNER_COLUMNS
) -> DataFrame:
    """Read the landed telemetry as validated, normalized rows."""
    return normalize_valid_rows(table(spark, data_dir, "raw_telemetry"), required)


def read_alert_telemetry(
    spark: SparkSession, data_dir: str, dates: Iterable[date] | None = None
) -> DataFrame:
    """Read the landed telemetry for alert counting, preserving +Infinity so that it exceeds every threshold."""
    return normalize_valid_rows(
        table(spark, data_dir, "raw_telemetry").filter(is_captured_on(dates)),
        keep_infinite=True,
    )


def is_captured_on(dates: Iterable[date] | None) -> Column:
    """Return a predicate for agent rows captured on one of ``dates``, regardless of arrival time.

    The predicate is pushed down to the file scan.
    """
    if dates is None:
        return F.lit(True)
    return any_of(
        F.col("data_hora").startswith(f"{day:%d-%m}-{day.year:04d}") for day in dates
    )


def read_reading_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly bitmasks of the minutes in which each series has a reading in the landed telemetry."""
    return build_reading_masks(read_telemetry(spark, data_dir))


def read_processes(
    spark: SparkSession, data_dir: str, required: Sequence[str] = OWNER_COLUMNS
) -> DataFrame:
    """Read the landed process lists as validated, normalized rows."""
    return normalize_valid_rows(table(spark, data_dir, "raw_processes"), required)


def tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the issue tracker export as typed tickets."""
    return parse_tickets(table(spark, data_dir, "tickets"))


def read_displays(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "displays")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "zones")


def read_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "service_contracts")


def _table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"
