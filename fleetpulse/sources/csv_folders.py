"""Readers for folders of plain or gzipped CSV files, with either a fixed header or per-file headers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetpulse.functions.columns import alias_columns
from fleetpulse.operators.spreading import spread_join
from fleetpulse.schemas import LONG, TEXT, make_schema
from fleetpulse.sinks.layers import CSV_DIALECT, create_empty_df
from fleetpulse.sources.uploads import BYTE_ORDER_MARK, parse_csv_fields
from fleetpulse.workspace import exists, materialize

# Matches lines that are empty or start with a number or timestamp. Filtering them out speeds up the header search.
_NO_HEADER_PATTERN = r"^(\d[-\d :]*+,|$)"


def file_path() -> Column:
    """Return the source file path column. Filters on it prune files before Spark opens them."""
    return F.col("_metadata.file_path")


def read_csv(
    spark: SparkSession, folder: str, schema: StructType, file_filter: Column
) -> DataFrame:
    """Read the CSV files under ``folder`` that match ``file_filter``.

    Headers must match ``schema``. Only the columns a query uses are parsed.
    """
    if not exists(spark, folder):
        return create_empty_df(spark, schema)
    return (
        _csv_reader(spark)
        .options(enforceSchema=False)
        .csv(folder, schema=schema)
        .filter(file_filter)
    )


def read_csv_by_name(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    aliases: Mapping[str, str] | None = None,
    file_filter: Column | str = "true",
) -> DataFrame:
    """Read the CSV files under ``folder`` that match ``file_filter``, resolving columns by trimmed header name.

    Columns missing from a file are null. ``header`` lists the file's column names, and ``position`` increases with
    its row order. ``aliases`` maps alternative names to those in ``schema``. A missing or empty folder yields no rows.
    """
    headers = materialize(_read_header_lines(spark, folder, file_filter))
    max_columns = headers.agg(F.max(F.size(F.split("line", ",")))).first()[0]
    if max_columns is None:
        return create_empty_df(spark, schema).withColumns(
            {"header": F.array().cast("array<string>"), "position": F.lit(0)}
        )

    alias_map = F.create_map(
        *(F.lit(name) for pair in (aliases or {}).items() for name in pair)
    )
    trimmed_names = F.transform(
        parse_csv_fields(F.ltrim("line", F.lit(BYTE_ORDER_MARK)), max_columns),
        lambda name: F.trim(name),
    )
    canonical_names = F.transform(
        trimmed_names,
        lambda name: F.coalesce(alias_map.cast("map<string,string>")[name], name),
    )
    column_indices = F.transform(
        F.lit(schema.names),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    file_layouts = headers.select("path", canonical_names.alias("header")).withColumn(
        "places", column_indices
    )

    positional_schema = make_schema(
        **{f"field_{index}": TEXT for index in range(max_columns)}
    )
    df = _csv_reader(spark).csv(folder, schema=positional_schema).filter(file_filter)
    raw_columns = alias_columns(
        path=file_path(),
        position=F.monotonically_increasing_id(),
        fields=F.array(*positional_schema.names),
    )
    df = spread_join(df.select(*raw_columns), file_layouts, ["path"])
    typed_columns = [
        _cast_to_field(F.get("fields", F.col("places")[index]), field)
        for index, field in enumerate(schema)
    ]
    return df.select(*typed_columns, "header", "position")


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        **CSV_DIALECT,
        multiLine=True,
        recursiveFileLookup=True,
        pathGlobFilter="*.{csv,csv.gz}",
    )


def _read_header_lines(
    spark: SparkSession, folder: str, file_filter: Column | str
) -> DataFrame:
    if not exists(spark, folder):
        return create_empty_df(spark, make_schema(path=TEXT, line=TEXT))
    lines = _csv_reader(spark).text(folder).filter(file_filter)
    return (
        lines.filter(
            (F.col("_metadata.file_block_start") == 0)
            & ~F.col("value").rlike(_NO_HEADER_PATTERN)
        )
        .select(
            "value",
            *alias_columns(path=file_path(), position=F.monotonically_increasing_id()),
        )
        .groupBy("path")
        .agg(F.min_by("value", "position").alias("line"))
    )


def _cast_to_field(text: Column, field: StructField) -> Column:
    """Cast a string column to ``field``. Handles tools without nullable integers, which write 7 as ``7.0``."""
    if field.dataType == LONG:
        text = F.when(text.endswith(".0"), F.left(text, F.length(text) - 2)).otherwise(
            text
        )
    return text.try_cast(field.dataType).alias(field.name)
