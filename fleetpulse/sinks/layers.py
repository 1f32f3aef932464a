"""Readers and writers for file-based tables: partitioned layers and append-only logs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.operators.spreading import spread_join
from fleetpulse.schemas import COMPANY_DAY_KEYS
from fleetpulse.workspace import list_children, exists

# CSV with a header row, quotes escaped by doubling, and leading and trailing whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Stop Hadoop from writing a hidden checksum file next to every local file. Other filesystems ignore these options.
RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def list_date_partitions(spark: SparkSession, path: str) -> dict[date, str]:
    """Map each date to its partition directory, in ascending order. Date must be the first partition column."""
    partition_names = (name for name in list_children(spark, path) if "=" in name)
    return {
        date.fromisoformat(name.partition("=")[2]): f"{path}/{name}"
        for name in partition_names
    }


def read_layer(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dates: Sequence[date] | None = None,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read a stored table. A missing table is treated as empty; an unreadable one raises an error.

    If ``dates`` is given, date must be the first partition column, and only those partitions are listed and read.
    """
    if dates is None:
        input_paths = [path] if exists(spark, path) else []
    else:
        input_paths = [
            partition_dir
            for day, partition_dir in list_date_partitions(spark, path).items()
            if day in dates
        ]
    if not input_paths:
        return create_empty_df(spark, schema)
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(basePath=path, mode="FAILFAST", **options)
    )
    return reader.load(input_paths).select(*schema.names)


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = COMPANY_DAY_KEYS,
    file_format: str = "parquet",
    **options: object,
) -> None:
    """Write ``rows`` with dynamic partition overwrite, replacing only the partitions present in the data.

    Rebalancing writes a small partition as a single file and splits a large one across several tasks. Spark stages
    the files first, so a run that fails while writing leaves the existing files in place.
    """
    writer = (
        rows.hint("rebalance", *partition_by)
        .write.format(file_format)
        .partitionBy(*partition_by)
    )
    writer.options(
        partitionOverwriteMode="dynamic", **RAW_LOCAL_FS_OPTIONS, **options
    ).mode("overwrite").save(path)


def append_new_rows(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append only the rows whose ``keys`` are not already stored, so that reruns are idempotent."""
    existing_keys = (
        read_layer(rows.sparkSession, path, rows.schema).select(*keys).distinct()
    )
    new_rows = spread_join(rows, existing_keys, keys, "left_anti").select(*rows.columns)
    new_rows.hint("rebalance").write.options(**RAW_LOCAL_FS_OPTIONS).mode(
        "append"
    ).parquet(path)
