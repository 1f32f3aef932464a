"""Crash-safe keyed state tables backed by versioned Parquet folders."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from fleetpulse.functions.columns import alias_columns
from fleetpulse.operators.ranking import first_per_group
from fleetpulse.schemas import LONG, concat_schemas, make_schema
from fleetpulse.sinks.layers import RAW_LOCAL_FS_OPTIONS, create_empty_df
from fleetpulse.workspace import TempFolders, list_children, exists, get_folder_size

_METADATA_SCHEMA = make_schema(_version=LONG, _removed=BooleanType())
_VERSION_NAME_PATTERN = re.compile(
    r"(?P<number>\d{12})-((?P<full>full)|changes|since(?P<since>\d+))-\w+"
)

# Versions below this size cost more to open than to rewrite during compaction.
SMALL_VERSION_BYTES = 1 << 20


class _Version(NamedTuple):
    """A folder containing all changes from version ``since`` through ``number``, inclusive."""

    number: int
    since: int
    path: str


class KeyedTable:
    """A single-writer Parquet table with one row per key.

    Every write goes to a new folder, which becomes visible only once Spark writes its ``_SUCCESS`` marker. Nothing
    is modified in place, so readers always see the last committed state. An upsert writes only a delta. After
    ``max_changes`` deltas the recent ones are compacted, and an older folder is included only once they have grown
    to its size. Write cost therefore scales with the size of the changes rather than the size of the table.

    An instance deletes the folders it wrote once they are no longer needed. Folders from earlier runs are left in
    place; :func:`superseded` lists them.

    Filters on key columns are pushed down to the Parquet scan. Put a time column first in ``keys``: compacted files
    are sorted by key, so reading recent rows skips older row groups.

    Streaming jobs pass their batch id as ``version``. Writes are idempotent: a committed version is not rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_changes: int = 20,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.max_changes = max_changes
        self._written = TempFolders(spark)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the snapshot preceding version ``before``. An unwritten table is empty."""
        versions = self._live_versions(before)
        rows = self._stored(versions)
        return (self._surviving(rows) if len(versions) > 1 else rows).select(
            *self.schema.names
        )

    def has_version(self, version: int) -> bool:
        return version < self._next_number(self._live_versions())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._write(
            self._marked(rows, removed=False),
            self._next_number(self._live_versions()),
            since=0,
        )

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert ``rows``, replacing stored rows with the same key. Keys must be unique within ``rows``."""
        self._apply(self._marked(rows, removed=False), version)

    def revise(
        self, old_rows: DataFrame, new_rows: DataFrame, version: int | None = None
    ) -> None:
        """Replace the stored ``old_rows`` with ``new_rows``, writing only the differences."""
        changes = self._marked(new_rows, removed=False)
        if self.has_version(0):
            combined = changes.unionByName(
                self._marked(old_rows, removed=True)
            ).repartition(*self.keys)
            row_counts = combined.groupBy(*self.schema.names).agg(
                *alias_columns(_sides=F.count("*"), _removed=F.bool_or("_removed"))
            )
            changes = first_per_group(
                row_counts.filter(F.col("_sides") == 1).drop("_sides"),
                self.keys,
                "_removed",
            )
        self._apply(changes, version)

    def _apply(self, changes: DataFrame, version: int | None) -> None:
        versions = self._live_versions()
        number = self._next_number(versions) if version is None else version
        if number < self._next_number(versions):
            return
        if len(versions) <= self.max_changes:
            self._write(changes, number, since=number if versions else 0)
            return
        to_compact = self._worth_merging(versions)
        rows = self._stored(to_compact).unionByName(
            changes.withColumn("_version", F.lit(number))
        )
        self._write(
            self._surviving(rows) if to_compact == versions else self._newest(rows),
            number,
            to_compact[-1].since,
        )

    def _worth_merging(self, versions: list[_Version]) -> list[_Version]:
        """Select the versions to compact.

        Take the newer half of the deltas, then older versions while each is no larger than all newer ones combined.
        """
        *delta_sizes, snapshot_size = (
            get_folder_size(self.spark, version.path) for version in versions
        )
        count = (len(delta_sizes) + 1) // 2
        while count < len(delta_sizes) and delta_sizes[count] <= max(
            sum(delta_sizes[:count]), SMALL_VERSION_BYTES
        ):
            count += 1
        return (
            versions
            if sum(delta_sizes) >= max(snapshot_size, SMALL_VERSION_BYTES)
            else versions[:count]
        )

    def _live_versions(self, before: int | None = None) -> list[_Version]:
        return _live_versions(self.spark, self.path, before)

    @staticmethod
    def _next_number(versions: Sequence[_Version]) -> int:
        return versions[0].number + 1 if versions else 0

    def _stored(self, versions: Sequence[_Version]) -> DataFrame:
        schema = concat_schemas(self.schema, _METADATA_SCHEMA)
        if not versions:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in versions)
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        return first_per_group(rows, self.keys, F.desc("_version"))

    def _surviving(self, rows: DataFrame) -> DataFrame:
        return self._newest(rows).filter(~F.col("_removed"))

    def _marked(self, rows: DataFrame, removed: bool) -> DataFrame:
        typed_columns = (
            F.col(field.name).cast(field.dataType) for field in self.schema
        )
        return rows.select(*typed_columns, F.lit(removed).alias("_removed"))

    def _write(self, rows: DataFrame, number: int, since: int) -> None:
        kind = (
            "full" if since == 0 else "changes" if since == number else f"since{since}"
        )
        self._written.keep_only({version.path for version in self._live_versions()})
        writer = rows.withColumn("_version", F.lit(number).cast("long")).write.options(
            **RAW_LOCAL_FS_OPTIONS
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(self._written.new(f"{self.path}/{number:012d}-{kind}"))


def superseded(spark: SparkSession, folder: str) -> list[str]:
    """List the version paths in ``folder`` that are not needed to read the table or to retry its last write."""
    live = _live_versions(spark, folder)
    if not live:
        return []
    needed = {*live, *_live_versions(spark, folder, before=live[0].number)}
    older = (
        version
        for version in _list_versions(spark, folder)
        if version.number < live[0].number
    )
    return [version.path for version in older if version not in needed]


def _list_versions(spark: SparkSession, folder: str) -> list[_Version]:
    versions = []
    for name in list_children(spark, folder):
        if match := _VERSION_NAME_PATTERN.fullmatch(name):
            since = 0 if match["full"] else match["since"] or match["number"]
            versions.append(
                _Version(int(match["number"]), int(since), f"{folder}/{name}")
            )
    return versions


def _live_versions(
    spark: SparkSession, folder: str, before: int | None = None
) -> list[_Version]:
    """Return the committed versions that make up the table, newest first."""
    live = []
    for version in reversed(_list_versions(spark, folder)):
        if (before is None or version.number < before) and exists(
            spark, f"{version.path}/_SUCCESS"
        ):
            live.append(version)
            before = version.since
    return live
