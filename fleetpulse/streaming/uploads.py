"""Ingest each CSV upload exactly once as it arrives, and record every file's outcome in a ledger."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.streaming import DataStreamWriter

from fleetpulse.functions.columns import case_when, alias_columns
from fleetpulse.functions.times import as_date, parse_time
from fleetpulse.operators.normalize import normalize_valid_rows
from fleetpulse.operators.spreading import spread_join
from fleetpulse.schemas import (
    DATE,
    LONG,
    PROCESSES,
    TELEMETRY,
    TEXT,
    Layer,
    make_schema,
)
from fleetpulse.sinks.layers import read_layer
from fleetpulse.sinks.state import KeyedTable
from fleetpulse.sources.trusted import uploaded_schema
from fleetpulse.sources.uploads import (
    REJECTED_LINE_COLUMNS,
    UPLOAD_SCHEMAS,
    classify_uploads,
    materialize_parsed_lines,
)
from fleetpulse.streaming.runner import AVAILABLE_NOW, Pace, StreamJob, append_batch
from fleetpulse.workspace import materialize, run_concurrently

LEDGER_SCHEMA = make_schema(
    object_key=TEXT,
    kind=TEXT,
    file_date=DATE,
    outcome=TEXT,
    duplicate_of=TEXT,
    trusted_rows=LONG,
    rejected_lines=LONG,
    capture_dates=ArrayType(DATE),
    digest=TEXT,
)

# Files that match on these columns are duplicate uploads.
_FILE_DEDUP_KEYS = ["file_date", "kind", "digest"]


class UploadLedger(StreamJob):
    """Write trusted rows, rejected lines and one ledger row per file. Files are expected in upload order."""

    tables = ("raw_files",)

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.ledger = KeyedTable(
            spark,
            f"{self.folder}/ledger",
            LEDGER_SCHEMA,
            [*_FILE_DEDUP_KEYS, "object_key"],
        )

    def writers(self, raw_files: DataFrame) -> list[DataStreamWriter]:
        return [classify_uploads(raw_files).writeStream.foreachBatch(self.handle)]

    def handle(self, files_df: DataFrame, batch_id: int) -> None:
        """Load a micro-batch of files. The ledger is written last, so an interrupted batch is reprocessed in full."""
        outcomes_df = materialize(self._outcomes(files_df, batch_id))
        new_files_df = files_df.join(
            outcomes_df.filter(F.col("outcome") == "loaded"), "object_key", "left_semi"
        )
        load_actions = (
            partial(self._load, new_files_df, layer, batch_id)
            for layer in (TELEMETRY, PROCESSES)
        )
        with_counts_df = outcomes_df.join(
            DataFrame.union(*run_concurrently(files_df.sparkSession, *load_actions)),
            "object_key",
            "left",
        )
        entries_df = with_counts_df.withColumn(
            "capture_dates", F.coalesce("capture_dates", F.array())
        )
        self.ledger.upsert(
            entries_df.fillna(0, ["trusted_rows", "rejected_lines"]), batch_id
        )

    def trusted_rows(self, layer: Layer) -> DataFrame:
        """Return the trusted rows that the stream has written to ``layer``."""
        return read_layer(
            self.spark, f"{self.folder}/trusted/{layer.name}", uploaded_schema(layer)
        )

    def result(self) -> DataFrame:
        return self.ledger.read().drop("digest")

    def _outcomes(self, files_df: DataFrame, batch_id: int) -> DataFrame:
        digests_df = materialize(
            files_df.withColumn("digest", F.sha2("content", 256)).drop("content")
        )
        already_loaded_df = (
            self.ledger.read(before=batch_id)
            .join(digests_df, _FILE_DEDUP_KEYS, "left_semi")
            .filter("outcome = 'loaded'")
        )
        # Ledger rows have no upload time and nulls sort first, so files that are already loaded take precedence.
        candidates_df = digests_df.filter("selected").unionByName(
            already_loaded_df, allowMissingColumns=True
        )
        first_key = F.min(F.struct("uploaded_at", "object_key"))["object_key"].alias(
            "first"
        )
        is_duplicate = F.col("first") != F.col("object_key")
        outcome = case_when(
            [(~F.col("selected"), "ignored"), (is_duplicate, "duplicate")], "loaded"
        )
        outcome_cols = {
            "outcome": outcome,
            "duplicate_of": F.when(is_duplicate, F.col("first")),
        }
        return spread_join(
            digests_df,
            candidates_df.groupBy(*_FILE_DEDUP_KEYS).agg(first_key),
            _FILE_DEDUP_KEYS,
            "left",
        ).withColumns(outcome_cols)

    def _load(self, files_df: DataFrame, layer: Layer, batch_id: int) -> DataFrame:
        """Write the valid and rejected lines of a layer's files, and return line counts and capture dates per file."""
        lines_df = materialize_parsed_lines(
            files_df.filter(F.col("kind") == layer.upload_kind),
            UPLOAD_SCHEMAS[layer.upload_kind],
        )
        is_valid = F.col("reason").isNull()
        valid_df = normalize_valid_rows(lines_df.filter(is_valid)).select(
            *uploaded_schema(layer).names
        )
        append_batch(
            valid_df, f"{self.folder}/trusted/{layer.name}", batch_id, ["file_date"]
        )
        append_batch(
            lines_df.filter(~is_valid).select(*REJECTED_LINE_COLUMNS),
            f"{self.folder}/quarantine/{layer.name}",
            batch_id,
        )
        dates = F.sort_array(
            F.collect_set(F.when(is_valid, as_date(parse_time("data_hora"))))
        )
        file_stats = alias_columns(
            trusted_rows=F.count_if(is_valid),
            rejected_lines=F.count_if(~is_valid),
            capture_dates=dates,
        )
        return lines_df.groupBy("object_key").agg(*file_stats)


def stream_upload_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Return each upload's outcome (ignored, duplicate or loaded) with its row counts and capture dates."""
    return UploadLedger(spark, output_dir).run(data_dir, pace)
