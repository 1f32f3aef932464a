"""Event-time streams over on-time rows: sliding latency windows and a stream-stream join.

Rows are expected in ``received_at`` order. Only rows received close to their capture time are used, which
bounds how far out of order they can be, so a watermark can expire state without dropping any of them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetpulse.functions.columns import alias_columns, with_computed
from fleetpulse.functions.numbers import finite
from fleetpulse.functions.times import (
    SECOND,
    as_date,
    from_event_time,
    parse_time,
    shift_time,
    to_event_time,
)
from fleetpulse.operators.normalize import without_non_finite
from fleetpulse.operators.readings import filter_not_null
from fleetpulse.operators.spreading import spread, with_bloom_filter_match
from fleetpulse.schemas import (
    COMPANY_ZONE_KEYS,
    DOUBLE,
    LONG,
    TEXT,
    TIME,
    concat_schemas,
    make_schema,
)
from fleetpulse.settings import ON_TIME_MIN
from fleetpulse.sinks.layers import (
    RAW_LOCAL_FS_OPTIONS,
    list_date_partitions,
    read_layer,
)
from fleetpulse.sinks.state import KeyedTable
from fleetpulse.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    append_batch,
    make_upsert_handler,
)
from fleetpulse.workspace import exists, materialize

# One row may be early and the next late by the full tolerance. Add one minute for truncation to the minute
# and one for rows that fall exactly on the watermark.
WATERMARK_DELAY = f"{2 * ON_TIME_MIN + 2} minutes"

# Duplicates of a row are first deduplicated across up to this many tasks, before the final pass in a single task.
DEDUP_SALTS = 64

# Processes with a hot (mac, ip, minute) key are salted across this many tasks, with the machine row replicated to each.
JOIN_SALTS = 4
HOT_KEY_THRESHOLD = 32

_ADDRESS_KEYS = ("mac", "ip")
_CAPTURE_KEYS = (*_ADDRESS_KEYS, "minute_ts")
_MACHINE_COLUMNS = ("id_display", "cpu_percentual", "ram_total")
_PROCESS_COLUMNS = ("pid", "nome", "memoria")

LATENCY_WINDOWS_SCHEMA = make_schema(
    id_empresa=LONG,
    id_zona=LONG,
    window_start=TIME,
    pings=LONG,
    lost_pings=LONG,
    mean_latency=DOUBLE,
    max_latency=DOUBLE,
)
ENRICHED_PROCESSES_SCHEMA = make_schema(
    process_seq=LONG,
    telemetry_seq=LONG,
    minute_ts=TIME,
    id_display=LONG,
    pid=LONG,
    nome=TEXT,
    cpu_percentual=DOUBLE,
    ram_share_pct=DOUBLE,
)


def filter_on_time(
    raw_df: DataFrame, required_cols: Sequence[str], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return on-time rows with non-null ``required_cols`` and add ``minute_ts``. Duplicates are kept."""
    captured_at = F.col("captured_at")
    return (
        with_computed(
            filter_not_null(without_non_finite(raw_df), *required_cols),
            "captured_at",
            parse_time("data_hora"),
        )
        .filter(
            captured_at.between(
                shift_time("received_at", -ON_TIME_MIN),
                shift_time("received_at", ON_TIME_MIN),
            )
        )
        .select(
            "seq",
            *required_cols,
            *extra_cols,
            shift_time(captured_at, -F.second(captured_at), SECOND).alias("minute_ts"),
        )
    )


def deduplicate_on_time_rows(
    raw_df: DataFrame, required_cols: Sequence[str], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated on-time rows with non-null ``required_cols``, watermarked on ``event_minute``."""
    dedup_cols = alias_columns(
        event_minute=to_event_time(F.col("minute_ts")),
        salt=F.spark_partition_id() % DEDUP_SALTS,
    )
    return (
        filter_on_time(raw_df, required_cols, extra_cols)
        .select("seq", *required_cols, *extra_cols, *dedup_cols)
        .withWatermark("event_minute", WATERMARK_DELAY)
        .dropDuplicates(["seq", "event_minute", "salt"])
        .dropDuplicates(["seq", "event_minute"])
        .drop("salt")
    )


class ZoneLatency(StreamJob):
    """Aggregate pings, lost pings and latency per zone over sliding windows, including windows still open."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        window_duration: str = "60 minutes",
        slide_duration: str = "15 minutes",
    ):
        super().__init__(spark, folder)
        self.window = F.window("event_minute", window_duration, slide_duration)
        self.windows = KeyedTable(
            spark,
            f"{self.folder}/windows",
            LATENCY_WINDOWS_SCHEMA,
            ["window_start", *COMPANY_ZONE_KEYS],
        )

    def writers(self, raw_telemetry: DataFrame) -> list[DataStreamWriter]:
        valid_latency = F.when(F.col("latencia") >= 0, F.col("latencia"))
        metrics = alias_columns(
            pings=F.count("*"),
            lost_pings=F.count_if(F.col("latencia") < 0),
            mean_latency=F.avg(valid_latency),
            max_latency=F.max(valid_latency),
        )
        updates_df = (
            deduplicate_on_time_rows(raw_telemetry, [*COMPANY_ZONE_KEYS, "latencia"])
            .groupBy(*COMPANY_ZONE_KEYS, self.window)
            .agg(*metrics)
            .withColumn("window_start", from_event_time("window.start"))
        )
        return [
            updates_df.writeStream.outputMode("update").foreachBatch(
                make_upsert_handler(self.windows)
            )
        ]

    def result(self) -> DataFrame:
        return self.windows.read()


class ProcessEnrichment(StreamJob):
    """Join each process to its machine's telemetry for the same minute, regardless of arrival order.

    A watermark advances only between micro-batches, so Spark's stream-stream join would hold a whole backlog in memory.
    Instead, rows are buffered in a date-partitioned Parquet log, and each micro-batch reads only its own time range.
    """

    tables = ("raw_telemetry", "raw_processes")

    def writers(
        self, raw_telemetry: DataFrame, raw_processes: DataFrame
    ) -> list[DataStreamWriter]:
        if exists(self.spark, f"{self.folder}/enriched_processes/_spark_metadata"):
            raise ValueError(
                f"{self.folder} keeps its waiting rows in Spark's state store. Start in a new folder."
            )
        machines_df = filter_on_time(
            raw_telemetry, _ADDRESS_KEYS, _MACHINE_COLUMNS
        ).withColumn("is_process", F.lit(False))
        processes_df = filter_on_time(
            raw_processes, _ADDRESS_KEYS, _PROCESS_COLUMNS
        ).withColumn("is_process", F.lit(True))
        combined_df = machines_df.unionByName(
            processes_df, allowMissingColumns=True
        ).withColumn("report_date", as_date("minute_ts"))
        return [combined_df.writeStream.foreachBatch(self.absorb)]

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the log and write the new join matches it produces."""
        log_path = f"{self.folder}/on_time_rows"
        batch_col = F.col("batch")
        schema = concat_schemas(batch_df.schema, make_schema(batch=LONG))
        append_batch(batch_df, log_path, batch_id, ["report_date"])
        partitions = list_date_partitions(self.spark, log_path).items()
        if not (
            dates := [
                day
                for day, path in partitions
                if exists(self.spark, f"{path}/batch={batch_id}")
            ]
        ):
            return
        log_df = read_layer(self.spark, log_path, schema, dates).filter(
            batch_col <= batch_id
        )
        time_range = (
            log_df.filter(batch_col == batch_id)
            .agg(*(agg_fn("minute_ts").cast(TEXT) for agg_fn in (F.min, F.max)))
            .first()
        )
        in_range_df = log_df.filter(
            F.col("minute_ts").between(
                *(F.lit(bound).cast(TIME) for bound in time_range)
            )
        )
        hot_keys_df = materialize(
            in_range_df.filter("is_process")
            .groupBy(*_CAPTURE_KEYS)
            .count()
            .filter(F.col("count") > HOT_KEY_THRESHOLD)
        )

        def prepare_join_side(
            side: str, predicate: str, value_cols: Sequence[str]
        ) -> DataFrame:
            grouped = in_range_df.filter(predicate).groupBy(
                F.col("seq").alias(f"{side}_seq"), *_CAPTURE_KEYS, *value_cols
            )
            deduplicated_df = grouped.agg(
                (F.min(batch_col) == batch_id).alias(f"new_{side}")
            )
            flagged_df = with_bloom_filter_match(
                deduplicated_df, "crowded", hot_keys_df, _CAPTURE_KEYS
            )
            return flagged_df.withColumn(
                "salts", F.when(F.col("crowded"), JOIN_SALTS).otherwise(1)
            )

        processes_df = prepare_join_side("process", "is_process", _PROCESS_COLUMNS)
        machines_df = prepare_join_side("telemetry", "NOT is_process", _MACHINE_COLUMNS)
        machines_df = machines_df.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
        )
        processes_df = processes_df.withColumn(
            "salt", F.pmod(F.hash("process_seq"), "salts")
        )
        join_keys = [*_CAPTURE_KEYS, "salt"]
        enriched_df = (
            spread(processes_df, *join_keys)
            .join(spread(machines_df, *join_keys), join_keys)
            .filter("new_process OR new_telemetry")
            .withColumn(
                "ram_share_pct",
                finite(F.try_divide(100.0 * F.col("memoria"), "ram_total")),
            )
            .select(*ENRICHED_PROCESSES_SCHEMA.names, F.lit(batch_id).alias("batch"))
        )
        writer = enriched_df.write.partitionBy("batch").options(
            partitionOverwriteMode="dynamic", **RAW_LOCAL_FS_OPTIONS
        )
        writer.mode("overwrite").parquet(f"{self.folder}/enriched_processes")

    def result(self) -> DataFrame:
        return read_layer(
            self.spark, f"{self.folder}/enriched_processes", ENRICHED_PROCESSES_SCHEMA
        )


def stream_zone_latency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Compute latency and lost pings per zone over 60-minute windows that slide every 15 minutes."""
    return ZoneLatency(spark, output_dir).run(data_dir, pace)


def stream_process_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Enrich each on-time process row with its machine's telemetry for that minute and its share of RAM."""
    return ProcessEnrichment(spark, output_dir).run(data_dir, pace)
