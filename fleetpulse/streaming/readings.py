"""Streams that deduplicate to one reading per display and minute, no matter how late a row arrives.

A watermark would drop very late rows, and without one the state store would grow without bound. Instead, the
minutes already seen are stored in a table as one bitmask per display and hour, and each micro-batch reads only the
dates it affects. Rows are expected in ``seq`` order, so the first row to arrive is the one that is kept.
"""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetpulse.functions.columns import alias_columns
from fleetpulse.functions.numbers import percent, total
from fleetpulse.functions.times import (
    as_date,
    time_diff,
    hour_start,
    start_of_day,
    shift_time,
)
from fleetpulse.operators.dates import collect_distinct_dates, filter_by_dates
from fleetpulse.operators.heartbeats import (
    minute_bit,
    build_reading_masks,
    masks_to_intervals,
)
from fleetpulse.operators.normalize import normalize_valid_rows, get_rejected_rows
from fleetpulse.operators.readings import filter_not_null, extract_readings
from fleetpulse.operators.sequences import merge_nearby_spans
from fleetpulse.schemas import (
    DATE,
    DOUBLE,
    LONG,
    SERIES_KEYS,
    TIME,
    concat_schemas,
    reading_schema,
    make_schema,
)
from fleetpulse.settings import LOST_PING_SENTINEL, OUTAGE_TOLERANCE_MIN
from fleetpulse.sinks.layers import read_layer
from fleetpulse.sinks.state import KeyedTable
from fleetpulse.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    append_batch,
    create_parquet_sink,
)
from fleetpulse.workspace import materialize, run_concurrently

_SERIES_SCHEMA = make_schema(**dict.fromkeys(SERIES_KEYS, LONG))
DISPLAY_HOUR_SCHEMA = make_schema(report_date=DATE, hour_start=TIME, id_display=LONG)
SEEN_MINUTES_SCHEMA = concat_schemas(DISPLAY_HOUR_SCHEMA, make_schema(seen=LONG))
HOUR_KEYS_SCHEMA = concat_schemas(DISPLAY_HOUR_SCHEMA, make_schema(id_empresa=LONG))
HOUR_SUMS_SCHEMA = make_schema(
    readings=LONG, pings=LONG, latency_sum=DOUBLE, lost_pings=LONG
)
SESSIONS_SCHEMA = concat_schemas(
    _SERIES_SCHEMA,
    make_schema(first_minute=TIME, last_minute=TIME, readings=LONG, next_start=TIME),
)
OUTAGES_SCHEMA = concat_schemas(
    _SERIES_SCHEMA, make_schema(started_at=TIME, ended_at=TIME, downtime_min=LONG)
)


class ReadingStream(StreamJob):
    """Base class for streams that deduplicate raw telemetry and pass each reading to :meth:`absorb` once."""

    # Trusted-layer columns that the stream needs in addition to a reading's key columns.
    values: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.schema = reading_schema(self.values)
        self.seen = KeyedTable(
            spark,
            f"{self.folder}/seen_minutes",
            SEEN_MINUTES_SCHEMA,
            DISPLAY_HOUR_SCHEMA.names,
        )

    def writers(self, raw_telemetry: DataFrame) -> list[DataStreamWriter]:
        # Spark cannot push column pruning down from inside foreachBatch, so select the columns first.
        return [
            normalize_valid_rows(raw_telemetry, SERIES_KEYS)
            .select(*self.schema.names)
            .writeStream.foreachBatch(self.handle)
        ]

    def handle(self, telemetry_df: DataFrame, batch_id: int) -> None:
        candidates_df = self.offered(telemetry_df)
        dates = collect_distinct_dates(candidates_df)
        if not dates:
            return
        new_df = (
            candidates_df.join(
                filter_by_dates(self.seen.read(before=batch_id), dates),
                DISPLAY_HOUR_SCHEMA.names,
                "left",
            )
            .fillna(0, ["seen"])
            .withColumn("minutes", F.col("minutes").bitwiseAND(F.bitwise_not("seen")))
            .filter(F.col("minutes") != 0)
        )
        if batch_id > 0:
            new_df = materialize(new_df)
        masks_df = new_df.groupBy(*DISPLAY_HOUR_SCHEMA.names).agg(
            F.bit_or(F.col("seen").bitwiseOR(F.col("minutes"))).alias("seen")
        )
        run_concurrently(
            telemetry_df.sparkSession,
            lambda: self.seen.upsert(masks_df, batch_id),
            lambda: self.absorb(new_df, dates, batch_id),
        )

    def offered(self, telemetry_df: DataFrame) -> DataFrame:
        """Return the batch's readings with ``hour_start`` and a ``minutes`` bitmask marking each reading's minute."""
        mask_cols = {"hour_start": hour_start("minute_ts"), "minutes": minute_bit()}
        return materialize(extract_readings(telemetry_df)).withColumns(mask_cols)

    @abstractmethod
    def absorb(self, new_df: DataFrame, dates: Sequence[date], batch_id: int) -> None:
        """Update the stream's tables with the previously unseen rows in ``new_df``. The batch covers ``dates``."""


class TrustedReadings(ReadingStream):
    """Append deduplicated readings to a log and quarantine rows that lack an id or a valid timestamp."""

    values = (
        "cpu_percentual",
        "ram_percentual",
        "disco_percentual",
        "latencia",
        "upload_mb",
        "download_mb",
        "mac",
        "boot_time",
    )

    def writers(self, raw_telemetry: DataFrame) -> list[DataStreamWriter]:
        quarantine_writer = create_parquet_sink(
            get_rejected_rows(raw_telemetry, SERIES_KEYS), f"{self.folder}/quarantine"
        )
        return [*super().writers(raw_telemetry), quarantine_writer]

    def absorb(self, new_df: DataFrame, dates: Sequence[date], batch_id: int) -> None:
        append_batch(
            new_df.select(*self.schema.names),
            f"{self.folder}/readings",
            batch_id,
            ["report_date"],
        )

    def result(self) -> DataFrame:
        return read_layer(self.spark, f"{self.folder}/readings", self.schema).drop(
            "report_date"
        )


class HourlyStability(ReadingStream):
    """Aggregate uptime and latency per display and hour. Sums are stored so that late readings can be added."""

    values = ("latencia",)

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.hours = KeyedTable(
            spark,
            f"{self.folder}/hours",
            concat_schemas(HOUR_KEYS_SCHEMA, HOUR_SUMS_SCHEMA),
            HOUR_KEYS_SCHEMA.names,
        )

    def absorb(self, new_df: DataFrame, dates: Sequence[date], batch_id: int) -> None:
        sums = alias_columns(
            readings=F.count("*"),
            pings=F.count("latencia"),
            latency_sum=total("latencia"),
            lost_pings=F.count_if(F.col("latencia") == LOST_PING_SENTINEL),
        )
        increments_df = new_df.groupBy(*HOUR_KEYS_SCHEMA.names).agg(*sums)
        existing_df = filter_by_dates(self.hours.read(before=batch_id), dates).join(
            increments_df, HOUR_KEYS_SCHEMA.names, "left_semi"
        )
        grouped = existing_df.unionByName(increments_df).groupBy(
            *HOUR_KEYS_SCHEMA.names
        )
        self.hours.upsert(
            grouped.agg(*(F.sum(name).alias(name) for name in HOUR_SUMS_SCHEMA.names)),
            batch_id,
        )

    def result(self) -> DataFrame:
        metrics = alias_columns(
            uptime=percent("readings", F.lit(60), 1).cast("double"),
            mean_latency=F.try_divide("latency_sum", "pings"),
        )
        return self.hours.read().select(
            "id_empresa", "id_display", "hour_start", "readings", *metrics, "lost_pings"
        )


class OnlineSessions(ReadingStream):
    """Sessionize each series into periods of continuous uptime. A late reading may extend a session or merge two.

    Each session is keyed by the start of the next one, so a batch can read only the sessions it may change:
    those whose next session, if any, starts on or after the batch's first date.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        tolerance_min: int = OUTAGE_TOLERANCE_MIN,
    ):
        super().__init__(spark, folder)
        self.tolerance_min = tolerance_min
        self.sessions = KeyedTable(
            spark,
            f"{self.folder}/sessions",
            SESSIONS_SCHEMA,
            ["next_start", *SERIES_KEYS],
        )

    def offered(self, telemetry_df: DataFrame) -> DataFrame:
        """Aggregate the batch into bitmasks. Sessions need no value columns, so individual rows are not shuffled."""
        return build_reading_masks(telemetry_df).withColumn(
            "report_date", as_date("hour_start")
        )

    def absorb(self, new_df: DataFrame, dates: Sequence[date], batch_id: int) -> None:
        self.sessions.revise(
            *self._before_and_after(new_df, dates[0], batch_id), batch_id
        )

    def result(self) -> DataFrame:
        online_min = (time_diff("first_minute", "last_minute") + 1).alias("online_min")
        started_at = F.col("first_minute").alias("started_at")
        return self.sessions.read().select(
            *SERIES_KEYS, started_at, "last_minute", "readings", online_min
        )

    def _before_and_after(
        self, new_df: DataFrame, first_date: date, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the sessions that the new readings may affect, before and after merging those readings in."""
        may_change = F.col("next_start").isNull() | (
            F.col("next_start") >= start_of_day(F.lit(first_date))
        )
        affected_keys_df = new_df.select(*SERIES_KEYS).distinct()
        before_df = (
            self.sessions.read(before=batch_id)
            .filter(may_change)
            .join(affected_keys_df, list(SERIES_KEYS), "left_semi")
        )
        intervals_df = before_df.drop("next_start").unionByName(
            masks_to_intervals(new_df).drop("report_date")
        )
        next_start = F.lead("first_minute").over(
            Window.partitionBy(*SERIES_KEYS).orderBy("first_minute")
        )
        return before_df, merge_nearby_spans(
            intervals_df, SERIES_KEYS, self.tolerance_min
        ).withColumn("next_start", next_start)


class LiveOutages(OnlineSessions):
    """Track outages as the gaps between sessions. A late reading shortens, splits or removes the outage it falls in."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        tolerance_min: int = OUTAGE_TOLERANCE_MIN,
    ):
        super().__init__(spark, folder, tolerance_min)
        self.outages = KeyedTable(
            spark,
            f"{self.folder}/outages",
            OUTAGES_SCHEMA,
            ["started_at", "id_display"],
        )

    def absorb(self, new_df: DataFrame, dates: Sequence[date], batch_id: int) -> None:
        before_df, after_df = self._before_and_after(new_df, dates[0], batch_id)
        after_df = materialize(after_df)
        run_concurrently(
            new_df.sparkSession,
            lambda: self.sessions.revise(before_df, after_df, batch_id),
            lambda: self.outages.revise(
                _get_session_gaps(before_df), _get_session_gaps(after_df), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.outages.read()


def _get_session_gaps(sessions_df: DataFrame) -> DataFrame:
    bounds = alias_columns(
        started_at=shift_time("last_minute", 1), ended_at="next_start"
    )
    gaps_df = filter_not_null(sessions_df, "next_start").select(*SERIES_KEYS, *bounds)
    return gaps_df.withColumn("downtime_min", time_diff("started_at", "ended_at"))


def stream_trusted_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Build the trusted table with exactly one reading per display and minute."""
    return TrustedReadings(spark, output_dir).run(data_dir, pace)


def stream_hourly_stability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Compute hourly uptime and latency per display, including late-arriving rows."""
    return HourlyStability(spark, output_dir).run(data_dir, pace)


def stream_online_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Compute each display's sessions of continuous uptime."""
    return OnlineSessions(spark, output_dir).run(data_dir, pace)


def stream_outages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Compute the outages that remain after all late heartbeats are applied."""
    return LiveOutages(spark, output_dir).run(data_dir, pace)
