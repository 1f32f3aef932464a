"""Streaming alarms for threshold breaches and heartbeat timeouts.

Both jobs keep one row of state per display. Each micro-batch is first reduced with the batch operators, so a
high-volume display does not skew a single task, as it would with a per-key state function.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType
from pyspark.sql.streaming import DataStreamWriter

from fleetpulse.functions.columns import null_as_false, alias_columns
from fleetpulse.functions.times import SECOND, as_date, shift_time, since_epoch
from fleetpulse.operators.normalize import normalize_valid_rows
from fleetpulse.operators.ranking import first_per_group
from fleetpulse.operators.readings import filter_not_null, extract_readings
from fleetpulse.operators.sequences import with_previous_row
from fleetpulse.plans.alerts import detect_alert_starts
from fleetpulse.schemas import (
    DATE,
    DOUBLE,
    LONG,
    SERIES_KEYS,
    TEXT,
    TIME,
    concat_schemas,
    make_schema,
)
from fleetpulse.settings import ALERT_THRESHOLDS, AlertThreshold
from fleetpulse.sinks.layers import read_layer
from fleetpulse.sinks.state import KeyedTable
from fleetpulse.streaming.runner import AVAILABLE_NOW, Pace, StreamJob, append_batch
from fleetpulse.workspace import materialize, run_concurrently

HEARTBEAT_TIMEOUT_SECONDS = 120

ALERTS_SCHEMA = make_schema(
    id_display=LONG,
    metric=TEXT,
    raised_at=TIME,
    id_empresa=LONG,
    id_zona=LONG,
    metric_value=DOUBLE,
)
HEARTBEAT_SCHEMA = make_schema(id_display=LONG, last_received_at=TIME)
LAST_HEARTBEAT_SCHEMA = concat_schemas(
    HEARTBEAT_SCHEMA, make_schema(silent=BooleanType())
)
ALARMS_SCHEMA = concat_schemas(
    HEARTBEAT_SCHEMA, make_schema(raised_at=TIME, cleared_at=TIME)
)


class ThresholdAlerts(StreamJob):
    """Log one alert per threshold breach. Rows that do not advance their display's event time are ignored."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        limits: Sequence[AlertThreshold] = ALERT_THRESHOLDS,
    ):
        super().__init__(spark, folder)
        self.limits = limits
        dimension_schema = make_schema(
            id_display=LONG,
            minute_ts=TIME,
            report_date=DATE,
            id_empresa=LONG,
            id_zona=LONG,
        )
        metric_schema = make_schema(
            **{threshold.column: DOUBLE for threshold in limits}
        )
        self.last_readings = KeyedTable(
            spark,
            f"{self.folder}/last_readings",
            concat_schemas(dimension_schema, metric_schema),
            ["id_display"],
        )

    def writers(self, raw_telemetry: DataFrame) -> list[DataStreamWriter]:
        telemetry = normalize_valid_rows(
            raw_telemetry, SERIES_KEYS, keep_infinite=True
        ).select("seq", *self.last_readings.schema.names)
        return [telemetry.writeStream.foreachBatch(self.handle)]

    def handle(self, telemetry: DataFrame, batch_id: int) -> None:
        state = self.last_readings.read(before=batch_id)
        new_readings = materialize(
            _filter_newer_than(extract_readings(telemetry), state)
        )
        alert_starts = _filter_newer_than(
            detect_alert_starts(
                _drop_out_of_order(new_readings).select(*state.columns).union(state),
                self.limits,
            ),
            state,
        )
        alerts = alert_starts.withColumnRenamed("minute_ts", "raised_at").select(
            *ALERTS_SCHEMA.names
        )
        run_concurrently(
            telemetry.sparkSession,
            lambda: append_batch(alerts, f"{self.folder}/alerts", batch_id),
            lambda: self.last_readings.upsert(
                first_per_group(new_readings, ["id_display"], F.desc("minute_ts")),
                batch_id,
            ),
        )

    def result(self) -> DataFrame:
        return read_layer(self.spark, f"{self.folder}/alerts", ALERTS_SCHEMA)


class HeartbeatAlarms(StreamJob):
    """Raise an alarm for each heartbeat timeout and keep it open until the display's next heartbeat.

    The current time is the maximum ``received_at`` across all rows, so replaying the stream gives the same alarms.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        silence_s: int = HEARTBEAT_TIMEOUT_SECONDS,
    ):
        super().__init__(spark, folder)
        self.silence_s = silence_s
        self.signs = KeyedTable(
            spark, f"{self.folder}/last_signs", LAST_HEARTBEAT_SCHEMA, ["id_display"]
        )
        self.alarms = KeyedTable(
            spark, f"{self.folder}/alarms", ALARMS_SCHEMA, HEARTBEAT_SCHEMA.names
        )

    def writers(self, raw_telemetry: DataFrame) -> list[DataStreamWriter]:
        return [
            raw_telemetry.select("id_display", "received_at").writeStream.foreachBatch(
                self.handle
            )
        ]

    def handle(self, heartbeats: DataFrame, batch_id: int) -> None:
        previous_state = self.signs.read(before=batch_id)
        buckets = materialize(self._slots(heartbeats, previous_state.drop("silent")))
        deadline = shift_time("last_received_at", self.silence_s, SECOND)
        current_state = (
            buckets.groupBy("id_display")
            .agg(F.max("last_sign").alias("last_received_at"))
            .withColumn("silent", buckets.agg(F.max("last_sign")).scalar() > deadline)
        )
        previous_open_alarms, current_open_alarms = (
            filter_not_null(state.filter("silent"), "id_display").withColumns(
                {"raised_at": deadline, "cleared_at": F.lit(None)}
            )
            for state in (previous_state, current_state)
        )
        gap_exceeds_timeout = F.col("first_sign") > shift_time(
            "previous.last_sign", self.silence_s, SECOND
        )
        recoveries = with_previous_row(
            filter_not_null(buckets, "id_display"),
            ["id_display"],
            ["last_sign"],
            "first_sign",
            gap_exceeds_timeout,
        )
        alarms = (
            recoveries.select(
                "id_display",
                *alias_columns(
                    last_received_at="previous.last_sign", cleared_at="first_sign"
                ),
            )
            .withColumn("raised_at", deadline)
            .unionByName(current_open_alarms.drop("silent"))
        )
        run_concurrently(
            heartbeats.sparkSession,
            lambda: self.alarms.revise(previous_open_alarms, alarms, batch_id),
            lambda: self.signs.revise(previous_state, current_state, batch_id),
        )

    def result(self) -> DataFrame:
        return self.alarms.read()

    def _slots(self, heartbeats: DataFrame, state: DataFrame) -> DataFrame:
        """Return each display's first and last heartbeat per time bucket, starting at its last stored heartbeat.

        Buckets are no longer than the timeout, so a timeout cannot occur within one. Rows with a null display id
        are kept because they still advance the current time.
        """
        all_heartbeats = heartbeats.withColumn("known_at", F.lit(None)).union(
            state.select("*", "last_received_at")
        )
        bucket = since_epoch("received_at", self.silence_s * SECOND)
        first_heartbeat = F.coalesce(F.max("known_at"), F.min("received_at"))
        return (
            all_heartbeats.groupBy(
                "id_display",
                *alias_columns(report_date=as_date("received_at"), slot=bucket),
            )
            .agg(
                *alias_columns(
                    first_sign=first_heartbeat, last_sign=F.max("received_at")
                )
            )
            .join(state, "id_display", "left")
            .filter(~null_as_false(F.col("last_sign") < F.col("last_received_at")))
            .drop("slot", "last_received_at")
        )


def _drop_out_of_order(readings: DataFrame) -> DataFrame:
    """Drop readings that arrived after a reading for a later minute from the same display."""
    display_day_keys = ["id_display", "report_date"]
    preceding_frame = (Window.unboundedPreceding, -1)
    later_days_window = (
        Window.partitionBy("id_display")
        .orderBy(F.desc("report_date"))
        .rowsBetween(*preceding_frame)
    )
    later_minutes_window = (
        Window.partitionBy(*display_day_keys)
        .orderBy(F.desc("minute_ts"))
        .rowsBetween(*preceding_frame)
    )
    later_seq_by_day = readings.groupBy(*display_day_keys).agg(
        F.min(F.min("seq")).over(later_days_window).alias("later_seq")
    )
    return (
        readings.join(later_seq_by_day, display_day_keys)
        .withColumn(
            "later_seq", F.least("later_seq", F.min("seq").over(later_minutes_window))
        )
        .filter(~null_as_false(F.col("later_seq") < F.col("seq")))
    )


def _filter_newer_than(df: DataFrame, state: DataFrame) -> DataFrame:
    """Keep rows newer than their display's last stored reading, and all rows of displays without one."""
    high_watermarks = state.select(
        "id_display", F.col("minute_ts").alias("known_minute")
    )
    is_newer = ~null_as_false(F.col("minute_ts") <= F.col("known_minute"))
    return (
        df.join(high_watermarks, "id_display", "left")
        .filter(is_newer)
        .drop("known_minute")
    )


def stream_threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Return one alert for each time a display crossed a CPU, RAM, disk or latency threshold."""
    return ThresholdAlerts(spark, output_dir).run(data_dir, pace)


def stream_silence_alarms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Return one alarm for each time no data was received from a display for over two minutes."""
    return HeartbeatAlarms(spark, output_dir).run(data_dir, pace)
