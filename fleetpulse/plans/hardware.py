"""Hardware analyses: latest state, placement history, reboots, thermal stress and disk growth."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import alias_columns
from fleetpulse.functions.numbers import GB, clamp
from fleetpulse.functions.text import boot_changed
from fleetpulse.functions.times import MINUTES_PER_DAY, time_diff, since_epoch
from fleetpulse.operators.heartbeats import build_hourly_masks
from fleetpulse.operators.lookups import with_zone_name
from fleetpulse.operators.readings import (
    filter_not_null,
    get_latest_readings,
    extract_readings,
)
from fleetpulse.operators.sequences import (
    readings_to_spans,
    compute_state_runs,
    with_previous_row,
)
from fleetpulse.operators.spreading import with_bloom_filter_match
from fleetpulse.schemas import COMPANY_ZONE_KEYS, SERIES_KEYS
from fleetpulse.settings import OUTAGE_TOLERANCE_MIN
from fleetpulse.sources import landed
from fleetpulse.workspace import materialize

MACHINE_STATE_COLUMNS = (
    "mac",
    "ip",
    "processador_nome",
    "cpu_percentual",
    "ram_percentual",
    "disco_percentual",
)

MIN_DISK_READINGS = 30
MIN_DISK_GROWTH_GB_PER_DAY = 0.001


def build_inventory(telemetry: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each display's latest reading and how many minutes it lags behind the fleet's latest reading.

    String aggregates force a sort-based aggregation, so the latest minutes are found first using only numeric values.
    """
    valid_rows = filter_not_null(telemetry, *SERIES_KEYS)
    hourly_masks = build_hourly_masks(
        valid_rows,
        ["id_display"],
        first_minute=F.min("minute_ts"),
        minute_ts=F.max("minute_ts"),
    )
    time_bounds = alias_columns(
        first_minute=F.min("first_minute"), minute_ts=F.max("minute_ts")
    )
    spans = materialize(
        hourly_masks.groupBy("id_display").agg(
            *time_bounds, F.sum(F.bit_count("minutes")).alias("readings")
        )
    )
    latest_readings = get_latest_readings(
        with_bloom_filter_match(
            valid_rows, "is_last", spans, ["id_display", "minute_ts"]
        ).filter("is_last")
    )
    displays = latest_readings.join(spans.drop("minute_ts"), "id_display")
    staleness_min = time_diff(
        "minute_ts", spans.agg(F.max("minute_ts")).scalar()
    ).alias("silent_min")
    return with_zone_name(displays, zones).select(
        "id_display",
        "minute_ts",
        *COMPANY_ZONE_KEYS,
        "zone_name",
        *MACHINE_STATE_COLUMNS,
        "readings",
        "first_minute",
        staleness_min,
    )


def build_placement_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each display's company and zone. Each row is valid until the next one starts."""
    display_window = Window.partitionBy("id_display").orderBy("first_minute")
    return compute_state_runs(
        readings_to_spans(readings), ["id_display"], COMPANY_ZONE_KEYS
    ).select(
        "id_display",
        F.row_number().over(display_window).alias("placement_no"),
        *COMPANY_ZONE_KEYS,
        *alias_columns(
            valid_from="first_minute",
            valid_to=F.lead("first_minute").over(display_window),
        ),
        "last_minute",
        "readings",
    )


def detect_reboots(
    readings: DataFrame, tolerance_min: int = OUTAGE_TOLERANCE_MIN
) -> DataFrame:
    """Return the readings whose boot time differs from the display's previous non-null boot time."""
    previous = F.col("previous")
    is_reboot = previous.isNotNull() & boot_changed("boot_time", previous["boot_time"])
    gap_min = time_diff(previous["minute_ts"], "minute_ts")
    reboot_columns = alias_columns(
        previous_boot_time=previous["boot_time"],
        gap_min=gap_min,
        after_outage=gap_min > tolerance_min,
        reboot_no=F.row_number().over(
            Window.partitionBy("id_display").orderBy("minute_ts")
        ),
    )
    reboots = with_previous_row(
        filter_not_null(readings, "boot_time"),
        ["id_display"],
        ["boot_time"],
        where=is_reboot,
    )
    return reboots.select(
        "id_display", "minute_ts", *COMPANY_ZONE_KEYS, "boot_time", *reboot_columns
    )


def compute_thermal_stress(readings: DataFrame) -> DataFrame:
    """Aggregate overheating per processor model and hour of day, with clock ratios for hot and normal readings."""
    temperature = F.col("temperatura_atual")
    is_hot = temperature >= F.col("temperatura_alta")
    clock_ratio = F.when(
        F.col("frequencia_max") > 0, F.try_divide("frequencia_atual", "frequencia_max")
    )
    aggregates = alias_columns(
        readings=F.count("*"),
        hot_readings=F.count_if(is_hot),
        critical_readings=F.count_if(temperature >= F.col("temperatura_critica")),
        hot_displays=F.count_distinct(F.when(is_hot, F.col("id_display"))),
        max_temperature=F.max(temperature),
        hot_clock_ratio=F.avg(F.when(is_hot, clock_ratio)),
        normal_clock_ratio=F.avg(F.when(~is_hot, clock_ratio)),
    )
    temperature_readings = filter_not_null(
        readings, "temperatura_atual", "temperatura_alta"
    )
    return temperature_readings.groupBy(
        "processador_nome", F.hour("minute_ts").alias("hour_of_day")
    ).agg(*aggregates)


def forecast_disk_usage(
    readings: DataFrame,
    min_readings: int = MIN_DISK_READINGS,
    min_growth: float = MIN_DISK_GROWTH_GB_PER_DAY,
) -> DataFrame:
    """Estimate each display's disk growth rate by linear regression, and the days until the disk is full."""
    slope = F.regr_slope("disco_usado", since_epoch("minute_ts")) * MINUTES_PER_DAY / GB
    aggregates = alias_columns(
        readings=F.count("*"),
        last_minute=F.max("minute_ts"),
        free_gb=F.max_by(F.col("total_disco") - F.col("disco_usado"), "minute_ts") / GB,
        growth_gb_per_day=F.when(
            F.min("disco_usado") == F.max("disco_usado"), 0.0
        ).otherwise(slope),
    )
    days_to_full = clamp(F.try_divide("free_gb", "growth_gb_per_day"), low=0)
    return (
        filter_not_null(readings, "disco_usado", "total_disco")
        .groupBy("id_display")
        .agg(*aggregates)
        .filter(F.col("readings") >= min_readings)
        .withColumn(
            "days_to_full",
            F.when(F.col("growth_gb_per_day") > min_growth, days_to_full),
        )
    )


def display_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet inventory: each display's last known placement, hardware and load."""
    return build_inventory(
        landed.read_telemetry(spark, data_dir), landed.read_zones(spark, data_dir)
    )


def display_placement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each display's company and zone assignments."""
    return build_placement_history(
        extract_readings(landed.read_telemetry(spark, data_dir))
    )


def reboot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reboot and whether it followed an outage."""
    return detect_reboots(extract_readings(landed.read_telemetry(spark, data_dir)))


def thermal_stress_by_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overheating and clock throttling statistics per processor model and hour of day."""
    return compute_thermal_stress(
        extract_readings(landed.read_telemetry(spark, data_dir))
    )


def disk_full_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast when each display's disk will be full."""
    return forecast_disk_usage(extract_readings(landed.read_telemetry(spark, data_dir)))
