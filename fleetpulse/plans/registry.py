"""Reconciliation of the display registry against the telemetry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.bits import block_bit_mask, block_index
from fleetpulse.functions.columns import case_when, alias_columns
from fleetpulse.functions.text import normalize_mac
from fleetpulse.operators.components import with_connected_components
from fleetpulse.operators.readings import filter_not_null, get_latest_readings
from fleetpulse.operators.spreading import spread_join
from fleetpulse.sources import landed
from fleetpulse.workspace import materialize


def find_unregistered_macs(raw_telemetry: DataFrame, displays: DataFrame) -> DataFrame:
    """Find telemetry MACs with no exact registry match, and the display they match once normalized, if any."""
    registered = filter_not_null(displays, "mac_addres").select(
        "id_display", F.col("mac_addres").alias("mac")
    )
    likely_display = F.min("id_display").alias("likely_display")
    mac_lookup = registered.groupBy(normalize_mac("mac").alias("canonical")).agg(
        likely_display
    )
    # Rows with the same seq are duplicates. A bitmask counts each seq once and shuffles a block as one value.
    block_aggs = alias_columns(
        seqs=F.bit_or(block_bit_mask("seq")),
        first=F.min("received_at"),
        last=F.max("received_at"),
    )
    mac_aggs = alias_columns(
        captures=F.sum(F.bit_count("seqs")),
        claimed_displays=F.count_distinct("id_display"),
        first_received_at=F.min("first"),
        last_received_at=F.max("last"),
    )
    return (
        filter_not_null(raw_telemetry, "mac")
        .groupBy("mac", "id_display", block_index("seq"))
        .agg(*block_aggs)
        .transform(
            spread_join, registered.select("mac").distinct(), ["mac"], "left_anti"
        )
        .groupBy("mac")
        .agg(*mac_aggs)
        .join(mac_lookup, normalize_mac("mac") == F.col("canonical"), "left")
        .drop("canonical")
    )


def reconcile_registry(telemetry: DataFrame, displays: DataFrame) -> DataFrame:
    """Compare each display's registry entry with its latest reading and report the first discrepancy."""
    registered = displays.select(
        "id_display",
        *alias_columns(
            registered_company="fk_empresa",
            registered_mac="mac_addres",
            listed=F.lit(True),
        )
    )
    reported = get_latest_readings(telemetry).select(
        "id_display",
        *alias_columns(
            reported_company="id_empresa", reported_mac="mac", last_minute="minute_ts"
        )
    )
    checks = [
        (F.col("listed").isNull(), "unregistered"),
        (F.col("last_minute").isNull(), "never_reported"),
        (~F.equal_null("registered_company", "reported_company"), "company_differs"),
        (~F.equal_null("registered_mac", "reported_mac"), "mac_differs"),
    ]
    joined = registered.join(reported, "id_display", "full")
    return joined.withColumn("finding", case_when(checks, "ok")).drop("listed")


def find_identity_groups(raw_telemetry: DataFrame, displays: DataFrame) -> DataFrame:
    """Group display IDs into connected components, linking those that ever shared a MAC in telemetry or registry."""
    display_macs = raw_telemetry.select("id_display", "mac").union(
        displays.select("id_display", "mac_addres")
    )
    distinct_display_macs = filter_not_null(display_macs, "id_display").distinct()
    edges = materialize(
        distinct_display_macs.withColumn(
            "mac", F.nullif(normalize_mac("mac"), F.lit(""))
        )
    )
    components = with_connected_components(edges, "id_display", ["mac"])
    group_sizes = components.groupBy("group_id").agg(
        *alias_columns(
            group_displays=F.count_distinct("id_display"),
            group_macs=F.count_distinct("mac"),
        )
    )
    members = components.select("id_display", "group_id").distinct()
    return spread_join(members, group_sizes, ["group_id"]).select(
        "id_display", "group_id", "group_displays", "group_macs"
    )


def unregistered_macs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MAC addresses that fail the registry lookup, with their likely registry match."""
    return find_unregistered_macs(
        landed.table(spark, data_dir, "raw_telemetry"),
        landed.read_displays(spark, data_dir),
    )


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag displays that are unregistered, never reported, or report a different company or MAC than registered."""
    return reconcile_registry(
        landed.read_telemetry(spark, data_dir), landed.read_displays(spark, data_dir)
    )


def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of display IDs linked by swapped, cloned or re-registered hardware."""
    return find_identity_groups(
        landed.table(spark, data_dir, "raw_telemetry"),
        landed.read_displays(spark, data_dir),
    )
