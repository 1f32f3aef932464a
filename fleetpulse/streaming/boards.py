"""Dashboard tables with the latest state per key: hardware cards per display and ticket metrics per zone.

Both are streaming aggregations with one row of state per key, so late or out-of-order data does not affect results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from pyspark.sql.streaming import DataStreamWriter

from fleetpulse.functions.numbers import decimal_divide, total
from fleetpulse.operators.normalize import normalize_valid_rows
from fleetpulse.plans.tickets import MS_PER_MINUTE, repair_ms
from fleetpulse.schemas import DOUBLE, LONG, SERIES_KEYS, TEXT, TIME, make_schema
from fleetpulse.settings import DEFAULT_SLA_MIN
from fleetpulse.sinks.state import KeyedTable
from fleetpulse.sources.tracker import VERSION_ORDER, extract_ticket_versions
from fleetpulse.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    make_upsert_handler,
)
from fleetpulse.workspace import materialize

CARDS_SCHEMA = make_schema(
    id_display=LONG,
    minute_ts=TIME,
    id_empresa=LONG,
    id_zona=LONG,
    cpu_percentual=DOUBLE,
    ram_percentual=DOUBLE,
    disco_percentual=DOUBLE,
    frequencia_atual_ghz=DOUBLE,
    temperatura_atual=DOUBLE,
    temperatura_alta=DOUBLE,
)
TICKETS_SCHEMA = make_schema(
    issue_key=TEXT, id_zona=LONG, created_at=TIME, resolved_at=TIME
)
BOARD_SCHEMA = make_schema(
    id_zona=LONG,
    open_tickets=LONG,
    closed_tickets=LONG,
    within_sla=LONG,
    repairs=LONG,
    repair_ms=DecimalType(22),
)


class LatestCards(StreamJob):
    """Maintain the latest reading for each display. Ties within a minute are broken by earliest arrival."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.cards = KeyedTable(
            spark, f"{self.folder}/cards", CARDS_SCHEMA, ["id_display"]
        )

    def writers(self, raw_telemetry: DataFrame) -> list[DataStreamWriter]:
        latest_card = F.max_by(
            F.struct(*CARDS_SCHEMA.names), F.struct("minute_ts", F.bitwise_not("seq"))
        )
        updates = (
            normalize_valid_rows(raw_telemetry, SERIES_KEYS)
            .groupBy("id_display")
            .agg(latest_card.alias("card"))
            .select("card.*")
        )
        return [
            updates.writeStream.outputMode("update").foreachBatch(
                make_upsert_handler(self.cards)
            )
        ]

    def result(self) -> DataFrame:
        return self.cards.read()


class TicketBoard(StreamJob):
    """Maintain open and closed ticket counts and repair time per zone, using the latest version of each ticket."""

    tables = ("ticket_pages",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        sla_min: int = DEFAULT_SLA_MIN,
    ):
        super().__init__(spark, folder)
        self.sla_min = sla_min
        self.tickets = KeyedTable(
            spark, f"{self.folder}/tickets", TICKETS_SCHEMA, ["issue_key"]
        )
        self.board = KeyedTable(
            spark, f"{self.folder}/board", BOARD_SCHEMA, ["id_zona"]
        )

    def writers(self, pages: DataFrame) -> list[DataStreamWriter]:
        latest_ticket = F.max_by(
            F.struct(*TICKETS_SCHEMA.names), F.struct(*VERSION_ORDER)
        )
        updates = (
            extract_ticket_versions(pages)
            .groupBy("issue_key")
            .agg(latest_ticket.alias("ticket"))
            .select("ticket.*")
        )
        return [updates.writeStream.outputMode("update").foreachBatch(self.handle)]

    def handle(self, updates: DataFrame, batch_id: int) -> None:
        """Update the zone totals by retracting each updated ticket's previous version and adding its new one."""
        updates = materialize(updates)
        previous_tickets = self.tickets.read(before=batch_id).join(
            updates, "issue_key", "left_semi"
        )
        deltas = _sum_by_zone(
            self._shares(updates, 1).union(self._shares(previous_tickets, -1))
        )
        stored_totals = self.board.read(before=batch_id)
        affected_zones = stored_totals.join(
            deltas, stored_totals.id_zona.eqNullSafe(deltas.id_zona), "left_semi"
        )
        self.board.revise(
            affected_zones,
            _sum_by_zone(affected_zones.union(deltas)).filter(
                "open_tickets + closed_tickets > 0"
            ),
            batch_id,
        )
        self.tickets.upsert(updates, batch_id)

    def result(self) -> DataFrame:
        mttr_min = decimal_divide("repair_ms", F.col("repairs") * MS_PER_MINUTE).cast(
            "double"
        )
        return (
            self.board.read()
            .withColumn("mttr_min", mttr_min)
            .drop("repairs", "repair_ms")
        )

    def _shares(self, tickets: DataFrame, sign: int) -> DataFrame:
        """Return each ticket's contribution to the board metrics, with ``sign`` 1 to add it or -1 to retract it."""
        duration_ms = repair_ms()
        is_open = F.col("resolved_at").isNull()
        metrics = (
            is_open,
            ~is_open,
            duration_ms <= self.sla_min * MS_PER_MINUTE,
            duration_ms.isNotNull(),
            duration_ms,
        )
        signed_metrics = (
            (metric.cast(field.dataType) * sign).alias(field.name)
            for metric, field in zip(metrics, BOARD_SCHEMA[1:])
        )
        return tickets.select("id_zona", *signed_metrics)


def _sum_by_zone(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("id_zona").agg(
        *(total(name).alias(name) for name in BOARD_SCHEMA.names[1:])
    )


def stream_latest_cards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Return the current hardware cards for each display."""
    return LatestCards(spark, output_dir).run(data_dir, pace)


def stream_ticket_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Return ticket counts and mean time to repair per zone after processing all tracker polls."""
    return TicketBoard(spark, output_dir).run(data_dir, pace)
