"""Ingest issue tracker API responses and maintain a table with the latest state of each ticket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from fleetpulse.functions.columns import case_when, alias_columns
from fleetpulse.operators.spreading import spread_join
from fleetpulse.schemas import INT, LONG, TEXT, TIME, concat_schemas, make_schema
from fleetpulse.sinks.layers import append_new_rows, read_layer
from fleetpulse.sinks.state import KeyedTable
from fleetpulse.sources import landed
from fleetpulse.sources.tracker import (
    VERSION_ORDER,
    explode_issues,
    extract_ticket_versions,
    parse_tickets,
    get_rejected_pages,
)
from fleetpulse.workspace import materialize, resolve_output_dir, run_concurrently

PAGE_POSITION_COLUMNS = ("page_id", "issue_no")

_ORIGIN_SCHEMA = make_schema(
    page_id=LONG, issue_no=INT, fetched_at=TIME, issue_key=TEXT
)
_ATTRIBUTES_SCHEMA = make_schema(id_zona=LONG, created_at=TIME, resolved_at=TIME)
_STATE_SCHEMA = concat_schemas(make_schema(status=TEXT), _ATTRIBUTES_SCHEMA)
_STORED_STATE_SCHEMA = concat_schemas(
    _STATE_SCHEMA, make_schema(marked_resolved=BooleanType())
)
POLLED_ISSUES_SCHEMA = concat_schemas(_ORIGIN_SCHEMA, _ATTRIBUTES_SCHEMA)
VERSIONS_SCHEMA = concat_schemas(_ORIGIN_SCHEMA, _STORED_STATE_SCHEMA)
TICKETS_SCHEMA = concat_schemas(
    make_schema(issue_key=TEXT, exported=BooleanType(), versions=LONG),
    _STORED_STATE_SCHEMA,
)


def ingest_pages(pages_df: DataFrame, output_dir: str) -> DataFrame:
    """Store one flattened row per polled issue, quarantine invalid pages, and return all stored rows."""
    path = f"{output_dir}/trusted/polled_issues"
    issues_df = parse_tickets(explode_issues(pages_df)).select(
        *POLLED_ISSUES_SCHEMA.names
    )
    run_concurrently(
        pages_df.sparkSession,
        lambda: append_new_rows(issues_df, path, PAGE_POSITION_COLUMNS),
        lambda: append_new_rows(
            get_rejected_pages(pages_df),
            f"{output_dir}/quarantine/ticket_pages",
            ["page_id"],
        ),
    )
    return read_layer(pages_df.sparkSession, path, POLLED_ISSUES_SCHEMA)


class TicketStore:
    """Stores the latest state of each ticket, along with an append-only log of all polled versions.

    A merge appends new versions to the log and then recomputes the affected tickets from it. Merges are therefore
    idempotent: pages may be duplicated or arrive out of order, and rerunning an interrupted merge completes it.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.table = KeyedTable(
            spark, f"{output_dir}/state/tickets", TICKETS_SCHEMA, ["issue_key"]
        )
        self.log_path = f"{output_dir}/trusted/ticket_versions"

    def start_from(self, export_df: DataFrame) -> None:
        """Set or replace the table's baseline with a tracker export. Polled versions still take precedence."""
        self.table.revise(self.table.read(), self.over(export_df))

    def over(self, export_df: DataFrame) -> DataFrame:
        """Return the export with the latest version of each polled ticket upserted into it."""
        polled_df = self.table.read().filter(F.col("versions") > 0).drop("exported")
        base_df = export_df.withColumns(
            {"exported": F.lit(True), "versions": F.lit(0)}
        ).select(*TICKETS_SCHEMA.names)
        flagged_df = polled_df.join(
            base_df.select("issue_key", "exported"), "issue_key", "left"
        ).fillna(False, ["exported"])
        return base_df.join(polled_df, "issue_key", "left_anti").unionByName(flagged_df)

    def merge(self, pages_df: DataFrame) -> None:
        polled_df = materialize(
            extract_ticket_versions(pages_df).select(*VERSIONS_SCHEMA.names)
        )
        append_new_rows(polled_df, self.log_path, PAGE_POSITION_COLUMNS)
        latest_state = F.max_by(
            F.struct(*_STORED_STATE_SCHEMA.names), F.struct(*VERSION_ORDER)
        )
        updates_df = (
            read_layer(self.spark, self.log_path, VERSIONS_SCHEMA)
            .transform(
                spread_join,
                polled_df.select("issue_key").distinct(),
                ["issue_key"],
                "left_semi",
            )
            .groupBy("issue_key")
            .agg(*alias_columns(versions=F.count("*"), newest=latest_state))
            .join(
                self.table.read().select("issue_key", "exported"), "issue_key", "left"
            )
        )
        self.table.upsert(
            updates_df.fillna(False, ["exported"]).select("*", "newest.*")
        )

    def tickets(self) -> DataFrame:
        """Return each ticket with its merge ``outcome``: inserted by a poll, updated by a poll, or kept as exported."""
        outcome = case_when(
            [(~F.col("exported"), "inserted"), (F.col("versions") > 0, "updated")],
            "kept",
        )
        return self.table.read().select(
            "issue_key", outcome.alias("outcome"), "versions", *_STATE_SCHEMA.names
        )


def ticket_json_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the landed tracker responses into typed rows and return them."""
    pages_df = landed.read_validated_table(spark, data_dir, "ticket_pages")
    return ingest_pages(
        pages_df, resolve_output_dir(spark, "ticket_ingest", output_dir)
    )


def ticket_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert polled tickets into the tracker export and return the latest state of each ticket."""
    store = TicketStore(spark, resolve_output_dir(spark, "ticket_upsert", output_dir))
    store.start_from(landed.tickets(spark, data_dir))
    store.merge(landed.table(spark, data_dir, "ticket_pages"))
    return store.tickets()
