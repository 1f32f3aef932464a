"""Parse the issue tracker's JSON poll responses and convert issues to typed tickets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from fleetpulse.functions.columns import case_when, named_struct, with_computed
from fleetpulse.functions.text import extract_zone_id
from fleetpulse.functions.times import parse_tracker_time
from fleetpulse.schemas import ISSUE_FIELDS, TEXT, make_schema

# Sort key that orders a ticket's versions from oldest to newest.
VERSION_ORDER = ("fetched_at", "page_id", "issue_no")

# Nested values are declared as strings so Spark keeps their raw JSON and one malformed issue cannot invalidate its page.
_PAGES_SCHEMA = ArrayType(
    make_schema(issues=ArrayType(TEXT), end_of_body=BooleanType())
)
_ISSUE_SCHEMA = make_schema(
    key=TEXT, fields=make_schema(**dict.fromkeys(ISSUE_FIELDS.names, TEXT))
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add each page's ``issues`` as JSON strings, and a rejection ``reason`` for invalid pages."""
    # The parser stops after the first value and returns partial results for malformed JSON. Append a sentinel and
    # treat the body as well-formed only if the sentinel is parsed as the very next value.
    wrapped_body = F.concat(F.lit("["), "body", F.lit(',{"end_of_body":true}]'))
    values = F.col("_values")
    is_well_formed = (F.size(values) == 2) & F.get(values, 1)["end_of_body"]
    reason = case_when(
        [
            (F.col("http_status") != 200, "failed_request"),
            (~is_well_formed.eqNullSafe(True), "malformed_body"),
            (F.col("issues").isNull(), "no_issue_list"),
        ]
    )
    return (
        with_computed(
            pages,
            "_values",
            F.from_json(wrapped_body, _PAGES_SCHEMA, _STRICT_JSON_OPTIONS),
        )
        .withColumn("issues", F.get(values, 0)["issues"])
        .withColumn("reason", reason)
        .drop("_values")
    )


def get_rejected_pages(pages: DataFrame) -> DataFrame:
    """Return failed requests and malformed responses unchanged, each with its rejection ``reason``."""
    return parse_pages(pages).filter(F.col("reason").isNotNull()).drop("issues")


def explode_issues(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per issue, in the export schema plus the issue's position on the page."""
    raw_issues = (
        parse_pages(pages)
        .filter(F.col("reason").isNull())
        .select(
            "page_id", "fetched_at", F.posexplode("issues").alias("position", "text")
        )
    )
    raw_fields = F.col("issue.fields")
    fields = {name: raw_fields[name] for name in ISSUE_FIELDS.names}
    fields.update(
        status=_parse_name_struct(raw_fields["status"]),
        priority=_parse_name_struct(raw_fields["priority"]),
    )
    return with_computed(
        raw_issues, "issue", F.from_json("text", _ISSUE_SCHEMA, _STRICT_JSON_OPTIONS)
    ).select(
        "page_id",
        (F.col("position") + 1).alias("issue_no"),
        "fetched_at",
        F.col("issue.key").alias("issue_key"),
        F.when(raw_fields.isNotNull(), named_struct(**fields)).alias("issue_fields"),
    )


def extract_ticket_versions(pages: DataFrame) -> DataFrame:
    """Return the polled issues as typed tickets, dropping those with a null key or null fields."""
    return parse_tickets(
        explode_issues(pages).filter(
            F.col("issue_key").isNotNull() & F.col("issue_fields").isNotNull()
        )
    )


def parse_tickets(issues: DataFrame) -> DataFrame:
    """Flatten ``issue_fields``, converting timestamps to UTC and extracting the zone id from the description."""
    fields = F.col("issue_fields")
    flat_columns = {
        "summary": fields["summary"],
        "status": fields["status"]["name"],
        "priority": fields["priority"]["name"],
        "id_zona": extract_zone_id(fields["description"]),
        "marked_resolved": fields["resolutiondate"].isNotNull(),
    }
    for column_name, field_name in (
        ("created_at", "created"),
        ("resolved_at", "resolutiondate"),
    ):
        issues = with_computed(
            issues, column_name, parse_tracker_time(fields[field_name])
        )
    return issues.withColumns(flat_columns).drop("issue_fields")


def _parse_name_struct(json_text: Column) -> Column:
    return named_struct(name=F.get_json_object(json_text, "$.name"))
