"""Read and parse the agents' CSV uploads.

Each upload has its own header with columns in any order, but Spark's CSV reader matches columns by position.
Files are therefore split into records, each record is parsed with Spark's CSV parser, and its fields are resolved
by name against that file's header.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from fleetpulse.functions.columns import (
    case_when,
    null_as_false,
    bind_once,
    alias_columns,
    collect_ordered_list,
    with_computed,
)
from fleetpulse.functions.times import (
    SECOND,
    as_date,
    from_event_time,
    parse_time,
    since_epoch,
)
from fleetpulse.operators.normalize import rejection_reason
from fleetpulse.operators.spreading import spread
from fleetpulse.schemas import AGENT_PROCESS, AGENT_TELEMETRY, DOUBLE
from fleetpulse.workspace import materialize

# File name conventions: the prefix determines an upload's schema, and the name also contains its date.
UPLOAD_SCHEMAS = {"dados": AGENT_TELEMETRY, "processos": AGENT_PROCESS}
OTHER_KIND = "other"
NAME_DATE_FORMAT = "dd_MM_yyyy"

BYTE_ORDER_MARK = "\ufeff"

# ``seq`` packs the file's upload time in epoch seconds into the high bits and the line number into this many low bits.
_LINE_BITS = 30

REJECTED_LINE_COLUMNS = ("object_key", "line_no", "line", "file_date", "reason")

# Files read from a folder are split into chunks of roughly this many lines.
LINES_PER_CHUNK = 20_000

# A record ends at the first unquoted line break. A quote that does not open a field, or is not properly closed, is literal.
_CSV_RECORD_PATTERN = r'(?:[^"\r\n]++|\r(?!\n)|(?<![^, \n])"[^"]*+(?:""[^"]*+)*+"(?= *+(?:,|\r?\n|\z))|")++'

# Sentinel field appended to each record. If it is parsed at the expected index, the record has the right field count.
_END_SENTINEL = "\ufffe"

# The parser fails the job on a record with more than ``maxColumns`` fields, so such records are not passed to it.
_MAX_FIELDS = 100_000
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "maxColumns": str(_MAX_FIELDS),
}

_DECIMAL_PATTERN = (
    r"(?i)^\s*[+-]?((\d++\.?\d*+|\.\d++)(e[+-]?\d++)?|nan|inf|infinity)\s*\z"
)


def read_upload_folder(
    spark: SparkSession,
    folder: str,
    dates: Sequence[date] | None = None,
    piece_size: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Read the files under ``folder`` line by line into the ``raw_files`` schema.

    A large file is split into chunks, one per row, each with the header and its line offset in ``lines_before``.
    Chunks end only after a line that is a complete record. If ``dates`` is given, files whose names contain none of
    those dates are not opened.
    """
    glob_pattern = (
        "*"
        if dates is None
        else "*{" + ",".join(f"{day:%d_%m_%Y}" for day in dates) + "}*"
    )
    raw_lines = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=glob_pattern, lineSep="\n"
    ).text(folder)
    line = F.col("value")
    metadata = F.col("_metadata")
    source_columns = alias_columns(
        object_key=F.url_decode(
            F.replace(metadata.file_path, F.lit("+"), F.lit("%2B"))
        ),
        uploaded_at=from_event_time(metadata.file_modification_time),
        position=F.array(metadata.file_block_start, F.monotonically_increasing_id()),
    )
    preceding_window = (
        Window.partitionBy("object_key")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    header = F.first(
        F.when(line.rlike(rf"[^\r{BYTE_ORDER_MARK}]"), line), ignorenulls=True
    ).over(preceding_window)
    quote_count, comma_count = (F.regexp_count(line, F.lit(char)) for char in '",')
    is_complete_record = (quote_count % 2 == 0) & (
        comma_count >= F.regexp_count("header", F.lit(","))
    )
    aggregations = alias_columns(
        header=F.min_by("header", "line_no"),
        lines=collect_ordered_list(line, "line_no"),
        first=F.min("line_no"),
    )
    chunks = (
        raw_lines.select(line, *source_columns)
        .withColumns({"header": header, "line_no": F.count("*").over(preceding_window)})
        .withColumn(
            "piece",
            F.floor(F.count_if(is_complete_record).over(preceding_window) / piece_size),
        )
        .groupBy("object_key", "uploaded_at", "piece")
        .agg(*aggregations)
    )
    content = F.concat_ws("\n", "header", "lines", F.lit(""))
    line_offset = F.greatest(F.col("first") - 1, F.lit(0)).cast("int")
    return chunks.select(
        "object_key",
        "uploaded_at",
        *alias_columns(content=content, lines_before=line_offset),
    )


def classify_uploads(files: DataFrame) -> DataFrame:
    """Add the ``kind``, ``file_date`` and ``selected`` columns, derived from each file's base name."""
    file_name = F.substring_index("object_key", "/", -1)
    kind = case_when(
        [(file_name.startswith(f"{prefix}_"), prefix) for prefix in UPLOAD_SCHEMAS],
        OTHER_KIND,
    )
    file_date = as_date(
        parse_time(
            F.regexp_extract(file_name, r"\d{2}_\d{2}_\d{4}", 0), NAME_DATE_FORMAT
        )
    )
    is_selected = (F.col("kind") != OTHER_KIND) & F.col("file_date").isNotNull()
    return (
        with_computed(files, "file_date", file_date)
        .withColumn("kind", kind)
        .withColumn("selected", is_selected)
    )


def filter_uploads(
    files: DataFrame, kind: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Return the uploads of ``kind`` that have a valid file date, optionally restricted to ``dates``."""
    uploads = classify_uploads(files).filter(
        F.col("selected") & (F.col("kind") == kind)
    )
    return (
        uploads
        if dates is None
        else uploads.filter(F.col("file_date").isin(list(dates)))
    )


def with_lines(files: DataFrame) -> DataFrame:
    """Replace ``content`` with its non-empty ``lines`` and its ``header`` column names, ignoring CSV quoting."""
    content = F.replace(
        F.ltrim("content", F.lit(BYTE_ORDER_MARK)), F.lit("\r\n"), F.lit("\n")
    )
    split_df = with_computed(files, "lines", F.array_remove(F.split(content, "\n"), ""))
    column_names = F.transform(
        F.split(F.get("lines", 0), ","), lambda name: F.trim(name)
    )
    return with_computed(split_df, "header", column_names).drop("content")


def parse_csv_fields(record: Column, num_fields: int) -> Column:
    """Parse the first ``num_fields`` fields of a CSV record into a string array. Empty or missing fields are null."""
    field_names = [f"field_{index}" for index in range(num_fields)]
    is_parsable = (F.octet_length(record) < _MAX_FIELDS) | (
        F.regexp_count(record, F.lit(",")) < _MAX_FIELDS
    )
    parsed = F.from_csv(
        F.when(is_parsable, record),
        ", ".join(f"{name} string" for name in field_names),
        _CSV_OPTIONS,
    )
    return bind_once(
        parsed, lambda fields: F.array(*(fields[name] for name in field_names))
    )


def parse_lines(uploads: DataFrame, schema: StructType) -> DataFrame:
    """Parse uploads into one row per record, typed by ``schema``, with a rejection ``reason`` for invalid records.

    ``seq`` orders lines by upload time and then by position, as it does for landed rows. Lines are repartitioned
    evenly before parsing, so a very large file does not cause a straggler task.
    """
    content = F.ltrim("content", F.lit(BYTE_ORDER_MARK))
    max_columns = (
        uploads.agg(
            F.max(
                F.size(F.split(F.regexp_extract(content, _CSV_RECORD_PATTERN, 0), ","))
            )
        ).first()[0]
        or 0
    )

    def parse_with_sentinel(record: Column) -> Column:
        return parse_csv_fields(
            F.concat(record, F.lit(f",{_END_SENTINEL}")), max_columns + 1
        )

    def is_complete(fields: Column) -> Column:
        return null_as_false(F.get(fields, "width") == _END_SENTINEL)

    def split_invalid_multiline(record: Column) -> Column:
        """Split a multiline record with the wrong field count into lines, as stray quotes may have joined them."""
        should_split = record.contains("\n") & ~is_complete(parse_with_sentinel(record))
        return F.when(should_split, F.split(record, r"(\r?\n)+")).otherwise(
            F.array(record)
        )

    column_names = [
        name for group in _group_columns_by_type(schema).values() for name in group
    ]
    column_indices = F.transform(
        F.lit(column_names),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    offset_columns = alias_columns(
        seq=F.shiftleft(since_epoch("uploaded_at", SECOND), _LINE_BITS),
        before="lines_before" if "lines_before" in uploads.columns else F.lit(0),
    )
    exploded_records = F.posexplode(
        F.flatten(F.transform("records", split_invalid_multiline))
    ).alias("index", "line")
    lines = (
        with_computed(
            uploads,
            "records",
            F.regexp_extract_all(content, F.lit(_CSV_RECORD_PATTERN), 0),
        )
        .transform(
            with_computed,
            "header",
            F.transform(
                parse_with_sentinel(F.get("records", 0)), lambda name: F.trim(name)
            ),
        )
        .transform(
            with_computed,
            "width",
            F.array_position("header", _END_SENTINEL).cast("int") - 1,
        )
        .transform(with_computed, "places", column_indices)
        .select(
            "object_key",
            "file_date",
            "width",
            "places",
            *offset_columns,
            exploded_records,
        )
        .filter(F.col("index") > 0)
        .withColumn("line_no", F.col("before") + F.col("index"))
        .withColumn("seq", F.col("seq") + F.col("line_no"))
        .transform(spread, "object_key", "line_no")
    )
    parsed_df = with_computed(lines, "fields", parse_with_sentinel(F.col("line")))
    return _cast_and_validate(
        parsed_df.withColumn("complete", is_complete(F.col("fields"))), schema
    )


def materialize_parsed_lines(uploads: DataFrame, schema: StructType) -> DataFrame:
    """Materialize the result of :func:`parse_lines` for reuse. Only rejected lines keep their raw text."""
    lines = parse_lines(uploads, schema)
    return materialize(
        lines.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    )


def _cast_and_validate(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast parsed fields to typed columns and add a rejection ``reason`` for invalid rows.

    Columns of the same type are cast together as an array. One expression per column would produce a
    generated method that is too large for the JVM to compile.
    """
    typed_columns = []
    rejection_rules = [(~F.col("complete"), "wrong_field_count")]
    start = 1
    for data_type, column_names in _group_columns_by_type(schema).items():
        texts_col, values_col = (
            f"{data_type.typeName()}_texts",
            f"{data_type.typeName()}_values",
        )
        fields = F.transform(
            F.slice("places", start, len(column_names)),
            lambda field_index: F.get("fields", field_index),
        )
        df = with_computed(df, texts_col, F.when(F.col("complete"), fields))
        df = with_computed(df, values_col, _try_cast_array(F.col(texts_col), data_type))
        cast_failures = F.zip_with(
            texts_col, values_col, lambda text, value: text.isNotNull() & value.isNull()
        )
        first_invalid_column = F.get(
            F.lit(column_names), F.array_position(cast_failures, True).cast("int") - 1
        )
        rejection_rules.append(
            (
                first_invalid_column.isNotNull(),
                F.concat(F.lit("invalid_"), first_invalid_column),
            )
        )
        typed_columns += [
            F.get(values_col, index).alias(name)
            for index, name in enumerate(column_names)
        ]
        start += len(column_names)
    source_columns = ["object_key", "file_date", "seq", "line_no", "line"]
    validated_df = df.select(
        *source_columns, *typed_columns, case_when(rejection_rules).alias("reason")
    )
    return validated_df.withColumn("reason", F.coalesce("reason", rejection_reason()))


def _group_columns_by_type(schema: StructType) -> dict[DataType, list[str]]:
    names_by_type = {}
    for field in schema:
        names_by_type.setdefault(field.dataType, []).append(field.name)
    return names_by_type


def _try_cast_array(texts: Column, data_type: DataType) -> Column:
    """Cast array elements to ``data_type``, or null if invalid. Rejects Java-only literals such as ``12f``."""
    if data_type == DOUBLE:
        texts = F.transform(
            texts, lambda text: F.when(text.rlike(_DECIMAL_PATTERN), text)
        )
    return texts.try_cast(ArrayType(data_type))
