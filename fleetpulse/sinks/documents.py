"""Streaming writer for JSON documents of any size, each stored as a single JSON value in one file at a fixed path.

Spark serializes each entry to a JSON fragment tagged with its position in the document, then sorts the fragments.
A task streams them to the file, adding only brackets and commas, so no value ever has to hold a whole document.
"""

import io
import json
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, date, datetime
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.columns import (
    ColumnOrName,
    as_column,
    bind_once,
    named_struct,
)
from fleetpulse.operators.dates import filter_by_dates
from fleetpulse.operators.readings import filter_by_company
from fleetpulse.operators.spreading import spread
from fleetpulse.schemas import DATE, LONG, TEXT, concat_schemas, make_schema
from fleetpulse.sinks.files import resolve_filesystem, whole_file
from fleetpulse.sinks.layers import overwrite_partitions
from fleetpulse.sinks.state import KeyedTable
from fleetpulse.workspace import (
    add_package_to_worker_path,
    materialize_and_release,
    qualify_path,
)

DOCUMENT_INDEX_SCHEMA = make_schema(address=TEXT, id_empresa=LONG, report_date=DATE)
ADDRESS_DATE_FORMAT = "dd_MM_yyyy"

# Path delimiters. A path has one segment per enclosing object or list, made of its sort key and its opening JSON text.
_NEXT_STEP, _OPENED_BY = "\x01", "\x02"
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


class Place(NamedTuple):
    """An object or list node in a JSON document. The document and path are column expressions evaluated per row."""

    document: Column
    path: Column
    is_list: bool = False

    def object(
        self, key: str | Column, order_by: ColumnOrName | None = None
    ) -> "Place":
        """Return the child object at ``key``. Siblings are sorted by ``order_by`` cast to string, otherwise by key."""
        return self._below(key, order_by, "{")

    def list(self, key: str) -> "Place":
        """Return the child list at ``key``."""
        return self._below(key, None, "[")

    def holding(
        self, df: DataFrame, value: ColumnOrName | None = None, *order_by: ColumnOrName
    ) -> DataFrame:
        """Build one fragment per row that writes ``value`` to this node, sorted by the integer ``order_by`` columns.

        A list node appends the value as an item; an object node merges in the members of a struct or map. If ``value``
        is omitted, the node is only created, so that it exists even when nothing else populates it.
        """
        return self.extended(
            df,
            F.array(value) if self.is_list and value is not None else value,
            *order_by,
        )

    def extended(
        self, df: DataFrame, values: ColumnOrName | None, *order_by: ColumnOrName
    ) -> DataFrame:
        """Like :meth:`holding`, but a list node is extended with all elements of an array."""
        text = F.lit("") if values is None else _inner_json(values)
        position = F.array(*order_by).cast("array<long>")
        return df.select(self.document, self.path, position, text).toDF(
            "document", "path", "position", "text"
        )

    def _below(
        self, key: str | Column, order_by: ColumnOrName | None, bracket: str
    ) -> "Place":
        quoted_key = (
            F.lit(json.dumps(key))
            if isinstance(key, str)
            else _inner_json(F.array(key.cast("string")))
        )
        sort_key = F.lit("") if order_by is None else as_column(order_by).cast("string")
        path = F.concat(
            self.path,
            F.lit(_NEXT_STEP),
            sort_key,
            F.lit(_OPENED_BY),
            quoted_key,
            F.lit(f":{bracket}"),
        )
        return Place(self.document, path, bracket == "[")


def document_root(
    address: str, is_list: bool = False, owned_by: Sequence[str] = ()
) -> Place:
    """Return the root node of the documents at ``address``, a path template with ``{column}`` placeholders.

    A document is indexed by whichever of ``id_empresa`` and ``report_date`` appear in its address or ``owned_by``.
    """

    def format_placeholder(name: str) -> Column:
        return (
            F.date_format(name, ADDRESS_DATE_FORMAT)
            if name == "report_date"
            else F.col(name).cast("string")
        )

    parts = address.replace("}", "{").split("{")
    path = F.concat(
        *(
            format_placeholder(part) if i % 2 else F.lit(part)
            for i, part in enumerate(parts)
        )
    )
    index_cols = {
        name: name
        for name in DOCUMENT_INDEX_SCHEMA.names[1:]
        if name in (*parts[1::2], *owned_by)
    }
    return Place(
        F.to_json(named_struct(address=path, **index_cols)),
        F.lit(_OPENED_BY + ("[" if is_list else "{")),
        is_list,
    )


def write_documents(fragments: Iterable[DataFrame], output_dir: str) -> DataFrame:
    """Write or overwrite the documents built from ``fragments`` and return their ``DOCUMENT_INDEX_SCHEMA`` rows."""
    df = reduce(DataFrame.union, fragments)
    output_dir = qualify_path(df.sparkSession, output_dir)
    add_package_to_worker_path()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_numpy(False) for column in batch.columns))
        )
        written = []
        for document, document_rows in groupby(rows, key=itemgetter(0)):
            with whole_file(f"{output_dir}/{json.loads(document)['address']}") as file:
                file.writelines(map(str.encode, _assemble_document(document_rows)))
            written.append(document)
        yield pa.record_batch({"document": pa.array(written, pa.string())})

    sorted_df = (
        spread(df, "document").sortWithinPartitions(*df.columns).drop("position")
    )
    index_df = sorted_df.mapInArrow(write_partition, "document string").select(
        F.from_json("document", DOCUMENT_INDEX_SCHEMA).alias("listed")
    )
    return materialize_and_release(index_df).select("listed.*")


class Report(NamedTuple):
    """A document type, addressed as in :func:`document_root`. Each entry contains ``entry_key`` exactly once."""

    name: str
    address: str
    entry_key: str
    is_list: bool = False
    owned_by: tuple[str, ...] = ()

    @property
    def top(self) -> Place:
        return document_root(self.address, self.is_list, self.owned_by)

    def publish(
        self,
        fragments: Iterable[DataFrame],
        output_dir: str,
        dates: Sequence[date] | None = None,
        company: int | None = None,
    ) -> DataFrame:
        """Replace the report's content for ``dates`` and ``company``, and return the index of documents written.

        A previously published document that has no fragments in this run is overwritten with an empty one.
        """
        written = write_documents(fragments, output_dir)
        index_table = self._register(written.sparkSession, output_dir)
        previous = filter_by_company(
            filter_by_dates(index_table.read(), dates), company
        )
        stale = previous.join(written, "address", "left_anti")
        if index_table.has_version(0) and not stale.isEmpty():
            write_documents(
                [document_root("{address}", self.is_list).holding(stale)], output_dir
            )
        index_table.revise(previous, written)
        return written

    def published(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Return the index of the report's currently published documents."""
        return self._register(spark, output_dir).read()

    def with_entries(self, documents: DataFrame, output_dir: str) -> DataFrame:
        """Add an ``entries`` count to each indexed document by scanning its file line by line."""
        base_dir = qualify_path(documents.sparkSession, output_dir)
        key_bytes = f'"{self.entry_key}":'.encode()
        add_package_to_worker_path()

        def count_entries(address: str) -> int:
            filesystem, path = resolve_filesystem(f"{base_dir}/{address}")
            with io.BufferedReader(filesystem.open_input_stream(path)) as file:
                return sum(line.count(key_bytes) for line in file)

        def add_entry_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = pa.array(
                    map(count_entries, batch["address"].to_pylist()), pa.int64()
                )
                yield batch.append_column("entries", counts)

        return spread(documents, "address").mapInArrow(
            add_entry_counts,
            concat_schemas(DOCUMENT_INDEX_SCHEMA, make_schema(entries=LONG)),
        )

    def _register(self, spark: SparkSession, output_dir: str) -> KeyedTable:
        return KeyedTable(
            spark,
            f"{output_dir}/state/documents/{self.name}",
            DOCUMENT_INDEX_SCHEMA,
            ["address"],
        )


def format_update_time(time_format: str, now: datetime | None = None) -> Column:
    """Return the formatted publication time as a literal column, defaulting to the current UTC time."""
    return F.lit((now or datetime.now(UTC)).strftime(time_format))


def write_report(df: DataFrame, output_dir: str, name: str) -> None:
    """Overwrite the ``<output_dir>/report=<name>`` partition with JSON Lines, for metrics that no front end fetches."""
    overwrite_partitions(
        df.withColumn("report", F.lit(name)),
        output_dir,
        ["report"],
        "json",
        ignoreNullFields=False,
    )


def _inner_json(value: ColumnOrName) -> Column:
    """Serialize a struct, map or array to JSON, keeping nulls and stripping the outer brackets."""
    json_bytes = F.to_json(value, {"ignoreNullFields": "false"}).cast("binary")
    return bind_once(
        json_bytes, lambda col: F.substr(col, F.lit(2), F.length(col) - 2)
    ).cast("string")


def _assemble_document(fragments: Iterable[tuple[str, str, str]]) -> Iterator[str]:
    """Yield a document's JSON text from its sorted fragments, one per line, adding brackets and commas."""
    open_segments: list[str] = []
    separator = ""
    for _, path, text in fragments:
        segments, chunk = path.split(_NEXT_STEP), ""
        while open_segments != segments[: len(open_segments)]:
            chunk = chunk + _CLOSING_BRACKETS[open_segments.pop()[-1]]
            separator = ","
        for segment in segments[len(open_segments) :]:
            chunk = chunk + separator + segment.partition(_OPENED_BY)[2]
            separator = ""
        open_segments = segments
        if text:
            chunk = f"{chunk}{separator}\n{text}"
            separator = ","
        yield chunk
    yield "".join(
        _CLOSING_BRACKETS[segment[-1]] for segment in reversed(open_segments)
    ) + "\n"
