"""Shuffle helpers for datasets with roughly one record per word of a corpus.

One Spark row per record would cost several times the record's size, so each task serializes its records into one
binary value per bucket. Spark shuffles those values, and each bucket is deserialized into one numpy array. The bucket
count scales with the record count, and duplicate keys are pre-aggregated or salted before the shuffle to avoid skew.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetpulse.llm.arrays import to_binary_array, splitmix64, run_start_mask
from fleetpulse.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    numbers,
    slice_text_batches,
)

# Number of records a task holds in memory at once, both before and after the shuffle.
MAX_RECORDS_IN_MEMORY = 1 << 20

_KEY_COUNT_DTYPE = np.dtype([("key", "<i8"), ("count", "<i8")])
_SQL_TYPES = {4: "int", 8: "long"}
_POSITION_FIELDS = [("key", "<i8"), ("doc_id", "<i8"), ("start", "<i4")]
_REQUEST_DTYPE = np.dtype([*_POSITION_FIELDS, ("count", "<i4"), ("shared", "?")])
_RESPONSE_DTYPE = np.dtype(
    [*_POSITION_FIELDS, ("count", "<i8"), ("source_id", "<i8"), ("source_start", "<i4")]
)


def find_duplicate_key_records(
    docs: DataFrame,
    extract_fn: Callable[[pa.RecordBatch], Columns],
    dtype: np.dtype,
    expected_records: int,
) -> DataFrame:
    """Return one row for each record whose ``key`` occurs more than once.

    ``extract_fn`` returns the columns of ``dtype``, including ``key`` and ``doc_id``, for a slice of documents.
    ``expected_records`` is an estimate of the total record count. A key that repeats within a task is already a
    known duplicate: one record goes to the key's bucket so that other tasks' records can match it, and the rest are
    salted across all buckets.
    """
    flagged_dtype = np.dtype([*dtype.descr, ("repeats", "?")])
    num_buckets = _choose_bucket_count(docs, expected_records)

    def route(records: np.ndarray) -> Columns:
        is_first, records["repeats"] = _mark_first_and_duplicates(records["key"])
        return _serialize_buckets(
            records,
            _assign_buckets(
                records["key"] + records["doc_id"] * ~is_first, num_buckets
            ),
        )

    def map_partition(batches: Batches) -> Iterator[Columns]:
        return _route_in_batches(
            route,
            (
                _to_record_array(extract_fn(batch), flagged_dtype)
                for batch in slice_text_batches(batches)
            ),
            MAX_RECORDS_IN_MEMORY,
        )

    def filter_duplicates(bucket: pa.Table) -> Columns:
        records = _deserialize_bucket(bucket, flagged_dtype)
        duplicates = records[
            records["repeats"] | _mark_first_and_duplicates(records["key"])[1]
        ]
        return [np.ascontiguousarray(duplicates[name]) for name in dtype.names]

    # A retried task must route every record to the same bucket, so its row order must be deterministic.
    bucketed_df = map_batches(
        docs.sortWithinPartitions("doc_id"),
        map_partition,
        "bucket long, records binary",
    )
    schema = ", ".join(
        f"{name} {_SQL_TYPES[dtype[name].itemsize]}" for name in dtype.names
    )
    return map_groups(bucketed_df, ["bucket"], filter_duplicates, schema)


def map_shared_records(
    docs: DataFrame,
    extract_fn: Callable[[pa.RecordBatch], Columns],
    process_fn: Callable[[np.ndarray, np.ndarray], Columns],
    schema: str,
    expected_records: int,
) -> DataFrame:
    """Apply ``process_fn(records, doc_offsets)`` to the records whose key occurs in more than one document.

    ``extract_fn`` returns ``key``, ``doc_id`` and ``start``, in text order, for a slice of documents with distinct
    ids. ``expected_records`` is an estimate of the total record count. ``process_fn`` receives whole documents, with
    records in text order, each carrying its key's ``count`` and first occurrence (``source_id``, ``source_start``).

    Within each in-memory batch, only the first record per key is sent to the key's bucket as a lookup request. Its
    duplicates pass through arbitrary buckets with a count of 0, and receive the response when the batch is regrouped
    by its ``home`` column.
    """
    num_buckets = _choose_bucket_count(docs, expected_records)

    def route_requests(records: np.ndarray) -> Columns:
        bucket_ids = _assign_buckets(records["key"], num_buckets)
        duplicate_indices = _combine_counts_into_first(records)
        bucket_ids[duplicate_indices] = (
            np.arange(len(duplicate_indices))
            * num_buckets
            // max(len(duplicate_indices), 1)
        )
        bucket_ids, serialized = _serialize_buckets(records, bucket_ids)
        return [np.full(len(bucket_ids), records["doc_id"][0]), bucket_ids, serialized]

    def map_partition(batches: Batches) -> Iterator[Columns]:
        chunks = (
            _to_record_array(extract_fn(batch), _REQUEST_DTYPE)
            for batch in slice_text_batches(batches)
        )
        return _route_in_batches(
            route_requests, filter(len, chunks), MAX_RECORDS_IN_MEMORY
        )

    def handle_requests(bucket: pa.Table) -> Columns:
        request_indices, responses = _build_responses(
            _deserialize_bucket(bucket, _REQUEST_DTYPE)
        )
        row_ends = np.cumsum(
            numbers(pc.binary_length(bucket["records"])) // _REQUEST_DTYPE.itemsize
        )
        sender_rows, serialized = _serialize_buckets(
            responses, np.searchsorted(row_ends, request_indices, "right")
        )
        return [numbers(bucket["home"])[sender_rows], serialized]

    def handle_responses(group: pa.Table) -> Columns:
        records = _propagate_responses(_deserialize_bucket(group, _RESPONSE_DTYPE))
        return process_fn(
            records,
            np.append(np.flatnonzero(run_start_mask(records["doc_id"])), len(records)),
        )

    # A retried task must route every record to the same bucket, so its row order must be deterministic.
    requests_df = map_batches(
        docs.sortWithinPartitions("doc_id"),
        map_partition,
        "home long, bucket long, records binary",
    )
    return map_groups(
        map_groups(
            requests_df, ["bucket"], handle_requests, "home long, records binary"
        ),
        ["home"],
        handle_responses,
        schema,
    )


def count_keys(
    docs: DataFrame,
    extract_fn: Callable[[pa.RecordBatch], np.ndarray],
    process_fn: Callable[[np.ndarray, np.ndarray], Columns],
    schema: str,
    expected_records: int,
    suffix_bits: int = 0,
) -> DataFrame:
    """Count the 64-bit keys returned by ``extract_fn`` and call ``process_fn(keys, counts)`` once per bucket.

    Keys are sorted within a bucket, and keys that differ only in their lowest ``suffix_bits`` bits share a bucket.
    """
    num_buckets = _choose_bucket_count(docs, expected_records)

    def route(keys: np.ndarray) -> Columns:
        records = _to_record_array(
            np.unique(keys, return_counts=True), _KEY_COUNT_DTYPE
        )
        return _serialize_buckets(
            records, _assign_buckets(records["key"] >> suffix_bits, num_buckets)
        )

    def map_partition(batches: Batches) -> Iterator[Columns]:
        return _route_in_batches(
            route,
            map(extract_fn, slice_text_batches(batches)),
            2 * MAX_RECORDS_IN_MEMORY,
        )

    def sum_counts(bucket: pa.Table) -> Columns:
        records = _deserialize_bucket(bucket, _KEY_COUNT_DTYPE)
        records = records.take(np.argsort(records["key"]))
        group_starts = np.flatnonzero(run_start_mask(records["key"]))
        return process_fn(
            records["key"][group_starts],
            np.add.reduceat(records["count"], group_starts),
        )

    return map_groups(
        map_batches(docs, map_partition, "bucket long, records binary"),
        ["bucket"],
        sum_counts,
        schema,
    )


def _choose_bucket_count(docs: DataFrame, expected_records: int) -> int:
    return max(
        expected_records // MAX_RECORDS_IN_MEMORY + 1,
        4 * docs.sparkSession.sparkContext.defaultParallelism,
    )


def _to_record_array(columns: Columns, dtype: np.dtype) -> np.ndarray:
    columns = list(columns)
    records = np.zeros(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns):
        records[name] = column
    return records


def _route_in_batches(
    route_fn: Callable[[np.ndarray], Columns],
    chunks: Iterable[np.ndarray],
    batch_size: int,
) -> Iterator[Columns]:
    """Buffer chunks and call ``route_fn`` whenever at least ``batch_size`` items have accumulated.

    No reference to a batch outlives its call, so two batches are never in memory at the same time.
    """
    buffer: list[np.ndarray] = []

    def drain_buffer() -> np.ndarray:
        batch = np.concatenate(buffer)
        buffer.clear()
        return batch

    for chunk in chunks:
        buffer.append(chunk)
        if sum(map(len, buffer)) >= batch_size:
            yield route_fn(drain_buffer())
    if buffer:
        yield route_fn(drain_buffer())


def _assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return (splitmix64(keys) % num_buckets).astype(np.min_scalar_type(num_buckets))


def _mark_first_and_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the first record of each key, and all records whose key occurs more than once."""
    order = np.argsort(keys)
    is_group_start = run_start_mask(keys[order])
    is_first, is_duplicate = np.zeros((2, len(keys)), bool)
    is_first[np.minimum.reduceat(order, np.flatnonzero(is_group_start))] = True
    is_duplicate[order] = ~(is_group_start & np.roll(is_group_start, -1))
    return is_first, is_duplicate


def _find_duplicate_positions(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of keys that occur more than once, grouped by key, and the start offset of each group."""
    # np.sort is several times faster than np.argsort, so pack each key's index into its low bits and sort by value.
    # Only keys whose high bits repeat then need an argsort, and they are already nearly sorted.
    index_mask = (1 << len(keys).bit_length()) - 1
    packed_keys = np.sort(keys & ~index_mask | np.arange(len(keys)))
    is_group_start = run_start_mask(packed_keys | index_mask)
    order = packed_keys[~(is_group_start & np.roll(is_group_start, -1))] & index_mask
    exact_order = np.argsort(keys := keys[order], kind="stable")
    order = order[exact_order]
    is_group_start = run_start_mask(keys[exact_order])
    duplicates = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
    return order[duplicates], np.flatnonzero(is_group_start[duplicates])


def _combine_counts_into_first(records: np.ndarray) -> np.ndarray:
    """Aggregate ``count`` and ``shared`` into each key's first record, in place. Return the other records' indices."""
    indices, group_starts = _find_duplicate_positions(records["key"])
    first_indices = np.minimum.reduceat(indices, group_starts)
    last_indices = np.maximum.reduceat(indices, group_starts)
    counts = np.ones(len(records), np.int32)
    counts[indices] = 0
    counts[first_indices] = np.diff(group_starts, append=len(indices))
    records["count"] = counts
    records["shared"][first_indices] = (
        records["doc_id"][first_indices] != records["doc_id"][last_indices]
    )
    return np.flatnonzero(counts == 0)


def _build_responses(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a bucket's records to send back to their originating batch, and their responses."""
    counts = records["count"].astype(np.int64)
    source_indices = np.arange(len(records))
    request_indices = np.flatnonzero(counts > 0)
    indices, group_starts = _find_duplicate_positions(records["key"][request_indices])
    indices, group_sizes = request_indices[indices], np.diff(
        group_starts, append=len(indices)
    )
    doc_ids = records["doc_id"][indices]
    is_earliest = doc_ids == np.repeat(
        np.minimum.reduceat(doc_ids, group_starts), group_sizes
    )
    source_indices[indices] = np.repeat(
        np.maximum.reduceat(indices * is_earliest, group_starts), group_sizes
    )
    counts[indices] = np.repeat(
        np.add.reduceat(counts[indices], group_starts), group_sizes
    )
    selected = records["shared"] | (counts == 0)
    selected[indices] = True
    source_indices = source_indices[selected := np.flatnonzero(selected)]
    responses = _to_record_array(
        (records[name][selected] for name, _ in _POSITION_FIELDS), _RESPONSE_DTYPE
    )
    responses["count"] = counts[selected]
    responses["source_id"], responses["source_start"] = (
        records["doc_id"][source_indices],
        records["start"][source_indices],
    )
    return selected, responses


def _propagate_responses(records: np.ndarray) -> np.ndarray:
    """Copy each key's response to all of its records in a batch, in text order. Keys without one are dropped."""
    indices, group_starts = _find_duplicate_positions(records["key"])
    group_responses = np.maximum.reduceat(
        np.where(records["count"][indices] > 0, indices, -1), group_starts
    )
    response_indices = np.where(records["count"] > 0, np.arange(len(records)), -1)
    response_indices[indices] = np.repeat(
        group_responses, np.diff(group_starts, append=len(indices))
    )
    matched = np.flatnonzero(response_indices >= 0)
    doc_ranks = np.unique(records["doc_id"][matched], return_inverse=True)[1]
    matched = matched[np.argsort(doc_ranks << 32 | records["start"][matched])]
    result = records.take(response_indices[matched])
    result["doc_id"], result["start"] = (
        records["doc_id"][matched],
        records["start"][matched],
    )
    return result


def _serialize_buckets(records: np.ndarray, bucket_ids: np.ndarray) -> Columns:
    """Serialize records into one binary value per bucket, byte-transposed to improve shuffle compression."""
    order = np.argsort(bucket_ids, kind="stable")
    offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids[order])), len(order))
    byte_matrix = records.view(np.uint8).reshape(-1, records.itemsize)
    serialized = np.empty(records.nbytes, np.uint8)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        serialized[start * records.itemsize : end * records.itemsize] = (
            byte_matrix.take(order[start:end], axis=0).T.ravel()
        )
    return [
        bucket_ids[order[offsets[:-1]]],
        to_binary_array(serialized, offsets * records.itemsize),
    ]


def _deserialize_bucket(bucket: pa.Table, dtype: np.dtype) -> np.ndarray:
    byte_matrices = [
        np.frombuffer(value.as_buffer(), np.uint8).reshape(dtype.itemsize, -1).T
        for value in bucket["records"]
    ]
    buffer = np.empty((sum(map(len, byte_matrices)), dtype.itemsize), np.uint8)
    return np.concatenate(byte_matrices, out=buffer).view(dtype).ravel()
