"""Pack documents into fixed-size training sequences by pairing large pieces, then placing small ones by best fit."""

from bisect import bisect_right, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import alias_columns
from fleetpulse.llm.arrays import to_binary_array, enumerate_lists
from fleetpulse.llm.encoding import Encoder, broadcast_tokenizer
from fleetpulse.llm.tasks import (
    Columns,
    get_stage_cached,
    map_groups,
    map_texts,
    numbers,
)
from fleetpulse.workspace import materialize

# Target number of pieces per packing task. Each shard is a random sample of all piece lengths and wastes about one
# sequence of capacity.
PIECES_PER_SHARD = 32_768


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full pieces followed by a remainder. Returns ``doc_id``,
    ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one piece
    containing only ``end_id``. Rows are processed independently, even if their ``doc_id`` is duplicated or null.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def split_batch(batch: pa.RecordBatch) -> Columns:
        ids, bounds = get_stage_cached(Encoder, tokenizer_bc.value).encode(
            batch["text"], end_id
        )
        row_idx, piece_idx = enumerate_lists(-(-np.diff(bounds) // capacity))
        splits = np.append(bounds[row_idx] + piece_idx * capacity, len(ids))
        return [
            batch["doc_id"].take(row_idx),
            piece_idx,
            piece_idx * capacity,
            np.diff(splits),
            to_binary_array(ids, splits),
        ]

    return map_texts(
        docs.select("doc_id", "text"),
        split_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_size: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, replacing existing columns with those names.

    Only ``doc_id``, ``piece`` and ``length`` are sent to the packing tasks; all other columns are joined back
    afterwards. Pieces of equal length are ordered by ``doc_id`` and ``piece``. Empty input produces no sequences.

    Pieces are sharded by a hash of their id, so the result does not depend on the input partitioning. If null or
    duplicate ids would skew a shard, pieces are sharded by their position in the input instead.
    """
    columns = alias_columns(number=F.monotonically_increasing_id(), row=F.struct("*"))
    indexed_df = materialize(pieces.drop("sequence_id", "offset").select(*columns))
    num_shards = indexed_df.count() // shard_size + 1
    shard = F.pmod(F.xxhash64("row.doc_id", "row.piece"), num_shards).alias("shard")
    if (
        num_shards > 2
        and not indexed_df.groupBy(shard)
        .count()
        .filter(F.col("count") > 2 * shard_size)
        .isEmpty()
    ):
        shard = F.pmod(F.xxhash64("number"), num_shards).alias("shard")
    sharded_df = indexed_df.select(
        shard, "number", "row.doc_id", "row.piece", "row.length"
    )

    def pack_shard(group: pa.Table) -> Columns:
        group = group.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        bins, offsets = pack_bins(numbers(group["length"]).tolist(), capacity)
        return [
            group["number"],
            np.array(bins) * num_shards + numbers(group["shard"]),
            offsets,
        ]

    assignments_df = map_groups(
        sharded_df, ["shard"], pack_shard, "number long, sequence_id long, offset long"
    )
    return indexed_df.join(assignments_df, "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with the concatenated ``ids``, ``doc_ids`` and ``offsets`` of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", concatenated_ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def pack_bins(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return the bin index and offset of each item. ``lengths`` must be sorted in descending order.

    A bin fits at most two items larger than a third of the capacity, so those are paired first: the largest
    remaining item is matched with the largest one that still fits. Smaller items are then placed by best fit.
    """
    if lengths and lengths[0] > capacity:
        raise ValueError(
            f"A piece of {lengths[0]} tokens does not fit into {capacity}."
        )
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    bin_loads = []

    def place_item(item: int, bin_idx: int | None) -> int:
        if bin_idx is None:
            bin_idx = len(bin_loads)
            bin_loads.append(0)
        bins[item], offsets[item] = bin_idx, bin_loads[bin_idx]
        bin_loads[bin_idx] += lengths[item]
        return bin_idx

    num_large = sum(3 * length > capacity for length in lengths)
    unplaced = _SizeBuckets()
    for item in reversed(range(num_large)):
        unplaced.add(lengths[item], item)
    while (item := unplaced.take_at_most(capacity)) is not None:
        bin_idx = place_item(item, None)
        if (paired_item := unplaced.take_at_most(capacity - lengths[item])) is not None:
            place_item(paired_item, bin_idx)

    bins_by_load = _SizeBuckets()
    for bin_idx, load in enumerate(bin_loads):
        bins_by_load.add(load, bin_idx)
    for item in range(num_large, len(lengths)):
        bin_idx = place_item(item, bins_by_load.take_at_most(capacity - lengths[item]))
        bins_by_load.add(bin_loads[bin_idx], bin_idx)
    return bins, offsets


class _SizeBuckets:
    """Integer values bucketed by size. The number of distinct sizes is bounded by the bin capacity."""

    def __init__(self) -> None:
        self._sizes: list[int] = []
        self._filed: dict[int, list[int]] = defaultdict(list)

    def add(self, size: int, value: int) -> None:
        if not self._filed[size]:
            insort(self._sizes, size)
        self._filed[size].append(value)

    def take_at_most(self, limit: int) -> int | None:
        """Pop the most recently added value with the largest size up to ``limit``, or return None if there is none."""
        index = bisect_right(self._sizes, limit) - 1
        if index < 0:
            return None
        bucket = self._filed[self._sizes[index]]
        if len(bucket) == 1:
            del self._sizes[index]
        return bucket.pop()
