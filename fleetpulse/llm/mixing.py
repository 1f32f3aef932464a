"""Interleave sources to target weights with proportionate-fair (Pfair) scheduling, using built-in Spark functions.

A source with share w may emit its block j no earlier than slot floor(j / w) and must emit it before slot
ceil((j + 1) / w). Scheduling the released block with the earliest deadline meets all deadlines, so after any number
of slots every source is less than one block away from its share. With integer shares the schedule is periodic, so
every block's slot can be computed from a single period, which depends only on the weights.

Sources with equal shares can be scheduled round-robin in one lane with their combined share. Each turn's window lies
within that of the source's own block, so the per-source bound still holds and only distinct shares need scheduling.
"""

import heapq
import json
import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.operators.spreading import spread_join
from fleetpulse.workspace import materialize

BLOCK_SIZE = 16_384
# Weights that would need a longer period to be exact are rounded to shares that sum to about this many slots.
MAX_PERIOD = 10_000
_SLOTS_PER_ROW = 4_096

Weights = Mapping[str | None, float]


def compute_damped_targets(
    docs: DataFrame, size: Column, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return target ``blocks`` per ``source``: its total size, capped at the geometric mean of that and the average total.

    Null is treated as a regular source.
    """
    totals = docs.groupBy("source").agg(F.sum(_at_least_one(size)).alias("total"))
    damped = F.ceil(F.sqrt(F.col("total") * totals.agg(F.avg("total")).scalar()))
    blocks = _int_div(F.least("total", damped) + block_size - 1, F.lit(block_size))
    return materialize(totals.select("source", blocks.alias("blocks")))


def mix_to_targets(
    docs: DataFrame,
    targets: DataFrame,
    size: Column,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Add the ``mix_sources`` columns for any number of sources, plus a ``selected`` flag for rows in the first pass.

    ``targets`` has one row per ``source`` with its ``blocks`` per pass, and these targets are met exactly. Null is
    treated as a regular source. Rows without a positive target get no slot and are not selected. Deadline ties go to
    the smaller target. The schedule for one pass is precomputed, using eight bytes of memory per block.
    """
    targets = targets.filter(F.col("blocks") > 0).select(
        "source", F.col("blocks").cast("long")
    )
    # Safe to collect: N blocks give fewer than sqrt(2 N) distinct targets.
    target_counts = sorted(targets.groupBy("blocks").count().collect())
    shares = [blocks * num_sources for blocks, num_sources in target_counts]
    lanes = [
        (*lane, offset)
        for lane, offset in zip(target_counts, accumulate(shares, initial=0))
    ]
    lanes = pa.table(
        list(np.array(lanes, np.int64).reshape(-1, 3).T), ["share", "sources", "first"]
    )
    turns = _assign_stream_offsets(
        targets.withColumn("doc_id", F.col("source")), F.col("blocks"), F.lit(1), seed
    )
    turns = turns.select(_source_key(F.col("row.source")), "stream", "begins").toDF(
        "stream", "share", "turn"
    )
    turns = turns.join(docs.sparkSession.createDataFrame(lanes), "share")

    positioned = _assign_stream_offsets(
        docs, _source_key(F.col("source")), _at_least_one(size), seed
    )
    period = sum(shares)
    share = F.col("share")
    block = _int_div(F.col("begins"), F.lit(block_size))
    block_index = F.col("first") + block % share * F.col("sources") + F.col("turn")
    positioned = spread_join(positioned, turns, ["stream"], "left").withColumn(
        "place", block_index
    )
    positioned = spread_join(
        positioned, _build_slot_table(docs.sparkSession, shares), ["place"], "left"
    )
    selected = block < F.coalesce(share, F.lit(0))
    return _restore_with_columns(
        positioned,
        docs,
        _schedule_columns(share, period, F.col("slot"), block_size)
        | {"selected": selected},
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``block`` and ``block_offset``, and that block's ``release``, ``deadline`` and ``slot``.

    Order by slot and offset to get the mixture, which can be truncated at any slot. Each source's rows are shuffled by
    ``seed``, concatenated by ``size`` and assigned to the block in which they start. To weight by document count, set
    both ``size`` and ``block_size`` to 1. Rows are never repeated: once a source is exhausted, its slots stay empty.

    ``target_weight`` is the fraction of all slots allocated to the row's source. The weight for None covers null and
    unlisted sources together. Rows without a positive weight get a null target weight, release, deadline and slot.
    A null or zero size counts as 1. Rows with a duplicate or null ``doc_id`` each get their own position. Deadline ties
    are broken alphabetically by source. Existing columns with any of the six new names are replaced.
    """
    names = sorted(weights, key=lambda name: (name is None, name))
    shares = _shares([weights[name] for name in names]) + [0] * (None not in weights)
    stream_ids = _collection_literal(
        {name: index for index, name in enumerate(names) if name is not None},
        "map<string,int>",
    )
    stream = F.coalesce(F.try_element_at(stream_ids, "source"), F.lit(len(shares) - 1))
    positioned = _assign_stream_offsets(docs, stream, _at_least_one(size), seed)

    period = sum(shares)
    block = _int_div(F.col("begins"), F.lit(block_size))
    share = F.nullif(
        F.get(_collection_literal(shares, "array<long>"), "stream"), F.lit(0)
    )
    offset = F.get(
        _collection_literal([0, *accumulate(shares)], "array<long>"), "stream"
    )
    slots = _collection_literal(
        list(chain.from_iterable(schedule_period(shares))), "array<long>"
    )
    slot = F.get(slots, (offset + block % share).cast("int"))
    return _restore_with_columns(
        positioned, docs, _schedule_columns(share, period, slot, block_size)
    )


def schedule_period(shares: list[int]) -> list[list[int]]:
    """Return the slots that earliest-deadline-first assigns to each source in a period of ``sum(shares)`` slots."""
    slots: list[list[int]] = [[] for _ in shares]
    for slot, (source, _) in enumerate(_earliest_deadline_first(shares)):
        slots[source].append(slot)
    return slots


def _earliest_deadline_first(shares: list[int]) -> Iterator[tuple[int, int]]:
    """Yield the scheduled source and its block index for each slot in a period."""
    period = sum(shares)
    block_counts = [0] * len(shares)
    unreleased = [(0, source) for source, share in enumerate(shares) if share]
    ready = []
    for slot in range(period):
        while unreleased and unreleased[0][0] <= slot:
            _, source = heapq.heappop(unreleased)
            heapq.heappush(
                ready,
                (-(-(block_counts[source] + 1) * period // shares[source]), source),
            )
        _, source = heapq.heappop(ready)
        yield source, block_counts[source]
        block_counts[source] += 1
        heapq.heappush(
            unreleased, (block_counts[source] * period // shares[source], source)
        )


def _build_slot_table(spark: SparkSession, shares: list[int]) -> DataFrame:
    """Build a lookup table of each block's ``slot`` in a period, keyed by ``place``, its index in lane-major order."""
    lane_offsets = [0, *accumulate(shares)]
    slots = np.empty(sum(shares), np.int64)
    for slot, (lane, block) in enumerate(_earliest_deadline_first(shares)):
        slots[lane_offsets[lane] + block] = slot
    offsets = np.append(np.arange(0, len(slots), _SLOTS_PER_ROW), len(slots))
    rows = spark.createDataFrame(
        pa.table(
            {"first": offsets[:-1], "slots": pa.ListArray.from_arrays(offsets, slots)}
        )
    )
    rows = rows.select("first", F.posexplode("slots").alias("step", "slot"))
    # Force a sort-merge join: Spark estimates the size from the few packed rows and would always broadcast the table.
    return rows.select((F.col("first") + F.col("step")).alias("place"), "slot").hint(
        "merge"
    )


def _schedule_columns(
    share: Column, period: int, slot_in_period: Column, block_size: int
) -> dict[str, Column]:
    block = _int_div(F.col("begins"), F.lit(block_size))
    return {
        "target_weight": share / max(period, 1),
        "block": block,
        "release": _int_div(block * period, share),
        "deadline": _int_div((block + 1) * period + share - 1, share),
        "slot": _int_div(block, share) * period + slot_in_period,
        "block_offset": F.col("begins") % block_size,
    }


def _restore_with_columns(
    positioned: DataFrame, docs: DataFrame, new_columns: dict[str, Column]
) -> DataFrame:
    original_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_columns
    ]
    return positioned.select(
        *original_columns, *(column.alias(name) for name, column in new_columns.items())
    )


def _source_key(source: Column) -> Column:
    """Return a null-safe join key that distinguishes the null source from every named source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _shares(weights: list[float]) -> list[int]:
    """Return the smallest integers proportional to the weights. A positive weight is never rounded to 0."""
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("Weights must be finite and not negative.")
    ratios = [weight and weight / sum(weights) for weight in weights]
    rationals = [Fraction(ratio).limit_denominator(MAX_PERIOD) for ratio in ratios]
    period = (
        math.lcm(*(ratio.denominator for ratio in rationals))
        if all(map(math.isclose, ratios, rationals))
        else MAX_PERIOD
    )
    return [
        max(round(ratio * min(period, MAX_PERIOD)), 1) if ratio else 0
        for ratio in ratios
    ]


def _assign_stream_offsets(
    docs: DataFrame, stream: Column, size: Column, seed: int
) -> DataFrame:
    """Return each ``row`` with its ``stream`` and its start offset (``begins``) in that stream.

    The cumulative sum is computed within ranges of the shuffled order and then across the range totals, so a large
    source is spread over all tasks. The number of ranges does not affect the result.
    """
    num_ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 32)
    bucketed = docs.select(
        F.struct("*"), stream, size, sort_key, F.shiftright(sort_key * num_ranges, 32)
    )
    bucketed = bucketed.toDF("row", "stream", "size", "draw", "range")
    totals = bucketed.groupBy("stream", "range").agg(F.sum("size").alias("size"))

    def exclusive_cumsum(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    base_offsets = totals.select(
        "stream",
        "range",
        exclusive_cumsum(Window.partitionBy("stream").orderBy("range")).alias("base"),
    )
    local_offset = exclusive_cumsum(
        Window.partitionBy("stream", "range").orderBy("draw", "row.doc_id", "size")
    )
    return bucketed.join(base_offsets, ["stream", "range"]).select(
        "row", "stream", (F.col("base") + local_offset).alias("begins")
    )


def _at_least_one(size: Column) -> Column:
    return F.greatest(size.cast("long"), F.lit(1))


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _collection_literal(value: object, data_type: str) -> Column:
    """Encode a list or mapping as a single literal instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
