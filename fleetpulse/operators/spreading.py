"""Repartitioning and skew handling for cases where adaptive query execution (AQE) alone would overload one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.bits import block_bit_mask
from fleetpulse.functions.columns import null_as_false, with_computed

FILTER_MASKS = 1 << 19


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but expensive-to-process rows by ``keys`` across all shuffle partitions.

    AQE sizes tasks by bytes, so it cannot anticipate that a row will explode into many or trigger a file read.
    Spark skips this repartition if it directly follows a ``groupBy`` on the same keys in the same order.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def spread_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, with a ``lookup`` of any size that has few rows per key.

    AQE splits a skewed partition across tasks only if both sides come directly from a shuffle and no downstream
    step relies on the join's output partitioning. Joining with a group's own aggregates violates the first
    condition, and grouping after the join violates the second. Recomputing a join key makes Spark discard the known
    partitioning, which satisfies both. A lookup that turns out to be small at runtime is still broadcast.
    """

    def reset_partitioning(df: DataFrame) -> DataFrame:
        return with_computed(df, keys[0], F.col(keys[0]))

    return reset_partitioning(
        reset_partitioning(rows).join(reset_partitioning(lookup), list(keys), how)
    )


def with_bloom_filter_match(
    rows: DataFrame, name: str, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Flag rows whose ``keys`` may occur in ``lookup``, without shuffling ``rows``. Key types must match.

    Uses a Bloom filter of at most ``FILTER_MASKS`` words: no false negatives, but more false positives as the lookup grows.
    """
    key_hash = F.xxhash64(*keys)
    slot = F.pmod(F.shiftright(key_hash, 6), FILTER_MASKS)
    key_bit = block_bit_mask(key_hash)
    bloom_filter = lookup.groupBy(slot.alias("_slot")).agg(
        F.bit_or(key_bit).alias("_mask")
    )
    joined = rows.join(F.broadcast(bloom_filter), F.col("_slot") == slot, "left")
    return joined.withColumn(
        name, null_as_false(F.col("_mask").bitwiseAND(key_bit) != 0)
    ).drop("_slot", "_mask")
