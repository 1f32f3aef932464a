"""Per-group ranking operators: first row, top N, row numbers and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import ColumnOrName
from fleetpulse.workspace import materialize


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only ``n`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], *order: ColumnOrName
) -> DataFrame:
    """Return the first row of each group in the given order."""
    return top_n_per_group(rows, keys, order, 1, "_position").drop("_position")


def with_running_total(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    block: str,
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Add the running total of ``value`` per group, without shuffling a whole group into one task.

    ``block`` names a column that is non-decreasing in ``order``. Each block is summed independently and then
    offset by the totals of the preceding blocks. ``rows`` is read twice, and its keys must not be null.
    """
    rows = rows.withColumn(name, value)
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(block)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        rows.groupBy(*keys, block)
        .agg(F.sum(name).alias("_offset"))
        .withColumn(
            "_offset", F.coalesce(F.sum("_offset").over(preceding_blocks), F.lit(0))
        )
    )
    running_window = (
        Window.partitionBy(*keys, block)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.join(offsets, [*keys, block])
        .withColumn(name, F.col("_offset") + F.sum(name).over(running_window))
        .drop("_offset")
    )


def with_row_number(
    rows: DataFrame, name: str, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based row number per group, for groups too large for a window. ``order`` must have no ties."""
    # Checkpoint to fix the sampled range boundaries, so that a retried task sees the same partitions.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    return with_running_total(partitioned, name, F.lit(1), keys, "_range", order).drop(
        "_range"
    )
