"""Connected components of members linked by shared keys, directly or transitively.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations grows logarithmically with path length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import alias_columns, named_struct
from fleetpulse.operators.spreading import spread_join
from fleetpulse.workspace import materialize


def with_connected_components(
    memberships: DataFrame, member_col: str, link_keys: Sequence[str]
) -> DataFrame:
    """Add ``group_id``: the minimum ``member_col`` value reachable through equal, non-null ``link_keys``.

    Members that share a key are linked to the minimum member rather than pairwise, so the edge count is linear
    in the row count instead of quadratic. ``memberships`` is read several times and should be materialised.
    """
    min_members = memberships.groupBy(*link_keys).agg(F.min(member_col).alias("low"))
    initial_edges = spread_join(memberships, min_members, link_keys).select(
        F.col(member_col).alias("high"), "low"
    )
    edges = materialize(initial_edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select(
        F.col("high").alias(member_col), F.col("low").alias("group_id")
    )
    return spread_join(memberships, roots, [member_col], "left").withColumn(
        "group_id", F.coalesce("group_id", member_col)
    )


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined_df = spread_join(edges, _get_min_neighbours(edges, "low"), ["low"], "left")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = spread_join(edges, _get_min_neighbours(edges, "high"), ["high"])
    return joined_df.select(*alias_columns(high=high, low="lowest")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = F.array(
        named_struct(node="high", is_high=F.lit(True)),
        named_struct(node="low", is_high=F.lit(False)),
    )
    is_unconverged = F.bool_or("is_high") & (F.count("*") > 1)
    return (
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
