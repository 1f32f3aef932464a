"""Connected components by graph contraction over bounded-size blocks of edges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tasks import Columns, map_groups, numbers
from fleetpulse.workspace import materialize

LINKS_PER_BLOCK = 500_000


def connected_components(
    edges: DataFrame, block_size: int = LINKS_PER_BLOCK, level: int = 0
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the smallest reachable id) for every vertex in ``edges``.

    Edges (``doc_id``, ``other_id``) are hash-partitioned into blocks on both endpoints, so a high-degree vertex does
    not cause skew. Each block is contracted to star graphs. A document that appears in several blocks connects their
    star centres, and this smaller graph is resolved recursively.
    """
    n_blocks = -(-edges.count() // block_size)
    block = F.pmod(F.xxhash64("doc_id", "other_id", F.lit(level)), max(n_blocks, 1))
    partitioned_edges = edges.select("doc_id", "other_id", block.alias("block"))
    stars = materialize(
        map_groups(
            partitioned_edges,
            ["block"],
            _local_components,
            "doc_id long, component_id long",
        ).coalesce(4 * n_blocks + 1)
    )
    if n_blocks <= 1:
        return stars
    # Choosing the centre by hash rather than by smallest id shrinks a path of ascending ids by a constant fraction.
    chosen_centre = F.min_by(
        "component_id", F.xxhash64("component_id", F.lit(level))
    ).over(Window.partitionBy("doc_id"))
    stars_with_centre = materialize(stars.withColumn("centre", chosen_centre))
    centres = stars_with_centre.select("doc_id", "centre").distinct()
    star_centres = centres.select(
        F.col("doc_id").alias("component_id"), F.col("centre").alias("other_id")
    )
    centre_edges = (
        stars_with_centre.select("component_id", "centre")
        .distinct()
        .join(star_centres, "component_id")
    )
    centre_edges = (
        centre_edges.select(F.col("centre").alias("doc_id"), "other_id")
        .filter("doc_id != other_id")
        .distinct()
    )
    centre_roots = connected_components(
        materialize(centre_edges), block_size, level + 1
    ).toDF("centre", "root")
    doc_roots = centres.join(centre_roots, "centre", "left").select(
        "doc_id", F.coalesce("root", "centre").alias("root")
    )
    doc_roots = materialize(doc_roots)
    component_ids = materialize(
        doc_roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return materialize(doc_roots.join(component_ids, "root").drop("root"))


def _local_components(block: pa.Table) -> Columns:
    """Return each document id in a block with the smallest id reachable through that block's edges."""
    ids, endpoints = np.unique(
        np.stack([numbers(block["doc_id"]), numbers(block["other_id"])]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    return [ids, ids[parents]]
