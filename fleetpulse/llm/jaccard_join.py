"""An exact Jaccard similarity self-join over the word shingle sets of documents.

1. Documents with identical sets are deduplicated to one representative, the smallest id.
2. Sets are bucketed into tiles. A tile holds sets of one size band that agree on one partition of their shingles.
   Similar sets share several tiles, so each set is kept only in as many of its smallest tiles as full recall requires.
3. Within a tile, popcounts of hashed bitmap signatures give an upper bound on each overlap.
4. Pairs that pass the bound are verified by intersecting their sorted 64-bit shingle hashes.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import alias_columns
from fleetpulse.llm.components import connected_components
from fleetpulse.llm.documents import IdBloomFilter, get_distinct_texts, exclude_ids
from fleetpulse.llm.jaccard_tiles import (
    BAND_MASK,
    SimilarityThreshold,
    build_bitmaps,
    overlap,
    filter_candidates,
    generate_tile_keys,
)
from fleetpulse.llm.records import find_duplicate_key_records
from fleetpulse.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    numbers,
    iter_struct_lists,
)
from fleetpulse.llm.words import build_shingle_sets
from fleetpulse.operators.spreading import spread_join
from fleetpulse.workspace import materialize

# Larger tiles are split into a grid of blocks with about this many sets on each side.
SETS_PER_BLOCK = 1_024

_POSTING_DTYPE = np.dtype([("key", "<i8"), ("doc_id", "<i8"), ("needed", "<i4")])
_FIRST_TRIES, _MORE_TRIES = 2, 8


class JaccardJoin:
    """A Jaccard similarity self-join of a document table.

    A text shorter than the shingle width forms a single shingle. A null or wordless text has an empty set and matches
    nothing. Null and duplicate ids are handled by ``deduplicate_documents``. Empty input gives empty output.

    ``sets`` holds each document's ``n_shingles`` and ``representative_id``, the smallest id with the same set.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityThreshold = SimilarityThreshold(),
        block_size: int = SETS_PER_BLOCK,
    ):
        if similarity.width < 1 or not 0 < similarity.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity is a percentage above 0."
            )
        self._texts = get_distinct_texts(docs)
        self._similarity = similarity
        self._block_size = block_size
        self.sets = _assign_representatives(self._texts, similarity.width)
        self._members = _build_tile_members(self._texts, self.sets, similarity)
        self._signatures = _signatures(
            IdBloomFilter(self._members).suspects(self._texts), similarity.width
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of representatives as ``doc_id``, a smaller ``other_id`` and their ``jaccard``."""
        return self._verified(
            self._screened(
                self._blocks(self._members.withColumn("group", F.col("doc_id"))), None
            )
        )

    def classes(self) -> DataFrame:
        """Return ``sets`` with ``component_id``, the smallest id in each document's connected component.

        Pairs that are already connected are skipped, so a large cluster of near-duplicates costs about one comparison
        per member. Each set is first compared with the first members of its tiles. Then, in tiles that still span
        several components, each set outside the largest is compared with its top candidates, more in each round,
        until none remain.
        """
        top_k = _FIRST_TRIES
        edges = self._verified(
            self._screened(self._hubs(), top_k).filter(F.col("rank") <= top_k)
        )
        components = connected_components(materialize(edges))
        has_more = True
        while has_more:
            labeled = spread_join(self._members, components, ["doc_id"], "left")
            blocks = self._blocks(
                labeled.withColumn("group", F.coalesce("component_id", "doc_id"))
            )
            candidates = self._screened(blocks, top_k + 1)
            if (max_rank := candidates.agg(F.max("rank")).first()[0]) is None:
                break
            edges = self._verified(candidates.filter(F.col("rank") <= top_k)).drop(
                "jaccard"
            )
            components = connected_components(materialize(edges.union(components)))
            has_more = max_rank > top_k
            top_k = top_k * _MORE_TRIES
        labeled = spread_join(
            self.sets,
            components.toDF("representative_id", "root"),
            ["representative_id"],
            "left",
        )
        component_id = F.coalesce("root", "representative_id").alias("component_id")
        return labeled.select("doc_id", "n_shingles", component_id, "representative_id")

    def _hubs(self) -> DataFrame:
        """Build one block per set, in which it probes the first member (``hub``) of each of its tiles."""
        endpoints = (
            self._members.filter("doc_id != hub")
            .select("doc_id", F.explode(F.array("doc_id", "hub")))
            .distinct()
        )
        is_self = F.col("col") == F.col("doc_id")
        return endpoints.select(
            *alias_columns(
                block="doc_id",
                doc_id="col",
                group="col",
                probing=is_self,
                probed=~is_self,
            )
        )

    def _blocks(self, members: DataFrame) -> DataFrame:
        """Build blocks in which the sets outside a tile's largest group probe every set in the tile."""
        sizes = members.groupBy("key", "group").count().groupBy("key")
        sizes = sizes.agg(
            F.sum("count").alias("all"),
            F.max(F.struct("count", "group")).alias("largest"),
        )
        num_rows = F.ceil((F.col("all") - F.col("largest.count")) / self._block_size)
        num_columns = F.ceil(F.col("all") / self._block_size)
        grids = sizes.select(
            "key",
            *alias_columns(largest="largest.group", rows=num_rows, columns=num_columns),
        ).filter("rows > 0")

        def assign_block(row: Column, column: Column, probing: bool) -> Column:
            block = F.struct("key", row.alias("row"), column.alias("column"))
            return F.struct(
                *alias_columns(
                    block=block, probing=F.lit(probing), probed=F.lit(not probing)
                )
            )

        row = F.pmod(F.xxhash64("doc_id"), "rows")
        column = F.pmod(F.xxhash64("doc_id"), "columns")
        row_blocks = F.transform(
            F.sequence(F.lit(0), F.col("columns") - 1),
            lambda i: assign_block(row, i, True),
        )
        column_blocks = F.transform(
            F.sequence(F.lit(0), F.col("rows") - 1),
            lambda i: assign_block(i, column, False),
        )
        assignments = F.when(
            F.col("group") == F.col("largest"), column_blocks
        ).otherwise(F.concat(row_blocks, column_blocks))
        return spread_join(members, grids, ["key"]).select(
            "doc_id", "group", F.inline(assignments)
        )

    def _screened(self, blocks: DataFrame, limit: int | None) -> DataFrame:
        """Return the pairs that pass the bitmap filter. With a ``limit``, keep that many per probing set, by ``rank``."""
        similarity = self._similarity

        def filter_blocks(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                for members in iter_struct_lists(batch["members"]):
                    if candidates := list(
                        filter_candidates(members, similarity, limit)
                    ):
                        yield np.concatenate(candidates, axis=1)

        member = F.struct(
            "doc_id", "group", "probing", "probed", "n_shingles", "bitmap"
        )
        with_signatures = spread_join(blocks, self._signatures, ["doc_id"]).repartition(
            "block"
        )
        block_members = (
            with_signatures.groupBy("block")
            .agg(F.collect_list(member).alias("members"))
            .select("members")
        )
        pairs = map_batches(
            block_members, filter_blocks, "doc_id long, other_id long, spare long"
        )
        pairs = pairs.groupBy("doc_id", "other_id").agg(F.min("spare").alias("spare"))
        if limit is not None:
            rank = F.row_number().over(
                Window.partitionBy("doc_id").orderBy(F.desc("spare"), "other_id")
            )
            pairs = pairs.withColumn("rank", rank).filter(F.col("rank") <= limit)
        return materialize(pairs)

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that meet the threshold. Texts are joined in because they are smaller than their sets."""
        similarity = self._similarity
        id_columns = ("doc_id", "other_id")

        def verify_pairs(rows: pa.RecordBatch) -> Columns:
            sides = [
                build_shingle_sets(rows[name], similarity.width)
                for name in ("text", "other_text")
            ]
            intersection = np.fromiter(
                map(
                    overlap, *(np.split(sets, offsets[1:-1]) for sets, offsets in sides)
                ),
                np.int64,
            )
            union = sum(np.diff(offsets) for _, offsets in sides) - intersection
            is_match = 100 * intersection >= similarity.percent * union
            return [
                *(numbers(rows[name])[is_match] for name in id_columns),
                (intersection / union)[is_match],
            ]

        pairs = candidates.select(
            *alias_columns(
                doc_id=F.greatest(*id_columns), other_id=F.least(*id_columns)
            )
        )
        texts = IdBloomFilter(pairs).suspects(self._texts)
        other_texts = IdBloomFilter(
            pairs.select(F.col("other_id").alias("doc_id"))
        ).suspects(self._texts)
        pairs = spread_join(pairs.distinct(), texts, ["doc_id"])
        pairs = spread_join(
            pairs, other_texts.toDF("other_id", "other_text"), ["other_id"]
        )
        return map_texts(
            pairs, verify_pairs, "doc_id long, other_id long, jaccard double"
        )


def _assign_representatives(texts: DataFrame, width: int) -> DataFrame:
    def compute_digests(rows: pa.RecordBatch) -> Columns:
        shingles, offsets = build_shingle_sets(rows["text"], width)
        digests = [
            hashlib.sha256(shingle_set).digest()[:16]
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        return [rows["doc_id"], np.diff(offsets), digests]

    sets = materialize(
        map_texts(texts, compute_digests, "doc_id long, n_shingles long, digest binary")
    )
    min_ids = (
        sets.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    representative = F.coalesce("first", "doc_id").alias("representative_id")
    return materialize(
        spread_join(sets, min_ids, ["digest"], "left").select(
            "doc_id", "n_shingles", representative
        )
    )


def _build_tile_members(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    """Return ``key``, ``doc_id`` and the tile's first member ``hub``, deduplicating tiles with identical members."""

    def build_postings(rows: pa.RecordBatch) -> Columns:
        bands = list(
            generate_tile_keys(
                *build_shingle_sets(rows["text"], similarity.width), similarity.percent
            )
        )
        keys, set_indices, min_shared_keys = np.concatenate(
            [np.zeros((3, 0), np.int64), *bands], axis=1
        )
        return [keys, numbers(rows["doc_id"])[set_indices], min_shared_keys]

    total_shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    expected_postings = total_shingles * min(3 * (100 - similarity.percent), 200) // 100
    representatives = exclude_ids(texts, sets.filter("doc_id != representative_id"))
    shared = materialize(
        find_duplicate_key_records(
            representatives, build_postings, _POSTING_DTYPE, expected_postings
        )
    )

    # Prefix filter: a match shares at least ``needed`` keys, so each set can skip its ``needed - 1`` largest tiles.
    band_window = Window.partitionBy(
        "doc_id", F.col("key").bitwiseAND(BAND_MASK)
    ).orderBy(F.desc("count"), "key")
    counted = spread_join(shared, shared.groupBy("key").count(), ["key"])
    ranked = counted.withColumn("rank", F.row_number().over(band_window))
    members = materialize(ranked.filter("rank >= needed").select("key", "doc_id"))
    members_hash = F.bit_xor(F.xxhash64("doc_id"))
    tiles = members.groupBy("key").agg(
        *alias_columns(hub=F.min("doc_id"), last=F.max("doc_id"), roster=members_hash)
    )
    tiles = (
        tiles.filter("hub < last")
        .groupBy("hub", "last", "roster")
        .agg(F.min("key").alias("key"))
    )
    return materialize(spread_join(members, tiles.select("key", "hub"), ["key"]))


def _signatures(texts: DataFrame, width: int) -> DataFrame:
    def compute_signatures(rows: pa.RecordBatch) -> Columns:
        shingles, offsets = build_shingle_sets(rows["text"], width)
        return [rows["doc_id"], np.diff(offsets), build_bitmaps(shingles, offsets)]

    return materialize(
        map_texts(
            texts, compute_signatures, "doc_id long, n_shingles long, bitmap binary"
        )
    )
