"""The second seed join of passage removal: match the remaining text against all earlier documents with its seeds.

Every k-mer of words is a seed. Pairing all documents that contain a common line would be quadratic, so seeds are
grouped into frequency tiers. A passage is searched for by its rarest tier, and its other seeds are at least as
frequent. A seed is therefore joined only where seeds of the same or a higher tier cover half of a passage-length span.

Each seed is joined to its first few source documents first, and to the rest only if its words are still not removed.
In a cluster of near-duplicates, the first pass resolves almost every document.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import alias_columns
from fleetpulse.llm.arrays import sizes_to_offsets, enumerate_lists, run_start_mask
from fleetpulse.llm.chaining import MAX_UNMATCHED, Match, may_align
from fleetpulse.llm.documents import IdBloomFilter, total_text_bytes
from fleetpulse.llm.records import map_shared_records
from fleetpulse.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    numbers,
    iter_struct_lists,
)
from fleetpulse.llm.words import split_words, rolling_hash_sums
from fleetpulse.operators.ranking import top_n_per_group
from fleetpulse.operators.spreading import spread_join, with_bloom_filter_match
from fleetpulse.workspace import materialize_and_release

# Ratio of seed frequencies between consecutive tiers.
_TIER_RATIO = 8
_TIERS = _TIER_RATIO ** np.arange(1, 21)
# Source positions are rounded down to a multiple of this many words.
PLACE_WORDS = 16
# Seeds take several times the space of their text, so they are counted in this many shards, one at a time.
MIN_SHARED_SEEDS = 4
# A mark packs a seed into one integer: its start position, this many bits for its tier, then a query flag bit.
_TIER_BITS = 7
# Number of source documents tried per seed in the first pass.
INITIAL_SOURCE_LIMIT = 8
# Seeds in the same window of this many words in their first source are joined as one row, as they usually co-occur.
_BUNDLE_WORDS = 256
_MARKS_PER_SLICE = 1 << 16


class SourceCandidates:
    """Candidate pairs of ``doc_id`` and an earlier ``source_id``, with the source positions (``places``) of shared seeds.

    ``resolved_spans`` lists each document's word ranges as ``start`` and ``end``. The ``removed`` ranges are already
    removed and need no match. The ``copied`` ranges are verbatim copies, whose interior is represented by the original.
    """

    def __init__(
        self,
        texts: DataFrame,
        resolved_spans: DataFrame,
        seed_words: int,
        min_words: int,
        min_identity: float,
    ):
        self._lengths = seed_words, min_words
        seeds = _select_candidate_seeds(
            texts,
            resolved_spans,
            seed_words,
            min_words,
            math.floor(min_words * min_identity),
        )
        self._sought = materialize_and_release(seeds.filter("mark % 2 = 1"))
        seeds = with_bloom_filter_match(seeds, "asked", self._sought, ["key"]).filter(
            "asked"
        )
        query_keys = self._sought.groupBy("key").agg(F.max("doc_id").alias("last"))
        sources = (
            spread_join(seeds, query_keys, ["key"])
            .filter("doc_id < last")
            .withColumnRenamed("doc_id", "source_id")
        )
        start = F.shiftright("mark", _TIER_BITS + 1).cast("int")
        positions = F.collect_set(start - start % PLACE_WORDS).alias("places")
        self._holders = materialize_and_release(
            sources.groupBy("key", "source_id").agg(positions)
        )
        self._first = materialize_and_release(
            top_n_per_group(self._holders, ["key"], ["source_id"], INITIAL_SOURCE_LIMIT)
        )

    def first(self) -> DataFrame:
        """Return the candidate pairs for the first ``INITIAL_SOURCE_LIMIT`` sources of each seed."""
        joined = spread_join(
            self._sought.select("key", "doc_id").distinct(), self._first, ["key"]
        )
        pairs = joined.filter("source_id < doc_id").groupBy("doc_id", "source_id")
        return materialize_and_release(pairs.agg(_collect_positions(F.col("places"))))

    def others(self, resolved_spans: DataFrame) -> DataFrame:
        """Return the pairs for all remaining sources, using only seeds the updated ``removed`` ranges leave unresolved."""
        lengths = self._lengths

        def filter_unresolved_seeds(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                rows = zip(
                    iter_struct_lists(batch["seeds"]),
                    iter_struct_lists(batch["removed"]),
                )
                keys = [
                    doc_keys[
                        _unresolved_seed_mask(
                            *_unpack_marks(marks)[:2], *removed, *lengths
                        )
                    ]
                    for (doc_keys, marks), removed in rows
                ]
                yield [
                    np.repeat(numbers(batch["doc_id"]), list(map(len, keys))),
                    np.concatenate(keys),
                ]

        doc_seeds = self._sought.groupBy("doc_id").agg(
            F.collect_list(F.struct("key", "mark")).alias("seeds")
        )
        unresolved = map_batches(
            doc_seeds.join(resolved_spans, "doc_id", "left"),
            filter_unresolved_seeds,
            "doc_id long, key long",
        )
        bundle_key = F.xxhash64(
            "source_id", F.floor(F.array_min("places") / _BUNDLE_WORDS)
        )
        rank = F.col("rank")
        last_tried_id = F.max(F.when(rank == INITIAL_SOURCE_LIMIT, F.col("source_id")))
        bundles = self._first.groupBy("key").agg(
            *alias_columns(bundle=F.min_by(bundle_key, rank), tried=last_tried_id)
        )
        queries = spread_join(unresolved, bundles, ["key"]).groupBy("bundle", "doc_id")
        sources = spread_join(self._holders, bundles, ["key"]).groupBy(
            "bundle", "source_id"
        )
        seeds = F.collect_list(
            F.struct("key", "places", F.expr("source_id > tried").alias("new"))
        ).alias("seeds")
        joined = spread_join(
            queries.agg(F.collect_set("key").alias("keys")),
            sources.agg(seeds),
            ["bundle"],
        )
        pairs = (
            joined.filter("source_id < doc_id AND arrays_overlap(keys, seeds.key)")
            .withColumn(
                "seeds",
                F.filter("seeds", lambda seed: F.array_contains("keys", seed["key"])),
            )
            .groupBy("doc_id", "source_id")
            .agg(
                _collect_positions(F.flatten("seeds.places")),
                F.max(F.array_max("seeds.new")).alias("new"),
            )
        )
        return materialize_and_release(pairs.filter("new").drop("new"))


class SeedIndex:
    """A sorted index of one text's seeds, for finding the word runs it shares with each candidate source."""

    def __init__(self, words: np.ndarray, seed_words: int):
        self._words, self._length = words, seed_words
        keys = self._keys_of(words)
        self._starts = np.argsort(keys)
        self._keys = keys[self._starts]

    def promising(self, sources: list[np.ndarray], min_words: int) -> np.ndarray:
        """Return the indices of sources whose shared seeds may cover a span of ``min_words``, tested in one batch."""
        offsets = sizes_to_offsets(np.array([len(source) for source in sources]))
        num_seeds = len(self._keys)
        keys = self._keys_of(np.concatenate(sources))
        key_indices = np.searchsorted(self._keys, keys)
        shared = np.flatnonzero(self._keys.take(key_indices, mode="clip") == keys)
        source_indices = np.searchsorted(offsets, shared, "right") - 1
        in_bounds = shared + self._length <= offsets[source_indices + 1]
        pairs = np.sort((source_indices * num_seeds + key_indices[shared])[in_bounds])
        source_indices, key_indices = np.divmod(pairs[run_start_mask(pairs)], num_seeds)
        starts, pair_indices = self._find(self._keys[key_indices])
        # Offset each source's positions by a stride large enough that no span crosses into the next source.
        stride = 4 * (num_seeds + min_words)
        starts = np.sort(starts + source_indices[pair_indices] * stride)
        return np.unique(
            starts[
                _dense_span_mask(starts, np.zeros_like(starts), self._length, min_words)
            ]
            // stride
        )

    def anchors(
        self,
        source: np.ndarray,
        keep_mask: np.ndarray,
        min_words: int,
        min_identity: float = 0,
    ) -> list[Match]:
        """Return the shared runs, or none if they span no kept word or cannot reach ``min_words`` and ``min_identity``."""
        starts, source_starts = self._find(self._keys_of(source))
        unique_starts = np.sort(starts)
        unique_starts = unique_starts[run_start_mask(unique_starts)]
        if (
            not len(unique_starts)
            or not keep_mask[unique_starts[0] : unique_starts[-1] + self._length].any()
        ):
            return []
        if not len(_find_dense_spans(unique_starts, self._length, min_words)[0]):
            return []
        # Number the cells diagonal by diagonal so that the seeds of a run are consecutive.
        cells = np.sort(
            (source_starts - starts) * (width := len(self._words) + 1) + starts
        )
        run_indices = np.flatnonzero(run_start_mask(cells - np.arange(len(cells))))
        diagonals, run_starts = np.divmod(cells[run_indices], width)
        run_ends = cells[np.append(run_indices[1:], 0) - 1] % width + self._length
        runs = np.array(
            [
                run_starts,
                run_ends,
                run_starts + diagonals,
                run_ends + diagonals,
                run_ends - run_starts,
            ]
        ).T
        if not may_align(
            runs, self._words, source, min_words, min(max(min_identity, 0), 1)
        ):
            return []
        return list(map(Match._make, runs.tolist()))

    def _keys_of(self, words: np.ndarray) -> np.ndarray:
        return rolling_hash_sums(words, self._length)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of every occurrence of ``keys`` in the text, and the index of the matching key."""
        lower_bounds = np.searchsorted(self._keys, keys)
        key_indices, offsets = enumerate_lists(
            np.searchsorted(self._keys, keys, "right") - lower_bounds
        )
        return self._starts[lower_bounds[key_indices] + offsets], key_indices


def _collect_positions(positions: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(positions))).alias("places")


def _select_candidate_seeds(
    texts: DataFrame,
    resolved_spans: DataFrame,
    seed_words: int,
    min_words: int,
    min_source_words: int,
) -> DataFrame:
    """Return ``key``, ``doc_id`` and ``mark`` for the seeds that may lie in a passage or its source."""

    def filter_seeds(batches: Batches) -> Iterator[Columns]:
        for rows in (
            chunk for batch in batches for chunk in _slice_by_mark_count(batch)
        ):
            yield [
                rows["doc_id"],
                _filter_seed_lists(
                    rows["marks"],
                    rows["removed"],
                    seed_words,
                    min_words,
                    min_source_words,
                ),
            ]

    def add_seed_keys(rows: pa.RecordBatch) -> Columns:
        words = split_words(rows["text"])
        doc_indices = numbers(rows["marks"].value_parent_indices())
        marks = numbers(rows["marks"].flatten())
        positions = words.bounds[doc_indices] + _unpack_marks(marks)[0]
        keys = rolling_hash_sums(words.hashes, seed_words)[positions]
        offsets = sizes_to_offsets(numbers(rows["marks"].value_lengths()))
        return [
            rows["doc_id"],
            pa.ListArray.from_arrays(offsets, keys.view(np.int64)),
            rows["marks"],
        ]

    shared = _find_shared_seeds(texts, resolved_spans, seed_words, min_words).join(
        resolved_spans.drop("copied"), "doc_id", "left"
    )
    selected = map_batches(shared, filter_seeds, "doc_id long, marks array<long>")
    selected = materialize_and_release(selected.filter(F.size("marks") > 0))
    candidate_texts = IdBloomFilter(selected).suspects(texts).join(selected, "doc_id")
    keyed = materialize_and_release(
        map_texts(
            candidate_texts,
            add_seed_keys,
            "doc_id long, key array<long>, mark array<long>",
        )
    )
    return keyed.select("doc_id", F.inline(F.arrays_zip("key", "mark")))


def _find_shared_seeds(
    texts: DataFrame, resolved_spans: DataFrame, seed_words: int, min_words: int
) -> DataFrame:
    """Return, for each document, the ``marks`` of the seeds that also occur in another document."""

    def extract_seeds(shard: int, rows: pa.RecordBatch) -> Columns:
        words = split_words(rows["text"])
        hashes = rolling_hash_sums(words.hashes, seed_words)
        positions = np.flatnonzero(hashes.astype(np.uint8) % MIN_SHARED_SEEDS == shard)
        doc_indices = np.repeat(
            np.arange(len(rows)), np.diff(np.searchsorted(positions, words.bounds))
        )
        copy_doc_indices = numbers(rows["copied"].value_parent_indices())
        starts, ends = (
            words.bounds[copy_doc_indices] + numbers(field)
            for field in rows["copied"].flatten().flatten()
        )
        starts += min_words * (starts > words.bounds[copy_doc_indices])
        ends -= min_words * (ends < words.bounds[copy_doc_indices + 1])
        keep_mask = ~_ranges_to_mask(
            np.searchsorted(positions, starts),
            np.searchsorted(positions, ends),
            len(positions),
        )
        keep_mask &= positions + seed_words <= words.bounds[1:][doc_indices]
        positions = positions[keep_mask]
        doc_indices = doc_indices[keep_mask]
        return [
            hashes[positions].view(np.int64),
            numbers(rows["doc_id"])[doc_indices],
            positions - words.bounds[doc_indices],
        ]

    def pack_marks(seeds: np.ndarray, offsets: np.ndarray) -> Columns:
        packed = (seeds["start"].astype(np.int64) << _TIER_BITS) + np.searchsorted(
            _TIERS, seeds["count"], "right"
        )
        marks = 2 * packed + (seeds["source_id"] < seeds["doc_id"])
        return [seeds["doc_id"][offsets[:-1]], pa.ListArray.from_arrays(offsets, marks)]

    def compute_shard_marks(shard: int) -> DataFrame:
        schema = "doc_id long, marks array<long>"
        return materialize_and_release(
            map_shared_records(
                annotated,
                partial(extract_seeds, shard),
                pack_marks,
                schema,
                expected_seeds,
            )
        )

    copied = resolved_spans.filter(F.size("copied") > 0).select("doc_id", "copied")
    bloom_filter = IdBloomFilter(copied)
    annotated = materialize_and_release(
        bloom_filter.suspects(texts).join(copied, "doc_id", "left")
    )
    annotated = annotated.unionByName(
        bloom_filter.others(texts), allowMissingColumns=True
    )
    # Prose averages about six bytes per word.
    expected_seeds = total_text_bytes(texts) // (6 * MIN_SHARED_SEEDS)
    all_marks = reduce(
        DataFrame.union, map(compute_shard_marks, range(MIN_SHARED_SEEDS))
    )
    return (
        all_marks.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("marks")).alias("marks"))
    )


def _unpack_marks(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        marks >> (_TIER_BITS + 1),
        (marks >> 1) % (1 << _TIER_BITS),
        (marks & 1).astype(bool),
    )


def _slice_by_mark_count(batch: pa.RecordBatch) -> Batches:
    """Split a batch at row boundaries into slices of at most ``_MARKS_PER_SLICE`` marks plus one document's marks."""
    starts = np.flatnonzero(
        run_start_mask(numbers(batch["marks"].offsets)[:-1] // _MARKS_PER_SLICE)
    )
    return (
        batch.slice(start, end - start)
        for start, end in zip(starts, [*starts[1:], batch.num_rows])
    )


def _filter_seed_lists(
    mark_lists: pa.ListArray,
    removed: pa.ListArray,
    seed_words: int,
    min_words: int,
    min_source_words: int,
) -> pa.ListArray:
    """Keep each document's seeds that may lie in a source or a new passage, and flag the latter as query seeds."""
    doc_indices = numbers(mark_lists.value_parent_indices())
    marks = numbers(mark_lists.flatten())
    # Offset each document's positions by a stride large enough that no span crosses into the next document.
    stride = _unpack_marks(marks.max(initial=0))[0] + 4 * min_words
    marks = marks[np.argsort(marks + (doc_indices * stride << _TIER_BITS + 1))]
    starts, tiers, has_earlier_source = _unpack_marks(marks)
    positions = starts + doc_indices * stride
    is_source = _dense_span_mask(positions, tiers, seed_words, min_source_words)
    is_query = np.zeros(len(marks), bool)
    eligible = (
        has_earlier_source
        & (np.bincount(doc_indices[is_source], minlength=len(mark_lists)) > 0)[
            doc_indices
        ]
    )
    is_query[eligible] = _dense_span_mask(
        positions[eligible], tiers[eligible], seed_words, min_words
    )
    offsets = np.searchsorted(doc_indices, np.arange(len(mark_lists) + 1))
    for start, end, removed_spans in zip(
        offsets.tolist(), offsets[1:].tolist(), iter_struct_lists(removed)
    ):
        if len(removed_spans[0]) and len(
            indices := start + np.flatnonzero(is_query[start:end])
        ):
            is_query[indices] = _unresolved_seed_mask(
                starts[indices], tiers[indices], *removed_spans, seed_words, min_words
            )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(is_source | is_query)[offsets],
        (marks - has_earlier_source + is_query)[is_source | is_query],
    )


def _dense_span_mask(
    starts: np.ndarray, tiers: np.ndarray, seed_words: int, min_span: int
) -> np.ndarray:
    """Return a mask of the seeds that lie in a dense span formed by seeds of the same or a higher tier."""
    mask = np.zeros(len(starts), bool)
    for tier in np.flatnonzero(np.bincount(tiers)):
        indices = np.flatnonzero(tiers >= tier)
        span_starts, span_ends = _find_dense_spans(
            starts[indices], seed_words, min_span
        )
        if len(span_starts):
            mask[indices] |= _ranges_to_mask(span_starts, span_ends, len(indices)) & (
                tiers[indices] == tier
            )
    return mask


def _find_dense_spans(
    positions: np.ndarray, seed_words: int, min_span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index ranges of seeds that start, end and cover at least half of a span of ``min_span`` or more words."""
    coverage = sizes_to_offsets(np.minimum(positions[1:] - positions[:-1], seed_words))
    right = np.searchsorted(positions, positions + max(min_span - seed_words, 0))
    left = np.flatnonzero(right < len(positions))
    right = right[left]
    is_dense = (
        2 * (coverage[right] - coverage[left]) + seed_words
        >= positions[right] - positions[left]
    )
    return left[is_dense], right[is_dense] + 1


def _unresolved_seed_mask(
    starts: np.ndarray,
    tiers: np.ndarray,
    removed_starts: np.ndarray,
    removed_ends: np.ndarray,
    seed_words: int,
    radius: int,
) -> np.ndarray:
    """Mask the seeds that contain a kept word or touch a short gap between removals, plus rare seeds within ``radius``."""
    if not len(removed_starts):
        return np.ones(len(starts), bool)
    size = max(starts.max(initial=0) + seed_words, removed_ends.max()) + 1
    keep_mask = ~_ranges_to_mask(removed_starts, removed_ends, size)
    gap_starts, gap_ends = (
        np.flatnonzero(np.diff(keep_mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    is_short_gap = (
        (gap_ends - gap_starts <= MAX_UNMATCHED) & (gap_starts > 0) & (gap_ends < size)
    )
    mask = _ranges_to_mask(
        gap_starts - seed_words + 1 - is_short_gap, gap_ends + is_short_gap, size
    )[starts]
    return (
        mask
        | (tiers == 0)
        & _ranges_to_mask(starts[mask] - radius, starts[mask] + radius, size)[starts]
    )


def _ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open ranges."""
    start_counts, end_counts = (
        np.bincount(edges.clip(0, size), minlength=size + 1) for edges in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0
