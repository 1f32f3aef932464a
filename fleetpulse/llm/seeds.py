"""Seed join for passage deduplication: find the spans of a text that repeat an earlier document verbatim."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.arrays import (
    sizes_to_offsets,
    enumerate_lists,
    splitmix64,
    run_start_mask,
)
from fleetpulse.llm.documents import IdBloomFilter, total_text_bytes
from fleetpulse.llm.records import map_shared_records
from fleetpulse.llm.tasks import Columns, numbers
from fleetpulse.llm.words import hash_ngrams, split_words, rolling_hash_sums
from fleetpulse.workspace import materialize_and_release

_RUN_FIELDS = ["start", "end", "source_id", "source_start"]
_RUNS_DDL = (
    "runs array<struct<start: int, end: int, source_id: long, source_start: int>>"
)
_OPEN_WINDOW_FIELDS = ["first", "end"]
_OPEN_WINDOWS_DDL = "open array<struct<first: int, end: int>>"


def find_verbatim_runs(
    texts: DataFrame, seed_words: int, window_words: int
) -> DataFrame:
    """Return ``doc_id`` and ``runs``, the word spans that also occur in an earlier document.

    A run covers words ``start`` to ``end`` and matches document ``source_id`` at ``source_start``. Every window of
    ``window_words`` words that occurs in an earlier document is contained in a run. Shorter runs are reported only
    when minimizers of ``seed_words`` words detect them.
    """

    def extract_sparse_seeds(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        doc_indices, starts = enumerate_lists(
            np.maximum(np.diff(words.bounds) - seed_words + 1, 0)
        )
        keys = splitmix64(
            rolling_hash_sums(words.hashes, seed_words)[
                words.bounds[doc_indices] + starts
            ]
        )
        minimizers = find_minimizers(keys, doc_indices, seed_words)
        return [
            keys[minimizers].view(np.int64),
            numbers(batch["doc_id"])[doc_indices[minimizers]],
            starts[minimizers],
        ]

    def extract_dense_seeds(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        range_starts, range_ends = map(numbers, batch["open"].flatten().flatten())
        range_indices, offsets = enumerate_lists(range_ends - range_starts)
        doc_indices = numbers(batch["open"].value_parent_indices())[range_indices]
        starts = range_starts[range_indices] + offsets
        in_bounds = starts + window_words <= np.diff(words.bounds)[doc_indices]
        doc_indices = doc_indices[in_bounds]
        starts = starts[in_bounds]
        keys = hash_ngrams(
            words.hashes,
            words.bounds[doc_indices] + starts,
            words.bounds[doc_indices] + starts + window_words,
        )
        return [keys.view(np.int64), numbers(batch["doc_id"])[doc_indices], starts]

    def merge_sparse_matches(matches: np.ndarray, doc_offsets: np.ndarray) -> Columns:
        doc_starts = doc_offsets[:-1]
        doc_ends = doc_offsets[1:]
        span_lengths = (
            matches["start"][doc_ends - 1] - matches["start"][doc_starts] + seed_words
        )
        is_long_enough = span_lengths >= min(
            window_words // 2, window_words - 2 * (seed_words - 1)
        )
        matches_by_doc = [
            matches[start:end]
            for start, end in zip(doc_starts[is_long_enough], doc_ends[is_long_enough])
        ]
        runs = [
            _merge_matches_into_runs(doc_matches, seed_words)
            for doc_matches in matches_by_doc
        ]
        open_ranges = [
            _find_open_windows(doc_matches["start"], doc_runs, seed_words, window_words)
            for doc_matches, doc_runs in zip(matches_by_doc, runs)
        ]
        return [
            matches["doc_id"][doc_starts[is_long_enough]],
            _to_struct_lists(runs, _RUN_FIELDS),
            _to_struct_lists(open_ranges, _OPEN_WINDOW_FIELDS),
        ]

    def merge_dense_matches(matches: np.ndarray, doc_offsets: np.ndarray) -> Columns:
        runs = [
            _merge_matches_into_runs(matches[start:end], window_words)
            for start, end in zip(doc_offsets, doc_offsets[1:])
        ]
        return [
            matches["doc_id"][doc_offsets[:-1]],
            _to_struct_lists(runs, _RUN_FIELDS),
        ]

    # Prose averages about six bytes per word, and about two in every seed_words + 1 positions are minimizers.
    expected_seeds = total_text_bytes(texts) // (3 * seed_words)
    sparse_df = map_shared_records(
        texts,
        extract_sparse_seeds,
        merge_sparse_matches,
        f"doc_id long, {_RUNS_DDL}, {_OPEN_WINDOWS_DDL}",
        expected_seeds,
    )
    materialized_df = materialize_and_release(sparse_df)

    unresolved_df = materialized_df.filter(F.size("open") > 0).select("doc_id", "open")
    num_windows = (
        unresolved_df.select(F.inline("open"))
        .agg(F.sum(F.col("end") - F.col("first")))
        .first()[0]
        or 0
    )
    candidates_df = (
        IdBloomFilter(unresolved_df).suspects(texts).join(unresolved_df, "doc_id")
    )
    dense_df = map_shared_records(
        candidates_df,
        extract_dense_seeds,
        merge_dense_matches,
        f"doc_id long, {_RUNS_DDL}",
        num_windows,
    )
    runs_df = materialized_df.drop("open").union(dense_df).filter(F.size("runs") > 0)
    return runs_df.groupBy("doc_id").agg(
        F.flatten(F.collect_list("runs")).alias("runs")
    )


def find_minimizers(
    keys: np.ndarray, doc_indices: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the indices of keys that are the minimum of some window of ``window_size`` keys within one document."""
    num_windows = max(len(keys) - window_size + 1, 0)
    window_min = keys[:num_windows].copy()
    for shift in range(1, window_size):
        np.minimum(window_min, keys[shift : shift + num_windows], out=window_min)
    is_same_doc = (
        doc_indices[:num_windows]
        == doc_indices[window_size - 1 : window_size - 1 + num_windows]
    )
    is_minimizer = np.zeros(len(keys), bool)
    for shift in range(window_size):
        is_minimizer[shift : shift + num_windows] |= is_same_doc & (
            keys[shift : shift + num_windows] == window_min
        )
    return np.flatnonzero(is_minimizer)


def _merge_matches_into_runs(matches: np.ndarray, match_length: int) -> np.ndarray:
    """Merge a document's adjacent or overlapping matches that have the same earlier source and alignment offset."""
    starts = matches["start"]
    source_ids = matches["source_id"]
    source_starts = matches["source_start"]
    shifts = source_starts - starts
    order = np.flatnonzero(source_ids != matches["doc_id"])
    if not len(order):
        return np.zeros((len(_RUN_FIELDS), 0), np.int64)
    order = order[np.lexsort((shifts[order], source_ids[order]))]
    starts = starts[order]
    source_ids = source_ids[order]
    shifts = shifts[order]
    is_run_start = run_start_mask(source_ids) | run_start_mask(shifts)
    is_run_start[1:] |= starts[1:] > starts[:-1] + match_length
    return np.array(
        [
            starts[is_run_start],
            starts[np.roll(is_run_start, -1)] + match_length,
            source_ids[is_run_start],
            (starts + shifts)[is_run_start],
        ]
    )


def _find_open_windows(
    seed_starts: np.ndarray, runs: np.ndarray, seed_words: int, window_words: int
) -> np.ndarray:
    """Return the start-position ranges of windows that may occur in another document and are not yet in a run.

    Minimizers are at most one seed length apart, so shared seeds cover a shared window except for a margin at each end.
    """
    margin = seed_words - 1
    is_chain_start = np.append(True, seed_starts[1:] > seed_starts[:-1] + seed_words)
    is_candidate = np.zeros(seed_starts[-1] + 3, bool)
    for first, last in zip(
        seed_starts[is_chain_start].tolist(),
        seed_starts[np.roll(is_chain_start, -1)].tolist(),
    ):
        is_candidate[1:][
            max(first - margin, 0) : max(
                last + seed_words + margin - window_words + 1, 0
            )
        ] = True
    for first, end in runs[:2].T.tolist():
        is_candidate[1:][first : max(end - window_words + 1, 0)] = False
    return np.flatnonzero(is_candidate[1:] != is_candidate[:-1]).reshape(-1, 2).T


def _to_struct_lists(
    matrices: list[np.ndarray], field_names: list[str]
) -> pa.ListArray:
    """Convert each matrix, which has one row per field, into an Arrow list of structs."""
    fields = np.concatenate(
        [np.zeros((len(field_names), 0), np.int64), *matrices], axis=1
    )
    values = pa.StructArray.from_arrays(list(np.ascontiguousarray(fields)), field_names)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.array([matrix.shape[1] for matrix in matrices], np.int64)),
        values,
    )
