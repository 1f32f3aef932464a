"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Seed: the minimizers of each text's word k-mers are joined to the first document that contains them. Joining only
   to the first keeps the cost linear in the number of occurrences, even if millions of documents share a passage.
2. The first document containing a seed may have only part of the passage. Wherever shared seeds are dense enough to
   indicate a duplicate, every window of the minimum passage length is also a seed, so no exact duplicate is missed.
3. Chain: the matches against each earlier document are chained in order, with a gap penalty.
4. Align: each chain is aligned with the source span it covers, and passages that meet the thresholds are removed.
5. The steps above handle copies and lightly edited passages cheaply. A second pass searches the remaining text with
   every k-mer as a seed and every earlier document containing it as a candidate source, starting with the first few.
   In this pass, a chain's length is checked after extension.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import alias_columns
from fleetpulse.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    enumerate_lists,
    run_start_mask,
)
from fleetpulse.llm.chaining import (
    RESYNC_WORDS,
    Match,
    align_chain,
    chains,
    find_high_identity_spans,
)
from fleetpulse.llm.documents import IdBloomFilter, deduplicate_documents, text_or_empty
from fleetpulse.llm.holders import PLACE_WORDS, SourceCandidates, SeedIndex
from fleetpulse.llm.seeds import find_verbatim_runs
from fleetpulse.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    numbers,
    make_row_udf,
    iter_struct_lists,
)
from fleetpulse.llm.words import TokenizedWords, is_space, split_words
from fleetpulse.operators.spreading import spread_join
from fleetpulse.workspace import materialize_and_release

# Maximum number of words by which alignment may extend a chain at each end.
FLANK_WORDS = 64
_SOURCES_PER_BATCH = 256

_PASSAGES_TYPE = "array<struct<start: int, end: int, source_id: long, source_start: int, identity: double>>"


class PassageRule(NamedTuple):
    """Thresholds for a duplicate passage: at least ``min_words`` words and ``min_identity`` alignment identity."""

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove passages from each document's ``text`` that also occur in a document with a smaller id.

    Adds ``removed_words`` and ``passages``, replacing existing columns with those names and preserving all others.
    Each passage has a word range [``start``, ``end``), ``source_id``, ``source_start`` and ``identity``. Word
    comparison ignores ASCII case. All exact duplicates are found. A near duplicate starts and ends with four unchanged
    words, and is found when unchanged runs of at least four words cover half of a ``min_words`` window.

    Texts without duplicate passages, including nulls, are returned unchanged. A full copy becomes empty, and
    repetition within a single document is kept. Null and duplicate ids are handled by ``deduplicate_documents``.
    """
    if not 0 < 3 * rule.seed_words <= rule.min_words:
        raise ValueError("A passage must be at least three seeds long.")
    docs = deduplicate_documents(docs.drop("removed_words", "passages"))
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    chains_df = _build_chains(
        find_verbatim_runs(texts, rule.seed_words, rule.min_words), rule
    )
    first_pass_df = _align_chains(chains_df, texts, rule)
    removed_spans = F.arrays_zip("passages.start", "passages.end").alias("removed")
    second_pass_df = _find_additional_passages(
        texts, first_pass_df.select("doc_id", removed_spans, "copied"), rule
    )
    passages_df = first_pass_df.drop("copied").join(second_pass_df, "doc_id", "full")
    id_filter = IdBloomFilter(passages_df)

    strip_udf = make_row_udf(
        _strip_passages, f"text binary, removed_words long, passages {_PASSAGES_TYPE}"
    )
    candidates_df = (
        id_filter.suspects(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(passages_df, "doc_id", "left")
    )
    stripped_df = candidates_df.select(
        "row",
        strip_udf(F.col("row.text").cast("binary"), "passages", "further").alias("cut"),
    )
    doc_columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("cut.text").cast("string")
    }
    default_columns = {
        "removed_words": F.lit(0).cast("long"),
        "passages": F.array().cast(_PASSAGES_TYPE),
    }
    updated_df = stripped_df.select(
        *alias_columns(**doc_columns), "cut.removed_words", "cut.passages"
    )
    return id_filter.others(docs).withColumns(default_columns).unionByName(updated_df)


def _build_chains(runs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return one row per (document, source) pair with the ``chains`` that are long enough to align."""

    def chain_anchors(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            rows = []
            for doc_id, fields in zip(
                batch["doc_id"].to_pylist(), iter_struct_lists(batch["runs"])
            ):
                for source_id, anchors in _group_anchors_by_source(
                    np.stack(fields, axis=1).tolist(), rule.min_words
                ).items():
                    if long_chains := [
                        c
                        for c in chains(anchors)
                        if 2 * (c[-1].end - c[0].start) >= rule.min_words
                    ]:
                        rows.append((doc_id, source_id, long_chains))
            if rows:
                yield map(list, zip(*rows))

    return materialize_and_release(
        map_batches(
            runs,
            chain_anchors,
            "doc_id long, source_id long, chains array<array<array<int>>>",
        )
    )


def _group_anchors_by_source(
    runs: list[list[int]], min_words: int
) -> dict[int, list[Match]]:
    """Group a document's runs by source, dropping those already covered by other runs of at least ``min_words``."""
    covering_runs: list[list[int]] = []
    short_runs = []
    for run in sorted(runs, key=lambda run: (run[0], -run[1], run[2:])):
        start, end = run[:2]
        if covering_runs and end <= covering_runs[-1][1]:
            continue
        if end - start < min_words:
            short_runs.append(run)
        elif len(covering_runs) > 1 and start <= covering_runs[-2][1]:
            covering_runs[-1] = run
        else:
            covering_runs.append(run)
    anchors = defaultdict(list)
    for start, end, source_id, source_start in covering_runs + short_runs:
        anchors[source_id].append(
            Match(start, end, source_start, source_start + end - start, end - start)
        )
    return anchors


def _align_chains(
    chains_df: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Align chains with their sources and return the documents that have qualifying ``passages``.

    ``copied`` lists the exact matches that are long or span the whole document.
    """

    def align_batch(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        doc_inputs = zip(
            np.split(_truncate_hashes(words), words.bounds[1:]), batch["chains"]
        )
        results = [
            _extract_passages(hashes.tolist(), doc_chains.as_py(), rule)
            for hashes, doc_chains in doc_inputs
        ]
        return [batch["doc_id"], *map(list, zip(*results))]

    candidates_df = (
        IdBloomFilter(chains_df)
        .suspects(texts)
        .join(_with_source_words(chains_df, texts), "doc_id")
    )
    schema = f"doc_id long, passages {_PASSAGES_TYPE}, copied array<struct<start: int, end: int>>"
    return materialize_and_release(
        map_texts(candidates_df, align_batch, schema).filter(F.size("passages") > 0)
    )


def _with_source_words(chains_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect each document's chains with the source word hashes around and between their anchors."""

    def extract_excerpts(batch: pa.RecordBatch) -> Columns:
        (hashes, starts, ends), records = _hash_source_words(batch), []
        for row, word_slice in zip(
            batch.drop_columns("text").to_pylist(), map(slice, starts, ends)
        ):
            source = hashes[word_slice]
            for anchors in map(np.array, row["chains"]):
                offset = max(anchors[0, 2] - FLANK_WORDS, 0)
                excerpt = source[offset : anchors[-1, 3] + FLANK_WORDS].copy()
                anchors[:, 2:4] -= offset
                # Anchor words are already known to match, so zero them out to compress well in the shuffle.
                for start, end in anchors[:, 2:4]:
                    excerpt[start:end] = 0
                records.append(
                    (
                        row["doc_id"],
                        row["source_id"],
                        offset,
                        anchors.tobytes(),
                        excerpt.tobytes(),
                    )
                )
        return map(list, zip(*records))

    sources_df = (
        IdBloomFilter(chains_df.select(F.col("source_id").alias("doc_id")))
        .suspects(texts)
        .toDF("source_id", "text")
    )
    schema = "doc_id long, source_id long, offset int, anchors binary, words binary"
    excerpts_df = map_texts(
        spread_join(chains_df, sources_df, ["source_id"]), extract_excerpts, schema
    )
    return excerpts_df.groupBy("doc_id").agg(
        F.collect_list(F.struct(*excerpts_df.columns[1:])).alias("chains")
    )


def _extract_passages(
    hashes: list[int], doc_chains: list[dict], rule: PassageRule
) -> tuple[list[tuple], list[tuple]]:
    """Return the passages found in a document's chains, and the exact matches that are long or span the whole text."""
    passages, copied_spans = set(), []
    min_copy_words = max(min(2 * rule.min_words, len(hashes)), rule.min_words)
    for chain in doc_chains:
        anchors = list(
            map(
                Match._make,
                np.frombuffer(chain["anchors"], np.int64).reshape(-1, 5).tolist(),
            )
        )
        matches = list(
            _find_qualifying_matches(
                anchors, hashes, np.frombuffer(chain["words"], np.uint32).tolist(), rule
            )
        )
        passages.update(_to_passage_tuple(match, chain) for match in matches)
        copied_spans += {
            match[:2]
            for match in anchors + matches
            if match.equal >= min_copy_words and match.identity == 1
        }
    return sorted(passages), copied_spans


def _find_additional_passages(
    texts: DataFrame, first_pass_df: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the documents with second-pass (``further``) passages, each covering words not already removed."""
    seed_words = min(RESYNC_WORDS, rule.seed_words)
    flank = max(FLANK_WORDS, rule.min_words)

    def extract_excerpts(batch: pa.RecordBatch) -> Columns:
        hashes, starts, ends = _hash_source_words(batch)
        pair_idx = numbers(batch["places"].value_parent_indices())
        positions = numbers(batch["places"].flatten())
        positions = positions[np.lexsort((positions, pair_idx))]
        is_start = run_start_mask(pair_idx) | (
            np.diff(positions, prepend=0) > 2 * flank + PLACE_WORDS
        )
        pair_idx = pair_idx[is_start]
        offsets = np.maximum(positions[is_start] - flank, 0)
        sizes = (
            np.minimum(
                positions[np.roll(is_start, -1)] + PLACE_WORDS + flank,
                (ends - starts)[pair_idx],
            )
            - offsets
        )
        excerpt_idx, word_idx = enumerate_lists(sizes)
        excerpts = to_binary_array(
            hashes[(starts[pair_idx] + offsets)[excerpt_idx] + word_idx],
            sizes_to_offsets(sizes),
        )
        return [
            batch["doc_id"].take(pair_idx),
            batch["source_id"].take(pair_idx),
            offsets,
            excerpts,
        ]

    def search_document(
        hashes: np.ndarray, removed_spans: list[dict] | None, excerpts: list[dict]
    ) -> Iterator[tuple]:
        index = SeedIndex(hashes, seed_words)
        words = hashes.tolist()
        keep_mask = np.ones(len(hashes), bool)
        for span in removed_spans or []:
            keep_mask[span["start"] : span["end"]] = False
        sources = [np.frombuffer(excerpt["words"], np.uint32) for excerpt in excerpts]
        batch_starts = range(0, len(sources), _SOURCES_PER_BATCH)
        candidate_idx = [
            start
            + index.promising(sources[start:][:_SOURCES_PER_BATCH], rule.min_words)
            for start in batch_starts
        ]
        for i in np.concatenate(candidate_idx):
            excerpt, source = excerpts[i], sources[i]
            if anchors := index.anchors(
                source, keep_mask, rule.min_words, rule.min_identity
            ):
                source = source.tolist()
                for match in (
                    match
                    for chain in chains(anchors)
                    for match in _find_qualifying_matches(chain, words, source, rule)
                ):
                    if keep_mask[match.start : match.end].any():
                        keep_mask[match.start : match.end] = False
                        yield _to_passage_tuple(match, excerpt)

    def search_batch(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        doc_inputs = zip(
            np.split(_truncate_hashes(words), words.bounds[1:]),
            batch["removed"],
            batch["excerpts"],
        )
        return [
            batch["doc_id"],
            [
                list(search_document(hashes, *(value.as_py() for value in row)))
                for hashes, *row in doc_inputs
            ],
        ]

    def search_pairs(pairs_df: DataFrame, removed_df: DataFrame) -> DataFrame:
        sources_df = (
            IdBloomFilter(pairs_df.select(F.col("source_id").alias("doc_id")))
            .suspects(texts)
            .toDF("source_id", "text")
        )
        schema = "doc_id long, source_id long, offset int, words binary"
        excerpts_df = map_texts(
            spread_join(pairs_df, sources_df, ["source_id"]), extract_excerpts, schema
        )
        sorted_excerpts = F.sort_array(
            F.collect_list(F.struct(*excerpts_df.columns[1:]))
        ).alias("excerpts")
        candidates_df = (
            IdBloomFilter(pairs_df)
            .suspects(texts)
            .join(excerpts_df.groupBy("doc_id").agg(sorted_excerpts), "doc_id")
        )
        result_df = map_texts(
            candidates_df.join(removed_df, "doc_id", "left"),
            search_batch,
            f"doc_id long, further {_PASSAGES_TYPE}",
        )
        return materialize_and_release(result_df.filter(F.size("further") > 0))

    source_candidates = SourceCandidates(
        texts, first_pass_df, seed_words, rule.min_words, rule.min_identity
    )
    passages_df = search_pairs(source_candidates.first(), first_pass_df.drop("copied"))
    removed_df = _merge_list_columns(
        first_pass_df.drop("copied"),
        passages_df.select("doc_id", F.arrays_zip("further.start", "further.end")),
    )
    remaining_df = source_candidates.others(removed_df)
    return (
        passages_df
        if remaining_df.isEmpty()
        else _merge_list_columns(passages_df, search_pairs(remaining_df, removed_df))
    )


def _merge_list_columns(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Union two (``doc_id``, array) DataFrames and concatenate the arrays for each document."""
    array_col = left_df.columns[1]
    return (
        left_df.union(right_df)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list(array_col)).alias(array_col))
    )


def _find_qualifying_matches(
    chain: list[Match], words: list[int], source: list[int], rule: PassageRule
) -> Iterator[Match]:
    """Align and extend a chain, then yield the spans that satisfy ``rule``."""
    for alignment in align_chain(chain, words, source):
        spans = [alignment]
        if alignment.identity < rule.min_identity:
            inner_anchors = [
                anchor
                for anchor in chain
                if alignment.start <= anchor.start < alignment.end
            ]
            spans = find_high_identity_spans(
                inner_anchors, words, source, rule.min_identity
            )
        yield from (
            match for match in spans if match.end - match.start >= rule.min_words
        )


def _to_passage_tuple(match: Match, excerpt: dict) -> tuple:
    return (
        match.start,
        match.end,
        excerpt["source_id"],
        excerpt["offset"] + match.source_start,
        match.identity,
    )


def _strip_passages(
    text: bytes | None, first: list[dict] | None, further: list[dict] | None
) -> tuple:
    """Remove the passages of both passes and return the remaining text, the removed word count and the passages."""
    passages = sorted(
        tuple(passage.values()) for passage in (first or []) + (further or [])
    )
    if not passages:
        return text, 0, []
    word_spans = _mask_to_spans(~is_space(np.frombuffer(text, np.uint8)))
    keep_mask = np.ones(len(word_spans), bool)
    for start, end, *_ in passages:
        keep_mask[start:end] = False
    return (
        _join_kept_spans(text, word_spans, keep_mask),
        len(keep_mask) - int(keep_mask.sum()),
        passages,
    )


def _join_kept_spans(
    text: bytes, word_spans: np.ndarray, keep_mask: np.ndarray
) -> bytes:
    """Join the runs of kept words with newlines, preserving the original text within each run."""
    return b"\n".join(
        text[word_spans[start, 0] : word_spans[end - 1, 1]]
        for start, end in _mask_to_spans(keep_mask)
    )


def _mask_to_spans(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end index of each run of true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def _hash_source_words(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word hashes of the batch's distinct sources, and each row's start and end offsets into them."""
    _, first_idx, source_idx = np.unique(
        numbers(batch["source_id"]), return_index=True, return_inverse=True
    )
    words = split_words(batch["text"].take(first_idx))
    return (
        _truncate_hashes(words),
        words.bounds[source_idx],
        words.bounds[source_idx + 1],
    )


def _truncate_hashes(words: TokenizedWords) -> np.ndarray:
    return words.hashes.astype(np.uint32) | 1
