"""Language-model scores from Brown class n-grams: P(word | history) = P(class | previous classes) * P(word | class).

Every training word is counted and assigned a class. The vocabulary remains a DataFrame, so its size is unbounded.
The most frequent words are broadcast and the rest are joined, which affects performance but not the scores. Words
are identified by 58 bits of their hash.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    list_sums,
    run_start_mask,
)
from fleetpulse.llm.documents import (
    deduplicate_documents,
    total_text_bytes,
    text_or_empty,
)
from fleetpulse.llm.exchange import count_class_bigrams, cluster_by_exchange
from fleetpulse.llm.records import count_keys
from fleetpulse.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    numbers,
    slice_text_batches,
)
from fleetpulse.llm.words import split_words
from fleetpulse.operators.spreading import spread_join
from fleetpulse.workspace import materialize

# Reserved classes: the end-of-text token, and words that are out of vocabulary or too rare to cluster.
END, RARE = 0, 1
_CLASS_BITS = 6


class ClassModelSettings(NamedTuple):
    """Configuration for the class n-gram model."""

    classes: int = 24
    order: int = 3
    min_count: int = 3
    core_words: int = 1_024
    broadcast_words: int = 1 << 19


def score_with_class_model(
    docs: DataFrame,
    held_out: Column,
    settings: ClassModelSettings = ClassModelSettings(),
) -> DataFrame:
    """Score all documents with a model trained on those that are not ``held_out`` (null is treated as false).

    A text's tokens are its words plus an end-of-text token, so a null or empty text has one token. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability under an add-one unigram model), ``score`` (under the class model) and its ``perplexity``.
    All values are finite, even with no training rows. Duplicate texts are all counted; null and duplicate ids are
    handled by ``deduplicate_documents``.
    """
    if (
        not RARE + 1 < settings.classes <= 1 << _CLASS_BITS
        or settings.classes**settings.order > 1 << 20
    ):
        raise ValueError(
            "Choose 3 to 64 classes, and an order that gives at most 2^20 class n-grams."
        )
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts = deduplicate_documents(
        docs.select(F.col("doc_id").cast("long"), text_or_empty(), is_held_out)
    )
    train_df = texts.where(~F.col("held_out")).select("text")
    vocabulary = assign_word_classes(train_df, settings)
    n_train_docs = train_df.count()

    # Emission probabilities use add-one smoothing per class. RARE gets an extra count for out-of-vocabulary words.
    token_counts, type_counts = np.zeros((2, settings.classes), np.int64)
    token_counts[END], type_counts[END], type_counts[RARE] = n_train_docs, 1, 1
    for class_id, n_tokens, n_types in (
        vocabulary.groupBy("class").agg(F.sum("count"), F.count("*")).collect()
    ):
        token_counts[class_id] += n_tokens
        type_counts[class_id] += n_types
    train_tokens = int(token_counts.sum())
    vocab_size = int(type_counts.sum()) - (n_train_docs == 0)

    tagged_df = _tag_word_classes(
        texts, vocabulary, n_train_docs, settings.broadcast_words
    )
    ngram_counts = _count_ngrams(tagged_df.where(~F.col("held_out")), settings)
    ngram_scores = (
        np.log10(smooth_witten_bell(ngram_counts))
        - np.log10(np.maximum(token_counts + type_counts, 1))
    ).ravel()

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, "classes"):
            ngrams, offsets = _encode_ngrams(batch, settings)
            scores = numbers(batch["log_counts"]) + list_sums(
                ngram_scores[ngrams], offsets
            )
            yield [
                batch["doc_id"],
                batch["held_out"],
                np.diff(offsets),
                batch["n_known"],
                batch["log_counts"],
                scores,
            ]

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double"
    return map_batches(tagged_df, score_batches, schema).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            - F.col("n_tokens") * F.log10(F.lit(train_tokens + vocab_size))
        ).alias("base_score"),
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def assign_word_classes(train_df: DataFrame, settings: ClassModelSettings) -> DataFrame:
    """Return the hash (``word``), ``count`` and ``class`` of every training word.

    The most frequent words are clustered by running the full exchange algorithm on their corpus-wide bigram counts.
    The remaining words are then assigned in one parallel exchange step, each to the class that maximizes the
    likelihood of its preceding classes.
    """
    # Text averages about six bytes per word, and each task pre-aggregates duplicates before the shuffle.
    estimated_keys = total_text_bytes(train_df) // 16
    core_vocab = _get_most_frequent_words(
        train_df, settings.core_words, estimated_keys // 3
    )
    n_ids = len(core_vocab) + 2

    def encode_with_predecessors(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, offsets = _compute_word_keys(batch)
        ids = np.insert(core_vocab.get_indexer(words) + 2, offsets[1:], END)
        return np.insert(words, offsets[1:], 0), ids, np.roll(ids, 1)

    def compute_bigram_keys(batch: pa.RecordBatch) -> np.ndarray:
        _, ids, previous_ids = encode_with_predecessors(batch)
        return previous_ids * n_ids + ids

    cell_counts = count_keys(
        train_df,
        compute_bigram_keys,
        lambda *columns: columns,
        "cell int, count long",
        estimated_keys // 6,
    ).toArrow()
    bigrams = (
        np.bincount(
            numbers(cell_counts["cell"]), numbers(cell_counts["count"]), n_ids**2
        )
        .reshape(n_ids, n_ids)
        .astype(float)
    )
    assignments = cluster_by_exchange(bigrams, settings.classes, fixed=2)
    class_bigrams = (
        count_class_bigrams(bigrams, assignments, settings.classes)[:, 2:] + 0.5
    )
    context_log_probs = np.log(class_bigrams / class_bigrams.sum(axis=0))

    def compute_context_keys(batch: pa.RecordBatch) -> np.ndarray:
        words, ids, previous_ids = encode_with_predecessors(batch)
        return (words | np.where(ids == RARE, assignments[previous_ids], 0))[ids != END]

    def select_best_classes(keys: np.ndarray, counts: np.ndarray) -> Columns:
        words = keys >> _CLASS_BITS << _CLASS_BITS
        context = keys & (1 << _CLASS_BITS) - 1
        starts = np.flatnonzero(run_start_mask(words))
        totals = np.add.reduceat(counts, starts)
        ids = core_vocab.get_indexer(words[starts]) + 2
        best_classes = assignments[ids]
        best_scores = np.where(
            (ids == RARE) & (totals >= settings.min_count), -np.inf, np.inf
        )
        for class_id, log_probs in enumerate(context_log_probs.T, start=2):
            scores = np.add.reduceat(log_probs[context] * counts, starts)
            best_classes[scores > best_scores] = class_id
            best_scores = np.maximum(best_scores, scores)
        return [words[starts], totals, best_classes]

    schema = "word long, count long, class byte"
    return materialize(
        count_keys(
            train_df,
            compute_context_keys,
            select_best_classes,
            schema,
            estimated_keys,
            _CLASS_BITS,
        )
    )


def smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Estimate P(last index | preceding indices) from n-gram counts with interpolated Witten-Bell smoothing."""
    lower_order_probs = (
        smooth_witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / len(counts)
    )
    n_types = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + n_types * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + n_types
    )


def _compute_word_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(batch["text"])
    return words.hashes.view(np.int64) << _CLASS_BITS, words.bounds


def _get_most_frequent_words(
    train_df: DataFrame, limit: int, estimated_keys: int
) -> pd.Index:
    def select_top_words(words: np.ndarray, counts: np.ndarray) -> Columns:
        top_indices = np.argsort(-counts, kind="stable")[:limit]
        return [words[top_indices], counts[top_indices]]

    counts_df = count_keys(
        train_df,
        lambda batch: _compute_word_keys(batch)[0],
        select_top_words,
        "word long, count long",
        estimated_keys,
    )
    return pd.Index(
        [row.word for row in counts_df.orderBy(F.desc("count"), "word").take(limit)],
        np.int64,
    )


def _head(vocabulary: DataFrame, limit: int) -> list[np.ndarray]:
    """Collect the vocabulary columns for words above the lowest count threshold that keeps at most ``limit`` words."""
    # The histogram is small enough to collect: N tokens have fewer than sqrt(2 N) distinct word counts.
    histogram = (
        vocabulary.groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    excluded_counts = numbers(histogram["count"])[
        np.cumsum(numbers(histogram["words"])) > limit
    ]
    return list(
        map(
            numbers,
            vocabulary.where(F.col("count") > int(excluded_counts.max(initial=0)))
            .toArrow()
            .columns,
        )
    )


def _tag_word_classes(
    texts: DataFrame, vocabulary: DataFrame, n_train_docs: int, broadcast_words: int
) -> DataFrame:
    """Return each document's ``n_known``, sum of log10(count + 1), ``classes`` and the ``patches`` to apply to them."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        _head(vocabulary, broadcast_words)
    )

    def tag_batches(batches: Batches) -> Iterator[Columns]:
        words, counts, classes = broadcast_vocab.value
        word_index = pd.Index(words)
        log_counts = np.append(np.log10(counts + 1), 0)
        classes = np.append(classes, np.int8(RARE))
        for batch in slice_text_batches(batches):
            keys, offsets = _compute_word_keys(batch)
            vocab_indices = word_index.get_indexer(keys)
            unmatched = np.flatnonzero(vocab_indices < 0)
            unmatched_offsets = np.searchsorted(unmatched, offsets)
            positions = unmatched - np.repeat(offsets[:-1], np.diff(unmatched_offsets))
            unmatched_words = pa.StructArray.from_arrays(
                [positions, keys[unmatched]], ["place", "word"]
            )
            yield [
                batch["doc_id"],
                batch["held_out"],
                np.diff(offsets - unmatched_offsets) + (n_train_docs > 0),
                list_sums(log_counts[vocab_indices], offsets)
                + np.log10(n_train_docs + 1),
                to_binary_array(
                    np.insert(classes[vocab_indices], offsets[1:], END),
                    offsets + np.arange(len(offsets)),
                ),
                pa.ListArray.from_arrays(unmatched_offsets, unmatched_words),
            ]

    schema = (
        "doc_id long, held_out boolean, n_known long, log_counts double, classes binary"
    )
    partial_df = materialize(
        map_batches(
            texts, tag_batches, f"{schema}, rest array<struct<place: int, word: long>>"
        )
    )
    joined_df = spread_join(
        partial_df.select("doc_id", F.inline("rest")),
        vocabulary.hint("merge"),
        ["word"],
    )
    patch = F.when(F.col("class") != RARE, F.struct("place", "class"))
    tail_by_doc = joined_df.repartition("doc_id").groupBy("doc_id")
    tail_by_doc = tail_by_doc.agg(
        F.count("*"), F.sum(F.log10(F.col("count") + 1)), F.collect_list(patch)
    )
    tagged_df = partial_df.join(
        tail_by_doc.toDF("doc_id", "more_known", "more_logs", "patches"),
        "doc_id",
        "left",
    ).select(
        "doc_id",
        "held_out",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("log_counts") + F.coalesce("more_logs", F.lit(0))).alias("log_counts"),
        "classes",
        F.coalesce("patches", F.array()).alias("patches"),
    )
    return materialize(tagged_df)


def _encode_ngrams(
    batch: pa.RecordBatch, settings: ClassModelSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each token's class n-gram as one integer, padding the start of each text with ``END``."""
    classes, offsets = flatten_bytes(batch["classes"])
    classes = classes.astype(np.int32)
    positions, patch_classes = map(numbers, batch["patches"].flatten().flatten())
    classes[
        np.repeat(offsets[:-1], numbers(batch["patches"].value_lengths())) + positions
    ] = patch_classes
    ngrams = classes.copy()
    for lag in range(1, settings.order):
        classes = np.roll(classes, 1)
        classes[offsets[:-1]] = END
        ngrams += classes * settings.classes**lag
    return ngrams, offsets


def _count_ngrams(tagged_df: DataFrame, settings: ClassModelSettings) -> np.ndarray:
    n_cells = settings.classes**settings.order

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(n_cells, np.int64)
        for batch in slice_text_batches(batches, "classes"):
            counts += np.bincount(_encode_ngrams(batch, settings)[0], minlength=n_cells)
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts_df = map_batches(
        tagged_df.select("classes", "patches"), count_partition, "gram int, count long"
    )
    ngrams, counts = map(
        numbers, partial_counts_df.groupBy("gram").sum("count").toArrow().columns
    )
    return np.bincount(ngrams, counts, n_cells).reshape(
        [settings.classes] * settings.order
    )
