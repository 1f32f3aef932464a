"""Document quality classifier: a byte-level convolutional network trained on a sample and applied to full texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.arrays import to_binary_array, flatten_bytes
from fleetpulse.llm.byte_network import CHUNK_SIZE, ByteNetwork, Chunks, chunk_texts
from fleetpulse.llm.documents import get_distinct_texts
from fleetpulse.llm.tasks import Columns, map_texts, numbers, make_text_udf

# Maximum number of documents in the training sample, and of chunks sampled from across each document.
SAMPLE_DOCUMENTS = 4_096
SAMPLE_CHUNKS = 32

TRAINING_STEPS = 300
_TEXTS_PER_STEP, _CHUNKS_PER_STEP = 32, 4
_LEARNING_RATE, _LABEL_SMOOTHING = 0.02, 0.01
# Oversample the minority class to at least this fraction of a batch, so the model learns rare kinds of low-quality text.
_MINORITY_SHARE = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_chunks: int = SAMPLE_CHUNKS,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier for ``labels.quality`` (0 or 1, keyed by ``doc_id``) on a hash-based sample of documents.

    Null labels and labels without a matching document are ignored. If a document has several labels, the lowest is
    used. Null and duplicate ids in ``docs`` are handled by ``deduplicate_documents``. Unless both classes are present,
    the network predicts a constant: 0.5 with no examples, otherwise a score biased toward the observed class.
    """
    texts = get_distinct_texts(docs)
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    matched_labels = valid_labels.join(texts, "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    ).limit(sample_documents)

    def extract_chunks(batch: pa.RecordBatch) -> Columns:
        symbols, shares, bounds = chunk_texts(batch["text"]).of(
            np.arange(batch.num_rows), sample_chunks
        )
        return [
            batch["doc_id"],
            batch["label"],
            to_binary_array(symbols, bounds * CHUNK_SIZE),
            to_binary_array(shares, bounds),
        ]

    schema = "doc_id long, label int, symbols binary, shares binary"
    sample = (
        map_texts(
            texts.join(F.broadcast(sampled_labels), "doc_id"), extract_chunks, schema
        )
        .toArrow()
        .sort_by("doc_id")
    )
    symbols, _ = flatten_bytes(sample["symbols"].combine_chunks())
    shares, bounds = flatten_bytes(sample["shares"].combine_chunks())
    chunks = Chunks(
        symbols.view(np.uint16).reshape(-1, CHUNK_SIZE),
        shares.view(np.float32),
        bounds // 4,
    )
    return train_network(
        chunks, numbers(sample["label"]), steps, np.random.default_rng(seed)
    )


def quality_score(text: Column, network: ByteNetwork) -> Column:
    """Return the probability of label 1, computed solely from all bytes of the text. Null is scored as empty text."""
    return make_text_udf(
        lambda texts: network.probabilities(chunk_texts(texts)), "double"
    )(text)


def train_network(
    chunks: Chunks, labels: np.ndarray, steps: int, rng: np.random.Generator
) -> ByteNetwork:
    """Train a network with Adam, decaying the learning rate to zero."""
    num_positive = labels.sum()
    if num_positive in (0, len(labels)):
        return ByteNetwork.untrained((num_positive + 1) / (len(labels) + 2), rng)
    positive_rate = np.clip(
        num_positive / len(labels), _MINORITY_SHARE, 1 - _MINORITY_SHARE
    )
    sample_probs = np.where(
        labels == 1,
        positive_rate / num_positive,
        (1 - positive_rate) / (len(labels) - num_positive),
    )
    network = ByteNetwork.untrained(positive_rate, rng)
    moments = [np.zeros((2, *weights.shape), np.float32) for weights in network]
    for step, batch_idx in enumerate(
        rng.choice(len(labels), (steps, _TEXTS_PER_STEP), p=sample_probs), start=1
    ):
        batch = chunks.of(batch_idx, _CHUNKS_PER_STEP, rng.random(len(batch_idx)))
        gradients = network.gradient(
            batch, np.abs(labels[batch_idx] - _LABEL_SMOOTHING)
        )
        lr = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for weights, grad, (exp_avg, exp_avg_sq) in zip(network, gradients, moments):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            weights -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-5)
            )
    return network
