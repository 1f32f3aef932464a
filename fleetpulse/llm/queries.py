"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import tables
from fleetpulse.llm.class_model import score_with_class_model
from fleetpulse.llm.documents import text_or_empty
from fleetpulse.llm.jaccard_join import JaccardJoin
from fleetpulse.llm.jaccard_tiles import SimilarityThreshold
from fleetpulse.llm.mixing import compute_damped_targets, mix_to_targets
from fleetpulse.llm.packing import split_into_pieces, pack_pieces
from fleetpulse.llm.passages import remove_repeated_passages
from fleetpulse.llm.pivot_search import quantize_vectors, search_top_k
from fleetpulse.llm.quality import fit_quality_model, quality_score
from fleetpulse.llm.token_counts import with_token_counts
from fleetpulse.llm.token_files import read_token_files, write_token_files
from fleetpulse.workspace import resolve_output_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4_096
SEQUENCE_END_ID = 1
TOKEN_LIMIT = 512


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every 20th embedding, with components quantized to 1/64."""
    vectors = quantize_vectors(
        tables.read_embeddings(spark, data_dir), "embedding", scale=64
    )
    return search_top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order documents in a mixture that downweights oversized sources, and flag those included in a single pass."""
    docs = tables.read_documents(spark, data_dir).select(
        "doc_id", "source", F.length(text_or_empty()).alias("n_chars")
    )
    return mix_to_targets(
        docs, compute_damped_targets(docs, F.col("n_chars")), F.col("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the labels from training."""
    docs = tables.read_documents(spark, data_dir)
    is_held_out = tables.assign_fold(3) == 1
    network = fit_quality_model(
        docs, tables.read_labels(spark, data_dir).filter(~is_held_out)
    )
    scored_df = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        quality_score(F.col("text"), network).alias("score"),
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity with a class-based model trained on six of seven folds."""
    return score_with_class_model(
        tables.read_documents(spark, data_dir), held_out=tables.assign_fold(7) == 2
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id, offset and token id checksum for every piece of every document."""
    docs = tables.read_documents(spark, data_dir)
    pieces = split_into_pieces(
        docs,
        tables.get_tokenizer_path(WORD_TOKENIZER),
        SEQUENCE_TOKENS,
        SEQUENCE_END_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to bit-packed token files, then read back each document's location and checksum."""
    token_dir = resolve_output_dir(spark, "token_files", output_dir)
    write_token_files(
        tables.read_documents(spark, data_dir),
        token_dir,
        tables.get_tokenizer_path(BYTE_TOKENIZER),
        end_id=0,
    )
    return (
        read_token_files(spark, token_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context window."""
    counts_df = with_token_counts(
        tables.read_documents(spark, data_dir),
        tables.get_tokenizer_path(BYTE_TOKENIZER),
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by at least 90% Jaccard similarity of their three-word shingles."""
    return JaccardJoin(
        tables.read_documents(spark, data_dir), SimilarityThreshold(width=3, percent=90)
    ).classes()


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and list the removed passages."""
    return remove_repeated_passages(
        tables.read_documents(spark, data_dir).select("doc_id", "text")
    )
