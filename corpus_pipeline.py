"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output, and all but the last preserve its columns. Null text is treated as
empty, other nulls are passed through, and empty input produces empty output. From the second stage on, documents
are keyed by id: rows with a null id are dropped, and rows that share an id are deduplicated.

    python corpus_pipeline.py INPUT OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import tables
from fleetpulse.llm.documents import deduplicate_documents, exclude_ids
from fleetpulse.llm.jaccard_join import JaccardJoin
from fleetpulse.llm.jaccard_tiles import SimilarityThreshold
from fleetpulse.llm.mixing import compute_damped_targets, mix_to_targets
from fleetpulse.llm.packing import split_into_pieces, pack_pieces
from fleetpulse.llm.passages import remove_repeated_passages
from fleetpulse.llm.quality import fit_quality_model, quality_score
from fleetpulse.llm.queries import SEQUENCE_END_ID, SEQUENCE_TOKENS, WORD_TOKENIZER
from fleetpulse.session import get_job_session
from fleetpulse.workspace import resolve_output_dir


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``data_dir``."""
    model = fit_quality_model(
        tables.read_documents(spark, data_dir), tables.read_labels(spark, data_dir)
    )
    return docs.filter(quality_score(F.col("text"), model) >= 0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    docs = deduplicate_documents(docs)
    components = JaccardJoin(docs, SimilarityThreshold(width=5, percent=80)).classes()
    return exclude_ids(docs, components.filter("doc_id != component_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, update ``n_chars``, and drop documents that this leaves empty."""
    metadata = F.struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != "text")
    ).alias("others")
    cleaned = remove_repeated_passages(docs.select("doc_id", "text", metadata)).filter(
        "removed_words = 0 OR text != ''"
    )
    n_chars = F.when(F.col("removed_words") > 0, F.length("text")).otherwise(
        F.col("others.n_chars")
    )
    overrides = {"text": F.col("text"), "n_chars": n_chars}
    return cleaned.select(
        *(
            overrides.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Downsample oversized sources to their damped target share and return one epoch in mixture order."""
    sized_docs = docs.select(
        "doc_id",
        "source",
        F.length("text").alias("size"),
        F.struct("*").alias("document"),
    )
    targets = compute_damped_targets(sized_docs, F.col("size"))
    mixture = mix_to_targets(sized_docs, targets, F.col("size")).filter("selected")
    return mixture.orderBy("slot", "block_offset").select("document.*")


def pack_into_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids, sequence and offset within that sequence."""
    pieces = split_into_pieces(
        docs,
        tables.get_tokenizer_path(WORD_TOKENIZER),
        SEQUENCE_TOKENS,
        SEQUENCE_END_ID,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages in order, writing each result to a new directory named after the stage and reading it back."""
    output_root = resolve_output_dir(spark, "corpus", output_dir)
    docs = tables.read_documents(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder that gets one Parquet table per stage")
    arguments = parser.parse_args()
    run(get_job_session(), arguments.input, arguments.output)
