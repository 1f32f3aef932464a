"""Test the output of each pipeline stage on typical and edge-case inputs."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetpulse.llm.queries import WORD_TOKENIZER
from tests.builders import collect_sorted_rows
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    decode_token_ids,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def write_corpus(data_dir: Path, docs: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (doc_id, text, None, source, text and len(text) or None)
        for doc_id, text, source in docs
    ]
    for name, schema, values in (
        ("documents", DOCUMENTS_SCHEMA, rows),
        ("labels", LABELS_SCHEMA, labels),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in values], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_filters_deduplicates_downsamples_and_packs(spark, tmp_path, out):
    clean_docs = [
        (seed, generate_text(seed, 500), "books" if seed < 20 else "web")
        for seed in range(200)
    ]
    # Synthetic low-quality documents, an exact duplicate, a near-duplicate, and a document that quotes another.
    low_quality_docs = [
        (seed, generate_text(seed, 100).upper().replace(" ", "$$$ "), "web")
        for seed in range(200, 230)
    ]
    duplicate_texts = [
        generate_text(0, 500),
        apply_random_edits(generate_text(1, 500), 3),
        f"{generate_text(300, 200)}\n{generate_text(2, 70)}",
    ]
    docs = (
        clean_docs
        + low_quality_docs
        + [
            (doc_id, text, "books")
            for doc_id, text in enumerate(duplicate_texts, start=300)
        ]
    )
    labels = [(doc_id, int(doc_id < 200)) for doc_id in range(0, 230, 2)]
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, docs, labels), out)

    stage_dfs = [
        spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    filtered, deduplicated, trimmed, mixed = (
        dict(collect_sorted_rows(stage_df, "doc_id", "text")) for stage_df in stage_dfs
    )
    assert filtered.keys() == {*range(200), 300, 301, 302} and deduplicated.keys() == {
        *range(200),
        302,
    }
    assert (
        trimmed == deduplicated | {302: generate_text(300, 200)}
        and stage_dfs[2].filter("n_chars != length(text)").isEmpty()
    )
    assert (
        {*range(20), 302} < mixed.keys()
        and mixed.items() < trimmed.items()
        and 150 <= len(mixed) <= 165
    )
    encoded = {
        doc_id: [*reference_token_ids(WORD_TOKENIZER, text), 1]
        for doc_id, text in mixed.items()
    }
    assert {
        doc_id: decode_token_ids(ids)
        for doc_id, ids in collect_sorted_rows(packed_df, "doc_id", "ids")
    } == encoded


def test_dropping_emptied_documents_does_not_run_alignment_twice(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, [(doc_id, generate_text(0, 100), "web") for doc_id in range(2)], []
    )
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert get_physical_plan(result_df).count(
        ") ArrowEvalPython"
    ) == 1 and collect_sorted_rows(result_df, "doc_id") == [(0,)]


@pytest.mark.parametrize("empty", [False, True], ids=["odd", "empty"])
@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("quality", 14),
        ("near_duplicates", 10),
        ("repeated_passages", 12),
        ("mixing", 14),
        ("packing", 19),
    ],
)
def test_each_stage_handles_nulls_duplicates_conflicting_columns_and_empty_input(
    spark, tmp_path, name, rows, empty
):
    texts = [*EDGE_CASE_TEXTS, "long " * 21_000]
    docs = (
        []
        if empty
        else [
            (doc_id, text, None)
            for doc_id, text in [*enumerate(texts), (3, "one"), (None, "no id")]
        ]
    )
    data_dir = write_corpus(tmp_path, docs, [(3, None)])
    input_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, data_dir)
    assert result_df.count() == (0 if empty else rows)
    assert name == "packing" or result_df.dtypes == input_df.dtypes
