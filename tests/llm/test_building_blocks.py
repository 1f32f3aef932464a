"""Test word splitting, packed shuffles, ID filters and connected components against plain Python references."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.llm import documents
from fleetpulse.llm.components import connected_components
from fleetpulse.llm.memo import MemoCache
from fleetpulse.llm.records import count_keys, find_duplicate_key_records
from fleetpulse.llm.tasks import SLICE_BYTES, numbers, slice_text_batches
from fleetpulse.llm.words import split_words
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    reference_components,
    make_documents_df,
    with_conflicting_columns,
    reference_words,
)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text("aAbé\x00 \n\x0b ", max_size=40)
        | st.text("ab", min_size=15, max_size=26)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = split_words(pa.array([None, *texts], pa.string())[1:])
    expected = [word for text in texts for word in reference_words(text)]
    assert np.diff(actual.bounds).tolist() == [
        len(reference_words(text)) for text in texts
    ]
    assert (
        len(set(zip(expected, actual.hashes)))
        == len(set(expected))
        == len(set(actual.hashes))
    )


def test_slices_are_bounded_and_do_not_split_rows():
    texts = ["x" * (SLICE_BYTES // 3)] * 7 + [None, "y" * 3 * SLICE_BYTES, ""]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_text_batches([pa.record_batch({"text": texts})])
    ]
    assert sum(slices, []) == texts and list(map(len, slices)) == [4, 3, 2, 1]


def test_memo_cache_computes_each_key_once_until_full():
    computed_keys = []

    def double_keys(keys):
        computed_keys.extend(keys.to_pylist())
        return pa.array([key * 2 for key in keys.to_pylist()])

    cache = MemoCache(double_keys, limit=200)
    for keys in ([b"a", b"b"], [b"b", b"c" * 100], [], [b"a"]):
        assert cache.lookup(pa.array(keys, pa.large_binary())).to_pylist() == [
            key * 2 for key in keys
        ]
    assert computed_keys == [b"a", b"b", b"c" * 100, b"a"]


def test_packed_shuffles_count_keys_and_find_duplicates_with_hot_key(spark):
    def compute_keys(ids):
        return np.where(ids % 3 == 0, -1, ids**2 % 1_009)

    docs = make_documents_df(spark, [""] * 900)
    keys = compute_keys(np.arange(900)).tolist()
    counts = Counter(keys)
    counts_df = count_keys(
        docs,
        lambda batch: compute_keys(numbers(batch["doc_id"])),
        lambda *columns: columns,
        "k long, n long",
        900,
    )
    assert dict(collect_sorted_rows(counts_df)) == counts
    record_dtype = np.dtype([("key", "<i8"), ("doc_id", "<i8")])
    duplicates_df = find_duplicate_key_records(
        docs,
        lambda batch: [compute_keys(ids := numbers(batch["doc_id"])), ids],
        record_dtype,
        900,
    )
    assert collect_sorted_rows(duplicates_df) == sorted(
        (key, doc_id) for doc_id, key in enumerate(keys) if counts[key] > 1
    )


@pytest.mark.parametrize("masks", [1, documents.FILTER_MASKS])
def test_saturated_id_filter_does_not_change_results(spark, monkeypatch, masks):
    monkeypatch.setattr(documents, "FILTER_MASKS", masks)
    docs = with_conflicting_columns(
        make_documents_df(spark, [""] * 301, [None, *range(300)])
    )
    filtered_df = documents.exclude_ids(docs, docs.filter("doc_id % 3 > 0"))
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (None,),
        *((doc_id,) for doc_id in range(0, 300, 3)),
    ]


def test_deduplicate_documents_keeps_one_row_per_id(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, ["a", "b", None, "c", "c", "d", None], [1, 1, 1, 2, 2, None, 3]
        )
    )
    assert collect_sorted_rows(
        documents.deduplicate_documents(docs), "doc_id", "text"
    ) == [(1, "b"), (2, "c"), (3, None)]


@pytest.mark.parametrize("block_size", [150, 10_000])
def test_connected_components_of_chains_hubs_and_random_edges(spark, block_size):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(150)] + [
        (999, leaf) for leaf in range(200, 350)
    ]
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(120)] + [
        (500, 500)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "doc_id long, other_id long"), block_size
    )
    assert collect_sorted_rows(components_df) == sorted(
        reference_components({node for edge in edges for node in edge}, edges).items()
    )
