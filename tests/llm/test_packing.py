"""Test that packing places every token exactly once, in a near-minimal number of sequences."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.llm import queries
from fleetpulse.llm.packing import (
    split_into_pieces,
    pack_pieces,
    pack_bins,
    assemble_sequences,
)
from fleetpulse.llm.queries import WORD_TOKENIZER
from fleetpulse.llm.tables import get_tokenizer_path
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    decode_token_ids,
    reference_token_ids,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)


def validate_and_count_bins(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    """Assert that the (bin, offset, length) placements are contiguous and within capacity, and return the bin count."""
    bin_sizes = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == bin_sizes[bin_id] and offset + length <= capacity
        bin_sizes[bin_id] += length
    return len(bin_sizes)


def test_pack_bins_pairs_large_items_and_uses_best_fit_for_small_items():
    bins, offsets = pack_bins([70, 60, 45, 40, 35, 30, 20, 15], capacity=100)
    assert list(zip(bins, offsets)) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (1, 60),
        (2, 45),
        (0, 70),
        (2, 80),
        (3, 0),
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack_bins([101], capacity=100)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30)))
def test_packing_is_contiguous_and_within_twice_the_lower_bound(lengths):
    lengths.sort(reverse=True)
    assert (
        validate_and_count_bins(list(zip(*pack_bins(lengths, 30), lengths)), 30)
        <= 2 * sum(lengths) // 30 + 1
    )


def test_lognormal_lengths_pack_within_a_thousandth_of_lower_bound():
    rng = random.Random(0)
    lengths = sorted(
        (min(int(rng.lognormvariate(6.5, 1)) + 1, 4_096) for _ in range(20_000)),
        reverse=True,
    )
    assert (
        validate_and_count_bins(list(zip(*pack_bins(lengths, 4_096), lengths)), 4_096)
        <= 1.001 * sum(lengths) / 4_096
    )


def test_sequences_contain_every_piece_of_every_row(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 2_000),
        *(generate_text(seed, seed) for seed in range(30)),
    ]
    doc_ids = [None, 1, 1, 3, 3, 3, *range(6, len(texts))]
    pieces_df = split_into_pieces(
        with_conflicting_columns(make_documents_df(spark, texts, doc_ids)),
        get_tokenizer_path(WORD_TOKENIZER),
        64,
        end_id=1,
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 64, shard_size=100)
    sequences = {
        row.sequence_id: decode_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.collect()
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in rows
    )
    encoded = [
        (doc_id, [*reference_token_ids(WORD_TOKENIZER, text), 1])
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert actual == Counter(
        (doc_id, start // 64, start, *token_ids[start : start + 64])
        for doc_id, token_ids in encoded
        for start in range(0, len(token_ids), 64)
    )
    assert validate_and_count_bins(
        [(row.sequence_id, row.offset, row.length) for row in rows], 64
    ) == len(sequences)


@pytest.mark.parametrize("hot_id", ["NULL", "7"])
def test_skewed_doc_id_does_not_overfill_shard(spark, hot_id):
    pieces_df = spark.range(3_000).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id", "0 AS piece", "1L AS length"
    )
    placements = collect_sorted_rows(
        pack_pieces(pieces_df, 4_096, shard_size=100), "sequence_id", "offset", "length"
    )
    # Each shard fits into a single sequence here, so sequence sizes equal shard sizes.
    shard_sizes = Counter(sequence_id for sequence_id, *_ in placements)
    assert (
        len(placements) == 3_000
        and validate_and_count_bins(placements, 4_096) == 31
        and max(shard_sizes.values()) <= 200
    )


def test_empty_input_produces_no_sequences(spark):
    pieces_df = split_into_pieces(
        make_documents_df(spark, []), get_tokenizer_path(WORD_TOKENIZER), 64, end_id=1
    )
    assert assemble_sequences(pack_pieces(pieces_df, 64)).collect() == []


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(spark, small_dir):
    placements = collect_sorted_rows(
        queries.packing_plan(spark, small_dir), "sequence_id", "offset", "length"
    )
    assert (
        validate_and_count_bins(placements, 4_096)
        <= sum(length for *_, length in placements) // 4_096 + 2
    )
