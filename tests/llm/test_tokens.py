"""Test token IDs, counts and files against the tokenizers library."""

import json
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from fleetpulse.llm import queries, tables, token_files
from fleetpulse.llm.encoding import Encoder
from fleetpulse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from fleetpulse.llm.tables import get_tokenizer_path
from fleetpulse.llm.token_counts import (
    TokenCounter,
    find_single_token_strings,
    with_token_counts,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    decode_token_ids,
    reference_token_ids,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\r'.,!<|>=sdtAZ9é\u0301\u0338\u00a0\u0085\u2028\u3000\u1680\x1cΣ日",
    "  ",
    "ll",
    "<|endoftext|>",
]
TEXTS = [*EDGE_CASE_TEXTS, generate_text(1, 60_000)]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_fragment_encoding_matches_full_text_ids_and_counts(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    counter = TokenCounter(tokenizer_json, find_single_token_strings(encoder.tokenizer))

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
            | st.text()
            | st.sampled_from(EDGE_CASE_TEXTS)
        )
    )
    def assert_matches_reference(texts):
        expected = [reference_token_ids(name, text) for text in texts]
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == [[*token_ids, 7] for token_ids in expected]
        assert counter.count(pa.array(texts, pa.string())).tolist() == list(
            map(len, expected)
        )

    assert encoder.ends_at_words and encoder.keeps_bytes == (name == BYTE_TOKENIZER)
    assert_matches_reference()


def test_encoding_matches_reference_with_invalid_utf8_and_added_tokens():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.add_special_tokens(["<fin_é>"])
    # Synthetic test data; the invalid UTF-8 is intentional.
    texts = [
        b" caf\xc3s one",
        b" \xff\xfea two",
        " x<fin_é>y three".encode(),
        " née 日本x four".encode(),
    ]
    encoder = Encoder(tokenizer.to_str())
    ids, offsets = encoder.encode(pa.array(texts, pa.binary()), 7)
    expected = [
        [*tokenizer.encode(text.decode(errors="replace")).ids, 7] for text in texts
    ]
    assert (
        encoder.keeps_bytes
        and [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        == expected
    )


def test_encoder_does_not_rely_on_token_lengths_when_vocabulary_drops_bytes():
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1, "ab": 2}, [("a", "b")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    encoder = Encoder(tokenizer.to_str())
    assert not encoder.keeps_bytes
    assert encoder.encode(pa.array([" ab xb", " a"]), 7)[0].tolist() == [2, 1, 7, 0, 7]


def test_single_token_strings_exclude_entries_unreachable_by_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    single_tokens = find_single_token_strings(tokenizer)
    assert single_tokens == vocabulary.keys() - {"abc"}
    assert TokenCounter(tokenizer.to_str(), single_tokens).count(
        pa.array(["abc", "ab"])
    ).tolist() == [2, 1]


def test_falls_back_to_full_text_encoding_when_tokens_may_span_words():
    config = json.loads(
        Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(config))
    text = "one\ntwo, three"
    assert not encoder.ends_at_words
    assert encoder.encode(pa.array([text]), 0)[0].tolist() == [
        *encoder.tokenizer.encode(text).ids,
        0,
    ]


def test_counts_tokens_for_every_row_including_edge_cases(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, TEXTS, [None, 1, 1, *range(3, len(TEXTS))])
    )
    rows = with_token_counts(docs_df, get_tokenizer_path(BYTE_TOKENIZER)).collect()
    assert len(rows) == len(TEXTS)
    assert [row.n_tokens for row in rows] == [
        len(reference_token_ids(BYTE_TOKENIZER, row.text)) for row in rows
    ]
    assert (
        with_token_counts(
            docs_df.limit(0), get_tokenizer_path(BYTE_TOKENIZER)
        ).collect()
        == []
    )


@settings(deadline=None, database=None)
@given(
    st.integers(1, 32).flatmap(
        lambda bits: st.tuples(st.just(bits), st.lists(st.integers(0, 2**bits - 1)))
    )
)
def test_ids_are_bit_packed_contiguously_lsb_first(case):
    bits, ids = case
    packed = token_files.pack_bits(np.array(ids, np.uint32), bits)
    expected = sum(value << index * bits for index, value in enumerate(ids))
    assert packed == expected.to_bytes(-(-len(ids) * bits // 8), "little")
    assert token_files.unpack_bits(packed, bits, len(ids)).tolist() == ids


def test_token_files_round_trip_in_order_and_support_range_reads(spark, out):
    texts = [*TEXTS, *(generate_text(seed, 200) * 900 for seed in range(2))]
    doc_ids = [5, None, 2**62, -3, 7, 7, *range(10, len(texts) + 4)]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts, doc_ids))
    token_files.write_token_files(
        docs_df, out, get_tokenizer_path(BYTE_TOKENIZER), end_id=0, shard_size=1_000
    )
    expected = [
        (doc_id, [*reference_token_ids(BYTE_TOKENIZER, text), 0])
        for doc_id, text in collect_sorted_rows(docs_df, "doc_id", "text")
    ]
    offsets = accumulate((len(token_ids) for _, token_ids in expected), initial=0)
    actual = collect_sorted_rows(
        token_files.read_token_files(spark, out), "start", "doc_id", "ids"
    )
    assert [
        (start, (doc_id, decode_token_ids(data))) for start, doc_id, data in actual
    ] == list(zip(offsets, expected))

    stream = [token_id for _, token_ids in expected for token_id in token_ids]
    files = list(Path(out).glob("*.ids"))
    assert (
        len(files) > 1
        and sum(file.stat().st_size for file in files) < 2 * len(stream) + 1_000
    )
    for start, end in (
        (0, 1),
        (65_530, 65_540),
        (100, len(stream) + 9),
        (len(stream), len(stream) + 1),
    ):
        assert (
            token_files.read_token_range(spark, out, start, end).tolist()
            == stream[start:end]
        )


def test_empty_input_round_trips_to_no_rows(spark, out):
    token_files.write_token_files(
        make_documents_df(spark, []), out, get_tokenizer_path(BYTE_TOKENIZER), end_id=0
    )
    assert token_files.read_token_files(spark, out).collect() == []


def test_truncated_shard_is_rejected(tmp_path):
    path = tmp_path / "shard.ids"
    token_files.write_shard(str(path), [1], np.array([100]), np.arange(100), bits=7)
    with token_files.open_shard(str(path)) as shard:
        assert shard.ids(97, 100).tolist() == [97, 98, 99]
    # Simulate a truncated file.
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(ValueError, match="incomplete"), token_files.open_shard(
        str(path)
    ):
        pass


def test_counts_and_checksums_match_reference_on_sample_corpus(spark, small_dir):
    texts = collect_sorted_rows(
        tables.read_documents(spark, small_dir), "doc_id", "text"
    )
    encoded = [reference_token_ids(BYTE_TOKENIZER, text) for _, text in texts]
    counts = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for (doc_id, text), ids in zip(texts, encoded)
    ]
    assert collect_sorted_rows(queries.token_counts(spark, small_dir)) == counts
    checksums = [zlib.crc32(np.array([*ids, 0], "<u4")) for ids in encoded]
    assert [
        row[-1]
        for row in collect_sorted_rows(queries.token_file_index(spark, small_dir))
    ] == checksums
