"""Produce the same token ids as the ``tokenizers`` library at a fraction of the cost.

Texts are split into fragments at boundaries that no token can span. There are few distinct fragments, so each is
encoded once and cached.
"""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetpulse.llm.arrays import to_binary_array, sizes_to_offsets, flatten_bytes
from fleetpulse.llm.memo import MemoCache
from fleetpulse.llm.words import is_space

# The overhead of a tokenizer call is comparable to encoding one word, so fragments are batched.
_FRAGMENTS_PER_CALL = 64

# Normalizers and a word-level pre-tokenizer pattern under which tokens never cross a word boundary.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON file to the executors. Its size is bounded by the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """A tokenizer wrapper that adds no special tokens and disables truncation and padding.

    If the tokenizer configuration is not recognized, texts are encoded whole rather than split into fragments.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = list(self.tokenizer.get_added_tokens_decoder().values())
        config = json.loads(tokenizer_json)
        self.ends_at_words = _splits_at_word_boundaries(config)
        self.keeps_bytes = self.ends_at_words and _preserves_bytes(config)
        reserved_bytes = "".join(token.content for token in self.added).encode()
        self._ends_letters = np.isin(
            np.arange(256), list(set(_PUNCTUATION) - set(reserved_bytes))
        )
        self._parting = self.added[-1].content if self.added else ""
        self._ids = MemoCache(
            self._encode_by_kind if self.keeps_bytes else self._encode_fragments
        )

    def fragments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the fragments of all texts in order, and each text's offsets into them."""
        data, offsets = flatten_bytes(texts)
        split_mask = np.zeros(len(data) + 1, bool)
        if self.ends_at_words:
            space_mask = is_space(data)
            split_mask[1:-1] = space_mask[1:] & ~space_mask[:-1]
            # Non-ASCII whitespace starts with one of these UTF-8 lead bytes; a run of whitespace must not be split.
            split_mask[2:-1] &= data[:-2] != 0xC2
            split_mask[3:-1] &= data[:-3] - 0xE1 > 2
            split_mask[1:-1] |= (
                (data[:-1] | 32) - ord("a") < 26
            ) & self._ends_letters.take(data[1:])
        split_mask[offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        return to_binary_array(
            data, split_offsets
        ).dictionary_encode(), np.searchsorted(split_offsets, offsets)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the uint32 token ids of all texts, with ``end_id`` appended to each text, and each text's offsets."""
        fragments, text_offsets = self.fragments(texts)
        data, byte_offsets = flatten_bytes(
            self._ids.lookup(fragments.dictionary).take(fragments.indices)
        )
        text_offsets = byte_offsets[text_offsets] // 4
        return np.insert(
            data.view("<u4"), text_offsets[1:], end_id
        ), text_offsets + np.arange(len(text_offsets))

    def _encode_by_kind(self, fragments: pa.Array) -> pa.Array:
        """Encode fragments, with a fast path for words: those that start with whitespace and end in visible ASCII."""
        data, offsets = flatten_bytes(fragments)
        is_word = is_space(data[offsets[:-1]]) & (
            data[offsets[1:] - 1] - ord("!") <= ord("~") - ord("!")
        )
        ids = [
            self._encode_words(fragments.filter(is_word)),
            self._encode_fragments(fragments.filter(~is_word)),
        ]
        return pa.concat_arrays(ids).take(
            np.where(is_word, np.cumsum(is_word), is_word.sum() + np.cumsum(~is_word))
            - 1
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode concatenated words without a separator token, recovering their boundaries from token byte lengths."""
        texts, token_ids = decode(words), []
        for start in range(0, len(texts), _FRAGMENTS_PER_CALL):
            joined_text = "".join(texts[start : start + _FRAGMENTS_PER_CALL])
            token_ids += self.tokenizer.encode_batch_fast(
                [joined_text], add_special_tokens=False
            )[0].ids
        ids = np.array(token_ids, "<u4")
        _, offsets = flatten_bytes(pa.array(texts, pa.string()))
        return to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
        sizes = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        sizes |= {
            self.tokenizer.token_to_id(token.content): len(token.content.encode())
            for token in self.added
        }
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        """Encode arbitrary fragments, separated by a special token. Internally, a -1 sentinel ends each fragment."""
        texts = decode(fragments)
        encoded_batches = [np.zeros(0, np.int64)]
        for start in range(0, len(texts), _FRAGMENTS_PER_CALL):
            batch = texts[start : start + _FRAGMENTS_PER_CALL]
            encoded_batches.append(
                self._encode_joined(batch)
                if self._can_join(batch)
                else self._encode_apart(batch)
            )
        ids = np.concatenate(encoded_batches)
        ends = np.flatnonzero(ids < 0)
        return to_binary_array(
            ids[ids >= 0].astype("<u4"), np.append(0, ends - np.arange(len(ends)))
        )

    def _can_join(self, batch: list[str]) -> bool:
        return (
            self.ends_at_words
            and bool(self._parting)
            and self._parting[0] not in "".join(batch)
        )

    def _encode_joined(self, batch: list[str]) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [self._parting.join([*batch, ""])], add_special_tokens=False
        )
        ids = np.array(encoding.ids)
        return np.where(ids == ids[-1], -1, ids)

    def _encode_apart(self, batch: list[str]) -> np.ndarray:
        encodings = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        return np.array(
            [token_id for encoding in encodings for token_id in (*encoding.ids, -1)]
        )


def decode(fragments: pa.Array) -> list[str]:
    """Decode fragments as UTF-8, replacing invalid bytes with U+FFFD."""
    return [
        fragment.decode(errors="replace")
        for fragment in fragments.to_numpy(zero_copy_only=False)
    ]


def _splits_at_word_boundaries(config: dict) -> bool:
    """Return whether a token always ends where whitespace follows other text or punctuation follows a letter."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    *splits, last_step = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    is_byte_level = (
        last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]
    )
    splits_on_words = splits == [_WORD_SPLIT] or (
        not splits and not normalizers and last_step.get("use_regex", True)
    )
    added_tokens_are_plain = all(
        not any(
            token[flag] for flag in ("lstrip", "rstrip", "single_word", "normalized")
        )
        and token["content"].split() == [token["content"]]
        for token in config["added_tokens"]
    )
    return (
        is_byte_level
        and splits_on_words
        and added_tokens_are_plain
        and all(step in _LOCAL_NORMALIZERS for step in normalizers)
    )


def _preserves_bytes(config: dict) -> bool:
    """Return whether tokenization is lossless, with no bytes changed, dropped or added."""
    model = config["model"]
    is_raw_byte_level = (
        not config["normalizer"] and config["pre_tokenizer"]["type"] == "ByteLevel"
    )
    has_affix = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    return (
        is_raw_byte_level
        and not has_affix
        and "merges" in model
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )
