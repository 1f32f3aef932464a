"""Token counting that skips BPE merges for pre-tokens known to encode to a single token."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpulse.llm.arrays import flatten_bytes, list_sums
from fleetpulse.llm.encoding import Encoder, decode, broadcast_tokenizer
from fleetpulse.llm.memo import MemoCache
from fleetpulse.llm.tasks import get_stage_cached, numbers, make_text_udf


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in each row's text when encoded without adding special tokens.

    A null or empty text has 0 tokens. A special token inside a text counts as one, as in the ``tokenizers`` library.
    Rows are counted independently, including those with duplicate or null ids. An existing ``n_tokens`` column is
    replaced; all other columns are preserved.
    """
    tokenizer_json = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    single_token_strings = docs.sparkSession.sparkContext.broadcast(
        find_single_token_strings(Tokenizer.from_str(tokenizer_json.value))
    )
    count_udf = make_text_udf(
        lambda texts: get_stage_cached(
            TokenCounter, tokenizer_json.value, single_token_strings.value
        ).count(texts),
        "long",
    )
    return docs.withColumn("n_tokens", count_udf(F.col("text")))


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token on their own.

    Vocabulary membership is not sufficient: the merge order can combine a string's characters into other tokens.
    """
    model = tokenizer.model
    return frozenset(
        entry
        for entry in tokenizer.get_vocab(with_added_tokens=False)
        if len(model.tokenize(entry)) == 1
    )


class TokenCounter:
    """Counts tokens, running BPE merges only on pre-tokens that are not known to be a single token."""

    def __init__(self, tokenizer_json: str, single_token_strings: frozenset[str]):
        self._encoder = Encoder(tokenizer_json)
        self._proven = single_token_strings
        tokenizer = self._encoder.tokenizer
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._model = tokenizer.model
        longest_first = sorted(
            (token.content for token in self._encoder.added), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        count_fn = (
            self._count_fragment
            if self._encoder.ends_at_words
            else self._count_by_library
        )
        self._counts = MemoCache(
            lambda misses: pa.array(
                [count_fn(text).to_bytes(4, "little") for text in decode(misses)]
            )
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        fragments, offsets = self._encoder.fragments(texts)
        counts, _ = flatten_bytes(self._counts.lookup(fragments.dictionary))
        return list_sums(counts.view("<u4").take(numbers(fragments.indices)), offsets)

    def _count_fragment(self, fragment: str) -> int:
        parts = self._special.split(fragment)
        count = len(parts) - 1
        for part in (
            map(self._normalizer.normalize_str, parts) if self._normalizer else parts
        ):
            for pre_token, _ in self._splitter.pre_tokenize_str(part):
                count += (
                    1
                    if pre_token in self._proven
                    else len(self._model.tokenize(pre_token))
                )
        return count

    def _count_by_library(self, text: str) -> int:
        return len(self._encoder.tokenizer.encode(text, add_special_tokens=False))
