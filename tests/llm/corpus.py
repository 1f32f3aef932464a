"""Synthetic test documents and plain Python reference implementations of the operators."""

import random
import re
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpulse.llm.tables import get_tokenizer_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "one",
    "It's  two\r\n\r\n   lines, isn't it?!  ",
    "café e\u0301 ΟΔΟΣ İ 日本語の文 🙂🙂\u00a0 \u2003 \u3000x\u0085 y\x1c z\x00",
    "a  <|endoftext|> b<|endoftext|><|endoftext|> <|ENDOFTEXT|> <|startoftext|>x <|endof",
    "1234 5,678.90 x_y-z's 'tis 'll",
    "z" * 3_000,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = "key count rank slot mask row size block offset score n_tokens passages removed_words shard".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate text that interleaves common and rare words, so that different seeds share no phrases."""
    rng = random.Random(seed)
    common_words = "the of and to in is".split()
    return " ".join(
        rng.choice(common_words) if i % 3 == 1 else f"w{rng.randrange(50_000)}"
        for i in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int = 0) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        pos = rng.randrange(len(words))
        num_deleted, num_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[pos : pos + num_deleted] = [f"e{seed}x{i}"] * num_inserted
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs start at 0 unless ``ids`` is given."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {
            "doc_id": pa.array(list(ids), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def reference_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def decode_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))
