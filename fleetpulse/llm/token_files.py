"""On-disk storage for token ids, bit-packed to the minimum width that the vocabulary allows.

A dataset directory contains shard files and a Parquet ``manifest`` that lists each shard with its global token
offset. The shard layout (little-endian) is:

    header         magic, bits per id, ids per block, number of documents, number of blocks
    block offsets  int64 x (blocks + 1): byte offset of each block in the file, then the end of the last block
    id offsets     int64 x (documents + 1): token offset of each document in the shard, then the total token count
    document ids   int64 x documents, followed by a null mask of one byte per document (1 if the id is null)
    blocks         bit-packed token ids, least significant bit first; each block is byte-aligned
"""

import struct
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpulse.llm.arrays import to_binary_array, sizes_to_offsets, run_start_mask
from fleetpulse.llm.encoding import Encoder, broadcast_tokenizer
from fleetpulse.llm.tasks import (
    Batches,
    Columns,
    get_stage_cached,
    map_batches,
    slice_text_batches,
)
from fleetpulse.operators.spreading import spread
from fleetpulse.sinks.files import resolve_filesystem, whole_file
from fleetpulse.workspace import qualify_path

IDS_PER_SHARD = 1 << 23
IDS_PER_BLOCK = 1 << 16
_IDS_PER_READ = 1 << 20
_MAGIC = b"BITIDS01"
_HEADER = struct.Struct("<8sIIQQ")


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_size: int = IDS_PER_SHARD,
) -> None:
    """Write each row's token ids, followed by ``end_id``, in ascending ``doc_id`` order.

    ``output_dir`` must not already contain a manifest. A null or empty text is written as ``end_id`` alone. Rows
    with a null id come first, and rows with duplicate ids are all written, ordered by text. Empty input produces an
    empty manifest. Each task attempt writes its own files, and the manifest lists only those of successful attempts.
    """
    output_dir = qualify_path(docs.sparkSession, output_dir)
    tokenizer_json = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    bits = max(
        end_id, 1, *Tokenizer.from_str(tokenizer_json.value).get_vocab().values()
    ).bit_length()

    def write_partition(batches: Batches) -> Iterator[Columns]:
        encode = get_stage_cached(Encoder, tokenizer_json.value).encode
        slices = (
            (batch["doc_id"].to_pylist(), *encode(batch["text"], end_id))
            for batch in slice_text_batches(batches)
        )
        for shard_index, (doc_ids, lengths, token_ids) in enumerate(
            _group_into_shards(slices, shard_size)
        ):
            file_name = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex}.ids"
            write_shard(f"{output_dir}/{file_name}", doc_ids, lengths, token_ids, bits)
            yield [[file_name], [len(doc_ids)], [len(token_ids)]]

    sorted_df = (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    shards_df = map_batches(
        sorted_df, write_partition, "file string, n_documents long, n_tokens long"
    )
    # The unpartitioned window runs in one task, but the manifest has only one row per shard of about eight million ids.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    shards_df.withColumn("start", start_offset).write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""
    input_dir = qualify_path(spark, input_dir)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_shard(f"{input_dir}/{entry['file']}") as shard:
                chunk_starts = np.flatnonzero(
                    run_start_mask(shard.bounds[:-1] // _IDS_PER_READ)
                )
                for start, end in zip(
                    chunk_starts, [*chunk_starts[1:], len(shard.doc_ids)]
                ):
                    offsets = shard.bounds[start : end + 1]
                    token_ids = to_binary_array(
                        shard.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    yield [
                        shard.doc_ids[start:end],
                        entry["start"] + offsets[:-1],
                        np.diff(offsets),
                        token_ids,
                    ]

    manifest_df = spread(spark.read.parquet(f"{input_dir}/manifest"), "file")
    return map_batches(
        manifest_df,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_token_range(
    spark: SparkSession, input_dir: str, start: int, end: int
) -> np.ndarray:
    """Return the token ids in the corpus-wide range ``[start, end)``, reading only the blocks that contain them."""
    input_dir = qualify_path(spark, input_dir)
    manifest_df = spark.read.parquet(f"{input_dir}/manifest")
    overlapping_df = manifest_df.filter(
        (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
    )
    chunks = [np.zeros(0, "<u4")]
    for entry in overlapping_df.orderBy("start").toLocalIterator():
        with open_shard(f"{input_dir}/{entry.file}") as shard:
            chunks.append(
                shard.ids(
                    max(start - entry.start, 0), min(end - entry.start, entry.n_tokens)
                )
            )
    return np.concatenate(chunks)


def pack_bits(token_ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack token ids using ``bits`` bits each (at most 32).

    Eight ids fill exactly ``bits`` bytes, so the whole array is packed in eight vectorized steps.
    """
    lanes = np.pad(token_ids, (0, -len(token_ids) % 8)).reshape(-1, 8).astype(np.uint64)
    words = np.zeros((len(lanes), 4), "<u8")
    for lane in range(8):
        word, shift = divmod(lane * bits, 64)
        words[:, word] |= lanes[:, lane] << shift
        if shift + bits > 64:
            words[:, word + 1] |= lanes[:, lane] >> 64 - shift
    return words.view(np.uint8)[:, :bits].tobytes()[: -(-len(token_ids) * bits // 8)]


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` token ids from ``data``, as encoded by ``pack_bits``."""
    padded = data + bytes(bits + 8)
    lanes = np.empty((-(-count // 8), 8), "<u4")
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        lanes[:, lane] = (
            np.ndarray(len(lanes), "<u8", padded, byte, (bits,)) >> shift
            & (1 << bits) - 1
        )
    return lanes.ravel()[:count]


def write_shard(
    location: str,
    doc_ids: list[int | None],
    lengths: np.ndarray,
    token_ids: np.ndarray,
    bits: int,
) -> None:
    """Write documents to a single shard file. ``lengths`` holds each document's token count."""
    blocks = [
        pack_bits(token_ids[start : start + IDS_PER_BLOCK], bits)
        for start in range(0, len(token_ids), IDS_PER_BLOCK)
    ]
    doc_index = (
        np.append(sizes_to_offsets(lengths), [doc_id or 0 for doc_id in doc_ids])
        .astype("<i8")
        .tobytes()
    )
    doc_index += bytes(doc_id is None for doc_id in doc_ids)
    block_offsets = (
        _HEADER.size
        + 8 * (len(blocks) + 1)
        + len(doc_index)
        + sizes_to_offsets(np.array(list(map(len, blocks))))
    )
    header = _HEADER.pack(_MAGIC, bits, IDS_PER_BLOCK, len(doc_ids), len(blocks))
    with whole_file(location) as file:
        file.writelines(
            [header, block_offsets.astype("<i8").tobytes(), doc_index, *blocks]
        )


class ShardReader:
    """Random-access reader for an open shard file. Document n spans the token range ``[bounds[n], bounds[n + 1])``."""

    def __init__(self, file: pa.NativeFile):
        magic, self.bits, self._block_size, num_docs, num_blocks = _HEADER.unpack(
            file.read(_HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError("This is not a token shard.")
        self._file = file
        self._offsets = np.frombuffer(file.read(8 * (num_blocks + 1)), "<i8").tolist()
        if file.size() != self._offsets[-1]:
            raise ValueError("This token shard is incomplete.")
        self.bounds = np.frombuffer(file.read(8 * (num_docs + 1)), "<i8")
        doc_ids = np.frombuffer(file.read(8 * num_docs), "<i8")
        self.doc_ids = pa.array(doc_ids, mask=np.frombuffer(file.read(num_docs), bool))

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the shard's token ids in the range ``[start, end)``."""
        chunks = [np.zeros(0, "<u4")]
        for block in range(start // self._block_size, -(-end // self._block_size)):
            block_start = block * self._block_size
            data = self._file.read_at(
                self._offsets[block + 1] - self._offsets[block], self._offsets[block]
            )
            chunks.append(
                unpack_bits(data, self.bits, min(end - block_start, self._block_size))[
                    max(start - block_start, 0) :
                ]
            )
        return np.concatenate(chunks)


@contextmanager
def open_shard(location: str) -> Iterator[ShardReader]:
    """Open a shard by path or URI. No Spark session is required, so training code can call this directly."""
    filesystem, path = resolve_filesystem(location)
    with filesystem.open_input_file(path) as file:
        yield ShardReader(file)


def _group_into_shards(
    slices: Iterator[tuple], shard_size: int
) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Group encoded slices into shards of at least ``shard_size`` token ids. The last shard may be smaller."""
    doc_ids, lengths, token_ids = [], [], []
    for slice_doc_ids, slice_token_ids, offsets in slices:
        doc_ids += slice_doc_ids
        lengths.append(np.diff(offsets))
        token_ids.append(slice_token_ids)
        if sum(map(len, token_ids)) >= shard_size:
            shard = (doc_ids, np.concatenate(lengths), np.concatenate(token_ids))
            doc_ids = []
            lengths = []
            token_ids = []
            yield shard
    if doc_ids:
        yield doc_ids, np.concatenate(lengths), np.concatenate(token_ids)
