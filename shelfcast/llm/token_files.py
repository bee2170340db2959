"""Read and write binary token files for training, with ids bit-packed to the minimum width the vocabulary needs.

A folder contains ``shards/*.tokens`` and a Parquet ``manifest`` that lists the shards in document id order. Each task
attempt writes a uniquely named file, and only files in the committed manifest are read, so executor loss and
speculative execution are safe. The shard layout is as follows, with all numbers little-endian:

    blocks         ``ids_per_block`` ids each (the last may have fewer), ``bits`` per id, LSB first, byte-aligned
    block offsets  int64 start offset of each block, followed by the end offset of the last
    documents      one ``DOCUMENT_DTYPE`` record per document
    trailer        ``TRAILER_FORMAT``
"""

import itertools
import struct
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    blocks,
    concat_lists,
    value_lengths,
    lengths_to_offsets,
    runs,
    to_binary_array,
)
from shelfcast.llm.documents import settle, text_or_empty, with_exclusive_prefix_sum
from shelfcast.llm.vocabulary import Vocabulary, split_words
from shelfcast.sources import files

MAGIC = b"TOKENS01"
# Id count, document count, ids per block, bits per id, and the magic bytes.
TRAILER_FORMAT = "<QQII8s"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])

IDS_PER_BLOCK = 1 << 16
_WORDS_PER_STEP = 1_000_000
_IDS_PER_READ = 1 << 20


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack the lowest ``bits`` bits of each id into a contiguous byte string."""
    all_bits = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(all_bits[:, :bits], bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids. Groups of eight ids are byte-aligned, so every eighth id has the same shift."""
    n_groups = -(-count // 8)
    padded = packed.ljust((n_groups + 1) * bits + 8, b"\0")
    ids = np.empty((n_groups, 8), np.uint32)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        ids[:, lane] = (
            np.ndarray(n_groups, "<u8", padded, byte_offset, (bits,)) >> shift
            & (1 << bits) - 1
        )
    return ids.ravel()[:count]


class ShardWriter:
    """Streaming writer for a single shard."""

    def __init__(
        self, sink: BinaryIO, bits: int, ids_per_block: int = IDS_PER_BLOCK
    ) -> None:
        self._sink = sink
        self._bits = bits
        self._block_ids = ids_per_block
        self._waiting = np.empty(0, np.int32)
        self._block_offsets = [0]
        self._documents = bytearray()
        self.n_ids = self.n_documents = 0

    def add(self, doc_ids: pa.Array, n_tokens: np.ndarray, ids: np.ndarray) -> None:
        """Append documents, given their concatenated token ``ids``."""
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_valid().to_numpy(False),
            n_tokens,
        ]
        self._documents += np.rec.fromarrays(columns, DOCUMENT_DTYPE).tobytes()
        self.n_documents += len(doc_ids)
        self.n_ids += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the index and trailer."""
        if len(self._waiting):
            self._write_block()
        self._sink.write(np.array(self._block_offsets, "<i8").tobytes())
        self._sink.write(self._documents)
        self._sink.write(
            struct.pack(
                TRAILER_FORMAT,
                self.n_ids,
                self.n_documents,
                self._block_ids,
                self._bits,
                MAGIC,
            )
        )

    def _write_block(self) -> None:
        packed = pack_ids(self._waiting[: self._block_ids], self._bits)
        self._waiting = self._waiting[self._block_ids :]
        self._sink.write(packed)
        self._block_offsets.append(self._block_offsets[-1] + len(packed))


class ShardReader:
    """Random-access reader for a shard in any seekable binary file. Only the requested blocks are read."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        trailer_offset = source.seek(0, 2) - struct.calcsize(TRAILER_FORMAT)
        trailer = self._read(max(trailer_offset, 0), struct.calcsize(TRAILER_FORMAT))
        if trailer_offset < 0 or not trailer.endswith(MAGIC):
            raise ValueError("not a complete token shard")
        self.n_ids, n_documents, self._block_ids, self.bits, _ = struct.unpack(
            TRAILER_FORMAT, trailer
        )
        offset_bytes = 8 * (-(-self.n_ids // self._block_ids) + 1)
        document_bytes = DOCUMENT_DTYPE.itemsize * n_documents
        self._block_offsets = np.frombuffer(
            self._read(trailer_offset - document_bytes - offset_bytes, offset_bytes),
            "<i8",
        )
        self.documents = np.frombuffer(
            self._read(trailer_offset - document_bytes, document_bytes), DOCUMENT_DTYPE
        )
        self.starts = lengths_to_offsets(self.documents["n_tokens"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` of the shard."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(f"the shard has {self.n_ids} ids, not {start} to {stop}")
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        parts = [np.empty(0, np.uint32)]
        for block, (begin, end) in enumerate(
            itertools.pairwise(self._block_offsets[start_block : stop_block + 1]),
            start_block,
        ):
            count = min(self._block_ids, stop - block * self._block_ids)
            parts.append(unpack_ids(self._read(begin, end - begin), self.bits, count))
        return np.concatenate(parts)[start - start_block * self._block_ids :]

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` in the shard."""
        return self.ids(self.starts[index], self.starts[index + 1])

    def _read(self, offset: int, size: int) -> bytes:
        self._source.seek(offset)
        return self._source.read(size)


def write_token_files(
    docs: DataFrame, folder: str, eos_id: int, tokenizer_file: str | None = None
) -> None:
    """Tokenize each text, append ``eos_id``, and write the ids to a new ``folder`` in ascending ``doc_id`` order.

    Rows that share an id are all written, ordered by a hash of the text; null ids come last. A null or empty text
    produces only ``eos_id``. There is one shard per shuffle partition. Executors write through Arrow, so ``folder``
    must be on a file system accessible to both Spark and Arrow: a shared mount, HDFS, S3 or GCS.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    vocabulary = Vocabulary(spark, tokenizer_file)
    if not 0 <= eos_id < 1 << 31:
        raise ValueError(f"{eos_id} is not a token id")
    bits = max(1, eos_id, *vocabulary.pieces()).bit_length()
    location = _resolve_shard_location(spark, folder)

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = blocks(batches, "words", _WORDS_PER_STEP)
        if (first_chunk := next(chunks, None)) is None:
            return
        filesystem, root = _open_filesystem(*location)
        filesystem.create_dir(root)
        shard_id = TaskContext.get().partitionId()
        filename = f"{shard_id:07}-{uuid.uuid4().hex}.tokens"
        with filesystem.open_output_stream(f"{root}/{filename}") as sink:
            writer = ShardWriter(sink, bits)
            for chunk in itertools.chain([first_chunk], chunks):
                ids = concat_lists(
                    value_lengths(chunk["words"]),
                    vocabulary.encoder().encode(chunk["words"].flatten()),
                )
                token_counts = value_lengths(ids)
                writer.add(
                    chunk["doc_id"],
                    token_counts + 1,
                    np.insert(
                        ids.flatten().to_numpy(), np.cumsum(token_counts), eos_id
                    ),
                )
            writer.finish()
        totals = {"n_documents": [writer.n_documents], "n_ids": [writer.n_ids]}
        yield pa.record_batch({"shard": [shard_id], "file": [filename], **totals})

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    shards_df = settle(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", split_words(F.col("text")).alias("words"))
        .mapInArrow(
            write_shard, "shard long, file string, n_documents long, n_ids long"
        )
    )
    with_exclusive_prefix_sum(
        shards_df, "start", F.col("n_ids"), F.asc("shard")
    ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``id_bytes`` for each document in ``folder``.

    ``start`` is the document's global token offset. ``id_bytes`` holds its token ids as little-endian 32-bit integers.
    """
    location = _resolve_shard_location(spark, folder)

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _open_filesystem(*location)
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with filesystem.open_input_file(f"{root}/{entry['file']}") as source:
                yield from _read_shard_documents(ShardReader(source), entry["start"])

    manifest_df = spark.read.parquet(f"{folder}/manifest")
    partitioned_df = manifest_df.repartitionById(
        max(1, manifest_df.count()), F.col("shard").cast("int")
    )
    return partitioned_df.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, id_bytes binary"
    )


def _read_shard_documents(
    shard: ShardReader, shard_offset: int
) -> Iterator[pa.RecordBatch]:
    for rows in runs(shard.documents["n_tokens"], _IDS_PER_READ):
        doc_id, has_id, n_tokens = (
            shard.documents[name][rows].copy() for name in DOCUMENT_DTYPE.names
        )
        ids = shard.ids(shard.starts[rows.start], shard.starts[rows.stop])
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_id, mask=~has_id),
                "start": shard_offset + shard.starts[rows],
                "n_tokens": n_tokens,
                "id_bytes": to_binary_array(
                    4 * n_tokens, ids.astype("<u4", copy=False)
                ),
            }
        )


def _resolve_shard_location(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Return the file system URI and shard directory path, resolved as Spark would but using Arrow's URI scheme."""
    scheme, authority, path = files.resolve_path(spark, f"{folder}/shards")
    return f"{'s3' if scheme == 's3a' else scheme}://{authority}/", path


def _open_filesystem(uri: str, path: str) -> tuple[FileSystem, str]:
    filesystem, root = FileSystem.from_uri(uri)
    return filesystem, root.rstrip("/") + path
