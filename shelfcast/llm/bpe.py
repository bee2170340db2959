"""BPE encoding via a table of the corpus's distinct words, and decoding via a token lookup table.

Spark splits the texts into words. Each block of documents is dictionary-encoded into its distinct words and a word
index (the ``outline`` column), which maps each position to a dictionary entry. The words are hash-partitioned into
buckets, where each is encoded once. The token ids are then joined back to the blocks and expanded using the index.

A frequent word is therefore shuffled once per block rather than once per occurrence, and full texts are never
shuffled. The bucket count scales with the total size of the distinct words, so a bucket always fits in one task.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.llm.batches import (
    ArrayCodec,
    blocks,
    string_bytes,
    concat_lists,
    value_lengths,
    members,
    lengths_to_offsets,
    releasing_memory,
    runs,
    to_binary_array,
    to_list_array,
)
from shelfcast.llm.documents import (
    bind_once,
    materialize_bucketed,
    small_batches,
    text_or_empty,
)
from shelfcast.llm.vocabulary import Vocabulary, WordEncoder, split_words
from shelfcast.operators.layout import disable_broadcast, get_shuffle_partitions

WORDS_PER_BLOCK = 2_000_000
# Target bytes of distinct words per bucket of the word table.
BUCKET_BYTES = 6 << 20
# Sample one word per this many bytes to estimate the table size. The error is within 1% beyond a few buckets of data.
_BYTES_PER_SAMPLE = 2048
_WORDS_PER_OUTPUT_BATCH = 200_000
_PACKED_BYTES_PER_LOOKUP = 1 << 20
# Token ids per row in the join with the token lookup table. An extra row costs far more than an extra lookup.
_PIECES_PER_ROW = 8

_INDEXED_BLOCK_SCHEMA = """doc_ids array<long>, outline binary, words binary, hashes binary,
    witnesses array<struct<word: long, bytes: long>>"""
# Word count per document, then the index into the block's word dictionary for each position.
_WORD_INDEX_CODEC = ArrayCodec(np.int32, np.int32)
# Lengths, then flattened values.
_WORDS_CODEC = ArrayCodec(np.int32, np.uint8)
_IDS_CODEC = ArrayCodec(np.int32, np.int32)


def encode_documents(
    docs: DataFrame, tokenizer_file: str | None = None, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ids`` and ``id_bytes`` (the ids as little-endian 32-bit integers).

    The ids match the tokenizers library with no added special tokens, truncation or padding. As in that library, a
    special token that appears in the text is encoded as its id. Null or empty text produces no ids.

    The word table has one bucket per ``bucket_bytes`` of distinct words, and at least one per shuffle partition.
    Buckets never evict cached words, so each distinct word is encoded exactly once regardless of corpus size.
    """
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_file)
    num_partitions = get_shuffle_partitions(docs)
    doc_words = docs.select(
        F.col("doc_id").cast("long"), split_words(text_or_empty()).alias("words")
    )
    indexed = doc_words.mapInArrow(_index_blocks, _INDEXED_BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )
    with small_batches(docs.sparkSession):
        indexed_blocks = materialize_bucketed(indexed, num_partitions, "block")
    buckets = max(
        num_partitions,
        math.ceil(_estimate_distinct_bytes(indexed_blocks) / bucket_bytes),
    )

    @releasing_memory
    def partition_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _partition_words(*row, buckets)
            for batch in batches
            for row in zip(*batch.columns)
        )

    @releasing_memory
    def encode_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_bucket_words(batches, vocabulary.new_encoder(forgets=False))

    @releasing_memory
    def assemble_documents(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _assemble_documents(batches, buckets)

    encoded_words = (
        indexed_blocks.select("block", "words", "hashes")
        .mapInArrow(partition_words, "block long, bucket long, parcel binary")
        .repartitionById(buckets, F.col("bucket").cast("int"))
        .mapInArrow(encode_words, "block long, bucket long, parcel binary")
        .groupBy("block")
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket", "parcel")))["parcel"].alias(
                "parcels"
            )
        )
    )
    return (
        indexed_blocks.drop("words", "witnesses")
        .join(disable_broadcast(encoded_words), "block", "left")
        .mapInArrow(assemble_documents, "doc_id long, ids array<int>, id_bytes binary")
    )


def decode_documents(
    encoded: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, overwriting any existing ``text`` and keeping other columns.

    As in the tokenizers library, special tokens are decoded to their text, unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD. Null ids are treated as empty. The token lookup table is broadcast; the vocabulary bounds its size.
    """
    spark = encoded.sparkSession
    pieces_by_id = Vocabulary(spark, tokenizer_file).pieces()
    pieces = spark.createDataFrame(
        pa.table(
            {
                "id": pa.array(pieces_by_id, pa.int32()),
                "piece": list(pieces_by_id.values()),
            }
        )
    )
    passthrough = (
        F.struct("*").withField("text", F.lit(None).cast("string")).dropFields("ids")
    )
    num_rows = F.greatest(F.ceil(F.array_size("ids") / _PIECES_PER_ROW), F.lit(1)).cast(
        "int"
    )
    starts = F.sequence(F.lit(1), num_rows * _PIECES_PER_ROW, F.lit(_PIECES_PER_ROW))
    id_chunks = bind_once(
        F.col("ids"),
        lambda ids: F.transform(
            starts, lambda start: F.slice(ids, start, _PIECES_PER_ROW)
        ),
    )
    # Attach the header to a document's first row only. Copying large columns to every row would take quadratic time.
    header = F.array(F.struct(num_rows.alias("rows"), passthrough.alias("row")))
    chunked = encoded.select(header.alias("header"), id_chunks.alias("ids"))
    tokens = chunked.select(F.inline_outer(F.arrays_zip("header", "ids")))
    # A broadcast join keeps each document's tokens contiguous and in order, so regrouping them needs no shuffle.
    for i in range(_PIECES_PER_ROW):
        lookup = F.broadcast(pieces.toDF(f"id_{i}", f"piece_{i}"))
        tokens = tokens.join(lookup, F.get("ids", i) == F.col(f"id_{i}"), "left")
    piece = F.concat(
        *(F.coalesce(f"piece_{i}", F.lit(b"")) for i in range(_PIECES_PER_ROW))
    )
    piece_rows = tokens.select("header", piece.alias("piece"))
    schema = StructType(
        [tokens.schema["header"].dataType["row"], StructField("text", StringType())]
    ).toNullable()
    decoded = piece_rows.mapInArrow(_concatenate_pieces, schema)
    return decoded.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


@releasing_memory
def _index_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block of documents into one row of ``_INDEXED_BLOCK_SCHEMA``."""
    for block in blocks(batches, "words", WORDS_PER_BLOCK):
        dict_encoded = block["words"].flatten().cast(pa.binary()).dictionary_encode()
        indices = dict_encoded.indices.to_numpy()
        words = dict_encoded.dictionary
        # Sort words by descending frequency so that most indices are small and compress well.
        order = np.argsort(-np.bincount(indices, minlength=len(words)), kind="stable")
        words = words.take(order)
        indices = np.argsort(order).astype(np.int32)[indices]
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, words.to_numpy(False)), "<u4", len(words)
        )
        lengths = value_lengths(words).astype(np.int64)
        sampled_words = words.filter(hashes < lengths * (2**32 // _BYTES_PER_SAMPLE))
        samples = [
            (xxhash.xxh64_intdigest(word) >> 1, len(word))
            for word in sampled_words.to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_ids": to_list_array([len(block)], block["doc_id"]),
                "outline": [
                    _WORD_INDEX_CODEC.pack(value_lengths(block["words"]), indices)
                ],
                "words": [_WORDS_CODEC.pack(lengths, string_bytes(words))],
                "hashes": [hashes.tobytes()],
                "witnesses": pa.array(
                    [samples],
                    pa.list_(pa.struct({"word": pa.int64(), "bytes": pa.int64()})),
                ),
            }
        )


def _estimate_distinct_bytes(indexed_blocks: DataFrame) -> int:
    """Estimate the total bytes of all distinct words from the deduplicated samples in ``witnesses``.

    Words are sampled by hash with probability proportional to length, so every block makes the same choice for a word.
    """
    samples = indexed_blocks.select(F.inline("witnesses")).distinct()
    return samples.selectExpr(
        f"zeroifnull(sum(greatest(bytes, {_BYTES_PER_SAMPLE})))"
    ).first()[0]


def _bucket_ids(hashes: pa.BinaryScalar, buckets: int) -> np.ndarray:
    return np.frombuffer(hashes.as_py(), "<u4") % buckets


def _partition_words(
    block: pa.Int64Scalar,
    packed_words: pa.BinaryScalar,
    hashes: pa.BinaryScalar,
    buckets: int,
) -> pa.RecordBatch:
    """Hash-partition a block's words into one serialized payload per non-empty bucket."""
    words = to_binary_array(*_WORDS_CODEC.unpack(packed_words.as_py()))
    groups = {
        bucket_id: words.take(indices)
        for bucket_id, indices in members(_bucket_ids(hashes, buckets))
    }
    payloads = pa.array(
        [
            _WORDS_CODEC.pack(value_lengths(group), string_bytes(group))
            for group in groups.values()
        ],
        pa.binary(),
    )
    bucket_ids = pa.array(list(groups), pa.int64())
    return pa.record_batch(
        {
            "block": pa.repeat(block, len(groups)),
            "bucket": bucket_ids,
            "parcel": payloads,
        }
    )


def _encode_bucket_words(
    batches: Iterable[pa.RecordBatch], encoder: WordEncoder
) -> Iterator[pa.RecordBatch]:
    """Encode one bucket, replacing each payload of words with a payload of their token ids."""
    for batch in blocks(batches, "parcel", _PACKED_BYTES_PER_LOOKUP):
        word_lists = [
            to_binary_array(*_WORDS_CODEC.unpack(payload))
            for payload in batch["parcel"].to_pylist()
        ]
        id_lists = to_list_array(
            [len(words) for words in word_lists],
            encoder.encode(pa.concat_arrays(word_lists)),
        )
        payloads = [
            _IDS_CODEC.pack(value_lengths(ids.values), ids.values.flatten().to_numpy())
            for ids in id_lists
        ]
        yield batch.drop_columns("parcel").append_column("parcel", pa.array(payloads))


def _assemble_documents(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_ids, packed_index, hashes, payloads in zip(
            *batch.select(["doc_ids", "outline", "hashes", "parcels"])
        ):
            word_counts, indices = _WORD_INDEX_CODEC.unpack(packed_index.as_py())
            ids_by_bucket = [
                to_list_array(*_IDS_CODEC.unpack(payload))
                for payload in payloads.as_py() or []
            ]
            lookup = pa.chunked_array(
                ids_by_bucket, pa.list_(pa.int32())
            ).combine_chunks()
            positions = np.argsort(
                np.argsort(_bucket_ids(hashes, buckets), kind="stable")
            )
            offsets = lengths_to_offsets(word_counts)
            for rows in runs(word_counts, _WORDS_PER_OUTPUT_BATCH):
                ids = concat_lists(
                    word_counts[rows],
                    lookup.take(
                        positions[indices[offsets[rows.start] : offsets[rows.stop]]]
                    ),
                )
                id_bytes = to_binary_array(
                    4 * value_lengths(ids), ids.flatten().to_numpy().astype("<u4")
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids.values[rows], "ids": ids, "id_bytes": id_bytes}
                )


@releasing_memory
def _concatenate_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive pieces into texts. The header on a document's first row gives its row count."""
    pending_rows, pending_parts, remaining = [], [], 0
    for batch in batches:
        headers = batch["header"].drop_null()
        ends = remaining + lengths_to_offsets(headers.field("rows").to_numpy())
        if not np.array_equal(
            ends[:-1], pc.indices_nonzero(batch["header"].is_valid())
        ) or ends[-1] < len(batch):
            raise RuntimeError("the pieces of a document did not arrive together")
        data, offsets = string_bytes(batch["piece"]), lengths_to_offsets(
            value_lengths(batch["piece"].fill_null(b""))
        )
        continuation, *parts = (
            part.tobytes()
            for part in np.split(data, offsets[np.minimum(ends[:-1], len(batch))])
        )
        doc_parts = ([[*pending_parts, continuation]] if remaining else []) + [
            [part] for part in parts
        ]
        rows = pa.concat_arrays([*pending_rows, headers.field("row")])
        remaining = int(ends[-1]) - len(batch)
        pending_rows, pending_parts = (
            ([rows[-1:]], doc_parts.pop()) if remaining else ([], [])
        )
        if doc_parts:
            texts = [b"".join(chunks).decode(errors="replace") for chunks in doc_parts]
            yield pa.record_batch({"row": rows[: len(doc_parts)], "text": texts})
