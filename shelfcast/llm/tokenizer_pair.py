"""Joint word-level encoding with a byte-level BPE tokenizer (A) and a SentencePiece model (B).

A word boundary is a position where A's pre-tokenizer always splits and no piece of B contains the two adjacent bytes.
Encoding a text word by word therefore gives the same ids as encoding it whole, and repeated words can be cached.
"""

import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.batches import (
    string_bytes,
    concat_lists,
    value_lengths,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
)
from shelfcast.llm.vocabulary import (
    DEFAULT_TOKENIZER,
    Vocabulary,
    WordEncoder,
    resolve_vocabulary_path,
)

DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
# B prepends a space to every input. This sentinel, which appears in none of its pieces, absorbs that prefix.
_PREFIX_SENTINEL = "\0"
# Covers what common normalizers change: repeated and non-space whitespace, case, and compatibility characters.
_NORMALIZATION_TEST_TEXT = " A  b\t\nﬁ １ "


class PairEncoder(WordEncoder):
    """Encodes each word as its A ids, followed by the bitwise complements ``~id`` of its B ids.

    A word that does not round-trip byte for byte through both tokenizers gets an empty list.
    """

    bytes_per_call = 1 << 16

    def __init__(
        self, definition: str, a_pieces: list[bytes], piece_model: bytes
    ) -> None:
        super().__init__(definition)
        self._tokenizer.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=piece_model)
        b_pieces = [_piece_bytes(self._b, token_id) for token_id in range(len(self._b))]
        # B's pieces are reversed so that a complemented id works as a negative index.
        self._pieces = pa.array(a_pieces + b_pieces[::-1], pa.binary())
        self.token_bytes = value_lengths(self._pieces)
        self._may_part = _word_boundaries(b_pieces)

    def split(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the word count of each text and a flat array of all the words."""
        data = string_bytes(texts)
        text_offsets = lengths_to_offsets(value_lengths(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_part[data[:-1].astype(np.uint16) << 8 | data[1:]]
        # In UTF-8, non-ASCII whitespace is either two bytes starting with C2, or three starting with E1, E2 or E3.
        is_boundary[2:] &= data[:-1] != 0xC2
        is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return np.diff(np.searchsorted(word_offsets, text_offsets)), to_binary_array(
            np.diff(word_offsets), data
        )

    def _encode_anew(self, words: list[str]) -> pa.ListArray:
        prefix_length = len(self._b.encode(_PREFIX_SENTINEL))
        b_id_lists = [
            ids[prefix_length:]
            for ids in self._b.encode(
                [_PREFIX_SENTINEL + word for word in words], num_threads=1
            )
        ]
        b_ids = to_list_array(
            np.fromiter(map(len, b_id_lists), int),
            ~np.fromiter(chain.from_iterable(b_id_lists), np.int32),
        )
        a_ids = super()._encode_anew(words)
        word_bytes = pa.array(words, pa.binary())
        is_lossless = self._spell(a_ids, word_bytes) & self._spell(b_ids, word_bytes)
        interleaved_indices = (
            np.flatnonzero(is_lossless)[:, None] + [0, len(words)]
        ).ravel()
        return concat_lists(
            2 * is_lossless, pa.concat_arrays([a_ids, b_ids]).take(interleaved_indices)
        )

    def _spell(self, ids: pa.ListArray, words: pa.Array) -> np.ndarray:
        pieces = to_list_array(
            value_lengths(ids),
            self._pieces.take(ids.flatten().to_numpy() % len(self._pieces)),
        )
        return pc.equal(pc.binary_join(pieces, pa.scalar(b"")), words).to_numpy(
            zero_copy_only=False
        )


class TokenizerPair:
    """Loads both tokenizers on the driver and broadcasts them. Rejects any that cannot encode word by word."""

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str | None = None,
        piece_file: str | None = None,
    ) -> None:
        pieces = Vocabulary(spark, tokenizer_file).pieces()
        piece_model = resolve_vocabulary_path(
            piece_file, DEFAULT_PIECE_MODEL
        ).read_bytes()
        _validate_word_separability(SentencePieceProcessor(model_proto=piece_model))
        definition = resolve_vocabulary_path(
            tokenizer_file, DEFAULT_TOKENIZER
        ).read_text("utf-8")
        encoder_args = (
            definition,
            [pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)],
            piece_model,
        )
        self._shared = spark.sparkContext.broadcast({"parts": encoder_args})

    def encoder(self) -> PairEncoder:
        """Return this Python worker's encoder, cached on the broadcast value for reuse across a stage's tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = PairEncoder(*worker_state["parts"])
        return worker_state["encoder"]


def _word_boundaries(b_pieces: list[bytes]) -> np.ndarray:
    """Build a lookup table of the byte pairs that form a word boundary.

    These are whitespace after non-whitespace and punctuation after a letter, unless a piece of B contains the pair.
    """
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[ord(" ") + 1 :, list(b" \n")] = True
    is_boundary[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True
    joined = np.frombuffer(_PREFIX_SENTINEL.encode().join(b_pieces), np.uint8)
    is_boundary[joined[:-1], joined[1:]] = False
    return is_boundary.ravel()


def _piece_bytes(model: SentencePieceProcessor, token_id: int) -> bytes:
    piece = model.id_to_piece(token_id)
    return (
        bytes.fromhex(piece[3:5])
        if model.is_byte(token_id)
        else piece.replace(_SPACE_MARK, " ").encode()
    )


def _validate_word_separability(model: SentencePieceProcessor) -> None:
    if model.normalize(
        _NORMALIZATION_TEST_TEXT
    ) != f" {_NORMALIZATION_TEST_TEXT}".replace(" ", _SPACE_MARK):
        raise ValueError(
            "only a piece model that adds a leading space and changes nothing else can be aligned"
        )
    if any(
        _PREFIX_SENTINEL in model.id_to_piece(token_id)
        for token_id in range(len(model))
    ):
        raise ValueError("a piece model with NUL in its pieces cannot go word by word")
