"""Byte-level BPE tokenization, applied word by word so that repeated words can be served from a cache."""

import codecs
import json
import os
import re
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.batches import value_lengths, runs, to_list_array

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A word includes its leading whitespace, and ends before whitespace or where ASCII follows its leading letters.
# The byte-level pre-tokenizer splits at all of these boundaries, whichever Unicode version it or the JVM uses.
_WORD_PATTERN = r"(?U)\s*+(?:\p{L}++(?=\p{ASCII})|\S++)|\s++"
_UNSPLIT_TOKEN_PATTERN = re.compile(r"[^\w\s]\S*")
# Letters of common scripts that exist in every Unicode version in use. The pre-tokenizer keeps a run of them and its
# leading space as a single pre-token, and no added token starts with one.
_SINGLE_PRETOKEN_PATTERN = re.compile(
    r" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-ȟΎ-ΡΣ-ώЀ-ҁא-תء-غ" r"ف-يẠ-ỹぁ-ゔァ-ヺ一-龥가-힣]+"
)

REMEMBERED_BYTES = 6 << 20


def resolve_vocabulary_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of {default_name}, or set TOKENIZER_DIR to its folder"
        )
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


def split_words(text: Column) -> Column:
    """Split a text into words that, when encoded separately, give the same ids as the whole text."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


class WordEncoder:
    """Encodes words with the tokenizers library and caches their token ids.

    If ``forgets`` is true, only the first ``REMEMBERED_BYTES`` of distinct words are cached, which bounds memory use.
    """

    bytes_per_call = 1 << 15

    def __init__(self, definition: str, forgets: bool = True) -> None:
        self._room = REMEMBERED_BYTES if forgets else np.inf
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        char_to_byte = _byte_alphabet()
        self._letters = "".join(sorted(char_to_byte, key=char_to_byte.get))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        # Build the hash table from this batch's words and probe it with the cached words, which are far more numerous.
        batch_indices = pc.index_in(self._words, value_set=dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        uncached_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        chunks = (
            uncached_words[rows].to_numpy(False).tolist()
            for rows in runs(value_lengths(uncached_words), self.bytes_per_call)
        )
        all_ids = pa.concat_arrays([self._ids, *map(self._encode_anew, chunks)])
        all_words = pa.concat_arrays([self._words, uncached_words])
        cache_size = np.searchsorted(np.cumsum(value_lengths(all_words)), self._room)
        self._words, self._ids = all_words[:cache_size], all_ids[:cache_size]
        return all_ids.take(cache_indices).take(dict_encoded.indices)

    def _encode_anew(self, words: list[str]) -> pa.ListArray:
        """Encode uncached words. Pre-tokenization costs twice as much as BPE merging, so single pre-tokens skip it."""
        may_split = np.array(
            [not _SINGLE_PRETOKEN_PATTERN.fullmatch(word) for word in words]
        )
        ids = [
            self._merge(list(compress(words, ~may_split))),
            self._split_and_merge(list(compress(words, may_split))),
        ]
        input_order = (
            np.where(
                may_split, len(ids[0]) + np.cumsum(may_split), np.cumsum(~may_split)
            )
            - 1
        )
        return pa.concat_arrays(ids).take(input_order)

    def _merge(self, pretokens: list[str]) -> pa.ListArray:
        byte_level_text, _ = codecs.charmap_decode(
            "\0".join([*pretokens, ""]).encode(), "strict", self._letters
        )
        tokenize = self._tokenizer.model.tokenize
        counts = []
        ids = []
        for tokens in map(tokenize, byte_level_text.split(self._letters[0])[:-1]):
            counts.append(len(tokens))
            ids += [token.id for token in tokens]
        return to_list_array(np.array(counts, int), np.array(ids, np.int32))

    def _split_and_merge(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoding.word_ids, int), minlength=len(words))
        return to_list_array(counts, np.array(encoding.ids, np.int32))


class Vocabulary:
    """Loads a tokenizer file on the driver and broadcasts it, so that executors do not need a local copy."""

    def __init__(self, spark: SparkSession, tokenizer_file: str | None = None) -> None:
        definition = resolve_vocabulary_path(
            tokenizer_file, DEFAULT_TOKENIZER
        ).read_text("utf-8")
        _validate_word_separability(json.loads(definition))
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def new_encoder(self, forgets: bool = True) -> WordEncoder:
        """Create an encoder with an empty cache."""
        return WordEncoder(self._shared.value["definition"], forgets)

    def encoder(self) -> WordEncoder:
        """Return this Python worker's encoder, cached on the broadcast value for reuse across a stage's tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = self.new_encoder()
        return worker_state["encoder"]

    def pieces(self) -> dict[int, bytes]:
        """Return a mapping from each token id to its bytes."""
        config = json.loads(self._shared.value["definition"])
        char_to_byte = _byte_alphabet()
        pieces = {
            token_id: bytes(char_to_byte[char] for char in piece)
            for piece, token_id in config["model"]["vocab"].items()
        }
        return pieces | {
            added_token["id"]: added_token["content"].encode()
            for added_token in config["added_tokens"]
        }


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Printable bytes use their Latin-1 character, the rest U+0100 onwards."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + offset): byte for offset, byte in enumerate(non_printable)
    }


def _validate_word_separability(parts: dict) -> None:
    pre_tokenizer = parts["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or parts["normalizer"]
        or parts["model"].get("dropout")
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer, prefix space or dropout can go word by word"
        )
    for added_token in parts["added_tokens"]:
        if (
            not _UNSPLIT_TOKEN_PATTERN.fullmatch(added_token["content"])
            or added_token["lstrip"]
            or added_token["rstrip"]
            or added_token["single_word"]
        ):
            raise ValueError(
                f"the added token {added_token['content']!r} could reach across words"
            )
