"""Tests for per-word BPE encoding and per-token decoding against the tokenizers library run on full texts."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import bpe, vocabulary
from shelfcast.llm.bpe import decode_documents, encode_documents
from shelfcast.llm.queries import bpe_round_trip_report
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_docs_df,
    with_conflicting_columns,
)

# Inputs on which pre-tokenizers differ: whitespace variants, contractions, marks, digits and recent Unicode letters.
EDGE_CASE_FRAGMENTS = [
    *"ab Z  \t\n\r\x0b\x1c\x85\xa0᠎  　.,'<|>19²é́漢😀\U00031350ࡰ",
    "'s",
    "'ll",
]


def test_encoding_matches_reference_on_edge_cases_and_random_texts(spark, tokenizer):
    rng = random.Random(1)
    texts = (
        "".join(
            rng.choices([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"], k=rng.randint(1, 14))
        )
        for _ in range(4000)
    )
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    encoded = encode_documents(with_conflicting_columns(create_docs_df(spark, rows)))
    actual = encoded.collect()
    assert to_multiset((row.doc_id, tuple(row.ids)) for row in actual) == to_multiset(
        (row[0], tuple(tokenizer.encode(row[1] or "", add_special_tokens=False).ids))
        for row in rows
    )
    assert all(row.id_bytes == np.array(row.ids, "<u4").tobytes() for row in actual)
    assert to_multiset(
        decode_documents(encoded).select("doc_id", "text")
    ) == to_multiset((row[0], row[1] or "") for row in rows)


def test_decoding_arbitrary_ids_matches_reference_without_shuffle(
    spark, tokenizer, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(2)
    id_lists = [
        None,
        [],
        [50256],
        [60_000, 13],
        *(rng.choices(range(400), k=rng.randint(1, 30)) for _ in range(200)),
    ]
    rows = [(i, ids, "h") for i, ids in enumerate(id_lists)]
    decoded = decode_documents(
        spark.createDataFrame(rows, "row int, ids array<int>, header string")
    )
    assert to_multiset(decoded) == to_multiset(
        (i, "h", tokenizer.decode(ids or [], False)) for i, ids in enumerate(id_lists)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        decoded
    ) and "Exchange hash" not in get_physical_plan(decoded)


def test_report_matches_reference_tokenizer(spark, sample_dir, sample_rows, tokenizer):
    def build_expected_row(doc_id, text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        contents = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(content).hexdigest() for content in contents),
        )

    assert to_multiset(bpe_round_trip_report(spark, sample_dir)) == to_multiset(
        build_expected_row(*row[:2]) for row in sample_rows
    )


@pytest.mark.parametrize(("memory", "encoded_again"), [(1000, []), (6, [" beta"])])
def test_cached_words_are_not_reencoded(tokenizer, monkeypatch, memory, encoded_again):
    monkeypatch.setattr(vocabulary, "REMEMBERED_BYTES", memory)
    encoder = vocabulary.WordEncoder(tokenizer.to_str())
    cache_misses = []
    encode_uncached = encoder._encode_anew
    monkeypatch.setattr(
        encoder,
        "_encode_anew",
        lambda words: cache_misses.extend(words) or encode_uncached(words),
    )
    for words in (["alpha", " beta", "alpha"], [" beta", "alpha"]):
        assert encoder.encode(pa.array(words)).to_pylist() == [
            tokenizer.encode(word).ids for word in words
        ]
    assert cache_misses == ["alpha", " beta", *encoded_again]


def test_bucket_count_scales_with_distinct_words_and_each_is_encoded_once(
    spark, tokenizer, monkeypatch
):
    encoder_count = spark.sparkContext.accumulator(0)
    encoded_word_count = spark.sparkContext.accumulator(0)

    class CountingVocabulary(vocabulary.Vocabulary):
        def new_encoder(self, forgets=True):
            assert not forgets
            encoder_count.add(1)
            encoder = vocabulary.Vocabulary.new_encoder(self, forgets)
            encode_uncached = encoder._encode_anew
            encoder._encode_anew = lambda words: encoded_word_count.add(
                len(words)
            ) or encode_uncached(words)
            return encoder

    monkeypatch.setattr(bpe, "Vocabulary", CountingVocabulary)
    rng = random.Random(3)
    words = sorted(
        {
            " " + "".join(rng.choices("abcdefgh", k=rng.choice([3, 9, 60])))
            for _ in range(30_000)
        }
    )
    texts = ["".join(rng.sample(words, len(words))) for _ in range(3)]
    docs = create_docs_df(spark, list(enumerate(texts))).repartition(3)
    actual = encode_documents(docs, bucket_bytes=len(texts[0]) // 30).collect()
    assert {row.doc_id: row.ids for row in actual} == {
        i: tokenizer.encode(text).ids for i, text in enumerate(texts)
    }
    assert encoded_word_count.value == len(words)
    assert 26 <= encoder_count.value <= 35


def test_encoder_without_eviction_caches_every_word(tokenizer, monkeypatch):
    monkeypatch.setattr(vocabulary, "REMEMBERED_BYTES", 1)
    encoder = vocabulary.WordEncoder(tokenizer.to_str(), forgets=False)
    words = pa.array(["alpha", " beta"])
    ids = encoder.encode(words)
    monkeypatch.setattr(encoder, "_encode_anew", pytest.fail)
    assert encoder.encode(words) == ids


def test_rejects_tokenizer_without_per_word_encoding(no_docs):
    with pytest.raises(ValueError, match="word by word"):
        encode_documents(
            no_docs, str(vocabulary.resolve_vocabulary_path(None, "word_bpe_49k.json"))
        )


def test_handles_empty_input_and_null_text(spark, no_docs):
    assert decode_documents(encode_documents(no_docs)).collect() == []
    assert encode_documents(create_docs_df(spark, [(1, None)])).collect() == [
        (1, [], b"")
    ]


def test_letter_only_words_skip_pre_tokenizer_with_same_ids(tokenizer, monkeypatch):
    letters = [
        letter
        for letter in map(chr, range(0x110000))
        if vocabulary._SINGLE_PRETOKEN_PATTERN.fullmatch(letter)
    ]
    assert len(tokenizer.pre_tokenizer.pre_tokenize_str(" " + "".join(letters))) == 1
    mixed_words = [" it's", "\nline", "  far", " a1", " <|endoftext|>", " ", ""]
    words = [
        *mixed_words[:3],
        *(f" t{letter}he" for letter in letters),
        "Straße",
        *mixed_words[3:],
    ]
    encoder = vocabulary.WordEncoder(tokenizer.to_str())
    pretokenized_words = []
    split_and_merge = encoder._split_and_merge
    monkeypatch.setattr(
        encoder,
        "_split_and_merge",
        lambda batch: pretokenized_words.extend(batch) or split_and_merge(batch),
    )
    assert encoder.encode(pa.array(words)).to_pylist() == [
        tokenizer.encode(word).ids for word in words
    ]
    assert pretokenized_words == mixed_words
