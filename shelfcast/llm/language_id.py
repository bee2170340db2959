"""Language identification with one unigram model per language over a fixed, public vocabulary of byte pieces.

The likelihood of a text under a language is the sum over all of its segmentations, which the forward algorithm computes
without enumerating them. The piece probabilities are trained by expectation-maximisation from the same sums (as in
Kudo, 2018); the vocabulary itself never changes. Pieces never cross word boundaries, so the likelihood factorises by
word, and a repeated word is computed only once.
"""

import base64
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import blocks, value_lengths, members, runs
from shelfcast.llm.documents import settle, text_or_empty
from shelfcast.llm.segmentation import Lattice, build_trie
from shelfcast.llm.vocabulary import resolve_vocabulary_path

DEFAULT_PIECE_FILE = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 500

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*+"
_WORDS_PER_BLOCK = 2_000_000
_LATTICE_CELLS = 1 << 20


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for the language models."""

    # A rank file with one Base64-encoded byte piece at the start of each line. It must contain all 256 single bytes.
    pieces_file: str | None = None
    iterations: int = 3
    # Added to the expected count of every piece, so that no text has zero probability in any language.
    smoothing: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """``log_probabilities`` has a row per piece and a column per language; ``MAX_LANGUAGES`` bounds its size."""

    pieces: list[bytes]
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train on the words of all rows with a non-null ``lang``. Duplicate rows are counted each time.

    Words are lowercased runs of letters and combining marks. They are never split or truncated, so in a script without
    spaces a word may be a whole sentence. Languages whose texts contain no letters are left out of the model.
    """
    lines = (
        resolve_vocabulary_path(settings.pieces_file, DEFAULT_PIECE_FILE)
        .read_bytes()
        .splitlines()
    )
    pieces = [
        piece for line in lines if (piece := base64.b64decode(line.partition(b" ")[0]))
    ]
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), _words().alias("words")
    )
    word_counts = settle(
        labelled.select("lang", F.explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    doc_counts_df = (
        labelled.groupBy("lang")
        .count()
        .join(word_counts.select("lang").distinct(), "lang")
    )
    doc_counts = dict(sorted(doc_counts_df.limit(MAX_LANGUAGES + 1).collect()))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = list(doc_counts)
    trie_bc = docs.sparkSession.sparkContext.broadcast(build_trie(pieces))
    log_probabilities = np.full(
        (len(pieces), len(languages)), -np.log(len(pieces)), np.float32
    )
    for _ in range(settings.iterations if languages else 0):
        counts = (
            _expected_counts(word_counts, trie_bc, languages, log_probabilities)
            + settings.smoothing
        )
        log_probabilities = np.log(counts / counts.sum(axis=0)).astype(np.float32)
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageModel(pieces, languages, np.log(priors), log_probabilities)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language ``lang_pred``, and its posterior probability ``score``.

    Predictions use only the text. Ties go to the language that sorts first. A text that is null or has no letters gets
    ``und`` with a score of 0, as does every text if the model has no languages. No shuffle is needed.
    """
    if not model.languages:
        return docs.select(
            "doc_id",
            F.lit(UNDETERMINED_LANGUAGE).alias("lang_pred"),
            F.lit(0.0).alias("score"),
        )
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (build_trie(model.pieces), model.log_probabilities)
    )
    languages = np.array(model.languages)
    log_priors = model.log_priors

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, log_probabilities = model_bc.value
        for block in blocks(
            batches,
            "words",
            min(_WORDS_PER_BLOCK, 8 * _WORDS_PER_BLOCK // len(languages)),
        ):
            encoded = block["words"].flatten().dictionary_encode()
            word_scores = np.empty(
                (len(languages), len(encoded.dictionary)), np.float32
            )
            for chunk in runs(
                value_lengths(encoded.dictionary), _LATTICE_CELLS // len(languages)
            ):
                word_scores[:, chunk] = (
                    Lattice(trie, encoded.dictionary[chunk])
                    .log_likelihoods(log_probabilities)
                    .T
                )
            row_ids, word_ids = (
                pc.list_parent_indices(block["words"]).to_numpy(),
                encoded.indices.to_numpy(),
            )
            log_joint = log_priors + np.column_stack(
                [
                    np.bincount(row_ids, scores[word_ids], len(block))
                    for scores in word_scores
                ]
            )
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            has_words = value_lengths(block["words"]) > 0
            predicted = np.where(
                has_words, languages[log_joint.argmax(axis=1)], UNDETERMINED_LANGUAGE
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "lang_pred": predicted,
                    "score": posterior * has_words,
                }
            )

    tokenized = docs.select(F.col("doc_id").cast("long"), _words().alias("words"))
    return tokenized.mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _expected_counts(
    word_counts: DataFrame,
    trie_bc: Broadcast,
    languages: list[str],
    log_probabilities: np.ndarray,
) -> np.ndarray:
    """Compute the expected count of each piece per language over all segmentations of the words (the E-step)."""
    log_probs_bc = word_counts.sparkSession.sparkContext.broadcast(log_probabilities)

    def count_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(log_probs_bc.value.shape)
        for batch in batches:
            for language, indices in members(
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ):
                lattice = Lattice(trie_bc.value, batch["word"].take(indices))
                frequencies = batch["count"].to_numpy()[indices]
                counts[:, language] += lattice.expected_counts(
                    log_probs_bc.value[:, language], frequencies
                )
        piece, language = np.nonzero(counts)
        yield pa.record_batch(
            {"piece": piece, "language": language, "uses": counts[piece, language]}
        )

    partial_counts = word_counts.sortWithinPartitions("lang").mapInArrow(
        count_pieces, "piece long, language long, uses double"
    )
    piece, language, totals = (
        partial_counts.groupBy("piece", "language").sum("uses").toArrow().columns
    )
    log_probs_bc.destroy()
    counts = np.zeros(log_probabilities.shape)
    counts[piece.to_numpy(), language.to_numpy()] = totals.to_numpy()
    return counts
