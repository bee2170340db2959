"""Test the forward algorithm against brute-force segmentation, and check held-out accuracy."""

import base64
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.language_id import (
    LanguageSettings,
    fit_language_model,
    identify_languages,
)
from shelfcast.llm.queries import language_report
from shelfcast.llm.segmentation import Lattice, build_trie
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, create_docs_df, generate_text

PIECES = [bytes([byte]) for byte in range(256)] + [
    b" a",
    b"ab",
    b"ba",
    b"abab",
    b" aba",
    b"b ",
    "é".encode(),
]


def enumerate_segmentations(data):
    if not data:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if data.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(data[len(piece) :])
    ]


def test_likelihoods_and_counts_sum_over_all_segmentations():
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    words = ["ababab", "b", "abé", "babababa"]
    frequencies = np.array([3, 1, 2, 5])
    likelihoods, counts = [], np.zeros(len(PIECES))
    for word, frequency in zip(words, frequencies):
        segmentations = enumerate_segmentations(f" {word}".encode())
        path_probs = np.array([probs[path].prod(axis=0) for path in segmentations])
        likelihoods.append(path_probs.sum(axis=0))
        for path, prob in zip(segmentations, path_probs[:, 0]):
            np.add.at(counts, path, frequency * prob / path_probs[:, 0].sum())
    lattice = Lattice(build_trie(PIECES), pa.array(words))
    np.testing.assert_allclose(
        lattice.log_likelihoods(np.log(probs)), np.log(likelihoods)
    )
    np.testing.assert_allclose(
        lattice.expected_counts(np.log(probs[:, 0]), frequencies), counts
    )


def reference_log_likelihood(word, probs):
    """Compute the log-likelihood of a whole word with a sequential forward pass."""
    data, log_alphas = f" {word}".encode(), [0.0]
    for end in range(1, len(data) + 1):
        suffix_ids = [
            i
            for i in (data[end - 1], *range(256, len(PIECES)))
            if data.endswith(PIECES[i], 0, end)
        ]
        log_alphas.append(
            np.logaddexp.reduce(
                [
                    log_alphas[end - len(PIECES[i])] + np.log(probs[i])
                    for i in suffix_ids
                ]
            )
        )
    return log_alphas[-1]


def test_long_words_are_scored_without_splitting():
    probs = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)))
    words = ["ab" * 100, "b", "éabba" * 900]
    actual = Lattice(build_trie(PIECES), pa.array(words)).log_likelihoods(
        np.log(probs).astype(np.float32)
    )
    np.testing.assert_allclose(
        actual, [reference_log_likelihood(word, probs) for word in words], rtol=1e-6
    )


def test_fit_and_prediction_match_reference(spark, tmp_path):
    (tmp_path / "pieces").write_bytes(
        b"\n".join(base64.b64encode(piece) + b" 0" for piece in PIECES)
    )
    texts = {"x": ["Abab, ab abab!", "bab 12 é"], "y": ["baba ba ab"]}
    docs = create_docs_df(
        spark,
        [
            (1, text, language)
            for language, samples in texts.items()
            for text in samples
        ],
    )
    model = fit_language_model(
        docs, LanguageSettings(str(tmp_path / "pieces"), iterations=2, smoothing=30)
    )

    probs = np.full((2, len(PIECES)), 1 / len(PIECES))
    for _ in range(2):
        counts = np.full(probs.shape, 30.0)
        for language, words in enumerate(
            [["abab", "ab", "abab", "bab", "é"], ["baba", "ba", "ab"]]
        ):
            for segmentations in (
                enumerate_segmentations(f" {word}".encode()) for word in words
            ):
                path_probs = np.array(
                    [probs[language, path].prod() for path in segmentations]
                )
                for path, prob in zip(segmentations, path_probs / path_probs.sum()):
                    np.add.at(counts[language], path, prob)
        probs = counts / counts.sum(axis=1, keepdims=True)
    np.testing.assert_allclose(model.log_probabilities, np.log(probs.T), rtol=1e-5)

    # The last case has a combining mark after its 40th letter.
    for words in (["ba", "baba"], ["ab" * 100], ["ba" * 20 + "\u0301b"]):
        log_joint = np.log([2, 1]) + [
            sum(reference_log_likelihood(word, lang_probs) for word in words)
            for lang_probs in probs
        ]
        posterior = pytest.approx(
            np.exp(log_joint.max() - np.logaddexp.reduce(log_joint)), abs=2e-4
        )
        actual = identify_languages(
            create_docs_df(spark, [(1, " ".join(words))]), model
        ).first()
        assert actual == (1, "xy"[log_joint.argmax()], posterior)


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every single byte"):
        build_trie(PIECES[1:])


def test_held_out_accuracy(spark, sample_dir, sample_rows):
    labels = {row[0]: row[2] for row in sample_rows}
    report = language_report(spark, sample_dir).collect()
    assert to_multiset(row[:2] for row in report) == to_multiset(
        (i, zlib.crc32(str(i).encode()) % 4 == 2) for i in labels
    )
    assert all(0 <= row.score <= 1 for row in report)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in report if row.held_out])
        >= 0.98
    )


def test_edge_case_rows(odd_docs):
    predictions = identify_languages(odd_docs, fit_language_model(odd_docs)).collect()
    assert to_multiset(
        (row.doc_id, row.lang_pred == "und", row.score == 0) for row in predictions
    ) == to_multiset(
        (row[0], *[not any(map(str.isalpha, row[1] or ""))] * 2)
        for row in EDGE_CASE_ROWS
    )
    assert {row.lang_pred for row in predictions if row.doc_id == 10} == {"ja"}


def test_scores_full_text_and_breaks_ties_by_language_order(spark):
    north = generate_text(1, 400, "sk or th ny")
    south = generate_text(2, 400, "la mi co ra")
    model = fit_language_model(
        create_docs_df(
            spark,
            [(1, north, "n"), (2, south, "s2"), (3, south, "s1"), (4, "42", "digits")],
        )
    )
    assert model.languages == ["n", "s1", "s2"]
    mostly_south = create_docs_df(spark, [(1, f"{north} {south * 10}", "n")])
    assert identify_languages(mostly_south, model).collect() == [
        (1, "s1", pytest.approx(0.5))
    ]


def test_every_text_is_undetermined_without_training_data(odd_docs, no_docs):
    assert {
        row[1:]
        for row in identify_languages(odd_docs, fit_language_model(no_docs)).collect()
    } == {("und", 0.0)}
    assert (
        identify_languages(
            no_docs, fit_language_model(odd_docs.filter("doc_id = 4"))
        ).collect()
        == []
    )
