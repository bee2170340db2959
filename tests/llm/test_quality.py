"""Test quality signals against plain Python, and the label model against known accuracies and held-out labels."""

import random
import re
from collections import Counter

import numpy as np

from shelfcast.llm.quality import BAD, assess_quality, fit_label_model, quality_signals
from shelfcast.llm.queries import quality_report
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_signals(doc_id, text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_rows_and_random_texts(spark):
    rng = random.Random(5)
    parts = ["a ", "a ", "b ", "b ", "a\n", "\n", " \r\n", "😀# ", "\xa0"]
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, "".join(rng.choices(parts, k=i % 60))) for i in range(300)),
    ]
    assessed_df = assess_quality(with_conflicting_columns(create_docs_df(spark, rows)))
    assert to_multiset(assessed_df.select(BASE_COLUMNS)) == to_multiset(
        reference_signals(*row[:2]) for row in rows
    )
    assert assessed_df.where(
        "kept IS NULL OR kept AND base_failed OR p_good NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_report_agrees_with_held_out_labels(spark, sample_dir, sample_rows):
    report = quality_report(spark, sample_dir)
    assert to_multiset(report.select(BASE_COLUMNS)) == to_multiset(
        reference_signals(*row[:2]) for row in sample_rows
    )
    labelled_df = report.where("NOT base_failed").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    confusion_matrix = to_multiset(labelled_df.select("quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_bad_vote_can_be_outvoted_and_signals_use_no_udfs_or_shuffles(
    spark, sample_dir
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert (
        not assess_quality(docs)
        .where(f"kept AND array_contains(votes, {BAD})")
        .isEmpty()
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(quality_signals(docs))
    )


def test_predictions_match_reference_em_fixed_point(spark, sample_dir):
    assessed_pdf = assess_quality(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).toPandas()
    votes = np.stack(assessed_pdf.votes)
    one_hot = np.array([votes == -1, votes == 1], float)
    posterior = 0.5 ** (votes == -1).sum(axis=1)
    for _ in range(300):
        n_good = posterior.sum() + 2
        n_bad = (1 - posterior).sum() + 2
        log_ratios = np.log(
            (posterior @ one_hot + [[0.2], [1.2]])
            / n_good
            / (((1 - posterior) @ one_hot + [[1.2], [0.2]]) / n_bad)
        )
        posterior = 1 / (
            1
            + n_bad
            / n_good
            * np.exp(
                -one_hot[0] @ log_ratios[0].clip(max=0)
                - one_hot[1] @ log_ratios[1].clip(0)
            )
        )
    np.testing.assert_allclose(assessed_pdf.p_good, posterior, atol=1e-4)
    assert (
        assessed_pdf.kept
        == (~assessed_pdf.base_failed & (posterior >= 0.5) & (votes.sum(axis=1) >= 0))
    ).all()


def test_small_single_class_inputs_drop_all_junk_and_keep_all_prose(spark):
    # Synthetic test data.
    junk_texts = [
        " ".join(f"#{row * word}%&" for word in range(60)) for row in range(1, 6)
    ]
    prose_texts = [f"The {generate_text(row, 60)} of it and that." for row in range(3)]
    for texts, expected_kept in (
        (junk_texts, False),
        (junk_texts[:1], False),
        (prose_texts, True),
        (prose_texts[:1], True),
    ):
        assert {
            row.kept
            for row in assess_quality(create_docs_df(spark, enumerate(texts))).collect()
        } == {expected_kept}


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(6)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6, 0.55])
    labels = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((40_000, 6)) < accuracies, labels, -labels) * (
        rng.random((40_000, 6)) < 0.8
    )
    model = fit_label_model(Counter(map(tuple, votes.tolist())), 6)
    np.testing.assert_allclose(
        [model.share_good, *model.accuracies()], [0.7, *accuracies], atol=0.015
    )


def test_empty_input(no_docs):
    assert assess_quality(no_docs).collect() == []
