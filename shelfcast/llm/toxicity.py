"""A toxicity classifier regularized against identity-term bias.

The model is a logistic regression on the words of a text and their stems. In labelled data, some identity terms appear
mostly in toxic examples, so a naive fit learns to flag the terms themselves. To counter this, each labelled sentence
that contains an identity term is paired with counterfactuals that substitute every other term in its category, and
score differences within a pair are penalised (counterfactual logit pairing; Garg et al., 2019).
"""

import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    value_lengths,
    lengths_to_offsets,
    ranges,
    releasing_memory,
    runs,
    run_start_mask,
)
from shelfcast.llm.documents import settle, text_or_empty

# Neutral identity terms by category: religion, origin and colour, sexuality, gender, age and disability.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "mexicans",
        "refugees",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("female", "male", "nonbinary", "trans", "transgender"),
    ("boy", "girl", "man", "person", "woman"),
    ("boys", "girls", "men", "people", "women"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

STEM_LENGTHS = (3, 4, 5, 6, 7)
# Roughly the length of a typical training text. Shorter passages produce more false positives.
PASSAGE_WORDS = 400
_BYTES_PER_BATCH = 1 << 20
_MAX_BROADCAST_BYTES = 32 << 20
_MAX_ITERATIONS = 60
_CONVERGENCE_TOLERANCE = 1e-3

# The nonzero entries of a sparse matrix, keyed by row and then by column.
type Sparse = dict[int, Counter]


@dataclass(frozen=True)
class ToxicitySettings:
    """Training limits and penalties. The selected features of up to ``max_examples`` texts are collected to the driver."""

    # Maximum number of labelled documents to train on. If there are more, those with the smallest id hashes are used.
    max_examples: int = 20_000
    # Minimum log-likelihood ratio of association with the toxic label for a word or stem to be selected as a feature.
    min_evidence: float = 6.0
    # L2 penalty on the weights, each taken relative to its feature's univariate log-odds ratio.
    ridge: float = 1.0
    # Penalty on the mean squared change of a sentence's log-odds when an identity term is swapped.
    counterfactual_penalty: float = 1.0
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: a passage's log-odds are ``bias`` plus the length-normalized weights of its distinct words.

    A text takes the maximum score of its passages, so surrounding clean text cannot dilute toxic content. The passages
    are sliding windows of ``PASSAGE_WORDS`` words with 50% overlap, plus the whole text to catch scattered evidence.

    A word's features are the word with a trailing space and its ``STEM_LENGTHS`` prefixes. Weights are non-negative.
    """

    bias: float
    weights: dict[str, float]

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic. ``text`` must not be null."""

        @F.arrow_udf("double")
        @releasing_memory
        def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                max_scores = [
                    self._worst_passages(texts[rows])
                    for rows in runs(value_lengths(texts), _BYTES_PER_BATCH)
                ]
                yield pa.array(_sigmoid(self.bias + np.concatenate(max_scores)))

        # Space-joined strings make smaller Arrow batches than arrays of words.
        return probability(F.array_join(_words(text), " "))

    def _worst_passages(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum passage log-odds, excluding the bias, for each text of space-joined words."""
        words = pc.split_pattern(texts, " ")
        dict_encoded = words.flatten().cast(pa.string()).dictionary_encode()
        codes = dict_encoded.indices.to_numpy()
        counts, starts, lengths = _split_passages(value_lengths(words))
        positions = ranges(starts, lengths)
        passage_offsets = lengths_to_offsets(lengths)[:-1]
        is_first_occurrence = _previous_occurrences(codes)[positions] < np.repeat(
            starts, lengths
        )
        weight_sums = np.add.reduceat(
            self._word_weights(dict_encoded.dictionary)[codes[positions]]
            * is_first_occurrence,
            passage_offsets,
        )
        return np.maximum.reduceat(
            weight_sums
            * _length_normalization(
                np.add.reduceat(is_first_occurrence, passage_offsets)
            ),
            lengths_to_offsets(counts)[:-1],
        )

    def _word_weights(self, distinct_words: pa.Array) -> np.ndarray:
        feature_names = pa.array(self.weights, pa.string())
        weights = np.array([*self.weights.values(), 0.0])
        word_lengths = pc.utf8_length(distinct_words).to_numpy()

        def lookup_weights(features: pa.Array) -> np.ndarray:
            return weights[
                pc.index_in(features, feature_names)
                .fill_null(len(feature_names))
                .to_numpy()
            ]

        word_weights = lookup_weights(
            pc.binary_join_element_wise(distinct_words, " ", "")
        )
        for length in STEM_LENGTHS:
            word_weights += lookup_weights(
                pc.utf8_slice_codeunits(distinct_words, 0, length)
            ) * (word_lengths >= length)
        return word_weights


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` (``doc_id``, ``toxic``) marks as 0 or 1.

    Labels with a null id, a null value or no matching document are ignored. Each id is one example, which combines the
    words of all its rows and is toxic if any of its labels is. Without toxic examples, the model has no weights and
    flags nothing as toxic.
    """
    sampled_labels = settle(
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(settings.max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = settle(texts.withColumn("words", _distinct_words(F.col("text"))))
    example_table = (
        examples.groupBy("doc_id", "toxic")
        .agg(F.max(F.size("words")))
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids, is_toxic, n_words = (column.to_numpy() for column in example_table.columns)
    feature_table = _select_features(
        examples, float(is_toxic.sum() + 1) / (len(is_toxic) + 2), settings
    )
    feature_names = feature_table["feature"].to_pylist()
    feature_columns = []
    for postings in feature_table["uses"]:
        posting_doc_ids, counts = (
            field.to_numpy() for field in postings.values.flatten()
        )
        rows = np.searchsorted(doc_ids, posting_doc_ids).astype(np.int32)
        feature_columns.append((rows, counts * _length_normalization(n_words[rows])))
    l2_penalties = settings.ridge / feature_table["log_ratio"].to_numpy() ** 2
    bias, weights = _fit_logistic_regression(
        is_toxic,
        feature_columns,
        l2_penalties,
        _counterfactual_penalty(examples, feature_names, settings),
    )
    return ToxicityModel(
        bias,
        {
            name: weight
            for name, weight in zip(feature_names, weights.tolist())
            if weight
        },
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity ``score`` for each row. A text without words gets the lowest possible score."""
    return docs.select("doc_id", model.score(text_or_empty()).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``. Requires no shuffle."""
    return docs.filter(model.score(text_or_empty()) < threshold)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)


def _distinct_words(text: Column) -> Column:
    return F.array_distinct(_words(text))


def _split_passages(n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage count of each text, and each passage's start and length in the flattened word array."""
    stride = PASSAGE_WORDS // 2
    last_starts = np.maximum(n_words - PASSAGE_WORDS, 0)
    counts = 1 + np.where(last_starts > 0, 1 + (last_starts + stride - 1) // stride, 0)
    text_idx = np.repeat(np.arange(len(counts)), counts)
    passage_idx = ranges(np.zeros_like(counts), counts)
    # Passage 0 is the whole text. The last window is shifted back to full length, as a short one would be overweighted.
    starts = lengths_to_offsets(n_words)[text_idx] + np.clip(
        (passage_idx - 1) * stride, 0, last_starts[text_idx]
    )
    return counts, starts, np.where(passage_idx == 0, n_words[text_idx], PASSAGE_WORDS)


def _previous_occurrences(codes: np.ndarray) -> np.ndarray:
    """Return the index of each code's previous occurrence, or -1 if there is none."""
    order = np.argsort(codes, kind="stable")
    previous = np.empty_like(order)
    previous[order] = np.where(run_start_mask(codes[order]), -1, np.roll(order, 1))
    return previous


def _features(words: Column) -> Column:
    def with_stems(padded_word: Column) -> Column:
        return F.array_distinct(
            F.array(
                padded_word,
                *(F.substring(padded_word, 1, length) for length in STEM_LENGTHS),
            )
        )

    padded_words = F.transform(words, lambda word: F.concat(word, F.lit(" ")))
    return F.flatten(F.transform(padded_words, with_stems))


def _length_normalization[Count: (Column, np.ndarray)](n_words: Count) -> Count:
    """Return the feature scale for a text of ``n_words`` distinct words. Longer texts match more features by chance."""
    return (1 + n_words / 100) ** -0.7


def _select_features(
    examples: DataFrame, toxic_rate: float, settings: ToxicitySettings
) -> pa.Table:
    """Select the features overrepresented in toxic examples, strongest evidence first, with their per-example counts."""
    occurrences = examples.select(
        "doc_id", "toxic", F.explode(_features(F.col("words"))).alias("feature")
    )
    toxic_count = F.count_if("toxic")
    clean_count = F.count_if(~F.col("toxic"))
    total_count = F.count("*")

    def log_likelihood_term(observed: Column, expected_rate: float) -> Column:
        return F.zeroifnull(observed * F.log(observed / total_count / expected_rate))

    # Smooth with one pseudo-count, split by the class priors, to avoid extreme ratios for rare features.
    log_ratio = F.log(
        (toxic_count / toxic_rate + 1) / (clean_count / (1 - toxic_rate) + 1)
    )
    evidence = log_likelihood_term(toxic_count, toxic_rate) + log_likelihood_term(
        clean_count, 1 - toxic_rate
    )
    selected_features = settle(
        occurrences.groupBy("feature")
        .agg(log_ratio.alias("log_ratio"), evidence.alias("evidence"))
        .filter((F.col("log_ratio") > 0) & (F.col("evidence") >= settings.min_evidence))
    )
    if (
        selected_features.selectExpr("sum(octet_length(feature) + 32)").first()[0] or 0
    ) <= _MAX_BROADCAST_BYTES:
        selected_features = F.broadcast(selected_features)
    feature_counts = (
        occurrences.join(selected_features, "feature")
        .groupBy(*selected_features.columns, "doc_id")
        .count()
    )
    postings = F.sort_array(
        F.collect_list(F.struct("doc_id", F.col("count").cast("int")))
    )
    feature_table = (
        feature_counts.groupBy(*selected_features.columns)
        .agg(postings.alias("uses"))
        .toArrow()
    )
    return feature_table.sort_by([("evidence", "descending"), ("feature", "ascending")])


def _counterfactual_penalty(
    examples: DataFrame, feature_names: list[str], settings: ToxicitySettings
) -> Sparse:
    """Build the matrix ``P`` such that ``w @ P @ w / 2`` is the penalty on score changes across all counterfactuals.

    Each ordered pair of terms yields at most two distinct feature deltas, regardless of the number of sentences.
    """
    swaps = [
        (term, replacement, settings.counterfactual_penalty / (len(category) - 1))
        for category in settings.identity_terms
        for term in category
        for replacement in category
        if replacement != term
    ]
    swaps_df = examples.sparkSession.createDataFrame(
        swaps, "term string, other string, penalty double"
    )
    terms = F.lit(sorted({swap[0] for swap in swaps})).cast("array<string>")
    sentences = examples.filter(F.arrays_overlap("words", terms)).select(
        F.explode(F.split("text", r"[.!?\n]+"))
    )
    mentions = sentences.select(
        _distinct_words(sentences[0]).alias("words")
    ).withColumn("term", F.explode("words"))
    swapped_words = F.transform(
        "words",
        lambda word: F.when(word == F.col("term"), F.col("other")).otherwise(word),
    )
    feature_deltas = (
        mentions.join(F.broadcast(swaps_df), "term")
        .groupBy(
            _features(F.array_except("words", swapped_words)),
            _features(F.array_except(swapped_words, "words")),
        )
        .agg(F.sum(F.col("penalty") * _length_normalization(F.size("words")) ** 2))
    )
    feature_index = {name: i for i, name in enumerate(feature_names)}
    matrix = defaultdict(Counter)
    for removed, added, penalty in sorted(feature_deltas.collect()):
        signs = {
            feature_index[name]: (name in added) - (name in removed)
            for name in removed + added
            if name in feature_index
        }
        for row, column in itertools.product(signs, repeat=2):
            matrix[row][column] += 2 * penalty * signs[row] * signs[column]
    return matrix


def _fit_logistic_regression(
    is_toxic: np.ndarray,
    feature_columns: list[tuple[np.ndarray, np.ndarray]],
    l2_penalties: np.ndarray,
    penalty_matrix: Sparse,
) -> tuple[float, np.ndarray]:
    """Fit the bias and weights ``w >= 0`` to minimise log loss plus ``(l2_penalties @ w ** 2 + w @ penalty_matrix @ w) / 2``.

    Uses coordinate descent with Newton steps. ``feature_columns`` holds each feature's example indices and values.
    Toxic examples are rare, so they are weighted by the square root of the class imbalance ratio.
    """
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    # A featureless pseudo-example with a soft label of 0.1 keeps the bias finite.
    labels = np.append(is_toxic, 0.1)
    sample_weights = np.append(
        np.where(is_toxic, math.sqrt((n_clean + 1) / (n_toxic + 1)), 1), 1
    )
    bias = math.log((n_toxic + 0.1) / (n_clean + 0.9))
    weights = np.zeros(len(feature_columns))
    logits = np.full(len(labels), bias)

    def newton_step(
        rows: np.ndarray | slice,
        values: np.ndarray | float,
        gradient: float,
        hessian: float,
    ) -> float:
        probs = _sigmoid(logits[rows])
        gradient += sample_weights[rows] @ (values * (probs - labels[rows]))
        hessian += sample_weights[rows] @ (values**2 * probs * (1 - probs))
        # Clip the step size to 1, because the log loss is nearly linear far from its minimum.
        return float(-gradient / max(hessian, abs(gradient), 1e-12))

    for _ in range(_MAX_ITERATIONS):
        previous_logits = logits.copy()
        for i, (rows, values) in enumerate(feature_columns):
            penalty_row = penalty_matrix.get(i, {})
            gradient = l2_penalties[i] * weights[i] + sum(
                entry * weights[j] for j, entry in penalty_row.items()
            )
            step = max(
                newton_step(
                    rows, values, gradient, l2_penalties[i] + penalty_row.get(i, 0)
                ),
                -weights[i],
            )
            weights[i] += step
            logits[rows] += step * values
        step = newton_step(slice(None), 1.0, 0.0, 0.0)
        bias += step
        logits += step
        if abs(logits - previous_logits).max() < _CONVERGENCE_TOLERANCE:
            break
    return bias, weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
