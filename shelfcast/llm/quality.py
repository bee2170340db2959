"""Quality filtering by weak supervision: rules vote or abstain, and their accuracies are learned without labels.

Requiring every rule to pass would drop good text whenever any rule is wrong. Instead, quality is modelled as a latent
variable, and the rules are assumed conditionally independent given it (Dawid and Skene, 1979; Ratner et al., 2016).
Expectation-maximisation estimates how each rule votes on good and bad text from the rules' agreement across the corpus,
and a document is kept if it is more likely good than bad. All per-document work uses built-in Spark functions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.documents import WORD_PATTERN, bind_once, settle, text_or_empty

BAD, ABSTAIN, GOOD = -1, 0, 1
VOTES = (BAD, ABSTAIN, GOOD)

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_PLAIN_WORD_PATTERN = r"""(?<!\S)[("“„«¿¡]?[\p{L}\p{N}][\p{L}\p{M}\p{N}'’-]*+[)"”»]?[.,;:!?]?[)"”»]?(?!\S)"""
_SENTENCE_END_PATTERN = r"""[.!?。][)"”»]?\s*$"""

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *(
        "a",
        "and",
        "be",
        "for",
        "have",
        "in",
        "is",
        "it",
        "of",
        "that",
        "the",
        "to",
        "with",
    ),
    *("das", "den", "der", "die", "ein", "ist", "mit", "nicht", "und", "von", "zu"),
    *("dans", "de", "des", "du", "est", "et", "la", "le", "les", "un", "une"),
    *("con", "del", "el", "en", "las", "los", "por", "que", "se", "una", "y"),
)


@dataclass(frozen=True)
class QualityRule:
    """A labelling function: votes bad if the SQL condition ``bad`` holds, else good if ``good`` does, else abstains."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Evaluate the rule on the quality signal columns, giving one of ``VOTES``."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("length", "n_words >= 50", "n_words < 10"),
    QualityRule(
        "word_length",
        "try_divide(word_chars, n_words) BETWEEN 3 AND 10",
        "try_divide(word_chars, n_words) NOT BETWEEN 2 AND 15",
    ),
    QualityRule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    QualityRule(
        "letters", "n_letters > 0.9 * word_chars", "n_letters < 0.75 * word_chars"
    ),
    QualityRule(
        "plain_words", "n_plain_words > 0.85 * n_words", "n_plain_words < 0.7 * n_words"
    ),
    QualityRule(
        "capitals", "n_capitals < 0.1 * n_letters", "n_capitals > 0.5 * n_letters"
    ),
    QualityRule(
        "stop_words", "n_stop_words >= 3", "n_stop_words < 2 AND n_words >= 50"
    ),
    QualityRule(
        "line_ends", "n_closed_lines > 0.8 * n_lines", "n_closed_lines < 0.3 * n_lines"
    ),
    QualityRule(
        "repeated_lines",
        "n_dup_lines = 0 AND n_lines > 1",
        "n_dup_lines > 0.3 * n_lines",
    ),
    QualityRule(
        "repeated_words",
        "n_repeat_words < 0.05 * n_words",
        "n_repeat_words > 0.2 * n_words",
    ),
    QualityRule(
        "variety",
        "n_distinct_words > pow(n_words, 0.8)",
        "n_distinct_words < pow(n_words, 0.65)",
    ),
)

# Caps the number of distinct vote combinations, which are collected to the driver, at 3 ** 12.
MAX_RULES = 12
# Smoothing pseudocounts for a rule being wrong, abstaining and being right, respectively.
_VOTE_PSEUDOCOUNTS = (0.2, 0.6, 1.2)
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's distribution over ``VOTES`` on good and bad ones."""

    share_good: float
    on_good: Sequence[Sequence[float]]
    on_bad: Sequence[Sequence[float]]

    def accuracies(self) -> list[float]:
        """Return each rule's accuracy when it does not abstain."""
        p_good = self.share_good
        p_bad = 1 - self.share_good
        p_correct = [
            p_good * g[-1] + p_bad * b[0] for g, b in zip(self.on_good, self.on_bad)
        ]
        p_incorrect = [
            p_good * g[0] + p_bad * b[-1] for g, b in zip(self.on_good, self.on_bad)
        ]
        return [
            correct / (correct + incorrect)
            for correct, incorrect in zip(p_correct, p_incorrect)
        ]

    def log_odds(self) -> tuple[float, list[list[float]]]:
        """Return the prior log-odds of a good document, and the weight that each vote of each rule adds to them.

        Abstentions have zero weight. Weights are clipped at zero so that a vote never favours the opposite class.
        """
        weights = [
            [
                min(math.log(good[0] / bad[0]), 0.0),
                0.0,
                max(math.log(good[-1] / bad[-1]), 0.0),
            ]
            for good, bad in zip(self.on_good, self.on_bad)
        ]
        return math.log(self.share_good / (1 - self.share_good)), weights

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document with these votes is good."""
        prior, weights = self.log_odds()
        log_odds = sum(
            (
                F.lit(rule_weights)[votes[i] - BAD]
                for i, rule_weights in enumerate(weights)
            ),
            F.lit(prior),
        )
        return 1 / (1 + F.exp(-log_odds))


def assess_quality(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Return each row's ``quality_signals``, rule ``votes``, ``p_good``, ``base_failed`` and ``kept``.

    A document fails outright if it has fewer than ``MIN_WORDS`` words (including null or empty text), or if more than
    ``MAX_REPEATED_PERCENT`` of its words are in repeated n-grams. Otherwise it is kept if ``p_good`` is at least 0.5.
    The model is fitted to the votes on all rows, including duplicates. It labels the better of two latent classes as
    good, but a tiny or entirely bad table may have no good class. As a safeguard, a document with more bad votes than
    good ones is never kept, regardless of the model.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    votes_df = settle(quality_signals(docs)).withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    vote_counts = {
        tuple(votes): count
        for votes, count in sorted(votes_df.groupBy("votes").count().collect())
    }
    model = fit_label_model(vote_counts, len(rules))
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    net_votes = F.aggregate("votes", F.lit(0), lambda acc, vote: acc + vote)
    return (
        votes_df.withColumn("p_good", model.posterior(F.col("votes")))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5) & (net_votes >= 0)
        )
    )


def quality_signals(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the counts used by the rules. Words are split on ASCII whitespace.

    - ``n_words``, ``n_distinct_words``, and ``n_stop_words``, the distinct ``STOP_WORDS`` among them;
    - ``n_plain_words``: alphanumeric words with at most ordinary punctuation;
    - ``n_repeat_words``: words in any n-gram of ``REPEAT_WINDOW`` words that occurs more than once in the text;
    - ``word_chars``, the code points in words, and of those ``n_letters``, ``n_capitals`` and ``n_symbols``;
    - ``n_lines``, the non-blank lines, and of those ``n_closed_lines``, which end a sentence, and ``n_dup_lines``,
      which duplicate an earlier line.
    """
    text = text_or_empty()

    def build_signals(words: Column, lines: Column) -> Column:
        word_chars = F.length(F.array_join(words, ""))
        signals = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_stop_words": F.size(F.array_intersect(words, F.lit(list(STOP_WORDS)))),
            "n_plain_words": F.regexp_count(text, F.lit(_PLAIN_WORD_PATTERN)),
            "n_repeat_words": _count_repeated_words(words),
            "word_chars": word_chars,
            "n_letters": word_chars - F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_closed_lines": F.size(
                F.filter(
                    lines,
                    lambda line: F.right(F.rtrim(line), F.lit(3)).rlike(
                        _SENTENCE_END_PATTERN
                    ),
                )
            ),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in signals.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    signals_struct = bind_once(
        all_words,
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_signals(words, lines)
        ),
    )
    return docs.select("doc_id", F.inline(F.array(signals_struct)))


def fit_label_model(
    vote_counts: dict[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit a label model by expectation-maximisation from the document count of each vote combination.

    Posteriors are initialised with a soft all-rules-must-pass heuristic: each bad vote halves the probability of good.
    """
    posteriors = {votes: 0.5 ** votes.count(BAD) for votes in vote_counts}
    for _ in range(_MAX_ITERATIONS):
        model = _maximization_step(vote_counts, posteriors, n_rules)
        prior, weights = model.log_odds()
        previous, posteriors = posteriors, {}
        for votes in vote_counts:
            log_odds = prior + sum(
                rule_weights[vote - BAD] for rule_weights, vote in zip(weights, votes)
            )
            posteriors[votes] = 1 / (1 + math.exp(-log_odds))
        if all(
            abs(posteriors[votes] - previous[votes]) < _CONVERGENCE_TOLERANCE
            for votes in vote_counts
        ):
            break
    return model


def _maximization_step(
    vote_counts: dict[tuple[int, ...], int],
    posteriors: dict[tuple[int, ...], float],
    n_rules: int,
) -> LabelModel:
    good_counts = [list(_VOTE_PSEUDOCOUNTS) for _ in range(n_rules)]
    bad_counts = [list(reversed(_VOTE_PSEUDOCOUNTS)) for _ in range(n_rules)]
    for votes, n_docs in vote_counts.items():
        for rule_index, vote in enumerate(votes):
            good_counts[rule_index][vote - BAD] += n_docs * posteriors[votes]
            bad_counts[rule_index][vote - BAD] += n_docs * (1 - posteriors[votes])
    total_good = sum(good_counts[0])
    total_bad = sum(bad_counts[0])
    return LabelModel(
        total_good / (total_good + total_bad),
        [[count / total_good for count in counts] for counts in good_counts],
        [[count / total_bad for count in counts] for counts in bad_counts],
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent; overlaps are counted once."""

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_entries, i - 1)["window"],
                F.get(sorted_entries, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates,
            bind_once(
                bind_once(F.sort_array(entries), find_repeated_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    ngrams = F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(words[start + i] for i in range(REPEAT_WINDOW))
        ),
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, bind_once(ngrams, count_from_ngrams)
    ).otherwise(0)
