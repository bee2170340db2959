"""Detect secrets in text and classify each candidate by how widely it occurs in the corpus.

A credential shared by many unrelated owners is assumed to be copied from documentation. One that looks random and has
a single owner, in any number of repositories, is probably live. The scan uses only built-in Spark functions, and
candidate values are always hashed before they are shuffled or stored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.documents import bind_once, settle, text_or_empty
from shelfcast.operators.layout import salted_join


@dataclass(frozen=True)
class SecretKind:
    """A detection rule: capture ``group`` of ``pattern`` is a candidate if it has at least ``min_length`` characters.

    The group must end where the match ends. Base kinds are always reported. Other kinds produce too many false
    positives, so they are reported only when classified as live.
    """

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1
    base: bool = True


# Documented access token prefixes of common services.
TOKEN_PREFIXES = (
    "AIza",
    "gh[opsru]_",
    "github_pat_",
    "glpat-",
    "hf_",
    "npm_",
    "[rs]k_live_",
    "xox[abprs]-",
)

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

SECRET_KINDS = (
    SecretKind("assign", _ASSIGNMENT_PATTERN, group=2, min_length=12),
    SecretKind("access", r"AKIA[A-Z0-9]{14,}"),
    SecretKind("hex", r"[0-9a-f]{16,}"),
    SecretKind("token", r"[A-Za-z0-9+_-]{24,}", base=False),
)

# Substrings that identify a value as a placeholder.
PLACEHOLDERS = (
    "changeme",
    "dummy",
    "example",
    "placeholder",
    "redacted",
    "sample",
    "xxxxx",
    "your",
)

MIN_DISTINCT_CHARACTERS = 7
MIN_CLASS_CHANGES_PER_CHARACTER = 0.4


def classify_candidates(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    min_example_owners: int = 3,
) -> DataFrame:
    """Return one row per candidate, with its offsets, corpus-wide repository and owner counts, and a verdict.

    The columns are ``doc_id``, ``kind``, ``start`` and ``end`` (code points, end exclusive), ``value_sha256``,
    ``n_repositories``, ``n_owners`` and ``verdict``. Matches are leftmost and do not overlap within a kind.
    ``repository_col`` and ``owner_col`` name columns of ``docs``; null counts as one distinct value. The verdict is:

    - ``example`` if the value has at least ``min_example_owners`` owners and at least that many repositories;
    - otherwise ``weak`` if it is a placeholder or does not look random;
    - otherwise ``live`` if it has one owner, and ``shared`` if it has several.
    """
    classified_df = _with_verdict(
        _find_candidates(docs, repository_col, owner_col), min_example_owners
    )
    return classified_df.select(
        "doc_id",
        "kind",
        "start",
        "end",
        "value_sha256",
        "n_repositories",
        "n_owners",
        "verdict",
    )


def scan_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    min_example_owners: int = 3,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for each row: all base-kind candidates, plus live candidates of other kinds.

    ``secrets`` is an array of structs with ``kind``, ``start``, ``end``, ``base``, ``n_repositories``, ``n_owners`` and
    ``verdict`` (see ``classify_candidates``), sorted by start and then by ``SECRET_KINDS`` order. The last field,
    ``match_start``, is the offset of the full match, which for an assignment includes the name before the value. The
    array is empty for null or empty text. Duplicate rows are each reported, but do not increase the repository or
    owner counts.
    """
    candidates_df = _find_candidates(docs, repository_col, owner_col)
    fields = (
        "kind",
        "start",
        "end",
        "base",
        "n_repositories",
        "n_owners",
        "verdict",
        "match_start",
    )
    secret = F.struct(*fields).alias("secret")
    reported_df = (
        _with_verdict(candidates_df, min_example_owners)
        .filter(F.col("base") | (F.col("verdict") == "live"))
        .select("row_id", "doc_id", F.struct("start", "rank", secret).alias("entry"))
    )
    return (
        candidates_df.select("row_id", "doc_id")
        .unionByName(reported_df, allowMissingColumns=True)
        .groupBy("row_id", "doc_id")
        .agg(F.sort_array(F.collect_list("entry"))["secret"].alias("secrets"))
        .drop("row_id")
    )


def _find_candidates(docs: DataFrame, repository_col: str, owner_col: str) -> DataFrame:
    """Return one row per match, or one null-kind row for a text with no match. This is the only pass over the text."""
    texts_df = docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        "doc_id",
        F.struct(F.col(repository_col).alias("name")).alias("repository"),
        F.struct(F.col(owner_col).alias("name")).alias("owner"),
        text_or_empty().alias("text"),
    )
    matches = F.concat(
        *(
            _extract_matches(F.col("text"), kind, rank)
            for rank, kind in enumerate(SECRET_KINDS)
        )
    )
    return settle(
        texts_df.select(
            "row_id", "doc_id", "repository", "owner", F.inline_outer(matches)
        )
    )


def _extract_matches(text: Column, kind: SecretKind, rank: int) -> Column:
    """Extract the matches of one kind. ``advance`` is the distance from the previous match's end to this one's end."""

    def to_struct(gaps: Column, match: Column, index: Column) -> Column:
        value = (
            F.regexp_extract(match, kind.pattern, kind.group) if kind.group else match
        )
        return F.struct(
            F.lit(kind.name).alias("kind"),
            F.lit(rank).alias("rank"),
            F.lit(kind.base).alias("base"),
            index.alias("index"),
            (F.length(gaps[index]) + F.length(match)).alias("advance"),
            F.length(match).alias("match_length"),
            F.length(value).alias("length"),
            (F.length(value) >= kind.min_length).alias("long_enough"),
            F.sha2(value, 256).alias("value_sha256"),
            _looks_random(value, kind).alias("random"),
        )

    def to_structs(matches: Column) -> Column:
        gaps_expr = F.when(F.size(matches) > 0, F.split(text, kind.pattern))
        return bind_once(
            gaps_expr,
            lambda gaps: F.transform(
                matches, lambda match, index: to_struct(gaps, match, index)
            ),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(kind.pattern), 0), to_structs)


def _looks_random(value: Column, kind: SecretKind) -> Column:
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    is_plausible = has_enough_distinct_chars & ~value.rlike(
        f"(?i){'|'.join(PLACEHOLDERS)}"
    )
    if kind.base:
        return is_plausible
    # Random strings switch between uppercase, lowercase and digits far more often than identifiers and words do.
    class_changes = F.regexp_count(
        value, F.lit("[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])")
    )
    has_all_classes = value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
    has_random_mix = has_all_classes & (
        class_changes >= MIN_CLASS_CHANGES_PER_CHARACTER * F.length(value)
    )
    return (
        has_random_mix | value.rlike(f"^({'|'.join(TOKEN_PREFIXES)}).*[0-9]")
    ) & is_plausible


def _with_verdict(candidates_df: DataFrame, min_example_owners: int) -> DataFrame:
    matches_df = candidates_df.filter(F.col("kind").isNotNull())
    value_counts_df = (
        matches_df.filter("long_enough")
        .groupBy("value_sha256")
        .agg(
            F.count_distinct("repository").alias("n_repositories"),
            F.count_distinct("owner").alias("n_owners"),
        )
    )
    cumulative_window = (
        Window.partitionBy("row_id", "rank")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans_df = (
        matches_df.withColumn("end", F.sum("advance").over(cumulative_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .filter("long_enough")
    )
    verdict = (
        F.when(F.least("n_owners", "n_repositories") >= min_example_owners, "example")
        .when(~F.col("random"), "weak")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    return salted_join(
        spans_df, value_counts_df, ["value_sha256"], "row_id"
    ).withColumn("verdict", verdict)
