"""Mixes sources to target weights by balanced sampling with the cube method (Deville and Tillé, 2004).

Every document in a source has the same expected number of copies. The integer part is always taken, and the fractional
part is an inclusion probability. The flight phase updates these probabilities in a random walk that preserves the
source's expected word and document counts, until all but a few are 0 or 1. The landing phase then samples an outcome
for the rest while preserving their inclusion probabilities. Independent sampling would miss a target by about the
square root of the number of documents; balanced sampling misses it by a fraction of one document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.cube import NUM_BALANCING_CONSTRAINTS, fly, fly_and_land
from shelfcast.llm.documents import (
    KEY_COLUMNS,
    WORD_PATTERN,
    document_key,
    settle,
    row_struct,
    text_or_empty,
    flatten_key,
    with_exclusive_prefix_sum,
)


@dataclass(frozen=True)
class MixSettings:
    """Target size and sampling settings for a mix."""

    # Word count of the mix, as a fraction of the word count of the corpus.
    share: float = 1.0
    # Maximum number of copies of a document.
    max_repeats: int = 3
    seed: int = 0
    # Number of undecided documents processed together in one flight-phase task.
    block_size: int = 2048

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or self.max_repeats < 1
            or self.block_size < 4 * NUM_BALANCING_CONSTRAINTS
        ):
            raise ValueError(f"not a valid mix: {self}")


def cyclic_source_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    ranked = with_exclusive_prefix_sum(
        docs.select("source").distinct(), "rank", F.lit(1), F.asc_nulls_last("source")
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[(F.col("rank") % len(cycle)).cast("int")].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies``.

    ``weights`` has ``source`` and ``weight`` columns. The word budget is allocated to sources by weight. A source's
    ``target`` is capped at ``max_repeats`` times its size, and the excess is redistributed among the others. Null is
    treated as a regular source. Sources without a positive weight or without words are never sampled.

    The result depends on the rows and the seed, not on row order or partitioning. Copies are split as evenly as
    possible among rows with the same id, source and text.
    """
    doc_sizes = _compute_document_sizes(docs)
    plan = _with_copy_counts(
        doc_sizes.select("*", "key.doc_id"),
        _sample_copy_counts(doc_sizes, weights, settings),
    )
    return plan.select(
        "doc_id", "stratum.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Repeat each row of ``docs`` as many times as ``plan_mix`` specifies, keeping all columns and the original id."""
    keyed_rows = docs.select(row_struct(), document_key("source").alias("key"))
    plan = _with_copy_counts(
        keyed_rows,
        _sample_copy_counts(_compute_document_sizes(docs), weights, settings),
    )
    return plan.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    # Wrap the source in a struct to make it a null-safe join key.
    return settle(
        docs.select(
            document_key("source").alias("key"),
            F.struct("source").alias("stratum"),
            size,
        )
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's row count, size and target, raising the words per unit weight until no more hit the cap."""
    source_weights = weights.groupBy(F.struct("source").alias("stratum")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = settle(
        doc_sizes.groupBy("stratum")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
        .join(source_weights.filter("weight > 0"), "stratum", "left")
        .fillna({"weight": 0.0})
    )
    max_words = F.col("source_size") * float(settings.max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_words
        remaining_words = F.sum("source_size") * settings.share - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.select(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, max_words)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def _sample_copy_counts(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each distinct ``key`` with its ``rows``, their total copies ``drawn``, ``source_size`` and ``target``."""
    targets = _compute_source_targets(doc_sizes, weights, settings)
    rate = F.least(
        F.zeroifnull(F.try_divide("target", "source_size")), F.lit(settings.max_repeats)
    )
    units = settle(
        doc_sizes.groupBy("key", "stratum", "size").agg(F.count("*").alias("rows"))
    )
    pending = units.join(targets, "stratum").withColumns(
        {"drawn": F.floor(F.col("rows") * rate), "chance": F.col("rows") * rate % 1}
    )
    max_source_rows = targets.select(F.max("source_rows")).first()[0] or 0
    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    decided = pending.limit(0)
    # Each block leaves only two documents undecided, so blocks in the next round can cover proportionally more rows.
    rows_per_block = settings.block_size
    while rows_per_block < max_source_rows:
        updated = settle(
            _run_flight_phase(pending, rows_per_block, settings.seed, landing=False)
        )
        decided = decided.unionByName(updated.filter(~is_undecided))
        pending = updated.filter(is_undecided)
        rows_per_block *= settings.block_size // NUM_BALANCING_CONSTRAINTS
    decided = decided.unionByName(
        settle(_run_flight_phase(pending, rows_per_block, settings.seed, landing=True))
    )
    return decided.selectExpr(
        "key", "rows", "drawn + CAST(chance AS long) AS drawn", "source_size", "target"
    )


def _run_flight_phase(
    units: DataFrame, rows_per_block: int, seed: int, landing: bool
) -> DataFrame:
    """Run one flight phase, hash-partitioning each source into one block per ``rows_per_block`` of its rows."""

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("lot", "ascending")])
        sizes = block["size"].to_numpy().astype(float)
        rng = np.random.default_rng([block["lot"][0].as_py() % 2**64, rows_per_block])
        probabilities = pa.array(
            (fly_and_land if landing else fly)(block["chance"].to_numpy(), sizes, rng)
        )
        return block.set_column(
            block.column_names.index("chance"), "chance", probabilities
        ).drop_columns(["lot", "block"])

    key_hash = F.xxhash64("key", F.lit(seed))
    bucketed = units.withColumns(
        {
            "lot": key_hash,
            "block": F.pmod(key_hash, F.ceil(F.col("source_rows") / rows_per_block)),
        }
    )
    return bucketed.groupBy("stratum", "block").applyInArrow(
        sample_block, units.schema.toNullable()
    )


def _with_copy_counts(keyed_rows: DataFrame, copy_counts: DataFrame) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(KEY_COLUMNS).orderBy(KEY_COLUMNS)
    )
    joined = flatten_key(keyed_rows).join(flatten_key(copy_counts), KEY_COLUMNS)
    return joined.withColumn(
        "copies", F.floor((F.col("drawn") + row_number - 1) / F.col("rows"))
    )
