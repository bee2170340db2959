"""Helpers for controlling partitioning, join strategy, code generation and caching."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from shelfcast.session import is_local


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the session's shuffle partition count, capped at the core count in local mode, where more do not help."""
    spark = frame.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(configured, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else configured
    )


def round_tasks_to_cores(frame: DataFrame, tasks: float) -> int:
    """Round ``tasks`` up to a multiple of the core count, capped at ``get_shuffle_partitions``."""
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    return min(
        num_cores * max(math.ceil(tasks / num_cores), 1), get_shuffle_partitions(frame)
    )


def repartition_by_keys(frame: DataFrame, *keys: str) -> DataFrame:
    """Hash partition by ``keys`` with an explicit partition count.

    Use this before exploding rows: adaptive query execution sees only the small input size, and would coalesce
    the partitions if the count were not specified.
    """
    return frame.repartition(get_shuffle_partitions(frame), *keys)


def disable_broadcast(frame: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark estimates an array as one element, so it underestimates the size of packed rows."""
    return frame.hint("merge")


def add_codegen_barrier(frame: DataFrame) -> DataFrame:
    """Split whole-stage code generation between ``frame`` and downstream operators, without a shuffle.

    When fused, two wide projections exceed the JVM's method size limit for JIT compilation and run interpreted.
    """
    return frame.coalesce(1 << 30)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], row_id_col: str
) -> DataFrame:
    """Inner join ``rows`` to ``lookup_df``, which has one row per key, salting the join keys to avoid skew.

    Each lookup row is replicated only for the salt values that occur for its key, so rare keys add little overhead.
    """
    salted_df = rows.selectExpr(
        "*", f"pmod(xxhash64({row_id_col}), {get_shuffle_partitions(rows)}) AS salt"
    )
    salted_lookup_df = (
        salted_df.select(*keys, "salt")
        .distinct()
        .join(disable_broadcast(lookup_df), list(keys))
    )
    return salted_df.join(disable_broadcast(salted_lookup_df), [*keys, "salt"]).drop(
        "salt"
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
