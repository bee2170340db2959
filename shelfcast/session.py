"""SparkSession setup and configuration helpers shared by the CLI and tests."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def start_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            # Long training runs checkpoint often, so clean up checkpoints that are no longer referenced.
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # With many lags or long windows, whole-stage codegen would emit methods too large for the JVM to JIT-compile.
            "spark.sql.codegen.hugeMethodLimit": "8000",
            # One job roughly fills the default codegen cache, and the next job reuses most of those classes.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Let Python workers reuse up to 256 MB of freed memory. Mapping new pages for every large array
            # takes longer than the computation on it.
            "spark.executorEnv.MALLOC_MMAP_MAX_": "0",
            "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(256 << 20),
            "spark.executorEnv.ARROW_DEFAULT_MEMORY_POOL": "system",
            **(config or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with no remote executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def with_isolated_session(df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Bind ``df`` to a copy of its session with config ``overrides``. Threads sharing the original are unaffected."""
    spark = df.sparkSession
    view_name = f"shelfcast_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if spark.conf.isModifiable(name):
            isolated_session.conf.set(name, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
