"""Column expressions and small transformations shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.sources.scratch import (
    materialize,
    new_scratch_path,
    eager_shuffle_cleanup,
)

WHITE_SPACE = r"\x20\x09-\x0D"
WORD_PATTERN = rf"[^{WHITE_SPACE}]+"
KEY_COLUMNS = ["no_id", "id_or_zero", "digest"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def row_struct() -> Column:
    """Pack all columns into a struct named ``row``, so their names cannot collide with an operator's own columns."""
    return F.struct("*").alias("row")


def document_key(*content_cols: str) -> Column:
    """Build a sort key that orders by id, nulls last, and breaks ties with a hash of the text and ``content_cols``."""
    doc_id = F.col("doc_id").cast("long")
    digest = F.xxhash64(text_or_empty(), *content_cols)
    return F.struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), digest.alias("digest")
    )


def flatten_key(frame: DataFrame) -> DataFrame:
    """Flatten the ``document_key`` struct in ``key`` into the non-null ``KEY_COLUMNS``.

    Joining on a struct adds a cast, which prevents a later aggregation on the same key from reusing the join's shuffle.
    """
    key_fields = (F.col("key.no_id"), F.zeroifnull("key.doc_id"), F.col("key.digest"))
    return frame.withColumns(dict(zip(KEY_COLUMNS, key_fields))).drop("key")


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a lambda."""
    return F.transform(F.array(value), func)[0]


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to 16 MB, because executors retain the buffers of their largest batches."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "16m")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def settle(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` to the shared scratch directory and clean up its upstream shuffle files."""
    with eager_shuffle_cleanup(frame.sparkSession):
        return materialize(frame)


def materialize_bucketed(frame: DataFrame, num_buckets: int, key: str) -> DataFrame:
    """Write ``frame`` to the shared scratch directory, bucketed by ``key`` so that joins on it avoid a shuffle."""
    spark = frame.sparkSession
    table_name = f"shelfcast_{uuid.uuid4().hex}"
    frame.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=new_scratch_path(spark)
    )
    try:
        return spark.table(table_name)
    finally:
        # This drops only the catalog entry. The files remain, and the DataFrame has already resolved the bucket spec.
        spark.sql(f"DROP TABLE {table_name}")


def first_row_per_group(
    df: DataFrame, group_cols: list[str], *order_cols: str
) -> DataFrame:
    """Return the first ``row_struct`` in each group, ordered by ``order_cols``. Ties are broken by a hash of the row.

    With map-side aggregation each task shuffles only one row per group, so groups can be arbitrarily large.
    """
    sort_key = F.struct(*order_cols, F.xxhash64(F.col("row").cast("string")))
    return df.groupBy(group_cols).agg(F.min_by("row", sort_key).alias("row"))


def with_exclusive_prefix_sum(
    frame: DataFrame, output_col: str, value: Column, sort_key: Column
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over all preceding rows ordered by ``sort_key``, which must be unique.

    Range partitions are summed independently. Only their subtotals pass through a single task and are broadcast.
    """
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    partitioned = settle(
        frame.repartitionByRange(sort_key).withColumn("part", F.spark_partition_id())
    )
    subtotals = partitioned.groupBy("part").agg(F.sum(value).alias("subtotal"))
    offsets = subtotals.select(
        "part",
        F.zeroifnull(F.sum("subtotal").over(preceding.orderBy("part"))).alias(
            output_col
        ),
    )
    local_sum = F.zeroifnull(
        F.sum(value).over(preceding.partitionBy("part").orderBy(sort_key))
    )
    return (
        partitioned.join(F.broadcast(offsets), "part")
        .withColumn(output_col, F.col(output_col) + local_sum)
        .drop("part")
    )
