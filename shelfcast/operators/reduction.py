"""Tree aggregation of arrays across many partitions, with a bounded fan-in per task.

Partial results are rows of ``PARTIALS_SCHEMA``: a zero-based ``key`` and a ``part`` holding serialized arrays. Each
level of the tree sums groups of outputs from the previous level. A million partitions need three levels before the
final reduce.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.kernels.arrow import from_bytes, serialize_arrays

PARTIALS_SCHEMA = "key bigint, part binary"
# Maximum number of partitions whose partial results for one key are merged in a single task.
FAN_IN = 64

Reducer = Callable[[int, Iterator[tuple]], Sequence[np.ndarray]]


def add_up(key: int, parts: Iterable[tuple]) -> list[np.ndarray]:
    """Sum partial results that each hold a single array. ``key`` is unused but required by ``Reducer``."""
    return [sum(array for (array,) in parts)]


def combine(parts: DataFrame, keys: int, senders: int) -> DataFrame:
    """Tree-aggregate the partial results from ``senders`` partitions until at most ``FAN_IN`` remain per key."""
    partials_df = parts.withColumn("sender", F.spark_partition_id())
    while senders > FAN_IN:
        num_groups = math.ceil(senders / FAN_IN)
        rekeyed_df = partials_df.selectExpr(
            f"key * {num_groups} + sender % {num_groups} AS key", "part"
        )
        # With many keys, each task handles several groups, so its input is about one upstream partition's output.
        summed_df = _per_key(rekeyed_df, min(keys * num_groups, senders), add_up)
        partials_df = summed_df.selectExpr(
            f"key DIV {num_groups} AS key", "part", f"key % {num_groups} AS sender"
        )
        senders = num_groups
    return partials_df.drop("sender")


def reduce_and_collect(
    parts: DataFrame, tasks: int, finish: Reducer = add_up
) -> dict[int, tuple[np.ndarray, ...]]:
    """Shuffle partial results by key into ``tasks`` partitions, reduce each key with ``finish`` and collect the arrays.

    If ``tasks`` is 0, the partial results are collected and reduced on the driver. This saves a stage when they are
    known to be few and small.
    """
    if tasks:
        return {
            row.key: from_bytes(row.part)
            for row in _per_key(parts, tasks, finish).collect()
        }
    parts_by_key = defaultdict(list)
    for key, part in parts.collect():
        parts_by_key[key].append(part)
    return {
        key: tuple(finish(key, map(from_bytes, key_parts)))
        for key, key_parts in parts_by_key.items()
    }


def _per_key(parts: DataFrame, tasks: int, finish: Reducer) -> DataFrame:
    def reduce_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        key = first_batch["key"][0].as_py()
        arrays = (
            from_bytes(part.as_buffer())
            for batch in chain([first_batch], batches)
            for part in batch["part"]
        )
        yield pa.record_batch(
            {"key": [key], "part": [serialize_arrays(*finish(key, arrays))]}
        )

    partitioned_df = parts.selectExpr("int(key) AS key", "part").repartitionById(
        tasks, "key"
    )
    return partitioned_df.groupBy("key").applyInArrow(reduce_group, PARTIALS_SCHEMA)
