"""Storage for the row blocks used in distributed training, resilient to executor loss."""

from collections.abc import Collection, Mapping
from typing import Self

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.functions.literals import collection_literal
from shelfcast.kernels.blocks import BLOCK_SCHEMA, MARGIN_SCHEMA, Fit, add_trees
from shelfcast.operators.layout import (
    round_tasks_to_cores,
    disable_broadcast,
    get_shuffle_partitions,
)
from shelfcast.session import with_isolated_session
from shelfcast.sources.scratch import checkpoint

# The upper bits of a block's key hold the ID of the partition that created it.
_HOME_PARTITION_EXPR = "int(shiftright(key, 33)) AS home"
_BLOCK_KEY = ["home", "key"]
# Arrow batches sent to Python are copied several times off-heap, so limit each batch to a few blocks.
_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
# Each task builds and sends all histograms on every pass regardless of row count, so use large tasks (about 50 MB).
_ROWS_PER_TASK = 4_000_000


class BlockStore:
    """Context manager that caches training examples once and updates only their margins for each new tree.

    Examples and margins are co-partitioned and sorted, so joining them needs no shuffle or sort. The partitioning is
    fixed and balanced, so adaptive query execution would only add a job per stage. The store's session disables it.
    """

    def __init__(self, blocks: DataFrame, model_ids: Collection[int]) -> None:
        """Select the checkpointed ``blocks`` that the given models train on."""
        df = blocks.where(
            F.arrays_overlap(
                "totals.model_id", collection_literal(list(model_ids), "array<bigint>")
            )
        )
        # A block starts with a single margin vector shared by all its models.
        (num_rows,) = df.selectExpr("zeroifnull(sum(length(margins))) DIV 8").first()
        num_tasks = round_tasks_to_cores(df, num_rows / _ROWS_PER_TASK)
        isolated_df = with_isolated_session(
            df, _SPARK_CONF | {"spark.sql.shuffle.partitions": str(num_tasks)}
        )
        self._examples = _partition_and_sort(
            isolated_df.select("key", "examples")
        ).persist()
        self._margins = _partition_and_sort(isolated_df.drop("examples"))
        self._before = None
        # Keep the trees broadcast since the last checkpoint, as they are needed to recompute lost margins.
        self._trees: list[Broadcast] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for df in filter(None, (self._margins, self._before, self._examples)):
            df.unpersist()
        self._release_trees()

    def blocks(self) -> DataFrame:
        """Return the blocks joined with their current margins."""
        return self._examples.join(disable_broadcast(self._margins), _BLOCK_KEY).select(
            BLOCK_SCHEMA.names
        )

    def add_trees(
        self,
        trees: list[tuple[int, np.ndarray]],
        fits: Mapping[int, Fit],
        cut_lineage: bool,
    ) -> DataFrame:
        """Add trees to their models' margins, keep only the models in ``fits``, and return the new ``totals``."""
        trees_bc = self._examples.sparkSession.sparkContext.broadcast(trees)
        self._trees.append(trees_bc)
        schema = from_arrow_schema(MARGIN_SCHEMA)
        margins_df = self.blocks().mapInArrow(
            lambda batches: add_trees(trees_bc.value, fits, batches), schema
        )
        if cut_lineage:
            margins_df = checkpoint(margins_df)
            self._release_trees()
        if self._before is not None:
            self._before.unpersist()
        self._margins, self._before = (
            _partition_and_sort(margins_df).persist(),
            self._margins,
        )
        return self._margins.select("totals")

    def _release_trees(self) -> None:
        while self._trees:
            self._trees.pop().destroy()


def _partition_and_sort(blocks: DataFrame) -> DataFrame:
    df = blocks.selectExpr("*", _HOME_PARTITION_EXPR).repartitionById(
        get_shuffle_partitions(blocks), "home"
    )
    return df.sortWithinPartitions(_BLOCK_KEY)
