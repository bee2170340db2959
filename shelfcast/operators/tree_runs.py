"""Packs trees into runs, where a run is one row holding up to ``TREES_PER_RUN`` consecutive trees of a model.

A model of 3,000 trees may have six million nodes but only 47 runs, so models are stored, shuffled and read by tasks
in this format. Each run has ``model_id``, ``first_tree``, ``node_count`` and one array per node column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Limits a run to 4.7 MB for trees with 1,024 leaves.
TREES_PER_RUN = 64

_RUN_METADATA_COLUMNS = ("model_id", "first_tree", "node_count")


def pack_runs(nodes: DataFrame) -> DataFrame:
    """Pack rows with the ``model_nodes`` schema into runs. Partial aggregation means only arrays are shuffled."""
    node_cols = [name for name in nodes.columns if name != "model_id"]
    runs = _group_into_runs(nodes, F.lit(1), F.struct(*node_cols))
    return runs.selectExpr(
        *_RUN_METADATA_COLUMNS, *(f"parts.{name} AS {name}" for name in node_cols)
    )


def pack_trees(trees: DataFrame) -> DataFrame:
    """Pack trees into runs, given one row per ``model_id`` and ``tree`` whose other columns are per-node arrays."""
    node_cols = [name for name in trees.columns if name not in ("model_id", "tree")]
    runs = _group_into_runs(
        trees,
        F.size("node"),
        F.struct(F.array_repeat("tree", F.size("node")).alias("tree"), *node_cols),
    )
    return runs.selectExpr(
        *_RUN_METADATA_COLUMNS,
        *(f"flatten(parts.{name}) AS {name}" for name in ["tree", *node_cols]),
    )


def unpack_runs(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per node. This is the inverse of ``pack_runs``."""
    return runs.select(
        "model_id", F.inline(F.arrays_zip(*runs.drop(*_RUN_METADATA_COLUMNS).columns))
    )


def _group_into_runs(
    df: DataFrame, node_count: Column, node_struct: Column
) -> DataFrame:
    return df.groupBy("model_id", F.expr(f"(tree - 1) DIV {TREES_PER_RUN}")).agg(
        F.min("tree").alias("first_tree"),
        F.sum(node_count).alias("node_count"),
        F.collect_list(node_struct).alias("parts"),
    )
