"""Tests that a tree-growing pass uses no more tasks and stages than its row count requires."""

import pytest
from shelfcast.operators import layout
from shelfcast.stores import blocks


@pytest.mark.parametrize(("rows_per_task", "tasks"), [(1000, 4), (100, 8), (1, 30)])
def test_task_waves_scale_with_row_count_on_a_cluster(
    spark, configure, monkeypatch, rows_per_task, tasks
):
    configure({"spark.sql.shuffle.partitions": "30"})
    monkeypatch.setattr(layout, "is_local", lambda _: False)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr(blocks, "_ROWS_PER_TASK", rows_per_task, raising=False)
    ten_row_blocks_df = spark.range(60).selectExpr(
        "shiftleft(id, 33) AS key",
        "X'00' AS examples",
        "binary(repeat('0', 80)) AS margins",
        "array(struct(0L AS model_id)) AS totals",
    )
    with blocks.BlockStore(ten_row_blocks_df, [0]) as store:
        partition_counts = (
            store.blocks()
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    sizes = [size for _, size in partition_counts]
    assert len(sizes) == tasks and sum(sizes) == 60 and max(sizes) - min(sizes) <= 1
