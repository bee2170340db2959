"""Tests that stored training blocks are passed to Python workers in small Arrow batches."""

import pyarrow as pa

from shelfcast.sources.scratch import checkpoint
from shelfcast.stores.blocks import BlockStore


def test_arrow_batches_are_limited_to_a_few_megabytes(spark):
    blocks_df = spark.range(24, numPartitions=1).selectExpr(
        "id AS key",
        *(
            f"binary(repeat(string(id % 10), 500000)) AS {name}"
            for name in ("examples", "margins")
        ),
        "array(named_struct('model_id', 0L)) AS totals",
    )
    with BlockStore(checkpoint(blocks_df), [0]) as store:
        batch_sizes_df = store.blocks().mapInArrow(
            lambda batches: (
                pa.record_batch({"blocks": [len(batch)]}) for batch in batches
            ),
            "blocks bigint",
        )
        batch_sizes = [row.blocks for row in batch_sizes_df.collect()]
    assert sum(batch_sizes) == 24 and max(batch_sizes) <= 5
