"""Tests for limiting the size of the Arrow batches sent to Python workers."""

import numpy as np
import pyarrow as pa

from squadworth.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_batch_size,
    runs,
)


def test_batches_are_bounded_in_bytes(spark):
    @limit_batch_size(spark)
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        "repeat('x', 10000) AS text"
    )
    sizes = [
        row.size
        for row in texts_df.mapInArrow(measure_batch_sizes, "size long").collect()
    ]
    assert sum(sizes) >= 2 * 10**7 and max(sizes) < 1.1 * BATCH_BYTES


def test_preserves_user_configured_batch_size(spark, configure):
    configure(BATCH_BYTES_CONFIG_KEY, "12345")
    limit_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "12345"


def test_runs_cover_all_items():
    assert list(runs(np.array([4, 4, 30, 1, 0]), 10)) == [slice(0, 3), slice(3, 5)]
    assert list(runs(np.array([], int), 10)) == []
