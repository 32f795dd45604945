"""Helpers that limit Python worker memory. Workers are reused across tasks and run outside Spark-managed memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**21

BatchFunction = Callable[[Iterator], Iterator]


def limit_batch_size(spark: SparkSession) -> Callable[[BatchFunction], BatchFunction]:
    """Cap Arrow batches at a few megabytes and return a decorator that releases unused Arrow memory after each task.

    Spark reads the batch size from the session at query time, so the session config is set, unless the user has set it.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))

    def decorator(func: BatchFunction) -> BatchFunction:
        @wraps(func)
        def process_and_release(batches: Iterator) -> Iterator:
            yield from func(batches)
            pa.default_memory_pool().release_unused()

        return process_and_release

    return decorator


def runs(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Group consecutive items into slices whose total size, excluding the last item, is below ``limit``."""
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def iter_segments(
    data: np.ndarray, is_boundary: np.ndarray
) -> Iterator[tuple[np.ndarray, pa.DictionaryArray]]:
    """Split UTF-8 bytes into strings, yielding about ``BATCH_BYTES`` at a time regardless of document length.

    ``is_boundary`` is a mask over byte offsets 0 to ``len(data)`` inclusive, and must be true at both ends. Each batch
    of strings is yielded with its boundary offsets.
    """
    start = 0
    while start < len(data):
        stop = min(start + BATCH_BYTES, len(data))
        stop += is_boundary[stop:].argmax()
        offsets = np.flatnonzero(is_boundary[start : stop + 1])
        buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[start:stop])
        yield offsets + start, pa.StringArray.from_buffers(
            len(offsets) - 1, *buffers
        ).dictionary_encode()
        start = stop
