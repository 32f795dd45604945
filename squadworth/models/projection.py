"""Projection of rows onto principal axes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from squadworth.functions.vectors import as_matrix, as_vector


def score_names(count: int) -> list[str]:
    """Return the column names of the first ``count`` component scores."""
    return [f"pc_{number}" for number in range(1, count + 1)]


def with_component_scores(
    df: DataFrame, features: Sequence[str], mean: np.ndarray, axes: np.ndarray
) -> DataFrame:
    """Replace ``features`` with their centred scores on ``axes``, which has one column per component.

    Uses one matrix multiplication per Arrow batch. With Spark expressions, the generated code for
    30 features and 27 axes would exceed the JVM's method size limit for compilation.
    """
    passthrough_schema = StructType(
        [field for field in df.schema if field.name not in features]
    )
    schema = StructType(
        [
            *passthrough_schema,
            *(StructField(name, DoubleType()) for name in score_names(axes.shape[1])),
        ]
    )

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = axes.T @ (as_matrix(batch) - mean).T + 0.0
            yield pa.record_batch(
                [
                    *batch.select(passthrough_schema.names).columns,
                    *map(pa.array, scores),
                ],
                schema.names,
            )

    return df.select(*passthrough_schema.names, as_vector(features)).mapInArrow(
        project_batches, schema
    )
