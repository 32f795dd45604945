"""Nearest-neighbour search between two large tables, without a cross join or broadcasting either side.

The search expands in three steps, each tightening the bounds for the next. A query is shuffled to its home cell
(the cell containing it), where it searches its own leaf and then the surrounding leaves. Its ``reach`` is the
distance to the furthest candidate so far. It is then sent only to those other cells whose bounding box could
significantly lower its mean distance, and the nearest candidates overall are kept. Points are pruned only by
distance bounds.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from squadworth.functions.vectors import VECTOR_COLUMN, as_matrix, as_vector
from squadworth.operators.cell_index import CellIndex, IndexConfig
from squadworth.operators.ranking import first_n_per_key
from squadworth.operators.space import (
    NO_NEIGHBOURS,
    Neighbours,
    LeafIndex,
    SearchSpace,
    compute_search_bounds,
)
from squadworth.runtime import materialize, ensure_parallelism

DEFAULT_SLACK = 0.1


def nearest_neighbours(
    queries: DataFrame,
    query_key: str,
    points: DataFrame,
    point_key: Sequence[str],
    scale_factors: Mapping[str, float],
    count: int,
    carry: Sequence[str] = (),
    slack: float = DEFAULT_SLACK,
    sizes: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return ``count`` approximate nearest neighbours per query, with their exact ``distance`` and 1-based ``rank``.

    Distance is Euclidean over the columns in ``scale_factors``, each multiplied by its factor. Every query's
    mean distance is at most ``1 + slack`` times the optimum, so a slack of 0 gives an exact search. Ties are
    broken by lowest ``point_key``. The points' ``carry`` columns are passed through without affecting the ranking.
    ``points`` is scanned three times.
    """
    point_columns = [*point_key, *carry]
    space = SearchSpace(np.array(list(scale_factors.values())), count)
    vector = as_vector(list(scale_factors))
    index = CellIndex(points.select(*point_columns, vector), point_key, space, sizes)

    def search_cell(
        cell_queries: pa.Table,
        cell_points: pa.Table,
        search_fn: Callable[[LeafIndex], Neighbours],
    ) -> tuple[np.ndarray, pa.Table]:
        """Return each candidate's query index and a table with one row per (query, candidate) pair."""
        query_indices, point_indices, distances = NO_NEIGHBOURS
        if len(cell_queries) and len(cell_points):
            cell_points = cell_points.sort_by(
                [(name, "ascending") for name in point_key], null_placement="at_start"
            )
            query_indices, point_indices, distances = search_fn(
                LeafIndex(space, as_matrix(cell_points), sizes.leaf_rows)
            )
        candidate_columns = {
            name: cell_points[name].take(point_indices) for name in point_columns
        }
        return query_indices, pa.table(
            {
                query_key: cell_queries[query_key].take(query_indices),
                **candidate_columns,
                "distance": distances,
            }
        )

    def search_home_cell(cell_queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        """Search the home cell, attaching the state needed to search other cells to each query's first candidate."""
        query_indices, candidates = search_cell(
            cell_queries,
            cell_points,
            lambda leaf_index: leaf_index.nearest(as_matrix(cell_queries), slack),
        )
        reach, radius = map(
            pa.array,
            compute_search_bounds(
                query_indices,
                candidates["distance"].to_numpy(),
                len(cell_queries),
                count,
                slack,
            ),
        )
        masked_indices = pa.array(
            query_indices, mask=np.diff(query_indices, prepend=-1) == 0
        )
        for name, column in (
            ("reach", reach),
            ("radius", radius),
            ("home", cell_queries["cell"]),
            (VECTOR_COLUMN, cell_queries[VECTOR_COLUMN]),
        ):
            candidates = candidates.append_column(name, column.take(masked_indices))
        return candidates

    def search_nearby_cell(cell_queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        radius = cell_queries["radius"].to_numpy()
        query_indices, candidates = search_cell(
            cell_queries,
            cell_points,
            lambda leaf_index: leaf_index.nearest_within(
                as_matrix(cell_queries), radius
            ),
        )
        return candidates.filter(
            candidates["distance"].to_numpy()
            <= cell_queries["reach"].to_numpy()[query_indices]
        )

    home_queries = index.in_own_cells(
        ensure_parallelism(queries, [query_key]).select(query_key, vector)
    )
    candidate_fields = [
        queries.schema[query_key],
        *(points.schema[name] for name in point_columns),
    ]
    candidate_schema = StructType(
        [*candidate_fields, StructField("distance", DoubleType())]
    )
    home_schema = StructType(
        [
            *candidate_schema,
            *StructType.fromDDL("reach double, radius double, home string"),
        ]
    )
    home_schema.add(VECTOR_COLUMN, home_queries.schema[VECTOR_COLUMN].dataType)
    home_candidates = materialize(
        index.per_cell(home_queries, index.points, search_home_cell, home_schema)
    )

    bounded_queries = home_candidates.filter("reach IS NOT NULL").select(
        query_key, VECTOR_COLUMN, "reach", "home", "radius"
    )
    nearby_queries = index.in_cells_within(
        bounded_queries, "radius", where="cell != home"
    )
    nearby_candidates = index.per_cell(
        nearby_queries, index.points, search_nearby_cell, candidate_schema
    )
    candidates = home_candidates.select(candidate_schema.names).unionByName(
        nearby_candidates
    )
    return first_n_per_key(candidates, [query_key], ["distance", *point_key], count)
