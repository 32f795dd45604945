"""Spatial index that partitions a table of points of any size into compact cells of a few megabytes.

A small k-d tree built from a sample defines the top-level cells. Oversized cells are subdivided with
their own trees, level by level and in parallel, and those trees are kept in Spark tables. Sampling only
affects the split boundaries: each cell's bounding box is aggregated from all of its points.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    regexp_replace,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructType

from squadworth.functions.draws import uniform_from_keys
from squadworth.functions.vectors import VECTOR_COLUMN, as_matrix
from squadworth.operators.joins import lookup_join
from squadworth.operators.ranking import first_n_per_key
from squadworth.operators.space import SearchSpace, CellAssignments, assign_cells
from squadworth.runtime import materialize

# Cell IDs have the form "<parent cell ID>/<path in the parent's tree>".
ROOT_CELL = ""

MAX_LEVELS = 8
SAMPLES_PER_CELL = 1_024

# Takes one cell's rows and its side input, such as its tree or its children's bounding boxes.
CellFunction = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class IndexConfig:
    """Target rows per cell, leaf, sample and shard, and cells per tree. These only affect performance."""

    cell_rows: int = 32_768
    leaf_rows: int = 512
    sample_rows: int = 32_768
    shard_rows: int = 100_000
    fan_out: int = 512

    def cells_for(self, row_count: int) -> float:
        """Return the target number of cells for a tree over ``row_count`` rows."""
        return min(row_count / self.cell_rows, self.fan_out)

    def sampling_rate(self, row_count: Column) -> Column:
        """Return the fraction of a cell's rows to sample when building its tree."""
        return least(
            try_divide(lit(self.sample_rows), row_count),
            lit(SAMPLES_PER_CELL / self.cell_rows),
        )


class CellIndex:
    """Index that assigns a ``cell`` to each point. Points have a vector column and are identified by ``key``.

    Identical points cannot be split across cells, so only the ``space.count`` duplicates with the lowest
    keys are kept. The others can never be among a query's nearest neighbours.
    """

    def __init__(
        self,
        points: DataFrame,
        key: Sequence[str],
        space: SearchSpace,
        sizes: IndexConfig,
    ):
        self._key = list(key)
        self._space = space
        self._sizes = sizes
        root_df = points.withColumns(
            {"cell": lit(ROOT_CELL), "_rows": lit(points.count())}
        )
        self._root_tree = self._grow_trees(root_df, seed=0).toArrow()

        assigned_df = _route_from_root(
            points, self._root_tree, _assign_to_child_cells
        ).withColumn("_same", xxhash64(VECTOR_COLUMN))
        self.points = materialize(
            first_n_per_key(assigned_df, ["_same", "cell"], key, space.count).drop(
                "rank", "_same"
            )
        )
        self._root_boxes = self._bounding_boxes().toArrow()

        self._trees: list[DataFrame] = []
        self._boxes: list[DataFrame] = []
        boxes = points.sparkSession.createDataFrame(self._root_boxes)
        for _ in range(MAX_LEVELS):
            oversized_cells = boxes.filter(f"_rows > {4 * sizes.cell_rows}").selectExpr(
                "child AS cell", "_rows"
            )
            if oversized_cells.isEmpty():
                break
            boxes = self._subdivide(oversized_cells)

    def in_own_cells(self, df: DataFrame) -> DataFrame:
        """Assign each row to the ``cell`` containing its vector and materialize the result."""
        return self._descend(df, self._root_tree, self._trees, _assign_to_child_cells)

    def in_cells_within(
        self, df: DataFrame, radius_col: str, where: str = "true"
    ) -> DataFrame:
        """Replicate each row for every ``cell`` that may hold a point within its radius and materialize the result.

        The ``where`` predicate filters the row-cell pairs at each level, before they are materialized.
        """
        space = self._space

        def route_to_nearby_cells(inside: pa.Table, boxes: pa.Table) -> pa.Table:
            if not (len(inside) and len(boxes)):
                return inside
            paths = [child.rpartition("/")[2] for child in boxes["child"].to_pylist()]
            bounds = as_matrix(boxes, "low"), as_matrix(boxes, "high")
            return _explode_to_child_cells(
                inside,
                space.cells_within(
                    inside[radius_col].to_numpy(), as_matrix(inside), paths, *bounds
                ),
            )

        return self._descend(
            df, self._root_boxes, self._boxes, route_to_nearby_cells, where
        )

    def per_cell(
        self, df: DataFrame, side_df: DataFrame, func: CellFunction, schema: StructType
    ) -> DataFrame:
        """Cogroup ``df`` and ``side_df`` by cell and apply ``func`` to each group.

        Skewed cells are salted into shards, and the cell's small side input is replicated to each shard.
        """
        keys = ["cell"]
        num_shards = expr(f"int(ceil(count(*) / {self._sizes.shard_rows})) AS _shards")
        skewed_cells = df.groupBy("cell").agg(num_shards).filter("_shards > 1")
        if not skewed_cells.isEmpty():
            keys = ["cell", "_shard"]
            skewed_cells = materialize(skewed_cells)
            salt = expr("pmod(hash(*), coalesce(_shards, 1))")
            all_salts = expr("explode(sequence(0, coalesce(_shards, 1) - 1))")
            df = lookup_join(df, skewed_cells, ["cell"], "left").withColumn(
                "_shard", salt
            )
            side_df = lookup_join(side_df, skewed_cells, ["cell"], "left").withColumn(
                "_shard", all_salts
            )
        cogrouped = df.groupBy(keys).cogroup(side_df.groupBy(keys))
        return cogrouped.applyInArrow(
            lambda left, right: func(left, right).select(schema.names), schema
        )

    def _descend(
        self,
        df: DataFrame,
        root: pa.Table,
        levels: list[DataFrame],
        route: CellFunction,
        where: str = "true",
    ) -> DataFrame:
        df = materialize(_route_from_root(df, root, route).filter(where))
        for level in levels:
            df = materialize(self.per_cell(df, level, route, df.schema).filter(where))
        return df

    def _subdivide(self, oversized_cells: DataFrame) -> DataFrame:
        """Add an index level that splits ``oversized_cells`` and return the bounding boxes of all cells."""
        trees = self._grow_trees(
            lookup_join(self.points, oversized_cells, ["cell"]),
            seed=len(self._trees) + 1,
        )
        self._trees.append(materialize(trees))
        self.points = materialize(
            self.per_cell(
                self.points, self._trees[-1], _assign_to_child_cells, self.points.schema
            )
        )
        self._boxes.append(materialize(self._bounding_boxes()))
        return self._boxes[-1]

    def _grow_trees(self, points: DataFrame, seed: int) -> DataFrame:
        """Build one ``tree`` per cell from a bounded sample of ``points``. ``_rows`` must hold the cell's row count."""
        space, config = self._space, self._sizes

        def build_tree(sample: pa.Table) -> pa.Table:
            tree = space.grow_tree(
                as_matrix(sample), config.cells_for(sample["_rows"][0].as_py())
            )
            return pa.table({"cell": sample["cell"][:1], "tree": [json.dumps(tree)]})

        samples = points.filter(
            uniform_from_keys(self._key, seed) < config.sampling_rate(col("_rows"))
        )
        return samples.groupBy("cell").applyInArrow(
            build_tree, "cell string, tree string"
        )

    def _bounding_boxes(self) -> DataFrame:
        """Return the row count and bounding box of each current cell (``child``), along with its parent (``cell``)."""

        def build_bound(agg_func: str) -> Column:
            return expr(
                f"array({', '.join(f'{agg_func}(get({VECTOR_COLUMN}, {dim}))' for dim in range(num_dims))})"
            )

        num_dims = len(self._space.scale)
        return (
            self.points.groupBy(expr("cell AS child"))
            .agg(
                expr("count(*) AS _rows"),
                build_bound("min").alias("low"),
                build_bound("max").alias("high"),
            )
            .withColumn("cell", regexp_replace("child", "/[01]*$", ""))
        )


def _route_from_root(df: DataFrame, root: pa.Table, route: CellFunction) -> DataFrame:
    """Route rows to top-level cells. ``root`` is small enough to ship in the task closure, avoiding a shuffle."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from route(pa.table(batch), root).to_batches()

    root_df = df.withColumn("cell", lit(ROOT_CELL))
    return root_df.mapInArrow(route_batches, root_df.schema)


def _assign_to_child_cells(inside: pa.Table, cut: pa.Table) -> pa.Table:
    if not (len(inside) and len(cut)):
        return inside
    return _explode_to_child_cells(
        inside, assign_cells(json.loads(cut["tree"][0].as_py()), as_matrix(inside))
    )


def _explode_to_child_cells(inside: pa.Table, assignments: CellAssignments) -> pa.Table:
    """Emit each row of a cell once for every child cell it is assigned to."""
    parent = inside["cell"][0].as_py()
    indices_by_path = dict(assignments)
    children = pa.array([f"{parent}/{path}" for path in indices_by_path], pa.string())
    child_indices = np.repeat(
        np.arange(len(indices_by_path)),
        [len(indices) for indices in indices_by_path.values()],
    )
    exploded = inside.take(
        np.concatenate([np.empty(0, int), *indices_by_path.values()])
    )
    return exploded.set_column(
        inside.column_names.index("cell"), "cell", children.take(child_indices)
    )
