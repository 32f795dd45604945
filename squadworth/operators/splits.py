"""Reproducible train/test splits and cross-validation folds.

``randomSplit`` selects different rows when the partitioning changes. These splits depend only on row keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from squadworth.functions.draws import (
    HASH_RANGE,
    SEED,
    portable_hash,
    uniform_from_keys,
)
from squadworth.layout import KEY
from squadworth.operators.ranking import with_global_rank

TRAIN, TEST = "train", "test"
IS_TRAIN = f"split = '{TRAIN}'"
IS_TEST = f"split = '{TEST}'"

# A quarter of the rows is held out; the rest form ten folds for validation and five for tuning.
TEST_FRACTION = 0.25
FOLDS = 10
INNER_FOLDS = 5


def assign_split(
    key: Sequence[str] = KEY, test_share: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Assign ``train`` or ``test``. Equal keys get the same split, so keying on ``player_id`` splits by player."""
    return when(
        portable_hash("split", key, seed) < test_share * HASH_RANGE, TEST
    ).otherwise(TRAIN)


def with_split(
    rows: DataFrame,
    key: Sequence[str] = KEY,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, holding out about ``test_share`` of the rows."""
    return rows.withColumn("split", assign_split(key, test_share, seed))


def with_folds(
    rows: DataFrame, key: Sequence[str] = KEY, seed: int = SEED
) -> DataFrame:
    """Add independent ``fold`` and ``inner_fold`` numbers, null for test rows. Requires the ``split`` column."""
    is_train = expr(IS_TRAIN)
    return rows.withColumns(
        {
            "fold": when(is_train, portable_hash("fold", key, seed) % FOLDS),
            "inner_fold": when(
                is_train, portable_hash("inner", key, seed) % INNER_FOLDS
            ),
        }
    )


def with_exact_split(
    rows: DataFrame,
    key: Sequence[str] = KEY,
    test_share: float = TEST_FRACTION,
    num_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` and ``fold`` with guaranteed sizes, at the cost of one distributed sort.

    Rows are sorted in pseudo-random order. The first ``test_share``, rounded up, are held out and the
    rest are assigned to folds round-robin.
    """
    ranked, row_count = with_global_rank(
        rows.withColumn("_draw", uniform_from_keys(key, seed)), ["_draw", *key]
    )
    test_count = math.ceil(row_count * test_share)
    return ranked.selectExpr(
        "* EXCEPT (_draw, place)",
        f"if(place < {test_count}, '{TEST}', '{TRAIN}') AS split",
        f"if(place < {test_count}, NULL, (place - {test_count}) % {num_folds}) AS fold",
    )
