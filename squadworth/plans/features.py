"""Jobs that build the feature table, training matrix and data splits from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squadworth.functions.draws import SEED
from squadworth.layout import FEATURES, KEY, LABEL, LEVELS
from squadworth.models.study import SCALE_PER_SPLIT, Study
from squadworth.operators.encoding import (
    filter_complete_rows,
    incomplete_rows,
    fit_level_index,
    encode_sparse_one_hot,
    with_one_hot_columns,
)
from squadworth.operators.facts import yearly_stats, yearly_values
from squadworth.operators.panel import build_panel, clean_profiles
from squadworth.operators.quality import unreadable_dates
from squadworth.operators.splits import (
    IS_TRAIN,
    TEST_FRACTION,
    with_exact_split,
    with_folds,
    with_split,
)
from squadworth.operators.versions import current_appearances, deduplicate_valuations
from squadworth.plans.inputs import read_matrix, read_panel
from squadworth.runtime import materialize
from squadworth.sources.store import Outputs
from squadworth.sources.tables import read_source, read_sources


def clean_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the profile columns needed for modelling, with dates parsed and snapshot values dropped."""
    return clean_profiles(read_source(spark, source_dir, "players"))


def yearly_mean_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each player's mean valuation per calendar year, the label for every model."""
    return yearly_values(read_source(spark, source_dir, "player_valuations")).drop(
        "valuation_count"
    )


def yearly_stat_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum each player's cards, goals, assists and minutes per calendar year."""
    return yearly_stats(read_source(spark, source_dir, "appearances")).drop(
        "appearance_count"
    )


def player_year_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature table of performance and market value per player and year.

    Writes the result to ``player_year_features`` and source rows with unparseable dates to ``unreadable_dates``.
    """
    sources = read_sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    outputs.publish(
        player_year_features=build_panel(sources),
        unreadable_dates=unreadable_dates(sources._asdict()),
    )
    return outputs.read("player_year_features")


def deduplicated_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the feature table from deduplicated facts, keeping the latest version of each record."""
    sources = read_sources(spark, source_dir)
    appearances = current_appearances(sources.appearances)
    valuations = deduplicate_valuations(sources.player_valuations)
    return build_panel(
        sources._replace(appearances=appearances, player_valuations=valuations)
    )


def training_matrix(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the matrix of 30 numeric features and the label used to train every model.

    Writes it to ``training_matrix``, sorted by player, and rows missing a feature or label to ``incomplete_rows``.
    """
    panel = materialize(read_panel(spark, source_dir))
    outputs = Outputs(spark, output_dir)
    matrix = with_one_hot_columns(filter_complete_rows(panel).orderBy(*KEY)).selectExpr(
        *KEY, *FEATURES, LABEL
    )
    outputs.publish(training_matrix=matrix, incomplete_rows=incomplete_rows(panel))
    return outputs.read("training_matrix")


def one_hot_encode(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the feature table's categorical columns in sparse form, learning the levels from the data.

    Writes the levels to ``learned_levels`` so that ``encode_sparse_one_hot`` can encode other rows consistently.
    """
    categorical_df = materialize(read_panel(spark, source_dir).select(*KEY, *LEVELS))
    outputs = Outputs(spark, output_dir)
    outputs.publish(learned_levels=fit_level_index(categorical_df, list(LEVELS)))
    return encode_sparse_one_hot(
        categorical_df, KEY, list(LEVELS), outputs.read("learned_levels")
    )


def train_test_split(
    spark: SparkSession,
    source_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign each matrix row to train or test (75/25 by default), deterministically from its key."""
    return with_split(
        read_matrix(spark, source_dir).select(*KEY), KEY, test_share, seed
    )


def kfold_assign(
    spark: SparkSession,
    source_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign each training row to one of ten cross-validation folds and one of five tuning folds."""
    return (
        with_folds(train_test_split(spark, source_dir, test_share, seed), KEY, seed)
        .filter(IS_TRAIN)
        .drop("split")
    )


def exact_size_split(
    spark: SparkSession,
    source_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign a seeded train/test split (75/25 by default) and ten folds, all with exact sizes."""
    return with_exact_split(
        read_matrix(spark, source_dir).select(*KEY), KEY, test_share, seed=seed
    )


def standardize(
    spark: SparkSession, source_dir: str, scale_test_by: str = SCALE_PER_SPLIT
) -> DataFrame:
    """Scale every feature to zero mean and unit variance, by default using each split's own statistics."""
    return Study(
        read_matrix(spark, source_dir, split=True, reread=True),
        scale_test_by=scale_test_by,
    ).scaled_rows(KEY)
