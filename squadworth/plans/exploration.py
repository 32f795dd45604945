"""Exploratory data analysis jobs to run before modelling."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, isnotnull, when

from squadworth.layout import FEATURES, KEY, LABEL, PANEL_COLUMNS, STATS
from squadworth.operators import market
from squadworth.operators.columns import union_by_name, without_nan
from squadworth.operators.correlation import pairwise_correlations
from squadworth.operators.encoding import is_complete
from squadworth.operators.facts import (
    MEAN_VALUE,
    HAS_APPEARANCES,
    HAS_VALUATIONS,
    yearly_totals,
)
from squadworth.operators.panel import build_panel, build_feature_rows
from squadworth.operators.quality import shape
from squadworth.operators.ranking import top_n_rows, mean_and_median
from squadworth.operators.sampling import sample_per_group
from squadworth.operators.splits import IS_TEST, IS_TRAIN, assign_split
from squadworth.plans.inputs import read_panel
from squadworth.runtime import materialize, run_concurrently
from squadworth.schemas import Sources
from squadworth.sources.store import Outputs
from squadworth.sources.tables import (
    apply_declared_schemas,
    read_source,
    read_stored_sources,
)

PREVIEW_ROWS = 3
POINTS_PER_YEAR = 1_000


def valuation_timeline(
    spark: SparkSession,
    source_dir: str,
    after: int = market.AFTER_YEAR,
    before: int = market.BEFORE_YEAR,
) -> DataFrame:
    """Return valuations in millions of euros for the value-over-time chart, from 2005 to 2022 by default."""
    return market.value_timeline(
        read_source(spark, source_dir, "player_valuations"), after, before
    )


def timeline_sample(
    spark: SparkSession, source_dir: str, points_per_year: int = POINTS_PER_YEAR
) -> DataFrame:
    """Return a deterministic sample of the timeline that is small enough to plot, with sampling weights."""
    points = valuation_timeline(spark, source_dir).filter("value_millions IS NOT NULL")
    return sample_per_group(
        points.selectExpr("bigint(year(valued_on)) AS year", "*"),
        ["year"],
        points_per_year,
    )


def valuation_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count timeline valuations by month and one-million-euro bin, so billions of points can be plotted."""
    return market.monthly_value_histogram(
        read_source(spark, source_dir, "player_valuations")
    )


def high_value_valuations(
    spark: SparkSession, source_dir: str, threshold: float = market.HIGH_VALUE
) -> DataFrame:
    """Return the valuations from 2005 to 2022 above ``threshold`` (40 million euros by default)."""
    return market.high_values(
        read_source(spark, source_dir, "player_valuations"), threshold
    )


def approx_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate market value quantiles for each year."""
    return market.yearly_quantiles(read_source(spark, source_dir, "player_valuations"))


def approx_valued_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the approximate distinct count of valued players per league and year, with totals."""
    return market.player_coverage(read_source(spark, source_dir, "player_valuations"))


def league_value_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate player values by league and year, with year-over-year growth."""
    return market.league_trend(read_source(spark, source_dir, "player_valuations"))


def distinct_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct positions in the player profiles, including null."""
    return _distinct_positions(read_source(spark, source_dir, "players"))


def top_valued_player(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the full player profile with the highest snapshot value, breaking ties by lowest ``player_id``."""
    return _top_valued_player(read_source(spark, source_dir, "players"))


def preview_rows(
    spark: SparkSession, source_dir: str, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``count`` rows of the feature table in key order."""
    return top_n_rows(read_panel(spark, source_dir), KEY, count)


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute pairwise correlations of the feature table's numeric columns to guide feature selection."""
    return pairwise_correlations(read_panel(spark, source_dir))


def value_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute mean and exact median value by position and age, showing the curve that a linear age term misses."""
    value_stats = mean_and_median(
        read_panel(spark, source_dir), ["position", "age"], LABEL, KEY
    )
    return value_stats.toDF(
        "position", "age", "player_years", "mean_value", "median_value"
    )


def table_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report row and column counts at each stage from the raw tables to the training and test sets."""
    raw_sources = read_stored_sources(spark, source_dir)
    return _stage_shapes(raw_sources, build_panel(apply_declared_schemas(raw_sources)))


def exploration_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write nine exploration tables from one snapshot of the sources, and return the row count of each."""
    raw_sources = read_stored_sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    sources = apply_declared_schemas(raw_sources)

    def publish_and_count(**tables: DataFrame) -> list[DataFrame]:
        outputs.publish(**tables)
        return [
            outputs.read(name).selectExpr(
                f"'{name}' AS output_name", "count(*) AS row_count"
            )
            for name in tables
        ]

    def publish_from_sources() -> list[DataFrame]:
        return publish_and_count(
            valuation_timeline=market.value_timeline(sources.player_valuations),
            high_value_valuations=market.high_values(sources.player_valuations),
            distinct_positions=_distinct_positions(sources.players),
            top_valued_player=_top_valued_player(sources.players),
        )

    def publish_from_totals(totals: DataFrame) -> list[DataFrame]:
        return publish_and_count(
            yearly_mean_value=totals.filter(HAS_VALUATIONS).selectExpr(
                *KEY, f"{MEAN_VALUE} AS {LABEL}"
            ),
            yearly_stat_totals=totals.filter(HAS_APPEARANCES).select(*KEY, *STATS),
        )

    def publish_from_panel(totals: DataFrame) -> list[DataFrame]:
        panel = materialize(build_feature_rows(totals, sources.players, sources.clubs))
        return publish_and_count(
            preview_rows=top_n_rows(panel, KEY, PREVIEW_ROWS),
            correlation_matrix=pairwise_correlations(panel),
            table_shapes=_stage_shapes(raw_sources, panel),
        )

    def publish_from_facts() -> list[DataFrame]:
        """Aggregate the fact tables once and publish the five tables derived from the result."""
        totals = materialize(
            yearly_totals(sources.appearances, sources.player_valuations)
        )
        return list(
            chain.from_iterable(
                run_concurrently(
                    spark,
                    [
                        lambda: publish_from_panel(totals),
                        lambda: publish_from_totals(totals),
                    ],
                )
            )
        )

    return union_by_name(
        chain.from_iterable(
            run_concurrently(spark, [publish_from_facts, publish_from_sources])
        )
    )


def _distinct_positions(players: DataFrame) -> DataFrame:
    return players.select("position").distinct()


def _top_valued_player(players: DataFrame) -> DataFrame:
    return (
        without_nan(players)
        .filter(isnotnull(LABEL))
        .orderBy(desc(LABEL), "player_id")
        .limit(1)
    )


def _stage_shapes(raw_sources: Sources, panel: DataFrame) -> DataFrame:
    """Return the shape of each stage, counting the four derived stages in one pass over the feature table."""
    counts = panel.select(
        when(is_complete(), assign_split()).alias("split")
    ).selectExpr(
        "count(*) AS features",
        "count(split) AS matrix",
        f"count_if({IS_TRAIN}) AS train",
        f"count_if({IS_TEST}) AS test",
    )
    stack_expr = f"""stack(4, 'player_year_features', features, {len(PANEL_COLUMNS)}L,
                          'training_matrix', matrix, {len(FEATURES)}L,
                          'train', train, {len(FEATURES)}L,
                          'test', test, {len(FEATURES)}L) AS (stage, row_count, column_count)"""
    return union_by_name(
        [
            *(shape(table, name) for name, table in raw_sources._asdict().items()),
            counts.selectExpr(stack_expr),
        ]
    )
