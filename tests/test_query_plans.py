"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from squadworth import runtime
from squadworth.models.valuation import ValuationModel
from squadworth.plans import exploration, features, history, ingest, quality, scoring
from squadworth.plans.inputs import read_matrix, read_panel
from squadworth.sources.tables import read_source


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        read_panel,
        features.kfold_assign,
        history.previous_year_features,
        history.carried_forward_value,
        history.form_before_valuation,
        history.club_of_year_features,
        history.opponent_strength_features,
        history.absence_features,
        exploration.league_value_trend,
        exploration.timeline_sample,
        exploration.value_by_age,
        quality.repeated_facts,
        quality.panel_attrition,
        quality.missing_value_profile,
        ingest.read_player_files,
        scoring.undervalued_players,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, made_up_dir, plan_of, job
):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop|SinglePartition",
        plan_of(job(spark, made_up_dir)),
    )


def test_feature_build_shuffles_facts_once_after_partial_aggregation(
    spark, made_up_dir, plan_of
):
    plan = plan_of(read_panel(spark, made_up_dir))
    assert len(re.findall(r"\bExchange ", plan)) == 1
    assert re.search(r"Exchange hashpartitioning\(player_id.*\n.*partial_sum", plan)


def test_feature_build_prunes_unused_columns(spark, made_up_dir, plan_of):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(read_panel(spark, made_up_dir))
    )
    assert sorted(len(schema.split(",")) for schema in read_schemas) == [3, 3, 7, 9]


@pytest.mark.usefixtures("many_partitions")
def test_feature_build_does_not_force_broadcast(spark, made_up_dir, plan_of):
    assert "Broadcast" not in plan_of(read_panel(spark, made_up_dir))


def test_year_and_value_filters_are_pushed_down(spark, made_up_dir, plan_of):
    filters = re.search(
        r"PushedFilters: \[(.*)\]",
        plan_of(exploration.high_value_valuations(spark, made_up_dir)),
    )[1]
    assert "GreaterThan(market_value_in_eur,4.0E7)" in filters
    assert (
        "GreaterThanOrEqual(datetime,2005-01-01)" in filters
        and "LessThanOrEqual(datetime,2022-12-31)" in filters
    )


@pytest.mark.parametrize(
    "job", [scoring.undervalued_players, exploration.timeline_sample]
)
def test_window_group_limit_applies_before_shuffle(spark, made_up_dir, plan_of, job):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        plan_of(job(spark, made_up_dir)),
    )


def test_timeline_sample_has_one_full_shuffle(spark, made_up_dir, plan_of):
    shuffles = re.findall(
        r"\bExchange .*\n.*", plan_of(exploration.timeline_sample(spark, made_up_dir))
    )
    bounded_shuffle_pattern = (
        r"WindowGroupLimit.*Partial|HashAggregate\(keys=\[year#\w+\],"
    )
    assert (
        len(
            [
                shuffle
                for shuffle in shuffles
                if not re.search(bounded_shuffle_pattern, shuffle)
            ]
        )
        == 1
    )


def test_scoring_does_not_shuffle(spark, made_up_dir, plan_of):
    model = ValuationModel.train(read_matrix(spark, made_up_dir))
    assert not re.search(
        "Exchange|Python",
        plan_of(model.score(read_source(spark, made_up_dir, "new_players"))),
    )


@pytest.fixture
def shuffle_sizes(plan_of, monkeypatch, many_partitions):
    """Target 100 rows per task and return a function listing the partition counts of a plan's player_id shuffles."""
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 100)
    player_shuffle_pattern = r"Exchange hashpartitioning\(player_id.*, (\d+)\), [A-Z_]+"
    return lambda df: [
        int(count) for count in re.findall(player_shuffle_pattern, plan_of(df))
    ]


def test_opponent_strength_partitions_scale_with_appearances(
    spark, made_up_dir, shuffle_sizes
):
    min_partitions = read_source(spark, made_up_dir, "appearances").count() / 100
    assert (
        min(shuffle_sizes(history.opponent_strength_features(spark, made_up_dir)))
        >= min_partitions
        > 8
    )


def test_history_feature_join_partitions_scale_with_appearances(
    spark, made_up_dir, shuffle_sizes, monkeypatch
):
    sizes, study_cls = [], history.Study
    monkeypatch.setattr(
        history,
        "Study",
        lambda df, names: sizes.extend(shuffle_sizes(df)) or study_cls(df, names),
    )
    history.history_feature_gain(spark, made_up_dir)
    assert sizes[0] >= read_source(spark, made_up_dir, "appearances").count() / 100 > 8


def test_club_spells_partitions_scale_with_fact_rows(spark, made_up_dir, shuffle_sizes):
    min_partitions = (
        sum(
            read_source(spark, made_up_dir, name).count()
            for name in ("appearances", "player_valuations")
        )
        / 100
    )
    assert (
        min(shuffle_sizes(history.club_spells(spark, made_up_dir)))
        >= min_partitions
        > 8
    )
