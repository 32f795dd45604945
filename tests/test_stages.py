"""Tests for the ``pyspark.ml`` stages, compared with MLlib where it has an equivalent and with NumPy otherwise."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from squadworth.models.stages import (
    ExactRegression,
    IndicatorEncoder,
    PopulationScaler,
    PrincipalComponents,
)
from squadworth.runtime import create_local_df
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_sorted_rows

INPUTS = ["a", "b", "c"]
RNG = np.random.default_rng(11)
X = RNG.normal(size=(200, 3)) @ RNG.normal(size=(3, 3)) + [5, 2020, 0]
Y = X @ [3, -2, 0.01] + RNG.normal(size=200)


@pytest.fixture
def rows(spark):
    values = ((i, *row) for i, row in enumerate(np.column_stack([X, Y]).tolist()))
    return create_local_df(
        spark, values, "id bigint, a double, b double, c double, label double"
    )


@pytest.mark.parametrize(
    "penalty, alpha, mllib",
    [
        ("none", 0.0, {}),
        ("lasso", 0.5, {"regParam": 0.5, "elasticNetParam": 1.0}),
        ("ridge", 40.0, {"regParam": 40.0 * Y.std() / len(Y)}),
    ],
)
def test_regression_matches_mllib_on_full_rank_design(rows, penalty, alpha, mllib):
    mllib_regression = LinearRegression(
        standardization=False, tol=1e-14, maxIter=1000, **mllib
    )
    expected = Pipeline(
        stages=[
            VectorAssembler(inputCols=INPUTS, outputCol="features"),
            mllib_regression,
        ]
    ).fit(rows)
    actual = ExactRegression(inputCols=INPUTS, penalty=penalty, alpha=alpha).fit(rows)
    assert_same_rows(
        *(
            model.transform(rows).select("id", "prediction")
            for model in (actual, expected)
        ),
        atol=1e-5,
    )


def test_saved_pca_regression_applies_training_statistics_to_new_rows(rows, tmp_path):
    stages = [
        PopulationScaler(inputCols=INPUTS),
        PrincipalComponents(inputCols=INPUTS, k=2),
        ExactRegression(inputCols=["pc_1", "pc_2"], predictionCol="value"),
    ]
    Pipeline(stages=stages).fit(rows.filter("id < 150")).save(str(tmp_path / "model"))
    predictions_df = PipelineModel.load(str(tmp_path / "model")).transform(rows)

    scaled = brute.standardize(X, X[:150])
    scores = scaled @ np.linalg.svd(scaled[:150]).Vh[:2].T
    expected = brute.predict(brute.least_squares(scores[:150], Y[:150]), scores)
    assert_same_rows(predictions_df.select("id", "value"), enumerate(expected))


def test_scaler_uses_population_standard_deviation(spark):
    df = create_local_df(spark, [(1, 5), (3, 5)], "varying int, constant int")
    assert collect_sorted_rows(
        PopulationScaler(inputCols=df.columns).fit(df).transform(df)
    ) == [(-1, 0), (1, 0)]


def test_encoder_keeps_all_levels_sorted_and_encodes_unseen_as_zeros(spark):
    def create_foot_df(*values):
        return create_local_df(spark, enumerate(values), "id int, foot string")

    encoder = IndicatorEncoder(inputCols=["foot"], namedColumns=True).fit(
        create_foot_df("Right", "Right", "Left", None)
    )
    encoded_df = encoder.transform(create_foot_df("Left", "Both", None))
    assert encoded_df.columns == ["id", "indicator_slots", "foot_left", "foot_right"]
    assert collect_sorted_rows(encoded_df) == [
        (0, [1], 1, 0),
        (1, [], 0, 0),
        (2, [], 0, 0),
    ]
    mixed_case_df = (
        IndicatorEncoder(inputCols=["foot"], namedColumns=True)
        .fit(create_foot_df("Left", "left"))
        .transform(create_foot_df("left"))
    )
    assert collect_sorted_rows(mixed_case_df, "foot_left", "foot_left#2") == [(0, 1)]


def test_saved_encoder_preserves_high_cardinality_levels(spark, tmp_path):
    agents_df = spark.range(5000).selectExpr(
        "id", "format_string('agent %04d', id) AS agent"
    )
    Pipeline(stages=[IndicatorEncoder(inputCols=["agent"])]).fit(agents_df).save(
        str(tmp_path / "model")
    )
    assert collect_sorted_rows(
        PipelineModel.load(str(tmp_path / "model")).transform(agents_df)
    ) == [(n, [n + 1]) for n in range(5000)]


@pytest.fixture(scope="module")
def many_levels(spark):
    """Return a DataFrame, fitted encoder, dense matrix and labels for 150 agents, each in one of five countries."""
    rng = np.random.default_rng(5)
    agents = np.append(np.arange(150), rng.zipf(1.3, 750) % 150)
    ages = rng.normal(25, 4, 900)
    labels = 3 * ages + 40 * rng.normal(size=150)[agents] + rng.normal(size=900)
    values = (
        (i, ages[i], f"{agent:03}", f"{agent % 5}", labels[i])
        for i, agent in enumerate(agents)
    )
    df = create_local_df(
        spark, values, "id int, age double, agent string, country string, label double"
    ).coalesce(2)
    encoder = IndicatorEncoder(inputCols=["agent", "country"], outputCol="slots").fit(
        df
    )
    return (
        df,
        encoder,
        np.column_stack([ages, np.eye(150)[agents], np.eye(5)[agents % 5]]),
        labels,
    )


@pytest.mark.parametrize("penalty", ["none", "ridge", "lasso"])
def test_pipeline_fits_weight_for_every_level(many_levels, penalty):
    df, encoder, x, y = many_levels
    regression = ExactRegression(
        inputCols=["slots", "age"], penalty=penalty, alpha=1e-4
    )
    model = Pipeline(stages=[encoder, regression]).fit(df)
    coefficients = np.append(
        *(model.stages[-1].getOrDefault(name) for name in ("intercept", "weights"))
    )
    assert np.count_nonzero(coefficients[102:152]) > 45
    if penalty == "lasso":
        brute.assert_lasso_optimal(coefficients, x, y, 1e-4, tolerance=1e-8)
    else:
        expected = (
            brute.ridge(x, y, 1e-4) if penalty == "ridge" else brute.least_squares(x, y)
        )
        np.testing.assert_allclose(
            brute.predict(coefficients, x), brute.predict(expected, x), atol=1e-5
        )
    assert_same_rows(
        model.transform(df).select("id", "prediction"),
        enumerate(brute.predict(coefficients, x)),
    )


def test_sparse_features_are_scaled_and_projected_like_dense_columns(
    many_levels, tmp_path
):
    df, encoder, x, y = many_levels
    input_cols = ["age", "slots"]
    component_cols = ["pc_1", "pc_2", "pc_3", "pc_4"]
    stages = [
        PopulationScaler(inputCols=input_cols),
        PrincipalComponents(inputCols=input_cols, k=4),
    ]
    Pipeline(stages=[encoder, *stages, ExactRegression(inputCols=component_cols)]).fit(
        df
    ).save(str(tmp_path / "model"))
    dense_scores = (
        brute.standardize(x)
        @ np.linalg.svd(brute.standardize(x), full_matrices=False).Vh[:4].T
    )
    predictions_df = (
        PipelineModel.load(str(tmp_path / "model"))
        .transform(df)
        .select("id", "prediction")
    )
    assert_same_rows(
        predictions_df,
        enumerate(brute.predict(brute.least_squares(dense_scores, y), dense_scores)),
        atol=1e-4,
    )
