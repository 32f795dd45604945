"""Tests for data leakage prevention and scaling options in ``Study``."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from squadworth.models.study import Study
from squadworth.operators.splits import with_folds, with_split
from squadworth.runtime import create_local_df
from tests.compare import collect_sorted_rows


@pytest.fixture
def four_rows(spark):
    rows = [("train", 1, 0.0), ("train", 3, 0.0), ("test", 3, 0.0), ("test", 5, 0.0)]
    return create_local_df(spark, rows, "split string, x int, y double")


@pytest.fixture
def unsplit(spark):
    samples = np.random.default_rng(4).normal(size=(600, 3)) @ [
        [1, 0, 2],
        [0, 1, 0.1],
        [0, 0, 3],
    ]
    return create_local_df(
        spark,
        ((i, *row) for i, row in enumerate(samples)),
        "id bigint, a double, b double, y double",
    )


def study_with_shifted_labels(df, condition):
    split_df = with_folds(with_split(df, ["id"]), ["id"])
    return Study(
        split_df.withColumn("y", expr(f"if({condition}, y + 1000 * b, y)")),
        ["a", "b"],
        "y",
        components=1,
    )


@pytest.mark.parametrize(
    "scale_test_by, expected", [("own", [(-1,), (1,)]), ("train", [(1,), (3,)])]
)
def test_scales_test_split_with_own_or_training_statistics(
    four_rows, scale_test_by, expected
):
    scaled_df = Study(four_rows, ["x"], "y", scale_test_by=scale_test_by).scaled_rows(
        []
    )
    assert collect_sorted_rows(scaled_df.filter("split = 'test'"), "x") == expected


def test_unknown_scaling_option_raises(four_rows):
    with pytest.raises(ValueError, match="scale_test_by"):
        Study(four_rows, ["x"], "y", scale_test_by="all")


def test_holdout_labels_do_not_leak_into_cross_validation(unsplit):
    baseline, shifted = (
        study_with_shifted_labels(unsplit, condition).fold_errors()
        for condition in ("false", "split = 'test'")
    )
    np.testing.assert_allclose(
        list(shifted.values()), list(baseline.values()), rtol=1e-10
    )


def test_outer_fold_labels_do_not_leak_into_nested_tuning(unsplit):
    def get_tuning_results(study, fold):
        fits = (study.nested_lassos[fold], study.nested_ridges[fold])
        return [(tuned.alpha, tuned.tuning_mse, *tuned.model.weights) for tuned in fits]

    baseline, shifted = (
        study_with_shifted_labels(unsplit, condition)
        for condition in ("false", "fold = 3")
    )
    np.testing.assert_allclose(
        get_tuning_results(shifted, 3), get_tuning_results(baseline, 3), rtol=1e-10
    )
    assert not np.allclose(
        get_tuning_results(shifted, 4), get_tuning_results(baseline, 4)
    )


def test_distributed_fold_errors_match_local(unsplit, monkeypatch):
    study = study_with_shifted_labels(unsplit, "false")

    def compute_errors():
        return np.append(
            list(study.fold_errors().values()), list(study.component_errors().values())
        )

    local_errors = compute_errors()
    monkeypatch.setattr("squadworth.models.study.FEW_FEATURES", 0)
    np.testing.assert_allclose(compute_errors(), local_errors, rtol=1e-10)


def test_split_respects_seed_and_test_share(unsplit):
    def get_test_ids(**options):
        return set(
            collect_sorted_rows(
                with_split(unsplit, ["id"], **options).filter("split = 'test'"), "id"
            )
        )

    assert get_test_ids(seed=1) != get_test_ids()
    assert get_test_ids() < get_test_ids(test_share=0.5)
    assert len(get_test_ids(test_share=0.5)) == pytest.approx(300, abs=40)
