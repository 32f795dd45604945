"""Brute-force NumPy reference models, refitted from scratch on row-level data."""

import hashlib
from functools import cached_property

import numpy as np

from squadworth.layout import ATTRIBUTES, FEATURES, LABEL, LEAGUE
from squadworth.plans.features_sql import TRAINING_MATRIX
from tests.compare import run_sql

LINEAR = "Linear Regression"
LASSO = "Lasso Regression"
RIDGE = "Ridge Regression"
PCR = "PCR (27 components)"


def draw(*parts):
    return int(
        hashlib.md5("|".join(map(str, (42, *parts))).encode()).hexdigest()[:8], 16
    )


def standardize(x, reference=None):
    reference = x if reference is None else reference
    has_variance = np.ptp(reference, axis=0) > 0
    return (
        (x - reference.mean(axis=0))
        / np.where(has_variance, reference.std(axis=0), 1)
        * has_variance
    )


def with_intercept(x, y, weights):
    return np.append(y.mean() - x.mean(axis=0) @ weights, weights)


def predict(model, x):
    return model[0] + x @ model[1:]


def rmse(model, x, y):
    return np.sqrt(np.mean((predict(model, x) - y) ** 2))


def r2(model, x, y):
    return 1 - rmse(model, x, y) ** 2 / y.var()


def least_squares(x, y):
    centred = (x - x.mean(axis=0)) * (np.ptp(x, axis=0) > 0)
    return with_intercept(x, y, np.linalg.lstsq(centred, y - y.mean(), rcond=1e-5)[0])


def ridge(x, y, alpha):
    centred = x - x.mean(axis=0)
    return with_intercept(
        x,
        y,
        np.linalg.solve(
            centred.T @ centred + alpha * np.eye(x.shape[1]), centred.T @ y
        ),
    )


def leave_one_out_mse(x, y, alpha):
    """Compute the ridge leave-one-out MSE by re-solving the normal equations with each row held out."""
    design = np.column_stack([np.ones(len(x)), x])
    gram = design.T @ design + np.diag([0, *[alpha] * x.shape[1]])
    errors = []
    for batch_indices in np.array_split(np.arange(len(x)), 1 + len(x) // 2000):
        rows = design[batch_indices]
        xty = design.T @ y - rows * y[batch_indices, None]
        models = np.linalg.solve(
            gram - rows[:, :, None] * rows[:, None, :], xty[..., None]
        )[..., 0]
        errors.append((rows * models).sum(axis=1) - y[batch_indices])
    return np.mean(np.concatenate(errors) ** 2)


def tuned_ridge(x, y):
    errors = {alpha: leave_one_out_mse(x, y, alpha) for alpha in (10.0, 1.0, 0.1)}
    alpha = min(errors, key=errors.get)
    return ridge(x, y, alpha), alpha, errors[alpha]


def alpha_grid(x, y):
    return (
        abs((x - x.mean(axis=0)).T @ (y - y.mean())).max()
        / len(x)
        * 1000 ** (-np.arange(100) / 99)
    )


def lasso_path(x, y, alphas):
    """Fit the lasso path by coordinate descent, vectorized over ``alphas``."""
    centred = x - x.mean(axis=0)
    gram = centred.T @ centred / len(x)
    xty = centred.T @ y / len(x)
    weights = np.zeros((x.shape[1], len(alphas)))
    alphas = np.asarray(alphas)
    nonconstant_indices = np.flatnonzero(np.ptp(x, axis=0))
    while True:
        prev_weights = weights.copy()
        for j in nonconstant_indices:
            rho = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = np.sign(rho) * np.maximum(abs(rho) - alphas, 0) / gram[j, j]
        if abs(weights - prev_weights).max() <= 1e-10 * abs(xty).max():
            return [with_intercept(x, y, column) for column in weights.T]


def lasso_curve(x, y, inner_fold_ids):
    alphas = alpha_grid(x, y)
    errors = [
        [
            rmse(model, x[val_mask], y[val_mask]) ** 2
            for model in lasso_path(x[~val_mask], y[~val_mask], alphas)
        ]
        for val_mask in (inner_fold_ids == fold_id for fold_id in range(5))
    ]
    return alphas, np.mean(errors, axis=0)


def tuned_lasso(x, y, inner_fold_ids):
    alphas, errors = lasso_curve(x, y, inner_fold_ids)
    alpha = alphas[errors.argmin()]
    return lasso_path(x, y, [alpha])[0], alpha


def huber_loss(model, x, y, threshold):
    abs_errors = abs(predict(model, x) - y)
    return np.where(
        abs_errors <= threshold,
        abs_errors**2 / 2,
        threshold * (abs_errors - threshold / 2),
    ).mean()


def huber(x, y, threshold):
    """Fit a Huber regression by iteratively reweighted least squares (IRLS)."""
    design = np.column_stack([np.ones(len(y)), x])
    model = least_squares(x, y)
    for _ in range(1000):
        sqrt_weights = np.sqrt(
            threshold / np.maximum(abs(design @ model - y), threshold)
        )
        model = np.linalg.lstsq(
            design * sqrt_weights[:, None], y * sqrt_weights, rcond=1e-12
        )[0]
    return model


def assert_lasso_optimal(model, x, y, alpha, tolerance):
    """Assert the KKT conditions, which are necessary and sufficient for a lasso optimum."""
    residuals = y - predict(model, x)
    neg_gradient = (x - x.mean(axis=0)).T @ residuals / len(x)
    weights = model[1:]
    violations = np.where(
        weights == 0,
        np.maximum(abs(neg_gradient) - alpha, 0),
        abs(neg_gradient - alpha * np.sign(weights)),
    )
    assert abs(residuals.mean()) <= tolerance * (y.std() + abs(y.mean()))
    assert (violations <= tolerance * y.std() * x.std(axis=0) + 1e-12).all()


class Matrix:
    """A source directory's training matrix; ``x`` and ``y`` are the train split's standardized features and its labels."""

    def __init__(self, source_dir):
        sql = f"SELECT m.*, position, {LEAGUE} AS league FROM ({TRAINING_MATRIX}) m JOIN players USING (player_id)"
        self.rows = (
            run_sql(source_dir, sql)
            .to_pandas()
            .sort_values(["player_id", "year"], ignore_index=True)
        )
        self.keys = list(zip(self.rows.player_id, self.rows.year))
        self.features, self.labels = (
            self.rows[list(FEATURES)].to_numpy(float),
            self.rows[LABEL].to_numpy(),
        )
        self.is_test = np.array([draw("split", *key) < 2**30 for key in self.keys])
        self.train, self.test = self.rows[~self.is_test], self.rows[self.is_test]
        self.x, self.y = (
            standardize(self.features[~self.is_test]),
            self.labels[~self.is_test],
        )
        self.test_x, self.test_y = (
            standardize(self.features[self.is_test]),
            self.labels[self.is_test],
        )
        self.inner = np.array([draw("inner", *key) % 5 for key in self.keys])[
            ~self.is_test
        ]
        fold_ids = np.array([draw("fold", *key) % 10 for key in self.keys])[
            ~self.is_test
        ]
        self.folds = [fold_ids == fold_id for fold_id in range(10)]

    @cached_property
    def components(self):
        """PCA explained variances and sign-normalized axes as columns, with zero-variance components zeroed out."""
        _, singular_values, axes = np.linalg.svd(
            self.x - self.x.mean(axis=0), full_matrices=False
        )
        variances = singular_values**2 / (len(self.x) - 1)
        variances[variances < 1e-10 * variances[0]] = 0
        return variances, np.array(
            [axis * np.sign(axis[abs(axis).argmax()]) for axis in axes]
        ).T * (variances > 0)

    def scores(self, x, count=27):
        return x @ self.components[1][:, :count]

    @cached_property
    def lasso(self):
        return tuned_lasso(self.x, self.y, self.inner)

    @cached_property
    def ridge(self):
        return tuned_ridge(self.x, self.y)

    @cached_property
    def models(self):
        pcr = least_squares(self.scores(self.x), self.y)
        pcr = np.append(pcr[0], self.components[1][:, :27] @ pcr[1:])
        return {
            LINEAR: least_squares(self.x, self.y),
            LASSO: self.lasso[0],
            RIDGE: self.ridge[0],
            PCR: pcr,
        }

    def least_squares_errors(self, x):
        return [
            rmse(
                least_squares(x[~val_mask], self.y[~val_mask]),
                x[val_mask],
                self.y[val_mask],
            )
            for val_mask in self.folds
        ]

    def error_with(self, attributes):
        feature_indices = [
            FEATURES.index(feature)
            for name in attributes
            for feature in ATTRIBUTES[name]
        ]
        return np.mean(self.least_squares_errors(self.x[:, feature_indices]))

    @cached_property
    def curve(self):
        return {
            k: np.mean(self.least_squares_errors(self.scores(self.x, k)))
            for k in range(1, 31)
        }

    @cached_property
    def nested_lassos(self):
        return [
            tuned_lasso(self.x[~val_mask], self.y[~val_mask], self.inner[~val_mask])
            for val_mask in self.folds
        ]

    @cached_property
    def nested_ridges(self):
        return [
            tuned_ridge(self.x[~val_mask], self.y[~val_mask]) for val_mask in self.folds
        ]

    @cached_property
    def fold_errors(self):
        nested_cv_errors = {
            name: [
                rmse(fit[0], self.x[val_mask], self.y[val_mask])
                for fit, val_mask in zip(fits, self.folds)
            ]
            for name, fits in ((LASSO, self.nested_lassos), (RIDGE, self.nested_ridges))
        }
        inputs = {LINEAR: self.x, PCR: self.scores(self.x)}
        return {
            name: self.least_squares_errors(x) for name, x in inputs.items()
        } | nested_cv_errors
