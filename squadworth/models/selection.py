"""Attribute and component selection based on cross-validation error."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

from squadworth.layout import ATTRIBUTES
from squadworth.models.study import Study
from squadworth.models.validation import cross_validate, make_ols_fitter

Attributes = Mapping[str, Sequence[str]]

COMPONENT_TOLERANCE = 1e-3
ATTRIBUTE_TOLERANCE = 1e-9


def select_first_within_tolerance[Choice](
    errors: Mapping[Choice, float], tolerance: float
) -> Choice:
    """Return the first candidate whose error is within the relative ``tolerance`` of the minimum."""
    threshold = min(errors.values()) * (1 + tolerance)
    return next(candidate for candidate, error in errors.items() if error <= threshold)


def cross_validate_attributes(
    study: Study, selected: Iterable[str], attributes: Attributes = ATTRIBUTES
) -> float:
    """Return the cross-validation error of least squares on the features of the ``selected`` attributes."""
    feature_indices = sorted(
        study.features.index(feature)
        for name in selected
        for feature in attributes[name]
    )
    return cross_validate(study.folds, make_ols_fitter(feature_indices))


def compute_ablation_errors(
    study: Study, attributes: Attributes = ATTRIBUTES
) -> dict[str, float]:
    """Return the cross-validation error with each attribute left out in turn."""
    return {
        name: cross_validate_attributes(study, attributes.keys() - {name}, attributes)
        for name in attributes
    }


def iter_forward_selection(
    study: Study, attributes: Attributes = ATTRIBUTES
) -> Iterator[tuple[str, float]]:
    """Yield every attribute in greedy forward selection order, with the error after adding it."""
    selected: list[str] = []
    while remaining := [name for name in attributes if name not in selected]:
        errors = {
            name: cross_validate_attributes(study, [*selected, name], attributes)
            for name in remaining
        }
        selected.append(select_first_within_tolerance(errors, ATTRIBUTE_TOLERANCE))
        yield selected[-1], errors[selected[-1]]


def select_attributes(
    study: Study, tolerance: float = COMPONENT_TOLERANCE
) -> tuple[str, ...]:
    """Return the shortest forward selection prefix whose error is within the relative ``tolerance`` of the minimum."""
    names, errors = zip(*iter_forward_selection(study))
    return select_first_within_tolerance(
        {names[:count]: error for count, error in enumerate(errors, 1)}, tolerance
    )
