"""Deduplication rules for fact records that have been loaded more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from squadworth.layout import LABEL
from squadworth.operators.columns import without_nan
from squadworth.operators.ranking import deduplicate_mostly_unique, greatest_per_key
from squadworth.schemas import APPEARANCES, LOADED_AT, VALUATIONS

APPEARANCE_KEY = ("appearance_id",)
VALUATION_KEY = ("player_id", "datetime")

# Keep the latest load. The other columns are only deterministic tie-breakers for versions loaded together.
APPEARANCE_PRECEDENCE = tuple(dict.fromkeys((LOADED_AT, *APPEARANCES)))
VALUATION_PRECEDENCE = tuple(dict.fromkeys((LOADED_AT, LABEL, *VALUATIONS)))


def current_appearances(appearances: DataFrame) -> DataFrame:
    """Return the latest loaded row per appearance, breaking ties on the other columns in descending order."""
    return greatest_per_key(appearances, APPEARANCE_KEY, APPEARANCE_PRECEDENCE)


def current_of_stored_appearances(appearances: DataFrame) -> DataFrame:
    """Deduplicate like ``current_appearances``, for input that is cheaper to rescan than to shuffle."""
    return deduplicate_mostly_unique(appearances, APPEARANCE_KEY, APPEARANCE_PRECEDENCE)


def deduplicate_valuations(valuations: DataFrame) -> DataFrame:
    """Return the latest loaded row per non-null player ID and date string, breaking ties by highest value."""
    valid_rows = without_nan(valuations).dropna(subset=VALUATION_KEY)
    return greatest_per_key(valid_rows, VALUATION_KEY, VALUATION_PRECEDENCE)
