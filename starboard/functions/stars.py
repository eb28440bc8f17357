"""The star scale and rating-row validity checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The star scale: half stars from 0.5 to 5.0.
STAR_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def on_star_scale(rating: Column) -> Column:
    """True for a rating on the half-star scale; false for null, NaN or any other value."""
    return F.coalesce(rating.isin(STAR_VALUES), F.lit(False))


def rating_issue(rating: Column, ts_epoch: Column) -> Column:
    """The first failing check of a rating row, or null when the row is valid.

    'rating_missing' (null or NaN), then 'rating_off_scale', then
    'time_missing' (null epoch or not after 1970-01-01).
    """
    return (F.when(rating.isNull() | F.isnan(rating), F.lit("rating_missing"))
            .when(~on_star_scale(rating), F.lit("rating_off_scale"))
            .when(ts_epoch.isNull() | (ts_epoch <= 0), F.lit("time_missing")))


def is_valid_rating_row(rating: Column, ts_epoch: Column) -> Column:
    return on_star_scale(rating) & F.coalesce(ts_epoch > 0, F.lit(False))
