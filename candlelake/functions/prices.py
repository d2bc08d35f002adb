"""Row-level column expressions for prices and their data sources."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, expr, lit, when

from candlelake import market

# Decimal prices are inexact in binary, so a difference within this relative tolerance counts as on the threshold.
_THRESHOLD_EPSILON = 1e-12


def differs_by_more_than(value: Column, base: Column, percent: float) -> Column:
    """Return whether `value` differs from `base` by more than `percent` percent. A base of 0 allows no difference."""
    base = base.cast("double")
    return F.abs(value - base) > F.abs(base) * (
        percent / 100 * (1 + _THRESHOLD_EPSILON)
    )


def typical_price() -> Column:
    """Return the mean of the high, low and close prices."""
    return expr("(high_price + low_price + close_price) / 3")


def estimated_vwap() -> Column:
    """Approximate VWAP with the typical price, falling back to the close if there is no volume."""
    return when(col("volume") > 0, typical_price()).otherwise(col("close_price"))


def is_ohlc_range_invalid() -> Column:
    """Return whether open or close lies outside [low, high]; null if missing prices make the check inconclusive."""
    return expr(
        "high_price < open_price OR high_price < close_price "
        "OR low_price > open_price OR low_price > close_price"
    )


def source_rank(priority: Sequence[str]) -> Column:
    """Return the 1-based position of the row's `source` in `priority`. Unlisted sources rank last."""
    return array_position(array(*map(lit, priority), col("source")), col("source"))


def source_reliability(source: Column) -> Column:
    """Return the source's reliability score, from 0 to 1."""
    score = lit(market.OTHER_SOURCE_RELIABILITY)
    for name, reliability in market.SOURCE_RELIABILITY.items():
        score = when(source == name, reliability).otherwise(score)
    return score


def overall_quality_score(
    completeness: Column, accuracy: Column, reliability: Column
) -> Column:
    """Return the data quality score of a row or table as a weighted average of its three component scores."""
    return 0.4 * completeness + 0.4 * accuracy + 0.2 * reliability
