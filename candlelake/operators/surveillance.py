"""Detect price band breaches, price and volume anomalies, and missing trading days."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    expr,
    isnotnull,
    last,
    sequence,
    size,
    weekday,
)

from candlelake import market
from candlelake.functions.prices import differs_by_more_than
from candlelake.functions.rolling import DAILY
from candlelake.workspace import broadcast_if_small


def with_price_band(
    points: DataFrame,
    daily_prices: DataFrame,
    percent: float = market.PRICE_BAND_PERCENT,
) -> DataFrame:
    """Add the symbol's last positive close before each point's date and flag points outside its price band.

    `reference_date`, `reference_close` and `breaks_price_band` are null when no such close exists.
    The lookup runs once per symbol and day rather than once per point.
    """
    dated_df = points.withColumn("_day", col("data_timestamp").cast("date"))
    symbol_days_df = dated_df.select("symbol", "_day").dropna().distinct()
    closes_df = daily_prices.filter("close_price > 0").selectExpr(
        "symbol",
        "trade_date AS _day",
        "struct(trade_date AS reference_date, double(close_price) AS reference_close) AS bar",
    )
    # Sort each lookup row before the same day's bar so it only picks up earlier closes.
    as_of_window = Window.partitionBy("symbol").orderBy("_day", isnotnull("bar"))
    last_bar = last("bar", True).over(
        as_of_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline_df = symbol_days_df.unionByName(
        closes_df, allowMissingColumns=True
    ).withColumn("last_bar", last_bar)
    reference_df = broadcast_if_small(
        timeline_df.filter("bar IS NULL").select("symbol", "_day", "last_bar.*")
    )
    close = col("close_price")
    is_breach = (close > 0) & differs_by_more_than(
        close, col("reference_close"), percent
    )
    return (
        dated_df.join(reference_df, ["symbol", "_day"], "left")
        .drop("_day")
        .withColumn("breaks_price_band", is_breach)
    )


def price_limit_breaches(points: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Return one row per point outside the daily price band, with the direction and size of its move."""
    breaches = with_price_band(points, daily_prices).filter("breaks_price_band")
    return breaches.selectExpr(
        "point_id",
        "symbol",
        "data_timestamp",
        "close_price",
        "reference_date",
        "reference_close",
        "if(close_price > reference_close, 'UP', 'DOWN') AS direction",
        "close_price / reference_close - 1 AS move",
    ).distinct()


def detect_anomalies(
    bars: DataFrame,
    max_move_percent: float = 15,
    min_volume: int = 100,
    spike_multiple: float = 10,
    period: int = 20,
) -> DataFrame:
    """Find price jumps, low volume and volume spikes relative to the trailing average in cleaned daily bars."""
    baseline_df = bars.selectExpr(
        "*",
        f"{DAILY.lag('close_price')} AS previous_close",
        f"sum(double(volume)) {DAILY.before(period)} AS earlier_volume",
        f"count(*) {DAILY.before(period)} AS earlier_bars",
    )
    is_price_jump = differs_by_more_than(
        col("close_price"), col("previous_close"), max_move_percent
    )
    volume_spike_sql = f"earlier_volume > 0 AND double(volume) * earlier_bars > {spike_multiple} * earlier_volume"
    flagged_df = baseline_df.select(
        "symbol",
        "trade_date",
        "volume",
        expr("close_price / previous_close - 1 AS move"),
        expr("try_divide(earlier_volume, earlier_bars) AS usual_volume"),
        is_price_jump.alias("price_jump"),
        (col("volume") < min_volume).alias("thin_volume"),
        expr(volume_spike_sql).alias("volume_spike"),
    )
    return flagged_df.fillna(False).filter("price_jump OR thin_volume OR volume_spike")


def find_calendar_gaps(
    daily_prices: DataFrame, holidays: Sequence[date] = market.HOLIDAYS
) -> DataFrame:
    """Return trading days missing between a symbol's rows, with the previous close for forward-filling."""
    gaps_df = daily_prices.selectExpr(
        "symbol",
        "trade_date AS previous_date",
        "close_price AS previous_close",
        f"lead(trade_date) {DAILY.over()} AS next_date",
    ).filter("datediff(next_date, previous_date) > 1")
    gap_dates = sequence(date_add("previous_date", 1), date_sub("next_date", 1))
    trading_days = F.filter(
        gap_dates, lambda day: (weekday(day) < 5) & ~day.isin(*holidays)
    )
    return gaps_df.withColumn("gap", trading_days).select(
        "symbol",
        explode("gap").alias("missing_date"),
        "previous_date",
        "previous_close",
        size("gap").cast("long").alias("gap_length"),
    )
