"""Back-adjustment of historical prices for dividends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, desc, expr, last, lit, product

from candlelake.schemas import PRICES


def adjust_for_dividends(daily_prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Return dividend-adjusted prices and volume for every bar with a positive close."""
    bars = daily_prices.filter("close_price > 0").selectExpr(
        "symbol",
        "trade_date",
        *(f"double({name}) AS {name}" for name in PRICES),
        "volume",
    )
    return with_dividend_factors(bars, dividends).selectExpr(
        "symbol",
        "trade_date",
        *(
            f"{name} * price_factor AS adj_{name.removesuffix('_price')}"
            for name in PRICES
        ),
        "volume * volume_factor AS adj_volume",
    )


def with_dividend_factors(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """Add `price_factor` and `volume_factor` to rows with one `close_price` per `symbol` and `trade_date`.

    A dividend scales prices before its ex-date by `(1 - cash / prior close) / (1 + share ratio)` and volumes by
    `1 + share ratio`. Negative amounts and cash dividends at or above the prior close are treated as 0.
    Events are unioned with the bars and sorted per symbol to avoid a range join.
    """
    events = dividends.selectExpr(
        "symbol",
        "ex_date AS trade_date",
        "false AS is_bar",
        "greatest(cash_dividend, 0) AS cash",
        "1 + greatest(share_dividend, 0) AS dilution",
    )
    # An event sorts before the bar on its ex-date, because that bar already trades ex-dividend.
    symbol_window = Window.partitionBy("symbol").rowsBetween(
        Window.unboundedPreceding, 0
    )
    past_window = symbol_window.orderBy("trade_date", "is_bar")
    future_window = symbol_window.orderBy(desc("trade_date"), desc("is_bar"))
    factor = expr("if(cash < prior_close, 1 - cash / prior_close, 1) / dilution")
    timeline = (
        bars.withColumn("is_bar", lit(True))
        .unionByName(events, allowMissingColumns=True)
        .withColumn("prior_close", last("close_price", True).over(past_window))
        .withColumns(
            {
                "price_factor": coalesce(product(factor).over(future_window), lit(1)),
                "volume_factor": coalesce(
                    product("dilution").over(future_window), lit(1)
                ),
            }
        )
    )
    return timeline.filter("is_bar").select(
        *bars.columns, "price_factor", "volume_factor"
    )
