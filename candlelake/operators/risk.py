"""Portfolio limit checks, value at risk and P&L attribution. Each row of `positions` is one lot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_sub,
    expr,
    inline,
    lit,
    sort_array,
    stddev_samp,
    trunc,
)

from candlelake import market
from candlelake.operators.cross_section import compute_daily_returns
from candlelake.operators.ordering import max_subquery
from candlelake.operators.packing import with_packed_series
from candlelake.operators.quantiles import compute_exact_quantiles
from candlelake.operators.silver import with_listing_attributes
from candlelake.workspace import broadcast_if_small, materialize

# Each severity level, with the multiple of the limit's threshold that a breach must exceed to reach it.
_SEVERITY_THRESHOLDS = (("CRITICAL", 2), ("HIGH", 1.5), ("MEDIUM", 1.25))


def get_latest_lots(positions: DataFrame) -> DataFrame:
    """Return the lots on each portfolio's latest position date."""
    latest_dates = positions.groupBy("portfolio_id").agg(
        F.max("position_date").alias("position_date")
    )
    return positions.join(
        broadcast_if_small(latest_dates), ["portfolio_id", "position_date"], "left_semi"
    )


def get_latest_holdings(positions: DataFrame) -> DataFrame:
    """Return each portfolio's net market value (`worth`) per symbol and `capital` on its latest date (`as_of`)."""
    return (
        get_latest_lots(positions)
        .groupBy("portfolio_id", col("position_date").alias("as_of"), "symbol")
        .agg(
            expr("coalesce(sum(quantity * market_price), 0) AS worth"),
            F.max("capital").alias("capital"),
        )
    )


def mark_to_market(lots: DataFrame, last_ticks: DataFrame) -> DataFrame:
    """Reprice each lot at its symbol's last tick, if that tick is dated after the position date (`is_live`).

    `market_price` becomes the tick's `close_price`, and `daily_pnl` the P&L relative to the previous price.
    """
    priced = lots.join(last_ticks, "symbol", "left")
    priced = priced.withColumn(
        "is_live", expr("(date(event_time) > position_date) IS TRUE")
    )
    mark_price = expr("if(is_live, close_price, market_price)")
    pnl = col("quantity") * (mark_price - col("market_price"))
    return priced.withColumns({"market_price": mark_price, "daily_pnl": pnl}).select(
        *lots.columns, "is_live"
    )


def compute_live_valuations(marked_lots: DataFrame, breaches: DataFrame) -> DataFrame:
    """Aggregate the output of `mark_to_market` by portfolio and add each portfolio's breach count."""
    metric_exprs = {
        "market_value": "quantity * market_price",
        "gross_exposure": "abs(quantity) * market_price",
        "live_pnl": "daily_pnl",
    }
    totals = marked_lots.groupBy(
        "portfolio_id", col("position_date").alias("as_of")
    ).agg(
        count("*").alias("lots"),
        count_if("is_live").alias("live_lots"),
        *(
            expr(f"coalesce(sum({sql}), 0) AS {name}")
            for name, sql in metric_exprs.items()
        ),
    )
    breach_counts = breaches.groupBy("portfolio_id").agg(count("*").alias("breaches"))
    return totals.join(breach_counts, "portfolio_id", "left").fillna(0, ["breaches"])


def with_limits(lots: DataFrame, limits: DataFrame, how: str = "inner") -> DataFrame:
    """Join each lot to its applicable active limits. The join key `selector` holds a limit's symbol and strategy."""
    active_limits = limits.filter("is_active").withColumn(
        "selector", array("symbol", "strategy_name")
    )
    # Explode each lot into the four selectors it can match, turning the wildcard match into an equi-join.
    selectors = ", ".join(
        f"array({a}, {b})"
        for a in ("symbol", "null")
        for b in ("strategy_name", "null")
    )
    exploded_lots = lots.selectExpr(
        "*", f"explode(array_distinct(array({selectors}))) AS selector"
    )
    return exploded_lots.join(
        active_limits.drop("symbol", "strategy_name"), "selector", how
    )


def limit_breaches(
    positions: DataFrame, limits: DataFrame, listings: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Find breaches of each active limit per portfolio, day and scope (symbol, sector or portfolio).

    A limit applies to lots that match its symbol and strategy, with null as a wildcard. Its threshold is the
    lesser of its fixed amount and its percentage of capital. `by` lists additional grouping columns; each group
    is checked separately.
    """
    scope_sql = (
        "CASE position_type WHEN 'SYMBOL' THEN symbol WHEN 'SECTOR' THEN sector "
        f"ELSE '{market.PORTFOLIO_SYMBOL}' END AS scope"
    )
    usage_sql = "if(limit_type = 'MAX_LOSS', -daily_pnl, abs(quantity) * market_price)"
    # Multiplying by whole basis points keeps the product exact, so comparisons at the threshold are exact too.
    pct_threshold_sql = "max(capital) * double(max(limit_percentage) * 100) / 10000"
    limit_usage = (
        with_limits(with_listing_attributes(positions, listings), limits)
        .groupBy(
            "limit_id",
            "portfolio_id",
            "position_date",
            expr(scope_sql),
            "limit_type",
            *by,
        )
        .agg(
            expr(f"coalesce(sum({usage_sql}), 0) AS current_value"),
            expr(
                f"least(double(max(limit_value)), {pct_threshold_sql}) AS threshold_value"
            ),
        )
    )
    breaches = limit_usage.filter("current_value > threshold_value")
    return breaches.withColumn(
        "breach_magnitude", expr("current_value - threshold_value")
    )


def to_breach_events(breaches: DataFrame, limits: DataFrame) -> DataFrame:
    """Convert breaches to unresolved risk events, timestamped at market close, for ingestion or publishing."""
    severity_cases = " ".join(
        f"WHEN current_value > {m} * threshold_value THEN '{name}'"
        for name, m in _SEVERITY_THRESHOLDS
    )
    limit_attributes = limits.select(
        "limit_id", "position_type", "symbol", "strategy_name"
    )
    return breaches.join(limit_attributes, "limit_id").selectExpr(
        "concat_ws('/', 'limit', limit_id, portfolio_id, position_date, scope) AS event_id",
        f"position_date || ' {market.AFTERNOON_SESSION[1]}' AS event_time",
        "if(limit_type = 'MAX_LOSS', 'DRAWDOWN_ALERT', 'POSITION_LIMIT_BREACH') AS event_type",
        f"CASE {severity_cases} ELSE 'LOW' END AS severity",
        "if(position_type = 'SYMBOL', scope, symbol) AS symbol",
        "string(portfolio_id) AS portfolio",
        "strategy_name AS strategy",
        "limit_type AS risk_metric",
        "current_value",
        "threshold_value",
        "breach_magnitude",
        "true AS action_required",
        "'Limit ' || limit_id || ' exceeded by ' || scope AS description",
        "false AS is_resolved",
    )


def compute_value_at_risk(positions: DataFrame, lookback_days: int = 252) -> DataFrame:
    """Compute value at risk per strategy and day within the lookback window.

    Returns the exact 5% and 1% quantiles, mean and standard deviation of lot-level P&L.
    """
    start_date = date_sub(max_subquery(positions, "position_date"), lookback_days)
    keys = ["strategy_name", "position_date"]
    quantiles = {"var_5pct": 0.05, "var_1pct": 0.01}
    summary_aggs = [
        count("daily_pnl").alias("observations"),
        avg("daily_pnl").alias("mean_pnl"),
        stddev_samp("daily_pnl").alias("volatility"),
    ]
    recent_positions = positions.filter(col("position_date") >= start_date)
    stats = compute_exact_quantiles(
        recent_positions, keys, "daily_pnl", quantiles, also=summary_aggs
    )
    return stats.select(*keys, "observations", *quantiles, "mean_pnl", "volatility")


def compute_tail_risk(
    positions: DataFrame,
    bars: DataFrame,
    max_scenarios: int = market.TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Compute each portfolio's 5% value at risk and expected shortfall by historical simulation of its latest lots."""
    calendar = bars.agg(sort_array(collect_set("trade_date"))).scalar()
    holdings = materialize(get_latest_holdings(positions))
    lookback_windows = (
        holdings.select("as_of")
        .distinct()
        .withColumn("calendar", calendar)
        .withColumn("known_days", expr("size(filter(calendar, day -> day <= as_of))"))
        .selectExpr(
            "as_of",
            f"least(known_days, {max_scenarios}) AS scenarios",
            f"coalesce(get(calendar, greatest(known_days - {max_scenarios}, 0)), as_of) AS first_day",
        )
    )
    holdings_with_lookback = holdings.join(
        broadcast_if_small(lookback_windows), "as_of"
    )
    scenario_pnl = (
        with_packed_series(holdings_with_lookback, compute_daily_returns(bars), "move")
        .select(
            "portfolio_id",
            "as_of",
            "first_day",
            "worth",
            inline(arrays_zip("days", "move")),
        )
        .filter("date_from_unix_date(days) BETWEEN first_day AND as_of")
        .groupBy("portfolio_id", "days")
        .agg(expr("sum(worth * move) AS profit"))
        .groupBy("portfolio_id")
        .agg(collect_list("profit").alias("profits"))
    )
    # Pad with zero P&L for days on which none of the portfolio's symbols has a return.
    observed_pnl = "coalesce(profits, array())"
    sorted_pnl = f"sort_array(concat({observed_pnl}, array_repeat(0D, scenarios - size({observed_pnl}))))"
    portfolios = holdings_with_lookback.select(
        "portfolio_id", "as_of", "scenarios"
    ).distinct()
    pnl_distributions = portfolios.join(
        scenario_pnl, "portfolio_id", "left"
    ).selectExpr(
        "*",
        f"{sorted_pnl} AS ranked",
        "(scenarios - 1) / 20 AS target",
        "int(ceil(scenarios / 20)) AS worst",
    )
    lower = "get(ranked, int(floor(target)))"
    upper = "get(ranked, int(ceil(target)))"
    return pnl_distributions.selectExpr(
        "portfolio_id",
        "as_of",
        "bigint(scenarios) AS scenarios",
        f"{lower} + ({upper} - {lower}) * (target % 1) AS var_5pct",
        "try_divide(aggregate(slice(ranked, 1, worst), 0D, (a, b) -> a + b), worst) AS expected_shortfall",
    )


def compute_pnl_attribution(positions: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate P&L by strategy, sector and month with all subtotals. Null marks a rolled-up dimension."""
    dimensions = ["strategy_name", "sector", "pnl_month"]
    lots = with_listing_attributes(positions, listings).withColumns(
        {
            "strategy_name": coalesce("strategy_name", lit("unknown")),
            "pnl_month": trunc("position_date", "month"),
        }
    )
    # Pre-aggregate by portfolio, because the cube expands every input row into eight grouping sets.
    portfolio_totals = lots.groupBy(*dimensions, "portfolio_id").agg(
        count("*").alias("lots"),
        expr("sum(greatest(daily_pnl, 0)) AS gross_profit"),
        expr("sum(least(daily_pnl, 0)) AS gross_loss"),
    )
    totals = portfolio_totals.cube(*dimensions).agg(
        F.sum("lots").alias("lots"),
        count_distinct("portfolio_id").alias("portfolios"),
        F.sum("gross_profit").alias("gross_profit"),
        F.sum("gross_loss").alias("gross_loss"),
    )
    return totals.selectExpr(
        "*",
        "gross_profit + gross_loss AS total_pnl",
        "try_divide(gross_profit, -gross_loss) AS profit_factor",
    )
