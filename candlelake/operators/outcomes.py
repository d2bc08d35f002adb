"""Evaluate trading signal outcomes against subsequent cleaned intraday ticks.

A range join of each signal to every tick in its lifetime would explode the row count for a heavily traded
symbol. Here the cost per signal is constant or logarithmic in the symbol's tick count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from candlelake.operators.skew import salted_lookup_join
from candlelake.operators.tick_series import TickSeries
from candlelake.workspace import materialize, write_and_reload

_SEARCH_KEYS = ["symbol", "signal_time", "expires_at", "floor", "ceiling"]


def filter_actionable_signals(signals: DataFrame) -> DataFrame:
    """Keep BUY and SELL signals with a non-null symbol, signal time and expiry."""
    directional = signals.filter("signal_type IN ('BUY', 'SELL')")
    return directional.dropna(subset=["symbol", "signal_time", "expires_at"])


def compute_strategy_outcomes(
    signals: DataFrame, ticks: DataFrame, series: TickSeries
) -> DataFrame:
    """Compute win rate and mean return per strategy and direction, exiting at the price as of expiry."""
    priced = filter_actionable_signals(signals).filter(
        "strategy_name IS NOT NULL AND market_price > 0"
    )
    dedup_keys = [
        "symbol",
        "expires_at",
        "signal_time",
        "strategy_name",
        "signal_type",
        "market_price",
    ]
    deduped = priced.groupBy(*dedup_keys).agg(count("*").alias("copies"))
    expiries = deduped.groupBy("symbol", col("expires_at").alias(series.time)).agg(
        count("*").alias("n_rows")
    )
    prices = ticks.select("symbol", series.time, "close_price")
    # Ticks have a null `n_rows` and nulls sort first, so a tick exactly at expiry is included.
    timeline = prices.unionByName(expiries, allowMissingColumns=True)
    tick = when(
        col("n_rows").isNull(), struct(col(series.time).alias("time"), "close_price")
    )
    exits = series.with_previous(timeline, "value", tick, tiebreak=["n_rows"]).filter(
        "n_rows IS NOT NULL"
    )
    exits = exits.selectExpr(
        f"struct(symbol, {series.time} AS expires_at) AS key", "n_rows", "value"
    )
    return_sql = (
        "(sale.close_price / market_price - 1) * if(signal_type = 'BUY', 1, -1)"
    )
    with_exits = salted_lookup_join(
        deduped,
        struct("symbol", "expires_at"),
        write_and_reload(exits, "sales"),
        "sale",
    )
    returns = with_exits.withColumn(
        "gain", expr(f"if(sale.time > signal_time, {return_sql}, null)")
    )
    totals = returns.groupBy("strategy_name", "signal_type").agg(
        expr("sum(copies) AS signals"),
        expr("sum(if(gain IS NOT NULL, copies, 0)) AS evaluated"),
        expr("sum(if(gain > 0, copies, 0)) AS wins"),
        expr("sum(gain * copies) AS gains"),
    )
    rates = {
        "win_rate": try_divide("wins", "evaluated"),
        "mean_return": try_divide("gains", "evaluated"),
    }
    return totals.withColumns(rates).drop("gains")


def find_exit_triggers(
    signals: DataFrame, ticks: DataFrame, series: TickSeries, fan_out: int = 64
) -> DataFrame:
    """Find the first tick in each actionable signal's lifetime at or beyond its stop loss or take profit."""
    queries = filter_actionable_signals(signals).selectExpr(
        "*",
        "coalesce(if(signal_type = 'BUY', stop_loss, take_profit), double('-inf')) AS floor",
        "coalesce(if(signal_type = 'BUY', take_profit, stop_loss), double('inf')) AS ceiling",
    )
    hits = _find_first_crossings(
        queries.select(*_SEARCH_KEYS).distinct(),
        _build_price_tree(ticks, series, fan_out),
    )
    stopped_out = "if(signal_type = 'BUY', hit_price <= floor, hit_price >= ceiling)"
    outcome = f"CASE WHEN hit_time IS NULL THEN 'NONE' WHEN {stopped_out} THEN 'STOP_LOSS' ELSE 'TAKE_PROFIT' END"
    return queries.join(hits, _SEARCH_KEYS, "left").selectExpr(
        "signal_id",
        "symbol",
        "signal_time",
        "signal_type",
        f"{outcome} AS outcome",
        "hit_time",
        "hit_price",
    )


def _build_price_tree(
    ticks: DataFrame, series: TickSeries, fan_out: int
) -> list[DataFrame]:
    """Build a min/max tree over each symbol's ticks and return its levels from root (node 0) to leaves.

    Each node holds up to `fan_out` children, each with its time range and price range.
    """

    def build_parent_level(node_bounds: DataFrame) -> DataFrame:
        child = struct("node", "first_time", "last_time", "low", "high")
        grouped = node_bounds.groupBy(
            "symbol", expr(f"node div {fan_out}").alias("parent")
        )
        return grouped.agg(sort_array(collect_list(child))).toDF(
            "symbol", "node", "children"
        )

    prices = ticks.select("symbol", series.time, "close_price")
    tick_bounds = series.with_running_totals(prices, {"position": lit(1)}).selectExpr(
        "symbol",
        "position - 1 AS node",
        f"{series.time} AS first_time",
        f"{series.time} AS last_time",
        "close_price AS low",
        "close_price AS high",
    )
    levels = [materialize(build_parent_level(tick_bounds))]
    max_node_id = levels[0].agg(F.max("node")).first()[0]
    while max_node_id:
        node_bounds = levels[0].selectExpr(
            "symbol",
            "node",
            "array_min(children.first_time) AS first_time",
            "array_max(children.last_time) AS last_time",
            "array_min(children.low) AS low",
            "array_max(children.high) AS high",
        )
        levels.insert(0, materialize(build_parent_level(node_bounds)))
        max_node_id //= fan_out
    return levels


def _find_first_crossings(queries: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Traverse the tree to find each query's `hit_time` and `hit_price`.

    Two candidate children per node are enough. The first child that overlaps the lifetime and crosses a
    threshold may cross it before the lifetime starts. The second starts within the lifetime, so if neither
    contains a hit there is none.
    """
    is_candidate = (
        "child -> child.last_time > signal_time AND child.first_time <= expires_at "
        "AND (child.low <= floor OR child.high >= ceiling)"
    )
    frontier = queries.withColumn("node", lit(0).cast("long"))
    for level in levels:
        # The join is skewed near the root, where all queries for a hot symbol share the same few nodes.
        frontier = materialize(frontier.select(*_SEARCH_KEYS, "node"))
        visited = (
            frontier.groupBy("symbol", "node")
            .agg(count("*").alias("n_rows"))
            .join(level, ["symbol", "node"])
        )
        visited = visited.selectExpr(
            "struct(symbol, node) AS key", "n_rows", "children AS value"
        )
        expanded = salted_lookup_join(
            frontier,
            struct("symbol", "node"),
            write_and_reload(visited, "nodes"),
            "children",
            "inner",
        )
        frontier = expanded.selectExpr(
            *_SEARCH_KEYS, f"inline(slice(filter(children, {is_candidate}), 1, 2))"
        )
    return frontier.groupBy(*_SEARCH_KEYS).agg(
        F.min("first_time").alias("hit_time"),
        min_by("low", "first_time").alias("hit_price"),
    )
