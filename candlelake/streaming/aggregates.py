"""Aggregations used by the streaming jobs. Each also works on a batch DataFrame."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    expr,
    flatten,
    isnotnull,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
    window,
)

from candlelake import market
from candlelake.functions import times
from candlelake.functions.prices import typical_price
from candlelake.operators.messages import ARRIVAL_ORDER, MARKET_ORDER
from candlelake.schemas import PRICES

# Delivery latency thresholds for slow messages and lag alerts, and the failure rate threshold for error alerts.
SLOW_THRESHOLD_MS = 5_000
LAG_ALERT_MS = 10_000
ERROR_ALERT_PERCENT = 5


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that can be computed incrementally, because `merge` can be reapplied to its own output.

    Attributes:
        parts: Partial aggregates, one row per message, with the `keys` and a column for each aggregate.
        derived: Additional columns computed from the aggregates.
    """

    parts: DataFrame
    keys: Sequence[str]
    merge: Mapping[str, Column]
    derived: Mapping[str, Column] = field(default_factory=dict)

    def combine(self, df: DataFrame) -> DataFrame:
        """Merge partial aggregates or previous results into one row per key."""
        return (
            df.groupBy(*self.keys)
            .agg(*_alias_aggregates(self.merge))
            .withColumns(dict(self.derived))
        )


@dataclass(frozen=True)
class WindowedAggregate:
    """A `MergeableAggregate` over clock-aligned tumbling windows of `length`, identified by `window_start`.

    Rows with a null `time_column` are ignored.
    """

    parts: DataFrame
    keys: Sequence[str]
    length: str
    merge: Mapping[str, Column]
    derived: Mapping[str, Column] = field(default_factory=dict)
    time_column: str = "event_time"

    def summary(self) -> MergeableAggregate:
        """Return a `MergeableAggregate` with `window_start` and `date` added to the grouping keys."""
        windowed_df = self._timed().withColumn("window", window("instant", self.length))
        return MergeableAggregate(
            _flatten_window(windowed_df),
            [*self.keys, "window_start", "date"],
            self.merge,
            self.derived,
        )

    def closed(self, watermark_delay: str | None) -> DataFrame:
        """Run Spark's native window aggregation. A stream emits each window once the watermark passes its end."""
        df = (
            self._timed().withWatermark("instant", watermark_delay)
            if watermark_delay
            else self._timed()
        )
        windows = df.groupBy(*self.keys, window("instant", self.length)).agg(
            *_alias_aggregates(self.merge)
        )
        return (
            _flatten_window(windows)
            .select(*self.keys, "window_start", "date", *self.merge)
            .withColumns(dict(self.derived))
        )

    def _timed(self) -> DataFrame:
        timestamped_df = self.parts.filter(isnotnull(self.time_column))
        return timestamped_df.withColumn("instant", times.to_instant(self.time_column))


def to_single_tick_bars(ticks: DataFrame) -> DataFrame:
    """Convert each tick to a bar with all OHLC prices set to its close, as input for `bar_merge_exprs`."""
    sort_key = struct(*MARKET_ORDER)
    return ticks.select(
        "symbol",
        "event_time",
        *(col("close_price").alias(name) for name in PRICES),
        "volume",
        "value",
        lit(1).cast("long").alias("tick_count"),
        "source",
        sort_key.alias("first_tick"),
        sort_key.alias("last_tick"),
    )


def bar_merge_exprs() -> dict[str, Column]:
    """Return the aggregate expressions that merge bars into a longer bar, taking `source` from the first tick."""
    return {
        "open_price": min_by("open_price", "first_tick"),
        "high_price": F.max("high_price"),
        "low_price": F.min("low_price"),
        "close_price": max_by("close_price", "last_tick"),
        **{name: F.sum(name) for name in ("volume", "value", "tick_count")},
        "source": min_by("source", "first_tick"),
        "first_tick": F.min("first_tick"),
        "last_tick": F.max("last_tick"),
    }


def aggregate_tick_bars(ticks: DataFrame, length: str) -> WindowedAggregate:
    """Aggregate ticks into bars of `length`, such as "5 minutes", with the metrics from `bar_metric_exprs`."""
    derived = bar_metric_exprs() | {"timeframe": lit(length)}
    return WindowedAggregate(
        to_single_tick_bars(ticks), ["symbol"], length, bar_merge_exprs(), derived
    )


def bar_metric_exprs() -> dict[str, Column]:
    """Return expressions for change and range (absolute and percent), typical price, VWAP and processing time."""
    return {
        "price_change": expr("close_price - open_price"),
        "price_change_pct": expr("(close_price - open_price) / open_price * 100"),
        "high_low_spread": expr("high_price - low_price"),
        "high_low_spread_pct": expr("(high_price - low_price) / low_price * 100"),
        "typical_price": typical_price(),
        "vwap": expr("if(volume > 0, value / volume, close_price)"),
        "processing_time": times.now(),
    }


def signal_summary(signals: DataFrame, length: str = "1 hour") -> WindowedAggregate:
    """Aggregate signals by strategy and window: total count, mean confidence and count per action."""
    sum_exprs = {
        "signal_count": "1L",
        **{
            f"{action.lower()}_signals": f"bigint(action <=> '{action}')"
            for action in market.SIGNAL_TYPES
        },
        "rated_signals": "bigint(confidence IS NOT NULL)",
        "total_confidence": "confidence",
    }
    partials = signals.selectExpr(
        "strategy",
        "event_time",
        *(f"{sql} AS {name}" for name, sql in sum_exprs.items()),
    )
    derived = {
        "avg_confidence": try_divide("total_confidence", "rated_signals"),
        "processing_time": times.now(),
    }
    return WindowedAggregate(
        partials,
        ["strategy"],
        length,
        {name: F.sum(name) for name in sum_exprs},
        derived,
    )


def risk_summary(events: DataFrame, length: str = "15 minutes") -> WindowedAggregate:
    """Aggregate risk events by severity and window: event count and sorted distinct event types and symbols."""
    set_columns = {"event_types": "event_type", "affected_symbols": "symbol"}
    array_exprs = (
        f"array_compact(array({column})) AS {name}"
        for name, column in set_columns.items()
    )
    partials = events.selectExpr(
        "severity", "event_time", "1L AS event_count", *array_exprs
    )
    union_exprs = {
        name: sort_array(array_distinct(flatten(collect_set(name))))
        for name in set_columns
    }
    merge_exprs = {"event_count": F.sum("event_count"), **union_exprs}
    return WindowedAggregate(
        partials, ["severity"], length, merge_exprs, {"processing_time": times.now()}
    )


def feed_health(parsed_df: DataFrame) -> WindowedAggregate:
    """Aggregate throughput, failures, delivery latency and alert flags by topic and minute of arrival."""
    latency_ms = when(
        col("is_sound"),
        (times.to_micros("kafka_timestamp") - times.to_micros("event_time")) / 1000,
    )
    sum_exprs = {
        "messages": "1L",
        "failed": "bigint(NOT is_sound)",
        "slow": f"bigint((max_latency_ms > {SLOW_THRESHOLD_MS}) IS TRUE)",
        "total_latency_ms": "max_latency_ms",
    }
    partials = parsed_df.withColumn("max_latency_ms", latency_ms).selectExpr(
        "topic",
        "kafka_timestamp",
        "max_latency_ms",
        *(f"{sql} AS {name}" for name, sql in sum_exprs.items()),
    )
    merge_exprs = {name: F.sum(name) for name in sum_exprs} | {
        "max_latency_ms": F.max("max_latency_ms")
    }
    derived = {
        "avg_latency_ms": expr("try_divide(total_latency_ms, messages - failed)"),
        "error_alert": expr(f"failed * 100 > messages * {ERROR_ALERT_PERCENT}"),
        "lag_alert": expr(f"(max_latency_ms > {LAG_ALERT_MS}) IS TRUE"),
    }
    return WindowedAggregate(
        partials,
        ["topic"],
        "1 minute",
        merge_exprs,
        derived,
        time_column="kafka_timestamp",
    )


def aggregate_latest_by_arrival(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], **totals: str
) -> MergeableAggregate:
    """Aggregate by `keys`, taking `columns` from the last message to arrive and summing the `totals` expressions."""
    sum_exprs = (f"{sql} AS {name}" for name, sql in totals.items())
    partials = df.selectExpr(
        *keys, *columns, *sum_exprs, f"struct({', '.join(ARRIVAL_ORDER)}) AS arrival"
    )
    merge_exprs = {name: max_by(name, "arrival") for name in columns} | {
        name: F.sum(name) for name in totals
    }
    return MergeableAggregate(
        partials, keys, merge_exprs | {"arrival": F.max("arrival")}
    )


def _flatten_window(windowed_df: DataFrame) -> DataFrame:
    start = times.from_instant("window.start")
    return windowed_df.withColumns(
        {"window_start": start, "date": start.cast("date")}
    ).drop("window", "instant")


def _alias_aggregates(aggregates: Mapping[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]
