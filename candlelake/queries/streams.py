"""Queries that run a streaming job over the full stored backlog and return its output table."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from candlelake.operators.message_reports import compute_success_rates
from candlelake.schemas import BAR_VALUES
from candlelake.sources.landing import load, load_stream
from candlelake.streaming import consumers, layers, monitors, trading
from candlelake.streaming.runtime import StreamJob, StreamSettings
from candlelake.workspace import new_temp_path

_MESSAGE_COLUMNS = ("kafka_partition", "kafka_offset", "symbol", "event_time")


def stream_ticks_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid ticks from the tick topic."""
    ticks = _run(spark, data_dir, layers.start_ticks)
    return ticks.select(
        *_MESSAGE_COLUMNS, "source", "sequence_id", *BAR_VALUES, "ingestion_time"
    )


def stream_minute_bars(
    spark: SparkSession,
    data_dir: str,
    window_durations: Sequence[str] = ("1 minute", "5 minutes"),
) -> DataFrame:
    """Build one table of bars and per-bar indicators for each window duration and return their union."""
    messages = load_stream(spark, data_dir, "market_messages")
    settings = _create_stream_settings(spark)
    bars = reduce(
        DataFrame.union,
        [
            job.finish()
            for job in layers.start_bar_rollups(messages, settings, window_durations)
        ],
    )
    return bars.select(
        "timeframe",
        "symbol",
        "window_start",
        *BAR_VALUES,
        "tick_count",
        "source",
        "price_change",
        "price_change_pct",
        "high_low_spread",
        "high_low_spread_pct",
        "typical_price",
        "vwap",
    )


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into daily bars per symbol."""
    return _run(spark, data_dir, layers.start_daily_summary).selectExpr(
        "symbol", "trading_date", *BAR_VALUES, "tick_count", "source AS primary_source"
    )


def stream_upsert_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ticks by symbol and event time, so resends and corrections overwrite earlier records."""
    ticks = _run(spark, data_dir, layers.start_corrected_ticks)
    return ticks.select(
        "symbol", "event_time", "source", "close_price", "volume", "value", "reports"
    )


def stream_socket_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse SSI socket frames into typed ticks for listed symbols."""
    frames = load_stream(spark, data_dir, "feed_payloads")
    listings = load(spark, data_dir, "listings")
    ticks = layers.start_socket_ticks(
        frames, listings, _create_stream_settings(spark)
    ).finish()
    return ticks.selectExpr(
        "payload_id", "symbol", "received_at AS tick_time", *BAR_VALUES
    )


def stream_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all messages from the signal topic into typed columns."""
    signals = _run(spark, data_dir, layers.start_signals)
    return signals.select(
        *_MESSAGE_COLUMNS,
        "strategy",
        "action",
        "confidence",
        "signal_price",
        "quantity",
    )


def stream_signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal counts and average confidence per strategy and hour."""
    return _run(spark, data_dir, layers.start_signal_summary).select(
        "strategy",
        "window_start",
        "signal_count",
        "avg_confidence",
        "buy_signals",
        "sell_signals",
        "hold_signals",
    )


def stream_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all messages from the risk topic into typed columns."""
    events = _run(spark, data_dir, layers.start_risk_events)
    return events.select(
        *_MESSAGE_COLUMNS, "source", "event_type", "severity", "details"
    )


def stream_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk events by severity and 15-minute window, with the event types and symbols involved."""
    return _run(spark, data_dir, layers.start_risk_summary).drop(
        "processing_time", "date"
    )


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route all messages, quarantine invalid ones and return per-handler and overall success rates."""
    return compute_success_rates(_run(spark, data_dir, consumers.start_routing))


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price and cumulative volume for each symbol."""
    return _run(spark, data_dir, consumers.start_latest_prices).drop("arrival")


def stream_active_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest trading signal for each symbol."""
    return _run(spark, data_dir, consumers.start_active_signals).drop("arrival")


def stream_portfolio_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each portfolio-level risk metric."""
    return _run(spark, data_dir, consumers.start_portfolio_metrics).drop("arrival")


def stream_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which a symbol's volume exceeds five times its recent average."""
    return monitors.filter_active_alerts(
        _run(spark, data_dir, monitors.start_volume_spikes)
    )


def stream_source_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which a vendor's price deviates by more than 2% from the preferred vendor's."""
    return monitors.filter_active_alerts(
        _run(spark, data_dir, monitors.start_source_mismatches)
    )


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput, failures, latency and alerts per topic and minute."""
    return _run(spark, data_dir, monitors.start_feed_monitor).select(
        "topic",
        "window_start",
        "messages",
        "failed",
        "slow",
        "avg_latency_ms",
        "max_latency_ms",
        "error_alert",
        "lag_alert",
    )


def stream_strategy_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EMAs, RSI and crossover strategy action for each minute bar."""
    bars = _run(spark, data_dir, trading.start_strategy_engine)
    return bars.select(
        "symbol", "window_start", "close_price", "ema_12", "ema_26", "rsi_14", "action"
    )


def stream_portfolio_pnl(
    spark: SparkSession, data_dir: str, trading_day: date = date(2024, 12, 31)
) -> DataFrame:
    """Compute each portfolio's value, exposure, P&L and limit breach count at the latest tick prices."""
    messages = load_stream(spark, data_dir, "market_messages")
    static_tables = (
        load(spark, data_dir, name)
        for name in ("portfolio_positions", "position_limits", "listings")
    )
    return (
        trading.start_portfolio_pnl(
            messages, *static_tables, trading_day, _create_stream_settings(spark)
        )
        .finish()
        .drop("key_bucket")
    )


def _create_stream_settings(spark: SparkSession) -> StreamSettings:
    return StreamSettings.for_backlog(new_temp_path(spark, "streams"))


def _run(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[[DataFrame, StreamSettings], StreamJob],
) -> DataFrame:
    return start_job(
        load_stream(spark, data_dir, "market_messages"), _create_stream_settings(spark)
    ).finish()
