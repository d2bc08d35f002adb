"""Streaming jobs that generate trading signals and value portfolios from market ticks."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from candlelake import market
from candlelake.operators import encoding, risk, strategies
from candlelake.operators import messages as topics
from candlelake.sources.tables import with_key_bucket
from candlelake.sources.topics import OUTGOING_SCHEMA
from candlelake.streaming import sinks
from candlelake.streaming.aggregates import MergeableAggregate, WindowedAggregate
from candlelake.streaming.runtime import StreamJob, StreamSettings
from candlelake.streaming.tables import StreamTable
from candlelake.workspace import broadcast_if_small, materialize

CROSSOVER_STRATEGY = "ema_crossover"
OUTBOX = "topics/strategy_signals"
LIVE_BREACHES = "risk/live_breaches"

_PORTFOLIO_KEY = ["portfolio_id", "key_bucket"]
_SIGNAL_KEY = ["symbol", "event_time", "action"]


def start_strategy_engine(messages: DataFrame, settings: StreamSettings) -> StreamJob:
    """Maintain a feature table of minute bars with crossover indicators, and publish each BUY and SELL signal once.

    Signals are written to the `OUTBOX` table as each live bar closes, or at the end when processing a backlog.
    """
    outbox = StreamTable(
        messages.sparkSession, settings.path(OUTBOX), OUTGOING_SCHEMA, ("topic",)
    )

    def publish_signals(bars: DataFrame, batch_id: int) -> None:
        signals = bars.filter("action != 'HOLD'").withColumnRenamed(
            "window_start", "event_time"
        )
        if not settings.lateness:
            # Resuming a completed backlog re-emits its earlier bars, so skip signals that were already published.
            published = topics.parse_messages(
                outbox.read(), [market.SIGNAL_TOPIC], "action string"
            )
            signals = signals.join(
                published.select("symbol", "event_time", "data.action"),
                _SIGNAL_KEY,
                "left_anti",
            )
        if batch_id > outbox.last_batch():
            outbox.append(
                encoding.signal_messages(_build_signal_records(signals)), batch_id
            )

    minute_bars = WindowedAggregate(
        _extract_close_prices(messages), ["symbol"], "1 minute", _last_close_exprs()
    )
    evaluator = sinks.WindowEvaluator(
        strategies.crossovers,
        strategies.CROSSOVER_LOOKBACK,
        announce=publish_signals,
        outlets=[outbox],
    )
    return sinks.evaluate_windows(
        minute_bars, evaluator, "features/crossover", settings
    )


def start_portfolio_pnl(
    messages: DataFrame,
    positions: DataFrame,
    limits: DataFrame,
    listings: DataFrame,
    trading_day: date,
    settings: StreamSettings,
    buckets: int = 16,
) -> StreamJob:
    """Continuously mark to market each portfolio's latest holdings before `trading_day`, never dropping late ticks.

    The output table has one row per portfolio, and `LIVE_BREACHES` holds the current limit breaches. Both are
    partitioned by portfolio into `buckets` buckets. A symbol-to-portfolio index identifies the portfolios affected by
    a batch: only those are revalued, and only their buckets are read and written. Valuations are recomputed from
    lots rather than accumulated from deltas, so rounding errors cannot build up and distort limit checks.

    The first run persists the holdings under the root path. Use a new root to change holdings, limits or buckets.
    """
    holdings = risk.get_latest_lots(
        positions.filter(col("position_date") < trading_day)
    )
    holdings = with_key_bucket(holdings, "portfolio_id", buckets)
    lots = sinks.get_stream_table(holdings, "state/lots", settings, "key_bucket")
    with_symbol_bucket = partial(
        with_key_bucket, key="symbol", buckets=buckets, name="symbol_bucket"
    )
    symbol_index = with_symbol_bucket(
        holdings.select("symbol", *_PORTFOLIO_KEY).distinct()
    )
    holders = sinks.get_stream_table(
        symbol_index, "state/holders", settings, "symbol_bucket"
    )
    if not holders.exists():
        lots.replace_all(lots.gathered(holdings))
        holders.replace_all(holders.gathered(symbol_index))
    latest_quotes = MergeableAggregate(
        _extract_close_prices(messages), ["symbol"], _last_close_exprs()
    )
    prices = sinks.get_aggregate_table(latest_quotes, "state/marks", settings)

    def mark_lots(lots_df: DataFrame, marks: DataFrame) -> DataFrame:
        return risk.mark_to_market(
            lots_df, marks.select("symbol", "close_price", "last_tick.event_time")
        )

    def find_breaches(marked_lots: DataFrame) -> DataFrame:
        return risk.limit_breaches(marked_lots, limits, listings, by=["key_bucket"])

    def compute_valuations(marked_lots: DataFrame, breaches_df: DataFrame) -> DataFrame:
        return with_key_bucket(
            risk.compute_live_valuations(marked_lots, breaches_df),
            "portfolio_id",
            buckets,
        )

    unpriced_lots = mark_lots(lots.read(), prices.read_folders([]))
    breaches = sinks.get_stream_table(
        find_breaches(unpriced_lots), LIVE_BREACHES, settings, "key_bucket"
    )
    valuations = sinks.get_stream_table(
        compute_valuations(unpriced_lots, breaches.read()),
        "risk/portfolio_pnl",
        settings,
        "key_bucket",
    )

    def value_all_portfolios() -> None:
        marked_lots = mark_lots(lots.read(), broadcast_if_small(prices.read()))
        breaches.replace_all(breaches.gathered(find_breaches(marked_lots)))
        valuations.replace_all(
            valuations.gathered(compute_valuations(marked_lots, breaches.read()))
        )

    def revalue_affected_portfolios(ticks: DataFrame) -> None:
        marks = broadcast_if_small(prices.read())
        price_updates = ticks.join(marks, ["symbol", "last_tick"], "left_semi")
        affected_holders = holders.read_alongside(with_symbol_bucket(ticks)).join(
            price_updates, "symbol", "left_semi"
        )
        affected_portfolios = broadcast_if_small(
            affected_holders.select(*_PORTFOLIO_KEY).distinct()
        )
        if not (partitions := lots.partitions_of(affected_portfolios)):
            return

        def replace_affected_rows(table: StreamTable, updated_rows: DataFrame) -> None:
            unaffected_rows = table.read_partitions(partitions).join(
                affected_portfolios, _PORTFOLIO_KEY, "left_anti"
            )
            table.replace_partitions(
                table.gathered(unaffected_rows.unionByName(updated_rows)), partitions
            )

        marked_lots = mark_lots(
            lots.read_partitions(partitions).join(
                affected_portfolios, _PORTFOLIO_KEY, "left_semi"
            ),
            marks,
        )
        replace_affected_rows(breaches, find_breaches(marked_lots))
        replace_affected_rows(
            valuations,
            compute_valuations(marked_lots, breaches.read_partitions(partitions)),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        prices.fold(ticks := materialize(latest_quotes.combine(batch)), batch_id)
        if valuations.exists():
            revalue_affected_portfolios(ticks)
        else:
            value_all_portfolios()

    job = sinks.for_each_batch(
        latest_quotes.parts, [valuations, breaches, prices], settings, process_batch
    )
    return replace(
        job, conclude=lambda: None if valuations.exists() else value_all_portfolios()
    )


def _extract_close_prices(messages: DataFrame) -> DataFrame:
    ordering_key = struct(*topics.MARKET_ORDER).alias("last_tick")
    return topics.parse_timestamped_ticks(messages).select(
        "symbol", "event_time", "close_price", ordering_key
    )


def _last_close_exprs() -> dict[str, Column]:
    return {
        "close_price": max_by("close_price", "last_tick"),
        "last_tick": F.max("last_tick"),
    }


def _build_signal_records(signals: DataFrame) -> DataFrame:
    """Build signal records. Confidence rises with the RSI for a BUY and falls with it for a SELL."""
    return signals.selectExpr(
        f"concat_ws('/', '{CROSSOVER_STRATEGY}', symbol, event_time) AS signal_id",
        "symbol",
        "event_time AS signal_time",
        f"'{CROSSOVER_STRATEGY}' AS strategy_name",
        "action AS signal_type",
        "if(action = 'BUY', rsi_14, 100 - rsi_14) / 100 AS confidence",
        "close_price AS market_price",
        "to_json(struct(ema_12, ema_26, rsi_14)) AS signal_features",
    )
