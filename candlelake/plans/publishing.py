"""Publish stored rows to message topics."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub

from candlelake import market
from candlelake.operators import encoding, vendors
from candlelake.operators.ordering import max_subquery
from candlelake.plans.extraction import report_missing_symbols
from candlelake.sources.tables import Table
from candlelake.sources.topics import KafkaTopics
from candlelake.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """Counts of messages sent and rows skipped as incomplete."""

    sent: int
    unsendable: int


def publish(
    df: DataFrame, encode: Callable[[DataFrame], DataFrame], topics: Table | KafkaTopics
) -> PublishResult:
    """Encode rows as messages with a function from `operators.encoding` and publish them."""
    sent_count = topics.append(encode(df))
    result = PublishResult(sent_count, df.count() - sent_count)
    logger.info("published: %s", result)
    return result


def replay_history(
    source_bars: DataFrame,
    symbols: DataFrame,
    topics: Table | KafkaTopics,
    days: int = 30,
) -> tuple[PublishResult, DataFrame]:
    """Replay the last `days` days of bars for `symbols` as ticks. Return the result and the symbols without bars."""
    vendor_bars = source_bars.filter(col("source").isin(*market.HISTORY_FALLBACK))
    start_date = date_sub(max_subquery(vendor_bars, "trade_date"), days)
    bars = materialize(
        vendors.history(vendor_bars, symbols=symbols, first_day=start_date)
    )
    return publish(bars, encoding.replayed_messages, topics), report_missing_symbols(
        symbols, bars
    )
