"""Serialization of rows into messages with a `topic`, a `message_key` and a JSON envelope as `payload`.

The envelope carries event time rather than publish time, so replayed history falls into its original windows.
Rows missing required fields are dropped. Other missing values are serialized as JSON null in ticks and bars,
and omitted from all other message types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    struct,
    to_json,
    when,
)

from candlelake import market
from candlelake.functions.json_fields import with_json_object
from candlelake.operators.bronze import with_event_timestamp
from candlelake.operators.messages import RISK_SUMMARY_FIELDS, SIGNAL_FIELD_MAPPING
from candlelake.operators.ordering import with_global_row_number
from candlelake.schemas import BAR_VALUES, PRICES

_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def tick_messages(points: DataFrame) -> DataFrame:
    """Encode ingested points as ticks, keyed by symbol, with consecutive sequence IDs in event-time order."""
    valid_points = points.dropna(subset=["symbol", "data_timestamp", *PRICES, "volume"])
    sort_keys = ["data_timestamp", "point_id"]
    numbered = with_global_row_number(
        valid_points.select(*sort_keys, "symbol", "source", *BAR_VALUES),
        sort_keys,
        "sequence_id",
    )
    df = numbered.fillna({"source": "unknown"}).withColumnRenamed(
        "data_timestamp", "event_time"
    )
    return _wrap_in_envelope(df, market.TICK_TOPIC, "tick", struct(*BAR_VALUES))


def replayed_messages(bars: DataFrame) -> DataFrame:
    """Encode daily bars as historical ticks, with consecutive sequence IDs ordered by symbol and date."""
    sort_keys = ["symbol", "trade_date"]
    df = with_global_row_number(
        bars.select(*sort_keys, *BAR_VALUES), sort_keys, "sequence_id"
    ).withColumns({"source": lit("historical"), "event_time": col("trade_date")})
    return _wrap_in_envelope(df, market.TICK_TOPIC, "tick", struct(*BAR_VALUES))


def bar_messages(
    bars: DataFrame, timeframe: str = "1D", time_column: str = "trade_date"
) -> DataFrame:
    """Encode bars as messages keyed by symbol and timeframe."""
    df = bars.withColumns({"source": lit("aggregated"), "event_time": col(time_column)})
    data = struct(*BAR_VALUES, lit(timeframe).alias("timeframe"))
    return _wrap_in_envelope(
        df, market.BAR_TOPIC, "bar", data, key=concat("symbol", lit(f"-{timeframe}"))
    )


def index_messages(snapshots: DataFrame) -> DataFrame:
    """Encode index snapshots as messages keyed by index name. The index level is sent as `close_price`."""
    df = snapshots.withColumnsRenamed(
        {"index_name": "symbol", "received_at": "event_time"}
    )
    data = expr(
        "struct(index_level AS close_price, volume, traded_value AS value, index_change, change_percent)"
    )
    return _wrap_in_envelope(
        df.dropna(subset=["index_level", "volume"]),
        market.INDEX_TOPIC,
        "index",
        data,
        nulls=False,
    )


def signal_messages(signals: DataFrame) -> DataFrame:
    """Encode full signal records, keyed by symbol, with the strategy name as `source`."""
    df = signals.dropna(subset=["symbol", "signal_time"]).withColumns(
        {
            "source": coalesce("strategy_name", lit("strategy")),
            "event_time": col("signal_time"),
        }
    )
    # Features that parse as a JSON object are nested under `indicators`; anything else remains a string.
    df = with_json_object(df, "indicators", "signal_features", "any_key string")
    df = df.withColumn(
        "indicators", expr("if(indicators IS NULL, null, signal_features)")
    )
    df = df.withColumn(
        "signal_features", expr("if(indicators IS NULL, signal_features, null)")
    )
    data = struct(
        *(
            col(name).alias(SIGNAL_FIELD_MAPPING.get(name, name))
            for name in signals.columns
        )
    )
    return _wrap_in_envelope(
        df, market.SIGNAL_TOPIC, "signal", data, nulls=False, verbatim="indicators"
    )


def risk_messages(risk_events: DataFrame) -> DataFrame:
    """Encode full risk records, keyed by symbol, or by event type for portfolio-level events."""
    symbol = nullif("symbol", lit(""))
    has_metric = isnotnull("risk_metric") & isnotnull("current_value")
    df = (
        with_event_timestamp(risk_events)
        .dropna(subset=["event_type", "event_timestamp"])
        .withColumns(
            {
                "source": lit(market.RISK_SOURCE),
                "event_time": col("event_timestamp"),
                "details": struct(
                    *(
                        name
                        for name in risk_events.columns
                        if name not in RISK_SUMMARY_FIELDS
                    )
                ),
                "metrics": when(has_metric, create_map("risk_metric", "current_value")),
                "scope": coalesce(symbol, "event_type"),
                "symbol": coalesce(symbol, lit(market.PORTFOLIO_SYMBOL)),
            }
        )
    )
    data = struct(*RISK_SUMMARY_FIELDS, "details", "metrics")
    return _wrap_in_envelope(
        df, market.RISK_TOPIC, "risk", data, key=col("scope"), nulls=False
    )


def _wrap_in_envelope(
    df: DataFrame,
    topic: str,
    message_type: str,
    data: Column,
    key: Column | None = None,
    nulls: bool = True,
    verbatim: str | None = None,
) -> DataFrame:
    """Wrap rows in JSON envelopes, generating unique, positive, unordered IDs if there is no `sequence_id` column.

    `verbatim` names a column of validated JSON that is embedded in `data` without escaping.
    """
    has_sequence_id = "sequence_id" in df.columns
    envelope = struct(
        "source",
        "symbol",
        col("event_time").cast("timestamp_ntz").cast("string").alias("timestamp"),
        lit(message_type).alias("message_type"),
        (
            "sequence_id"
            if has_sequence_id
            else (monotonically_increasing_id() + 1).alias("sequence_id")
        ),
        data.alias("data"),
    )
    payload = to_json(
        envelope, {"ignoreNullFields": not nulls, **_JSON_TIMESTAMP_OPTIONS}
    )
    if verbatim:
        raw_json_field = concat(lit(f',"{verbatim}":'), verbatim)
        payload = concat_ws(
            "", regexp_replace(payload, r"\}\}\z", ""), raw_json_field, lit("}}")
        )
    return df.select(
        lit(topic).alias("topic"),
        (col("symbol") if key is None else key).alias("message_key"),
        payload.alias("payload"),
    )
