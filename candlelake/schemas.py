"""Schema definitions for the landing and lake tables.

Timestamps are in exchange local time, with no time zone. Non-nullable fields are required. Data files do not
enforce nullability, so `operators.conformance` does.
"""

from collections.abc import Collection

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(15, 2)
PERCENT = DecimalType(5, 2)

PRICES = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUES = (*PRICES, "volume", "value")

_BAR_FIELDS = {**dict.fromkeys(PRICES, DOUBLE), "volume": LONG, "value": DOUBLE}
_QUOTE_FIELDS = {
    "bid_price": DOUBLE,
    "ask_price": DOUBLE,
    "bid_volume": LONG,
    "ask_volume": LONG,
}
_DATE_PARTS = dict.fromkeys(("year", "month", "day"), INT)


def _build_schema(
    required: Collection[str] = (), **field_types: DataType
) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in field_types.items()
        ]
    )


def _double_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, DOUBLE)


_SIGNAL_FIELDS = dict(
    strategy_name=STRING,
    signal_type=STRING,
    **_double_fields(
        "confidence", "strength", "expected_return", "expected_risk", "suggested_weight"
    ),
    **_double_fields("max_position_size", "stop_loss", "take_profit", "market_price"),
    market_volume=LONG,
    market_regime=STRING,
    strategy_params=STRING,
    signal_features=STRING,
    is_active=BOOLEAN,
    created_at=TIME,
    expires_at=TIME,
)

_RISK_FIELDS = dict(
    event_type=STRING,
    severity=STRING,
    symbol=STRING,
    portfolio=STRING,
    strategy=STRING,
    risk_metric=STRING,
    **_double_fields("current_value", "threshold_value", "breach_magnitude"),
    action_required=BOOLEAN,
    action_taken=STRING,
    action_timestamp=TIME,
    description=STRING,
    root_cause=STRING,
    impact_assessment=STRING,
    is_resolved=BOOLEAN,
    resolution_timestamp=TIME,
    resolution_notes=STRING,
)

LANDING_SCHEMAS = {
    "listings": _build_schema(
        symbol=STRING,
        company_name=STRING,
        exchange=STRING,
        sector=STRING,
        industry=STRING,
        market_cap_category=STRING,
        is_vn30=BOOLEAN,
        foreign_ownership_limit=PERCENT,
    ),
    "daily_prices": _build_schema(
        symbol=STRING,
        trade_date=DATE,
        **dict.fromkeys(PRICES, MONEY),
        volume=LONG,
        value=DecimalType(20, 2),
        data_source=STRING,
        data_quality_score=DecimalType(3, 2),
    ),
    "market_points": _build_schema(
        point_id=LONG,
        batch_id=LONG,
        source=STRING,
        ingestion_timestamp=TIME,
        data_timestamp=TIME,
        symbol=STRING,
        exchange=STRING,
        **_BAR_FIELDS,
        **_QUOTE_FIELDS,
        is_valid=BOOLEAN,
    ),
    "market_messages": _build_schema(
        topic=STRING,
        kafka_partition=LONG,
        kafka_offset=LONG,
        kafka_timestamp=TIME,
        message_key=STRING,
        payload=STRING,
    ),
    "feed_payloads": _build_schema(
        payload_id=LONG,
        request_id=LONG,
        source=STRING,
        endpoint=STRING,
        symbol=STRING,
        received_at=TIME,
        body=STRING,
    ),
    "source_bars": _build_schema(
        bar_id=LONG, source=STRING, symbol=STRING, trade_date=DATE, **_BAR_FIELDS
    ),
    "price_commits": _build_schema(
        commit_version=LONG,
        committed_at=TIME,
        operation=STRING,
        symbol=STRING,
        trade_date=DATE,
        close_price=DOUBLE,
        volume=LONG,
        data_source=STRING,
    ),
    "trading_signals": _build_schema(
        signal_id=STRING, symbol=STRING, signal_time=TIME, **_SIGNAL_FIELDS
    ),
    "risk_events": _build_schema(event_id=STRING, event_time=STRING, **_RISK_FIELDS),
    "portfolio_positions": _build_schema(
        portfolio_id=LONG,
        position_date=DATE,
        symbol=STRING,
        strategy_name=STRING,
        quantity=LONG,
        **_double_fields("market_price", "daily_pnl", "capital"),
    ),
    "strategy_definitions": _build_schema(
        strategy_name=STRING,
        description=STRING,
        strategy_type=STRING,
        strategy_params=STRING,
        is_active=BOOLEAN,
        risk_limit=DecimalType(10, 4),
    ),
    "position_limits": _build_schema(
        limit_id=LONG,
        symbol=STRING,
        strategy_name=STRING,
        position_type=STRING,
        limit_type=STRING,
        limit_value=MONEY,
        limit_percentage=PERCENT,
        is_active=BOOLEAN,
    ),
}

BRONZE = _build_schema(
    required={
        "source",
        "ingestion_timestamp",
        "data_timestamp",
        "symbol",
        "close_price",
        *_DATE_PARTS,
    },
    source=STRING,
    ingestion_timestamp=TIME,
    data_timestamp=TIME,
    sequence_id=LONG,
    symbol=STRING,
    exchange=STRING,
    market_type=STRING,
    **_BAR_FIELDS,
    **_QUOTE_FIELDS,
    trading_session=STRING,
    is_trading_halt=BOOLEAN,
    raw_data=STRING,
    is_valid=BOOLEAN,
    validation_errors=STRING,
    **_DATE_PARTS,
)

ROW_SCORES = (
    "data_completeness_score",
    "data_accuracy_score",
    "source_reliability_score",
)

SILVER = _build_schema(
    required={
        "symbol",
        "timestamp",
        "date",
        "exchange",
        *PRICES,
        "volume",
        "adj_close",
        "is_vn30",
        *ROW_SCORES,
        "last_updated",
        "data_sources",
        *_DATE_PARTS,
    },
    symbol=STRING,
    timestamp=TIME,
    date=STRING,
    exchange=STRING,
    sector=STRING,
    industry=STRING,
    market_cap_category=STRING,
    **_BAR_FIELDS,
    **_double_fields("adj_open", "adj_high", "adj_low", "adj_close"),
    adj_volume=LONG,
    **_double_fields("price_change", "price_change_pct", "vwap"),
    trades_count=INT,
    **_double_fields(
        "avg_trade_size", "bid_ask_spread", "bid_ask_spread_pct", "turnover_ratio"
    ),
    is_vn30=BOOLEAN,
    **_double_fields(
        "foreign_ownership_pct",
        "foreign_ownership_limit_pct",
        "price_limit_up",
        "price_limit_down",
    ),
    **_double_fields(*ROW_SCORES),
    last_updated=TIME,
    data_sources=STRING,
    **_DATE_PARTS,
)

DAY_CONTEXT = _build_schema(
    first_timestamp=TIME,
    **_double_fields("previous_close", "price_factor", "volume_factor"),
    trades_count=INT,
    **_double_fields("avg_trade_size", "turnover_ratio"),
)

DAILY_BARS = _build_schema(
    symbol=STRING,
    timestamp=TIME,
    sector=STRING,
    is_vn30=BOOLEAN,
    **_BAR_FIELDS,
    **_double_fields("vwap", *ROW_SCORES),
    tick_count=LONG,
    first_timestamp=TIME,
    context=DAY_CONTEXT,
    **_DATE_PARTS,
)

RESPONSES = StructType(
    [*LANDING_SCHEMAS["feed_payloads"], *_build_schema(**_DATE_PARTS)]
)

COVARIATIONS = _build_schema(
    symbol=STRING,
    **_double_fields("realized_variance", "market_covariance", "market_variance"),
    **_DATE_PARTS,
)

GOLD_BASIS = _build_schema(
    symbol=STRING,
    timestamp=TIME,
    sector=STRING,
    is_vn30=BOOLEAN,
    **_BAR_FIELDS,
    **_double_fields("vwap", *ROW_SCORES),
    **_double_fields("market_cap", "enterprise_value", "free_float_market_cap"),
    **_DATE_PARTS,
)

GOLD = _build_schema(
    required={
        "symbol",
        "date",
        "timestamp",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "vwap",
        *_DATE_PARTS,
    },
    symbol=STRING,
    date=STRING,
    timestamp=TIME,
    **_double_fields("open", "high", "low", "close"),
    volume=LONG,
    **_double_fields("value", "vwap"),
    **_double_fields(
        "returns_1d", "returns_5d", "returns_21d", "returns_63d", "returns_252d"
    ),
    **_double_fields(
        "sma_5", "sma_10", "sma_20", "sma_50", "sma_200", "ema_12", "ema_26"
    ),
    **_double_fields(
        "macd", "macd_signal", "macd_histogram", "rsi_14", "stoch_k", "stoch_d"
    ),
    **_double_fields("bb_upper", "bb_middle", "bb_lower", "bb_width", "bb_position"),
    **_double_fields("volatility_10d", "volatility_30d", "volatility_60d", "atr_14"),
    **_double_fields(
        "volume_sma_20", "volume_ratio", "money_flow_index", "on_balance_volume"
    ),
    **_double_fields("market_cap", "enterprise_value", "free_float_market_cap"),
    **_double_fields(
        "vn_index_correlation_30d", "vn30_weight", "sector_relative_strength"
    ),
    **_double_fields("beta_60d", "beta_252d", "sharpe_ratio_60d", "max_drawdown_60d"),
    **_double_fields(
        "momentum_score_1m",
        "momentum_score_3m",
        "momentum_score_6m",
        "momentum_score_12m",
    ),
    **_double_fields("quality_score", "liquidity_score", "volatility_score"),
    **_DATE_PARTS,
)

SIGNALS = _build_schema(
    required={
        "signal_id",
        "symbol",
        "signal_time",
        "strategy_name",
        "signal_type",
        "confidence",
        "market_price",
        "is_active",
        "created_at",
    },
    signal_id=STRING,
    symbol=STRING,
    signal_time=TIME,
    **_SIGNAL_FIELDS,
    source=STRING,
    ingestion_timestamp=TIME,
    **_DATE_PARTS,
)

RISK_EVENTS = _build_schema(
    required={
        "event_id",
        "event_timestamp",
        "event_type",
        "severity",
        "risk_metric",
        "current_value",
        "threshold_value",
        "breach_magnitude",
        "action_required",
        "description",
        "is_resolved",
    },
    event_id=STRING,
    event_time=STRING,
    event_timestamp=TIME,
    **_RISK_FIELDS,
    source=STRING,
    ingestion_timestamp=TIME,
    **_DATE_PARTS,
)
