"""Market and data feed constants used as job defaults."""

from datetime import date, time

# Data vendors, most trusted first, and the fallback order for fetching price history.
VENDOR_PRIORITY = ("SSI", "VNDirect", "TCBS")
HISTORY_FALLBACK = ("VNDirect", "SSI", "TCBS")

# Price reliability score per vendor, from 0 to 1.
SOURCE_RELIABILITY = {"SSI": 1.0, "VNDirect": 1.0, "TCBS": 0.9}
OTHER_SOURCE_RELIABILITY = 0.7

# Listing rules: exchanges, ticker format and daily price band.
EXCHANGES = ("HOSE", "HNX", "UPCOM")
MAIN_EXCHANGE = "HOSE"
SECOND_EXCHANGE = "HNX"
SYMBOL_PATTERN = r"\A[A-Z]{3,4}\z"
PRICE_BAND_PERCENT = 7

# Trading sessions in exchange time, with inclusive bounds. The closing auction ends the afternoon session.
TIME_ZONE = "Asia/Ho_Chi_Minh"
MORNING_SESSION = (time(9, 0), time(11, 30))
AFTERNOON_SESSION = (time(13, 0), time(15, 0))
CLOSING_AUCTION = (time(14, 45), time(15, 0))

TRADING_DAYS_PER_YEAR = 252

# Exchange holidays for 2024.
HOLIDAYS = (
    date(2024, 1, 1),
    date(2024, 2, 10),
    date(2024, 2, 11),
    date(2024, 2, 12),
    date(2024, 2, 13),
    date(2024, 2, 14),
    date(2024, 4, 18),
    date(2024, 4, 30),
    date(2024, 5, 1),
    date(2024, 9, 2),
)

# Defaults for company attributes missing from both the listings and vendor data.
DEFAULT_SECTOR = "Other"
DEFAULT_SIZE = "SMALL"
DEFAULT_SHARES = 1_000_000
DEFAULT_FREE_FLOAT = 0.7
DEFAULT_FOREIGN_LIMIT_PERCENT = 30.0

# Message broker topics.
TICK_TOPIC = "vn-market-ticks"
BAR_TOPIC = "vn-market-bars"
INDEX_TOPIC = "vn-market-indices"
SIGNAL_TOPIC = "vn-trading-signals"
RISK_TOPIC = "vn-risk-events"
MARKET_TOPICS = (TICK_TOPIC, BAR_TOPIC, INDEX_TOPIC)
TOPICS = (*MARKET_TOPICS, SIGNAL_TOPIC, RISK_TOPIC)

# Message field values.
MESSAGE_TYPES = ("tick", "bar", "index", "signal", "risk")
SIGNAL_TYPES = ("BUY", "SELL", "HOLD")
SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
RISK_EVENT_TYPES = (
    "POSITION_LIMIT_BREACH",
    "STOP_LOSS_TRIGGERED",
    "DRAWDOWN_ALERT",
    "VOLATILITY_SPIKE",
    "CORRELATION_BREAKDOWN",
    "LIQUIDITY_WARNING",
)
RISK_METRICS = ("var_1d", "var_5d", "drawdown", "volatility", "beta")
RISK_SOURCE = "risk_manager"
PORTFOLIO_SYMBOL = "PORTFOLIO"
