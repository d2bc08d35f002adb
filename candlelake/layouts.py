"""Partitioning, clustering, file size and retention settings for each lake table."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from candlelake import schemas
from candlelake.sources.revisions import RevisionedTable

DAILY_PARTITION_COLUMNS = ("year", "month", "day")
MONTHLY_PARTITION_COLUMNS = ("year", "month")


@dataclass(frozen=True)
class TableLayout:
    """Storage policy for a table. Cold tiering is disabled if `cold_after_days` is None."""

    schema: StructType
    partition_by: tuple[str, ...]
    cluster_by: tuple[str, ...]
    file_mb: float
    cold_after_days: int | None
    retention_days: int
    may_drop_columns: bool = False

    def at(self, spark: SparkSession, path: str) -> RevisionedTable:
        """Return the table at `path` with this layout. The table does not need to exist yet."""
        return RevisionedTable(spark, path, self.schema, self.partition_by)


BRONZE = TableLayout(
    schemas.BRONZE,
    DAILY_PARTITION_COLUMNS,
    cluster_by=("symbol", "data_timestamp"),
    file_mb=128,
    cold_after_days=7,
    retention_days=30,
)
# Silver and gold are partitioned down to the day so that a daily run does not overwrite other days.
SILVER = TableLayout(
    schemas.SILVER,
    DAILY_PARTITION_COLUMNS,
    cluster_by=("symbol", "timestamp"),
    file_mb=256,
    cold_after_days=90,
    retention_days=365,
)
GOLD = TableLayout(
    schemas.GOLD,
    DAILY_PARTITION_COLUMNS,
    cluster_by=("symbol", "date"),
    file_mb=512,
    cold_after_days=None,
    retention_days=1095,
    may_drop_columns=True,
)
SIGNALS = TableLayout(
    schemas.SIGNALS,
    DAILY_PARTITION_COLUMNS,
    cluster_by=("symbol", "signal_time", "strategy_name"),
    file_mb=64,
    cold_after_days=30,
    retention_days=90,
)
RISK_EVENTS = TableLayout(
    schemas.RISK_EVENTS,
    MONTHLY_PARTITION_COLUMNS,
    cluster_by=("event_type", "severity", "event_timestamp"),
    file_mb=32,
    cold_after_days=None,
    retention_days=730,
)

LAYOUTS_BY_NAME = {
    "bronze": BRONZE,
    "silver": SILVER,
    "gold": GOLD,
    "signals": SIGNALS,
    "risk_events": RISK_EVENTS,
}
