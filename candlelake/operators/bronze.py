"""Bronze layer: raw records stored as received, with added lineage and partition columns."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json

from candlelake import market, schemas
from candlelake.functions import times

UNKNOWN = "unknown"


def to_bronze(
    points: DataFrame, default_source: str | None = UNKNOWN, market_type: str = UNKNOWN
) -> DataFrame:
    """Add the remaining bronze columns to landed market data points, using `point_id` as the `sequence_id`.

    The points carry no instrument type, so the caller supplies it in `market_type`.
    """
    raw_record = struct(
        "symbol",
        col("data_timestamp").cast("string").alias("timestamp"),
        *schemas.BAR_VALUES
    )
    return points.withColumns(
        {
            "sequence_id": col("point_id"),
            "source": coalesce("source", lit(default_source)),
            "exchange": coalesce("exchange", lit(market.MAIN_EXCHANGE)),
            "market_type": lit(market_type),
            "trading_session": times.trading_session("data_timestamp"),
            "is_trading_halt": lit(False),
            "raw_data": to_json(raw_record, {"ignoreNullFields": "false"}),
            "validation_errors": lit(None).cast("string"),
            **times.date_parts("data_timestamp"),
        }
    )


def with_lineage(
    records: DataFrame, time_column: str, source: str, run_time: datetime
) -> DataFrame:
    """Add source, ingestion time and date partition columns, partitioning by `run_time` where `time_column` is null."""
    ingestion_time = times.timestamp_ntz_literal(run_time)
    partition_time = coalesce(time_column, ingestion_time)
    return records.withColumns(
        {
            "source": lit(source),
            "ingestion_timestamp": ingestion_time,
            **times.date_parts(partition_time),
        }
    )


def with_event_timestamp(risk_events: DataFrame) -> DataFrame:
    """Parse the `event_time` string of landed risk events into `event_timestamp`. Unparseable values become null."""
    return risk_events.withColumn("event_timestamp", times.read_time(col("event_time")))
