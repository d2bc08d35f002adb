"""Read and write bars as CSV files with a header row, for use with external tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, url_encode
from pyspark.sql.types import StructField, StructType

from candlelake import schemas
from candlelake.sources.tables import with_key_bucket

_DAILY_PRICES_SCHEMA = schemas.LANDING_SCHEMAS["daily_prices"]
SCHEMA = StructType(
    [
        _DAILY_PRICES_SCHEMA["symbol"],
        StructField("timestamp", schemas.TIME),
        *(_DAILY_PRICES_SCHEMA[name] for name in schemas.BAR_VALUES),
    ]
)

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    # Validate each file's header against the schema, and fail on mismatched headers or malformed rows.
    "enforceSchema": False,
    "columnPruning": False,
    "mode": "FAILFAST",
    "multiLine": True,
    "recursiveFileLookup": True,
    # Unquoted empty fields are always null. A non-default nullValue preserves "" as an empty string.
    "nullValue": "\0",
}


def _format_for_csv(bars: DataFrame) -> DataFrame:
    return bars.select(*SCHEMA.names).withColumn(
        "timestamp", col("timestamp").cast("string")
    )


def write_combined(bars: DataFrame, path: str) -> None:
    """Write the bars for all symbols to a single new directory."""
    _format_for_csv(bars).write.options(**_WRITE_OPTIONS).csv(path)


def write_per_symbol(bars: DataFrame, path: str, num_buckets: int = 64) -> None:
    """Write one directory per symbol under a new path. Each file contains all eight columns.

    Symbols are spread across `num_buckets` parent directories to keep directory listings small.
    """
    bucketed_bars = with_key_bucket(
        _format_for_csv(bars), "symbol", num_buckets
    ).withColumn("ticker", url_encode("symbol"))
    writer = bucketed_bars.repartition("ticker").write.partitionBy(
        "key_bucket", "ticker"
    )
    writer.options(**_WRITE_OPTIONS).csv(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all bar files under `path`. A file with a missing column fails the job."""
    return spark.read.schema(SCHEMA).options(**_READ_OPTIONS).csv(path)
