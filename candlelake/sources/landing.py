"""Readers for landing tables: one Parquet file or folder `<name>.parquet` per entry in `schemas.LANDING_SCHEMAS`."""

from pyspark.sql import DataFrame, SparkSession

from candlelake import schemas

# Micro-batch size limit per core. Splitting a stream's backlog means a failure reprocesses only one batch.
BATCH_BYTES_PER_CORE = 256 * 2**20


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Vendors use NaN for missing values, but Spark sorts it above every number."""
    return df.selectExpr(
        *(
            f"nanvl(`{name}`, null) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    reader = spark.read.schema(schemas.LANDING_SCHEMAS[name])
    return nan_as_null(reader.parquet(f"{folder}/{name}.parquet"))


def load_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing table as a stream that also picks up files added later."""
    reader = spark.readStream.schema(schemas.LANDING_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # The file stream source treats a plain path as a folder; a glob can also match a single file.
    return nan_as_null(reader.parquet(f"{folder}/{{{name}.parquet}}"))
