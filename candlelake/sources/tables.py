"""Partitioned, file-based tables with the write operations the jobs need."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat_ws, count, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from candlelake.sources import filesystem
from candlelake.workspace import CODEGEN_METHOD_LIMIT_CONF, session_settings

_FORMAT_OPTIONS = {
    "json": {
        # The default JSON format truncates timestamps to milliseconds.
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        # Every line repeats all field names, so even the fastest compression level saves most of the space.
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
    }
}
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A file-based table with a declared schema. It is created on first write and assumes a single writer.

    The table is append-only. Use `RevisionedTable` if rows need to be overwritten.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return filesystem.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        paths = [self.path] if self.exists() else []
        reader = (
            self.spark.read.format(self.file_format)
            .schema(self.schema)
            .options(**self._options)
        )
        return reader.load(paths).selectExpr(*self.schema.names)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance `rows` so that a small partition is written by one task and a large one by many."""
        return rows.hint("rebalance", *self.partition_by)

    def append(self, rows: DataFrame) -> int:
        """Append `rows` and return the row count."""
        return self._save(rows.selectExpr(*self.schema.names), self.path, "append")

    def partition_name(self) -> Column:
        """The folder of a row's partition, such as `year=2024/month=12`. Filters on it prune partitions."""
        segments = (
            f"'{name}=' || coalesce(string({name}), '{NULL_PARTITION}')"
            for name in self.partition_by
        )
        return concat_ws("/", *map(expr, segments))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the names of the partitions present in `rows`."""
        names_df = (
            rows.select(*self.partition_by).distinct().select(self.partition_name())
        )
        return [name for (name,) in names_df.collect()]

    def read_partitions(self, names: Collection[str]) -> DataFrame:
        """Read the named partitions."""
        return self.read().filter(self.partition_name().isin(*names))

    def read_alongside(self, rows: DataFrame) -> DataFrame:
        """Read the existing data for the partitions present in `rows`."""
        return self.read_partitions(self.partitions_of(rows))

    def files(self) -> DataFrame:
        """Return one row per data file: its partition columns, `file_path`, `file_size` in bytes and `row_count`."""
        metadata_df = self.read().select(
            *self.partition_by, "_metadata.file_path", "_metadata.file_size"
        )
        return metadata_df.groupBy(*metadata_df.columns).agg(
            count("*").alias("row_count")
        )

    @property
    def _options(self) -> dict[str, str]:
        return _FORMAT_OPTIONS.get(self.file_format, {})

    def _save(self, rows: DataFrame, path: str, mode: str) -> int:
        observation = Observation()
        writer = rows.observe(observation, count("*").alias("rows")).write.partitionBy(
            *self.partition_by
        )
        with session_settings(rows.sparkSession, CODEGEN_METHOD_LIMIT_CONF):
            writer.options(**self._options).save(path, self.file_format, mode)
        return observation.get["rows"]


def with_key_bucket(
    rows: DataFrame, key: str, buckets: int, name: str = "key_bucket"
) -> DataFrame:
    """Add a hash bucket of `key`, used as the partition column for tables that are not partitioned by date."""
    return rows.withColumn(name, pmod(xxhash64(key), lit(buckets)).cast("int"))
