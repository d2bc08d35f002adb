"""A lake table hash-bucketed by key, so that joins on that key avoid shuffling the table."""

import hashlib
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, lit, nullif

from candlelake.sources.revisions import RevisionedTable
from candlelake.sources.tables import NULL_PARTITION


@dataclass(frozen=True, kw_only=True)
class BucketedTable(RevisionedTable):
    """A table bucketed by `bucket_by`. Each file belongs to one bucket, and joins on that key run one task per bucket.

    Spark only reads bucketing metadata from its catalog, so the directories are registered as an external table.
    The data can be read as a plain `RevisionedTable`, but all writes must go through this class.
    """

    bucket_by: tuple[str, ...]
    buckets: int

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition `df` into one partition per bucket."""
        return df.repartition(self.buckets, *self.bucket_by)

    def _definition(self) -> dict:
        return super()._definition() | {"buckets": [self.buckets, *self.bucket_by]}

    def _save(self, df: DataFrame, path: str, mode: str) -> int:
        self._check_buckets()
        table_name = f"candlelake_write_{uuid.uuid4().hex}"
        writer = df.write.partitionBy(*self.partition_by).bucketBy(
            self.buckets, *self.bucket_by
        )
        writer.sortBy(*self.bucket_by).saveAsTable(
            table_name, self.file_format, mode, path=path, **self._options
        )
        row_count = df.sparkSession.table(table_name).count()
        # Dropping an external table does not delete its data files.
        df.sparkSession.sql(f"DROP TABLE {table_name}")
        return row_count

    def _load(self, folders: Iterable[str]) -> DataFrame:
        if not (folders := list(folders)):
            return super()._load(folders)
        self._check_buckets()
        bucket_columns = ", ".join(self.bucket_by)
        partition_columns = ", ".join(["revision", *self.partition_by])
        table_ddl = (
            f"({self._stored_schema().toNullable().toDDL()}) USING {self.file_format} PARTITIONED BY ({partition_columns}) "
            f"CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {self.buckets} BUCKETS LOCATION {self.path!r}"
        )
        table_name = f"candlelake_{hashlib.sha256(table_ddl.encode()).hexdigest()[:32]}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
        self.spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(map(self._partition_clause, folders))}"
        )
        partition_path = concat_ws(
            "/", expr("'revision=' || revision"), nullif(self.partition_name(), lit(""))
        )
        return self.spark.table(table_name).filter(partition_path.isin(folders))

    def _partition_clause(self, folder: str) -> str:
        partition_values = dict(segment.split("=") for segment in folder.split("/"))
        partition_spec = (
            f"{name} = {'null' if value == NULL_PARTITION else repr(value)}"
            for name, value in partition_values.items()
        )
        return f"PARTITION ({', '.join(partition_spec)}) LOCATION {self.path + '/' + folder!r}"

    def _check_buckets(self) -> None:
        """Raise if the stored bucket spec differs, since joins would otherwise silently miss matching rows."""
        if (
            self.exists()
            and self._noted(self.newest()).get("buckets")
            != self._definition()["buckets"]
        ):
            raise ValueError(
                f"{self.path} was not written in {self.buckets} buckets of {self.bucket_by}"
            )
