"""Helpers for persisting intermediate results to storage that all executors share and that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    greatest,
    lit,
    octet_length,
    zeroifnull,
)

from candlelake.sources import filesystem

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 * 2**20
# The JVM does not JIT-compile longer methods; Spark can split the generated code of wide projections instead.
CODEGEN_METHOD_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="candlelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory. Its contents are deleted when the application exits."""
    temp_dir = f"{get_shared_folder(spark)}/{uuid.uuid4().hex}"
    filesystem.create_temp_folder(spark, temp_dir)
    return f"{temp_dir}/{label}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_and_reload(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to the shared directory as Parquet and read them back, freeing their shuffle files.

    Unlike a checkpoint, the result is compressed, supports column pruning and gives the planner size statistics.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, label)
    with session_settings(
        spark,
        CODEGEN_METHOD_LIMIT_CONF
        | {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize the build side of a join and broadcast it if its measured row count and size are within the limits.

    Spark does not know the size of an aggregate until it has shuffled both sides. Above the limits, this falls back to
    a shuffle join, where adaptive query execution splits skewed keys. If the average partition is within the limits,
    a shuffle hash join is hinted to avoid sorting the wide side.
    """
    build_side = materialize(rows)
    column_bytes = (
        greatest(octet_length(build_side[name].cast("string")), lit(8))
        for name in build_side.columns
    )
    row_count, total_bytes = build_side.agg(
        count("*"), zeroifnull(F.sum(sum(column_bytes)))
    ).first()

    def is_within_limits(n_tasks: int) -> bool:
        return (
            row_count <= n_tasks * MAX_BROADCAST_ROWS
            and total_bytes <= n_tasks * MAX_BROADCAST_BYTES
        )

    if is_within_limits(1):
        return broadcast(build_side)
    return (
        build_side.hint("shuffle_hash")
        if is_within_limits(partitions(rows.sparkSession))
        else build_side
    )


def partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
