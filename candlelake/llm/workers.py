"""Helpers for running Python UDFs on size-limited Arrow batches and caching worker state across tasks."""

from collections.abc import Callable
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

State = TypeVar("State")


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def apply_batch_udf(
    func: Callable[..., Any], result_type: str, *columns: Column
) -> Column:
    """Apply `func` to `columns` as an Arrow UDF. It takes Arrow arrays and must return an array or a list."""
    configure_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(func(*arrays), arrow_type)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return arrow_udf(process_batch, spark_type).asNondeterministic()(*columns)


def apply_text_udf(
    func: Callable[[bytes], Any], result_type: str, text: Column | str
) -> Column:
    """Apply `func` to the UTF-8 bytes of each value in a text column."""
    return apply_batch_udf(
        lambda texts: [func(value) for value in byte_strings(texts)],
        result_type,
        utf8(text),
    )


def byte_strings(array: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Bulk-convert an Arrow binary array to a list of bytes."""
    return array.to_numpy(zero_copy_only=False).tolist()


def broadcast_worker_state(
    spark: SparkSession, factory: Callable[..., State], *args: Any
) -> Callable[[], State]:
    """Broadcast plain-data `args` and return a getter that lazily builds `factory(*args)` once per worker.

    Python workers cache broadcast values across tasks, so state stored there is reused, along with its own caches.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_state() -> State:
        cache = broadcast.value
        if "state" not in cache:
            cache["state"] = factory(*cache["arguments"])
        return cache["state"]

    return get_state
