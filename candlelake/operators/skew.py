"""Salted joins for skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from candlelake.workspace import partitions

# Keys with fewer rows than this are never worth salting.
_MIN_ROWS_PER_SALT = 100


def salted_lookup_join(
    df: DataFrame, key: Column, lookup: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Join `df` to the materialized `lookup` on `key`, adding the lookup's `value` as the column `name`.

    `lookup` has one row per `key`, with that key's row count in `df` as `n_rows`. Keys with more than half the
    average rows per task are salted. There are at most two such hot keys per task, which bounds the broadcast size.
    The salt combines a row's hash and its input partition ID, so duplicate rows are also spread out and the
    salt is deterministic across retries.
    """
    total_rows = lookup.agg(F.sum("n_rows")).first()[0] or 0
    rows_per_salt = max(
        _MIN_ROWS_PER_SALT, total_rows / (2 * partitions(df.sparkSession))
    )
    key_column, n_salts_column, salt_column = (
        unique_column_name(df, f"{name}_{suffix}") for suffix in ("key", "ways", "salt")
    )
    lookup = lookup.select("key", ceil(col("n_rows") / rows_per_salt), "value").toDF(
        key_column, n_salts_column, name
    )
    hot_keys = lookup.filter(col(n_salts_column) > 1).select(key_column, n_salts_column)
    replicated_lookup = lookup.select(
        key_column,
        name,
        explode(sequence(lit(0), col(n_salts_column) - 1)).alias(salt_column),
    )
    salted = (
        df.withColumns(
            {
                key_column: key,
                salt_column: shiftright(row_hash(df), 1) + spark_partition_id(),
            }
        )
        .join(broadcast(hot_keys), key_column, "left")
        .withColumn(salt_column, pmod(salt_column, coalesce(n_salts_column, lit(1))))
    )
    return salted.join(replicated_lookup, [key_column, salt_column], how).drop(
        key_column, n_salts_column, salt_column
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps or variants, which Spark cannot hash."""
    hashable_columns = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(
        *(col("`" + name.replace("`", "``") + "`") for name in hashable_columns)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_columns = {column.lower() for column in df.columns}
    while name in existing_columns:
        name += "_"
    return name
