"""Change data capture by diffing two table snapshots, without a change log.

Each snapshot is first reduced to one checksum per key bucket. A checksum is a sum of row hashes, so it is independent
of order and partitioning and is partially aggregated before the shuffle. Only rows in changed buckets are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    create_map,
    expr,
    greatest,
    isnull,
    lag,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from candlelake.workspace import broadcast_if_small

BUCKETS = 2**16
REMOVAL_CHANGE_TYPES = ("delete", "update_preimage")

_INVERSE_CHANGE_TYPES = {"delete": "insert", "update_preimage": "update_postimage"}


def find_changed_buckets(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], buckets: int = BUCKETS
) -> DataFrame:
    """Return each `_bucket` whose rows differ, counting duplicates. 128-bit checksums make collisions negligible."""
    signed_rows = _union_with_sign(old_df, new_df)
    hash_inputs = _hash_inputs(new_df)
    terms = [
        lit(1),
        *(xxhash64(lit(seed), *hash_inputs).cast("decimal(19)") for seed in range(2)),
    ]
    mismatch_flags = array(*(F.sum(term * col("_sign")) != 0 for term in terms))
    bucket_diffs = signed_rows.groupBy(
        _bucket(new_df, keys, buckets).alias("_bucket")
    ).agg(array_max(mismatch_flags).alias("differs"))
    return bucket_diffs.filter("differs").select("_bucket")


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], buckets: int = BUCKETS
) -> DataFrame:
    """Return the changed rows with a `change_type`. Comparison is null-safe; map columns are not supported.

    A key whose values changed yields an `update_preimage` and an `update_postimage`. Any other change is an `insert`
    or a `delete`, including rows with a null key column and keys that lose or gain several rows (counting duplicates).
    """
    changed_buckets = broadcast_if_small(
        find_changed_buckets(old_df, new_df, keys, buckets)
    )
    candidates = _union_with_sign(old_df, new_df).withColumn(
        "_bucket", _bucket(new_df, keys, buckets)
    )
    # A semi join or null check would be pushed down through the caller's aliases, each doubling the planning time.
    candidates = candidates.join(changed_buckets, "_bucket")
    # Summing signs acts as a null-safe full outer join on all columns, with duplicates combined before the shuffle.
    net_counts = candidates.groupBy(*new_df.columns).agg(F.sum("_sign").alias("_net"))
    key_window = Window.partitionBy(*keys, _null_key_salt(new_df, keys))
    removed_count, added_count = (
        F.sum(greatest(sign * col("_net"), lit(0))).over(key_window) for sign in (-1, 1)
    )
    is_update = _has_non_null_keys(keys) & (removed_count == 1) & (added_count == 1)
    is_addition = col("_net") > 0
    change_type = when(
        is_update, when(is_addition, "update_postimage").otherwise("update_preimage")
    )
    changes = net_counts.filter("_net != 0").withColumn(
        "change_type", change_type.when(is_addition, "insert").otherwise("delete")
    )
    return _replicate_rows(changes, "abs(_net)").select("change_type", *new_df.columns)


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `changes` from `diff_snapshots` to `snapshot` and return the result."""
    is_removal = col("change_type").isin(*REMOVAL_CHANGE_TYPES)
    removed, added = (
        changes.filter(condition).select(*snapshot.columns)
        for condition in (is_removal, ~is_removal)
    )
    return snapshot.exceptAll(removed).union(added)


def invert_changes(changes: DataFrame) -> DataFrame:
    """Return the change set that reverts `changes`."""
    map_entries = (
        lit(name)
        for pair in _INVERSE_CHANGE_TYPES.items()
        for name in (*pair, *reversed(pair))
    )
    return changes.withColumn(
        "change_type", create_map(*map_entries)[col("change_type")]
    )


def with_last_change(
    snapshots: Sequence[DataFrame], keys: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """Return the latest snapshot with `first_seen` and `last_changed` as 1-based snapshot numbers.

    Keys must be unique per snapshot and all other columns numeric. Relative differences below `tolerance` are ignored.
    """
    history = snapshots[0].withColumn("_number", lit(1))
    for version, snapshot in enumerate(snapshots[1:], start=2):
        history = history.union(snapshot.withColumn("_number", lit(version)))
    history_window = Window.partitionBy(*keys).orderBy("_number")
    is_unchanged = lag("_number").over(history_window).isNotNull()
    for value in (col(name) for name in snapshots[0].columns if name not in keys):
        previous = lag(value).over(history_window)
        is_unchanged &= value.eqNullSafe(previous) | (
            F.abs(value - previous) < tolerance * F.abs(value)
        ).eqNullSafe(True)
    flagged = history.withColumn("_changed", when(~is_unchanged, col("_number")))
    version_columns = {
        "first_seen": F.min("_number").over(history_window),
        "last_changed": F.max("_changed").over(history_window),
    }
    return (
        flagged.withColumns(version_columns)
        .filter(col("_number") == len(snapshots))
        .drop("_number", "_changed")
    )


def _union_with_sign(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return new_df.withColumn("_sign", lit(1)).unionByName(
        old_df.withColumn("_sign", lit(-1))
    )


def _hash_inputs(df: DataFrame) -> list[Column]:
    """Return the row hash inputs. Spark's hash skips nulls, so add null flags and nested columns cast to string."""
    nested_as_strings = (
        col(name).cast("string") for name, dtype in df.dtypes if "<" in dtype
    )
    return [*map(col, df.columns), *map(isnull, df.columns), *nested_as_strings]


def _has_non_null_keys(keys: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{key} IS NOT NULL" for key in keys) or "false")


def _null_key_salt(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a salt for rows with null keys, which would otherwise form a skewed partition."""
    return when(~_has_non_null_keys(keys), xxhash64(*_hash_inputs(df)))


def _bucket(df: DataFrame, keys: Sequence[str], buckets: int) -> Column:
    return zeroifnull(pmod(xxhash64(*keys, _null_key_salt(df, keys)), lit(buckets)))


def _replicate_rows(
    df: DataFrame, count_sql: str, chunk_size: int = 2**16
) -> DataFrame:
    """Repeat each row `count_sql` times, exploding in two stages to keep the arrays small."""
    chunks = df.selectExpr(
        "*", f"explode(sequence({count_sql}, 1, -{chunk_size})) AS _left"
    )
    return chunks.selectExpr(
        "*", f"explode(sequence(1, least(_left, {chunk_size}))) AS _copy"
    )
