"""Pack daily series into arrays and pass them to NumPy kernels in groups of bounded size."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    pmod,
    sort_array,
    struct,
    unix_date,
    xxhash64,
)

from candlelake.operators.skew import salted_lookup_join
from candlelake.workspace import partitions, write_and_reload

Kernel = Callable[[pd.DataFrame], pd.DataFrame]


def pack_series(df: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Return one row per key, with a sorted `days` array (epoch days) and a parallel array per column.

    Each key must have at most one row per `trade_date`, so the number of dates bounds the array size.
    """
    entry = struct(unix_date("trade_date").alias("days"), *columns)
    packed = df.groupBy(*keys).agg(sort_array(collect_list(entry)).alias("entries"))
    return packed.select(*keys, *(f"entries.{name}" for name in ("days", *columns)))


def with_packed_series(
    holdings: DataFrame, daily: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join each holding to its symbol's packed `days` and `columns`, salting widely held symbols."""
    holding_counts = holdings.groupBy("symbol").agg(count("*").alias("n_rows"))
    series = pack_series(daily, ["symbol"], *columns).join(holding_counts, "symbol")
    lookup = series.select(
        col("symbol").alias("key"), "n_rows", struct("days", *columns).alias("value")
    )
    joined = salted_lookup_join(
        holdings, col("symbol"), write_and_reload(lookup, "series"), "series", how
    )
    return joined.select(*holdings.columns, "series.*")


def align_series_by_date(
    days: pd.Series, values: pd.Series
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the union of dates, a zero-filled series-by-date value matrix, and its presence mask."""
    calendar = np.unique(
        np.concatenate(
            [np.empty(0, int), *(dates for dates in days if dates is not None)]
        )
    )
    matrix, present = (
        np.zeros((len(days), len(calendar)), dtype) for dtype in (float, bool)
    )
    for row, (series_days, series_values) in enumerate(zip(days, values)):
        if series_days is not None:
            columns = np.searchsorted(calendar, series_days)
            matrix[row, columns], present[row, columns] = series_values, True
    return calendar, matrix, present


def apply_per_group(
    df: DataFrame, keys: Sequence[str], kernel: Kernel, schema: str
) -> DataFrame:
    """Run `applyInPandas`, repartitioning so that small but expensive groups are not coalesced into few tasks."""
    return (
        df.repartition(partitions(df.sparkSession), *keys)
        .groupBy(*keys)
        .applyInPandas(kernel, schema)
    )


def compare_peers(
    series: DataFrame,
    listings: DataFrame,
    peer_column: str,
    kernel: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame],
    schema: str,
    tile_size: int,
) -> DataFrame:
    """Use `kernel` to compare the packed series of symbols with the same `peer_column` value in `listings`.

    Each peer group is hashed into tiles of about `tile_size` symbols, and each tile is paired once with itself
    and every other tile. The kernel receives the rows of one tile pair, sorted by symbol, and a symmetric mask
    of the pairs to compare. This spreads a large group over many tasks with bounded memory. Symbol pairs exist
    only inside the kernel; only its results become rows.
    """
    peers = listings.select("symbol", col(peer_column).alias("peers")).dropna()
    tile_counts = peers.groupBy("peers").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    tiles = peers.join(tile_counts, "peers").withColumn(
        "tile", pmod(xxhash64("symbol"), "tiles")
    )
    tile_pairs = (
        series.join(tiles, "symbol")
        .withColumn("other", explode(expr("sequence(0, tiles - 1)")))
        .selectExpr(
            "*",
            "least(tile, other) AS first_tile",
            "greatest(tile, other) AS second_tile",
        )
    )

    def compare_tile_pair(tile_pair: pd.DataFrame) -> pd.DataFrame:
        members = tile_pair.sort_values("symbol")
        is_same_tile = members["first_tile"].iat[0] == members["second_tile"].iat[0]
        side_ids = (
            np.arange(len(members)) if is_same_tile else members["tile"].to_numpy()
        )
        return kernel(members, side_ids[:, None] != side_ids)

    return apply_per_group(
        tile_pairs, ["peers", "first_tile", "second_tile"], compare_tile_pair, schema
    )
