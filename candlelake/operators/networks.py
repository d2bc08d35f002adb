"""Correlation networks of symbols, based on daily returns."""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from candlelake.operators.components import find_connected_components
from candlelake.operators.cross_section import compute_daily_returns
from candlelake.operators.packing import (
    compare_peers,
    align_series_by_date,
    pack_series,
)
from candlelake.workspace import materialize

# The correlation matrix is computed in square blocks with this many symbols per side.
_BLOCK_SIZE = 256


def correlation_clusters(
    bars: DataFrame,
    listings: DataFrame,
    min_correlation: float = 0.8,
    min_days: int = 60,
    tile_size: int = 1_000,
) -> DataFrame:
    """Return each listed symbol's degree (`links`) and cluster, identified by the cluster's smallest symbol.

    Two symbols in the same sector share an edge if their returns correlate over all overlapping dates. Clusters
    are the connected components. The graph may be dense, so the edge list is never materialized: each task
    emits only its symbols' degrees and the smallest symbol each can reach within that task.
    """

    def cluster_tile(tile_pdf: pd.DataFrame, pair_mask: np.ndarray) -> pd.DataFrame:
        _, returns, observed = align_series_by_date(tile_pdf["days"], tile_pdf["move"])
        adjacency = np.triu(
            pair_mask
            & _build_correlation_adjacency(returns, observed, min_correlation, min_days)
        )
        adjacency |= adjacency.T
        symbols = tile_pdf["symbol"].to_numpy()
        degrees = adjacency.sum(axis=1)
        result = {
            "symbol": symbols,
            "links": degrees,
            "reaches": symbols[_label_components(adjacency)],
        }
        return pd.DataFrame(result)[degrees > 0]

    series_df = pack_series(compute_daily_returns(bars), ["symbol"], "move").where(
        f"size(days) >= {min_days}"
    )
    schema = "symbol string, links long, reaches string"
    tile_results_df = materialize(
        compare_peers(series_df, listings, "sector", cluster_tile, schema, tile_size)
    )
    components_df = find_connected_components(
        tile_results_df.select("symbol", "reaches")
    ).toDF("symbol", "cluster_id")
    degrees_df = tile_results_df.groupBy("symbol").agg(F.sum("links").alias("links"))
    cluster_sizes_df = components_df.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    return (
        listings.join(components_df, "symbol", "left")
        .join(degrees_df, "symbol", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "symbol"))
        .join(cluster_sizes_df, "cluster_id", "left")
        .select("symbol", "cluster_id", "cluster_size", "links")
        .fillna({"cluster_size": 1, "links": 0})
    )


def _build_correlation_adjacency(
    returns: np.ndarray, observed: np.ndarray, min_correlation: float, min_days: int
) -> np.ndarray:
    """Flag row pairs meeting both thresholds in the upper triangle. Only these flags are stored for all pairs."""
    adjacency = np.zeros((len(returns), len(returns)), bool)
    blocks = [
        slice(start, start + _BLOCK_SIZE)
        for start in range(0, len(returns), _BLOCK_SIZE)
    ]
    for a, b in combinations_with_replacement(blocks, 2):
        x = returns[a]
        y = returns[b].T
        x_mask = observed[a].astype(float)
        y_mask = observed[b].T.astype(float)
        n_days = x_mask @ y_mask
        x_sums = x @ y_mask
        y_sums = x_mask @ y
        denominator = np.sqrt(
            _scaled_sum_of_squares(n_days, x_sums, x**2 @ y_mask)
            * _scaled_sum_of_squares(n_days, y_sums, x_mask @ y**2)
        )
        adjacency[a, b] = (
            (n_days * (x @ y) - x_sums * y_sums) / denominator >= min_correlation
        ) & (n_days >= min_days)
    return adjacency


def _scaled_sum_of_squares(
    n_days: np.ndarray, sums: np.ndarray, sums_of_squares: np.ndarray
) -> np.ndarray:
    """Return the sum of squared deviations multiplied by `n_days`, or NaN where the values are constant."""
    scaled_squares = n_days * sums_of_squares
    scaled_variance = scaled_squares - sums**2
    scaled_variance[scaled_variance <= 1e-12 * scaled_squares] = np.nan
    return scaled_variance


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for start in range(len(adjacency)):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = start, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
