"""Market-wide all-pairs search for symbols with highly correlated recent returns, pruning most comparisons.

Return series are centred and L2-normalized, so their dot product equals their correlation. They are then rotated
onto the market's principal axes, which concentrates as much of their norm as possible in the leading coordinates
(the *head*). Two bounds prune pairs without false negatives:

- Series are sorted into tiles with similar heads. Tile pairs whose bounding boxes are too far apart are skipped.
- Within a tile pair, a correlation is at most the dot product of the heads plus the product of the tail norms.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
)

from candlelake.operators.cross_section import compute_daily_returns
from candlelake.operators.ordering import with_global_row_number
from candlelake.operators.packing import pack_series
from candlelake.operators.strategies import EPSILON
from candlelake.operators.zorder import interleave_bits
from candlelake.workspace import partitions, write_and_reload

logger = logging.getLogger(__name__)

_SORTING_AXES, _SORTING_BITS = 4, 8
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class PairSearchResult:
    """The materialized `pairs` (`symbol_a` < `symbol_b`, with their `correlation`) and search statistics."""

    pairs: DataFrame
    candidates: int
    pairs_found: int
    pairs_met: int
    pairs_compared: int

    @property
    def ruled_out(self) -> float:
        """The fraction of candidate pairs pruned without a full comparison."""
        return 1 - self.pairs_compared / max(
            self.candidates * (self.candidates - 1) // 2, 1
        )


def find_correlated_pairs(
    bars: DataFrame,
    end: date | None = None,
    length: int = 60,
    threshold: float = 0.8,
    tile_size: int = 2_048,
) -> PairSearchResult:
    """Find pairs whose correlation reaches `threshold` over the last `length` trading dates up to `end`.

    A symbol is a candidate if it has a return on every date and its returns are not constant.
    """
    vectors = write_and_reload(
        _build_unit_vectors(
            bars.filter(col("trade_date") <= end) if end else bars, length
        ),
        "series",
    )
    head_dims = (length + 1) // 2
    cutoff = threshold - EPSILON
    tiles = write_and_reload(
        _build_tiles(
            vectors, _compute_principal_axes(vectors, length), head_dims, tile_size
        ),
        "tiles",
    )
    n_candidates = vectors.count()
    n_tiles = max(-(-n_candidates // tile_size), 1)

    boxes = tiles.select("tile", arrays_zip("low", "high").alias("box"))
    gaps_sql = "zip_with(box, other_box, (a, b) -> greatest(a.low - b.high, b.low - a.high, 0))"
    nearby_tiles = (
        boxes.withColumn("other", explode(sequence("tile", lit(n_tiles - 1))))
        .join(boxes.toDF("other", "other_box"), "other")
        .filter(
            f"1 - aggregate({gaps_sql}, 0D, (total, gap) -> total + gap * gap) / 2 >= {cutoff - EPSILON}"
        )
    )
    tile_data = tiles.select("tile", "symbols", "series")
    tile_pairs = (
        nearby_tiles.select("tile", "other")
        .repartition(min(n_tiles**2, partitions(bars.sparkSession)), "tile", "other")
        .join(tile_data, "tile")
        .join(tile_data.toDF("other", "other_symbols", "other_series"), "other")
    )
    schema = "one string, other string, correlation double, met long, compared long"
    output = write_and_reload(
        tile_pairs.mapInArrow(
            lambda batches: _compare_tiles(batches, head_dims, cutoff), schema
        ),
        "pairs",
    )
    pairs = output.filter("one IS NOT NULL").selectExpr(
        "least(one, other) AS symbol_a",
        "greatest(one, other) AS symbol_b",
        "correlation",
    )
    totals = output.selectExpr(
        "count(one)", "coalesce(sum(met), 0)", "coalesce(sum(compared), 0)"
    ).first()
    result = PairSearchResult(pairs, n_candidates, *totals)
    logger.info(
        "%d candidates, %d pairs, %.1f%% ruled out unseen",
        n_candidates,
        result.pairs_found,
        100 * result.ruled_out,
    )
    return result


def with_same_industry(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """Add a `same_industry` flag that is true when both symbols are listed in the same industry."""
    joined = pairs
    for side in "ab":
        industries = listings.selectExpr(
            f"symbol AS symbol_{side}", f"industry AS industry_{side}"
        )
        joined = joined.join(industries, f"symbol_{side}", "left")
    return joined.selectExpr(
        *pairs.columns, "(industry_a = industry_b) IS TRUE AS same_industry"
    )


def _build_unit_vectors(bars: DataFrame, length: int) -> DataFrame:
    days = bars.select("trade_date").distinct().orderBy(desc("trade_date")).take(length)
    returns = compute_daily_returns(bars).filter(
        col("trade_date") >= (days[-1][0] if days else None)
    )
    return (
        pack_series(returns, ["symbol"], "move")
        .filter(
            f"size(move) = {length} AND array_max(move) - array_min(move) >= {EPSILON}"
        )
        .selectExpr(
            "*", f"aggregate(move, 0D, (total, x) -> total + x) / {length} AS mean"
        )
        .selectExpr(
            "symbol",
            "zip_with(move, array_repeat(mean, size(move)), (x, m) -> x - m) AS move",
        )
        .selectExpr(
            "*", "sqrt(aggregate(move, 0D, (total, x) -> total + x * x)) AS norm"
        )
        .selectExpr(
            "symbol",
            "zip_with(move, array_repeat(norm, size(move)), (x, n) -> x / n) AS unit",
        )
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _compute_principal_axes(vectors: DataFrame, length: int) -> np.ndarray:
    """Return an orthonormal basis of principal axes, ordered by descending eigenvalue.

    Only the `length` x `length` scatter matrix is collected to the driver.
    """

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for series in (_to_matrix(batch["unit"]) for batch in batches):
            yield pa.record_batch(
                {"cell": np.arange(length**2), "product": (series.T @ series).ravel()}
            )

    sums = (
        vectors.mapInArrow(compute_partial_scatter, "cell long, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    scatter = np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), length**2).reshape(
        length, length
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1]


def _build_tiles(
    vectors: DataFrame, axes: np.ndarray, head_dims: int, tile_size: int
) -> DataFrame:
    """Return one row per `tile`: its `symbols`, rotated `series`, and the heads' bounding box (`low`, `high`)."""

    def rotate(batch: pa.Array) -> pa.Array:
        return pa.array(list(_to_matrix(batch) @ axes))

    def pack_tile(members: pa.Table) -> pa.Table:
        series = _to_matrix(members["unit"])
        box = {
            "low": [series[:, :head_dims].min(axis=0)],
            "high": [series[:, :head_dims].max(axis=0)],
        }
        payload = {
            "symbols": [members["symbol"].to_pylist()],
            "series": [series.tobytes()],
        }
        return pa.table({"tile": members["tile"][:1], **payload, **box})

    quantized = {
        f"rank_{axis}": expr(f"int((unit[{axis}] + 1) / 2 * {2**_SORTING_BITS - 1})")
        for axis in range(min(_SORTING_AXES, head_dims))
    }
    rotated = vectors.withColumn(
        "unit", arrow_udf(rotate, "array<double>")("unit")
    ).withColumns(quantized)
    with_zorder = rotated.select(
        "symbol", "unit", interleave_bits(list(quantized), _SORTING_BITS).alias("place")
    )
    numbered = with_global_row_number(with_zorder, ["place", "symbol"], "number")
    tiled = numbered.selectExpr(
        "symbol", "unit", f"(number - 1) div {tile_size} AS tile"
    )
    schema = "tile long, symbols array<string>, series binary, low array<double>, high array<double>"
    return tiled.groupBy("tile").applyInArrow(pack_tile, schema)


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], head_dims: int, cutoff: float
) -> Iterator[pa.RecordBatch]:
    """Yield the correlated pairs of each tile pair, plus metrics rows counting pairs considered and compared."""
    for tile_pair in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        symbols = [pa.array(tile_pair[f"{prefix}symbols"]) for prefix in ("", "other_")]
        left = np.frombuffer(tile_pair["series"]).reshape(len(symbols[0]), -1)
        right = np.frombuffer(tile_pair["other_series"]).reshape(len(symbols[1]), -1)
        left_heads, right_heads = (
            np.c_[side[:, :head_dims], np.linalg.norm(side[:, head_dims:], axis=1)]
            for side in (left, right)
        )
        for rows in np.array_split(
            np.arange(len(left)), -(-len(left) // _ROWS_PER_BATCH)
        ):
            pair_mask = (rows[:, None] < np.arange(len(right))) | (
                tile_pair["tile"] != tile_pair["other"]
            )
            passes_bound = pair_mask & (
                left_heads[rows] @ right_heads.T >= cutoff - EPSILON
            )
            correlations = np.concatenate(
                [
                    right[row_mask] @ left[row]
                    for row, row_mask in zip(rows, passes_bound)
                ]
            )
            left_idx, right_idx = (
                indices[correlations >= cutoff] for indices in passes_bound.nonzero()
            )
            matches = {
                "one": symbols[0].take(rows[left_idx]),
                "other": symbols[1].take(right_idx),
                "correlation": correlations[correlations >= cutoff].clip(-1, 1),
            }
            metrics = pa.table(
                {"met": [int(pair_mask.sum())], "compared": [len(correlations)]}
            )
            yield from pa.concat_tables(
                [pa.table(matches), metrics], promote_options="default"
            ).to_batches()
