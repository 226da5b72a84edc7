"""Exact co-occurrence counts, computed without materialising a row per user and item pair.

The counts are the matrix product A^T A of a user-item table. A self-join would shuffle data
quadratic in the length of each user's history. Instead, seed items are partitioned into a few
*tiles*. Each user's items are collected into *baskets* (arrays of bounded length) and replicated
to every tile in which the user has a seed, where a task computes the sparse product. Shuffle
volume is therefore a fixed multiple of the table size, regardless of catalogue size. To handle
skew:

* the products of a heavy user are distributed across all tiles;
* a hot tile is salted by user, so a very popular item is distributed across many tasks.

When every tile is salted, the salts alone provide enough parallelism. A task then processes a
*band* (group) of tiles from one replica of its users' baskets, so the replication factor drops to
one as the table grows.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce
from itertools import accumulate
from statistics import fmean

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from ratingspark.cluster import checkpoint, core_count, task_count
from ratingspark.functions.tiles import PairMode, Term, Tiling
from ratingspark.operators.skew import repartition_evenly, repartition_by_size

# Each basket holds a user's items within a range of this many consecutive codes.
CODES_PER_BASKET = 1 << 17
# Each tile can shuffle a full copy of the table, so use only one per core, within these bounds.
# A user's tiles are stored as a bitmask in a single bigint.
MIN_TILES = 8
MAX_TILES = 63
# A tile's load is the number of items shuffled to it, plus this overhead per basket.
LOAD_PER_BASKET = 10
# A tile is salted if it has twice the mean load, or more than a task should hold in memory.
MIN_LOAD_PER_SALT = 1_000_000
MAX_LOAD_PER_SALT = 5_000_000

Key = tuple[pa.Scalar, ...]

_ROWS_SCHEMA = "seed bigint, partners array<bigint>, counts array<bigint>"
# Code and weight arrays are downcast to the narrowest type that fits before they are shuffled.
_TYPE_BITS = {"tinyint": 7, "smallint": 15, "int": 31, "bigint": 63}


def cooccurrences(
    interactions: DataFrame,
    terms: Sequence[Term],
    pairs: PairMode = "all",
    top: int | None = None,
) -> DataFrame:
    """Compute ``n``, the product of the ``seed`` and ``partner`` weights summed over users.

    Args:
        interactions: One row per ``user_id`` and ``code``, with non-negative integer weights.
            Codes are dense, zero-based item indices.
        terms: The products to sum, each given as a (seed weight, partner weight) column pair.
        pairs: ``different`` excludes self-pairs, and ``ascending`` keeps only the pairs where
            ``seed <= partner``.
        top: Return only this many partners per seed, with their ``rank``. Ties go to the lower
            code. The default is every pair with a positive count.

    Raises:
        OverflowError: If a count might not fit a 64-bit integer.
    """
    n_cores = core_count(interactions.sparkSession)
    n_tiles = min(max(n_cores, MIN_TILES), MAX_TILES)
    baskets = checkpoint(_build_baskets(interactions, terms, n_tiles))
    load_expr = f"(size(code) + {LOAD_PER_BASKET})"
    stats = baskets.selectExpr(
        "sum(pow(top_weight, 2))",
        "max(top_weight)",
        "max(array_max(code))",
        "sum(size(code) * n_items)",
        f"sum({load_expr})",
        *(f"sum(bit_get(tiles, {tile}) * {load_expr})" for tile in range(n_tiles)),
    ).first()
    count_bound, max_weight, max_code, n_products, total_load, *tile_loads = (
        n or 0 for n in stats
    )
    if count_bound * len(terms) >= 2**63:
        raise OverflowError(
            "Co-occurrence counts could exceed 64 bits: remove repeated rows first"
        )

    weights = {
        name: _downcast_array(name, max_weight) for term in terms for name in term
    }
    baskets = baskets.withColumns(weights | {"code": _downcast_array("code", max_code)})
    tiling = Tiling(terms, pairs, top, n_tiles)
    target_load = max(fmean(tile_loads), MIN_LOAD_PER_SALT)
    n_salts = [
        max(1, int(load / target_load), math.ceil(load / MAX_LOAD_PER_SALT))
        for load in tile_loads
    ]
    results = []
    if any(unsalted := [int(n == 1) for n in n_salts]):
        results.append(_count_tiles(baskets, unsalted, tiling))
    if any(salted := [n if n > 1 else 0 for n in n_salts]):
        n_band_salts = math.ceil(total_load / MAX_LOAD_PER_SALT)
        n_bands = math.ceil(n_cores / n_band_salts)
        no_limit_tiling = replace(tiling, top=None)
        # Bands have more salts to merge than tiles, so use them only if they at least halve the load.
        if all(salted) and 2 * n_bands * total_load <= sum(tile_loads):
            partial_counts = _count_bands(
                baskets, n_bands, n_band_salts, n_products, no_limit_tiling
            )
        else:
            partial_counts = _count_tiles(baskets, salted, no_limit_tiling)
        partial_counts = partial_counts.withColumn(
            "partners", _downcast_array("partners", max_code)
        )
        results.append(_merge_salts(partial_counts, tiling))
    combined = reduce(DataFrame.union, results)
    exploded = combined.select("*", posexplode("partners").alias("place", "partner"))
    pair_counts = exploded.selectExpr(
        "seed", "partner", "counts[place] AS n", "place + 1 AS rank"
    )
    return pair_counts if top else pair_counts.drop("rank")


def _build_baskets(
    interactions: DataFrame, terms: Sequence[Term], n_tiles: int
) -> DataFrame:
    """Build ``code`` and weight arrays and a ``tiles`` bitmask for users with at least one seed."""
    weight_cols = sorted({column for term in terms for column in term})
    is_seed = " OR ".join(f"{seed_weight_col} > 0" for seed_weight_col, _ in terms)
    tile_mask = expr(f"IF({is_seed}, shiftleft(1L, int(code % {n_tiles})), 0)")
    item = struct(col("code").cast("int").alias("code"), *weight_cols)
    return (
        repartition_by_size(interactions, "user_id")
        .groupBy("user_id", expr(f"code DIV {CODES_PER_BASKET}"))
        .agg(
            collect_list(item).alias("all"),
            bit_or(tile_mask).alias("tiles"),
            F.max(greatest(lit(0), *weight_cols)).alias("top_weight"),
        )
        .select(
            "user_id",
            *(col("all")[name].alias(name) for name in ("code", *weight_cols)),
            bit_or("tiles").over(Window.partitionBy("user_id")).alias("tiles"),
            F.sum(size("all")).over(Window.partitionBy("user_id")).alias("n_items"),
            "top_weight",
        )
        .filter("tiles != 0")
    )


def _downcast_array(array_col: str, max_value: int) -> Column:
    element_type = next(
        dtype for dtype, bits in _TYPE_BITS.items() if max_value < 2**bits
    )
    return col(array_col).cast(f"array<{element_type}>")


def _count_tiles(
    baskets: DataFrame, n_salts: Sequence[int], tiling: Tiling
) -> DataFrame:
    """Count co-occurrences per tile in ``n_salts[tile]`` salt buckets, skipping tiles with 0."""
    # Use consecutive bucket ids, because hashing a few dozen keys would leave tasks idle.
    tile = col("tile")
    bucket_offsets = lit(list(accumulate(n_salts, initial=0)))
    bucket_id = bucket_offsets[tile] + pmod(
        xxhash64("user_id"), lit(list(n_salts))[tile]
    )
    n_tasks = min(sum(n_salts), tiling.n_tiles * task_count(baskets.sparkSession))

    def count_tile(
        key: Key, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from tiling.count(key[0].as_py(), pa.Table.from_batches(batches))

    return (
        baskets.withColumn(
            "tile", explode(lit([i for i, n in enumerate(n_salts) if n]))
        )
        .filter(bit_get("tiles", tile) == 1)
        .withColumn("copy", bucket_id.cast("int"))
        .drop("tiles", "n_items", "top_weight")
        .repartitionById(n_tasks, "copy")
        .groupBy("tile", "copy")
        .applyInArrow(count_tile, _ROWS_SCHEMA)
    )


def _count_bands(
    baskets: DataFrame, n_bands: int, n_salts: int, n_products: int, tiling: Tiling
) -> DataFrame:
    """Count co-occurrences per band (every ``n_bands``-th tile) in ``n_salts`` salt buckets.

    Heavy users, who exceed one task's share of ``n_products``, are still split across tasks by tile.
    """
    n_tasks = n_bands * n_salts
    tile_masks = [1 << tile for tile in range(tiling.n_tiles)]
    band_masks = [sum(tile_masks[band::n_bands]) for band in range(n_bands)]
    is_heavy_user = col("n_items") > math.sqrt(n_products / n_tasks)
    routing_masks = when(is_heavy_user, lit(tile_masks)).otherwise(lit(band_masks))
    bucket_id = (pmod(xxhash64("user_id"), n_salts) * n_bands + col("place")) % n_tasks

    def count_band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        for tile, mask in enumerate(tile_masks):
            if (in_tile := table["tiles"].to_numpy() & mask != 0).any():
                yield from tiling.count(tile, table.filter(in_tile))

    return (
        baskets.select("*", posexplode(routing_masks).alias("place", "share"))
        .withColumns({"tiles": expr("tiles & share"), "copy": bucket_id.cast("int")})
        .filter("tiles != 0")
        .drop("place", "share", "n_items", "top_weight")
        .repartitionById(n_tasks, "copy")
        .groupBy("copy")
        .applyInArrow(count_band, _ROWS_SCHEMA)
    )


def _merge_salts(copies: DataFrame, tiling: Tiling) -> DataFrame:
    def merge_counts(
        key: Key, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield tiling.merge(key[0].as_py(), batches)

    return (
        repartition_evenly(copies, "seed")
        .groupBy("seed")
        .applyInArrow(merge_counts, _ROWS_SCHEMA)
    )
