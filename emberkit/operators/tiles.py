"""Block matrix operations that process all row pairs of two tables, tile by tile.

Exact kernel sums and exact nearest neighbours must evaluate every pair, but need not materialize
the cross join. Both sides are hashed into blocks of bounded size, and each task reduces one pair
of blocks (a tile) with a matrix product. Skewed keys are split into more tiles.
"""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count_if, explode, greatest, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberkit.functions.numbers import bucket
from emberkit.runtime import (
    MaterializedTable,
    partition_by_index,
    max_task_rows,
    repartition_by_keys,
    run_concurrently,
)

# Below this many pairs, a tile is not worth splitting for more parallelism.
_MIN_PAIRS_PER_TILE = 4_000_000
# Replicating a left row costs more than a right row, since each copy produces its own output rows.
_LEFT_COPY_COST = 10
_AXIS_COLUMNS = ("_down", "_across")


def _compute_grid_shape(
    left: DataFrame, right: DataFrame, side: int
) -> tuple[int, int]:
    """Return each table's block count: at most ``side`` rows per block, aiming to use all cores."""
    spark = left.sparkSession
    left_count, right_count = run_concurrently(spark, left.count, right.count)
    left_blocks = max(1, math.ceil(left_count / side))
    right_blocks = max(1, math.ceil(right_count / side))
    target_tiles = min(
        spark.sparkContext.defaultParallelism,
        left_count * right_count / _MIN_PAIRS_PER_TILE,
    )
    if _LEFT_COPY_COST * left_count > right_count:
        return max(left_blocks, math.ceil(target_tiles / right_blocks)), right_blocks
    return left_blocks, max(right_blocks, math.ceil(target_tiles / left_blocks))


def _with_keyed_grid(
    left: DataFrame, right: DataFrame, by: Sequence[str], side: int, split_right: bool
) -> list[DataFrame]:
    """Add per-key block counts to both tables, joining only the keys that need multiple tiles."""
    key_rows = left.select(*by, lit(True).alias("_left"))
    if split_right:
        key_rows = key_rows.union(right.select(*by, lit(False)))
    axis_filters = zip(_AXIS_COLUMNS, (col("_left"), ~col("_left")))
    grid = key_rows.groupBy(*by).agg(
        *[
            ceil(count_if(condition) / side).alias(axis)
            for axis, condition in axis_filters
        ]
    )
    skewed_keys = MaterializedTable(grid.where(greatest(*_AXIS_COLUMNS) > 1))
    if not skewed_keys.rows:
        return [
            df.withColumns(dict.fromkeys(_AXIS_COLUMNS, lit(1))) for df in (left, right)
        ]
    block_counts = {axis: greatest(axis, lit(1)) for axis in _AXIS_COLUMNS}
    return [
        df.join(skewed_keys.frame, list(by), "left").withColumns(block_counts)
        for df in (left, right)
    ]


def _assign_tiles(
    left: DataFrame, right: DataFrame, ids: tuple[str, str]
) -> list[DataFrame]:
    """Hash each row into one block along its own axis, and replicate it along the other."""
    return [
        df.select(
            *df.drop(*_AXIS_COLUMNS).columns,
            bucket(col(axis), id_col).alias(axis),
            explode(sequence(lit(0), col(other_axis).cast("bigint") - 1)).alias(
                other_axis
            ),
        )
        for df, id_col, axis, other_axis in zip(
            (left, right), ids, _AXIS_COLUMNS, reversed(_AXIS_COLUMNS)
        )
    ]


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    reduce_tile: Callable[[pa.Table, pa.Table], dict],
    schema: str,
    *,
    ids: tuple[str, str],
    side: int,
    by: Sequence[str] = (),
    split_right: bool = True,
    symmetric: bool = False,
) -> DataFrame:
    """Apply ``reduce_tile`` to tiles that cover each left-right row pair of a ``by`` key once.

    ``ids`` names the left and right columns that uniquely identify a row within a key.
    ``reduce_tile`` receives two non-empty blocks of up to about ``side`` rows, sorted by those
    ids, and returns the columns of ``schema``. The ``by`` columns are added to its result.
    Both inputs are read twice, once for counting and once for tiling. Callers that already bound
    the right rows of each ``by`` key can keep them in one block with ``split_right=False``.
    With ``symmetric``, both inputs must be the same keyed table, and each unordered pair of blocks
    is processed once.
    """
    side = min(side, max_task_rows(left.sparkSession))
    if by:
        tile_keys = [*by, *_AXIS_COLUMNS]
        inputs = _with_keyed_grid(left, right, by, side, split_right)
        tile_filter = col("_down") <= col("_across") if symmetric else lit(True)
        left_tiled, right_tiled = (
            repartition_by_keys(replicated.where(tile_filter), *tile_keys)
            for replicated in _assign_tiles(*inputs, ids)
        )
    else:
        tile_keys = ["_tile"]
        left_blocks, right_blocks = _compute_grid_shape(left, right, side)
        inputs = (
            df.withColumns({"_down": lit(left_blocks), "_across": lit(right_blocks)})
            for df in (left, right)
        )
        tile_index = (col("_down") * right_blocks + col("_across")).cast("int")
        left_tiled, right_tiled = (
            partition_by_index(
                replicated.withColumn("_tile", tile_index),
                "_tile",
                left_blocks * right_blocks,
            )
            for replicated in _assign_tiles(*inputs, ids)
        )

    output_schema = StructType(
        [left.schema[name] for name in by] + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_tile(left_block, right_block):
        if not left_block.num_rows or not right_block.num_rows:
            return arrow_schema.empty_table()
        reduced = pa.table(
            reduce_tile(left_block.sort_by(ids[0]), right_block.sort_by(ids[1]))
        )
        for name in by:
            reduced = reduced.append_column(
                name, pa.repeat(left_block[name][0], len(reduced))
            )
        return reduced.select(arrow_schema.names).cast(arrow_schema)

    # Re-alias the right columns to avoid ambiguous references when both sides share a source table.
    right_tiled = right_tiled.toDF(*right_tiled.columns)
    return (
        left_tiled.groupBy(*tile_keys)
        .cogroup(right_tiled.groupBy(*tile_keys))
        .applyInArrow(process_tile, output_schema)
    )
