"""Sorting and window operations that scale to large or skewed groups.

A window function runs each group in one task, and one chromosome or sample may hold much of a table.
These operators split groups into partitions, compute within each partition, and combine the
results using one summary row per partition and group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from svframes.functions.text import array_literal, floor_div
from svframes.workspace import lookup_table, materialize


def sort_by_range(
    df: DataFrame, keys: Sequence[str], ranged: bool = False
) -> DataFrame:
    """Sort into evenly sized range partitions. Set ``ranged`` to skip the shuffle for range-partitioned input."""
    if not keys:
        return df
    return (df if ranged else df.repartitionByRange(*keys)).sortWithinPartitions(*keys)


def group_by_selective_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` with bigint columns first, for aggregating strings, structs or arrays.

    Spark uses sort-based aggregation for these types, which is much faster with a high-cardinality
    leading key, so positions and IDs go before names.
    """
    dtypes = dict(df.dtypes)
    return df.groupBy(*sorted(keys, key=lambda key: dtypes[key] != "bigint"))


def keep_last(
    df: DataFrame, keys: Sequence[str], order_col: str, *aggregates: Column
) -> DataFrame:
    """Return the row with the largest ``order_col`` per key, plus ``aggregates`` over all rows for that key."""
    return _select_row_per_key(df, keys, F.max_by, order_col, aggregates)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_col: str, *aggregates: Column
) -> DataFrame:
    """Return the row with the smallest ``order_col`` per key, plus ``aggregates`` over all rows for that key."""
    return _select_row_per_key(df, keys, F.min_by, order_col, aggregates)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    selector: Callable,
    order_col: str,
    aggregates: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected = group_by_selective_keys(df, keys).agg(
        selector(F.struct(*value_cols), order_col).alias("_row"), *aggregates
    )
    return selected.select("*", "_row.*").drop("_row")


def add_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number. ``order_cols`` must be a unique key; the output is range-partitioned by it."""
    partitioned, partition_stats = _range_partition_with_counts(df, [], order_cols)
    # Safe to collect: there is one row per shuffle partition, regardless of input size.
    stats_by_partition = {stats["_slice"]: stats for stats in partition_stats.collect()}
    offsets = [0] * (max(stats_by_partition, default=0) + 1)
    n_preceding = 0
    for partition_id, stats in sorted(stats_by_partition.items()):
        offsets[partition_id] = n_preceding + 1 - stats["_first"]
        n_preceding += stats["_rows"]
    row_number = F.col("_place") + F.get(array_literal(offsets, "bigint"), "_slice")
    return partitioned.withColumn(output_col, row_number).drop("_slice", "_place")


def add_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    ranged: bool = False,
    partition_row_col: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, along with ``group_size``.

    ``order_cols`` must be unique within a group, and ``group_cols`` must not be null.
    Set ``ranged`` to skip repartitioning when the input is a checkpoint range-partitioned by both.
    ``partition_row_col`` names a second row number that restarts at 1 in each partition a group spans.
    """
    partitioned, partition_stats = _range_partition_with_counts(
        df, group_cols, order_cols, ranged
    )
    group_window = Window.partitionBy(*group_cols)
    n_preceding = F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_rows")
    offsets = partition_stats.withColumns(
        {
            "_offset": n_preceding + 1 - F.col("_first"),
            "group_size": F.sum("_rows").over(group_window),
        }
    )
    # Only a broadcast join preserves the range partitioning. The lookup has one row per group and partition.
    lookup = F.broadcast(materialize(offsets)) if ranged else lookup_table(offsets)
    row_numbers = [(F.col("_place") + F.col("_offset")).alias(output_col)]
    if partition_row_col:
        row_numbers.append(
            (F.col("_place") - F.col("_first") + 1).alias(partition_row_col)
        )
    return partitioned.join(lookup, ["_slice", *group_cols]).select(
        *df.columns, *row_numbers, "group_size"
    )


def _range_partition_with_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    ranged: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the sorted rows, and the row count and first row ID for each partition and group.

    ``_slice`` is the partition ID and ``_place`` is a row ID that is consecutive within a partition.
    Checkpointing fixes the sampled range boundaries so all downstream reads see the same partitions.
    """
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed = sort_by_range(df, [*group_cols, *order_cols], ranged).withColumns(id_cols)
    partitioned = indexed if ranged else materialize(indexed)
    return partitioned, partitioned.groupBy("_slice", *group_cols).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows")
    )


def add_window_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    block_id: Column,
    order_cols: Sequence[str],
    running: Mapping[str, Column],
    following: Mapping[str, str] | None = None,
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add cumulative sums (``running``), lead values (``following``) and totals (``overall``) per group.

    ``block_id`` splits a group into blocks of bounded size and must increase with ``order_cols``,
    which must be unique within a block. Source columns in ``following`` must increase as well.
    Keys must not be null. The input is read twice, so it should be materialized or come directly
    from a shuffle.
    """
    following, overall = following or {}, overall or {}
    with_block_id = df.withColumn("_block", block_id)
    keys = [*group_cols, "_block"]
    block_stats = with_block_id.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in {**running, **overall}.items()),
        *(F.min(source).alias(name) for name, source in following.items()),
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_block")
    cross_block_stats = block_stats.select(
        *keys,
        *(
            (F.sum(name).over(group_window) - F.col(name)).alias(f"_earlier_{name}")
            for name in running
        ),
        *(
            F.lead(name).over(group_window).alias(f"_later_{name}")
            for name in following
        ),
        *(
            F.sum(name).over(Window.partitionBy(*group_cols)).alias(name)
            for name in overall
        ),
    )

    # Including the group totals in the partition keys lets Spark push filters on them below the shuffle.
    block_window = Window.partitionBy(*keys, *overall).orderBy(*order_cols)
    return with_block_id.join(cross_block_stats, keys).select(
        *df.columns,
        *(
            (F.sum(value).over(block_window) + F.col(f"_earlier_{name}")).alias(name)
            for name, value in running.items()
        ),
        *(
            F.coalesce(F.lead(source).over(block_window), f"_later_{name}").alias(name)
            for name, source in following.items()
        ),
        *overall,
    )


def tile_number(row_number: Column, n_rows: Column, n_tiles: int) -> Column:
    """Compute SQL NTILE from a row number and group size. Tiles are nearly equal in size, with larger ones first."""
    base_size = floor_div(n_rows, n_tiles)
    n_large_tiles = n_rows % n_tiles
    large_tile_rows = n_large_tiles * (base_size + 1)
    tile = F.when(
        row_number <= large_tile_rows, floor_div(row_number - 1, base_size + 1)
    ).otherwise(
        n_large_tiles
        + floor_div(row_number - 1 - large_tile_rows, F.greatest(base_size, F.lit(1)))
    )
    return (tile + 1).cast("int")
