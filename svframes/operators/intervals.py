"""Genomic interval joins and unions, implemented with equi-joins and bounded window partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svframes.functions.calls import overlaps
from svframes.functions.text import array_literal
from svframes.operators.joins import skew_join
from svframes.workspace import measure

BIN_BITS = 14
TILE_BITS = 20
_BIN_BITS_STEP = 8


def bin_index(position: Column, bits: Column | int) -> Column:
    """Return the index of the bin containing ``position``, for bins of 2**bits bases."""
    return F.call_function("shiftright", position, F.lit(bits))


def explode_bins(start: Column, end: Column, bits: Column | int) -> Column:
    """Explode to one row per bin of 2**bits bases from ``start`` to ``end``, inclusive."""
    return F.explode(F.sequence(bin_index(start, bits), bin_index(end, bits)))


def overlap_join(
    spans: DataFrame, features: DataFrame, bin_bits: int = BIN_BITS
) -> DataFrame:
    """Join (chrom, span_start, span_end) rows to the (chrom, first_base, last_base) rows they overlap.

    Both sides are exploded into genomic bins. To avoid duplicates, a pair is emitted only in the bin
    of its first overlapping base. Spans that would cover more than 256 bins use wider bins, and features
    are replicated for every bin width in use. A skew join distributes hot bins across tasks.
    """
    start, end, first_base, last_base, bits = map(
        F.col, ("span_start", "span_end", "first_base", "last_base", "_bits")
    )
    n_bins = bin_index(end, bin_bits) - bin_index(start, bin_bits) + 1
    extra_bits = (F.log2(n_bins) / _BIN_BITS_STEP).cast("int") * _BIN_BITS_STEP
    spans_with_bits, metrics = measure(
        spans.withColumn("_bits", bin_bits + extra_bits), widths=F.collect_set("_bits")
    )

    left = spans_with_bits.withColumn("_bin", explode_bins(start, end, bits))
    right = features.withColumn(
        "_bits", F.explode(array_literal(metrics["widths"], "int"))
    )
    candidates = skew_join(
        left,
        right.withColumn("_bin", explode_bins(first_base, last_base, bits)),
        ["_bin", "_bits", "chrom"],
    )
    is_first_overlap_bin = bin_index(F.greatest(start, first_base), bits) == F.col(
        "_bin"
    )
    return candidates.filter(
        overlaps(start, end, first_base, last_base) & is_first_overlap_bin
    ).drop("_bin", "_bits")


def union_in_tiles(
    intervals: DataFrame, group_cols: Sequence[str], tile_bits: int = TILE_BITS
) -> DataFrame:
    """Return the union of non-empty, half-open (start_pos, stop_pos) intervals, split at ``tile`` boundaries.

    Intervals with the same start are aggregated first, so a window partition has at most one row per base in its tile.
    """
    start = F.col("start_pos")
    stop = F.col("stop_pos")
    tile = F.col("tile")
    tiled = intervals.withColumn("tile", explode_bins(start, stop - 1, tile_bits))
    longest_per_start = tiled.groupBy(
        *group_cols,
        "tile",
        F.greatest(start, F.shiftleft(tile, tile_bits)).alias("start_pos"),
    ).agg(F.max(F.least(stop, F.shiftleft(tile + 1, tile_bits))).alias("stop_pos"))
    return _merge_contiguous_intervals(longest_per_start, [*group_cols, "tile"])


def union_intervals(
    intervals: DataFrame, group_cols: Sequence[str], tile_bits: int = TILE_BITS
) -> DataFrame:
    """Merge overlapping or adjacent intervals into contiguous blocks.

    Only intervals that touch a tile boundary can continue in another tile, so only those are merged across tiles.
    """
    tiled = union_in_tiles(intervals, group_cols, tile_bits)
    tile_width = 1 << tile_bits
    is_interior = (F.col("start_pos") % tile_width != 0) & (
        F.col("stop_pos") % tile_width != 0
    )
    regrouped = tiled.withColumn("tile", F.when(is_interior, F.col("tile")))
    return _merge_contiguous_intervals(regrouped, [*group_cols, "tile"]).drop("tile")


def _merge_contiguous_intervals(
    intervals: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("start_pos")
    max_previous_stop = F.max("stop_pos").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_opens", F.col("start_pos") > max_previous_stop)
        .withColumn(
            "_block",
            F.count_if("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*group_cols, "_block")
        .agg(F.min("start_pos").alias("start_pos"), F.max("stop_pos").alias("stop_pos"))
        .drop("_block")
    )
