"""Split chromosomes into segments at IBD match breakpoints and group the strains in each segment."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svframes.arrays import min_component_labels, to_lists
from svframes.functions.text import floor_div
from svframes.operators.cohort import SampleIndex
from svframes.operators.intervals import TILE_BITS, union_intervals
from svframes.operators.ordering import add_row_number, add_window_columns
from svframes.workspace import (
    run_concurrently,
    repartition_by_key,
    lookup_table,
    materialize,
    measure,
    pickle_module_by_value,
)

pickle_module_by_value(__name__)

# Maps outdated strain names to their replacements.
STRAIN_ALIASES = {"PX174": "RC301"}

# A tile's bitmask has one bit per segment, plus one for the segment preceding the tile.
_MASK_BITS = 64
_SEGMENTS_PER_TILE = _MASK_BITS - 1
_PAIRS_PER_BATCH = 50_000
_CELLS_PER_TASK = 2_000_000


def rename_strains(
    matches: DataFrame, aliases: Mapping[str, str] = STRAIN_ALIASES
) -> DataFrame:
    return (
        matches.replace(dict(aliases), subset=["strain1", "strain2"])
        if aliases
        else matches
    )


def _filter_valid_matches(matches: DataFrame) -> DataFrame:
    """Keep matches between two different strains that cover at least one base."""
    return matches.filter(
        (F.col("stop_pos") > F.col("start_pos"))
        & (F.col("strain1") != F.col("strain2"))
    )


def _block(position_col: str) -> Column:
    # A non-nullable block ID avoids a null filter, which would stop the prefix scan from reusing its input's shuffle.
    return F.zeroifnull(F.shiftright(position_col, TILE_BITS))


def build_numbered_intervals(
    starts: DataFrame,
    partition_cols: list[str],
    running_sums: Mapping[str, Column],
    lead_col: str = "start_pos",
) -> DataFrame:
    """Build an interval from each distinct start_pos to the next row's ``lead_col`` and add ``running_sums``.

    Rows are grouped by ``partition_cols``. The last row of each group gets a null stop_pos.
    """
    return add_window_columns(
        starts,
        partition_cols,
        _block("start_pos"),
        ["start_pos"],
        running_sums,
        following={"stop_pos": lead_col},
    )


def compute_breakpoints(matches: DataFrame) -> DataFrame:
    """Return a numbered segment starting at each distinct breakpoint, with the number of matches covering it."""
    depth_delta = (F.col("stop_pos") > F.col("start_pos")).cast("int")
    endpoints = F.array(
        F.struct(F.col("start_pos"), depth_delta.alias("change")),
        F.struct(F.col("stop_pos").alias("start_pos"), (-depth_delta).alias("change")),
    )
    breakpoints = (
        matches.select("chrom", F.inline(endpoints))
        .groupBy("chrom", "start_pos")
        .agg(F.sum("change").alias("change"))
    )
    return build_numbered_intervals(
        breakpoints, ["chrom"], {"segment_no": F.lit(1), "n_matches": F.col("change")}
    ).drop("change")


def compute_segment_depth(matches: DataFrame, min_size: int) -> DataFrame:
    """Return segments longer than ``min_size`` with their depth. Segments are numbered before filtering."""
    chroms = add_row_number(matches.select("chrom").distinct(), ["chrom"], "chrom_no")
    long_segments = compute_breakpoints(matches).filter(
        F.col("stop_pos") - F.col("start_pos") > min_size
    )
    return long_segments.join(lookup_table(chroms), "chrom").select(
        "chrom",
        F.col("chrom_no").cast("int"),
        "segment_no",
        "start_pos",
        "stop_pos",
        "n_matches",
    )


def compute_segment_groups(
    matches: DataFrame, min_size: int = 0
) -> tuple[DataFrame, SampleIndex]:
    """Return the connected components of strains in each segment longer than ``min_size``, and the strain index.

    There is one row per breakpoint; the last on each chromosome has no stop_pos and no edges. Three arrays
    are indexed by strain: the first strain in its component (``leaders``), the component size (``sizes``),
    and its leader in the preceding segment (``previous``), which ends at ``previous_stop``.
    """
    strains, (segments, metrics) = run_concurrently(
        matches.sparkSession,
        partial(SampleIndex.of, matches, F.explode(F.array("strain1", "strain2"))),
        partial(
            measure,
            compute_breakpoints(matches).drop("n_matches"),
            segments=F.count("*"),
        ),
    )
    if min_size:
        segments, retained_segments = _drop_small_segments(segments, min_size)
    else:
        retained_segments = segments.withColumn("previous_stop", F.col("start_pos"))
    tiled = retained_segments.withColumn("tile", _tile_index("segment_no"))
    masks = _build_pair_masks(matches, segments, strains)
    n_strains = len(strains)
    n_tasks = metrics["segments"] * n_strains // _CELLS_PER_TASK
    segments_by_tile, masks_by_tile = (
        repartition_by_key(df, "chrom", "tile", tasks=n_tasks).groupBy("chrom", "tile")
        for df in (tiled, masks)
    )
    groups = segments_by_tile.cogroup(masks_by_tile).applyInArrow(
        lambda tile, pair_masks: _find_tile_components(tile, pair_masks, n_strains),
        "chrom string, segment_no bigint, start_pos bigint, stop_pos bigint, previous_stop bigint, "
        "leaders array<int>, sizes array<int>, previous array<int>",
    )
    return groups, strains


def _drop_small_segments(
    segments: DataFrame, min_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return all breakpoints, numbered by the first retained segment at or after each, and the retained segments."""
    is_retained = F.coalesce(
        F.col("stop_pos") - F.col("start_pos") > min_size, F.lit(True)
    ).cast("int")
    counted = add_window_columns(
        segments.drop("segment_no"),
        ["chrom"],
        _block("start_pos"),
        ["start_pos"],
        {"n_kept": is_retained},
    )
    numbered = materialize(
        counted.withColumn("segment_no", F.col("n_kept") + 1 - is_retained)
    )
    reversed_segments = numbered.filter(is_retained == 1).withColumns(
        {"back": -F.col("start_pos"), "back_stop": -F.col("stop_pos")}
    )
    retained_segments = add_window_columns(
        reversed_segments,
        ["chrom"],
        _block("back"),
        ["back"],
        {},
        following={"earlier": "back_stop"},
    )
    return numbered, retained_segments.select(
        *segments.columns, (-F.col("earlier")).alias("previous_stop")
    )


def _tile_index(segment_no_col: str) -> Column:
    return floor_div(F.col(segment_no_col) - 1, _SEGMENTS_PER_TILE)


def _build_pair_masks(
    matches: DataFrame, segments: DataFrame, strains: SampleIndex
) -> DataFrame:
    """Build a ``mask`` per tile and strain pair, with a bit set for each segment where the strains match.

    Matches are aggregated into the mask before the shuffle, so the cohort size bounds the work per
    tile regardless of match depth, and matches are never exploded into one row per segment.
    """
    edges = strains.numbered(
        strains.numbered(_filter_valid_matches(matches), "strain1", "one"),
        "strain2",
        "other",
    )
    for position_col, segment_no_col in (("start_pos", "first"), ("stop_pos", "after")):
        segment_numbers = segments.select(
            "chrom",
            F.col("start_pos").alias(position_col),
            F.col("segment_no").alias(segment_no_col),
        )
        edges = edges.join(segment_numbers, [position_col, "chrom"])
    coverage_mask = F.expr(
        f"shiftleft(-1L, int(greatest(first - tile * {_SEGMENTS_PER_TILE}, 0)))"
        f" & shiftrightunsigned(-1L, int(greatest(tile * {_SEGMENTS_PER_TILE} + {_MASK_BITS} - after, 0)))"
    )
    return (
        edges.withColumn(
            "tile", F.explode(F.sequence(_tile_index("first"), _tile_index("after")))
        )
        .groupBy(
            "chrom",
            "tile",
            F.least("one", "other").alias("one"),
            F.greatest("one", "other").alias("other"),
        )
        .agg(F.bit_or(coverage_mask).alias("mask"))
    )


def _find_tile_components(
    tile: pa.Table, pair_masks: pa.Table, n_strains: int
) -> pa.Table:
    """Find a tile's connected components, using a single graph with one node per (segment, strain)."""
    roots = np.arange(_MASK_BITS * n_strains)
    for batch in pair_masks.to_batches(_PAIRS_PER_BATCH):
        pair_idx, bit_idx = np.nonzero(
            batch["mask"].to_numpy()[:, None] >> np.arange(_MASK_BITS) & 1
        )
        src, dst = (
            roots[bit_idx * n_strains + batch[strain_col].to_numpy()[pair_idx]]
            for strain_col in ("one", "other")
        )
        roots = min_component_labels(len(roots), src, dst)[roots]

    bit_idx = (tile["segment_no"].to_numpy() - 1) % _SEGMENTS_PER_TILE + 1
    leaders, sizes = (
        values.astype(np.int32).reshape(-1, n_strains)
        for values in (roots % n_strains, np.bincount(roots)[roots])
    )
    array_cols = {
        "leaders": leaders[bit_idx],
        "sizes": sizes[bit_idx],
        "previous": leaders[bit_idx - 1],
    }
    segment_cols = {
        name: tile[name]
        for name in ("chrom", "segment_no", "start_pos", "stop_pos", "previous_stop")
    }
    return pa.table(
        segment_cols | {name: to_lists(values) for name, values in array_cols.items()}
    )


def compute_group_frequencies(groups: DataFrame, strains: SampleIndex) -> DataFrame:
    """Return one row per segment and group, with the fraction of all strains in that group."""
    members = groups.dropna(subset="stop_pos").select(
        "*", F.posexplode("leaders").alias("strain_no", "leader")
    )
    group_size = F.get("sizes", "strain_no").cast("bigint")
    return strains.named(
        members.filter(F.col("strain_no") == F.col("leader")),
        "strain_no",
        "first_strain",
    ).select(
        "chrom",
        "start_pos",
        "stop_pos",
        "first_strain",
        group_size.alias("n_strains"),
        (group_size / len(strains)).alias("frequency"),
    )


def homozygosity(groups: DataFrame, strains: SampleIndex) -> DataFrame:
    """Compute the per-segment probability that two randomly drawn strains belong to the same group."""
    # Summing each strain's group size gives the sum of the squared group sizes.
    sum_of_squares = F.aggregate(
        "sizes", F.lit(0).cast("bigint"), lambda acc, size: acc + size
    )
    return groups.dropna(subset="stop_pos").select(
        "chrom",
        "start_pos",
        "stop_pos",
        F.size(F.array_distinct("leaders")).cast("bigint").alias("n_groups"),
        (sum_of_squares / len(strains) ** 2).alias("homozygosity"),
    )


def find_shared_blocks(matches: DataFrame) -> DataFrame:
    """Summarize the genomic blocks shared by each strain pair, after merging overlapping matches."""
    pair_cols = {
        "strain_i": F.least("strain1", "strain2"),
        "strain_j": F.greatest("strain1", "strain2"),
    }
    length = F.col("stop_pos") - F.col("start_pos")
    return (
        union_intervals(
            _filter_valid_matches(matches).withColumns(pair_cols), [*pair_cols, "chrom"]
        )
        .groupBy(*pair_cols)
        .agg(
            F.count("*").alias("n_blocks"),
            F.count_distinct("chrom").alias("n_chroms"),
            F.sum(length).alias("shared_length"),
            F.max(length).alias("longest_block"),
        )
    )
