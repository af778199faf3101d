"""Merge a cohort's overlapping deletions and duplications into copy-number variable (CNV) regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svframes.functions.calls import span
from svframes.functions.genotypes import is_carrier
from svframes.operators.intervals import TILE_BITS, union_in_tiles
from svframes.operators.ordering import add_window_columns
from svframes.workspace import materialize

_BREAKPOINT_KEY = ["chrom", "start_pos"]
_REGION_KEY = ["chrom", "region_no"]


def find_cnv_regions(calls: DataFrame, n_samples: int) -> DataFrame:
    """Return one row per cluster of transitively overlapping deletions and duplications with a carrier genotype.

    A sweep line over the breakpoints finds the clusters without a self-join. Coordinates are doubled
    so that a span ends half a base after its last position, which keeps book-ended spans separate.
    """
    carrier_calls = calls.filter(
        F.col("svtype").isin("DEL", "DUP") & is_carrier("gt")
    ).withColumns(span())
    scaled = carrier_calls.withColumns(
        {"start_pos": 2 * F.col("span_start"), "stop_pos": 2 * F.col("span_end") + 1}
    )
    distinct_spans = scaled.groupBy(
        *_BREAKPOINT_KEY, "stop_pos", "sample_name", "svtype"
    ).agg(F.count_distinct("call_id").alias("calls"))
    spans = materialize(distinct_spans)
    breakpoints = _sweep_breakpoints(spans)

    extents = breakpoints.groupBy(*_REGION_KEY).agg(
        F.shiftright(F.min("start_pos"), 1).alias("region_start"),
        F.shiftright(F.max("start_pos"), 1).alias("region_end"),
        F.max("depth").alias("peak_samples"),
    )
    svtype_flags = {
        name: F.bool_or(F.col("svtype") == svtype)
        for name, svtype in (("n_loss", "DEL"), ("n_gain", "DUP"))
    }
    carrier_counts = (
        spans.join(breakpoints, _BREAKPOINT_KEY)
        .groupBy(*_REGION_KEY, "sample_name")
        .agg(
            F.sum("calls").alias("calls"),
            *(flag.alias(name) for name, flag in svtype_flags.items()),
        )
        .groupBy(*_REGION_KEY)
        .agg(
            F.sum("calls").alias("n_calls"),
            F.count("*").alias("n_samples"),
            *(F.count_if(name).alias(name) for name in svtype_flags),
        )
    )
    return extents.join(carrier_counts, _REGION_KEY).select(
        "chrom",
        "region_start",
        "region_end",
        "n_calls",
        "n_samples",
        *svtype_flags,
        "peak_samples",
        (F.col("n_samples") / n_samples).alias("frequency"),
    )


def _sweep_breakpoints(spans: DataFrame) -> DataFrame:
    """Return each position where a span starts or the sample ``depth`` changes, with its region number."""
    sample_intervals = union_in_tiles(spans, ["sample_name", "chrom"])
    events = sample_intervals.selectExpr(
        "chrom", "stack(2, start_pos, 1, stop_pos, -1) AS (start_pos, change)"
    )
    deltas = (
        events.union(spans.select(*_BREAKPOINT_KEY, F.lit(0)))
        .groupBy(*_BREAKPOINT_KEY)
        .agg(F.sum("change").alias("change"))
    )
    breakpoints = materialize(deltas)
    tile = F.shiftright("start_pos", TILE_BITS)
    for running_sums in (
        {"depth": F.col("change")},
        {"region_no": (F.col("depth") == F.col("change")).cast("int")},
    ):
        breakpoints = materialize(
            add_window_columns(
                breakpoints, ["chrom"], tile, ["start_pos"], running_sums
            )
        )
    return breakpoints
