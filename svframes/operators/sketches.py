"""Cohort-wide estimates from mergeable sketches, so that only the sketches are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from svframes.functions.calls import call_end, sv_size
from svframes.functions.text import array_literal
from svframes.operators.cohort import Cohort
from svframes.operators.relationship import jaccard
from svframes.workspace import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
COUNT_SKETCH_BITS = 15
SKETCH_SLOTS = 16_384


def estimate_discovery_curve(calls: DataFrame) -> DataFrame:
    """Estimate per-sample and cumulative distinct site counts in sample name order, with about 0.6% error."""
    site_hash = F.xxhash64("chrom", "pos", "end_pos", "svtype", F.isnull("end_pos"))
    sketches = calls.groupBy("sample_name").agg(
        F.hll_sketch_agg(site_hash, COUNT_SKETCH_BITS).alias("sites")
    )
    # This unpartitioned window processes only one sketch per sample, not the individual calls.
    cumulative_window = Window.orderBy("sample_name").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return sketches.select(
        "sample_name",
        F.count("*").over(cumulative_window).alias("sample_no"),
        F.hll_sketch_estimate("sites").alias("own_sites"),
        F.hll_sketch_estimate(F.hll_union_agg("sites").over(cumulative_window)).alias(
            "cumulative_sites"
        ),
    )


def estimate_size_quantiles(
    calls: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate size percentiles per call set and SV type, with a rank error of at most 0.1%."""
    sizes = (
        calls.select("call_id", "call_set", "svtype", sv_size().alias("size"))
        .dropna(subset="size")
        .distinct()
    )
    quantiles = F.percentile_approx("size", [pct / 100 for pct in percentiles], 1000)
    percentile_sizes = F.arrays_zip(
        array_literal(percentiles, "int").alias("pct"), "sv_size"
    )
    return (
        sizes.groupBy("call_set", "svtype")
        .agg(F.count("*").alias("n_calls"), quantiles.alias("sv_size"))
        .select("call_set", "svtype", "n_calls", F.inline(percentile_sizes))
        .select("call_set", "svtype", "pct", "n_calls", "sv_size")
    )


def estimate_sample_similarity(
    carrier_calls: DataFrame, n_slots: int = SKETCH_SLOTS
) -> DataFrame:
    """Estimate the Jaccard index of each sample pair's sites using one-permutation hashing (Li et al. 2012).

    Sites are hashed into slots, and a sample's sketch holds its minimum hash per slot. This bounds each
    sketch at ``n_slots`` entries, regardless of other samples. The default gives a standard error below 0.004.
    """
    site_hash = F.xxhash64("chrom", "pos", call_end(), "alt_allele")
    by_slot = carrier_calls.groupBy(
        "sample_name", F.pmod(site_hash, n_slots).alias("slot")
    )
    sketches = materialize(by_slot.agg(F.min(site_hash).alias("least")))
    cohort = Cohort.of(sketches)
    return jaccard(cohort.widen(sketches, ["slot"], "least"), cohort)
