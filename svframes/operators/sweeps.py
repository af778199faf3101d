"""Selective sweep analysis: identify each chromosome's dominant haplotype and its carriers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svframes.operators.dosages import site_id
from svframes.operators.intervals import explode_bins
from svframes.operators.sample_merge import SITE_KEY
from svframes.workspace import run_concurrently, lookup_table, materialize

# Chromosomes included in the summary, and those never flagged as swept regardless of haplotype fraction.
CHROMOSOMES = ("I", "II", "III", "IV", "V", "X")
NEVER_SWEPT = ("II", "III")

# An isotype is swept if both its fraction and its longest run of the swept haplotype exceed these thresholds.
MIN_SWEPT_FRACTION = 0.03
MIN_SWEPT_RUN_LENGTH = 100_000

_RUN_BIN_BITS = 17


def _sum_run_lengths(runs: DataFrame) -> DataFrame:
    """Aggregate runs by chromosome, isotype and haplotype, and materialize the result for reuse by several steps."""
    run_totals = runs.groupBy("chrom", "isotype", "haplotype").agg(
        F.sum("hap_length").alias("length"),
        F.max("hap_length").alias("longest"),
        F.count("*").alias("n_runs"),
    )
    return materialize(run_totals)


def _find_swept_haplotypes(runs: DataFrame, length_col: str) -> DataFrame:
    """Select each chromosome's ``swept_haplotype`` by largest total length, taking the first by name in a tie."""
    totals = runs.groupBy("chrom", "haplotype").agg(F.sum(length_col).alias("total"))
    longest_haplotype = F.min_by("haplotype", F.struct(-F.col("total"), "haplotype"))
    return totals.groupBy("chrom").agg(longest_haplotype.alias("swept_haplotype"))


def sum_haplotype_lengths(runs: DataFrame) -> DataFrame:
    """Sum each haplotype's length per chromosome and flag the longest as swept."""
    run_totals = _sum_run_lengths(runs)
    haplotype_totals = run_totals.groupBy("chrom", "haplotype").agg(
        F.sum("length").alias("total_length"),
        F.sum("n_runs").alias("n_runs"),
        F.count("*").alias("n_isotypes"),
    )
    isotype_counts = run_totals.groupBy("chrom").agg(
        F.count_distinct("isotype").alias("chrom_isotypes")
    )
    chrom_stats = lookup_table(
        isotype_counts.join(_find_swept_haplotypes(run_totals, "length"), "chrom")
    )
    is_swept_haplotype = F.col("haplotype") == F.col("swept_haplotype")
    return (
        haplotype_totals.join(chrom_stats, "chrom")
        .withColumn("is_swept_haplotype", is_swept_haplotype)
        .drop("swept_haplotype")
    )


def compute_swept_fractions(
    runs: DataFrame,
    min_fraction: float = MIN_SWEPT_FRACTION,
    min_run_length: int = MIN_SWEPT_RUN_LENGTH,
) -> DataFrame:
    """Compute each isotype's swept haplotype length as a fraction of the per-chromosome maximum across isotypes."""
    is_swept_haplotype = F.col("haplotype") == F.col("swept_haplotype")
    run_totals = _sum_run_lengths(runs)
    swept_lengths = (
        run_totals.join(
            lookup_table(_find_swept_haplotypes(run_totals, "length")), "chrom"
        )
        .groupBy("chrom", "isotype", "swept_haplotype")
        .agg(
            F.sum(F.when(is_swept_haplotype, F.col("length")).otherwise(0)).alias(
                "swept_length"
            ),
            F.bool_or(is_swept_haplotype & (F.col("longest") > min_run_length)).alias(
                "has_long_run"
            ),
        )
    )
    rank_window = Window.partitionBy("chrom").orderBy(F.desc("swept_length"), "isotype")
    fraction = F.col("swept_length") / F.first("swept_length").over(rank_window)
    return swept_lengths.select(
        "chrom",
        "isotype",
        "swept_haplotype",
        "swept_length",
        fraction.alias("hap_share"),
        ((fraction > min_fraction) & F.col("has_long_run")).alias("is_swept"),
        F.row_number().over(rank_window).cast("bigint").alias("share_rank"),
    )


def mark_swept_runs(
    runs: DataFrame,
    min_fraction: float = MIN_SWEPT_FRACTION,
    min_run_length: int = MIN_SWEPT_RUN_LENGTH,
) -> DataFrame:
    """Annotate each run with its isotype's swept fraction and rank, and flag runs that support the sweep."""
    runs = materialize(runs)
    fractions = compute_swept_fractions(runs).select(
        "chrom", "isotype", "swept_haplotype", "hap_share", "share_rank"
    )
    is_swept_haplotype = F.col("haplotype") == F.col("swept_haplotype")
    is_swept_run = (
        is_swept_haplotype
        & (F.col("hap_length") > min_run_length)
        & (F.col("hap_share") > min_fraction)
    )
    return runs.join(lookup_table(fractions), ["chrom", "isotype"]).withColumn(
        "is_swept_run", is_swept_run
    )


def sweep_summary(
    fractions: DataFrame,
    chroms: Sequence[str] = CHROMOSOMES,
    never_swept: Sequence[str] = NEVER_SWEPT,
) -> DataFrame:
    """Pivot to one row per isotype, with a sweep flag and fraction for each of ``chroms`` and a count of set flags."""

    def pivot_value(chrom: str, col_name: str) -> Column:
        return F.max(F.when(F.col("chrom") == chrom, F.col(col_name)))

    flags = {
        chrom: F.lit(False) if chrom in never_swept else pivot_value(chrom, "is_swept")
        for chrom in chroms
    }
    return fractions.groupBy("isotype").agg(
        *(flag.alias(f"swept_{chrom.lower()}") for chrom, flag in flags.items()),
        *(
            pivot_value(chrom, "hap_share").alias(f"{chrom.lower()}_hapshare")
            for chrom in chroms
        ),
        sum(flag.cast("int") for flag in flags.values()).alias("swept_chroms"),
    )


def count_carriers_by_sweep(dosages: DataFrame, runs: DataFrame) -> DataFrame:
    """Count samples and carriers on and off the swept haplotype at each site, excluding samples without runs."""
    runs = materialize(
        runs.select(
            "chrom", "isotype", "haplotype", "start_pos", "stop_pos", "hap_length"
        )
    )
    swept_haplotypes, isotypes = run_concurrently(
        runs.sparkSession,
        partial(
            lookup_table,
            _find_swept_haplotypes(runs, "hap_length").toDF("chrom", "haplotype"),
        ),
        partial(
            lookup_table,
            runs.selectExpr("isotype AS sample_name", "true AS has_runs").distinct(),
        ),
    )
    binned_runs = runs.join(
        swept_haplotypes, ["chrom", "haplotype"], "left_semi"
    ).select(
        F.col("chrom").alias("run_chrom"),
        "isotype",
        "start_pos",
        "stop_pos",
        explode_bins(F.col("start_pos"), F.col("stop_pos") - 1, _RUN_BIN_BITS).alias(
            "bin"
        ),
    )
    pos = F.col("pos")
    join_conditions = [
        F.shiftright(pos, _RUN_BIN_BITS) == F.col("bin"),
        F.col("chrom") == F.col("run_chrom"),
        F.col("sample_name") == F.col("isotype"),
        (F.col("start_pos") <= pos) & (pos < F.col("stop_pos")),
    ]
    is_eligible = F.col("has_runs") & F.col("dosage").isNotNull()
    on_sweep = F.col("isotype").isNotNull()
    is_carrier = F.col("dosage") > 0
    count_conditions = {
        "n_on": on_sweep,
        "carriers_on": on_sweep & is_carrier,
        "n_off": ~on_sweep,
        "carriers_off": ~on_sweep & is_carrier,
    }
    sites = (
        dosages.join(isotypes, "sample_name", "left")
        .join(binned_runs, join_conditions, "left")
        .groupBy(*SITE_KEY)
        .agg(
            site_id(),
            *(
                F.count_if(is_eligible & condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        .filter(F.col("n_on") + F.col("n_off") > 0)
    )
    carrier_rate_diff = F.try_divide("carriers_on", "n_on") - F.try_divide(
        "carriers_off", "n_off"
    )
    return sites.select(
        "site_id",
        "chrom",
        "pos",
        *count_conditions,
        carrier_rate_diff.alias("carrier_gap"),
    )
