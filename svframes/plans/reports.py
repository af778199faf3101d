"""Jobs that check and summarise the cohort's calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svframes import files
from svframes.functions.calls import CALLERS, MAX_DISTANCE, RECALL
from svframes.functions.genotypes import is_carrier
from svframes.functions.text import parse_unsigned_int
from svframes.operators import filters, partners, quality, sketches, statistics
from svframes.sinks.text import write_delimited
from svframes.sources import vcf
from svframes.sources.inputs import read_call_set
from svframes.sources.lines import read_raw_lines
from svframes.sources.tables import read_table
from svframes.workspace import measure, resolve_output_folder

__all__ = [
    "check_sample_manifest",
    "vcf_summary_stats",
    "vcf_sample_stats",
    "caller_agreement",
    "sample_qc_outliers",
    "sv_density_windows",
    "approx_distinct_sites",
    "approx_size_quantiles",
    "approx_sample_similarity",
]


def check_sample_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before a run that every sample has an alignment, an index and calls from both callers."""
    manifest = read_table(spark, data_dir, "sample_manifest")
    calls = read_table(spark, data_dir, "sv_calls")
    return quality.sample_readiness(manifest, calls)


def vcf_summary_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vcf_files: str | None = None,
) -> DataFrame:
    """Report each VCF file's sample count and record counts by type: SNPs, MNPs, indels and others.

    Writes the report and the total SNP count, which the concordance jobs take as n_sites.
    """
    folder = resolve_output_folder(spark, out_dir, "vcf-stats")
    records = vcf.records(
        vcf.check_lines(read_raw_lines(spark, data_dir, "vcf", vcf_files)),
        keep=("n_fields",),
    )
    n_samples = F.greatest(F.col("n_fields") - vcf.FIXED_FIELDS, F.lit(0)).cast(
        "bigint"
    )
    counts = statistics.record_counts(
        records.withColumn("n_samples", n_samples), ["file_name", "n_samples"]
    )
    report, metrics = measure(counts, snps=F.sum("n_snps"))
    write_delimited(report, f"{folder}/file_stats.tsv")
    files.write_text_atomic(
        spark, f"{folder}/snp_sites.tsv", f"n_snps\n{metrics['snps'] or 0}\n"
    )
    return report


def vcf_sample_stats(
    spark: SparkSession, data_dir: str, vcf_files: str | None = None
) -> DataFrame:
    """Compute each sample's genotype counts, singleton count and mean read depth across all VCF files."""
    sites = vcf.records(
        vcf.check_lines(read_raw_lines(spark, data_dir, "vcf", vcf_files)),
        keep=("fields", "samples"),
    )
    flagged = vcf.with_format_values(sites, "GT", "cells").withColumn(
        "one_carrier", statistics.has_one_carrier("cells")
    )
    calls = vcf.sample_values(flagged, {"gt": "GT", "read_depth": "DP"})
    return statistics.genotype_counts(
        calls,
        ["sample_name"],
        F.avg(parse_unsigned_int("read_depth")).alias("mean_depth"),
    )


def caller_agreement(
    spark: SparkSession, data_dir: str, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Compute how often the other caller found the same variant, per sample, caller and SV type.

    A call is confirmed by any call from the other caller with both breakpoints within max_distance.
    """
    return partners.compute_caller_agreement(
        read_table(spark, data_dir, "sv_calls"), max_distance
    )


def sample_qc_outliers(
    spark: SparkSession, data_dir: str, mads: float = quality.OUTLIER_MADS
) -> DataFrame:
    """Flag libraries whose discovery call count is over ``mads`` median absolute deviations from the median."""
    return quality.outlier_libraries(read_table(spark, data_dir, "sv_calls"), mads)


def sv_density_windows(
    spark: SparkSession,
    data_dir: str,
    size: int = quality.WINDOW_SIZE,
    step: int = quality.WINDOW_STEP,
) -> DataFrame:
    """Find hotspots by counting passing variants with a carrier genotype in sliding windows along the genome."""
    return quality.density_windows(
        filters.filter_passing_carriers(read_table(spark, data_dir, "sv_calls")),
        size,
        step,
    )


def approx_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the discovery curve: the cumulative count of distinct passing sites as samples are added."""
    calls = filters.filter_by_call_sets(
        read_table(spark, data_dir, "sv_calls"), *CALLERS
    )
    return sketches.estimate_discovery_curve(filters.passing(calls))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate size quantiles per call set and SV type, to help choose the minimum and maximum size."""
    return sketches.estimate_size_quantiles(read_table(spark, data_dir, "sv_calls"))


def approx_sample_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for duplicate or swapped samples using the estimated overlap of the variants they carry."""
    return sketches.estimate_sample_similarity(
        read_call_set(spark, data_dir, RECALL).filter(is_carrier("gt"))
    )
