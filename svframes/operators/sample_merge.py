"""Merge single-sample calls into one row per site, with each sample's (sample_name, gt) in ``calls``.

Records are deduplicated to the latest per sample before aggregation, so the cohort size bounds each
site's array regardless of how often its records were reissued. Both steps share one shuffle, which
leaves the output range-partitioned by site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svframes.functions.calls import call_end, is_oversize, is_passing
from svframes.functions.genotypes import (
    NO_CALL,
    alt_alleles,
    called_alleles,
    missing_as_ref,
    remap_allele_indexes,
)
from svframes.functions.text import to_string_or_default, pieces
from svframes.operators.cohort import Cohort
from svframes.operators.ordering import group_by_selective_keys, keep_last

SITE_KEY = ["chrom", "pos", "end_pos", "alt_allele"]
_RECORD_COLUMNS = ["sample_name", "call_id", "gt", "qual", "filter_status"]


def _site_quality_aggregates() -> list[Column]:
    """Aggregate a site's maximum qual and its filter status: PASS if any record passes, else the first sample's."""
    status = F.when(F.bool_or(is_passing()), "PASS").otherwise(
        F.min_by("filter_status", "sample_name")
    )
    return [F.max("qual").alias("qual"), status.alias("filter_status")]


def merge_by_position(calls: DataFrame) -> DataFrame:
    """Merge the samples' alleles at each (chrom, pos) and remap their genotype indexes to match.

    The site uses the longest reference allele. For records with a shorter one, the missing suffix is
    appended to each plain-sequence alternate allele. Variant metadata comes from the first sample by name.
    """
    metadata_cols = ["end_pos", "svtype", "svlen", "contig"]
    projected = calls.select(
        "chrom", "pos", "ref_allele", "alt_allele", *_RECORD_COLUMNS, *metadata_cols
    )
    latest = keep_last(
        projected.repartitionByRange("chrom", "pos"),
        ["chrom", "pos", "sample_name"],
        "call_id",
    )
    record = F.struct(
        "sample_name", F.length("ref_allele").alias("ref_length"), "alt_allele", "gt"
    )
    sites = group_by_selective_keys(latest, ["chrom", "pos"]).agg(
        F.sort_array(F.collect_list(record)).alias("records"),
        F.min(F.struct(-F.length("ref_allele"), "ref_allele")).ref_allele.alias(
            "ref_allele"
        ),
        F.min_by(F.struct(*metadata_cols), "sample_name").alias("first"),
        *_site_quality_aggregates(),
    )

    def pad_alt_alleles(record: Column) -> Column:
        ref_suffix = F.substr("ref_allele", record.ref_length + 1)
        return F.transform(
            pieces(record.alt_allele, ","),
            lambda alt: F.when(
                alt.rlike(r"\A[A-Za-z]+\z"), F.concat(alt, ref_suffix)
            ).otherwise(alt),
        )

    def remap_call(record: Column, sample_alts: Column) -> Column:
        new_indexes = F.transform(
            sample_alts, lambda alt: F.array_position("alts", alt)
        )
        gt = to_string_or_default(
            remap_allele_indexes(record["gt"], new_indexes), NO_CALL
        )
        return F.struct(record.sample_name.alias("sample_name"), gt.alias("gt"))

    return (
        sites.withColumn("own_alts", F.transform("records", pad_alt_alleles))
        .withColumn("alts", F.array_distinct(F.flatten("own_alts")))
        .select(
            "chrom",
            "pos",
            "ref_allele",
            F.array_join("alts", ",").alias("alt_allele"),
            F.size("records").cast("bigint").alias("n_samples"),
            F.zip_with("records", "own_alts", remap_call).alias("calls"),
            "first.*",
            "qual",
            "filter_status",
        )
    )


def fill_missing_genotypes(sites: DataFrame) -> DataFrame:
    """Set every partially or fully missing genotype in ``calls`` to homozygous reference."""
    filled = F.transform(
        "calls", lambda call: call.withField("gt", missing_as_ref(call["gt"]))
    )
    return sites.withColumn("calls", filled)


def paste_square(calls: DataFrame) -> DataFrame:
    """Merge re-genotyped samples on the exact site key and flag sites with any ``oversize`` record."""
    metadata_cols = ["ref_allele", "svtype", "svlen"]
    projected = calls.withColumn("end_pos", call_end()).select(
        *SITE_KEY, *_RECORD_COLUMNS, *metadata_cols
    )
    latest = keep_last(
        projected.repartitionByRange(*SITE_KEY), [*SITE_KEY, "sample_name"], "call_id"
    )
    sites = group_by_selective_keys(latest, SITE_KEY).agg(
        F.collect_list(
            F.struct("sample_name", to_string_or_default("gt", NO_CALL).alias("gt"))
        ).alias("calls"),
        F.bool_or(is_oversize()).alias("oversize"),
        F.min_by(F.struct(*metadata_cols), "sample_name").alias("first"),
        *_site_quality_aggregates(),
    )
    return sites.select(
        *SITE_KEY, "first.*", "qual", "filter_status", "calls", "oversize"
    )


def find_missing_records(sites: DataFrame, cohort: Cohort) -> DataFrame:
    """Return one row for each (site, sample) pair that has no record."""
    return sites.select(
        *SITE_KEY,
        F.explode(F.array_except(cohort.array(), "calls.sample_name")).alias(
            "sample_name"
        ),
    )


def drop_sites_without_carriers(sites: DataFrame) -> DataFrame:
    """Recompute ``ac`` and ``an`` from the genotypes and keep sites with at least one alternate allele."""
    zero = F.lit(0).cast("bigint")
    allele_counts = {
        "ac": F.aggregate("calls.gt", zero, lambda acc, gt: acc + alt_alleles(gt)),
        "an": F.aggregate("calls.gt", zero, lambda acc, gt: acc + called_alleles(gt)),
    }
    return sites.withColumns(allele_counts).filter(F.col("ac") > 0)
