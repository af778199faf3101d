"""Population genetics jobs for the re-genotyped sites.

A site is a distinct position, end and alternate allele, and its site_id is its lowest call_id. Only each
sample's latest record is used. A genotype with two called alleles has a dosage of 0, 1 or 2; others have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svframes.functions.calls import RECALL
from svframes.operators import filters, linkage, relationship
from svframes.operators.cohort import Cohort
from svframes.operators.copy_number import find_cnv_regions
from svframes.operators.decomposition import compute_principal_components
from svframes.operators.dosages import (
    compute_allele_frequencies,
    build_dosage_matrix,
    get_latest_dosages,
)
from svframes.sources.inputs import read_call_set
from svframes.sources.tables import read_table

__all__ = [
    "site_allele_frequencies",
    "copy_number_regions",
    "sv_kinship",
    "sv_linkage_pairs",
    "prune_linked_sites",
    "pruned_sv_pca",
]


def site_allele_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call rate, genotype counts, allele frequency and inbreeding coefficient at every site."""
    calls = read_call_set(spark, data_dir, RECALL)
    return compute_allele_frequencies(
        get_latest_dosages(calls), calls.select("sample_name").distinct().count()
    )


def copy_number_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping deletions and duplications into CNV regions, and count samples with a loss or gain in each.

    Uses the same calls as filter_sample_calls, from all samples and both callers. peak_samples is the
    maximum number of samples covering any one base of the region.
    """
    calls = filters.prepare_for_merge(read_table(spark, data_dir, "sv_calls"))
    return find_cnv_regions(calls, calls.select("sample_name").distinct().count())


def sv_kinship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the additive relationship matrix over all sites, imputing missing genotypes with the site mean."""
    dosages, cohort = read_dosages(spark, data_dir)
    return relationship.kinship(build_dosage_matrix(dosages, cohort), cohort).drop(
        "n_markers"
    )


def sv_linkage_pairs(
    spark: SparkSession, data_dir: str, window: int = linkage.WINDOW
) -> DataFrame:
    """Compute linkage disequilibrium (LD) as the squared dosage correlation of sites at most window bases apart."""
    dosages, cohort = read_dosages(spark, data_dir)
    return linkage.compute_pairwise_ld(
        linkage.pack_sites(dosages, cohort), cohort, window
    ).select(
        F.least("site_id", "later_id").alias("site_a"),
        F.greatest("site_id", "later_id").alias("site_b"),
        "chrom",
        (F.col("later_pos") - F.col("pos")).alias("distance"),
        "n_samples",
        "r2",
    )


def prune_linked_sites(
    spark: SparkSession,
    data_dir: str,
    max_r2: float = linkage.MAX_R2,
    min_af: float = linkage.MIN_AF,
    window: int = linkage.WINDOW,
) -> DataFrame:
    """LD-prune the common sites to a nearly independent set, so that LD blocks do not dominate kinship.

    In position order, a site is kept unless its r2 with an earlier kept site exceeds max_r2. A
    pruned site is tagged by the earliest such site.
    """
    dosages, cohort = read_dosages(spark, data_dir)
    return linkage.prune_sites(
        linkage.pack_sites(dosages, cohort), cohort, max_r2, min_af, window
    )


def pruned_sv_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on the kinship matrix of the sites retained by LD pruning to show population structure."""
    dosages, cohort = read_dosages(spark, data_dir)
    sites = linkage.pack_sites(dosages, cohort)
    retained_sites = sites.join(
        linkage.prune_sites(sites, cohort).filter("kept"), "site_id", "left_semi"
    )
    pairs = relationship.kinship(
        retained_sites.withColumn("cells", linkage.unpack_dosages(cohort)), cohort
    )
    return compute_principal_components(pairs, cohort)


def read_dosages(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Cohort]:
    """Return the latest dosage for each re-genotyped site and sample, along with the sample cohort."""
    calls = read_call_set(spark, data_dir, RECALL)
    return get_latest_dosages(calls), Cohort.of(calls)
