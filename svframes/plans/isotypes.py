"""Jobs that compare strains and group the near-identical ones into isotypes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svframes.functions.genotypes import unphased
from svframes.operators import concordance, relationship
from svframes.operators.cohort import Cohort
from svframes.operators.concordance import IsotypeRules
from svframes.operators.joins import LookupTable
from svframes.operators.statistics import allele_kinds
from svframes.sinks.text import write_delimited
from svframes.sources import vcf
from svframes.sources.delimited import read_strain_files
from svframes.sources.inputs import read_input
from svframes.sources.lines import read_raw_lines
from svframes.sources.tables import read_table
from svframes.workspace import run_concurrently, resolve_output_folder

__all__ = [
    "isotype_groups",
    "strain_concordance",
    "concordance_histogram",
    "isotype_components",
    "pairwise_snp_discordance",
    "snp_concordance",
]


def isotype_groups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_sites: int = IsotypeRules.n_sites,
    min_concordance: float = IsotypeRules.min_concordance,
    min_coverage: float = IsotypeRules.min_coverage,
    laboratory_strain: str = IsotypeRules.laboratory_strain,
    coverage_file: str | None = None,
    sheet_file: str | None = None,
    pair_file: str | None = None,
) -> DataFrame:
    """Group near-identical strains and flag the groups and strains that conflict with the curated sheet.

    A group consists of a strain and its direct neighbours, so groups overlap where near-identity is not
    transitive; strain_conflicts flags this, and unique_isotypes counts a group's curated labels.
    Writes the pairwise concordance and the groups.
    """
    if bool(coverage_file) != bool(sheet_file):
        raise ValueError(
            "coverage_file and sheet_file stand for the strains table together; give both or neither"
        )
    folder = resolve_output_folder(spark, out_dir, "isotypes")
    rules = IsotypeRules(n_sites, min_concordance, min_coverage, laboratory_strain)
    if sheet_file:
        strains = read_strain_files(spark, coverage_file, sheet_file)
    else:
        strains = read_table(spark, data_dir, "strains")
    covered_strains = concordance.get_covered_strains(strains, rules)
    pairs = concordance.pair_concordance(
        read_input(spark, data_dir, "strain_pairs", pair_file), covered_strains, rules
    )

    def build_and_write_groups() -> DataFrame:
        groups = concordance.find_neighbourhood_groups(pairs, covered_strains, rules)
        write_delimited(
            groups, f"{folder}/isotype_groups.tsv", order=["group_no", "strain"]
        )
        return groups

    groups, _ = run_concurrently(
        spark,
        build_and_write_groups,
        partial(write_delimited, pairs, f"{folder}/pair_concordance.tsv"),
    )
    return groups


def strain_concordance(
    spark: SparkSession, data_dir: str, n_sites: int = IsotypeRules.n_sites
) -> DataFrame:
    """Convert pairwise discordance to concordance for strains with more than 20x coverage.

    Two strains above 99.93% concordance belong to the same isotype. Self-pairs are added for unmatched
    strains and the laboratory strain, so that each of them forms a group downstream.
    """
    return concordance.pair_concordance(
        *_load_comparison_inputs(spark, data_dir, n_sites)
    )


def concordance_histogram(
    spark: SparkSession, data_dir: str, n_sites: int = IsotypeRules.n_sites
) -> DataFrame:
    """Count pairs by concordance, overall and in finer bins near 1, to check whether the threshold falls in a gap."""
    return concordance.build_concordance_histogram(
        strain_concordance(spark, data_dir, n_sites), IsotypeRules(n_sites)
    )


def isotype_components(
    spark: SparkSession, data_dir: str, n_sites: int = IsotypeRules.n_sites
) -> DataFrame:
    """Merge overlapping isotype groups into the connected components of the near-identity graph.

    is_clique is false if a component's members are not all directly linked; these need manual curation.
    """
    return concordance.find_transitive_groups(
        *_load_comparison_inputs(spark, data_dir, n_sites)
    )


def pairwise_snp_discordance(
    spark: SparkSession, data_dir: str, vcf_files: str | None = None
) -> DataFrame:
    """Count discordant SNP genotypes for each pair of samples, to identify isotypes and sample swaps.

    Only records where both samples have two called alleles are compared, ignoring allele order and phase.
    """
    n_concordant = F.col("n_compared") - F.col("discordance")
    pairs = _compute_snp_discordance(spark, data_dir, vcf_files)
    return pairs.drop("n_sites").withColumn(
        "concordance", n_concordant / F.col("n_compared")
    )


def snp_concordance(
    spark: SparkSession, data_dir: str, vcf_files: str | None = None
) -> DataFrame:
    """Apply the isotype threshold directly to VCF files, using the SNPs called in both samples.

    same_isotype is null for a fully concordant pair with too few compared sites for the threshold to
    tolerate a single mismatch. n_sites is the number of SNP records across all files.
    """
    rules = IsotypeRules()
    n_compared = F.col("n_compared")
    pairs = _compute_snp_discordance(spark, data_dir, vcf_files).withColumns(
        rules.pair_columns(n_compared)
    )
    is_conclusive = (F.col("discordance") > 0) | (
        n_compared * (1 - rules.min_concordance) > 1
    )
    return pairs.withColumn(
        "same_isotype", F.when(is_conclusive, F.col("same_isotype"))
    )


def _load_comparison_inputs(
    spark: SparkSession, data_dir: str, n_sites: int
) -> tuple[DataFrame, DataFrame, IsotypeRules]:
    rules = IsotypeRules(n_sites)
    covered_strains = concordance.get_covered_strains(
        read_table(spark, data_dir, "strains"), rules
    )
    return read_table(spark, data_dir, "strain_pairs"), covered_strains, rules


def _compute_snp_discordance(
    spark: SparkSession, data_dir: str, vcf_files: str | None
) -> DataFrame:
    lines = read_raw_lines(spark, data_dir, "vcf", vcf_files)
    headers = LookupTable(vcf.headers(lines))
    snps = vcf.records(vcf.check_lines(lines, headers), keep=("fields",)).filter(
        F.array_contains(allele_kinds(), "snp")
    )
    genotypes = vcf.with_format_values(snps, "GT", "cells").withColumn(
        "cells", F.transform("cells", unphased)
    )
    cohort = Cohort.of(headers.table, F.explode("samples"))
    return relationship.discordance(
        cohort.align(genotypes, headers.table, F.lit(None)), cohort
    )
