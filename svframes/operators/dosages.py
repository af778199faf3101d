"""Allele dosages of the re-genotyped cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svframes.functions.calls import call_end
from svframes.functions.genotypes import dosage
from svframes.operators.cohort import Cohort
from svframes.operators.sample_merge import SITE_KEY


def get_latest_dosages(calls: DataFrame) -> DataFrame:
    """Return the latest call_id and dosage for each site and sample, along with the earliest call_id."""
    with_dosage = calls.withColumns({"end_pos": call_end(), "dosage": dosage("gt")})
    return with_dosage.groupBy(*SITE_KEY, "sample_name").agg(
        F.min("call_id").alias("first_call_id"),
        F.max("call_id").alias("call_id"),
        F.max_by("dosage", "call_id").alias("dosage"),
    )


def site_id() -> Column:
    """Return an aggregate expression for a site's minimum call_id, for use on ``get_latest_dosages`` output."""
    return F.min("first_call_id").alias("site_id")


def build_dosage_matrix(dosages: DataFrame, cohort: Cohort) -> DataFrame:
    """Pivot to one row per site, with each sample's dosage (null if missing) in ``cells``."""
    return cohort.widen(dosages, SITE_KEY, "dosage", site_id())


def compute_allele_frequencies(dosages: DataFrame, n_samples: int) -> DataFrame:
    """Compute genotype counts, call rate, allele frequency and inbreeding coefficient for each site."""
    count_cols = ("n_hom_ref", "n_het", "n_hom_alt")
    sites = dosages.groupBy(*SITE_KEY).agg(
        site_id(),
        *(
            F.count_if(F.col("dosage") == value).alias(name)
            for value, name in enumerate(count_cols)
        ),
        F.count("dosage").alias("n"),
        (F.avg("dosage") / 2).alias("af"),
    )
    af = F.col("af")
    inbreeding = F.when(
        (af > 0) & (af < 1), 1 - F.col("n_het") / F.col("n") / (2 * af * (1 - af))
    )
    return sites.select(
        "site_id",
        *SITE_KEY,
        *count_cols,
        (F.col("n") / n_samples).alias("call_rate"),
        "af",
        inbreeding.alias("inbreeding"),
    )
