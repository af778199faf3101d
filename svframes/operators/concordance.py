"""Group near-identical strains into isotypes."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svframes.functions.text import floor_div, null_as_false
from svframes.operators.components import connected_components
from svframes.operators.ordering import add_row_number
from svframes.workspace import run_concurrently, lookup_table, materialize, single_row

# Histogram bins per unit of concordance, and the minimum concordance included in the "near" zoom level.
ZOOM_BINS = {"full": 4_000, "near": 40_000}
NEAR_MIN_CONCORDANCE = 0.99


@dataclass(frozen=True)
class IsotypeRules:
    """Criteria for grouping strains into isotypes. ``n_sites`` is the number of SNP sites compared for discordance."""

    n_sites: int = 1_000_000
    min_concordance: float = 0.9993
    min_coverage: float = 20.0
    laboratory_strain: str = "LSJ1"

    def pair_columns(self, n_sites: Column | None = None) -> dict[str, Column]:
        """Derive concordance and same_isotype from ``discordance``. The threshold check uses exact integer arithmetic."""
        n_sites = F.lit(self.n_sites if n_sites is None else n_sites)
        tolerance = 1 - Fraction(str(self.min_concordance))
        threshold = -floor_div(
            -n_sites.cast("bigint") * tolerance.numerator, tolerance.denominator
        )
        discordance = F.col("discordance")
        return {
            "concordance": (n_sites - discordance) / n_sites,
            "same_isotype": discordance < threshold,
        }


def get_covered_strains(strains: DataFrame, rules: IsotypeRules) -> DataFrame:
    """Return a lookup table of strains above the coverage threshold, with their min isotype label and max coverage."""
    covered = strains.filter(
        (F.col("coverage") > rules.min_coverage) & ~F.isnan("coverage")
    )
    agg_exprs = F.min("isotype").alias("isotype"), F.max("coverage").alias("coverage")
    return lookup_table(covered.groupBy("strain").agg(*agg_exprs))


def _filter_covered_pairs(pairs: DataFrame, covered: DataFrame) -> DataFrame:
    for strain_col in ("strain_i", "strain_j"):
        pairs = pairs.join(
            covered.select(F.col("strain").alias(strain_col)), strain_col, "left_semi"
        )
    return pairs.select("strain_i", "strain_j", "discordance")


def pair_concordance(
    pairs: DataFrame, covered: DataFrame, rules: IsotypeRules
) -> DataFrame:
    """Compute concordance for covered pairs, adding a self-pair for each unmatched strain and the laboratory strain."""
    covered_pairs = _filter_covered_pairs(pairs, covered)
    exploded = covered_pairs.withColumns(rules.pair_columns()).withColumn(
        "strain", F.explode(F.array("strain_i", "strain_j"))
    )
    strains = exploded.groupBy("strain").agg(
        F.bool_or(null_as_false(F.col("same_isotype"))).alias("matched")
    )
    unmatched = strains.filter(
        ~F.col("matched") & (F.col("strain") != rules.laboratory_strain)
    ).select("strain")
    singletons = unmatched.union(
        single_row(pairs.sparkSession, F.lit(rules.laboratory_strain))
    )
    self_pairs = singletons.select("strain", "strain", F.lit(0), F.lit(True))
    all_pairs = (
        covered_pairs.withColumn("is_added", F.lit(False))
        .union(self_pairs)
        .withColumns(rules.pair_columns())
    )
    return all_pairs.select(
        *covered_pairs.columns, "concordance", "same_isotype", "is_added"
    )


def build_concordance_histogram(
    concordance: DataFrame, rules: IsotypeRules
) -> DataFrame:
    """Count pairs per concordance bin, both over the full range and near the threshold."""
    zoom_bins = F.create_map(
        *(F.lit(item) for entry in ZOOM_BINS.items() for item in entry)
    )
    pairs_by_zoom = concordance.filter(F.col("concordance").isNotNull()).select(
        "*", F.explode(zoom_bins).alias("zoom", "bins")
    )
    in_range = pairs_by_zoom.filter(
        (F.col("zoom") == "full")
        | F.col("concordance").between(NEAR_MIN_CONCORDANCE, 1)
    )
    bin_no = floor_div(
        (rules.n_sites - F.col("discordance")) * F.col("bins"), rules.n_sites
    )
    return in_range.groupBy("zoom", bin_no.alias("bin_no"), "same_isotype").agg(
        (bin_no / F.max("bins")).alias("bin_start"), F.count("*").alias("n_pairs")
    )


def find_neighbourhood_groups(
    concordance: DataFrame, covered: DataFrame, rules: IsotypeRules
) -> DataFrame:
    """Build one group per distinct set of a strain and its direct matches, and check it against the isotype labels.

    The laboratory strain is removed from all other groups and assigned to group 0.
    """
    spark = concordance.sparkSession
    members = materialize(_build_neighbourhoods(concordance))
    groups = add_row_number(_deduplicate_neighbourhoods(members), ["owner"], "group_no")
    wild_members = (
        members.filter(F.col("strain") != rules.laboratory_strain)
        .join(groups, "owner")
        .select("group_no", "strain")
    )
    all_members = wild_members.union(
        single_row(spark, F.lit(0), F.lit(rules.laboratory_strain))
    )
    annotated = materialize(all_members.join(covered, "strain", "left"))

    isotype_counts = annotated.groupBy("group_no").agg(
        F.count_distinct("isotype").alias("unique_isotypes")
    )
    conflicts = annotated.groupBy("strain").agg(
        (F.count("*") > 1).alias("strain_conflicts")
    )
    isotype_counts, conflicts = run_concurrently(
        spark, partial(lookup_table, isotype_counts), partial(lookup_table, conflicts)
    )
    result = annotated.join(isotype_counts, "group_no").join(conflicts, "strain")
    return result.select(
        "group_no",
        "strain",
        "isotype",
        "coverage",
        "unique_isotypes",
        "strain_conflicts",
    )


def _build_neighbourhoods(concordance: DataFrame) -> DataFrame:
    """Return distinct (owner, strain) pairs where the strain is the owner itself or one of its direct matches."""
    strain_cols = [F.col("strain_i"), F.col("strain_j")]
    memberships = F.array(
        *(
            F.struct(owner.alias("owner"), member.alias("strain"))
            for owner in strain_cols
            for member in strain_cols
        )
    )
    candidates = concordance.select("same_isotype", F.inline(memberships))
    return (
        candidates.filter(F.col("same_isotype") | (F.col("owner") == F.col("strain")))
        .drop("same_isotype")
        .distinct()
    )


def _deduplicate_neighbourhoods(members: DataFrame) -> DataFrame:
    """Return the smallest owner of each distinct set of members.

    Sets are compared by size and a 180-bit sum of member digests. The sum supports partial aggregation,
    so a very large neighbourhood is never collected into a single list.
    """
    digest_chunks = [
        F.conv(F.substring("digest", 1 + 15 * i, 15), 16, 10).cast("decimal(20, 0)")
        for i in range(3)
    ]
    signature = F.struct(F.count("*"), *map(F.sum, digest_chunks))
    signatures = (
        members.withColumn("digest", F.sha2("strain", 256))
        .groupBy("owner")
        .agg(signature.alias("signature"))
    )
    return (
        signatures.groupBy("signature")
        .agg(F.min("owner").alias("owner"))
        .select("owner")
    )


def find_transitive_groups(
    pairs: DataFrame, covered: DataFrame, rules: IsotypeRules
) -> DataFrame:
    """Group strains into the connected components of the same-isotype graph."""
    matches = pairs.filter(
        rules.pair_columns()["same_isotype"] & (F.col("strain_i") != F.col("strain_j"))
    )
    endpoints = F.least("strain_i", "strain_j").alias("src"), F.greatest(
        "strain_i", "strain_j"
    ).alias("dst")
    edges = materialize(
        _filter_covered_pairs(matches, covered).select(*endpoints).distinct()
    )
    degrees = (
        edges.select(F.explode(F.array("src", "dst")).alias("strain"))
        .groupBy("strain")
        .count()
    )
    strains = materialize(
        covered.select("strain")
        .join(
            connected_components(edges).withColumnRenamed("node", "strain"),
            "strain",
            "left",
        )
        .join(degrees, "strain", "left")
        .withColumns(
            {
                "component": F.coalesce("component", "strain"),
                "n_links": F.coalesce("count", F.lit(0)),
            }
        )
    )
    size = F.count("*")
    is_clique = F.min("n_links") == size - 1
    component_stats = strains.groupBy("component").agg(
        size.alias("n_strains"), is_clique.alias("is_clique")
    )
    result = strains.join(lookup_table(component_stats), "component")
    return result.select("strain", "component", "n_strains", "n_links", "is_clique")
