"""Derive each transcript's coding, untranslated and intron regions from a gene annotation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svframes.functions.text import null_as_false

TRANSCRIPT = ["transcript_id", "gene_id", "chrom", "strand"]


def _filter_transcript_features(gene_model: DataFrame) -> DataFrame:
    return gene_model.filter(
        F.col("transcript_id").isNotNull()
        & F.col("feature").isin("exon", "CDS", "stop_codon")
    )


def validate_transcripts(gene_model: DataFrame) -> DataFrame:
    """Return one row per transcript with its gene, chrom, strand and rejection ``reason`` (null if valid)."""

    def has_multiple_values(name: str) -> Column:
        return F.min(name) != F.max(name)

    reason = (
        F.when(has_multiple_values("chrom"), "several_chroms")
        .when(has_multiple_values("gene_id"), "several_genes")
        .when(
            has_multiple_values("strand")
            | ~F.every(null_as_false(F.col("strand").isin("+", "-"))),
            "no_single_strand",
        )
        .when(F.bool_or(F.col("last_pos") < F.col("first_pos")), "reversed_row")
        .when(~F.bool_or(F.col("feature") == "exon"), "no_exon")
    )
    attribute_cols = (F.min(name).alias(name) for name in TRANSCRIPT[1:])
    return (
        _filter_transcript_features(gene_model)
        .groupBy("transcript_id")
        .agg(reason.alias("reason"), *attribute_cols)
    )


def transcript_regions(
    gene_model: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Split each valid transcript into maximal intervals of one region type, numbered from 5' to 3'.

    Minus-strand positions are negated during the sweep, so ascending order is always 5' to 3'.
    """
    ordered_window = Window.partitionBy("transcript_id").orderBy("at")
    is_forward = F.col("strand") == "+"
    start = F.col("at")
    end = F.col("until")
    return (
        _label_boundaries(_find_feature_boundaries(gene_model, validation_results))
        .withColumn(
            "is_change",
            ~F.col("region").eqNullSafe(F.lag("region").over(ordered_window)),
        )
        .filter("is_change")
        .withColumn("until", F.lead("at").over(ordered_window) - 1)
        .dropna(subset="region")
        .select(
            "transcript_id",
            F.row_number().over(ordered_window).alias("region_no"),
            "gene_id",
            "chrom",
            "strand",
            "region",
            F.when(is_forward, start).otherwise(-end).alias("first_pos"),
            F.when(is_forward, end).otherwise(-start).alias("last_pos"),
            "coding_before",
        )
    )


def _find_feature_boundaries(
    gene_model: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return each valid transcript's boundary positions (``at``) with the change in exon and coding feature depth."""
    valid_transcripts = validation_results.filter(F.col("reason").isNull()).select(
        "transcript_id"
    )
    is_forward = F.col("strand") == "+"
    is_exon = F.col("feature") == "exon"
    start = F.when(is_forward, F.col("first_pos")).otherwise(-F.col("last_pos"))
    stop = F.when(is_forward, F.col("last_pos")).otherwise(-F.col("first_pos")) + 1
    events = (
        F.struct(pos.alias("at"), F.lit(delta).alias("step"))
        for pos, delta in ((start, 1), (stop, -1))
    )
    return (
        _filter_transcript_features(gene_model)
        .select(*TRANSCRIPT, "feature", F.inline(F.array(*events)))
        .groupBy(*TRANSCRIPT, "at")
        .agg(
            F.sum(F.when(is_exon, F.col("step")).otherwise(0)).alias("exons"),
            F.sum(F.when(is_exon, 0).otherwise(F.col("step"))).alias("codings"),
        )
        .join(valid_transcripts, "transcript_id")
    )


def _label_boundaries(boundaries: DataFrame) -> DataFrame:
    """Add ``coding_before`` and the ``region`` type from each boundary to the next (null beyond the outermost exons)."""
    transcript_window = Window.partitionBy("transcript_id")
    ordered_window = transcript_window.orderBy("at")
    in_exon, in_coding = (
        F.sum(name).over(ordered_window) > 0 for name in ("exons", "codings")
    )
    length = F.lead("at").over(ordered_window) - F.col("at")
    length_cols = {
        "exon": F.when(in_exon, length).otherwise(0),
        "coding": F.when(in_exon & in_coding, length).otherwise(0),
    }
    with_totals = boundaries.withColumns(length_cols).withColumns(
        {
            f"{name}_before": F.sum(name).over(ordered_window) - F.col(name)
            for name in length_cols
        }
        | {
            f"{name}_after": F.sum(name).over(transcript_window)
            - F.sum(name).over(ordered_window)
            for name in length_cols
        }
    )
    has_upstream_cds = F.col("coding_before") > 0
    has_downstream_cds = F.col("coding_after") > 0
    untranslated = (
        F.when(has_upstream_cds == has_downstream_cds, "noncoding")
        .when(has_downstream_cds, "utr5")
        .otherwise("utr3")
    )
    region = (
        F.when(F.col("coding") > 0, "coding")
        .when(F.col("exon") > 0, untranslated)
        .when((F.col("exon_before") > 0) & (F.col("exon_after") > 0), "intron")
    )
    return with_totals.withColumn("region", region)
