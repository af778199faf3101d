"""Predict transcript consequences of structural variants using Sequence Ontology terms.

The tracks have no strand or reading frame information. Each gene is therefore modeled as one transcript
of its distinct exons, all treated as coding, and splice donor and acceptor sites are not distinguished.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svframes.functions.calls import SV_TYPES, call_end, sv_size
from svframes.functions.text import null_as_false, null_if, parse_unsigned_int
from svframes.operators.intervals import overlap_join
from svframes.operators.overlap import feature_bases
from svframes.workspace import lookup_table

VARIANT_KEY = ["chrom", "pos", "end_pos", "svtype", "alt_allele"]
SPLICE_BASES = 2
_MATE_PATTERN = r"[\[\]](.+):([0-9]+)[\[\]]"


def _build_transcript_regions(features: DataFrame) -> DataFrame:
    """Return gene bodies and exons with their transcript bounds, padding exons to include their splice sites."""
    regions = (
        feature_bases(features, "gene", "exon")
        .withColumns({"gene_id": F.col("payload"), "is_exon": F.col("track") == "exon"})
        .select("chrom", "gene_id", "is_exon", "first_base", "last_base")
        .dropna(subset="gene_id")
        .distinct()
    )
    transcript_bounds = regions.groupBy("chrom", "gene_id").agg(
        F.min("first_base").alias("transcript_start"),
        F.max("last_base").alias("transcript_end"),
        F.count_if("is_exon").alias("n_exons"),
    )
    padding = F.when(F.col("is_exon"), SPLICE_BASES).otherwise(0)
    return regions.join(
        lookup_table(transcript_bounds), ["chrom", "gene_id"]
    ).withColumns(
        {
            "part_start": F.col("first_base"),
            "part_end": F.col("last_base"),
            "first_base": F.greatest(F.col("first_base") - padding, "transcript_start"),
            "last_base": F.least(F.col("last_base") + padding, "transcript_end"),
        }
    )


def _build_variant_spans(calls: DataFrame) -> DataFrame:
    """Return each distinct variant's span, plus a single-base span for each breakend's mate."""
    variants = (
        calls.withColumn("end_pos", call_end())
        .groupBy(*VARIANT_KEY)
        .agg(F.min("call_id").alias("first_call_id"), F.max(sv_size()).alias("size"))
    )
    mate_pos = parse_unsigned_int(F.regexp_extract("alt_allele", _MATE_PATTERN, 2))

    def build_span(chrom: Column, start: Column, end: Column, is_mate: bool) -> Column:
        bounds = start.alias("span_start"), end.alias("span_end")
        return F.struct(chrom.alias("chrom"), *bounds, F.lit(is_mate).alias("is_mate"))

    spans = F.array(
        build_span(
            F.col("chrom"),
            F.least("pos", "end_pos"),
            F.greatest("pos", "end_pos"),
            False,
        ),
        build_span(
            F.regexp_extract("alt_allele", _MATE_PATTERN, 1), mate_pos, mate_pos, True
        ),
    )
    metadata_cols = (
        F.struct("first_call_id", *VARIANT_KEY).alias("variant"),
        "size",
        mate_pos.isNotNull().alias("has_mate"),
    )
    return variants.select(*metadata_cols, F.inline(spans)).dropna(subset="span_start")


def _find_transcript_overlaps(calls: DataFrame, features: DataFrame) -> DataFrame:
    """Summarize the overlapped regions and contained breakpoints for each distinct variant and transcript."""
    start, end, region_start, region_end = map(
        F.col, ("span_start", "span_end", "part_start", "part_end")
    )
    is_exon = F.col("is_exon")
    is_mate = F.col("is_mate")
    overlap_length = F.least(end, region_end) - F.greatest(start, region_start) + 1
    exon_bases = F.when(is_exon & (overlap_length > 0), overlap_length).otherwise(0)
    covers_region = (start <= region_start) & (region_end <= end)
    overlaps_splice_site = (F.greatest(start, "first_base") < region_start) | (
        F.least(end, "last_base") > region_end
    )
    transcript_bounds = F.col("transcript_start"), F.col("transcript_end")

    return (
        overlap_join(_build_variant_spans(calls), _build_transcript_regions(features))
        .groupBy("variant", "gene_id")
        .agg(
            F.max("size").alias("size"),
            F.max("n_exons").alias("n_exons"),
            F.count_if(exon_bases > 0).alias("exons_touched"),
            F.sum(exon_bases).alias("exon_bases"),
            F.bool_or(is_exon & covers_region).alias("whole_exon"),
            F.bool_or(overlaps_splice_site & ~covers_region).alias("splice_site"),
            F.bool_or(
                (start <= transcript_bounds[0]) & (transcript_bounds[1] <= end)
            ).alias("whole_transcript"),
            F.bool_or(~is_mate & start.between(*transcript_bounds)).alias(
                "has_first_break"
            ),
            F.bool_or(
                (is_mate | ~F.col("has_mate")) & end.between(*transcript_bounds)
            ).alias("has_second_break"),
        )
    )


def transcript_effects(calls: DataFrame, features: DataFrame) -> DataFrame:
    """Return the '&'-delimited terms and most severe impact for each distinct variant and overlapping transcript.

    Two transcripts are fused if one contains only the variant's first breakpoint and the other only
    its second. A variant's first_call_id is the lowest call_id among its calls.
    """
    overlaps = _find_transcript_overlaps(calls, features)
    first_only = (
        F.col("has_first_break")
        & ~F.col("has_second_break")
        & ~F.col("whole_transcript")
    )
    second_only = (
        F.col("has_second_break")
        & ~F.col("has_first_break")
        & ~F.col("whole_transcript")
    )
    variant_window = Window.partitionBy("variant")
    is_fused = (first_only & F.bool_or(second_only).over(variant_window)) | (
        second_only & F.bool_or(first_only).over(variant_window)
    )
    flagged = overlaps.withColumns(
        {"fused": is_fused, "cut": first_only | second_only}
    ).select("variant.*", "*")

    rules = _consequence_rules()
    effect_terms = F.concat_ws(
        "&", *(F.when(condition, term) for term, _, condition in rules)
    )
    return flagged.select(
        "first_call_id",
        *VARIANT_KEY,
        "gene_id",
        F.coalesce(null_if(effect_terms, ""), F.lit("intron_variant")).alias("effect"),
        F.coalesce(
            *(F.when(condition, impact) for _, impact, condition in rules),
            F.lit("MODIFIER"),
        ).alias("impact"),
        "n_exons",
        "exons_touched",
        "exon_bases",
    )


def _consequence_rules() -> list[tuple[str, str, Column]]:
    """Return (term, impact, condition) for each consequence, most severe first."""
    is_del, is_dup, is_inv, is_ins, is_bnd = (
        null_as_false(F.col("svtype") == svtype) for svtype in SV_TYPES
    )
    covers_transcript = F.col("whole_transcript")
    has_one_breakpoint = F.col("cut")
    is_fused = F.col("fused")
    in_exon = ~covers_transcript & (F.col("exon_bases") > 0)
    # A duplication that extends beyond the transcript leaves one copy of the transcript intact.
    changes_length = is_del | (is_dup & ~has_one_breakpoint)
    changed_bases = F.when(in_exon & is_ins, F.col("size")).when(
        in_exon & changes_length, F.col("exon_bases")
    )
    alters_cds = in_exon | (covers_transcript & ~is_del & ~is_dup)
    in_frame = changed_bases % 3 == 0
    return [
        ("transcript_ablation", "HIGH", covers_transcript & is_del),
        ("transcript_amplification", "HIGH", covers_transcript & is_dup),
        ("gene_fusion", "HIGH", is_fused),
        (
            "feature_truncation",
            "HIGH",
            ~is_fused & (is_bnd | (has_one_breakpoint & is_inv)),
        ),
        (
            "exon_loss_variant",
            "HIGH",
            ~covers_transcript & F.col("whole_exon") & (is_del | is_inv),
        ),
        ("splice_site_variant", "HIGH", ~covers_transcript & F.col("splice_site")),
        ("frameshift_variant", "HIGH", ~in_frame),
        ("inframe_deletion", "MODERATE", in_frame & is_del),
        ("inframe_insertion", "MODERATE", in_frame & ~is_del),
        ("inversion", "MODERATE", is_inv & (covers_transcript | in_exon)),
        (
            "coding_sequence_variant",
            "MODERATE",
            alters_cds & ~is_inv & changed_bases.isNull(),
        ),
    ]
