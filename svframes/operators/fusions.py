"""Detect gene fusions, where a structural variant junction joins a head (5') transcript to a tail (3') transcript."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svframes.functions.calls import call_end
from svframes.operators.intervals import overlap_join
from svframes.operators.joins import skew_join
from svframes.operators.transcripts import VARIANT_KEY
from svframes.workspace import materialize

_MATE_PATTERN = r"(?:\[[^\[\]]*:[0-9]{1,18}\[|\][^\[\]]*:[0-9]{1,18}\])"
_BREAKEND_PATTERN = rf"\A(?:[A-Za-z]+{_MATE_PATTERN}|{_MATE_PATTERN}[A-Za-z]+)\z"
_MATE_LOCUS_PATTERN = r"[\[\]]([^\[\]]*):([0-9]+)"
_JUNCTION_KEY = ["first_call_id", "junction_no"]


def find_gene_fusions(calls: DataFrame, regions: DataFrame) -> DataFrame:
    """Return one row per variant and pair of head and tail transcripts from different genes.

    A transcript containing exactly one breakend of a junction is the head if its 5' end is retained.
    ``in_frame`` is null unless both breakends lie in introns within the coding sequence.
    """
    disrupted = materialize(
        _find_disrupted_transcripts(
            _extract_junction_ends(calls), materialize(_with_extents(regions))
        )
    )

    def select_partners(role: str, end_no: Column, *extra_cols: str) -> DataFrame:
        partners = disrupted.filter(F.col("is_head") == (role == "head"))
        suffixes = {"transcript_id": "transcript", "gene_id": "gene", "phase": "phase"}
        renamed_cols = (
            F.col(name).alias(f"{role}_{suffix}") for name, suffix in suffixes.items()
        )
        return partners.select(
            *_JUNCTION_KEY, end_no.alias("end_no"), *renamed_cols, *extra_cols
        )

    heads = select_partners("head", F.col("end_no"), "svtype")
    tails = select_partners("tail", 1 - F.col("end_no"))
    fusions = skew_join(heads, tails, [*_JUNCTION_KEY, "end_no"]).filter(
        F.col("head_gene") != F.col("tail_gene")
    )
    return fusions.select(
        "first_call_id",
        "head_transcript",
        "tail_transcript",
        "head_gene",
        "tail_gene",
        "svtype",
        (F.col("head_phase") == F.col("tail_phase")).alias("in_frame"),
    )


def _extract_junction_ends(calls: DataFrame) -> DataFrame:
    """Return both breakends of each distinct variant's junctions as one-base spans, with the mate in ``opposite``."""
    chrom, alt, svtype = map(F.col, ("chrom", "alt_allele", "svtype"))
    start = F.least("pos", "end_pos")
    end = F.greatest("pos", "end_pos")

    def make_breakend(contig: Column, pos: Column, keeps_low: Column | bool) -> Column:
        return F.struct(
            contig.alias("chrom"), pos.alias("pos"), F.lit(keeps_low).alias("keeps_low")
        )

    def make_junctions(*orientations: tuple[bool, bool]) -> Column:
        return F.array(
            *(
                F.array(
                    make_breakend(chrom, start, first),
                    make_breakend(chrom, end, second),
                )
                for first, second in orientations
            )
        )

    mate_chrom, mate_pos = (
        F.regexp_extract(alt, _MATE_LOCUS_PATTERN, group) for group in (1, 2)
    )
    mate = make_breakend(mate_chrom, mate_pos.try_cast("bigint"), alt.contains("]"))
    junctions = (
        F.when(svtype == "DEL", make_junctions((True, False)))
        .when(svtype == "DUP", make_junctions((False, True)))
        .when(svtype == "INV", make_junctions((True, True), (False, False)))
        .when(
            (svtype == "BND") & alt.rlike(_BREAKEND_PATTERN),
            F.array(F.array(make_breakend(chrom, start, alt.rlike("^[A-Za-z]")), mate)),
        )
    )
    variants = (
        calls.withColumn("end_pos", call_end())
        .groupBy(*VARIANT_KEY)
        .agg(F.min("call_id").alias("first_call_id"))
    )
    return (
        variants.select(
            "first_call_id",
            "svtype",
            F.posexplode(junctions).alias("junction_no", "ends"),
        )
        .select("*", F.posexplode("ends").alias("end_no", "own"))
        .select(
            *_JUNCTION_KEY,
            "end_no",
            "svtype",
            "own.chrom",
            "own.keeps_low",
            F.col("own.pos").alias("span_start"),
            F.col("own.pos").alias("span_end"),
            F.get("ends", 1 - F.col("end_no")).alias("opposite"),
        )
    )


def _with_extents(regions: DataFrame) -> DataFrame:
    """Convert regions to features with transcript bounds, plus the codon ``phase`` for introns within the CDS."""
    transcript_window = Window.partitionBy("transcript_id")
    last_coding_no = F.max(
        F.when(F.col("region") == "coding", F.col("region_no"))
    ).over(transcript_window)
    is_cds_intron = (
        (F.col("region") == "intron")
        & (F.col("coding_before") > 0)
        & (F.col("region_no") < last_coding_no)
    )
    return regions.select(
        "transcript_id",
        "gene_id",
        "chrom",
        "strand",
        F.col("first_pos").alias("first_base"),
        F.col("last_pos").alias("last_base"),
        F.min("first_pos").over(transcript_window).alias("lowest"),
        F.max("last_pos").over(transcript_window).alias("highest"),
        F.when(is_cds_intron, F.col("coding_before") % 3).alias("phase"),
    )


def _find_disrupted_transcripts(breakends: DataFrame, regions: DataFrame) -> DataFrame:
    contains_mate = F.expr(
        "opposite.chrom = chrom AND opposite.pos BETWEEN lowest AND highest"
    )
    is_head = ((F.col("strand") == "+") == F.col("keeps_low")).alias("is_head")
    disrupted = overlap_join(breakends, regions).filter(~contains_mate)
    return disrupted.select(
        *_JUNCTION_KEY, "end_no", "svtype", "transcript_id", "gene_id", "phase", is_head
    )
