"""Split multi-allelic markers and calls, and encode their genotypes as -1, 0 and 1.

A matrix line has marker, chrom, pos, ref_allele, alt_allele and ``cells``. Each marker's lines
are ordered by ``section`` and then by ``place``; the number of lines per section is bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svframes.functions.genotypes import HOM_ALT, HOM_REF, loose_code, strict_code
from svframes.functions.markers import parse_marker_repeat
from svframes.functions.text import pieces
from svframes.operators.ordering import add_window_columns

RARE_PERCENT = 5
HOM_REF_CODE = -1


def encode_alleles_loose(lines: DataFrame) -> DataFrame:
    """Encode the alleles of all lines using the loose rule."""
    return _encode_alleles(_count_alleles(lines), loose_code)


def encode_alleles_strict(
    lines: DataFrame, rare_percent: int = RARE_PERCENT
) -> DataFrame:
    """Encode the alleles of informative markers using the strict rule.

    Lines with the unknown allele N are dropped first. A marker is informative if it has a ``1/1``
    genotype and its ``0/0`` frequency is between ``rare_percent`` and ``100 - rare_percent`` percent.
    A line's genotypes are counted once per alternate allele.
    """
    known_lines = lines.filter(
        (F.col("ref_allele") != "N") & (F.col("alt_allele") != "N")
    )
    count_exprs = {
        "n_cells": _n_alleles() * F.size("cells"),
        "n_hom_ref": _n_alleles()
        * (F.size("cells") - F.size(F.array_remove("cells", HOM_REF))),
        "n_hom_alt_lines": F.array_contains("cells", HOM_ALT).cast("int"),
    }
    is_informative = (F.col("n_hom_alt_lines") > 0) & _is_common(
        F.col("n_hom_ref"), F.col("n_cells"), rare_percent
    )
    return _encode_alleles(
        _count_alleles(known_lines, count_exprs).filter(is_informative), strict_code
    )


def _n_alleles() -> Column:
    return F.size(pieces("alt_allele", ",")).cast("bigint")


def _is_common(n_hom_ref: Column, n_cells: Column, rare_percent: int) -> Column:
    return (100 * n_hom_ref).between(
        rare_percent * n_cells, (100 - rare_percent) * n_cells
    )


def _count_alleles(
    lines: DataFrame, count_exprs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add the number of alleles on each marker's preceding lines, and the per-marker totals of ``count_exprs``."""
    with_counts = add_window_columns(
        lines,
        ["marker"],
        F.col("section"),
        ["place"],
        {"alts_so_far": _n_alleles()},
        overall=count_exprs,
    )
    return with_counts.withColumn("alts_before", F.col("alts_so_far") - _n_alleles())


def _encode_alleles(
    lines_with_counts: DataFrame, encode: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return one row per allele for which ``encode`` matches a genotype, encoding unmatched genotypes as reference."""
    alleles = lines_with_counts.select(
        "marker",
        "chrom",
        "pos",
        "ref_allele",
        "cells",
        "alts_before",
        F.posexplode(pieces("alt_allele", ",")).alias("place", "alt_allele"),
    )
    alt_no = F.col("alt_no")
    return (
        alleles.withColumn(
            "alt_no", (F.col("alts_before") + F.col("place") + 1).cast("int")
        )
        .filter(F.exists("cells", lambda gt: encode(gt, alt_no).isNotNull()))
        .withColumn(
            "cells",
            F.transform(
                "cells", lambda gt: F.coalesce(encode(gt, alt_no), F.lit(HOM_REF_CODE))
            ),
        )
        .withColumns(parse_marker_repeat())
        .select(
            "marker",
            "alt_no",
            "chrom",
            "pos",
            "ref_allele",
            "alt_allele",
            "repeat_name",
            "repeat_class",
            "cells",
        )
    )


def count_genotypes(lines: DataFrame, rare_percent: int = RARE_PERCENT) -> DataFrame:
    """Count each genotype per marker, and flag whether the marker passes the homozygote and frequency filters."""
    genotypes = lines.select("marker", F.explode_outer("cells").alias("gt"))
    counts = genotypes.groupBy("marker", "gt").agg(F.count("*").alias("n_cells"))
    marker_window = Window.partitionBy("marker")
    n_cells = F.sum("n_cells").over(marker_window)
    n_hom_ref = F.sum(
        F.when(F.col("gt") == HOM_REF, F.col("n_cells")).otherwise(0)
    ).over(marker_window)
    return counts.withColumns(
        {
            "gt_share": F.col("n_cells") / n_cells,
            "has_hom_alt": F.bool_or(F.col("gt") == HOM_ALT).over(marker_window),
            "is_common": _is_common(n_hom_ref, n_cells, rare_percent),
        }
    )


def split_calls(calls: DataFrame) -> DataFrame:
    """Return one row per distinct call and alternate allele, with the allele's length and its loose and strict codes."""
    distinct_calls = calls.select("call_id", "alt_allele", "svlen", "gt").distinct()
    alleles = distinct_calls.select(
        "call_id",
        "svlen",
        "gt",
        F.posexplode(pieces("alt_allele", ",")).alias("place", "allele"),
    )
    alt_no = F.col("place") + 1
    return alleles.select(
        "call_id",
        alt_no.alias("alt_no"),
        F.col("allele").alias("alt_allele"),
        F.get("svlen", "place").alias("svlen"),
        loose_code("gt", alt_no).alias("loose_code"),
        strict_code("gt", alt_no).alias("strict_code"),
    )
