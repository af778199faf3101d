"""Expressions over the standard variant call columns: pos, end_pos, svlen, filter_status and alleles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from svframes.functions.text import null_as_false

# Structural variant size range and maximum distance for merging calls, in base pairs.
MIN_SV_SIZE = 30
MAX_SV_SIZE = 100_000
MAX_DISTANCE = 1000

# Call sets: discovery calls from Manta and smoove, and smoove's re-genotyping at the cohort's sites.
MANTA = "manta"
SMOOVE = "smoove"
RECALL = "recall"
CALLERS = (MANTA, SMOOVE)
CALL_SETS = (MANTA, SMOOVE, RECALL)

SV_TYPES = ("DEL", "DUP", "INV", "INS", "BND")


def call_end() -> Column:
    """Return the call's end position, falling back to ``pos`` for breakends."""
    return F.coalesce("end_pos", "pos")


def span() -> dict[str, Column]:
    """Return the call's inclusive start and end positions, regardless of breakpoint order."""
    return {
        "span_start": F.least("pos", "end_pos"),
        "span_end": F.greatest("pos", "end_pos"),
    }


def sv_size(svlen: Column | str = "svlen") -> Column:
    """Return the maximum absolute length across alternate alleles, or null if none is given."""
    return F.greatest(F.array_max(svlen), -F.array_min(svlen))


def is_oversize(max_size: int = MAX_SV_SIZE, svlen: Column | str = "svlen") -> Column:
    """Check whether the variant size exceeds ``max_size``; false if the size is null."""
    return null_as_false(sv_size(svlen) > max_size)


def is_passing() -> Column:
    return F.col("filter_status") == "PASS"


def is_reversed() -> Column:
    """Check whether ``end_pos`` precedes ``pos``; false if either is null."""
    return null_as_false(F.col("end_pos") < F.col("pos"))


def overlaps(
    left_start: Column, left_end: Column, right_start: Column, right_end: Column
) -> Column:
    """Check whether two closed intervals overlap."""
    return (left_start <= right_end) & (right_start <= left_end)


def classify_allele(ref: Column, alt: Column) -> Column:
    """Classify an allele as snp, mnp, indel or other; symbolic alleles, breakends and ambiguous bases are other."""
    bases_pattern = r"\A[ACGTacgt]+\z"
    is_sequence_variant = (
        ref.rlike(bases_pattern)
        & alt.rlike(bases_pattern)
        & (F.lower(ref) != F.lower(alt))
    )
    return (
        F.when(~is_sequence_variant, "other")
        .when(F.length(ref) != F.length(alt), "indel")
        .when(F.length(ref) == 1, "snp")
        .otherwise("mnp")
    )
