"""Variant call filters. Exclusion filters never drop a call because of a null value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svframes.functions.calls import (
    MANTA,
    MAX_SV_SIZE,
    RECALL,
    SMOOVE,
    is_oversize,
    is_passing,
    is_reversed,
)
from svframes.functions.genotypes import is_carrier, no_call_as_ref
from svframes.functions.text import null_as_false


def filter_by_call_sets(calls: DataFrame, *call_sets: str) -> DataFrame:
    return calls.filter(F.col("call_set").isin(*call_sets))


def passing(calls: DataFrame) -> DataFrame:
    return calls.filter(is_passing())


def drop_oversize(calls: DataFrame, max_size: int = MAX_SV_SIZE) -> DataFrame:
    return calls.filter(~is_oversize(max_size))


def drop_reversed(calls: DataFrame) -> DataFrame:
    return calls.filter(~is_reversed())


def drop_reversed_inversions(calls: DataFrame) -> DataFrame:
    return calls.filter(~null_as_false(is_reversed() & (F.col("svtype") == "INV")))


def filter_passing_carriers(calls: DataFrame) -> DataFrame:
    """Return passing calls within the size limit whose genotype has an alternate allele."""
    return drop_oversize(passing(calls)).filter(is_carrier("gt"))


def prepare_for_merge(calls: DataFrame, max_size: int = MAX_SV_SIZE) -> DataFrame:
    """Return passing Manta and smoove calls within the size limit, labelled with ``caller``.

    For smoove, the re-genotyped call set is used and reversed calls are dropped.
    """
    is_manta = F.col("call_set") == MANTA
    valid_calls = drop_oversize(
        passing(filter_by_call_sets(calls, MANTA, RECALL)), max_size
    ).filter(is_manta | ~is_reversed())
    caller = F.when(is_manta, MANTA).otherwise(SMOOVE)
    ft = F.when(is_manta, F.col("ft")).otherwise("PASS")
    return valid_calls.withColumns({"caller": caller, "ft": ft})


def soft_filter(calls: DataFrame) -> DataFrame:
    """Copy the site filter status to ``ft`` and add ``masked_gt``, which is null for calls that fail the filter."""
    with_ft = calls.withColumn("ft", F.coalesce("filter_status", F.lit("PASS")))
    return with_ft.withColumn(
        "masked_gt", F.when(F.col("ft") == "PASS", no_call_as_ref("gt"))
    )
