"""Match calls between the two discovery callers.

Partners are calls from the same sample, one per caller, that lie close together at both breakpoints.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svframes.functions.calls import CALLERS, MANTA, MAX_DISTANCE, SMOOVE, call_end
from svframes.functions.text import floor_div
from svframes.operators.filters import filter_by_call_sets
from svframes.operators.intervals import explode_bins
from svframes.operators.joins import skew_join
from svframes.workspace import lookup_table, materialize

_CALL_KEY = ["sample_name", "call_set", "chrom", "pos", "end_pos", "svtype"]


def _cell_bits(max_distance: int) -> int:
    """Return log2 of the grid cell width: about 4x ``max_distance``, so a call's match range spans two cells on average."""
    return max_distance.bit_length() + 2


def _build_evidence_ranges(evidence: DataFrame, max_distance: int) -> DataFrame:
    """Build a lookup of evidence start positions and the end ranges they confirm, with one row per overlapping grid cell.

    For calls that share a start and whose ends fall in one narrow band, the minimum and maximum end
    cover all matches of the others. Rows per cell are thus bounded by cell width rather than call count.
    """
    pos, bits = F.col("pos"), _cell_bits(max_distance)
    evidence_ranges = (
        evidence.withColumn("band", floor_div("end_pos", 2 * max_distance + 1))
        .groupBy("sample_name", "call_set", "chrom", "svtype", "pos", "band")
        .agg(
            (F.min("end_pos") - max_distance).alias("lowest"),
            (F.max("end_pos") + max_distance).alias("highest"),
        )
        .withColumn(
            "pos_cell", explode_bins(pos - max_distance, pos + max_distance, bits)
        )
        .withColumn(
            "end_pos_cell", explode_bins(F.col("lowest"), F.col("highest"), bits)
        )
        .drop("band")
    )
    return lookup_table(
        evidence_ranges.toDF(*(f"other_{name}" for name in evidence_ranges.columns))
    )


def _filter_calls_with_partner(
    calls: DataFrame,
    evidence_ranges: DataFrame,
    max_distance: int,
    same_type: bool = False,
) -> DataFrame:
    """Return calls that have a partner. The semi join stops at the first match and never generates the pairs."""
    join_keys = ["sample_name", "chrom", *(["svtype"] if same_type else [])]
    join_conditions = [
        *(
            F.shiftright(pos_col, _cell_bits(max_distance))
            == F.col(f"other_{pos_col}_cell")
            for pos_col in ("pos", "end_pos")
        ),
        *(F.col(name) == F.col(f"other_{name}") for name in join_keys),
        F.when(F.col("call_set") == MANTA, SMOOVE).otherwise(MANTA)
        == F.col("other_call_set"),
        F.abs(F.col("pos") - F.col("other_pos")) <= max_distance,
        F.col("end_pos").between(F.col("other_lowest"), F.col("other_highest")),
    ]
    return calls.join(evidence_ranges, join_conditions, "left_semi")


def confirm_calls(
    calls: DataFrame, evidence: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Deduplicate calls and flag those with a partner in ``evidence`` as ``confirmed``. ``end_pos`` must not be null."""
    matched_calls = _filter_calls_with_partner(
        calls, _build_evidence_ranges(evidence, max_distance), max_distance
    )
    confirmed = matched_calls.select(
        "call_id", F.lit(True).alias("confirmed")
    ).distinct()
    return (
        calls.distinct().join(confirmed, "call_id", "left").fillna({"confirmed": False})
    )


def compute_caller_agreement(
    calls: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Count the calls confirmed by the other caller, per sample, discovery caller and SV type."""
    distinct_calls = (
        filter_by_call_sets(calls, *CALLERS)
        .withColumn("end_pos", call_end())
        .select("call_id", *_CALL_KEY)
        .distinct()
    )
    call_counts = materialize(distinct_calls.groupBy(*_CALL_KEY).count())
    evidence_ranges = _build_evidence_ranges(call_counts, max_distance)
    metric_dfs = {
        "n_calls": call_counts,
        "n_confirmed": _filter_calls_with_partner(
            call_counts, evidence_ranges, max_distance
        ),
        "n_same_type": _filter_calls_with_partner(
            call_counts, evidence_ranges, max_distance, same_type=True
        ),
    }
    return (
        reduce(
            DataFrame.union,
            (df.withColumn("tally", F.lit(name)) for name, df in metric_dfs.items()),
        )
        .groupBy("sample_name", "call_set", "svtype")
        .agg(
            *(
                F.sum(
                    F.when(F.col("tally") == name, F.col("count")).otherwise(0)
                ).alias(name)
                for name in metric_dfs
            )
        )
        .withColumn("confirmed_share", F.col("n_confirmed") / F.col("n_calls"))
    )


def find_partner_pairs(calls: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Find partner pairs where at least one call ``is_new``. Calls must be distinct and have a non-null ``end_pos``."""
    caller_cols = ("call_id", "pos", "end_pos", "called_at", "is_new")

    def select_calls(caller: str) -> DataFrame:
        prefixed_cols = (F.col(name).alias(f"{caller}_{name}") for name in caller_cols)
        return filter_by_call_sets(calls, caller).select(
            "sample_name", "chrom", *prefixed_cols
        )

    # Replicate each Smoove call to every grid cell within max_distance. Only new ones join to old Manta calls.
    manta_is_new_values = F.when(
        F.col("smoove_is_new"), F.lit([True, False])
    ).otherwise(F.lit([True]))
    manta_calls = select_calls(MANTA)
    smoove_calls = select_calls(SMOOVE).withColumn(
        "manta_is_new", F.explode(manta_is_new_values)
    )
    gaps = {}
    bits = _cell_bits(max_distance)
    for pos_col, gap_col in (("pos", "pos_gap"), ("end_pos", "end_gap")):
        manta_pos = F.col(f"{MANTA}_{pos_col}")
        smoove_pos = F.col(f"{SMOOVE}_{pos_col}")
        manta_calls = manta_calls.withColumn(
            f"{pos_col}_cell", F.shiftright(manta_pos, bits)
        )
        smoove_calls = smoove_calls.withColumn(
            f"{pos_col}_cell",
            explode_bins(smoove_pos - max_distance, smoove_pos + max_distance, bits),
        )
        gaps[gap_col] = smoove_pos - manta_pos

    candidate_pairs = skew_join(
        manta_calls,
        smoove_calls,
        ["pos_cell", "end_pos_cell", "sample_name", "chrom", "manta_is_new"],
    )
    matched_pairs = candidate_pairs.withColumns(gaps).filter(
        F.greatest(*map(F.abs, gaps)) <= max_distance
    )
    paired_at = F.greatest("manta_called_at", "smoove_called_at")
    return matched_pairs.select(
        "manta_call_id",
        "smoove_call_id",
        "sample_name",
        "chrom",
        *gaps,
        paired_at.alias("paired_at"),
    )
