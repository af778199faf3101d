"""Jobs that derive haplotypes and selective sweeps from identity-by-descent (IBD) matches.

Chromosomes are split into segments at every match breakpoint. In jobs that accept min_size, segments
of at most that length are filtered out before strains are grouped, and do not break haplotype runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from svframes.functions.calls import RECALL
from svframes.operators import haplotypes, segments, sweeps
from svframes.operators.cohort import SampleIndex
from svframes.operators.dosages import get_latest_dosages
from svframes.operators.haplotypes import Haplotypes
from svframes.sinks.tables import write_table
from svframes.sinks.text import write_delimited
from svframes.sources.inputs import read_call_set, read_input
from svframes.workspace import run_concurrently, materialize, resolve_output_folder

__all__ = [
    "ibd_sweep_summary",
    "ibd_segment_depth",
    "pairwise_ibd_sharing",
    "segment_haplotype_frequencies",
    "haplotype_homozygosity",
    "strain_sharing_rank",
    "ibd_haplotypes",
    "haplotype_counts",
    "haplotype_runs",
    "haplotype_length_totals",
    "haplotype_length_histogram",
    "swept_haplotype_shares",
    "swept_haplotype_runs",
    "svs_on_swept_haplotypes",
]


def ibd_sweep_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    match_file: str | None = None,
    chroms: Sequence[str] = sweeps.CHROMOSOMES,
    never_swept: Sequence[str] = sweeps.NEVER_SWEPT,
    min_size: int = 0,
) -> DataFrame:
    """Run the full haplotype analysis and report which chromosomes are swept in each isotype.

    Each chromosome in chroms gets a sweep flag and a swept fraction; the flag is always false for those in
    never_swept. Writes the long-format haplotype table, the haplotype counts, the ranked strains and the summary.
    """
    folder = resolve_output_folder(spark, out_dir, "sweeps")
    named_haplotypes = _load_haplotypes(spark, data_dir, match_file, min_size)

    def write_summary() -> DataFrame:
        swept_fractions = sweeps.compute_swept_fractions(named_haplotypes.runs())
        summary = materialize(
            sweeps.sweep_summary(
                swept_fractions.repartitionByRange("isotype"), chroms, never_swept
            )
        )
        write_delimited(
            summary, f"{folder}/sweep_summary.tsv", order=["isotype"], ranged=True
        )
        return summary

    def write_ranked_strains() -> None:
        write_delimited(
            named_haplotypes.ranks.drop("strain_no"),
            f"{folder}/ranked_strains.tsv",
            order=["sharing_rank"],
        )

    summary, *_ = run_concurrently(
        spark,
        write_summary,
        partial(_publish_haplotypes, named_haplotypes, folder),
        write_ranked_strains,
    )
    return summary


def ibd_segment_depth(
    spark: SparkSession,
    data_dir: str,
    match_file: str | None = None,
    min_size: int = 1000,
) -> DataFrame:
    """Compute the match depth of each segment between breakpoints that is longer than min_size."""
    return segments.compute_segment_depth(
        _read_matches(spark, data_dir, match_file), min_size
    )


def pairwise_ibd_sharing(
    spark: SparkSession, data_dir: str, match_file: str | None = None
) -> DataFrame:
    """Sum the IBD length shared by each pair of strains, merging overlapping or adjacent matches."""
    return segments.find_shared_blocks(_read_matches(spark, data_dir, match_file))


def segment_haplotype_frequencies(
    spark: SparkSession, data_dir: str, match_file: str | None = None, min_size: int = 0
) -> DataFrame:
    """Find the groups of strains that share a haplotype in each segment, and their frequencies.

    Chromosomes are split at every match breakpoint. A segment's groups are the connected components
    of the matches covering it; each unmatched strain forms a singleton group.
    """
    return segments.compute_group_frequencies(
        *_load_segment_groups(spark, data_dir, match_file, min_size)
    )


def haplotype_homozygosity(
    spark: SparkSession, data_dir: str, match_file: str | None = None, min_size: int = 0
) -> DataFrame:
    """Compute the per-segment probability that two random strains share a haplotype, to detect low diversity."""
    return segments.homozygosity(
        *_load_segment_groups(spark, data_dir, match_file, min_size)
    )


def strain_sharing_rank(
    spark: SparkSession, data_dir: str, match_file: str | None = None, min_size: int = 0
) -> DataFrame:
    """Rank strains by shared genome length, weighted by the number of strains it is shared with."""
    return haplotypes.rank_strains_by_sharing(
        *_load_segment_groups(spark, data_dir, match_file, min_size)
    ).drop("strain_no")


def ibd_haplotypes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    match_file: str | None = None,
    min_size: int = 0,
) -> DataFrame:
    """Name every strain's haplotype in each segment after its top-ranked carrier.

    This keeps a common haplotype's name stable along the chromosome. Unmatched strains are not
    assigned a haplotype. Writes the long-format table and the counts per segment and haplotype.
    """
    named_haplotypes = _load_haplotypes(spark, data_dir, match_file, min_size)
    return _publish_haplotypes(
        named_haplotypes, resolve_output_folder(spark, out_dir, "haplotypes")
    )


def haplotype_counts(
    spark: SparkSession, data_dir: str, match_file: str | None = None, min_size: int = 0
) -> DataFrame:
    """Count strains per segment and named haplotype, including strains with no haplotype."""
    return _load_haplotypes(spark, data_dir, match_file, min_size).counts()


def haplotype_runs(
    spark: SparkSession, data_dir: str, match_file: str | None = None, min_size: int = 0
) -> DataFrame:
    """Merge each isotype's consecutive segments with the same haplotype into runs.

    Runs without a haplotype are filtered out after numbering, so run numbers can have gaps.
    """
    return (
        _load_haplotypes(spark, data_dir, match_file, min_size)
        .runs()
        .drop("isotype_rank", "haplotype_rank")
    )


def haplotype_length_totals(
    spark: SparkSession, data_dir: str, match_file: str | None = None, min_size: int = 0
) -> DataFrame:
    """Sum each haplotype's run lengths per chromosome, and flag the one with the largest total as swept."""
    return sweeps.sum_haplotype_lengths(
        haplotype_runs(spark, data_dir, match_file, min_size)
    )


def haplotype_length_histogram(
    spark: SparkSession, data_dir: str, match_file: str | None = None, min_size: int = 0
) -> DataFrame:
    """Build a histogram of haplotype run lengths up to 1 Mb, with five logarithmic bins per decade."""
    return haplotypes.build_length_histogram(
        haplotype_runs(spark, data_dir, match_file, min_size)
    )


def swept_haplotype_shares(
    spark: SparkSession, data_dir: str, match_file: str | None = None, min_size: int = 0
) -> DataFrame:
    """Compute and rank the fraction of each chromosome's swept haplotype that each isotype carries.

    An isotype is swept if it carries over 3% of the top carrier's length, with at least one run above 100 kb.
    """
    return sweeps.compute_swept_fractions(
        haplotype_runs(spark, data_dir, match_file, min_size)
    )


def swept_haplotype_runs(
    spark: SparkSession, data_dir: str, match_file: str | None = None, min_size: int = 0
) -> DataFrame:
    """Return every haplotype run with the ranks and sweep flag needed for a chromosome painting plot.

    Use isotype_rank or share_rank for a run's row, and haplotype_rank or is_swept_run for its colour.
    """
    return sweeps.mark_swept_runs(
        _load_haplotypes(spark, data_dir, match_file, min_size).runs()
    )


def svs_on_swept_haplotypes(
    spark: SparkSession, data_dir: str, match_file: str | None = None, min_size: int = 0
) -> DataFrame:
    """Find variants linked to a sweep by comparing carriers with and without the swept haplotype."""
    dosages = get_latest_dosages(read_call_set(spark, data_dir, RECALL))
    return sweeps.count_carriers_by_sweep(
        dosages, haplotype_runs(spark, data_dir, match_file, min_size)
    )


def _read_matches(
    spark: SparkSession, data_dir: str, match_file: str | None
) -> DataFrame:
    return segments.rename_strains(
        read_input(spark, data_dir, "ibd_matches", match_file)
    )


def _load_segment_groups(
    spark: SparkSession, data_dir: str, match_file: str | None, min_size: int
) -> tuple[DataFrame, SampleIndex]:
    return segments.compute_segment_groups(
        _read_matches(spark, data_dir, match_file), min_size
    )


def _load_haplotypes(
    spark: SparkSession, data_dir: str, match_file: str | None, min_size: int
) -> Haplotypes:
    return Haplotypes.of(*_load_segment_groups(spark, data_dir, match_file, min_size))


def _publish_haplotypes(named: Haplotypes, folder: str) -> DataFrame:
    table = named.table()
    run_concurrently(
        table.sparkSession,
        partial(write_table, table, f"{folder}/haplotypes"),
        lambda: write_table(named.counts(), f"{folder}/haplotype_counts"),
    )
    return table.sparkSession.read.schema(table.schema).parquet(f"{folder}/haplotypes")
