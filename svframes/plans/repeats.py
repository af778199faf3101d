"""Jobs that prepare the repeat search and turn its hits into genotype matrices."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svframes.functions.markers import MATRIX_NAMES
from svframes.operators import repeats, similarity
from svframes.operators.cohort import Cohort
from svframes.operators.joins import skew_join
from svframes.operators.repeats import CHUNKS_PER_CHROM, CONTIG_SITE_KEY
from svframes.schemas import MARKER_HEADER, column_names
from svframes.sinks.tables import write_table
from svframes.sinks.text import (
    alias_to_header,
    write_delimited,
    write_lines,
    write_matrices,
)
from svframes.sources.inputs import read_input
from svframes.sources.repeat_reports import read_matched_calls, read_matched_contigs
from svframes.sources.tables import read_table
from svframes.workspace import run_concurrently, materialize, resolve_output_folder

__all__ = [
    "chunk_contigs_fasta",
    "join_contig_hits",
    "join_refseq_hits",
    "contig_repeat_genotypes",
    "refseq_repeat_genotypes",
    "repeat_class_sets",
    "repeat_chunk_qc",
    "best_repeat_hits",
    "repeat_genotype_conflicts",
    "repeat_load_per_sample",
    "similar_contigs",
]

HIT_COLUMNS = [
    "chunk_file",
    "bit_score",
    "query_match_start",
    "query_match_end",
    "repeat_name",
    "repeat_class",
]
CONFLICT_KEY = ["hit_source", "marker", "ref_allele"]


def chunk_contigs_fasta(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contig_file: str | None = None,
    chunks: int = CHUNKS_PER_CHROM,
) -> DataFrame:
    """Assign a query key to each site's contig and write equal-sized FASTA chunks per chromosome.

    The key encodes the site's first and last line numbers, so hits can be joined back to all its lines.
    Also writes every contig line with its line number, range and query key.
    """
    folder = resolve_output_folder(spark, out_dir, "contig-chunks")
    contigs = read_input(spark, data_dir, "sv_contigs", contig_file)

    def write_fasta_chunks() -> DataFrame:
        sites = repeats.chunk_sites(repeats.aggregate_contig_sites(contigs), chunks)
        fasta_record = F.concat(F.lit(">"), "query_key", F.lit("\n"), "contig")
        write_lines(
            sites, f"{folder}/chunks.fa", fasta_record, ["chrom", "chunk"], ["site_no"]
        )
        return sites

    def write_keyed_contigs() -> None:
        columns = [
            *column_names("sv_contigs")[1:],
            "line_no",
            "contig_range",
            "query_key",
        ]
        write_delimited(
            repeats.keyed_contigs(contigs), f"{folder}/keyed_contigs.tsv", columns
        )

    sites, _ = run_concurrently(spark, write_fasta_chunks, write_keyed_contigs)
    return sites.select(
        *CONTIG_SITE_KEY, "contig_range", "query_key", "contig", "chunk"
    )


def join_contig_hits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contig_file: str | None = None,
    report_files: str | None = None,
) -> DataFrame:
    """Join repeat hits to contig lines with no null fields, and write the result partitioned by report."""
    keyed_contigs = repeats.keyed_contigs(
        read_input(spark, data_dir, "sv_contigs", contig_file)
    ).dropna()
    hits = read_input(spark, data_dir, "repeat_hits", report_files)
    matched = publish_matched_hits(
        keyed_contigs, hits, resolve_output_folder(spark, out_dir, "contig-hits")
    )
    return matched.select(
        "line_no", *CONTIG_SITE_KEY, "group_gt", "samples", "query_key", *HIT_COLUMNS
    )


def join_refseq_hits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    call_file: str | None = None,
    report_files: str | None = None,
) -> DataFrame:
    """Join reference repeat hits to the cohort calls that span them, and write the result partitioned by report."""
    calls = repeats.add_call_query_key(
        read_input(spark, data_dir, "refseq_calls", call_file)
    )
    hits = read_input(spark, data_dir, "repeat_hits", report_files)
    return publish_matched_hits(
        calls, hits, resolve_output_folder(spark, out_dir, "refseq-hits")
    ).select(
        "query_key",
        "chrom",
        "pos",
        "end_pos",
        "svtype",
        "ref_allele",
        "alt_allele",
        "gt_ft",
        "samples",
        *HIT_COLUMNS,
    )


def contig_repeat_genotypes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contig_file: str | None = None,
    report_files: str | None = None,
    matched_files: str | None = None,
) -> DataFrame:
    """Genotype the samples at the best-scoring repeat of each assembled contig.

    The best hit is selected across all classes, keeping ties, and only passing genotypes are used. If a
    sample has several, the matrix shows the maximum and all are reported as a conflict. Writes the
    Transposon, SimpleRepeats, Unknown and All_Repeats matrices.
    """
    if matched_files:
        contigs, hits = read_matched_contigs(spark, matched_files)
    else:
        contigs = read_input(spark, data_dir, "sv_contigs", contig_file)
        hits = read_input(spark, data_dir, "repeat_hits", report_files)
    marker_lines = materialize(
        build_marker_lines(repeats.contigs_to_query_lines(contigs), hits)
    )
    publish_genotype_matrices(
        marker_lines, resolve_output_folder(spark, out_dir, "contig-genotypes")
    )
    return repeats.explode_marker_genotypes(marker_lines)


def refseq_repeat_genotypes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    call_file: str | None = None,
    report_files: str | None = None,
    matched_files: str | None = None,
) -> DataFrame:
    """Genotype the samples at the best-scoring repeat in the reference sequence of each cohort call.

    Works like contig_repeat_genotypes, except that a passing no-call is treated as 0/0. Calls whose
    genotype and sample lists differ in length are quarantined.
    """
    if matched_files:
        calls, hits = read_matched_calls(spark, matched_files)
    else:
        calls = read_input(spark, data_dir, "refseq_calls", call_file)
        hits = read_input(spark, data_dir, "repeat_hits", report_files)
    folder = resolve_output_folder(spark, out_dir, "refseq-genotypes")
    marker_lines, _ = run_concurrently(
        spark,
        lambda: materialize(
            build_marker_lines(repeats.calls_to_query_lines(calls), hits)
        ),
        partial(quarantine_uneven_calls, calls, folder),
    )
    publish_genotype_matrices(marker_lines, folder)
    return repeats.explode_marker_genotypes(marker_lines)


def repeat_class_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise each source's repeat classes as transposons, simple repeats or unknown repeats.

    A few classes map to a fixed set. Any other is a transposon class if one of its hits has a proper name.
    """
    return repeats.summarize_classes(*_read_query_lines_and_hits(spark, data_dir))


def repeat_chunk_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute QC metrics per repeat search report: hit counts, hit diversity and hits that match no sequence.

    Many unmatched hits indicate truncated query keys or a report from another run.
    """
    return repeats.summarize_chunks(*_read_query_lines_and_hits(spark, data_dir))


def best_repeat_hits(
    spark: SparkSession, data_dir: str, report_files: str | None = None
) -> DataFrame:
    """Return each query sequence's best-scoring repeats and their margin over the runner-up."""
    return repeats.select_best_candidates(
        read_input(spark, data_dir, "repeat_hits", report_files)
    )


def repeat_genotype_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells where one source has conflicting genotypes for a sample; the matrix shows only one."""
    calls = repeats.build_marker_calls(*_read_query_lines_and_hits(spark, data_dir))
    return repeats.conflicts(repeats.collect_calls(calls, CONFLICT_KEY), CONFLICT_KEY)


def repeat_load_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the repeat variants carried per sample and class set, across both sources."""
    return repeats.count_markers_per_sample(
        repeats.explode_marker_genotypes(
            build_marker_lines(*_read_query_lines_and_hits(spark, data_dir))
        )
    )


def similar_contigs(
    spark: SparkSession, data_dir: str, contig_file: str | None = None
) -> DataFrame:
    """Find sites with near-duplicate contigs: recently copied repeats, or one event called twice.

    Two contigs are similar if they share 80% of their distinct 21-mers. Every returned pair is
    verified exactly. About 3 in 1000 pairs at the threshold are missed; identical contigs never are.
    """
    sites = repeats.aggregate_contig_sites(
        read_input(spark, data_dir, "sv_contigs", contig_file)
    )
    return similarity.find_similar_pairs(
        sites.select(F.col("first_line").alias("line_no"), "contig")
    )


def _read_query_lines_and_hits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the union of the contig and cohort call query lines, and the repeat hits."""
    contigs = repeats.contigs_to_query_lines(read_table(spark, data_dir, "sv_contigs"))
    calls = repeats.calls_to_query_lines(read_table(spark, data_dir, "refseq_calls"))
    return contigs.unionByName(calls), read_table(spark, data_dir, "repeat_hits")


def build_marker_lines(query_lines: DataFrame, hits: DataFrame) -> DataFrame:
    return repeats.collect_calls(repeats.build_marker_calls(query_lines, hits))


def publish_matched_hits(
    keyed_df: DataFrame, hits: DataFrame, folder: str
) -> DataFrame:
    """Join rows to hits on query_key and write them partitioned by report; unmatched reports add no rows."""
    matched = skew_join(keyed_df, hits, ["query_key"])
    write_table(matched, f"{folder}/matched_hits", ["chunk_file"])
    reloaded = matched.sparkSession.read.schema(matched.schema).parquet(
        f"{folder}/matched_hits"
    )
    # Empty partition values are read back as null. chunk_file is never null, so restore the empty string.
    return reloaded.fillna({"chunk_file": ""}).select(*matched.columns)


def publish_genotype_matrices(lines: DataFrame, folder: str) -> None:
    """Write the four genotype matrices and the conflict report from one source's materialized marker lines."""

    def write_class_set_matrices() -> None:
        cohort = Cohort.of(lines, F.explode("calls.sample_name"))
        # Range-partition before exploding by matrix, so a line in several matrices is shuffled only once.
        partitioned = repeats.matrix_lines(lines).repartitionByRange(*MARKER_HEADER)
        with_cells = partitioned.withColumn(
            "cells", cohort.spread("calls", F.lit("NA"))
        )
        matrix_rows = with_cells.withColumn("class_set", F.explode("matrices"))
        columns = alias_to_header(MARKER_HEADER) + cohort.columns()
        write_matrices(
            matrix_rows,
            f"{folder}/matrices",
            "class_set",
            MATRIX_NAMES,
            columns,
            list(MARKER_HEADER),
        )

    def write_conflicts() -> None:
        write_delimited(
            repeats.conflicts(lines, CONFLICT_KEY), f"{folder}/conflicts.tsv"
        )

    run_concurrently(lines.sparkSession, write_class_set_matrices, write_conflicts)


def quarantine_uneven_calls(refseq_calls: DataFrame, folder: str) -> None:
    invalid = refseq_calls.filter(~repeats.has_equal_list_lengths()).withColumn(
        "reason", F.lit("list_lengths_differ")
    )
    write_table(invalid, f"{folder}/quarantine")
