"""End-to-end repeat pipeline that computes kinship from contigs, cohort calls and repeat hits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svframes.functions.markers import ALL_REPEATS
from svframes.operators import repeats
from svframes.operators.cohort import Cohort
from svframes.plans.kinship import filtered_kinship, publish_components, publish_kinship
from svframes.plans.repeats import (
    build_marker_lines,
    publish_genotype_matrices,
    publish_matched_hits,
    quarantine_uneven_calls,
)
from svframes.sinks.stages import Stage, Stages, fingerprints
from svframes.sources.inputs import read_input
from svframes.workspace import run_concurrently, materialize, resolve_output_folder

__all__ = ["repeat_kinship_run"]

_SECTION_BASES = 8


def repeat_kinship_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contig_file: str | None = None,
    call_file: str | None = None,
    report_files: str | None = None,
) -> DataFrame:
    """Run the repeat pipeline on contigs, calls and hits, publish every stage, and return the filtered kinship.

    Writes both sources' matched hits and genotype matrices, the quarantined calls, the kinship table
    and its principal components. Rerun with the same out_dir to resume.
    """
    contigs = read_input(spark, data_dir, "sv_contigs", contig_file)
    calls = read_input(spark, data_dir, "refseq_calls", call_file)
    hits = read_input(spark, data_dir, "repeat_hits", report_files)
    with Stages(spark, resolve_output_folder(spark, out_dir, "repeat-run")) as stages:
        return run_repeats(stages, contigs, calls, hits)


def run_repeats(
    stages: Stages, contigs: DataFrame, calls: DataFrame, hits: DataFrame
) -> DataFrame:
    """Run the pipeline stages, executing independent branches concurrently."""
    spark = stages.spark
    contigs_key, calls_key, hits_key = fingerprints(contigs, calls, hits)
    contig_input_keys = [contigs_key, hits_key]
    call_input_keys = [calls_key, hits_key]
    contig_hits = repeats.filter_contig_hits(hits)
    call_hits = repeats.filter_call_hits(hits)

    def match_contigs(folder: str) -> None:
        # Materialize so that hot key detection does not shuffle all contigs by site a second time.
        publish_matched_hits(
            materialize(repeats.keyed_contigs(contigs).dropna()), contig_hits, folder
        )

    def match_calls(folder: str) -> None:
        publish_matched_hits(repeats.add_call_query_key(calls), call_hits, folder)
        quarantine_uneven_calls(calls, folder)

    def run_genotype_stage(
        name: str, input_keys: list[str], query_lines: DataFrame, source_hits: DataFrame
    ) -> Stage:
        return stages.table(
            name, input_keys, lambda _: build_marker_lines(query_lines, source_hits)
        )

    def export_matrices(name: str, genotype_stage: Stage) -> Stage:
        return stages.run(
            name,
            [genotype_stage.key],
            partial(publish_genotype_matrices, genotype_stage.rows()),
        )

    def run_kinship_branch() -> Stage:
        contig_stage, call_stage = run_concurrently(
            spark,
            partial(
                run_genotype_stage,
                "contig_genotypes",
                contig_input_keys,
                repeats.contigs_to_query_lines(contigs),
                contig_hits,
            ),
            partial(
                run_genotype_stage,
                "refseq_genotypes",
                call_input_keys,
                repeats.calls_to_query_lines(calls),
                call_hits,
            ),
        )
        write_kinship = partial(
            _write_kinship_and_components,
            contig_stage.rows().unionByName(call_stage.rows()),
        )
        kinship_stage, *_ = run_concurrently(
            spark,
            partial(
                stages.table,
                "kinship",
                [contig_stage.key, call_stage.key],
                write_kinship,
            ),
            partial(export_matrices, "contig_matrices", contig_stage),
            partial(export_matrices, "refseq_matrices", call_stage),
        )
        return kinship_stage

    kinship, *_ = run_concurrently(
        spark,
        run_kinship_branch,
        partial(stages.run, "contig_hits", contig_input_keys, match_contigs),
        partial(stages.run, "refseq_hits", call_input_keys, match_calls),
    )
    return kinship.rows()


def _write_kinship_and_components(lines: DataFrame, folder: str) -> DataFrame:
    """Compute and write the kinship matrix and its principal components from both sources' stored marker lines.

    A marker's lines are ordered by source, contigs first, and then by reference allele.
    """
    spark = lines.sparkSession
    merged_lines, cohort = run_concurrently(
        spark,
        lambda: materialize(
            repeats.matrix_lines(lines).filter(
                F.array_contains("matrices", ALL_REPEATS)
            )
        ),
        partial(Cohort.of, lines, F.explode("calls.sample_name")),
    )
    matrix = merged_lines.withColumns(
        {
            "section": F.struct(
                "hit_source",
                F.substring("ref_allele", 1, _SECTION_BASES).alias("bases"),
            ),
            "place": F.struct("ref_allele", "chrom", "pos", "alt_allele"),
            "cells": cohort.spread("calls", F.lit("NA")),
        }
    )
    pairs = publish_kinship(
        filtered_kinship(matrix, cohort), cohort, f"{folder}/kinship.tsv"
    )
    publish_components(pairs, cohort, f"{folder}/components.tsv")
    return pairs
