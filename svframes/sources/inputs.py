"""Readers that load a job's input from its table or from equivalent text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from svframes.operators.filters import filter_by_call_sets
from svframes.sources import delimited
from svframes.sources.repeat_reports import read_hit_files
from svframes.sources.tables import read_table

FILE_READERS = {
    "sv_beds": delimited.read_bed_files,
    "sv_contigs": delimited.read_contig_file,
    "refseq_calls": delimited.read_refseq_file,
    "repeat_hits": read_hit_files,
    "ibd_matches": delimited.read_ibd_file,
    "strain_pairs": delimited.read_pair_file,
    "feature_tracks": delimited.read_track_files,
    "gene_ids": delimited.read_gene_list,
    "gene_model": delimited.read_gtf_file,
}


def read_input(
    spark: SparkSession, data_dir: str, table: str, text_path: str | None
) -> DataFrame:
    """Read the text files at ``text_path`` if given, otherwise the table in ``data_dir``."""
    return (
        FILE_READERS[table](spark, text_path)
        if text_path
        else read_table(spark, data_dir, table)
    )


def read_call_set(spark: SparkSession, data_dir: str, call_set: str) -> DataFrame:
    return filter_by_call_sets(read_table(spark, data_dir, "sv_calls"), call_set)
