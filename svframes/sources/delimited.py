"""Readers for unquoted delimited text files with explicit schemas."""

from __future__ import annotations

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from svframes import files
from svframes.functions.text import (
    null_if,
    split_padded_fields,
    pieces,
    parse_unsigned_int,
    unescape_line_breaks,
)
from svframes.operators.joins import LookupTable
from svframes.operators.ordering import add_row_number
from svframes.schemas import CLEANED_BED_HEADER, column_names, get_table_columns
from svframes.sources.lines import read_lines, read_text, with_fields
from svframes.workspace import lookup_table

WHITE_SPACE = " "

# Short header names that the pairwise comparison uses for its two strain columns.
HEADER_ALIASES = {"strain_i": "i", "strain_j": "j"}


@dataclass(frozen=True)
class FileLayout:
    """A delimited file format. Columns are resolved by name if there is a header, otherwise by position."""

    columns: Sequence[tuple[str, str]]
    separator: str = "\t"
    header: bool = False
    null_text: str = "NA"

    def split(self, line: str) -> Column:
        return (
            split_padded_fields(line)
            if self.separator == WHITE_SPACE
            else pieces(line, self.separator)
        )


TABLE_LAYOUTS = {
    "ibd_matches": FileLayout(get_table_columns("ibd_matches")),
    "sv_beds": FileLayout(get_table_columns("sv_beds")),
    "strains": FileLayout(get_table_columns("strains"), header=True),
    "strain_pairs": FileLayout(get_table_columns("strain_pairs"), header=True),
    "feature_tracks": FileLayout(get_table_columns("feature_tracks")),
    "sv_contigs": FileLayout(get_table_columns("sv_contigs"), WHITE_SPACE),
    "refseq_calls": FileLayout(get_table_columns("refseq_calls"), WHITE_SPACE),
    "gene_ids": FileLayout(get_table_columns("gene_ids"), ","),
}


def read_delimited(spark: SparkSession, path: str, layout: FileLayout) -> DataFrame:
    """Read plain or gzip files under ``path`` into typed columns. Missing fields and invalid numbers become null.

    Fields are read verbatim, so empty strings, quotes and whitespace are preserved.
    Any line that names all the layout's columns is treated as a header, so concatenated files are supported.
    """
    lines = read_text(spark, path).select(
        "_metadata.file_path", F.col("value").alias("line_text")
    )
    if not layout.header:
        return _parse_lines(lines, layout, range(len(layout.columns)))

    fields = layout.split("line_text")
    aliases = [(name, HEADER_ALIASES.get(name, name)) for name, _ in layout.columns]
    indices = F.array(
        *(
            F.greatest(*(F.array_position(fields, alias) for alias in pair)) - 1
            for pair in aliases
        )
    )
    is_header = F.col("line_text").contains(layout.columns[-1][0]) & (
        F.array_min(indices) >= 0
    )
    headers = (
        lines.filter(is_header)
        .groupBy("file_path")
        .agg(F.min(indices.cast("array<int>")).alias("places"))
    )

    required_cols = ", ".join(name for name, _ in layout.columns)
    header_error = F.raise_error(
        F.concat("file_path", F.lit(f" has no header with the columns {required_cols}"))
    )
    data_lines = LookupTable(headers).join_to(
        lines.filter(~is_header), ["file_path"], "left"
    )
    return _parse_lines(
        data_lines,
        layout,
        [F.get(F.coalesce("places", header_error), i) for i in range(len(aliases))],
    )


def _parse_lines(
    lines: DataFrame,
    layout: FileLayout,
    field_indices: Sequence,
    *passthrough_cols: str,
) -> DataFrame:
    split_df = with_fields(
        lines.filter(F.col("line_text") != ""), layout.split("line_text")
    ).filter(F.size("fields") > 0)
    return split_df.select(
        *passthrough_cols,
        *(
            null_if(F.get("fields", index), layout.null_text)
            .try_cast(data_type)
            .alias(name)
            for index, (name, data_type) in zip(field_indices, layout.columns)
        ),
    )


def _read_with_row_numbers(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read files that omit the table's first column, generating it as the row number in file order."""
    layout = TABLE_LAYOUTS[table]
    (row_number_col, _), *file_cols = layout.columns
    df = _parse_lines(
        read_lines(spark, path),
        replace(layout, columns=file_cols),
        range(len(file_cols)),
        "file_name",
        "line_no",
    )
    return add_row_number(df, ["file_name", "line_no"], row_number_col).select(
        *column_names(table)
    )


def read_bed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless, tab-separated 15-column BED files as an sv_beds table."""
    return _read_with_row_numbers(spark, path, "sv_beds")


def read_contig_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless, whitespace-separated 8-column file as an sv_contigs table."""
    return _read_with_row_numbers(spark, path, "sv_contigs")


def read_gene_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless, comma-separated gene list as a gene_ids table."""
    return _read_with_row_numbers(spark, path, "gene_ids")


def read_gtf_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a GTF file as a gene_model table, skipping comments and lines without coordinates or a gene ID."""

    def extract_attribute(key_pattern: str) -> Column:
        value = F.regexp_extract(
            F.get("fields", 8), rf'(?:^|;)\s*(?:{key_pattern})\s+("[^"]*"|[^;\s]+)', 1
        )
        return F.btrim(null_if(value, ""), F.lit('"'))

    lines = with_fields(
        read_lines(spark, path).filter(~F.col("line_text").startswith("#")),
        pieces("line_text", "\t"),
    )
    parsed_df = lines.withColumns(
        {
            "chrom": F.get("fields", 0),
            "feature": F.get("fields", 2),
            "first_pos": parse_unsigned_int(F.get("fields", 3)),
            "last_pos": parse_unsigned_int(F.get("fields", 4)),
            "strand": F.get("fields", 6),
            "frame": F.get("fields", 7).try_cast("int"),
            "gene_id": extract_attribute("gene_id"),
            "transcript_id": extract_attribute("transcript_id"),
            "biotype": extract_attribute("gene_biotype|transcript_biotype|gene_type"),
        }
    )
    valid_df = parsed_df.drop("line_text", "fields").dropna(
        subset=["first_pos", "last_pos", "gene_id"]
    )
    return add_row_number(valid_df, ["file_name", "line_no"], "record_id").select(
        *column_names("gene_model")
    )


def read_refseq_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless, whitespace-separated 12-column file as a refseq_calls table."""
    return read_delimited(spark, path, TABLE_LAYOUTS["refseq_calls"])


def read_ibd_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless, tab-separated 12-column file as an ibd_matches table."""
    return read_delimited(spark, path, TABLE_LAYOUTS["ibd_matches"])


def read_strain_files(
    spark: SparkSession, coverage_path: str, sheet_path: str
) -> DataFrame:
    """Join a coverage file (strain, coverage) and a curated sheet (strain, isotype) into a strains table."""
    strain_field, coverage_field, isotype_field = get_table_columns("strains")
    coverage = read_delimited(
        spark, coverage_path, FileLayout([strain_field, coverage_field], header=True)
    )
    sheet = read_delimited(
        spark, sheet_path, FileLayout([strain_field, isotype_field], header=True)
    )
    isotypes = sheet.groupBy("strain").agg(
        F.min(null_if("isotype", "")).alias("isotype")
    )
    return coverage.join(lookup_table(isotypes), "strain", "left")


def read_pair_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a tab-separated file with the columns i, j and discordance as a strain_pairs table."""
    return read_delimited(spark, path, TABLE_LAYOUTS["strain_pairs"])


def read_cleaned_beds(spark: SparkSession, path: str) -> DataFrame:
    """Read separate or concatenated cleaned BED files, casting numeric columns and dropping header lines."""
    schema = ", ".join(f"{name} string" for name in CLEANED_BED_HEADER)
    df = spark.read.csv(
        path, schema, sep="\t", escape='"', recursiveFileLookup=True
    ).fillna("")
    df = df.withColumns(
        {name: unescape_line_breaks(name) for name in CLEANED_BED_HEADER}
    )
    numeric_cols = {
        name: F.col(name).try_cast("bigint")
        for name in ("start_pos", "end_pos", "supp", "sv_size")
    }
    required_cols = ("chrom", "sample_name", "caller", "svtype", "svtype_clean")
    nullable_cols = {
        name: null_if(name, "NA")
        for name in CLEANED_BED_HEADER
        if name not in required_cols
    }
    return df.filter(F.col("start_pos") != CLEANED_BED_HEADER["start_pos"]).withColumns(
        nullable_cols | numeric_cols
    )


def read_track_files(spark: SparkSession, config_path: str) -> DataFrame:
    """Read the BED tracks listed in a TOML file as a feature_tracks table.

    Each ``[[track]]`` has a ``name``, a ``file`` (absolute, or relative to the config file) and
    optionally ``columns``, which maps payload, tf_id and tf_name to 1-based BED column numbers.
    """
    tracks = []
    for track in tomllib.loads(files.read_text_file(spark, config_path))["track"]:
        path = track["file"]
        if not path.startswith("/") and "://" not in path:
            path = f"{config_path[: config_path.rfind('/') + 1]}{path}"
        column_numbers = {
            "chrom": 1,
            "start_pos": 2,
            "end_pos": 3,
            "payload": 4,
        } | track.get("columns", {})
        layout = FileLayout(get_table_columns("feature_tracks")[2:], null_text=".")
        field_indices = [column_numbers.get(name, 0) - 1 for name, _ in layout.columns]
        features = _parse_lines(
            read_lines(spark, path), layout, field_indices, "file_name", "line_no"
        )
        valid_df = features.dropna(subset=["chrom", "start_pos", "end_pos"])
        tracks.append(valid_df.withColumn("track", F.lit(track["name"])))
    numbered = add_row_number(
        reduce(DataFrame.unionByName, tracks),
        ["track", "file_name", "line_no"],
        "feature_id",
    )
    return numbered.select(*column_names("feature_tracks"))
