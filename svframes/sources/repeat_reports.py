"""Readers for space-aligned repeat search reports and for files of hits joined to their query sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svframes.functions.text import (
    split_padded_fields,
    pieces,
    parse_unsigned_decimal,
    parse_unsigned_int,
)
from svframes.schemas import column_names, get_table_columns
from svframes.sources.delimited import WHITE_SPACE, FileLayout, read_delimited
from svframes.sources.lines import filter_accepted, read_lines, with_fields

HEADER_LINES = 3
HIT_FIELDS = get_table_columns("repeat_hits")[1:]

# In matched files, a hit follows a numbered contig record (26 columns in total) or a cohort call (28 in total).
_KEY_FIELD = ("query_key", "string")
_HIT_VALUE_FIELDS = [field for field in HIT_FIELDS if field != _KEY_FIELD]
_NUMBERED_CONTIG_FIELDS = [
    *get_table_columns("sv_contigs")[1:],
    ("line_no", "bigint"),
    ("contig_range", "string"),
]
MATCHED_CONTIGS_LAYOUT = FileLayout(
    [*_NUMBERED_CONTIG_FIELDS, _KEY_FIELD, *_HIT_VALUE_FIELDS], WHITE_SPACE
)
MATCHED_CALLS_LAYOUT = FileLayout(
    [_KEY_FIELD, *get_table_columns("refseq_calls"), *_HIT_VALUE_FIELDS], WHITE_SPACE
)


def check_lines(lines: DataFrame) -> DataFrame:
    """Split and validate the non-blank lines after the header, setting ``reason`` on malformed lines."""
    split_lines = with_fields(
        lines.filter(F.col("line_no") > HEADER_LINES), split_padded_fields("line_text")
    )
    field_cols = {
        name: F.get("fields", index) for index, (name, _) in enumerate(HIT_FIELDS)
    }
    reason = F.when(
        ~F.size("fields").isin(len(HIT_FIELDS) - 1, len(HIT_FIELDS)), "field_count"
    )
    for name in ("bit_score", "query_match_start", "query_match_end"):
        reason = reason.when(
            parse_unsigned_int(field_cols[name]).isNull(), f"bad_{name}"
        )
    for name in ("perc_div", "perc_del", "perc_ins"):
        reason = reason.when(
            parse_unsigned_decimal(field_cols[name]).isNull(), f"bad_{name}"
        )
    return split_lines.filter(F.size("fields") > 0).withColumn("reason", reason)


def hits(validated_lines: DataFrame) -> DataFrame:
    """Return the file name, line number and all sixteen typed hit fields of each valid line."""
    typed_cols = [
        F.get("fields", index).try_cast(dtype).alias(name)
        for index, (name, dtype) in enumerate(HIT_FIELDS)
    ]
    return filter_accepted(validated_lines).select("file_name", "line_no", *typed_cols)


def read_hit_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the report files under ``path`` as a repeat_hits table."""
    return (
        hits(check_lines(read_lines(spark, path)))
        .withColumnRenamed("file_name", "chunk_file")
        .drop("line_no")
    )


def read_matched_contigs(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read files of joined contig and hit records, and return the contigs and hits separately.

    Each record is exploded to use both ends of its site's range as ``line_no``, which preserves the site's key.
    """
    matched = read_delimited(spark, path, MATCHED_CONTIGS_LAYOUT)
    renumbered = matched.withColumn(
        "line_no", F.explode(pieces("contig_range", "-").try_cast("array<bigint>"))
    )
    return renumbered.select(*column_names("sv_contigs")).distinct(), matched.select(
        *dict(HIT_FIELDS)
    )


def read_matched_calls(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read files of joined cohort call and hit records, and return the calls and hits separately."""
    matched = read_delimited(spark, path, MATCHED_CALLS_LAYOUT)
    return matched.select(*column_names("refseq_calls")).distinct(), matched.select(
        *dict(HIT_FIELDS)
    )
