"""Parsers for wide genotype matrix files, each with its own sample columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svframes.functions.text import null_if, split_padded_fields, parse_unsigned_int
from svframes.operators.cohort import Cohort
from svframes.operators.joins import LookupTable
from svframes.schemas import MARKER_HEADER
from svframes.sources.lines import filter_accepted, with_fields
from svframes.workspace import materialize, ensure_min_parallelism

_SECTION_BITS = 14


def _sample_fields(fields: Column | str) -> Column:
    return F.slice(fields, len(MARKER_HEADER) + 1, F.size(fields))


def _parse_headers(lines: DataFrame) -> DataFrame:
    fields = split_padded_fields("line_text")
    header_lines = lines.filter(F.col("line_no") == 1)
    return header_lines.select(
        "file_name",
        F.size(fields).alias("n_fields"),
        _sample_fields(fields).alias("samples"),
    )


def check_lines(lines: DataFrame) -> DataFrame:
    """Validate non-blank data lines, adding their fields, their file's samples and a ``reason`` if malformed."""
    data_lines = ensure_min_parallelism(lines.filter(F.col("line_no") > 1))
    joined = LookupTable(_parse_headers(lines)).join_to(
        data_lines, ["file_name"], "left"
    )
    reason = (
        F.when(F.col("n_fields").isNull(), "no_header")
        .when(F.size("fields") != F.col("n_fields"), "field_count")
        .when(parse_unsigned_int(F.get("fields", 1)).isNull(), "bad_position")
    )
    return (
        with_fields(joined, split_padded_fields("line_text"))
        .filter(F.size("fields") > 0)
        .withColumn("reason", reason)
    )


def _parse_marker_lines(checked_lines: DataFrame) -> DataFrame:
    marker_cols = {
        name: F.get("fields", index) for index, name in enumerate(MARKER_HEADER)
    }
    marker_cols["pos"] = marker_cols["pos"].try_cast("bigint")
    parsed_df = filter_accepted(checked_lines).withColumns(marker_cols)
    return parsed_df.select(
        "file_name",
        "line_no",
        *marker_cols,
        "samples",
        _sample_fields("fields").alias("cells"),
    )


def unpivot_genotypes(checked_lines: DataFrame) -> DataFrame:
    """Unpivot the matrix to one row per valid line and sample column."""
    cells = _parse_marker_lines(checked_lines).select(
        "*", F.posexplode("cells").alias("place", "gt")
    )
    return cells.select(
        "file_name",
        "line_no",
        (F.col("place") + 1).alias("column_no"),
        *MARKER_HEADER,
        F.get("samples", "place").alias("sample_name"),
        null_if("gt", "NA").alias("gt"),
    )


def merge_matrices(lines: DataFrame) -> tuple[DataFrame, Cohort]:
    """Merge all files into one materialized matrix, with ``cells`` in cohort order and NA for missing samples.

    Sorting by ``section`` and ``place`` restores file order.
    """
    markers = materialize(
        _parse_marker_lines(check_lines(lines))
        .drop("samples")
        .filter(F.size("cells") > 0)
    )
    headers = _parse_headers(lines)
    cohort = Cohort.of(
        headers.join(markers.select("file_name").distinct(), "file_name"),
        F.explode("samples"),
    )
    section = F.struct(
        "file_name", F.shiftright("line_no", _SECTION_BITS).alias("lines")
    )
    with_sort_keys = markers.withColumns(
        {"section": section, "place": F.col("line_no")}
    )
    return cohort.align(with_sort_keys, headers, F.lit("NA")), cohort
