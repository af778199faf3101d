"""Readers that load text files as numbered lines, the input format for the parsers."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from svframes.sources.tables import read_table
from svframes.workspace import lookup_table, materialize


def read_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the lines of all plain or compressed files under ``path`` into the ``value`` column."""
    return spark.read.text(path, recursiveFileLookup=True)


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read files under ``path`` as (file_name, line_no, line_text); large files are still split across tasks."""
    text_df = read_text(spark, path)
    prefix_depth = os.path.commonprefix(text_df.inputFiles()).count("/")
    # Normalize local URIs: Spark uses three slashes in inputFiles() but only one in _metadata.
    path_parts = F.split(F.regexp_replace("file_path", "^file:/+", "file:///"), "/")
    relative_path = F.array_join(
        F.slice(path_parts, prefix_depth + 1, F.size(path_parts)), "/"
    )
    lines = materialize(
        text_df.select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line_text"),
        )
    )
    block_key = ["file_path", "file_block_start"]
    blocks = lines.groupBy(*block_key).agg(
        F.min("place").alias("first_place"), F.count("*").alias("n_lines")
    )
    n_preceding = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    ) - F.col("n_lines")
    offsets = blocks.select(
        *block_key,
        F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        (n_preceding - F.col("first_place") + 1).alias("offset"),
    )
    with_offsets = lines.join(lookup_table(offsets), block_key)
    return with_offsets.select(
        "file_name", (F.col("place") + F.col("offset")).alias("line_no"), "line_text"
    )


def read_raw_lines(
    spark: SparkSession,
    data_dir: str,
    file_kind: str,
    text_path: str | None = None,
    table: str = "text_lines",
) -> DataFrame:
    """Read lines from the files at ``text_path`` if given, otherwise from ``table`` filtered by ``file_kind``."""
    if text_path:
        return read_lines(spark, text_path)
    return (
        read_table(spark, data_dir, table)
        .filter(F.col("file_kind") == file_kind)
        .drop("file_kind")
    )


def with_fields(lines: DataFrame, fields: Column) -> DataFrame:
    """Add the ``fields`` column through a generator, so downstream filters do not re-evaluate the split."""
    return lines.withColumn("fields", F.explode(F.array(fields)))


def filter_accepted(checked_lines: DataFrame) -> DataFrame:
    """Return the lines that passed validation, i.e. those with no rejection ``reason``."""
    return checked_lines.filter(F.col("reason").isNull())


def filter_rejected(checked_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation and should be quarantined."""
    return checked_lines.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line_text"
    )
