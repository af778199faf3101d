"""Batch and streaming readers for the Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from svframes.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``{data_dir}/{table_name}.parquet``, which may be a file or a folder."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_batch_bytes: int = 256 << 30,
) -> DataFrame:
    """Read a table as a stream that picks up the files added to its folder."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # Use a glob pattern because the file stream source rejects a literal path to a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
