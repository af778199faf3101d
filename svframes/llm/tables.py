"""Helpers for reading input tables and locating vocabulary files for the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``{data_dir}/{name}.parquet``. See ``TABLES`` for the typical schemas."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_text_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning if too few files would leave most cores idle."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < parallelism
        and 2 * df.select(F.spark_partition_id()).distinct().count() <= parallelism
    ):
        return df.repartition(parallelism)
    return df


def resolve_vocabulary_path(path: str | None, default_name: str) -> str:
    """Return ``path`` if given, otherwise ``$TOKENIZER_DIR/{default_name}``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
