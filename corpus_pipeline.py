"""Corpus pipeline: quality filtering, near-deduplication, decontamination, PII masking and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input columns, including extra ones. Null text is treated as empty but stays null, null ids are
handled like any other id, duplicate rows are deduplicated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svframes.llm import decontamination, jobs, privacy, quality, simhash
from svframes.llm.tables import read_table, read_text_table
from svframes.workspace import resolve_output_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a rule ensemble trained on the labelled documents in ``sf_dir``."""
    ensemble = quality.fit_rule_ensemble(
        read_text_table(spark, sf_dir), jobs.read_training_labels(spark, sf_dir)
    )
    return quality.filter_by_quality(docs, ensemble)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash similarity, keeping the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with less than 5% overlap with benchmark items."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, and recompute ``n_chars`` for modified documents."""
    doc = F.col("doc").withField("text", F.col("sanitised"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("spans") > 0, F.length("sanitised")).otherwise(
            F.col("doc.n_chars")
        )
        doc = doc.withField("n_chars", n_chars)
    return privacy.sanitise(docs).select(doc.alias("doc")).select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids, with digests of the ids and the decoded text."""
    return jobs.encode_and_decode(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, write each output as Parquet under ``out_dir``, and return the final output."""
    output_dir = resolve_output_folder(spark, out_dir, "corpus_pipeline")
    docs = read_text_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = read_table(spark, output_dir, name)
    return docs
