"""Corpus jobs. Each applies one operator to a full table in ``data_dir`` and reports on every row.

Reports contain counts and digests, which are cheap to store and to compare between runs. Use the operators directly to
get the texts, spans and token ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from svframes.llm import bpe, extraction, privacy, quality, secret_scan, simhash
from svframes.llm.columns import with_columns_evaluated_once, assign_fold
from svframes.llm.decontamination import WINDOW_WORDS, find_contamination
from svframes.llm.language_model import CONTEXT_BYTES, score_texts
from svframes.llm.spans import Rule
from svframes.llm.tables import read_table, read_text_table, resolve_vocabulary_path
from svframes.llm.token_counts import count_tokens, read_piece_counter
from svframes.llm.top_k import quantize, top_k

__all__ = [
    "quality_scores",
    "secret_spans",
    "language_model_scores",
    "personal_data_spans",
    "benchmark_overlap",
    "bpe_round_trip",
    "nearest_vectors",
    "page_texts",
    "token_counts",
    "near_duplicate_groups",
]

SQL_FOLDER = Path(__file__).parent / "sql"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
QUALITY_FOLDS = 5


def quality_scores(
    spark: SparkSession, data_dir: str, accept_from: float = quality.MIN_QUALITY_SCORE
) -> DataFrame:
    """Score each document's quality with rules trained on four of five folds, and flag the held-out fold."""
    docs = read_text_table(spark, data_dir)
    scores = quality.score_quality(
        docs, quality.fit_rule_ensemble(docs, read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= accept_from).cast("int")
    return scores.select(
        "doc_id",
        (assign_fold(QUALITY_FOLDS) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the passwords, keys and tokens in each document, without exposing their values."""
    return _build_span_report(
        secret_scan.find_secrets(read_text_table(spark, data_dir)),
        secret_scan.BASE_RULES,
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, depth: int = CONTEXT_BYTES
) -> DataFrame:
    """Score each document with a byte-level language model trained on six of seven folds; flag the held-out fold."""
    held_out = assign_fold(7) == 2
    scores = score_texts(read_text_table(spark, data_dir), ~held_out, depth)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def personal_data_spans(
    spark: SparkSession, data_dir: str, max_disclosure: float = privacy.MAX_DISCLOSURE
) -> DataFrame:
    """Count and locate the PII in each document, and the terms that could still disclose it after masking."""
    sanitised = privacy.sanitise(
        read_text_table(spark, data_dir).select("doc_id", "text"),
        max_disclosure=max_disclosure,
    )
    return _build_span_report(sanitised.select("doc.doc_id", "spans"), privacy.RULES)


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Measure each document's overlap with benchmark items, and flag documents with an overlap of 5% or more."""
    overlap = find_contamination(
        read_text_table(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window_words,
    )
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    n_items = F.size("item_ids").cast("long").alias("n_items")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        F.sha2(items, 256).alias("items_sha256"),
        "contaminated",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode each document to token ids, decode them back to text, and report digests of both."""
    return encode_and_decode(read_text_table(spark, data_dir), tokenizer_file).drop(
        "token_ids"
    )


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the exact top-k quantized inner products for each vector whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), scale).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, adverts, comments and markup."""
    classifier = extraction.fit_block_classifier(read_table(spark, data_dir, "pages"))
    texts = extraction.extract_main_text(
        read_text_table(spark, data_dir, "pages"), classifier
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None, limit: int = 4096
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length ``limit``."""
    counter = read_piece_counter(resolve_vocabulary_path(model_file, PIECE_VOCABULARY))
    return count_tokens(read_text_table(spark, data_dir), counter).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, radius: int = simhash.RADIUS
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(
        read_text_table(spark, data_dir), radius=radius
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality classifier's training labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(assign_fold(QUALITY_FOLDS) != 0)


def encode_and_decode(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, their count and digest, and the digest of the decoded text."""
    tokenizer = bpe.WordBpe(resolve_vocabulary_path(tokenizer_file, WORD_VOCABULARY))
    return bpe.round_trip(docs, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _build_span_report(found: DataFrame, base_rules: Sequence[Rule]) -> DataFrame:
    """Report each document's span count per base kind, a digest of its base spans, and all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    kinds = [rule.kind for rule in base_rules]
    return with_columns_evaluated_once(found, found=F.col("spans")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )
