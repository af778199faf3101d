"""Predict repeat classes from the k-mers of labelled contigs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from svframes.functions.text import null_if
from svframes.operators.joins import LookupTable
from svframes.operators.similarity import kmers

KMER_LENGTH = 12


def get_known_classes(hits: DataFrame) -> DataFrame:
    """Return the class of each sequence's highest-scoring classified hit, or null if that class is Unknown."""
    best_class = F.min(F.struct(-F.col("bit_score"), "repeat_class")).repeat_class
    return (
        hits.dropna(subset="repeat_class")
        .groupBy("query_key")
        .agg(null_if(best_class, "Unknown").alias("known_class"))
    )


def classify(sites: DataFrame, k: int = KMER_LENGTH) -> DataFrame:
    """Compute predicted_class and a naive ``baseline`` for materialized contig sites with known_class and held_out.

    Each canonical k-mer of a contig votes for the classes of the training contigs that contain it,
    weighted by their agreement. The vote table is a DataFrame, so it does not need to fit on a
    single machine. Contigs without votes fall back to the majority class.
    """
    is_training = F.col("known_class").isNotNull() & ~F.col("held_out")
    class_counts = sites.filter(is_training).groupBy("known_class").count()
    majority_row = class_counts.orderBy(F.desc("count"), "known_class").first()
    baseline = F.lit(majority_row and majority_row.known_class).cast("string")

    canonical_kmer = F.least("kmer", F.reverse(F.translate("kmer", "ACGT", "TGCA")))
    # explode_outer avoids the optimizer's inferred non-empty filter, which would compute each contig's k-mers twice.
    site_kmers = sites.withColumn(
        "kmer", F.explode_outer(kmers(F.upper("contig"), k))
    ).filter(F.col("kmer").isNotNull())
    site_kmers = site_kmers.withColumn("word", F.xxhash64(canonical_kmer))
    kmer_counts = (
        site_kmers.filter(is_training)
        .groupBy("word", F.col("known_class").alias("voted_class"))
        .count()
    )
    agreement = F.col("count") / (F.sum("count").over(Window.partitionBy("word")) + 1)
    votes = LookupTable(
        kmer_counts.select(
            "word", "voted_class", (agreement**4 * 1e6).cast("bigint").alias("vote")
        )
    )

    predictions = (
        votes.join_to(site_kmers.select("first_line", "word"), ["word"])
        .groupBy("first_line", "voted_class")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("first_line")
        .agg(
            F.min(F.struct(-F.col("votes"), "voted_class")).voted_class.alias("winner")
        )
    )
    return sites.join(predictions, "first_line", "left").select(
        "query_key",
        "known_class",
        "held_out",
        F.coalesce("winner", baseline).alias("predicted_class"),
        baseline.alias("baseline"),
    )


def held_out_accuracy(classified: DataFrame) -> DataFrame:
    """Compute the accuracy of the model and of the baseline on labelled, held-out sites."""
    test_sites = classified.filter(F.col("held_out") & F.col("known_class").isNotNull())
    return test_sites.agg(
        F.count("*").alias("n_held_out"),
        F.avg((F.col("predicted_class") == F.col("known_class")).cast("int")).alias(
            "model_accuracy"
        ),
        F.avg((F.col("baseline") == F.col("known_class")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
