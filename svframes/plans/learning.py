"""Jobs that train models on the cohort and evaluate them on held-out data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svframes.functions.calls import MANTA, SMOOVE, call_end
from svframes.models import confirmation, imputation, repeat_classes
from svframes.models.subpopulations import cluster_subpopulations
from svframes.operators.dosages import build_dosage_matrix
from svframes.operators.filters import filter_by_call_sets
from svframes.operators.partners import confirm_calls
from svframes.operators.relationship import kinship
from svframes.operators.repeats import aggregate_contig_sites
from svframes.plans.genetics import read_dosages
from svframes.sinks.text import write_delimited
from svframes.sources.inputs import read_call_set
from svframes.sources.tables import read_table
from svframes.workspace import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    ensure_min_parallelism,
)

__all__ = [
    "learn_call_confirmation",
    "score_call_confirmation",
    "cluster_samples",
    "impute_recall_genotypes",
    "classify_unknown_repeats",
]

HELD_OUT_CHROM = "X"


def learn_call_confirmation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    held_out_chrom: str = HELD_OUT_CHROM,
) -> DataFrame:
    """Train a model that predicts Smoove confirmation from a Manta call's evidence, to rank unconfirmed calls.

    Saves the model and writes its ROC AUC on the held-out chromosome, alongside a qual-only baseline.
    """
    folder = resolve_output_folder(spark, out_dir, "confirmation")
    calls = read_table(spark, data_dir, "sv_calls").withColumn("end_pos", call_end())
    call_columns = ("call_id", "sample_name", "call_set", "chrom", "pos", "end_pos")
    manta_calls = filter_by_call_sets(calls, MANTA).select(
        *call_columns, *confirmation.EVIDENCE_COLUMNS
    )
    labelled = confirmation.with_features(
        confirm_calls(manta_calls, filter_by_call_sets(calls, SMOOVE))
    )
    is_held_out = (F.col("chrom") == held_out_chrom).alias("held_out")
    examples = materialize(
        labelled.select("call_id", "qual", "confirmed", is_held_out, "features")
    )

    model = confirmation.train(examples.filter(~F.col("held_out")))
    scored = confirmation.score(examples, model)

    def write_metrics() -> None:
        write_delimited(
            confirmation.compute_roc_auc(scored.filter("held_out")),
            f"{folder}/held_out_quality.tsv",
        )

    run_concurrently(spark, partial(model.save, f"{folder}/model"), write_metrics)
    return scored.select("call_id", "confirmed", "held_out", "probability")


def score_call_confirmation(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Score Manta calls with a model saved by learn_call_confirmation, without retraining."""
    calls = (
        read_call_set(spark, data_dir, MANTA)
        .select("call_id", *confirmation.EVIDENCE_COLUMNS)
        .distinct()
    )
    scored = confirmation.score(
        confirmation.with_features(calls), confirmation.load(model_dir)
    )
    return scored.select("call_id", "probability")


def cluster_samples(
    spark: SparkSession, data_dir: str, n_clusters: int = 4
) -> DataFrame:
    """Cluster samples into subpopulations using k-means on the rows of the kinship matrix."""
    dosages, cohort = read_dosages(spark, data_dir)
    return cluster_subpopulations(
        kinship(build_dosage_matrix(dosages, cohort), cohort), n_clusters
    )


def impute_recall_genotypes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing genotypes from related samples and linked sites instead of defaulting to reference.

    Every tenth record is held out and imputed as well. Writes the error on those records, alongside
    a site-mean baseline.
    """
    imputed = imputation.impute(*read_dosages(spark, data_dir))
    path = f"{resolve_output_folder(spark, out_dir, 'imputation')}/held_out_error.tsv"
    write_delimited(imputation.held_out_error(imputed), path)
    return imputed.drop("baseline")


def classify_unknown_repeats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    held_out_chrom: str = HELD_OUT_CHROM,
) -> DataFrame:
    """Predict each contig's repeat class from its sequence, including contigs with no repeat search hit.

    Writes the accuracy on the held-out chromosome, alongside a majority-class baseline.
    """
    sites = aggregate_contig_sites(read_table(spark, data_dir, "sv_contigs")).filter(
        F.col("contig") != "NA"
    )
    known_classes = repeat_classes.get_known_classes(
        read_table(spark, data_dir, "repeat_hits")
    )
    examples = sites.join(known_classes, "query_key", "left").withColumn(
        "held_out", F.col("chrom") == held_out_chrom
    )
    classified = materialize(
        repeat_classes.classify(ensure_min_parallelism(materialize(examples)))
    )
    path = f"{resolve_output_folder(spark, out_dir, 'repeat-classes')}/held_out_accuracy.tsv"
    write_delimited(repeat_classes.held_out_accuracy(classified), path)
    return classified.drop("baseline")
