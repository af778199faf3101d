"""Predict from a call's own evidence whether the second caller will confirm it."""

from __future__ import annotations

import warnings

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svframes.functions.calls import SV_TYPES, is_passing, sv_size
from svframes.functions.genotypes import dosage
from svframes.schemas import get_table_columns
from svframes.workspace import single_row

COUNT_COLUMNS = ["gq", "read_depth", "paired_reads", "split_reads"]
EVIDENCE_COLUMNS = [
    "qual",
    "filter_status",
    "svtype",
    "svlen",
    "gt",
    "ft",
    *COUNT_COLUMNS,
]
SIZE_THRESHOLDS = (50, 100, 300, 1_000, 10_000, 100_000)
MAX_ITERATIONS = 1000
_SCORE_BINS = 10_000


def _null_if_invalid(col_name: str) -> Column:
    """Replace negative and non-finite values with null."""
    return F.expr(
        f"if({col_name} >= 0 AND {col_name} < double('inf'), {col_name}, null)"
    )


def with_features(calls: DataFrame) -> DataFrame:
    """Add a ``features`` vector of log-scaled numeric values, missing-value flags and categorical indicators."""
    support = F.col("paired_reads").cast("bigint") + F.col("split_reads")
    derived_cols = {
        "size": sv_size(),
        "support_share": F.try_divide(support, "read_depth"),
        "dosage": dosage("gt"),
    }
    numeric_cols = [
        _null_if_invalid(name)
        for name in ("qual", *COUNT_COLUMNS, "size", "support_share")
    ]
    flags = [
        *map(F.isnull, [*numeric_cols, "filter_status"]),
        *(F.col("svtype") == sv_type for sv_type in SV_TYPES),
        *(F.col("size") > threshold for threshold in SIZE_THRESHOLDS),
        *(F.col("dosage") == count for count in range(3)),
        *(F.col(name) == 0 for name in ("paired_reads", "split_reads")),
        is_passing(),
        F.col("ft") == "PASS",
    ]
    values = [*map(F.log1p, numeric_cols), *(flag.cast("double") for flag in flags)]
    features = array_to_vector(F.array(*map(F.zeroifnull, values)))
    return (
        calls.withColumns(derived_cols)
        .withColumn("features", features)
        .drop(*derived_cols)
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to rows with ``features`` and ``confirmed``.

    One example with all-null evidence is added per label so that the fit is defined for any training set.
    """
    null_cols = [
        F.lit(None).cast(dtype).alias(name)
        for name, dtype in get_table_columns("sv_calls")
        if name in EVIDENCE_COLUMNS
    ]
    prior = single_row(
        examples.sparkSession,
        *null_cols,
        F.explode(F.lit([False, True])).alias("confirmed"),
    )
    training_data = examples.select("features", "confirmed").union(
        with_features(prior).select("features", "confirmed")
    )
    estimator = LogisticRegression(regParam=1e-2, maxIter=MAX_ITERATIONS, tol=1e-5)
    model = estimator.fit(
        training_data.withColumn("label", F.col("confirmed").cast("double"))
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        warnings.warn(
            f"the confirmation model has not converged after {MAX_ITERATIONS} passes",
            stacklevel=2,
        )
    return model


def score(featurized_calls: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the ``probability`` of confirmation to calls with ``features``."""
    scored = model.transform(featurized_calls).drop("rawPrediction", "prediction")
    return scored.withColumn("probability", vector_to_array("probability")[1])


def load(path: str) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(path)


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Approximate the ROC AUC of the model and of a ``qual``-only baseline using 10,000 score bins."""
    qual = _null_if_invalid("qual")
    scaled_qual = F.coalesce(qual / (qual + 100), F.lit(-1.0))
    score_map = F.create_map(F.lit("model"), "probability", F.lit("qual"), scaled_qual)
    scores = scored.select("confirmed", F.explode(score_map).alias("ranking", "score"))
    bins = scores.groupBy(
        "ranking", F.floor(F.col("score") * _SCORE_BINS).alias("bin")
    ).agg(
        F.count_if("confirmed").alias("hits"),
        F.count_if(~F.col("confirmed")).alias("misses"),
    )
    negatives_below = (
        F.sum("misses").over(Window.partitionBy("ranking").orderBy("bin"))
        - F.col("misses") / 2
    )
    auc = F.try_divide(
        F.try_divide(F.sum(F.col("hits") * F.col("beaten")), F.sum("hits")),
        F.sum("misses"),
    )
    return (
        bins.withColumn("beaten", negatives_below)
        .groupBy("ranking")
        .agg(
            F.sum("hits").alias("n_confirmed"),
            F.sum("misses").alias("n_unconfirmed"),
            auc.alias("auc"),
        )
    )
