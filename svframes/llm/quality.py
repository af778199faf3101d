"""Document quality classification with a sparse ensemble of interpretable rules.

Uses RuleFit (Friedman and Popescu, 2008): every path in a small random forest trained on text statistics is a candidate
rule, and lasso logistic regression selects a sparse subset. Scoring is a single built-in column expression.
"""

from __future__ import annotations

import math
import operator
import re
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svframes.llm.columns import with_columns_evaluated_once, alias_input_columns
from svframes.workspace import materialize, measure

MAX_TRAINING_ROWS = 20_000
MIN_QUALITY_SCORE = 0.3
PASSAGE_WORDS = 100

_TREE_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    """A threshold comparison on a text statistic: ``>`` if ``above`` is set, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Conjunction = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds of good quality are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Conjunction, float]

    def probability(self) -> Column:
        """Return the probability of good quality as an expression over the statistic columns."""
        terms = (
            _rule_indicator(rule) * weight for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        rules = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 12,
    max_conditions: int = 3,
    l1_penalty: float = 0.005,
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents labelled 0 or 1 in ``labels`` (doc_id, quality).

    Uses at most ``max_training_rows`` labelled documents, sampled by id hash. Null ids and other label values are
    ignored, duplicate rows count once, and an id with both labels counts once per label. With a single class or no
    labels, the ensemble has no rules and predicts the smoothed proportion of good documents.
    """
    class_aggs = {
        "bad": F.count_if(F.col("label") == 0),
        "good": F.count_if(F.col("label") == 1),
    }
    sample, class_counts = measure(
        _sample_training_rows(docs, labels, max_training_rows), **class_aggs
    )
    rules = (
        _extract_forest_paths(sample, n_trees, max_conditions)
        if all(class_counts.values())
        else []
    )
    if not rules:
        return RuleEnsemble(
            math.log((class_counts["good"] + 1) / (class_counts["bad"] + 1)), {}
        )
    weighted_rows = sample.groupBy(
        "label", F.array(*map(_rule_indicator, rules)).alias("features")
    ).count()
    lasso = LogisticRegression(
        weightCol="count",
        regParam=l1_penalty,
        elasticNetParam=1.0,
        tol=1e-4,
        maxIter=10_000,
    )
    model = lasso.fit(
        materialize(
            weighted_rows.withColumn("features", array_to_vector("features")).coalesce(
                1
            )
        )
    )
    weights = {
        rule: float(weight)
        for rule, weight in zip(rules, model.coefficients.toArray())
        if weight
    }
    return RuleEnsemble(model.intercept, weights)


def score_quality(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Return ``doc_id`` and a quality ``score`` from 0 to 1 for each row, based only on its full text.

    Null text is scored as an empty string. Null ids and duplicate rows are preserved, other columns are ignored, and
    empty input returns no rows.
    """
    stats_df, (doc_id, _) = _with_statistics(docs.select("doc_id", "text"))
    return stats_df.select(doc_id, ensemble.probability().alias("score"))


def filter_by_quality(
    docs: DataFrame, ensemble: RuleEnsemble, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns unchanged."""
    stats_df, columns = _with_statistics(docs)
    return stats_df.filter(ensemble.probability() >= min_score).select(columns)


def _text_statistics() -> dict[str, Column]:
    """Return expressions for language-independent text statistics. The ratios are not biased by text length."""
    n_chars = F.col("length")
    n_words = F.size("words")
    n_lines = F.size("lines")

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("marks", F.lit(pattern))

    return {
        "n_words": n_words.cast("double"),
        "chars_per_word": safe_divide(n_chars, n_words),
        "words_per_line": safe_divide(n_words, n_lines),
        "distinct_word_share": safe_divide(
            _count_distinct_passage_words(F.col("words")), n_words
        ),
        "distinct_line_share": safe_divide(F.size(F.array_distinct("lines")), n_lines),
        "capital_share": safe_divide(count_matches(r"\p{Lu}"), n_chars),
        "digit_share": safe_divide(count_matches("[0-9]"), n_chars),
        "symbol_runs_per_word": safe_divide(
            count_matches(r"[!#-&*+/<=>@\[-`{-~]+"), n_words
        ),
        "stops_per_word": safe_divide(count_matches("[.,;?]"), n_words),
    }


def _count_distinct_passage_words(words: Column) -> Column:
    """Sum the distinct word counts per passage. A document-wide count would make any long text look repetitive."""

    def add_passage_count(acc: Column, offset: Column) -> Column:
        return acc + F.size(F.array_distinct(F.slice(words, offset + 1, PASSAGE_WORDS)))

    return F.aggregate(
        F.sequence(F.lit(0), F.size(words), F.lit(PASSAGE_WORDS)),
        F.lit(0),
        add_passage_count,
    )


def _with_statistics(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Return the rows with one column per statistic, and the expressions that restore the input columns.

    ``marks`` collapses each run of ASCII lowercase letters and spaces to one space. This leaves much less text to scan
    while preserving all uppercase letters, digits and symbols.
    """
    texts, columns = alias_input_columns(docs)
    preprocessed = with_columns_evaluated_once(
        texts,
        words=F.array_remove(
            F.split(F.regexp_replace("text", r"[\t-\r]", " "), " "), ""
        ),
        lines=F.array_remove(F.split("text", "\n"), ""),
        marks=F.regexp_replace("text", "[a-z ]+", " "),
        length=F.length("text"),
    )
    return with_columns_evaluated_once(preprocessed, **_text_statistics()), columns


def _sample_training_rows(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return the labels and statistics of up to ``limit`` rows, in an order independent of partitioning."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    distinct_labels = valid_labels.select(
        "doc_id", F.col("quality").cast("double").alias("label")
    ).distinct()
    matched_labels = distinct_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled = matched_labels.orderBy(F.xxhash64("doc_id"), "label").limit(limit)
    stats_df, (doc_id, _, label) = _with_statistics(
        docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    )
    training_df = stats_df.select(doc_id, label, *_text_statistics()).distinct()
    return training_df.orderBy(F.xxhash64("doc_id"), *training_df.columns).limit(limit)


def _extract_forest_paths(
    sample: DataFrame, n_trees: int, max_conditions: int
) -> list[Conjunction]:
    """Fit a random forest and return the distinct paths from each root to its descendants as candidate rules."""
    feature_names = list(_text_statistics())
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_conditions,
        maxBins=256,
        minInstancesPerNode=3,
        seed=0,
    )
    model = forest.fit(
        sample.select(
            "label", array_to_vector(F.array(*feature_names)).alias("features")
        )
    )
    rules, path = set(), {}
    for indent, feature, comparison, threshold in _TREE_BRANCH_PATTERN.findall(
        model.toDebugString
    ):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = Condition(
            feature_names[int(feature)], comparison == ">", float(threshold)
        )
        rules.add(tuple(sorted(path.values())))
    return sorted(rules)


def _rule_indicator(rule: Conjunction) -> Column:
    """Return 1.0 where all of the rule's conditions hold, otherwise 0.0."""
    predicates = (
        F.col(name) > threshold if above else F.col(name) <= threshold
        for name, above, threshold in rule
    )
    return reduce(operator.and_, predicates).cast("double")
