"""Test the rule ensemble's accuracy on held-out labels and its scores against its rule weights."""

import math
import random
import re
import zlib

import pytest

from svframes.llm import jobs, quality
from svframes.llm.quality import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    filter_by_quality,
    score_quality,
)
from tests.llm.corpus import (
    write_input_tables,
    frame,
    read_input_rows,
    make_edge_case_rows,
    generate_prose,
    collect_sorted,
    sort_rows,
)

LABEL_SCHEMA = "doc_id long, quality int"
UPPERCASE_RULE = (
    Condition("capital_share", True, 0.5),
    Condition("n_words", False, 3.0),
)
MANUAL_ENSEMBLE = RuleEnsemble(
    1.0, {UPPERCASE_RULE: -4.0, (Condition("n_words", False, 0.0),): -1.5}
)


def test_predicts_held_out_labels(spark, small):
    labels = dict(read_input_rows(small, "labels", "doc_id", "quality"))
    scored_rows = jobs.quality_scores(spark, small).collect()
    assert len(scored_rows) == len(read_input_rows(small, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    held_out_pairs = [
        (row.predicted, labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(predicted == label for predicted, label in held_out_pairs) >= 0.93 * len(
        held_out_pairs
    )
    assert held_out_pairs.count((0, 0)) > held_out_pairs.count((1, 0))


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            (
                generate_prose(rng, 60).upper()
                if doc_id % 3 == 0
                else generate_prose(rng, 60)
            ),
        )
        for doc_id in range(150)
    ]
    corrupted_labels = [
        (doc_id, int((doc_id % 3 != 0) != (zlib.crc32(str(doc_id).encode()) % 5 == 0)))
        for doc_id in range(150)
    ]
    held_out_labels = [
        label
        for label in corrupted_labels
        if zlib.crc32(str(label[0]).encode()) % 5 == 0
    ]
    scored_df = jobs.quality_scores(
        spark, write_input_tables(tmp_path, documents=rows, labels=held_out_labels)
    )
    assert {row.score for row in scored_df.collect()} == {0.5}


def test_lasso_selects_few_rules_and_ignores_invalid_labels(spark):
    rng = random.Random(2)
    rows = make_edge_case_rows(
        (
            " | ".join(generate_prose(rng, 80).split())
            if doc_id % 4 == 0
            else generate_prose(rng, 80)
        )
        for doc_id in range(200)
    )
    labels = [(doc_id, int(doc_id % 4 != 0)) for doc_id in range(0, 200, 3)] * 2 + [
        (None, 0),
        (5, None),
        (7, 9),
        (9999, 0),
    ]
    ensemble = fit_rule_ensemble(
        frame(spark, rows), frame(spark, labels, LABEL_SCHEMA), max_training_rows=50
    )
    assert 0 < len(ensemble.weights) <= 24
    retained_ids = {
        row.doc_id
        for row in filter_by_quality(frame(spark, rows[:200]), ensemble).collect()
    }
    assert retained_ids == {doc_id for doc_id in range(200) if doc_id % 4}


def test_long_text_is_not_misclassified_as_repetitive(spark):
    rng = random.Random(3)
    rows = [
        (1, generate_prose(rng, 300)),
        (2, generate_prose(rng, 60_000)),
        (3, f"{generate_prose(rng, 30)} {'echo ' * 300}"),
    ]
    diversity_ensemble = RuleEnsemble(
        -3.0, {(Condition("distinct_word_share", True, 0.4),): 6.0}
    )
    assert collect_sorted(
        filter_by_quality(frame(spark, rows), diversity_ensemble), "doc_id"
    ) == [(1,), (2,)]


def reference_statistics(text):
    words = re.findall(r"\S+", text, re.ASCII)
    lines = re.findall("[^\n]+", text)
    n_distinct_words = sum(
        len(set(words[start : start + 100])) for start in range(0, len(words), 100)
    )
    ratios = [
        (len(words), 1),
        (len(text), len(words)),
        (len(words), len(lines)),
        (n_distinct_words, len(words)),
        (len(set(lines)), len(lines)),
        (sum(map(str.isupper, text)), len(text)),
        (sum(map(str.isdigit, text)), len(text)),
        (len(re.findall("[#|]+", text)), len(words)),
        (text.count(".") + text.count("?"), len(words)),
    ]
    return tuple(numerator / max(denominator, 1) for numerator, denominator in ratios)


def test_text_statistics_match_reference(spark):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("abÉZ7#|.?é\U0001f600\xa0   \t\n\r\v\f", k=n))
        for n in range(0, 1500, 13)
    ]
    texts += [" \n", "a " * 100, "a " * 101]
    stats_df, (doc_id_col, *_) = quality._with_statistics(
        frame(spark, list(enumerate(texts)))
    )
    expected = sort_rows(
        (doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)
    )
    assert (
        collect_sorted(stats_df.select(doc_id_col, *quality._text_statistics()))
        == expected
    )


def test_scores_match_rule_weights(spark):
    rows = [(1, "BUY NOW"), (2, "BUY IT RIGHT NOW"), (3, "calm"), (4, ""), (5, None)]
    rows += [(None, "x " * 200_000), (3, "calm")]
    logits = [-3, 1, 1, -0.5, -0.5, 1, 1]
    expected = sort_rows(
        (row[0], 1 / (1 + math.exp(-logit))) for row, logit in zip(rows, logits)
    )
    assert collect_sorted(score_quality(frame(spark, rows), MANUAL_ENSEMBLE)) == [
        pytest.approx(row) for row in expected
    ]


def test_filter_preserves_columns_and_passing_rows(spark):
    docs = frame(spark, make_edge_case_rows(["fine", "BUY NOW"]))
    filtered_df = filter_by_quality(docs, MANUAL_ENSEMBLE)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df) == [
        row for row in collect_sorted(docs) if row[1] != "BUY NOW"
    ]


def test_single_class_or_empty_input_falls_back_to_smoothed_prior(spark):
    labels = frame(spark, [(0, 1), (1, 1), (2, 1)], LABEL_SCHEMA)
    assert fit_rule_ensemble(
        frame(spark, [(0, "a"), (1, "b"), (2, None)]), labels
    ) == RuleEnsemble(math.log(4), {})
    assert fit_rule_ensemble(frame(spark, []), labels) == RuleEnsemble(0.0, {})
    assert score_quality(frame(spark, []), MANUAL_ENSEMBLE).isEmpty()
