"""Test the prefix-filtered join against a brute-force comparison of every window at every offset."""

import math
import random

import pytest

from svframes.llm import jobs
from svframes.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpus import (
    write_input_tables,
    frame,
    read_input_rows,
    lowercase_words,
    make_edge_case_rows,
    generate_prose,
    collect_sorted,
    run_reference_sql,
    sort_rows,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id long, text string"


def brute_force(rows, items, window_words, containment):
    windows = [
        (item_id, words[start : start + window_words])
        for item_id, text in items
        if (words := lowercase_words(text, WORD_PATTERN))
        for start in range(max(len(words) - window_words + 1, 1))
    ]
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = (
            lowercase_words(text, WORD_PATTERN),
            set(),
            set(),
        )
        for item_id, window in windows:
            ngram_size = min(len(window), 3)
            offsets = range(len(window) - ngram_size + 1)
            for start in range(len(words) - len(window) + 1):
                n_shared = sum(
                    window[i : i + ngram_size]
                    == words[start + i : start + i + ngram_size]
                    for i in offsets
                )
                if n_shared >= math.ceil(containment * len(offsets)):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


@pytest.mark.parametrize(("window_words", "containment"), [(13, 1.0), (8, 0.5)])
def test_contamination_matches_brute_force(spark, window_words, containment):
    rng = random.Random(7)
    items = list(enumerate(generate_prose(rng, n) for n in (30, 14, 13, 12, 5, 3)))
    items += [items[0], (10, items[1][1]), (11, "Two—words here"), (12, "ALONE")]
    items += [(13, "?!"), (14, None), (None, "no id")]

    def make_noisy_excerpt():
        words = (rng.choice(items)[1] or "").split()[rng.randrange(2) :]
        return " ".join("changed" if rng.random() < 0.04 else word for word in words)

    rows = make_edge_case_rows(
        " ".join(
            [
                generate_prose(rng, rng.randrange(9)),
                make_noisy_excerpt(),
                generate_prose(rng, rng.randrange(3)),
            ]
        )
        for _ in range(110)
    )
    result_df = find_contamination(
        frame(spark, rows), frame(spark, items, ITEM_SCHEMA), window_words, containment
    )
    assert collect_sorted(result_df.drop("document_key")) == sort_rows(
        brute_force(rows, items, window_words, containment)
    )


def test_benchmark_overlap_matches_reference_sql(spark, small, tmp_path):
    items = [
        *read_input_rows(small, "benchmark", "item_id", "text"),
        (100, "echo " * 13),
        (9, "echo echo"),
    ]
    rows = make_edge_case_rows(["echo " * 30_000]) + read_input_rows(
        small, "documents", "doc_id", "text"
    )
    data_dir = write_input_tables(tmp_path, documents=rows, benchmark=items)
    actual = collect_sorted(jobs.benchmark_overlap(spark, data_dir))
    assert actual == run_reference_sql("benchmark_overlap", data_dir)
    assert sum(row[-1] for row in actual) > 3


def test_decontaminate_drops_only_rows_with_at_least_five_percent_overlap(spark):
    docs = frame(
        spark, make_edge_case_rows(["quiz" + " x" * 19, "quiz", "quiz" + " x" * 20])
    )
    decontaminated_df = decontaminate(docs, frame(spark, [(1, "Quiz")], ITEM_SCHEMA))
    assert decontaminated_df.columns == docs.columns
    assert collect_sorted(decontaminated_df) == [
        row
        for row in collect_sorted(docs)
        if row[1] not in ("quiz", "quiz" + " x" * 19)
    ]


def test_handles_empty_tables(spark):
    result_df = find_contamination(
        frame(spark, [(1, "some words")]), frame(spark, [], ITEM_SCHEMA)
    )
    assert collect_sorted(result_df.drop("document_key")) == [(1, 2, 0, [], False)]
    assert find_contamination(
        frame(spark, []), frame(spark, [(1, "quiz")], ITEM_SCHEMA)
    ).isEmpty()
