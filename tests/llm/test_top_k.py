"""Compare histogram-based top-k selection with a full sort of all scores."""

import math
import random

import pytest

from svframes.llm import jobs
from svframes.llm.top_k import top_k
from tests.llm.corpus import (
    write_input_tables,
    frame,
    read_input_rows,
    collect_sorted,
    run_reference_sql,
    sort_rows,
)

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in candidates
            if n != query_id
        )
        yield from (
            (query_id, rank + 1, n, -score)
            for rank, (score, n) in enumerate(scored[:k])
        )


def test_nearest_vectors_matches_reference_sql(spark, small, tmp_path):
    rows = read_input_rows(small, "embeddings", "vec_id", "embedding")
    rows += [(n, rows[0][1]) for n in range(1000, 1250)]
    rows += [
        (2000, None),
        (2020, [1.0, None]),
        (2040, [math.nan]),
        (2060, [-math.inf]),
        (2080, []),
        (None, [9.0]),
    ]
    rows += [(-20, [-0.001, 0.5]), rows[20]]
    data_dir = write_input_tables(tmp_path, embeddings=rows)
    assert collect_sorted(jobs.nearest_vectors(spark, data_dir)) == run_reference_sql(
        "nearest_vectors", data_dir
    )


@pytest.mark.parametrize(("largest", "k"), [(0, 3), (2, 7), (2, 500), (1 << 28, 4)])
def test_handles_ties_few_candidates_and_large_scores_across_blocks(spark, largest, k):
    rng = random.Random(largest)
    rows = [
        (n, [rng.choice([-largest, largest, largest // 2]) for _ in range(3)])
        for n in rng.sample(range(999), 90)
    ]
    rows = [
        (n, [x + (n % 2 if largest > 2 else 0) for x in vector]) for n, vector in rows
    ] + rows[:2]
    actual_df = top_k(
        frame(spark, rows[:12], VECTOR_SCHEMA),
        frame(spark, rows, VECTOR_SCHEMA),
        k,
        components_per_block=40,
    )
    assert collect_sorted(actual_df) == sort_rows(brute_force(rows[:12], rows, k))


def test_returns_no_rows_for_self_matches_or_empty_inputs(spark):
    single_row_df = frame(spark, [(1, [3])], VECTOR_SCHEMA)
    empty_df = frame(spark, [], VECTOR_SCHEMA)
    for queries, candidates in [
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ]:
        assert top_k(queries, candidates, 5).isEmpty()


def test_raises_on_score_overflow(spark):
    overflow_df = frame(spark, [(1, [1 << 40])], VECTOR_SCHEMA)
    with pytest.raises(OverflowError):
        top_k(overflow_df, overflow_df, 1)
