"""Compare skew joins and interval joins with brute-force results."""

import random

import pytest
from pyspark.sql import functions as F

from svframes import workspace
from svframes.catalog import JOBS
from svframes.definitions import build_sql_statement
from svframes.operators import joins
from svframes.operators.intervals import overlap_join, union_intervals
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    collect_sorted,
)


@pytest.mark.parametrize("distinct_rows", [1000, 2])
def test_skew_join_matches_plain_join_and_splits_hot_key(
    spark, set_option, monkeypatch, distinct_rows
):
    monkeypatch.setattr(joins, "ROWS_PER_SHARE", 8)
    set_option("spark.sql.shuffle.partitions", 8)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    left_df, right_df = (
        spark.range(600).select(key, (F.col("id") % distinct_rows).alias(name))
        for name in "ab"
    )
    joined_df = joins.skew_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_non_broadcast_lookup_matches_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "ROWS_PER_SHARE", 8)
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", -1)
    key = F.expr(
        "CASE id % 5 WHEN 0 THEN 0 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END"
    ).alias("key")
    df = spark.range(600).select((F.col("id") % 50).alias("value"), key)
    lookup_df = spark.range(400).select(
        F.col("id").alias("entry"), (F.col("id") % 300).cast("int").alias("key")
    )
    joined_df = joins.LookupTable(lookup_df).join_to(df, ["key"], how)
    expected_df = df.join(lookup_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df, expected_df)


def test_non_broadcast_lookup_splits_hot_key_without_aqe(
    spark, set_option, monkeypatch
):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", -1)
    set_option("spark.sql.adaptive.enabled", False)
    set_option("spark.sql.shuffle.partitions", 16)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(30_000).select(
        "id", key, F.create_map("id", "id").alias("unhashable")
    )
    joined_df = joins.LookupTable(spark.range(30_000).toDF("key")).join_to(df, ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert "SortMergeJoin" in get_query_plan(joined_df)
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 8


@pytest.mark.parametrize(
    "job",
    [
        "join_refseq_hits",
        "sv_linkage_pairs",
        "stream_caller_pairs",
        "annotate_gene_effects",
        "match_known_svs",
    ],
)
def test_jobs_match_reference_sql_when_most_keys_are_hot(
    spark, monkeypatch, awkward, job
):
    monkeypatch.setattr(joins, "ROWS_PER_SHARE", 1)
    assert_matches_sql(JOBS[job](spark, awkward), awkward, build_sql_statement(job))


def test_overlap_join_returns_each_overlapping_pair_once(spark):
    rng = random.Random(1)

    def make_intervals() -> list[tuple]:
        starts = [rng.randrange(-40, 200) for _ in range(80)]
        return [
            (n, rng.choice("IX"), pos, pos + rng.choice([0, 1, 15, 16, 90, 9000]))
            for n, pos in enumerate(starts)
        ]

    spans = make_intervals()
    features = make_intervals()
    joined_df = overlap_join(
        spark.createDataFrame(
            spans, "span int, chrom string, span_start bigint, span_end bigint"
        ),
        spark.createDataFrame(
            features, "feature int, chrom string, first_base bigint, last_base bigint"
        ),
        bin_bits=4,
    )
    expected = [
        (s[0], f[0])
        for s in spans
        for f in features
        if s[1] == f[1] and s[2] <= f[3] and f[2] <= s[3]
    ]
    assert collect_sorted(joined_df, "span", "feature") == expected


def test_overlap_join_distributes_dense_locus_across_all_partitions(spark, set_option):
    set_option("spark.sql.shuffle.partitions", 8)
    spans = spark.range(2500).selectExpr(
        "'I' AS chrom", "id AS span_start", "id + 900 AS span_end"
    )
    features = spark.range(2000).selectExpr(
        "'I' AS chrom", "2 * id AS first_base", "2 * id + 5 AS last_base"
    )
    partition_sizes = [
        row["count"]
        for row in overlap_join(spans, features)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == sum(
        start - 5 <= pos <= start + 900
        for start in range(2500)
        for pos in range(0, 4000, 2)
    )
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 4


def test_union_merges_intervals_across_tiles(spark):
    rng = random.Random(2)
    starts = [(rng.choice("ab"), rng.randrange(-50, 600)) for _ in range(120)]
    intervals = [
        (key, start, start + rng.choice([1, 3, 8, 16, 40])) for key, start in starts
    ]
    covered_bases = {
        (key, base) for key, start, stop in intervals for base in range(start, stop)
    }
    run_starts = sorted(
        (key, base)
        for key, base in covered_bases
        if (key, base - 1) not in covered_bases
    )
    run_ends = sorted(
        (key, base)
        for key, base in covered_bases
        if (key, base + 1) not in covered_bases
    )

    df = spark.createDataFrame(
        intervals, "key string, start_pos bigint, stop_pos bigint"
    )
    merged_df = union_intervals(df, ["key"], tile_bits=4)
    assert collect_sorted(merged_df) == [
        (key, start, end + 1) for (key, start), (_, end) in zip(run_starts, run_ends)
    ]


def test_lookup_table_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    lookup_df = spark.range(100)
    assert "BroadcastHashJoin" in get_query_plan(
        spark.range(10**9).join(workspace.lookup_table(lookup_df), "id")
    )
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_query_plan(
        spark.range(10**9).join(workspace.lookup_table(lookup_df), "id")
    )
