"""Compare distributed row numbering and blockwise scans with built-in window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from svframes.operators.cohort import Cohort, SampleIndex
from svframes.operators.ordering import (
    keep_first,
    add_row_number,
    add_group_row_number,
    add_window_columns,
    tile_number,
)
from svframes.workspace import materialize
from tests.comparison import assert_same_rows, collect_sorted


@pytest.fixture
def along(spark):
    return Window.partitionBy("key").orderBy("id")


@pytest.fixture
def rows(spark):
    """Return skewed data: a hot key with a third of the rows, many small groups and a single-row group."""
    key = (
        F.when(F.col("id") % 3 == 0, -1)
        .when(F.col("id") == 1, -2)
        .otherwise(F.col("id") % 70)
    )
    return spark.range(1000).select(
        "id", key.alias("key"), (F.col("id") % 7 - 3).alias("value")
    )


def test_group_row_number_and_ntile_match_window_functions(rows, along):
    numbered_df = add_group_row_number(rows, ["key"], ["id"], "number")
    actual_df = numbered_df.withColumn(
        "tile", tile_number(F.col("number"), F.col("group_size"), 20)
    )
    expected_df = rows.select("id", F.row_number().over(along), F.ntile(20).over(along))
    assert collect_sorted(actual_df, "id", "number", "tile") == collect_sorted(
        expected_df
    )


def test_global_row_number_uses_multiple_partitions(rows):
    numbered_df = add_row_number(rows, ["id"], "number")
    assert collect_sorted(numbered_df, "id", "number") == [
        (i, i + 1) for i in range(1000)
    ]
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1


def test_running_sum_lead_and_total_are_correct_across_blocks(rows, along):
    value = F.col("value")
    actual_df = add_window_columns(
        rows,
        ["key"],
        F.shiftright("id", 5),
        ["id"],
        {"sum": value},
        {"next": "id"},
        {"total": value},
    )
    group_window = Window.partitionBy("key")
    expected_df = rows.withColumns(
        {
            "sum": F.sum(value).over(along),
            "next": F.lead("id").over(along),
            "total": F.sum(value).over(group_window),
        }
    )
    assert_same_rows(actual_df, expected_df)


def test_keep_first_preserves_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [(None, 2, "later"), (None, 1, None)], "key bigint, id bigint, text string"
    )
    assert collect_sorted(keep_first(df, ["key"], "id")) == [(None, 1, None)]


def test_cohort_cells_are_sorted_by_sample_name_in_code_point_order(spark):
    names = sorted(
        ["b", "B", "10", "9", "Ａ", "\U0001d400", *(f"s{i}" for i in range(200))]
    )
    df = spark.createDataFrame(
        [(1, name, name) for name in names[::-1]],
        "site int, sample_name string, v string",
    )
    cohort = Cohort.of(df)
    wide_df = cohort.widen(df.filter(F.col("sample_name") != "b"), ["site"], "v")
    assert cohort.names == tuple(names)
    assert wide_df.first().cells == [None if name == "b" else name for name in names]


def test_indexes_all_samples_in_large_cohort(spark):
    df = spark.range(40_000).select(
        "id", F.format_string("s%05d", "id").alias("sample_name")
    )
    for samples in (Cohort.of(df), SampleIndex.of(df, "sample_name")):
        assert (
            len(samples)
            == samples.numbered(df, "sample_name", "number")
            .filter("number = id")
            .count()
            == 40_000
        )


def test_group_row_number_on_range_partitioned_input(spark):
    df = spark.range(900).selectExpr(
        "if(id % 2 = 0, 3, id % 7) AS family", "id * 37 % 900 AS place"
    )
    partitioned_df = materialize(df.repartitionByRange(5, "family", "place"))
    numbered_df = add_group_row_number(
        partitioned_df, ["family"], ["place"], "number", ranged=True
    ).drop("group_size")
    row_number = F.row_number().over(Window.partitionBy("family").orderBy("place"))
    assert sorted(numbered_df.collect()) == sorted(
        df.withColumn("number", row_number).collect()
    )
