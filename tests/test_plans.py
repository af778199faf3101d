"""Check physical plans for join strategies, shuffles and pushdown."""

import re

import pytest

from svframes.catalog import JOBS
from svframes.operators import filters, sample_merge
from svframes.sources.tables import read_table
from tests.comparison import get_query_plan
from tests.tables import call, write_input_tables

JOINING_JOBS = [
    "annotate_gene_effects",
    "annotate_feature_tracks",
    "match_known_svs",
    "caller_agreement",
    "track_bases_deleted",
    "sv_linkage_pairs",
    "approx_sample_similarity",
    "haplotype_homozygosity",
]


@pytest.mark.parametrize("job", JOINING_JOBS)
def test_jobs_use_equi_joins_and_no_row_wise_python_udfs(spark, tiny, monkeypatch, job):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def record_and_checkpoint(df):
        plans.append(get_query_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_and_checkpoint)
    plans.append(get_query_plan(JOBS[job](spark, tiny)))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )


@pytest.mark.parametrize(
    "merge", [sample_merge.merge_by_position, sample_merge.paste_square]
)
def test_sample_merges_shuffle_calls_once(spark, tmp_path, merge):
    calls = [call(1), call(2, gt="0/1"), call(3, sample_name="B")]
    sites_df = merge(
        read_table(spark, write_input_tables(tmp_path, sv_calls=calls), "sv_calls")
    )
    assert get_query_plan(sites_df).count(") Exchange") == 1
    assert [sorted(site.calls) for site in sites_df.collect()] == [
        [("A", "0/1"), ("B", "1/1")]
    ]


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the query plan of every DataFrame checkpointed or written during the test."""
    dataframe_cls, plans = type(spark.range(0)), []

    def with_plan_capture(method):
        def wrapper(df):
            plans.append(get_query_plan(df))
            return method(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", with_plan_capture(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    return plans


def shuffled_columns(plans: list[str]) -> list[set[str]]:
    """Return the input column names of each shuffle in the plans."""
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_repeat_run_avoids_redundant_shuffles(spark, tiny, stored_plans):
    JOBS["repeat_kinship_run"](spark, tiny)
    assert (
        sum(
            "contig_range" in plan and "sv_contigs.parquet" in plan
            for plan in stored_plans
        )
        == 1
    )
    hit_shuffle_plans = [
        plan
        for plan in stored_plans
        if "repeat_hits.parquet" in plan and "hashpartitioning(query_key" in plan
    ]
    assert hit_shuffle_plans and all(
        re.search(r"(StartsWith|RLIKE)\(query_key", plan) for plan in hit_shuffle_plans
    )
    merge_plans = [plan for plan in stored_plans if "collect_list(calls" in plan]
    assert merge_plans and all("LeftSemi" in plan for plan in merge_plans)
    assert not any("rangepartitioning(class_set" in plan for plan in stored_plans)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny):
    plan = get_query_plan(JOBS["approx_distinct_sites"](spark, tiny))
    [pushed_filters], [read_schema] = re.findall(
        "PushedFilters: (.*)", plan
    ), re.findall("ReadSchema: (.*)", plan)
    assert (
        "In(call_set" in pushed_filters
        and "EqualTo(filter_status,PASS)" in pushed_filters
    )
    assert "contig" not in read_schema and "alt_allele" not in read_schema
