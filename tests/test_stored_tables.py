"""Test tables that are updated incrementally across runs."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from svframes.definitions import build_sql_statement
from svframes.plans import annotation, deliveries
from svframes.sinks import versioned
from svframes.sinks.versioned import VersionedTable
from tests.comparison import assert_matches_sql, list_part_files, collect_sorted
from tests.tables import START, write_input_tables, make_text_file_rows


def test_upserts_replace_by_key_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PARTS", 2)
    for step in range(4):
        updates_df = spark.range(step, step + 2).withColumn("step", F.lit(step))
        VersionedTable(spark, str(tmp_path)).upsert(updates_df, ["id"], progress=step)
    table = VersionedTable(spark, str(tmp_path))
    assert (collect_sorted(table.read()), table.progress) == (
        [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)],
        3,
    )


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2), "first")
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()), "second"
        )
    reopened_table = VersionedTable(spark, str(tmp_path))
    assert (collect_sorted(reopened_table.read()), reopened_table.progress) == (
        [(0,), (1,)],
        "first",
    )


def test_upsert_resumes_after_interruption_and_merges_late_rows(
    spark, awkward, awkward_rows, tmp_path, monkeypatch
):
    calls = awkward_rows["sv_calls"]
    out_dir = str(tmp_path / "out")
    days_per_batch = []
    original_merge = deliveries.merge_delivery

    def fail_on_second_merge(table, batch, progress):
        days_per_batch.append(
            {
                row[0]
                for row in batch.select(F.dayofmonth("called_at")).distinct().collect()
            }
        )
        if len(days_per_batch) == 2:
            raise InterruptedError
        original_merge(table, batch, progress)

    def is_late(row: dict) -> bool:
        return row["called_at"] < START + timedelta(days=1) and row["call_id"] % 2 == 1

    monkeypatch.setattr(deliveries, "merge_delivery", fail_on_second_merge)
    data_dir = write_input_tables(
        tmp_path / "data", sv_calls=[row for row in calls if not is_late(row)]
    )
    with pytest.raises(InterruptedError):
        deliveries.upsert_latest_calls(spark, data_dir, out_dir)
    write_input_tables(tmp_path / "data", sv_calls=list(filter(is_late, calls)))
    deliveries.upsert_latest_calls(spark, data_dir, out_dir, merges=1)
    latest_df = deliveries.upsert_latest_calls(spark, data_dir, out_dir)

    assert days_per_batch == [{1, 2, 3}, {4, 5}, {1, 4, 5}]
    assert_matches_sql(latest_df, awkward, build_sql_statement("upsert_latest_calls"))


def test_landing_appends_only_new_calls(spark, awkward, awkward_rows, tmp_path):
    calls = awkward_rows["sv_calls"]
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    write_input_tables(data_dir, sample_manifest=awkward_rows["sample_manifest"])
    for batch in (calls[:1000], calls[500:]):
        deliveries.land_sv_calls(
            spark, write_input_tables(data_dir, sv_calls=batch), str(out_dir)
        )
    existing_parts = list_part_files(out_dir)
    landed_df = deliveries.land_sv_calls(
        spark, write_input_tables(data_dir, sv_calls=calls[:1]), str(out_dir)
    )
    assert list_part_files(out_dir) == existing_parts
    assert_matches_sql(landed_df, awkward, build_sql_statement("land_sv_calls"))


def test_gene_renaming_uses_latest_stored_dictionary(spark, tmp_path):
    for symbol in ("old-1", "new-1"):
        genes = [dict(line_no=1, gene_id="g1", symbol=symbol, gene_status="Live")]
        annotation.load_gene_dictionary(
            spark, write_input_tables(tmp_path / symbol, gene_ids=genes), str(tmp_path)
        )
    lines = [
        "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO",
        "I\t1\t.\tA\tT\t.\t.\tANN=T|stop|HIGH|g1|g1",
    ]
    data_dir = write_input_tables(
        tmp_path / "data", text_lines=make_text_file_rows("a.vcf", "vcf", lines)
    )
    renamed_df = annotation.rename_ann_genes(
        spark, data_dir, dictionary=str(tmp_path / "gene_dictionary")
    )
    assert collect_sorted(renamed_df, "ann", "n_renamed") == [
        ("T|stop|HIGH|new-1|g1", 1)
    ]
