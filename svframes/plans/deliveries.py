"""Jobs that load delivered SV calls into tables and export them as files."""

from __future__ import annotations

import math
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svframes.functions.calls import call_end
from svframes.functions.text import floor_div, to_string_or_default
from svframes.operators.ordering import keep_last, add_group_row_number
from svframes.operators.quality import with_verdicts
from svframes.sinks.tables import append_next_batch, read_appended
from svframes.sinks.text import write_numbered_lines
from svframes.sinks.vcf import sv_info, vcf_header, vcf_line
from svframes.sinks.versioned import VersionedTable
from svframes.sources.tables import read_table
from svframes.workspace import measure, resolve_output_folder

__all__ = ["land_sv_calls", "upsert_latest_calls", "write_sample_vcfs"]

CALL_KEY = ["sample_name", "call_set", "chrom", "pos", "end_pos", "alt_allele"]
CURRENT_CALL_COLUMNS = [*CALL_KEY, "call_id", "gt", "filter_status", "called_at"]
SECONDS_PER_DAY = 86_400


def land_sv_calls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and store valid calls, sorted for region lookups, and quarantine invalid ones with a reason.

    The rejection reasons are, in order of precedence: unknown_sample, end_before_pos and bad_allele_index.
    Returns every stored call with its verdict. Each run appends only calls that are not yet in either table.
    """
    calls = read_table(spark, data_dir, "sv_calls")
    manifest = read_table(spark, data_dir, "sample_manifest")
    folder = resolve_output_folder(spark, out_dir, "landing")
    is_valid = F.col("verdict") == "ok"

    def read_landed_calls() -> DataFrame:
        # Partition paths do not distinguish an empty string from null, and chrom is never null.
        stored = read_appended(spark, calls.schema, f"{folder}/calls").fillna(
            {"chrom": ""}
        )
        valid_calls = stored.withColumn("verdict", F.lit("ok"))
        return valid_calls.unionByName(
            read_appended(spark, valid_calls.schema, f"{folder}/quarantine")
        )

    new_calls = with_verdicts(
        calls.join(
            read_landed_calls().select("call_id"), "call_id", "left_anti"
        ).distinct(),
        manifest,
    )
    new_calls, counts = measure(
        new_calls, sound=F.count_if(is_valid), faulty=F.count_if(~is_valid)
    )
    if counts["sound"]:
        append_next_batch(
            new_calls.filter(is_valid).select(*calls.columns),
            f"{folder}/calls",
            ["chrom"],
            ["pos", "call_id"],
        )
    if counts["faulty"]:
        append_next_batch(new_calls.filter(~is_valid), f"{folder}/quarantine")
    return read_landed_calls().select(
        "call_id", "sample_name", "chrom", "pos", "verdict"
    )


def upsert_latest_calls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, merges: int = 2
) -> DataFrame:
    """Incrementally upsert unprocessed daily deliveries into the current calls table.

    A record replaces those with the same sample, call set, position, end and allele and a lower
    call_id. Pending days are applied in at most the given number of merges, each of which is
    atomic. Progress is tracked by file name, so a fully processed file is never read again.
    """
    calls = read_table(spark, data_dir, "sv_calls").select(*CURRENT_CALL_COLUMNS)
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, out_dir, 'current-calls')}/current_calls"
    )
    progress = {"done": [], "begun": [], "days": []} | (table.progress or {})
    in_progress_files = progress["begun"]
    new_files = sorted(
        set(calls.inputFiles()).difference(progress["done"], progress["begun"])
    )
    epoch_day = floor_div(F.unix_seconds("called_at"), SECONDS_PER_DAY)

    def read_call_files(paths: list[str]) -> DataFrame:
        return (
            spark.read.schema(calls.schema).parquet(*map(unquote, paths))
            if paths
            else calls.limit(0)
        )

    pending_calls = (
        read_call_files(in_progress_files)
        .filter(~epoch_day.isin(progress["days"]))
        .union(read_call_files(new_files))
    )
    pending_days = sorted(
        day for (day,) in pending_calls.select(epoch_day).distinct().collect()
    )
    applied_days = sorted(set(progress["days"]).difference(pending_days))
    days_per_merge = max(math.ceil(len(pending_days) / merges), 1)
    for offset in range(0, len(pending_days), days_per_merge):
        batch_days = pending_days[offset : offset + days_per_merge]
        applied_days = [*applied_days, *batch_days]
        if batch_days[-1] == pending_days[-1]:
            progress = {"done": [*progress["done"], *in_progress_files, *new_files]}
        else:
            progress = progress | {
                "begun": [*in_progress_files, *new_files],
                "days": applied_days,
            }
        # The range predicate is pushed down so that the scan skips row groups from other days.
        start_ts, end_ts = (
            F.timestamp_seconds(F.lit(day * SECONDS_PER_DAY))
            for day in (batch_days[0], batch_days[-1] + 1)
        )
        merge_delivery(
            table,
            pending_calls.filter(
                F.col("called_at").between(start_ts, end_ts)
                & epoch_day.isin(batch_days)
            ),
            progress,
        )
    if not table.version:
        merge_delivery(table, pending_calls)
    return table.read()


def write_sample_vcfs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export one sorted VCF per sample and call set for external tools, and return the record lines."""
    calls = read_table(spark, data_dir, "sv_calls")
    info = sv_info()
    formats = ["GT", "FT"]
    line = vcf_line(
        calls.columns,
        info,
        formats,
        [
            F.concat_ws(
                ":", to_string_or_default("gt", "."), to_string_or_default("ft", ".")
            )
        ],
    )
    file_label = F.concat_ws("_", "sample_name", "call_set")
    sort_columns = ["chrom", "pos", "call_id"]
    lines = calls.select(
        file_label.alias("file_label"), *sort_columns, line.alias("line_text")
    ).distinct()
    records = add_group_row_number(lines, ["file_label"], sort_columns, "record_no")

    path = f"{resolve_output_folder(spark, out_dir, 'sample-vcfs')}/calls.vcf"
    header = vcf_header(list(info), formats, [F.col("file_label")])
    write_numbered_lines(records, path, "file_label", "record_no", header)
    return records.select("call_id", "file_label", "record_no", "line_text")


def merge_delivery(
    table: VersionedTable, calls: DataFrame, progress: Any = None
) -> None:
    """Upsert a batch of calls into the current calls table, keeping the latest record for each key."""
    staged = calls.withColumn("end_pos", call_end()).select(
        *CURRENT_CALL_COLUMNS, F.col("called_at").alias("seen_at")
    )
    if table.version:
        existing = table.read(only=staged.select(*CALL_KEY).distinct())
        staged = staged.unionByName(
            existing.withColumnRenamed("first_called_at", "seen_at")
        )
    latest = keep_last(
        staged, CALL_KEY, "call_id", F.min("seen_at").alias("first_called_at")
    )
    table.upsert(
        latest.select(*CURRENT_CALL_COLUMNS, "first_called_at"), CALL_KEY, progress
    )
