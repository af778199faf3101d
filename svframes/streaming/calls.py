"""Streaming jobs over sv_calls.

Each job processes the available files and returns its output table. Rerunning it with the same
``out_dir`` resumes from its checkpoint. No watermarks are used, because each call must be counted
exactly once, however late or often it is delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from svframes.functions.calls import (
    CALLERS,
    MAX_DISTANCE,
    RECALL,
    call_end,
    is_oversize,
    is_passing,
    is_reversed,
    span,
)
from svframes.functions.genotypes import HOM_ALT, is_carrier
from svframes.functions.text import null_as_false
from svframes.operators import annotations, filters, overlap
from svframes.operators.ordering import group_by_selective_keys
from svframes.operators.overlap import SPAN
from svframes.operators.partners import find_partner_pairs
from svframes.operators.sample_merge import SITE_KEY
from svframes.sinks.tables import append_batch_idempotent, read_appended
from svframes.sinks.versioned import VersionedTable
from svframes.sources.tables import read_table, stream_table
from svframes.streaming.runner import (
    append_to_table,
    run_available_now,
    upsert_to_table,
    read_or_empty,
    append_and_read_history,
)
from svframes.workspace import lookup_table, materialize, resolve_output_folder

__all__ = [
    "stream_filter_calls",
    "stream_hourly_call_qc",
    "stream_delivery_sessions",
    "stream_site_carriers",
    "stream_caller_pairs",
    "stream_exon_hits",
]

PAIR_SCHEMA = (
    "manta_call_id bigint, smoove_call_id bigint, sample_name string, chrom string, "
    "pos_gap bigint, end_gap bigint, paired_at timestamp"
)
SESSIONS_SCHEMA = "sample_name string, call_set string, sessions array<struct<first_at timestamp, last_at timestamp, n_calls bigint>>"
CARRIER_COUNT_COLUMNS = ("n_samples", "n_carriers", "n_hom_alt")
CARRIER_SCHEMA = "chrom string, pos bigint, end_pos bigint, alt_allele string, n_samples bigint, n_carriers bigint, n_hom_alt bigint"
HIT_SCHEMA = "call_id bigint, gene_id string, gene_name string, sample_name string, svtype string, n_exons bigint"


def _deduplicate_calls(calls: DataFrame) -> DataFrame:
    return calls.dropDuplicates(["call_id"])


def stream_filter_calls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Filter and deduplicate incoming calls, and append them to the input table for the caller merge."""
    filtered = filters.prepare_for_merge(stream_table(spark, data_dir, "sv_calls"))
    calls = filtered.select(
        "call_id", "sample_name", "caller", "chrom", "pos", "end_pos", "gt", "called_at"
    )
    return append_to_table(
        _deduplicate_calls(calls), resolve_output_folder(spark, out_dir, "kept-calls")
    )


def stream_hourly_call_qc(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of total, passing and suspect calls per call set; late calls update past windows."""
    flags = {
        "n_pass": is_passing(),
        "n_oversize": is_oversize(),
        "n_reversed": is_reversed(),
        "n_missing_gt": F.col("gt").isNull() | F.col("gt").contains("."),
    }
    calls = stream_table(spark, data_dir, "sv_calls").withColumns(flags)
    deduplicated = _deduplicate_calls(
        calls.select("call_id", "call_set", "called_at", *flags)
    )
    hourly_groups = deduplicated.groupBy(F.window("called_at", "1 hour"), "call_set")
    counts = hourly_groups.agg(
        F.count("*").alias("n_calls"), *(F.count_if(name).alias(name) for name in flags)
    )
    hourly_counts = counts.select(
        F.col("window.start").alias("hour_start"), "call_set", "n_calls", *flags
    )
    return upsert_to_table(
        hourly_counts,
        ["hour_start", "call_set"],
        resolve_output_folder(spark, out_dir, "hourly-counts"),
    )


def stream_delivery_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_minutes: int = 60,
) -> DataFrame:
    """Sessionize deliveries by sample and call set to show when samples become inactive.

    A gap longer than ``gap_minutes`` ends a session. A late call can merge two existing sessions.
    """
    folder = resolve_output_folder(spark, out_dir, "delivery-sessions")
    keys = ["sample_name", "call_set"]
    table = VersionedTable(spark, f"{folder}/table")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_sessions = batch_df.groupBy(
            *keys, F.session_window("called_at", f"{gap_minutes} minutes")
        ).agg(
            F.min("called_at").alias("first_at"),
            F.max("called_at").alias("last_at"),
            F.count("*").alias("n_calls"),
        )
        sessions = materialize(batch_sessions.drop("session_window"))
        if table.progress != batch_id:
            if table.version:
                sessions = sessions.union(
                    table.read(only=sessions).select(*keys, F.inline("sessions"))
                )
            table.upsert(_merge_sessions(sessions, keys, gap_minutes), keys, batch_id)

    calls = _deduplicate_calls(
        stream_table(spark, data_dir, "sv_calls").select("call_id", *keys, "called_at")
    )
    run_available_now(spark, calls.writeStream.foreachBatch(upsert_batch), folder)
    return read_or_empty(table, SESSIONS_SCHEMA).select(*keys, F.inline("sessions"))


def _merge_sessions(
    sessions: DataFrame, keys: list[str], gap_minutes: int
) -> DataFrame:
    """Merge sessions at most ``gap_minutes`` apart and return one row per key with a ``sessions`` array."""
    window_spec = Window.partitionBy(*keys).orderBy("first_at")
    prev_end = F.max("last_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "opens",
            F.unix_micros("first_at") - F.unix_micros(prev_end)
            > gap_minutes * 60_000_000,
        )
        .withColumn("session_no", F.count_if("opens").over(window_spec))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_calls").alias("n_calls"),
        )
        .groupBy(*keys)
        .agg(
            F.collect_list(F.struct("first_at", "last_at", "n_calls")).alias("sessions")
        )
    )


def _compute_carrier_deltas(records: DataFrame) -> DataFrame:
    """Return count deltas (latest minus previous record) for each site and sample with an ``is_new`` record."""
    counts_struct = F.struct(
        *(F.col(name).cast("bigint").alias(name) for name in CARRIER_COUNT_COLUMNS)
    )
    latest = group_by_selective_keys(records, [*SITE_KEY, "sample_name"]).agg(
        F.bool_or("is_new").alias("is_touched"),
        F.max_by(counts_struct, "call_id").alias("now"),
        F.max_by(counts_struct, F.when(~F.col("is_new"), F.col("call_id"))).alias(
            "before"
        ),
    )
    deltas = (
        (F.col(f"now.{name}") - F.zeroifnull(f"before.{name}")).alias(name)
        for name in CARRIER_COUNT_COLUMNS
    )
    return latest.filter("is_touched").select(*SITE_KEY, *deltas)


def stream_site_carriers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each site's carrier counts as re-genotyped samples and corrections arrive.

    Each batch writes only its own records and the counts of the affected sites, regardless of history size.
    """
    folder = resolve_output_folder(spark, out_dir, "site-carriers")
    table = VersionedTable(spark, f"{folder}/table")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = _compute_carrier_deltas(
            append_and_read_history(batch_df, batch_id, f"{folder}/records")
        )
        if table.progress != batch_id:
            if table.version:
                counts = materialize(counts)
                counts = counts.unionByName(table.read(only=counts))
            totals = counts.groupBy(*SITE_KEY).agg(
                *(F.sum(name).alias(name) for name in CARRIER_COUNT_COLUMNS)
            )
            table.upsert(totals, SITE_KEY, batch_id)

    flags = dict(
        zip(
            CARRIER_COUNT_COLUMNS,
            [F.lit(True), is_carrier("gt"), null_as_false(F.col("gt") == HOM_ALT)],
        )
    )
    calls = filters.filter_by_call_sets(
        stream_table(spark, data_dir, "sv_calls"), RECALL
    )
    records = calls.withColumns(flags | {"end_pos": call_end()}).select(
        *SITE_KEY, "sample_name", "call_id", *flags
    )
    run_available_now(spark, records.writeStream.foreachBatch(upsert_batch), folder)
    return read_or_empty(table, CARRIER_SCHEMA).withColumn(
        "carrier_share", F.col("n_carriers") / F.col("n_samples")
    )


def stream_caller_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Pair a sample's passing calls from the two callers as soon as both have arrived.

    Two calls match if both breakpoints lie within ``max_distance``, regardless of arrival time. Calls are
    therefore buffered in a table rather than in stream-stream join state, which cannot split a skewed locus.
    """
    folder = resolve_output_folder(spark, out_dir, "caller-pairs")
    passing_calls = filters.passing(
        filters.filter_by_call_sets(stream_table(spark, data_dir, "sv_calls"), *CALLERS)
    )
    columns = (
        "call_id",
        "sample_name",
        "call_set",
        "chrom",
        "pos",
        call_end().alias("end_pos"),
        "called_at",
    )
    calls = _deduplicate_calls(passing_calls.select(*columns))

    def append_pairs(batch_df: DataFrame, batch_id: int) -> None:
        history = append_and_read_history(batch_df, batch_id, f"{folder}/calls")
        append_batch_idempotent(
            find_partner_pairs(history, max_distance), f"{folder}/table", batch_id
        )

    run_available_now(spark, calls.writeStream.foreachBatch(append_pairs), folder)
    return read_appended(spark, PAIR_SCHEMA, f"{folder}/table")


def _homozygous_spans(calls: DataFrame) -> DataFrame:
    hom_alt_calls = filters.drop_oversize(filters.passing(calls)).filter(
        F.col("gt") == HOM_ALT
    )
    return _deduplicate_calls(
        hom_alt_calls.withColumns(span()).select(
            "call_id", "sample_name", "svtype", *SPAN
        )
    )


def stream_exon_hits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report incoming passing homozygous variants that overlap an exon, annotated with the gene name."""
    folder = resolve_output_folder(spark, out_dir, "exon-hits")
    features = read_table(spark, data_dir, "feature_tracks")
    gene_names = lookup_table(
        annotations.gene_dictionary(read_table(spark, data_dir, "gene_ids"))
    )

    def find_exon_hits(calls: DataFrame) -> DataFrame:
        genes = annotations.with_gene_names(
            overlap.exons_touched(calls.select(*SPAN).distinct(), features), gene_names
        )
        return calls.join(genes, SPAN).select(
            "call_id", "gene_id", "gene_name", "sample_name", "svtype", "n_exons"
        )

    def append_hits(batch_df: DataFrame, batch_id: int) -> None:
        append_batch_idempotent(
            find_exon_hits(materialize(batch_df)), f"{folder}/table", batch_id
        )

    calls = _homozygous_spans(stream_table(spark, data_dir, "sv_calls"))
    run_available_now(spark, calls.writeStream.foreachBatch(append_hits), folder)
    return read_appended(spark, HIT_SCHEMA, f"{folder}/table")
