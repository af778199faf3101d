"""Derive repeat marker genotypes from contigs, cohort calls and repeat hits.

Contigs and cohort calls are first normalized to a common schema, the *query lines*, so downstream
steps work on either source or their union. ``hit_source`` identifies the source.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svframes.functions.genotypes import HOM_ALT, is_carrier, no_call_as_ref
from svframes.functions.markers import (
    ALL_REPEATS,
    class_set,
    marker_name,
    explode_matrix_names,
)
from svframes.functions.text import null_if, to_string_or_default, pieces
from svframes.operators.ordering import (
    group_by_selective_keys,
    add_group_row_number,
    tile_number,
)
from svframes.schemas import MARKER_HEADER
from svframes.workspace import lookup_table, materialize, ensure_min_parallelism

CONTIG_SITE_KEY = ["chrom", "pos", "ref_allele", "alt_allele"]
REPEAT_COLUMNS = ["repeat_name", "repeat_class"]
MARKER_LINE_KEY = ["hit_source", "class_set", *MARKER_HEADER]
CHUNKS_PER_CHROM = 20

# Grouping key for the lines of one query sequence. call_key is empty for contigs.
_SEQUENCE_KEY = ["pos", "chrom", "ref_allele", "alt_allele", "hit_source", "call_key"]


def _contig_range() -> Column:
    return F.concat_ws("-", F.min("line_no"), F.max("line_no"))


def _contig_key() -> Column:
    """Build a contig's query key as an aggregate expression over its site's lines."""
    return F.concat_ws(
        "=", F.lit("CONTIGS"), _contig_range(), F.concat_ws("_", "chrom", "pos")
    )


def aggregate_contig_sites(contigs: DataFrame) -> DataFrame:
    """Return each site's line range, query key and the contig from its first line."""
    return group_by_selective_keys(contigs, CONTIG_SITE_KEY).agg(
        F.min("line_no").alias("first_line"),
        _contig_range().alias("contig_range"),
        _contig_key().alias("query_key"),
        F.min_by("contig", "line_no").alias("contig"),
    )


def chunk_sites(sites: DataFrame, n_chunks: int = CHUNKS_PER_CHROM) -> DataFrame:
    """Split each chromosome's sites, in position order, into chunks of nearly equal size."""
    numbered = add_group_row_number(sites, ["chrom"], ["pos", "first_line"], "site_no")
    chunk = tile_number(F.col("site_no"), F.col("group_size"), n_chunks)
    return numbered.withColumns(
        {"contig": to_string_or_default("contig", "NA"), "chunk": chunk}
    )


def keyed_contigs(contigs: DataFrame) -> DataFrame:
    """Add the site's line range and query key to each contig line."""
    return contigs.join(
        aggregate_contig_sites(contigs).drop("first_line", "contig"), CONTIG_SITE_KEY
    )


def add_call_query_key(refseq_calls: DataFrame) -> DataFrame:
    """Drop cohort calls that contain nulls and add ``query_key``."""
    query_key = F.concat_ws("_", F.concat_ws("-", "chrom", "pos", "end_pos"), "svtype")
    return refseq_calls.dropna().withColumn("query_key", query_key)


def filter_contig_hits(hits: DataFrame) -> DataFrame:
    """Keep hits whose query key has the prefix used by ``keyed_contigs``."""
    return hits.filter(F.col("query_key").startswith("CONTIGS="))


def filter_call_hits(hits: DataFrame) -> DataFrame:
    """Keep hits whose query key contains ``-pos-end_``, as all keys from ``add_call_query_key`` do."""
    return hits.filter(F.col("query_key").rlike("-[0-9]+--?[0-9]+_"))


def has_equal_list_lengths() -> Column:
    """Check whether a cohort call lists as many genotypes as samples."""
    return F.size(pieces("gt_ft", ",")) == F.size(pieces("samples", ","))


def contigs_to_query_lines(contigs: DataFrame) -> DataFrame:
    """Convert contig lines to query lines. Lines with nulls still contribute to their site's query key."""
    return contigs.select(
        *CONTIG_SITE_KEY,
        "line_no",
        "group_gt",
        "samples",
        F.col("samples").alias("entries"),
        F.lit("contig").alias("hit_source"),
        F.lit("").alias("call_key"),
        reduce(and_, map(F.isnotnull, contigs.columns)).alias("is_complete"),
    )


def calls_to_query_lines(refseq_calls: DataFrame) -> DataFrame:
    """Convert cohort calls to query lines. ``entries`` is null if the genotype and sample lists differ in length."""
    return add_call_query_key(refseq_calls).select(
        *CONTIG_SITE_KEY,
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("string").alias("group_gt"),
        "samples",
        F.when(has_equal_list_lengths(), F.col("gt_ft")).alias("entries"),
        F.lit("refseq").alias("hit_source"),
        F.col("query_key").alias("call_key"),
        F.lit(True).alias("is_complete"),
    )


def _aggregate_query_sequences(query_lines: DataFrame) -> DataFrame:
    """Return each query sequence's ``query_key`` and number of complete lines, dropping sequences with none."""
    query_key = F.coalesce(null_if("call_key", ""), _contig_key())
    sequences = query_lines.groupBy(*_SEQUENCE_KEY).agg(
        query_key.alias("query_key"), F.count_if("is_complete").alias("n_lines")
    )
    return sequences.filter(F.col("n_lines") > 0)


def candidates(hits: DataFrame) -> DataFrame:
    """Aggregate hits to one row per sequence and repeat, with the best score and hit count.

    Candidates per sequence are bounded by the size of the repeat library, regardless of hit count.
    """
    return hits.groupBy("query_key", *REPEAT_COLUMNS).agg(
        F.max("bit_score").alias("bit_score"), F.count("*").alias("n_hits")
    )


def select_best_candidates(hits: DataFrame) -> DataFrame:
    """Select each sequence's top-scoring candidates, with their score margin over the second candidate."""
    score_window = Window.partitionBy("query_key").orderBy(F.desc("bit_score"))
    unbounded_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = candidates(hits).withColumns(
        {
            "n_tied": F.count("*").over(score_window),
            "n_candidates": F.count("*").over(unbounded_window),
            "margin": F.col("bit_score")
            - F.nth_value("bit_score", 2).over(unbounded_window),
            "rank": F.rank().over(score_window),
        }
    )
    return ranked.filter(F.col("rank") == 1).drop("rank", "n_hits")


def summarize_classes(query_lines: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the class set and counts per hit source and repeat class. Line-hit pairs are counted without generating them."""
    return (
        candidates(hits)
        .join(_aggregate_query_sequences(query_lines), "query_key")
        .groupBy("hit_source", "repeat_class")
        .agg(
            class_set().alias("class_set"),
            F.sum(F.col("n_lines") * F.col("n_hits")).alias("n_rows"),
            F.count_distinct("repeat_name").alias("n_names"),
        )
    )


def summarize_chunks(query_lines: DataFrame, hits: DataFrame) -> DataFrame:
    """Count hits, matched lines, distinct values among matched hits, and unmatched hits per report file."""
    line_counts = lookup_table(
        _aggregate_query_sequences(query_lines)
        .groupBy("query_key")
        .agg(F.sum("n_lines").alias("n_lines"))
    )
    is_matched = F.col("n_lines").isNotNull()
    distinct_count_cols = {
        "n_scores": "bit_score",
        "n_classes": "repeat_class",
        "n_names": "repeat_name",
    }
    return (
        hits.join(line_counts, "query_key", "left")
        .groupBy("chunk_file")
        .agg(
            F.count("*").alias("n_hits"),
            F.coalesce(F.sum("n_lines"), F.lit(0)).alias("n_matched"),
            # Wrap in a struct so that null counts as a distinct value.
            *(
                F.count_distinct(F.when(is_matched, F.struct(source))).alias(name)
                for name, source in distinct_count_cols.items()
            ),
            F.count_if(~is_matched).alias("n_orphans"),
        )
    )


def with_class_sets(
    df: DataFrame, evidence: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``class_set`` for each row's repeat class, derived from the repeat names in ``evidence``."""
    # Wrap the key in a struct to make the join null-safe.
    join_key = F.struct(*group_cols, "repeat_class").alias("_class")
    class_sets = (
        evidence.groupBy(*group_cols, "repeat_class")
        .agg(class_set().alias("class_set"))
        .select(join_key, "class_set")
    )
    return (
        df.select("*", join_key).join(lookup_table(class_sets), "_class").drop("_class")
    )


def _select_best_markers(query_lines: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the ``marker`` and ``class_set`` of each sequence's top-scoring repeats.

    Contigs that differ only in their reference allele are ranked together. Class sets are derived
    from all candidates, including lower-ranked ones.
    """
    matched_candidates = materialize(
        candidates(hits).join(_aggregate_query_sequences(query_lines), "query_key")
    )
    score_window = Window.partitionBy(
        *(key for key in _SEQUENCE_KEY if key != "ref_allele")
    ).orderBy(F.desc("bit_score"))
    best_candidates = matched_candidates.withColumn(
        "rank", F.rank().over(score_window)
    ).filter(F.col("rank") == 1)
    classified = with_class_sets(best_candidates, matched_candidates, ["hit_source"])
    return classified.select(*_SEQUENCE_KEY, "class_set", marker_name().alias("marker"))


def build_marker_calls(query_lines: DataFrame, hits: DataFrame) -> DataFrame:
    """Build one row per query line, top-scoring repeat and passing ``call``.

    The best repeats are selected before the join to avoid fan-out from lower-scoring hits. An entry is
    ``sample:filter`` on a contig line, where all samples share one genotype, and ``genotype:filter``
    on a cohort call, where no-calls are treated as reference.
    """
    lines = ensure_min_parallelism(query_lines.filter("is_complete")).join(
        _select_best_markers(query_lines, hits), _SEQUENCE_KEY
    )
    entry_sample_pairs = F.arrays_zip(
        pieces("entries", ",").alias("entry"), pieces("samples", ",").alias("sample")
    )
    entry = F.substring_index("entry", ":", 2)
    passing_entries = lines.select("*", F.inline(entry_sample_pairs)).filter(
        entry.endswith(":PASS") | entry.endswith(":.")
    )

    first_field = F.substring_index("entry", ":", 1)
    has_group_gt = F.col("group_gt").isNotNull()
    sample = F.when(has_group_gt, first_field).otherwise(F.col("sample"))
    call = F.struct(
        sample.alias("sample_name"),
        F.coalesce("group_gt", no_call_as_ref(first_field)).alias("gt"),
    )
    return passing_entries.select(*MARKER_LINE_KEY, call.alias("call"))


def collect_calls(calls: DataFrame, keys: Sequence[str] = MARKER_LINE_KEY) -> DataFrame:
    """Collect sorted, distinct ``calls`` per key. Array size is bounded by the number of samples and genotypes."""
    return group_by_selective_keys(calls, keys).agg(
        F.sort_array(F.collect_set("call")).alias("calls")
    )


def merge_marker_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge lines from different class sets that share a marker name, keeping each sample's maximum genotype."""
    merged = group_by_selective_keys(lines, keys).agg(
        F.sort_array(F.flatten(F.collect_list("calls"))).alias("calls")
    )
    return merged.withColumn("calls", max_call_per_sample())


def matrix_lines(lines: DataFrame) -> DataFrame:
    """Return stored marker lines with each sample's maximum genotype and the ``matrices`` they belong to.

    Marker names collide across class sets only when the repeat name and class concatenate to the same
    string, e.g. (a_b, c) and (a, b_c). Collisions are bounded by the repeat library, and only colliding
    lines are shuffled and merged. Every other line belongs to both its class set's matrix and the
    all-repeats matrix.
    """
    suffix_start = F.length(F.concat_ws("_", "chrom", "pos", "alt_allele")) + 1
    with_repeat = lines.withColumn("repeat", F.substr("marker", suffix_start))
    repeat_key = ["hit_source", "repeat"]
    class_set_counts = with_repeat.groupBy(*repeat_key).agg(
        F.count_distinct("class_set").alias("n_sets")
    )
    colliding_keys = lookup_table(class_set_counts.filter(F.col("n_sets") > 1))

    keys = ["hit_source", *MARKER_HEADER]
    colliding_lines = with_repeat.join(
        colliding_keys, repeat_key, "left_semi"
    ).withColumn("class_set", explode_matrix_names())
    merged_lines = merge_marker_lines(colliding_lines, MARKER_LINE_KEY).select(
        *keys, "calls", F.array("class_set").alias("matrices")
    )
    unique_lines = with_repeat.join(colliding_keys, repeat_key, "left_anti").select(
        *keys,
        max_call_per_sample().alias("calls"),
        F.array("class_set", F.lit(ALL_REPEATS)).alias("matrices"),
    )
    return merged_lines.unionByName(unique_lines)


def max_call_per_sample() -> Column:
    """Deduplicate the sorted ``calls`` array, keeping the last call for each sample."""
    return F.filter(
        "calls",
        lambda call, idx: ~F.get("calls", idx + 1).sample_name.eqNullSafe(
            call.sample_name
        ),
    )


def explode_marker_genotypes(lines: DataFrame) -> DataFrame:
    """Explode each marker line into one row per sample with its maximum genotype."""
    return lines.select("class_set", *MARKER_HEADER, F.inline(max_call_per_sample()))


def conflicts(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find samples with more than one genotype on the same line."""
    conflicting_lines = lines.filter(
        F.size(F.array_distinct("calls.sample_name")) < F.size("calls")
    )
    conflicting_samples = F.array_distinct(
        F.array_except("calls", max_call_per_sample()).sample_name
    )
    genotypes = F.filter(
        "calls", lambda call: call.sample_name == F.col("sample_name")
    )["gt"]
    return conflicting_lines.withColumn(
        "sample_name", F.explode(conflicting_samples)
    ).select(
        *keys,
        "sample_name",
        F.size(genotypes).cast("bigint").alias("n_genotypes"),
        F.array_join(genotypes, ",").alias("genotypes"),
    )


def count_markers_per_sample(genotypes: DataFrame) -> DataFrame:
    """Count distinct total, carried and homozygous-alt markers per sample and class set."""
    markers = genotypes.groupBy("sample_name", "class_set", "marker").agg(
        F.bool_or(is_carrier("gt")).alias("carried"),
        F.bool_or(F.col("gt") == HOM_ALT).alias("hom_alt"),
    )
    marker_counts = markers.groupBy("sample_name", "class_set").agg(
        F.count("*").alias("n_markers"),
        F.count_if("carried").alias("n_carried"),
        F.count_if("hom_alt").alias("n_hom_alt"),
        (F.count_if("carried") / F.count("*")).alias("carried_share"),
    )
    rank = F.rank().over(Window.partitionBy("class_set").orderBy(F.desc("n_carried")))
    return marker_counts.withColumn("load_rank", rank.cast("bigint"))
