"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and bit-sliced comparison.

Fingerprints are deduplicated before comparison. Two fingerprints within Hamming distance ``radius`` differ in at most
that many bit blocks, so they share a bucket keyed by the other blocks (Manku et al., 2007). Oversized buckets are split
recursively on their remaining bits, which bounds the bucket size without missing any pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svframes.arrays import is_run_start, min_component_labels
from svframes.llm import ragged
from svframes.llm.batches import map_rows
from svframes.llm.bit_planes import BITS, find_close_pairs
from svframes.llm.columns import document_key, filter_documents_by_key, clean_text
from svframes.operators.components import connected_components
from svframes.operators.joins import LookupTable
from svframes.workspace import materialize, measure

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
BUCKET_SIZE = 4096


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Group rows into connected components, linking fingerprints within Hamming distance ``radius``.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the full text's word shingles. A text
    shorter than ``shingle_words`` is a single shingle. Null, empty and blank texts have fingerprint zero and are linked
    like any other.

    Returns each row's ``doc_id``, ``document_key`` and ``fingerprint``, plus its group's minimum fingerprint as
    ``group`` and minimum id as ``component_id`` (null only if all ids in the group are null). Ids do not affect
    grouping, duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    keyed = docs.select("doc_id", "text", document_key().alias("document_key"))
    kernel = partial(_compute_fingerprints, shingle_words=shingle_words)
    hashed = materialize(
        map_rows(
            keyed,
            ["doc_id", "document_key"],
            clean_text(),
            kernel,
            "fingerprint long",
            1 << 20,
        )
    )
    counts = hashed.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    fingerprints = materialize(counts)

    edges = link_fingerprints(fingerprints, radius, bucket_size)
    nodes = fingerprints.join(
        connected_components(edges).toDF("fingerprint", "group"), "fingerprint", "left"
    )
    group = F.coalesce("group", "fingerprint")
    duplicates = materialize(
        nodes.filter(F.col("group").isNotNull() | (F.col("copies") > 1)).withColumn(
            "group", group
        )
    )
    min_ids = LookupTable(
        duplicates.groupBy("group").agg(F.min("first_id").alias("component_id"))
    )
    labels = LookupTable(
        min_ids.join_to(duplicates, ["group"]).select(
            "fingerprint", "group", "component_id"
        )
    )
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    return labels.join_to(hashed, ["fingerprint"], "left").select(
        *hashed.columns, group.alias("group"), component_id
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep exactly one row with the smallest id per ``find_near_duplicates`` group, with all columns unchanged."""
    members = find_near_duplicates(docs, **options)
    keys = materialize(members.groupBy("group", "doc_id", "document_key").count())
    first_key = F.min_by(
        "document_key", F.struct(F.isnull("doc_id"), "doc_id", "document_key")
    )
    duplicate_groups = (
        keys.groupBy("group")
        .agg(first_key.alias("keeper"), F.sum("count").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    flagged = (
        LookupTable(duplicate_groups)
        .join_to(keys, ["group"])
        .withColumn("stays", F.col("document_key") == F.col("keeper"))
    )
    duplicate_keys, metrics = measure(
        flagged.filter(~F.col("stays") | (F.col("count") > 1)),
        repeated_keepers=F.count_if("stays"),
    )

    unique_docs = filter_documents_by_key(docs, duplicate_keys, "anti")
    if not metrics["repeated_keepers"]:
        return unique_docs
    tied_docs = filter_documents_by_key(docs, duplicate_keys.filter("stays"), "semi")
    keyed = tied_docs.select(document_key().alias("key"), F.struct("*").alias("doc"))
    return unique_docs.union(
        keyed.groupBy("key")
        .agg(F.min_by("doc", F.to_json("doc")).alias("doc"))
        .select("doc.*")
    )


def link_fingerprints(
    distinct_df: DataFrame, radius: int = RADIUS, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (src, dst) between distinct fingerprints, at most one per bucket member.

    The edges yield the same connected components as the full set of pairs within ``radius``.
    """

    def build_edges(rows: np.ndarray) -> pa.RecordBatch:
        fingerprints = rows[2].copy()
        is_bucket_start = is_run_start(rows[:2])
        ends = np.append(np.flatnonzero(is_bucket_start)[1:], len(is_bucket_start))[
            np.cumsum(is_bucket_start) - 1
        ]
        roots = np.arange(len(fingerprints))
        for left, right in find_close_pairs(fingerprints, ends, radius):
            roots = min_component_labels(len(roots), roots[left], roots[right])[roots]
        non_root = roots != np.arange(len(roots))
        return pa.record_batch(
            {"src": fingerprints[roots[non_root]], "dst": fingerprints[non_root]}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.hstack(
                [buffered, np.stack([column.to_numpy() for column in batch.columns])]
            )
            complete, buffered = np.hsplit(
                rows, np.flatnonzero(is_run_start(rows[:2]))[-1:]
            )
            if complete.size:
                yield build_edges(complete)
        if buffered.size:
            yield build_edges(buffered)

    buckets = _assign_buckets(distinct_df.select("fingerprint"), radius, bucket_size)
    sort_cols = ["mask", "key", "fingerprint"]
    partitioned = (
        buckets.select(*sort_cols)
        .repartition("mask", "key")
        .sortWithinPartitions(*sort_cols)
    )
    return partitioned.mapInArrow(process_partition, "src long, dst long").distinct()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words, offsets = ragged.unnest(ragged.split_words(texts.cast(pa.binary())))
    sizes = np.clip(np.diff(offsets), 1, shingle_words)
    counts = np.diff(offsets) - sizes + 1
    shingles = ragged.take_ranges(
        words, ragged.expand_ranges(offsets[:-1], counts), np.repeat(sizes, counts)
    )
    joined = pc.binary_join(shingles, b" ").to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, joined, repeat(SEED)), np.uint64, len(joined)
    ).view(np.int64)
    fingerprints = np.zeros(len(texts), np.int64)
    shingle_offsets = ragged.lengths_to_offsets(counts)
    for bit in range(BITS):
        fingerprints |= (
            2 * ragged.sums(hashes >> bit & 1, shingle_offsets) > counts
        ).astype(np.int64) << bit
    return [fingerprints]


def _refine_mask(mask: int, radius: int, n_key_blocks: int) -> list[int]:
    """Split the unmasked bits into ``radius + n_key_blocks`` blocks and return every mask that adds ``n_key_blocks``.

    A pair within ``radius`` that agrees on ``mask`` also agrees on at least one of the returned masks.
    """
    free_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
    n_blocks = radius + n_key_blocks
    blocks = [
        sum(1 << bit for bit in free_bits[block::n_blocks]) for block in range(n_blocks)
    ]
    return sorted(
        {mask | sum(key_blocks) for key_blocks in combinations(blocks, n_key_blocks)}
    )


def _signed_long_literal(mask: int) -> Column:
    return F.lit(mask - (mask >> (BITS - 1) << BITS)).cast("long")


def _assign_buckets(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Assign fingerprints to (mask, key) buckets of at most ``bucket_size`` so every close pair shares a bucket."""
    if bucket_size < 1 << radius:
        raise ValueError("bucket_size must be at least 2 ** radius")
    completed, masks, n_key_blocks = [], [0], 2
    pending = fingerprints.withColumn("mask", _signed_long_literal(0))
    while masks:
        refined_masks = [
            F.array(
                *map(_signed_long_literal, _refine_mask(mask, radius, n_key_blocks))
            )
            for mask in masks
        ]
        mask_lookup = F.map_from_arrays(
            F.array(*map(_signed_long_literal, masks)), F.array(*refined_masks)
        )
        bucketed = pending.select(
            "fingerprint", F.explode(mask_lookup[F.col("mask")]).alias("mask")
        )
        bucketed = bucketed.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        if completed:
            bucketed = materialize(bucketed.distinct())
        sizes = bucketed.groupBy("mask", "key").count()
        oversized, metrics = measure(
            sizes.filter(F.col("count") > bucket_size).drop("count"),
            masks=F.collect_set("mask"),
        )
        masks, n_key_blocks = [mask % (1 << BITS) for mask in metrics["masks"]], 1
        if masks:
            oversized_lookup = LookupTable(oversized)
            pending, bucketed = [
                oversized_lookup.join_to(bucketed, ["mask", "key"], how)
                for how in ("semi", "anti")
            ]
        completed.append(bucketed)
    return reduce(DataFrame.unionByName, completed)
