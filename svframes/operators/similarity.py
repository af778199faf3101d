"""Find near-duplicate contigs with MinHash LSH and verify the candidates against their full k-mer sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svframes.arrays import to_lists
from svframes.operators.joins import skew_join
from svframes.workspace import (
    repartition_by_key,
    materialize,
    measure,
    pickle_module_by_value,
)

pickle_module_by_value(__name__)

KMER_SIZE = 21
MIN_JACCARD = 0.8

# With 32 bands of 8 hashes, 99.7% of pairs with a Jaccard index of 0.8 become candidates, versus 0.2% at 0.3.
NUM_BANDS = 32
HASHES_PER_BAND = 8

_CONTIGS_PER_TASK = 10_000
_CONTIGS_PER_BATCH = 128


def kmers(sequence: Column | str, k: int) -> Column:
    """Return the distinct substrings of length ``k``."""
    return F.array_distinct(
        F.regexp_extract_all(sequence, F.lit(f"(?s)(?=(.{{{k}}}))"), 1)
    )


def find_similar_pairs(sites: DataFrame, min_jaccard: float = MIN_JACCARD) -> DataFrame:
    """Find pairs of (line_no, contig) rows whose k-mer sets have a Jaccard index of at least ``min_jaccard``.

    Identical contigs are deduplicated before the search and joined back to their original rows in the result.
    """
    with_digest = sites.filter(F.length("contig") >= KMER_SIZE).withColumn(
        "digest", F.unhex(F.sha2("contig", 256))
    )
    sites, metrics = measure(with_digest, contigs=F.count("*"))
    n_tasks = metrics["contigs"] // _CONTIGS_PER_TASK
    deduplicated = repartition_by_key(
        sites.groupBy("digest", "contig").agg(F.min("line_no").alias("text")),
        "text",
        tasks=n_tasks,
    )
    contigs = materialize(
        deduplicated.mapInArrow(
            _with_band_keys, f"{deduplicated.schema.toDDL()}, keys array<bigint>"
        )
    )

    similar_pairs = materialize(
        _compute_jaccard(_find_candidate_pairs(contigs), contigs, n_tasks)
    ).filter(F.col("jaccard") >= min_jaccard)
    pairs = similar_pairs.union(contigs.select("digest", "digest", F.lit(1.0)))
    for side in "ab":
        line_numbers = sites.select(
            F.col("digest").alias(f"digest_{side}"), F.col("line_no").alias(side)
        )
        pairs = skew_join(pairs, line_numbers, [f"digest_{side}"])
    unique_pairs = pairs.filter(
        (F.col("digest_a") != F.col("digest_b")) | (F.col("a") < F.col("b"))
    )
    return unique_pairs.select(
        F.least("a", "b").alias("line_a"),
        F.greatest("a", "b").alias("line_b"),
        "jaccard",
    )


def _find_candidate_pairs(contigs: DataFrame) -> DataFrame:
    """Return the contig pairs that share at least one LSH band key."""
    left, right = (
        contigs.select(
            F.col("text").alias(f"text_{side}"), F.explode("keys").alias("key")
        )
        for side in "ab"
    )
    return (
        skew_join(left, right, ["key"])
        .filter(F.col("text_a") < F.col("text_b"))
        .drop("key")
        .distinct()
    )


def _compute_jaccard(pairs: DataFrame, contigs: DataFrame, n_tasks: int) -> DataFrame:
    """Return each pair's digests and exact Jaccard index, computing each contig's k-mer set only once."""
    pairs = materialize(pairs)
    candidates = contigs.join(
        pairs.select(F.explode(F.array("text_a", "text_b")).alias("text")),
        "text",
        "left_semi",
    )
    kmer_sets = materialize(
        repartition_by_key(candidates, "digest", tasks=n_tasks).select(
            "text", "digest", kmers("contig", KMER_SIZE)
        )
    )
    for side in "ab":
        pairs = pairs.join(
            kmer_sets.toDF(f"text_{side}", f"digest_{side}", side), f"text_{side}"
        )
    n_shared = F.size(F.array_intersect("a", "b"))
    return pairs.select(
        "digest_a",
        "digest_b",
        (n_shared / (F.size("a") + F.size("b") - n_shared)).alias("jaccard"),
    )


def _with_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add one key per band of each contig's MinHash signature. Contigs are concatenated to vectorize hashing."""
    rng = np.random.default_rng(0)
    shapes = (KMER_SIZE, NUM_BANDS * HASHES_PER_BAND, (NUM_BANDS, HASHES_PER_BAND))
    char_weights, multipliers, band_weights = (
        rng.integers(0, 2**64, shape, dtype=np.uint64) | 1 for shape in shapes
    )
    for batch in batches:
        for chunk in pa.table(batch).to_batches(_CONTIGS_PER_BATCH):
            code_points = np.frombuffer(
                "".join(chunk["contig"].to_pylist()).encode("utf-32-le"),
                dtype=np.uint32,
            )
            contig_idx = np.repeat(
                np.arange(len(chunk)), pc.utf8_length(chunk["contig"]).to_numpy()
            )
            within_contig = contig_idx[: 1 - KMER_SIZE] == contig_idx[KMER_SIZE - 1 :]
            hashes = (
                sliding_window_view(code_points.astype(np.uint64), KMER_SIZE)
                @ char_weights
            )[within_contig]
            hashes ^= hashes >> 32
            offsets = np.searchsorted(
                contig_idx[KMER_SIZE - 1 :][within_contig], np.arange(len(chunk))
            )
            signatures = np.column_stack(
                [
                    np.minimum.reduceat(hashes * multiplier, offsets)
                    for multiplier in multipliers
                ]
            )
            band_keys = (
                signatures.reshape(-1, NUM_BANDS, HASHES_PER_BAND) * band_weights
            ).sum(axis=2)
            yield chunk.append_column("keys", to_lists(band_keys.view(np.int64)))
