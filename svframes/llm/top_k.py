"""Exact top-k search by distributed histogram selection.

Queries and candidates are hash-partitioned into blocks of bounded size, and each task scores a tile: one query block
against one candidate block. Each pass aggregates a histogram of every query's scores and narrows the range containing
its k-th score to one bin. Once that threshold is known, a final pass selects the candidates that meet it. The full
score matrix is recomputed in every pass and never stored or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svframes.llm import ragged
from svframes.workspace import repartition_by_key, materialize, measure

BIN_BITS = 8
COMPONENTS_PER_BLOCK = 1 << 21
SCORES_PER_STEP = 1 << 20

_N_BINS = 1 << BIN_BITS
_MAX_SCORE = 1 << 61


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to floor(scale * x). Return null for a null vector or any null or non-finite component."""
    all_finite = F.forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        all_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id, and
    candidates with the query's own id are excluded. Rows with a null id, vector or component are dropped, and shorter
    vectors are zero-padded. Duplicate rows are treated as separate queries or candidates. If there are fewer than ``k``
    candidates, all are returned; an empty input yields no rows. Raises OverflowError if scores could exceed 61 bits.
    """
    (queries, query_stats), (candidates, candidate_stats) = _index_vectors(
        queries
    ), _index_vectors(candidates)
    score_bound = math.ceil(query_stats["norm"] * candidate_stats["norm"] * (1 + 1e-9))
    if score_bound > _MAX_SCORE:
        raise OverflowError(
            "the vectors are too long for their inner products to be exact in 64 bits"
        )
    dim = max(query_stats["width"], candidate_stats["width"], 1)
    min_blocks = math.isqrt(queries.sparkSession.sparkContext.defaultParallelism) + 1
    grid = [
        max(min_blocks, math.ceil(stats["n"] * dim / components_per_block))
        for stats in (query_stats, candidate_stats)
    ]

    def map_tiles(
        query_state: DataFrame, reduce_scores: Callable[..., dict], schema: str
    ) -> DataFrame:
        def process_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            batches = _score_tile(query_block, candidate_block, dim, score_bound)
            return pa.concat_tables(
                pa.table(reduce_scores(*batch)) for batch in batches
            )

        return (
            _group_into_tiles(query_state, grid, 0)
            .cogroup(_group_into_tiles(candidates, grid, 1))
            .applyInArrow(process_tile, schema)
        )

    # Invariant: a query's k-th score has descending rank `wanted` among its scores in the bins starting at `floor`.
    query_state = queries.withColumns(
        {"floor": F.lit(-score_bound).cast("long"), "wanted": F.lit(k).cast("long")}
    )
    for shift in reversed(range(0, (2 * score_bound).bit_length(), BIN_BITS)):
        histograms = map_tiles(
            query_state,
            partial(_build_score_histograms, shift),
            "row long, bin long, n long",
        )
        query_state = materialize(_narrow_score_bounds(query_state, histograms, shift))

    top_candidates = map_tiles(
        query_state,
        _select_top_candidates,
        "row long, query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    return top_candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _index_vectors(vectors: DataFrame) -> tuple[DataFrame, dict]:
    """Return the valid vectors with a unique ``row`` id, plus their count, maximum dimension and maximum norm."""
    valid = vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    typed = valid.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    indexed = typed.withColumns({"row": F.monotonically_increasing_id(), "norm": norm})
    materialized, stats = measure(
        indexed, n=F.count("*"), width=F.max(F.size("vector")), norm=F.max("norm")
    )
    return materialized.drop("norm"), {
        name: value or 0 for name, value in stats.items()
    }


def _group_into_tiles(df: DataFrame, grid: list[int], axis: int):
    """Hash rows into blocks along ``axis``, replicate them for each block on the other axis, and group by tile."""
    block = F.pmod(F.xxhash64("row"), grid[axis])
    other_block = F.col("other")
    tile = block * grid[1] + other_block if axis == 0 else other_block * grid[1] + block
    replicated = df.withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(grid[1 - axis] - 1)))
    )
    return repartition_by_key(
        replicated.select(*df.columns, tile.alias("tile")),
        "tile",
        tasks=math.prod(grid),
    ).groupBy("tile")


def _score_tile(
    queries: pa.Table, candidates: pa.Table, dim: int, score_bound: int
) -> Iterator[tuple]:
    """Yield (query batch, sorted candidate ids, scores). Self-matches are masked with a score below the valid range."""
    # Below 2**53 every partial sum is exact in float64, and floating-point matrix multiplication is much faster.
    dtype = np.float64 if score_bound < 1 << 53 else np.int64
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    candidate_matrix = _to_padded_matrix(candidates, dim, dtype).T
    batch_size = max(SCORES_PER_STEP // max(len(ids), _N_BINS), 1)
    for start in range(0, max(len(queries), 1), batch_size):
        batch = queries.slice(start, batch_size)
        scores = (_to_padded_matrix(batch, dim, dtype) @ candidate_matrix).astype(
            np.int64
        )
        scores[batch["vec_id"].to_numpy()[:, None] == ids] = -score_bound - 1
        yield batch, ids, scores


def _to_padded_matrix(table: pa.Table, dim: int, dtype: type) -> np.ndarray:
    values, offsets = ragged.unnest(table["vector"].combine_chunks())
    matrix = np.zeros((len(table), dim), dtype)
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values.to_numpy()
    return matrix


def _build_score_histograms(
    shift: int, queries: pa.Table, _ids: np.ndarray, scores: np.ndarray
) -> dict:
    """Count each query's scores per bin, keeping only the highest bins needed to cover ``wanted`` scores in this tile."""
    bins = (scores - queries["floor"].to_numpy()[:, None]) >> shift
    flat_bins = (bins + _N_BINS * np.arange(len(queries))[:, None])[
        (bins >= 0) & (bins < _N_BINS)
    ]
    counts = np.bincount(flat_bins, minlength=_N_BINS * len(queries)).reshape(
        -1, _N_BINS
    )
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero(
        (counts > 0) & (counts_above < queries["wanted"].to_numpy()[:, None])
    )
    return {
        "row": queries["row"].to_numpy()[query_idx],
        "bin": bin_idx,
        "n": counts[query_idx, bin_idx],
    }


def _narrow_score_bounds(
    query_state: DataFrame, histograms: DataFrame, shift: int
) -> DataFrame:
    """Raise each query's ``floor`` to the bin of its k-th score and subtract the count in higher bins from ``wanted``."""
    bin_window = Window.partitionBy("row").orderBy(F.desc("bin"))
    threshold_bins = (
        histograms.groupBy("row", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("above", F.sum("n").over(bin_window) - F.col("n"))
        .join(query_state.select("row", "wanted"), "row")
        .filter(F.col("above") < F.col("wanted"))
        .groupBy("row")
        .agg(F.min("bin").alias("bin"), F.max("above").alias("above"))
    )
    updates = {
        "floor": F.col("floor") + F.shiftleft("bin", shift),
        "wanted": F.col("wanted") - F.col("above"),
    }
    return (
        query_state.join(threshold_bins, "row")
        .withColumns(updates)
        .drop("bin", "above")
    )


def _select_top_candidates(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> dict:
    """Select the candidates above each query's k-th score, plus up to ``wanted`` ties in ascending id order."""
    kth_score, max_ties = (
        queries[name].to_numpy()[:, None] for name in ("floor", "wanted")
    )
    is_tied = scores == kth_score
    query_idx, candidate_idx = np.nonzero(
        (scores > kth_score) | is_tied & (is_tied.cumsum(axis=1) <= max_ties)
    )
    row_ids, query_ids = (
        queries[name].to_numpy()[query_idx] for name in ("row", "vec_id")
    )
    return {
        "row": row_ids,
        "query_id": query_ids,
        "vec_id": ids[candidate_idx],
        "score": scores[query_idx, candidate_idx],
    }
