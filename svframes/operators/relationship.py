"""Sample-by-sample matrices aggregated over sites.

Samples are split into blocks, and each pair of blocks in the upper triangle forms a tile. Tasks compute
partial sums per tile by matrix multiplication, and Spark aggregates them. Sites are never exploded
into sample pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svframes.arrays import is_run_start, to_lists, lists_to_matrix
from svframes.functions.markers import explode_matrix_names
from svframes.operators.cohort import Cohort
from svframes.workspace import (
    repartition_by_key,
    pickle_module_by_value,
    get_shuffle_partitions,
)

pickle_module_by_value(__name__)

SAMPLES_PER_BLOCK = 1024

# Maps a batch of sites with ``left`` and ``right`` blocks to sums of shape (n_metrics, n_left, n_right).
BatchAggregator = Callable[[pa.RecordBatch], np.ndarray]

_TILE_KEY = ["first_i", "first_j"]


def _partition_by_tile(sites: DataFrame, n: int) -> DataFrame:
    """Slice each site's cells into one row per tile, keeping a tile's rows contiguous within each partition."""
    block_size = SAMPLES_PER_BLOCK
    if n <= block_size:
        return sites.withColumns(
            dict.fromkeys(_TILE_KEY, F.lit(0))
            | dict.fromkeys(["left", "right"], F.col("cells"))
        )
    tiles = (
        sites.withColumn(
            "first_i", F.explode(F.sequence(F.lit(0), F.lit(n - 1), F.lit(block_size)))
        )
        .withColumn(
            "first_j", F.explode(F.sequence("first_i", F.lit(n - 1), F.lit(block_size)))
        )
        .withColumns(
            {
                side: F.slice("cells", F.col(offset_col) + 1, block_size)
                for side, offset_col in zip(["left", "right"], _TILE_KEY)
            }
        )
    )
    n_shards = math.ceil(
        get_shuffle_partitions(sites) / math.comb(math.ceil(n / block_size) + 1, 2)
    )
    sharded = tiles.drop("cells").withColumn(
        "shard", F.pmod(F.hash("left", "right"), n_shards)
    )
    return repartition_by_key(
        sharded, *_TILE_KEY, "shard", tasks=get_shuffle_partitions(sites)
    ).sortWithinPartitions(*_TILE_KEY)


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in batches:
        tile_keys = np.stack([batch[name].to_numpy() for name in _TILE_KEY])
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(tile_keys)), len(batch)]
        ):
            yield tile_keys[:, start].tolist(), batch[start:end]


def _aggregate_sample_pairs(
    sites: DataFrame,
    n: int,
    aggregator: BatchAggregator,
    names: Sequence[str],
    pool: bool = False,
) -> DataFrame:
    """Sum the ``aggregator`` output per ``class_set`` and sample pair i <= j. ``pool`` adds a set covering all sites."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (first_i, first_j), tile_batches in groupby(
            _split_batches_by_tile(batches), key=lambda item: item[0]
        ):
            totals = {}
            for _, batch in tile_batches:
                for set_name in batch["class_set"].unique().to_pylist():
                    totals[set_name] = totals.get(set_name, 0) + aggregator(
                        batch.filter(pc.equal(batch["class_set"], set_name))
                    )
            for set_name, sums in totals.items():
                i = np.arange(first_i, first_i + sums.shape[1], dtype=np.int32)
                keys = {
                    "class_set": pa.repeat(set_name, len(i)),
                    "i": i,
                    "first_j": np.full_like(i, first_j),
                }
                yield pa.record_batch(keys | dict(zip(names, map(to_lists, sums))))

    schema = ", ".join(
        [
            "class_set string, i int, first_j int",
            *(f"{name} array<double>" for name in names),
        ]
    )
    partial_sums = (
        _partition_by_tile(sites, n)
        .drop("cells")
        .mapInArrow(aggregate_partition, schema)
    )
    if pool:
        partial_sums = partial_sums.withColumn("class_set", explode_matrix_names())
    # Shuffle the partial sums as arrays, and explode them into pairs only for the final aggregation.
    partition_keys = ["class_set", "i", "first_j"]
    return (
        partial_sums.repartition(*partition_keys)
        .select(
            *partition_keys, F.posexplode(F.arrays_zip(*names)).alias("place", "sums")
        )
        .groupBy(*partition_keys, (F.col("first_j") + F.col("place")).alias("j"))
        .agg(*(F.sum(f"sums.{name}").alias(name) for name in names))
        .filter(F.col("i") <= F.col("j"))
    )


def _named(pairs: DataFrame, cohort: Cohort) -> DataFrame:
    return pairs.withColumns(
        {"sample_i": cohort.name_of("i"), "sample_j": cohort.name_of("j")}
    )


def _aggregate_off_diagonal_pairs(
    sites: DataFrame, cohort: Cohort, aggregator: BatchAggregator, names: Sequence[str]
) -> DataFrame:
    """Sum over all sites for each pair of distinct samples, with ``sample_i`` < ``sample_j``."""
    sums = _aggregate_sample_pairs(
        sites.select(F.lit("").alias("class_set"), "cells"),
        len(cohort),
        aggregator,
        names,
    )
    return _named(sums.filter(F.col("i") < F.col("j")), cohort).select(
        "sample_i", "sample_j", *names
    )


def _encode_blocks(sites: pa.RecordBatch) -> list[np.ndarray]:
    """Dictionary-encode both blocks as integer matrices with shared codes, using -1 for null."""
    left = sites["left"].flatten()
    right = sites["right"].flatten()
    codes = (
        pa.concat_arrays([left, right])
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    return [block.reshape(len(sites), -1) for block in np.split(codes, [len(left)])]


def compute_indexed_kinship(
    sites: DataFrame, n: int, hom_ref: int = 0, pool: bool = False
) -> DataFrame:
    """Compute ``kinship`` and ``n_markers`` per ``class_set`` for all index pairs (i, j) of ``n`` samples."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        mean = batch["mean"].to_numpy()
        left, right = (
            lists_to_matrix(batch[side], len(batch[side][0])) - mean[:, None]
            for side in ("left", "right")
        )
        p = (mean - hom_ref) / 2
        product = np.nan_to_num(left).T @ np.nan_to_num(right)
        return np.stack(
            np.broadcast_arrays(
                product, 2 * (p * (1 - p)).sum(), ((p > 0) & (p < 1)).sum()
            )
        )

    dosage_sum = F.aggregate(
        "cells", F.lit(0.0), lambda acc, dosage: acc + F.coalesce(dosage, F.lit(0))
    )
    mean = F.coalesce(
        F.try_divide(dosage_sum, F.size(F.array_compact("cells"))), F.lit(hom_ref)
    )
    metric_names = ["product", "scale", "n_markers"]
    sums = _aggregate_sample_pairs(
        sites.select("class_set", "cells", mean.alias("mean")),
        n,
        aggregate_batch,
        metric_names,
        pool,
    )
    symmetric_pairs = F.array_distinct(
        F.array(
            F.struct("i", "j"), F.struct(F.col("j").alias("i"), F.col("i").alias("j"))
        )
    )
    kinship_col = (F.col("product") / F.col("scale")).alias("kinship")
    return sums.filter("n_markers > 0").select(
        "class_set",
        F.inline(symmetric_pairs),
        kinship_col,
        F.col("n_markers").cast("long"),
    )


def kinship(
    sites: DataFrame, cohort: Cohort, hom_ref: int = 0, by_class: bool = False
) -> DataFrame:
    """Compute the additive relationship matrix (VanRaden 2008) as sample_i, sample_j, kinship and n_markers.

    ``cells`` holds dosages offset by ``hom_ref``; nulls are imputed with the site mean. Monomorphic
    sites are excluded. ``by_class`` returns one matrix per ``class_set`` plus a pooled matrix.
    """
    classified_sites, group_cols = (
        (sites, ["class_set"])
        if by_class
        else (sites.withColumn("class_set", F.lit("")), [])
    )
    pairs = _named(
        compute_indexed_kinship(classified_sites, len(cohort), hom_ref, pool=by_class),
        cohort,
    )
    return pairs.select(*group_cols, "sample_i", "sample_j", "kinship", "n_markers")


def discordance(sites: DataFrame, cohort: Cohort) -> DataFrame:
    """For each sample pair, count the sites (out of ``n_sites``) where both ``cells`` are non-null and where they differ."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        left, right = _encode_blocks(batch)
        n_compared = (left >= 0).T.astype(np.float64) @ (right >= 0)
        n_discordant = n_compared.copy()
        # Each iteration processes one genotype per site, so rare genotypes add work only at sites that have them.
        while (remaining := (left >= 0).any(axis=1)).any():
            left, right = left[remaining], right[remaining]
            genotype = left.max(axis=1, keepdims=True)
            n_discordant -= (left == genotype).T.astype(np.float64) @ (
                right == genotype
            )
            left = np.where(left == genotype, -1, left)
        return np.stack(np.broadcast_arrays(n_compared, n_discordant, len(batch)))

    metric_names = ["n_compared", "discordance", "n_sites"]
    sums = _aggregate_off_diagonal_pairs(
        sites, cohort, aggregate_batch, metric_names
    ).filter(F.col("n_compared") > 0)
    return sums.withColumns({name: F.col(name).cast("bigint") for name in metric_names})


def jaccard(slots: DataFrame, cohort: Cohort) -> DataFrame:
    """Compute Jaccard similarity per sample pair: slots with equal ``cells`` divided by slots where either is non-null."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        left, right = _encode_blocks(batch)
        n_equal = np.stack(
            [(sample_codes[:, None] == right).sum(axis=0) for sample_codes in left.T]
        )
        n_both_null = (left < 0).T.astype(np.float64) @ (right < 0)
        return np.stack([n_equal - n_both_null, len(batch) - n_both_null])

    sums = _aggregate_off_diagonal_pairs(
        slots, cohort, aggregate_batch, ["n_equal", "n_either"]
    )
    return sums.select(
        "sample_i", "sample_j", (F.col("n_equal") / F.col("n_either")).alias("jaccard")
    )


def build_kinship_rows(pairs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Collect each sample's kinship values into a ``cells`` array ordered by sample name."""
    matrix_row = F.sort_array(F.collect_list(F.struct("sample_j", "kinship"))).kinship
    return (
        pairs.groupBy(*group_cols, "sample_i")
        .agg(matrix_row.alias("cells"))
        .withColumnRenamed("sample_i", "sample_name")
    )
