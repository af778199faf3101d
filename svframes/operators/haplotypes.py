"""Label the haplotypes of each segment and merge them into runs along each chromosome."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from svframes.arrays import to_lists, lists_to_matrix
from svframes.operators.cohort import SampleIndex
from svframes.operators.segments import build_numbered_intervals
from svframes.workspace import lookup_table, materialize, pickle_module_by_value

pickle_module_by_value(__name__)

SEGMENT_KEY = ["chrom", "start_pos", "stop_pos"]
_SINGLETON = 0


def rank_strains_by_sharing(groups: DataFrame, strains: SampleIndex) -> DataFrame:
    """Rank strains by the total length of their shared segments, weighting each segment by group size."""
    length = F.col("stop_pos") - F.col("start_pos")
    members = groups.select(
        length.alias("length"), F.posexplode("sizes").alias("strain_no", "size")
    )
    weighted_length = F.when(
        F.col("size") > 1, F.col("length") * F.col("size")
    ).otherwise(0)
    totals = members.groupBy("strain_no").agg(F.sum(weighted_length).alias("sharing"))
    # The unpartitioned window is safe: two numbers per strain is less data than a single row of `groups`.
    rank = (
        F.row_number()
        .over(Window.orderBy(F.desc("sharing"), "strain_no"))
        .cast("bigint")
    )
    ranked = strains.named(
        totals.withColumn("sharing_rank", rank), "strain_no", "strain"
    )
    return ranked.select("strain_no", "strain", "sharing", "sharing_rank")


@dataclass(frozen=True)
class Haplotypes:
    """Materialized segment groups, where each group of two or more strains is named after its top-ranked strain.

    ``ranks`` is the lookup table from ``rank_strains_by_sharing``; ``rank_of`` holds the ranks indexed by strain_no.
    """

    groups: DataFrame
    ranks: DataFrame
    rank_of: np.ndarray

    @classmethod
    def of(cls, groups: DataFrame, strains: SampleIndex) -> Haplotypes:
        groups = materialize(groups)
        ranks = lookup_table(rank_strains_by_sharing(groups, strains))
        collected_ranks = (
            ranks.select("strain_no", "sharing_rank").toArrow().sort_by("strain_no")
        )
        return cls(groups, ranks, collected_ranks["sharing_rank"].to_numpy())

    def table(self) -> DataFrame:
        """Return one row per segment and strain. Strains without a haplotype are counted as one group."""
        return self._cells().select(
            *SEGMENT_KEY,
            "isotype",
            "haplotype",
            "hap_count",
            "isotype_rank",
            "haplotype_rank",
        )

    def counts(self) -> DataFrame:
        """Return strain counts per segment and haplotype, including one row for strains without a haplotype."""
        is_representative = F.col("haplotype_rank") == F.col("isotype_rank")
        is_first_singleton = F.col("strain_no") + 1 == F.col("first_alone")
        return (
            self._cells()
            .filter(is_representative | is_first_singleton)
            .select(*SEGMENT_KEY, "haplotype", "hap_count")
        )

    def runs(self) -> DataFrame:
        """Return each isotype's contiguous haplotype runs. Runs without a haplotype are dropped after numbering.

        Each segment row includes the previous segment's groups, so only the change points are shuffled.
        """
        schema = "chrom string, start_pos bigint, previous_stop bigint, strain_no int, rank int"
        changes = self.groups.drop("sizes").mapInArrow(
            partial(_find_haplotype_changes, self.rank_of), schema
        )
        runs = build_numbered_intervals(
            materialize(changes),
            ["chrom", "strain_no"],
            {"run_no": F.lit(1)},
            "previous_stop",
        )
        return self._named(runs.filter(F.col("rank") != _SINGLETON)).select(
            "chrom",
            "isotype",
            "run_no",
            "haplotype",
            "start_pos",
            "stop_pos",
            (F.col("stop_pos") - F.col("start_pos")).alias("hap_length"),
            "isotype_rank",
            "haplotype_rank",
        )

    def _cells(self) -> DataFrame:
        segments = self.groups.dropna(subset="stop_pos").select(
            *SEGMENT_KEY, "sizes", "leaders"
        )
        schema = f"{segments.drop('leaders').schema.toDDL()}, ranks array<int>"
        singleton_cols = {
            "n_alone": len(self.rank_of) - F.size(F.array_remove("ranks", _SINGLETON)),
            "first_alone": F.array_position("ranks", _SINGLETON),
        }
        ranked = segments.mapInArrow(
            partial(_with_ranks, self.rank_of), schema
        ).withColumns(singleton_cols)
        exploded = ranked.select("*", F.posexplode("ranks").alias("strain_no", "rank"))
        hap_count = F.when(F.col("rank") == _SINGLETON, F.col("n_alone")).otherwise(
            F.get("sizes", "strain_no")
        )
        return self._named(exploded).withColumn("hap_count", hap_count.cast("bigint"))

    def _named(self, df: DataFrame) -> DataFrame:
        """Look up the isotype name by ``strain_no`` and the haplotype name by ``rank``."""
        isotypes = self.ranks.selectExpr(
            "strain_no", "strain AS isotype", "sharing_rank AS isotype_rank"
        )
        haplotypes = self.ranks.selectExpr(
            "sharing_rank AS rank",
            "strain AS haplotype",
            "sharing_rank AS haplotype_rank",
        )
        return df.join(isotypes, "strain_no").join(haplotypes, "rank", "left")


def _best_group_ranks(leaders: pa.Array, rank_of: np.ndarray) -> np.ndarray:
    """Return the minimum rank in each strain's group per segment, or ``_SINGLETON`` for single-strain groups."""
    n_strains = len(rank_of)
    group_ids = (
        lists_to_matrix(leaders, n_strains)
        + n_strains * np.arange(len(leaders))[:, None]
    ).ravel()
    min_ranks = np.full(len(group_ids), n_strains)
    np.minimum.at(min_ranks, group_ids, np.tile(rank_of, len(leaders)))
    return (
        np.where(
            np.bincount(group_ids)[group_ids] > 1, min_ranks[group_ids], _SINGLETON
        )
        .astype(np.int32)
        .reshape(-1, n_strains)
    )


def _with_ranks(
    rank_of: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.drop_columns("leaders").append_column(
            "ranks", to_lists(_best_group_ranks(batch["leaders"], rank_of))
        )


def _find_haplotype_changes(
    rank_of: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield, for each strain, the positions where a chromosome starts or the haplotype changes."""
    for batch in batches:
        current, previous = (
            _best_group_ranks(batch[name], rank_of) for name in ("leaders", "previous")
        )
        segment_idx, strain_idx = np.nonzero(
            (current != previous) | (batch["segment_no"].to_numpy() == 1)[:, None]
        )
        positions = {
            name: batch[name].take(segment_idx)
            for name in ("chrom", "start_pos", "previous_stop")
        }
        yield pa.record_batch(
            positions
            | {
                "strain_no": strain_idx.astype(np.int32),
                "rank": current[segment_idx, strain_idx],
            }
        )


def build_length_histogram(
    runs: DataFrame, decades: int = 6, bins_per_decade: int = 5
) -> DataFrame:
    """Count runs of length 1 to 10**decades in logarithmic bins; the last bin includes its upper edge."""
    length = F.col("hap_length")
    bin_no = F.least(
        F.floor(bins_per_decade * F.log10(length)), F.lit(decades * bins_per_decade - 1)
    )
    return (
        runs.filter(length.between(1, 10**decades))
        .groupBy(bin_no.cast("int").alias("bin_no"))
        .agg(
            F.count("*").alias("n_runs"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
        )
    )
