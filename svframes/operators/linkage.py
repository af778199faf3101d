"""Linkage disequilibrium (LD) between nearby sites, and LD pruning."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svframes.functions.text import floor_div
from svframes.operators.cohort import Cohort
from svframes.operators.dosages import site_id
from svframes.operators.joins import skew_join
from svframes.operators.ordering import group_by_selective_keys
from svframes.operators.sample_merge import SITE_KEY
from svframes.workspace import materialize, measure, pickle_module_by_value

pickle_module_by_value(__name__)

WINDOW = 100_000
MAX_R2 = 0.5
MIN_AF = 0.05
CONFLICTS_PER_TASK = 1_000_000
_UNROLLED_WORDS = 4

# Sample bitsets that encode a site's dosages, mapped to the minimum dosage that sets a sample's bit.
_BIT_PLANES = {"called": 0, "carrier": 1, "double": 2}


def pack_sites(dosages: DataFrame, cohort: Cohort) -> DataFrame:
    """Materialize one row per site with ``af``, a ``varies`` flag, and dosages packed into three bitsets.

    Each bitset is an array of 64-bit words with one bit per sample.
    """
    sample_mask = F.expr("shiftleft(1L, sample_no % 64)")
    planes = [
        F.bit_or(F.when(F.col("dosage") >= min_dosage, sample_mask)).alias(name)
        for name, min_dosage in _BIT_PLANES.items()
    ]
    # A site has at most one row per sample, so both aggregations can share one shuffle on the site key.
    words = (
        cohort.numbered(dosages)
        .repartition(*SITE_KEY)
        .groupBy(*SITE_KEY, F.shiftright("sample_no", 6).alias("word_no"))
        .agg(
            F.min("first_call_id").alias("first_call_id"),
            F.struct(*planes).alias("word"),
        )
    )
    words_by_site = group_by_selective_keys(words, SITE_KEY).agg(
        site_id(),
        F.map_from_entries(F.collect_list(F.struct("word_no", "word"))).alias("words"),
    )

    def build_bitset(name: str) -> Column:
        return F.expr(
            f"transform(sequence(0, {_n_words(cohort) - 1}), number -> coalesce(words[number].{name}, 0L))"
        )

    # A site varies unless its dosages are all 0, all 2 or all 1.
    n_called, n_carriers, n_hom_alt = (
        _count_shared_samples(name, name, cohort) for name in _BIT_PLANES
    )
    site_stats = {
        "af": F.try_divide(n_carriers + n_hom_alt, 2 * n_called),
        "varies": (n_carriers > 0)
        & (n_hom_alt < n_called)
        & ((n_carriers < n_called) | (n_hom_alt > 0)),
    }
    packed = words_by_site.select(
        "site_id",
        "chrom",
        "pos",
        *(build_bitset(name).alias(name) for name in _BIT_PLANES),
    )
    return materialize(packed.withColumns(site_stats))


def unpack_dosages(cohort: Cohort) -> Column:
    """Unpack a site's bitsets into an array of per-sample dosages, with null for uncalled samples."""
    called, carrier, hom_alt = (
        f"bit_get({name}[int(place div 64)], place % 64)" for name in _BIT_PLANES
    )
    dosage = f"if({called} = 1, {carrier} + {hom_alt}, null)"
    return F.expr(f"transform(array_repeat(0, {len(cohort)}), (_, place) -> {dosage})")


def _n_words(cohort: Cohort) -> int:
    return max(len(cohort) - 1, 0) // 64 + 1


def _count_shared_samples(left_col: str, right_col: str, cohort: Cohort) -> Column:
    """Count the samples present in both bitsets. Short sums are unrolled to allow Spark code generation."""
    if _n_words(cohort) > _UNROLLED_WORDS:
        return F.expr(
            f"aggregate(zip_with({left_col}, {right_col}, (a, b) -> a & b), 0L, (n, both) -> n + bit_count(both))"
        )
    counts = (
        f"bit_count({left_col}[{word_idx}] & {right_col}[{word_idx}])"
        for word_idx in range(_n_words(cohort))
    )
    return F.expr(f"bigint({' + '.join(counts)})")


def _nearby_pairs(sites: DataFrame, window: int) -> DataFrame:
    """Return each pair of sites within ``window`` bases once, prefixing the later site's columns with ``later_``."""
    earlier = sites.select(
        "chrom", "site_id", "pos", *_BIT_PLANES, floor_div("pos", window).alias("bin")
    )
    rename_map = {"site_id": "later_id"} | {
        name: f"later_{name}" for name in ("pos", *_BIT_PLANES)
    }
    later = earlier.withColumnsRenamed(rename_map).withColumn(
        "bin", F.explode(F.array("bin", F.col("bin") - 1))
    )
    distance = F.col("later_pos") - F.col("pos")
    in_window = distance.between(1, window) | (
        (distance == 0) & (F.col("site_id") < F.col("later_id"))
    )
    return skew_join(earlier, later, ["bin", "chrom"]).filter(in_window)


def compute_pairwise_ld(
    sites: DataFrame, cohort: Cohort, window: int = WINDOW
) -> DataFrame:
    """Compute dosage r2 for pairs of packed sites within ``window`` bases, using samples called at both.

    ``site_id`` and ``pos`` refer to the earlier site, ``later_id`` and ``later_pos`` to the later one.
    Moments are scaled by ``n_samples`` squared to keep them integral and avoid rounding error.
    """

    def count_shared(earlier_plane: str, later_plane: str) -> Column:
        return _count_shared_samples(earlier_plane, f"later_{later_plane}", cohort)

    # A dosage is carrier + double, and its square is carrier + 3 * double.
    sums = {
        "n_samples": count_shared("called", "called"),
        "x": count_shared("carrier", "called") + count_shared("double", "called"),
        "y": count_shared("called", "carrier") + count_shared("called", "double"),
        "xx": count_shared("carrier", "called") + 3 * count_shared("double", "called"),
        "yy": count_shared("called", "carrier") + 3 * count_shared("called", "double"),
        "xy": sum(
            count_shared(left, right)
            for left in ("carrier", "double")
            for right in ("carrier", "double")
        ),
    }
    moments = {
        "covariance": F.expr("double(n_samples * xy - x * y)"),
        "variance": F.expr("double(n_samples * xx - x * x)"),
        "later_variance": F.expr("double(n_samples * yy - y * y)"),
    }
    variance_product = F.col("variance") * F.col("later_variance")
    return (
        _nearby_pairs(sites.filter("varies"), window)
        .withColumns(sums)
        .withColumns(moments)
        .filter(variance_product > 0)
        .withColumn("r2", F.col("covariance") * F.col("covariance") / variance_product)
        .select(
            "chrom",
            "site_id",
            "pos",
            "later_id",
            "later_pos",
            "n_samples",
            "r2",
            *moments,
        )
    )


def prune_sites(
    sites: DataFrame,
    cohort: Cohort,
    max_r2: float = MAX_R2,
    min_af: float = MIN_AF,
    window: int = WINDOW,
) -> DataFrame:
    """Mark each common site as kept unless it is in LD with an earlier kept site; the earliest such site is its tag."""
    common_sites = sites.filter(F.col("af").between(min_af, 1 - min_af))
    conflicts = compute_pairwise_ld(common_sites, cohort, window).filter(
        F.col("r2") > max_r2
    )
    tags = tag_sites(conflicts).withColumnRenamed("later_id", "site_id")
    return common_sites.join(tags, "site_id", "left").select(
        "site_id",
        "chrom",
        "pos",
        F.col("tag").isNull().alias("kept"),
        F.coalesce("tag", "site_id").alias("tag_site_id"),
    )


def tag_sites(
    conflicts: DataFrame, conflicts_per_task: int = CONFLICTS_PER_TASK
) -> DataFrame:
    """Prune greedily in position order and return each dropped site (``later_id``) with its kept ``tag`` site.

    Pruning is sequential only along chains of conflicts, so tasks scan genomic ranges in parallel.
    Sites that depend on another partition are deferred, and the next pass processes only those.
    """
    sort_cols = ["chrom", "later_pos", "later_id"]
    conflicts, metrics = measure(
        conflicts.select(*sort_cols, "pos", "site_id"), conflicts=F.count("*")
    )
    pending = conflicts
    dropped = conflicts.select(F.col("later_id").alias("site_id")).limit(0)
    while metrics["conflicts"]:
        unresolved_sites = pending.select(
            F.col("later_id").alias("site_id"), F.lit(True).alias("waits")
        ).distinct()
        n_partitions = metrics["conflicts"] // conflicts_per_task + 1
        # An earlier site with no pending conflicts of its own is kept, so the later site can be dropped without a scan.
        conflicting_ids = F.when(
            F.every(F.col("waits").isNotNull()), F.collect_list("site_id")
        )
        sites = (
            pending.join(unresolved_sites, "site_id", "left")
            .groupBy(*sort_cols)
            .agg(conflicting_ids.alias("rivals"))
        )
        sorted_sites = sites.repartitionByRange(
            n_partitions, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        newly_dropped = materialize(
            sorted_sites.select("later_id", "rivals").mapInArrow(
                _greedy_prune_batches, "site_id bigint"
            )
        )
        dropped = dropped.unionByName(newly_dropped)
        if n_partitions == 1:
            break
        remaining = pending.join(newly_dropped, "site_id", "left_anti").join(
            newly_dropped.toDF("later_id"), "later_id", "left_anti"
        )
        pending, metrics = measure(remaining, conflicts=F.count("*"))
    tag_candidates = conflicts.join(dropped, "site_id", "left_anti")
    return tag_candidates.groupBy("later_id").agg(
        F.min(F.struct("pos", "site_id")).site_id.alias("tag")
    )


def _greedy_prune_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the sites in a sorted partition that are known to conflict with a kept site.

    ``rivals`` lists the earlier conflicting sites, or is null if one is already known to be kept.
    A site is kept once all of its earlier conflicting sites are dropped.
    """
    kept_ids, dropped_ids = set(), set()
    for batch in batches:
        for later_id, conflicting_ids in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            if conflicting_ids is None or not kept_ids.isdisjoint(conflicting_ids):
                dropped_ids.add(later_id)
            elif dropped_ids.issuperset(conflicting_ids):
                kept_ids.add(later_id)
    yield pa.record_batch({"site_id": pa.array(sorted(dropped_ids), pa.int64())})
