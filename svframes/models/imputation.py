"""Impute missing dosages from related samples and linked sites."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svframes.arrays import to_lists, lists_to_matrix
from svframes.operators.cohort import Cohort
from svframes.operators.dosages import site_id
from svframes.operators.linkage import compute_pairwise_ld, pack_sites
from svframes.operators.relationship import compute_indexed_kinship
from svframes.operators.sample_merge import SITE_KEY
from svframes.workspace import (
    run_concurrently,
    repartition_by_key,
    with_join_hint,
    materialize,
    measure,
    pickle_module_by_value,
)

pickle_module_by_value(__name__)

HOLD_OUT_EVERY = 10
KINSHIP_RIDGE = 1.0
MIN_LINK_R2 = 0.2
PANEL_SAMPLES = 1024
_CELLS_PER_TASK = 4_000_000
_TILE_KEY = ["source", "target"]


def impute(
    dosages: DataFrame, cohort: Cohort, hold_out_every: int = HOLD_OUT_EVERY
) -> DataFrame:
    """Return a dosage for every site and sample: the observed value if available, otherwise an estimate in [0, 2].

    Records whose call_id is a multiple of ``hold_out_every`` are masked and imputed too, to measure
    the error. An estimate is the site mean plus weighted predictions from related samples and linked
    sites; the weights are fitted by ridge regression on the unmasked dosages.
    """
    training_dosage = F.when(F.col("call_id") % hold_out_every != 0, F.col("dosage"))
    masked = materialize(
        dosages.withColumns({"observed": F.col("dosage"), "dosage": training_dosage})
    )
    features = [
        F.col(predictor) * weight
        for predictor in ("by_kin", "by_link")
        for weight in (1, F.col("strength"))
    ]
    cells, weights = _fit_ridge(
        _build_imputation_features(masked, cohort),
        features,
        F.col("dosage") - F.col("mean"),
    )

    estimate = F.col("mean") + sum(
        feature * float(weight) for feature, weight in zip(features, weights)
    )
    return cells.select(
        "site_id",
        cohort.name_of("sample_no").alias("sample_name"),
        "observed",
        (F.col("observed").isNotNull() & F.col("dosage").isNull()).alias("held_out"),
        F.coalesce(
            "dosage", F.least(F.greatest(estimate, F.lit(0.0)), F.lit(2.0))
        ).alias("imputed"),
        F.col("mean").alias("baseline"),
    )


def _build_imputation_features(masked: DataFrame, cohort: Cohort) -> DataFrame:
    """Return one row per site and sample, with the site mean and the deviations predicted by kinship and linkage."""
    mean = F.zeroifnull(F.avg("dosage")).alias("mean")
    wide = cohort.widen(
        masked, SITE_KEY, F.struct("dosage", "observed"), site_id(), mean
    )
    site_arrays = wide.select(
        "site_id", "mean", F.col("cells.dosage").alias("cells"), "cells.observed"
    )
    sites, stats = measure(site_arrays, sites=F.count("*"))
    kinship_features, linkage_features = run_concurrently(
        masked.sparkSession,
        partial(_predict_from_kinship, sites, stats["sites"], len(cohort)),
        partial(_predict_from_linked_sites, sites, masked, cohort),
    )
    return kinship_features.join(
        linkage_features, ["site_id", "sample_no"], "left"
    ).fillna({"by_link": 0, "strength": 0})


def _fit_ridge(
    cells: DataFrame, features: list[Column], target: Column
) -> tuple[DataFrame, np.ndarray]:
    """Return the materialized ``cells`` and the ridge weights, aggregating the normal equations in the same pass."""
    products = {
        f"product_{i}_{j}": F.zeroifnull(
            F.sum(F.when(target.isNotNull(), left * right))
        )
        for i, left in enumerate(features)
        for j, right in enumerate([*features, target])
    }
    cells, sums = measure(cells, **products)
    equations = np.array([sums[name] for name in products]).reshape(len(features), -1)
    return cells, np.linalg.solve(
        equations[:, :-1] + np.eye(len(features)), equations[:, -1]
    )


def _explode_range(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _compute_precision_matrix(
    sites: DataFrame, n_samples: int, n_panels: int, width: int
) -> DataFrame:
    """Invert the full ridge-regularized kinship matrix, returning one square ``tile`` per pair of panels.

    Uses block Gauss-Jordan elimination with one pass per panel; each new tile depends on at most four previous tiles.
    The matrix is positive definite, so the pivots can be taken in order. The last panel is padded with unrelated samples.
    """

    def materialize_tiles(
        df: DataFrame, build_tile: Callable[[int, int, pa.Table], np.ndarray]
    ) -> DataFrame:
        def build_tile_row(group: pa.Table) -> pa.Table:
            tile = build_tile(*(group[key][0].as_py() for key in _TILE_KEY), group)
            return group.select(_TILE_KEY)[:1].append_column(
                "tile", to_lists(tile.reshape(1, -1))
            )

        groups = repartition_by_key(df, *_TILE_KEY, tasks=n_panels**2).groupBy(
            *_TILE_KEY
        )
        return materialize(
            groups.applyInArrow(
                build_tile_row, "source int, target int, tile array<double>"
            )
        )

    def build_kinship_tile(source: int, target: int, pairs: pa.Table) -> np.ndarray:
        tile = KINSHIP_RIDGE * np.eye(width) * (source == target)
        tile[pairs["i"].to_numpy() % width, pairs["j"].to_numpy() % width] += pairs[
            "kinship"
        ].to_numpy()
        return tile

    def eliminate(
        pivot: int, source: int, target: int, input_tiles: pa.Table
    ) -> np.ndarray:
        matrices = lists_to_matrix(
            input_tiles["tile"].combine_chunks(), width**2
        ).reshape(-1, width, width)
        old_tiles = dict(
            zip(
                zip(
                    input_tiles["old_source"].to_pylist(),
                    input_tiles["old_target"].to_pylist(),
                ),
                matrices,
            )
        )
        scaled = np.linalg.solve(
            old_tiles[pivot, pivot],
            np.eye(width) if target == pivot else old_tiles[pivot, target],
        )
        if source == pivot:
            return scaled
        return (0 if target == pivot else old_tiles[source, target]) - old_tiles[
            source, pivot
        ] @ scaled

    def explode_dependent_panels(panel: Column, pivot: int) -> Column:
        return F.explode(
            F.when(panel == pivot, F.sequence(F.lit(0), F.lit(n_panels - 1))).otherwise(
                F.array(panel)
            )
        )

    pairs = compute_indexed_kinship(
        sites.withColumn("class_set", F.lit("")), n_samples
    ).select("i", "j", "kinship")
    panel_cols = {
        key: F.floor(F.col(sample_col) / width).cast("int")
        for key, sample_col in zip(_TILE_KEY, "ij")
    }
    tiles = materialize_tiles(pairs.withColumns(panel_cols), build_kinship_tile)
    for pivot in range(n_panels):
        replicated = tiles.toDF("old_source", "old_target", "tile")
        for key in _TILE_KEY:
            replicated = replicated.withColumn(
                key, explode_dependent_panels(F.col(f"old_{key}"), pivot)
            )
        tiles = materialize_tiles(replicated, partial(eliminate, pivot))
    return tiles


def _predict_from_kinship(sites: DataFrame, n_sites: int, n_samples: int) -> DataFrame:
    """Compute ``by_kin`` per site and sample: the expected deviation from the site mean, given all other samples.

    Samples are split into panels of at most PANEL_SAMPLES, which bounds the matrix size per task without affecting the
    estimates. Each task computes the contribution of one ``source`` panel to one ``target`` panel, and Spark sums the
    contributions over all sources.
    """
    n_panels = math.ceil(n_samples / PANEL_SAMPLES) or 1
    width = math.ceil(n_samples / n_panels) or 1
    parallelism = sites.sparkSession.sparkContext.defaultParallelism
    n_shards = n_sites * width // _CELLS_PER_TASK + math.ceil(parallelism / n_panels**2)
    is_same_panel = F.col("source") == F.col("target")

    def predict_shard(shard: pa.Table, model: pa.Table) -> pa.Table:
        # A cohort without variation has no model, so all weights stay zero.
        weights = np.zeros((width, width))
        if len(model):
            precision = lists_to_matrix(
                model["tile"].combine_chunks(), width**2
            ).reshape(width, width)
            diagonal = lists_to_matrix(model["diagonal"].combine_chunks(), width)
            weights = (
                np.eye(width) * model["source"].equals(model["target"])
                - precision / diagonal
            )
        centred = np.nan_to_num(
            lists_to_matrix(shard["cells"].combine_chunks(), width)
            - shard["mean"].to_numpy()[:, None]
        )
        return shard.append_column("suggested", to_lists(centred @ weights))

    tiles = _compute_precision_matrix(sites, n_samples, n_panels, width)
    diagonal = F.expr(
        f"transform(sequence(0, {width - 1}), at -> tile[at * {width + 1}])"
    ).alias("diagonal")
    models = tiles.join(
        with_join_hint(
            tiles.filter(is_same_panel).select("target", diagonal), 8 * n_panels * width
        ),
        "target",
    )

    indices_sql = f"sequence(source * {width}, source * {width} + {width - 1})"
    panel_slices = {
        name: F.expr(f"transform({indices_sql}, at -> get({name}, at))")
        for name in ("cells", "observed")
    }
    panels = (
        sites.withColumn("source", _explode_range(n_panels))
        .withColumns(panel_slices)
        .withColumn("target", _explode_range(n_panels))
    )
    sharded = panels.withColumn("shard", F.pmod(F.hash("site_id"), n_shards))
    site_groups, model_groups = (
        repartition_by_key(
            df, *_TILE_KEY, "shard", tasks=n_panels**2 * n_shards
        ).groupBy(*_TILE_KEY, "shard")
        for df in (sharded, models.withColumn("shard", _explode_range(n_shards)))
    )
    contributions = site_groups.cogroup(model_groups).applyInArrow(
        predict_shard, f"{sharded.schema.toDDL()}, suggested array<double>"
    )
    # Shuffle the contributions as arrays and explode them only in the partition where they are summed.
    return (
        contributions.repartition("site_id")
        .select("*", F.posexplode("suggested").alias("place", "part"))
        .groupBy(
            "site_id",
            (F.col("target") * width + F.col("place")).alias("sample_no"),
            "mean",
        )
        .agg(
            F.max(F.when(is_same_panel, F.get("cells", "place"))).alias("dosage"),
            F.max(F.when(is_same_panel, F.get("observed", "place"))).alias("observed"),
            F.sum("part").alias("by_kin"),
        )
        .filter(F.col("sample_no") < n_samples)
    )


def _predict_from_linked_sites(
    sites: DataFrame, masked: DataFrame, cohort: Cohort
) -> DataFrame:
    """Average the regression predictions from all linked sites per site and sample, giving higher r2 more weight."""
    pairs = compute_pairwise_ld(pack_sites(masked, cohort), cohort).filter(
        F.col("r2") >= MIN_LINK_R2
    )

    def build_regression(target: str, source: str, source_variance: str) -> Column:
        slope = F.col("covariance") / F.col(source_variance)
        return F.struct(
            F.col(target).alias("target"),
            F.col(source).alias("site_id"),
            slope.alias("slope"),
        )

    regressions = build_regression(
        "site_id", "later_id", "later_variance"
    ), build_regression("later_id", "site_id", "variance")
    linked_dosages = (
        pairs.select("r2", F.inline(F.array(*regressions)))
        .join(sites, "site_id")
        .select(
            "target",
            "r2",
            "slope",
            "mean",
            F.posexplode("cells").alias("sample_no", "dosage"),
        )
        .dropna(subset="dosage")
    )
    weight = (F.col("r2") / (1.05 - F.col("r2"))) ** 2
    return linked_dosages.groupBy(F.col("target").alias("site_id"), "sample_no").agg(
        (
            F.sum(weight * F.col("slope") * (F.col("dosage") - F.col("mean")))
            / F.sum(weight)
        ).alias("by_link"),
        F.max("r2").alias("strength"),
    )


def held_out_error(imputed: DataFrame) -> DataFrame:
    """Compute the mean squared error of the model and of the site-mean baseline on held-out dosages."""
    return imputed.filter("held_out").agg(
        F.count("*").alias("n_held_out"),
        F.avg((F.col("imputed") - F.col("observed")) ** 2).alias("model_mse"),
        F.avg((F.col("baseline") - F.col("observed")) ** 2).alias("baseline_mse"),
    )
