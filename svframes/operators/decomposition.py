"""Full PCA of kinship matrices using one-sided block Jacobi rotation (Hestenes 1958).

Each matrix stays distributed as column blocks. In each round, tasks process pairs of blocks and
orthogonalize their columns. At convergence, the columns are the principal component scores.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svframes.arrays import to_lists, lists_to_matrix
from svframes.operators.cohort import Cohort
from svframes.operators.relationship import build_kinship_rows
from svframes.workspace import repartition_by_key, measure, pickle_module_by_value

pickle_module_by_value(__name__)

CELLS_PER_TASK = 8_000_000
TOLERANCE = 1e-12
MIN_VARIANCE_RATIO = 1e-10


def compute_principal_components(
    pairs: DataFrame, cohort: Cohort, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per sample and component of each kinship matrix, numbered from 1 by descending variance.

    Columns are centred but not scaled, and each component's largest-magnitude score is positive.
    """
    columns = _orthogonalize_columns(
        build_kinship_rows(pairs, group_cols), cohort, group_cols
    )
    matrix_window = Window.partitionBy(*group_cols)
    variance = F.col("pc_variance")
    components = (
        columns.select(
            *group_cols,
            "column_no",
            (F.col("length") ** 2 / max(len(cohort) - 1, 1)).alias("pc_variance"),
        )
        .withColumn(
            "is_kept",
            variance > MIN_VARIANCE_RATIO * F.max(variance).over(matrix_window),
        )
        .filter("is_kept")
        .withColumn(
            "component",
            F.row_number().over(matrix_window.orderBy(variance.desc(), "column_no")),
        )
        .withColumn("variance_share", variance / F.sum(variance).over(matrix_window))
    )
    scores = columns.join(components, [*group_cols, "column_no"]).select(
        "*", F.posexplode("cells").alias("sample_no", "score")
    )
    sample_name = cohort.name_of("sample_no").alias("sample_name")
    return scores.select(
        *group_cols, sample_name, "component", "score", "pc_variance", "variance_share"
    )


def _orthogonalize_columns(
    kinship_rows: DataFrame, cohort: Cohort, group_cols: Sequence[str]
) -> DataFrame:
    """Rotate until every pair of blocks has converged. The kinship matrix is symmetric, so its rows serve as columns."""
    # A single block pair would load the entire matrix into one task.
    n_block_pairs = max(math.ceil(len(cohort) ** 2 / CELLS_PER_TASK), 2)
    n_rounds = 2 * n_block_pairs - 1
    initial_stats = dict.fromkeys(["length", "longest_seen", "skew"], F.lit(0.0))
    columns = (
        cohort.numbered(kinship_rows, number="column_no")
        .select(*group_cols, "column_no", "cells")
        .withColumns(initial_stats)
    )
    converged_rounds = 0
    for round_no in count():
        paired = columns.withColumn(
            "meeting",
            _round_robin_pair_id(
                F.col("column_no") % (2 * n_block_pairs), round_no, n_rounds
            ),
        )
        block_pairs = repartition_by_key(
            paired, *group_cols, "meeting", tasks=n_block_pairs
        ).groupBy(*group_cols, "meeting")
        columns, metrics = measure(
            block_pairs.applyInArrow(_rotate, paired.schema.simpleString()),
            skew=F.max("skew"),
        )
        converged_rounds = (
            converged_rounds + 1 if (metrics["skew"] or 0) <= TOLERANCE else 1
        )
        if converged_rounds >= n_rounds:
            return columns


def _round_robin_pair_id(block: Column, round_no: int, n_rounds: int) -> Column:
    """Return a block's pair ID in a round-robin schedule, where the last block is fixed and the others rotate."""
    position = F.pmod(block - round_no, n_rounds)
    return F.when(block == n_rounds, 0).otherwise(
        F.least(position, n_rounds - position)
    )


def _rotate(columns: pa.Table) -> pa.Table:
    """Centre and orthogonalize the columns; ``skew`` is the orthogonality error before rotation."""
    vectors = lists_to_matrix(
        columns["cells"].combine_chunks(), len(columns["cells"][0])
    )
    vectors = vectors - vectors.mean(axis=1, keepdims=True)
    gram = vectors @ vectors.T
    norms = np.sqrt(gram.diagonal())
    max_norm = max(norms.max(), columns["longest_seen"].to_numpy().max())
    error = (
        np.abs(np.triu(gram, 1))
        / (max_norm * np.maximum.outer(norms, norms) + np.finfo(float).tiny)
    ).max()
    if error > TOLERANCE:
        # Each new column replaces the old column with the same rank by norm. If columns moved between
        # blocks, some might never be paired.
        norm_order = np.argsort(-norms)
        _, norms[norm_order], singular_vectors = np.linalg.svd(
            vectors, full_matrices=False
        )
        vectors[norm_order] = singular_vectors * norms[norm_order, None]
    signs = np.sign(vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)])
    updates = {
        "cells": to_lists(vectors * signs[:, None]),
        "length": norms,
        "longest_seen": np.full(len(norms), max_norm),
        "skew": np.full(len(norms), error),
    }
    return pa.table(
        {name: updates.get(name, columns[name]) for name in columns.column_names}
    )
