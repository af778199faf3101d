"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over byte n-gram counts.

An n-gram is a byte and its preceding context, packed into a big-endian integer. The byte is modelled as eight binary
decisions. Each node represents one decision in one context: its id is the context bytes followed by a byte holding a
marker bit and the bits already decided. Dropping a node's oldest context byte gives its parent.

Subtrees below the last two context bytes are independent, so tasks weight them in parallel. The two levels above them
have at most 257 * 255 nodes for any corpus and are serialized with the tasks.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svframes.workspace import repartition_by_key

SUBTREE_DEPTH = 2
MAX_DEPTH = 6
GRAMS_PER_GROUP = 100_000


class _TreeLevel(NamedTuple):
    """Sorted nodes at one depth, with their counts and log weighted probabilities.

    ``trust`` is the posterior weight of each node's own estimate relative to its children's.
    """

    depth: int
    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    trust: np.ndarray


def compute_code_lengths(
    ngrams_df: DataFrame, ngram_count: int, depth: int
) -> DataFrame:
    """Return ``key``, ``occurrences`` and the code length in ``bits`` of each n-gram's last byte.

    The model is fitted on all ``learned`` counts. An unseen n-gram has zero counts, so it backs off to the contexts
    it shares with the training n-grams.
    """
    n_groups = (
        ngram_count // GRAMS_PER_GROUP
        + ngrams_df.sparkSession.sparkContext.defaultParallelism
    )
    subtree_id = F.shiftright("key", 8) % (1 << 8 * SUBTREE_DEPTH)
    bucketed_df = ngrams_df.withColumn(
        "group", F.pmod(F.xxhash64(subtree_id), n_groups)
    )
    groups = repartition_by_key(bucketed_df, "group", tasks=n_groups).groupBy("group")

    def compute_subtree_roots(group: pa.Table) -> pa.Table:
        root_levels = [_build_subtrees(group, depth, bit)[-1] for bit in range(8)]
        columns = ("nodes", "zeros", "ones", "log_weighted")
        return pa.table(
            {
                name: np.concatenate([getattr(level, name) for level in root_levels])
                for name in columns
            }
        )

    roots_df = groups.applyInArrow(
        compute_subtree_roots,
        "nodes long, zeros double, ones double, log_weighted double",
    )
    parents = (
        roots_df.groupBy(F.col("nodes") % (1 << 8 * SUBTREE_DEPTH))
        .sum("zeros", "ones", "log_weighted")
        .toArrow()
    )
    top_levels = _aggregate_levels(
        _build_weighted_level(
            SUBTREE_DEPTH - 1, *(column.to_numpy() for column in parents.columns)
        ),
        to_depth=0,
    )

    def score_group(group: pa.Table) -> pa.Table:
        keys = group["key"].to_numpy()
        probs = (
            _predict(
                _build_subtrees(group, depth, bit) + top_levels,
                *_get_leaves_and_outcomes(keys, bit),
            )
            for bit in range(8)
        )
        return group.select(["key", "occurrences"]).append_column(
            "bits", pa.array(-sum(map(np.log2, probs)))
        )

    return groups.applyInArrow(score_group, "key long, occurrences long, bits double")


def _get_leaves_and_outcomes(
    ngrams: np.ndarray, bit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf node and value for the given bit of each n-gram's last byte; bit 0 is the most significant."""
    return ngrams & ~255 | (ngrams & 255 | 256) >> (8 - bit), ngrams >> (7 - bit) & 1


def _ancestors(nodes: np.ndarray, depth: int) -> np.ndarray:
    return nodes & (256 << 8 * depth) - 1


def _build_subtrees(group: pa.Table, depth: int, bit: int) -> list[_TreeLevel]:
    leaves, outcomes = _get_leaves_and_outcomes(group["key"].to_numpy(), bit)
    counts = group["learned"].to_numpy()
    return _aggregate_levels(
        _build_weighted_level(
            depth, leaves, counts * (1 - outcomes), counts * outcomes
        ),
        SUBTREE_DEPTH,
    )


def _aggregate_levels(level: _TreeLevel, to_depth: int) -> list[_TreeLevel]:
    """Return ``level`` and its ancestor levels up to ``to_depth``, deepest first."""
    levels = [level]
    for depth in reversed(range(to_depth, level.depth)):
        level = _build_weighted_level(
            depth,
            _ancestors(level.nodes, depth),
            level.zeros,
            level.ones,
            level.log_weighted,
        )
        levels.append(level)
    return levels


def _build_weighted_level(
    depth: int,
    node_ids: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_children: np.ndarray | None = None,
) -> _TreeLevel:
    """Sum the counts by node, and average each node's own estimate with the product of its children's, if any."""
    nodes, inverse = np.unique(node_ids, return_inverse=True)
    zeros = np.bincount(inverse, zeros)
    ones = np.bincount(inverse, ones)
    log_estimate = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )
    if log_children is None:
        return _TreeLevel(depth, nodes, zeros, ones, log_estimate, np.ones(len(nodes)))
    log_sum = np.logaddexp(log_estimate, np.bincount(inverse, log_children))
    return _TreeLevel(
        depth, nodes, zeros, ones, log_sum - math.log(2), np.exp(log_estimate - log_sum)
    )


def _predict(
    levels: list[_TreeLevel], leaves: np.ndarray, outcomes: np.ndarray
) -> np.ndarray:
    """Compute each outcome's probability by mixing the Krichevsky-Trofimov estimates from leaf to root."""
    probs = np.zeros(len(leaves))
    for level in levels:
        node_idx = np.searchsorted(level.nodes, _ancestors(leaves, level.depth))
        zeros = level.zeros[node_idx]
        ones = level.ones[node_idx]
        estimate = (np.where(outcomes, ones, zeros) + 0.5) / (zeros + ones + 1)
        probs = level.trust[node_idx] * estimate + (1 - level.trust[node_idx]) * probs
    return probs


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, unique_values), float, len(unique_values))[
        inverse
    ]
