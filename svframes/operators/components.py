"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svframes.arrays import min_component_labels
from svframes.workspace import materialize, measure, pickle_module_by_value

pickle_module_by_value(__name__)

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the (src, dst) edges with its ``component``, the smallest node connected to it.

    The graph is contracted until it fits in a single task. The remaining graph is solved
    directly, and its labels are propagated back through the contraction levels.
    """
    edges, metrics = measure(edges.select("src", "dst"), links=F.count("*"))
    levels = []
    while metrics["links"] > links_per_task:
        centres = _choose_centres(
            edges, n_tasks=2 * metrics["links"] // links_per_task + 1, seed=len(levels)
        )
        levels.append(centres)
        edges, metrics = measure(_contract(edges, centres), links=F.count("*"))

    labels = _build_local_stars(
        edges.coalesce(1).withColumns(
            {"src_rank": F.col("src"), "dst_rank": F.col("dst")}
        )
    )
    if not levels:
        return labels
    for centres in reversed(levels):
        propagated = centres.join(
            labels.withColumnRenamed("node", "centre"), "centre", "left"
        )
        labels = materialize(
            propagated.select(
                "node", F.coalesce("component", "centre").alias("component")
            )
        )
    min_nodes = materialize(
        labels.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return labels.join(min_nodes, "component").select(
        "node", F.col("smallest").alias("component")
    )


def _choose_centres(edges: DataFrame, n_tasks: int, seed: int) -> DataFrame:
    """Assign each node a ``centre`` within its connected component.

    Edges are range-partitioned by (src, dst), which splits high-degree nodes across tasks. Centres are
    chosen by hash, so paths of any length contract in a logarithmic number of iterations.
    """
    symmetric_edges = edges.unionByName(edges.toDF("dst", "src"))
    ranks = {
        f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("src", "dst")
    }
    stars = materialize(
        _build_local_stars(
            symmetric_edges.repartitionByRange(n_tasks, "src", "dst").withColumns(ranks)
        )
    )
    best_centre = F.min_by("component", F.xxhash64(F.lit(seed), "component"))
    return materialize(stars.groupBy("node").agg(best_centre.alias("centre")))


def _contract(edges: DataFrame, centres: DataFrame) -> DataFrame:
    """Replace each endpoint with its centre, then drop self-loops and duplicate edges."""
    for endpoint in ("src", "dst"):
        edges = (
            edges.join(centres.withColumnRenamed("node", endpoint), endpoint)
            .drop(endpoint)
            .withColumnRenamed("centre", endpoint)
        )
    canonical_edges = edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return canonical_edges.filter(F.col("src") != F.col("dst")).distinct()


def _build_local_stars(ranked_edges: DataFrame) -> DataFrame:
    """Map each node to the minimum-rank node connected to it within the same partition."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        edges = pa.Table.from_batches(batches)
        endpoints = [
            pa.table({"node": edges[endpoint], "rank": edges[f"{endpoint}_rank"]})
            for endpoint in ("src", "dst")
        ]
        nodes = pa.concat_tables(endpoints).sort_by("rank")["node"].unique()
        src, dst = (
            pc.index_in(edges[endpoint], nodes).to_numpy()
            for endpoint in ("src", "dst")
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes.take(min_component_labels(len(nodes), src, dst)),
            }
        )

    node_type = dict(ranked_edges.dtypes)["src"]
    return ranked_edges.mapInArrow(
        label_partition, f"node {node_type}, component {node_type}"
    )
