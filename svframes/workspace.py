"""Helpers for checkpointing intermediate results to shared storage, so that jobs survive executor loss."""

from __future__ import annotations

import json
import sys
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 << 20
_BYTES_PER_FIELD = 8


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="svframes-")
    folder = folder.rstrip("/")
    if f"{urlparse(folder).path}/" not in f"{sc.getCheckpointDir()}/":
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique path for the job inside the shared folder."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def measure(rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and compute global aggregates in the same pass."""
    observed = rows.observe(
        "measured", *(expr.alias(name) for name, expr in aggregates.items())
    )
    materialized = materialize(observed)
    # An Observation object would wait on listener events, which a busy cluster may drop, and in
    # Spark 4.1 it leaves the session unserializable for MLlib models.
    return materialized, json.loads(
        observed._jdf.queryExecution().observedMetrics().apply("measured").json()
    )


def lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a join hint based on its estimated size.

    Tables up to BROADCAST_BYTES are broadcast. Larger tables are reshuffled for a sort-merge join,
    the plan shape in which adaptive query execution (AQE) can split skewed partitions.
    For tables that grow with the data, ``operators.joins.LookupTable`` handles skewed keys itself.
    """
    return lookup_table_with_count(rows)[0]


def lookup_table_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return a ``lookup_table`` and its row count, computed in the same pass."""
    materialized, n_bytes, n_rows = materialize_with_stats(rows)
    return with_join_hint(materialized, n_bytes), n_rows


def materialize_with_stats(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the materialized DataFrame, its estimated size in bytes and its row count."""
    row_bytes_expr = (
        f"{_BYTES_PER_FIELD * len(rows.columns)} + octet_length(string(struct(*)))"
    )
    materialized, stats = measure(
        rows, weight=F.expr(f"sum({row_bytes_expr})"), n_rows=F.count("*")
    )
    return materialized, stats["weight"] or 0, stats["n_rows"]


def can_broadcast(n_bytes: int) -> bool:
    return n_bytes <= BROADCAST_BYTES


def with_join_hint(rows: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``n_bytes`` is within the broadcast threshold, otherwise a sort-merge hint."""
    return rows.hint("broadcast" if can_broadcast(n_bytes) else "merge")


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_key(rows: DataFrame, *keys: str, tasks: int = 0) -> DataFrame:
    """Repartition by key into max(``tasks``, cores) partitions, capped at ``spark.sql.shuffle.partitions``.

    Use this for data that is small but expensive to process. AQE would otherwise coalesce its
    partitions, since it only considers their size.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        min(max(tasks, parallelism), get_shuffle_partitions(rows)), *keys
    )


def single_row(spark: SparkSession, *columns: Column) -> DataFrame:
    """Build a single-row DataFrame of constants, which a generator such as ``explode`` may expand."""
    return spark.range(0, 1, 1, 1).select(*columns)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
