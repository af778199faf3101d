"""Parquet outputs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from svframes import files
from svframes.operators.ordering import sort_by_range

BATCH_COLUMN = "batch"


def write_table(
    rows: DataFrame, path: str, folders: Sequence[str] = (), order: Sequence[str] = ()
) -> None:
    """Write a new Parquet table, partitioned by ``folders`` and sorted by ``order`` within each partition."""
    if order:
        rows = sort_by_range(rows, [*folders, *order])
    elif folders:
        rows = rows.hint("rebalance", *folders)
    rows.write.partitionBy(*folders).parquet(path)


def append_batch_idempotent(
    rows: DataFrame,
    path: str,
    batch_id: int,
    folders: Sequence[str] = (),
    order: Sequence[str] = (),
) -> None:
    """Append a batch to a table as its own partition, unless an earlier attempt already committed it."""
    spark = rows.sparkSession
    batch_path = f"{path}/{BATCH_COLUMN}={batch_id}"
    if files.exists(spark, batch_path):
        # A streaming query updates its state only when the batch is consumed, so consume replayed batches too.
        rows.write.format("noop").mode("append").save()
    else:
        staging_path = f"{path}/_draft-{uuid.uuid4().hex}"
        write_table(rows, staging_path, folders, order)
        files.commit_staged_path(spark, staging_path, batch_path)


def append_next_batch(
    rows: DataFrame, path: str, folders: Sequence[str] = (), order: Sequence[str] = ()
) -> None:
    """Atomically append rows to a table as its next batch."""
    append_batch_idempotent(
        rows, path, len(files.list_names(rows.sparkSession, path)), folders, order
    )


def read_appended(
    spark: SparkSession, schema: StructType | str, path: str
) -> DataFrame:
    """Read all batches appended at ``path``, or return an empty DataFrame if there are none yet."""
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop(BATCH_COLUMN)
