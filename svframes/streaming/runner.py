"""Helpers for running streaming queries with the availableNow trigger."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from svframes import files
from svframes.sinks.tables import BATCH_COLUMN, append_batch_idempotent, read_appended
from svframes.sinks.versioned import VersionedTable
from svframes.workspace import lookup_table

SAMPLE_BUCKETS = 64

# Late calls are never dropped, so state never expires. Store it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_QUERY_START_LOCK = threading.Lock()


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, folder: str
) -> None:
    """Process all data that has arrived since the checkpoint in ``folder``, then stop.

    STATE_SETTINGS entries that are not already set on the session apply to this query only.
    """
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_SETTINGS[key])
            query = (
                writer.option("checkpointLocation", f"{folder}/checkpoint")
                .trigger(availableNow=True)
                .start()
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
    query.awaitTermination()


def read_or_empty(table: VersionedTable, schema: StructType | str) -> DataFrame:
    """Read the table, or return an empty DataFrame if no batch has been committed yet."""
    return table.read() if table.version else table.spark.createDataFrame([], schema)


def append_and_read_history(batch_df: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Append a batch and return all stored rows for its samples, with ``is_new`` marking this batch's rows.

    The history is partitioned by sample hash bucket, so unaffected buckets are pruned on read.
    """
    spark = batch_df.sparkSession
    bucket = F.pmod(F.hash("sample_name"), SAMPLE_BUCKETS)
    append_batch_idempotent(
        batch_df.withColumn("bucket", bucket), path, batch_id, ["bucket"]
    )
    bucket_ids = [
        int(name.partition("=")[2])
        for name in files.list_names(spark, f"{path}/{BATCH_COLUMN}={batch_id}")
    ]
    stored = spark.read.schema(
        f"{batch_df.schema.toDDL()}, {BATCH_COLUMN} bigint, bucket int"
    ).parquet(path)
    is_new = (F.col(BATCH_COLUMN) == batch_id).alias("is_new")
    history = stored.filter(F.col("bucket").isin(bucket_ids)).select(
        *batch_df.columns, is_new
    )
    if not batch_id:
        return history
    return history.join(
        lookup_table(history.filter("is_new").select("sample_name").distinct()),
        "sample_name",
        "left_semi",
    )


def append_to_table(stream: DataFrame, folder: str) -> DataFrame:
    """Append a stream's available rows to ``{folder}/table`` exactly once, and return that table."""
    run_available_now(
        stream.sparkSession,
        stream.writeStream.format("parquet").option("path", f"{folder}/table"),
        folder,
    )
    return read_appended(stream.sparkSession, stream.schema, f"{folder}/table")


def upsert_to_table(stream: DataFrame, keys: list[str], folder: str) -> DataFrame:
    """Run a streaming aggregation, upsert each batch's updated rows into a table, and return that table."""
    table = VersionedTable(stream.sparkSession, f"{folder}/table")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, keys, batch_id)

    run_available_now(
        stream.sparkSession,
        stream.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
    )
    return read_or_empty(table, stream.schema)
