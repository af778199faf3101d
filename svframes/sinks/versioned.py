"""A versioned Parquet table with atomic commits."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from svframes import files
from svframes.operators.ordering import keep_last

MAX_PARTS = 8


class VersionedTable:
    """A table whose commits write a new data directory, then a numbered manifest listing the active directories.

    A failure before the manifest is written leaves the last committed version readable. The manifest also
    stores the writer's ``progress``, so data and progress commit atomically. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        manifests = files.list_names(spark, f"{path}/versions")
        self._note = (
            json.loads(files.read_text_file(spark, f"{path}/versions/{manifests[-1]}"))
            if manifests
            else {}
        )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._note.get("version", 0)

    @property
    def progress(self) -> Any:
        return self._note.get("progress")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the keys in ``only``."""
        if not self.version:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        parts = self._note["parts"]
        keys = self._note["keys"]
        reader = self.spark.read.schema(StructType.fromJson(self._note["schema"]))
        df = reader.parquet(*(f"{self.path}/data/{part}" for part in parts))
        columns = [name for name in df.columns if name != "_version"]
        if only is not None:
            df = df.join(only.select(*keys), keys, "left_semi")
        return (keep_last(df, keys, "_version") if len(parts) > 1 else df).select(
            *columns
        )

    def replace(self, df: DataFrame, progress: Any = None) -> None:
        """Replace the table's contents with ``df``."""
        self._commit(df, [], [], progress)

    def upsert(self, df: DataFrame, keys: Sequence[str], progress: Any = None) -> None:
        """Insert or replace rows by their non-null keys.

        Only the given rows are written. Once there are more than MAX_PARTS parts, they are compacted into one.
        """
        self._commit(df, keys, self._note.get("parts", []), progress)
        if len(self._note["parts"]) > MAX_PARTS:
            self._commit(self.read(), keys, [], progress)

    def _commit(
        self,
        df: DataFrame,
        keys: Sequence[str],
        existing_parts: list[str],
        progress: Any,
    ) -> None:
        version, part = self.version + 1, uuid.uuid4().hex
        versioned_df = df.withColumn("_version", F.lit(version))
        versioned_df.write.parquet(f"{self.path}/data/{part}")
        manifest = {
            "version": version,
            "parts": [*existing_parts, part],
            "keys": list(keys),
            "schema": versioned_df.schema.jsonValue(),
            "progress": progress,
        }
        files.write_text_atomic(
            self.spark,
            f"{self.path}/versions/{version:012d}.json",
            json.dumps(manifest),
        )
        self._note = manifest
