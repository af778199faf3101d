"""Count keys extracted from texts, such as words or byte n-grams, and sum their lookup table values per document.

Key frequencies in natural language are heavily skewed. A table's most frequent keys (the head), up to a fixed byte
budget, are therefore broadcast and summed map-side. Only occurrences of the remaining keys (the tail) are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svframes.llm import ragged
from svframes.llm.batches import map_rows, slice_batch
from svframes.llm.columns import clean_text
from svframes.workspace import materialize

HEAD_BYTES = 16 << 20

KeyExtractor = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class KeyTable:
    """A lookup table whose ``rows`` hold each ``key`` from ``keys_of``, its ``occurrences``, and doubles to sum."""

    name: str
    keys_of: KeyExtractor
    rows: DataFrame

    @property
    def values(self) -> list[str]:
        return [
            name for name in self.rows.columns if name not in ("key", "occurrences")
        ]


def count_keys(
    docs: DataFrame, is_training: Column, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Count each ``key`` in all texts (``occurrences``) and in the training texts only (``learned``)."""

    def count_batch(texts: pa.Array, training_flag: int) -> pa.Table:
        keys, counts = extract_keys(texts).flatten().value_counts().flatten()
        return pa.table(
            {
                "key": keys,
                "occurrences": counts,
                "learned": pc.multiply(counts, training_flag),
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for training_flag, rows in enumerate(
                [batch.filter(pc.invert(batch[0])), batch.filter(batch[0])]
            ):
                for _, texts in slice_batch(rows):
                    yield from count_batch(texts, training_flag).to_batches()

    texts = docs.select(F.coalesce(is_training, F.lit(False)), clean_text())
    partial_counts = texts.mapInArrow(
        count_partition, f"key {key_type}, occurrences long, learned long"
    )
    return partial_counts.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("occurrences", "learned"))
    )


def sum_key_values(
    docs: DataFrame, tables: Sequence[KeyTable], head_bytes: int = HEAD_BYTES
) -> DataFrame:
    """Return each row's ``doc_id`` and, per table, its key count ``n_{name}`` and the sum of each value column."""
    head_filters = [_frequent_key_predicate(table, head_bytes) for table in tables]
    heads = [
        table.rows.filter(in_head).select("key", *table.values).toArrow()
        for table, in_head in zip(tables, head_filters)
    ]
    broadcast_heads = docs.sparkSession.sparkContext.broadcast(
        [head.combine_chunks() for head in heads]
    )
    extractors = [table.keys_of for table in tables]

    def sum_heads(texts: pa.Array) -> list:
        return [
            column
            for extract, head in zip(extractors, broadcast_heads.value)
            for column in _sum_head_values(extract(texts), head)
        ]

    fields = []
    for table in tables:
        key_type = dict(table.rows.dtypes)["key"]
        fields += [f"n_{table.name} long", f"rare_{table.name} array<{key_type}>"]
        fields += [f"{name} double" for name in table.values]
    head_sums = map_rows(docs, ["doc_id"], clean_text(), sum_heads, ", ".join(fields))
    totals = head_sums = materialize(
        head_sums.withColumn("row", F.monotonically_increasing_id())
    )
    for table, in_head in zip(tables, head_filters):
        tail_keys = head_sums.select(
            "row", F.explode(f"rare_{table.name}").alias("key")
        )
        sums = F.struct(*(F.sum(name).alias(name) for name in table.values))
        tail_sums = (
            tail_keys.join(table.rows.filter(~in_head), "key")
            .groupBy("row")
            .agg(sums.alias("rest"))
        )
        total_exprs = {
            name: F.col(name) + F.coalesce(f"rest.{name}", F.lit(0.0))
            for name in table.values
        }
        totals = (
            totals.join(tail_sums, "row", "left")
            .withColumns(total_exprs)
            .drop("rest", f"rare_{table.name}")
        )
    return totals.drop("row")


def _frequent_key_predicate(table: KeyTable, head_bytes: int) -> Column:
    """Build a predicate for the most frequent keys that fit ``head_bytes``, using a histogram of up to 128 buckets."""
    frequency_bucket = F.floor(2 * F.log2("occurrences"))
    key_bytes = (
        F.lit(8)
        if dict(table.rows.dtypes)["key"] == "bigint"
        else F.octet_length("key") + 4
    )
    histogram = (
        table.rows.groupBy(frequency_bucket)
        .agg(F.sum(key_bytes + 8 * len(table.values)))
        .collect()
    )
    for bucket, bucket_bytes in sorted(histogram, reverse=True):
        head_bytes -= bucket_bytes
        if head_bytes < 0:
            return frequency_bucket > bucket
    return F.lit(True)


def _sum_head_values(keys_by_text: pa.ListArray, head: pa.Table) -> list:
    """Return each text's key count, its keys missing from ``head``, and the sum of each value over the matched keys."""
    keys, offsets = ragged.unnest(keys_by_text)
    head_idx = pc.index_in(keys, head["key"]).fill_null(len(head)).to_numpy()
    unmatched_idx = np.flatnonzero(head_idx == len(head))
    totals = [
        ragged.sums(np.append(values.to_numpy(), 0.0)[head_idx], offsets)
        for values in head.columns[1:]
    ]
    return [
        np.diff(offsets),
        ragged.nest(keys.take(unmatched_idx), np.searchsorted(unmatched_idx, offsets)),
        *totals,
    ]
