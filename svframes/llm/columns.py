"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svframes.workspace import lookup_table


def clean_text(col_name: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name), F.lit("")))


def assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold deterministically by hashing its id; return null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def document_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Duplicate rows share a key."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text")))


def filter_documents_by_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join on ``document_key``."""
    lookup_df = lookup_table(keys_df.select("document_key").distinct())
    return docs.join(lookup_df, document_key() == lookup_df["document_key"], how)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, so that downstream filters do not re-evaluate them."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def alias_input_columns(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Alias the input columns by position to avoid name collisions, and add the full cleaned ``text``.

    Return the aliased DataFrame and the expressions that restore the original column names.
    """
    aliases = [f"_{i}" for i in range(len(docs.columns))]
    aliased_df = docs.select("*", F.explode(F.array(clean_text()))).toDF(
        *aliases, "text"
    )
    return aliased_df, [
        F.col(alias).alias(name) for alias, name in zip(aliases, docs.columns)
    ]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine`` function.

    Doubling the stride takes O(n log n) steps, whereas appending to an accumulator would copy O(n^2) elements.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(
            F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            items,
            scan_step,
        )

    return let(values, scan)
