"""Joins for skewed keys: one-sided salting for many-to-few joins and two-sided salting for many-to-many joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svframes.workspace import (
    lookup_table_with_count,
    repartition_by_key,
    can_broadcast,
    measure,
    get_shuffle_partitions,
    materialize_with_stats,
)

ROWS_PER_SHARE = 256
CELLS_PER_PARTITION = 16
SALTS_PER_PARTITION = 4

_SALT_COLUMNS = ["_left_share", "_right_share"]


class LookupTable:
    """A materialized ``table`` of known size with few rows per key, for joining to potentially skewed data."""

    def __init__(self, table: DataFrame):
        self.table, self._n_bytes, _ = materialize_with_stats(table)

    def join_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to the table, using a broadcast join if the table is small enough and ``salted_join`` otherwise."""
        if can_broadcast(self._n_bytes):
            return df.join(F.broadcast(self.table), list(keys), how)
        return salted_join(df, self.table, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed data to a lookup table with few rows per key (inner, left, semi or anti).

    Counting the keys costs one extra pass over ``df``. Rows with a hot key are salted by content hash, so salts
    are deterministic across task retries, and the matching lookup rows are replicated for each salt. At most
    SALTS_PER_PARTITION keys per shuffle partition can be hot, and only their hashes are broadcast.
    """
    dtypes = dict(df.dtypes)
    key_hash = F.xxhash64(*(F.col(key).try_cast(dtypes[key]) for key in keys)).alias(
        "_key_hash"
    )
    key_counts = df.groupBy(key_hash).count()
    frequent_keys, metrics = measure(
        key_counts.filter(F.col("count") > ROWS_PER_SHARE), n_rows=F.sum("count")
    )
    if not metrics["n_rows"]:
        return df.join(lookup_df.hint("merge"), list(keys), how)
    rows_per_salt = max(
        ROWS_PER_SHARE,
        metrics["n_rows"] / (SALTS_PER_PARTITION * get_shuffle_partitions(df)),
    )
    n_salts = F.col("_n_shares")
    hot_keys = frequent_keys.select(
        "_key_hash", F.ceil(F.col("count") / rows_per_salt).alias("_n_shares")
    ).filter(n_salts > 1)

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side_df.select("*", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        return with_salt_counts.withColumn("_share", salt).drop(*hot_keys.columns)

    row_hash = F.xxhash64(
        *(name for name, dtype in dtypes.items() if "map<" not in dtype)
    )
    row_salt = F.when(n_salts.isNotNull(), F.pmod(row_hash, n_salts)).otherwise(0)
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce(n_salts, F.lit(1)) - 1))
    return (
        add_salt(df, row_salt)
        .join(add_salt(lookup_df, all_salts).hint("merge"), [*keys, "_share"], how)
        .drop("_share")
    )


def skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be skewed on both sides.

    Adaptive query execution detects skew by input size, so it misses keys where two moderate inputs
    multiply into a large output. Here both sides of a hot key are salted, and each combination of
    left and right salts becomes a separate join key.
    """
    hot_keys, n_hot_keys = lookup_table_with_count(_find_hot_keys(left, right, keys))
    if not n_hot_keys:
        return left.join(right, list(keys))
    salted_left = _salt_and_replicate(left, hot_keys, keys, *_SALT_COLUMNS)
    salted_right = _salt_and_replicate(right, hot_keys, keys, *reversed(_SALT_COLUMNS))
    return salted_left.join(salted_right, [*keys, *_SALT_COLUMNS]).drop(*_SALT_COLUMNS)


def _find_hot_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose join output exceeds ROWS_PER_SHARE**2 rows, with the salt count for each side.

    Salt combinations per key are capped at the number needed to balance all partitions, which bounds row replication.
    """
    max_salt_pairs = CELLS_PER_PARTITION * get_shuffle_partitions(left)

    def compute_salt_count(side: str, other_side: str) -> Column:
        balanced_count = F.sqrt(F.col(side) / F.col(other_side) * max_salt_pairs)
        return F.ceil(
            F.least(F.col(side) / ROWS_PER_SHARE, balanced_count, F.lit(max_salt_pairs))
        ).alias(f"_{side}_shares")

    return (
        left.select(*keys, F.lit(True).alias("is_left"))
        .union(right.select(*keys, F.lit(False)))
        .groupBy(*keys)
        .agg(
            F.count_if("is_left").alias("left"),
            F.count_if(~F.col("is_left")).alias("right"),
        )
        .filter(F.col("left").cast("double") * F.col("right") > ROWS_PER_SHARE**2)
        .select(
            *keys,
            compute_salt_count("left", "right"),
            compute_salt_count("right", "left"),
        )
    )


def _salt_and_replicate(
    df: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    other_salt_col: str,
) -> DataFrame:
    """Assign each row a salt in ``salt_col`` and replicate it for every value of ``other_salt_col``.

    The salt is derived from a content hash, so it is deterministic across task retries. Duplicate rows are
    assigned salts round-robin from that hash, and are collapsed to one row per salt pair during the shuffle.
    """
    n_salts, n_other_salts = (
        F.coalesce(f"{name}s", F.lit(1)) for name in (salt_col, other_salt_col)
    )
    salted = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .join(hot_keys, list(keys), "left")
        .withColumn(
            "_turn", F.explode(F.sequence(F.lit(0), F.least("_copies", n_salts) - 1))
        )
        .withColumn(salt_col, F.pmod(F.hash(*df.columns) + F.col("_turn"), n_salts))
        .withColumn(other_salt_col, F.explode(F.sequence(F.lit(0), n_other_salts - 1)))
    )
    duplicate_index = F.explode(F.sequence("_turn", F.col("_copies") - 1, n_salts))
    repartitioned = repartition_by_key(
        salted, *keys, *_SALT_COLUMNS, tasks=get_shuffle_partitions(df)
    )
    return repartitioned.withColumn("_turn", duplicate_index).select(
        *df.columns, *_SALT_COLUMNS
    )
