"""Represent a study's samples as a lookup table for long-format data, or as a list for wide-format rows and files.

Wide data has two representations. ``calls`` is sparse: it lists (sample_name, value) only for samples
that have a value, and is used for shuffles. ``cells`` is dense: it has one entry per sample in name
order, and is built as late as possible.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from svframes.functions.text import to_column, array_literal
from svframes.operators.joins import LookupTable
from svframes.operators.ordering import group_by_selective_keys, add_row_number
from svframes.workspace import lookup_table_with_count, with_join_hint, single_row

_BYTES_PER_ROW = 24


@dataclass(frozen=True)
class SampleIndex:
    """A lookup table of sample ``name`` and zero-based ``number`` in name order. Names are not collected into Python."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, name: Column | str) -> SampleIndex:
        indexed = add_row_number(
            df.select(to_column(name).alias("name")).distinct(), ["name"], "number"
        )
        return cls(
            *lookup_table_with_count(
                indexed.withColumn("number", (F.col("number") - 1).cast("int"))
            )
        )

    def __len__(self) -> int:
        return self.size

    def numbered(self, df: DataFrame, name: str, number: str) -> DataFrame:
        """Join on the sample name column ``name`` and add the sample index as column ``number``."""
        return df.join(self.table.toDF(name, number), name)

    def named(self, df: DataFrame, number: str, name: str) -> DataFrame:
        """Join on the sample index column ``number`` and add the sample name as column ``name``."""
        return df.join(self.table.toDF(name, number), number)


@dataclass(frozen=True)
class Cohort:
    """Sorted sample names; a sample's index in the list is its ``sample_no``.

    The list is only as large as one wide row, or the header line of a wide file.
    """

    names: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, name: Column | str = "sample_name") -> Cohort:
        distinct_names = df.select(to_column(name).alias("name")).distinct()
        return cls(tuple(sorted(row.name for row in distinct_names.collect())))

    def __len__(self) -> int:
        return len(self.names)

    def array(self) -> Column:
        return array_literal(self.names, "string")

    def name_of(self, sample_no: Column | str) -> Column:
        return F.get(self.array(), to_column(sample_no))

    def frame(
        self, spark: SparkSession, name: str = "sample_name", number: str = "sample_no"
    ) -> DataFrame:
        """Return one row per sample with its index and name."""
        return single_row(spark, F.posexplode(self.array()).alias(number, name))

    def numbered(
        self, df: DataFrame, name: str = "sample_name", number: str = "sample_no"
    ) -> DataFrame:
        """Add each row's sample index, dropping rows whose sample is not in the cohort."""
        estimated_bytes = sum(
            len(sample.encode()) + _BYTES_PER_ROW for sample in self.names
        )
        return df.join(
            with_join_hint(self.frame(df.sparkSession, name, number), estimated_bytes),
            name,
        )

    def spread(self, calls: Column | str, fill_value: Column) -> Column:
        """Convert sparse ``calls`` to dense ``cells``. Samples in ``calls`` must be unique and belong to the cohort."""
        # map_zip_with hashes both maps, so it runs in linear time, and it preserves the first map's key order.
        all_samples = F.map_from_arrays(self.array(), self.array())
        filled = F.map_zip_with(
            all_samples,
            F.map_from_entries(calls),
            lambda _, __, value: F.coalesce(value, fill_value),
        )
        return F.map_values(filled)

    def widen(
        self,
        df: DataFrame,
        keys: Sequence[str],
        value: Column | str,
        *aggregates: Column,
    ) -> DataFrame:
        """Pivot rows that are unique per key and sample_name into ``cells``; missing samples get null."""
        aggregated = group_by_selective_keys(df, keys).agg(
            F.collect_list(F.struct("sample_name", value)).alias("cells"), *aggregates
        )
        return aggregated.withColumn("cells", self.spread("cells", F.lit(None)))

    def align(self, df: DataFrame, headers: DataFrame, fill_value: Column) -> DataFrame:
        """Reorder ``cells`` from their file's ``samples`` order to the cohort order.

        Rows stay in wide format to avoid shuffling individual cells. If a header repeats a sample, its first column is used.
        """
        source_indices = F.transform(
            self.array(), lambda name: F.array_position("samples", name).cast("int") - 1
        )
        joined = LookupTable(
            headers.select("file_name", source_indices.alias("_order"))
        ).join_to(df, ["file_name"])
        cells = F.transform(
            "_order", lambda idx: F.coalesce(F.get("cells", idx), fill_value)
        )
        return joined.withColumn("cells", cells).drop("_order")

    def columns(self) -> list[Column]:
        """Return expressions that expand ``cells`` into one column per sample, aliased to the sample name."""
        escaped_names = (name.replace("`", "``") for name in self.names)
        return [
            F.expr(f"get(cells, {idx}) AS `{name}`")
            for idx, name in enumerate(escaped_names)
        ]
