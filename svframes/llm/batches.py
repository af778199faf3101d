"""Apply array kernels to a column in size-bounded slices, independent of Spark's Arrow batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from svframes.llm.ragged import lengths_to_offsets

SLICE_SIZE = 4 << 20

Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def slice_batch(
    batch: pa.RecordBatch, size: int = SLICE_SIZE
) -> Iterator[tuple[list[pa.Array], pa.Array]]:
    """Split a batch at row boundaries, yielding the passthrough columns and source column of each slice.

    The source is the last column and holds strings or lists. Each slice has at most ``size`` source bytes or
    elements, plus one row.
    """
    *passthrough, source = batch.columns
    is_list = pa.types.is_list(source.type)
    lengths = pc.list_value_length(source) if is_list else pc.binary_length(source)
    slice_ids = lengths_to_offsets(lengths.to_numpy())[:-1] // size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(source)]
    ):
        values = source[start:end]
        yield [column[start:end] for column in passthrough], (
            values if is_list else values.cast(pa.string())
        )


def map_rows(
    df: DataFrame,
    keep: Sequence[str],
    source: Column,
    kernel: Kernel,
    schema: str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``kernel`` to ``source`` and return the ``keep`` columns followed by the computed ``schema`` columns.

    The source must not be null. A computed column replaces a ``keep`` column with the same name.
    """
    kernel_schema = StructType.fromDDL(schema)
    input_df = df.select(
        *(name for name in keep if name.lower() not in kernel_schema.names),
        source.alias("_source"),
    )
    output_schema = StructType(input_df.schema.fields[:-1] + kernel_schema.fields)
    output_names = output_schema.names

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for passthrough, values in slice_batch(batch, size):
                yield pa.record_batch(
                    [*passthrough, *kernel(values)], names=output_names
                )

    return input_df.mapInArrow(apply_kernel, output_schema)
