"""Text outputs. Each is a directory of part files whose names sort in row order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svframes import files
from svframes.functions.text import floor_div
from svframes.operators.ordering import sort_by_range

LINES_PER_FILE = 500_000


def alias_to_header(header: Mapping[str, str]) -> list[Column]:
    """Alias each column to its name in the file header."""
    return [F.col(name).alias(header_name) for name, header_name in header.items()]


def write_delimited(
    rows: DataFrame,
    path: str,
    columns: Sequence[Column | str] | None = None,
    *,
    folders: Sequence[str] = (),
    order: Sequence[str] = (),
    ranged: bool = False,
    header: bool = True,
    extension: str = "tsv",
    compression: str = "none",
) -> None:
    """Write TSV, or CSV if ``extension`` is csv, with nulls written as NA.

    The header is repeated in every part file. Only values containing a separator, quote or line break are quoted.
    Set ``ranged`` if the rows are already range-partitioned by ``folders`` and ``order``.
    """
    columns = columns or [name for name in rows.columns if name not in folders]
    writer = (
        sort_by_range(rows, [*folders, *order], ranged)
        .select(*folders, *columns)
        .write.partitionBy(*folders)
    )
    writer.option("extension", extension).csv(
        path,
        sep="," if extension == "csv" else "\t",
        header=header,
        compression=compression,
        nullValue="NA",
        emptyValue="",
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_matrices(
    ranged: DataFrame,
    path: str,
    partition_col: str,
    names: Sequence[str],
    columns: Sequence[Column],
    order: Sequence[str],
) -> None:
    """Write a sorted matrix per ``partition_col`` value; any of ``names`` with no rows gets a header-only file."""
    write_delimited(
        ranged, path, columns, folders=[partition_col], order=order, ranged=True
    )
    written_partitions = files.list_names(ranged.sparkSession, path)
    for name in names:
        if f"{partition_col}={name}" not in written_partitions:
            header = "\t".join(ranged.select(*columns).columns)
            files.write_text_atomic(
                ranged.sparkSession,
                f"{path}/{partition_col}={name}/part-00000.tsv",
                header + "\n",
            )


def write_lines(
    rows: DataFrame,
    path: str,
    line: Column,
    folders: Sequence[str],
    order: Sequence[str],
) -> None:
    """Write plain text partitioned by ``folders``, sorting within the existing partitions without a shuffle."""
    sorted_df = rows.sortWithinPartitions(*folders, *order)
    sorted_df.select(*folders, line.alias("line")).write.partitionBy(*folders).text(
        path
    )


def write_lines_with_header(
    sorted_df: DataFrame,
    path: str,
    header: Column,
    line: Column,
    compression: str = "none",
) -> None:
    """Write sorted rows as text, with the header at the start of every part file."""
    # The low 33 bits of the ID are the row index within a partition, and each partition becomes a file.
    is_first_row = F.monotonically_increasing_id() % (1 << 33) == 0
    sorted_df.select(F.concat_ws("\n", F.when(is_first_row, header), line)).write.text(
        path, compression
    )


def file_range_keys(
    rows: DataFrame, partition_col: str, order: Sequence[str]
) -> list[Column]:
    """Return range-partitioning keys that split a ``partition_col`` value by ``order`` only if it exceeds one file."""
    # This collects at most one value per LINES_PER_FILE rows to the driver.
    oversized = (
        rows.groupBy(partition_col)
        .count()
        .filter(F.col("count") > LINES_PER_FILE)
        .collect()
    )
    needs_split = F.col(partition_col).isin([row[partition_col] for row in oversized])
    return [F.col(partition_col), *(F.when(needs_split, F.col(name)) for name in order)]


def write_numbered_lines(
    rows: DataFrame,
    path: str,
    partition_col: str,
    row_number_col: str,
    header: Column,
    lines_per_file: int = LINES_PER_FILE,
    compression: str = "none",
    range_cols: Sequence[str] = (),
) -> None:
    """Write ``line_text`` partitioned by ``partition_col``, with at most ``lines_per_file`` rows per part file.

    Rows must be numbered consecutively from 1 for each partition value. Every part file starts with ``header``.
    Rows already partitioned by file_range_keys on ``range_cols`` are numbered from 1 per range and need no shuffle.
    """
    row_index = F.col(row_number_col) - 1
    line = F.concat_ws(
        "\n", F.when(row_index % lines_per_file == 0, header), "line_text"
    ).alias("line")
    sort_cols = range_cols or [row_number_col]
    lines = rows.select(partition_col, *sort_cols, line)
    partitioned = (
        lines
        if range_cols
        else lines.repartitionByRange(
            partition_col, floor_div(row_index, lines_per_file)
        )
    )
    sorted_df = partitioned.sortWithinPartitions(partition_col, *sort_cols).drop(
        *sort_cols
    )
    sorted_df.write.partitionBy(partition_col).option(
        "maxRecordsPerFile", lines_per_file
    ).text(path, compression)
