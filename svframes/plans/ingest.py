"""Jobs that ingest text files into typed tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svframes import files
from svframes.sinks.tables import write_table
from svframes.sources import matrices, repeat_reports, vcf
from svframes.sources.delimited import TABLE_LAYOUTS, read_delimited
from svframes.sources.lines import read_raw_lines, filter_rejected
from svframes.sources.tables import read_table
from svframes.workspace import run_concurrently, resolve_output_folder

__all__ = [
    "read_vcf_records",
    "read_vcf_genotypes",
    "vcf_bed_lines",
    "read_repeat_reports",
    "read_genotype_matrices",
    "rejected_text_lines",
    "load_text_tables",
]

LINE_CHECKS = {
    "vcf": vcf.check_lines,
    "repeat_out": repeat_reports.check_lines,
    "gmatrix": matrices.check_lines,
}


def read_vcf_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vcf_files: str | None = None,
) -> DataFrame:
    """Parse VCF text and write it to a table of typed site records.

    A line is valid if it comes after its file's header, has the same number of fields and has a numeric
    position. Invalid lines are quarantined with a rejection reason.
    """
    checked_lines = vcf.check_lines(read_raw_lines(spark, data_dir, "vcf", vcf_files))
    folder = resolve_output_folder(spark, out_dir, "vcf-records")
    return _write_with_quarantine(
        vcf.records(checked_lines), checked_lines, folder, "records"
    )


def read_vcf_genotypes(
    spark: SparkSession, data_dir: str, vcf_files: str | None = None
) -> DataFrame:
    """Unpivot the sample columns of VCF files, each with its own samples, into one long-format genotype table."""
    return vcf.genotypes(
        vcf.check_lines(read_raw_lines(spark, data_dir, "vcf", vcf_files))
    )


def vcf_bed_lines(
    spark: SparkSession, data_dir: str, vcf_files: str | None = None
) -> DataFrame:
    """Convert externally merged and annotated VCF files to BED lines, using each record's first annotation.

    Returns one line per record and sample column, with the 15 columns that clean_sample_beds expects.
    If vcf_files is not given, reads the files from the caller_vcf_lines table.
    """
    return vcf.bed_lines(
        vcf.check_lines(
            read_raw_lines(spark, data_dir, "vcf", vcf_files, "caller_vcf_lines")
        )
    )


def read_repeat_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    report_files: str | None = None,
) -> DataFrame:
    """Parse space-aligned repeat search reports and write a table of hits, quarantining malformed lines."""
    checked_lines = repeat_reports.check_lines(
        read_raw_lines(spark, data_dir, "repeat_out", report_files)
    )
    folder = resolve_output_folder(spark, out_dir, "repeat-reports")
    hits = _write_with_quarantine(
        repeat_reports.hits(checked_lines), checked_lines, folder, "hits"
    )
    return hits.drop(
        "remaining_query",
        "repeat_seq_before_match",
        "repeat_match_start",
        "repeat_match_end",
        "rm_no",
    )


def read_genotype_matrices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    matrix_files: str | None = None,
) -> DataFrame:
    """Unpivot matrix files, each with its own samples, into one long-format table, quarantining malformed lines."""
    checked_lines = matrices.check_lines(
        read_raw_lines(spark, data_dir, "gmatrix", matrix_files)
    )
    write_table(
        filter_rejected(checked_lines),
        f"{resolve_output_folder(spark, out_dir, 'matrix-lines')}/quarantine",
    )
    return matrices.unpivot_genotypes(checked_lines)


def rejected_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landing folder without loading it, and return every rejected line with its reason."""

    def find_rejected_lines(file_kind: str) -> DataFrame:
        checked_lines = LINE_CHECKS[file_kind](
            read_raw_lines(spark, data_dir, file_kind)
        )
        return filter_rejected(checked_lines).withColumn("file_kind", F.lit(file_kind))

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark,
            *(partial(find_rejected_lines, file_kind) for file_kind in LINE_CHECKS),
        ),
    )


def load_text_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the folders of delimited files in data_dir, each named after its table, into typed tables.

    out_dir can then be used as the data_dir of other jobs. Returns load statistics for each table.
    """
    folders = {
        name: f"{data_dir}/{name}"
        for name in files.list_names(spark, data_dir)
        if name in TABLE_LAYOUTS
    }
    if not folders:
        raise FileNotFoundError(
            f"{data_dir} has none of the folders {', '.join(TABLE_LAYOUTS)}"
        )
    return ingest_tables(
        spark, folders, resolve_output_folder(spark, out_dir, "loaded")
    )


def ingest_tables(
    spark: SparkSession, folders: Mapping[str, str], out_dir: str
) -> DataFrame:
    """Load each table's delimited files into ``{out_dir}/{table}.parquet``; return row, distinct and null counts."""

    def load_table(table_name: str) -> DataFrame:
        write_table(
            read_delimited(spark, folders[table_name], TABLE_LAYOUTS[table_name]),
            f"{out_dir}/{table_name}.parquet",
        )
        df = read_table(spark, out_dir, table_name)
        row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        nulls_per_row = sum(F.isnull(column).cast("int") for column in df.columns)
        return row_counts.agg(
            F.lit(table_name).alias("table_name"),
            F.coalesce(F.sum("copies"), F.lit(0)).alias("n_loaded"),
            F.count("*").alias("n_distinct"),
            F.coalesce(F.sum(nulls_per_row * F.col("copies")), F.lit(0)).alias(
                "n_nulls"
            ),
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(load_table, table_name) for table_name in folders)
        ),
    )


def _write_with_quarantine(
    records: DataFrame, checked_lines: DataFrame, folder: str, name: str
) -> DataFrame:
    """Write the parsed records, quarantine the rejected lines, and return the stored records."""
    run_concurrently(
        records.sparkSession,
        partial(write_table, records, f"{folder}/{name}"),
        partial(write_table, filter_rejected(checked_lines), f"{folder}/quarantine"),
    )
    return records.sparkSession.read.schema(records.schema).parquet(f"{folder}/{name}")
