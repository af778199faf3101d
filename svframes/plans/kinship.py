"""Jobs that compute kinship and its principal components from repeat genotype matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svframes.functions.markers import MATRIX_NAMES, explode_matrix_names
from svframes.operators import alleles, relationship, repeats
from svframes.operators.cohort import Cohort
from svframes.operators.decomposition import compute_principal_components
from svframes.schemas import MARKER_HEADER
from svframes.sinks.text import alias_to_header, write_delimited, write_matrices
from svframes.sources.lines import read_raw_lines
from svframes.sources.matrices import merge_matrices
from svframes.workspace import materialize, measure, resolve_output_folder

__all__ = [
    "marker_genotype_tally",
    "combine_repeat_matrices",
    "repeat_kinship_by_class",
    "repeat_pca_by_class",
    "filter_repeat_matrices",
    "filtered_repeat_kinship",
    "filtered_repeat_pca",
]

CODED_HEADER = MARKER_HEADER | {
    "alt_no": "ALT_ALLELE",
    "repeat_name": "repeat_name",
    "repeat_class": "repeat_class",
}


def marker_genotype_tally(
    spark: SparkSession, data_dir: str, matrix_files: str | None = None
) -> DataFrame:
    """Count each marker's genotypes and report whether it passes the homozygote and frequency filters.

    Samples missing from a file count as NA.
    """
    lines, _ = _read_matrix(spark, data_dir, matrix_files)
    return alleles.count_genotypes(lines)


def combine_repeat_matrices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    matrix_files: str | None = None,
) -> DataFrame:
    """Merge the matrix files, split their markers by allele and encode genotypes as -1, 0 and 1.

    In the loose encoding, 0/0 is -1, 0/1 is 0, and any other genotype containing the allele index
    is 1. Writes the numeric matrices Transposon, SimpleRepeats, Unknown and All_Repeats.
    """
    lines, cohort = _read_matrix(spark, data_dir, matrix_files)
    encoded = _encode_leniently(lines)
    sort_columns = ["chrom", "pos", "marker", "alt_no"]
    partitioned = encoded.withColumn(
        "class_set", explode_matrix_names()
    ).repartitionByRange("class_set", *sort_columns)
    path = f"{resolve_output_folder(spark, out_dir, 'coded-matrices')}/matrices"
    write_matrices(
        partitioned,
        path,
        "class_set",
        MATRIX_NAMES,
        alias_to_header(CODED_HEADER) + cohort.columns(),
        sort_columns,
    )
    return _with_code_text(encoded)


def repeat_kinship_by_class(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    matrix_files: str | None = None,
) -> DataFrame:
    """Compute the samples' additive relationship matrix for each class set and for all repeats.

    Markers are encoded as in combine_repeat_matrices. Writes each matrix as a square table.
    """
    pairs, cohort = _compute_kinship_by_class(spark, data_dir, matrix_files)
    return publish_kinship(
        pairs,
        cohort,
        f"{resolve_output_folder(spark, out_dir, 'class-kinship')}/kinship",
        "class_set",
    )


def repeat_pca_by_class(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    matrix_files: str | None = None,
) -> DataFrame:
    """Run PCA on each class set's kinship matrix to show population structure.

    Writes a table per class set with a row per sample and a column per component.
    """
    pairs, cohort = _compute_kinship_by_class(spark, data_dir, matrix_files)
    path = f"{resolve_output_folder(spark, out_dir, 'class-components')}/components"
    return publish_components(pairs, cohort, path, "class_set").drop("variance_share")


def filter_repeat_matrices(
    spark: SparkSession, data_dir: str, matrix_files: str | None = None
) -> DataFrame:
    """Filter to common markers that have a homozygous carrier, and apply the strict allele encoding.

    A marker is common if 5% to 95% of its cells are 0/0. In the strict encoding, a genotype counts only
    towards its last allele: as 0 when paired with the reference allele, and as 1 otherwise.
    """
    lines, _ = _read_matrix(spark, data_dir, matrix_files)
    return _with_code_text(alleles.encode_alleles_strict(lines))


def filtered_repeat_kinship(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    matrix_files: str | None = None,
    name: str = "Filtered",
) -> DataFrame:
    """Compute the relationship matrix over the markers from filter_repeat_matrices and write ``{name}_Kinship.tsv``."""
    lines, cohort = _read_matrix(spark, data_dir, matrix_files)
    path = f"{resolve_output_folder(spark, out_dir, 'filtered-kinship')}/{name}_Kinship.tsv"
    return publish_kinship(filtered_kinship(lines, cohort), cohort, path)


def filtered_repeat_pca(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    matrix_files: str | None = None,
    name: str = "Filtered",
) -> DataFrame:
    """Run PCA on the filtered kinship matrix and write ``{name}_Kinship_PCA.tsv``."""
    lines, cohort = _read_matrix(spark, data_dir, matrix_files)
    path = f"{resolve_output_folder(spark, out_dir, 'filtered-components')}/{name}_Kinship_PCA.tsv"
    return publish_components(filtered_kinship(lines, cohort), cohort, path)


def _read_matrix(
    spark: SparkSession, data_dir: str, matrix_files: str | None
) -> tuple[DataFrame, Cohort]:
    return merge_matrices(read_raw_lines(spark, data_dir, "gmatrix", matrix_files))


def _encode_leniently(lines: DataFrame) -> DataFrame:
    encoded = materialize(alleles.encode_alleles_loose(lines))
    return repeats.with_class_sets(encoded, encoded)


def _with_code_text(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn(
        "codes", F.concat_ws(",", F.col("cells").cast("array<string>"))
    ).drop("cells")


def _compute_kinship_by_class(
    spark: SparkSession, data_dir: str, matrix_files: str | None
) -> tuple[DataFrame, Cohort]:
    lines, cohort = _read_matrix(spark, data_dir, matrix_files)
    pairs = relationship.kinship(
        _encode_leniently(lines), cohort, alleles.HOM_REF_CODE, by_class=True
    )
    return pairs.drop("n_markers"), cohort


def filtered_kinship(lines: DataFrame, cohort: Cohort) -> DataFrame:
    return relationship.kinship(
        alleles.encode_alleles_strict(lines), cohort, alleles.HOM_REF_CODE
    )


def publish_kinship(
    pairs: DataFrame, cohort: Cohort, path: str, *group_columns: str
) -> DataFrame:
    """Write each kinship matrix as a square table with rows and columns in the same order."""
    pairs = materialize(pairs)
    rows = relationship.build_kinship_rows(
        pairs.repartitionByRange(*group_columns, "sample_i"), group_columns
    )
    write_delimited(
        rows,
        path,
        cohort.columns() or ["sample_name"],
        folders=group_columns,
        order=["sample_name"],
        ranged=True,
    )
    return pairs


def publish_components(
    pairs: DataFrame, cohort: Cohort, path: str, *group_columns: str
) -> DataFrame:
    """Write each matrix's principal components with a row per sample and a column per component."""
    scores, metrics = measure(
        compute_principal_components(pairs, cohort, group_columns),
        components=F.max("component"),
    )
    ordered_scores = F.sort_array(F.collect_list(F.struct("component", "score"))).score
    rows = (
        scores.repartitionByRange(*group_columns, "sample_name")
        .groupBy(*group_columns, "sample_name")
        .agg(ordered_scores.alias("scores"))
    )
    pc_columns = [
        F.expr(f"get(scores, {index}) AS PC{index + 1}")
        for index in range(metrics["components"] or 0)
    ]
    columns = [F.col("sample_name").alias("SAMPLE"), *pc_columns]
    write_delimited(
        rows, path, columns, folders=group_columns, order=["sample_name"], ranged=True
    )
    return scores
