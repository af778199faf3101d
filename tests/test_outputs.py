"""Read back the files that jobs write and compare them with the DataFrames the jobs return."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from svframes.functions.markers import MATRIX_NAMES
from svframes.plans import (
    annotation,
    deliveries,
    haplotypes,
    ingest,
    isotypes,
    kinship,
    repeats,
)
from svframes.sinks.text import write_numbered_lines
from tests.comparison import (
    assert_same_rows,
    lines_of,
    list_part_files,
    read_delimited_parts,
    collect_sorted,
)
from tests.tables import write_input_tables, feature, make_text_file_rows


def read_vcf_parts(directory) -> tuple[list[str], list[list[str]]]:
    """Return the sample names shared by all VCF part files and the fields of every record."""
    sample_headers, records = set(), []
    for lines in filter(None, map(lines_of, list_part_files(directory))):
        n_header_lines = sum(line.startswith("#") for line in lines)
        assert lines[0] == "##fileformat=VCFv4.2" and lines[
            n_header_lines - 1
        ].startswith("#CHROM\t")
        sample_headers.add(tuple(lines[n_header_lines - 1].split("\t")[9:]))
        records += [line.split("\t") for line in lines[n_header_lines:]]
    [sample_names] = sample_headers
    return list(sample_names), records


def assert_in_position_order(rows: list[list[str]]) -> None:
    positions = [(row[0], int(row[1])) for row in rows]
    assert positions and positions == sorted(positions)


def test_writes_one_vcf_per_sample_and_call_set(spark, tiny, tmp_path):
    lines = (
        deliveries.write_sample_vcfs(spark, tiny, str(tmp_path))
        .toPandas()
        .sort_values("record_no")
    )
    for label, file_lines in lines.groupby("file_label"):
        partition_dir = tmp_path / "calls.vcf" / f"file_label={label}"
        assert len(list_part_files(partition_dir)) == 1
        assert read_vcf_parts(partition_dir) == (
            [label],
            [line.split("\t") for line in file_lines.line_text],
        )


def test_splits_long_file_into_parts_with_headers(spark, tmp_path):
    df = spark.range(1, 24).select(
        "id", F.lit("a").alias("label"), F.col("id").cast("string").alias("line_text")
    )
    write_numbered_lines(
        df, str(tmp_path / "out"), "label", "id", F.lit("header"), lines_per_file=5
    )
    expected = [
        ["header", *map(str, range(start, min(start + 5, 24)))]
        for start in range(1, 24, 5)
    ]
    assert [lines_of(part) for part in list_part_files(tmp_path)] == expected


def test_renamed_vcf_differs_only_in_gene_names(spark, tmp_path):
    header = ["##source=g1", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tA"]
    record = "I\t{}\tg1\tA\tT\t1.50\t.\tXANN=T|x|y|g1;ANN=T|stop|HIGH|{}|g1||,T|x|LOW|g2|g2;END=4\tGT\t0/1"
    genes = [dict(line_no=1, gene_id="g1", symbol="$1\\", gene_status="Live")]
    input_lines, expected = (
        [*header, *(record.format(pos, name) for pos in (9, 3))]
        for name in ("g1", "$1\\")
    )
    data_dir = write_input_tables(
        tmp_path / "data",
        text_lines=make_text_file_rows("a.vcf", "vcf", input_lines),
        gene_ids=genes,
    )
    annotation.rename_ann_genes(spark, data_dir, str(tmp_path / "out"))
    assert [lines_of(part) for part in list_part_files(tmp_path / "out")] == [expected]


@pytest.mark.parametrize("job", ["rename_ann_genes", "annotate_vcf_tracks"])
def test_rewritten_vcf_parts_include_source_header(spark, tmp_path, job):
    column_header = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO"
    records = [f"I\t{pos}\t.\tA\tT\t.\t.\t." for pos in range(1, 12)]
    lines = make_text_file_rows(
        "a.vcf", "vcf", ["##a", column_header, *records]
    ) + make_text_file_rows("b.vcf", "vcf", ["##b", column_header])
    data_dir = write_input_tables(
        tmp_path / "data", text_lines=lines, gene_ids=[], feature_tracks=[]
    )
    getattr(annotation, job)(spark, data_dir, str(tmp_path / "out"), lines_per_file=4)
    *a_parts, b_part = map(lines_of, list_part_files(tmp_path / "out"))
    assert [part[:2] for part in a_parts] == [
        ["##a", column_header]
    ] * 3 and b_part == ["##b", column_header]
    assert [line for part in a_parts for line in part[2:]] == records
    assert ingest.read_vcf_records(
        spark, "", vcf_files=str(tmp_path / "out")
    ).count() == len(records)


def test_fasta_chunks_use_query_keys_as_contig_headers(spark, tiny, tmp_path):
    sites = repeats.chunk_contigs_fasta(spark, tiny, str(tmp_path), chunks=2).toPandas()
    for (chrom, chunk), chunk_sites in sites.groupby(["chrom", "chunk"]):
        parts = list_part_files(
            tmp_path / "chunks.fa" / f"chrom={chrom}" / f"chunk={chunk}"
        )
        lines = [line for part in parts for line in lines_of(part)]
        assert sorted(zip(lines[::2], lines[1::2])) == sorted(
            zip(">" + chunk_sites.query_key, chunk_sites.contig)
        )
    header, keyed_contigs = read_delimited_parts(tmp_path / "keyed_contigs.tsv")
    assert {row[header.index("query_key")] for row in keyed_contigs} == set(
        sites.query_key
    )


def test_writes_genotype_matrices_conflicts_and_quarantine(
    spark, awkward, awkward_rows, tmp_path
):
    genotypes = repeats.refseq_repeat_genotypes(
        spark, awkward, str(tmp_path)
    ).toPandas()
    for name in MATRIX_NAMES:
        header, rows = read_delimited_parts(tmp_path / "matrices" / f"class_set={name}")
        assert_in_position_order(rows)
        actual = {
            (row[2], row[3], sample): gt
            for row in rows
            for sample, gt in zip(header[5:], row[5:])
            if gt != "NA"
        }
        class_genotypes = (
            genotypes
            if name == "All_Repeats"
            else genotypes[genotypes.class_set == name]
        )
        assert (
            actual
            == class_genotypes.groupby(["marker", "ref_allele", "sample_name"])["gt"]
            .max()
            .to_dict()
        )

    assert all(
        int(row[4]) > 1 for row in read_delimited_parts(tmp_path / "conflicts.tsv")[1]
    )
    malformed_rows = [
        row
        for row in awkward_rows["refseq_calls"]
        if row["gt_ft"].count(",") != row["samples"].count(",")
    ]
    assert (
        spark.read.parquet(str(tmp_path / "quarantine")).count()
        == len(malformed_rows)
        > 0
    )


def test_empty_matrices_include_header(spark, empty, tmp_path):
    repeats.contig_repeat_genotypes(spark, empty, str(tmp_path))
    for name in MATRIX_NAMES:
        header, rows = read_delimited_parts(tmp_path / "matrices" / f"class_set={name}")
        assert (header, rows) == (["CHROM", "POS", "MARKER", "REF", "ALT"], [])


def test_writes_kinship_and_pca_tables(spark, awkward, tmp_path):
    pairs = kinship.filtered_repeat_kinship(
        spark, awkward, str(tmp_path), name="Mine"
    ).toPandas()
    kinship_matrix = pairs.pivot(index="sample_i", columns="sample_j", values="kinship")
    header, rows = read_delimited_parts(tmp_path / "Mine_Kinship.tsv")
    assert header == list(kinship_matrix.columns)
    np.testing.assert_allclose(np.array(rows, dtype=float), kinship_matrix)

    scores = kinship.filtered_repeat_pca(
        spark, awkward, str(tmp_path), name="Mine"
    ).toPandas()
    score_matrix = scores.pivot(
        index="sample_name", columns="component", values="score"
    )
    header, rows = read_delimited_parts(tmp_path / "Mine_Kinship_PCA.tsv")
    assert header == [
        "SAMPLE",
        *(f"PC{component}" for component in score_matrix.columns),
    ]
    np.testing.assert_allclose(
        np.array([row[1:] for row in rows], dtype=float), score_matrix
    )


def test_writes_sweep_tables(spark, tiny, tmp_path):
    summary_df = haplotypes.ibd_sweep_summary(spark, tiny, str(tmp_path))
    header, rows = read_delimited_parts(tmp_path / "sweep_summary.tsv")
    assert (header, [(row[0],) for row in rows]) == (
        summary_df.columns,
        collect_sorted(summary_df, "isotype"),
    )
    haplotypes_df, counts_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("haplotypes", "haplotype_counts")
    )
    assert_same_rows(
        counts_df,
        haplotypes_df.groupBy(*counts_df.columns[:-1]).agg(
            F.count("*").alias("hap_count")
        ),
    )
    _, ranked_strains = read_delimited_parts(tmp_path / "ranked_strains.tsv")
    assert [(int(row[2]), row[0]) for row in ranked_strains] == collect_sorted(
        haplotypes_df.select("isotype_rank", "isotype").distinct()
    )


def test_isotype_tables_are_written_once_and_never_overwritten(spark, tiny, tmp_path):
    groups_df = isotypes.isotype_groups(spark, tiny, str(tmp_path))
    header, rows = read_delimited_parts(tmp_path / "isotype_groups.tsv")
    assert (header, [(int(row[0]), row[1]) for row in rows]) == (
        groups_df.columns,
        collect_sorted(groups_df, "group_no", "strain"),
    )
    assert "concordance" in read_delimited_parts(tmp_path / "pair_concordance.tsv")[0]
    with pytest.raises(AnalysisException, match="already exists"):
        isotypes.isotype_groups(spark, tiny, str(tmp_path))


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        ("read_vcf_records", "vcf"),
        ("read_repeat_reports", "repeat_out"),
        ("read_genotype_matrices", "gmatrix"),
    ],
)
def test_readers_quarantine_malformed_lines(spark, awkward, tmp_path, job, kind):
    getattr(ingest, job)(spark, awkward, str(tmp_path))
    rejected_df = (
        ingest.rejected_text_lines(spark, awkward)
        .where(F.col("file_kind") == kind)
        .drop("file_kind")
    )
    assert not rejected_df.isEmpty()
    assert_same_rows(spark.read.parquet(str(tmp_path / "quarantine")), rejected_df)


def test_track_labels_are_added_to_info_and_defined_in_header(spark, tmp_path):
    column_header, record = (
        "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO",
        "I\t{}\t.\tACG\tA\t.\t.\t{}",
    )
    lines = [
        column_header,
        record.format(8, "DP=3"),
        record.format(9, "."),
        record.format(1, "END=50"),
    ]
    features = [
        feature(1, "promoter", 10, 20, "a;b"),
        feature(2, "promoter", 30, 40, None),
    ]
    data_dir = write_input_tables(
        tmp_path / "data",
        text_lines=make_text_file_rows("a.vcf", "vcf", lines),
        feature_tracks=features,
    )
    annotation.annotate_vcf_tracks(spark, data_dir, str(tmp_path / "out"))
    [part] = list_part_files(tmp_path / "out")
    assert lines_of(part) == [
        '##INFO=<ID=promoter,Number=.,Type=String,Description="Overlapping features">',
        *lines[:2],
        record.format(9, "promoter=a%3Bb"),
        record.format(1, "END=50;promoter=a%3Bb,."),
    ]
