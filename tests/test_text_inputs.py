"""Test reading input from text files instead of tables. All file contents are synthetic."""

import gzip

import pytest
from pyspark.errors import PySparkException

from svframes.plans import annotation, haplotypes, ingest, isotypes, repeats
from svframes.sources import delimited
from svframes.sources.lines import read_lines
from svframes.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_sorted
from tests.tables import call, write_input_tables

REPORT_HEADER = "  SW  perc\nscore  div.\n\n"
HIT_TAIL = "1 9 (0) + Tc1 DNA (0) 1 9 1"


def write(path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )
    return str(path)


def test_lines_are_numbered_per_file_across_partitions(spark, set_option, tmp_path):
    set_option("spark.sql.files.maxPartitionBytes", 2000)
    lines = [
        "" if line_no % 50 == 0 else f"line {line_no}" for line_no in range(1, 1001)
    ]
    file_names = ["a b+%.txt", "deep/a.txt.gz"]
    for name in file_names:
        write(tmp_path / name, "\n".join(lines) + "\n")
    expected = [
        (name, line_no, line)
        for name in file_names
        for line_no, line in enumerate(lines, 1)
    ]
    assert collect_sorted(read_lines(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    ("job", "kind", "argument"),
    [
        ("read_vcf_genotypes", "vcf", "vcf_files"),
        ("read_repeat_reports", "repeat_out", "report_files"),
        ("read_genotype_matrices", "gmatrix", "matrix_files"),
    ],
)
def test_file_and_table_inputs_produce_same_rows(
    spark, awkward, awkward_rows, tmp_path, job, kind, argument
):
    lines_by_file = {}
    for row in awkward_rows["text_lines"]:
        if row["file_kind"] == kind:
            lines_by_file.setdefault(row["file_name"], {})[row["line_no"]] = row[
                "line_text"
            ]
    for name, lines in lines_by_file.items():
        write(
            tmp_path / name,
            "".join(
                lines.get(line_no, "") + "\n" for line_no in range(1, max(lines) + 1)
            ),
        )
    reader = getattr(ingest, job)
    assert_same_rows(
        reader(spark, "", **{argument: str(tmp_path)}), reader(spark, awkward)
    )


def test_loaded_tables_preserve_empty_strings_quotes_and_whitespace(spark, tmp_path):
    write(
        tmp_path / "in" / "strains" / "1.tsv",
        'strain\tcoverage\tisotype\n"a"\t1.5\t\n b \tNA\tNA\n',
    )
    write(
        tmp_path / "in" / "strains" / "2.tsv",
        "isotype\tremark\tstrain\tcoverage\nΩ\tx\tc\tmany\n",
    )
    write(
        tmp_path / "in" / "gene_ids" / "genes.csv.gz",
        "1,9,g1,,Y1.1,Live\n1,9,g1,,Y1.1,Live\n",
    )
    counts_df = ingest.load_text_tables(spark, str(tmp_path / "in"), str(tmp_path))
    assert collect_sorted(counts_df) == [("gene_ids", 2, 1, 0), ("strains", 3, 3, 3)]
    strains_df = read_table(spark, str(tmp_path), "strains")
    assert collect_sorted(strains_df) == [
        (" b ", None, None),
        ('"a"', 1.5, ""),
        ("c", None, "Ω"),
    ]


def test_missing_required_columns_raise_error(spark, tmp_path):
    with pytest.raises(PySparkException, match="no header with the columns"):
        delimited.read_pair_file(
            spark, write(tmp_path / "pairs.tsv", "i\tj\tother\na\tb\t1\n")
        ).collect()


def test_skips_repeated_headers_in_concatenated_cleaned_beds(spark, tmp_path):
    bed_template = "CHROM\tSTART\tEND\nI\t{}\tNA\n"
    beds_df = delimited.read_cleaned_beds(
        spark,
        write(
            tmp_path / "all.bed", bed_template.format(5) + bed_template.format(10**10)
        ),
    )
    assert collect_sorted(beds_df, "chrom", "start_pos", "end_pos") == [
        ("I", 5, None),
        ("I", 10**10, None),
    ]


def test_contig_genotypes_from_raw_and_matched_files(spark, tmp_path):
    lines = [
        "I 5 A T INS ACGT 0/1 A:.",
        "I\t9  A T INS ACGT 1/1 A:.",
        "I 5 A T INS ACGT 1/1 B:PASS",
    ]
    contig_path = write(
        tmp_path / "contigs.txt", "\n".join([*lines, "I 5 A T INS NA 1/1 C:."])
    )
    report_path = write(
        tmp_path / "1.out",
        f"{REPORT_HEADER}  50 1.0 0.0 0.0 CONTIGS=1-4=I_5 {HIT_TAIL}\n",
    )
    matched_lines = [
        f"{lines[line_no - 1]} {line_no} 1-4 CONTIGS=1-4=I_5 50 1 0 0 {HIT_TAIL} NA\n"
        for line_no in (1, 3)
    ]
    matched_path = write(tmp_path / "matched.txt", "".join(matched_lines))
    for file_kwargs in (
        dict(contig_file=contig_path, report_files=report_path),
        dict(matched_files=matched_path),
    ):
        actual = collect_sorted(
            repeats.contig_repeat_genotypes(spark, "", **file_kwargs),
            "marker",
            "sample_name",
            "gt",
        )
        assert actual == [("I_5_T_Tc1_DNA", "A", "0/1"), ("I_5_T_Tc1_DNA", "B", "1/1")]


def test_refseq_genotypes_from_raw_and_matched_files(spark, tmp_path):
    line = "I 5 90 . DEL 85 smoove A <DEL> . ./.:.,1/1:PASS,1/1:low A,B,C"
    call_path = write(tmp_path / "calls.txt", line)
    report_path = write(
        tmp_path / "1.out", f"{REPORT_HEADER}50 1.0 0.0 0.0 I-5-90_DEL {HIT_TAIL} *\n"
    )
    matched_path = write(
        tmp_path / "matched.txt", f"I-5-90_DEL {line} 50 1 0 0 {HIT_TAIL} *\n"
    )
    for file_kwargs in (
        dict(call_file=call_path, report_files=report_path),
        dict(matched_files=matched_path),
    ):
        actual = collect_sorted(
            repeats.refseq_repeat_genotypes(spark, "", **file_kwargs),
            "class_set",
            "sample_name",
            "gt",
        )
        assert actual == [("Transposon", "A", "0/0"), ("Transposon", "B", "1/1")]


def test_reads_tracks_from_compressed_bed_files(spark, tmp_path):
    write(
        tmp_path / "exons.bed.gz",
        "track name=exons\nI\t1100\t1200\tlater\nI\t990\t1000\t.\nI\t1500\t1600\tbeyond\n",
    )
    write(tmp_path / "sites.bed.gz", "I\t1000\t1001\tsite1\ttf9\tα\n")
    config_path = write(
        tmp_path / "tracks.toml",
        '[[track]]\nname = "exon"\nfile = "exons.bed.gz"\n'
        '[[track]]\nname = "tf_site"\nfile = "sites.bed.gz"\ncolumns = { payload = 4, tf_id = 5, tf_name = 6 }\n',
    )
    labels_df = annotation.annotate_feature_tracks(
        spark,
        write_input_tables(tmp_path, sv_calls=[call(1)]),
        track_config=config_path,
    )
    assert collect_sorted(labels_df, "track", "payloads", "tf_ids", "tf_names") == [
        ("exon", ".,later", None, None),
        ("tf_site", "site1", "tf9", "α"),
    ]


def test_loads_gene_dictionary_from_compressed_file(spark, tmp_path):
    gene_path = write(
        tmp_path / "genes.gz",
        "9,g1,old-1,Y1,Live\n9,g2,,Y2,Live\n9,g1,new-1,Y1,Live\n9,g1,x,Y1,Dead\n",
    )
    assert collect_sorted(
        annotation.load_gene_dictionary(spark, "", gene_file=gene_path)
    ) == [("g1", "new-1"), ("g2", "Y2")]


def test_reads_ibd_matches_from_file(spark, tmp_path):
    line = "PX174\t1\tA\t2\tI\t{}\t{}\tNA\t2\t0.1\t500\t0.8\n"
    match_path = write(
        tmp_path / "matches.tsv", line.format(0, 50) + line.format(50, 70)
    )
    assert collect_sorted(
        haplotypes.pairwise_ibd_sharing(spark, "", match_file=match_path)
    ) == [("A", "RC301", 1, 1, 70, 70)]


def test_isotype_groups_from_coverage_sheet_and_pair_files(spark, tmp_path):
    groups_df = isotypes.isotype_groups(
        spark,
        "",
        n_sites=10_000,
        coverage_file=write(
            tmp_path / "coverage.tsv", "strain\tcoverage\na\t30\nb\t40\nc\t50\n"
        ),
        sheet_file=write(
            tmp_path / "sheet.tsv",
            "place\tstrain\tisotype\nx\ta\tone\nx\tb\ttwo\nx\tc\t\n",
        ),
        pair_file=write(
            tmp_path / "pairs.tsv", "discordance\tsites\ti\tj\n6\t1\ta\tb\n7\t1\ta\tc\n"
        ),
    )
    assert collect_sorted(
        groups_df, "group_no", "strain", "isotype", "unique_isotypes"
    ) == [
        (0, "LSJ1", None, 0),
        (2, "a", "one", 2),
        (2, "b", "two", 2),
        (3, "c", None, 0),
    ]
