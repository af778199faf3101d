"""Test jobs on small datasets against hand-computed results."""

import gzip

import pytest

from svframes.operators import segments, sweeps
from svframes.operators.haplotypes import Haplotypes
from svframes.plans import annotation, genetics, haplotypes, ingest, isotypes, kinship
from svframes.sinks.versioned import VersionedTable
from tests.comparison import collect_sorted
from tests.tables import (
    call,
    write_input_tables,
    feature,
    make_match,
    make_text_file_rows,
)

VCF_COLUMN_HEADER = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO"

# A and B share a 10 Mb haplotype. C shares exactly 3% of it, D shares four runs of exactly 100 kb, and E shares one
# base more than C. On chromosome II, haplotypes A and D are tied.
SWEEP_MATCHES = [
    make_match("A", "B", 0, 10_000_000),
    make_match("A", "C", 0, 300_000),
    *(
        make_match("B", "D", start, start + 100_000)
        for start in range(1_000_000, 5_000_000, 1_000_000)
    ),
    make_match("A", "E", 6_000_000, 6_300_001),
    make_match("A", "B", 0, 10, "II"),
    make_match("D", "E", 0, 10, "II"),
]


def recall(call_id: int, sample: str, pos: int, gt: str, **overrides) -> dict:
    return call(call_id, pos, call_set="recall", sample_name=sample, gt=gt, **overrides)


@pytest.fixture(scope="module")
def sweep(tmp_path_factory) -> str:
    genotypes = {
        "A": "1/1",
        "B": "0/1",
        "C": "0/0",
        "D": "0/1",
        "E": "./.",
        "no_runs": "1/1",
    }
    calls = [
        recall(call_id, sample, 299_999, gt)
        for call_id, (sample, gt) in enumerate(genotypes.items())
    ]
    calls.append(recall(9, "C", 300_000, "1/1"))
    return write_input_tables(
        tmp_path_factory.mktemp("sweep"), ibd_matches=SWEEP_MATCHES, sv_calls=calls
    )


def test_sweep_thresholds_are_exclusive_and_ties_are_broken_by_name(spark, sweep):
    shares_df = haplotypes.swept_haplotype_shares(spark, sweep)
    assert collect_sorted(
        shares_df,
        "chrom",
        "isotype",
        "swept_haplotype",
        "hap_share",
        "is_swept",
        "share_rank",
    ) == [
        ("I", "A", "A", 1.0, True, 1),
        ("I", "B", "A", 1.0, True, 2),
        ("I", "C", "A", 0.03, False, 5),
        ("I", "D", "A", 0.04, False, 3),
        ("I", "E", "A", 0.0300001, True, 4),
        ("II", "A", "A", 1.0, False, 1),
        ("II", "B", "A", 1.0, False, 2),
        ("II", "D", "A", 0.0, False, 3),
        ("II", "E", "A", 0.0, False, 4),
    ]


def test_flags_only_long_runs_of_swept_isotypes(spark, sweep):
    swept_runs_df = haplotypes.swept_haplotype_runs(spark, sweep).filter("is_swept_run")
    assert collect_sorted(
        swept_runs_df,
        "isotype",
        "start_pos",
        "stop_pos",
        "isotype_rank",
        "haplotype_rank",
    ) == [
        ("A", 0, 10_000_000, 1, 1),
        ("B", 0, 10_000_000, 2, 1),
        ("E", 6_000_000, 6_300_001, 4, 1),
    ]


def test_sharing_score_is_length_times_group_size(spark, sweep):
    assert collect_sorted(haplotypes.strain_sharing_rank(spark, sweep)) == [
        ("A", 21_000_021, 1),
        ("B", 21_000_021, 2),
        ("C", 900_000, 5),
        ("D", 1_200_020, 3),
        ("E", 900_023, 4),
    ]


def test_run_intervals_include_start_and_exclude_stop(spark, sweep):
    sites_df = haplotypes.svs_on_swept_haplotypes(spark, sweep)
    assert collect_sorted(
        sites_df, "pos", "n_on", "carriers_on", "n_off", "carriers_off"
    ) == [
        (299_999, 3, 2, 1, 1),
        (300_000, 0, 0, 1, 1),
    ]


def test_runs_bridge_segments_dropped_by_min_size(spark, tmp_path):
    matches = [
        make_match("A", "B", 0, 100),
        make_match("A", "B", 110, 205),
        make_match("C", "D", 200, 300),
        make_match("A", "C", 300, 303),
    ]
    runs_df = haplotypes.haplotype_runs(
        spark, write_input_tables(tmp_path, ibd_matches=matches), min_size=10
    )
    assert collect_sorted(
        runs_df, "isotype", "run_no", "haplotype", "start_pos", "stop_pos"
    ) == [
        ("A", 1, "A", 0, 200),
        ("B", 1, "A", 0, 200),
        ("C", 2, "C", 205, 300),
        ("D", 2, "C", 205, 300),
    ]


def test_handles_fifty_thousand_strains_in_one_group(spark):
    strain_expr = "format_string('s%05d', {}) AS strain{}"
    match_exprs = (
        strain_expr.format("id", 1),
        strain_expr.format("id + 1", 2),
        "'I' AS chrom",
        "0L AS start_pos",
        "500000L AS stop_pos",
    )
    groups, strains = segments.compute_segment_groups(
        spark.range(49_999).selectExpr(*match_exprs)
    )
    named_haplotypes = Haplotypes.of(groups, strains)
    assert collect_sorted(segments.homozygosity(named_haplotypes.groups, strains)) == [
        ("I", 0, 500_000, 1, 1.0)
    ]
    assert collect_sorted(sweeps.sum_haplotype_lengths(named_haplotypes.runs())) == [
        ("I", "s00000", 25_000_000_000, *[50_000] * 3, True)
    ]


def test_annotates_megabase_deletion(spark, tmp_path):
    features = [
        feature(1, "gene", 500_000, 501_000, "g"),
        feature(2, "promoter", 900_000, 900_100, "p"),
    ]
    lines = make_text_file_rows(
        "a.vcf", "vcf", [VCF_COLUMN_HEADER, "I\t1\t.\tN\t<DEL>\t.\t.\tEND=1000001"]
    )
    data_dir = write_input_tables(
        tmp_path,
        sv_calls=[call(1, 1, size=1_000_000)],
        feature_tracks=features,
        text_lines=lines,
    )
    effects_df = annotation.predict_transcript_effects(spark, data_dir)
    assert collect_sorted(effects_df, "gene_id", "effect") == [
        ("g", "transcript_ablation")
    ]
    assert collect_sorted(
        annotation.annotate_vcf_tracks(spark, data_dir), "track_info"
    ) == [("promoter=p",)]


def test_missing_genotypes_do_not_count_toward_isotype_match(spark, tmp_path):
    # B differs from A at one site. C and D are called at only two sites, where C differs from A and D matches it.
    genotypes = (
        ["0/0\t0/0\t1/1\t0/0"] * 2
        + ["0/0\t1/1\t./.\t./."]
        + ["0/0\t0/0\t./.\t./."] * 1997
    )
    lines = [
        f"I\t{pos}\t.\tA\tT\t.\t.\t.\tGT\t{row}" for pos, row in enumerate(genotypes)
    ]
    data_dir = write_input_tables(
        tmp_path,
        text_lines=make_text_file_rows(
            "a.vcf", "vcf", [f"{VCF_COLUMN_HEADER}\tFORMAT\tA\tB\tC\tD", *lines]
        ),
    )
    sample_a_pairs_df = isotypes.snp_concordance(spark, data_dir).filter(
        "sample_i = 'A'"
    )
    assert collect_sorted(
        sample_a_pairs_df, "sample_j", "n_compared", "concordance", "same_isotype"
    ) == [
        ("B", 2000, 0.9995, True),
        ("C", 2, 0.0, False),
        ("D", 2, 1.0, None),
    ]


def test_vcf_to_bed_parses_info_and_format_fields_in_any_order(spark, tmp_path):
    info = "ANN=<DEL>|exon|HIGH|t|g|x,<DEL>|later;SUPP=1;SVTYPE=DEL;END=90"
    record = (
        f"I\t5\t.\tN\t<DEL>\t.\t.\t{info}\tTY:GT:CO:ST\tDEL,DUP:1/1:a,b:+-\tNaN:./."
    )
    lines = [f"{VCF_COLUMN_HEADER}\tFORMAT\tA_x\tA_y", record]
    bed_df = ingest.vcf_bed_lines(
        spark,
        write_input_tables(
            tmp_path, caller_vcf_lines=make_text_file_rows("a.vcf", "vcf", lines)
        ),
    )
    site = ("I", 5, 90, 1, "DEL")
    first_annotation = ("<DEL>", "exon", "HIGH", "t", "g")
    assert [row[3:] for row in collect_sorted(bed_df)] == [
        (*site, "+-", "DEL,DUP", "a,b", "A_x", "1/1", *first_annotation),
        (*site, ".", "NaN", ".", "A_y", "./.", *first_annotation),
    ]


def test_matrices_are_merged_split_by_allele_and_encoded(spark, tmp_path):
    header = "CHROM POS MARKER REF ALT"
    lines = make_text_file_rows(
        "a", "gmatrix", [f"{header} B A", "I 5 I_5_T,G_Tc1_DNA N T,G 0/2 0/1"]
    )
    lines += make_text_file_rows(
        "b", "gmatrix", [f"{header} C", "I 9 I_9_T_Tc1_DNA N T 1/1"]
    )
    encoded_df = kinship.combine_repeat_matrices(
        spark, write_input_tables(tmp_path, text_lines=lines)
    )
    assert collect_sorted(encoded_df, "pos", "alt_no", "codes") == [
        (5, 1, "0,-1,-1"),
        (5, 2, "0,1,-1"),
        (9, 1, "-1,-1,1"),
    ]


def test_copy_number_regions_merge_overlapping_but_not_adjacent_intervals(
    spark, tmp_path
):
    calls = [
        call(1, 100, 100),
        call(2, 150, 100),
        call(3, 250, 50, sample_name="B", svtype="DUP"),
        call(4, 301, 50),
    ]
    calls += [
        calls[0],
        call(5, 100, 900, sample_name="C", gt="0/0"),
        call(6, 100, sample_name="D", svtype="INV"),
    ]
    assert collect_sorted(
        genetics.copy_number_regions(
            spark, write_input_tables(tmp_path, sv_calls=calls)
        )
    ) == [
        ("I", 100, 300, 3, 2, 1, 1, 2, 0.5),
        ("I", 301, 351, 1, 1, 1, 0, 1, 0.25),
    ]


def test_builds_transcript_regions_from_gtf_and_predicts_fusions(spark, tmp_path):
    features_by_transcript = {
        ("a", "I", "+"): [
            ("exon", 1, 20),
            ("exon", 41, 60),
            ("CDS", 11, 20),
            ("CDS", 41, 47),
            ("stop_codon", 48, 50),
        ],
        ("b", "II", "-"): [("exon", 101, 120), ("exon", 141, 160), ("CDS", 101, 147)],
        ("c", "I", "."): [("exon", 1, 9)],
    }
    lines = [
        f'{chrom}\tmade_up\t{feature_type}\t{start}\t{end}\t.\t{strand}\t.\tgene_id "g{name}"; transcript_id "{name}";\n'
        for (name, chrom, strand), features in features_by_transcript.items()
        for feature_type, start, end in features
    ]
    (tmp_path / "genes.gtf.gz").write_bytes(
        gzip.compress("".join(["#!comment\n", *lines]).encode())
    )
    regions_df = annotation.build_transcript_regions(
        spark, "", str(tmp_path), str(tmp_path / "genes.gtf.gz")
    )
    assert collect_sorted(
        regions_df,
        "transcript_id",
        "region_no",
        "region",
        "first_pos",
        "last_pos",
        "coding_before",
    ) == [
        ("a", 1, "utr5", 1, 10, 0),
        ("a", 2, "coding", 11, 20, 0),
        ("a", 3, "intron", 21, 40, 10),
        ("a", 4, "coding", 41, 50, 10),
        ("a", 5, "utr3", 51, 60, 20),
        ("b", 1, "utr5", 148, 160, 0),
        ("b", 2, "coding", 141, 147, 0),
        ("b", 3, "intron", 121, 140, 7),
        ("b", 4, "coding", 101, 120, 7),
    ]
    assert collect_sorted(
        VersionedTable(spark, str(tmp_path / "unusable_transcripts")).read()
    ) == [("c", "no_single_strand")]

    alleles = ["N]II:130]", "[II:130[N", "N]II:150]", "N[II:130[", "N]II:130["]
    calls = [
        call(call_id, 30, None, svtype="BND", alt_allele=allele)
        for call_id, allele in enumerate(alleles)
    ]
    data_dir = write_input_tables(
        tmp_path / "data", sv_calls=[*calls, calls[0] | {"call_id": 9}]
    )
    fusions_df = annotation.predict_gene_fusions(
        spark, data_dir, str(tmp_path / "transcript_regions")
    )
    assert collect_sorted(
        fusions_df, "first_call_id", "head_transcript", "tail_transcript", "in_frame"
    ) == [
        (0, "a", "b", True),
        (1, "b", "a", True),
        (2, "a", "b", None),
    ]
