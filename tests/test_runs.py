"""Test interrupting, resuming and rerunning staged pipelines."""

import pytest

from svframes.definitions import build_sql_statement
from svframes.plans import repeat_run
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    lines_of,
    list_part_files,
    read_delimited_parts,
    collect_sorted,
)
from tests.tables import call, write_input_tables, feature, make_hit

SAMPLES = ("A", "B", "no_recall")
MANIFEST = [
    dict(sample_name=name, file_name=name + suffix)
    for name in SAMPLES
    for suffix in (".bam", ".bam.bai")
]
CALLS = [
    call(1),
    call(2, 1020, call_set="recall"),
    call(3, 1020, call_set="smoove"),
    call(4, sample_name="B", gt="0/1"),
    call(5, 1020, sample_name="B", call_set="recall"),
    call(6, 9000, sample_name="B"),
    call(7, sample_name="no_recall"),
    call(8, sample_name="unlisted"),
    call(9, sample_name="unlisted", call_set="recall"),
]
MATRIX = [
    ("I", 1000, 1500, "DEL", 2, 1.0, "1,1"),
    ("I", 9000, 9500, "DEL", 2, 0.5, "-1,1"),
]


def read_latest_trace(out_dir) -> dict[str, tuple]:
    """Return the status and output directory of each stage in the latest run."""
    _, *rows = (
        line.split("\t") for line in lines_of(max((out_dir / "trace").glob("run-*")))
    )
    return {
        stage: (status, out_dir / stage_dir) for stage, status, _, stage_dir in rows
    }


def stages_with_status(status: str, out_dir) -> set[str]:
    return {
        stage
        for stage, (stage_status, _) in read_latest_trace(out_dir).items()
        if stage_status == status
    }


def read_published_text(out_dir) -> dict:
    """Return the distinct lines of each text output in the latest run, keyed by relative directory."""
    lines_by_output = {}
    for _, stage_dir in read_latest_trace(out_dir).values():
        for part in list_part_files(stage_dir):
            if part.suffix != ".parquet":
                lines_by_output.setdefault(
                    part.parent.relative_to(out_dir), set()
                ).update(lines_of(part))
    return lines_by_output


def interrupt(*_, **__):
    raise InterruptedError


@pytest.fixture
def study(tmp_path) -> str:
    genes = [feature(1, "gene", 900, 2000, "g1")]
    return write_input_tables(
        tmp_path / "data",
        sample_manifest=MANIFEST,
        sv_calls=CALLS,
        feature_tracks=genes,
    )


def test_repeat_run_resumes(spark, tiny, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(repeat_run, "publish_kinship", interrupt)
        repeat_run.repeat_kinship_run(spark, tiny, str(tmp_path))

    kinship_df = repeat_run.repeat_kinship_run(spark, tiny, str(tmp_path))
    assert stages_with_status("completed", tmp_path) == {"kinship"}
    assert_matches_sql(kinship_df, tiny, build_sql_statement("repeat_kinship_run"))
    assert {path.name for path in read_published_text(tmp_path)} >= {
        "kinship.tsv",
        "components.tsv",
        "class_set=Unknown",
    }

    assert_same_rows(
        repeat_run.repeat_kinship_run(spark, tiny, str(tmp_path)), kinship_df
    )
    assert not stages_with_status("completed", tmp_path)


def test_repeat_run_handles_marker_collisions_malformed_keys_nulls_and_duplicates(
    spark, tmp_path
):
    # The names and sequences are synthetic test data.
    alleles = dict(ref_allele="A", alt_allele="T", svtype="INS")
    base_contig = alleles | dict(
        chrom="I", pos=5, contig="ACGT", group_gt="1/1", samples="A:PASS"
    )
    contigs = [
        base_contig | dict(line_no=1),
        base_contig | dict(line_no=2, group_gt="0/1"),
        base_contig | dict(line_no=3, contig=None),
    ]
    base_call = alleles | dict(
        chrom="CONTIGS=",
        pos=-9,
        variant_id="",
        svlen=1,
        caller="",
        ann="",
        samples="A,B",
    )
    calls = [
        *[base_call | dict(end_pos=-2, gt_ft="1/1:PASS,0/0:Low")] * 2,
        base_call | dict(end_pos=4, gt_ft="0/1:PASS,0/0:PASS"),
        base_call | dict(end_pos=None, gt_ft="1/1:PASS,1/1:PASS"),
    ]
    hits = [
        *[make_hit("CONTIGS=1-3=I_5", 9, None, None)] * 2,
        make_hit("CONTIGS=--9--2_INS", 9, "x", "Low_complexity"),
        make_hit("CONTIGS=--9-4_INS", 9, "x_Low", "complexity"),
        make_hit("", 9, "y", "DNA"),
        make_hit(None, 9, "y", "DNA"),
    ]
    data_dir = write_input_tables(
        tmp_path / "data", sv_contigs=contigs, refseq_calls=calls, repeat_hits=hits
    )
    kinship_df = repeat_run.repeat_kinship_run(spark, data_dir, str(tmp_path))
    assert collect_sorted(kinship_df) == [
        ("A", "A", 2, 1),
        ("A", "B", -2, 1),
        ("B", "A", -2, 1),
        ("B", "B", 2, 1),
    ]

    stage_dirs = {
        stage: stage_dir
        for stage, (_, stage_dir) in read_latest_trace(tmp_path).items()
    }
    for stage, expected_count in {"contig_hits": 4, "refseq_hits": 3}.items():
        assert (
            spark.read.parquet(str(stage_dirs[stage] / "matched_hits")).count()
            == expected_count
        )
    for stage, name, expected_genotypes in [
        ("contig_matrices", "SimpleRepeats", ["1/1"]),
        ("contig_matrices", "All_Repeats", ["1/1"]),
        ("refseq_matrices", "Unknown", ["1/1", "NA"]),
        ("refseq_matrices", "Transposon", ["0/1", "0/0"]),
        ("refseq_matrices", "All_Repeats", ["1/1", "0/0"]),
    ]:
        _, [row] = read_delimited_parts(
            stage_dirs[stage] / "matrices" / f"class_set={name}"
        )
        assert row[5:] == expected_genotypes
