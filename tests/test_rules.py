"""Test error-prone rules on small inputs against hand-computed results."""

import pytest

from svframes.plans import annotation, haplotypes, isotypes, kinship, repeats
from tests.comparison import collect_sorted
from tests.tables import (
    call,
    write_input_tables,
    feature,
    make_hit,
    make_match,
    make_text_file_rows,
)


def test_gene_effects_at_feature_boundaries(spark, tmp_path):
    features = [feature(1, "gene", 100, 200, "g"), feature(2, "exon", 150, 160, "g")]
    intervals = [(50, 100), (50, 101), (140, 150), (140, 151), (200, 101), (201, 300)]
    calls = [
        call(call_id, pos, end_pos=end) for call_id, (pos, end) in enumerate(intervals)
    ]
    effects_df = annotation.annotate_gene_effects(
        spark, write_input_tables(tmp_path, sv_calls=calls, feature_tracks=features)
    )
    assert [row[3] for row in collect_sorted(effects_df)] == [
        None,
        "intron",
        "whole_gene",
        "intron",
        "exon",
        None,
    ]


def test_selects_best_hit_across_classes_and_candidate_contigs(spark, tmp_path):
    base_contig = dict(
        chrom="I", pos=5, ref_allele="A", alt_allele="T", svtype="INS", contig="ACGT"
    )
    contigs = [
        base_contig | dict(line_no=1, group_gt="0/1", samples="A:PASS,B:MinGQ,C"),
        base_contig | dict(line_no=2, group_gt="1/1", samples="D:.", ref_allele="AC"),
        base_contig | dict(line_no=3, group_gt="1/1", samples="A:."),
        base_contig | dict(line_no=4, group_gt=None, samples="E:."),
    ]
    hits = [
        make_hit("CONTIGS=1-4=I_5", 90, "(AT)n", "Simple_repeat"),
        make_hit("CONTIGS=1-4=I_5", 80, "Tc1", "DNA"),
        make_hit("CONTIGS=2-2=I_5", 85, "Tc1", "DNA"),
    ]
    data_dir = write_input_tables(tmp_path, sv_contigs=contigs, repeat_hits=hits)
    actual = collect_sorted(
        repeats.contig_repeat_genotypes(spark, data_dir),
        "class_set",
        "marker",
        "sample_name",
        "gt",
    )
    assert actual == [("SimpleRepeats", "I_5_T_(AT)n_Simple_repeat", "A", "1/1")]


def test_frequency_filter_counts_each_line_once_per_allele(spark, tmp_path):
    header = "CHROM POS MARKER REF ALT " + " ".join("abcdefghij")
    lines = [
        "I 1 rare A T 1/1" + " 0/0" * 9,
        "I 1 rare A T,G" + " 0/0" * 10,
        "I 1 common A T 1/1" + " 0/0" * 9,
        "I 1 common A G" + " 0/0" * 10,
    ]
    data_dir = write_input_tables(
        tmp_path, text_lines=make_text_file_rows("m.tsv", "gmatrix", [header, *lines])
    )
    filtered_df = kinship.filter_repeat_matrices(spark, data_dir)
    assert collect_sorted(filtered_df, "marker", "alt_no") == [
        ("common", 1),
        ("common", 2),
    ]


def test_runs_break_at_segments_without_a_haplotype(spark, tmp_path):
    matches = [
        make_match("A", "B", 0, 10),
        make_match("B", "A", 10, 20),
        make_match("B", "PX174", 30, 50),
        make_match("A", "B", 40, 50),
    ]
    runs_df = haplotypes.haplotype_runs(
        spark, write_input_tables(tmp_path, ibd_matches=matches)
    )
    assert collect_sorted(
        runs_df, "isotype", "run_no", "haplotype", "start_pos", "stop_pos"
    ) == [
        ("A", 1, "B", 0, 20),
        ("A", 3, "B", 40, 50),
        ("B", 1, "B", 0, 20),
        ("B", 3, "B", 30, 50),
        ("RC301", 2, "B", 30, 50),
    ]


@pytest.fixture
def chain_of_strains(tmp_path) -> str:
    strains = [
        dict(strain=name, coverage=30.0, isotype=name[0])
        for name in ("a", "b", "c", "LSJ1")
    ]
    discordance_by_pair = {
        ("a", "b"): 699,
        ("c", "b"): 0,
        ("a", "c"): 700,
        ("a", "LSJ1"): 5000,
        ("a", "shallow"): 0,
    }
    pairs = [
        dict(strain_i=strain_i, strain_j=strain_j, discordance=count)
        for (strain_i, strain_j), count in discordance_by_pair.items()
    ]
    return write_input_tables(
        tmp_path,
        strains=[*strains, dict(strain="shallow", coverage=20.0)],
        strain_pairs=pairs,
    )


def test_adds_one_self_pair_for_unmatched_lab_strain(spark, chain_of_strains):
    added_pairs_df = isotypes.strain_concordance(spark, chain_of_strains).filter(
        "is_added"
    )
    assert collect_sorted(added_pairs_df) == [("LSJ1", "LSJ1", 0, 1.0, True, True)]


def test_groups_use_direct_neighbours_and_components_are_transitive(
    spark, chain_of_strains
):
    groups = collect_sorted(
        isotypes.isotype_groups(spark, chain_of_strains), "group_no", "strain"
    )
    assert groups == [
        (0, "LSJ1"),
        (2, "a"),
        (2, "b"),
        (3, "a"),
        (3, "b"),
        (3, "c"),
        (4, "b"),
        (4, "c"),
    ]
    components = collect_sorted(
        isotypes.isotype_components(spark, chain_of_strains),
        "strain",
        "component",
        "is_clique",
    )
    assert components == [
        ("LSJ1", "LSJ1", True),
        ("a", "a", False),
        ("b", "a", False),
        ("c", "a", False),
    ]
