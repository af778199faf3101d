"""Compare sketch estimates and similarity search with exact results."""

import random
from itertools import combinations

import numpy as np
import pytest

from svframes.definitions import build_sql_statement
from svframes.operators.sketches import estimate_sample_similarity
from svframes.plans import repeats, reports
from svframes.sources.inputs import read_call_set
from tests.comparison import collect_sorted, run_sql
from tests.tables import call, write_input_tables


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write samples with more sites than a sketch can represent exactly. A and B have identical sites."""
    positions = {
        "A": range(30_000),
        "B": range(29_999, -1, -1),
        "C": range(15_000, 50_000),
        "D": range(10),
    }
    sites = [
        (call_set, name, pos)
        for call_set in ("manta", "recall")
        for name in positions
        for pos in positions[name]
    ]
    calls = [
        call(n, pos, call_set=call_set, sample_name=name)
        for n, (call_set, name, pos) in enumerate(sites)
    ]
    return write_input_tables(tmp_path_factory.mktemp("crowded"), sv_calls=calls)


def collect_sites_per_sample(
    data_dir: str, site_cols: str, condition: str
) -> dict[str, set]:
    table = run_sql(
        data_dir,
        f"SELECT sample_name, {site_cols} FROM ({build_sql_statement('distinct_calls')}) WHERE {condition}",
    )
    sites = {}
    for name, *site_key in zip(*(column.to_pylist() for column in table.columns)):
        sites.setdefault(name, set()).add(tuple(site_key))
    return dict(sorted(sites.items()))


@pytest.mark.parametrize("tables", ["awkward", "crowded"])
def test_discovery_curve(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    discovery_filter = "call_set IN ('manta', 'smoove') AND filter_status = 'PASS'"
    sites = collect_sites_per_sample(
        data_dir, "chrom, pos, end_pos, svtype", discovery_filter
    )
    actual = collect_sorted(reports.approx_distinct_sites(spark, data_dir))
    seen_sites = set()
    assert [row[:2] for row in actual] == [
        (name, sample_no) for sample_no, name in enumerate(sites, 1)
    ]
    for name, _, site_count, cumulative_count in actual:
        seen_sites |= sites[name]
        assert (site_count, cumulative_count) == pytest.approx(
            (len(sites[name]), len(seen_sites)), rel=0.03, abs=1
        )


@pytest.mark.parametrize("tables", ["awkward", "crowded"])
def test_sample_similarity(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sites = collect_sites_per_sample(
        data_dir, "chrom, pos, call_end, alt_allele", "call_set = 'recall' AND carrier"
    )
    actual = collect_sorted(reports.approx_sample_similarity(spark, data_dir))
    assert [row[:2] for row in actual] == list(combinations(sites, 2))
    for sample_a, sample_b, jaccard in actual:
        exact = len(sites[sample_a] & sites[sample_b]) / len(
            sites[sample_a] | sites[sample_b]
        )
        assert jaccard == (1 if exact == 1 else pytest.approx(exact, abs=0.03))


def test_sample_similarity_with_subsampled_sites(spark, crowded):
    large_samples_df = read_call_set(spark, crowded, "recall").filter(
        "sample_name != 'D'"
    )
    sim_ab, sim_ac, sim_bc = (
        jaccard
        for *_, jaccard in collect_sorted(estimate_sample_similarity(large_samples_df))
    )
    assert (
        sim_ab == 1
        and sim_ac == sim_bc == pytest.approx(0.3, abs=0.02)
        and sim_ac != 0.3
    )


@pytest.mark.parametrize("tables", ["awkward", "medium"])
def test_size_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    source_sql = f"({build_sql_statement('distinct_calls')}) WHERE size IS NOT NULL"
    groups = run_sql(
        data_dir,
        f"SELECT call_set, svtype, list(size) AS sizes FROM {source_sql} GROUP BY ALL",
    ).to_pylist()
    sizes = {
        (group["call_set"], group["svtype"]): np.array(group["sizes"])
        for group in groups
    }
    actual = collect_sorted(reports.approx_size_quantiles(spark, data_dir))
    assert len(actual) == 7 * len(sizes)
    for call_set, svtype, pct, n_calls, size in actual:
        group_sizes = sizes[call_set, svtype]
        assert n_calls == len(group_sizes) and size in group_sizes
        assert (group_sizes < size).sum() <= (pct + 0.5) / 100 * n_calls + 1
        assert (group_sizes <= size).sum() >= (pct - 0.5) / 100 * n_calls - 1


def similar_by_brute_force(contigs: list[dict]) -> set[tuple]:
    first_by_variant = {}
    for row in sorted(contigs, key=lambda row: row["line_no"]):
        first_by_variant.setdefault(
            (row["chrom"], row["pos"], row["ref_allele"], row["alt_allele"]), row
        )
    sequences = {
        row["line_no"]: row["contig"] or "" for row in first_by_variant.values()
    }
    kmers = {
        line_no: {seq[i : i + 21] for i in range(len(seq) - 20)}
        for line_no, seq in sequences.items()
        if seq[20:]
    }
    scored = (
        (a, b, len(kmers[a] & kmers[b]) / len(kmers[a] | kmers[b]))
        for a, b in combinations(kmers, 2)
    )
    return {pair for pair in scored if pair[2] >= 0.8}


def test_similar_contigs_with_many_duplicates(spark, awkward, awkward_rows):
    expected = similar_by_brute_force(awkward_rows["sv_contigs"])
    assert collect_sorted(repeats.similar_contigs(spark, awkward)) == sorted(expected)


def test_similar_contigs_near_threshold(spark, tmp_path):
    # Synthetic sequence families whose members differ by a few bases.
    rng, sequences = random.Random(8), ["A" * 21, "A" * 50, "Ω" * 21, "Ω" * 30]
    for _ in range(12):
        ancestor = rng.choices("ACGT", k=600)
        sequences += [
            "".join("N" if rng.random() < 0.003 else base for base in ancestor)
            for _ in range(10)
        ]
    contigs = [
        dict(
            line_no=line_no,
            chrom="I",
            pos=line_no,
            ref_allele="A",
            alt_allele="T",
            contig=seq,
        )
        for line_no, seq in enumerate(sequences, 1)
    ]
    actual = collect_sorted(
        repeats.similar_contigs(spark, write_input_tables(tmp_path, sv_contigs=contigs))
    )
    expected = similar_by_brute_force(contigs)
    assert len(actual) == len(set(actual)) >= 0.98 * len(expected) > 100
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected
