"""Compare PCA, LD pruning and sample clustering with reference computations."""

import random
from itertools import product

import numpy as np
import pytest

from svframes.catalog import JOBS
from svframes.definitions import build_sql_statement
from svframes.operators import decomposition, linkage, relationship
from svframes.plans import genetics, kinship, learning
from tests.comparison import assert_matches_sql, collect_sorted, run_sql
from tests.tables import call, write_input_tables

GENOTYPE_BY_DOSAGE = {0: "0/0", 1: "0/1", 2: "1/1", None: "./."}


def make_recall_rows(
    matrix: list[list[int | None]], spacing: int = 30_000
) -> list[dict]:
    """Build re-genotyped calls from a site-by-sample dosage matrix."""
    cells = [
        (site, sample, dosage)
        for site, row in enumerate(matrix)
        for sample, dosage in enumerate(row)
    ]
    return [
        call(
            call_id,
            1 + spacing * site,
            call_set="recall",
            sample_name=f"S{sample:03d}",
            gt=GENOTYPE_BY_DOSAGE[dosage],
        )
        for call_id, (site, sample, dosage) in enumerate(cells)
    ]


@pytest.fixture(scope="module")
def linked_matrix() -> list[list[int | None]]:
    """Return a dosage matrix with correlated adjacent sites and more samples than fit in a 64-bit word."""
    rng, rows = random.Random(4), [[0] * 70]
    for _ in range(50):
        resample_rate = rng.choice([0.05, 0.2, 0.9])
        rows.append(
            [
                (
                    rng.choice([0, 1, 2, 2, None])
                    if rng.random() < resample_rate
                    else dosage
                )
                for dosage in rows[-1]
            ]
        )
    return [*rows, [None] * 70]


@pytest.fixture(scope="module")
def linked(tmp_path_factory, linked_matrix) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("linked"), sv_calls=make_recall_rows(linked_matrix)
    )


def to_kinship_matrix(pairs) -> np.ndarray:
    return pairs.pivot(
        index="sample_i", columns="sample_j", values="kinship"
    ).to_numpy()


def assert_components(actual, matrix: np.ndarray) -> None:
    """Assert that PCA scores are orthogonal, decrease in variance and reproduce the centred data's Gram matrix."""
    centred = matrix - matrix.mean(axis=0)
    variances = np.linalg.eigvalsh(np.cov(matrix, rowvar=False))[::-1]
    variances = variances[variances > 1e-10 * variances[0]]
    scores = actual.pivot(
        index="sample_name", columns="component", values="score"
    ).to_numpy()
    np.testing.assert_allclose(
        actual.groupby("component").pc_variance.first(),
        variances,
        rtol=1e-6,
        atol=1e-12,
    )
    np.testing.assert_allclose(
        scores.T @ scores / (len(matrix) - 1), np.diag(variances), atol=1e-9
    )
    np.testing.assert_allclose(scores @ scores.T, centred @ centred.T, atol=1e-8)


def test_filtered_repeat_pca(spark, awkward):
    actual = kinship.filtered_repeat_pca(spark, awkward).toPandas()
    assert_components(
        actual,
        to_kinship_matrix(
            run_sql(awkward, build_sql_statement("filtered_repeat_kinship")).to_pandas()
        ),
    )
    assert actual.groupby("component").variance_share.first().sum() == pytest.approx(1)


def test_pca_matches_reference_when_matrix_exceeds_task_limit(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(decomposition, "CELLS_PER_TASK", 80)
    matrix = to_kinship_matrix(
        run_sql(awkward, build_sql_statement("filtered_repeat_kinship")).to_pandas()
    )
    assert matrix.size > 80
    assert_components(kinship.filtered_repeat_pca(spark, awkward).toPandas(), matrix)


def test_pca_uses_block_rotations_for_small_cohorts(spark, awkward, monkeypatch):
    original_rotate = decomposition._rotate

    def checked_rotate(columns):
        if len(columns) == len(columns["cells"][0]):
            raise ValueError("one group holds the whole matrix")
        return original_rotate(columns)

    monkeypatch.setattr(decomposition, "_rotate", checked_rotate)
    matrix = to_kinship_matrix(
        run_sql(awkward, build_sql_statement("filtered_repeat_kinship")).to_pandas()
    )
    assert_components(kinship.filtered_repeat_pca(spark, awkward).toPandas(), matrix)


def test_repeat_pca_by_class(spark, awkward):
    actual = kinship.repeat_pca_by_class(spark, awkward).toPandas()
    expected = run_sql(
        awkward, build_sql_statement("repeat_kinship_by_class")
    ).to_pandas()
    assert set(actual.class_set) == set(expected.class_set)
    for class_set, pairs in expected.groupby("class_set"):
        assert_components(
            actual[actual.class_set == class_set], to_kinship_matrix(pairs)
        )


@pytest.mark.parametrize("job", ["sv_kinship", "pairwise_snp_discordance"])
def test_blockwise_pairwise_matrices_match_reference_sql(
    spark, awkward, monkeypatch, job
):
    monkeypatch.setattr(relationship, "SAMPLES_PER_BLOCK", 5)
    assert_matches_sql(JOBS[job](spark, awkward), awkward, build_sql_statement(job))


@pytest.mark.parametrize("unrolled_words", [1, 2])
def test_linkage_with_more_than_64_samples(spark, linked, monkeypatch, unrolled_words):
    monkeypatch.setattr(linkage, "_UNROLLED_WORDS", unrolled_words)
    assert_matches_sql(
        genetics.sv_linkage_pairs(spark, linked),
        linked,
        build_sql_statement("sv_linkage_pairs"),
    )


def greedy_tags(ordered_sites: list[int], conflicts: set[frozenset]) -> dict[int, int]:
    retained_sites, tags = [], {}
    for site in ordered_sites:
        tags[site] = next(
            (tag for tag in retained_sites if frozenset((tag, site)) in conflicts), site
        )
        if tags[site] == site:
            retained_sites.append(site)
    return tags


def expected_tags(data_dir: str) -> dict[int, int]:
    sites = (
        run_sql(data_dir, build_sql_statement("site_allele_frequencies"))
        .to_pandas()
        .query("0.05 <= af <= 0.95")
    )
    pairs = (
        run_sql(data_dir, build_sql_statement("sv_linkage_pairs"))
        .to_pandas()
        .query("r2 > 0.5 + 1e-12")
    )
    conflicts = set(map(frozenset, zip(pairs.site_a, pairs.site_b)))
    return greedy_tags(
        list(sites.sort_values(["chrom", "pos", "site_id"]).site_id), conflicts
    )


@pytest.mark.parametrize("tables", ["linked", "awkward", "small"])
def test_ld_pruning_matches_greedy_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = sorted(
        (site, site == tag, tag) for site, tag in expected_tags(data_dir).items()
    )
    assert (
        collect_sorted(
            genetics.prune_linked_sites(spark, data_dir),
            "site_id",
            "kept",
            "tag_site_id",
        )
        == expected
    )


def test_greedy_tagging_is_exact_when_conflict_chains_span_tasks(spark):
    rng = random.Random(5)
    pairs = [
        (site, site + step)
        for site in range(150)
        for step in (1, 2, 5)
        if step == 1 or rng.random() < 0.2
    ]
    conflicts_df = spark.createDataFrame(
        [("I", site_a, site_a, site_b, site_b) for site_a, site_b in pairs],
        "chrom string, site_id bigint, pos bigint, later_id bigint, later_pos bigint",
    )
    tags = greedy_tags(list(range(160)), set(map(frozenset, pairs)))
    expected = [(site, tag) for site, tag in tags.items() if site != tag]
    assert (
        collect_sorted(linkage.tag_sites(conflicts_df, conflicts_per_task=80))
        == expected
    )


def test_pruned_pca_uses_only_retained_sites(spark, linked, linked_matrix):
    retained_indexes = [
        site // 70 for site, tag in expected_tags(linked).items() if site == tag
    ]
    dosages = np.array(linked_matrix, dtype=float)[retained_indexes]
    p = np.nanmean(dosages, axis=1, keepdims=True) / 2
    centred = np.nan_to_num(dosages - 2 * p)
    assert 5 < len(retained_indexes) < 45
    assert_components(
        genetics.pruned_sv_pca(spark, linked).toPandas(),
        centred.T @ centred / (2 * p * (1 - p)).sum(),
    )


def test_clustering_minimizes_within_cluster_sum_of_squares(spark, tmp_path):
    rng = random.Random(6)
    data_dir = write_input_tables(
        tmp_path,
        sv_calls=make_recall_rows(
            [rng.choices([0, 1, 2, None], k=7) for _ in range(12)]
        ),
    )
    points = to_kinship_matrix(
        run_sql(data_dir, build_sql_statement("sv_kinship")).to_pandas()
    )

    def centroid_distances(labels: np.ndarray) -> np.ndarray:
        return np.linalg.norm(
            points - [points[labels == label].mean(axis=0) for label in labels], axis=1
        )

    actual = (
        learning.cluster_samples(spark, data_dir).toPandas().sort_values("sample_name")
    )
    min_inertia = min(
        (centroid_distances(np.array((0, *labels))) ** 2).sum()
        for labels in product(range(4), repeat=6)
    )
    assert list(actual.cluster_no.unique()) == [1, 2, 3, 4]
    np.testing.assert_allclose(
        actual.distance, centroid_distances(actual.cluster_no.to_numpy()), atol=1e-8
    )
    assert (actual.distance**2).sum() == pytest.approx(min_inertia)


def test_identical_samples_produce_fewer_clusters(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, sv_calls=make_recall_rows([[0, 2, 0, 2, 0], [1, 0, 1, 0, 1]])
    )
    actual = collect_sorted(
        learning.cluster_samples(spark, data_dir), "sample_name", "cluster_no"
    )
    assert [cluster for _, cluster in actual] == [1, 2, 1, 2, 1]
