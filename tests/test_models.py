"""Test model quality on held-out data and check that held-out values never leak into training."""

import numpy as np
import pytest

from svframes.definitions import build_sql_statement
from svframes.models import imputation
from svframes.plans import learning
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    read_delimited_parts,
    run_sql,
)
from tests.tables import write_input_tables


def read_report(path) -> list[dict]:
    header, rows = read_delimited_parts(path)
    return [dict(zip(header, row)) for row in rows]


def area_under_curve(scores, labels) -> float:
    ranks = scores.rank(na_option="top")
    n_positive = labels.sum()
    return (ranks[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )


def test_confirmation_model_outperforms_qual_and_can_be_reloaded(
    spark, medium, tmp_path
):
    predictions_df = learning.learn_call_confirmation(spark, medium, str(tmp_path))
    quals = run_sql(medium, "SELECT DISTINCT call_id, qual FROM sv_calls").to_pandas()
    test_set = predictions_df.where("held_out").toPandas().merge(quals)
    model_auc, qual_auc = (
        area_under_curve(test_set[name], test_set.confirmed)
        for name in ("probability", "qual")
    )
    assert model_auc >= qual_auc + 0.03
    reported_auc = {
        row["ranking"]: float(row["auc"])
        for row in read_report(tmp_path / "held_out_quality.tsv")
    }
    assert reported_auc == pytest.approx(
        {"model": model_auc, "qual": qual_auc}, abs=0.002
    )

    scored_df = learning.score_call_confirmation(spark, medium, str(tmp_path / "model"))
    assert_same_rows(scored_df, predictions_df.select("call_id", "probability"))


def test_confirmation_labels_match_sql_and_held_out_labels_do_not_leak(
    spark, awkward, awkward_rows, tmp_path
):
    predictions_df = learning.learn_call_confirmation(spark, awkward)
    labels_sql = f"""
        WITH calls AS ({build_sql_statement("distinct_calls")})
        SELECT call_id, EXISTS (
            FROM calls b WHERE b.call_set = 'smoove' AND b.sample_name = a.sample_name AND b.chrom = a.chrom
                AND abs(b.pos - a.pos) <= 1000 AND abs(b.call_end - a.call_end) <= 1000
        ) AS confirmed, chrom = 'X' AS held_out
        FROM calls a WHERE call_set = 'manta'"""
    assert_matches_sql(
        predictions_df.where("probability BETWEEN 0 AND 1").drop("probability"),
        awkward,
        labels_sql,
    )

    modified_calls = [
        row
        for row in awkward_rows["sv_calls"]
        if (row["call_set"], row["chrom"]) != ("smoove", "X")
    ]
    retrained_df = learning.learn_call_confirmation(
        spark, write_input_tables(tmp_path, sv_calls=modified_calls)
    )
    assert_same_rows(retrained_df.drop("confirmed"), predictions_df.drop("confirmed"))


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_imputation_outperforms_site_mean_baseline(spark, request, tables, tmp_path):
    cells = learning.impute_recall_genotypes(
        spark, request.getfixturevalue(tables), str(tmp_path)
    ).toPandas()
    site_means = cells[~cells.held_out].groupby("site_id")["observed"].mean()
    test_set = cells[cells.held_out]
    model_mse = ((test_set.imputed - test_set.observed) ** 2).mean()
    baseline_mse = (
        (test_set.site_id.map(site_means).fillna(0) - test_set.observed) ** 2
    ).mean()
    assert model_mse < 0.97 * baseline_mse
    [report] = read_report(tmp_path / "held_out_error.tsv")
    assert (float(report["model_mse"]), float(report["baseline_mse"])) == pytest.approx(
        (model_mse, baseline_mse)
    )


def test_imputation_fills_all_cells_and_held_out_values_do_not_leak(
    spark, awkward, awkward_rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(imputation, "PANEL_SAMPLES", 5)
    imputed_df = learning.impute_recall_genotypes(spark, awkward)
    cells_sql = f"""
        WITH records AS ({build_sql_statement("recall_records")})
        SELECT site_id, sample_name, dosage AS observed, coalesce(call_id % 10 = 0 AND dosage >= 0, false) AS held_out
        FROM (
            SELECT DISTINCT site_id, unnest((SELECT list(DISTINCT sample_name) FROM records)) AS sample_name
            FROM records
        )
        LEFT JOIN records USING (site_id, sample_name)"""
    valid_df = imputed_df.where(
        "imputed BETWEEN 0 AND 2 AND (held_out OR observed IS NULL OR imputed = observed)"
    )
    assert_matches_sql(valid_df.drop("imputed"), awkward, cells_sql)

    modified_calls = [
        row | {"gt": "1/1"} if row["call_id"] % 10 == 0 else row
        for row in awkward_rows["sv_calls"]
    ]
    retrained_df = learning.impute_recall_genotypes(
        spark, write_input_tables(tmp_path, sv_calls=modified_calls)
    )
    assert_same_rows(
        retrained_df.drop("observed", "held_out"),
        imputed_df.drop("observed", "held_out"),
    )


def test_imputed_dosages_are_independent_of_panel_size(spark, awkward, monkeypatch):
    def run_imputation():
        return (
            learning.impute_recall_genotypes(spark, awkward)
            .toPandas()
            .sort_values(["site_id", "sample_name"])
        )

    expected = run_imputation()
    monkeypatch.setattr(imputation, "PANEL_SAMPLES", 5)
    assert expected.sample_name.nunique() > 5
    np.testing.assert_allclose(run_imputation().imputed, expected.imputed, atol=1e-9)


def test_imputation_regresses_each_sample_on_all_others_across_panels(
    spark, monkeypatch
):
    monkeypatch.setattr(imputation, "PANEL_SAMPLES", 4)
    dosages = np.random.default_rng(3).choice([0, 1, 2, np.nan], size=(30, 11))
    means = np.nanmean(dosages, axis=1)
    nullable_dosages = [
        [None if np.isnan(cell) else int(cell) for cell in row] for row in dosages
    ]
    rows = [
        (site, float(means[site]), cells, cells)
        for site, cells in enumerate(nullable_dosages)
    ]
    sites = spark.createDataFrame(
        rows, "site_id long, mean double, cells array<int>, observed array<int>"
    )
    actual = (
        imputation._predict_from_kinship(sites, *dosages.shape)
        .toPandas()
        .pivot(index="site_id", columns="sample_no")
    )

    centred = np.nan_to_num(dosages - means[:, None])
    kinship = centred.T @ centred / (
        means * (1 - means / 2)
    ).sum() + imputation.KINSHIP_RIDGE * np.eye(11)
    for sample in range(11):
        others_mask = np.arange(11) != sample
        weights = np.linalg.solve(
            kinship[others_mask][:, others_mask], kinship[others_mask, sample]
        )
        np.testing.assert_allclose(
            actual.by_kin[sample], centred[:, others_mask] @ weights, atol=1e-10
        )
    np.testing.assert_array_equal(actual.dosage, dosages)


def test_repeat_classifier_outperforms_majority_class_baseline(spark, medium, tmp_path):
    sites = learning.classify_unknown_repeats(spark, medium, str(tmp_path)).toPandas()
    train_set, test_set = (
        sites[sites.held_out == held_out].dropna(subset="known_class")
        for held_out in (False, True)
    )
    model_acc = (test_set.predicted_class == test_set.known_class).mean()
    baseline_acc = (test_set.known_class == train_set.known_class.mode()[0]).mean()
    assert model_acc > baseline_acc + 0.1
    [report] = read_report(tmp_path / "held_out_accuracy.tsv")
    assert (
        float(report["model_accuracy"]),
        float(report["baseline_accuracy"]),
    ) == pytest.approx((model_acc, baseline_acc))


def test_repeat_labels_match_sql_and_held_out_labels_do_not_leak(
    spark, awkward, awkward_rows, tmp_path
):
    predictions_df = learning.classify_unknown_repeats(spark, awkward)
    labels_sql = f"""
        SELECT query_key, nullif(best, 'Unknown') AS known_class, chrom = 'X' AS held_out
        FROM ({build_sql_statement("chunk_contigs_fasta")})
        LEFT JOIN (
            SELECT query_key, first(repeat_class ORDER BY bit_score DESC, repeat_class) AS best
            FROM repeat_hits WHERE repeat_class IS NOT NULL GROUP BY ALL
        ) USING (query_key)
        WHERE contig <> 'NA'"""
    assert_matches_sql(
        predictions_df.dropna(subset="predicted_class").drop("predicted_class"),
        awkward,
        labels_sql,
    )

    hits = [
        row | {"repeat_class": "Leak"} if "=X_" in row["query_key"] else row
        for row in awkward_rows["repeat_hits"]
    ]
    modified_dir = write_input_tables(
        tmp_path, sv_contigs=awkward_rows["sv_contigs"], repeat_hits=hits
    )
    retrained_df = learning.classify_unknown_repeats(spark, modified_dir)
    assert_same_rows(
        retrained_df.drop("known_class"), predictions_df.drop("known_class")
    )
