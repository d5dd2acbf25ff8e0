"""The volunteer model's own jobs: estimates, scores, sweeps and importances, by the rules that they promise."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitas.models.boosting import BoostedModel, Tree
from civitas.plans import modeling as M
from civitas.plans.filings import FEATURES, FLAG_FEATURES, NUMERIC_FEATURES
from civitas.sources import tables


def split_at(feature: int, low: float, high: float) -> Tree:
    tree = Tree()
    tree.split(0, feature, 0.5, (1, 1))
    tree.value[1:] = [low, high]
    return tree


def test_permuted_errors_match_permuting_by_hand(spark):
    rng = np.random.default_rng(1)
    X = rng.integers(0, 2, (40, 3)).astype(float)
    y = 10 * X[:, 0] + rng.integers(0, 3, 40)
    rows = spark.createDataFrame([(f"{i:03d}", *map(float, X[i]), float(y[i])) for i in range(40)], "k string, a double, b double, c double, y double")
    model = BoostedModel(["a", "b", "c"], 1.0, 1.0, [split_at(0, 0.0, 10.0), split_at(2, -0.25, 0.25)])
    got = {(r.feature, r.repeat): r for r in M.permuted_errors(model, rows, "k", "y", repeats=3).collect()}
    assert set(got) == {(f, r) for f in (None, "a", "c") for r in range(3)}  # no tree splits on b
    right = model.predict_array(X)
    for r in range(3):
        assert got[None, r].squared == pytest.approx(((y - right) ** 2).sum())
        assert got[None, r].absolute == np.abs(y - np.round(right)).sum()
    # A permuted column keeps its values, so its share of the prediction has the same sum over all rows.
    assert len({got["a", r].squared for r in range(3)}) > 1
    assert all(got["a", r].squared > got[None, r].squared for r in range(3))
    again = M.permuted_errors(model, rows.repartition(7), "k", "y", repeats=3).where("feature = 'a'").collect()
    assert {r.repeat: r.absolute for r in again} == {r: got["a", r].absolute for r in range(3)}


def test_importances_keep_their_laws(spark, sf01):
    by_mae = M.permutation_importance_mae(spark, sf01).collect()
    by_r2 = {(r.feature, r.repeat): r.importance for r in M.permutation_importance(spark, sf01).collect()}
    assert len(by_mae) == len(by_r2) == 410 and {r.feature for r in by_mae} == set(FEATURES)
    report = {r.split: r for r in M.volunteer_model(spark, sf01).collect()}
    assert {r.baseline_mae for r in by_mae} == {report["test"].mae}
    model = M.final_model(spark, sf01)
    unused = {c for i, c in enumerate(FEATURES) if not any(i in t.feature for t in model.trees)}
    assert all(r.importance == by_r2[r.feature, r.repeat] == 0 for r in by_mae if r.feature in unused)
    assert any(r.importance > 0 for r in by_mae)
    ranking = M.importance_ranking(spark, sf01).orderBy("position").collect()
    means = [r.mean_importance for r in ranking]
    assert means == sorted(means) and [r.position for r in ranking] == list(range(1, 42))


def test_model_report_beats_the_median_and_scores_agree(spark, sf01):
    report = {r.split: r for r in M.volunteer_model(spark, sf01).collect()}
    assert report["test"].mae <= 0.9 * report["test"].baseline_mae
    scores = M.score_split_rows(spark, sf01)
    assert scores.groupBy("ein").count().where("count > 1").isEmpty()
    for r in scores.groupBy("split").agg(F.avg("abs_error").alias("mae"), F.count("*").alias("n")).collect():
        assert r.mae == pytest.approx(report[r.split].mae) and r.n == report[r.split].rows


def test_sweeps_and_toggles_cover_every_organization(spark, sf01):
    scored = {r.ein: r.predicted for r in M.focus_city_predictions(spark, sf01).collect()}
    sweep = M.feature_sweep(spark, sf01)
    assert sweep.count() == len(scored) * len(NUMERIC_FEATURES) * 10
    toggles = M.flag_toggle(spark, sf01)
    assert toggles.count() == len(scored) * len(FLAG_FEATURES) * 2
    # One of the two states is the organization's own, and then the prediction is its own too.
    near = toggles.groupBy("ein", "flag").agg(F.collect_list(F.bround("predicted", 0)).alias("p")).collect()
    assert all(scored[r.ein] in r.p for r in near)


def test_estimates_choose_filings_and_codes(spark, sf001):
    base = tables.filings(spark, sf001).limit(1).drop("row_id", "ein", "tax_yr", "volunteer_tot_ct", "ntee_code_nccs", "ntee_description_nccs")
    rows = [(1, "a", 2012, 5, "B1", "x"), (2, "a", 2014, 0, "C1", "x"), (3, "a", 2012, 7, "D1", "y"),  # an older filing reports
            (4, "b", 2013, None, "E1", "x"), (5, "b", 2015, 0, None, None), (6, "b", 2015, None, "F1", None),  # none does
            (7, "c", 2010, -3, None, None)]
    made = spark.createDataFrame(rows, "row_id long, ein string, tax_yr int, volunteer_tot_ct long, ntee_code_nccs string, ntee_description_nccs string")
    got = {r.ein: r for r in M.estimation_rows(made.crossJoin(base)).collect()}
    assert {e: (r.tax_yr, r.reported) for e, r in got.items()} == {"a": (2012, 5), "b": (2015, None), "c": (2010, -3)}
    assert got["a"].code_D == 1 and got["b"].code_E == 1 and got["c"].code_Z == 1


def test_estimates_cover_every_organization(spark, sf01):
    got = M.volunteer_estimates(spark, sf01).persist()
    assert got.count() == tables.filings(spark, sf01).select("ein").distinct().count() == got.select("ein").distinct().count()
    assert got.where("estimate is null or predicted is null or estimate <> coalesce(reported, predicted)").isEmpty()
    scores = M.score_split_rows(spark, sf01).select("ein", "split", F.col("volunteer_tot_ct").alias("reported"), "predicted")
    assert got.where("split <> 'other'").select(*scores.columns).exceptAll(scores).isEmpty()
    assert got.where("split <> 'other'").count() == scores.count()
