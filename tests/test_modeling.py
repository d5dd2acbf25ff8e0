"""Splits, folds, feature transform and regressors, checked against brute force on rows the tests build."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitas.models import forest, knn
from civitas.models import linear as LM
from civitas.models.features import SkewScaler, SkewScalerModel
from civitas.models.knn import knn_predict
from civitas.models.gradient import GradientSetting, fit_gradient_many
from civitas.models import boosting
from civitas.models.boosting import BoostedModel, BoostSetting, fit_boosted, fit_boosted_many
from civitas.operators.sampling import contiguous_folds, stratified_folds, stratified_split
from civitas.plans import modeling


def _strata_frame(spark, n=503):
    rows = [(f"{i:09d}", [1, 2, 2, 3, 4, None][i % 6]) for i in range(n)]
    return spark.createDataFrame(rows, "ein string, stratum int")


def test_stratified_split_shares_and_stability(spark):
    df = _strata_frame(spark)
    a = {r.ein: r.split for r in stratified_split(df, "stratum", "ein").collect()}
    b = {r.ein: r.split for r in stratified_split(df.repartition(5), "stratum", "ein").collect()}
    assert a == b
    tests = sum(1 for v in a.values() if v == "test")
    assert tests == -(-len(a) // 5)
    out = stratified_split(df, "stratum", "ein").groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect()
    for r in out:
        assert abs(r.t - r.n / 5) < 1


def test_folds_balanced(spark):
    df = _strata_frame(spark, 211)
    f = stratified_folds(df, "stratum", "ein").groupBy("stratum", "fold").count().collect()
    by = {}
    for r in f:
        by.setdefault(r.stratum, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in by.values())
    c = contiguous_folds(df, "ein").orderBy("ein").collect()
    folds = [r.fold for r in c]
    assert folds == sorted(folds) and set(folds) == {0, 1, 2, 3, 4}


def test_skew_scaler_rules_and_reload(spark, tmp_path):
    df = spark.createDataFrame([(-3.0, 0.0, 0.0, 1.0, 1.0), (0.0, 1.0, 8.0, 2.0, 3.0), (2.0, 2.0, 9.0, 3.0, 3.0),
                                (1.0, 10.0, 10.0, 11.0, 1.0)], "s double, r double, l double, u double, z double")
    model = SkewScaler(numericCols=["s", "r", "l", "u", "z"], passCols=[]).fit(df)
    plan = {p["col"]: p for p in model.columns_plan()}
    assert plan["s"]["shift"] == 3.0
    assert plan["r"]["kind"] == "log1p" and plan["l"]["kind"] == "pow4" and plan["u"]["kind"] == "none"
    model.write().overwrite().save(str(tmp_path / "m"))
    again = SkewScalerModel.load(str(tmp_path / "m"))
    z = [r.z for r in again.transform(df).collect()]
    assert z == pytest.approx([-1.0, 1.0, 1.0, -1.0])


def _planted(spark, n=300, outliers=0, seed=3):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 3))
    y = 4.0 + X @ np.array([2.0, -1.0, 0.5]) + rng.normal(scale=0.3, size=n)
    y[:outliers] += 500.0
    rows = [(f"{i:06d}", *map(float, X[i]), float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "ein string, a double, b double, c double, y double").repartition(3), X, y


def test_least_squares_laws(spark):
    df, X, y = _planted(spark)
    m = LM.fit_least_squares(df, ["a", "b", "c"], "y")
    ref = np.linalg.lstsq(np.c_[np.ones(len(y)), X], y, rcond=None)[0]
    assert m.intercept == pytest.approx(ref[0]) and m.coef == pytest.approx(ref[1:])


def test_elastic_net_matches_brute_force(spark):
    df, X, y = _planted(spark)
    m = LM.fit_elastic_net(df, ["a", "b", "c"], "y", alpha=1.0, l1_ratio=0.5)
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.zeros(3)
    for _ in range(5000):
        for j in range(3):
            rho = Xc[:, j] @ (yc - Xc @ w + Xc[:, j] * w[j]) / len(y)
            w[j] = np.sign(rho) * max(abs(rho) - 0.5, 0) / ((Xc[:, j] ** 2).mean() + 0.5)
    assert m.coef == pytest.approx(w, abs=1e-8)


def test_robust_losses_resist_outliers(spark):
    df, X, y = _planted(spark, outliers=30)
    ols = LM.fit_least_squares(df, ["a", "b", "c"], "y")
    hub = LM.fit_robust(df, ["a", "b", "c"], "y", "huber", 0.1, 1e-4, "l2")
    svr = LM.fit_linear_svr(df, ["a", "b", "c"], "y", C=1.0, epsilon=0.0)
    clean = slice(30, None)

    def mae(m):
        return np.abs(y[clean] - (m.intercept + X[clean] @ m.coef)).mean()

    assert mae(hub) < mae(ols) and mae(svr) < mae(ols)
    longer = LM.fit_robust(df, ["a", "b", "c"], "y", "huber", 0.1, 1e-4, "l2", max_iter=2000, tol=1e-12)
    assert hub.info["objective"] <= longer.info["objective"] * 1.01


def _points(spark, X, name, y=None):
    feats = [f"f{i}" for i in range(X.shape[1])]
    rows = [(f"{name}{i:05d}", *map(float, x), float(i if y is None else y[i])) for i, x in enumerate(X)]
    return spark.createDataFrame(rows, "ein string, " + ", ".join(f"{f} double" for f in feats) + ", y double"), feats


def test_knn_skips_cells_and_stays_exact(spark, monkeypatch):
    rng = np.random.default_rng(11)
    centers = rng.normal(scale=40, size=(25, 4))
    tr = centers[rng.integers(0, 25, 3000)] + rng.normal(size=(3000, 4))
    te = np.concatenate([centers[rng.integers(0, 25, 80)] + rng.normal(size=(80, 4)), rng.normal(scale=90, size=(20, 4))])
    (train, feats), (test, _) = _points(spark, tr, "t"), _points(spark, te, "q")
    monkeypatch.setattr(knn, "BLOCK_ROWS", 40)  # dense cells are shared by several blocks
    searched = []
    search = knn.cells_to_search
    monkeypatch.setattr(knn, "cells_to_search", lambda *a: searched.append((search(*a), a[0])) or searched[-1][0])
    got = {r.ein: list(r.neighbor_keys) for r in knn_predict(train, test, feats, "y", "ein").collect()}
    for i, q in enumerate(te):
        d = np.sqrt(((tr - q) ** 2).sum(1))
        assert got[f"q{i:05d}"] == [f"t{j:05d}" for j in np.argsort(d, kind="stable")[:5]]
    others, queries = searched[0]
    pivots = knn.choose_pivots(train.select(F.col("ein").alias("_k"), F.array(*feats).alias("_v")), 3000)
    assert others.count() + queries.count() < 0.25 * len(te) * len(pivots)


def test_knn_with_few_or_equal_rows(spark):
    (train, feats), (test, _) = _points(spark, np.ones((3, 2)), "t"), _points(spark, np.zeros((2, 2)), "q")
    assert {tuple(r.neighbor_keys) for r in knn_predict(train, test, feats, "y", "ein").collect()} == {("t00000", "t00001", "t00002")}
    assert knn_predict(train.limit(0), test, feats, "y", "ein").count() == 0
    assert knn_predict(train, test.limit(0), feats, "y", "ein").count() == 0


def test_knn_is_exact(spark):
    rng = np.random.default_rng(7)
    tr = rng.integers(0, 4, size=(120, 3)).astype(float)  # many exact ties
    te = rng.integers(0, 4, size=(15, 3)).astype(float)
    ytr = rng.integers(0, 50, size=120).astype(float)
    train = spark.createDataFrame([(f"{i:04d}", *map(float, tr[i]), float(ytr[i])) for i in range(120)],
                                  "ein string, a double, b double, c double, y double")
    test = spark.createDataFrame([(f"q{i:03d}", *map(float, te[i]), 0.0) for i in range(15)],
                                 "ein string, a double, b double, c double, y double")
    got = {r.ein: (r.prediction, list(r.neighbor_keys)) for r in knn_predict(train, test, ["a", "b", "c"], "y", "ein").collect()}
    assert len(got) == 15
    for i in range(15):
        d = np.sqrt(((tr - te[i]) ** 2).sum(1))
        order = sorted(range(120), key=lambda j: (d[j], f"{j:04d}"))[:5]
        assert got[f"q{i:03d}"][1] == [f"{j:04d}" for j in order]
        assert got[f"q{i:03d}"][0] == pytest.approx(ytr[order].mean())


def test_approximate_neighbours_are_complete_for_far_rows(spark, monkeypatch):
    monkeypatch.setattr(modeling, "_processed_train", lambda *_: (rows, rows.where("split = 'train'")))
    names = modeling.FEATURES
    far = {"q0": 0.0, "q1": 40.0, "q2": -900.0}
    data = [(f"{i:02d}", "train", float(i), *[i / 10] * len(names)) for i in range(20)]
    data += [(key, "test", 0.0, *[x] * len(names)) for key, x in far.items()]
    rows = spark.createDataFrame(data, f"ein string, split string, {modeling.LABEL} double, " + ", ".join(f"`{c}` double" for c in names))
    got = {r.ein: (r.prediction, r.neighbors) for r in modeling.approx_knn_predictions(spark, "", 5).collect()}
    assert got == {"q0": (2.0, 5), "q1": (17.0, 5), "q2": (2.0, 5)}


def test_fits_in_tasks_equal_shared_passes(spark):
    # Small tables are fitted inside tasks, larger ones by passes over all rows; the models must not differ.
    df, X, y = _planted(spark, n=150)
    df = df.selectExpr("*", "cast(pmod(hash(a), 3) as int) as fold")
    names = ["a", "b", "c"]
    robust = [(LM.RobustSetting("huber", 0.1, 1e-2), None), (LM.svr_setting(1.0, 0.1), 1)]
    boosted = [(BoostSetting("absolute", 2, 10, trees=3), None), (BoostSetting("huber", 3, 5, trees=3), 2)]
    for fit_many, fits, shared in ((LM.fit_robust_many, robust, {"task_rows": 0, "max_iter": 8}),
                                   (fit_boosted_many, boosted, {"local_rows": 0})):
        tasks = {"max_iter": 8} if "max_iter" in shared else {}
        one, other = fit_many(df, names, "y", fits, "fold", **tasks), fit_many(df, names, "y", fits, "fold", **shared)
        for a, b in zip(one, other, strict=True):
            assert np.allclose(a.predict_array(X), b.predict_array(X), atol=1e-5)


def test_boosting_recovers_signal(spark):
    df, X, y = _planted(spark, n=200)
    for loss in ("absolute", "huber"):
        model = fit_boosted(df, ["a", "b", "c"], "y", loss=loss, max_depth=3, min_split=10, trees=8)
        pred = model.transform(df).select("y", "prediction").toPandas()
        base = np.abs(pred.y - np.median(y)).mean()
        assert np.abs(pred.y - pred.prediction).mean() < 0.8 * base


def test_boosting_paths_grow_the_same_trees(spark):
    # Splitting every node with distributed histograms and finishing small nodes inside one task must give
    # the same trees, with missing feature values and through checkpoints of the running prediction;
    # fitting without checkpoints must give them too.
    rng = np.random.default_rng(11)
    n = 400
    X = rng.normal(size=(n, 3))
    X[rng.random(n) < 0.1, 1] = np.nan
    y = 3.0 * (X[:, 0] > 0.3) + np.nan_to_num(X[:, 1]) ** 2 + rng.standard_t(2, size=n)
    rows = [(*[None if np.isnan(v) else float(v) for v in X[i]], float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double").repartition(3)
    for loss in ("absolute", "huber"):
        kw = dict(loss=loss, max_depth=4, min_split=15, trees=5, checkpoint_every=2)
        spread = fit_boosted(df, ["a", "b", "c"], "y", local_rows=0, **kw)
        local = fit_boosted(df, ["a", "b", "c"], "y", **kw)
        mixed = fit_boosted(df, ["a", "b", "c"], "y", local_rows=150, **kw)
        unchecked = fit_boosted(df, ["a", "b", "c"], "y", **{**kw, "checkpoint_every": 0})
        for other in (local, mixed, unchecked):
            for a, b in zip(spread.trees, other.trees):
                assert _shape(a) == _shape(b)
            assert np.allclose(spread.predict_array(X), other.predict_array(X))


def _shape(tree, node=0):
    """A tree as nested tuples, independent of how its nodes are numbered."""
    if tree.feature[node] < 0:
        return round(tree.value[node], 9)
    return (tree.feature[node], round(tree.threshold[node], 9), _shape(tree, tree.left[node]),
            _shape(tree, tree.right[node]))


def test_boosted_model_round_trip(spark, tmp_path):
    df, X, y = _planted(spark, n=120)
    model = fit_boosted(df, ["a", "b", "c"], "y", loss="huber", max_depth=2, min_split=4, trees=3)
    path = str(tmp_path / "boosted")
    model.save(path)
    again = BoostedModel.load(path)
    assert np.allclose(again.predict_array(X), model.predict_array(X))


def test_boosted_stump_matches_brute_force(spark):
    # One depth-1 absolute-loss tree: the split must be the candidate threshold with the
    # largest squared-error reduction of the sign gradient, found here by trying every one.
    df, X, y = _planted(spark, n=150)
    model = fit_boosted(df, ["a", "b", "c"], "y", loss="absolute", max_depth=1, min_split=2, trees=1, rate=1.0)
    tree = model.trees[0]
    g = np.sign(y - np.median(y))
    from civitas.models.boosting import candidate_thresholds
    thresholds = candidate_thresholds(df.selectExpr("a as x0", "b as x1", "c as x2"), ["x0", "x1", "x2"], 64)
    best = (-1.0, None, None)
    for j, thr in enumerate(thresholds):
        for t in thr:
            left = X[:, j] <= t
            if left.all() or not left.any():
                continue
            gain = g[left].sum() ** 2 / left.sum() + g[~left].sum() ** 2 / (~left).sum() - g.sum() ** 2 / len(g)
            if gain > best[0] + 1e-12:
                best = (gain, j, t)
    assert (tree.feature[0], tree.threshold[0]) == (best[1], pytest.approx(best[2]))
    left = X[:, best[1]] <= best[2]
    r = y - np.median(y)
    leaf_values = sorted([tree.value[tree.left[0]], tree.value[tree.right[0]]])
    def lower_median(v):
        return np.sort(v)[int(np.ceil(0.5 * len(v))) - 1]

    assert leaf_values == pytest.approx(sorted([lower_median(r[left]), lower_median(r[~left])]), abs=1e-9)


def _tree(nodes, at=0):
    if nodes["feature"][at] < 0:
        return round(float(nodes["value"][at]), 9)
    left, right = (_tree(nodes, nodes[side][at]) for side in ("left", "right"))
    return int(nodes["feature"][at]), float(nodes["threshold"][at]), left, right


def _tree_by_hand(X, y, w):
    splits = [(j, a, b) for j in range(X.shape[1]) for v in [np.unique(X[:, j])] for a, b in zip(v[:-1], v[1:])]
    if not splits or y.min() == y.max():
        return round(float((y * w).sum() / w.sum()), 9)
    gain = lambda m: sum((y * w)[p].sum() ** 2 / w[p].sum() for p in (m, ~m))
    j, a, b = max(splits, key=lambda s: gain(X[:, s[0]] <= s[1]))
    m = X[:, j] <= a
    return j, float(a + (b - a) / 2), _tree_by_hand(X[m], y[m], w[m]), _tree_by_hand(X[~m], y[~m], w[~m])


def test_trees_grow_to_their_end_like_by_hand():
    rng = np.random.default_rng(9)
    for _ in range(40):
        X, y = rng.integers(0, 4, (25, 3)).astype(float), rng.integers(0, 5, 25).astype(float)
        w = rng.integers(1, 3, 25).astype(float)
        assert _tree(forest.grow_tree(X, y, w)) == _tree_by_hand(X, y, w)
    # Each split of this staircase takes off one row, so the tree is as deep as it has rows.
    steep = forest.grow_tree(np.arange(60.0)[:, None], 4.0 ** np.arange(60), np.ones(60))
    assert len(steep["feature"]) == 119


def test_trees_split_flags_and_numbers_like_by_hand():
    rng = np.random.default_rng(10)
    for _ in range(40):
        X = np.column_stack([rng.random(25) < 0.4, rng.integers(0, 5, 25), np.eye(3)[rng.integers(0, 3, 25)]]).astype(float)
        y, w = rng.integers(0, 5, 25).astype(float), rng.integers(1, 3, 25).astype(float)
        assert _tree(forest.grow_tree(X, y, w)) == _tree_by_hand(X, y, w)


def test_nearest_rows_lie_within_the_bound():
    rng = np.random.default_rng(4)
    for scale in (0.1, 1.0, 1e5):
        rows = rng.integers(0, 3, (300, 4)) * scale  # many ties
        queries = np.concatenate([rows[:10], rows[:10] + scale / 2])
        distance = knn._distances(queries, rows)
        bounds = rng.choice([0.0, scale, np.inf], len(queries))
        expected = [(i, j, d[j]) for i, d in enumerate(distance) for j in np.argsort(d, kind="stable")[:5] if d[j] <= bounds[i]]
        assert list(zip(*knn.nearest_rows(queries, rows, bounds, 5))) == expected


@pytest.mark.parametrize("node_rows", [50_000, 60])  # the second one splits the upper nodes over all tasks
def test_forest_fits_predicts_and_loads(spark, node_rows, monkeypatch):
    monkeypatch.setattr(forest, "NODE_ROWS", 150)  # predicts in several blocks
    rng = np.random.default_rng(12)
    X = rng.integers(0, 40, (400, 3)).astype(float)
    rows, feats = _points(spark, X, "t", np.where(X[:, 0] > 20, 50, 10) + X[:, 1])
    model = forest.fit_random_forest(rows, feats, "y", "ein", 12, node_rows=node_rows)
    assert (len(model.tops[0]["feature"]) > 1) == (node_rows == 60)
    got = {r.ein: r for r in model.transform(rows).collect()}
    assert len(got) == 400 and all(10 <= r.prediction <= 89 for r in got.values())
    assert np.mean([abs(r.prediction - r.y) for r in got.values()]) < 2
    again = forest.ForestModel.load(model.path, feats, "ein").transform(rows.repartition(5)).collect()
    assert {r.ein: r.prediction for r in again} == pytest.approx({k: r.prediction for k, r in got.items()})


def test_samples_draw_rows_as_often_as_chance_does():
    import pandas as pd

    drawn = forest.draws(pd.Series([f"{i}" for i in range(20000)]), 3, 42)
    assert abs(drawn.mean() - 1) < 0.03 and abs((drawn == 0).mean() - np.exp(-1)) < 0.015


def test_forest_and_comparison_keep_their_laws(spark, sf01):
    errors = {r.split: r.mae for r in modeling.random_forest_fit(spark, sf01).collect()}
    median = {r.split: r.mae for r in modeling.median_baseline_errors(spark, sf01).collect()}
    assert errors["train"] < errors["test"] < median["test"]
    compared = {r.model: r for r in modeling.compare_models(spark, sf01).collect()}
    assert set(compared) == {"linear", "elastic_net", "sgd_huber", "linear_svr", "knn", "random_forest", "boosted_huber"}
    assert all(r.std_mae >= 0 and 0 < r.mean_mae < 1000 for r in compared.values())


def _settings():
    return [GradientSetting(loss, penalty, 0.01, schedule, passes=60) for loss in ("huber", "epsilon_insensitive")
            for penalty in ("none", "elasticnet") for schedule in ("invscaling", "adaptive")]


def test_gradient_steps_near_the_minimum_and_stop_early(spark):
    df, X, y = _planted(spark, outliers=15)
    fits = [(GradientSetting("epsilon_insensitive", schedule=s), None) for s in ("invscaling", "adaptive")]
    for model in fit_gradient_many(df, ["a", "b", "c"], "y", "ein", fits):
        assert model.coef == pytest.approx([2.0, -1.0, 0.5], abs=0.15) and model.intercept == pytest.approx(4.0, abs=0.15)
        assert 5 < model.info["passes"] < 2000
    strong = fit_gradient_many(df, ["a", "b", "c"], "y", "ein", [(GradientSetting("huber", "elasticnet", 1.0), None)])[0]
    assert np.abs(strong.coef).max() < 0.1  # so strong a penalty leaves next to nothing but the intercept


def test_gradient_passes_over_shards(spark):
    df, X, y = _planted(spark)
    df = df.withColumn("fold", F.pmod(F.col("ein").cast("int"), F.lit(3)))
    fits = [(s, f) for s, f in zip(_settings()[4:6], (None, 1))]
    once = fit_gradient_many(df, ["a", "b", "c"], "y", "ein", fits, "fold", shard_rows=100)
    again = fit_gradient_many(df.repartition(5), ["a", "b", "c"], "y", "ein", fits, "fold", shard_rows=100)
    for m, n in zip(once, again):
        assert m.coef == pytest.approx(n.coef, abs=1e-9) and m.info == n.info
        assert m.coef == pytest.approx([2.0, -1.0, 0.5], abs=0.3)


def test_robust_search_tries_both_schedules(spark, sf01):
    rows = modeling.tune_robust_linear(spark, sf01).collect()
    assert len(rows) == 24 and min(r["rank"] for r in rows) == 1
    by = {(r.penalty, r.loss, r.alpha, r.schedule): r.mean_test_mae for r in rows}
    assert any(by[*k[:3], "adaptive"] != v for k, v in by.items() if k[3] == "invscaling")
    median = {r.split: r.mae for r in modeling.median_baseline_errors(spark, sf01).collect()}
    assert min(by.values()) < median["train"]


def test_larger_siblings_are_not_summed_up_again(monkeypatch):
    rng = np.random.default_rng(3)
    n, depth = 20_000, 5
    B = np.asfortranarray(rng.integers(0, 64, (n, 6)).astype(np.int8))
    r = B[:, 0] * 3.0 + (B[:, 1] > 20) * 40 + rng.normal(size=n)
    summed, count = [], boosting._bin_sums
    monkeypatch.setattr(boosting, "_bin_sums", lambda B, idx, *rest: summed.append(len(idx)) or count(B, idx, *rest))

    def nodes() -> list:
        summed.clear()
        return boosting._build_subtree(B, r, r, [64] * 6, 0, "huber", 1.0, depth, 2)[0]

    shared = nodes()
    assert sum(summed) <= n * (1 + (depth - 1) / 2)
    monkeypatch.setattr(boosting, "WIDE_ROWS", n + 1)
    assert nodes() == shared
    assert sum(summed) == n * depth
