"""The volunteer model: outlier trims, stratified split, feature transform, fits and evaluation.

Preparation (trims, strata, split) and the final boosted-tree model are shared
by many jobs; within one Spark application they are computed once per input
(keyed by the input files' identity) and kept persisted.
"""

from __future__ import annotations

import threading

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.columns import nonzero, volunteer_band
from civitas.models import linear as LM
from civitas.models.features import SkewScaler, SkewScalerModel
from civitas.models.knn import knn_predict
from civitas.models.boosting import BoostedModel, BoostSetting, fit_boosted, fit_boosted_many, sized
from civitas.models.forest import fit_random_forest
from civitas.models.gradient import GradientSetting, fit_gradient_many
from civitas.operators import relational as R
from civitas.operators.sampling import (
    contiguous_folds,
    ranked,
    sample_exact,
    seeded_hash,
    stratified_folds,
    stratified_split,
)
from civitas.operators.stats import quantiles, trim_sequence
from civitas.plans.filings import (
    CODE_COLS,
    FEATURES,
    FLAG_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    build_clean_filings,
    clean_features,
)
from civitas.session import new_run_path
from civitas.sources import io, tables

SEED = 42

# Four money bands (0.05 to 0.90, each on the previous survivors), then volunteers below the 0.99 quantile.
MODEL_TRIM = [
    [("rev_less_expense_curyr", 0.05, 0.90)],
    [("asset_net_endyr", 0.05, 0.90)],
    [("expense_tot_curyr", 0.05, 0.90)],
    [("rev_tot_curyr", 0.05, 0.90)],
    [(LABEL, None, 0.99)],
]

# The notebook variant's eight steps over the label, money and count columns.
NOTEBOOK_TRIM = [
    [(LABEL, None, 0.99)],
    [("rev_less_expense_curyr", 0.05, 0.95)],
    [("asset_net_endyr", None, 0.95), ("rev_less_expense_curyr", 0.05, None)],
    [("asset_net_endyr", 0.05, None)],
    [("voting_memb_ct", None, 0.99)],
    [("employee_tot_ct", None, 0.99)],
    [("gross_receipts", None, 0.99)],
    [("rev_tot_curyr", None, 0.99)],
]

# The final model: the best boosted-tree setting of the grid search.
FINAL_BOOSTING = {"loss": "absolute", "max_depth": 15, "min_split": 120, "rate": 0.1, "trees": 100}

_cache: dict = {}
_lock = threading.Lock()


def _key(spark: SparkSession, data_dir: str, what: str) -> tuple:
    return (spark.sparkContext.applicationId, io.input_fingerprint(tables.filings(spark, data_dir)), what)


def _memo(spark: SparkSession, data_dir: str, what: str, build):
    key = _key(spark, data_dir, what)
    with _lock:
        if key in _cache:
            return _cache[key]
    value = build()
    with _lock:
        _cache.setdefault(key, value)
        return _cache[key]


def split_rows(trimmed: DataFrame) -> DataFrame:
    """Stratum and seeded 80/20 split of trimmed rows."""
    return stratified_split(trimmed.withColumn("stratum", volunteer_band(LABEL)), "stratum", "ein", seed=SEED)


def prepared(spark: SparkSession, data_dir: str, trim: str = "model") -> DataFrame:
    """Trimmed clean rows with ``stratum`` and ``split`` (persisted, shared within the application)."""

    def build():
        clean = build_clean_filings(tables.filings(spark, data_dir))
        steps = MODEL_TRIM if trim == "model" else NOTEBOOK_TRIM
        trimmed = trim_sequence(clean, steps)
        return split_rows(trimmed).persist()

    return _memo(spark, data_dir, f"prepared-{trim}", build)


def training(spark: SparkSession, data_dir: str, trim: str = "model") -> DataFrame:
    return prepared(spark, data_dir, trim).where(F.col("split") == "train")


def processed(spark: SparkSession, data_dir: str, trim: str = "model") -> tuple[DataFrame, SkewScalerModel]:
    """Prepared rows with the ten numerics transformed by a scaler fitted on training rows only."""

    def build():
        rows = prepared(spark, data_dir, trim)
        scaler = SkewScaler(numericCols=NUMERIC_FEATURES, passCols=FLAG_FEATURES).fit(rows.where(F.col("split") == "train"))
        return scaler.transform(rows).persist(), scaler

    return _memo(spark, data_dir, f"processed-{trim}", build)


def with_folds(spark: SparkSession, data_dir: str, trim: str = "model") -> DataFrame:
    """Training rows with seeded stratified folds 0..4."""
    return _memo(spark, data_dir, f"folds-{trim}",
                 lambda: stratified_folds(training(spark, data_dir, trim), "stratum", "ein", 5, SEED).persist())


# --------------------------------------------------------------------------- preparation jobs


def model_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors of the model's sequential trim: four money bands, then the top 1% of volunteers."""
    return prepared(spark, data_dir).select("ein", LABEL)


def notebook_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors of the notebook variant's eight-step trim."""
    clean = build_clean_filings(tables.filings(spark, data_dir))
    return trim_sequence(clean, NOTEBOOK_TRIM).select("ein", LABEL)


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the trimmed organizations that keeps each volunteer band's share."""
    return prepared(spark, data_dir).select("ein", "stratum", "split")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded stratified five-fold assignment of the training organizations."""
    return with_folds(spark, data_dir).select("ein", "stratum", "fold")


def export_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train/test features and labels as four tables keyed by ein; return the split of each row."""
    rows = prepared(spark, data_dir)
    io.write_split(rows.select("ein", "split", *FEATURES), rows.select("ein", "split", LABEL), "split", "ein", "volunteer")
    return rows.select("ein", "split", LABEL)


def sweep_grid_rows(rows: DataFrame, steps: int = 10) -> list[tuple[str, int, float]]:
    from civitas.operators.profiling import multi_quantiles

    qs = multi_quantiles(rows, NUMERIC_FEATURES, [0.01, 0.99])
    out = []
    for c in NUMERIC_FEATURES:
        lo, hi = qs[c]
        for i in range(steps):
            value = hi if i == steps - 1 else lo + i * (hi - lo) / (steps - 1)
            out.append((c, i, float(value)))
    return out


def sweep_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten evenly spaced values from the 0.01 to the 0.99 quantile of each numeric feature (trimmed rows)."""
    grid = sweep_grid_rows(prepared(spark, data_dir))
    return spark.createDataFrame(grid, "feature string, step int, value double")


def model_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature transform fitted on all clean rows and applied to them; the fitted transform is saved."""
    clean = build_clean_filings(tables.filings(spark, data_dir)).persist()
    model = SkewScaler(numericCols=NUMERIC_FEATURES, passCols=FLAG_FEATURES).fit(clean)
    model.write().overwrite().save(new_run_path(spark, "models", "feature_transform"))
    out = model.transform(clean)
    return out.select("ein", LABEL, *[F.col(c).cast("double").alias(c) for c in FEATURES])


# --------------------------------------------------------------------------- evaluation helpers


def errors_by_split(pred: DataFrame, prediction: str = "prediction", rounded: bool = True) -> DataFrame:
    """Rows, mean and median absolute error per split."""
    p = F.bround(F.col(prediction), 0) if rounded else F.col(prediction)
    err = F.abs(F.col(LABEL).cast("double") - p)
    return pred.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(err).alias("mae"), F.percentile(err, 0.5).alias("median_ae"))


def training_median(spark: SparkSession, data_dir: str, trim: str = "model") -> float:
    (m,) = quantiles(training(spark, data_dir, trim), LABEL, [0.5])
    return float(m)


def median_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of predicting the training median for every row, per split."""
    m = training_median(spark, data_dir)
    rows = prepared(spark, data_dir)
    err = F.abs(F.col(LABEL).cast("double") - F.lit(m))
    return rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.lit(m).alias("baseline"), F.avg(err).alias("mae"),
        F.percentile(err, 0.5).alias("median_ae"))


# --------------------------------------------------------------------------- fitted models


def final_model(spark: SparkSession, data_dir: str) -> BoostedModel:
    """The final boosted-tree model on raw training features, fitted once per input and saved."""

    def build():
        model = fit_boosted(training(spark, data_dir), FEATURES, LABEL, **FINAL_BOOSTING)
        model.save(new_run_path(spark, "models", "volunteer_boosted_trees"))
        return model

    return _memo(spark, data_dir, "final-model", build)


def _predicted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _memo(spark, data_dir, "final-predictions",
                 lambda: final_model(spark, data_dir).transform(prepared(spark, data_dir)).persist())


def volunteer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim, split, write the four training tables, fit the final model and report its errors per split."""
    rows = prepared(spark, data_dir)
    io.write_split(rows.select("ein", "split", *FEATURES), rows.select("ein", "split", LABEL), "split", "ein", "volunteer")
    m = training_median(spark, data_dir)
    pred = _predicted_rows(spark, data_dir)
    p = F.bround("prediction", 0)
    err = F.abs(F.col(LABEL).cast("double") - p)
    return pred.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(err).alias("mae"), F.percentile(err, 0.5).alias("median_ae"),
        F.avg(F.abs(F.col(LABEL).cast("double") - F.lit(m))).alias("baseline_mae"))


def score_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and rounded predicted volunteers of every trimmed organization, written as a table."""
    pred = _predicted_rows(spark, data_dir)
    out = pred.select("ein", "name_org", "split", LABEL, F.bround("prediction", 0).alias("predicted")).withColumn(
        "abs_error", F.abs(F.col(LABEL).cast("double") - F.col("predicted")))
    return io.write_table(out, "volunteer_scores")


def _focus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    focus = tables.area_cities(spark, data_dir).where(F.col("focus")).select(F.col("city").alias("_c"))
    rows = prepared(spark, data_dir).where(F.upper("state") == "NJ")
    return rows.join(io.checked_broadcast(focus), F.lower(F.trim(F.col("city"))) == F.col("_c"), "left_semi")


def focus_city_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded predictions for the focus city's trimmed organizations."""
    pred = final_model(spark, data_dir).transform(_focus_rows(spark, data_dir))
    return pred.select("ein", "name_org", LABEL, F.bround("prediction", 0).alias("predicted"))


def estimation_rows(filings: DataFrame) -> DataFrame:
    """One row of model features per organization: from its latest filing that reports volunteers, or else its latest.

    ``reported`` is that filing's count, null if it reports none.  The activity code comes from filings of the same
    kind, reporting or not.  Both kinds go through the same ranking and joins, so filings are shuffled once.
    """
    kind = F.concat("ein", F.when(nonzero(LABEL), "+").otherwise("-"))
    rows = filings.withColumn("_kind", kind)
    latest = R.first_per_group(rows, "ein", [nonzero(LABEL).desc(), F.col("tax_yr").desc(), F.col("row_id").asc()])
    codes = R.pick_code_pair(rows, key="_kind", pick="last")
    coded = latest.drop(*CODE_COLS).join(codes, "_kind", "left")
    return clean_features(coded).withColumn("reported", F.when(nonzero(LABEL), F.col(LABEL)))


def volunteer_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volunteers of every organization, reported or else estimated by the final model; written as a table."""
    rows = estimation_rows(tables.filings(spark, data_dir)).join(prepared(spark, data_dir).select("ein", "split"), "ein", "left")
    scored = final_model(spark, data_dir).transform(rows).withColumn("predicted", F.bround("prediction", 0))
    out = scored.select("ein", "name_org", "tax_yr", F.coalesce("split", F.lit("other")).alias("split"), "reported", "predicted",
                        F.coalesce(F.col("reported").cast("double"), "predicted").alias("estimate"))
    return io.write_table(out, "volunteer_estimates")


def sample_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded predictions for fifteen seeded random trimmed organizations."""
    rows = sample_exact(prepared(spark, data_dir), 15, "ein", SEED)
    pred = final_model(spark, data_dir).transform(rows)
    return pred.select("ein", "name_org", LABEL, F.bround("prediction", 0).alias("predicted"))


def permuted_errors(model: BoostedModel, rows: DataFrame, key: str, label: str, repeats: int = 10, seed: int = SEED) -> DataFrame:
    """Errors of a model when one feature's values are permuted among ``rows``, for each feature and repeat.

    Returns ``feature``, ``repeat``, ``squared`` (sum of squared errors) and ``absolute`` (sum of absolute errors of rounded
    predictions); the row without feature has the errors with nothing permuted.  In a repeat all features are permuted
    alike: each row meets one other row, which lends it one value after the other, so there is a copy of the rows for
    each repeat, not for each feature.  Only trees that split on a feature are asked again, and features that no tree
    splits on are left out.
    """
    used = [i for i, c in enumerate(model.features) if any(i in t.feature for t in model.trees)]
    own, lent = [f"x{i}" for i in range(len(model.features))], [f"z{i}" for i in used]
    values = [F.col(c).cast("double").alias(x) for c, x in zip(model.features, own)]
    numbered = ranked(rows.select(F.col(key).alias("_key"), F.col(label).cast("double").alias("y"), *values), [], ["_key"],
                      F.substring("_key", 1, 3), "_at").persist()
    lenders = numbered.select("_key", *[F.col(f"x{i}").alias(f"z{i}") for i in used],
                              F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("repeat"))
    lenders = lenders.withColumn("_h", seeded_hash(F.concat_ws(":", "repeat", "_key"), seed, "permute"))
    lenders = ranked(lenders, ["repeat"], ["_h", "_key"], F.substring("_h", 1, 3), "_at").drop("_key", "_h")
    met = numbered.join(lenders, "_at").select("repeat", "y", *own, *lent)

    def errors(batches):
        sums: dict[tuple[int, int], np.ndarray] = {}
        for pdf in batches:
            X, y, repeat = pdf[own].to_numpy(dtype=float), pdf["y"].to_numpy(), pdf["repeat"].to_numpy()
            parts = np.column_stack([np.zeros(len(X)), *model.tree_parts(X)])
            for i in [-1, *used]:
                changed = parts
                if i >= 0:
                    Z = X.copy()
                    Z[:, i] = pdf[f"z{i}"]
                    asks = [t for t, tree in enumerate(model.trees) if i in tree.feature]
                    changed = parts.copy()
                    changed[:, [t + 1 for t in asks]] = np.column_stack(model.tree_parts(Z, asks))
                # Added up tree by tree, as predictions are, so that rounding agrees to the last bit.
                predicted = np.full(len(X), model.base)
                for part in changed.T[1:]:
                    predicted += part
                both = np.stack([(y - predicted) ** 2, np.abs(y - np.round(predicted))])
                for r in range(repeats):
                    sums[i, r] = sums.get((i, r), 0) + both[:, repeat == r].sum(axis=1)
        yield pd.DataFrame([(i, r, *v) for (i, r), v in sums.items()], columns=["i", "repeat", "squared", "absolute"])

    parted = met.mapInPandas(errors, "i int, repeat int, squared double, absolute double")
    names = F.array(*[F.lit(c) for c in model.features])
    feature = F.when(F.col("i") >= 0, F.get(names, F.col("i"))).alias("feature")
    return parted.groupBy(feature, "repeat").agg(F.sum("squared").alias("squared"), F.sum("absolute").alias("absolute"))


def _importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the final model for every feature and repeat, with ``base_squared`` and ``base_absolute`` beside them."""

    def build():
        test = prepared(spark, data_dir).where(F.col("split") == "test")
        y = F.col(LABEL).cast("double")
        about = test.agg(F.count("*").alias("n"), (F.var_pop(y) * F.count("*")).alias("spread")).first().asDict()
        errors = permuted_errors(final_model(spark, data_dir), test, "ein", LABEL).persist()
        base = errors.where("feature is null").select(
            "repeat", F.col("squared").alias("base_squared"), F.col("absolute").alias("base_absolute"))
        every = base.withColumn("feature", F.explode(F.array(*[F.lit(c) for c in FEATURES])))
        # Features that the model never splits on have no errors of their own.
        joined = every.join(errors.where("feature is not null"), ["feature", "repeat"], "left").withColumns({c: F.lit(v) for c, v in about.items()})
        return joined.withColumns({c: F.coalesce(c, f"base_{c}") for c in ("squared", "absolute")}).persist()

    return _memo(spark, data_dir, "importances", build)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop in test R squared when one feature's values are permuted among test rows, per feature and repeat."""
    drop = (F.col("squared") - F.col("base_squared")) / F.col("spread")
    return _importances(spark, data_dir).select("feature", "repeat", F.round(drop, 10).alias("importance"))


def permutation_importance_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rise in mean absolute error, in volunteers, when one feature's values are permuted among test rows."""
    before, after = F.col("base_absolute") / F.col("n"), F.col("absolute") / F.col("n")
    return _importances(spark, data_dir).select(
        "feature", "repeat", before.alias("baseline_mae"), after.alias("permuted_mae"), (after - before).alias("importance"))


def importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features by mean permutation importance, ascending, with the spread over repeats."""
    imp = permutation_importance(spark, data_dir)
    stats = imp.groupBy("feature").agg(F.avg("importance").alias("mean_importance"),
                                       F.stddev_pop("importance").alias("std_importance"))
    from pyspark.sql import Window

    w = Window.orderBy(F.col("mean_importance").asc(), F.col("feature").asc())
    return stats.withColumn("position", F.row_number().over(w).cast("int"))


def feature_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded predictions of each focus-city organization as one numeric feature moves along its grid."""
    grid = sweep_grid_rows(prepared(spark, data_dir))
    rows = _focus_rows(spark, data_dir).select("ein", *FEATURES)
    steps = F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(i).alias("step"), F.lit(v).alias("value"))
                      for c, i, v in grid])
    swept = rows.select("*", F.explode(steps).alias("_s")).select("*", "_s.feature", "_s.step", "_s.value").drop("_s")
    swept = swept.withColumns({c: F.when(F.col("feature") == c, F.col("value")).otherwise(F.col(c).cast("double"))
                               for c in NUMERIC_FEATURES})
    pred = final_model(spark, data_dir).transform(swept)
    return pred.select("ein", "feature", F.col("step").cast("int").alias("step"), "value",
                       F.bround("prediction", 0).alias("predicted"))


def flag_toggle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded predictions of each focus-city organization with each yes/no feature forced on, then off."""
    rows = _focus_rows(spark, data_dir).select("ein", *FEATURES)
    toggles = F.array(*[F.struct(F.lit(c).alias("flag"), F.lit(s).alias("state")) for c in FLAG_FEATURES for s in (True, False)])
    forced = rows.select("*", F.explode(toggles).alias("_t")).select("*", "_t.flag", "_t.state").drop("_t")
    forced = forced.withColumns({c: F.when(F.col("flag") == c, F.col("state").cast("int")).otherwise(F.col(c).cast("int"))
                                 for c in FLAG_FEATURES})
    pred = final_model(spark, data_dir).transform(forced)
    return pred.select("ein", "flag", "state", "prediction").withColumnRenamed("prediction", "predicted")


# --------------------------------------------------------------------------- single-model jobs


def _processed_train(spark, data_dir, trim="model"):
    proc, _ = processed(spark, data_dir, trim)
    return proc, proc.where(F.col("split") == "train")


def linear_fit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares predictions for every trimmed organization (fitted on processed training rows)."""
    proc, train = _processed_train(spark, data_dir)
    model = LM.fit_least_squares(train, FEATURES, LABEL)
    return model.transform(proc).select("ein", "split", LABEL, "prediction")


def elastic_net_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net predictions (alpha 1, l1 ratio 0.5) for every trimmed organization."""
    proc, train = _processed_train(spark, data_dir)
    model = LM.fit_elastic_net(train, FEATURES, LABEL, 1.0, 0.5)
    return model.transform(proc).select("ein", "split", LABEL, "prediction")


def _terms(spark: SparkSession, model: LM.LinearModel) -> DataFrame:
    return spark.createDataFrame(model.terms(), "term string, weight double")


def robust_linear_fit(spark: SparkSession, data_dir: str, loss: str = "huber", penalty: str = "l2",
                      alpha: float = 1e-4) -> DataFrame:
    """Weights of the linear model under Huber (or epsilon-insensitive) loss with an L2 penalty."""
    _, train = _processed_train(spark, data_dir)
    model = LM.fit_robust(train.persist(), FEATURES, LABEL, loss=loss, epsilon=0.1, alpha=alpha, penalty=penalty)
    return _terms(spark, model)


def linear_svr_fit(spark: SparkSession, data_dir: str, C: float = 1.0, epsilon: float = 0.0) -> DataFrame:
    """Weights of linear support-vector regression (intercept penalized like a weight)."""
    _, train = _processed_train(spark, data_dir)
    return _terms(spark, LM.fit_linear_svr(train.persist(), FEATURES, LABEL, C=C, epsilon=epsilon))


def knn_predictions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Mean volunteers of each test organization's five nearest training organizations (exact)."""
    proc, train = _processed_train(spark, data_dir)
    test = proc.where(F.col("split") == "test")
    pred = knn_predict(train, test, FEATURES, LABEL, "ein", k)
    return test.select("ein", LABEL).join(pred, "ein").select(
        "ein", LABEL, "prediction", F.col("neighbor_keys").alias("neighbor_eins"))


def approx_knn_predictions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Nearest-neighbour predictions for very large training sets: each test row looks into a few cells only."""
    proc, train = _processed_train(spark, data_dir)
    return approx_knn_predict(train, proc.where(F.col("split") == "test"), k)


def approx_knn_predict(train: DataFrame, test: DataFrame, k: int, cells: int = 4) -> DataFrame:
    """Label, prediction and number of neighbours of every test row; see ``approx_knn_predictions``."""
    found = knn_predict(train, test, FEATURES, LABEL, "ein", k, cells)
    found = found.select("ein", "prediction", F.size("neighbor_keys").cast("long").alias("neighbors"))
    return test.select("ein", LABEL).join(found, "ein", "left")


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of fully grown trees on raw training features (saved); rows and unrounded error per split."""
    rows = prepared(spark, data_dir)
    model = fit_random_forest(rows.where(F.col("split") == "train"), FEATURES, LABEL, "ein", trees=100, seed=SEED)
    pred = model.transform(rows)
    err = F.abs(F.col(LABEL).cast("double") - F.col("prediction"))
    return pred.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.avg(err).alias("mae"))


def boosted_trees_fit(spark: SparkSession, data_dir: str, loss: str = "huber", max_depth: int = 3, min_split: int = 2,
                      rate: float = 0.1, trees: int = 100) -> DataFrame:
    """Boosted trees with the given loss and shape on raw features (saved); rounded errors per split."""
    rows = prepared(spark, data_dir)
    model = fit_boosted(rows.where(F.col("split") == "train"), FEATURES, LABEL, loss=loss, max_depth=max_depth,
                              min_split=min_split, rate=rate, trees=trees)
    model.save(new_run_path(spark, "models", "boosted_trees"))
    return errors_by_split(model.transform(rows))


# --------------------------------------------------------------------------- cross-validation and search


def _fold_mae(fit, train_rows: DataFrame, held: DataFrame) -> float:
    """Error on the held-out rows of a model fitted on the training rows."""
    error = F.avg(F.abs(F.col(LABEL).cast("double") - F.col("prediction")))
    return float(fit(train_rows).transform(held).agg(error).first()[0])


def _robust_folds(folded: DataFrame, settings: list[LM.RobustSetting], **kw) -> list[tuple[int, int, float, float]]:
    """Setting, fold, test and training error of every robust linear fit."""
    return _fold_errors(LM.fit_robust_many, folded, settings, **kw)


def _boosted_folds(folded: DataFrame, settings: list[BoostSetting]) -> list[tuple[int, int, float, float]]:
    """Setting, fold, test and training error of every fit of boosted trees."""
    return _fold_errors(fit_boosted_many, folded, settings)


def _fold_errors(fit_many, folded: DataFrame, settings: list, **kw) -> list[tuple[int, int, float, float]]:
    rows = sized(folded.select(*FEATURES, LABEL, "fold")).persist()
    fits = [(s, f) for s in settings for f in range(5)]
    models = fit_many(rows, FEATURES, LABEL, fits, "fold", **kw)
    errors = LM.fold_errors(rows, models, LABEL, [f for _, f in fits], "fold")
    rows.unpersist()
    return [(i // 5, i % 5, te, tr) for i, (te, tr) in enumerate(errors)]


DEFAULT_CV_MODEL = BoostSetting(loss="huber", trees=100, max_depth=3, rate=0.1, min_split=2)


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold mean absolute error of the default regressor (Huber boosted trees) on the training rows."""
    folds = with_folds(spark, data_dir)
    rows = dict(folds.groupBy("fold").count().collect())
    errors = _boosted_folds(folds, [DEFAULT_CV_MODEL])
    return spark.createDataFrame([(f, rows[f], float(te)) for _, f, te, _ in errors], "fold int, rows bigint, mae double")


def _candidates() -> dict:
    return {
        "linear": ("processed", lambda df: LM.fit_least_squares(df, FEATURES, LABEL)),
        "elastic_net": ("processed", lambda df: LM.fit_elastic_net(df, FEATURES, LABEL, 1.0, 0.5)),
        "knn": ("processed", _KnnModel),
        "random_forest": ("raw", lambda df: fit_random_forest(df, FEATURES, LABEL, "ein", 100, SEED)),
    }


class _KnnModel:
    def __init__(self, train: DataFrame, k: int = 5):
        self.train, self.k = train, k

    def transform(self, df: DataFrame) -> DataFrame:
        pred = knn_predict(self.train, df, FEATURES, LABEL, "ein", self.k).select("ein", "prediction")
        return df.join(pred, "ein")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population spread of five-fold error for the seven candidate regressors."""
    raw = with_folds(spark, data_dir)
    proc, _ = processed(spark, data_dir)
    proc_folds = proc.join(raw.select("ein", "fold"), "ein").persist()
    robust = {"sgd_huber": LM.RobustSetting("huber", 0.1, 1e-4, "l2"), "linear_svr": LM.svr_setting(1.0, 0.0)}
    res = [(list(robust)[i], float(te)) for i, _, te, _ in _robust_folds(proc_folds, list(robust.values()))]
    res += [("boosted_huber", float(te)) for _, _, te, _ in _boosted_folds(raw, [DEFAULT_CV_MODEL])]
    # One fit after the other: each of these already keeps all cores busy, and none has to share its memory.
    for name, (space, fit) in _candidates().items():
        data = proc_folds if space == "processed" else raw
        res += [(name, _fold_mae(fit, data.where(F.col("fold") != f), data.where(F.col("fold") == f))) for f in range(5)]
    proc_folds.unpersist()
    scores = spark.createDataFrame(res, "model string, mae double")
    return scores.groupBy("model").agg(F.avg("mae").alias("mean_mae"), F.stddev_pop("mae").alias("std_mae"))


def notebook_volunteer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notebook variant: its longer trim, then least squares and elastic net by five-fold and test error."""
    proc, _ = processed(spark, data_dir, "notebook")
    folds = with_folds(spark, data_dir, "notebook").select("ein", "fold")
    train = proc.where(F.col("split") == "train").join(folds, "ein").persist()
    test = proc.where(F.col("split") == "test")
    fits = {"linear": lambda df: LM.fit_least_squares(df, FEATURES, LABEL),
            "elastic_net": lambda df: LM.fit_elastic_net(df, FEATURES, LABEL, 1.0, 0.5)}
    out = []
    y = F.col(LABEL).cast("double")
    for name, fit in fits.items():
        maes = [_fold_mae(fit, train.where(F.col("fold") != f), train.where(F.col("fold") == f)) for f in range(5)]
        model = fit(train)
        test_mae = model.transform(test).agg(F.avg(F.abs(y - F.col("prediction")))).first()[0]
        mean = sum(maes) / 5
        std = (sum((m - mean) ** 2 for m in maes) / 5) ** 0.5
        out.append((name, float(mean), float(std), float(test_mae) if test_mae is not None else None))
    return spark.createDataFrame(out, "model string, mean_mae double, std_mae double, test_mae double")


def _ranked(spark: SparkSession, grid: list[dict], res: list[tuple], key_schema: str, keys) -> tuple[DataFrame, dict]:
    """Mean errors of each setting with its rank, and the best setting."""
    rows = []
    for gi, setting in enumerate(grid):
        te = [r[2] for r in res if r[0] == gi]
        tr = [r[3] for r in res if r[0] == gi]
        rows.append((*keys(setting), sum(te) / len(te), sum(tr) / len(tr)))
    ordered = sorted(range(len(rows)), key=lambda i: rows[i][-2])
    ranks, prev, rank = {}, None, 0
    for pos, i in enumerate(ordered, start=1):
        if prev is None or rows[i][-2] != prev:
            rank = pos
        ranks[i] = rank
        prev = rows[i][-2]
    table = spark.createDataFrame([(*r, ranks[i]) for i, r in enumerate(rows)],
                                  f"{key_schema}, mean_test_mae double, mean_train_mae double, rank int")
    return table, grid[ordered[0]]


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search over depth, loss and minimum split size; the best setting is refitted and saved."""
    grid = [{"max_depth": d, "loss": loss, "min_split": m} for d in (9, 15, 20) for loss in ("huber", "absolute")
            for m in (100, 120)]
    train = training(spark, data_dir)
    res = _boosted_folds(contiguous_folds(train, "ein", 5), [BoostSetting(rate=0.1, trees=100, **g) for g in grid])
    table, best = _ranked(spark, grid, res, "max_depth int, loss string, min_split int",
                          lambda s: (s["max_depth"], s["loss"], s["min_split"]))
    fit_boosted(train, FEATURES, LABEL, rate=0.1, trees=100, **best).save(new_run_path(spark, "models", "tuned_boosted_trees"))
    return table


def tune_linear_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search over margin and cost for linear SVR; the best setting is refitted and saved."""
    _, train = _processed_train(spark, data_dir)
    grid = [{"epsilon": e, "C": c} for e in (0.0, 0.1, 1.0, 10.0, 100.0) for c in (1.0, 10.0, 100.0, 1000.0)]

    settings = [LM.svr_setting(g["C"], g["epsilon"]) for g in grid]
    res = _robust_folds(contiguous_folds(train, "ein", 5), settings, max_iter=300, tol=1e-9)
    table, best = _ranked(spark, grid, res, "epsilon double, c double", lambda s: (s["epsilon"], s["C"]))
    _save_linear(spark, LM.fit_linear_svr(train, FEATURES, LABEL, **best), "tuned_linear_svr")
    return table


def tune_robust_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search over loss, penalty, strength and step schedule for the gradient-fitted linear model.

    Each fit takes up to 2000 passes and stops early on a held-out tenth of its rows; the best setting is refitted and saved.
    """
    _, train = _processed_train(spark, data_dir)
    grid = [{"penalty": p, "loss": loss, "alpha": a, "schedule": s} for p in ("none", "elasticnet")
            for loss in ("huber", "epsilon_insensitive") for a in (1.0, 0.1, 0.01) for s in ("invscaling", "adaptive")]
    folded = contiguous_folds(train, "ein", 5).select("ein", *FEATURES, LABEL, "fold").persist()
    fits = [(GradientSetting(**g), f) for g in grid for f in range(5)]
    models = fit_gradient_many(folded, FEATURES, LABEL, "ein", fits, "fold")
    errors = LM.fold_errors(folded, models, LABEL, [f for _, f in fits], "fold")
    folded.unpersist()
    res = [(i // 5, i % 5, te, tr) for i, (te, tr) in enumerate(errors)]
    table, best = _ranked(spark, grid, res, "penalty string, loss string, alpha double, schedule string",
                          lambda s: (s["penalty"], s["loss"], s["alpha"], s["schedule"]))
    _save_linear(spark, fit_gradient_many(train, FEATURES, LABEL, "ein", [(GradientSetting(**best), None)])[0], "tuned_robust_linear")
    return table


def _save_linear(spark: SparkSession, model: LM.LinearModel, name: str) -> None:
    path = new_run_path(spark, "models", name)
    spark.createDataFrame(model.terms(), "term string, weight double").write.mode("overwrite").parquet(path)
