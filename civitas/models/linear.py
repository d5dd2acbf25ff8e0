"""Linear regressors fitted from distributed sufficient statistics.

Every pass over the training rows is one Spark job: each partition turns its
rows into a handful of small matrices with NumPy (a weighted Gram matrix, a
cross product with the label, a loss sum) and only those per-partition partial
sums, of size ``(features + 1)^2``, reach the driver.  This is the same
map-then-reduce pattern MLlib uses for its gradient aggregation.

* ``fit_least_squares``: one pass; collinear features allowed (pseudo-inverse,
  fitted values are the orthogonal projection).
* ``fit_elastic_net``: one pass, then exact coordinate descent on the Gram matrix.
* ``fit_robust``: Huber or epsilon-insensitive loss with L2, L1 or elastic-net
  penalties, by majorize-minimize (iteratively reweighted least squares): one pass
  per iteration, each solving a small weighted system; the objective never rises.
  Small tables take all iterations inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SUMS_SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.BinaryType())])


def _design(pdf: pd.DataFrame, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    X = np.ones((len(pdf), len(features) + 1))
    X[:, 1:] = pdf[list(features)].to_numpy(dtype=float)
    return X, pdf["_y"].to_numpy(dtype=float)


def partition_sums(df: DataFrame, features: Sequence[str], label: str, stats) -> dict[str, np.ndarray]:
    """Sum ``stats(X, y)`` (a dict of arrays, X with a leading 1 column) over all partitions."""
    feats = list(features)
    data = df.select(*[F.col(c).cast("double") for c in feats], F.col(label).cast("double").alias("_y"))

    def run(batches):
        acc: dict[str, np.ndarray] = {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X, y = _design(pdf, feats)
            for k, v in stats(X, y).items():
                acc[k] = acc.get(k, 0) + np.asarray(v, dtype=float)
        if acc:
            yield pd.DataFrame({"k": list(acc), "v": [np.ravel(v).tobytes() for v in acc.values()]})

    out: dict[str, np.ndarray] = {}
    for r in data.mapInPandas(run, _SUMS_SCHEMA).collect():
        v = np.frombuffer(r["v"])
        out[r["k"]] = out.get(r["k"], 0) + v
    return out


@dataclass
class LinearModel:
    """Weights and intercept of a linear model over named features."""

    features: list[str]
    coef: np.ndarray
    intercept: float
    info: dict = field(default_factory=dict)

    def predict_array(self, X: np.ndarray) -> np.ndarray:
        return self.intercept + X @ self.coef

    def predict_column(self):
        expr = F.lit(float(self.intercept))
        for c, w in zip(self.features, self.coef):
            if w != 0.0:
                expr = expr + F.col(c).cast("double") * F.lit(float(w))
        return expr

    def transform(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        return df.withColumn(name, self.predict_column())

    def terms(self) -> list[tuple[str, float]]:
        return [(c, float(w)) for c, w in zip(self.features, self.coef)] + [("intercept", float(self.intercept))]


def _gram(X: np.ndarray, y: np.ndarray) -> dict:
    return {"xtx": X.T @ X, "xty": X.T @ y, "yty": np.array([y @ y])}


def fit_least_squares(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Ordinary least squares with an intercept; collinear features allowed."""
    p = len(features) + 1
    s = partition_sums(df, features, label, _gram)
    G, b = s["xtx"].reshape(p, p), s["xty"]
    n = G[0, 0]
    mean_x, mean_y = G[0, 1:] / n, b[0] / n
    C = G[1:, 1:] - n * np.outer(mean_x, mean_x)
    c = b[1:] - n * mean_x * mean_y
    w = np.linalg.pinv(C, rcond=1e-10, hermitian=True) @ c
    return LinearModel(list(features), w, float(mean_y - mean_x @ w), {"rows": n})


def fit_elastic_net(df: DataFrame, features: Sequence[str], label: str, alpha: float = 1.0, l1_ratio: float = 0.5,
                    tol: float = 1e-13, max_iter: int = 100_000) -> LinearModel:
    """Minimize (1/2n)|y - Xw - b|^2 + alpha*r*|w|_1 + alpha*(1-r)/2*|w|^2 exactly, intercept unpenalized."""
    p = len(features) + 1
    s = partition_sums(df, features, label, _gram)
    G, b = s["xtx"].reshape(p, p), s["xty"]
    n = G[0, 0]
    mean_x, mean_y = G[0, 1:] / n, b[0] / n
    S = (G[1:, 1:] - n * np.outer(mean_x, mean_x)) / n
    q = (b[1:] - n * mean_x * mean_y) / n
    w = np.zeros(p - 1)
    l1, l2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
    for it in range(max_iter):
        delta = 0.0
        for j in range(p - 1):
            rho = q[j] - S[j] @ w + S[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (S[j, j] + l2) if S[j, j] + l2 > 0 else 0.0
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta < tol * max(1.0, np.abs(w).max()):
            break
    return LinearModel(list(features), w, float(mean_y - mean_x @ w), {"rows": n, "iterations": it + 1})


def _loss_value(r: np.ndarray, loss: str, eps: float) -> np.ndarray:
    a = np.abs(r)
    if loss == "huber":
        return np.where(a <= eps, 0.5 * r * r, eps * a - 0.5 * eps * eps)
    return np.maximum(a - eps, 0.0)


@dataclass(frozen=True)
class RobustSetting:
    """Loss and penalty of a robust linear fit; see ``fit_robust``."""

    loss: str = "huber"
    epsilon: float = 0.1
    alpha: float = 1e-4
    penalty: str = "l2"
    l1_ratio: float = 0.15
    data_weight: str = "mean"
    penalize_intercept: bool = False

    @property
    def strengths(self) -> tuple[float, float]:
        """Weights of the squared and of the absolute penalty."""
        l2 = self.alpha * (1 - self.l1_ratio) if self.penalty == "elasticnet" else self.alpha * (self.penalty == "l2")
        l1 = self.alpha * self.l1_ratio if self.penalty == "elasticnet" else self.alpha * (self.penalty == "l1")
        return l2, l1


def svr_setting(C: float, epsilon: float) -> RobustSetting:
    """Support-vector form: summed loss, the intercept penalized like a weight."""
    return RobustSetting("epsilon_insensitive", epsilon, 1.0 / C, "l2", data_weight="sum", penalize_intercept=True)


def _step_sums(X: np.ndarray, y: np.ndarray, w: np.ndarray, s: RobustSetting) -> dict[str, np.ndarray]:
    """Sums of one step: every absolute value of the loss replaced by its quadratic majorizer at the residuals."""
    floor = 1e-8
    r = y - X @ w
    if s.loss == "huber":
        # Quadratic inside the band; outside, eps*|r| majorized by eps*r^2/(2|r|) + const.
        a = np.abs(r)
        weight, target = np.where(a <= s.epsilon, 1.0, s.epsilon / np.maximum(a, floor)), y
    else:
        # max(0, |r|-eps) = (|r-eps| + |r+eps|)/2 - eps; each absolute value majorized.
        a1 = 1.0 / (2 * np.maximum(np.abs(r - s.epsilon), floor))
        a2 = 1.0 / (2 * np.maximum(np.abs(r + s.epsilon), floor))
        weight = a1 + a2
        target = y - s.epsilon * (a1 - a2) / weight
    Xw = X * weight[:, None]
    return {"xtwx": X.T @ Xw, "xtwz": Xw.T @ target, "loss": _loss_value(r, s.loss, s.epsilon).sum(), "n": len(y)}


#: Up to this many rows a fit runs inside one task; above it, all fits share passes over the rows.
TASK_ROWS = 100_000


def _minimize(fits: Sequence[tuple[RobustSetting, int | None]], start: np.ndarray, sums_of, max_iter: int,
              tol: float) -> list[tuple[np.ndarray, float, int, bool]]:
    """Weights, objective, steps and convergence of every fit; ``sums_of(stats)`` sums ``stats(X, y)`` over the rows."""
    p = len(start)
    weights = [start.copy() for _ in fits]
    history: list[list[float]] = [[] for _ in fits]
    active = set(range(len(fits)))
    for _ in range(max_iter):
        if not active:
            break
        current = {i: weights[i].copy() for i in active}

        def stats(X, y, current=current):
            out = {}
            for i, w in current.items():
                rows = slice(None) if fits[i][1] is None else X[:, p] != fits[i][1]
                out |= {f"{i}:{k}": v for k, v in _step_sums(X[rows, :p], y[rows], w, fits[i][0]).items()}
            return out

        sums = sums_of(stats)
        for i, w in current.items():
            s = fits[i][0]
            l2, l1 = s.strengths
            mask = np.ones(p)
            mask[0] = float(s.penalize_intercept)
            scale = 1.0 / sums[f"{i}:n"][0] if s.data_weight == "mean" else 1.0
            objective = scale * sums[f"{i}:loss"][0] + 0.5 * l2 * float((mask * w) @ (mask * w)) + l1 * float(np.abs(mask * w).sum())
            history[i].append(objective)
            if len(history[i]) > 1 and abs(history[i][-2] - objective) <= tol * max(1.0, abs(objective)):
                active.discard(i)
                continue
            ridge = l2 * mask + (l1 * mask / np.maximum(np.abs(w), 1e-6) if l1 > 0 else 0.0)
            A = scale * sums[f"{i}:xtwx"].reshape(p, p) + np.diag(ridge + 1e-12)
            weights[i] = np.linalg.solve(A, scale * sums[f"{i}:xtwz"])
    return [(w, h[-1], len(h), i not in active) for i, (w, h) in enumerate(zip(weights, history))]


def fit_robust_many(df: DataFrame, features: Sequence[str], label: str, fits: Sequence[tuple[RobustSetting, int | None]],
                    fold: str | None = None, max_iter: int = 200, tol: float = 1e-7,
                    init: LinearModel | None = None, task_rows: int = TASK_ROWS) -> list[LinearModel]:
    """Fit several settings side by side.

    A fit leaves out the rows whose ``fold`` column equals its number, if it has one.  With at most ``task_rows``
    rows each fit is one task that takes all its steps; with more, each step of all fits is one pass over the rows.
    The steps are the same.  ``info["converged"]`` tells which fits did within ``max_iter`` steps.
    """
    feats = list(features)
    columns = feats + ([fold] if fold else [])
    start = np.zeros(len(feats) + 1) if init is None else np.concatenate([[init.intercept], init.coef])
    if df.count() > task_rows:
        done = _minimize(fits, start, lambda stats: partition_sums(df, columns, label, stats), max_iter, tol)
    else:

        def fit(pdf: pd.DataFrame) -> pd.DataFrame:
            i = int(pdf["_fit"].iloc[0])
            X, y = _design(pdf, columns)
            ((w, *about),) = _minimize(
                [fits[i]], start, lambda stats: {k: np.ravel(v) for k, v in stats(X, y).items()}, max_iter, tol)
            return pd.DataFrame([(i, w.tolist(), *about)], columns=["i", "w", "objective", "steps", "converged"])

        rows = df.select(*[F.col(c).cast("double") for c in columns], F.col(label).cast("double").alias("_y"))
        copies = rows.withColumn("_fit", F.explode(F.sequence(F.lit(0), F.lit(len(fits) - 1)))).repartition(len(fits), "_fit")
        schema = "i int, w array<double>, objective double, steps int, converged boolean"
        found = copies.groupBy("_fit").applyInPandas(fit, schema).collect()
        done = [(np.array(r["w"]), *r[2:]) for r in sorted(found, key=lambda r: r["i"])]
    return [
        LinearModel(feats, w[1:], float(w[0]), {"objective": objective, "iterations": steps, "converged": converged})
        for w, objective, steps, converged in done
    ]


def fold_errors(df: DataFrame, models: Sequence, label: str, left_out: Sequence[int], fold: str) -> list[tuple[float, float]]:
    """Mean absolute error of each model on the fold it left out and on all others, in one pass.

    The models share their ``features`` and predict arrays of them with ``predict_array``.
    """
    feats = models[0].features
    p = len(feats) + 1

    def stats(X, y):
        out = {}
        for i, (m, f) in enumerate(zip(models, left_out)):
            err = np.abs(y - m.predict_array(X[:, 1:p]))
            held = X[:, p] == f
            out[str(i)] = np.array([err[held].sum(), held.sum(), err[~held].sum(), (~held).sum()])
        return out

    sums = partition_sums(df, [*feats, fold], label, stats)
    return [(float(s[0] / s[1]), float(s[2] / s[3])) for s in (sums[str(i)] for i in range(len(models)))]


def fit_robust(df: DataFrame, features: Sequence[str], label: str, loss: str = "huber", epsilon: float = 0.1,
               alpha: float = 1e-4, penalty: str = "l2", l1_ratio: float = 0.15, data_weight: str = "mean",
               penalize_intercept: bool = False, max_iter: int = 200, tol: float = 1e-7,
               init: LinearModel | None = None) -> LinearModel:
    """Linear fit under a robust loss by majorize-minimize.

    Objective (``data_weight="mean"``): mean loss + alpha * penalty, where the
    L2 penalty is |w|^2 / 2, L1 is |w|_1 and elastic net mixes them with
    ``l1_ratio``.  With ``data_weight="sum"`` the loss is summed and the penalty
    is |w|^2 / 2 with weight ``alpha`` (support-vector form with C = 1 / alpha).
    Each iteration replaces every absolute value by its quadratic majorizer at
    the current residuals, so each step solves a weighted ridge system built
    from one distributed pass.
    """
    setting = RobustSetting(loss, epsilon, alpha, penalty, l1_ratio, data_weight, penalize_intercept)
    return fit_robust_many(df, features, label, [(setting, None)], max_iter=max_iter, tol=tol, init=init)[0]


def robust_objective(df: DataFrame, model: LinearModel, label: str, loss: str, epsilon: float, alpha: float,
                     penalty: str = "l2", l1_ratio: float = 0.15, data_weight: str = "mean",
                     penalize_intercept: bool = False) -> float:
    """The objective ``fit_robust`` minimizes, evaluated at ``model`` in one pass."""
    w = np.concatenate([[model.intercept], model.coef])

    def stats(X, y):
        return {"loss": np.array([_loss_value(y - X @ w, loss, epsilon).sum()]), "n": np.array([len(y)])}

    s = partition_sums(df, model.features, label, stats)
    scale = 1.0 / s["n"][0] if data_weight == "mean" else 1.0
    mask = np.ones(len(w))
    if not penalize_intercept:
        mask[0] = 0.0
    l2 = alpha * (1 - l1_ratio) if penalty == "elasticnet" else (alpha if penalty == "l2" else 0.0)
    l1 = alpha * l1_ratio if penalty == "elasticnet" else (alpha if penalty == "l1" else 0.0)
    return scale * s["loss"][0] + 0.5 * l2 * float((mask * w) @ (mask * w)) + l1 * float(np.abs(mask * w).sum())


def fit_linear_svr(df: DataFrame, features: Sequence[str], label: str, C: float = 1.0, epsilon: float = 0.0,
                   max_iter: int = 300, tol: float = 1e-9) -> LinearModel:
    """Linear SVR: minimize |w|^2/2 + C * sum max(0, |y - w.x| - eps), the intercept penalized like a weight."""
    return fit_robust(df, features, label, loss="epsilon_insensitive", epsilon=epsilon, alpha=1.0 / C,
                      penalty="l2", data_weight="sum", penalize_intercept=True, max_iter=max_iter, tol=tol)
