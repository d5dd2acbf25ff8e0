"""Robust linear regressors fitted by gradient steps over small batches of rows, with a schedule for the step size.

Rows are dealt to shards by the hash of their key.  In a pass each shard takes its own steps from the common weights, and the
shards' weights are averaged.  A tenth of the rows is held out: when their loss stops falling, the fit ends or goes on
with smaller steps.  Shards, batches and the held-out share depend on keys alone, so results don't depend on partitioning.

All fits of a search share the passes.  With a single shard no pass has to be combined, so each fit takes all of its passes in
one task; the steps are the same.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.models.linear import LinearModel

#: Rows of a shard.
SHARD_ROWS = 100_000
#: Rows whose gradients are added up for one step.
BATCH = 16


@dataclass(frozen=True)
class GradientSetting:
    """Loss, penalty and schedule of a fit.

    ``invscaling`` divides the first step size by the fourth root of the rows seen; ``adaptive`` keeps it until the held-out
    loss has not fallen by ``tolerance`` for ``patience`` passes, then divides it by five.
    """

    loss: str = "huber"
    penalty: str = "none"
    alpha: float = 1e-4
    schedule: str = "invscaling"
    epsilon: float = 0.1
    l1_ratio: float = 0.15
    step: float = 0.01
    passes: int = 2000
    patience: int = 5
    tolerance: float = 1e-3

    def losses(self, residuals: np.ndarray) -> np.ndarray:
        size = np.abs(residuals)
        if self.loss == "huber":
            return np.where(size <= self.epsilon, size**2 / 2, self.epsilon * size - self.epsilon**2 / 2)
        return np.maximum(size - self.epsilon, 0)

    def slopes(self, residuals: np.ndarray) -> np.ndarray:
        if self.loss == "huber":
            return np.clip(residuals, -self.epsilon, self.epsilon)
        return np.sign(residuals) * (np.abs(residuals) > self.epsilon)


@dataclass
class Progress:
    """Weights (the intercept first) and where a fit is in its schedule."""

    weights: np.ndarray
    seen: float = 1.0
    step: float = 0.01
    best: float = np.inf
    idle: int = 0
    passes: int = 0
    ended: bool = field(default=False)

    def judge(self, setting: GradientSetting, loss: float) -> None:
        """Note the held-out loss after a pass, and end the fit or shorten its steps if it no longer falls."""
        self.passes += 1
        self.idle = 0 if loss < self.best * (1 - setting.tolerance) else self.idle + 1
        self.best = min(self.best, loss)
        if self.idle >= setting.patience:
            self.step, self.idle = self.step / 5, 0
            self.ended = setting.schedule != "adaptive" or self.step < 1e-6
        self.ended |= self.passes >= setting.passes


def take_steps(X: np.ndarray, y: np.ndarray, setting: GradientSetting, at: Progress) -> np.ndarray:
    """The weights after one pass over the rows."""
    w, seen = at.weights.copy(), at.seen
    shrink = setting.alpha if setting.penalty == "elasticnet" else 0.0
    for low in range(0, len(y), BATCH):
        rows, label = X[low : low + BATCH], y[low : low + BATCH]
        step = at.step / seen**0.25 if setting.schedule == "invscaling" else at.step
        w += step * (setting.slopes(label - rows @ w) @ rows)
        if shrink:
            pull = step * shrink * len(label)
            w[1:] *= max(0.0, 1 - pull * (1 - setting.l1_ratio))
            w[1:] = np.sign(w[1:]) * np.maximum(np.abs(w[1:]) - pull * setting.l1_ratio, 0)
        seen += len(label)
    return w


def fit_gradient_many(df: DataFrame, features: Sequence[str], label: str, key: str,
                      fits: Sequence[tuple[GradientSetting, int | None]], fold: str | None = None,
                      shard_rows: int = SHARD_ROWS) -> list[LinearModel]:
    """Fit several settings; a fit leaves out the rows whose ``fold`` column equals its number, if it has one."""
    feats = list(features)
    hashed = F.xxhash64(F.col(key).cast("string"))
    shards = max(1, -(-df.count() // shard_rows))
    rows = df.select(F.pmod(hashed, F.lit(shards)).alias("shard"), hashed.alias("h"), *[F.col(c).cast("double").alias(c) for c in feats],
                     F.col(label).cast("double").alias("_y"), (F.col(fold) if fold else F.lit(-1)).cast("int").alias("_fold"))
    start = [Progress(np.zeros(len(feats) + 1), step=s.step) for s, _ in fits]

    def parts(pdf: pd.DataFrame, i: int) -> tuple[np.ndarray, ...]:
        """A fit's rows of a shard to learn from, and those held out."""
        pdf = pdf[pdf["_fold"] != (-2 if fits[i][1] is None else fits[i][1])].sort_values("h")
        X = np.column_stack([np.ones(len(pdf)), pdf[feats].to_numpy(dtype=float)])
        # Other bits of the hash than those that choose the shard.
        held, y = (pdf["h"].to_numpy() >> 40) % 10 == 0, pdf["_y"].to_numpy()
        return X[~held], y[~held], X[held], y[held]

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        i = int(pdf["fit"].iloc[0])
        (setting, _), at = fits[i], start[i]
        X, y, held, truth = parts(pdf, i)
        while not at.ended:
            at.weights = take_steps(X, y, setting, at)
            at.seen += len(y)
            at.judge(setting, setting.losses(truth - held @ at.weights).mean() if len(truth) else 0.0)
        return pd.DataFrame([{"fit": i, "weights": at.weights, "passes": at.passes}])

    if shards == 1:
        copies = rows.withColumn("fit", F.explode(F.sequence(F.lit(0), F.lit(len(fits) - 1)))).repartition(len(fits), "fit")
        found = copies.groupBy("fit").applyInPandas(finish, "fit int, weights array<double>, passes int").collect()
        done = {r["fit"]: (np.array(r["weights"]), r["passes"]) for r in found}
    else:
        done = _pass_by_pass(rows, fits, start, parts)
    return [LinearModel(feats, w[1:], float(w[0]), {"passes": n}) for w, n in (done[i] for i in range(len(fits)))]


def _pass_by_pass(rows: DataFrame, fits, start: list[Progress], parts) -> dict[int, tuple[np.ndarray, int]]:
    """Weights and passes of each fit, from passes over all shards; sums over the shards are all that reaches the driver."""
    rows = rows.repartition("shard").persist()
    while active := {i: at for i, at in enumerate(start) if not at.ended}:

        def sums(pdf: pd.DataFrame, name: str, active=active) -> pd.DataFrame:
            out = []
            for i, at in active.items():
                X, y, held, truth = parts(pdf, i)
                if name == "steps":
                    values = np.append(take_steps(X, y, fits[i][0], at) * len(y), len(y))
                else:
                    values = np.array([fits[i][0].losses(truth - held @ at.weights).sum(), len(truth)])
                out.append(pd.DataFrame({"fit": i, "place": np.arange(len(values)), "value": values}))
            return pd.concat(out)

        def total(name: str, sums=sums) -> dict[int, np.ndarray]:
            parted = rows.groupBy("shard").applyInPandas(lambda pdf: sums(pdf, name), "fit int, place int, value double")
            found = parted.groupBy("fit", "place").agg(F.sum("value").alias("value")).orderBy("fit", "place").toPandas()
            return {i: group["value"].to_numpy() for i, group in found.groupby("fit")}

        shards = rows.select("shard").distinct().count()
        for i, values in total("steps").items():
            active[i].weights = values[:-1] / max(values[-1], 1)
            active[i].seen += values[-1] / shards
        for i, (loss, count) in total("judge").items():
            active[i].judge(fits[i][0], loss / count if count else 0.0)
    rows.unpersist()
    return {i: (at.weights, at.passes) for i, at in enumerate(start)}
