"""Quantiles and outlier trims.

Exact quantiles use linear interpolation between order statistics.  Spark's
``percentile`` keeps one count per distinct value in a single buffer, which is
right for counts but not for billions of distinct money values.  For columns
with many distinct values the quantile is found in three passes instead: an
approximate sketch brackets the target ranks, one pass counts the rows below
each bracket, and a ranking window over the few rows inside the bracket picks
the exact order statistics.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Above this many distinct values a column takes the bracketed exact path.
DISTINCT_LIMIT = 1_000_000
# Relative rank accuracy of the sketch used to bracket exact quantiles.
SKETCH_ACCURACY = 10_000


def _interpolate(lo: float, hi: float, frac: float) -> float:
    return lo + (hi - lo) * frac


def _bracketed(values: DataFrame, n: int, probs: Sequence[float], width: float = 4.0 / SKETCH_ACCURACY) -> list[float]:
    """Exact quantiles of column ``v``: a sketch brackets each, and distinct values inside are counted and summed up.

    Tied values are one row with a count, so a value that fills most of the column is no task's burden.  If a
    bracket misses its rank, it is widened.
    """
    approx = values.agg(
        F.percentile_approx("v", [max(0.0, p - width) for p in probs], SKETCH_ACCURACY).alias("lo"),
        F.percentile_approx("v", [min(1.0, p + width) for p in probs], SKETCH_ACCURACY).alias("hi"),
    ).first()
    bounds = list(zip(approx["lo"], approx["hi"]))
    below = values.agg(*[F.count_if(F.col("v") < F.lit(lo)) for lo, _ in bounds]).first()
    inside = F.filter(
        F.array(*[F.when(F.col("v").between(lo, hi), F.lit(i)) for i, (lo, hi) in enumerate(bounds)]), lambda q: q.isNotNull()
    )
    counts = values.select("v", F.explode(inside).alias("q")).groupBy("q", "v").agg(F.count(F.lit(1)).alias("c"))
    upto = counts.withColumn("upto", F.sum("c").over(Window.partitionBy("q").orderBy("v")))
    ranks = [(i, (n - 1) * p) for i, p in enumerate(probs)]
    wanted = [(i, min(math.floor(h) + d, n - 1) - below[i]) for i, h in ranks for d in (0, 1)]
    holds = [(F.col("q") == i) & (F.col("upto") > r) & (F.col("upto") - F.col("c") <= r) for i, r in wanted]
    picked = upto.agg(*[F.max(F.when(hold, F.col("v"))) for hold in holds]).first()
    if any(v is None for v in picked):
        return _bracketed(values, n, probs, 4 * width)
    return [_interpolate(picked[2 * i], picked[2 * i + 1], h - math.floor(h)) for i, h in ranks]


def quantiles(df: DataFrame, col: str, probs: Sequence[float], method: str = "exact",
              rows_bound: int | None = None) -> list[float | None]:
    """Quantiles of a column's non-null values, one per probability (None when there are no values).

    ``exact`` interpolates linearly between order statistics; ``approx`` returns
    observed values from Spark's sketch with rank error at most n / 10000.
    ``rows_bound`` is an upper bound on the rows of ``df`` when the caller knows one; a bound of at
    most ``DISTINCT_LIMIT`` also bounds the distinct values, so the distinct-count pass is skipped.
    """
    probs = [float(p) for p in probs]
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    if method == "approx":
        row = values.agg(F.percentile_approx("v", probs, SKETCH_ACCURACY).alias("q")).first()
        return list(row["q"]) if row["q"] is not None else [None] * len(probs)
    if rows_bound is None or rows_bound > DISTINCT_LIMIT:
        stats = values.agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("v").alias("ndv")).first()
        n = stats["n"]
        if n == 0:
            return [None] * len(probs)
        if stats["ndv"] > DISTINCT_LIMIT:
            return _bracketed(values, n, probs)
    row = values.agg(F.percentile("v", probs).alias("q")).first()
    return [float(x) for x in row["q"]] if row["q"] is not None else [None] * len(probs)


def trim_band(df: DataFrame, col: str, lo: float | None, hi: float | None) -> DataFrame:
    """Keep rows strictly between the ``lo`` and ``hi`` quantiles, both taken from ``df``."""
    probs = [p for p in (lo, hi) if p is not None]
    bounds = quantiles(df, col, probs)
    cond = F.lit(True)
    i = 0
    if lo is not None:
        b = bounds[i]
        i += 1
        cond = cond & (F.col(col) > F.lit(b)) if b is not None else F.lit(False)
    if hi is not None:
        b = bounds[i]
        cond = cond & (F.col(col) < F.lit(b)) if b is not None else F.lit(False)
    return df.where(cond)


def trim_tail(df: DataFrame, col: str, q: float, side: str = "upper") -> DataFrame:
    """Keep values strictly below (``upper``) or above (``lower``) the column's ``q`` quantile."""
    return trim_band(df, col, None, q) if side == "upper" else trim_band(df, col, q, None)


def trim_sequence(df: DataFrame, steps: Sequence[Sequence[tuple[str, float | None, float | None]]]) -> DataFrame:
    """Ordered trims, each computed on the previous step's survivors.

    A step is a list of ``(column, lo, hi)`` bounds whose quantiles all come from
    the same input.  Bounds are fetched as one-row aggregates and applied as
    literals, so the final plan is one scan of the cached input plus filters
    rather than a plan that doubles with every step.
    """
    base = df.persist()
    current = base
    for step in steps:
        cond = F.lit(True)
        for col, lo, hi in step:
            probs = [p for p in (lo, hi) if p is not None]
            bounds = quantiles(current, col, probs)
            i = 0
            if lo is not None:
                cond = cond & ((F.col(col) > F.lit(bounds[i])) if bounds[i] is not None else F.lit(False))
                i += 1
            if hi is not None:
                cond = cond & ((F.col(col) < F.lit(bounds[i])) if bounds[i] is not None else F.lit(False))
        current = current.where(cond)
    return current
