"""Column profiles and the tables behind distribution charts.

Per-column statistics are computed as one wide aggregate over all columns (one
scan, partial aggregation on every partition) and then turned into one row per
column with ``stack``.  Binned tables compute the bin edges once, apply them as
literals, and count with a grouped aggregate, so no chart table needs more than
one pass over the data after its bounds are known.
"""

from __future__ import annotations

import math
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.operators.stats import DISTINCT_LIMIT, quantiles


def _stack(df: DataFrame, names: Sequence[str], fields: Sequence[str], prefix_fmt: str = "{f}__{c}",
           key: str = "column_name") -> DataFrame:
    """Turn a one-row wide aggregate with columns ``<field>__<column>`` into one row per column."""
    parts = []
    for c in names:
        parts.append(f"'{c}'")
        parts.extend(f"`{prefix_fmt.format(f=f, c=c)}`" for f in fields)
    expr = f"stack({len(names)}, {', '.join(parts)}) as ({key}, {', '.join(fields)})"
    return df.select(F.expr(expr))


def multi_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact quantiles of several columns: one pass for all low-cardinality columns, bracketing for the rest."""
    probs = [float(p) for p in probs]
    stats = df.agg(*[F.approx_count_distinct(c).alias(c) for c in cols]).first()
    small = [c for c in cols if stats[c] <= DISTINCT_LIMIT]
    out: dict[str, list[float | None]] = {}
    if small:
        row = df.agg(*[F.percentile(F.col(c).cast("double"), probs).alias(c) for c in small]).first()
        for c in small:
            out[c] = [float(v) for v in row[c]] if row[c] is not None else [None] * len(probs)
    for c in cols:
        if c not in out:
            out[c] = quantiles(df, c, probs)
    return out


def column_bounds(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Min, max, whether negatives occur and whether zeros occur, per column."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"min_value__{c}"), F.max(x).alias(f"max_value__{c}"),
                 F.coalesce(F.bool_or(x < 0), F.lit(False)).alias(f"has_negative__{c}"),
                 F.coalesce(F.bool_or(x == 0), F.lit(False)).alias(f"has_zero__{c}")]
    return _stack(df.agg(*aggs), cols, ["min_value", "max_value", "has_negative", "has_zero"])


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per column."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"count__{c}"), F.avg(x).alias(f"mean__{c}"), F.stddev_samp(x).alias(f"std__{c}"),
                 F.min(x).alias(f"min__{c}"), F.max(x).alias(f"max__{c}")]
    wide = df.agg(*aggs)
    qs = multi_quantiles(df, cols, [0.25, 0.5, 0.75])
    wide = wide.select("*", *[F.lit(qs[c][i]).cast("double").alias(f"{n}__{c}")
                              for c in cols for i, n in enumerate(["q25", "q50", "q75"])])
    fields = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    return _stack(wide, cols, fields).select(
        "column_name", F.col("count").cast("long").alias("count"), *[F.col(f) for f in fields[1:]]
    )


def skewness(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Population skewness per column; null for a constant column."""
    wide = df.agg(*[F.skewness(F.col(c).cast("double")).alias(f"skewness__{c}") for c in cols])
    return _stack(wide, cols, ["skewness"])


def zero_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    wide = df.agg(*[F.count_if(F.col(c) == 0).alias(f"zeros__{c}") for c in cols])
    return _stack(wide, cols, ["zeros"])


def flag_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where each flag is true or 1."""
    wide = df.agg(*[F.count_if(F.col(c).cast("int") == 1).alias(f"true_count__{c}") for c in cols])
    return _stack(wide, cols, ["true_count"], key="flag")


def flag_rates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """100 times the rows where each flag is set, divided by the row count."""
    n = F.count(F.lit(1))
    wide = df.agg(*[F.try_divide(100.0 * F.count_if(F.col(c).cast("int") == 1), n).alias(f"rate_pct__{c}") for c in cols])
    return _stack(wide, cols, ["rate_pct"], key="flag")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson correlation for every ordered pair, diagonal included.

    ``regr_sxy / sqrt(regr_sxx * regr_syy)`` skips rows with a null in either
    column and gives null (not an error) for constant columns or fewer than two rows.
    """
    pairs = list(itertools.product(cols, cols))
    aggs = []
    for a, b in pairs:
        x, y = F.col(b).cast("double"), F.col(a).cast("double")
        num = F.regr_sxy(y, x)
        den = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
        aggs.append(F.when(den > 0, num / den).alias(f"corr__{a}|{b}"))
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{a}', '{b}', `corr__{a}|{b}`" for a, b in pairs)
    return wide.select(F.expr(f"stack({len(pairs)}, {parts}) as (col_a, col_b, corr)"))


def bin_bounds(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float] | None]:
    """Histogram range per column: [min, max], or [v - 0.5, v + 0.5] for a constant v; None without values."""
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo__{c}") for c in cols],
                 *[F.max(F.col(c).cast("double")).alias(f"hi__{c}") for c in cols]).first()
    out = {}
    for c in cols:
        lo, hi = row[f"lo__{c}"], row[f"hi__{c}"]
        if lo is None:
            out[c] = None
        elif lo == hi:
            out[c] = (lo - 0.5, hi + 0.5)
        else:
            out[c] = (lo, hi)
    return out


def bin_index(c: str | Column, lo: float, hi: float, bins: int = 10) -> Column:
    """Equal-width bin 1..bins of [lo, hi]; lower edges included, the top bin also holds ``hi``."""
    x = F.col(c).cast("double") if isinstance(c, str) else c
    raw = F.floor((x - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins)).cast("int") + 1
    return F.when(x.isNotNull(), F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Counts per equal-width bin for every column, empty bins included."""
    bounds = {c: b for c, b in bin_bounds(df, cols).items() if b is not None}
    if not bounds:
        return df.sparkSession.createDataFrame([], "column_name string, bin int, lower double, upper double, rows bigint")
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), bin_index(c, lo, hi, bins).alias("bin"))
                        for c, (lo, hi) in bounds.items()])
    counts = (df.select(F.explode(entries).alias("e")).select("e.*").where(F.col("bin").isNotNull())
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("rows")))
    spark = df.sparkSession
    grid = spark.createDataFrame(
        [(c, i, lo + (hi - lo) * (i - 1) / bins, lo + (hi - lo) * i / bins) for c, (lo, hi) in bounds.items()
         for i in range(1, bins + 1)],
        "column_name string, bin int, lower double, upper double",
    )
    return (grid.join(F.broadcast(counts), ["column_name", "bin"], "left")
            .select("column_name", "bin", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def pair_grid(df: DataFrame, pairs: Sequence[tuple[str, str]], bins: int = 10, by: str | None = None,
              names: tuple[str, str, str, str] = ("col_a", "col_b", "bin_a", "bin_b")) -> DataFrame:
    """Joint bin counts for column pairs (optionally per category), non-empty cells only.

    Every row emits one cell per pair; rows with a null in either column of a
    pair are left out of that pair.  Bins come from each column's own range over
    the whole input.
    """
    cols = sorted({c for p in pairs for c in p})
    bounds = bin_bounds(df, cols)
    cells = []
    for a, b in pairs:
        if bounds[a] is None or bounds[b] is None:
            continue
        cells.append(F.struct(F.lit(a).alias(names[0]), F.lit(b).alias(names[1]),
                              bin_index(a, *bounds[a], bins).alias(names[2]),
                              bin_index(b, *bounds[b], bins).alias(names[3])))
    keys = list(names) if by is None else [by, *names]
    if not cells:
        schema = ", ".join(f"{k} {'int' if k.startswith('bin') else 'string'}" for k in keys) + ", rows bigint"
        return df.sparkSession.createDataFrame([], schema)
    sel = [F.explode(F.array(*cells)).alias("e")] + ([F.col(by)] if by else [])
    exploded = df.select(*sel).select(*([by] if by else []), "e.*")
    return (exploded.where(F.col(names[2]).isNotNull() & F.col(names[3]).isNotNull())
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")))


def grouped_quartiles(df: DataFrame, by: str, col: str) -> DataFrame:
    x = F.col(col).cast("double")
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("organizations"), F.min(x).alias("min"),
        F.percentile(x, 0.25).alias("q25"), F.percentile(x, 0.5).alias("median"),
        F.percentile(x, 0.75).alias("q75"), F.max(x).alias("max"),
    )


def grouped_density(df: DataFrame, by: str, col: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of a column within each group, at ``points`` even steps from its least to its greatest value.

    The bandwidth is the group's sample deviation times ``n ** -0.2``.  Equal values are counted first, and every point's sum
    over them is built up from partial sums, so a large group is spread over many tasks.  Groups without two different values
    have no curve.
    """
    values = df.select(by, F.col(col).cast("double").alias("v")).where("v is not null")
    stats = values.groupBy(by).agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
                                   (F.stddev_samp("v") * F.pow(F.count("*"), F.lit(-0.2))).alias("h")).where("lo < hi")
    weighted = values.groupBy(by, "v").agg(F.count("*").alias("c")).join(stats, by)
    steps = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    x = F.col("lo") + F.col("i") * (F.col("hi") - F.col("lo")) / (points - 1)
    at_points = weighted.select(by, "v", "c", "n", "h", "lo", "hi", steps).withColumn("x", x)
    kernel = F.exp(-F.pow((F.col("x") - F.col("v")) / F.col("h"), 2) / 2) * F.col("c")
    return at_points.groupBy(by, "i", "x").agg(
        (F.sum(kernel) / F.first(F.col("n") * F.col("h")) / math.sqrt(2 * math.pi)).alias("density"))


def box_stats(df: DataFrame, by: str, col: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier counts per group.

    The per-group quartiles (one row per group) are joined back to the rows, then
    one conditional aggregate finds the whiskers and counts the outliers.
    """
    x = F.col(col).cast("double")
    q = df.groupBy(by).agg(F.percentile(x, [0.25, 0.5, 0.75]).alias("_q")).select(
        by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    joined = df.select(by, x.alias("_v")).where(F.col("_v").isNotNull()).join(q, by)
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    stats = joined.groupBy(by, "q1", "median", "q3").agg(
        F.min(F.when(F.col("_v") >= lo_fence, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= hi_fence, F.col("_v"))).alias("upper_whisker"),
        F.count_if((F.col("_v") < lo_fence) | (F.col("_v") > hi_fence)).alias("outliers"),
    )
    return stats.select(by, "q1", "median", "q3", "lower_whisker", "upper_whisker", F.col("outliers").cast("long"))


def category_counts(df: DataFrame, col: str, name: str = "organizations") -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def sample_n(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, fixed by ``seed`` and the key.

    Rows are ordered by a seeded hash of the key; Spark keeps the top ``n`` of
    every partition and merges them, so the choice does not depend on row order
    or partitioning.
    """
    h = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.lit("sample"), F.col(key).cast("string")), 256)
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")
