"""Row selection over entity histories: latest filings, one row per group, code backfills.

Everything here is a ranking window or an aggregate.  Ranking windows that keep
the top row of each key are planned by Spark with a partial ``WindowGroupLimit``
before the shuffle, so a hot key (an umbrella organization with a large share of
all rows) sends only its per-partition winners across the network.  Backfills
reduce the history to one row per key with partial aggregates before joining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions.columns import nonzero

ORDER = "row_id"


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove listed columns (a name may repeat); unknown names are an error, unlike ``df.drop``."""
    missing = sorted(set(cols) - set(df.columns))
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.drop(*dict.fromkeys(cols))


def select_by_type(df: DataFrame, types: Sequence[str], invert: bool = False) -> DataFrame:
    """Keep the columns whose simple type name is in ``types`` (or not, with ``invert``)."""
    keep = [f.name for f in df.schema.fields if (f.dataType.simpleString() in types) != invert]
    return df.select(*keep)


def filter_equals_ci(df: DataFrame, col: str, value: str) -> DataFrame:
    return df.where(F.lower(F.col(col)) == value.lower())


def filter_in_ci(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    return df.where(F.lower(F.col(col)).isin([v.lower() for v in values]))


def reporting(df: DataFrame, col: str = "volunteer_tot_ct") -> DataFrame:
    """Rows whose count, null read as 0 and truncated, is not 0; negatives stay."""
    return df.where(nonzero(col))


def first_per_group(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """One row per group of ``keys`` (null is a group of its own): the first by ``order``."""
    order = order or [F.col(ORDER).asc()]
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def one_per_group(df: DataFrame, keys: str | Sequence[str], order: str = ORDER) -> DataFrame:
    """``GROUP BY keys`` keeping whole rows: the row of lowest ``order`` per group."""
    return first_per_group(df, keys, [F.col(order).asc()])


def dedupe(df: DataFrame, keys: str | Sequence[str], order: str = ORDER, keep: str = "first") -> DataFrame:
    """Keep the first or last row per key by ``order``; ``dropDuplicates`` cannot choose the row."""
    o = F.col(order).asc() if keep == "first" else F.col(order).desc()
    return first_per_group(df, keys, [o])


def latest_per_key(df: DataFrame, key: str = "ein", version: str = "tax_yr", order: str = ORDER) -> DataFrame:
    """One row per key at its greatest version, lowest ``order`` on ties; null keys and versions dropped."""
    clean = df.where(F.col(key).isNotNull() & F.col(version).isNotNull())
    return first_per_group(clean, key, [F.col(version).desc(), F.col(order).asc()])


def latest_with_ties(df: DataFrame, key: str | Sequence[str] = "ein", version: str = "tax_yr") -> DataFrame:
    """Every row of each key's greatest version (a correlated ``max`` subquery), ties kept."""
    keys = _cols(key)
    cond = F.col(version).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.where(cond).withColumn("_rk", F.rank().over(w)).where(F.col("_rk") == 1).drop("_rk")


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return (df.select(*cols) if cols else df).distinct()


def distinct_by_content(df: DataFrame, order: str = ORDER) -> DataFrame:
    """Drop rows that repeat an earlier row in every column but ``order``; the earliest stays.

    Grouping compares nulls as equal and NaN as equal, as required.  A partial
    ``min`` per group keeps the shuffle small even when one content repeats often.
    """
    content = [c for c in df.columns if c != order]
    firsts = df.groupBy(*content).agg(F.min(order).alias(order))
    return firsts.select(*df.columns)


def code_pairs(history: DataFrame, key: str = "ein", cols: Sequence[str] = ("ntee_code_nccs", "ntee_description_nccs"),
               order: str = ORDER) -> DataFrame:
    """Distinct (key, code, description) with both values set, their first row and how many rows carry them."""
    cols = list(cols)
    return (
        history.where(F.col(key).isNotNull() & F.col(cols[0]).isNotNull() & F.col(cols[1]).isNotNull())
        .groupBy(key, *cols)
        .agg(F.min(order).alias("first_row_id"), F.count(F.lit(1)).alias("rows"))
    )


def pick_code_pair(history: DataFrame, key: str = "ein", cols: Sequence[str] = ("ntee_code_nccs", "ntee_description_nccs"),
                   pick: str = "last", order: str = ORDER, version: str = "tax_yr") -> DataFrame:
    """One (code, description) per key from a code history.

    ``first``: the distinct pair seen first; ``last``: the distinct pair whose first
    sighting is latest; ``newest``: the pair of the greatest version, earliest row on ties.
    """
    cols = list(cols)
    pair = F.struct(*[F.col(c) for c in cols])
    if pick in ("first", "last"):
        pairs = code_pairs(history, key, cols, order)
        agg = F.min_by if pick == "first" else F.max_by
        picked = pairs.groupBy(key).agg(agg(pair, F.col("first_row_id")).alias("_pair"))
    elif pick == "newest":
        rows = history.where(
            F.col(key).isNotNull() & F.col(cols[0]).isNotNull() & F.col(cols[1]).isNotNull() & F.col(version).isNotNull()
        )
        rank = F.struct(F.col(version), (-F.col(order)).alias("_neg"))
        picked = rows.groupBy(key).agg(F.max_by(pair, rank).alias("_pair"))
    else:
        raise ValueError(f"unknown pick {pick!r}")
    return picked.select(key, *[F.col("_pair")[c].alias(c) for c in cols])


def backfill_from_history(df: DataFrame, history: DataFrame, key: str = "ein",
                          cols: Sequence[str] = ("ntee_code_nccs", "ntee_description_nccs"),
                          pick: str = "last") -> DataFrame:
    """Replace ``cols`` of ``df`` with the pair picked from ``history``; no candidate gives nulls.

    The history is reduced to one row per key before the join, so the join
    cannot fan out and a hot key costs one row.
    """
    cols = list(cols)
    picked = pick_code_pair(history, key, cols, pick)
    return df.drop(*cols).join(picked, key, "left")


def last_value_per_key(history: DataFrame, key: str, value: str, order: str = ORDER) -> DataFrame:
    """The ``value`` of each key's row of greatest ``order``, even when that value is null."""
    return history.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(F.struct(F.col(value).alias(value)), F.col(order))[value].alias(value)
    )


def coalesce_from_lookup(df: DataFrame, lookup: DataFrame, key: str, col: str, order: str = ORDER) -> DataFrame:
    """Keep each row's own ``col``; when null, take it from the key's last lookup row (even if null)."""
    last = last_value_per_key(lookup, key, col, order).withColumnRenamed(col, "_lookup")
    return df.join(last, key, "left").withColumn(col, F.coalesce(F.col(col), F.col("_lookup"))).drop("_lookup")


def union_all(df: DataFrame, *others: DataFrame) -> DataFrame:
    out = df
    for o in others:
        out = out.unionByName(o, allowMissingColumns=True)
    return out


def union_prefer_first(frames: Sequence[DataFrame], key: str, order: str = ORDER) -> DataFrame:
    """One row per key from several inputs; an earlier input wins, then the lowest ``order``."""
    tagged = [f.withColumn("_priority", F.lit(i)) for i, f in enumerate(frames)]
    both = union_all(*tagged)
    return first_per_group(both, key, [F.col("_priority").asc(), F.col(order).asc()]).drop("_priority")


def rows_at_extreme(df: DataFrame, col: str, side: str = "max") -> DataFrame:
    """All rows at the column's global max (or min): a semi join to a one-row aggregate."""
    agg = F.max(col) if side == "max" else F.min(col)
    bound = df.agg(agg.alias("_bound"))
    return df.join(F.broadcast(bound), F.col(col) == F.col("_bound"), "left_semi")


def exclude_max(df: DataFrame, col: str) -> DataFrame:
    """Drop every row at the column's max; rows with a null value stay."""
    bound = df.agg(F.max(col).alias("_bound"))
    return df.join(F.broadcast(bound), F.col(col) == F.col("_bound"), "left_anti")


def head(df: DataFrame, n: int = 5, order: Sequence[Column] | None = None) -> DataFrame:
    return df.orderBy(*(order or [F.col(ORDER).asc()])).limit(n)
