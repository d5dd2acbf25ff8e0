"""Seeded splits, folds and ranks that do not depend on row order or partitioning.

Membership is decided by a seeded hash of the key, so the same input in any
order gives the same split.  Ranks within a few large groups (five volunteer
bands, or the whole table) would put each group in one task; instead rows are
ranked within ``(group, hash bucket)`` and a small table of bucket counts turns
local ranks into group ranks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hex digits of the hash used as a rank bucket: 16^3 buckets per group.
BUCKET_DIGITS = 3


def seeded_hash(key: str | Column, seed: int, purpose: str) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.sha2(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), k.cast("string")), 256)


def ranked(df: DataFrame, groups: Sequence[str], order: Sequence[str], bucket: Column, name: str = "_rank") -> DataFrame:
    """Add the 1-based rank by ``order`` within ``groups``, where ``bucket`` must be monotone in ``order``.

    Rows are ranked inside ``(groups, bucket)``; bucket sizes, accumulated in a
    table with at most one row per group and bucket, give each bucket's offset.
    """
    groups = list(groups)
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w_off), F.lit(0))).drop("_n")
    w_local = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    local = keyed.withColumn("_local", F.row_number().over(w_local))
    joined = local.join(offsets, [*groups, "_bucket"], "left") if groups else local.join(offsets, ["_bucket"], "left")
    return joined.withColumn(name, F.col("_offset") + F.col("_local")).drop("_bucket", "_local", "_offset")


def _null_safe_groups(df: DataFrame, col: str) -> tuple[DataFrame, str]:
    """A stand-in grouping column where null is a value of its own (equi-joins drop null keys)."""
    g = f"_{col}_g"
    return df.withColumn(g, F.coalesce(F.col(col).cast("long"), F.lit(-(2 ** 62)))), g


def largest_remainder_quotas(sizes: dict, share_num: int = 1, share_den: int = 5) -> dict:
    """Test rows per stratum: ceil(share * n) overall, shared out by largest remainder (ties to the lower stratum)."""
    n = sum(sizes.values())
    total = -(-n * share_num // share_den)
    base = {k: s * share_num // share_den for k, s in sizes.items()}
    rem = {k: s * share_num % share_den for k, s in sizes.items()}
    extra = total - sum(base.values())
    for k in sorted(sizes, key=lambda k: (-rem[k], k))[:extra]:
        base[k] += 1
    return base


def stratified_split(df: DataFrame, stratum: str, key: str, test_share: tuple[int, int] = (1, 5), seed: int = 42,
                     name: str = "split") -> DataFrame:
    """Seeded train/test split that keeps each stratum's share (null is a stratum of its own)."""
    df, g = _null_safe_groups(df, stratum)
    sizes = {r[g]: r["n"] for r in df.groupBy(g).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = largest_remainder_quotas(sizes, *test_share)
    h = seeded_hash(key, seed, "split")
    with_h = df.withColumn("_h", h)
    rk = ranked(with_h, [g], ["_h", key], F.substring("_h", 1, BUCKET_DIGITS))
    quota = F.create_map(*[x for k, q in quotas.items() for x in (F.lit(k), F.lit(q))]) if quotas else F.create_map()
    return rk.withColumn(name, F.when(F.col("_rank") <= quota[F.col(g)], F.lit("test")).otherwise(F.lit("train"))).drop(
        "_h", "_rank", g)


def stratified_folds(df: DataFrame, stratum: str, key: str, k: int = 5, seed: int = 42, name: str = "fold") -> DataFrame:
    """Seeded folds 0..k-1; within each stratum fold sizes differ by at most one."""
    df, g = _null_safe_groups(df, stratum)
    h = seeded_hash(key, seed, "fold")
    rk = ranked(df.withColumn("_h", h), [g], ["_h", key], F.substring("_h", 1, BUCKET_DIGITS))
    return rk.withColumn(name, ((F.col("_rank") - 1) % k).cast("int")).drop("_h", "_rank", g)


def contiguous_folds(df: DataFrame, key: str, k: int = 5, name: str = "fold", prefix: int = 3) -> DataFrame:
    """Rows in ascending ``key`` order cut into ``k`` contiguous parts whose sizes differ by at most one."""
    n = df.count()
    q, m = divmod(n, k)
    rk = ranked(df, [], [key], F.substring(F.col(key), 1, prefix))
    r = F.col("_rank") - 1
    big = m * (q + 1)
    fold = F.when(r < big, F.floor(r / (q + 1))).otherwise(F.lit(m) + F.floor((r - big) / max(q, 1)))
    return rk.withColumn(name, fold.cast("int")).drop("_rank")


def sample_exact(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """``min(n, rows)`` rows by seeded hash order (top-n per partition, then merged)."""
    return df.withColumn("_h", seeded_hash(key, seed, "sample")).orderBy("_h", key).limit(n).drop("_h")


def ceil_share(n: int, num: int = 1, den: int = 5) -> int:
    return int(math.ceil(n * num / den))
