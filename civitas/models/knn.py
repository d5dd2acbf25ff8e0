"""Exact k-nearest-neighbour regression that compares each query with few of the training rows.

Training rows are dealt to the nearest of some pivots, drawn from them.  A query first searches the cell of its own nearest
pivot.  The distance to the k-th row found there bounds all others: a cell whose rows must all lie farther away, by the
triangle inequality or because they lie beyond the plane halfway between two pivots, is skipped as a whole.  Only the
remaining cells are searched too.  The result is exact, ties at the k-th place going to the lowest key.

Cells and their queries are cut into blocks of bounded size, so a dense region is shared by many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.operators.sampling import seeded_hash
from civitas.session import new_run_path

#: Most pivots; a few numbers of each are known to all tasks.
PIVOTS = 1000
#: Most training rows and most queries compared in one task at a time.
BLOCK_ROWS = 20_000
#: Relative slack of the bounds, well above rounding errors.
SLACK = 1e-9
#: Parts of a block whose smallest distances bound the k-th one.
PARTS = 64


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of all rows of ``a`` to all rows of ``b``, summed feature by feature, so equal differences stay equal."""
    out = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        out += (x[:, None] - y) ** 2
    return np.sqrt(out)


def nearest_rows(queries: np.ndarray, rows: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest ``rows`` of each query within its bound, ties going to the first: query, row and distance.

    A matrix product gives all squared distances up to rounding errors.  Only pairs that may be among the nearest by it get
    their distance feature by feature.
    """
    size, sizes, columns = (queries**2).sum(axis=1), (rows**2).sum(axis=1), np.ascontiguousarray(-2 * rows.T)
    slack = 1e-12 * (size + sizes.max(initial=0))
    limits = bounds**2 * (1 + SLACK) - size
    parts = np.arange(0, len(rows), max(1, len(rows) // max(PARTS, k)))
    step = max(1, 1_000_000 // max(1, len(rows)))
    found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for low in range(0, len(queries), step):
        some, bound, limit = (part[low : low + step] for part in (queries, bounds, limits))
        squares = some @ columns
        squares += sizes
        if len(rows) > k:
            # As many parts have a row at least as near as the k-th of their smallest distances.
            smallest = np.minimum.reduceat(squares, parts, axis=1)
            limit = np.minimum(limit, np.partition(smallest, k - 1, axis=1)[:, k - 1])
        near = np.flatnonzero(squares <= (limit + 2 * slack[low : low + step])[:, None])
        query, row = np.divmod(near, max(1, len(rows)))
        distance = np.zeros(len(near))
        for x, y in zip(some.T, rows.T):
            distance += (x[query] - y[row]) ** 2
        distance = np.sqrt(distance)
        order = np.lexsort([distance, query])  # stable, so ties go to the first row
        query, row, distance = query[order], row[order], distance[order]
        kept = (np.arange(len(query)) - np.searchsorted(query, query) < k) & (distance <= bound[query])
        found.append((low + query[kept], row[kept], distance[kept]))
    query, row, distance = (np.concatenate(part) for part in zip(*found))
    return query, row, distance


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float) if len(column) else np.zeros((0, width))


def choose_pivots(train: DataFrame, rows: int) -> np.ndarray:
    """About the square root of ``rows`` distinct training vectors, the same ones on every run."""
    wanted = min(PIVOTS, math.ceil(math.sqrt(rows)))
    drawn = train.select("_k", "_v").orderBy(seeded_hash("_k", 0, "pivot"), "_k").limit(wanted).collect()
    return np.unique(np.array([r["_v"] for r in drawn], dtype=float), axis=0)


def deal_to_cells(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``rows`` with the number of their nearest pivot, ``_cell``, and its distance, ``_far``."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            distance = _distances(_matrix(pdf["_v"], pivots.shape[1]), pivots)
            yield pdf.assign(_cell=distance.argmin(axis=1).astype(np.int32), _far=distance.min(axis=1))

    return rows.mapInPandas(deal, f"{_ddl(rows)}, _cell int, _far double")


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)


def cells_to_search(queries: DataFrame, pivots: np.ndarray, radii: np.ndarray, most: int | None = None) -> DataFrame:
    """Each query once for every cell but its own that may hold a row within ``_bound``, in ``_cell``.

    ``radii`` has the distance of each pivot to the farthest row of its cell, negative for an empty cell.  With ``most``, only
    cells of that many nearest pivots are named, unless the query has no bound yet.
    """
    between = _distances(pivots, pivots)

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            distance = _distances(_matrix(pdf["_v"], pivots.shape[1]), pivots)
            own, row = pdf["_cell"].to_numpy(), np.arange(len(pdf))
            apart = between[own]
            apart[row, own] = 1.0
            beyond = (distance**2 - distance[row, own, None] ** 2) / (2 * apart)
            bound = (pdf["_bound"].to_numpy() * (1 + SLACK) + SLACK)[:, None]
            maybe = (distance - radii * (1 + SLACK) <= bound) & (beyond * (1 - SLACK) <= bound) & (radii >= 0)
            maybe[row, own] = False
            if most is not None and most < len(pivots):
                limit = np.partition(distance, most - 1, axis=1)[:, most - 1 : most]
                maybe &= (distance <= limit) | np.isinf(bound)
            at, cell = np.nonzero(maybe)
            yield pdf.iloc[at].assign(_cell=cell.astype(np.int32))

    return queries.mapInPandas(spread, _ddl(queries))


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written and read back: later steps neither repeat its plan nor lose it with an executor."""
    path = new_run_path(df.sparkSession, "neighbours", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _in_blocks(rows: DataFrame, key: Column, own: str, other: str, sizes: DataFrame) -> DataFrame:
    """``rows`` in blocks of their cell, each once for every block of the other side."""
    return rows.join(F.broadcast(sizes), "_cell").withColumns({
        own: F.pmod(F.xxhash64(key), F.col(f"_n{own}")).cast("int"),
        other: F.explode(F.sequence(F.lit(0), F.col(f"_n{other}").cast("int") - 1)),
    }).drop("_n_i", "_n_j")


def _nearest_in_cells(queries: DataFrame, train: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest rows within ``_bound`` in each block of the queries' cells: ``_q``, ``_d``, ``_k`` and ``_y``."""
    rows = train.groupBy("_cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("_n_i"))
    asked = queries.groupBy("_cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("_n_j"))
    sizes = rows.join(asked, "_cell")  # a row for each pivot at most
    left = _in_blocks(queries.select("_cell", "_q", "_v", "_bound"), F.col("_q"), "_j", "_i", sizes)
    right = _in_blocks(train.select("_cell", "_k", "_y", "_v"), F.col("_k"), "_i", "_j", sizes)
    key = queries.schema["_q"].dataType.simpleString(), train.schema["_k"].dataType.simpleString()

    def compare(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_k", ignore_index=True)
        width = len(rows["_v"].iloc[0]) if len(rows) else 0
        asked = asked if width else asked[:0]
        query, place, distance = nearest_rows(_matrix(asked["_v"], width), _matrix(rows["_v"], width), asked["_bound"].to_numpy(), k)
        return pd.DataFrame({"_q": asked["_q"].to_numpy()[query], "_d": distance,
                             "_k": rows["_k"].to_numpy()[place], "_y": rows["_y"].to_numpy()[place]})

    blocks = ["_cell", "_i", "_j"]
    schema = f"_q {key[0]}, _d double, _k {key[1]}, _y double"
    return left.groupBy(*blocks).cogroup(right.groupBy(*blocks)).applyInPandas(compare, schema)


def knn_predict(train: DataFrame, query: DataFrame, features: Sequence[str], label: str, key: str, k: int = 5,
                most_cells: int | None = None) -> DataFrame:
    """Mean label of each query row's ``k`` nearest training rows (Euclidean), with the neighbours' keys.

    With ``most_cells`` the search is approximate: a query looks into so many cells at most, if they have ``k`` rows.

    With fewer training rows than ``k`` all of them count; without any, no query has a result.
    """
    vector = F.array(*[F.col(c).cast("double") for c in features]).alias("_v")
    rows = train.select(F.col(key).alias("_k"), F.col(label).cast("double").alias("_y"), vector)
    rows = _written(rows, "train")
    count = rows.count()
    queries = query.select(F.col(key).alias("_q"), vector)
    schema = f"`{key}` {query.schema[key].dataType.simpleString()}, prediction double, neighbor_keys array<{train.schema[key].dataType.simpleString()}>"
    if not count:
        return query.sparkSession.createDataFrame([], schema)
    pivots = choose_pivots(rows, count)
    rows, queries = _written(deal_to_cells(rows, pivots), "train"), _written(deal_to_cells(queries, pivots), "queries")
    radii = np.full(len(pivots), -1.0)
    for cell, far in rows.groupBy("_cell").agg(F.max("_far")).collect():
        radii[cell] = far
    first = _written(_nearest_in_cells(queries.withColumn("_bound", F.lit(math.inf)), rows, k), "first")
    # Without k rows in its own cell, a query has no bound yet and asks all cells.
    bounds = first.groupBy("_q").agg(F.sort_array(F.collect_list("_d")).alias("_near"))
    bounds = bounds.select("_q", F.coalesce(F.get("_near", F.lit(k - 1)), F.lit(math.inf)).alias("_bound"))
    bounded = queries.join(bounds, "_q", "left").fillna(math.inf, "_bound")
    others = _nearest_in_cells(_written(cells_to_search(bounded, pivots, radii, most_cells), "queries"), rows, k)
    nearest = Window.partitionBy("_q").orderBy("_d", "_k")
    found = first.unionByName(others).withColumn("_at", F.row_number().over(nearest)).where(F.col("_at") <= k)
    keys = F.transform(F.array_sort(F.collect_list(F.struct("_d", "_k"))), lambda s: s["_k"])
    return found.groupBy(F.col("_q").alias(key)).agg(F.avg("_y").alias("prediction"), keys.alias("neighbor_keys"))
