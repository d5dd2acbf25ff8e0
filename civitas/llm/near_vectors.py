"""Embeddings that point almost the same way, found through an inverted multi-index.

Each half of a vector has a codebook of its own, and the two nearest codes place the vector in one cell of a product
grid.  A vector's neighbours can lie in cells nearby: it visits them in the order of how far it would have to move
to get there, until the wanted share of neighbours is reached.  All pairs that meet in a cell are then
compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.common import read_corpus, saved
from civitas.llm.components import connected_components
from civitas.llm.near_texts import smallest_linked

MIN_COSINE = 0.98
#: Share of neighbours, at the lowest cosine that counts, whose cells are visited.
RECALL = 0.995
#: Vectors that the codebooks learn from.
SAMPLE = 20_000
#: Vectors of one label that a cell holds on average, and the most codes of a half.
CELL, MAX_CODES = 200, 1024
BLOCK = 1000


def _codebook(points: np.ndarray, codes: int, rng: np.random.Generator) -> np.ndarray:
    """Centers of a k-means clustering."""
    centers = points[rng.choice(len(points), codes, replace=False)]
    for _ in range(12):
        nearest = _squares(points, centers).argmin(axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=codes)
        centers = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centers)
    return centers


def _squares(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.maximum(0, (points**2).sum(1)[:, None] - 2 * points @ centers.T + (centers**2).sum(1)[None, :])


@dataclass
class MultiIndex:
    """Codebooks of both halves of a vector, and how far a search goes."""

    first: np.ndarray
    second: np.ndarray
    reach: float = 0.0

    def _moves(self, half: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest code of each point, and the squared way to the border of every other code's region."""
        squares = _squares(half, centers)
        nearest = squares.argmin(axis=1)
        apart = np.sqrt(_squares(centers, centers))[nearest]
        least = squares[np.arange(len(half)), nearest]
        way = (squares - least[:, None]) / (2 * np.maximum(apart, 1e-12))
        way[np.arange(len(half)), nearest] = 0
        return nearest, way**2

    def _halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unit vectors in two halves, cut or filled up to the length the codebooks know."""
        a, b = self.first.shape[1], self.second.shape[1]
        fitted = np.zeros((len(vectors), a + b))
        fitted[:, : vectors.shape[1]] = vectors[:, : a + b]
        return fitted[:, :a], fitted[:, a:]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        a, b = self._halves(vectors)
        return _squares(a, self.first).argmin(1) * len(self.second) + _squares(b, self.second).argmin(1)

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, cell and squared way of every visit within reach, nearest first for each row; its own cell is one."""
        a, b = self._halves(vectors)
        _, way_a = self._moves(a, self.first)
        _, way_b = self._moves(b, self.second)
        order_a, order_b = way_a.argsort(axis=1), way_b.argsort(axis=1)
        way_a, way_b = np.take_along_axis(way_a, order_a, 1), np.take_along_axis(way_b, order_b, 1)
        # Only the head of each half's sequence can be part of a cell within reach.
        most_a, most_b = (max(1, int((w <= self.reach).sum(1).max(initial=1))) for w in (way_a, way_b))
        both = way_a[:, :most_a, None] + way_b[:, None, :most_b]
        row, i, j = np.nonzero(both <= self.reach)
        way = both[row, i, j]
        order = np.lexsort((way, row))
        row, i, j, way = row[order], i[order], j[order], way[order]
        return row, order_a[row, i] * len(self.second) + order_b[row, j], way


def fit_index(vectors: np.ndarray, codes: int, recall: float = RECALL, min_cosine: float = MIN_COSINE) -> MultiIndex:
    """Codebooks from a sample of unit vectors, and the reach at which the wanted share of neighbours is met.

    The reach is measured with made neighbours: each sample vector is turned, in a random direction, by the widest angle
    that still counts.
    """
    rng = np.random.default_rng(0)
    middle = vectors.shape[1] // 2
    codes = min(codes, len(vectors))
    index = MultiIndex(_codebook(vectors[:, :middle], codes, rng), _codebook(vectors[:, middle:], codes, rng))
    some = vectors[rng.choice(len(vectors), min(len(vectors), 2000), replace=False)]
    side = rng.normal(size=some.shape)
    side -= (side * some).sum(1)[:, None] * some
    length = np.sqrt((side**2).sum(1))[:, None]
    near = min_cosine * some + np.sqrt(1 - min_cosine**2) * side / np.maximum(length, 1e-12)
    ways = np.zeros(len(some))
    for half, other, centers in zip(index._halves(some), index._halves(near), (index.first, index.second), strict=True):
        ways += index._moves(half, centers)[1][np.arange(len(some)), _squares(other, centers).argmin(1)]
    index.reach = float(np.quantile(ways, recall))
    return index


def _unit(column: pa.Array) -> np.ndarray:
    rows = np.array(column.to_pylist(), np.float64)
    return rows / np.sqrt((rows**2).sum(axis=1))[:, None]


def _same_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    lengths = np.array(batch.column("dims").to_pylist())
    for n in np.unique(lengths):
        yield batch.take(pa.array(np.flatnonzero(lengths == n)))


def place_vectors(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    """Every vector in its own cell, and as a guest in the later cells that it visits.

    Of two cells the earlier one's vectors visit the later one, so each pair meets once.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _same_length(whole):
                for start in range(0, batch.num_rows, 500):
                    part = batch.slice(start, 500)
                    units = _unit(part.column("embedding"))
                    home = shared.value.cells(units)
                    row, cell, _ = shared.value.visits(units)
                    later = cell > home[row]
                    row = np.concatenate((np.arange(len(units)), row[later]))
                    cell = np.concatenate((home, cell[later]))
                    placed = part.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays(
                        [*placed.columns, pa.array(cell), pa.array(np.arange(len(row)) >= len(units))],
                        [*placed.schema.names, "cell", "guest"],
                    )

    schema = "class long, copies long, label int, dims int, embedding array<double>, cell long, guest boolean"
    return vectors.select("class", "copies", "label", "dims", "embedding").mapInArrow(place, schema)


def compare_cells(placed: DataFrame, min_cosine: float) -> DataFrame:
    """Per vector and block: ``links``, the vectors it is linked with, and ``root``, the smallest one of its group there."""
    cell = ["label", "dims", "cell"]
    placed = saved(placed.withColumn("spread", F.xxhash64("class")), "placed-vectors")
    sizes = placed.groupBy(cell).agg(
        F.ceil(F.count_if(~F.col("guest")) / BLOCK).alias("own"), F.ceil(F.count_if("guest") / BLOCK).alias("guests")
    )
    block = F.when(F.col("guest"), F.col("own") + F.pmod("spread", F.greatest("guests", F.lit(1)))).otherwise(
        F.pmod("spread", F.greatest("own", F.lit(1)))
    )
    # Blocks of a cell's own vectors meet all blocks; blocks of guests meet only those.
    others = F.sequence(F.lit(0), F.when(F.col("guest"), F.col("own")).otherwise(F.col("own") + F.col("guests")) - 1)
    met = (
        placed.join(sizes.where("own > 0"), cell)
        .withColumn("block", block)
        .withColumn("other", F.explode(others))
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
        .select(*cell, "i", "j", "block", "guest", "class", "copies", "embedding")
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("class", "ascending")])
        ids, copies, block = (table[c].to_numpy() for c in ("class", "copies", "block"))
        units = _unit(table["embedding"])
        linked = units @ units.T >= min_cosine
        np.fill_diagonal(linked, False)
        if block[0] != block[-1]:
            linked[block[:, None] == block[None, :]] = False
        elif table["guest"][0].as_py():
            linked[:] = False
        a, b = np.nonzero(linked)
        root = smallest_linked(len(ids), a, b)
        found = np.unique(a)
        return pa.table({"class": ids[found], "links": (linked @ copies)[found], "root": ids[root[found]]})

    return met.groupBy(*cell, "i", "j").applyInArrow(compare, "class long, links long, root long")


def near_vector_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """Groups of embeddings with a cosine of at least ``min_cosine`` within each label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns one row per input row: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest id reachable by links, its own included) and ``kept``, whether
    that is its own.  Equal vectors are compared once.  Vectors of different lengths are never linked, nor are those
    that have no label, are null, empty or zero, or hold a null or non-finite component.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", values.alias("v")).withColumn("usable", usable)
    rows = rows.withColumn("key", F.when(F.col("usable"), F.struct(F.xxhash64("label", "v"), F.xxhash64("v", F.lit(1)))))
    classes = (
        rows.where("usable")
        .groupBy("key")
        .agg(F.min("vec_id").alias("class"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("v").alias("embedding"))
        .withColumn("dims", F.size("embedding"))
    )
    classes = saved(classes, "distinct-vectors")
    sample = classes.orderBy(F.xxhash64("class")).limit(SAMPLE).select("dims", "embedding").toArrow()
    members = rows.select("vec_id", "key")
    if not sample.num_rows:
        return members.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    lengths = np.bincount(sample["dims"].to_numpy())
    usual = _unit(sample.filter(pa.array(sample["dims"].to_numpy() == lengths.argmax()))["embedding"])
    labels = classes.select("label").distinct().count()
    codes = min(MAX_CODES, max(1, round((classes.count() / labels / CELL) ** 0.5)))
    index = fit_index(usual, codes, recall, min_cosine)
    met = saved(compare_cells(place_vectors(classes, index), min_cosine), "vector-links")
    links = met.groupBy("class").agg(F.sum("links").alias("links"))
    groups = connected_components(met.select(F.col("class").alias("a"), F.col("root").alias("b")))
    known = (
        classes.select("key", "class", "copies")
        .join(links, "class", "left")
        .join(groups.withColumnRenamed("node", "class"), "class", "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class").alias("component_id"))
    )
    return members.join(known, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near copies and the group that they form."""
    return near_vector_groups(read_corpus(spark, data_dir, "embeddings"))
