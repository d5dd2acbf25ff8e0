"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers (``floor(256 * x)``), so sums and distances are exact and results don't depend on the order
of rows.  A task looks up distinct parts only, in order: parts that begin alike are one path of a trie, and the distances
of that path to all entries are added up once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.common import in_small_batches, join_by_share, read_corpus, saved

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256
#: Components are cut to this size, so that no distance or sum leaves 64 bits: 262,144 before scaling.
LARGEST = 1 << 26
#: Nodes of the trie whose distances are held at a time on each level.
BLOCK = 4096


def complete(vector: str) -> Column:
    """Whether a vector has components only that are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def cut_vectors(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as whole numbers, rows x parts x ``width``; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), PARTS * width), np.int64)
    filled = np.arange(PARTS * width) < lengths[:, None]
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    out[filled] = np.clip(np.floor(SCALE * values), -LARGEST, LARGEST)
    return out.reshape(len(column), PARTS, width)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry and its squared distance for ``parts``, which are distinct and in ascending order.

    Depth first through the trie of the parts: a node's distances are its parent's plus those of one more component.
    Of entries as near as each other, the first counts.
    """
    n, width = parts.shape
    begins = np.ones((n, width), bool)
    begins[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    levels = [np.flatnonzero(begins[:, depth]) for depth in range(width)]
    number, distance = np.zeros(n, np.int64), np.zeros(n, np.int64)

    def descend(depth: int, nodes: np.ndarray, end: int, sums: np.ndarray) -> None:
        if depth == width:
            number[nodes] = sums.argmin(axis=1)
            distance[nodes] = sums.min(axis=1)
            return
        low, high = np.searchsorted(levels[depth], (nodes[0], end))
        for at in range(low, high, BLOCK):
            stop = min(at + BLOCK, high)
            children = levels[depth][at:stop]
            parents = np.searchsorted(nodes, children, "right") - 1
            step = (parts[children, depth, None] - entries[:, depth]) ** 2
            descend(depth + 1, children, levels[depth][stop] if stop < high else end, sums[parents] + step)

    if n:
        descend(0, np.zeros(1, np.int64), n, np.zeros((1, len(entries)), np.int64))
    return number, distance


def look_up(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers and squared distances, both rows x parts."""
    numbers, distances = np.zeros(vectors.shape[:2], np.int64), np.zeros(vectors.shape[:2], np.int64)
    for part in range(PARTS if vectors.shape[2] else 0):
        rows = vectors[:, part]
        order = np.lexsort(rows.T[::-1])
        ordered = rows[order]
        first = np.ones(len(rows), bool)
        first[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
        number, distance = nearest_entries(ordered[first], codebooks[part])
        leaf = np.cumsum(first) - 1
        numbers[order, part], distances[order, part] = number[leaf], distance[leaf]
    return numbers, distances


def fit_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks, parts x entries x components, from complete vectors (``vec_id``, ``embedding``).

    They start as the vectors of the 64 smallest ids.  Each round moves every entry to the mean of the parts nearest to
    it, rounded down; an entry without parts stays.  Only sums per entry reach the driver.
    """
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-longest // PARTS)
    first = vectors.orderBy("vec_id", "embedding").select("embedding").limit(ENTRIES).toArrow()
    codebooks = cut_vectors(first.column("embedding"), width).transpose(1, 0, 2).copy()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*codebooks.shape[:2], width + 1), np.int64)
        for batch in batches:
            cut = cut_vectors(batch.column(0), width)
            numbers, _ = look_up(cut, codebooks)
            for part in range(PARTS):
                np.add.at(total[part, :, :width], numbers[:, part], cut[:, part])
                total[part, :, width] += np.bincount(numbers[:, part], minlength=codebooks.shape[1])
        flat = total.ravel()
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["place", "value"])

    for _ in range(rounds if codebooks.size else 0):
        parted = vectors.select("embedding").mapInArrow(sums, "place long, value long")
        total = np.zeros((*codebooks.shape[:2], width + 1), np.int64)
        for place, value in parted.groupBy("place").agg(F.sum("value")).collect():
            total.flat[place] = value
        count = total[:, :, width:]
        codebooks = np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Complete vectors with ``code``, two hex digits a part, and ``error``, the squared distance to what it stands for."""
    width = codebooks.shape[2]
    schema = vectors.select("vec_id", "label").schema.add("code", "string").add("error", "long")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, distances = look_up(cut_vectors(batch.column("embedding"), width), codebooks)
            codes = [row.tobytes().hex() for row in numbers.astype(np.uint8)]
            columns = [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(distances.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return vectors.select("vec_id", "embedding", "label").mapInArrow(encode, schema)


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (``vec_id``, ``embedding``, ``label``) and the codebooks that they refer to.

    Vectors that are null or hold null, NaN or infinite components are left out.  Vectors of unequal length are filled up
    with zeros to the longest, and that to a multiple of 16.  Repeated rows stay repeated, and each counts.  No vectors, no rows.
    """
    kept = in_small_batches(vectors).where(complete("embedding"))
    codebooks = fit_codebooks(kept)
    return encode_vectors(kept, codebooks), codebooks


def coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error of its label and a digest of the codebooks."""
    codes, codebooks = compress_vectors(read_corpus(spark, data_dir, "embeddings"))
    codes = saved(codes.withColumn("_label", F.to_json(F.struct("label"))), "vector-codes")
    labels = codes.groupBy("_label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return join_by_share(codes, labels, "_label").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
