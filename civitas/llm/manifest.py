"""A manifest of a dataset as hash trees, one a group of rows, from which any row can be proved to belong to it.

Each group's rows are leaves in order, every two neighbours are hashed into a node, and so on up to one root; a last node
without neighbour is hashed alone.  Groups are cut into aligned blocks, and a task builds a block's subtree, appending
nodes to the block's log in the order in which they are complete.  Where a node lies in such a log follows from the sizes
of the subtrees before it, so a proof is read from the log by place, without pointers or search.  Roots of blocks are the
leaves of the next tier.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from civitas.llm.common import join_by_share, read_corpus, saved

#: A block has two to this power of leaves.
BLOCK_BITS = 12
LOG_SCHEMA = "tree string, block long, size long, root string, nodes array<string>"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_hash(*values: Column) -> Column:
    """SHA-256 of a row: each value's length in bytes, a colon and the value as text; ``-`` for null."""
    texts = [value.cast("string") for value in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def height(leaves: int, bits: int) -> int:
    """Levels above the leaves in a tree, or in its blocks if there are several."""
    return min((leaves - 1).bit_length(), bits)


def grow(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a subtree in the order in which they are complete; the last one is its root."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def append(level: int, node: str) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < levels and len(waiting[level]) == 2:
            close(level)

    def close(level: int) -> None:
        parent = _hash("".join(waiting[level]))
        waiting[level].clear()
        append(level + 1, parent)

    for leaf in leaves:
        append(0, leaf)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def place(level: int, number: np.ndarray, leaves: int, levels: int) -> np.ndarray:
    """Where the nodes ``number`` of a level lie in the log of a subtree of ``leaves``.

    Before a node come all nodes up to its level that end where it ends or earlier, and higher ones that end before it.
    """
    end = np.minimum((number + 1) << level, leaves)
    lower = sum(-(-end // (1 << t)) for t in range(level + 1))
    return lower + sum(number >> t for t in range(1, levels - level + 1)) - 1


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``idx``, from 0 in ascending ``order`` within each ``tree``, and ``size``, the rows of the tree.

    Rows are sorted over all tasks, so a large tree lies in many; only counts per task and tree are summed in order.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    place_ = F.monotonically_increasing_id()
    ordered = saved(ordered.withColumn("_at", place_).withColumn("_part", F.shiftright("_at", 33)), "manifest-rows")
    runs = ordered.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("_before", F.coalesce(before, F.lit(0))).withColumn("size", F.sum("_n").over(tree))
    idx = F.col("_at") - F.col("_first") + F.col("_before")
    return ordered.join(runs, ["tree", "_part"]).withColumn("idx", idx).drop("_at", "_part", "_first", "_n", "_before")


def write_logs(leaves: DataFrame, bits: int = BLOCK_BITS) -> list[DataFrame]:
    """Build the trees of ``leaves`` (``tree``, ``idx``, ``size``, ``node``); returns the saved logs, lowest tier first.

    A log has a row for each block: its nodes in order of completion, its root, and the leaves of its tree in this tier.
    In the last log each tree has one block, whose root is that of the tree.
    """

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("idx")
        tree, block, size = (table.column(name)[0].as_py() for name in ("tree", "block", "size"))
        nodes = grow(table.column("node").to_pylist(), height(size, bits))
        row = {"tree": tree, "block": block, "size": size, "root": nodes[-1], "nodes": nodes}
        return pa.Table.from_pylist([row], schema=_ARROW)

    logs: list[DataFrame] = []
    while True:
        blocks = leaves.select("tree", F.shiftright("idx", bits).alias("block"), "idx", "size", "node")
        logs.append(saved(blocks.groupBy("tree", "block").applyInArrow(build, LOG_SCHEMA), "manifest-log"))
        if logs[-1].where(F.col("block") > 0).isEmpty():
            return logs
        size = F.ceil(F.col("size") / (1 << bits)).alias("size")
        leaves = logs[-1].select("tree", F.col("block").alias("idx"), size, F.col("root").alias("node"))


_ARROW = pa.schema(
    [("tree", pa.string()), ("block", pa.int64()), ("size", pa.int64()), ("root", pa.string()), ("nodes", pa.list_(pa.string()))]
)


def with_paths(rows: DataFrame, logs: list[DataFrame], bits: int = BLOCK_BITS) -> DataFrame:
    """``rows`` (``tree``, ``idx`` and others) with ``path``, the steps from the row's leaf up to the root of its tree.

    A step is ``L`` or ``R`` and the node to hash on the left or right, or empty where a node is hashed alone.
    """
    log = logs[0].withColumn("idx", F.col("block"))
    if len(logs) > 1:
        log = with_paths(log, logs[1:], bits).withColumnRenamed("path", "above")
    else:
        log = log.withColumn("above", F.array().cast("array<string>"))
    columns = rows.columns
    schema = StructType([*rows.schema.fields, StructField("path", ArrayType(StringType()))])

    def read(members: pa.Table, logged: pa.Table) -> pa.Table:
        if not members.num_rows or not logged.num_rows:
            return pa.Table.from_pylist([], members.select(columns).schema.append(pa.field("path", pa.list_(pa.string()))))
        block, size = logged.column("block")[0].as_py(), logged.column("size")[0].as_py()
        nodes, above = (np.array(logged.column(name)[0].as_py(), object) for name in ("nodes", "above"))
        leaves, levels = min(size - (block << bits), 1 << bits), height(size, bits)
        own = members.column("idx").to_numpy() - (block << bits)
        steps = np.full((len(own), levels + len(above)), "", object)
        steps[:, levels:] = above
        for level in range(levels):
            other = (own >> level) ^ 1
            there = other << level < leaves
            side = np.where(other & 1, "R", "L").astype(object)
            steps[there, level] = side[there] + nodes[place(level, other[there], leaves, levels)]
        offsets = np.arange(len(own) + 1, dtype=np.int32) * steps.shape[1]
        path = pa.ListArray.from_arrays(pa.array(offsets), pa.array(steps.ravel(), pa.string()))
        return members.select(columns).append_column("path", path)

    blocks = rows.withColumn("_block", F.shiftright("idx", bits))
    return blocks.groupBy("tree", "_block").cogroup(log.groupBy("tree", "block")).applyInArrow(read, schema)


def root_of(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""

    def up(node: Column, step: Column) -> Column:
        other = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith("L"), F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(path, leaf, up)


def write_manifest(rows: DataFrame, group: str, order: str, bits: int = BLOCK_BITS) -> DataFrame:
    """Hash trees over ``rows``, which have a ``leaf``: one for each value of ``group`` and one over the roots of those.

    Returns the rows with ``subroot``, ``root`` and ``path``, by which ``root_of`` leads from the leaf to the root.  Leaves
    ascend by ``order``, those without it first and equal ones by their hash; trees ascend by the group's name in bytes,
    rows without group first.  Repeated rows are leaves of their own.  Earlier columns
    of the names returned are replaced.  No rows, no manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = numbered(rows.select(tree.alias("tree"), F.col(order).alias("order"), "leaf", F.struct("*").alias("row")), ["order", "leaf"])
    logs = write_logs(leaves.withColumn("node", F.col("leaf")), bits)
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("n"))
    subroots = logs[-1].select("tree", F.col("root").alias("subroot")).join(sizes, "tree")
    tops = numbered(subroots.withColumnsRenamed({"tree": "name"}).withColumn("tree", F.lit("")), ["name"])
    top_logs = write_logs(tops.withColumn("node", F.col("subroot")), bits)
    root = top_logs[-1].select("root").first()
    tops = with_paths(tops, top_logs, bits).select(F.col("name").alias("tree"), "n", "subroot", F.col("path").alias("_above"))
    proved = join_by_share(with_paths(leaves, logs, bits), tops, "tree")
    own = [F.col("row")[name].alias(name) for name in rows.columns if name not in ("subroot", "root", "path")]
    return proved.select(*own, "subroot", F.lit(root and root[0]).alias("root"), F.concat("path", "_above").alias("path"))


def proved_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its proof, and whether the proof still holds after some rows were changed on purpose.

    The change is one character more in the count of characters of about every seventh document.
    """
    docs = read_corpus(spark, data_dir, "documents")

    def leaf(n_chars: Column) -> Column:
        return row_hash(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    rows = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
                       F.when(changed, leaf(F.col("n_chars") + 1)).alias("changed_leaf"))
    others = F.array_join(F.transform("path", lambda step: F.substring(step, 2, 64)), "")
    proofs = write_manifest(rows, "lang", "doc_id").withColumn(
        "folded_root", root_of(F.coalesce("changed_leaf", "leaf"), F.col("path")))
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(others, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
