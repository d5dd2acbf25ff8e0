"""Reading the corpus tables and saving intermediate results, shared by the corpus jobs."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.session import new_run_path
from civitas.sources.io import hadoop_path

#: Bytes of rows that a Python worker gets at a time.
BATCH_BYTES = 4 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir``, read by Spark so that any store it knows will do."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs`` as they are, in a session that from now on hands Python workers ``BATCH_BYTES`` of rows at a time.

    Ten thousand texts, Spark's own measure, take a lot of memory on both sides of every task.  Results don't depend on it.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not the steps that led here.
    """
    path = new_run_path(df.sparkSession, "corpus", name)
    if _scratch:
        _scratch[-1].append(path)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_by_share(rows: DataFrame, about: DataFrame, key: str, count: str = "n") -> DataFrame:
    """Inner join of ``rows`` with ``about``, which has each ``key`` once and in ``count`` how many rows carry it.

    Keys of more than a thousandth of all rows, of which there are fewer than a thousand, are broadcast, so their rows
    stay where they are.  The others are shuffled.  Null keys join nothing.
    """
    total = about.agg(F.sum(count)).first()[0] or 0
    frequent = F.broadcast(about.where(F.col(count) * 1000 > total).drop(count))
    rare = about.where(F.col(count) * 1000 <= total).drop(count)
    return rows.join(frequent, key).unionByName(rows.join(frequent.select(key), key, "left_anti").join(rare, key))


#: Folders written by ``saved`` within each open ``scratch_tables``.
_scratch: list[list[str]] = []


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete at the end what ``saved`` writes within: for steps whose result is computed and written before it ends."""
    _scratch.append([])
    try:
        yield
    finally:
        for name in _scratch.pop():
            path, store = hadoop_path(spark, name)
            store.delete(path, True)


def thrifty(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``work`` for ``mapInArrow``, handing back free memory after each partition.

    Spark keeps Python workers for later tasks, so what they don't need would otherwise be missing there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if trim:
            trim(0)

    return run
