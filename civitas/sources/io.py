"""Writing tables: replaced outputs, named stages and restartable stage chains.

Every write lands in a fresh folder below the shared work folder and the table
name is then pointed at it, so a DataFrame still reading an older version of a
table never sees its files replaced under it.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civitas.session import new_run_path, work_dir


def _register(spark: SparkSession, name: str, path: str, schema: StructType | None = None) -> None:
    """Point the catalog table ``name`` at ``path`` (an external table; dropping it keeps the files)."""
    spark.catalog.dropTempView(name)
    spark.sql(f"DROP TABLE IF EXISTS spark_catalog.default.`{name}`")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def _check_not_reading(df: DataFrame, path: str) -> None:
    target = os.path.abspath(path.replace("file:", ""))
    for f in df.inputFiles():
        src = os.path.abspath(f.replace("file:", ""))
        if src.startswith(target + os.sep) or src == target:
            raise ValueError(f"refusing to overwrite {path}: the DataFrame reads from it")


def write_table(df: DataFrame, name: str, path: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the current version of table ``name`` and return it read back.

    Without ``path`` the table goes to a new folder below the work folder.  With
    an explicit ``path`` the folder is replaced, unless ``df`` reads from it.
    """
    spark = df.sparkSession
    target = path or new_run_path(spark, "tables", name)
    if path is not None:
        _check_not_reading(df, path)
    if partition_by:
        # Even files within each partition, however much larger than the others it is.
        writer = df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
    else:
        writer = df.write.mode("overwrite")
    writer.parquet(target)
    _register(spark, name, target, df.schema if partition_by else None)
    if partition_by:
        # Partition values come from folder names, so their types must be given.
        return spark.read.schema(df.schema).parquet(target).select(*df.columns)
    return spark.read.parquet(target)


def stage_table(df: DataFrame, name: str, bucket_by: str | None = None) -> DataFrame:
    """Save an intermediate result so later steps can query it by name or restart from it.

    With ``bucket_by`` the rows lie in as many buckets as shuffles have partitions, so later joins and windows on
    that column leave them where they are.  Meant for tables with about one row per value: all rows of one value
    share a bucket.
    """
    if not bucket_by:
        return write_table(df, name)
    spark = df.sparkSession
    spark.catalog.dropTempView(name)
    spark.sql(f"DROP TABLE IF EXISTS spark_catalog.default.`{name}`")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.write.format("parquet").bucketBy(buckets, bucket_by).sortBy(bucket_by)
    writer.option("path", new_run_path(spark, "tables", name)).saveAsTable(name)
    return spark.table(name)


def write_split(
    features: DataFrame, labels: DataFrame, split_col: str, key: str, prefix: str
) -> dict[str, DataFrame]:
    """Write train and test features and labels as four tables keyed by ``key``."""
    out = {}
    for split in ("train", "test"):
        f = features.where(F.col(split_col) == split).drop(split_col)
        lab = labels.where(F.col(split_col) == split).drop(split_col)
        out[f"{split}_features"] = write_table(f, f"{prefix}_{split}_features")
        out[f"{split}_labels"] = write_table(lab, f"{prefix}_{split}_labels")
    return out


def hadoop_path(spark: SparkSession, path: str):
    """A path and the file system it lies in, whichever store that is."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_fingerprint(df: DataFrame) -> str:
    """Identity of the files a DataFrame reads: path, size and modification time of each."""
    items = []
    for f in sorted(df.inputFiles()):
        path, fs = hadoop_path(df.sparkSession, f)
        status = fs.getFileStatus(path)
        items.append((f, status.getLen(), status.getModificationTime()))
    return hashlib.sha256(json.dumps(items).encode()).hexdigest()[:16]


class StagedRun:
    """A chain of saved stages that a stopped run resumes from.

    Stages live in ``<work>/stages/<job>/<fingerprint>/<stage>``; the fingerprint
    covers the input files and the job's parameters, so stages of different
    inputs never mix.  A stage counts as finished only when Spark's ``_SUCCESS``
    marker is present, which is written after all of its files.
    """

    def __init__(self, spark: SparkSession, job: str, source: DataFrame, params: dict | None = None):
        self.spark = spark
        key = input_fingerprint(source) + json.dumps(params or {}, sort_keys=True)
        self.root = os.path.join(work_dir(spark), "stages", job, hashlib.sha256(key.encode()).hexdigest()[:16])
        self.reused: list[str] = []
        self.built: list[str] = []

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = os.path.join(self.root, name)
        marker, fs = hadoop_path(self.spark, f"{path}/_SUCCESS")
        if fs.exists(marker):
            self.reused.append(name)
        else:
            build().write.mode("overwrite").parquet(path)
            self.built.append(name)
        df = self.spark.read.parquet(path)
        df.createOrReplaceTempView(name)
        return df


def checked_broadcast(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast a dimension table only after checking its size; otherwise leave the join to the planner."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
