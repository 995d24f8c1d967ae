"""Publishing tables between layers, and the shared scratch location.

Published layers are Parquet datasets; a layer counts as complete only
when Spark's commit protocol has written its ``_SUCCESS`` marker, which is
what a restarted run checks before skipping it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def layer_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  dynamic: bool = False) -> None:
    """Write a layer; ``dynamic`` replaces only the partitions present in ``df``."""
    w = df.write.mode("overwrite")
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_partitions(df: DataFrame, path: str, column: str, values: Iterable) -> None:
    """Replace the partitions ``values`` of a stored table by the rows of ``df``; others keep their files.

    A partition for which ``df`` has no rows becomes empty.
    """
    present = {r[0] for r in df.select(column).distinct().collect()}
    publish_table(df, path, [column], dynamic=True)
    for value in set(values) - present:
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        df.where(F.lit(False)).drop(column).write.mode("overwrite").parquet(f"{path}/{column}={name}")


def read_published(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a published layer back with the schema and column order of the plan that built it.

    Partition columns come back from folder names; the explicit schema
    keeps their type instead of inferring it.
    """
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared ``spark.checkpoint.dir``.

    A local session without the setting gets a private temporary folder
    (set once, so the whole session shares it).
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        base = tempfile.mkdtemp(prefix="fleetledger-")
        sc.setCheckpointDir(base)
    return base


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used where one intermediate table feeds several branches: later stages
    scan the stored rows (columnar, with statistics for adaptive planning)
    instead of re-planning, and after an executor loss recomputing, the
    whole chain behind them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/stage-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage_and_shuffles(df: DataFrame) -> DataFrame:
    """Like :func:`cut_lineage`, and the shuffle files of this run go as soon as the table is stored.

    For chains of steps that each shuffle about as much as they read: disk then
    holds the shuffles of one step, not of all.
    """
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name, None)
    conf.set(name, "true")
    try:
        return cut_lineage(df)
    finally:
        if before is None:
            conf.unset(name)
        else:
            conf.set(name, before)


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for this run under the cluster's ``spark.checkpoint.dir``.

    Executors must share the folder and it must survive the loss of any one
    machine, so on a cluster the setting is required.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stream_source_path(spark: SparkSession, path: str) -> str:
    """Path a file stream can watch: the folder itself, or a glob naming a single file."""
    if is_directory(spark, path):
        return path
    head, tail = os.path.split(path.rstrip("/"))
    return f"{head}/{tail[:-1]}[{tail[-1]}]" if tail else path
