"""What an incremental job has applied so far, so that its next run finds the difference.

Each run stores its view of the input in a folder of its own before it
changes the published table, and marks the folder as finished after that.
A run whose predecessor did not finish finds no earlier view and rebuilds
the published table, so a job may be stopped at any point.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.config import Settings
from fleetledger.sources.storage import layer_complete, list_folders, path_exists
from fleetledger.sources.tables import scan_table


class AppliedInput:
    """Tables stored by this run (``keep``) and by the run before it (``before``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        folder = f"{root}/applied_input"
        runs = [int(name) for name in list_folders(spark, folder)] if path_exists(spark, folder) else []
        last = max(runs, default=0)
        self._now, self._before = f"{folder}/{last + 1}", f"{folder}/{last}"
        self.has_before = layer_complete(spark, f"{self._before}/finished")

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self._now}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self._now}/{name}")

    def before(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._before}/{name}")

    def keep_settings(self, cfg: Settings) -> tuple[bool, dt.date | None]:
        """Store this run's settings; returns whether all but ``as_of`` are those of the run before, and its ``as_of``."""
        others = repr(cfg.with_as_of(dt.date.min))
        self.keep("settings", self.spark.createDataFrame([(others, cfg.as_of)], "others string, as_of date").coalesce(1))
        if not (self.has_before and layer_complete(self.spark, f"{self._before}/settings")):
            return False, None
        before = self.before("settings").first()
        return before.others == others, before.as_of

    def finish(self) -> None:
        self.keep("finished", self.spark.range(1))


def changed_rows(now: DataFrame, before: DataFrame) -> DataFrame:
    """Distinct rows that two tables of the same columns hold a different number of times; NULLs are equal."""
    both = now.withColumn("_n", F.lit(1)).unionByName(before.withColumn("_n", F.lit(-1)))
    return both.groupBy(*now.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0").drop("_n")


def row_version(df: DataFrame) -> F.Column:
    """Hash of a whole row.  The hash function skips NULLs, so their places are hashed as well."""
    return F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])


def input_files(spark: SparkSession, location: str, names: Iterable[str]) -> DataFrame:
    """Every file of the named tables with its size and modification time."""
    return reduce(DataFrame.unionByName, [
        scan_table(spark, location, name).select(
            F.lit(name).alias("table_name"), "_metadata.file_path", "_metadata.file_size",
            "_metadata.file_modification_time").distinct()
        for name in names])


def added_rows(spark: SparkSession, location: str, now: DataFrame, before: DataFrame,
               names: Iterable[str]) -> dict[str, DataFrame] | None:
    """Rows of the files added to each table; None if an earlier file was replaced or removed.

    What a replaced file held before is unknown, so its effect cannot be
    narrowed down.  Only names of new files reach Spark's driver.
    """
    if not before.join(now, now.columns, "left_anti").isEmpty():
        return None
    paths: dict[str, list[str]] = {name: [] for name in names}
    for file in now.join(before, now.columns, "left_anti").collect():
        paths[file.table_name].append(file.file_path)
    return {name: scan_table(spark, location, name).where(F.col("_metadata.file_path").isin(found))
            for name, found in paths.items()}
