"""Reading the operational tables.

A location is a folder (or any Hadoop-compatible URI) holding one Parquet
dataset per table, named ``<table>.parquet``.  Each table is read with its
explicit schema, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetledger.sources.schemas import TABLE_SCHEMAS


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One operational table with its declared schema."""
    if name not in TABLE_SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(location, name))


class Tables:
    """Lazy, memoised access to the operational tables of one location.

    Attribute access (``tables.transport_orders``) returns the scan; scans
    are plain DataFrames, so nothing is read until an action runs.  Any
    table can be replaced, which lets a job run on derived or incremental
    inputs (``tables.replace(change_position=new_rows)``).
    """

    def __init__(self, spark: SparkSession, location: str | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self.location is None:
                raise KeyError(f"table {name!r} was not given and no location is set")
            self._frames[name] = scan_table(self.spark, self.location, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.location, merged)
