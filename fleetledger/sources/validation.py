"""Input validation: every table must arrive with its expected columns and types."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetledger.sources.schemas import TABLE_NAMES, TABLE_SCHEMAS
from fleetledger.sources.storage import is_directory
from fleetledger.sources.tables import scan_table, table_path


class InputValidationError(RuntimeError):
    """Raised when an operational table does not match its expected schema."""


def _stored_schemas(spark: SparkSession, path: str) -> list[T.StructType]:
    """The different schemas among a table's files, each taken from the file's own footer."""
    reader = spark.read.option("basePath", path) if is_directory(spark, path) else spark.read
    files = spark.read.parquet(path).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        found = {schema.json(): schema for schema in pool.map(lambda file: reader.parquet(file).schema, files)}
    return list(found.values())


def _compare(expected: T.StructType, stored: list[T.StructType]) -> tuple[str, str, int]:
    want = {f.name: f.dataType for f in expected}
    missing, mismatched, extra = set(), set(), set()
    for schema in stored:
        have = {f.name: f.dataType for f in schema}
        missing |= want.keys() - have.keys()
        mismatched |= {n for n in want.keys() & have.keys() if have[n] != want[n]}
        extra |= have.keys() - want.keys()
    return ", ".join(sorted(missing)), ", ".join(sorted(mismatched)), len(extra)


def operational_table_validation(spark: SparkSession, location: str,
                                 names: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """One row per table: rows read, missing columns, type mismatches, extra columns, status.

    A column counts as missing or mismatched if it is so in any file of the
    table; the rows are counted by a Spark scan with the explicit schema.
    """
    parts = []
    for name in names:
        missing, mismatched, extra = _compare(TABLE_SCHEMAS[name], _stored_schemas(spark, table_path(location, name)))
        ok = not missing and not mismatched
        parts.append(scan_table(spark, location, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(missing).alias("missing_columns"),
            F.lit(mismatched).alias("type_mismatches"), F.lit(extra).cast("int").alias("extra_columns"),
            F.lit("ok" if ok else "failed").alias("status")))
    return reduce(DataFrame.unionByName, parts)


def require_valid(report: DataFrame) -> DataFrame:
    """Stop the run when any table failed validation; returns the report otherwise."""
    failed = report.filter(F.col("status") != "ok").select("table_name", "missing_columns", "type_mismatches").collect()
    if failed:
        detail = "; ".join(f"{r.table_name}: missing [{r.missing_columns}] mismatched [{r.type_mismatches}]"
                           for r in failed)
        raise InputValidationError(f"input validation failed: {detail}")
    return report
