"""Incremental landing of the audit log.

``audit_log_dedup_ingest`` lands the audit log as one de-duplicated change
table: each run appends only rows not yet present, checked against the
month partitions the new rows fall in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.dates import audit_timestamp
from fleetledger.sources.storage import path_exists, publish_table, read_published


CHANGE_COLUMNS = ["change_number", "object_class", "object_id", "change_timestamp", "field_name", "old_value",
                  "new_value", "old_currency"]


def clean_change_rows(header: DataFrame, position: DataFrame) -> DataFrame:
    """Positions with their header's object and timestamp, exact repeats removed."""
    h = header.select("change_number", "object_class", "object_id",
                      audit_timestamp(F.col("change_date"), F.col("change_time")).alias("change_timestamp"))
    p = position.select("change_number", "field_name", "old_value", "new_value", "old_currency")
    return (p.join(h, "change_number").select(*CHANGE_COLUMNS).distinct()
            .withColumn("change_month", F.date_format("change_timestamp", "yyyy-MM")))


def audit_log_dedup_ingest(spark: SparkSession, header: DataFrame, position: DataFrame, table: str) -> DataFrame:
    """Append new, distinct audit rows to the change table; returns the whole table."""
    rows = clean_change_rows(header, position)
    if path_exists(spark, f"{table.rstrip('/')}/_SUCCESS"):
        months = [r.change_month for r in rows.select("change_month").distinct().collect()]
        existing = read_published(spark, table, rows).filter(F.col("change_month").isin(months))
        cond = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(existing[c]) for c in CHANGE_COLUMNS + ["change_month"]])
        new = rows.join(existing, cond, "left_anti")
        new.write.mode("append").partitionBy("change_month").parquet(table)
    else:
        publish_table(rows, table, ["change_month"])
    return read_published(spark, table, rows).select(*CHANGE_COLUMNS)
