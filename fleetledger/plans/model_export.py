"""Publish the reporting model as one consistent set of CSV files.

A set is written into a folder of its own and counts as published only when
its marker exists, which is written last.  Readers take the newest marked set,
so a run that stops in the middle leaves the one before in force.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.config import Settings
from fleetledger.operators.balance import Balance
from fleetledger.operators.benchmark_sources import source_dimension
from fleetledger.operators.reports import calendar_days
from fleetledger.sources.csv import write_table_csv
from fleetledger.sources.storage import cut_lineage, layer_complete, list_folders, path_exists
from fleetledger.sources.tables import Tables

FACT = "fact_transport_orders"
#: Each table with its key and the fact's columns that point to it.
LINKS: dict[str, tuple[Sequence[str], Sequence[str]]] = {
    "benchmark_rates_by_route_month": (["route_key", "year_month"], ["route_key", "year_month"]),
    "dim_route": (["route_key"], ["route_key"]),
    "dim_carrier": (["carrier_id"], ["alternative_carrier_id"]),
    "dim_cost_balance_source": (["cost_balance_source_key"], ["cost_balance_source_key"]),
    "dim_calendar": (["day"], ["ship_date"]),
}


def reporting_model(tables: Tables, cfg: Settings) -> dict[str, DataFrame]:
    """The fact and its five tables; carriers with several rows keep the one with the smallest key."""
    chain = Balance(tables, cfg)
    fact = cut_lineage(chain.balance)
    carriers = tables.carrier_master
    first = carriers.groupBy("carrier_id").agg(F.min_by(F.struct(*carriers.columns), "carrier_key").alias("row"))
    return {
        FACT: fact,
        "benchmark_rates_by_route_month": cut_lineage(chain.rates),
        "dim_route": tables.routes,
        "dim_carrier": first.select("row.*"),
        "dim_cost_balance_source": source_dimension(tables.spark),
        "dim_calendar": calendar_days(fact.select(F.col("ship_date").alias("created_date"))),
    }


def check_links(model: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, unmatched_facts); fails if a fact row finds two rows in a table.

    Both sides are reduced to one row per key before they meet.
    """
    fact = model[FACT]
    found = fact.select(F.lit(FACT).alias("table_name")).groupBy("table_name").count().select(
        "table_name", F.col("count").alias("row_count"), F.lit(None).cast("bigint").alias("unmatched_facts"))
    if fact.isEmpty():
        found = fact.sparkSession.createDataFrame([(FACT, 0, None)], found.schema)
    for name, (key, columns) in LINKS.items():
        keys = [f"key_{i}" for i in range(len(key))]
        offered = model[name].groupBy(*[F.col(c).alias(k) for c, k in zip(key, keys)]).agg(F.count(F.lit(1)).alias("rows"))
        wanted = fact.groupBy(*[F.col(c).alias(k) for c, k in zip(columns, keys)]).agg(F.count(F.lit(1)).alias("facts"))
        several = F.concat(F.lit(f"a fact row finds several rows in {name}: "), F.concat_ws(", ", *keys))
        met = wanted.join(offered, keys, "left").select(F.when(F.col("rows") > 1, F.raise_error(several).cast("bigint")).otherwise(
            F.when(F.col("rows").isNull(), F.col("facts")).otherwise(0)).alias("unmatched"))
        found = found.unionByName(met.agg(F.coalesce(F.sum("unmatched"), F.lit(0)).alias("unmatched_facts")).join(
            model[name].agg(F.count(F.lit(1)).alias("row_count"))).select(F.lit(name).alias("table_name"), "row_count", "unmatched_facts"))
    return found


def current_model(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete set below ``root``, if there is any."""
    sets = sorted((s for s in list_folders(spark, root) if s.startswith("set-")), reverse=True) if path_exists(spark, root) else []
    return next((f"{root}/{s}" for s in sets if layer_complete(spark, f"{root}/{s}/published")), None)


def reporting_model_export(tables: Tables, root: str, cfg: Settings) -> DataFrame:
    """Write a new set below ``root`` and put it in force; returns the link report that it holds.

    Sets that are no longer in force stay until their owner removes them.
    """
    spark, root = tables.spark, root.rstrip("/")
    numbers = [int(s[4:]) for s in list_folders(spark, root) if s.startswith("set-")] if path_exists(spark, root) else []
    folder = f"{root}/set-{max(numbers, default=0) + 1:08d}"
    model = reporting_model(tables, cfg)
    report = cut_lineage(check_links(model).coalesce(1))
    for name, table in model.items():
        write_table_csv(table, f"{folder}/{name}")
    report.write.parquet(f"{folder}/published")
    return spark.read.schema(report.schema).parquet(f"{folder}/published")
