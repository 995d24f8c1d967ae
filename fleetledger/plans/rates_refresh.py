"""Incremental refresh of the published route-month rate table.

A route-month's rates depend on the charge lines and tender-log lines of
the orders shipped that month, on those orders' own attributes, and on the
routes.  Each run finds the touched months from what changed in the input:

* files added to the charge and log tables name the orders they concern;
* the orders, with a hash of each row, are compared with those of the last
  run, which yields the old and new months of all that differ.

Only the touched months are recomputed (the month filter reaches the
orders scan) and replaced in the month-partitioned table.  A replaced or
removed file, changed routes, other settings or an unfinished earlier run
rebuild it.  Where only the as-of date moved, the months that it passed are
touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.config import Settings
from fleetledger.functions.dates import month_label
from fleetledger.operators.rates import ftl_charge_lines, latest_tender_class, route_month_rates
from fleetledger.plans.applied_input import AppliedInput, added_rows, changed_rows, input_files, row_version
from fleetledger.sources.schemas import TABLE_SCHEMAS
from fleetledger.sources.storage import cut_lineage, layer_complete, publish_table, read_published, replace_partitions
from fleetledger.sources.tables import Tables

WATCHED = ("freight_order_charges", "transport_order_change_log")


def _order_months(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "order_node_key", month_label(F.col("ship_date")).alias("year_month"),
                         row_version(orders).alias("version"))


def _month_filter(months: list[str]) -> F.Column:
    """Ship-date ranges of the given months, as comparisons the scan can push down."""
    cond = F.lit(False)
    for m in months:
        first = dt.date(int(m[:4]), int(m[5:7]), 1)
        nxt = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
        cond = cond | ((F.col("ship_date") >= F.lit(first)) & (F.col("ship_date") < F.lit(nxt)))
    return cond


def _months_passed(before: dt.date, now: dt.date) -> set[str]:
    """Months with a day from the earlier date up to, but without, the later one."""
    first, last = sorted((before, now))
    return {(first + dt.timedelta(days=i)).isoformat()[:7] for i in range((last - first).days)}


def _touched_months(orders: DataFrame, before: DataFrame, new: dict[str, DataFrame]) -> list[str]:
    charges, log = (new[name] for name in WATCHED)
    touched = (changed_rows(orders, before).select("year_month")
               .union(orders.join(charges, F.col("order_id") == F.col("freight_order_number"), "left_semi")
                      .select("year_month"))
               .union(orders.join(log, F.col("order_node_key") == F.col("parent_key"), "left_semi")
                      .select("year_month")))
    # One value per calendar month: a small, bounded list.
    return sorted(r.year_month for r in touched.where("year_month is not null").distinct().collect())


def rates_incremental_refresh(spark: SparkSession, location: str, root: str, cfg: Settings) -> DataFrame:
    """Bring the published route-month rates up to date with the tables at ``location``."""
    root = root.rstrip("/")
    published = f"{root}/route_month_rates"
    tables = Tables(spark, location)
    applied = AppliedInput(spark, root)
    files = applied.keep("files", input_files(spark, location, WATCHED))
    orders = applied.keep("orders", _order_months(tables.transport_orders))
    routes = applied.keep("routes", tables.routes)

    same_settings, as_of = applied.keep_settings(cfg)

    new = None
    if same_settings and layer_complete(spark, published) and changed_rows(routes, applied.before("routes")).isEmpty():
        new = added_rows(spark, location, files, applied.before("files"), WATCHED)
    if new is None:
        publish_table(_rates(tables, cfg), published, ["year_month"])
    elif months := sorted({*_touched_months(orders, applied.before("orders"), new), *_months_passed(as_of, cfg.as_of)}):
        scoped = tables.replace(transport_orders=tables.transport_orders.filter(_month_filter(months)))
        replace_partitions(cut_lineage(_rates(scoped, cfg)), published, "year_month", months)
    applied.finish()
    no_orders = spark.createDataFrame([], TABLE_SCHEMAS["transport_orders"])
    return read_published(spark, published, _rates(tables.replace(transport_orders=no_orders), cfg))


def _rates(tables: Tables, cfg: Settings) -> DataFrame:
    lines = ftl_charge_lines(tables.transport_orders, tables.freight_order_charges, cfg)
    classes = latest_tender_class(tables.transport_orders, tables.transport_order_change_log, cfg)
    return route_month_rates(lines, classes, tables.routes)
