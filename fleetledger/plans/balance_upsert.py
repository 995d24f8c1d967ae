"""Incremental maintenance of the published balance fact, driven by new input.

An order's balance depends on its own attributes, its audit and tender
rows (earlier cost, exclusions, lowest bid), the rate of its route and
month, and the rank-1 contract of its route.  Each run collects the
touched orders from what changed in those inputs:

* the orders, with a hash of each row, are compared with those of the last
  run;
* files added to the audit and tender tables name keys, which are resolved
  to orders through the parent tables;
* the rates and rank-1 contracts are compared with those that the fact was
  last computed with; fleet orders on a changed route-month or route are
  touched.

Only the touched orders are recomputed, and only the month partitions that
hold or held them are rewritten.  A replaced or removed file, changed routes
or carriers, other settings or an unfinished earlier run rebuild the fact.
A moved as-of date only acts through the rates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.config import Settings
from fleetledger.operators.balance import Balance
from fleetledger.operators.tenders import rank1_carrier_cost
from fleetledger.plans.applied_input import AppliedInput, added_rows, changed_rows, input_files, row_version
from fleetledger.plans.rates_refresh import rates_incremental_refresh
from fleetledger.sources.schemas import TABLE_SCHEMAS
from fleetledger.sources.storage import cut_lineage, layer_complete, publish_table, read_published, replace_partitions
from fleetledger.sources.tables import Tables

WATCHED = ("change_header", "change_position", "tendering_process", "tendering_steps", "tendering_requests",
           "tendering_responses")


def _touched_by_inputs(tables: Tables, new: dict[str, DataFrame]) -> DataFrame:
    """Order keys of new audit and tender rows, resolved through the parent tables."""
    headers = tables.change_header.filter(F.col("object_class") == "TRANSPORT_ORDER").select(
        "change_number", F.col("object_id").alias("order_key"))
    process = tables.tendering_process.select("tendering_key", "order_key")
    steps = tables.tendering_steps.select("step_key", "tendering_key")
    requests = tables.tendering_requests.select("request_key", "step_key")
    by_step = new["tendering_requests"].select("step_key").union(
        new["tendering_responses"].select("request_key").join(requests, "request_key").select("step_key"))
    by_tendering = new["tendering_steps"].select("tendering_key").union(
        by_step.join(steps, "step_key").select("tendering_key"))
    parts = [
        new["change_header"].select(F.col("object_id").alias("order_key")),
        new["change_position"].select("change_number").join(headers, "change_number").select("order_key"),
        new["tendering_process"].select("order_key"),
        new["tendering_requests"].select("order_key"),
        by_tendering.join(process, "tendering_key").select("order_key"),
    ]
    return reduce(DataFrame.union, parts).where("order_key is not null").distinct()


def order_balance_upsert(spark: SparkSession, location: str, root: str, cfg: Settings) -> DataFrame:
    """Bring the published balance fact up to date; returns the published rows."""
    root = root.rstrip("/")
    fact = f"{root}/order_cost_balance"
    tables = Tables(spark, location)
    applied = AppliedInput(spark, root)
    files = applied.keep("files", input_files(spark, location, WATCHED))
    orders = applied.keep("orders", tables.transport_orders.select(
        "order_key", "order_id", row_version(tables.transport_orders).alias("version")))
    rates = applied.keep("rates", rates_incremental_refresh(spark, location, f"{root}/rates", cfg))
    contracts = applied.keep("contracts", rank1_carrier_cost(tables.contract_rates))
    dimensions = {name: applied.keep(name, getattr(tables, name)) for name in ("routes", "carrier_master")}
    no_orders = spark.createDataFrame([], TABLE_SCHEMAS["transport_orders"])
    like = Balance(tables.replace(transport_orders=no_orders), cfg, rates=rates).balance

    same_settings, _ = applied.keep_settings(cfg)
    new = None
    if same_settings and layer_complete(spark, fact) and all(
            changed_rows(now, applied.before(name)).isEmpty() for name, now in dimensions.items()):
        new = added_rows(spark, location, files, applied.before("files"), WATCHED)
    if new is None:
        publish_table(Balance(tables, cfg, rates=rates).balance, fact, ["year_month"])
    else:
        published = read_published(spark, fact, like)
        new_rates = changed_rows(rates, applied.before("rates")).select("route_key", "year_month")
        new_contracts = changed_rows(contracts, applied.before("contracts")).select("route_key")
        touched = cut_lineage(
            changed_rows(orders, applied.before("orders")).select("order_id")
            .union(orders.join(_touched_by_inputs(tables, new), "order_key", "left_semi").select("order_id"))
            .union(published.join(new_rates, ["route_key", "year_month"], "left_semi").select("order_id"))
            .union(published.join(new_contracts, "route_key", "left_semi").select("order_id"))
            .where("order_id is not null").distinct())
        scope = tables.transport_orders.join(touched, "order_id", "left_semi")
        fresh = cut_lineage(Balance(tables.replace(transport_orders=scope), cfg, rates=rates).balance)
        # One value per calendar month: a small, bounded set.
        months = {r.year_month for r in published.join(touched, "order_id", "left_semi").select("year_month")
                  .union(fresh.select("year_month")).distinct().collect()}
        if months:
            in_months = F.col("year_month").isin([m for m in months if m is not None])
            if None in months:
                in_months = in_months | F.col("year_month").isNull()
            kept = published.filter(in_months).join(touched, "order_id", "left_anti")
            replace_partitions(cut_lineage(kept.unionByName(fresh)), fact, "year_month", months)
    applied.finish()
    return read_published(spark, fact, like)
