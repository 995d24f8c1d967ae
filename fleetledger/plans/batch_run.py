"""The end-to-end batch run: validate, then publish every layer in order.

Layers are published one after another and each is read back by the next,
which cuts the lineage: a lost executor costs at most the current layer.
A layer whose ``_SUCCESS`` marker exists is complete, so a run that
stopped part-way and is started again with the same parameters skips
finished layers and overwrites the unfinished one.  Other parameters need
an output folder of their own.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetledger.config import Settings
from fleetledger.operators.balance import Balance, enriched_order_facts
from fleetledger.operators.earlier_cost import earlier_assigned_cost
from fleetledger.operators.rates import lane_benchmark_rates, rate_inputs, route_month_rates
from fleetledger.operators.reports import (executive_summary, monthly_trend, regional_performance,
                                           route_profitability, source_mix)
from fleetledger.sources.storage import layer_complete, path_exists, publish_table
from fleetledger.sources.tables import Tables
from fleetledger.sources.validation import operational_table_validation, require_valid

LAYERS = ("route_month_rates", "lane_benchmark_rates", "earlier_assigned_cost", "order_cost_balance",
          "executive_summary", "regional_performance", "route_profitability", "monthly_trend", "source_mix")
RESULT_COLUMNS = ["order_id", "route_key", "year_month", "alternative_cost", "cost_balance_source_key",
                  "cost_balance", "missing_fleet_cost"]


class LayerWriter:
    """Publishes named layers under one folder, skipping those already complete."""

    def __init__(self, spark: SparkSession, output_location: str):
        self.spark = spark
        self.root = output_location.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def complete(self, name: str) -> bool:
        return layer_complete(self.spark, self.path(name))

    def _schema_path(self, name: str) -> str:
        return f"{self.root}/_schemas/{name}"

    def layer(self, name: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
        """The published layer; ``build`` runs only when the layer is not complete yet.

        The layer's schema is stored beside it, so a finished layer is read
        back with its own column order and types without re-planning the
        chain that made it.
        """
        if not (self.complete(name) and path_exists(self.spark, f"{self._schema_path(name)}/_SUCCESS")):
            plan = build()
            publish_table(plan, self.path(name), partition_by)
            self.spark.createDataFrame([(plan.schema.json(),)], "schema_json string").coalesce(1) \
                .write.mode("overwrite").parquet(self._schema_path(name))
        stored = self.spark.read.parquet(self._schema_path(name)).first().schema_json
        schema = T.StructType.fromJson(json.loads(stored))
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.names)

    def require_same(self, parameters: str) -> None:
        """Raise an error if the folder holds layers made with other parameters."""
        path = f"{self.root}/_parameters"
        if layer_complete(self.spark, path):
            same = self.spark.read.schema("parameters string").parquet(path).first().parameters == parameters
        else:
            same = not any(self.complete(name) for name in LAYERS)
        if not same:
            raise ValueError(f"{self.root} holds layers of another input or other settings")
        if not layer_complete(self.spark, path):
            self.spark.createDataFrame([(parameters,)], "parameters string").coalesce(1) \
                .write.mode("overwrite").parquet(path)


def fleet_balance_batch_run(spark: SparkSession, input_location: str, output_location: str,
                            cfg: Settings) -> DataFrame:
    """Validate inputs, publish rates, earlier costs, the balance fact and the summary.

    Returns the published balance fact's rows.
    """
    out = LayerWriter(spark, output_location)
    out.require_same(f"{input_location.rstrip('/')} {cfg}")
    if not all(out.complete(name) for name in LAYERS):
        # Validation runs before anything new is published.
        require_valid(operational_table_validation(spark, input_location))
    tables = Tables(spark, input_location)
    lines, classes = rate_inputs(tables, cfg)
    rates = out.layer("route_month_rates", lambda: route_month_rates(lines, classes, tables.routes), ["year_month"])
    out.layer("lane_benchmark_rates", lambda: lane_benchmark_rates(lines, classes))
    earlier = out.layer("earlier_assigned_cost", lambda: earlier_assigned_cost(tables, cfg))
    fact = out.layer("order_cost_balance", lambda: Balance(tables, cfg, rates=rates, earlier=earlier).balance,
                     ["year_month"])
    # Report tables read the published fact, not the chain behind it.
    for name, report in (("executive_summary", executive_summary), ("regional_performance", regional_performance),
                         ("route_profitability", route_profitability), ("monthly_trend", monthly_trend),
                         ("source_mix", source_mix)):
        out.layer(name, lambda report=report: report(enriched_order_facts(fact, tables.routes, tables.carrier_master)))
    return fact.select(*RESULT_COLUMNS)
