"""What outside carriers would charge for orders that have no comparison price.

A linear regression learns from past orders what distance, stops and spot
tendering cost.  Its loss is robust, as a few charges are far off.  The fitted
model is stored, so that later runs give the same estimates without learning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.config import Settings
from fleetledger.functions.money import MONEY
from fleetledger.operators.balance import Balance
from fleetledger.operators.benchmark_sources import NO_COMPARISON
from fleetledger.operators.orders import attach_routes
from fleetledger.operators.rates import ftl_charge_lines
from fleetledger.operators.temporal import top_per_key
from fleetledger.sources.storage import cut_lineage
from fleetledger.sources.tables import Tables

FEATURES = ["km", "stops", "spot", "spot_km", "month"]
#: An estimate is never below this many euros.
LEAST_PRICE = 1.0


def priced_orders(tables: Tables, cfg: Settings) -> DataFrame:
    """(order_id, ship_month, actual_price): the euro sum of each order's full-truckload charges, if above 0."""
    lines = ftl_charge_lines(tables.transport_orders, tables.freight_order_charges, cfg)
    return lines.groupBy("order_id").agg(F.max("ship_month").alias("ship_month"),
                                         F.sum("target_amount_eur").cast(MONEY).alias("actual_price")).where("actual_price > 0")


def order_features(tables: Tables) -> DataFrame:
    """What is known of each order before it is charged; a missing distance is the route's, or NULL.

    An order number with several orders goes by the one with the smallest key.
    """
    orders = top_per_key(tables.transport_orders.where("order_id is not null"), ["order_id"], ["order_key"],
                         ["source_location_id", "destination_location_id", "total_distance_km", "unloading_stop_count",
                          "tender_type", "ship_date"], highest=False)
    routed = attach_routes(orders, tables.routes, ["standard_distance_km"])
    spot = F.coalesce((F.lower("tender_type") == "spot").cast("double"), F.lit(0.0))
    km = F.coalesce("total_distance_km", "standard_distance_km").cast("double")
    return routed.select("order_id", km.alias("km"), F.coalesce("unloading_stop_count", F.lit(1)).cast("double").alias("stops"),
                         spot.alias("spot"), F.coalesce(F.months_between("ship_date", F.lit("2020-01-01").cast("date")), F.lit(0.0))
                         .alias("month"))


def _prepared(features: DataFrame) -> DataFrame:
    return features.withColumn("spot_km", F.col("spot") * F.col("km"))


def fit_price_model(rows: DataFrame) -> PipelineModel:
    """Learn from order features and ``actual_price``; missing distances count as the median one."""
    if rows.isEmpty():
        raise ValueError("there are no priced orders to learn from")
    stages = [Imputer(inputCols=["km", "spot_km"], outputCols=["km", "spot_km"], strategy="median"),
              VectorAssembler(inputCols=FEATURES, outputCol="features"),
              LinearRegression(labelCol="price", predictionCol="estimate", loss="huber", maxIter=100)]
    return Pipeline(stages=stages).fit(_prepared(rows).withColumn("price", F.col("actual_price").cast("double")))


def estimate_prices(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``features`` with ``predicted_price``, which is positive and never NULL."""
    kept = [F.col(c) for c in features.columns]
    return model.transform(_prepared(features)).select(*kept, F.greatest("estimate", F.lit(LEAST_PRICE)).alias("predicted_price"))


def outside_price_model(tables: Tables, root: str, cfg: Settings, held_out: tuple[str, str] = ("2026-04", "2026-06")) -> DataFrame:
    """Learn from the orders before the ``held_out`` months and estimate those within.

    Stores the model (``model``) and estimates for all fleet orders without a
    comparison (``fleet_estimates``) below ``root``.  Returns order_id,
    ship_month, actual_price and predicted_price of the held-out orders.
    """
    features = cut_lineage(order_features(tables))
    known = cut_lineage(priced_orders(tables, cfg).join(features, "order_id"))
    model = fit_price_model(known.where(F.col("ship_month") < held_out[0]))
    model.save(f"{root}/model")
    lacking = Balance(tables, cfg).balance.where(F.col("cost_balance_source_key") == NO_COMPARISON).select("order_id")
    estimate_prices(model, lacking.join(features, "order_id")).select("order_id", "predicted_price").write.parquet(
        f"{root}/fleet_estimates")
    return estimate_prices(model, known.where(F.col("ship_month").between(*held_out))).select(
        "order_id", "ship_month", "actual_price", "predicted_price")
