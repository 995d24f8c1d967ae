"""The benchmark-source dimension and reports on where comparison prices come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.config import BENCHMARK_SOURCES

SOURCE_SCHEMA = ("cost_balance_source_key int, cost_balance_source string, source_category string, rule_priority int, "
                 "is_fallback boolean")
NO_COMPARISON = 6
#: Price column behind each source key, and whether it is open to spot orders, to others or to both.
CANDIDATES = ((1, "earlier_assigned_cost", None), (2, "lowest_spot_bid", True), (3, "avg_spot_rate_cost", True),
              (4, "avg_non_spot_rate_cost", False), (5, "rank_1_carrier_cost", False))


def source_dimension(spark: SparkSession) -> DataFrame:
    """One row per benchmark source with its label, category, rule priority and fallback flag."""
    return spark.createDataFrame(list(BENCHMARK_SOURCES), SOURCE_SCHEMA).coalesce(1)


def balance_by_benchmark_source(balance: DataFrame, sources: DataFrame) -> DataFrame:
    """Orders and balance of every source, also of unused ones, next to those of its whole category."""
    per = balance.groupBy("cost_balance_source_key").agg(F.count(F.lit(1)).alias("orders"),
                                                         F.sum("cost_balance").alias("net_balance"))
    known = sources.join(per, "cost_balance_source_key", "left").select(
        *sources.columns, F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("net_balance", F.lit(0)).cast("decimal(38,2)").alias("net_balance"))
    category = known.groupBy("source_category").agg(F.sum("orders").alias("category_orders"),
                                                    F.sum("net_balance").cast("decimal(38,2)").alias("category_balance"))
    return known.join(category, "source_category").select(*known.columns, "category_orders", "category_balance")


def benchmark_source_agreement(balance: DataFrame) -> DataFrame:
    """How two prices known for the same orders differ, and how often they give another verdict.

    Each order counts once for every pair of the prices open to it; the one
    with the smaller key is the better one.  A price of 0 has no deviation in
    percent.  The verdict is whether the price lies above the fleet's cost.
    """
    def price(column: str, spot: bool | None):
        value = F.col(column).cast("decimal(18,2)")
        return value if spot is None else F.when(F.col("is_spot") == F.lit(spot), value)

    known = balance.select(F.coalesce("df_cost_corrected", F.lit(0)).alias("fleet"), F.filter(F.array(
        *[F.struct(F.lit(key).alias("key"), price(column, spot).alias("price")) for key, column, spot in CANDIDATES]),
        lambda c: c["price"].isNotNull()).alias("known"))
    pairs = known.select("fleet", "known", F.explode("known").alias("better")).select(
        "fleet", "better", F.explode("known").alias("other")).where("better.key < other.key")
    gap = F.col("other.price") - F.col("better.price")
    deviation = F.when(F.col("better.price") != 0, F.abs(gap).cast("double") / F.abs(F.col("better.price")).cast("double"))
    changed = (F.col("better.price") > F.col("fleet")) != (F.col("other.price") > F.col("fleet"))
    return pairs.groupBy(F.col("better.key").alias("better_key"), F.col("other.key").alias("other_key")).agg(
        F.count(F.lit(1)).alias("orders"), (F.sum(gap).cast("double") / F.count(F.lit(1))).alias("mean_difference"),
        F.avg(deviation).alias("mean_deviation"), F.count_if(changed).alias("verdict_changes"))


def missing_benchmark_causes(balance: DataFrame, rates: DataFrame) -> DataFrame:
    """Why an order has no comparison, and the nearest month whose rate its route could have used.

    Rates are few, at most one row per route and calendar month, so a route's
    priced months travel as one sorted list of bounded length.
    """
    def month_number(column: str):
        return F.substring(column, 1, 4).cast("int") * 12 + F.substring(column, 6, 2).cast("int")

    def priced(column: str):
        return F.collect_list(F.when(F.col(column).isNotNull(), F.struct(
            month_number("year_month").alias("number"), "year_month", F.col(column).alias("rate"))))

    months = rates.groupBy("route_key").agg(priced("avg_spot_rate_cost").alias("spot"),
                                            priced("avg_non_spot_rate_cost").alias("non_spot"))
    lacking = balance.where(F.col("cost_balance_source_key") == NO_COMPARISON).select(
        "order_id", "route_key", "year_month", "is_spot")
    offered = lacking.join(months, "route_key", "left").withColumn(
        "offered", F.when(F.col("is_spot"), F.col("spot")).otherwise(F.col("non_spot")))
    nearest = F.array_min(F.transform("offered", lambda m: F.struct(
        F.abs(m["number"] - month_number("year_month")).alias("away"), m["number"].alias("number"), m["year_month"].alias("month"),
        m["rate"].alias("rate"))))
    cause = (F.when(F.col("route_key").isNull(), "no route").when(F.col("year_month").isNull(), "no ship date")
             .when(F.coalesce(F.size("offered"), F.lit(0)) <= 0, "route never priced").otherwise("month not priced"))
    found = offered.withColumn("cause", cause).withColumn("nearest", F.when(F.col("cause") == "month not priced", nearest))
    return found.select("order_id", "route_key", "year_month", "is_spot", "cause", F.col("nearest.month").alias("nearest_month"),
                        F.col("nearest.away").cast("int").alias("months_away"),
                        F.col("nearest.rate").cast("decimal(18,2)").alias("nearest_rate"))
