"""The fleet balance: choose the realistic alternative price and compare.

For each fleet order the first applicable rule supplies the alternative:
1 earlier assigned cost; for spot orders 2 lowest valid bid, 3 mean spot
rate; for other orders 4 mean non-spot rate, 5 rank-1 contracted rate;
otherwise 6, no comparison.  The balance is alternative minus fleet cost
(positive = the fleet saved money).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.config import BENCHMARK_SOURCES, Settings
from fleetledger.functions.dates import iso_week, month_label, week_start
from fleetledger.functions.money import round_cents
from fleetledger.operators.orders import attach_routes, fleet_orders
from fleetledger.sources.tables import Tables

FACT_COLUMNS = ["order_id", "ship_date", "year_month", "route_key", "tender_type", "service_request",
                "df_cost_corrected", "earlier_assigned_cost", "earlier_assigned_carrier_id", "lowest_spot_bid",
                "lowest_bid_carrier_id", "rank_1_carrier_cost", "rank_1_carrier_id"]


def fleet_order_facts(tables: Tables, cfg: Settings, earlier: DataFrame, bids: DataFrame,
                      rank1: DataFrame) -> DataFrame:
    """One row per fleet order with route, month, fleet cost and per-order prices.

    Every lookup is a left join on a key that is unique on the lookup side,
    so orders are never added or dropped.
    """
    orders = fleet_orders(tables.transport_orders, cfg,
                          ["order_key", "order_id", "ship_date", "tender_type", "service_request",
                           "df_cost_corrected", "source_location_id", "destination_location_id"])
    # Same rule as order_route_lookup, applied to the fleet orders directly.
    routed = (attach_routes(orders, tables.routes, ["route_key"])
              .withColumn("year_month", month_label(F.col("ship_date"))))
    e = earlier.select("order_id", round_cents(F.col("earlier_assigned_cost")).alias("earlier_assigned_cost"),
                       "earlier_assigned_carrier_id")
    facts = (routed
             .join(e, "order_id", "left")
             .join(bids.select("order_id", "lowest_spot_bid", "lowest_bid_carrier_id"), "order_id", "left")
             .join(rank1.select("route_key", "rank_1_carrier_cost", "rank_1_carrier_id"), "route_key", "left"))
    return facts.select(*FACT_COLUMNS)


def source_label(key_col: str) -> F.Column:
    expr = None
    for key, label, *_ in BENCHMARK_SOURCES:
        expr = F.when(F.col(key_col) == key, label) if expr is None else expr.when(F.col(key_col) == key, label)
    return expr


def order_cost_balance(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Facts with both mean rates, the chosen alternative and the balance."""
    r = rates.select("route_key", "year_month", "avg_spot_rate_cost", "avg_non_spot_rate_cost")
    f = facts.join(r, ["route_key", "year_month"], "left")
    is_spot = F.coalesce(F.lower(F.col("tender_type")) == "spot", F.lit(False))
    c = F.col
    key = (F.when(c("earlier_assigned_cost").isNotNull(), 1)
           .when(is_spot & c("lowest_spot_bid").isNotNull(), 2)
           .when(is_spot & c("avg_spot_rate_cost").isNotNull(), 3)
           .when(~is_spot & c("avg_non_spot_rate_cost").isNotNull(), 4)
           .when(~is_spot & c("rank_1_carrier_cost").isNotNull(), 5)
           .otherwise(6))
    f = f.withColumn("is_spot", is_spot).withColumn("cost_balance_source_key", key.cast("int"))
    k = c("cost_balance_source_key")
    alternative = (F.when(k == 1, c("earlier_assigned_cost")).when(k == 2, c("lowest_spot_bid"))
                   .when(k == 3, c("avg_spot_rate_cost")).when(k == 4, c("avg_non_spot_rate_cost"))
                   .when(k == 5, c("rank_1_carrier_cost")).cast("decimal(18,2)"))
    carrier = (F.when(k == 1, c("earlier_assigned_carrier_id")).when(k == 2, c("lowest_bid_carrier_id"))
               .when(k == 5, c("rank_1_carrier_id")))
    f = f.withColumn("alternative_cost", alternative)
    balance = (c("alternative_cost") - F.coalesce(c("df_cost_corrected"), F.lit(0).cast("decimal(18,2)")))
    return f.select(
        "order_id", "route_key", "year_month", "ship_date", "tender_type", "service_request", "is_spot",
        "df_cost_corrected", "earlier_assigned_cost", "lowest_spot_bid", "avg_spot_rate_cost",
        "avg_non_spot_rate_cost", "rank_1_carrier_cost", "alternative_cost", "cost_balance_source_key",
        source_label("cost_balance_source_key").alias("cost_balance_source"),
        carrier.alias("alternative_carrier_id"),
        balance.cast("decimal(19,2)").alias("cost_balance"),
        c("df_cost_corrected").isNull().alias("missing_fleet_cost"))


def order_overspend_balance(balance: DataFrame) -> DataFrame:
    """The balance with the opposite sign: fleet cost minus alternative (positive = overspent)."""
    over = F.coalesce(F.col("df_cost_corrected"), F.lit(0).cast("decimal(18,2)")) - F.col("alternative_cost")
    return balance.select("order_id", "cost_balance_source_key", "alternative_cost", "df_cost_corrected",
                          over.cast("decimal(19,2)").alias("overspend"))


def carrier_names(carriers: DataFrame) -> DataFrame:
    """One row per carrier id: the row with the smallest carrier key."""
    best = carriers.groupBy("carrier_id").agg(F.min(F.struct("carrier_key", "carrier_name", "carrier_type")).alias("b"))
    return best.select(F.col("carrier_id").alias("_cid"), F.col("b.carrier_name").alias("alternative_carrier_name"),
                       F.col("b.carrier_type").alias("alternative_carrier_type"))


ENRICHED_COLUMNS = ["order_id", "route_key", "year_month", "ship_date", "tender_type", "service_request",
                    "df_cost_corrected", "alternative_cost", "cost_balance_source_key", "alternative_carrier_id",
                    "cost_balance", "operating_region", "source_country", "destination_country", "lane_city",
                    "standard_distance_km", "alternative_carrier_name", "alternative_carrier_type", "year",
                    "quarter", "iso_week", "week_start", "compared"]


def enriched_order_facts(balance: DataFrame, routes: DataFrame, carriers: DataFrame,
                         keep: list[str] | None = None) -> DataFrame:
    """The balance joined to route, carrier and calendar attributes; read by every report."""
    r = routes.select(F.col("route_key").alias("_rk"), "operating_region", "source_country",
                      "destination_country", "lane_city", "standard_distance_km")
    r = r.groupBy("_rk").agg(*[F.first(x).alias(x) for x in r.columns if x != "_rk"])
    cn = carrier_names(carriers)
    d = F.col("ship_date")
    out = (balance.join(r, balance["route_key"] == r["_rk"], "left").drop("_rk")
           .join(cn, balance["alternative_carrier_id"] == cn["_cid"], "left").drop("_cid")
           .withColumn("year", F.year(d)).withColumn("quarter", F.quarter(d))
           .withColumn("iso_week", iso_week(d)).withColumn("week_start", week_start(d))
           .withColumn("compared", F.col("cost_balance_source_key") != 6))
    return out.select(*ENRICHED_COLUMNS, *(keep or []))


class Balance:
    """The balance chain of one run; any stage can be supplied precomputed."""

    def __init__(self, tables: Tables, cfg: Settings, rates: DataFrame | None = None,
                 earlier: DataFrame | None = None):
        from fleetledger.operators.earlier_cost import EarlierCost
        from fleetledger.operators.rates import rate_inputs, route_month_rates
        from fleetledger.operators.tenders import fleet_tender_responses, lowest_bid_of, rank1_carrier_cost

        if rates is None:
            lines, classes = rate_inputs(tables, cfg)
            rates = route_month_rates(lines, classes, tables.routes)
        # Fleet orders' tender responses feed both the award rules and the lowest bid.
        responses = fleet_tender_responses(tables, cfg)
        if earlier is None:
            earlier = EarlierCost(tables, cfg, responses=responses).result
        self.rates = rates
        self.earlier = earlier
        self.facts = fleet_order_facts(tables, cfg, earlier, lowest_bid_of(responses),
                                       rank1_carrier_cost(tables.contract_rates))
        self.balance = order_cost_balance(self.facts, rates)
        self.tables = tables

    def enriched(self, keep: list[str] | None = None) -> DataFrame:
        return enriched_order_facts(self.balance, self.tables.routes, self.tables.carrier_master, keep)
