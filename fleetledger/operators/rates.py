"""Market rates: what outside carriers charged per lane and month.

Shape of the plan: charge lines are joined to their order once and stay
hash-partitioned by order number, so the per-order pre-aggregation needs
no further exchange; only the small per-lane (or per-route) aggregate is
shuffled again.  No list of orders is built unless a lane report asks for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.config import Settings
from fleetledger.functions.money import MONEY, euro_amount, local_amount, mean_cents
from fleetledger.functions.text import concat_strict, contains_any
from fleetledger.operators.orders import attach_routes, scoped_orders, shipped_external_orders
from fleetledger.sources.tables import Tables

LANE_GROUP = ["source_location_id", "source_location_name", "destination_location_id",
              "destination_location_name", "ship_month", "unloading_stop_count"]


def tender_flags(description: Column, cfg: Settings) -> tuple[Column, Column]:
    """(spot, non_spot) flags of one order-log line; both, one or neither may hold."""
    spot = contains_any(description, tuple(cfg.tender_marker + t for t in cfg.spot_types))
    non_spot = contains_any(description, tuple(cfg.tender_marker + t for t in cfg.contract_types))
    return spot, non_spot


def latest_tender_lines(log: DataFrame, cfg: Settings) -> DataFrame:
    """Per order node, its latest tender-type line by date, time text, then text."""
    lines = log.filter(F.col("change_description").contains(cfg.tender_marker))
    best = F.max(F.struct("change_date", "change_time", "change_description")).alias("l")
    return lines.groupBy("parent_key").agg(best).select(
        "parent_key", "l.change_date", "l.change_time", "l.change_description")


def latest_tender_class(orders: DataFrame, log: DataFrame, cfg: Settings) -> DataFrame:
    """Spot / non-spot class of each in-scope order from its latest tender line.

    The log is reduced to one line per node before the join, so the join
    moves one row per order, not the whole log.
    """
    latest = latest_tender_lines(log, cfg)
    spot, non_spot = tender_flags(F.col("change_description"), cfg)
    classes = F.array_compact(F.array(F.when(spot, F.lit("spot")), F.when(non_spot, F.lit("non_spot"))))
    scoped = scoped_orders(orders, cfg).select("order_id", "order_node_key")
    return (scoped.join(latest, scoped["order_node_key"] == latest["parent_key"])
            .select("order_id", F.explode(classes).alias("tender_class"),
                    "change_date", "change_time", "change_description"))


LINE_COLUMNS = ["created_timestamp", "transportation_mode", "delivery_mode", "transport_mode_detail",
                "document_currency", "carrier_id", "charge_amount"]


def ftl_charge_lines(orders: DataFrame, charges: DataFrame, cfg: Settings) -> DataFrame:
    """Distinct full-truckload charge lines of shipped outside orders, in euros.

    The distinct runs over every order and line column (exact repeats
    collapse, near-copies stay) and needs no exchange of its own: it is
    clustered by order number, which the join already provides.
    """
    shipped = shipped_external_orders(orders, cfg)
    ftl = charges.filter(F.col("delivery_mode") == cfg.delivery_mode).select("freight_order_number", *LINE_COLUMNS)
    lines = (shipped.join(ftl, shipped["order_id"] == ftl["freight_order_number"])
             .drop("freight_order_number", "order_key")
             .distinct())
    return lines.select(
        "order_id", "ship_month", "source_location_id", "source_location_name", "destination_location_id",
        "destination_location_name", "unloading_stop_count", "created_timestamp", "document_currency",
        "carrier_id", "charge_amount",
        local_amount(F.col("charge_amount"), cfg).alias("charged_amount_local"),
        euro_amount(F.col("charge_amount"), F.col("document_currency"), cfg, unknown=None).alias("target_amount_eur"),
    )


def classed_order_totals(lines: DataFrame, classes: DataFrame, group: list[str]) -> DataFrame:
    """Per order, class and group: euro sum and count of priced lines.

    Lines of an order in both classes count in both.
    """
    cls = classes.select("order_id", "tender_class").distinct()
    return (lines.join(cls, "order_id")
            .groupBy(*group, "tender_class", "order_id")
            .agg(F.sum("target_amount_eur").alias("eur_sum"), F.count("target_amount_eur").alias("eur_n")))


def lane_benchmark_rates(lines: DataFrame, classes: DataFrame) -> DataFrame:
    """Average euro spot and non-spot charge per lane, ship month and stop count.

    One aggregation covers both classes.  Groups whose keys hold a NULL
    keep their classes apart (a NULL key never matches), the others put
    both classes side by side.
    """
    per_order = classed_order_totals(lines, classes, LANE_GROUP)
    any_null = None
    for c in LANE_GROUP:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    split = F.when(any_null, F.col("tender_class")).alias("_split")
    aggs = []
    for cls in ("spot", "non_spot"):
        mine = F.col("tender_class") == cls
        total = F.sum(F.when(mine, F.col("eur_sum")))
        n = F.sum(F.when(mine, F.col("eur_n")))
        orders = F.count(F.when(mine, F.col("order_id")))
        aggs += [
            F.try_divide(total, n).cast("double").alias(f"avg_{cls}_rate_cost"),
            F.when(orders > 0, orders).alias(f"{cls}_order_count"),
            F.when(orders > 0, F.array_join(F.array_sort(F.collect_list(F.when(mine, F.col("order_id")))), ", "))
            .alias(f"{cls}_order_list"),
        ]
    rates = per_order.groupBy(*LANE_GROUP, split).agg(*aggs).drop("_split")
    keep = ((F.coalesce(F.col("avg_spot_rate_cost"), F.lit(0.0)) != 0)
            | (F.coalesce(F.col("avg_non_spot_rate_cost"), F.lit(0.0)) != 0))
    return rates.filter(keep).select(
        *LANE_GROUP,
        "avg_spot_rate_cost", F.col("spot_order_count").cast("bigint").alias("spot_order_count"), "spot_order_list",
        "avg_non_spot_rate_cost", F.col("non_spot_order_count").cast("bigint").alias("non_spot_order_count"),
        "non_spot_order_list",
        concat_strict(F.col("source_location_id"), F.col("destination_location_id"), F.col("ship_month"),
                      F.col("unloading_stop_count")).alias("lane_month_stops_key"),
    )


def route_month_rates(lines: DataFrame, classes: DataFrame, routes: DataFrame) -> DataFrame:
    """The benchmark table: per route and month, mean spot and non-spot euro charge.

    Means are over lines (never averages of lane averages), rounded half
    away from zero to cents from the exact sum and count.
    """
    routed = attach_routes(lines, routes, ["route_key"]).filter(F.col("route_key").isNotNull())
    per_order = classed_order_totals(routed.withColumnRenamed("ship_month", "year_month"), classes,
                                     ["route_key", "year_month"])
    aggs = []
    for cls in ("spot", "non_spot"):
        mine = F.col("tender_class") == cls
        aggs += [
            F.sum(F.when(mine, F.col("eur_sum"))).alias(f"{cls}_sum"),
            F.sum(F.when(mine, F.col("eur_n"))).alias(f"{cls}_n"),
            F.count(F.when(mine, F.col("order_id"))).alias(f"{cls}_orders"),
        ]
    agg = per_order.groupBy("route_key", "year_month").agg(*aggs)
    out = agg.select(
        "route_key", "year_month",
        mean_cents("spot_sum", "spot_n").alias("avg_spot_rate_cost"),
        mean_cents("non_spot_sum", "non_spot_n").alias("avg_non_spot_rate_cost"),
        F.col("spot_orders").cast("int").alias("sample_orders_spot"),
        F.col("non_spot_orders").cast("int").alias("sample_orders_non_spot"),
    )
    return out.filter(F.col("avg_spot_rate_cost").isNotNull() | F.col("avg_non_spot_rate_cost").isNotNull())


def rate_inputs(tables: Tables, cfg: Settings) -> tuple[DataFrame, DataFrame]:
    """(FTL charge lines, latest tender classes) from the raw tables."""
    lines = ftl_charge_lines(tables.transport_orders, tables.freight_order_charges, cfg)
    classes = latest_tender_class(tables.transport_orders, tables.transport_order_change_log, cfg)
    return lines, classes


def spot_contract_spread(rates: DataFrame) -> DataFrame:
    """Per route and month, how far the spot mean sits from the non-spot mean."""
    both = rates.filter(F.col("avg_spot_rate_cost").isNotNull() & F.col("avg_non_spot_rate_cost").isNotNull())
    return both.select(
        "route_key", "year_month", "avg_spot_rate_cost", "avg_non_spot_rate_cost",
        (F.col("avg_spot_rate_cost") - F.col("avg_non_spot_rate_cost")).cast("decimal(19,2)").alias("spread_eur"),
        F.try_divide(F.col("avg_spot_rate_cost").cast("double"), F.col("avg_non_spot_rate_cost").cast("double"))
        .alias("spread_ratio"),
    ).withColumn("spread_ratio", F.when(F.col("avg_non_spot_rate_cost") != 0, F.col("spread_ratio")))


def rate_month_over_month(rates: DataFrame) -> DataFrame:
    """Change of each route's means on the calendar month before (not the previous row)."""
    prev = rates.select(
        "route_key",
        F.date_format(F.add_months(F.to_date(F.concat(F.col("year_month"), F.lit("-01"))), 1), "yyyy-MM")
        .alias("year_month"),
        F.col("avg_spot_rate_cost").alias("prev_spot"),
        F.col("avg_non_spot_rate_cost").alias("prev_non_spot"))
    j = rates.join(prev, ["route_key", "year_month"], "left")
    return j.select(
        "route_key", "year_month", "avg_spot_rate_cost", "prev_spot",
        (F.col("avg_spot_rate_cost") - F.col("prev_spot")).cast("decimal(19,2)").alias("spot_change"),
        "avg_non_spot_rate_cost", "prev_non_spot",
        (F.col("avg_non_spot_rate_cost") - F.col("prev_non_spot")).cast("decimal(19,2)").alias("non_spot_change"),
    )


def route_rate_quantiles_approx(lines: DataFrame, routes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of euro charge per line, per route and month.

    ``percentile_approx`` keeps a mergeable summary per group, so a hot
    route is summarised map-side; rank error is at most n / accuracy.
    """
    priced = attach_routes(lines.filter(F.col("target_amount_eur").isNotNull()), routes, ["route_key"])
    q = F.percentile_approx(F.col("target_amount_eur").cast("double"), [0.5, 0.9], accuracy)
    return (priced.filter(F.col("route_key").isNotNull())
            .groupBy("route_key", F.col("ship_month").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("route_key", "year_month", F.col("n").cast("bigint").alias("n"),
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def route_distinct_orders_approx(orders: DataFrame, charges: DataFrame, routes: DataFrame,
                                 rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct charged orders per route, with exact line counts."""
    o = attach_routes(orders.select("order_id", "source_location_id", "destination_location_id"),
                      routes, ["route_key"]).filter(F.col("route_key").isNotNull()).select("order_id", "route_key")
    c = charges.select("freight_order_number")
    j = c.join(o, c["freight_order_number"] == o["order_id"])
    return j.groupBy("route_key").agg(
        F.approx_count_distinct("freight_order_number", rsd).cast("bigint").alias("approx_orders"),
        F.count(F.lit(1)).cast("bigint").alias("line_count"))


def charge_month_totals(charges: DataFrame, cfg: Settings) -> DataFrame:
    """Charge lines with their month, local and euro amounts (unknown currency: NULL euros)."""
    return charges.select(
        "*",
        F.date_format(F.col("created_timestamp"), "yyyy-MM").alias("charge_month"),
        local_amount(F.col("charge_amount"), cfg).alias("local_amount"),
        euro_amount(F.col("charge_amount"), F.col("document_currency"), cfg, unknown=None).alias("eur_amount"),
    )


def currency_exposure(charges: DataFrame, cfg: Settings) -> DataFrame:
    """Charge volume by document currency and month, local and in euros."""
    c = charge_month_totals(charges, cfg)
    return c.groupBy("document_currency", "charge_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.sum("local_amount").cast(MONEY).alias("local_total"),
        F.sum("eur_amount").cast(MONEY).alias("eur_total"))


def carrier_spend_by_month(charges: DataFrame, cfg: Settings) -> DataFrame:
    """Monthly euro spend per carrier with its share of the month's spend."""
    c = charge_month_totals(charges.distinct(), cfg)
    per = c.groupBy("carrier_id", "charge_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("freight_order_number").cast("bigint").alias("orders"),
        F.coalesce(F.sum("eur_amount"), F.lit(0)).cast(MONEY).alias("eur_total"))
    month = per.groupBy("charge_month").agg(F.sum("eur_total").alias("_month_total"))
    return per.join(month, "charge_month").select(
        "carrier_id", "charge_month", "lines", "orders", "eur_total",
        F.when(F.col("_month_total") != 0,
               F.col("eur_total").cast("double") / F.col("_month_total").cast("double")).alias("month_share"))


def route_rate_volatility(rates: DataFrame) -> DataFrame:
    """Per route, how stable its monthly spot and non-spot means are.

    Months with a mean count; the sample standard deviation needs two.
    A wide spread marks routes where one month's mean is a weak benchmark.
    """
    aggs = [F.count(F.lit(1)).cast("bigint").alias("months")]
    for cls, col in (("spot", "avg_spot_rate_cost"), ("non_spot", "avg_non_spot_rate_cost")):
        v = F.col(col).cast("double")
        aggs += [F.count(col).cast("bigint").alias(f"{cls}_months"), F.avg(v).alias(f"{cls}_mean"),
                 F.stddev_samp(v).alias(f"{cls}_stddev"), (F.max(v) - F.min(v)).alias(f"{cls}_range")]
    return rates.groupBy("route_key").agg(*aggs)
