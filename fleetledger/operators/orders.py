"""Order populations: scope, fleet-run orders, shipped outside orders, routes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.config import Settings
from fleetledger.functions.dates import month_label, ntz_literal
from fleetledger.functions.text import like_any


def _year_range(col: str, basis: str, first: int, last: int) -> Column:
    """Year of ``col`` within [first, last], as a range the scan can push down."""
    c = F.col(col)
    if basis == "timestamp":
        return (c >= ntz_literal(f"{first:04d}-01-01 00:00:00")) & (c < ntz_literal(f"{last + 1:04d}-01-01 00:00:00"))
    return (c >= F.lit(dt.date(first, 1, 1))) & (c < F.lit(dt.date(last + 1, 1, 1)))


def scope_rules(cfg: Settings, basis: str = "timestamp") -> list[tuple[str, Column]]:
    """The scope rules in their fixed order; a NULL in a tested column fails."""
    s = cfg.scope
    year_col = {"timestamp": "created_timestamp", "date": "created_date"}[basis]
    return [
        ("market", F.col("market_org").isin(list(s.markets))),
        ("category", F.col("document_category").isin(list(s.categories))),
        ("year", _year_range(year_col, basis, s.first_year, s.last_year)),
        ("order_id", F.col("order_id").isNotNull()),
        ("cancelled", F.col("lifecycle_status").isNotNull() & (F.col("lifecycle_status") != s.cancelled_status)),
        ("excluded_type", F.col("document_type").isNotNull() & ~F.col("document_type").isin(list(s.excluded_types))),
    ]


def in_scope(cfg: Settings, basis: str = "timestamp") -> Column:
    """All scope rules as one filter condition.

    Kept as a plain conjunction (a NULL drops the row in a filter) so the
    comparisons and IN lists are pushed into the Parquet scan.
    """
    cond = None
    for _, rule in scope_rules(cfg, basis):
        cond = rule if cond is None else cond & rule
    return cond


SCOPED_COLUMNS = ["order_key", "order_id", "order_node_key", "created_timestamp", "created_date",
                  "ship_date", "transport_mode", "carrier_code"]


def scoped_orders(orders: DataFrame, cfg: Settings, basis: str = "timestamp") -> DataFrame:
    """Orders in the analysis scope (markets, categories, years, status, type, number)."""
    return orders.filter(in_scope(cfg, basis)).select(*SCOPED_COLUMNS)


def is_fleet(cfg: Settings) -> Column:
    """Fleet-run by transport mode or carrier code pattern; NULLs match nothing."""
    return F.coalesce(
        like_any(F.col("transport_mode"), cfg.fleet_mode_patterns)
        | like_any(F.col("carrier_code"), cfg.fleet_code_patterns),
        F.lit(False),
    )


FLEET_COLUMNS = ["order_key", "order_id", "order_node_key", "created_date", "ship_date",
                 "transport_mode", "carrier_code"]


def fleet_orders(orders: DataFrame, cfg: Settings, columns: list[str] | None = None) -> DataFrame:
    """In-scope (by created date) orders run by the company's own fleet."""
    return orders.filter(in_scope(cfg, "date") & is_fleet(cfg)).select(*(columns or FLEET_COLUMNS))


SHIPPED_COLUMNS = ["order_key", "order_id", "ship_date", "ship_month", "source_location_id",
                   "source_location_name", "destination_location_id", "destination_location_name",
                   "unloading_stop_count", "total_distance_km"]


def shipped_external_orders(orders: DataFrame, cfg: Settings) -> DataFrame:
    """In-scope orders of outside carriers that shipped before ``as_of``.

    The population whose charges define market rates.  NULL mode, code or
    ship date drops the order since the test is unknown.
    """
    outside = (~like_any(F.col("transport_mode"), cfg.fleet_mode_patterns)
               & ~like_any(F.col("carrier_code"), cfg.fleet_code_patterns))
    shipped = F.col("ship_date") < F.lit(cfg.as_of)
    return (orders.filter(in_scope(cfg, "timestamp") & shipped & outside)
            .withColumn("ship_month", month_label(F.col("ship_date")))
            .select(*SHIPPED_COLUMNS))


def unique_routes(routes: DataFrame) -> DataFrame:
    """Routes keyed by their location pair; a pair listed twice fails the job."""
    pair = ["source_location_id", "destination_location_id"]
    others = [c for c in routes.columns if c not in pair]
    grouped = routes.groupBy(*pair).agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in others])
    dup = F.concat(F.lit("route listed twice for location pair "),
                   F.coalesce(F.col("source_location_id"), F.lit("NULL")), F.lit(" -> "),
                   F.coalesce(F.col("destination_location_id"), F.lit("NULL")))
    return (grouped.filter(F.coalesce(F.when(F.col("_n") > 1, F.raise_error(dup)), F.lit(True)))
            .drop("_n"))


def attach_routes(df: DataFrame, routes: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join route attributes by the two location ids (exact text)."""
    r = unique_routes(routes).select(
        F.col("source_location_id").alias("_src"), F.col("destination_location_id").alias("_dst"),
        *[F.col(c) for c in columns])
    cond = (df["source_location_id"] == r["_src"]) & (df["destination_location_id"] == r["_dst"])
    return df.join(r, cond, "left").drop("_src", "_dst")


def order_route_lookup(orders: DataFrame, routes: DataFrame) -> DataFrame:
    """Every order with its route key and ship month; unknown lanes get no route."""
    base = orders.select("order_key", "order_id", "ship_date", "source_location_id", "destination_location_id")
    return (attach_routes(base, routes, ["route_key", "operating_region", "standard_distance_km"])
            .withColumn("year_month", month_label(F.col("ship_date")))
            .select("order_key", "order_id", "route_key", "year_month", "operating_region",
                    "standard_distance_km"))


def scope_funnel(orders: DataFrame, cfg: Settings) -> DataFrame:
    """Orders removed by each scope rule, applied in fixed order."""
    rules = scope_rules(cfg, "timestamp")
    aggs = []
    passed = F.lit(True)
    for i, (_, rule) in enumerate(rules):
        passed = passed & F.coalesce(rule, F.lit(False))
        aggs.append(F.count_if(passed).alias(f"r{i}"))
    totals = orders.agg(F.count(F.lit(1)).alias("total"), *aggs)
    rows = []
    for i, (name, _) in enumerate(rules):
        prev = F.col("total") if i == 0 else F.col(f"r{i - 1}")
        rows.append(F.struct(F.lit(i + 1).alias("rule_no"), F.lit(name).alias("rule_name"),
                             (prev - F.col(f"r{i}")).alias("removed"), F.col(f"r{i}").alias("remaining")))
    return totals.select(F.explode(F.array(*rows)).alias("r")).select(
        F.col("r.rule_no").cast("int").alias("rule_no"), "r.rule_name",
        F.col("r.removed").cast("bigint").alias("removed"), F.col("r.remaining").cast("bigint").alias("remaining"))


def location_name_variants(orders: DataFrame) -> DataFrame:
    """Location ids spelled more than one way across the orders' lane ends."""
    ends = (orders.select("order_key", F.col("source_location_id").alias("location_id"),
                          F.col("source_location_name").alias("name"))
            .unionByName(orders.select("order_key", F.col("destination_location_id").alias("location_id"),
                                       F.col("destination_location_name").alias("name")))
            .filter(F.col("location_id").isNotNull()))
    names = (ends.filter(F.col("name").isNotNull()).select("location_id", "name").distinct()
             .groupBy("location_id")
             .agg(F.count(F.lit(1)).alias("name_count"),
                  F.array_join(F.array_sort(F.collect_list("name")), " | ").alias("names"))
             .filter(F.col("name_count") >= 2))
    counts = (ends.join(names.select("location_id"), "location_id", "left_semi")
              .groupBy("location_id").agg(F.count_distinct("order_key").alias("orders")))
    return names.join(counts, "location_id").select(
        "location_id", F.col("name_count").cast("bigint").alias("name_count"), "names",
        F.col("orders").cast("bigint").alias("orders"))
