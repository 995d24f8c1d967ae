"""Report tables over the enriched balance fact.

Every report is one aggregation of the fact (partial aggregation, then a
shuffle of the small per-group result).  Windows run only on aggregated
rows (months, weeks, a few sources per region), never on order rows.
Orders without a comparison count towards volume, not towards balances.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.dates import iso_week, iso_year, month_label, week_start

SUM_MONEY = "decimal(38,2)"


def _zero_sum(col) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(SUM_MONEY)


def _compared(col: str) -> F.Column:
    return F.when(F.col("compared"), F.col(col))


def _balance_measures() -> list[F.Column]:
    bal = F.col("cost_balance")
    cmp_ = F.col("compared")
    return [
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if(cmp_).cast("bigint").alias("compared_orders"),
        _zero_sum(F.when(cmp_ & (bal > 0), bal)).alias("savings"),
        _zero_sum(F.when(cmp_ & (bal < 0), bal)).alias("losses"),
        _zero_sum(F.when(cmp_, bal)).alias("net_balance"),
        F.try_divide(F.count_if(cmp_ & (bal > 0)).cast("double"),
                     F.count_if(cmp_).cast("double")).alias("win_rate"),
    ]


def executive_summary(f: DataFrame) -> DataFrame:
    """One-row overview: orders, coverage, fleet and alternative cost, savings, losses."""
    cmp_ = F.col("compared")
    return f.agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if(cmp_).cast("bigint").alias("compared_orders"),
        _zero_sum(F.col("df_cost_corrected")).alias("fleet_cost_all"),
        _zero_sum(_compared("df_cost_corrected")).alias("fleet_cost_compared"),
        _zero_sum(_compared("alternative_cost")).alias("alternative_cost"),
        _zero_sum(F.when(cmp_ & (F.col("cost_balance") > 0), F.col("cost_balance"))).alias("savings"),
        _zero_sum(F.when(cmp_ & (F.col("cost_balance") < 0), F.col("cost_balance"))).alias("losses"),
        _zero_sum(_compared("cost_balance")).alias("net_balance"),
        F.count_if(cmp_ & (F.col("cost_balance") > 0)).alias("_wins"),
    ).select(
        "orders", "compared_orders",
        F.try_divide(F.col("compared_orders").cast("double"), F.col("orders").cast("double")).alias("coverage"),
        "fleet_cost_all", "fleet_cost_compared", "alternative_cost", "savings", "losses", "net_balance",
        F.try_divide(F.col("_wins").cast("double"), F.col("compared_orders").cast("double")).alias("win_rate"))


def transport_kpis(f: DataFrame) -> DataFrame:
    """Fleet cost per order, per km and win rate by tender type and service request."""
    both = F.col("df_cost_corrected").isNotNull() & F.col("standard_distance_km").isNotNull()
    cmp_ = F.col("compared")
    g = f.groupBy("tender_type", "service_request").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("df_cost_corrected").alias("_cost"), F.count("df_cost_corrected").alias("_costed"),
        F.sum(F.when(both, F.col("df_cost_corrected"))).alias("_km_cost"),
        F.sum(F.when(both, F.col("standard_distance_km"))).alias("_km"),
        F.count_if(cmp_).cast("bigint").alias("compared_orders"),
        F.count_if(cmp_ & (F.col("cost_balance") > 0)).alias("_wins"),
        _zero_sum(_compared("cost_balance")).alias("net_balance"))

    def ratio(a: str, b: str) -> F.Column:
        return F.when(F.col(b) != 0, F.col(a).cast("double") / F.col(b).cast("double"))

    return g.select("tender_type", "service_request", "orders", ratio("_cost", "_costed").alias("cost_per_order"),
                    ratio("_km_cost", "_km").alias("cost_per_km"), "compared_orders",
                    ratio("_wins", "compared_orders").alias("win_rate"), "net_balance")


def regional_performance(f: DataFrame) -> DataFrame:
    """Measures by region and source country, with region subtotals and a grand total."""
    g = f.rollup("operating_region", "source_country").agg(
        *_balance_measures(), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return g.select(level.cast("int").alias("level"), "operating_region", "source_country", "orders",
                    "compared_orders", "savings", "losses", "net_balance", "win_rate")


def route_profitability(f: DataFrame) -> DataFrame:
    """Per route: total and mean balance, and the balance as a share of the alternative."""
    cmp_ = F.col("compared")
    g = f.groupBy("route_key").agg(
        F.max("lane_city").alias("lane_city"), F.max("operating_region").alias("operating_region"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if(cmp_).cast("bigint").alias("compared_orders"),
        _zero_sum(_compared("cost_balance")).alias("total_balance"),
        _zero_sum(_compared("alternative_cost")).alias("alternative_total"))
    return g.select(
        "route_key", "lane_city", "operating_region", "orders", "compared_orders", "total_balance",
        F.when(F.col("compared_orders") > 0,
               F.col("total_balance").cast("double") / F.col("compared_orders")).alias("mean_balance"),
        "alternative_total",
        F.when(F.col("alternative_total") != 0,
               F.col("total_balance").cast("double") / F.col("alternative_total").cast("double"))
        .alias("balance_share"))


def route_extremes(profitability: DataFrame, k: int = 10) -> DataFrame:
    """The k most and k least profitable routes by total balance (ties: smaller route_key)."""
    rows = profitability.filter(F.col("route_key").isNotNull() & (F.col("compared_orders") > 0)).select(
        "route_key", "total_balance", "compared_orders")
    most = rows.orderBy(F.col("total_balance").desc(), F.col("route_key").asc()).limit(k)
    least = rows.orderBy(F.col("total_balance").asc(), F.col("route_key").asc()).limit(k)
    w_most = Window.orderBy(F.col("total_balance").desc(), F.col("route_key").asc())
    w_least = Window.orderBy(F.col("total_balance").asc(), F.col("route_key").asc())
    return (most.select(F.lit("most").alias("side"), F.row_number().over(w_most).alias("rank"), "*")
            .unionByName(least.select(F.lit("least").alias("side"), F.row_number().over(w_least).alias("rank"), "*"))
            .select("side", F.col("rank").cast("int").alias("rank"), "route_key", "total_balance", "compared_orders"))


def cost_deviations(f: DataFrame, share: float = 0.25) -> DataFrame:
    """Compared orders whose balance is at least ``share`` of the alternative (in absolute terms)."""
    bal, alt = F.col("cost_balance"), F.col("alternative_cost")
    rows = f.filter(F.col("compared") & (F.abs(bal) >= F.lit(Decimal(str(share))) * F.abs(alt)))
    return rows.select(
        "order_id", "route_key", "year_month", "cost_balance_source_key", "df_cost_corrected", "alternative_cost",
        "cost_balance",
        F.when(alt != 0, bal.cast("double") / alt.cast("double")).alias("deviation_ratio"),
        F.when(bal > 0, "saving").when(bal < 0, "loss").otherwise("even").alias("direction"))


def tendering_inefficiency(balance: DataFrame, rates: DataFrame) -> DataFrame:
    """Per route: spot reliance, spot premium over non-spot rates, loss-making takeovers."""
    k1 = F.col("cost_balance_source_key") == 1
    per = balance.filter(F.col("route_key").isNotNull()).groupBy("route_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if(F.col("is_spot")).alias("_spot"),
        F.count_if(k1).cast("bigint").alias("takeovers"),
        F.count_if(k1 & (F.col("cost_balance") < 0)).cast("bigint").alias("loss_takeovers"),
        _zero_sum(F.when(k1 & (F.col("cost_balance") < 0), F.col("cost_balance"))).alias("takeover_loss"))
    premium = (rates.filter(F.col("avg_spot_rate_cost").isNotNull() & F.col("avg_non_spot_rate_cost").isNotNull())
               .groupBy("route_key")
               .agg(F.avg((F.col("avg_spot_rate_cost") - F.col("avg_non_spot_rate_cost")).cast("double"))
                    .alias("spot_premium")))
    return per.join(premium, "route_key", "left").select(
        "route_key", "orders", (F.col("_spot") / F.col("orders")).cast("double").alias("spot_share"),
        "spot_premium", "takeovers", "loss_takeovers", "takeover_loss")


def carrier_opportunities(f: DataFrame) -> DataFrame:
    """Per carrier behind the chosen alternative: orders it would have run cheaper."""
    bal = F.col("cost_balance")
    return (f.filter(F.col("alternative_carrier_id").isNotNull())
            .groupBy("alternative_carrier_id")
            .agg(F.max("alternative_carrier_name").alias("carrier_name"),
                 F.max("alternative_carrier_type").alias("carrier_type"),
                 F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.count_if(bal < 0).cast("bigint").alias("cheaper_orders"),
                 (-F.coalesce(F.sum(F.when(bal < 0, bal)), F.lit(0))).cast(SUM_MONEY).alias("potential_saving"),
                 F.count_if(bal > 0).cast("bigint").alias("fleet_wins")))


def _period_trend(per: DataFrame, periods: DataFrame, key: str) -> DataFrame:
    """Fill empty periods with zeros, then previous-period change and running total.

    ``periods`` holds one row per period in the span (bounded by the
    calendar, not the data), so the un-partitioned window is small.
    """
    j = periods.join(per, key, "left")
    zero_cnt = F.lit(0).cast("bigint")
    j = (j.withColumn("orders", F.coalesce(F.col("orders"), zero_cnt))
         .withColumn("compared_orders", F.coalesce(F.col("compared_orders"), zero_cnt))
         .withColumn("net_balance", F.coalesce(F.col("net_balance"), F.lit(0)).cast(SUM_MONEY)))
    w = Window.orderBy(key)
    return (j.withColumn("change_vs_previous", (F.col("net_balance") - F.lag("net_balance").over(w)).cast(SUM_MONEY))
            .withColumn("running_balance",
                        F.sum("net_balance").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast(SUM_MONEY)))


def _period_measures() -> list[F.Column]:
    cmp_ = F.col("compared")
    return [F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.count_if(cmp_).cast("bigint").alias("compared_orders"),
            _zero_sum(_compared("cost_balance")).alias("net_balance")]


def monthly_trend(f: DataFrame) -> DataFrame:
    """Monthly balance with change on the previous month and a running total; empty months kept."""
    shipped = f.filter(F.col("ship_date").isNotNull())
    per = shipped.groupBy(month_label(F.col("ship_date")).alias("year_month")).agg(*_period_measures())
    first = F.to_date(F.concat(F.col("lo"), F.lit("-01")))
    last = F.to_date(F.concat(F.col("hi"), F.lit("-01")))
    span = per.agg(F.min("year_month").alias("lo"), F.max("year_month").alias("hi"))
    months = span.select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("m")).select(
        month_label(F.col("m")).alias("year_month"))
    return _period_trend(per, months, "year_month").select(
        "year_month", "orders", "compared_orders", "net_balance", "change_vs_previous", "running_balance")


def weekly_trend(f: DataFrame) -> DataFrame:
    """Weekly balance by ISO week (keyed on its Monday); empty weeks kept."""
    shipped = f.filter(F.col("ship_date").isNotNull())
    per = shipped.groupBy(week_start(F.col("ship_date")).alias("week_start")).agg(*_period_measures())
    span = per.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    weeks = span.select(F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    t = _period_trend(per, weeks, "week_start")
    return t.select("week_start", iso_year(F.col("week_start")).alias("iso_year"),
                    iso_week(F.col("week_start")).alias("iso_week"), "orders", "compared_orders", "net_balance",
                    "change_vs_previous", "running_balance")


FALLBACK_KEYS = (3, 4, 5, 6)


def order_drillthrough(f: DataFrame, route_key: int | None = None, year_month: str | None = None,
                       operating_region: str | None = None, cost_balance_source_key: int | None = None) -> DataFrame:
    """The orders behind one report cell; an absent parameter matches anything."""
    rows = f
    for col, value in (("route_key", route_key), ("year_month", year_month),
                       ("operating_region", operating_region), ("cost_balance_source_key", cost_balance_source_key)):
        if value is not None:
            rows = rows.filter(F.col(col) == F.lit(value))
    return rows.select(
        "order_id", "route_key", "year_month", "operating_region", "tender_type", "df_cost_corrected",
        "earlier_assigned_cost", "lowest_spot_bid", "avg_spot_rate_cost", "avg_non_spot_rate_cost",
        "rank_1_carrier_cost", "alternative_cost", "cost_balance_source_key", "cost_balance_source",
        F.col("cost_balance_source_key").isin(list(FALLBACK_KEYS)).alias("is_fallback"), "cost_balance")


def source_mix(f: DataFrame) -> DataFrame:
    """Order share and balance per benchmark source within each region."""
    g = f.groupBy("operating_region", "cost_balance_source_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), _zero_sum(F.col("cost_balance")).alias("net_balance"))
    region = Window.partitionBy("operating_region")
    return g.select("operating_region", "cost_balance_source_key", "orders",
                    (F.col("orders") / F.sum("orders").over(region)).cast("double").alias("order_share"),
                    "net_balance")


def naive_vs_realistic(balance: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per route: balance against the cheapest contract next to the rule-based balance."""
    cheapest = contracts.groupBy("route_key").agg(F.min("rate_eur").alias("cheapest_rate"))
    rows = balance.filter(F.col("route_key").isNotNull()).join(cheapest, "route_key")
    fleet = F.coalesce(F.col("df_cost_corrected"), F.lit(0).cast("decimal(18,2)"))
    g = rows.groupBy("route_key", "cheapest_rate").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        _zero_sum(F.col("cheapest_rate") - fleet).alias("naive_balance"),
        _zero_sum(F.when(F.col("cost_balance_source_key") != 6, F.col("cost_balance"))).alias("realistic_balance"))
    return g.select("route_key", "cheapest_rate", "orders", "naive_balance", "realistic_balance",
                    (F.col("realistic_balance") - F.col("naive_balance")).cast(SUM_MONEY).alias("overstated_loss"))


def balance_quantiles_approx(f: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of the balance per region."""
    q = F.percentile_approx(F.col("cost_balance").cast("double"), [0.1, 0.5, 0.9], accuracy)
    return (f.filter(F.col("compared")).groupBy("operating_region")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
            .select("operating_region", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def fleet_share_by_route_month(scoped: DataFrame, fleet_flag: str, lookup: DataFrame) -> DataFrame:
    """Share of in-scope orders per route and ship month executed by the fleet."""
    rows = (scoped.join(lookup.select("order_key", "route_key", "year_month"), "order_key")
            .filter(F.col("route_key").isNotNull() & F.col("year_month").isNotNull()))
    return (rows.groupBy("route_key", "year_month")
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.count_if(F.col(fleet_flag)).cast("bigint").alias("fleet_orders"))
            .withColumn("fleet_share", (F.col("fleet_orders") / F.col("orders")).cast("double")))


def calendar_days(orders: DataFrame) -> DataFrame:
    """One row per day between the first and last created date, with calendar attributes."""
    span = orders.agg(F.min("created_date").alias("lo"), F.max("created_date").alias("hi"))
    days = span.select(F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("day"))
    d = F.col("day")
    return days.select("day", F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
                       month_label(d).alias("year_month"), iso_week(d).alias("iso_week"),
                       week_start(d).alias("week_start"))


ARROW = " → "


def route_label_check(routes: DataFrame) -> DataFrame:
    """Rebuild the 'A → B' labels from the base columns and flag stored labels that differ."""
    dc = F.concat(F.col("source_country"), F.lit(ARROW), F.col("destination_country"))
    dcity = F.concat(F.col("source_city"), F.lit(ARROW), F.col("destination_city"))
    return routes.select(
        "route_key", "lane_country", dc.alias("derived_lane_country"),
        F.col("lane_country").eqNullSafe(dc).alias("country_label_ok"),
        "lane_city", dcity.alias("derived_lane_city"), F.col("lane_city").eqNullSafe(dcity).alias("city_label_ok"))


def takeover_balance_by_carrier_month(balance: DataFrame) -> DataFrame:
    """Balance of fleet takeovers per replaced outside carrier and ship month.

    Takeovers are orders priced by the earlier assigned cost; the carrier is
    the one that held the order before the fleet.
    """
    bal = F.col("cost_balance")
    rows = balance.filter(F.col("cost_balance_source_key") == 1)
    return rows.groupBy(F.col("alternative_carrier_id").alias("earlier_carrier_id"), "year_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("takeovers"),
        _zero_sum(F.coalesce(F.col("df_cost_corrected"), F.lit(0))).alias("fleet_cost"),
        _zero_sum(F.col("alternative_cost")).alias("earlier_cost"),
        _zero_sum(bal).alias("net_balance"),
        F.count_if(bal < 0).cast("bigint").alias("loss_takeovers"))
