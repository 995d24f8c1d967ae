"""Tender hierarchy: awards, exclusion rules, bids and contracted rates.

The hierarchy is round (process) → step → request → response, each hop an
equi-join on a unique parent key.  Responses are filtered first (the status
filter reaches the scan), and the carrier lookup joins a master table that
Spark broadcasts when its size statistics allow it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.config import Settings
from fleetledger.operators.orders import in_scope, is_fleet, scoped_orders
from fleetledger.operators.temporal import top_per_key
from fleetledger.sources.storage import cut_lineage
from fleetledger.sources.tables import Tables

AWARDED = "AWARDED"


def responses_with_orders(tables: Tables, responses: DataFrame) -> DataFrame:
    """Responses linked to their round's order_key through request and step."""
    req = tables.tendering_requests.select("request_key", "step_key")
    steps = tables.tendering_steps.select("step_key", "tendering_key")
    proc = tables.tendering_process.select("tendering_key", F.col("order_key").alias("_order_key"),
                                           "tender_sequence_number")
    return responses.join(req, "request_key").join(steps, "step_key").join(proc, "tendering_key")


def carrier_ids(carriers: DataFrame) -> DataFrame:
    return carriers.select(F.col("carrier_key").alias("_ckey"), F.col("carrier_id"))


def valid_bid() -> F.Column:
    """A usable bid: flagged valid and a positive price."""
    return (F.col("is_valid") == F.lit(True)) & (F.col("bid_eur") > 0)


def fleet_tender_responses(tables: Tables, cfg: Settings, store: bool = True) -> DataFrame:
    """Awarded or validly bid responses of orders carrying a fleet order's number.

    One traversal of the tender hierarchy serves both uses: the award rules
    take the rows of the fleet orders themselves (``_own``, matched by order
    key), the lowest bid takes every row of the order number.  ``store``
    keeps it as a lineage cut so the two uses do not traverse it again.
    """
    resp = (tables.tendering_responses.filter((F.col("award_status") == AWARDED) | valid_bid())
            .select("request_key", "carrier_key", "award_status", "bid_eur", "is_valid"))
    linked = responses_with_orders(tables, resp)
    orders = tables.transport_orders.filter(F.col("order_id").isNotNull()).select(
        "order_key", "order_id", F.coalesce(in_scope(cfg, "date") & is_fleet(cfg), F.lit(False)).alias("_own"))
    fleet_ids = orders.filter(F.col("_own")).select("order_id").distinct()
    cm = carrier_ids(tables.carrier_master)
    rows = (linked.join(orders, linked["_order_key"] == orders["order_key"])
            .join(fleet_ids, "order_id", "left_semi")
            .join(cm, linked["carrier_key"] == cm["_ckey"], "left")
            .select("order_id", "_own", "carrier_id", "tender_sequence_number", "award_status", "bid_eur",
                    "is_valid"))
    return cut_lineage(rows) if store else rows


def awards_of(responses: DataFrame) -> DataFrame:
    return (responses.filter(F.col("_own") & (F.col("award_status") == AWARDED))
            .select("order_id", "carrier_id", "tender_sequence_number").distinct())


def lowest_bid_of(responses: DataFrame) -> DataFrame:
    """Lowest valid bid per order; equal bids go to the smallest carrier id, NULL last."""
    rows = responses.filter(valid_bid()).select(
        "order_id", "bid_eur", F.col("carrier_id").isNull().alias("_no_carrier"), "carrier_id")
    best = top_per_key(rows, ["order_id"], ["bid_eur", "_no_carrier", "carrier_id"], [], highest=False)
    return best.select("order_id", F.col("bid_eur").alias("lowest_spot_bid"),
                       F.col("carrier_id").alias("lowest_bid_carrier_id"))


def tender_awards(tables: Tables, cfg: Settings) -> DataFrame:
    """Distinct (order, carrier, round) of awarded responses of fleet orders."""
    return awards_of(fleet_tender_responses(tables, cfg, store=False))


def last_external_award(awards: DataFrame, cfg: Settings) -> DataFrame:
    """Highest round awarded to a carrier outside the fleet and shared-fleet ids."""
    external = F.col("carrier_id").isNotNull() & ~F.col("carrier_id").isin(list(cfg.award_fleet_ids))
    return (awards.filter(external).groupBy("order_id")
            .agg(F.max("tender_sequence_number").alias("last_external_sequence")))


def first_fleet_award_after_external(awards: DataFrame, last_external: DataFrame, cfg: Settings) -> DataFrame:
    """Lowest fleet-award round after the last outside award, and the gap."""
    fleet = awards.filter(F.col("carrier_id").isin(list(cfg.award_fleet_ids)))
    later = (fleet.join(last_external, "order_id")
             .filter(F.col("tender_sequence_number") > F.col("last_external_sequence")))
    return (later.groupBy("order_id", "last_external_sequence")
            .agg(F.min("tender_sequence_number").alias("first_internal_fleet_sequence"))
            .withColumn("sequence_gap", F.col("first_internal_fleet_sequence") - F.col("last_external_sequence"))
            .select("order_id", "last_external_sequence", "first_internal_fleet_sequence", "sequence_gap"))


def direct_fleet_orders(tables: Tables, cfg: Settings) -> DataFrame:
    """In-scope (by created date) orders with a request sent straight to a fleet desk."""
    scoped = scoped_orders(tables.transport_orders, cfg, "date").select("order_key", "order_id")
    direct = (tables.tendering_requests
              .filter(F.col("carrier_internal_id").isin(list(cfg.direct_fleet_ids)))
              .select(F.col("order_key").alias("_rkey")))
    return (scoped.join(direct, scoped["order_key"] == direct["_rkey"])
            .groupBy("order_id").agg(F.count(F.lit(1)).cast("bigint").alias("direct_requests")))


def tender_gap_exclusions(first_fleet: DataFrame, direct: DataFrame, cfg: Settings) -> DataFrame:
    """Orders the fleet won too many rounds after the last outside award (not direct)."""
    return (first_fleet.filter(F.col("sequence_gap") > cfg.max_tender_gap)
            .join(direct.select("order_id"), "order_id", "left_anti")
            .select("order_id", "last_external_sequence", "first_internal_fleet_sequence"))


def exclusions_from_tables(tables: Tables, cfg: Settings, responses: DataFrame | None = None) -> DataFrame:
    awards = awards_of(responses) if responses is not None else tender_awards(tables, cfg)
    first = first_fleet_award_after_external(awards, last_external_award(awards, cfg), cfg)
    return tender_gap_exclusions(first, direct_fleet_orders(tables, cfg), cfg)


def lowest_spot_bid(tables: Tables) -> DataFrame:
    """Lowest valid bid per order; equal bids go to the smallest carrier id, NULL last."""
    valid = tables.tendering_responses.filter(valid_bid()).select("request_key", "carrier_key", "bid_eur", "is_valid")
    linked = responses_with_orders(tables, valid)
    orders = tables.transport_orders.filter(F.col("order_id").isNotNull()).select("order_key", "order_id")
    cm = carrier_ids(tables.carrier_master)
    rows = (linked.join(orders, linked["_order_key"] == orders["order_key"])
            .join(cm, linked["carrier_key"] == cm["_ckey"], "left")
            .select("order_id", "bid_eur", "is_valid", "carrier_id"))
    return lowest_bid_of(rows)


def rank1_carrier_cost(contracts: DataFrame) -> DataFrame:
    """Contracted rate of the first-ranked carrier per route (ties: cheaper, then id)."""
    ranked = contracts.filter(F.col("carrier_rank").isNotNull())
    best = top_per_key(ranked, ["route_key"], ["carrier_rank", "rate_eur", "carrier_id"], [], highest=False)
    return best.select("route_key", F.col("carrier_id").alias("rank_1_carrier_id"),
                       F.col("rate_eur").alias("rank_1_carrier_cost"), F.col("carrier_rank").alias("rank_1_rank"))


def tender_round_funnel(tables: Tables) -> DataFrame:
    """Per order_key: rounds, steps, requests, answers and awards of its tendering."""
    proc = tables.tendering_process.select("tendering_key", "order_key", "tender_sequence_number")
    steps = tables.tendering_steps.select("step_key", "tendering_key")
    req = tables.tendering_requests.select("request_key", "step_key", "carrier_internal_id")
    answered = (tables.tendering_responses.groupBy("request_key")
                .agg(F.max(F.coalesce(F.col("award_status") == AWARDED, F.lit(False))).alias("_awarded")))
    rounds = proc.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.max("tender_sequence_number").alias("max_sequence"),
        F.count_distinct("tender_sequence_number").alias("_distinct_seq"))
    step_counts = (steps.join(proc.select("tendering_key", "order_key"), "tendering_key")
                   .groupBy("order_key").agg(F.count(F.lit(1)).alias("steps")))
    request_rows = (req.join(steps, "step_key").join(proc.select("tendering_key", "order_key"), "tendering_key")
                    .join(answered, "request_key", "left"))
    request_counts = request_rows.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("carrier_internal_id").alias("carriers_asked"),
        F.count("_awarded").alias("answered_requests"),
        F.count_if(F.col("_awarded")).alias("awarded_requests"))
    out = rounds.join(step_counts, "order_key", "left").join(request_counts, "order_key", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "order_key", F.col("rounds").cast("bigint").alias("rounds"), "max_sequence",
        (F.col("max_sequence") - F.col("_distinct_seq")).cast("bigint").alias("sequence_gaps"),
        F.coalesce(F.col("steps"), zero).cast("bigint").alias("steps"),
        F.coalesce(F.col("requests"), zero).cast("bigint").alias("requests"),
        F.coalesce(F.col("carriers_asked"), zero).cast("bigint").alias("carriers_asked"),
        F.coalesce(F.col("answered_requests"), zero).cast("bigint").alias("answered_requests"),
        F.coalesce(F.col("awarded_requests"), zero).cast("bigint").alias("awarded_requests"))


def carrier_tender_scorecard(tables: Tables) -> DataFrame:
    """Per known carrier: responses, answered requests, awards and valid bids."""
    resp = tables.tendering_responses.distinct()
    cm = tables.carrier_master.select("carrier_key", "carrier_id")
    valid = valid_bid()
    return (resp.join(cm, "carrier_key")
            .groupBy("carrier_key", "carrier_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("responses"),
                 F.count_distinct("request_key").cast("bigint").alias("answered_requests"),
                 F.count_if(F.col("award_status") == AWARDED).cast("bigint").alias("awards"),
                 F.count_if(valid).cast("bigint").alias("valid_bids"),
                 F.avg(F.when(valid, F.col("bid_eur"))).cast("double").alias("avg_valid_bid"),
                 F.min(F.when(valid, F.col("bid_eur"))).alias("min_valid_bid")))
