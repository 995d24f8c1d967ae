"""Earlier assigned cost: the outside carrier's price before the fleet took over.

For an order that ended with the fleet, the price is the last positive
net amount set while the last outside carrier held it; failing that, the
old value of the order's earliest amount change.  The floor applies after
that choice, and orders the fleet won too many rounds later are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.config import Settings
from fleetledger.functions.money import MONEY, euro_amount, parse_amount
from fleetledger.operators.temporal import top_per_key
from fleetledger.operators.tenders import exclusions_from_tables
from fleetledger.operators.timeline import AMOUNT_FIELD, History
from fleetledger.sources.tables import Tables

COST_COLUMNS = ["order_id", "cost", "carrier_id", "change_timestamp", "source_currency"]


def net_amount_changes(changes: DataFrame, cfg: Settings) -> DataFrame:
    """Amount changes parsed from text and converted with the recorded old currency.

    Any currency without a factor (EUR, USD, '', NULL) counts as euros.
    """
    rows = changes.filter(F.col("field_name") == AMOUNT_FIELD)
    cur = F.col("old_currency")
    return rows.select(
        "order_id", "change_number", "change_timestamp", "old_value", "new_value", "old_currency",
        euro_amount(parse_amount(F.col("old_value")), cur, cfg, unknown="1").alias("old_amount_eur"),
        euro_amount(parse_amount(F.col("new_value")), cur, cfg, unknown="1").alias("new_amount_eur"))


def takeover_windows(status: DataFrame, last_external: DataFrame) -> DataFrame:
    """Last outside window of orders whose last non-blank carrier is the fleet."""
    fleet_end = status.filter(F.col("is_internal_fleet") == 1).select("order_id")
    return last_external.join(fleet_end, "order_id", "left_semi")


def main_cost_match(takeovers: DataFrame, amounts: DataFrame) -> DataFrame:
    """Latest positive amount set inside the last outside window [start, end)."""
    positive = amounts.filter(F.col("new_amount_eur") > 0).select(
        "order_id", "change_number", "change_timestamp", "new_amount_eur", "old_currency")
    inside = (positive.join(takeovers, "order_id")
              .filter((F.col("change_timestamp") >= F.col("window_start"))
                      & (F.col("window_end").isNull() | (F.col("change_timestamp") < F.col("window_end")))))
    best = top_per_key(inside, ["order_id"], ["change_timestamp", "change_number"],
                       ["new_amount_eur", "old_currency", "external_carrier_id"])
    return best.select("order_id", F.col("new_amount_eur").alias("cost"),
                       F.col("external_carrier_id").alias("carrier_id"), "change_timestamp",
                       F.col("old_currency").alias("source_currency"))


def fallback_cost_match(takeovers: DataFrame, amounts: DataFrame) -> DataFrame:
    """Old value of the order's earliest amount change, at any time.

    The earliest change is found per order before the join, so the join
    moves one row per order whatever the size of its history.
    """
    first = top_per_key(amounts, ["order_id"], ["change_timestamp", "change_number"],
                        ["old_amount_eur", "old_currency"], highest=False)
    t = takeovers.select("order_id", "external_carrier_id")
    return first.join(t, "order_id").select(
        "order_id", F.col("old_amount_eur").alias("cost"), F.col("external_carrier_id").alias("carrier_id"),
        "change_timestamp", F.col("old_currency").alias("source_currency"))


def choose_cost(main: DataFrame, fallback: DataFrame, exclusions: DataFrame, cfg: Settings) -> DataFrame:
    """Main rows, else fallback; then the floor; then the tender-gap exclusions."""
    candidates = main.select(*COST_COLUMNS).unionByName(
        fallback.join(main.select("order_id"), "order_id", "left_anti").select(*COST_COLUMNS))
    kept = candidates.filter(F.col("cost") >= cfg.min_cost)
    return kept.join(exclusions.select("order_id"), "order_id", "left_anti").select(
        "order_id", F.col("cost").cast(MONEY).alias("earlier_assigned_cost"),
        F.col("carrier_id").alias("earlier_assigned_carrier_id"), "change_timestamp", "source_currency")


class EarlierCost:
    """All stages of the earlier-cost computation of one run."""

    def __init__(self, tables: Tables, cfg: Settings, history: History | None = None,
                 responses: DataFrame | None = None):
        self.history = history or History(tables, cfg)
        self.amounts = net_amount_changes(self.history.changes, cfg)
        self.takeovers = takeover_windows(self.history.status, self.history.last_external)
        self.main = main_cost_match(self.takeovers, self.amounts)
        self.fallback = fallback_cost_match(self.takeovers, self.amounts)
        self.exclusions = exclusions_from_tables(tables, cfg, responses)
        self.result = choose_cost(self.main, self.fallback, self.exclusions, cfg)


def earlier_assigned_cost(tables: Tables, cfg: Settings) -> DataFrame:
    return EarlierCost(tables, cfg).result


FUNNEL_STAGES = ("fleet_orders", "with_carrier_history", "ended_with_fleet", "had_outside_window", "priced",
                 "above_floor", "not_excluded")


def earlier_cost_funnel(tables: Tables, cfg: Settings) -> DataFrame:
    """How many fleet orders reach each stage of the earlier-cost logic.

    Stages, each a subset of the one before: fleet order; has a carrier
    history in the audit log; its last non-blank carrier is the fleet; an
    outside carrier held it before; a main or fallback amount exists; that
    amount passes the floor; it is not excluded by the tender-gap rule.
    """
    from fleetledger.operators.orders import fleet_orders

    e = EarlierCost(tables, cfg)
    fleet = fleet_orders(tables.transport_orders, cfg, ["order_id"]).filter(F.col("order_id").isNotNull())
    candidates = e.main.select("order_id", "cost").unionByName(
        e.fallback.join(e.main.select("order_id"), "order_id", "left_anti").select("order_id", "cost"))
    sets = [
        fleet,
        e.history.timeline.select("order_id"),
        e.history.status.filter(F.col("is_internal_fleet") == 1).select("order_id"),
        e.takeovers.select("order_id"),
        candidates.select("order_id"),
        candidates.filter(F.col("cost") >= cfg.min_cost).select("order_id"),
        e.result.select("order_id"),
    ]
    parts = [s.select(F.lit(i + 1).alias("stage_no"), "order_id").distinct() for i, s in enumerate(sets)]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    per = counts.groupBy("stage_no").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    names = F.element_at(F.array(*[F.lit(n) for n in FUNNEL_STAGES]), F.col("stage_no"))
    stages = tables.spark.range(1, len(FUNNEL_STAGES) + 1).select(F.col("id").cast("int").alias("stage_no"))
    return (stages.join(per, "stage_no", "left")
            .select("stage_no", names.alias("stage_name"),
                    F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders")))
