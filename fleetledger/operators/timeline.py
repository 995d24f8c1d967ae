"""Carrier history of fleet orders rebuilt from the field-level audit log.

Each order's history is cut into half-open windows at carrier changes and
at fleet-truck events that no carrier change explains.  Every window gets
the carrier in force and whether that carrier is the fleet, a shared fleet
carrier with resource evidence, or a valid outside carrier.

Scale: all steps are keyed by order, and one order can hold a large share
of the log.  Band tests run as bucketed equi-joins, window ends and the
carrier in force come from the bucketed ``ordered_scan``, and every
"latest per order" is a struct ``max``, so no order is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.config import Settings
from fleetledger.functions.dates import audit_timestamp
from fleetledger.functions.text import contains_any, like_any
from fleetledger.operators.orders import fleet_orders
from fleetledger.operators.temporal import band_match, flag, ordered_scan, top_per_key
from fleetledger.sources.storage import cut_lineage
from fleetledger.sources.tables import Tables

ORDER_CLASS = "TRANSPORT_ORDER"
CARRIER_FIELD, AMOUNT_FIELD, RESOURCE_FIELD = "CARRIER_ID", "NET_AMOUNT", "RESOURCE_ID"


def audit_changes(tables: Tables, cfg: Settings) -> DataFrame:
    """Carrier, amount and resource changes of fleet orders with a proper timestamp.

    Values that are NULL or hold a '-' are dropped (negative amounts,
    hyphenated ids); the empty string passes.  A malformed change time
    fails the job.
    """
    fleet = fleet_orders(tables.transport_orders, cfg, ["order_key", "order_id"])
    hdr = (tables.change_header.filter(F.col("object_class") == ORDER_CLASS)
           .select("change_number", "object_id", "change_date", "change_time"))
    clean = (F.col("old_value").isNotNull() & F.col("new_value").isNotNull()
             & ~F.col("old_value").contains("-") & ~F.col("new_value").contains("-"))
    pos = (tables.change_position
           .filter(F.col("field_name").isin(CARRIER_FIELD, AMOUNT_FIELD, RESOURCE_FIELD) & clean)
           .select("change_number", "field_name", "old_value", "new_value", "old_currency"))
    docs = fleet.join(hdr, fleet["order_key"] == hdr["object_id"])
    return docs.join(pos, "change_number").select(
        "order_id", "change_number",
        audit_timestamp(F.col("change_date"), F.col("change_time")).alias("change_timestamp"),
        "field_name", "old_value", "new_value", "old_currency")


def fleet_resource_events(changes: DataFrame, cfg: Settings) -> DataFrame:
    """Resource changes naming a fleet truck (pattern match ignoring case)."""
    hit = contains_any(F.lower(F.col("new_value")), cfg.resource_patterns)
    return changes.filter((F.col("field_name") == RESOURCE_FIELD) & hit).select(
        "order_id", "change_number", F.col("change_timestamp").alias("resource_change_timestamp"), "new_value")


def carrier_change_events(changes: DataFrame) -> DataFrame:
    """Carrier reassignments as order, time, previous and new carrier."""
    return changes.filter(F.col("field_name") == CARRIER_FIELD).select(
        "order_id", "change_number", F.col("change_timestamp").alias("carrier_change_timestamp"),
        F.col("old_value").alias("old_carrier_id"), F.col("new_value").alias("new_carrier_id"))


def standalone_resource_events(resources: DataFrame, carriers: DataFrame, cfg: Settings) -> DataFrame:
    """Fleet resource instants with no carrier change within ± boundary_seconds."""
    instants = resources.select("order_id", "resource_change_timestamp").distinct()
    return band_match(instants, carriers, "order_id", "resource_change_timestamp", "carrier_change_timestamp",
                      cfg.boundary_seconds, "left_anti")


def _boundaries(carriers: DataFrame, standalone: DataFrame) -> DataFrame:
    """Distinct boundary instants per order, each with the carrier set there (if any).

    Among carrier changes at one instant the highest change number, then the
    highest new carrier id, is the one in force.  Carrier and resource
    instants are unioned and reduced in one aggregation.
    """
    setting = F.struct(F.col("change_number"), F.col("new_carrier_id"))
    at_change = carriers.select("order_id", F.col("carrier_change_timestamp").alias("window_start"),
                                setting.alias("_set"))
    at_resource = standalone.select("order_id", F.col("resource_change_timestamp").alias("window_start"),
                                    F.lit(None).cast(at_change.schema["_set"].dataType).alias("_set"))
    b = at_change.unionByName(at_resource).groupBy("order_id", "window_start").agg(F.max("_set").alias("_set"))
    return b.select("order_id", "window_start", F.col("_set.new_carrier_id").alias("_set_carrier"),
                    F.col("_set").isNotNull().alias("_has_set"))


def carrier_windows_with_carrier(carriers: DataFrame, standalone: DataFrame, cfg: Settings) -> DataFrame:
    """Windows [start, next boundary) with the carrier in force at their start."""
    b = _boundaries(carriers, standalone)
    # The carrier set at a boundary may be '' (cleared), which is still a setting.
    marked = b.withColumn("_carry", F.when(F.col("_has_set"), F.struct(F.col("_set_carrier").alias("c"))))
    scanned = ordered_scan(marked, "order_id", "window_start", "_carry", cfg.history_bucket_seconds,
                           next_col="window_end", carried_col="_in_force")
    return scanned.select("order_id", "window_start", "window_end",
                          F.col("_in_force.c").alias("carrier_in_force"))


def carrier_windows(carriers: DataFrame, standalone: DataFrame, cfg: Settings) -> DataFrame:
    """Consecutive half-open windows of each order's history."""
    b = _boundaries(carriers, standalone).select("order_id", "window_start")
    return ordered_scan(b, "order_id", "window_start", None, cfg.history_bucket_seconds,
                        next_col="window_end").select("order_id", "window_start", "window_end")


def carrier_timeline(carriers: DataFrame, standalone: DataFrame, resources: DataFrame, cfg: Settings) -> DataFrame:
    """Each window with its carrier and the fleet / shared / outside flags."""
    w = carrier_windows_with_carrier(carriers, standalone, cfg)
    shared = w.filter(F.col("carrier_in_force").isin(list(cfg.shared_carriers))).select("order_id", "window_start")
    evidence = (band_match(shared, resources, "order_id", "window_start", "resource_change_timestamp",
                           cfg.evidence_seconds, "left_semi")
                .withColumn("_evidence", F.lit(True)))
    c = F.col("carrier_in_force")
    blank = c.isNull() | (c == "")
    by_pattern = like_any(c, cfg.fleet_code_patterns) | c.isin(list(cfg.fleet_carriers))
    by_resource = c.isin(list(cfg.shared_carriers)) & F.coalesce(F.col("_evidence"), F.lit(False))
    external = ~blank & ~like_any(c, cfg.fleet_code_patterns) & ~c.isin(list(cfg.award_fleet_ids))
    return (w.join(evidence, ["order_id", "window_start"], "left")
            .select("order_id", "window_start", "window_end", "carrier_in_force",
                    flag(blank).alias("is_blank_carrier"),
                    flag(~blank & by_pattern).alias("is_internal_fleet_by_pattern"),
                    flag(~blank & by_resource).alias("is_internal_fleet_by_resource"),
                    flag(~blank & (by_pattern | by_resource)).alias("is_internal_fleet"),
                    flag(external).alias("is_valid_external_carrier")))


def last_carrier_status(timeline: DataFrame) -> DataFrame:
    """Latest window with a non-blank carrier per order."""
    rows = timeline.filter(F.col("is_blank_carrier") == 0)
    return top_per_key(rows, ["order_id"], ["window_start"],
                       ["carrier_in_force", "is_internal_fleet", "is_valid_external_carrier"])


def last_external_window(timeline: DataFrame) -> DataFrame:
    """Latest window held by a valid outside carrier per order (pieces are not merged)."""
    rows = timeline.filter(F.col("is_valid_external_carrier") == 1)
    best = top_per_key(rows, ["order_id"], ["window_start"], ["window_end", "carrier_in_force"])
    return best.select("order_id", "window_start", "window_end",
                       F.col("carrier_in_force").alias("external_carrier_id"))


def fleet_handbacks(timeline: DataFrame, status: DataFrame) -> DataFrame:
    """Orders the fleet held at some point but that ended with an outside carrier."""
    ended_outside = status.filter(F.col("is_valid_external_carrier") == 1).select(
        "order_id", F.col("window_start").alias("handback_timestamp"),
        F.col("carrier_in_force").alias("final_carrier_id"))
    fleet_windows = timeline.filter(F.col("is_internal_fleet") == 1).select(
        "order_id", "window_start", "carrier_in_force")
    earlier = (fleet_windows.join(ended_outside, "order_id")
               .filter(F.col("window_start") < F.col("handback_timestamp")))
    best = top_per_key(earlier, ["order_id"], ["window_start"],
                       ["carrier_in_force", "final_carrier_id", "handback_timestamp"])
    return best.select("order_id", F.col("window_start").alias("fleet_window_start"),
                       F.col("carrier_in_force").alias("fleet_carrier_id"), "final_carrier_id",
                       "handback_timestamp")


class History:
    """The audit-log stages of one run, built once and shared by later steps."""

    def __init__(self, tables: Tables, cfg: Settings):
        self.cfg = cfg
        # The audit changes of fleet orders feed every later branch: store them once.
        self.changes = cut_lineage(audit_changes(tables, cfg))
        self.resources = fleet_resource_events(self.changes, cfg)
        self.carriers = carrier_change_events(self.changes)
        self.standalone = standalone_resource_events(self.resources, self.carriers, cfg)
        self.timeline = cut_lineage(carrier_timeline(self.carriers, self.standalone, self.resources, cfg))
        self.status = last_carrier_status(self.timeline)
        self.last_external = last_external_window(self.timeline)
