"""Data-quality reports over the raw extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.config import Settings
from fleetledger.functions.money import known_currency
from fleetledger.sources.tables import Tables

CHARGE_COLUMNS = ["freight_order_number", "created_timestamp", "transportation_mode", "delivery_mode",
                  "transport_mode_detail", "document_currency", "carrier_id", "charge_amount"]
#: Audit positions that one task counts.
ROWS_PER_TASK = 250_000


def charge_line_quality(charges: DataFrame, orders: DataFrame, cfg: Settings) -> DataFrame:
    """Per order number: exact and near repeats, unpriced and unknown-currency lines.

    Built bottom-up from two partial aggregations (distinct rows, then
    distinct rows without the timestamp), each keyed by order number, so
    no list of lines is materialised per order.
    """
    rows = charges.select(*CHARGE_COLUMNS)
    per_row = rows.groupBy(*CHARGE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    no_ts = [c for c in CHARGE_COLUMNS if c != "created_timestamp"]
    per_near = per_row.groupBy(*no_ts).agg(F.count(F.lit(1)).alias("_variants"), F.sum("_copies").alias("_rows"))
    per_order = per_near.groupBy("freight_order_number").agg(
        F.sum("_rows").cast("bigint").alias("lines"),
        F.sum("_variants").cast("bigint").alias("distinct_lines"),
        F.count(F.lit(1)).cast("bigint").alias("_distinct_no_ts"),
        F.sum(F.when(F.col("charge_amount").isNull(), F.col("_rows")).otherwise(0)).cast("bigint")
        .alias("null_amount_lines"),
        F.sum(F.when(~known_currency(F.col("document_currency"), cfg), F.col("_rows")).otherwise(0)).cast("bigint")
        .alias("unknown_currency_lines"))
    known = orders.filter(F.col("order_id").isNotNull()).select(F.col("order_id").alias("_oid")).distinct() \
        .withColumn("_known", F.lit(True))
    return (per_order.join(known, per_order["freight_order_number"] == known["_oid"], "left")
            .select("freight_order_number", "lines", "distinct_lines",
                    (F.col("lines") - F.col("distinct_lines")).alias("exact_repeats"),
                    (F.col("distinct_lines") - F.col("_distinct_no_ts")).alias("near_repeats"),
                    "null_amount_lines", "unknown_currency_lines",
                    F.col("_known").isNull().alias("orphan")))


def audit_change_volume(header: DataFrame, position: DataFrame) -> DataFrame:
    """Audit volume per object class, field and month, with the hottest object.

    Counts are built from one pre-aggregation at (class, field, month,
    object, document) grain; the hottest object comes from a struct max over
    per-object counts, never from a per-group list.  Nearly every position is
    a group of its own there, so partitions grow in number, not in size.
    """
    h = header.select("change_number", "object_class", "object_id",
                      F.date_format("change_date", "yyyy-MM").alias("change_month"))
    p = position.select("change_number", "field_name")
    parts = 1 + position.count() // ROWS_PER_TASK
    j = p.repartition(parts, "change_number").join(h.repartition(parts, "change_number"), "change_number")
    keys = ["object_class", "field_name", "change_month"]
    per_doc = j.groupBy(*keys, "object_id", "change_number").agg(F.count(F.lit(1)).alias("_n"))
    per_obj = per_doc.repartition(parts, *keys, "object_id").groupBy(*keys, "object_id").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_docs"))
    # A change number belongs to one header object (repeated headers are copies),
    # so documents add up across objects.
    objs = per_obj.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("positions"),
        F.sum("_docs").cast("bigint").alias("documents"),
        F.count(F.lit(1)).cast("bigint").alias("objects"),
        F.max(F.struct(F.col("_n"), (-F.col("object_id")).alias("_neg"), F.col("object_id"))).alias("_top"))
    return objs.select(
        *keys, "positions", "documents", "objects", F.col("_top.object_id").alias("top_object_id"),
        F.col("_top._n").cast("bigint").alias("top_object_positions"))


LINKS: tuple[tuple[str, str, str, str], ...] = (
    ("transport_order_change_log", "parent_key", "transport_orders", "order_node_key"),
    ("freight_order_charges", "freight_order_number", "transport_orders", "order_id"),
    ("tendering_process", "order_key", "transport_orders", "order_key"),
    ("tendering_steps", "tendering_key", "tendering_process", "tendering_key"),
    ("tendering_requests", "step_key", "tendering_steps", "step_key"),
    ("tendering_requests", "order_key", "transport_orders", "order_key"),
    ("tendering_responses", "request_key", "tendering_requests", "request_key"),
    ("tendering_responses", "carrier_key", "carrier_master", "carrier_key"),
    ("change_position", "change_number", "change_header", "change_number"),
    ("change_header", "object_id", "transport_orders", "order_key"),
)


def orphan_reference_check(tables: Tables) -> DataFrame:
    """Per parent-child link: child rows, NULL keys and keys that find no parent."""
    parts = []
    for child, ckey, parent, pkey in LINKS:
        c = getattr(tables, child)
        if child == "change_header":
            c = c.filter(F.col("object_class") == "TRANSPORT_ORDER")
        keys = c.groupBy(F.col(ckey).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        parents = getattr(tables, parent).select(F.col(pkey).alias("_p")).distinct()
        j = keys.join(parents, keys["_k"] == parents["_p"], "left")
        parts.append(j.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & F.col("_p").isNull(), F.col("_n"))), F.lit(0))
            .cast("bigint").alias("orphans"),
        ).select(F.lit(f"{child}.{ckey} -> {parent}.{pkey}").alias("link"), "*"))
    return reduce(DataFrame.unionByName, parts)
