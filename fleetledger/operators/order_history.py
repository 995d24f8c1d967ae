"""Dated versions of every order, rebuilt from the field-level audit log.

The audit log says what changed; disputes and point-in-time reports need what
held.  Each order gets one row per period in which its carrier, amount,
currency and truck stay the same.  Histories are scanned in time slots, so an
order that holds a large share of the log spreads over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.config import Settings
from fleetledger.functions.dates import audit_timestamp
from fleetledger.operators.temporal import carry_forward, ordered_scan
from fleetledger.operators.timeline import AMOUNT_FIELD, CARRIER_FIELD, ORDER_CLASS, RESOURCE_FIELD
from fleetledger.sources.storage import cut_lineage

HISTORY_COLUMNS = ["object_id", "valid_from", "valid_to", "carrier_id", "net_amount", "net_currency", "resource_id"]


def field_settings(header: DataFrame, position: DataFrame) -> DataFrame:
    """What was set at each moment of an order: (object_id, valid_from, carrier, amount, truck).

    Each setting is a struct, so that a cleared value ('') differs from no
    change (NULL).  Of several changes of a field at one moment, the highest
    change number wins, then the highest value, then the highest currency.
    """
    headers = header.where(F.col("object_class") == ORDER_CLASS).select(
        "change_number", "object_id", audit_timestamp(F.col("change_date"), F.col("change_time")).alias("valid_from"))
    fields = {"carrier": CARRIER_FIELD, "amount": AMOUNT_FIELD, "truck": RESOURCE_FIELD}
    changes = position.where(F.col("field_name").isin(*fields.values()) & F.col("new_value").isNotNull()).select(
        "change_number", "field_name", "new_value", "old_currency")

    def latest(field: str) -> Column:
        setting = F.struct("change_number", "new_value", "old_currency")
        return F.max(F.when(F.col("field_name") == field, setting))

    return changes.join(headers, "change_number").groupBy("object_id", "valid_from").agg(
        *[latest(field).alias(name) for name, field in fields.items()])


def order_state_history(header: DataFrame, position: DataFrame, cfg: Settings) -> DataFrame:
    """One row per order and period [valid_from, valid_to) of equal carrier, amount, currency and truck.

    ``valid_to`` is NULL for the last period.  Periods leave no gaps and
    neighbours differ; repeated log rows change nothing.
    """
    settings = field_settings(header, position).select(
        "object_id", "valid_from", F.col("carrier.new_value").alias("carrier_id"),
        F.when(F.col("amount").isNotNull(), F.struct("amount.new_value", "amount.old_currency")).alias("net"),
        F.col("truck.new_value").alias("resource_id"))
    versions = cut_lineage(carry_forward(settings, "object_id", "valid_from", ["carrier_id", "net", "resource_id"],
                                         cfg.history_bucket_seconds))
    return ordered_scan(versions, "object_id", "valid_from", None, cfg.history_bucket_seconds, next_col="valid_to").select(
        "object_id", "valid_from", "valid_to", "carrier_id", F.col("net.new_value").alias("net_amount"),
        F.col("net.old_currency").alias("net_currency"), "resource_id")


def orders_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The version of every order that held at ``moment``; orders without an earlier change are absent."""
    when = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= when) & (F.col("valid_to").isNull() | (F.col("valid_to") > when)))


ORDER_STATE_HISTORY_SQL = """
WITH changes AS (
  SELECT h.object_id, h.change_date + CAST(h.change_time AS TIME) AS moment, p.field_name, p.change_number, p.new_value, p.old_currency
  FROM change_position p JOIN (SELECT DISTINCT * FROM change_header) h USING (change_number)
  WHERE h.object_class = 'TRANSPORT_ORDER' AND p.new_value IS NOT NULL
    AND p.field_name IN ('CARRIER_ID', 'NET_AMOUNT', 'RESOURCE_ID')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY object_id, moment, field_name
    ORDER BY change_number DESC, new_value DESC, old_currency DESC NULLS LAST) AS place FROM changes
), moments AS (
  SELECT object_id, moment,
    max(new_value) FILTER (field_name = 'CARRIER_ID') AS carrier, max(new_value) FILTER (field_name = 'RESOURCE_ID') AS truck,
    max({'v': new_value, 'c': old_currency}) FILTER (field_name = 'NET_AMOUNT') AS amount
  FROM ranked WHERE place = 1 GROUP BY ALL
), states AS (
  SELECT object_id, moment, last_value(carrier IGNORE NULLS) OVER w AS carrier_id, last_value(amount IGNORE NULLS) OVER w AS amount,
    last_value(truck IGNORE NULLS) OVER w AS resource_id
  FROM moments WINDOW w AS (PARTITION BY object_id ORDER BY moment)
), flat AS (SELECT object_id, moment, carrier_id, amount.v AS net_amount, amount.c AS net_currency, resource_id FROM states),
changed AS (
  SELECT *, row_number() OVER w = 1 OR carrier_id IS DISTINCT FROM lag(carrier_id) OVER w
    OR net_amount IS DISTINCT FROM lag(net_amount) OVER w OR net_currency IS DISTINCT FROM lag(net_currency) OVER w
    OR resource_id IS DISTINCT FROM lag(resource_id) OVER w AS new
  FROM flat WINDOW w AS (PARTITION BY object_id ORDER BY moment)
)
SELECT object_id, moment AS valid_from, lead(moment) OVER (PARTITION BY object_id ORDER BY moment) AS valid_to,
  carrier_id, net_amount, net_currency, resource_id
FROM changed WHERE new
"""
