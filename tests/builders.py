"""Small hand-made input tables for the unit tests.

All ids, carriers, amounts and times here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from fleetledger.sources.schemas import TABLE_SCHEMAS
from fleetledger.sources.tables import Tables

BASE = dt.datetime(2024, 3, 1, 8, 0, 0)
CARRIERS = {"EXT_A": 1, "EXT_B": 2, "DF1": 3, "DF4": 4, "INTERNAL_01": 5}
CARRIER_IDS = {"EXT_A": "CR100001", "EXT_B": "CR100002", "DF1": "DF_CARRIER_01", "DF4": "DF_CARRIER_04",
               "INTERNAL_01": "INTERNAL_01"}


def order_row(order_key: int, **over) -> dict:
    row = dict(order_key=order_key, order_id=f"FO{order_key:016d}", order_node_key=order_key + 10**9,
               market_org="MARKET_01", document_category="TRANSPORT_ORDER", document_type="STANDARD",
               lifecycle_status="ACTIVE", created_timestamp=BASE, created_date=BASE.date(),
               ship_date=dt.date(2024, 3, 5), source_location_id="L1", source_location_name="Alpha",
               destination_location_id="L2", destination_location_name="Beta", unloading_stop_count=1,
               total_distance_km=500, transport_mode="DF_TRUCK", carrier_code="X1", tender_type="Contract",
               service_request="STD", df_cost_corrected=Decimal("1000.00"))
    row.update(over)
    return row


def frame(spark: SparkSession, name: str, rows: list[dict]):
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """Tables object with every table present; unnamed tables are empty."""
    return Tables(spark, None, {name: frame(spark, name, rows.get(name, [])) for name in TABLE_SCHEMAS})


def carrier_master_rows() -> list[dict]:
    return [dict(carrier_key=k, carrier_id=CARRIER_IDS[n], carrier_name=n.title(),
                 carrier_type="Internal Fleet" if n.startswith(("DF", "INT")) else "External Carrier")
            for n, k in CARRIERS.items()]


def audit_rows(order_key: int, events: list[tuple]) -> tuple[list[dict], list[dict]]:
    """Header and position rows from (seconds, kind, ...) events.

    Kinds: ('C', carrier) sets the carrier (old value: the previous one, '' at
    first); ('N', old, new[, currency]) changes the net amount; ('R',) attaches
    a fleet truck.
    """
    headers, positions = [], []
    carrier = ""
    for i, ev in enumerate(events):
        seconds, kind = ev[0], ev[1]
        ts = BASE + dt.timedelta(seconds=seconds)
        number = order_key * 1000 + i
        headers.append(dict(change_number=number, object_class="TRANSPORT_ORDER", object_id=order_key,
                            change_date=ts.date(), change_time=ts.strftime("%H:%M:%S")))
        if kind == "C":
            new = CARRIER_IDS.get(ev[2], ev[2])
            positions.append(dict(change_number=number, object_class="TRANSPORT_ORDER", object_id=order_key,
                                  field_name="CARRIER_ID", old_value=carrier, new_value=new, old_currency=None))
            carrier = new
        elif kind == "N":
            currency = ev[4] if len(ev) > 4 else "EUR"
            positions.append(dict(change_number=number, object_class="TRANSPORT_ORDER", object_id=order_key,
                                  field_name="NET_AMOUNT", old_value=ev[2], new_value=ev[3], old_currency=currency))
        elif kind == "R":
            positions.append(dict(change_number=number, object_class="TRANSPORT_ORDER", object_id=order_key,
                                  field_name="RESOURCE_ID", old_value="", new_value="Internal_Fleet_Pattern_01/TRK7",
                                  old_currency=None))
    return headers, positions
