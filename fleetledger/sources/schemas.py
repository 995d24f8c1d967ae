"""Explicit schemas of the operational and master tables.

Jobs never infer a schema: every table is read with the types below, so a
changed upstream extract fails validation instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()
_RAW = T.DecimalType(24, 10)
_EUR = T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "transport_orders": _schema(
        ("order_key", _L), ("order_id", _S), ("order_node_key", _L),
        ("market_org", _S), ("document_category", _S), ("document_type", _S),
        ("lifecycle_status", _S), ("created_timestamp", _TS), ("created_date", _D),
        ("ship_date", _D), ("source_location_id", _S), ("source_location_name", _S),
        ("destination_location_id", _S), ("destination_location_name", _S),
        ("unloading_stop_count", _I), ("total_distance_km", _I),
        ("transport_mode", _S), ("carrier_code", _S), ("tender_type", _S),
        ("service_request", _S), ("df_cost_corrected", _EUR),
    ),
    "transport_order_change_log": _schema(
        ("parent_key", _L), ("change_description", _S), ("change_date", _D),
        ("change_time", _S),
    ),
    "freight_order_charges": _schema(
        ("freight_order_number", _S), ("created_timestamp", _TS),
        ("transportation_mode", _S), ("delivery_mode", _S),
        ("transport_mode_detail", _S), ("document_currency", _S),
        ("carrier_id", _S), ("charge_amount", _RAW),
    ),
    "tendering_process": _schema(
        ("tendering_key", _L), ("order_key", _L), ("tender_sequence_number", _I),
        ("created_timestamp", _TS),
    ),
    "tendering_steps": _schema(
        ("step_key", _L), ("tendering_key", _L), ("step_number", _I),
    ),
    "tendering_requests": _schema(
        ("request_key", _L), ("step_key", _L), ("order_key", _L),
        ("carrier_internal_id", _S), ("sent_timestamp", _TS),
    ),
    "tendering_responses": _schema(
        ("request_key", _L), ("carrier_key", _L), ("award_status", _S),
        ("response_timestamp", _TS), ("bid_eur", _EUR), ("is_valid", _B),
    ),
    "carrier_master": _schema(
        ("carrier_key", _L), ("carrier_id", _S), ("carrier_name", _S),
        ("carrier_type", _S),
    ),
    "change_header": _schema(
        ("change_number", _L), ("object_class", _S), ("object_id", _L),
        ("change_date", _D), ("change_time", _S),
    ),
    "change_position": _schema(
        ("change_number", _L), ("object_class", _S), ("object_id", _L),
        ("field_name", _S), ("old_value", _S), ("new_value", _S),
        ("old_currency", _S),
    ),
    "contract_rates": _schema(
        ("route_key", _I), ("carrier_id", _S), ("carrier_rank", _I), ("rate_eur", _EUR),
    ),
    "routes": _schema(
        ("route_key", _I), ("lane_key", _S), ("source_location_id", _S),
        ("destination_location_id", _S), ("source_country", _S),
        ("destination_country", _S), ("source_city", _S), ("destination_city", _S),
        ("lane_country", _S), ("standard_distance_km", _I), ("operating_region", _S),
        ("lane_city", _S),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)
