"""Hand cases for the benchmark rule and the market rates (made-up orders and prices)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from builders import BASE, order_row, tables
from fleetledger.config import DEFAULT
from fleetledger.operators import balance, rates



def D(v):
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))

# tender, earlier, bid, avg spot, avg non-spot, rank 1, fleet cost -> source key, balance
RULES = {
    "earlier wins": ("Spot", 1200, 900, 1100, 800, 700, 1000, 1, 200),
    "lowest bid for spot": ("Spot", None, 900, 1100, 800, 700, 1000, 2, -100),
    "spot rate, case ignored": ("SPOT", None, None, 1100, 800, 700, 1000, 3, 100),
    "spot never uses contract rates": ("Spot", None, None, None, 800, 700, 1000, 6, None),
    "non-spot rate": ("Contract", None, 900, 1100, 800, 700, 1000, 4, -200),
    "rank 1 carrier": ("Contract", None, 900, 1100, None, 700, 1000, 5, -300),
    "blank tender is not spot": (None, None, 900, 1100, 800, 700, 1000, 4, -200),
    "zero bid is a value": ("Spot", None, 0, 1100, None, None, 1000, 2, -1000),
    "missing fleet cost counts 0": ("Contract", 1200, None, None, None, None, None, 1, 1200),
}


def test_rule_cases(spark):
    fact_schema = T.StructType([
        T.StructField("order_id", T.StringType()), T.StructField("ship_date", T.DateType()),
        T.StructField("year_month", T.StringType()), T.StructField("route_key", T.IntegerType()),
        T.StructField("tender_type", T.StringType()), T.StructField("service_request", T.StringType()),
        T.StructField("df_cost_corrected", T.DecimalType(18, 2)),
        T.StructField("earlier_assigned_cost", T.DecimalType(18, 2)),
        T.StructField("earlier_assigned_carrier_id", T.StringType()),
        T.StructField("lowest_spot_bid", T.DecimalType(18, 2)), T.StructField("lowest_bid_carrier_id", T.StringType()),
        T.StructField("rank_1_carrier_cost", T.DecimalType(18, 2)), T.StructField("rank_1_carrier_id", T.StringType())])
    rate_schema = T.StructType([
        T.StructField("route_key", T.IntegerType()), T.StructField("year_month", T.StringType()),
        T.StructField("avg_spot_rate_cost", T.DecimalType(18, 2)),
        T.StructField("avg_non_spot_rate_cost", T.DecimalType(18, 2))])
    facts, rows = [], []
    for i, (name, (tt, e, b, s, n, r1, fleet, _, _)) in enumerate(sorted(RULES.items())):
        facts.append((name, dt.date(2024, 3, 5), "2024-03", i, tt, "STD", D(fleet), D(e), "CR-E", D(b), "CR-B",
                      D(r1), "CR-R"))
        rows.append((i, "2024-03", D(s), D(n)))
    out = balance.order_cost_balance(spark.createDataFrame(facts, fact_schema),
                                     spark.createDataFrame(rows, rate_schema))
    got = {r.order_id: r for r in out.collect()}
    for name, (*_, key, bal) in RULES.items():
        assert got[name].cost_balance_source_key == key, name
        assert got[name].cost_balance == D(bal), name
        carrier = {1: "CR-E", 2: "CR-B", 5: "CR-R"}.get(key)
        assert got[name].alternative_carrier_id == carrier, name
    over = {r.order_id: r.overspend for r in balance.order_overspend_balance(out).collect()}
    for name, r in got.items():
        assert over[name] == (None if r.cost_balance is None else -r.cost_balance)


def _line(order, amount, currency="EUR", ts=BASE, mode="FTL"):
    return dict(freight_order_number=order, created_timestamp=ts, transportation_mode="ROAD", delivery_mode=mode,
                transport_mode_detail="TRUCK", document_currency=currency, carrier_id="CR9",
                charge_amount=None if amount is None else Decimal(amount))


def _log(node, *types):
    return [dict(parent_key=node, change_description=f"TENDERING TYPE : {t}", change_date=dt.date(2024, 2, 1),
                 change_time=f"1{i}:00:00") for i, t in enumerate(types)]


def _lanes(spark, orders, charges, logs):
    t = tables(spark, transport_orders=orders, freight_order_charges=charges, transport_order_change_log=logs)
    lines, classes = rates.rate_inputs(t, DEFAULT)
    return rates.lane_benchmark_rates(lines, classes).collect()


def _outside(key, **over):
    return order_row(key, **{"transport_mode": "ROAD", "carrier_code": "CR9", **over})


@pytest.mark.parametrize("amounts,expected", [
    ([("1", "0.10"), ("1", "0.20"), ("2", "0.60")], 3000.0),                       # mean over lines
    ([("1", "0.10"), ("1", "0.10"), ("2", "0.40")], 2500.0),                       # exact repeats collapse
])
def test_lane_average(spark, amounts, expected):
    orders = [_outside(1), _outside(2)]
    charges = [_line(f"FO{int(o):016d}", a) for o, a in amounts]
    logs = _log(1 + 10**9, "SPOT_BID") + _log(2 + 10**9, "SPOT_BID")
    rows = _lanes(spark, orders, charges, logs)
    assert len(rows) == 1 and rows[0].avg_spot_rate_cost == pytest.approx(expected)
    assert rows[0].spot_order_count == 2 and rows[0].avg_non_spot_rate_cost is None


def test_near_copies_stay_and_currencies_convert(spark):
    orders = [_outside(k) for k in (1, 2, 3, 4, 5)]
    charges = [_line(f"FO{1:016d}", "0.10"), _line(f"FO{1:016d}", "0.10", ts=BASE + dt.timedelta(seconds=5)),
               _line(f"FO{2:016d}", "0.10", "PLN"), _line(f"FO{3:016d}", "0.10", "CHF"),
               _line(f"FO{4:016d}", "0.10", "GBP"), _line(f"FO{5:016d}", "0.50", "USD")]
    logs = sum((_log(k + 10**9, "SPOT_BID") for k in (1, 2, 3, 4, 5)), [])
    row, = _lanes(spark, orders, charges, logs)
    assert row.avg_spot_rate_cost == pytest.approx((1000 + 1000 + 220 + 950 + 1150) / 5)
    assert row.spot_order_count == 5


def test_latest_line_decides_and_unknown_type_drops(spark):
    orders = [_outside(1), _outside(2)]
    charges = [_line(f"FO{1:016d}", "0.10"), _line(f"FO{2:016d}", "0.20")]
    logs = _log(1 + 10**9, "SPOT_BID", "CONTRACT_BACKUP") + _log(2 + 10**9, "SPOT_BID", "MANUAL")
    row, = _lanes(spark, orders, charges, logs)
    assert row.avg_spot_rate_cost is None and row.non_spot_order_list == f"FO{1:016d}"


def test_null_key_groups_split_and_text_order(spark):
    orders = [_outside(9, unloading_stop_count=None), _outside(10, unloading_stop_count=None),
              _outside(11), _outside(12)]
    charges = [_line(f"FO{k:016d}", "0.10") for k in (9, 10, 11, 12)]
    logs = (_log(9 + 10**9, "SPOT_BID") + _log(10 + 10**9, "CONTRACT_PRIMARY")
            + _log(11 + 10**9, "SPOT_BID") + _log(12 + 10**9, "SPOT_BID"))
    rows = _lanes(spark, orders, charges, logs)
    null_rows = [r for r in rows if r.unloading_stop_count is None]
    assert len(null_rows) == 2 and all(r.lane_month_stops_key is None for r in null_rows)
    full, = [r for r in rows if r.unloading_stop_count is not None]
    assert full.spot_order_list == f"FO{11:016d}, FO{12:016d}"


def test_out_of_population_orders_are_left_out(spark):
    orders = [_outside(1, ship_date=dt.date(2026, 7, 1)), order_row(2, transport_mode="DFX1", carrier_code="CR9"),
              _outside(3, transport_mode=None), _outside(4)]
    charges = [_line(f"FO{k:016d}", "0.10") for k in (1, 2, 3)] + [_line(f"FO{4:016d}", "0.10", mode="LTL")]
    logs = sum((_log(k + 10**9, "SPOT_BID") for k in (1, 2, 3, 4)), [])
    assert _lanes(spark, orders, charges, logs) == []
