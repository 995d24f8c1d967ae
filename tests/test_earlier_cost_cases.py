"""Hand cases for the carrier history and the earlier assigned cost.

Each case is one fleet order whose audit events are (seconds, kind, ...);
raw amounts are × 10,000, so '0.10' is 1000 euros.
"""

import datetime as dt
from decimal import Decimal

import pytest

from builders import BASE, audit_rows, carrier_master_rows, order_row, tables
from fleetledger.config import DEFAULT
from fleetledger.operators.earlier_cost import EarlierCost

CASES = {
    "latest amount wins": ([(0, "C", "EXT_A"), (100, "N", "0", "0.10"), (200, "N", "0.10", "0.12"),
                            (1000, "C", "DF1")], (1200, "CR100001", 200)),
    "start inclusive, end exclusive": ([(0, "C", "EXT_A"), (0, "N", "0", "0.11"), (1000, "C", "DF1"),
                                        (1000, "N", "0.11", "0.30")], (1100, "CR100001", 0)),
    "fallback to the earliest old value": ([(0, "C", "EXT_A"), (1000, "C", "DF1"), (1100, "N", "0.09", "0.20"),
                                            (1200, "N", "0.20", "0.25")], (900, "CR100001", 1100)),
    "floor after the choice": ([(0, "C", "EXT_A"), (100, "N", "0.50", "0.005"), (1000, "C", "DF1")], None),
    "floor inclusive, fleet by pattern": ([(0, "C", "EXT_A"), (100, "N", "0", "0.01"), (1000, "C", "INTERNAL_01")],
                                          (100, "CR100001", 100)),
    "currency conversion": ([(0, "C", "EXT_A"), (100, "N", "0", "0.50", "PLN"), (1000, "C", "DF1")],
                            (1100, "CR100001", 100)),
    "unknown currency as euros": ([(0, "C", "EXT_A"), (100, "N", "0", "0.10", "USD"), (1000, "C", "DF1")],
                                  (1000, "CR100001", 100)),
    "bad values dropped": ([(0, "C", "EXT_A"), (100, "N", "0", "0.10"), (200, "N", "0.10", "0.20-"),
                            (300, "N", None, "0.40"), (400, "N", "0.10", "abc"), (1000, "C", "DF1")],
                           (1000, "CR100001", 100)),
    "shared carrier confirmed": ([(0, "C", "EXT_A"), (100, "N", "0", "0.10"), (1000, "C", "DF4"), (1030, "R")],
                                 (1000, "CR100001", 100)),
    "shared carrier unconfirmed": ([(0, "C", "EXT_A"), (100, "N", "0", "0.10"), (1000, "C", "DF4")], None),
    "late resource opens a fleet window": ([(0, "C", "EXT_A"), (100, "N", "0", "0.10"), (1000, "C", "DF4"),
                                            (2000, "R")], (1000, "CR100001", 100)),
    "resource 60 s away does not split": ([(0, "C", "EXT_A"), (100, "N", "0.08", "0.10"), (940, "R"),
                                           (1000, "C", "DF1")], (1000, "CR100001", 100)),
    "resource 61 s away splits": ([(0, "C", "EXT_A"), (100, "N", "0.08", "0.10"), (939, "R"), (1000, "C", "DF1")],
                                  (800, "CR100001", 100)),
    "evidence at 300 s": ([(0, "C", "EXT_A"), (700, "R"), (800, "N", "0", "0.10"), (1000, "C", "DF4")],
                          (1000, "CR100001", 800)),
    "no evidence at 301 s": ([(0, "C", "EXT_A"), (699, "R"), (800, "N", "0", "0.10"), (1000, "C", "DF4")], None),
    "trailing blank ignored": ([(0, "C", "EXT_A"), (100, "N", "0", "0.10"), (1000, "C", "DF1"), (2000, "C", "")],
                               (1000, "CR100001", 100)),
    "handed back": ([(0, "C", "EXT_A"), (100, "N", "0", "0.10"), (1000, "C", "DF1"), (2000, "C", "EXT_B")], None),
    "last external carrier": ([(0, "C", "EXT_A"), (100, "N", "0", "0.10"), (500, "C", "EXT_B"),
                               (600, "N", "0.10", "0.15"), (1000, "C", "DF1")], (1500, "CR100002", 600)),
    "never external": ([(0, "C", "DF1"), (100, "N", "0.08", "0.10")], None),
    "first window without carrier": ([(0, "R"), (500, "C", "EXT_A"), (600, "N", "0", "0.10", "GBP"),
                                      (1000, "C", "DF1")], (1150, "CR100001", 600)),
}


@pytest.fixture(scope="module")
def results(spark):
    orders, headers, positions, keys = [], [], [], {}
    for i, (name, (events, _)) in enumerate(sorted(CASES.items())):
        key = 5000 + i
        keys[name] = f"FO{key:016d}"
        orders.append(order_row(key))
        h, p = audit_rows(key, events)
        headers += h
        positions += p
    t = tables(spark, transport_orders=orders, change_header=headers, change_position=positions,
               carrier_master=carrier_master_rows())
    rows = {r.order_id: r for r in EarlierCost(t, DEFAULT).result.collect()}
    return {name: rows.get(oid) for name, oid in keys.items()}


@pytest.mark.parametrize("name", sorted(CASES))
def test_case(results, name):
    expected = CASES[name][1]
    row = results[name]
    if expected is None:
        assert row is None
    else:
        cost, carrier, seconds = expected
        assert row is not None
        assert row.earlier_assigned_cost == Decimal(cost)
        assert row.earlier_assigned_carrier_id == carrier
        assert row.change_timestamp == BASE + dt.timedelta(seconds=seconds)


# Tender rounds as (sequence, carrier, status); a carrier of None is a key missing from carrier_master.
TENDER_CASES = {
    "gap of one is kept": ([(1, "EXT_A", "AWARDED"), (2, "DF1", "AWARDED")], False, False),
    "gap of two is excluded": ([(1, "EXT_A", "AWARDED"), (2, "EXT_B", "REJECTED"), (3, "DF1", "AWARDED")], False,
                               True),
    "direct request exempts": ([(1, "EXT_A", "AWARDED"), (3, "DF1", "AWARDED")], True, False),
    "fleet before external": ([(1, "DF1", "AWARDED"), (3, "EXT_A", "AWARDED")], False, False),
    "no tenders": ([], False, False),
    "internal id counts as external": ([(1, "EXT_A", "AWARDED"), (2, "INTERNAL_01", "AWARDED"),
                                        (3, "DF1", "AWARDED")], False, False),
    "unknown carrier is neither": ([(1, "EXT_A", "AWARDED"), (2, None, "AWARDED"), (3, "DF4", "AWARDED")], False,
                                   True),
}


def test_tender_gap_cases(spark):
    from fleetledger.operators.tenders import exclusions_from_tables

    orders, proc, steps, reqs, resps, expected = [], [], [], [], [], {}
    for i, (name, (rounds, direct, excluded)) in enumerate(sorted(TENDER_CASES.items())):
        key = 7000 + i
        orders.append(order_row(key))
        expected[f"FO{key:016d}"] = excluded
        for seq, carrier, status in rounds:
            tk = key * 100 + seq
            proc.append(dict(tendering_key=tk, order_key=key, tender_sequence_number=seq, created_timestamp=BASE))
            steps.append(dict(step_key=tk, tendering_key=tk, step_number=1))
            reqs.append(dict(request_key=tk, step_key=tk, order_key=key, carrier_internal_id="CR", sent_timestamp=BASE))
            resps.append(dict(request_key=tk, carrier_key=CARRIER_KEYS.get(carrier, 999), award_status=status,
                              response_timestamp=BASE, bid_eur=None, is_valid=None))
        if direct:
            reqs.append(dict(request_key=key * 100 + 99, step_key=key * 100 + 1, order_key=key,
                             carrier_internal_id="INTERNAL_FLEET_01", sent_timestamp=BASE))
    t = tables(spark, transport_orders=orders, tendering_process=proc, tendering_steps=steps,
               tendering_requests=reqs, tendering_responses=resps, carrier_master=carrier_master_rows())
    got = {r.order_id for r in exclusions_from_tables(t, DEFAULT).collect()}
    assert got == {oid for oid, ex in expected.items() if ex}


CARRIER_KEYS = {"EXT_A": 1, "EXT_B": 2, "DF1": 3, "DF4": 4, "INTERNAL_01": 5}
