"""Dated order versions: hand cases, laws on the samples, and equality with reference SQL.  All hand-made rows are invented."""

import datetime as dt

import pytest

from builders import BASE, frame
from compare import diff_rows, duckdb_over
from fleetledger import jobs
from fleetledger.config import DEFAULT
from fleetledger.operators.order_history import ORDER_STATE_HISTORY_SQL, order_state_history, orders_at


def change(number, seconds, field, new, currency=None, order=1, kind="TRANSPORT_ORDER"):
    at = BASE + dt.timedelta(seconds=seconds)
    return (dict(change_number=number, object_class=kind, object_id=order, change_date=at.date(),
                 change_time=at.strftime("%H:%M:%S")),
            dict(change_number=number, object_class=kind, object_id=order, field_name=field, old_value="x", new_value=new,
                 old_currency=currency))


def history(spark, changes):
    headers, positions = zip(*changes)
    return order_state_history(frame(spark, "change_header", headers), frame(spark, "change_position", positions), DEFAULT)


def test_fields_carry_forward_and_equal_neighbours_merge(spark):
    day = 86400
    found = history(spark, [
        change(1, 0, "CARRIER_ID", "A"), change(1, 0, "CARRIER_ID", "A"),
        change(2, day, "NET_AMOUNT", "5-", "EUR"),
        change(3, 2 * day, "CARRIER_ID", "A"),            # sets what already holds
        change(4, 3 * day, "NET_AMOUNT", "5-", None),     # same amount, other currency
        change(6, 4 * day, "CARRIER_ID", ""), change(5, 4 * day, "CARRIER_ID", "Z"),  # the higher number wins
        change(7, 4 * day + 1, "RESOURCE_ID", "T1"),
        change(8, 5 * day, "REMARK", "no"), change(9, 5 * day, "CARRIER_ID", None),
        change(10, 0, "CARRIER_ID", "B", kind="OTHER", order=2)])
    at = [BASE + dt.timedelta(seconds=s) for s in (0, day, 3 * day, 4 * day, 4 * day + 1)]
    wanted = [(1, at[0], at[1], "A", None, None, None), (1, at[1], at[2], "A", "5-", "EUR", None),
              (1, at[2], at[3], "A", "5-", None, None), (1, at[3], at[4], "", "5-", None, None),
              (1, at[4], None, "", "5-", None, "T1")]
    assert sorted(map(tuple, found.collect())) == wanted
    assert [tuple(r) for r in orders_at(found, at[2]).collect()] == [wanted[2]]
    assert orders_at(found, BASE - dt.timedelta(seconds=1)).count() == 0


def test_one_very_long_order_has_no_gaps(spark):
    changes = [change(i, i * 1800, "CARRIER_ID", f"C{i // 3 % 2}") for i in range(600)]
    rows = sorted(history(spark, changes + changes[::7]).collect())
    assert len(rows) == 200 and rows[-1].valid_to is None
    assert all(a.valid_to == b.valid_from and a.carrier_id != b.carrier_id for a, b in zip(rows, rows[1:]))


def test_malformed_time_fails(spark):
    (header, position) = change(1, 0, "CARRIER_ID", "A")
    with pytest.raises(Exception, match="8 o'clock"):
        history(spark, [(header | {"change_time": "8 o'clock"}, position)]).collect()


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_history_equals_reference_sql(spark, data_dir, sample):
    location = str(data_dir / sample)
    assert diff_rows(jobs.order_state_history(spark, location), duckdb_over(location), ORDER_STATE_HISTORY_SQL) == []
