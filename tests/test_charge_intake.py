"""Streamed charge lines: any order of arrival, repeats and a stop in the middle give the same table.

All orders and charges are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from builders import BASE, frame, order_row
from fleetledger.config import DEFAULT
from fleetledger.streaming.charge_intake import Intake, charge_intake


def line(order, amount, currency="EUR", days=0, mode=None):
    return dict(freight_order_number=order, created_timestamp=BASE + dt.timedelta(days=days), transportation_mode=mode,
                delivery_mode="FTL", transport_mode_detail=None, document_currency=currency, carrier_id="CR1",
                charge_amount=None if amount is None else Decimal(amount))


A, B, LATE = (order_row(i)["order_id"] for i in (1, 2, 3))
#: Each line with its final status and euros.
LINES = [(line(A, "0.1"), "accepted", 1000), (line(A, "0.1", days=40), "accepted", 1000), (line(B, "-0.1", "PLN"), "accepted", -220),
         (line(LATE, "0", "GBP"), "accepted", 0), (line(LATE, None), "no amount", None), (line(B, None, None), "no amount", None),
         (line(A, "1", "eur"), "unknown currency", None), (line(A, "1", None), "unknown currency", None),
         (line(B, "1", "", mode="ROAD"), "unknown currency", None), (line("FO?", "1"), "unknown order", None),
         (line("FO?", None, "x"), "unknown order", None)]
ORDERS = [[order_row(1), order_row(9, order_id=order_row(1)["order_id"])], [order_row(2), order_row(7, order_id=None)], [order_row(3)]]


def arrivals():
    """Parts of both tables; lines repeat within and across parts."""
    lines = [row for row, *_ in LINES]
    return {"freight_order_charges": [lines[:6] + lines[:2], lines[4:], lines[::3]], "transport_orders": ORDERS}


def arrive(spark, folder, table, part):
    frame(spark, table, arrivals()[table][part]).coalesce(1).write.mode("append").parquet(str(folder / table))


def run(spark, folder):
    return charge_intake(spark, str(folder / "freight_order_charges"), str(folder / "transport_orders"), str(folder / "landed"),
                         DEFAULT, files_per_batch=1)


def check(found):
    def key(values):
        return tuple(map(str, values))
    wanted = [(*row.values(), status, euros) for row, status, euros in LINES]
    assert sorted(key(r[:7]) + (r.charge_amount, r.status, r.amount_eur) for r in found.collect()) == sorted(
        key(w[:7]) + w[7:] for w in wanted)


@pytest.fixture
def folder(spark, tmp_path):
    for name in arrivals():
        frame(spark, name, []).write.parquet(str(tmp_path / name))
    return tmp_path


@pytest.mark.parametrize("steps", [
    ["o0 o1 o2 c0 c1 c2"], ["c0 c1 c2", "o2 o1 o0"], ["c2 o1", "c0", "o0 c1", "o2 o0 c0"]])
def test_any_order_of_arrival(spark, folder, steps):
    for step in steps:
        for name in step.split():
            arrive(spark, folder, {"o": "transport_orders", "c": "freight_order_charges"}[name[0]], int(name[1]))
        found = run(spark, folder)
    check(found)
    statuses = {r.status for r in Intake(spark, str(folder / "landed"), DEFAULT).quarantine().collect()}
    assert statuses == {"no amount", "unknown currency", "unknown order"}


def test_a_stopped_batch_is_repeated(spark, folder, monkeypatch):
    for part in range(3):
        arrive(spark, folder, "freight_order_charges", part)
        arrive(spark, folder, "transport_orders", part)
    whole, calls = Intake.take_in, []

    def stop_in_second(self, rows, batch):
        whole(self, rows, batch)
        calls.append(batch)
        if len(calls) == 2:
            raise OSError("stopped")

    monkeypatch.setattr(Intake, "take_in", stop_in_second)
    with pytest.raises(Exception, match="stopped"):
        run(spark, folder)
    monkeypatch.setattr(Intake, "take_in", whole)
    check(run(spark, folder))
    check(run(spark, folder))
