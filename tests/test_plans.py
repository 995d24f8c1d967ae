"""Physical plans of the main pipelines stay JVM-side and pair-free, with filters in the scan."""

import pytest

from fleetledger.config import DEFAULT
from fleetledger.operators import balance, earlier_cost, rates
from fleetledger.sources.tables import Tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, str(data_dir / "sf0.001"))


def test_rate_plans(tables):
    lines, classes = rates.rate_inputs(tables, DEFAULT)
    for df in (rates.lane_benchmark_rates(lines, classes), rates.route_month_rates(lines, classes, tables.routes)):
        plan = _plan(df)
        assert not any(op in plan for op in FORBIDDEN)
        assert "In(market_org" in plan and "EqualTo(delivery_mode,FTL)" in plan


def test_earlier_cost_and_balance_plans(tables):
    e = earlier_cost.EarlierCost(tables, DEFAULT)
    b = balance.Balance(tables, DEFAULT, earlier=e.result)
    for df in (e.result, b.balance, b.enriched()):
        plan = _plan(df)
        assert not any(op in plan for op in FORBIDDEN)


def test_timeline_never_windows_a_whole_order(tables):
    """Timeline windows run inside (order, time bucket) or over per-bucket summary rows, never over an order's rows."""
    from fleetledger.operators import timeline as tl

    changes = tl.audit_changes(tables, DEFAULT)
    res, car = tl.fleet_resource_events(changes, DEFAULT), tl.carrier_change_events(changes)
    plan = _plan(tl.carrier_timeline(car, tl.standalone_resource_events(res, car, DEFAULT), res, DEFAULT))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_bucket" in line for line in windows)
