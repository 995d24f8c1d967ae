"""Route reports on small invented fact rows, with the expected rows worked out by hand."""

from decimal import Decimal as D

import pytest

from fleetledger.operators.reports import cost_deviations, route_extremes, route_profitability, tendering_inefficiency
from fleetledger.operators.tenders import rank1_carrier_cost

FACTS = ("order_id string, route_key string, lane_city string, operating_region string, year_month string, is_spot boolean, "
         "cost_balance_source_key int, df_cost_corrected decimal(18,2), alternative_cost decimal(18,2), "
         "cost_balance decimal(18,2), compared boolean")


@pytest.fixture(scope="module")
def facts(spark):
    def row(name, route, source, cost, other, spot=False):
        return (name, route, "A-B", "North", "2024-03", spot, source, D(cost), other and D(other),
                other and D(other) - D(cost), other is not None)

    return spark.createDataFrame([
        row("o1", "r1", 1, "100.00", "125.00", True), row("o2", "r1", 1, "130.00", "100.00"), row("o3", "r1", 7, "90.00", None),
        row("o4", "r2", 2, "75.00", "100.00"), row("o5", "r3", 2, "75.00", "100.00"), row("o6", "r4", 7, "10.00", None),
        row("o7", None, 1, "50.00", "500.00")], FACTS)


def test_route_profitability_and_extremes(facts):
    routes = route_profitability(facts)
    found = {r["route_key"]: r for r in routes.collect()}
    r1 = found["r1"]
    assert (r1["orders"], r1["compared_orders"], r1["total_balance"], r1["alternative_total"]) == (3, 2, D("-5.00"), D("225.00"))
    assert r1["mean_balance"] == -2.5 and r1["balance_share"] == pytest.approx(-5 / 225)
    assert (found["r4"]["total_balance"], found["r4"]["mean_balance"], found["r4"]["balance_share"]) == (0, None, None)
    sides = sorted((r["side"], r["rank"], r["route_key"]) for r in route_extremes(routes, 2).collect())
    assert sides == [("least", 1, "r1"), ("least", 2, "r2"), ("most", 1, "r2"), ("most", 2, "r3")]


def test_cost_deviations_keep_the_exact_share(facts):
    found = {r["order_id"]: (r["direction"], r["deviation_ratio"]) for r in cost_deviations(facts).collect()}
    assert found == {"o2": ("loss", -0.3), "o4": ("saving", 0.25), "o5": ("saving", 0.25), "o7": ("saving", 0.9)}
    assert {r["order_id"] for r in cost_deviations(facts, 0.2500001).collect()} == {"o2", "o7"}


def test_tendering_inefficiency(spark, facts):
    rates = spark.createDataFrame([("r1", D("12.00"), D("10.00")), ("r1", D("11.00"), D("10.00")), ("r1", D("99.00"), None)],
                                  "route_key string, avg_spot_rate_cost decimal(18,2), avg_non_spot_rate_cost decimal(18,2)")
    found = {r["route_key"]: tuple(r)[1:] for r in tendering_inefficiency(facts, rates).collect()}
    assert found["r1"] == (3, pytest.approx(1 / 3), 1.5, 2, 1, D("-30.00"))
    assert found["r2"] == (1, 0.0, None, 0, 0, 0) and None not in found


def test_first_ranked_carrier_of_a_route(spark):
    contracts = spark.createDataFrame(
        [("r1", 2, D("5.00"), "a"), ("r1", 1, D("9.00"), "c"), ("r1", 1, D("8.00"), "d"), ("r1", 1, D("8.00"), "b"),
         ("r2", None, D("1.00"), "a")], "route_key string, carrier_rank int, rate_eur decimal(18,2), carrier_id string")
    assert [tuple(r) for r in rank1_carrier_cost(contracts).collect()] == [("r1", "b", D("8.00"), 1)]
