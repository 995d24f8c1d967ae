"""Laws that tie the reports to each other over the same balance fact."""

import pytest
from pyspark.sql import functions as F

from fleetledger.config import DEFAULT
from fleetledger.operators import reports as rp
from fleetledger.operators.balance import Balance
from fleetledger.sources.tables import Tables


@pytest.fixture(scope="module")
def fact(spark, data_dir):
    return Balance(Tables(spark, str(data_dir / "odd")), DEFAULT).enriched().cache()


def test_grand_total_equals_summary_and_subtotals_add_up(fact):
    summary = rp.executive_summary(fact).first()
    regional = rp.regional_performance(fact).cache()
    total = regional.filter(F.col("level") == 2).first()
    assert (total.orders, total.compared_orders, total.savings, total.losses, total.net_balance) == \
        (summary.orders, summary.compared_orders, summary.savings, summary.losses, summary.net_balance)
    assert summary.net_balance == summary.savings + summary.losses
    subtotals = {(r.operating_region): r for r in regional.filter(F.col("level") == 1).collect()}
    detail = regional.filter(F.col("level") == 0).groupBy("operating_region").agg(
        F.sum("orders").alias("o"), F.sum("net_balance").alias("b")).collect()
    for d in detail:
        assert (subtotals[d.operating_region].orders, subtotals[d.operating_region].net_balance) == (d.o, d.b)


def test_source_shares_sum_to_one_and_trend_ends_at_net_balance(fact):
    for r in rp.source_mix(fact).groupBy("operating_region").agg(F.sum("order_share").alias("s")).collect():
        assert r.s == pytest.approx(1.0)
    shipped = fact.filter(F.col("ship_date").isNotNull())
    net = shipped.agg(F.sum(F.when(F.col("compared"), F.col("cost_balance")))).first()[0] or 0
    months = rp.monthly_trend(fact).orderBy("year_month").collect()
    assert months[-1].running_balance == net
    assert [m.year_month for m in months] == sorted(m.year_month for m in months)
