"""Drill-through filters select exactly the orders of one report cell."""

from pyspark.sql import functions as F

from fleetledger import jobs


def test_filters_match_full_result(spark, data_dir):
    loc = str(data_dir / "odd")
    everything = jobs.order_drillthrough(spark, loc).cache()
    row = everything.filter(F.col("route_key").isNotNull() & F.col("operating_region").isNotNull()).first()
    picked = jobs.order_drillthrough(spark, loc, route_key=row.route_key, operating_region=row.operating_region,
                                     cost_balance_source_key=row.cost_balance_source_key)
    expected = everything.filter((F.col("route_key") == row.route_key)
                                 & (F.col("operating_region") == row.operating_region)
                                 & (F.col("cost_balance_source_key") == row.cost_balance_source_key))
    assert picked.exceptAll(expected).count() == 0 and expected.exceptAll(picked).count() == 0
    # A given value never matches NULL: orders without a route are never in a route's cell.
    assert picked.filter(F.col("route_key").isNull()).count() == 0
    fallback = {r.cost_balance_source_key: r.is_fallback for r in everything.select(
        "cost_balance_source_key", "is_fallback").distinct().collect()}
    assert all(v == (k in (3, 4, 5, 6)) for k, v in fallback.items())
    everything.unpersist()
