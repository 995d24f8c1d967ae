"""Estimates of outside prices: quality on later orders, odd rows, and reuse of the stored model."""

from statistics import median

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fleetledger import jobs
from fleetledger.config import DEFAULT
from fleetledger.plans.price_model import estimate_prices, order_features, priced_orders
from fleetledger.sources.tables import Tables


def test_estimates_beat_the_median_price(spark, data_dir, tmp_path):
    location = str(data_dir / "sf0.01")
    found = jobs.outside_price_model(spark, location, root=str(tmp_path)).collect()
    tables = Tables(spark, location)
    earlier = [float(r.actual_price) for r in priced_orders(tables, DEFAULT).where("ship_month < '2026-04'").collect()]
    assert len(found) >= 40 and {r.ship_month for r in found} <= {"2026-04", "2026-05", "2026-06"}
    plain = median(abs(median(earlier) - float(r.actual_price)) for r in found)
    assert median(abs(r.predicted_price - float(r.actual_price)) for r in found) <= 0.6 * plain

    model = PipelineModel.load(f"{tmp_path}/model")
    features = order_features(tables)
    again = {r.order_id: r.predicted_price for r in estimate_prices(model, features).collect()}
    assert all(again[r.order_id] == r.predicted_price for r in found)
    unknown = features.limit(5).withColumns({"km": F.lit(None).cast("double"), "spot": F.lit(1.0)})
    assert all(r.predicted_price > 0 for r in estimate_prices(model, unknown).collect())

    fleet = spark.read.parquet(f"{tmp_path}/fleet_estimates")
    lacking = jobs.order_cost_balance(spark, location).where("cost_balance_source_key = 6")
    assert fleet.where("predicted_price > 0").count() == fleet.count() == lacking.count() > 0
