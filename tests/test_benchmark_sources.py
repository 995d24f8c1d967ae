"""Benchmark-source reports and the exported reporting model; hand-made orders and prices are invented."""

from decimal import Decimal

import pytest

from fleetledger import jobs
from fleetledger.config import DEFAULT
from fleetledger.operators.benchmark_sources import (balance_by_benchmark_source, benchmark_source_agreement,
                                                     missing_benchmark_causes, source_dimension)
from fleetledger.plans import model_export
from fleetledger.sources.tables import Tables

PRICES = ["earlier_assigned_cost", "lowest_spot_bid", "avg_spot_rate_cost", "avg_non_spot_rate_cost", "rank_1_carrier_cost"]


def money(value):
    return None if value is None else Decimal(value)


def orders(spark, rows):
    schema = "is_spot boolean, df_cost_corrected decimal(18,2), " + ", ".join(f"{p} decimal(18,2)" for p in PRICES)
    return spark.createDataFrame([(spot, *map(money, rest)) for spot, *rest in rows], schema)


def test_agreement_of_pairs(spark):
    found = benchmark_source_agreement(orders(spark, [
        (True, 100, 90, 110, None, 500, 500),     # earlier cost and bid disagree on the verdict
        (True, 100, 0, 50, None, None, None),     # a better price of 0 has no deviation
        (False, None, None, 70, 70, 40, 50),      # only contract prices count; both above a missing cost
        (False, 100, None, None, None, 40, None)]))
    assert {tuple(r) for r in found.collect()} == {
        (1, 2, 2, 35.0, 20 / 90, 1), (4, 5, 1, 10.0, 0.25, 0)}


def test_agreement_has_no_mean_without_a_price(spark):
    row = benchmark_source_agreement(orders(spark, [(True, 1, 0, 5, None, None, None)])).first()
    assert row.mean_deviation is None and row.mean_difference == 5


def test_causes_and_nearest_months(spark):
    rates = spark.createDataFrame([
        (1, "2024-01", Decimal(10), None), (1, "2024-05", Decimal(0), Decimal(7)), (2, "2023-12", None, Decimal(3))],
        "route_key int, year_month string, avg_spot_rate_cost decimal(18,2), avg_non_spot_rate_cost decimal(18,2)")
    balance = spark.createDataFrame([
        ("tie", 1, "2024-03", True, 6), ("zero", 1, "2024-04", True, 6), ("other", 1, "2024-03", False, 6),
        ("year", 2, "2024-02", False, 6), ("never", 2, "2024-02", True, 6), ("unknown", 9, "2024-02", True, 6),
        ("no route", None, None, True, 6), ("no date", 1, None, True, 6), ("compared", 1, "2024-03", True, 3)],
        "order_id string, route_key int, year_month string, is_spot boolean, cost_balance_source_key int")
    found = {r.order_id: tuple(r)[4:] for r in missing_benchmark_causes(balance, rates).collect()}
    none = (None, None, None)
    assert found == {
        "tie": ("month not priced", "2024-01", 2, Decimal(10)), "zero": ("month not priced", "2024-05", 1, Decimal(0)),
        "other": ("month not priced", "2024-05", 2, Decimal(7)), "year": ("month not priced", "2023-12", 2, Decimal(3)),
        "never": ("route never priced", *none), "unknown": ("route never priced", *none), "no route": ("no route", *none),
        "no date": ("no ship date", *none)}


def test_all_sources_appear(spark):
    balance = spark.createDataFrame([(3, Decimal(5)), (4, Decimal(-2)), (4, None), (6, None)],
                                    "cost_balance_source_key int, cost_balance decimal(19,2)")
    found = {r[0]: tuple(r)[3:] for r in balance_by_benchmark_source(balance, source_dimension(spark)).collect()}
    assert found == {1: (1, False, 0, 0, 0, 0), 2: (2, False, 0, 0, 0, 0), 3: (3, True, 1, 5, 3, 3), 4: (4, True, 2, -2, 3, 3),
                     5: (5, True, 0, 0, 0, 0), 6: (99, True, 1, 0, 1, 0)}


def test_export_is_replaced_as_a_whole(spark, data_dir, tmp_path, monkeypatch):
    location, root = str(data_dir / "sf0.001"), str(tmp_path / "model")
    report = {r.table_name: r for r in jobs.reporting_model_export(spark, location, root=root).collect()}
    first = model_export.current_model(spark, root)
    for name, row in report.items():
        stored = spark.read.option("header", True).csv(f"{first}/{name}")
        assert stored.count() == row.row_count
    fact = spark.read.option("header", True).csv(f"{first}/{model_export.FACT}")
    assert report[model_export.FACT].unmatched_facts is None and fact.count() > 0
    assert report["dim_route"].unmatched_facts == fact.where("route_key is null").count()
    assert report["dim_cost_balance_source"].unmatched_facts == 0
    assert report["dim_calendar"].unmatched_facts == fact.where("ship_date is null").count()

    written = []

    def stop_after_three(df, path):
        if len(written) == 3:
            raise OSError("stopped")
        written.append(path)
        df.write.csv(path)

    monkeypatch.setattr(model_export, "write_table_csv", stop_after_three)
    with pytest.raises(OSError):
        jobs.reporting_model_export(spark, location, root=root)
    assert model_export.current_model(spark, root) == first


def test_doubled_dimension_row_fails(spark, data_dir):
    tables = Tables(spark, str(data_dir / "sf0.001"))
    model = model_export.reporting_model(tables, DEFAULT)
    model["dim_calendar"] = model["dim_calendar"].union(model["dim_calendar"].where("day > date'2024-01-01'"))
    with pytest.raises(Exception, match="several rows in dim_calendar"):
        model_export.check_links(model).collect()
