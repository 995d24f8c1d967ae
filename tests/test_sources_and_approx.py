"""Table validation, CSV exchange and the approximate aggregates."""

import glob
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetledger import jobs
from fleetledger.sources.csv import read_dimension_csv, write_dimension_csv
from fleetledger.sources.schemas import TABLE_NAMES, TABLE_SCHEMAS
from fleetledger.sources.tables import table_path
from fleetledger.sources.validation import InputValidationError, operational_table_validation, require_valid


def test_validation_reports_ok_on_sample(spark, data_dir):
    rows = {r.table_name: r for r in jobs.operational_table_validation(spark, str(data_dir / "sf0.001")).collect()}
    assert set(rows) == set(TABLE_NAMES)
    assert all(r.status == "ok" and r.missing_columns == "" and r.type_mismatches == "" for r in rows.values())
    assert rows["routes"].row_count == spark.read.parquet(table_path(str(data_dir / "sf0.001"), "routes")).count()


def test_validation_fails_on_changed_extract(spark, data_dir):
    # A made-up broken extract: one column dropped, one retyped, one added.
    folder = tempfile.mkdtemp(prefix="broken-")
    src = str(data_dir / "sf0.001")
    for name in TABLE_NAMES:
        df = spark.read.parquet(table_path(src, name))
        if name == "routes":
            df = (df.drop("lane_key").withColumn("standard_distance_km", F.col("standard_distance_km").cast("string"))
                  .withColumn("note", F.lit("x")))
        df.write.parquet(table_path(folder, name))
    report = operational_table_validation(spark, folder)
    bad = report.filter(F.col("table_name") == "routes").first()
    assert (bad.status, bad.missing_columns, bad.type_mismatches, bad.extra_columns) == \
        ("failed", "lane_key", "standard_distance_km", 1)
    with pytest.raises(InputValidationError):
        require_valid(report)


def test_validation_checks_every_file(spark, data_dir):
    # A made-up extract whose second file lacks a column.
    folder = tempfile.mkdtemp(prefix="partly-broken-")
    routes = spark.read.parquet(table_path(str(data_dir / "sf0.001"), "routes"))
    routes.write.parquet(table_path(folder, "routes"))
    routes.drop("lane_key").write.mode("append").parquet(table_path(folder, "routes"))
    report = operational_table_validation(spark, folder, ("routes",)).first()
    assert (report.status, report.missing_columns, report.row_count) == ("failed", "lane_key", 2 * routes.count())


def test_csv_roundtrip_keeps_marks_quotes_and_nulls(spark, data_dir):
    routes = spark.read.schema(TABLE_SCHEMAS["routes"]).parquet(table_path(str(data_dir / "sf0.001"), "routes"))
    # Made-up odd rows: a quoted comma, a quote, an arrow, padding blanks, an empty string and a NULL.
    odd = spark.createDataFrame(
        [(99001, 'A,"B"', "S1", "D1", "Österreich", "Česko", " Wien ", "", "Österreich → Česko", None, "East",
          "Wien → Brno")], TABLE_SCHEMAS["routes"])
    data = routes.unionByName(odd)
    folder = tempfile.mkdtemp(prefix="csv-")
    write_dimension_csv(data, f"{folder}/routes")
    raw = open(next(p for p in glob.glob(f"{folder}/routes/*.csv")), "rb").read()
    assert raw.startswith("﻿route_key,".encode("utf-8"))
    back = read_dimension_csv(spark, f"{folder}/routes", TABLE_SCHEMAS["routes"])
    assert back.columns == data.columns
    assert back.exceptAll(data).count() == 0 and data.exceptAll(back).count() == 0


def test_csv_read_fails_on_malformed_line(spark):
    folder = tempfile.mkdtemp(prefix="csv-bad-")
    with open(f"{folder}/part.csv", "w", encoding="utf-8") as fh:
        fh.write("﻿route_key,lane_key\n1,A\nnot-a-number,B\n")
    schema = "route_key int, lane_key string"
    with pytest.raises(Exception):
        read_dimension_csv(spark, folder, T.StructType.fromDDL(schema)).collect()


def test_csv_read_fails_on_swapped_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-swapped-")
    with open(f"{folder}/part.csv", "w", encoding="utf-8") as fh:
        fh.write("\ufeffsource_city,destination_city\nWien,Brno\n")
    read_dimension_csv(spark, folder, T.StructType.fromDDL("source_city string, destination_city string")).collect()
    with pytest.raises(Exception, match="header"):
        read_dimension_csv(spark, folder, T.StructType.fromDDL("destination_city string, source_city string")).collect()


def test_dimensions_come_back_from_csv(spark, data_dir):
    sample = str(data_dir / "sf0.001")
    assert jobs.dimension_csv_roundtrip(spark, sample).count() == spark.read.parquet(table_path(sample, "routes")).count()


def _ranks_ok(values, got, q):
    n = len(values)
    s = sorted(values)
    ranks = [i + 1 for i, v in enumerate(s) if abs(v - got) < 1e-6]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_route_quantiles_within_rank_bound(spark, data_dir):
    loc = str(data_dir / "sf0.01")
    from fleetledger.config import DEFAULT
    from fleetledger.operators.orders import attach_routes
    from fleetledger.operators.rates import ftl_charge_lines
    from fleetledger.sources.tables import Tables
    t = Tables(spark, loc)
    lines = attach_routes(ftl_charge_lines(t.transport_orders, t.freight_order_charges, DEFAULT), t.routes,
                          ["route_key"]).filter(F.col("target_amount_eur").isNotNull() & F.col("route_key").isNotNull())
    exact = {}
    for r in lines.select("route_key", "ship_month", F.col("target_amount_eur").cast("double").alias("v")).collect():
        exact.setdefault((r.route_key, r.ship_month), []).append(r.v)
    got = jobs.route_rate_quantiles_approx(spark, loc).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r.route_key, r.year_month)]
        assert r.n == len(values)
        assert _ranks_ok(values, r.p50, 0.5) and _ranks_ok(values, r.p90, 0.9)


def test_balance_quantiles_within_rank_bound(spark, data_dir):
    loc = str(data_dir / "sf0.01")
    f = jobs.enriched_order_facts(spark, loc).filter("compared")
    exact = {}
    for r in f.select("operating_region", F.col("cost_balance").cast("double").alias("v")).collect():
        exact.setdefault(r.operating_region, []).append(r.v)
    for r in jobs.balance_quantiles_approx(spark, loc).collect():
        values = exact[r.operating_region]
        assert r.n == len(values) and r.p10 <= r.p50 <= r.p90
        assert all(_ranks_ok(values, v, q) for v, q in ((r.p10, 0.1), (r.p50, 0.5), (r.p90, 0.9)))


def test_distinct_orders_estimate_within_five_percent(spark, data_dir):
    loc = str(data_dir / "sf0.01")
    from fleetledger.operators.orders import attach_routes
    from fleetledger.sources.tables import Tables
    t = Tables(spark, loc)
    o = attach_routes(t.transport_orders.select("order_id", "source_location_id", "destination_location_id"),
                      t.routes, ["route_key"]).filter(F.col("route_key").isNotNull())
    c = t.freight_order_charges
    exact = {r.route_key: (r.d, r.n) for r in c.join(o, c["freight_order_number"] == o["order_id"])
             .groupBy("route_key").agg(F.count_distinct("freight_order_number").alias("d"),
                                       F.count(F.lit(1)).alias("n")).collect()}
    got = jobs.route_distinct_orders_approx(spark, loc).collect()
    assert len(got) == len(exact)
    for r in got:
        d, n = exact[r.route_key]
        assert r.line_count == n and abs(r.approx_orders - d) <= 0.05 * d
