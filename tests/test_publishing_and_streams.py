"""Publishing, incremental and streaming jobs: restarts, reruns and split arrivals.

Inputs are split into two arrivals with Spark filters on the sample tables;
the second arrival repeats rows of the first and brings late rows.
"""

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import diff_tables, duckdb_over
from fleetledger import jobs
from fleetledger.config import DEFAULT
from fleetledger.sources.schemas import TABLE_SCHEMAS
from fleetledger.sources.storage import layer_complete
from fleetledger.sources.tables import Tables, table_path

SAMPLE = "sf0.001"


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / SAMPLE)


@pytest.fixture(scope="module")
def con(sample):
    return duckdb_over(sample)


def _split(spark, sample, folder, name, first: bool):
    """Write one arrival of a table into a folder that a file stream watches."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(sample, name))
    h = F.abs(F.xxhash64(*df.columns)) % 3
    part = df.filter(h != 0) if first else df.filter(h != 1)  # second arrival repeats a third of the rows
    part.write.mode("append").parquet(f"{folder}/{name}")


def test_batch_run_resumes_without_redoing_layers(spark, sample):
    balance = jobs.order_cost_balance(spark, sample)
    out = tempfile.mkdtemp(prefix="run-")
    first = jobs.fleet_balance_batch_run(spark, sample, output_location=out)
    assert diff_tables(first, balance) == []
    assert all(layer_complete(spark, f"{out}/{n}") for n in ("route_month_rates", "earlier_assigned_cost",
                                                             "order_cost_balance", "executive_summary"))
    again = jobs.fleet_balance_batch_run(spark, sample, output_location=out)
    assert diff_tables(again, balance) == []
    # A finished layer is read back as stored; its chain is not planned or run again.
    from fleetledger.plans.batch_run import LayerWriter

    def fail():
        raise AssertionError("complete layer was rebuilt")

    stored = LayerWriter(spark, out).layer("order_cost_balance", fail, ["year_month"])
    assert diff_tables(stored.select(*again.columns), balance) == []


def test_layers_of_other_settings_are_refused(spark):
    from fleetledger.plans.batch_run import LayerWriter

    out = LayerWriter(spark, tempfile.mkdtemp(prefix="run-"))
    out.require_same("a")
    out.require_same("a")
    with pytest.raises(ValueError, match="other settings"):
        out.require_same("b")


def test_streamed_earlier_cost_retracts_and_matches_batch(spark, sample):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    root = tempfile.mkdtemp(prefix="earlier-")
    names = ("change_header", "change_position", "tendering_process", "tendering_steps", "tendering_requests",
             "tendering_responses")
    from fleetledger.streaming.earlier_cost_stream import stream_earlier_assigned_cost
    t = Tables(spark, sample)
    for first in (True, False):
        for name in names:
            _split(spark, sample, folder, name, first)
        result = stream_earlier_assigned_cost(spark, {n: f"{folder}/{n}" for n in names}, t.transport_orders,
                                              t.carrier_master, root, DEFAULT)
    assert diff_tables(result, jobs.earlier_assigned_cost(spark, sample)) == []


def test_balance_upsert_follows_arrivals(spark, sample):
    """Audit, tender, charge and log rows arrive in two extracts; the fact tracks a fresh computation."""
    from fleetledger.plans.balance_upsert import order_balance_upsert
    from fleetledger.sources.schemas import TABLE_NAMES

    folder, root = tempfile.mkdtemp(prefix="extract-"), tempfile.mkdtemp(prefix="fact-")
    t = Tables(spark, sample)
    # Tables keyed by their first column arrive split; the others also repeat rows in the second extract.
    keyed = ("tendering_process", "tendering_steps", "tendering_requests")
    growing = keyed + ("change_header", "change_position", "tendering_responses", "freight_order_charges",
                       "transport_order_change_log")
    for name in TABLE_NAMES:
        if name not in growing and name != "transport_orders":
            getattr(t, name).write.parquet(table_path(folder, name))
    t.transport_orders.filter(F.col("order_key") % 5 != 0).write.parquet(table_path(folder, "transport_orders"))
    for name in growing:
        df = getattr(t, name)
        df.filter(F.abs(F.xxhash64(*df.columns)) % 3 != 0).write.parquet(table_path(folder, name))
    got = order_balance_upsert(spark, folder, root, DEFAULT)
    assert diff_tables(got, jobs.order_cost_balance(spark, folder)) == []
    t.transport_orders.write.mode("overwrite").parquet(table_path(folder, "transport_orders"))
    for name in growing:
        df = getattr(t, name)
        h = F.abs(F.xxhash64(*df.columns)) % 3
        later = df.filter(h == 0) if name in keyed else df.filter(h != 1)
        later.write.mode("append").parquet(table_path(folder, name))
    for _ in range(2):
        got = order_balance_upsert(spark, folder, root, DEFAULT)
        assert diff_tables(got, jobs.order_cost_balance(spark, folder)) == []
