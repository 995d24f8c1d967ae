"""Incremental jobs see replaced, old and late input, and may be stopped anywhere."""

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from compare import diff_tables
from fleetledger import jobs
from fleetledger.config import DEFAULT
from fleetledger.plans import balance_upsert
from fleetledger.plans.rates_refresh import rates_incremental_refresh
from fleetledger.sources.schemas import TABLE_NAMES
from fleetledger.sources.tables import table_path


@pytest.fixture
def extract(data_dir):
    """A folder with every sample table, and a function that writes the first part of one of them as one file."""
    folder = tempfile.mkdtemp(prefix="extract-")

    def write(name: str, share: float = 1.0, path: str | None = None) -> str:
        table = pq.read_table(table_path(str(data_dir / "sf0.001"), name))
        path = path or table_path(folder, name)
        pq.write_table(table.slice(0, int(len(table) * share)), path)
        return path

    for name in TABLE_NAMES:
        write(name)
    return folder, write


def test_rates_follow_replaced_files_grown_routes_and_old_files(spark, extract):
    folder, write = extract
    root = tempfile.mkdtemp(prefix="rates-")

    def check():
        got = rates_incremental_refresh(spark, folder, root, DEFAULT)
        expected = jobs.route_month_rates(spark, folder)
        assert diff_tables(got, expected) == []
        return expected.count()

    write("routes", 0.5)
    os.remove(table_path(folder, "freight_order_charges"))
    os.mkdir(table_path(folder, "freight_order_charges"))
    charges = write("freight_order_charges", 0.3, f"{table_path(folder, 'freight_order_charges')}/a.parquet")
    sizes = [check()]
    write("freight_order_charges", 0.6, charges)
    sizes.append(check())
    write("routes")
    sizes.append(check())
    late = write("freight_order_charges", 1.0, f"{table_path(folder, 'freight_order_charges')}/b.parquet")
    os.utime(late, (time.time() - 10 * 86400,) * 2)
    sizes.append(check())
    assert sizes == sorted(set(sizes))


@pytest.mark.parametrize("stop", ["before the merge", "after the merge"])
def test_balance_upsert_recovers_from_a_stop(spark, extract, monkeypatch, stop):
    folder, write = extract
    root = tempfile.mkdtemp(prefix="fact-")
    write("freight_order_charges", 0.4)
    write("transport_orders", 0.7)
    first = balance_upsert.order_balance_upsert(spark, folder, root, DEFAULT).count()
    write("freight_order_charges")
    write("transport_orders")

    def fail(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        if stop == "before the merge":
            patched.setattr(balance_upsert, "replace_partitions", fail)
        else:
            merge = balance_upsert.replace_partitions
            patched.setattr(balance_upsert, "replace_partitions", lambda *a: (merge(*a), fail()))
        balance_upsert.order_balance_upsert(spark, folder, root, DEFAULT)
    got = balance_upsert.order_balance_upsert(spark, folder, root, DEFAULT)
    assert diff_tables(got, jobs.order_cost_balance(spark, folder)) == []
    assert got.count() > first


def test_emptied_partitions_leave_others_alone(spark):
    from fleetledger.sources.storage import publish_table, replace_partitions

    path = tempfile.mkdtemp(prefix="parts-") + "/t"
    publish_table(spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "x int, m string"), path, ["m"])
    kept = os.listdir(f"{path}/m=a")
    replace_partitions(spark.createDataFrame([(4, "c")], "x int, m string"), path, "m", ["b", "c", None])
    rows = spark.read.schema("x int, m string").parquet(path).collect()
    assert sorted(tuple(r) for r in rows) == [(1, "a"), (4, "c")]
    assert os.listdir(f"{path}/m=a") == kept
