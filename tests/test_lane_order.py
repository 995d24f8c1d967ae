"""Ordered lane rates: gapless positions, file order, and order lists rebuilt from the side table."""

import pytest

from fleetledger import jobs
from fleetledger.operators.lane_order import READING_ORDER, numbered

GROUP = READING_ORDER


def last_if_null(value):
    return (value is None, value.encode() if isinstance(value, str) else value or 0)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_positions_files_and_orders(spark, data_dir, tmp_path, sample):
    location = str(data_dir / sample)
    rates = sorted(jobs.ordered_lane_rates(spark, location, output=str(tmp_path)).collect())
    assert [r.position for r in rates] == list(range(1, len(rates) + 1)) and rates
    keys = [tuple(last_if_null(r[c]) for c in GROUP) + (r.spot_order_count is None,) for r in rates]
    assert keys == sorted(keys)

    files = sorted((tmp_path / "rates").glob("part-*.parquet"))
    in_files = [r.position for f in files for r in spark.read.parquet(str(f)).collect()]
    assert in_files == list(range(1, len(rates) + 1))

    lists = {}
    for row in spark.read.parquet(str(tmp_path / "orders")).collect():
        lists.setdefault((row.tender_class, *(row[c] for c in GROUP)), []).append(row.order_id)
    wanted = jobs.lane_benchmark_rates(spark, location).collect()
    assert len(wanted) == len(rates)
    seen = {(c, *(r[x] for x in GROUP)): r[f"{c}_order_list"] for r in wanted for c in ("spot", "non_spot") if r[f"{c}_order_list"]}
    assert {key: ", ".join(sorted(orders)) for key, orders in lists.items()} == seen


def test_numbers_run_over_many_files(spark):
    rows = spark.range(20000).selectExpr("id * 7919 % 20011 as id").repartition(13)
    found = numbered(rows, ["id"]).collect()
    assert sorted(r.position for r in found) == list(range(1, 20001))
    assert [r.id for r in sorted(found)] == sorted(r.id for r in found)
