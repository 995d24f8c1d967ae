"""Audit volume is counted in partitions that grow in number with the log, not in size."""

import datetime
import re

from fleetledger.operators import quality


def test_larger_logs_have_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 10, raising=False)
    day = datetime.date(2024, 5, 1)
    header = spark.createDataFrame([(i, "ORDER", i % 3, day) for i in range(20)],
                                   "change_number long, object_class string, object_id long, change_date date")
    position = spark.createDataFrame([(i % 20, "NET_AMOUNT") for i in range(45)], "change_number long, field_name string")
    volume = quality.audit_change_volume(header, position)
    plan = volume._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"RepartitionByExpression \[.*\], (\d+)", plan) == ["5"] * 3
    assert [tuple(r) for r in volume.collect()] == [("ORDER", "NET_AMOUNT", "2024-05", 45, 20, 3, 0, 16)]
