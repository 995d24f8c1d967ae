"""Incremental jobs give the fresh result after their settings change."""

import datetime as dt
from dataclasses import replace

import pytest

from compare import diff_tables
from fleetledger import jobs
from fleetledger.config import DEFAULT

LATER = [DEFAULT, DEFAULT.with_as_of(dt.date(2025, 12, 31)), replace(DEFAULT, min_cost=900, delivery_mode="LTL")]


@pytest.mark.parametrize("refreshed, fresh", [(jobs.rates_incremental_refresh, jobs.route_month_rates),
                                              (jobs.order_balance_upsert, jobs.order_cost_balance)])
def test_settings_are_followed(spark, data_dir, tmp_path, refreshed, fresh):
    location, sizes = str(data_dir / "sf0.001"), []
    for cfg in [DEFAULT.with_as_of(dt.date(2024, 5, 10)), *LATER]:
        found = refreshed(spark, location, cfg, root=str(tmp_path / "published"))
        assert diff_tables(found, fresh(spark, location, cfg)) == []
        sizes.append(found.count())
    assert sizes[0] <= sizes[1]
