"""Lane rates in reading order, with the orders behind them as a table of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.operators.rates import LANE_GROUP, classed_order_totals
from fleetledger.sources.storage import cut_lineage

READING_ORDER = ["source_location_id", "destination_location_id", "ship_month", "source_location_name",
                 "destination_location_name", "unloading_stop_count"]
RATE_COLUMNS = ["avg_spot_rate_cost", "spot_order_count", "avg_non_spot_rate_cost", "non_spot_order_count"]


def numbered(rows: DataFrame, order: list) -> DataFrame:
    """``position`` 1, 2, 3 ... over all rows in the given order.

    A range-partitioned sort is stored; each row's place is the number of rows
    in earlier files plus its own place in its file.  Only one row per file
    meets in a single task.
    """
    stored = cut_lineage(rows.orderBy(*order)).select("*", F.col("_metadata.file_name").alias("file"),
                                                      F.col("_metadata.row_index").alias("row"))
    files = stored.groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.orderBy("file")) - F.col("rows")
    return stored.join(files.select("file", before.alias("before")), "file").select(
        (F.col("before") + F.col("row") + 1).alias("position"), *rows.columns)


def ordered_lane_rates(lane_rates: DataFrame) -> DataFrame:
    """The lane rates with their position in reading order, without the order lists.

    Text sorts by code point, NULLs come last.  Where a group with a NULL has
    a row for each tender class, the spot row comes first.
    """
    order = [F.col(c).asc_nulls_last() for c in READING_ORDER] + [F.col("spot_order_count").isNull()]
    columns = ["source_location_id", "source_location_name", "destination_location_id", "destination_location_name",
               "ship_month", "unloading_stop_count", *RATE_COLUMNS]
    return numbered(lane_rates.select(*columns), order)


def orders_behind_rates(ordered: DataFrame, lines: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per lane group, tender class and order that a returned average or count covers."""
    behind = classed_order_totals(lines, classes, LANE_GROUP).select(*LANE_GROUP, "tender_class", "order_id")
    shown = F.array_compact(F.array(F.when(F.col("spot_order_count").isNotNull(), F.lit("spot")),
                                    F.when(F.col("non_spot_order_count").isNotNull(), F.lit("non_spot"))))
    rates = ordered.select(*[F.col(c).alias(f"_{c}") for c in LANE_GROUP], F.explode(shown).alias("_class"))
    same = behind["tender_class"] == rates["_class"]
    for column in LANE_GROUP:
        same = same & behind[column].eqNullSafe(rates[f"_{column}"])
    return behind.join(rates, same, "left_semi")


def publish_in_order(ordered: DataFrame, path: str) -> None:
    """Write the rates so that files read in name order give ascending positions."""
    ordered.repartitionByRange("position").sortWithinPartitions("position").write.mode("overwrite").parquet(path)
