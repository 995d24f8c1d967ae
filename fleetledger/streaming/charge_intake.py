"""Land charge lines as they arrive, and set aside those that can't be used yet.

Charges and orders are read as one stream of both tables, as either may come
first.  Every micro-batch writes only folders of its own:

* ``orders/batch=N``: the order numbers it brought;
* ``settled/batch=N``: lines whose order is known, by status and month;
* ``waiting/batch=N``: all lines that still wait for their order.

A batch reads what earlier batches left and writes ``waiting`` last, which
makes it count.  One that stopped half-way is repeated by the stream and
overwrites its own folders, so no line is lost or doubled.  Only the lines
that wait are written again by each batch; settled ones are looked up in the
months that the batch's lines fall in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetledger.config import Settings
from fleetledger.functions.dates import month_label
from fleetledger.functions.money import MONEY, euro_amount, known_currency
from fleetledger.sources.schemas import TABLE_SCHEMAS
from fleetledger.sources.storage import layer_complete, list_folders, path_exists
from fleetledger.streaming.state_tables import read_table_stream

LINE = TABLE_SCHEMAS["freight_order_charges"]
ACCEPTED, UNKNOWN_ORDER = "accepted", "unknown order"
_HELD = T.StructType([T.StructField("line", LINE), T.StructField("charge_month", T.StringType())])
_SETTLED = T.StructType([*_HELD, T.StructField("status", T.StringType()), T.StructField("batch", T.LongType())])
_ORDERS = T.StructType([T.StructField("freight_order_number", T.StringType()), T.StructField("batch", T.LongType())])


def line_status(cfg: Settings) -> Column:
    """Status of a line whose order is known."""
    return (F.when(F.col("line.charge_amount").isNull(), "no amount")
            .when(~known_currency(F.col("line.document_currency"), cfg), "unknown currency").otherwise(ACCEPTED))


class Intake:
    """The landed lines below one folder."""

    def __init__(self, spark: SparkSession, root: str, cfg: Settings):
        self.spark, self.root, self.cfg = spark, root.rstrip("/"), cfg

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        path = f"{self.root}/{name}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def last_batch(self, before: int | None = None) -> int:
        """The newest complete batch (before a given one); -1 if there is none."""
        path = f"{self.root}/waiting"
        names = list_folders(self.spark, path) if path_exists(self.spark, path) else []
        batches = sorted((int(name.split("=")[1]) for name in names if name.startswith("batch=")), reverse=True)
        return next((b for b in batches if (before is None or b < before) and layer_complete(self.spark, f"{path}/batch={b}")), -1)

    def _waiting(self, batch: int) -> DataFrame:
        return self._read(f"waiting/batch={batch}", _HELD)

    def _settled(self, batch: int) -> DataFrame:
        return self._read("settled", _SETTLED).where(F.col("batch") <= batch)

    def take_in(self, rows: DataFrame, batch: int) -> None:
        """Add one micro-batch of (line, order_id); the same batch may be taken in again."""
        rows.persist()
        last = self.last_batch(before=batch)
        rows.where("order_id is not null").select(F.col("order_id").alias("freight_order_number")).distinct().write.mode(
            "overwrite").parquet(f"{self.root}/orders/batch={batch}")
        orders = self._read("orders", _ORDERS).where((F.col("batch") <= last) | (F.col("batch") == batch))
        waiting = self._waiting(last)

        # One value per calendar month.
        fresh = rows.where("line is not null").select("line", month_label(F.col("line.created_timestamp")).alias("charge_month")).distinct()
        months = [r[0] for r in fresh.select("charge_month").distinct().collect()]
        settled = self._settled(last).where(F.col("charge_month").isin(months)).select("line")
        fresh = fresh.join(settled.unionByName(waiting.select("line")), "line", "left_anti")

        held = waiting.unionByName(fresh).withColumn("freight_order_number", F.col("line.freight_order_number"))
        known = orders.select("freight_order_number").distinct().withColumn("known", F.lit(True))
        held = held.join(known, "freight_order_number", "left").drop("freight_order_number").persist()
        held.where("known").drop("known").withColumn("status", line_status(self.cfg)).write.mode("overwrite").partitionBy(
            "status", "charge_month").parquet(f"{self.root}/settled/batch={batch}")
        held.where("known is null").drop("known").write.mode("overwrite").parquet(f"{self.root}/waiting/batch={batch}")
        held.unpersist()
        rows.unpersist()

    def quarantine(self) -> DataFrame:
        """Lines that aren't accepted, with their status, as of the newest complete batch."""
        last = self.last_batch()
        settled = self._settled(last).where(F.col("status") != ACCEPTED).select("line", "status")
        return settled.unionByName(self._waiting(last).select("line", F.lit(UNKNOWN_ORDER).alias("status")))

    def lines(self) -> DataFrame:
        """Every distinct line with its status, and its amount in euros if it is accepted."""
        accepted = self._settled(self.last_batch()).where(F.col("status") == ACCEPTED).select("line", "status")
        amount = F.when(F.col("status") == ACCEPTED,
                        euro_amount(F.col("charge_amount"), F.col("document_currency"), self.cfg, unknown=None))
        return accepted.unionByName(self.quarantine()).select("line.*", "status").withColumn("amount_eur", amount.cast(MONEY))


def charge_intake(spark: SparkSession, charges_path: str, orders_path: str, root: str, cfg: Settings,
                  files_per_batch: int | None = None) -> DataFrame:
    """Take in everything that has arrived since the last run; returns all lines landed so far."""
    charges = read_table_stream(spark, charges_path, "freight_order_charges", files_per_batch)
    orders = read_table_stream(spark, orders_path, "transport_orders", files_per_batch).where("order_id is not null")
    both = charges.select(F.struct(*LINE.names).alias("line"), F.lit(None).cast("string").alias("order_id")).unionByName(
        orders.select(F.lit(None).cast(LINE).alias("line"), "order_id"))
    intake = Intake(spark, root, cfg)
    (both.writeStream.foreachBatch(intake.take_in).option("checkpointLocation", f"{intake.root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return intake.lines()
