"""Earlier assigned cost kept current while audit and tender rows stream in.

Each streamed table lands its micro-batches in ``landing/<table>/batch=<id>``
and, for each batch, the order keys it touches in ``touched/<table>/...``.
A row resolves its order through rows landed so far; whichever row of a
chain (header and position, or round, step, request and response) arrives
last therefore always finds the order.  Replaying a micro-batch rewrites
its own folders, so restarts never duplicate rows.

After the streams have drained, only the touched orders are recomputed
with the batch logic over everything landed, and merged into the result
table, which is partitioned by an order-id hash bucket: touched buckets
are rewritten, an order whose result disappeared is retracted.  The set
of applied micro-batches is recorded after each merge, so an interrupted
merge is simply applied again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.config import Settings
from fleetledger.operators.earlier_cost import EarlierCost
from fleetledger.sources.schemas import TABLE_SCHEMAS
from fleetledger.sources.storage import cut_lineage, path_exists, publish_table, replace_partitions
from fleetledger.sources.tables import Tables
from fleetledger.streaming.state_tables import read_table_stream

STREAMED = ("change_header", "change_position", "tendering_process", "tendering_steps", "tendering_requests",
            "tendering_responses")
BUCKETS = 64
RESULT_COLUMNS = ["order_id", "earlier_assigned_cost", "earlier_assigned_carrier_id", "change_timestamp",
                  "source_currency"]
RESULT_DDL = ("order_id string, earlier_assigned_cost decimal(38,10), earlier_assigned_carrier_id string, "
              "change_timestamp timestamp_ntz, source_currency string")


class _Folders:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def landed(self, name: str) -> DataFrame:
        path = f"{self.root}/landing/{name}"
        schema = TABLE_SCHEMAS[name]
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def touched(self, min_batch: dict[str, int]) -> DataFrame:
        parts = []
        for name in STREAMED:
            path = f"{self.root}/touched/{name}"
            if path_exists(self.spark, path):
                rows = self.spark.read.parquet(path)
                parts.append(rows.filter(F.col("batch") > min_batch.get(name, -1)).select("order_key"))
        if not parts:
            return self.spark.createDataFrame([], "order_key bigint")
        return reduce(DataFrame.unionByName, parts).distinct()

    def max_batches(self) -> dict[str, int]:
        out = {}
        for name in STREAMED:
            path = f"{self.root}/touched/{name}"
            if path_exists(self.spark, path):
                row = self.spark.read.parquet(path).agg(F.max("batch").alias("b")).first()
                if row.b is not None:
                    out[name] = int(row.b)
        return out

    def applied(self) -> dict[str, int]:
        path = f"{self.root}/applied"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            return {}
        return {r.table_name: int(r.batch) for r in self.spark.read.parquet(path).collect()}

    def mark_applied(self, batches: dict[str, int]) -> None:
        rows = [(k, v) for k, v in sorted(batches.items())]
        self.spark.createDataFrame(rows, "table_name string, batch bigint").coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.root}/applied")


def _orders_touched_by(name: str, batch: DataFrame, f: _Folders) -> DataFrame:
    """Order keys a micro-batch of ``name`` can affect, through rows landed so far."""
    if name == "change_header":
        return batch.filter(F.col("object_class") == "TRANSPORT_ORDER").select(F.col("object_id").alias("order_key"))
    if name == "change_position":
        h = f.landed("change_header").filter(F.col("object_class") == "TRANSPORT_ORDER")
        return batch.select("change_number").join(h, "change_number").select(F.col("object_id").alias("order_key"))
    proc = f.landed("tendering_process").select("tendering_key", "order_key")
    steps = f.landed("tendering_steps").select("step_key", "tendering_key")
    reqs = f.landed("tendering_requests").select("request_key", "step_key")
    if name == "tendering_process":
        return batch.select("order_key")
    if name == "tendering_steps":
        return batch.select("tendering_key").join(proc, "tendering_key").select("order_key")
    if name == "tendering_requests":
        via = batch.select("step_key").join(steps, "step_key").join(proc, "tendering_key").select("order_key")
        return via.unionByName(batch.select("order_key"))
    return (batch.select("request_key").join(reqs, "request_key").join(steps, "step_key")
            .join(proc, "tendering_key").select("order_key"))


def _land(name: str, f: _Folders):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{f.root}/landing/{name}/batch={batch_id}")
        keys = _orders_touched_by(name, batch, f).filter(F.col("order_key").isNotNull()).distinct()
        keys.write.mode("overwrite").parquet(f"{f.root}/touched/{name}/batch={batch_id}")
    return write


def _bucket(col: str = "order_id") -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def stream_earlier_assigned_cost(spark: SparkSession, sources: dict[str, str], orders: DataFrame,
                                 carriers: DataFrame, root: str, cfg: Settings) -> DataFrame:
    """Drain the streamed tables, update the result for touched orders, return the result table."""
    f = _Folders(spark, root)
    for name in STREAMED:
        (read_table_stream(spark, sources[name], name).writeStream.foreachBatch(_land(name, f))
         .option("checkpointLocation", f"{f.root}/checkpoints/{name}").trigger(availableNow=True)
         .start().awaitTermination())

    applied = f.applied()
    latest = f.max_batches()
    result_path = f"{f.root}/result"
    if latest != applied:
        touched_keys = cut_lineage(f.touched(applied))
        scope = orders.join(touched_keys, "order_key", "left_semi")
        tables = Tables(spark, None, {"transport_orders": scope, "carrier_master": carriers,
                                      **{name: f.landed(name) for name in STREAMED}})
        fresh = EarlierCost(tables, cfg).result.withColumn("bucket", _bucket())
        touched_ids = scope.filter(F.col("order_id").isNotNull()).select("order_id").distinct() \
            .withColumn("bucket", _bucket())
        if path_exists(spark, f"{result_path}/_SUCCESS"):
            old = spark.read.parquet(result_path).select(*RESULT_COLUMNS, "bucket")
            buckets = [r.bucket for r in touched_ids.select("bucket").distinct().collect()]
            kept = old.filter(F.col("bucket").isin(buckets)).join(touched_ids.select("order_id"), "order_id",
                                                                   "left_anti")
            replace_partitions(cut_lineage(kept.unionByName(fresh)), result_path, "bucket", buckets)
        else:
            publish_table(fresh, result_path, ["bucket"])
        f.mark_applied(latest)
    if not path_exists(spark, f"{result_path}/_SUCCESS"):
        return spark.createDataFrame([], RESULT_DDL)
    return spark.read.schema(RESULT_DDL + ", bucket int").parquet(result_path).select(*RESULT_COLUMNS)
