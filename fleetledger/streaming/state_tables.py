"""Structured Streaming jobs that keep per-key state current.

Pattern shared by the jobs here: a streaming aggregation (state kept in
Spark's checkpointed state store) runs in update mode, and each
micro-batch's updated keys are written by ``foreachBatch`` to their own
``batch=<id>`` folder.  A replayed micro-batch rewrites the same folder,
so restarting from the checkpoint never double counts.  Readers take,
per key, the row of the highest batch id, which holds the latest state.

No watermark is set: late rows must still update their key (nothing is
dropped for lateness), and the state is one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetledger.config import Settings
from fleetledger.functions.dates import audit_timestamp
from fleetledger.functions.money import MONEY, euro_amount
from fleetledger.operators.orders import attach_routes
from fleetledger.operators.rates import tender_flags
from fleetledger.sources.schemas import TABLE_SCHEMAS
from fleetledger.sources.storage import list_folders, path_exists, stream_source_path


def read_table_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table folder (or single-file table) as a file stream with its explicit schema.

    Files count however old they are: by default, Spark skips those a week
    older than the newest one seen.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source_path(spark, path))


def _sink(state_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_path.rstrip('/')}/batch={batch_id}")
    return write


def run_update_stream(agg: DataFrame, state_path: str, checkpoint: str) -> StreamingQuery:
    """Start an update-mode aggregation writing each batch's updated keys under ``state_path``.

    The trigger processes everything available now, then stops; a scheduler
    reruns it as extracts arrive, resuming from the checkpoint.
    """
    return (agg.writeStream.outputMode("update").foreachBatch(_sink(state_path))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _snapshot_root(state_path: str) -> str:
    return f"{state_path.rstrip('/')}-snapshots"


def _latest_snapshot(spark: SparkSession, state_path: str):
    root = _snapshot_root(state_path)
    if not path_exists(spark, root):
        return None
    done = [int(p.split("=")[1]) for p in list_folders(spark, root) if p.startswith("upto=")
            and path_exists(spark, f"{root}/{p}/_SUCCESS")]
    return max(done) if done else None


def latest_state(spark: SparkSession, state_path: str, keys: list[str], like: DataFrame) -> DataFrame:
    """Per key, the current state: the newest snapshot merged with the batches written after it.

    Batch folders older than the snapshot are pruned by partition filter,
    so reads do not grow with the number of micro-batches ever run.
    """
    cols = like.columns
    values = [c for c in cols if c not in keys]
    if not path_exists(spark, state_path):
        return spark.createDataFrame([], like.schema)
    upto = _latest_snapshot(spark, state_path)
    rows = spark.read.parquet(state_path).select(*cols, "batch")
    if upto is not None:
        snap = spark.read.parquet(f"{_snapshot_root(state_path)}/upto={upto}").select(*cols, F.lit(upto).alias("batch"))
        rows = rows.filter(F.col("batch") > upto).unionByName(snap)
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("s"))
    return best.select(*keys, *[F.col(f"s.{c}").alias(c) for c in values])


def snapshot_state(spark: SparkSession, state_path: str, keys: list[str], like: DataFrame,
                   min_new_batches: int = 20) -> None:
    """Fold the state into a new snapshot once enough batches arrived since the last one."""
    if not path_exists(spark, state_path):
        return
    batches = [int(p.split("=")[1]) for p in list_folders(spark, state_path) if p.startswith("batch=")]
    upto = _latest_snapshot(spark, state_path)
    newer = [b for b in batches if upto is None or b > upto]
    if len(newer) < min_new_batches:
        return
    state = latest_state(spark, state_path, keys, like)
    state.write.mode("overwrite").parquet(f"{_snapshot_root(state_path)}/upto={max(newer)}")


# Current carrier per order from the audit log.

def carrier_change_stream(positions: DataFrame, header: DataFrame) -> DataFrame:
    """Per change document, its headers and its highest new carrier, whichever of them lands first.

    A document waits in the state until its other half lands, so the state
    holds one small row per document.
    """
    h = (header.filter(F.col("object_class") == "TRANSPORT_ORDER")
         .select("change_number", F.struct("object_id", audit_timestamp(F.col("change_date"), F.col("change_time"))
                                           .alias("change_timestamp")).alias("header"),
                 F.lit(None).cast("string").alias("new_value"), F.lit(False).alias("changed")))
    p = positions.filter(F.col("field_name") == "CARRIER_ID").select(
        "change_number", F.lit(None).cast(h.schema["header"].dataType).alias("header"), "new_value",
        F.lit(True).alias("changed"))
    return h.unionByName(p).filter(F.col("change_number").isNotNull()).groupBy("change_number").agg(
        F.collect_set("header").alias("headers"), F.max("new_value").alias("new_value"),
        F.max("changed").alias("changed"))


def current_carrier_from_state(docs: DataFrame) -> DataFrame:
    """Fold per-document states into one row per object."""
    flat = docs.filter("changed").select("change_number", "new_value", F.inline("headers"))
    return flat.groupBy("object_id").agg(
        F.max(F.struct("change_timestamp", "change_number", "new_value")).alias("c"),
        F.count_distinct("change_number").alias("changes_seen")).select(
        "object_id", F.col("c.new_value").alias("current_carrier_id"), F.col("c.change_timestamp").alias("change_timestamp"),
        F.col("c.change_number").alias("change_number"), "changes_seen")


def stream_current_carrier(spark: SparkSession, positions_path: str, header_path: str, state_path: str,
                           checkpoint: str) -> DataFrame:
    """Run the carrier stream to the end of its input and return the current carriers."""
    agg = carrier_change_stream(read_table_stream(spark, positions_path, "change_position"),
                                read_table_stream(spark, header_path, "change_header"))
    run_update_stream(agg, state_path, checkpoint).awaitTermination()
    like = carrier_change_stream(*[spark.createDataFrame([], TABLE_SCHEMAS[name])
                                   for name in ("change_position", "change_header")])
    snapshot_state(spark, state_path, ["change_number"], like)
    return current_carrier_from_state(latest_state(spark, state_path, ["change_number"], like))


# Latest tender-type line per order node.

def tender_line_stream(log: DataFrame, cfg: Settings) -> DataFrame:
    lines = log.filter(F.col("change_description").contains(cfg.tender_marker))
    return lines.groupBy("parent_key").agg(
        F.max(F.struct("change_date", "change_time", "change_description")).alias("l"))


def latest_tender_from_state(state: DataFrame, cfg: Settings) -> DataFrame:
    flat = state.select("parent_key", "l.change_date", "l.change_time", "l.change_description")
    spot, non_spot = tender_flags(F.col("change_description"), cfg)
    return flat.select("parent_key", "change_date", "change_time", "change_description",
                       F.coalesce(spot, F.lit(False)).alias("spot"), F.coalesce(non_spot, F.lit(False)).alias("non_spot"))


def stream_latest_tender_type(spark: SparkSession, log_path: str, state_path: str, checkpoint: str,
                              cfg: Settings) -> DataFrame:
    agg = tender_line_stream(read_table_stream(spark, log_path, "transport_order_change_log"), cfg)
    run_update_stream(agg, state_path, checkpoint).awaitTermination()
    like = tender_line_stream(spark.createDataFrame([], TABLE_SCHEMAS["transport_order_change_log"]), cfg)
    snapshot_state(spark, state_path, ["parent_key"], like)
    return latest_tender_from_state(latest_state(spark, state_path, ["parent_key"], like), cfg)


# Running euro totals per route and charge month.

def route_charge_stream(charges: DataFrame, orders: DataFrame, routes: DataFrame, cfg: Settings) -> DataFrame:
    """Stream-static join of charge lines to their order's route, then running totals."""
    o = attach_routes(orders.filter(F.col("order_id").isNotNull())
                      .select("order_id", "source_location_id", "destination_location_id"), routes, ["route_key"])
    o = o.filter(F.col("route_key").isNotNull()).select(F.col("order_id").alias("_oid"), "route_key")
    eur = euro_amount(F.col("charge_amount"), F.col("document_currency"), cfg, unknown=None)
    lines = charges.join(o, charges["freight_order_number"] == o["_oid"]).select(
        "route_key", F.date_format("created_timestamp", "yyyy-MM").alias("charge_month"), eur.alias("eur"))
    return lines.groupBy("route_key", "charge_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.coalesce(F.sum("eur"), F.lit(0)).cast(MONEY).alias("eur_total"),
        F.count_if(F.col("eur").isNull()).cast("bigint").alias("unpriced_lines"))


def stream_route_charge_totals(spark: SparkSession, charges_path: str, orders: DataFrame, routes: DataFrame,
                               state_path: str, checkpoint: str, cfg: Settings) -> DataFrame:
    agg = route_charge_stream(read_table_stream(spark, charges_path, "freight_order_charges"), orders, routes, cfg)
    run_update_stream(agg, state_path, checkpoint).awaitTermination()
    like = route_charge_stream(spark.createDataFrame([], TABLE_SCHEMAS["freight_order_charges"]), orders, routes, cfg)
    snapshot_state(spark, state_path, ["route_key", "charge_month"], like)
    return latest_state(spark, state_path, ["route_key", "charge_month"], like)

