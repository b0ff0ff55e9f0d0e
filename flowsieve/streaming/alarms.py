"""Alarms on attacks while flows arrive: runs of malicious flows per sensor without a long pause.

A run is reported with the first batch that has a flow of it. Flows that arrive later, in
whatever order, lengthen alarms or join them, as time is the message's own and not that of its
arrival. Spark's session windows would drop flows that are later than a watermark.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsieve.functions.verdict import SAFE, verdict_by_index
from flowsieve.schema import MESSAGE_KEY, PREDICTION
from flowsieve.streaming.scoring import ScoringSinks, quarantine_invalid, scored_batch, with_trigger
from flowsieve.streaming.sinks import append_new, offset_cell

PAUSE_MINUTES = 30
ALARM_COLUMNS = "sensor string, started_at timestamp, ended_at timestamp, flows long, port_numbers array<double>"


def short_runs(flows: DataFrame) -> DataFrame:
    """``flows(sensor, timestamp, port)`` summed up by the half hour.

    Flows of one half hour never have a longer pause between them. They are summed up inside
    every task first, so a sensor with very many flows leaves few rows.
    """
    return flows.groupBy("sensor", F.window("timestamp", f"{PAUSE_MINUTES} minutes")).agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count("*").alias("flows"),
        F.collect_set("port").alias("port_numbers")).drop("window")


def join_runs(runs: DataFrame) -> DataFrame:
    """Join a sensor's runs that have no more than the pause between them."""
    earlier = Window.partitionBy("sensor").orderBy("started_at", "ended_at")
    ended = F.max("ended_at").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("started_at") > ended + F.expr(f"INTERVAL {PAUSE_MINUTES} MINUTES"), F.lit(True))
    numbered = runs.withColumn("begins", begins.cast("int")).withColumn("alarm", F.sum("begins").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("sensor", "alarm").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("flows").alias("flows"),
        F.array_distinct(F.flatten(F.collect_list("port_numbers"))).alias("port_numbers")).drop("alarm")


def _version(folder: str, batch_id: int) -> str:
    return os.path.join(folder, "alarms", f"batch={batch_id}")


def alarm_batch(model: PipelineModel, sinks: ScoringSinks, folder: str):
    """``foreachBatch`` body: add a batch's malicious flows to the alarms, and write these anew.

    Alarms are as few as attacks, and have 65,536 ports at most. A batch that is replayed finds
    the flows that it stored before under its own number, and the alarms of the batch before it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        try:
            quarantine_invalid(batch, sinks)
            scored = scored_batch(batch, model, extra=("sensor",)).where(verdict_by_index(F.col(PREDICTION)) != SAFE)
            flows = scored.select(*MESSAGE_KEY, "sensor", "timestamp", F.col("Destination_Port").alias("port"), F.lit(batch_id).cast("long").alias("batch"))
            cells = append_new(flows, os.path.join(folder, "malicious"), MESSAGE_KEY, offset_cell())
            new = short_runs(spark.read.schema(flows.schema).parquet(*cells).where(F.col("batch") == batch_id)) if cells else spark.createDataFrame([], ALARM_COLUMNS)
            before = spark.read.schema(ALARM_COLUMNS).parquet(_version(folder, batch_id - 1)) if batch_id else spark.createDataFrame([], ALARM_COLUMNS)
            join_runs(before.unionByName(new)).write.mode("overwrite").parquet(_version(folder, batch_id))
        finally:
            batch.unpersist()
    return write


def start_alarms(checked: DataFrame, model: PipelineModel, sinks: ScoringSinks, folder: str, trigger: str | None) -> StreamingQuery:
    writer = checked.writeStream.foreachBatch(alarm_batch(model, sinks, folder)).queryName("attack_alarms")
    return with_trigger(writer.option("checkpointLocation", os.path.join(sinks.checkpoints, "attack_alarms")), trigger).start()


def read_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """The alarms after the newest batch."""
    every = spark.read.schema(ALARM_COLUMNS + ", batch long").parquet(os.path.join(folder, "alarms"))
    newest = every.select("batch").distinct().agg(F.max("batch")).first()[0]
    return every.where(F.col("batch") == F.lit(newest)).select("sensor", "started_at", "ended_at", "flows", F.size("port_numbers").cast("long").alias("ports"))
