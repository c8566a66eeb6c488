"""The connection monitor as a Structured Streaming job.

Telemetry is read as a stream with its declared schema.  Each record is
parsed once (stateless), then deduplicated on ``(kafka_partition,
kafka_offset)`` by Spark's streaming deduplication, whose state is
checkpointed, so redelivered rows, retried batches and restarts count each
record once.  Every micro-batch then, in ``foreachBatch``:

1. turns its accepted records into events (broadcast lookups) and aggregates
   them per minute at the finest grain all measurements need; the result is
   written under ``hour_id/_batch`` with dynamic partition overwrite, so a
   retried batch replaces its own rows;
2. writes its rejected records, with their reason, to the quarantine table
   the same way;
3. for every hour the batch touched (normally the current hour and a few
   late ones), re-derives the six measurements and the per-minute counters
   from the stored minute counts of all batches and overwrites those hour
   partitions.

No watermark is involved, so a late record always counts in its own minute,
whenever it arrives.  ``dedup_horizon`` optionally bounds the deduplication
state (records redelivered later than that are then counted again).
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwatch.functions.jsonx import enable_last_key_wins
from linkwatch.operators import monitor as mon
from linkwatch.streaming.runner import BATCH, stream_table

FINE = "minute_counts"
HOUR = "hour_id"


def hour_id(ts: F.Column) -> F.Column:
    return F.floor(F.unix_seconds(ts) / 3600).cast("long")
REJECTS = "rejected_messages"
COUNTERS = "counters"


class MonitorJob:
    """Stream from a telemetry source to stored per-minute measurements under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str, allow_entries: DataFrame, ip_lookup: DataFrame):
        self.spark = spark
        self.out_dir = out_dir
        self.allow = allow_entries
        self.ip = ip_lookup

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def prepare(self, raw_stream: DataFrame, dedup_horizon: str | None = None) -> DataFrame:
        enable_last_key_wins(self.spark)
        classified = mon.classify_messages(raw_stream)
        narrow = classified.where(F.col("outcome") != "dropped").select(
            "kafka_partition",
            "kafka_offset",
            "kafka_ts",
            "outcome",
            "reason",
            F.when(F.col("outcome") == "rejected", F.col("value")).alias("value"),
            "ip",
            "ct_code",
            "app_version",
            "action_code",
            "ext_is_appa",
            "ext_svrip",
            "ext_res_errorcode",
            "ext_server_type",
        )
        if dedup_horizon:
            return narrow.withWatermark("kafka_ts", dedup_horizon).dropDuplicatesWithinWatermark(mon.RECORD_KEY)
        return narrow.dropDuplicates(mon.RECORD_KEY)

    def _write(self, df: DataFrame, name: str, parts: list[str]) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(
            self.path(name)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rejected = batch.where(F.col("outcome") == "rejected").select(
            "kafka_partition", "kafka_offset", "kafka_ts", "reason", "value"
        )
        self._write(rejected.withColumn(BATCH, F.lit(batch_id).cast("long")), REJECTS, [BATCH])
        accepted = batch.where(F.col("outcome") == "accepted").drop("outcome", "reason", "value")
        events = mon.connection_events(accepted, self.allow, self.ip)
        fine = mon.minute_counts(events).withColumn(HOUR, hour_id(F.col("time")))
        # Clustered by hour and minute: few files per hour partition, and no hour in one task.
        fine = fine.withColumn(BATCH, F.lit(batch_id).cast("long")).repartition(HOUR, "time").persist()
        self._write(fine, FINE, [HOUR, BATCH])
        hours = [r[0] for r in fine.select(HOUR).distinct().collect()]
        fine.unpersist()
        batch.unpersist()
        if hours:
            self.refresh_hours(hours)

    def refresh_hours(self, hours: list[int]) -> None:
        """Re-derive all measurements of the given hours from the stored minute counts."""
        stored = self.spark.read.parquet(self.path(FINE)).where(F.col(HOUR).isin(hours))
        fine = stored.groupBy(*mon.FINE_KEYS).agg(F.sum("n").alias("n")).persist()
        outputs = {name: mon.measurement(fine, name) for name in mon.MEASUREMENTS}
        outputs[COUNTERS] = mon.minute_counters(fine)
        # The seven tables are independent jobs over one cached aggregate: submit them together.
        with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
            done = [
                pool.submit(self._write, df.withColumn(HOUR, hour_id(F.col("time"))).repartition(HOUR), name, [HOUR])
                for name, df in outputs.items()
            ]
            for f in done:
                f.result()
        fine.unpersist()

    def run(self, raw_stream: DataFrame, checkpoint: str, available_now: bool = True, dedup_horizon: str | None = None):
        query = (
            self.prepare(raw_stream, dedup_horizon)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
        )
        query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="60 seconds")
        handle = query.start()
        if available_now:
            handle.awaitTermination()
        return handle

    def counters(self) -> DataFrame:
        return self.spark.read.parquet(self.path(COUNTERS)).drop(HOUR)

    def measurement(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name)).drop(HOUR)

    def rejects(self) -> DataFrame:
        return self.spark.read.parquet(self.path(REJECTS)).drop(BATCH).distinct()


def connection_monitor(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    max_files_per_batch: int | None = None,
    source_dir: str | None = None,
) -> DataFrame:
    """Run the monitor over the telemetry available now; return the per-minute counters.

    ``work_dir`` holds the checkpoint and the stored tables; running again with
    the same folder resumes from the checkpoint and leaves finished tables as
    they are.  ``source_dir`` reads telemetry files from a folder instead of
    the table (new files are picked up on the next run).
    """
    from linkwatch.plans.monitor_jobs import load_lookups
    from linkwatch.runtime import new_work_dir
    from linkwatch.streaming.runner import stream_dir

    work = work_dir or new_work_dir(spark, "monitor")
    allow, ip = load_lookups(spark, tables_dir)
    job = MonitorJob(spark, os.path.join(work, "tables"), allow, ip)
    if source_dir:
        schema = spark.read.parquet(os.path.join(tables_dir, "telemetry_raw.parquet")).schema
        raw = stream_dir(spark, source_dir, schema, max_files_per_batch)
    else:
        raw = stream_table(spark, tables_dir, "telemetry_raw", max_files_per_batch)
    job.run(raw.select(*["kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value"]), os.path.join(work, "checkpoint"))
    return job.counters().select("time", *mon.COUNTER_NAMES)


def running_server_fail_count(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running failures per server over the telemetry stream, with the latest failure time.

    Each batch stores its per-server counts under its batch id; the running
    result is the sum over batches, so retries and restarts never double count.
    """
    from linkwatch.plans.monitor_jobs import load_lookups
    from linkwatch.runtime import new_work_dir

    work = work_dir or new_work_dir(spark, "server_fail")
    allow, ip = load_lookups(spark, tables_dir)
    job = MonitorJob(spark, os.path.join(work, "tables"), allow, ip)
    raw = stream_table(spark, tables_dir, "telemetry_raw").select(
        "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value"
    )
    out = os.path.join(work, "per_batch")

    def process(batch: DataFrame, batch_id: int) -> None:
        fails = batch.where((F.col("outcome") == "accepted") & (F.col("action_code") == mon.FAIL))
        per_server = fails.groupBy("ext_svrip").agg(
            F.count(F.lit(1)).alias("failures"), F.max("kafka_ts").alias("last_time")
        )
        (
            per_server.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(out)
        )

    handle = (
        job.prepare(raw)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", os.path.join(work, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    handle.awaitTermination()
    stored = spark.read.parquet(out)
    return stored.groupBy("ext_svrip").agg(
        F.sum("failures").cast("long").alias("failures"), F.max("last_time").alias("last_time")
    )
