"""The monitor job: block messages from the topic -> closed windows in monitor_data.

Each micro-batch is handled by ``foreachBatch`` with the same operators as
the batch replay (``chainlens.operators.late``). What must survive between
batches lives in tables under the state folder, next to Spark's own
checkpoint of the source offsets. Every table is partitioned by batch id:

* ``events``       first copies read in the batch: one row per (block, open
                   window) it counts in (kind 'kept'), or one row for a
                   message dropped as late (kind 'late', with its lateness)
* ``quarantine``   messages that failed to parse or lack a field
* ``watermark``    the largest block time read up to the batch
* ``monitor_data`` windows emitted by the batch
* ``commits``      a marker written when the batch is fully applied

A batch reads only partitions of earlier batches and overwrites only its own
partition (dynamic partition overwrite), so a batch re-run after a failure
writes exactly the same rows again and nothing is counted twice. A window is
emitted once, when its end is at or before the watermark, and never changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chainlens import schemas
from chainlens.operators import concentration as conc
from chainlens.operators import feed as feed_ops
from chainlens.operators import late
from chainlens.sources.topics import decode_block_messages

EVENTS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("hash", T.StringType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrived", T.TimestampType()),
        T.StructField("time", T.LongType()),
        T.StructField("miner", T.StringType()),
        T.StructField("rewards", schemas.AMOUNT),
        T.StructField("window_start", T.LongType()),
        T.StructField("window_end", T.LongType()),
        T.StructField("lateness", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
WATERMARK = T.StructType([T.StructField("max_time", T.LongType()), T.StructField("batch_id", T.LongType())])
MONITOR = T.StructType(list(schemas.MONITOR_DATA.fields) + [T.StructField("batch_id", T.LongType())])


@dataclass
class MonitorState:
    """Tables of one monitor's state under ``root``.

    ``buckets`` sets how finely a micro-batch is cut for the running maximum
    of block times (see ``chainlens.operators.ordered``).
    """

    spark: SparkSession
    root: str
    size: int = conc.HOUR
    slide: int | None = None
    delay: int = late.DEFAULT_DELAY
    buckets: int = 4

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _fs_exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def table(self, name: str, schema: T.StructType) -> DataFrame:
        if self._fs_exists(self.path(name)):
            return self.spark.read.schema(schema).parquet(self.path(name))
        return self.spark.createDataFrame([], schema)

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        (
            df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path(name))
        )

    def monitor_data(self) -> DataFrame:
        return self.table("monitor_data", MONITOR).select(*conc.MONITOR_COLUMNS)

    def late_rows(self) -> DataFrame:
        return self.table("events", EVENTS).where("kind = 'late'").select(
            "slot", "msg_offset", "hash", "time", "arrived", "lateness"
        )

    def committed(self, batch_id: int) -> bool:
        return self._fs_exists(f"{self.path('commits')}/batch_id={batch_id}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of raw messages (topic, slot, msg_offset, arrived, value)."""
        if self.committed(batch_id):
            return
        before = F.col("batch_id") < batch_id
        decoded = decode_block_messages(batch.where(F.col("topic") == "btc_block")).persist()
        try:
            self._write(feed_ops.quarantined(decoded), "quarantine", batch_id)
            valid = feed_ops.valid_blocks(decoded)
            history = self.table("events", EVENTS).where(before)
            carried = self.table("watermark", WATERMARK).where(before).agg(F.max("max_time")).first()[0]
            fresh = valid.join(history.select("hash").distinct(), "hash", "left_anti")
            carried_col = None if carried is None else F.lit(carried).cast("long")
            classified = late.classify(fresh, self.size, self.slide, self.delay, carried_col, self.buckets)
            kept = late.open_windows(classified, self.size, self.slide).select(
                F.lit("kept").alias("kind"), "hash", "slot", "msg_offset", "arrived", "time", "miner", "rewards",
                "window_start", "window_end", F.lit(None).cast("long").alias("lateness"),
            )
            dropped = late.late_rows(classified).select(
                F.lit("late").alias("kind"), "hash", "slot", "msg_offset", "arrived", "time",
                F.lit(None).cast("string").alias("miner"), F.lit(None).cast(schemas.AMOUNT).alias("rewards"),
                F.lit(None).cast("long").alias("window_start"), F.lit(None).cast("long").alias("window_end"), "lateness",
            )
            self._write(kept.unionByName(dropped), "events", batch_id)

            batch_max = valid.agg(F.max("time")).first()[0]
            known = [v for v in (carried, batch_max) if v is not None]
            if known:
                new_max = max(known)
                events = self.table("events", EVENTS).where(F.col("batch_id") <= batch_id)
                emitted = self.table("monitor_data", MONITOR).where(before).select(*schemas.MONITOR_KEYS)
                closed = (
                    events.where((F.col("kind") == "kept") & (F.col("window_end") <= F.lit(new_max - self.delay)))
                    .join(emitted, schemas.MONITOR_KEYS, "left_anti")
                )
                rows = conc.window_metrics(conc.aggregate_placed(closed)).select(*conc.MONITOR_COLUMNS)
                self._write(rows, "monitor_data", batch_id)
                self._write(self.spark.createDataFrame([(new_max,)], "max_time long"), "watermark", batch_id)
            self._write(self.spark.createDataFrame([(batch_id,)], "marker long"), "commits", batch_id)
        finally:
            decoded.unpersist()


def start_monitor(
    messages: DataFrame,
    state: MonitorState,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the monitor on a streaming DataFrame of raw messages.

    ``messages`` has topic, slot, msg_offset, arrived and value (see
    ``chainlens.sources.topics.kafka_messages`` for a Kafka subscription).
    The default trigger is a 20-second micro-batch; pass
    ``{"availableNow": True}`` to catch up and stop.
    """
    trigger = trigger or {"processingTime": "20 seconds"}
    return (
        messages.writeStream.foreachBatch(state.process)
        .option("checkpointLocation", state.path("_checkpoint"))
        .trigger(**trigger)
        .start()
    )


def file_messages(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of raw messages from Parquet files dropped into ``folder``, oldest first."""
    return spark.readStream.schema(schemas.FEED).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
