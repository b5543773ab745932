"""What became of every impression, settled while impressions and clicks stream in.

An impression waits until no click can reach its window any more, and is then
written once.  A click that comes before its impression waits for it.  Only these
two are carried from batch to batch.  A batch counts when its line in ``batches``
is written: one that is tried again after a stop starts from the same state.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pickwise.sources.snapshots import read_if_present
from pickwise.streaming.impressions import read_impression_stream

CLICK_SCHEMA = "impression_id bigint, clicked_at timestamp, converted_at timestamp"
IMPRESSION_STATE = "impression_id bigint, user_id string, product string, surface string, ts timestamp, clicked_at timestamp, converted_at timestamp"
OUTCOME = "CASE WHEN converted_at IS NOT NULL THEN 'CONVERTED' WHEN clicked_at IS NOT NULL THEN 'CLICKED' ELSE 'NONE' END AS outcome"
ACTIONS = ("clicked_at", "converted_at")
NOTHING_YET = -(2**63)


def read_events(spark: SparkSession, impressions: str, clicks: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Impression and click files as one stream; a click has no ``ts``.  Each kind's files must follow in time order."""
    reader = spark.readStream.schema(CLICK_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    acted = reader.parquet(clicks).where("coalesce(clicked_at, converted_at) IS NOT NULL")
    shown = read_impression_stream(spark, impressions, max_files_per_trigger).where("ts IS NOT NULL").drop("request_id")
    return shown.unionByName(acted, allowMissingColumns=True)


class OutcomeLog:
    """Settled impressions below ``root``, and what still waits.

    An action counts from ``before`` an impression to ``after`` it, both ends included.
    """

    def __init__(self, spark: SparkSession, root: str, before: str = "10 MINUTES", after: str = "2 DAYS"):
        self.spark, self.root, self.before, self.after = spark, root, f"INTERVAL {before}", f"INTERVAL {after}"

    def _batches(self, until: int | None = None) -> list[Row]:
        """The complete batches before ``until``, in order; of one that was tried twice, the last try."""
        done = read_if_present(self.spark, f"{self.root}/batches")
        if done is None:
            return []
        last = done.groupBy("batch_id").agg(F.max_by(F.struct("folder", "shown_until", "acted_until"), "done_at").alias("last"))
        rows = last.select("batch_id", "last.*").orderBy("batch_id").collect()
        return [r for r in rows if until is None or r["batch_id"] < until]

    def _read(self, name: str, schema: str, batches: list[Row]) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{b['folder']}/{name}" for b in batches))

    def _impressions(self, waiting: bool, batches: list[Row]) -> DataFrame:
        return self._read("impressions", f"{IMPRESSION_STATE}, waiting boolean", batches).where(F.col("waiting") == waiting).drop("waiting")

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Take in a batch, write the impressions whose window has closed, and keep the rest."""
        last = self._batches(batch_id)[-1:]
        clicks = self._read("clicks", CLICK_SCHEMA, last).union(events.where("ts IS NULL").select("impression_id", *ACTIONS)).distinct()
        shown = self._impressions(True, last).unionByName(events.where("ts IS NOT NULL"))
        own = F.min_by(F.struct("user_id", "product", "surface", "ts"), "ts").alias("shown")  # copies of an impression are one
        shown = shown.groupBy("impression_id").agg(own, *(F.min(a).alias(a) for a in ACTIONS)).select("impression_id", "shown.*", *ACTIONS)
        in_window = {a: f"CASE WHEN c.{a} BETWEEN ts - {self.before} AND ts + {self.after} THEN c.{a} END" for a in ACTIONS}
        found = shown.alias("s").join(clicks.alias("c"), "impression_id").groupBy("impression_id").agg(*(F.min(F.expr(in_window[a])).alias(a) for a in ACTIONS))
        known = shown.alias("s").join(found.alias("f"), "impression_id", "left").select(
            "impression_id", "user_id", "product", "surface", "ts", *(F.least(f"s.{a}", f"f.{a}").alias(a) for a in ACTIONS))

        # How far both kinds of event have come, in microseconds.
        acted = F.when(F.col("ts").isNull(), F.unix_micros(F.least(*ACTIONS)))
        now = events.agg(F.max(F.unix_micros("ts")).alias("shown_until"), F.max(acted).alias("acted_until")).first()
        shown_until, acted_until = (max((r[c] for r in [now, *last] if r[c] is not None), default=NOTHING_YET) for c in ("shown_until", "acted_until"))
        folder = uuid4().hex
        waiting = F.expr(f"unix_micros(ts + {self.after})") >= acted_until
        known.withColumn("waiting", waiting).write.parquet(f"{self.root}/{folder}/impressions")
        awaited = F.unix_micros(F.greatest(*ACTIONS) + F.expr(self.before)) >= shown_until
        clicks.where(awaited).write.parquet(f"{self.root}/{folder}/clicks")
        done = self.spark.createDataFrame([(batch_id, folder, shown_until, acted_until)], "batch_id bigint, folder string, shown_until bigint, acted_until bigint")
        done.withColumn("done_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.root}/batches")

    def settled(self) -> DataFrame:
        """Impressions whose window has closed, with their outcome."""
        return self._impressions(False, self._batches()).selectExpr("*", OUTCOME)

    def waiting(self) -> DataFrame:
        """Impressions whose window is open, with their outcome so far."""
        return self._impressions(True, self._batches()[-1:]).selectExpr("*", OUTCOME)


def settle_outcomes(events: DataFrame, root: str, checkpoint: str) -> OutcomeLog:
    """Settle all events that have come since the last run with this checkpoint."""
    query = (events.writeStream.foreachBatch(lambda batch, batch_id: OutcomeLog(batch.sparkSession, root).add(batch, batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return OutcomeLog(events.sparkSession, root)
