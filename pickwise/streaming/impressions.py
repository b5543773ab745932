"""Keeping the fatigue state current from a stream of impressions.

Impressions arrive in any order and may be delivered twice.  The stream
keeps one running (count, last time) per (user, product) in Spark's state
store, deduplicates impression ids without expiry, and keeps the changed
counters in a running table, where a batch that is tried again after a stop
counts once.  The current state is the starting snapshot plus the latest counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.functions.sqltext import text
from pickwise.operators.fatigue import fold_impressions
from pickwise.rules import PRODUCTS
from pickwise.streaming.batches import MERGE_EVERY, RunningTable

IMPRESSION_SCHEMA = ("impression_id bigint, request_id bigint, user_id string, product string, "
                     "surface string, ts timestamp")


def read_impression_stream(spark: SparkSession, path: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet impression files that ``path`` (a pattern) names, as a stream."""
    reader = spark.readStream.schema(IMPRESSION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def impression_counters(impressions: DataFrame, known_users: DataFrame) -> DataFrame:
    """Running (impressions, last ts) per (user, product) over counted impressions.

    Counted: a known product name (exact case) and a user present in the
    serving store (a stream-static join).  Each impression id counts once.
    """
    products = ", ".join(text(p) for p in PRODUCTS)
    counted = (impressions.where(F.expr(f"product IN ({products})"))
               .join(known_users.select("user_id").distinct(), "user_id", "left_semi")
               .dropDuplicates(["impression_id"]))
    return (counted.groupBy("user_id", "product")
            .agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("last_ts")))


def start_counters(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                   merge_every: int = MERGE_EVERY):
    """Keep the changed counters of each micro-batch in the running table ``out``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        RunningTable(batch.sparkSession, out, ("user_id", "product"), merge_every).add(batch_id, batch)

    writer = (stream.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_state(start: DataFrame, counters_path: str) -> DataFrame:
    """Starting compacted state plus the latest counters kept by the stream."""
    latest = RunningTable(start.sparkSession, counters_path, ("user_id", "product")).before()
    if latest is None:
        return start
    return fold_impressions(start, latest)
