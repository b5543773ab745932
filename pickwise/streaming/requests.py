"""Streaming jobs over the request log: hourly counts and live serving.

Both read requests as a stream in arrival order, keep their progress and
state in a checkpoint, and resume from it after a stop without answering or
counting any request twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pickwise.operators import serving as sv
from pickwise.operators.fatigue import compact_state
from pickwise.operators.feedback import serve_with_feedback
from pickwise.rules import RuleSet
from pickwise.streaming.batches import BatchResults, RunningTable

REQUEST_SCHEMA = ("request_id bigint, user_id string, surface string, ts timestamp, "
                  "received_at timestamp")

HOUR_US = 3600 * 1_000_000
# A request counts in its hour when it arrives at most this long after the hour ends.
LATE_AFTER_US = 2 * HOUR_US
# How far out of order requests may arrive.
DISORDER = "10 minutes"


def read_request_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet request files that ``path`` (a pattern) names, as a stream."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def hourly_request_counts(requests: DataFrame) -> DataFrame:
    """Valid requests per UTC hour of ``ts`` and surface, late arrivals dropped.

    A request counts only when ``received_at`` is at most two hours after
    its hour ends; copies of a request count once.  The clock of the stream is the time of
    arrival, so no request's ``ts``, however far in the future, makes others late.
    The total of an hour and surface waits in state until nothing more can count in it, and is emitted once.
    """
    valid = sv.validate_requests(requests.withWatermark("received_at", DISORDER)).where("status = 'VALID'")
    hour = F.expr(f"unix_micros(ts) - pmod(unix_micros(ts), {HOUR_US})")
    on_time = valid.withColumn("hour_us", hour).where(F.unix_micros("received_at") <= F.col("hour_us") + HOUR_US + LATE_AFTER_US)
    counted = on_time.dropDuplicates(["request_id", "received_at"]).select("hour_us", F.col("surface_norm").alias("surface"), "received_at")
    totals = counted.groupBy("hour_us", "surface").applyInPandasWithState(
        _total_when_final, "hour_us long, surface string, requests long", "n long", "append", GroupStateTimeout.EventTimeTimeout)
    return totals.select(F.timestamp_micros("hour_us").alias("window_start"), "surface", "requests")


def _total_when_final(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Count the requests of one hour and surface; emit the total when the clock has passed the last arrival that counts."""
    total = (state.get[0] if state.exists else 0) + sum(map(len, arrived))
    final_ms = (int(key[0]) + HOUR_US + LATE_AFTER_US) // 1000 + 1
    if state.hasTimedOut or state.getCurrentWatermarkMs() >= final_ms:
        if state.exists:
            state.remove()
        yield pd.DataFrame({"hour_us": [key[0]], "surface": [key[1]], "requests": [total]})
    else:
        state.update((total,))
        state.setTimeoutTimestamp(final_ms)


def start_to_table(stream: DataFrame, out: str, checkpoint: str, mode: str = "append",
                   available_now: bool = True):
    """Write a stream to Parquet files under ``out`` with exactly-once progress."""
    writer = (stream.writeStream.format("parquet").outputMode(mode)
              .option("checkpointLocation", checkpoint).option("path", out))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


RESPONSE_SCHEMA = ("request_id bigint, user_id string, surface string, error string, "
                   "product string, final_score double, health_tier string, "
                   "reason_tokens array<string>, creative_variant string, computed_at string, "
                   "shown_count_after int")


def serve_batches(requests: DataFrame, store: DataFrame, fatigue_state: DataFrame, rules: RuleSet,
                  out: str, checkpoint: str, available_now: bool = True):
    """Answer a request stream, with each user's fatigue carried from batch to batch.

    Within a batch a user's requests are served in (received_at, request_id) order by the
    ordered fold of batch serving, which sorts on disk and holds one user's
    counters, never a user's requests.  ``<out>/responses`` keeps the answers of complete
    batches, ``<out>/state`` the counters, which never expire.  A batch that is tried
    again after a stop starts from the counters before it, so it gives the same answers.
    """
    counters(requests.sparkSession, out).begin(compact_state(fatigue_state))

    def serve(batch: DataFrame, batch_id: int) -> None:
        state, responses = counters(batch.sparkSession, out), BatchResults(batch.sparkSession, f"{out}/responses")
        batch = batch.persist()  # read for answers and for errors
        folder, served = responses.stage(serve_with_feedback(batch, store, state.before(batch_id), rules, order_by="received_at", distinct=True))
        batch.unpersist()
        shown = served.where("error IS NULL").groupBy("user_id", "product").agg(
            F.max("shown_count_after").alias("shown_count"), F.max_by("ts", "shown_count_after").alias("shown_at"), F.lit(False).alias("converted"))
        state.add(batch_id, shown)
        responses.commit(batch_id, folder)

    writer = (requests.dropDuplicates(["request_id"]).writeStream.foreachBatch(serve)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def counters(spark: SparkSession, out: str) -> RunningTable:
    """The fatigue counters that ``serve_batches`` keeps below ``out``."""
    return RunningTable(spark, f"{out}/state", ("user_id", "product"))
