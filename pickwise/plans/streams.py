"""Streaming jobs run over a data folder's tables.

Each function starts the streaming query on the folder's table read as a
stream, runs it to the end of the available input (``availableNow``) with
its checkpoint in a new folder under the session's checkpoint root, and
returns the written result as a DataFrame.  Pass ``work`` to reuse a
checkpoint: a rerun then resumes where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pickwise.operators.fatigue import compact_state
from pickwise.plans.serving import serving_store_load
from pickwise.session import new_work_dir
from pickwise.sources.tables import read_rules, read_table, stream_path
from pickwise.streaming import impressions as imp
from pickwise.streaming import requests as rq
from pickwise.streaming.batches import BatchResults
from pickwise.streaming.outcomes import read_events, settle_outcomes


def run_hourly_request_counts(spark: SparkSession, source: str,
                              work: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the hourly request counts over request files in ``source``; return final windows.

    Only windows the watermark has closed are written; on a live stream the
    newest hours follow as later requests arrive.
    """
    work = work or new_work_dir(spark, "hourly-requests")
    stream = rq.hourly_request_counts(
        rq.read_request_stream(spark, source, max_files_per_trigger))
    q = rq.start_to_table(stream, f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.schema("window_start timestamp, surface string, requests bigint") \
        .parquet(f"{work}/out")


def impression_fatigue_stream(spark: SparkSession, folder: str, work: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Fatigue state kept current from the impression log read as a stream."""
    work = work or new_work_dir(spark, "impression-fatigue")
    known = serving_store_load(spark, folder).select("user_id")
    counters = imp.impression_counters(
        imp.read_impression_stream(spark, stream_path(folder, "impressions"), max_files_per_trigger),
        known)
    q = imp.start_counters(counters, f"{work}/counters", f"{work}/checkpoint")
    q.awaitTermination()
    start = compact_state(read_table(spark, folder, "fatigue_state"))
    return imp.current_state(start, f"{work}/counters")


def serve_request_stream(spark: SparkSession, folder: str, work: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Responses to the request log read as a stream, fatigue carried across batches."""
    work = work or new_work_dir(spark, "serve-stream")
    stream = rq.read_request_stream(spark, stream_path(folder, "surface_requests"), max_files_per_trigger)
    q = rq.serve_batches(stream, serving_store_load(spark, folder), read_table(spark, folder, "fatigue_state"),
                         read_rules(spark, folder), work, f"{work}/checkpoint")
    q.awaitTermination()
    return BatchResults(spark, f"{work}/responses").load(rq.RESPONSE_SCHEMA)


def impression_outcome_stream(spark: SparkSession, folder: str, work: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Whether each impression was converted, clicked or neither, from both logs read as streams.

    Impressions whose window is still open when the input ends are returned with
    their outcome so far, but stay open for a later run with the same ``work``.
    """
    work = work or new_work_dir(spark, "impression-outcomes")
    events = read_events(spark, stream_path(folder, "impressions"), stream_path(folder, "impression_clicks"), max_files_per_trigger)
    log = settle_outcomes(events, f"{work}/outcomes", f"{work}/checkpoint")
    return log.settled().unionByName(log.waiting())
