"""The chain of a full day: rescore customers, refresh the store, answer the day's requests, keep their fatigue."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.operators.fatigue import compact_state, count_impressions, fold_impressions
from pickwise.operators.feedback import serve_with_feedback
from pickwise.plans.batch import AS_OF
from pickwise.plans.feed import DEFAULT_MARK, merge_results, scored_after
from pickwise.plans.serving import carried_fatigue, fatigue_snapshot_rows, serving_store_load
from pickwise.session import new_work_dir
from pickwise.sources.snapshots import SnapshotStore
from pickwise.sources.store import write_table
from pickwise.sources.tables import read_rules, read_table

RESPONSE_FIELDS = ("product", "final_score", "health_tier", "reason_tokens", "creative_variant", "shown_count_after")


def daily_store_cycle(spark: SparkSession, folder: str, out: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """One full day over the tables of ``folder``: the response to each request.

    ``<out>/store`` keeps the store from day to day: pass the same folder each time
    and the next run goes on from the last one's records and mark.  The first day
    starts from the table ``reco_records``.  Customers with feature rows after the mark
    are rescored; the refreshed store is written and read back, and requests are
    served from it with the fatigue that its records carry.  The store with
    the final fatigue becomes current, together with the new mark, as the
    very last step: a run that stops earlier leaves the old store as it was.
    """
    out = out or new_work_dir(spark, "daily")
    rules = read_rules(spark, folder)
    store = SnapshotStore(spark, f"{out}/store")
    last = store.current()
    before = serving_store_load(spark, folder) if last is None else store.load()
    mark = DEFAULT_MARK if last is None or last["mark"] is None else str(last["mark"])
    scored, new_mark = scored_after(spark, folder, mark, as_of)
    _, refreshed = store.stage(merge_results(before, scored).drop("refreshed"))

    state = carried_fatigue(refreshed)
    served = serve_with_feedback(read_table(spark, folder, "surface_requests"), refreshed, state, rules)
    responses = write_table(served, f"{out}/responses/run-{uuid4().hex}")
    final = fold_impressions(compact_state(state), count_impressions(responses.where("error IS NULL")))
    name, _ = store.stage(fatigue_snapshot_rows(refreshed, final))
    store.commit(name, new_mark or (last and last["mark"]))
    answered = F.col("error").isNull()
    return responses.select("request_id", "user_id", "surface", "error", *(F.when(answered, F.col(c)).alias(c) for c in RESPONSE_FIELDS))
