"""Jobs over the feature feed and the stored results: CSV drops, incremental
scoring, refreshing the serving store, and the rule-table check.

Each public query takes ``(spark, folder)`` and returns a DataFrame.  Jobs whose
results are kept write them to a new folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.functions.features import latest_snapshot, clean_typed, with_health
from pickwise.functions.parsing import iso_instant_text
from pickwise.operators.ranking import nest, rank_candidates
from pickwise.operators.scoring import ScoringParams, score_candidates
from pickwise.plans.batch import AS_OF
from pickwise.plans.serving import serving_store_load
from pickwise.rules import scorecard_violations
from pickwise.session import new_work_dir
from pickwise.sources import feature_csv as csv
from pickwise.sources.snapshots import SnapshotStore, read_if_present
from pickwise.sources.store import write_records, write_table
from pickwise.sources.tables import read_rules, read_table

DEFAULT_MARK = "2026-04-03"
# When the default mark was stored.
DEFAULT_MARK_SET_AT = dt.datetime(2026, 4, 4, 8, tzinfo=dt.timezone.utc)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_lines")


def feature_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's data lines split into their 69 positional text fields."""
    return csv.scan_lines(_lines(spark, folder))


def feature_parse_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every field with text that failed to type, and every line with the wrong field count."""
    return csv.parse_errors(csv.scan_lines(_lines(spark, folder)))


def csv_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids found on more than one data line of the drop."""
    return csv.duplicate_customers(csv.scan_lines(_lines(spark, folder)))


def _recommend(users: DataFrame, spark: SparkSession, folder: str, as_of: str = AS_OF,
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Users -> one record per user with the nested top five (empty when none)."""
    rules = read_rules(spark, folder)
    scored = score_candidates(with_health(users), rules, ScoringParams(as_of=as_of), carry=carry)
    ranked = rank_candidates(scored)
    return ranked.select("user_id", "health_tier",
                         F.current_timestamp().alias("computed_at"),
                         nest(F.col("ranked")).alias("candidates"), *carry)


def csv_batch_recommendation(spark: SparkSession, folder: str, as_of: str = AS_OF,
                             out: str | None = None) -> DataFrame:
    """Read a CSV drop, type it, score every user: one explained top five per user.

    The rules are checked first.  One JSON line per user goes to the store in
    ``<out>/records`` (see SnapshotStore), where the new records replace those of
    the last run once they are complete; lines without a customer id go to a new
    folder in ``<out>/set_aside``.  ``out`` is a new folder below the checkpoint
    folder unless given.
    """
    out = out or new_work_dir(spark, "csv-batch")
    scanned = csv.scan_lines(_lines(spark, folder))
    records = _recommend(csv.users_from_lines(scanned), spark, folder, as_of)
    write_table(csv.lines_without_customer(scanned), f"{out}/set_aside/run-{uuid4().hex}")
    return SnapshotStore(spark, f"{out}/records").replace(records)


def scored_after(spark: SparkSession, folder: str, mark: str, as_of: str) -> tuple[DataFrame, dt.date | None]:
    """Results of customers with feature rows after ``mark``, and the greatest date among those rows.

    The filter on ``date_processed`` reaches the Parquet reader (and prunes
    partitions when the table is partitioned by that column).
    """
    feats = read_table(spark, folder, "user_features") \
        .where(F.col("date_processed") > F.lit(mark).cast("date"))
    new_mark = feats.agg(F.max("date_processed")).first()[0]
    out = _recommend(clean_typed(latest_snapshot(feats)), spark, folder, as_of)
    return out.select("user_id", "health_tier", "candidates", "computed_at",
                      F.lit(new_mark).cast("date").alias("new_mark")), new_mark


def incremental_scoring_run(spark: SparkSession, folder: str, as_of: str = AS_OF,
                            out: str | None = None, mark: str | None = None) -> DataFrame:
    """Score only customers with feature rows after the stored mark, then advance it.

    ``out`` keeps the results and marks of all runs; it is a new folder below
    the checkpoint folder unless given.  The mark is written only after the
    results, so a run that stops midway leaves the old mark and a rerun scores
    the same rows.  ``mark`` replaces the stored mark.  With the mark goes the time
    before which its rows were read: late_feature_catchup finds what landed later.
    """
    out = out or new_work_dir(spark, "incremental")
    read_at = dt.datetime.now(dt.timezone.utc)
    scored, new_mark = scored_after(spark, folder, mark or read_mark(spark, f"{out}/marks"), as_of)
    written = write_table(scored, f"{out}/results/run-{uuid4().hex}")
    if new_mark is not None:
        spark.createDataFrame([(new_mark, read_at)], "mark date, set_at timestamp").write.mode("append").parquet(f"{out}/marks")
    return written


def read_mark(spark: SparkSession, mark_path: str, default: str = DEFAULT_MARK) -> str:
    """The stored mark, or ``default`` when none has been written yet."""
    marks = read_if_present(spark, mark_path)
    row = None if marks is None else marks.agg(F.max("mark")).first()
    return str(row[0]) if row and row[0] is not None else default


def late_feature_catchup(spark: SparkSession, folder: str, as_of: str = AS_OF, out: str | None = None) -> DataFrame:
    """Rescore customers whose latest feature row landed after the mark had moved past its date.

    ``out`` is the folder of incremental_scoring_run.  A row is missed if it landed after
    the first mark that covers its date was set, and after the last catch-up.
    The marks stay as they are; a catch-up notes what it has read only after its
    results are written, so each late row is made up for once, and none is lost.
    Only customers with a missed row are read whole.
    """
    out = out or new_work_dir(spark, "catchup")
    features = read_table(spark, folder, "user_features")
    marks = read_if_present(spark, f"{out}/marks")
    set_at = [(dt.date.fromisoformat(DEFAULT_MARK), DEFAULT_MARK_SET_AT)]
    if marks is not None:  # one row for each run
        set_at = [tuple(r) for r in marks.groupBy("mark").agg(F.min("set_at")).orderBy("mark").collect()]
    landed_late = F.lit(False)
    for mark, moment in reversed(set_at):
        landed_late = F.when(F.col("date_processed") <= F.lit(mark), F.col("loaded_at") > F.lit(moment)).otherwise(landed_late)
    done = read_if_present(spark, f"{out}/catchups")
    if done is not None:
        landed_late = landed_late & (F.col("loaded_at") > F.lit(done.agg(F.max("read_until")).first()[0]))
    missed = features.where(landed_late)
    read_until = missed.agg(F.max("loaded_at")).first()[0]
    latest = latest_snapshot(features.join(missed.select("customer_id").distinct(), "customer_id", "left_semi")).where(landed_late)
    times = ("date_processed", "loaded_at")
    scored = _recommend(clean_typed(latest, times), spark, folder, as_of, carry=times)
    written = write_table(scored.select("user_id", "health_tier", "candidates", *times), f"{out}/caught_up/run-{uuid4().hex}")
    if read_until is not None:
        spark.createDataFrame([(read_until,)], "read_until timestamp").write.mode("append").parquet(f"{out}/catchups")
    return written


def store_refresh_keep_fatigue(spark: SparkSession, folder: str, mark: str = DEFAULT_MARK,
                               out: str | None = None) -> DataFrame:
    """Merge a new scoring run into the store, keeping every user's fatigue.

    Rescored users take the new tier, candidates and time; everyone else
    keeps the stored values; fatigue always comes from the old record.  One
    full outer join on user_id.  The merged store is a new snapshot of JSON
    lines in ``out``, a new folder below the checkpoint folder unless given.
    """
    merged = merge_results(serving_store_load(spark, folder), scored_after(spark, folder, mark, AS_OF)[0])
    return write_records(merged, out or new_work_dir(spark, "store"))


def merge_results(store: DataFrame, scored: DataFrame) -> DataFrame:
    """Store records with the candidates of ``scored`` where a user has new ones; fatigue stays."""
    old, new = store.alias("o"), scored.alias("n")
    j = old.join(new, F.col("o.user_id") == F.col("n.user_id"), "full_outer")
    refreshed = F.col("n.user_id").isNotNull()
    empty_fatigue = F.expr("CAST(array() AS array<struct<product:string,shown_count:int,"
                           "shown_at:string,converted:boolean>>)")
    return j.select(
        F.coalesce("n.user_id", "o.user_id").alias("user_id"),
        F.when(refreshed, F.col("n.health_tier")).otherwise(F.col("o.health_tier"))
        .alias("health_tier"),
        F.when(refreshed, iso_instant_text(F.col("n.computed_at")))
        .otherwise(F.col("o.computed_at")).alias("computed_at"),
        F.when(refreshed, F.col("n.candidates")).otherwise(F.col("o.candidates"))
        .alias("candidates"),
        F.coalesce(F.col("o.fatigue"), empty_fatigue).alias("fatigue"),
        refreshed.alias("refreshed"))


def scorecard_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every violation of the rule tables; empty for the shipped rules."""
    return scorecard_violations(read_table(spark, folder, "scorecard_signals"),
                                read_table(spark, folder, "product_policies"))
