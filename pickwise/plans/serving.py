"""Serving-side jobs: the serving store, request answering, impressions and fatigue.

Every public function takes ``(spark, folder)`` and returns a DataFrame over the
folder's tables.  Jobs whose results are kept (snapshots, quarantine tables)
write them to a new folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.functions.collections import elements
from pickwise.functions.parsing import ISO_INSTANT_TEXT, iso_instant_text, utc_day
from pickwise.functions.sqltext import text
from pickwise.operators import serving as sv
from pickwise.operators.fatigue import compact_state, count_impressions, fold_impressions, known_products, with_exposure
from pickwise.operators.feedback import serve_with_feedback
from pickwise.operators.ordered import carry_last, gap_sessions
from pickwise.operators.outcomes import compare_arms, outcome_rates
from pickwise.operators.spread import join_spread
from pickwise.plans.batch import ranked
from pickwise.rules import PRODUCTS, SURFACES, RuleSet
from pickwise.session import new_work_dir
from pickwise.sources.store import write_records, write_table
from pickwise.sources.tables import read_rules, read_table

ALL_SURFACES_AT = "2026-04-08T00:00:00Z"
PRODUCT_LIST = ", ".join(text(p) for p in PRODUCTS)


def iso_instant_sql(col: str) -> str:
    """Timestamp of ISO-8601 instant text (Z or offset, optional fraction), else null."""
    return (f"CASE WHEN {col} RLIKE '{ISO_INSTANT_TEXT}' THEN "
            f"try_to_timestamp({col}, \"yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]XXX\") END")


# ---------------------------------------------------------------------------
# Serving store


def serving_store_load(spark: SparkSession, folder: str) -> DataFrame:
    """The serving store: last line per user wins; null lists become empty."""
    return sv.latest_records(read_table(spark, folder, "reco_records"))


def fatigue_unnest(spark: SparkSession, folder: str) -> DataFrame:
    """Fatigue lists carried in stored records as long rows (known products only).

    Within one list a product named twice keeps its later entry; shown_at
    text is parsed as an ISO-8601 instant, anything else is null.
    """
    return carried_fatigue(serving_store_load(spark, folder))


def carried_fatigue(store: DataFrame) -> DataFrame:
    """The fatigue lists of ``store`` as long rows."""
    later_same = ("exists(transform(fatigue, (g, j) -> "
                  "coalesce(j > e.i AND g.product = e.f.product, false)), same -> same)")
    kept = (f"filter(transform(fatigue, (f, i) -> named_struct('i', i, 'f', f)), "
            f"e -> e.f.product IN ({PRODUCT_LIST}) AND NOT {later_same})")
    rows = F.expr(f"transform({kept}, e -> e.f)")
    flat = store.select("user_id", F.inline(elements(rows)))
    return flat.selectExpr("user_id", "product", "shown_count",
                           f"{iso_instant_sql('shown_at')} AS shown_at", "converted")


def fatigue_state_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """One clean fatigue row per (user, known product)."""
    return compact_state(read_table(spark, folder, "fatigue_state"))


# ---------------------------------------------------------------------------
# Requests


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "surface_requests")


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct request classified as VALID, BAD_REQUEST or INVALID_SURFACE."""
    r = sv.validate_requests(sv.distinct_requests(_requests(spark, folder)))
    return r.select("request_id", "user_id", "surface", "status", "surface_norm")


def _valid_with_store(spark: SparkSession, folder: str) -> DataFrame:
    r = sv.validate_requests(sv.distinct_requests(_requests(spark, folder))) \
        .where(F.col("status") == "VALID")
    store = serving_store_load(spark, folder).where(F.col("user_id") != "") \
        .select("user_id", "computed_at", "candidates")
    return join_spread(r, store, "user_id", "request_id")


def request_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The stored result each valid request would be answered from."""
    j = _valid_with_store(spark, folder)
    return j.selectExpr("request_id", "user_id",
                        "coalesce(size(candidates) > 0, false) AS found",
                        "greatest(coalesce(size(candidates), 0), 0) AS n_candidates",
                        "computed_at")


def _serving_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame, RuleSet]:
    return (_requests(spark, folder), serving_store_load(spark, folder),
            read_table(spark, folder, "fatigue_state"), read_rules(spark, folder))


def _served(spark: SparkSession, folder: str) -> DataFrame:
    """Requests joined with the store and fatigue, scored, with the winner chosen."""
    return sv.with_winner(*_serving_inputs(spark, folder))


def serve_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One response or error per distinct request, against the fatigue snapshot."""
    return sv.serve(*_serving_inputs(spark, folder))


def serve_requests_strict(spark: SparkSession, folder: str) -> DataFrame:
    """As serve_requests, but converted products are never served."""
    return sv.serve(*_serving_inputs(spark, folder), strict=True)


def surface_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored candidate of every answerable request, scored for its surface."""
    s = _served(spark, folder).where("size(candidates) > 0")
    rows = F.expr("transform(scored, x -> named_struct('position', CAST(x.position AS INT), "
                  "'product', x.product, 'penalty', x.penalty, 'affinity', x.affinity, "
                  "'final_score', x.final_score))")
    return s.select("request_id", F.inline(elements(rows)))


def serve_all_surfaces(spark: SparkSession, folder: str) -> DataFrame:
    """The winner for every stored user with candidates on each of the five surfaces."""
    rules = read_rules(spark, folder)
    store = sv.store_with_state(serving_store_load(spark, folder),
                                read_table(spark, folder, "fatigue_state"))
    surfaces = F.array(*[F.lit(s) for s in SURFACES])
    per = (store.where("size(candidates) > 0")
           .select("user_id", "candidates", "state", F.explode(surfaces).alias("surface")))
    now = f"CAST({text(ALL_SURFACES_AT)} AS TIMESTAMP)"
    w = sv.pick_winner(sv.score_surface(per, rules, surface="surface", now=now))
    creative = (f"coalesce(try_element_at({sv.creative_map_sql(rules)}, winner.product), "
                f"'{sv.DEFAULT_CREATIVE}')")
    return w.selectExpr("user_id", "surface", "winner.product AS product",
                        "winner.final_score AS final_score", f"{creative} AS creative_variant")


def pin_override_rate(spark: SparkSession, folder: str) -> DataFrame:
    """How often the pinned product wins although another candidate scored higher."""
    s = _served(spark, folder).where("winner IS NOT NULL AND status = 'VALID'")
    pinned = (f"winner.product = '{sv.PINNED}' AND exists(scored, x -> "
              f"x.position != winner.position AND x.final_score > winner.final_score)")
    return (s.selectExpr("upper(surface) AS surface", f"{pinned} AS pinned")
            .groupBy("surface").agg(F.count(F.lit(1)).alias("served"),
                                    F.count_if("pinned").alias("pinned"))
            .withColumn("pin_rate", F.col("pinned") / F.col("served")))


def surface_winner_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Which product wins each surface across all stored users."""
    return (serve_all_surfaces(spark, folder).groupBy("surface", "product")
            .agg(F.count(F.lit(1)).alias("users"), F.avg("final_score").alias("avg_final_score")))


def request_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Daily outcome counts of serving: OK and each error type, with shares."""
    with_ts = _served(spark, folder).select("ts", F.expr(sv.ERROR_SQL).alias("error"))
    daily = (with_ts.select(utc_day(F.col("ts")).alias("day"),
                            F.coalesce("error", F.lit("OK")).alias("outcome"))
             .groupBy("day", "outcome").agg(F.count(F.lit(1)).alias("requests")))
    return daily.withColumn("share", F.col("requests")
                            / F.sum("requests").over(Window.partitionBy("day")))


def late_request_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that reached the platform long after they were made, per day and surface."""
    r = sv.distinct_requests(_requests(spark, folder))
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return (r.select(utc_day(F.col("ts")).alias("day"), "surface", delay.alias("delay"))
            .groupBy("day", "surface")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("delay") > 3600).alias("late"),
                 F.max("delay").alias("max_delay_seconds")))


def _named_requests(spark: SparkSession, folder: str) -> DataFrame:
    return sv.distinct_requests(_requests(spark, folder)) \
        .where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))


def top_requesting_users(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k heaviest requesters of each UTC day, ties by user id.

    Counts are combined map-side per (day, user); the per-day top k then runs
    as a partial window-group limit before its exchange, so a day with many
    users never lands whole in one task.
    """
    counts = (_named_requests(spark, folder).groupBy(utc_day(F.col("ts")).alias("day"), "user_id")
              .agg(F.count(F.lit(1)).alias("requests")))
    w = Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("user_id"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int").alias("rank"), "user_id", "requests"))


def request_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's requests grouped into sessions split by more than ``gap_minutes`` idle.

    A session is named by its first request.  Sessions are found per (user,
    hour) with what is still open carried across hours, so a very active
    account is spread over many tasks instead of one window over its whole
    history.
    """
    r = sv.validate_requests(_named_requests(spark, folder))
    sessions = gap_sessions(r, ["user_id"], "ts", ["request_id"], gap_minutes * 60_000_000, "_sid")
    return (sessions.groupBy("user_id", "_sid")
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 F.count(F.lit(1)).alias("requests"),
                 F.count_distinct(F.when(F.col("status") == "VALID", F.col("surface_norm")))
                 .alias("surfaces"))
            .drop("_sid"))


def _with_version(spark: SparkSession, folder: str, events: DataFrame, event_id: str, version: Column) -> DataFrame:
    """Events (user_id, ts, ...) with ``version``, a value of the stored record that was current at their time.

    An as-of join without pairing every event with every version: record
    versions and events of a user are merged into one time-ordered list
    (versions first on equal times, then by line_no) and each event takes
    the last version before it with a running ``last(ignorenulls)``, computed
    per (user, hour) with a carry across hours so that one busy account does
    not land whole in one task.
    """
    recs = read_table(spark, folder, "reco_records").select(
        "user_id", F.expr(iso_instant_sql("computed_at")).alias("ts"), F.lit(0).alias("kind"), F.col("line_no").alias("ord"), version.alias("rec"))
    others = [c for c in events.columns if c not in ("user_id", "ts")]
    rows = events.select("user_id", "ts", F.lit(1).alias("kind"), F.col(event_id).alias("ord"), F.struct(*others).alias("event"))
    both = recs.where(F.col("ts").isNotNull()).unionByName(rows, allowMissingColumns=True).where(F.col("user_id").isNotNull())
    merged = carry_last(both, ["user_id"], "ts", ["kind", "ord"], F.col("rec"), "version", null_keys=False)
    return merged.where(F.col("kind") == 1).select("user_id", "ts", "event.*", "version")


def _requests_with_version(spark: SparkSession, folder: str) -> DataFrame:
    """Requests with the stored record version current at their time: request_id, user_id, ts, line_no, computed_at."""
    reqs = sv.distinct_requests(_requests(spark, folder)).select("request_id", "user_id", "ts")
    return _with_version(spark, folder, reqs, "request_id", F.struct("line_no", "computed_at")).select("request_id", "user_id", "ts", "version.*")


def request_record_asof(spark: SparkSession, folder: str) -> DataFrame:
    """For each request, the stored record version current at the request's time."""
    return _requests_with_version(spark, folder).drop("ts")


def record_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """How old stored results are when requests are answered, per UTC day."""
    versions = _requests_with_version(spark, folder)
    age = ((F.unix_micros("ts") - F.unix_micros(F.expr(iso_instant_sql("computed_at"))))
           / F.lit(3_600_000_000.0))
    rows = versions.select(utc_day(F.col("ts")).alias("day"), F.col("line_no").isNotNull().alias("m"),
                    age.alias("age"))
    return rows.groupBy("day").agg(
        F.count_if("m").alias("requests"),
        F.avg(F.when(F.col("m"), F.col("age"))).alias("avg_age_hours"),
        F.count_if(F.col("m") & (F.col("age") > 24)).alias("stale"),
        F.count_if(~F.col("m")).alias("no_record"))


# ---------------------------------------------------------------------------
# Impressions and fatigue


def _marked_impressions(spark: SparkSession, folder: str) -> DataFrame:
    imp = read_table(spark, folder, "impressions").dropDuplicates(["impression_id"])
    known_users = serving_store_load(spark, folder).select(
        "user_id", F.lit(True).alias("_known"))
    j = join_spread(imp, known_users, "user_id", "impression_id")
    reason = (f"CASE WHEN product IS NULL OR product NOT IN ({PRODUCT_LIST}) THEN 'UNKNOWN_PRODUCT' "
              f"WHEN _known IS NULL THEN 'UNKNOWN_USER' END")
    return j.selectExpr("impression_id", "request_id", "user_id", "product", "surface", "ts",
                        f"({reason}) IS NULL AS valid", f"{reason} AS reason")


def clean_impressions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Deduplicated impressions, each marked valid or quarantined with its reason.

    Written once to ``out`` (a new folder below the checkpoint folder unless
    given), split by ``valid``: the subfolder ``valid=false`` is the quarantine table.
    """
    return write_table(_marked_impressions(spark, folder), out or new_work_dir(spark, "impressions"), by=("valid",))


def _valid_impressions(spark: SparkSession, folder: str) -> DataFrame:
    return _marked_impressions(spark, folder).where("valid")


def _counted_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid impressions per user and product: their number and the latest time.

    They are counted before users are looked up in the store, so a very active
    account has at most one row per product in that join.
    """
    imp = known_products(read_table(spark, folder, "impressions").dropDuplicates(["impression_id"]))
    known_users = serving_store_load(spark, folder).select("user_id")
    return count_impressions(imp).join(known_users, "user_id", "left_semi")


def impressions_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily impression volume and reach per surface and product."""
    v = _valid_impressions(spark, folder)
    return (v.groupBy(utc_day(F.col("ts")).alias("day"), "surface", "product")
            .agg(F.count(F.lit(1)).alias("impressions"),
                 F.count_distinct("user_id").alias("users")))


def approx_daily_reach(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """Distinct users reached per day and surface, by HyperLogLog++ (relative error ``rsd``)."""
    imp = read_table(spark, folder, "impressions").dropDuplicates(["impression_id"])
    return (imp.groupBy(utc_day(F.col("ts")).alias("day"), "surface")
            .agg(F.count(F.lit(1)).alias("impressions"),
                 F.approx_count_distinct("user_id", rsd).alias("reach")))


def repeat_impression_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """How soon a product is shown again to the same user: min and median gap in seconds.

    Gaps come from ``lag`` over each (user, product) in time order.  The
    exact median is read from the middle of the sorted gaps: each gap gets
    its rank counted from the smallest and from the largest (the two orders
    are exact reverses, ties broken by impression id), and the middle gaps
    are those whose two ranks differ by at most one.  Every window here is a
    running one, so a group is streamed through its sort and never held in
    memory, however many impressions one user has.
    """
    v = _valid_impressions(spark, folder).select("user_id", "product", "ts", "impression_id")
    key = ["user_id", "product"]
    by_time = Window.partitionBy(*key).orderBy("ts", "impression_id")
    gaps = v.withColumn("gap", (F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(by_time)))
                        / F.lit(1_000_000.0)).where(F.col("gap").isNotNull())
    up = Window.partitionBy(*key).orderBy("gap", "impression_id")
    down = Window.partitionBy(*key).orderBy(F.col("gap").desc(), F.col("impression_id").desc())
    ranked = (gaps.withColumn("r_up", F.row_number().over(up))
              .withColumn("r_down", F.row_number().over(down)))
    mid = F.abs(F.col("r_up") - F.col("r_down")) <= 1
    return (ranked.groupBy(*key).agg(
        (F.count(F.lit(1)) + 1).alias("impressions"), F.min("gap").alias("min_gap_seconds"),
        F.avg(F.when(mid, F.col("gap"))).alias("median_gap_seconds")))


def fatigue_rebuild_from_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """The whole fatigue state rebuilt from valid impressions alone."""
    empty = spark.createDataFrame(
        [], "user_id string, product string, shown_count int, shown_at timestamp, "
            "converted boolean")
    return fold_impressions(empty, _counted_impressions(spark, folder))


def impression_fatigue_update(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The compacted fatigue state with a batch of valid impressions folded in.

    Written as a new snapshot to ``out``, a new folder below the checkpoint folder unless given.
    """
    start = compact_state(read_table(spark, folder, "fatigue_state"))
    updated = fold_impressions(start, _counted_impressions(spark, folder))
    return write_table(updated, out or new_work_dir(spark, "fatigue"))


def conversion_fatigue_update(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The fatigue state with impressions and logged conversions folded in.

    A conversion counts for the user and product of its impression and is never
    cleared, so a product taken up is no longer recommended.  Written as a new
    snapshot to ``out``, a new folder below the checkpoint folder unless given.
    """
    start = compact_state(read_table(spark, folder, "fatigue_state"))
    updated = fold_impressions(start, _counted_impressions(spark, folder), clear_converted=False)
    conversions = read_table(spark, folder, "impression_clicks").where("converted_at IS NOT NULL")
    taken_up = (_valid_impressions(spark, folder).join(conversions, "impression_id", "left_semi")
                .select("user_id", "product").distinct().withColumn("taken_up", F.lit(True)))
    flagged = updated.join(taken_up, ["user_id", "product"], "left").select(
        "user_id", "product", "shown_count", "shown_at",
        (F.col("converted") | F.col("taken_up").isNotNull()).alias("converted"))
    return write_table(flagged, out or new_work_dir(spark, "fatigue"))


def surface_ctr_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Click-through and conversion rate of each surface per UTC day of the impression.

    However many clicks an impression has, and however late they came, it
    counts once, on its own day.
    """
    imp = read_table(spark, folder, "impressions").dropDuplicates(["impression_id"])
    return outcome_rates(imp, read_table(spark, folder, "impression_clicks"), utc_day(F.col("ts")).alias("day"), "surface")


def propensity_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Click and conversion rates per product and band of ten points of the propensity that was stored when it was shown.

    Impressions without a stored score of that time for their product are left out.
    """
    scores = F.transform("candidates", lambda c: F.struct(c["product"].alias("product"), c["propensity_score"].alias("score")))
    shown = _valid_impressions(spark, folder).select("impression_id", "user_id", "product", "ts")
    known = _with_version(spark, folder, shown, "impression_id", F.struct(scores.alias("scores")))
    own = F.try_element_at(F.filter("version.scores", lambda c: c["product"] == F.col("product")), F.lit(1))["score"]
    banded = known.withColumn("score", own).where("abs(score) < double('inf')")  # NaN is greater
    band = (F.floor(F.col("score") / 10) * 10).cast("int").alias("band")
    return outcome_rates(banded, read_table(spark, folder, "impression_clicks"), "product", band)


def fatigue_response(spark: SparkSession, folder: str) -> DataFrame:
    """Click and conversion rates by how often a product had been shown to the user, and whether within the last day.

    Counts end at the product's impression cap.  The rates tell where to set caps and penalties.
    """
    caps = F.create_map(*(F.lit(v) for p in read_rules(spark, folder).policies for v in (p.product, int(p.max_impressions))))
    shown = with_exposure(clean_impressions(spark, folder).where("valid"), fatigue_state_compaction(spark, folder))
    recent = F.coalesce(F.col("last_shown") > F.col("ts") - F.expr("INTERVAL 24 HOURS"), F.lit(False))
    grouped = shown.withColumns({"shown_before": F.least("shown_before", caps[F.col("product")]).cast("int"), "recent": recent})
    return outcome_rates(grouped, read_table(spark, folder, "impression_clicks"), "product", "shown_before", "recent")


def rule_experiment_readout(spark: SparkSession, folder: str, salt: str = "rules_b:") -> DataFrame:
    """Click and conversion rates of both arms of a rule experiment per surface, and how sure their difference is.

    A user is in arm B if the first bit of the SHA-256 hash of ``salt`` and the user's id is set.
    """
    in_b = F.substring(F.sha2(F.concat(F.lit(salt), F.col("user_id")), 256), 1, 1) >= "8"
    imp = read_table(spark, folder, "impressions").dropDuplicates(["impression_id"])
    return compare_arms(imp, read_table(spark, folder, "impression_clicks"), in_b)


def fatigue_saturation(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, how many (user, product) pairs reached the impression cap."""
    rules = read_rules(spark, folder)
    caps = ", ".join(f"{text(p.product)}, {int(p.max_impressions)}" for p in rules.policies)
    c = fatigue_state_compaction(spark, folder)
    return (c.selectExpr("product", f"shown_count >= try_element_at(map({caps}), product) AS hit")
            .groupBy("product").agg(F.count(F.lit(1)).alias("pairs"),
                                    F.count_if("hit").alias("at_cap"))
            .withColumn("share_at_cap", F.col("at_cap") / F.col("pairs")))


def conversion_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion rate per product among users who were shown it."""
    c = fatigue_state_compaction(spark, folder).where(F.col("shown_count") >= 1)
    return (c.groupBy("product").agg(F.count(F.lit(1)).alias("shown"),
                                     F.count_if("converted").alias("converted"))
            .withColumn("conversion_rate", F.col("converted") / F.col("shown")))


def impression_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Logged impressions against the served answer of the same request, per surface."""
    served = serve_requests(spark, folder).where(F.col("error").isNull()) \
        .select("request_id", F.col("product").alias("served"))
    v = _valid_impressions(spark, folder).where(F.col("request_id").isNotNull())
    j = v.join(served, "request_id")
    return (j.groupBy("surface").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(F.col("product") == F.col("served")).alias("matched"))
        .withColumn("mismatched", F.col("impressions") - F.col("matched")))


def impressions_without_request(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions per day, and how many cannot be tied to a logged request."""
    imp = read_table(spark, folder, "impressions").dropDuplicates(["impression_id"])
    ids = _requests(spark, folder).select("request_id").distinct() \
        .withColumn("_logged", F.lit(True))
    # Impressions without a request id match nothing, so they needn't meet in one task of the join.
    unknown = imp.where("request_id IS NULL").withColumn("_logged", F.lit(None).cast("boolean"))
    j = imp.where("request_id IS NOT NULL").join(ids, "request_id", "left").unionByName(unknown)
    return (j.groupBy(utc_day(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("impressions"),
                 F.count_if(F.col("_logged").isNotNull()).alias("with_request"))
            .withColumn("orphans", F.col("impressions") - F.col("with_request")))


# ---------------------------------------------------------------------------
# Store quality and refresh


def stored_record_validation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Serving-store lines that break the record rules, with every problem named.

    They are written to ``out``, the quarantine table: a new folder below the
    checkpoint folder unless given.
    """
    rules = read_rules(spark, folder)
    credit = ", ".join(text(p) for p in rules.credit_products()) or "''"
    recs = read_table(spark, folder, "reco_records")
    checks = [
        ("NULL_USER", "user_id IS NULL"),
        ("BAD_TIER", "NOT coalesce(health_tier IN ('HEALTHY', 'NEUTRAL', 'STRESSED'), false)"),
        ("BAD_COMPUTED_AT", f"({iso_instant_sql('computed_at')}) IS NULL"),
        ("NO_CANDIDATES", "coalesce(size(candidates), 0) <= 0"),
        ("TOO_MANY_CANDIDATES", "coalesce(size(candidates), 0) > 5"),
        ("UNKNOWN_PRODUCT", f"coalesce(exists(candidates, c -> NOT coalesce(c.product IN ({PRODUCT_LIST}), false)), false) "
                            f"OR coalesce(exists(fatigue, f -> NOT coalesce(f.product IN ({PRODUCT_LIST}), false)), false)"),
        ("DUPLICATE_CREDIT", f"coalesce(size(filter(candidates, c -> c.product IN ({credit}))), 0) > 1"),
        ("BAD_SHOWN_AT", f"coalesce(exists(fatigue, f -> f.shown_at IS NOT NULL AND "
                         f"({iso_instant_sql('f.shown_at')}) IS NULL), false)"),
    ]
    problems = "array_compact(array(" + ", ".join(
        f"CASE WHEN {cond} THEN '{code}' END" for code, cond in checks) + "))"
    flagged = recs.selectExpr("line_no", "user_id", f"{problems} AS problems").where("size(problems) > 0")
    return write_table(flagged, out or new_work_dir(spark, "quarantined-records"))


def fatigue_snapshot_rows(store: DataFrame, fatigue_state: DataFrame) -> DataFrame:
    """Store rows with ``fatigue`` replaced by the user's compacted state, sorted by product."""
    c = compact_state(fatigue_state)
    lists = (c.select("user_id", F.struct(
        "product", "shown_count", iso_instant_text(F.col("shown_at")).alias("shown_at"),
        "converted").alias("f"))
        .groupBy("user_id").agg(F.sort_array(F.collect_list("f")).alias("fat")))
    return (store.join(lists, "user_id", "left")
            .selectExpr("user_id", "health_tier", "computed_at", "candidates",
                        f"coalesce(fat, {sv.EMPTY_FATIGUE}) AS fatigue"))


def fatigue_snapshot_write(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The serving store with each user's current compacted fatigue attached.

    Written as JSON lines to ``out``, a new folder below the checkpoint folder unless given.
    """
    rows = fatigue_snapshot_rows(serving_store_load(spark, folder), read_table(spark, folder, "fatigue_state"))
    return write_records(rows, out or new_work_dir(spark, "store"))


def store_version_diff(spark: SparkSession, folder: str, cutoff: str = ALL_SURFACES_AT) -> DataFrame:
    """Candidates added, dropped or moved since the store as it stood before ``cutoff``."""
    records = read_table(spark, folder, "reco_records")
    before = records.where(f"({iso_instant_sql('computed_at')}) < CAST({text(cutoff)} AS TIMESTAMP)")
    return sv.diff_stores(sv.latest_records(before), sv.latest_records(records))


def top1_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whose first product changed between the stored results and a fresh run."""
    old = serving_store_load(spark, folder).selectExpr(
        "user_id", "try_element_at(candidates, 1).product AS old_product")
    fresh = ranked(spark, folder).select(
        "user_id", F.try_element_at("ranked", F.lit(1))["product"].alias("new_product"))
    j = old.join(fresh, "user_id")
    return j.select("user_id", "old_product", "new_product",
                    (~F.col("old_product").eqNullSafe(F.col("new_product"))).alias("changed"))


def serve_requests_with_feedback(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each user's requests served in time order, each answer fatiguing the next.

    Responses go to ``<out>/responses`` and the fatigue state after all of them
    to ``<out>/fatigue_state``; ``out`` is a new folder below the checkpoint
    folder unless given.  The state is derived from the written responses.
    """
    out = out or new_work_dir(spark, "feedback")
    requests, store, state, rules = _serving_inputs(spark, folder)
    responses = write_table(serve_with_feedback(requests, store, state, rules), f"{out}/responses")
    served = count_impressions(responses.where("error IS NULL"))
    write_table(fold_impressions(compact_state(state), served), f"{out}/fatigue_state")
    return responses.drop("ts")
