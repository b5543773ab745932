"""Nightly batch jobs: features, health, eligibility, scoring and the top five.

Every public function here takes ``(spark, folder)`` -- a folder holding the
input tables -- and returns a lazy DataFrame.  All of them share one plan
shape: scan ``user_features`` (pruned to the columns used), keep the latest
snapshot per customer (the only exchange), then row-local projections over
each user's row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.functions.features import (
    FEATURE_FIELDS, clean_typed, derived_columns, latest_snapshot, latest_users, with_health,
)
from pickwise.functions.collections import elements
from pickwise.functions.parsing import iso_date, trim_control
from pickwise.functions.signals import eligibility_predicates, signal_value
from pickwise.functions.sqltext import text
from pickwise.operators.drift import daily_drift
from pickwise.operators.fatigue import state_by_user
from pickwise.operators.ranking import nest, rank_candidates, ranked_rows
from pickwise.operators.scoring import (
    ScoringParams, score_candidates, score_inputs, signal_map, with_signal_inputs,
)
from pickwise.rules import PRODUCTS, RuleSet, load_rules, require_valid_rules, with_changes, with_signal
from pickwise.sources.tables import read_rules, read_table

AS_OF = "2026-04-08"
FATIGUE_NOW = "2026-04-08T00:00:00Z"

CANDIDATE_TYPE = ("array<struct<product:string,propensity_score:double,"
                  "pre_surface_score:double,health_tier:string,reason_tokens:array<string>>>")


def users(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Latest snapshot per customer, typed for scoring, with health score and tier."""
    return with_health(latest_users(read_table(spark, folder, "user_features"), keep))


def scored(spark: SparkSession, folder: str, *, rules: RuleSet | None = None,
           with_fatigue: bool = False, only_kept: bool = True,
           params: ScoringParams | None = None, user_rows: DataFrame | None = None,
           carry: tuple[str, ...] = ()) -> DataFrame:
    """``user_id, health_tier, cands`` for every user of the folder."""
    rules = rules or read_rules(spark, folder)
    params = params or ScoringParams(as_of=AS_OF, fatigue_now=FATIGUE_NOW)
    u = user_rows if user_rows is not None else users(spark, folder)
    if with_fatigue:
        u = u.join(state_by_user(read_table(spark, folder, "fatigue_state")), "user_id", "left")
    return score_candidates(u, rules, params, with_fatigue, only_kept, carry)


def ranked(spark: SparkSession, folder: str, *, limit: int | None = None,
           with_fatigue: bool = False, **kw) -> DataFrame:
    """``user_id, health_tier, ranked``: arbitrated candidates in rank order."""
    s = scored(spark, folder, with_fatigue=with_fatigue, **kw)
    carry = kw.get("carry", ())
    return rank_candidates(s, limit=limit).select("user_id", "health_tier", "ranked", *carry)


def _flat_ranked(r: DataFrame, pos_name: str, fields: list[str]) -> DataFrame:
    """One row per ranked candidate, built inside the generator.

    The rows are assembled by ``transform`` before ``inline`` so that no
    struct-field extraction sits above the generator (the optimizer would
    push each extraction back into the ranking projection and copy it).
    """
    return ranked_rows(r, pos_name, fields)


# ---------------------------------------------------------------------------
# Health and derived features


def health_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Financial health score (0..100) and tier per user."""
    return users(spark, folder).select("user_id", "health_score", "health_tier")


def derived_features(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus cash, debt-to-income, average UPI ticket, bill urgency and rent proxy."""
    u = latest_users(read_table(spark, folder, "user_features"))
    return u.select("user_id", *derived_columns())


def scoring_signals(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Every rule input per user, in long form: (user_id, input, value)."""
    rules = read_rules(spark, folder)
    u = latest_users(read_table(spark, folder, "user_features"))
    pairs = F.array(*[F.struct(F.lit(i).alias("input"), signal_value(i, as_of).alias("value"))
                      for i in rules.inputs()])
    return u.select("user_id", F.inline(pairs))


def scoring_input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each rule input moved from one processing day to the next, to notice a changed feed before it changes results."""
    daily = clean_typed(latest_snapshot(read_table(spark, folder, "user_features").where("date_processed IS NOT NULL"), per_day=True), ("date_processed",))
    next_day = "date_add(date_processed, 1)"
    pairs = F.array(*(F.struct(F.lit(i).alias("input"), signal_value(i, next_day).cast("double").alias("value")) for i in read_rules(spark, folder).inputs()))
    return daily_drift(daily.select("date_processed", F.inline(pairs)))


BILL_TYPES = (("BROADBAND", "broadband_flag", "broadband_recency"),
              ("DTH", "dth_flag", "dth_recency"),
              ("ELECTRICITY", "electricity_flag", "electricity_recency"),
              ("LPG", "lpg_flag", "lpg_recency"),
              ("POSTPAID", "postpaid_flag", None))


def bill_subproduct(spark: SparkSession, folder: str) -> DataFrame:
    """The bill type to promote: the active type paid least recently ago.

    Active means the flag is exactly 1.  Lowest recency wins, a null recency
    ranks after every number, ties go to the earlier type, and POSTPAID (no
    recency) only when nothing else is active.
    """
    u = latest_users(read_table(spark, folder, "user_features"))
    opts = []
    for order, (name, flag, rec) in enumerate(BILL_TYPES):
        recency = F.col(rec) if rec else F.lit(None).cast("int")
        key = F.struct(F.lit(rec is None).alias("postpaid"), recency.isNull().alias("no_rec"),
                       recency.alias("rec"), F.lit(order).alias("ord"))
        opts.append(F.when(F.col(flag) == 1, F.struct(key.alias("k"), F.lit(name).alias("t"),
                                                      recency.alias("r"))))
    best = F.array_min(F.array_compact(F.array(*opts)))
    return (u.select("user_id", best.alias("b")).where(F.col("b").isNotNull())
            .select("user_id", F.col("b.t").alias("bill_type"), F.col("b.r").alias("recency_days")))


def _held() -> Column:
    """The products that a user row shows as held, as an array."""
    def held(cond: Column, product: str) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(product))

    return F.array_compact(F.array(
        held((F.col("upi_user_flag") == 1) & (F.col("upi_recency") <= 30), "UPI_ACTIVATION"),
        held(F.coalesce(F.col("cnt_active_loan_accounts_m1") >= 1, F.lit(False))
             | F.col("loan_acc1").isNotNull(), "PERSONAL_LOAN"),
        held((F.col("cnt_cc_acc") >= 1) & ~F.col("rupay_cc_profile"), "UNSECURED_CARD"),
        held(F.col("cnt_cc_acc") >= 1, "SECURED_CARD"),
        held(F.coalesce(F.col("fd_flag") == 1, F.lit(False))
             | F.coalesce(F.col("cnt_fd_accounts") >= 1, F.lit(False)), "FIXED_DEPOSIT"),
    ))


def held_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products a user already holds, inferred from the features (treated as converted)."""
    u = latest_users(read_table(spark, folder, "user_features"))
    return u.select("user_id", F.explode(_held()).alias("product"))


# ---------------------------------------------------------------------------
# Gate and eligibility


def gated_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every (user, product) pair, without credit products for STRESSED users."""
    rules = read_rules(spark, folder)
    u = users(spark, folder)
    arr = F.array(*[F.struct(F.lit(p.product).alias("product"),
                             F.lit(bool(p.is_credit)).alias("is_credit"))
                    for p in rules.policies])
    return (u.select("user_id", "health_tier", F.inline(arr))
            .where(~(F.col("is_credit") & F.col("health_tier").eqNullSafe("STRESSED")))
            .select("user_id", "product", "health_tier"))


def eligibility_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven eligibility predicates for every user, one boolean column each."""
    preds = eligibility_predicates()
    return users(spark, folder).select("user_id", *[preds[p].alias(p.lower()) for p in PRODUCTS])


def eligible_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs passing the health gate and the product's eligibility predicate."""
    rules = read_rules(spark, folder)
    preds = eligibility_predicates()
    u = users(spark, folder)
    stressed = F.col("health_tier").eqNullSafe("STRESSED")
    arr = F.array(*[
        F.when((F.lit(not p.is_credit) | ~stressed) & preds.get(p.product, F.lit(False)),
               F.lit(p.product)) for p in rules.policies])
    return u.select("user_id", F.explode(F.array_compact(arr)).alias("product"), "health_tier")


def eligibility_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: users, how many pass the gate, how many are eligible."""
    s = scored(spark, folder, only_kept=False)
    c = s.select(F.inline(elements(F.transform("cands", lambda x: F.struct(
        x["product"].alias("product"), x["gated"].alias("gated"),
        x["eligible"].alias("eligible"))))))
    return (c.groupBy("product")
            .agg(F.count(F.lit(1)).alias("users"), F.count_if("gated").alias("gated"),
                 F.count_if("eligible").alias("eligible"))
            .withColumn("eligible_share", F.col("eligible") / F.col("users")))


# ---------------------------------------------------------------------------
# Scoring stages


def signal_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Each signal of each eligible candidate normalised to 0..1 and weighted."""
    rules = read_rules(spark, folder)
    stage1 = with_signal_inputs(users(spark, folder), rules, ScoringParams(as_of=AS_OF))
    preds = [F.when(F.col(f"elig__{p.product}")
                    & (F.lit(not p.is_credit) | ~F.col("health_tier").eqNullSafe("STRESSED")),
                    F.lit(p.product)) for p in rules.policies]
    rows = stage1.select("user_id", signal_map(rules).alias("sigs"),
                         F.explode(F.array_compact(F.array(*preds))).alias("product"))
    return rows.select("user_id", "product", F.inline(F.element_at("sigs", F.col("product")))) \
        .select("user_id", "product", "position", "signal", "value", "contribution")


def _stage(spark, folder, flag: str, fields: list[str], **kw) -> DataFrame:
    s = scored(spark, folder, only_kept=False, **kw)
    return _rows_where(s, flag, ["product", *fields])


def _rows_where(s: DataFrame, flag: str, fields: list[str]) -> DataFrame:
    """Candidates with ``flag`` set, as rows of the named fields (built before the generator)."""
    rows = F.transform(F.filter("cands", lambda c: c[flag]),
                       lambda c: F.struct(*[c[f].alias(f) for f in fields]))
    return s.select("user_id", F.inline(elements(rows)))


def propensity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted propensity (0..100) of each eligible candidate over its non-null signals."""
    return _stage(spark, folder, "scored", ["propensity_raw"])


def reason_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Signals that explain each scored candidate, in scorecard order."""
    return _stage(spark, folder, "scored", ["reason_tokens"])


def cross_sell_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Propensity after the card-bill lift of the personal loan, capped at 100."""
    return _stage(spark, folder, "scored", ["propensity"])


def health_adjusted_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Propensity after the tier adjustment; blocked pairs are gone (stored score)."""
    return _stage(spark, folder, "kept", ["health_tier", "propensity_score"])


def trigger_boosts(spark: SparkSession, folder: str) -> DataFrame:
    """Event-driven boost of each scored candidate."""
    return _stage(spark, folder, "kept", ["boost"])


def fatigue_penalties(spark: SparkSession, folder: str) -> DataFrame:
    """Impression-fatigue penalty of each scored candidate from the fatigue state."""
    return _stage(spark, folder, "kept", ["penalty"], with_fatigue=True)


def pre_surface_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-surface score of each scored candidate (no fatigue, as the nightly run)."""
    return _stage(spark, folder, "kept", ["pre_surface_score"])


# ---------------------------------------------------------------------------
# Ranking and results


def arbitrated_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's candidates after all arbitration rules, before the top-five cut."""
    r = ranked(spark, folder, limit=0)
    return _flat_ranked(r, "position", ["product", "pre_surface_score"])


TOP5_FIELDS = ["product", "health_tier", "propensity_score", "pre_surface_score", "reason_tokens"]


def recommend_top5(spark: SparkSession, folder: str) -> DataFrame:
    """The explained top five products per customer, as the nightly batch computes them."""
    return _flat_ranked(ranked(spark, folder), "rank", TOP5_FIELDS)


def recommend_top5_with_fatigue(spark: SparkSession, folder: str) -> DataFrame:
    """The top five with the current fatigue state applied at batch time."""
    return _flat_ranked(ranked(spark, folder, with_fatigue=True), "rank", TOP5_FIELDS)


def recommend_top5_unheld(spark: SparkSession, folder: str) -> DataFrame:
    """The top five with current fatigue, without products that the customer holds already.

    Held products are dropped before arbitration, so they take neither the
    pinned place nor the one for credit.
    """
    u = users(spark, folder).withColumn("held", _held())
    s = scored(spark, folder, with_fatigue=True, user_rows=u, carry=("held",))
    new = s.withColumn("cands", F.filter("cands", lambda c: ~F.array_contains("held", c["product"])))
    return _flat_ranked(rank_candidates(new), "rank", TOP5_FIELDS)


def recommend_top5_own_signal(spark: SparkSession, folder: str, as_of: str = "2026-04-15", weight: float = 30.0) -> DataFrame:
    """The top five when having clicked a product before ``as_of`` counts as one more signal for it.

    The signal isn't one of the rule set's inputs: it comes from the click log and is handed to
    scoring as a column per product.  Without a click it is null and changes nothing.
    """
    signals = with_signal(read_table(spark, folder, "scorecard_signals"), "clicked_before", "binary", weight)
    policies = read_table(spark, folder, "product_policies")
    require_valid_rules(signals, policies)
    rules = load_rules(signals, policies)
    clicks = read_table(spark, folder, "impression_clicks").where(F.col("clicked_at") < F.lit(f"{as_of}T00:00:00Z").cast("timestamp"))
    shown = read_table(spark, folder, "impressions").where(F.col("product").isin(*rules.products))
    clicked = shown.join(clicks, "impression_id", "left_semi").groupBy("user_id").agg(F.collect_set("product").alias("clicked"))
    own = {f"clicked_before_{p}": F.when(F.array_contains("clicked", p), 1.0) for p in rules.products}
    rows = users(spark, folder).join(clicked, "user_id", "left")
    return _flat_ranked(ranked(spark, folder, rules=rules, user_rows=rows, params=ScoringParams(as_of=as_of, own_signals=own)), "rank", TOP5_FIELDS)


def nested_results(spark: SparkSession, folder: str) -> DataFrame:
    """One record per customer with its ranked candidates (empty when none)."""
    r = ranked(spark, folder)
    return r.select("user_id", "health_tier", nest(F.col("ranked")).alias("candidates"))


def explain_top5(spark: SparkSession, folder: str) -> DataFrame:
    """Every signal's weighted contribution to every recommended product."""
    rules = read_rules(spark, folder)
    s = score_candidates(users(spark, folder), rules, ScoringParams(as_of=AS_OF),
                         keep_signals=True)
    r = rank_candidates(s)
    per_rank = F.transform("ranked", lambda c, i: F.struct(
        (i + 1).cast("int").alias("rank"), c["product"].alias("product"),
        F.coalesce(c["reason_tokens"], F.array().cast("array<string>")).alias("reasons")))
    ranks = r.select("user_id", "sigs", F.inline(elements(per_rank)))
    rows = ranks.select("user_id", "rank", "product", "reasons",
                        F.inline(elements(F.element_at("sigs", F.col("product")))))
    return rows.select("user_id", "rank", "position", "product", "signal", "value",
                       "contribution",
                       F.coalesce(F.array_contains("reasons", F.col("signal")), F.lit(False))
                       .alias("in_reasons"))


def coverage_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Share of users with a recommendation, and share the health gate treats as stressed."""
    r = ranked(spark, folder)
    agg = r.agg(F.count(F.lit(1)).alias("users"),
                F.count_if(F.size("ranked") > 0).alias("covered"),
                F.count_if(F.col("health_tier") == "STRESSED").alias("stressed"))
    return agg.select("users", "covered", F.try_divide("covered", "users").alias("coverage"),
                      "stressed", F.try_divide("stressed", "users").alias("suppression_rate"))


def product_mix_top5(spark: SparkSession, folder: str) -> DataFrame:
    """How often each product is recommended at each rank, with its mean score."""
    t = recommend_top5(spark, folder)
    return t.groupBy("product", "rank").agg(F.count(F.lit(1)).alias("users"),
                                            F.avg("pre_surface_score")
                                            .alias("avg_pre_surface_score"))


def top1_mix_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """First-ranked product by tier, with subtotals per tier, per product and overall."""
    r = ranked(spark, folder)
    top = r.select("health_tier", F.coalesce(F.try_element_at("ranked", F.lit(1))["product"],
                                             F.lit("NONE")).alias("product"))
    return top.cube("health_tier", "product").agg(F.count(F.lit(1)).alias("users"))


def daily_top1_history(spark: SparkSession, folder: str) -> DataFrame:
    """For every customer snapshot day, the product that would have ranked first.

    Each day's snapshot is scored with that day's own batch date (the day
    after the snapshot), passed as a column, so one plan backfills every day.
    """
    feats = read_table(spark, folder, "user_features")
    daily = with_health(clean_typed(latest_snapshot(feats, per_day=True), ("date_processed",)))
    params = ScoringParams(as_of="date_add(date_processed, 1)")
    rules = read_rules(spark, folder)
    s = rank_candidates(score_candidates(daily, rules, params, carry=("date_processed",)))
    top = F.try_element_at(F.col("ranked"), F.lit(1))
    return s.select("user_id", "date_processed", "health_tier",
                    top["product"].alias("product"),
                    top["pre_surface_score"].alias("pre_surface_score"))


def score_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of pre-surface scores per product (rank error 1/accuracy)."""
    p = pre_surface_scores(spark, folder)
    q = F.percentile_approx("pre_surface_score", [0.5, 0.9, 0.99], accuracy)
    return (p.groupBy("product").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("product", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def eligibility_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, how many users survive each stage from candidate to top five."""
    rules = read_rules(spark, folder)
    params = ScoringParams(as_of=AS_OF)
    s = scored(spark, folder, rules=rules, only_kept=False, params=params)
    with_rank = rank_candidates(s.withColumn("kept", F.filter("cands", lambda c: c["kept"])),
                                cands="kept", out="top")
    top_products = F.transform("top", lambda c: c["product"])
    rows = with_rank.select(F.inline(elements(F.transform("cands", lambda x: F.struct(
        x["product"].alias("product"), x["gated"].alias("gated"),
        x["eligible"].alias("eligible"), x["kept"].alias("kept"),
        F.array_contains(top_products, x["product"]).alias("in_top"))))))
    return rows.groupBy("product").agg(
        F.count(F.lit(1)).alias("candidates"), F.count_if("gated").alias("gated"),
        F.count_if("eligible").alias("eligible"), F.count_if("kept").alias("scored"),
        F.count_if("in_top").alias("in_top5"))


# ---------------------------------------------------------------------------
# Feature monitoring


def _daily_tiers(spark: SparkSession, folder: str) -> DataFrame:
    feats = read_table(spark, folder, "user_features")
    return with_health(clean_typed(latest_snapshot(feats, per_day=True), ("date_processed",)))


def tier_distribution_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Users per health tier per processing day, with each tier's share of the day."""
    d = _daily_tiers(spark, folder).groupBy("date_processed", "health_tier") \
        .agg(F.count(F.lit(1)).alias("users"))
    day = Window.partitionBy("date_processed")
    return d.withColumn("share", F.col("users") / F.sum("users").over(day))


def tier_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How customers move between tiers from one snapshot day to their next."""
    d = _daily_tiers(spark, folder).select("user_id", "date_processed", "health_tier")
    w = Window.partitionBy("user_id").orderBy("date_processed")
    pairs = d.select("user_id", F.lag("health_tier").over(w).alias("from_tier"),
                     F.col("health_tier").alias("to_tier"),
                     F.lag("date_processed").over(w).alias("prev"))
    return (pairs.where(F.col("prev").isNotNull()).groupBy("from_tier", "to_tier")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("user_id").alias("customers")))


def _invalid_rule(name: str, kind: str) -> Column | None:
    c = F.col(name)
    if name == "calculated_income_confidence_v4":
        return ~F.upper(trim_control(c)).isin("HIGH", "MEDIUM", "LOW")
    if name in ("salary_date_m1_v3", "cc_bill_latest_date"):
        return iso_date(c).isNull()
    if name == "acc0_acc_number":
        return trim_control(c) == ""
    if kind == "i":
        return ~c.isin(0, 1) if name.endswith("_flag") else c < 0
    if kind == "d":
        bad = F.isnan(c) | (F.abs(c) == F.lit(float("inf"))) | (c < 0)
        if name == "fis_affordability_v1":
            bad = bad | (c > 1000)
        if name == "fps_investment_v1_probability":
            bad = bad | (c > 1)
        return bad
    return None


def user_feature_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Daily data-quality report: rows, nulls and rule-breaking values per column.

    One aggregation by day computes two counters per column (map-side
    combined), then a stack turns the wide counters into one row per column.
    """
    f = read_table(spark, folder, "user_features")
    aggs = [F.count(F.lit(1)).alias("row_count")]
    names = []
    for i, (name, kind) in enumerate(FEATURE_FIELDS[1:]):
        names.append(name)
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"n{i}"))
        rule = _invalid_rule(name, kind)
        inv = F.count_if(F.col(name).isNotNull() & rule) if rule is not None else F.lit(0)
        aggs.append(inv.cast("bigint").alias(f"v{i}"))
    wide = f.groupBy("date_processed").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                                 F.col(f"v{i}").alias("invalid_count"))
                        for i, n in enumerate(names)])
    return wide.select("date_processed", "row_count", F.inline(entries)).select(
        "date_processed", "column_name", "row_count", "null_count", "invalid_count")


# The change that rule_change_impact tries unless told otherwise.
PROPOSED_PRIORITIES = {"PERSONAL_LOAN": 0.70}
PROPOSED_WEIGHTS = {("REFERRALS", "digital_savviness"): 70.0}


def rule_change_impact(spark: SparkSession, folder: str, priorities: dict[str, float] = PROPOSED_PRIORITIES,
                       weights: dict[tuple[str, str], float] = PROPOSED_WEIGHTS) -> DataFrame:
    """Per product, how many customers would gain or lose it in their top five under changed rules.

    Both rule sets are checked first.  Features are read, shuffled and turned into
    signals once; the two rule sets then score the same row one after the other.
    """
    tables = [read_table(spark, folder, t) for t in ("scorecard_signals", "product_policies")]
    changed = with_changes(*tables, priorities, weights)
    for rules in (tables, changed):
        require_valid_rules(*rules)
    now, then = load_rules(*tables), load_rules(*changed)
    params = ScoringParams(as_of=AS_OF)
    rows = with_signal_inputs(users(spark, folder), RuleSet(now.policies, now.signals + then.signals), params)
    inputs = tuple(c for c in rows.columns if c not in ("user_id", "health_tier"))
    offered = F.transform("ranked", lambda c: c["product"])
    rows = rank_candidates(score_inputs(rows, now, params, carry=inputs)).select("user_id", "health_tier", *inputs, offered.alias("before"))
    rows = rank_candidates(score_inputs(rows, then, params, carry=("before",))).select("before", offered.alias("after"))
    counts, fields = [], ["top5_before", "top5_after", "gained", "lost", "first_before", "first_after"]
    for k, product in enumerate(now.products):
        had, has = (F.array_contains(c, product) for c in ("before", "after"))
        firsts = (F.coalesce(F.try_element_at(c, F.lit(1)) == product, F.lit(False)) for c in (F.col("before"), F.col("after")))
        counts += [F.count_if(c).alias(f"{name}_{k}") for name, c in zip(fields, (had, has, has & ~had, had & ~has, *firsts))]
    each = ", ".join(f"{text(p)}, " + ", ".join(f"{name}_{k}" for name in fields) for k, p in enumerate(now.products))
    return rows.agg(*counts).selectExpr(f"stack({len(now.products)}, {each}) AS (product, {', '.join(fields)})")
