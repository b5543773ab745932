"""Surface selection: answer requests for one product on one app surface.

Requests are a table (or stream) rather than calls.  Each request is joined
to its user's stored record -- the ranked candidates of the last batch run
plus the user's fatigue state -- and everything else is row-local: the
surface check, the fatigue penalty of every stored candidate at the
request's time, the surface affinity and the winner.

Plan: one exchange per side of the join on ``user_id``.  Requests of a very
active account are dealt into shares, each with its copy of the stored record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.functions.collections import elements
from pickwise.functions.sqltext import dbl, text
from pickwise.operators.fatigue import CONVERTED_PENALTY, penalty_sql, state_by_user
from pickwise.operators.spread import join_spread
from pickwise.rules import DEFAULT_CREATIVE, DEFAULT_MAX_IMPRESSIONS, SURFACES, RuleSet

BAD_REQUEST = "BAD_REQUEST"
INVALID_SURFACE = "INVALID_SURFACE"
NO_RECOMMENDATION = "NO_RECOMMENDATION"

PINNED = "UPI_ACTIVATION"

EMPTY_CANDIDATES = ("CAST(array() AS array<struct<product:string,propensity_score:double,"
                    "pre_surface_score:double,health_tier:string,reason_tokens:array<string>>>)")
EMPTY_FATIGUE = ("CAST(array() AS array<struct<product:string,shown_count:int,"
                 "shown_at:string,converted:boolean>>)")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (retries are identical copies)."""
    return requests.dropDuplicates(["request_id"])


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``status`` (VALID, BAD_REQUEST, INVALID_SURFACE) and ``surface_norm``.

    The surface is upper-cased but not trimmed, so case does not matter and
    white space does.
    """
    surfaces = ", ".join(text(s) for s in SURFACES)
    status = (f"CASE WHEN surface IS NULL OR user_id IS NULL THEN '{BAD_REQUEST}' "
              f"WHEN upper(surface) IN ({surfaces}) THEN 'VALID' "
              f"ELSE '{INVALID_SURFACE}' END")
    return (requests.withColumn("status", F.expr(status))
            .withColumn("surface_norm", F.expr("CASE WHEN status = 'VALID' THEN upper(surface) END")))


def latest_records(records: DataFrame) -> DataFrame:
    """The serving store: the line with the greatest line_no per non-null user_id.

    Null candidate and fatigue lists become empty lists.  ``row_number() = 1``
    runs as a partial group limit before the exchange, so repeated versions
    of a user are cut map-side.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("user_id").orderBy(F.col("line_no").desc())
    latest = (records.where(F.col("user_id").isNotNull())
              .withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn"))
    return latest.selectExpr(
        "user_id", "health_tier", "computed_at",
        f"coalesce(candidates, {EMPTY_CANDIDATES}) AS candidates",
        f"coalesce(fatigue, {EMPTY_FATIGUE}) AS fatigue", "line_no")


def store_with_state(store: DataFrame, fatigue_state: DataFrame) -> DataFrame:
    """Each stored user's record with its compacted fatigue map (``state``)."""
    state = state_by_user(fatigue_state).withColumnRenamed("fatigue", "state")
    # The empty string names no user: a request for it finds nothing.
    return (store.where(F.col("user_id") != "")
            .select("user_id", "health_tier", "computed_at", "candidates")
            .join(state, "user_id", "left"))


def _literal_map(pairs: list[tuple[str, str]]) -> str:
    if not pairs:
        return "map()"
    return "map(" + ", ".join(f"{k}, {v}" for k, v in pairs) + ")"


def affinity_map_sql(rules: RuleSet) -> str:
    """'SURFACE|PRODUCT' -> affinity, from the product policies."""
    pairs = [(text(f"{s}|{p.product}"), dbl(a)) for p in rules.policies
             for s, a in p.affinities if a is not None]
    return _literal_map(pairs)


def cap_map_sql(rules: RuleSet) -> str:
    return _literal_map([(text(p), str(rules.cap(p))) for p in rules.products])


def creative_map_sql(rules: RuleSet) -> str:
    return _literal_map([(text(p.product), text(p.creative_variant)) for p in rules.policies])


def candidate_penalty_sql(rules: RuleSet, product: str, state_map: str, now: str) -> str:
    """Penalty of a candidate product (SQL) from a user's fatigue map at ``now``."""
    cap = f"coalesce(try_element_at({cap_map_sql(rules)}, {product}), {DEFAULT_MAX_IMPRESSIONS})"
    return penalty_sql(f"try_element_at({state_map}, {product})", cap, now)


def score_surface(df: DataFrame, rules: RuleSet, surface: str = "surface_norm",
                  now: str = "ts") -> DataFrame:
    """Add ``scored``: each stored candidate with position, penalty, affinity, final_score.

    final_score = (pre_surface_score - penalty x 0.15) x affinity(surface,
    product), affinity 1.0 when the rules have none.  ``state`` (a fatigue
    map, may be null) and ``candidates`` must be present.
    """
    pen = candidate_penalty_sql(rules, "c.product", "state", now)
    aff = (f"coalesce(try_element_at({affinity_map_sql(rules)}, "
           f"concat({surface}, '|', c.product)), 1.0D)")
    scored = (f"transform(candidates, (c, i) -> named_struct("
              f"'position', i + 1, 'product', c.product, 'penalty', {pen}, "
              f"'affinity', {aff}, 'pre_surface_score', c.pre_surface_score, "
              f"'reason_tokens', c.reason_tokens))")
    scored = (f"transform({scored}, s -> named_struct('position', s.position, "
              f"'product', s.product, 'penalty', s.penalty, 'affinity', s.affinity, "
              f"'final_score', (s.pre_surface_score - s.penalty * 0.15D) * s.affinity, "
              f"'reason_tokens', s.reason_tokens))")
    return df.withColumn("scored", F.expr(scored))


def pick_winner(df: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``winner`` from ``scored``: the pinned product if present and not
    converted, else the highest final score with ties to the earlier stored
    candidate.  ``strict`` first removes converted candidates (penalty >=
    999), the pinned one included; the winner is then null when none is left.
    """
    pool = "scored"
    if strict:
        pool = f"filter(scored, s -> s.penalty < {CONVERTED_PENALTY!r}D)"
    key = (f"transform({pool}, s -> named_struct("
           f"'pin', s.product = '{PINNED}' AND s.penalty < {CONVERTED_PENALTY!r}D, "
           f"'score', s.final_score, 'neg_position', -s.position, 'cand', s))")
    return df.withColumn("winner", F.expr(f"array_max({key}).cand"))


# The response error: the request's own status, else no winner; null on success.
ERROR_SQL = (f"CASE WHEN status != 'VALID' THEN status "
             f"WHEN winner IS NULL THEN '{NO_RECOMMENDATION}' END")


def respond(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Response rows: the error, or the winner with its tier, reasons and creative."""
    creative = (f"coalesce(try_element_at({creative_map_sql(rules)}, winner.product), "
                f"'{DEFAULT_CREATIVE}')")
    ok = "error IS NULL"
    return df.withColumn("error", F.expr(ERROR_SQL)).selectExpr(
        "request_id", "user_id", "surface", "error",
        f"CASE WHEN {ok} THEN winner.product END AS product",
        f"CASE WHEN {ok} THEN winner.final_score END AS final_score",
        f"CASE WHEN {ok} THEN health_tier END AS health_tier",
        f"CASE WHEN {ok} THEN winner.reason_tokens END AS reason_tokens",
        f"CASE WHEN {ok} THEN {creative} END AS creative_variant",
        f"CASE WHEN {ok} THEN computed_at END AS computed_at")


def diff_stores(old: DataFrame, new: DataFrame) -> DataFrame:
    """Candidates that differ between two stores, by user and product, with their ranks.

    Both stores have one row per user, so one join brings a user's two short
    lists together and they are compared inside the row.
    """
    def products(store: DataFrame, name: str) -> DataFrame:
        return store.selectExpr("user_id", f"transform(candidates, c -> c.product) AS {name}")

    both = products(old, "old").join(products(new, "new"), "user_id", "full_outer").selectExpr(
        "user_id", "coalesce(old, array()) AS old", "coalesce(new, array()) AS new")
    ranks = ("transform(filter(array_union(old, new), p -> p IS NOT NULL), p -> named_struct('product', p, "
             "'old_rank', CAST(nullif(array_position(old, p), 0) AS INT), "
             "'new_rank', CAST(nullif(array_position(new, p), 0) AS INT)))")
    changed = both.select("user_id", F.inline(elements(F.expr(f"filter({ranks}, r -> NOT r.old_rank <=> r.new_rank)"))))
    change = "CASE WHEN old_rank IS NULL THEN 'ADDED' WHEN new_rank IS NULL THEN 'DROPPED' ELSE 'MOVED' END"
    return changed.selectExpr("user_id", "product", f"{change} AS change", "old_rank", "new_rank")


def with_winner(requests: DataFrame, store: DataFrame, fatigue_state: DataFrame, rules: RuleSet,
                strict: bool = False) -> DataFrame:
    """Distinct requests with their stored record, its scored candidates and the winner."""
    joined = join_spread(validate_requests(distinct_requests(requests)),
                         store_with_state(store, fatigue_state), "user_id", "request_id")
    # Only valid requests look their user up; the others keep no candidates.
    joined = joined.withColumn("candidates", F.expr("CASE WHEN status = 'VALID' THEN candidates END"))
    return pick_winner(score_surface(joined, rules), strict)


def serve(requests: DataFrame, store: DataFrame, fatigue_state: DataFrame, rules: RuleSet,
          strict: bool = False) -> DataFrame:
    """One response per distinct request, errors included, against a fixed fatigue snapshot."""
    return respond(with_winner(requests, store, fatigue_state, rules, strict), rules)
