"""Candidate scoring: gate, eligibility, weighted propensity, adjustments,
boosts, fatigue and the pre-surface score.

"Score wide": one projection over each user row computes every signal once
and builds one candidate struct per product of the rule set.  The rules are
compiled into SQL literals, so the whole chain is constant-folded arithmetic
and needs no join or aggregation.  The candidates then travel together as one
array per user (``cands``), at most one entry per product, which is what
ranking works on.

The work is split into three projections (inputs, per-product scores,
candidate structs) that refer to each other's columns by name; the optimizer
keeps them apart instead of copying the weighted sums into every use.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.functions.signals import (
    EligibilityThresholds, cross_sell_lift_sql, eligibility_sql, known_input, signal_sql, trigger_boost_sql,
)
from pickwise.functions.sqltext import dbl, text, ts_lit
from pickwise.operators.fatigue import penalty_sql
from pickwise.rules import RuleSet, Signal, adjustment_value

# Share of a signal's weight its contribution must reach to explain a score.
REASON_SHARE = 0.6
# Cap on a propensity after the cross-sell lift.
PROPENSITY_CAP = 100.0
# Weights of the pre-surface score.
W_PROPENSITY, W_PRIORITY, W_FATIGUE, W_BOOST = 0.50, 0.25, 0.15, 0.10


@dataclass(frozen=True)
class ScoringParams:
    """Everything that varies between scoring runs besides the rules.

    ``as_of`` is a ``yyyy-MM-dd`` date or SQL text for a per-row date;
    ``fatigue_now`` is the instant the 24-hour recency window ends at.
    ``own_signals`` are signal inputs of the caller's own, by the name that the
    scorecard gives them: any Column over the user rows.  A null leaves the score alone.
    """

    as_of: str = "2026-04-08"
    thresholds: EligibilityThresholds = EligibilityThresholds()
    fatigue_now: str = "2026-04-08T00:00:00Z"
    own_signals: dict[str, Column] = field(default_factory=dict)


def _sig(inp: str) -> str:
    return f"sig__{inp}"


def normalized_sql(x: str, s: Signal) -> str:
    """Signal value in 0..1 by its kind; null when the input is null.

    numeric: clamp((x - min) / (max - min), 0, 1), or 0 without usable
    bounds; inverted: 1 minus that; binary: clamp(x, 0, 1); any other kind
    is numeric.
    """
    if s.kind == "binary":
        norm = f"greatest(0.0D, least(1.0D, {x}))"
    else:
        if s.min_value is None or s.max_value is None or s.max_value == s.min_value:
            norm = "0.0D"
        else:
            span = s.max_value - s.min_value
            norm = (f"greatest(0.0D, least(1.0D, ({x} - {dbl(s.min_value)}) / {dbl(span)}))")
        if s.kind == "inverted":
            norm = f"1.0D - {norm}"
    return f"CASE WHEN {x} IS NOT NULL THEN {norm} END"


def signal_struct_sql(rules: RuleSet, product: str) -> str:
    """Array of a product's per-signal (position, signal, input, value, contribution, weight)."""
    items = []
    for s in rules.signals_for(product):
        v = normalized_sql(_sig(s.input), s)
        items.append(f"named_struct('position', {int(s.position)}, 'signal', {text(s.name)}, "
                     f"'input', {text(s.input)}, 'value', {v}, "
                     f"'contribution', ({v}) * {dbl(s.weight)}, 'weight', {dbl(s.weight)})")
    if not items:
        return f"CAST(array() AS {SIGNAL_TYPE})"
    return "array(" + ", ".join(items) + ")"


SIGNAL_TYPE = ("array<struct<position:int,signal:string,input:string,value:double,"
               "contribution:double,weight:double>>")


def signal_map(rules: RuleSet) -> Column:
    """product -> its signals' (position, signal, input, value, contribution, weight)."""
    kv = ", ".join(f"{text(p)}, {signal_struct_sql(rules, p)}" for p in rules.products)
    return F.expr(f"map({kv})")


def with_signal_inputs(users: DataFrame, rules: RuleSet, params: ScoringParams,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """Stage 1: user key, tier, every rule input, eligibility, boosts and lifts.

    Only what later stages read survives, so the wide feature row is pruned
    before anything else happens.
    """
    preds = eligibility_sql(params.thresholds)
    boosts = trigger_boost_sql(params.as_of)
    lifts = cross_sell_lift_sql(params.as_of)
    own = params.own_signals
    if taken := [name for name in own if known_input(name)]:
        raise ValueError(f"signal inputs that exist already: {taken}")
    users = users.withColumns({f"own__{name}": value.cast("double") for name, value in own.items()})
    cols = ["user_id", "health_tier"]
    cols += [f"{f'own__{i}' if i in own else signal_sql(i, params.as_of)} AS {_sig(i)}" for i in rules.inputs()]
    for p in rules.products:
        cols.append(f"{preds.get(p, 'false')} AS elig__{p}")
        cols.append(f"{boosts.get(p, '0.0D')} AS boost__{p}")
        cols.append(f"{lifts.get(p, '0.0D')} AS lift__{p}")
    return users.selectExpr(*cols, *carry)


def product_columns(rules: RuleSet, product: str, with_fatigue: bool,
                    params: ScoringParams) -> list[str]:
    """Stage 2 for one product: gate, eligibility, raw propensity, reasons and penalty.

    The raw propensity is (sum of value x weight / sum of weight) x 100 over
    the signals whose input is not null, summed in scorecard order; it is
    null when the candidate is not eligible or no weight remains.
    """
    pol = rules.policy(product)
    is_credit = bool(pol.is_credit) if pol else False
    gated = "NOT (health_tier <=> 'STRESSED')" if is_credit else "true"
    eligible = f"({gated}) AND elig__{product}"

    sigs = rules.signals_for(product)
    wsum, wtot, tokens = "0.0D", "0.0D", []
    for s in sigs:
        x = _sig(s.input)
        contrib = f"({normalized_sql(x, s)}) * {dbl(s.weight)}"
        wsum = f"({wsum} + coalesce({contrib}, 0.0D))"
        wtot = f"({wtot} + CASE WHEN {x} IS NOT NULL THEN {dbl(s.weight)} ELSE 0.0D END)"
        tokens.append(f"CASE WHEN {contrib} >= {dbl(REASON_SHARE * float(s.weight))} "
                      f"THEN {text(s.name)} END")
    if sigs:
        raw = f"CASE WHEN {eligible} AND {wtot} != 0.0D THEN {wsum} / {wtot} * 100.0D END"
        reasons = f"array_compact(array({', '.join(tokens)}))"
    else:
        raw = "CAST(NULL AS DOUBLE)"
        reasons = "CAST(array() AS array<string>)"
    if with_fatigue:
        state = f"try_element_at(fatigue, {text(product)})"
        pen = penalty_sql(state, rules.cap(product), ts_lit(params.fatigue_now))
    else:
        pen = "0.0D"
    return [f"{gated} AS gated__{product}", f"{eligible} AS eligible__{product}",
            f"{raw} AS raw__{product}", f"{reasons} AS reasons__{product}",
            f"{pen} AS pen__{product}"]


def candidate_sql(rules: RuleSet, product: str) -> str:
    """Stage 3: the full candidate of one product, from the stage-2 columns.

    Flags record how far the candidate got: ``gated`` (not a credit product
    of a STRESSED user), ``eligible``, ``scored`` (has a propensity) and
    ``kept`` (not blocked for the tier).  ``propensity`` is the raw score
    plus the cross-sell lift, capped at 100; ``propensity_score`` adds the
    tier adjustment (unclamped); ``pre_surface_score`` = propensity_score x
    0.50 + priority x 100 x 0.25 - penalty x 0.15 + boost x 0.10.  Scores
    are null where a stage removed the candidate.
    """
    pol = rules.policy(product)
    is_credit = bool(pol.is_credit) if pol else False
    priority = rules.priority(product)
    raw = f"raw__{product}"
    lifted = f"least({raw} + lift__{product}, {dbl(PROPENSITY_CAP)})"
    neutral = adjustment_value(pol.neutral_adjustment) if pol else 0.0
    stressed = adjustment_value(pol.stressed_adjustment) if pol else 0.0

    def delta_lit(d):
        return "CAST(NULL AS DOUBLE)" if d is None else dbl(d)

    delta = (f"CASE WHEN health_tier = 'NEUTRAL' THEN {delta_lit(neutral)} "
             f"WHEN health_tier = 'STRESSED' THEN {delta_lit(stressed)} ELSE 0.0D END")
    blocked_tiers = [t for t, d in (("NEUTRAL", neutral), ("STRESSED", stressed)) if d is None]
    blocked = (f"coalesce(health_tier IN ({', '.join(text(t) for t in blocked_tiers)}), false)"
               if blocked_tiers else "false")
    scored = f"{raw} IS NOT NULL"
    kept = f"({scored} AND NOT {blocked})"
    adjusted = f"({lifted} + {delta})"
    pre = (f"{adjusted} * {dbl(W_PROPENSITY)} + {dbl(priority * 100 * W_PRIORITY)} "
           f"- pen__{product} * {dbl(W_FATIGUE)} + boost__{product} * {dbl(W_BOOST)}")
    return (f"named_struct('product', {text(product)}, 'priority', {dbl(priority)}, "
            f"'is_credit', {str(is_credit).lower()}, 'gated', gated__{product}, "
            f"'eligible', eligible__{product}, 'scored', {scored}, 'kept', {kept}, "
            f"'propensity_raw', {raw}, 'propensity', {lifted}, "
            f"'propensity_score', CASE WHEN {kept} THEN {adjusted} END, "
            f"'boost', CASE WHEN {kept} THEN boost__{product} END, "
            f"'penalty', CASE WHEN {kept} THEN pen__{product} END, "
            f"'pre_surface_score', CASE WHEN {kept} THEN {pre} END, "
            f"'reason_tokens', CASE WHEN {scored} THEN reasons__{product} END, "
            f"'health_tier', health_tier)")


def score_candidates(users: DataFrame, rules: RuleSet, params: ScoringParams = ScoringParams(),
                     with_fatigue: bool = False, only_kept: bool = True,
                     carry: tuple[str, ...] = (), keep_signals: bool = False) -> DataFrame:
    """Users -> ``user_id, health_tier, cands`` (plus ``carry`` columns).

    ``users`` needs the typed features, ``health_tier`` and, with fatigue, a
    ``fatigue`` map column from pickwise.operators.fatigue.state_by_user.
    With ``only_kept`` the array holds the candidates that survive scoring
    (the input of ranking); otherwise it holds every product with its flags.
    ``keep_signals`` also returns ``sigs``: product -> per-signal values.
    """
    extra = tuple(carry) + (("fatigue",) if with_fatigue else ())
    return score_inputs(with_signal_inputs(users, rules, params, extra), rules, params, with_fatigue, only_kept, carry, keep_signals)


def score_inputs(stage1: DataFrame, rules: RuleSet, params: ScoringParams = ScoringParams(),
                 with_fatigue: bool = False, only_kept: bool = True,
                 carry: tuple[str, ...] = (), keep_signals: bool = False) -> DataFrame:
    """The rest of score_candidates, from users that have every signal input of ``rules`` already.

    With all input columns in ``carry``, another rule set can score the same rows next.
    """
    stage2 = [c for p in rules.products for c in product_columns(rules, p, with_fatigue, params)]
    passthrough = [f"{k}__{p}" for p in rules.products for k in ("boost", "lift")]
    sig_cols = [signal_map(rules).alias("sigs")] if keep_signals else []
    s2 = stage1.select("user_id", "health_tier", *[F.expr(c) for c in stage2], *passthrough,
                       *sig_cols, *(c for c in carry if c not in passthrough))
    structs = ", ".join(candidate_sql(rules, p) for p in rules.products)
    cands = f"array({structs})"
    if only_kept:
        cands = f"filter({cands}, c -> c.kept)"
    more = ["sigs"] if keep_signals else []
    return s2.selectExpr("user_id", "health_tier", f"{cands} AS cands", *more, *carry)
