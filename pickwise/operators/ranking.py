"""Arbitration and top-k on each user's candidate array.

A user has at most one candidate per product, so ranking works inside the
user's row with array functions instead of window functions: no exchange, no
sort of whole partitions, and the order rules apply exactly as written.

Order of the rules (they do not commute):
1. drop candidates whose penalty marks a conversion (>= 999);
2. sort by pre-surface score descending, ties to the lower priority, then
   product name;
3. pin one product (UPI_ACTIVATION) to the first place;
4. keep only the first credit product;
5. near-tie preference: when FLIGHTS precedes FIXED_DEPOSIT by at most 5.0
   points, move FIXED_DEPOSIT directly before FLIGHTS (a move, not a swap);
6. cut to the first k.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.operators.fatigue import CONVERTED_PENALTY


@dataclass(frozen=True)
class Arbitration:
    pinned: str = "UPI_ACTIVATION"
    preferred: str = "FIXED_DEPOSIT"
    displaced: str = "FLIGHTS"
    near_tie_margin: float = 5.0
    top_k: int = 5


def _sort_by(arr: Column, key) -> Column:
    """Stable reorder of an array of structs by a key (struct) computed per element."""
    keyed = F.transform(arr, lambda c, i: F.struct(key(c, i).alias("k"), i.alias("i"),
                                                   c.alias("c")))
    return F.transform(F.sort_array(keyed), lambda e: e["c"])


def rank_candidates(df: DataFrame, cands: str = "cands", out: str = "ranked",
                    limit: int | None = None, arbitration: Arbitration = Arbitration()
                    ) -> DataFrame:
    """Add ``out``: the arbitrated candidates of ``cands`` in rank order.

    Elements need ``product``, ``priority``, ``is_credit``, ``penalty`` and
    ``pre_surface_score``.  Each rule is its own projection over named
    columns, so the plan stays small however large the candidate
    expressions are.  ``limit`` 0 keeps every candidate; None cuts at the
    arbitration's top_k.
    """
    a = arbitration
    d = df.withColumn("_live", F.filter(
        F.col(cands), lambda c: F.coalesce(c["penalty"], F.lit(0.0)) < CONVERTED_PENALTY))
    d = d.withColumn("_ordered", _sort_by(F.col("_live"), lambda c, i: F.struct(
        (c["product"] != F.lit(a.pinned)).alias("unpinned"),
        (-c["pre_surface_score"]).alias("neg_score"),
        c["priority"].alias("priority"),
        c["product"].alias("product"))))
    d = d.withColumn("_first_credit", F.array_position(
        F.transform("_ordered", lambda c: c["is_credit"]), F.lit(True)))
    d = d.withColumn("_capped", F.filter(
        "_ordered", lambda c, i: ~c["is_credit"] | ((i + 1) == F.col("_first_credit"))))
    d = d.withColumn("_products", F.transform("_capped", lambda c: c["product"]))
    d = d.withColumn("_fi", F.array_position("_products", F.lit(a.displaced)).cast("int"))
    d = d.withColumn("_di", F.array_position("_products", F.lit(a.preferred)).cast("int"))
    d = d.withColumn("_move", F.coalesce(
        (F.col("_fi") > 0) & (F.col("_di") > F.col("_fi"))
        & ((F.try_element_at("_capped", F.col("_fi"))["pre_surface_score"]
            - F.try_element_at("_capped", F.col("_di"))["pre_surface_score"])
           <= F.lit(float(a.near_tie_margin))), F.lit(False)))
    moved = F.when(F.col("_move"), _sort_by(F.col("_capped"), lambda c, i: F.when(
        c["product"] == F.lit(a.preferred), (F.col("_fi") - 1).cast("double") - F.lit(0.5))
        .otherwise(i.cast("double")))).otherwise(F.col("_capped"))
    k = a.top_k if limit is None else limit
    d = d.withColumn(out, F.slice(moved, 1, k) if k else moved)
    return d.drop("_live", "_ordered", "_first_credit", "_capped", "_products", "_fi", "_di",
                  "_move")


NESTED_FIELDS = ("product", "propensity_score", "pre_surface_score", "health_tier",
                 "reason_tokens")


def nest(ranked: Column) -> Column:
    """Stored candidate form: (product, propensity_score, pre_surface_score, health_tier, reason_tokens)."""
    return F.transform(ranked, lambda c: F.struct(*[c[f].alias(f) for f in NESTED_FIELDS]))


def ranked_rows(df: DataFrame, pos_name: str = "rank", fields=NESTED_FIELDS,
                col: str = "ranked", keys=("user_id",)) -> DataFrame:
    """One row per ranked candidate: the keys, its 1-based position and the named fields.

    The rows are assembled by ``transform`` before ``inline``: a generator
    over a bare column, or field extraction above it, would let the
    optimizer copy the whole ranking projection into inferred filters.
    """
    rows = F.transform(col, lambda c, i: F.struct(
        (i + 1).cast("int").alias(pos_name), *[c[f].alias(f) for f in fields]))
    return df.select(*keys, F.inline(F.when(rows.isNotNull(), rows)))
