"""Impression fatigue: state compaction, the penalty curve and impression folding.

Fatigue state is long: one row per (user_id, product) with ``shown_count``,
``shown_at`` (last shown) and ``converted``.  For scoring, a user's state is
carried as a ``map<product, struct>`` of at most one entry per known product,
so the penalty of every candidate is a lookup inside the user's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.rules import PRODUCTS

# Penalty that marks a converted product; ranking drops candidates at or above it.
CONVERTED_PENALTY = 999.0
# Surcharge for a product shown within the last 24 hours.
RECENCY_SURCHARGE = 20.0

STATE_STRUCT = "struct<shown_count:int,shown_at:timestamp,converted:boolean>"


def known_products(df: DataFrame, col: str = "product") -> DataFrame:
    """Rows whose product is exactly one of the product names (case counts)."""
    return df.where(F.col(col).isin(*PRODUCTS))


def compact_state(fatigue: DataFrame) -> DataFrame:
    """One clean row per (user_id, product).

    Unknown products are dropped.  shown_count is the largest count (null as
    0), shown_at the latest non-null time, converted true if any row says so.
    Repeated rows from concurrent writers collapse here; the aggregate has
    fixed-width buffers, so it combines map-side before the exchange.
    """
    return (known_products(fatigue)
            .groupBy("user_id", "product")
            .agg(F.max(F.coalesce("shown_count", F.lit(0))).cast("int").alias("shown_count"),
                 F.max("shown_at").alias("shown_at"),
                 F.coalesce(F.max(F.col("converted").cast("int")) == 1, F.lit(False))
                 .alias("converted")))


def state_by_user(fatigue: DataFrame) -> DataFrame:
    """Compacted state per user as ``user_id, fatigue: map<product, state>``.

    One aggregation by user alone: each known product contributes fixed-width
    max/bool aggregates, so partial aggregation collapses a hot user's rows
    on the map side.  The map is assembled after the exchange and holds at
    most one entry per product.
    """
    known = known_products(fatigue)
    aggs = []
    for i, p in enumerate(PRODUCTS):
        hit = f"product = '{p}'"
        aggs += [
            F.expr(f"max(CASE WHEN {hit} THEN true END)").alias(f"h{i}"),
            F.expr(f"max(CASE WHEN {hit} THEN coalesce(shown_count, 0) END)").alias(f"c{i}"),
            F.expr(f"max(CASE WHEN {hit} THEN shown_at END)").alias(f"t{i}"),
            F.expr(f"max(CASE WHEN {hit} THEN CAST(converted AS INT) END)").alias(f"v{i}"),
        ]
    wide = known.groupBy("user_id").agg(*aggs)
    entries = ", ".join(
        f"CASE WHEN h{i} THEN named_struct('product', '{p}', 'state', named_struct("
        f"'shown_count', CAST(c{i} AS INT), 'shown_at', t{i}, "
        f"'converted', coalesce(v{i} = 1, false))) END"
        for i, p in enumerate(PRODUCTS))
    return wide.selectExpr("user_id",
                           f"map_from_entries(array_compact(array({entries}))) AS fatigue")


def penalty_sql(state: str, cap: int | str, now: str) -> str:
    """Fatigue penalty of one (user, product) from its state struct (or null).

    ``state``, ``now`` and (optionally) ``cap`` are SQL expressions.  No state -> 0.  Otherwise the
    first match of: converted -> 999; count 0 -> 0; 1 -> 10; 2 -> 25; count
    >= cap -> 70; else 25 + (count - 2) / max(cap - 2, 1) * 45.  A
    non-converted pair shown strictly after now - 24 hours (future times
    included) pays 20 more.
    """
    if isinstance(cap, str):
        cap = f"greatest({cap}, 1)"
        denominator = f"CAST(greatest({cap} - 2, 1) AS DOUBLE)"
    else:
        cap = max(int(cap), 1)
        denominator = f"{float(max(cap - 2, 1))!r}D"
    count = f"{state}.shown_count"
    ratio = f"CAST({count} - 2 AS DOUBLE) / {denominator}"
    base = (f"CASE WHEN {count} = 0 THEN 0.0D WHEN {count} = 1 THEN 10.0D "
            f"WHEN {count} = 2 THEN 25.0D WHEN {count} >= {cap} THEN 70.0D "
            f"ELSE 25.0D + {ratio} * 45.0D END")
    recent = f"coalesce({state}.shown_at > {now} - INTERVAL 24 HOURS, false)"
    return (f"CASE WHEN {state} IS NULL THEN 0.0D "
            f"WHEN coalesce({state}.converted, false) THEN {CONVERTED_PENALTY!r}D "
            f"ELSE {base} + CASE WHEN {recent} THEN {RECENCY_SURCHARGE!r}D ELSE 0.0D END END")


def count_impressions(impressions: DataFrame) -> DataFrame:
    """Impressions per (user_id, product): their number ``n`` and the latest time ``last_ts``."""
    return (impressions.groupBy("user_id", "product")
            .agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("last_ts")))


def fold_impressions(start: DataFrame, counts: DataFrame, clear_converted: bool = True) -> DataFrame:
    """New fatigue state after a batch of counted impressions.

    ``start`` is compacted state; ``counts`` are those of the impressions that
    count (deduplicated, known product, known user).  Per pair: count plus
    impressions, latest impression time, converted cleared by any impression
    unless ``clear_converted`` is off.
    Pairs without impressions are carried unchanged.
    """
    joined = start.join(counts, ["user_id", "product"], "full_outer")
    return joined.select(
        "user_id", "product",
        (F.coalesce("shown_count", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("int")
        .alias("shown_count"),
        F.when(F.col("n").isNotNull(), F.col("last_ts")).otherwise(F.col("shown_at"))
        .alias("shown_at"),
        F.when(F.col("n").isNotNull() & F.lit(clear_converted), F.lit(False))
        .otherwise(F.coalesce("converted", F.lit(False)))
        .alias("converted"))


def with_exposure(impressions: DataFrame, state: DataFrame) -> DataFrame:
    """Each impression with ``shown_before``, how often its user had seen the product, and ``last_shown``, when last.

    Both go on from the compacted ``state``.  Impressions are put in order within an
    hour, and hours within a user and product, so a pair with very many
    impressions is spread over tasks.
    """
    pair = ["user_id", "product"]
    by_hour = impressions.withColumn("hour", F.coalesce(F.date_trunc("hour", "ts"), F.lit("0001-01-01").cast("timestamp")))
    earlier = Window.partitionBy(*pair).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = by_hour.groupBy(*pair, "hour").agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("latest"))
    starts = hours.join(state.select(*pair, "shown_count", "shown_at"), pair, "left").select(
        *pair, "hour", (F.coalesce("shown_count", F.lit(0)) + F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("count_start"),
        F.coalesce(F.max("latest").over(earlier), "shown_at").alias("last_start"))
    own = Window.partitionBy(*pair, "hour").orderBy("ts", "impression_id")
    placed = by_hour.withColumns({"place": F.row_number().over(own) - 1, "last_here": F.lag("ts").over(own)})
    return placed.join(starts, [*pair, "hour"]).select(
        *impressions.columns, (F.col("count_start") + F.col("place")).alias("shown_before"), F.coalesce("last_here", "last_start").alias("last_shown"))
