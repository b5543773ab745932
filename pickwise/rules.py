"""The rule set: products, surfaces, weighted scorecards and product policies.

Two small tables drive scoring and serving:

* ``scorecard_signals`` -- one weighted signal per row:
  ``product, position, signal, input, kind, min_value, max_value, weight``.
* ``product_policies`` -- one row per product: ``product, priority,
  max_impressions, neutral_adjustment, stressed_adjustment, is_credit,
  creative_variant, affinities`` (a list of ``surface, affinity``).

They are configuration, not data: they do not grow with the user tables.  A
job reads and checks them, and compiles them into literal column expressions.  Catalyst then folds the
constants and the scoring runs inside whole-stage generated code, one
projection per user row, with no join against the rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eleven products, in the order the rule set lists them.
PRODUCTS = (
    "UPI_ACTIVATION", "PERSONAL_LOAN", "UNSECURED_CARD", "SECURED_CARD",
    "CC_BILL_PAYMENT", "RENT_PAYMENT", "BILL_PAYMENTS", "RECHARGES",
    "REFERRALS", "FIXED_DEPOSIT", "FLIGHTS",
)

# The five app surfaces a request may name.
SURFACES = (
    "HOME_BANNER", "HOME_BOTTOMSHEET", "POST_UPI", "CASHBACK_REDEEMED",
    "REWARDS_HISTORY",
)

# Financial health tiers, best first.
TIERS = ("HEALTHY", "NEUTRAL", "STRESSED")

# Signal kinds a scorecard row may use; any other kind scores as numeric.
SIGNAL_KINDS = ("numeric", "inverted", "binary")

# Adjustment text that removes a product for a tier.
BLOCKED = "BLOCKED"

# Creative id served when a product has no creative of its own.
DEFAULT_CREATIVE = "default_v1"

# Priority of a product that has no policy row.
DEFAULT_PRIORITY = 0.5

# Impression cap of a product that has no policy row.
DEFAULT_MAX_IMPRESSIONS = 3


@dataclass(frozen=True)
class Signal:
    product: str
    position: int
    name: str
    input: str
    kind: str
    min_value: float | None
    max_value: float | None
    weight: float


@dataclass(frozen=True)
class Policy:
    product: str
    priority: float
    max_impressions: int
    neutral_adjustment: str
    stressed_adjustment: str
    is_credit: bool
    creative_variant: str
    affinities: tuple[tuple[str, float], ...] = ()


@dataclass(frozen=True)
class RuleSet:
    """Scorecards and policies of one scoring run."""

    policies: tuple[Policy, ...]
    signals: tuple[Signal, ...]
    _by_product: dict = field(default_factory=dict, compare=False, repr=False)

    @property
    def products(self) -> tuple[str, ...]:
        return tuple(p.product for p in self.policies)

    def policy(self, product: str) -> Policy | None:
        for p in self.policies:
            if p.product == product:
                return p
        return None

    def signals_for(self, product: str) -> list[Signal]:
        return sorted((s for s in self.signals if s.product == product),
                      key=lambda s: s.position)

    def inputs(self) -> list[str]:
        """Distinct signal inputs, in first-use order."""
        seen: dict[str, None] = {}
        for s in sorted(self.signals, key=lambda s: (s.product, s.position)):
            seen.setdefault(s.input, None)
        return list(seen)

    def credit_products(self) -> list[str]:
        return [p.product for p in self.policies if p.is_credit]

    def priority(self, product: str) -> float:
        p = self.policy(product)
        return p.priority if p is not None else DEFAULT_PRIORITY

    def cap(self, product: str) -> int:
        """Impression cap used by the fatigue curve: at least 1."""
        p = self.policy(product)
        if p is None:
            return DEFAULT_MAX_IMPRESSIONS
        return max(int(p.max_impressions), 1)


SIGNALS_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("signal", T.StringType()),
    T.StructField("input", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
])

POLICIES_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("priority", T.DoubleType()),
    T.StructField("max_impressions", T.IntegerType()),
    T.StructField("neutral_adjustment", T.StringType()),
    T.StructField("stressed_adjustment", T.StringType()),
    T.StructField("is_credit", T.BooleanType()),
    T.StructField("creative_variant", T.StringType()),
    T.StructField("affinities", T.ArrayType(T.StructType([
        T.StructField("surface", T.StringType()),
        T.StructField("affinity", T.DoubleType()),
    ]))),
])


def load_rules(signals: DataFrame, policies: DataFrame) -> RuleSet:
    """Read the two rule tables into a RuleSet.

    Both tables are configuration that doesn't grow with the data.  Repeated scorecard rows (same product and position) are
    copies and are read once.
    """
    sig_rows = signals.select(*[f.name for f in SIGNALS_SCHEMA.fields]) \
        .dropDuplicates(["product", "position"]).collect()
    pol_rows = policies.select(*[f.name for f in POLICIES_SCHEMA.fields]).collect()
    sigs = tuple(sorted(
        (Signal(r["product"], int(r["position"]), r["signal"], r["input"], r["kind"],
                r["min_value"], r["max_value"], float(r["weight"])) for r in sig_rows),
        key=lambda s: (s.product, s.position)))
    order = {p: i for i, p in enumerate(PRODUCTS)}
    pols = tuple(sorted(
        (Policy(r["product"], float(r["priority"]), int(r["max_impressions"]),
                r["neutral_adjustment"], r["stressed_adjustment"], bool(r["is_credit"]),
                r["creative_variant"],
                tuple((a["surface"], a["affinity"]) for a in (r["affinities"] or [])))
         for r in pol_rows),
        key=lambda p: (order.get(p.product, len(order)), p.product)))
    return RuleSet(pols, sigs)


SIGNED_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def adjustment_value(text: str | None) -> float | None:
    """The score delta an adjustment text stands for; None means BLOCKED.

    A signed number such as ``+10`` or ``-5`` is that number; any other text
    (including a missing one) adds nothing.
    """
    if text is None:
        return 0.0
    if text == BLOCKED:
        return None
    try:
        return float(text)
    except ValueError:
        return 0.0


def scorecard_violations(signals: DataFrame, policies: DataFrame) -> DataFrame:
    """Every violation of the rule tables, one row each: (product, check, detail).

    ``product`` is null for set-wide checks.  Runs entirely as a Spark query
    over the two tables, so it can be stored or inspected like any result.
    """
    spark = signals.sparkSession
    known = spark.createDataFrame([(p,) for p in PRODUCTS], "product string")
    pol = policies.select("product", "priority", "max_impressions", "neutral_adjustment",
                          "stressed_adjustment", "affinities")
    sig = signals.dropDuplicates(["product", "position"])

    missing = (known.join(pol.select("product").distinct(), "product", "left_anti")
               .select(F.lit(None).cast("string").alias("product"),
                       F.lit("MISSING_PRODUCT").alias("check"),
                       F.col("product").alias("detail")))

    per_product = sig.groupBy("product").agg(F.count(F.lit(1)).alias("n"),
                                             F.sum("weight").alias("w"))
    all_products = known.unionByName(pol.select("product")).distinct()
    with_counts = all_products.join(per_product, "product", "left")
    no_signals = with_counts.where(F.coalesce("n", F.lit(0)) == 0).select(
        "product", F.lit("NO_SIGNALS").alias("check"), F.lit("0 signals").alias("detail"))
    zero_weight = with_counts.where(F.col("n") > 0).where(F.col("w") <= 0).select(
        "product", F.lit("ZERO_WEIGHT").alias("check"),
        F.col("w").cast("string").alias("detail"))

    bad_cap = pol.where(F.col("max_impressions") <= 0).select(
        "product", F.lit("BAD_CAP").alias("check"),
        F.col("max_impressions").cast("string").alias("detail"))
    bad_priority = pol.where(~((F.col("priority") > 0) & (F.col("priority") <= 1))
                             | F.col("priority").isNull()).select(
        "product", F.lit("BAD_PRIORITY").alias("check"),
        F.col("priority").cast("string").alias("detail"))
    aff = pol.select("product", F.inline(F.coalesce(
        "affinities", F.array().cast("array<struct<surface:string,affinity:double>>"))))
    bad_affinity = aff.where(~((F.col("affinity") >= 0) & (F.col("affinity") <= 1))
                             | F.col("affinity").isNull()).select(
        "product", F.lit("BAD_AFFINITY").alias("check"),
        F.concat_ws("=", "surface", F.col("affinity").cast("string")).alias("detail"))
    bad_kind = sig.where(~F.coalesce(F.col("kind").isin(*SIGNAL_KINDS), F.lit(False))).select(
        "product", F.lit("BAD_KIND").alias("check"), F.col("kind").alias("detail"))
    adjustments = pol.select("product", F.explode(F.array("neutral_adjustment",
                                                          "stressed_adjustment")).alias("a"))
    bad_adjustment = adjustments.where(
        ~F.coalesce((F.col("a") == BLOCKED) | F.col("a").rlike(SIGNED_NUMBER), F.lit(False))
    ).select("product", F.lit("BAD_ADJUSTMENT").alias("check"), F.col("a").alias("detail"))

    out = missing
    for part in (no_signals, zero_weight, bad_cap, bad_priority, bad_affinity, bad_kind,
                 bad_adjustment):
        out = out.unionByName(part)
    return out


def require_valid_rules(signals: DataFrame, policies: DataFrame) -> None:
    """Fail before scoring when the rule tables break any check."""
    bad = scorecard_violations(signals, policies).collect()
    if bad:
        listed = "; ".join(f"{r['check']} {r['product']} {r['detail']}" for r in bad)
        raise ValueError(f"invalid rule set: {listed}")


def with_changes(signals: DataFrame, policies: DataFrame, priorities: dict[str, float],
                 weights: dict[tuple[str, str], float]) -> tuple[DataFrame, DataFrame]:
    """The rule tables with other priorities by product and other weights by (product, signal)."""
    priority, weight = F.col("priority"), F.col("weight")
    for product, value in priorities.items():
        priority = F.when(F.col("product") == product, F.lit(value)).otherwise(priority)
    for (product, signal), value in weights.items():
        weight = F.when((F.col("product") == product) & (F.col("signal") == signal), F.lit(value)).otherwise(weight)
    return signals.withColumn("weight", weight), policies.withColumn("priority", priority)


def with_signal(signals: DataFrame, name: str, kind: str, weight: float) -> DataFrame:
    """The scorecards with one more signal each, after the last; its input is ``<name>_<product>``."""
    last = signals.groupBy("product").agg(F.max("position").alias("last"))
    return signals.unionByName(last.select(
        "product", (F.col("last") + 1).alias("position"), F.lit(name).alias("signal"), F.concat_ws("_", F.lit(name), "product").alias("input"),
        F.lit(kind).alias("kind"), F.lit(weight).alias("weight")), allowMissingColumns=True)
