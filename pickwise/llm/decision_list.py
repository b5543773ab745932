"""Quality rules learned as an ordered decision list.

Sequential covering: grow a conjunction of thresholds that singles out
low-quality documents, prune it on rows it was not grown on, keep it if it is
still precise there, drop what it covers, and go on.  The list becomes one Spark
conditional expression, so the rules can be read, stored and edited.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm.statistics import FEATURES, feature_columns, labelled_sample, with_statistics

#: Labelled documents that rules are learned from, at most.
SAMPLE_ROWS = 20_000


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[f"f_{self.feature}"].to_numpy()
        return values >= self.threshold if self.above else values < self.threshold

    def sql(self, struct: str) -> str:
        return f"({FEATURES[self.feature].format(s=f'`{struct}`')}) {'>=' if self.above else '<'} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    out = np.ones(len(rows), dtype=bool)
    for condition in rule:
        out &= condition.holds(rows)
    return out


def _grow(rows: pd.DataFrame, bad: np.ndarray, longest: int) -> Rule:
    """Add the condition with the greatest information gain until only bad rows are left."""
    rule: list[Condition] = []
    inside = np.ones(len(rows), dtype=bool)
    while len(rule) < longest and (inside & ~bad).any():
        target = bad[inside]
        base = np.log2(max(target.mean(), 1e-9))
        best, gain = None, 1e-6
        for feature in FEATURES:
            values = rows[f"f_{feature}"].to_numpy()[inside]
            order = np.argsort(values, kind="stable")
            ranked, hits = values[order], np.concatenate([[0], np.cumsum(target[order])])
            cuts = np.flatnonzero(ranked[1:] > ranked[:-1]) + 1
            if not len(cuts):
                continue
            for above in (False, True):
                good = hits[-1] - hits[cuts] if above else hits[cuts]
                size = len(ranked) - cuts if above else cuts
                gains = good * (np.log2(np.maximum(good, 1e-9) / size) - base)
                k = int(np.argmax(gains))
                if gains[k] > gain:
                    gain = gains[k]
                    best = Condition(feature, above, float((ranked[cuts[k]] + ranked[cuts[k] - 1]) / 2))
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(rows)
    return tuple(rule)


def learn_rules(rows: pd.DataFrame, min_precision: float = 0.95, min_cover: int = 5, longest: int = 4, most: int = 24) -> list[Rule]:
    """Rules for rows with ``label`` 0, in order.  One class only, or no rows: no rules."""
    rows = rows.sample(frac=1, random_state=7).reset_index(drop=True)
    held = np.arange(len(rows)) % 3 == 0
    grow, prune = rows[~held].reset_index(drop=True), rows[held].reset_index(drop=True)
    rules: list[Rule] = []
    failed = 0
    while len(rules) < most and failed < 5:
        bad, prune_bad = grow["label"].to_numpy() == 0, prune["label"].to_numpy() == 0
        if bad.sum() < min_cover or bad.all():
            break
        grown = _grow(grow, bad, longest)
        if not grown:
            break
        worth = []
        for k in range(1, len(grown) + 1):
            hit = _covers(grown[:k], prune)
            good = (hit & prune_bad).sum()
            worth.append((((2 * good - hit.sum()) / max(hit.sum(), 1)), int(good), k))
        value, good, k = max(worth, key=lambda w: (round(w[0], 3), w[1], -w[2]))
        rule = grown[:k]
        on_grown = _covers(rule, grow)
        total, right = on_grown.sum() + _covers(rule, prune).sum(), (on_grown & bad).sum() + good
        if right < min_cover or right < min_precision * total or (value + 1) / 2 < min_precision:
            failed += 1  # look for other rules without the rows that led to this one
            grow = grow[~(_covers(grown, grow) & bad)].reset_index(drop=True)
            continue
        rules.append(rule)
        grow, prune = grow[~on_grown].reset_index(drop=True), prune[~_covers(rule, prune)].reset_index(drop=True)
    return rules


def verdict(rules: list[Rule], struct: str) -> Column:
    """The decision list as one conditional expression: false for a document it rejects."""
    if not rules:
        return F.lit(True)
    cases = " ".join(f"WHEN {' AND '.join(c.sql(struct) for c in rule)} THEN false" for rule in rules)
    return F.expr(f"CASE {cases} ELSE true END")


def judge_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, keep_text: bool = True) -> tuple[DataFrame, str, Column]:
    """``docs`` with their text counts, the name of that column, and the verdict on each row.

    ``labels`` has doc_id and quality (0 or 1).  Repeated rows are judged alike;
    null and empty texts are judged as texts without words.
    """
    sample, counts = with_statistics(labelled_sample(docs, labels, "quality", sample_rows), keep_text=False)
    rules = learn_rules(sample.select("label_id", "label", *feature_columns(counts)).toPandas().sort_values(["label_id", "label", "f_words"]))
    judged, counts = with_statistics(docs, keep_text)
    return judged, counts, verdict(rules, counts)


def base_failed(struct: str, fewest_words: int = 50, most_repeated: int = 50) -> Column:
    """Too few words, or too large a percentage of them in repeated three-word windows."""
    s = f"`{struct}`"
    return F.expr(f"{s}.n_words < {fewest_words} OR 100 * {s}.n_repeat_words > {most_repeated} * {s}.n_words")
