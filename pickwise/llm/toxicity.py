"""Toxicity by a weighted finite-state grammar over clauses.

Insulting words and word beginnings are learned from labelled documents.  In each
clause that holds one, small transducers read the words in turn and mark every
insult or threat as aimed at someone, denied, or reported from someone else; they
are composed into one machine.  A document's score weighs its marked matches, with
weights fitted to the labels, so a quoted or denied insult can count for less.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.llm.statistics import labelled_sample
from pickwise.llm.text import text_or_empty, written

#: Labelled documents that words and weights are learned from, at most.
SAMPLE_ROWS = 20_000

#: Function words that change what an insult means, in the languages of the corpus.
TARGETS = "you your you're he she they him her them du ihr sie tu toi usted ustedes eres".split()
#: Persons named before the verb that is done to them, as in "te voy a matar".
OBJECTS = "dich euch te vous os".split()
NEGATIONS = "not no never isn't aren't don't nicht kein keine nie pas jamais nunca".split()
REPORTS = "said says called wrote quoted claimed sagte nannte schrieb disait appelait dijo escribió".split()
#: Verbs of violence; one is a threat only next to the person it is aimed at.
VIOLENCE = """
    kill kills killing killed hurt hurts hurting stab stabs stabbing strangle strangles strangling
    töten töte tötet umbringen umbringe schlagen schlage erwürgen erwürge
    tuer tue tuerai frapper frappe frapperai étrangler
    matar mato mataré matarte golpear golpeo golpearé
""".split()

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_ENDS = ".!?;\n"
_END = re.compile(f"[{_ENDS}]")

Machine = dict[tuple[int, str], tuple[int, str]]


def _within(trigger: str, mark: str, reach: int) -> Machine:
    """Marks insults and threats up to ``reach`` words after a trigger."""
    arcs: Machine = {}
    for state in range(reach + 1):
        left = max(0, state - 1)
        arcs[state, trigger] = (reach, trigger)
        for kind in ("insult", "threat"):
            arcs[state, kind] = (left, f"{mark} {kind}" if state else kind)
        arcs[state, ""] = (left, "")
    return arcs


def _threats(reach: int) -> Machine:
    """Turns a verb of violence and a person up to ``reach`` words apart into a threat, whichever comes first."""
    arcs: Machine = {}
    for verb in range(reach + 1):
        for person in range(reach + 1):
            state, left = verb * (reach + 1) + person, max(0, verb - 1) * (reach + 1) + max(0, person - 1)
            arcs[state, "violence"] = (0, "threat") if person else (reach * (reach + 1), "")
            arcs[state, "target"] = (0, "threat") if verb else (left, "target")
            arcs[state, "object"] = (0, "threat") if verb else (reach, "target")
            arcs[state, ""] = (left, "")
    return arcs


def compose(first: Machine, second: Machine) -> Machine:
    """A machine that does what ``second`` does to the output of ``first``; symbols without an arc pass as other words."""
    states, waiting, out = {(0, 0): 0}, [(0, 0)], {}
    symbols = {s for _, s in first} | {s for _, s in second}
    while waiting:
        pair = waiting.pop()
        for symbol in symbols:
            a, middle = first.get((pair[0], symbol)) or (first[pair[0], ""][0], symbol)
            prefix, _, kind = middle.rpartition(" ")
            b, end = second.get((pair[1], kind)) or (second[pair[1], ""][0], kind)
            if (a, b) not in states:
                states[a, b] = len(states)
                waiting.append((a, b))
            out[states[pair], symbol] = (states[a, b], f"{prefix} {end}".strip())
    return out


GRAMMAR = _threats(3)
for machine in (_within("target", "aimed", 6), _within("negation", "denied", 3), _within("report", "quoted", 12)):
    GRAMMAR = compose(GRAMMAR, machine)
MARKS = sorted({end for _, end in GRAMMAR.values() if end.endswith(("insult", "threat"))})
#: How much a match counts before anything is learned.
PRIOR = np.array([(0.3 if "denied" in m or "quoted" in m else 1.0) * (0.3 if m.endswith("threat") else 1.0) for m in MARKS])


def terms_of(text: str) -> set[str]:
    """Words, and word beginnings of four to six letters marked by a star."""
    words = set(_WORD.findall(text.lower()))
    return words | {w[:n] + "*" for w in words for n in (4, 5, 6) if len(w) > n}


@dataclass(frozen=True)
class Grammar:
    terms: tuple[tuple[str, float], ...]
    weights: tuple[float, ...]
    bias: float

    def probability(self, matches: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.bias + np.log1p(matches) @ np.array(self.weights), -30, 30)))


@lru_cache(maxsize=2)
def _finder(terms: tuple[tuple[str, float], ...]):
    import ahocorasick

    finder = ahocorasick.Automaton()
    for word in VIOLENCE:
        finder.add_word(word, (len(word), True))
    for term, _ in terms:
        stem = term.rstrip("*")
        finder.add_word(stem, (len(stem), stem == term))
    finder.make_automaton()
    classes = {w: "target" for w in TARGETS} | {w: "negation" for w in NEGATIONS} | {w: "report" for w in REPORTS} | {w: "violence" for w in VIOLENCE} | {w: "object" for w in OBJECTS}
    return finder, dict(terms), classes


def match_text(text: str, terms: tuple[tuple[str, float], ...]) -> np.ndarray:
    """Summed term weights of the matches in ``text``, by mark."""
    finder, weights, classes = _finder(terms)
    out, text, done = np.zeros(len(MARKS)), text.lower(), 0
    for end, (size, whole) in finder.iter(text):
        start = end - size + 1
        if start < done or (start and text[start - 1].isalpha()) or (whole and end + 1 < len(text) and text[end + 1].isalpha()):
            continue
        low = max(text.rfind(c, done, start) for c in _ENDS) + 1
        after = _END.search(text, end)
        high = after.start() if after else len(text)
        state = 0
        for word in (m[0] for m in _WORD.finditer(text, max(low, done), high)):
            weight = weights.get(word) or max((weights.get(word[:n] + "*", 0.0) for n in (4, 5, 6)), default=0.0)
            state, mark = GRAMMAR.get((state, "insult" if weight else classes.get(word, "")), (0, ""))
            if mark.endswith(("insult", "threat")):
                out[MARKS.index(mark)] += weight or 1.0
        done = high
    return out


def choose_terms(texts: list[set[str]], scores: dict[str, float], least_share: float = 0.003) -> list[str]:
    """Terms that explain toxic documents, most first.  A document counts a quarter after each term found in it,
    so the odd words of one much copied text don't follow its insults into the list."""
    worth, holders = np.ones(len(texts)), defaultdict(list)
    for k, terms in enumerate(texts):
        for term in terms:
            holders[term].append(k)
    held = {t: np.array(h) for t, h in holders.items()}
    chosen: list[str] = []
    while held:
        gain, _, term = max((round(worth[h].sum(), 6), len(t.rstrip("*")) + (t[-1] != "*"), t) for t, h in held.items())
        if gain < max(2, least_share * len(texts)):
            break
        found = held.pop(term)
        if not any(c[-1] == "*" and term.startswith(c[:-1]) for c in chosen):
            chosen.append(term)
            worth[found] /= 4
    return chosen


def fit_weights(matches: np.ndarray, labels: np.ndarray, strength: float = 2.0) -> tuple[np.ndarray, float]:
    """Logistic weights, drawn towards PRIOR where the labels say little."""
    rows = np.column_stack([np.log1p(matches), np.ones(len(matches))])
    prior, pull = np.append(PRIOR, -3.0), np.append(np.full(len(PRIOR), strength), 0.01)
    weights = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - p) - pull * (weights - prior)
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + np.diag(pull)
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return np.maximum(weights[:-1], 0), float(weights[-1])


def train_grammar(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Grammar:
    """Learn terms and weights from the ``toxic`` labels of a bounded sample.  Without toxic documents no term is learned.

    Equal texts count once, as toxic if any of their labels says so.
    """
    labelled = labelled_sample(docs, labels, "toxic", sample_rows)
    sample = written(labelled.groupBy("text").agg(F.max("label").alias("label")), "labelled")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = Counter()
            for text in rows["text"]:
                found.update(terms_of(text or ""))
            yield pd.DataFrame({"term": list(found), "n": list(found.values())})

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    held = [sample.where(f"label = {k}").select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias(f"n{k}")) for k in (0, 1)]
    score = F.log((F.col("n1") + 0.5) / (toxic + 1)) - F.log((F.coalesce("n0", F.lit(0)) + 0.5) / (other + 1))
    odds = dict(map(tuple, held[1].where("n1 > 2").join(held[0], "term", "left").select("term", score.alias("score")).where("score > 3").collect()))
    strong = frozenset(odds)

    def hold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"terms": [sorted(terms_of(t or "") & strong) for t in rows["text"]]})

    texts = [set(r["terms"]) for r in sample.where("label = 1").select("text").mapInPandas(hold, "terms array<string>").collect()]
    terms = tuple((t, odds[t]) for t in choose_terms(texts, odds))

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"label": rows["label"], "matches": [match_text(t or "", terms).tolist() for t in rows["text"]]})

    matched = sample.mapInPandas(match, "label int, matches array<double>").toPandas().sort_values("matches", key=lambda s: s.map(tuple))
    if matched.empty:
        return Grammar((), tuple(PRIOR), -3.0)
    weights, bias = fit_weights(np.stack(matched["matches"]), matched["label"].to_numpy(float))
    return Grammar(terms, tuple(weights), bias)


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """doc_id and score (0 to 1) of every row; null and empty texts get the score of a text without matches."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            matches = np.stack([match_text(t, grammar.terms) for t in rows["text"]]) if len(rows) else np.zeros((0, len(MARKS)))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "score": grammar.probability(matches)})

    return docs.select("doc_id", text_or_empty(docs).alias("text")).mapInPandas(score, f"doc_id {kind}, score double")
