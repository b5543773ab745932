"""A language model of whole documents: hashed maximum entropy over word classes.

The probability of a word is that of its class, given the words before it, times
that of the word in its class.  Classes come from maximum-entropy weights of
hashed features: the word before, the word before that (a skip), the pair of both,
and the classes of the last three words.  Every task runs gradient steps over its
own documents and Spark averages the weights.  Words are 64-bit hashes, counted
over the whole corpus: the most frequent ones are known to every task, the counts
of all others reach the documents that hold them by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.llm.text import LOWER, SpanHash, flat, mix, slices, text_or_empty, word_spans, written

#: Frequent words that every task holds (16 bytes each); the rest form one class of rare words.
FREQUENT_WORDS = 1 << 17
CLASSES = 32
#: Rows of hashed feature weights, each with a weight for every class.
FEATURE_ROWS = 1 << 14
#: The most frequent words, whose mix in a document places the document's other words in classes.
ANCHORS = 16
#: The end of a document counts as a word; no text holds it.
END = np.uint64(0)
_STEP_WORDS = 8192
_TABLE_BITS = 20
_BLOCK_ROWS = 256


@dataclass
class Vocabulary:
    """Frequent words by ascending hash: count and class; and the totals of all words."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    total: int
    distinct: int

    def __post_init__(self) -> None:
        """A table from the upper bits of a hash to its word; words that share them with another are kept aside."""
        self._table = np.zeros(1 << _TABLE_BITS, np.int32)
        slots = self._slots(self.words)
        self._table[slots] = np.arange(len(self.words))
        self._aside = np.flatnonzero(self._table[slots] != np.arange(len(self.words)))

    @staticmethod
    def _slots(words: np.ndarray) -> np.ndarray:
        return (words >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def find(self, words: np.ndarray) -> np.ndarray:
        """Index of each word, or -1 for a rare one."""
        if not len(self.words):
            return np.full(len(words), -1)
        found = self._table[self._slots(words)].astype(np.int64)
        missed = np.flatnonzero(self.words[found] != words)
        found[missed] = -1
        if len(self._aside) and len(missed):
            aside = self.words[self._aside]
            at = np.minimum(np.searchsorted(aside, words[missed]), len(aside) - 1)
            found[missed] = np.where(aside[at] == words[missed], self._aside[at], -1)
        return found

    def log_in_class(self) -> np.ndarray:
        totals = np.bincount(self.classes, self.counts, CLASSES)
        return np.log10(self.counts / totals[self.classes])


def document_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each followed by END, and where each text begins."""
    data, bounds = flat(texts)
    starts, ends, first = word_spans(data, bounds)
    words = SpanHash(LOWER[data])(starts, ends)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def count_words(docs: DataFrame) -> DataFrame:
    """Words of all texts with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, limit=4 << 20):
                words, counts = np.unique(np.concatenate([document_words(p.column("text"))[0] for p in slices(piece)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts, pa.int64())], ["word", "n"])

    return docs.select(text_or_empty(docs).alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _summed(parts: DataFrame, width: int) -> np.ndarray:
    """Sum equally shaped arrays that tasks emit in blocks (block, rows); the result has a fixed size."""

    def add(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for rows in batches:
            for data in rows["data"]:
                part = np.frombuffer(data, np.float64)
                total = part.copy() if total is None else total + part
        yield pd.DataFrame({"block": [key[0]], "data": [total.tobytes()]})

    blocks = parts.groupBy("block").applyInPandas(add, "block int, data binary").collect()
    rows = [np.frombuffer(r["data"], np.float64) for r in sorted(blocks, key=lambda r: r["block"])]
    return np.concatenate(rows).reshape(-1, width) if rows else np.zeros((0, width))


def _blocks(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(values), _BLOCK_ROWS):
        data = values[k : k + _BLOCK_ROWS].astype(np.float64).tobytes()
        yield pa.RecordBatch.from_pydict({"block": pa.array([k // _BLOCK_ROWS], pa.int32()), "data": pa.array([data], pa.binary())})


def _cluster(rows: np.ndarray, weights: np.ndarray, groups: int, rounds: int = 12) -> np.ndarray:
    """Weighted k-means from spread-out starting rows."""
    centres = rows[:1].copy()
    nearest = ((rows - centres[0]) ** 2).sum(1)
    while len(centres) < min(groups, len(rows)):
        centres = np.vstack([centres, rows[np.argmax(nearest * weights)]])
        nearest = np.minimum(nearest, ((rows - centres[-1]) ** 2).sum(1))
    for _ in range(rounds):
        group = np.argmin((centres**2).sum(1) - 2 * rows @ centres.T, axis=1)
        size = np.bincount(group, weights, len(centres))
        sums = np.stack([np.bincount(group, weights * column, len(centres)) for column in rows.T], axis=1)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1e-9)[:, None], centres)
    return group


def learn_classes(docs: DataFrame, words: np.ndarray, counts: np.ndarray, tasks: int) -> np.ndarray:
    """A class for each frequent word, by the anchors of the documents it is in; class 0 is for rare words, 1 for the end."""
    if not len(words):
        return np.zeros(0, np.int64)
    anchors = np.argsort(-np.where(words == END, 0, counts), kind="stable")[:ANCHORS]
    slot = np.full(len(words) + 1, ANCHORS)
    slot[anchors] = np.arange(len(anchors))
    known = Vocabulary(words, counts, np.zeros(len(words), np.int64), 0, 0)
    #: Classes are learned for words by hash bucket, so that what a task emits has a fixed, small size.
    rows = 1 << 13
    bucket = _buckets(words, counts, rows)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows, ANCHORS + 1))
        for batch in batches:
            for piece in slices(batch):
                tokens, first = document_words(piece.column("text"))
                found = known.find(tokens)
                doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
                mixes = np.bincount(doc * (ANCHORS + 1) + slot[found], minlength=(len(first) - 1) * (ANCHORS + 1)).reshape(-1, ANCHORS + 1).astype(float)
                mixes /= mixes.sum(1, keepdims=True)
                at, of = bucket[found[found >= 0]], doc[found >= 0]
                for k in range(ANCHORS + 1):
                    total[:, k] += np.bincount(at, mixes[of, k], rows)
        yield from _blocks(total)

    sums = _summed(docs.select(text_or_empty(docs).alias("text")).coalesce(tasks).mapInArrow(collect, "block int, data binary"), ANCHORS + 1)
    weight = np.bincount(bucket, counts, rows)
    means = np.sqrt(sums / np.maximum(weight, 1)[:, None])
    groups = _cluster(means, np.sqrt(weight), CLASSES - 2)
    return np.where(words == END, 1, groups[bucket] + 2)


def _buckets(words: np.ndarray, counts: np.ndarray, rows: int) -> np.ndarray:
    """A bucket of its own for each of the most frequent words; the others share the second half by hash."""
    out = rows // 2 + (words % np.uint64(rows // 2)).astype(np.int64)
    top = np.argsort(-counts, kind="stable")[: rows // 2]
    out[top] = np.arange(len(top))
    return out


def features(words: np.ndarray, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows of the weight table for each position: a bias, the word before, the one before that, both, and three classes."""
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    before = np.where(place > 0, np.roll(words, 1), np.uint64(1))
    skip = np.where(place > 1, np.roll(words, 2), np.uint64(2))
    kinds = np.zeros(len(words), np.uint64)
    for k in (1, 2, 3):
        kinds = kinds * np.uint64(CLASSES + 1) + np.where(place >= k, np.roll(classes, k), CLASSES).astype(np.uint64)
    hashed = [before ^ np.uint64(0x51ED27), skip * np.uint64(3), before * np.uint64(5) + skip, kinds + np.uint64(1 << 40)]
    return np.stack([np.zeros(len(words), np.int64), *((mix(h) % np.uint64(FEATURE_ROWS - 1)).astype(np.int64) + 1 for h in hashed)])


def class_weights(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Summed weights of every class at each position, the greatest shifted to 0."""
    logits = weights[rows[0]]
    for r in rows[1:]:
        logits += weights[r]
    logits -= logits.max(1, keepdims=True)
    return logits


def train(docs: DataFrame, known: Vocabulary, tasks: int, rounds: int = 2, rate: float = 0.5) -> np.ndarray:
    """Weights of the class model.  Each round takes its share of the documents, so each document is used once."""
    weights = np.zeros((FEATURE_ROWS, CLASSES), np.float32)
    share = np.bincount(known.classes, known.counts, CLASSES)
    share[0] = max(0, known.total - share.sum())
    weights[0] = np.log((share + 0.5) / (share.sum() + CLASSES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = weights.copy(), 0
        for batch in batches:
            for piece in slices(batch):
                tokens, first = document_words(piece.column("text"))
                found = known.find(tokens)
                classes = np.where(found >= 0, known.classes[found] if len(known.classes) else 0, 0)
                rows = features(tokens, classes, first)
                for k in range(0, len(tokens), _STEP_WORDS):
                    part, target = rows[:, k : k + _STEP_WORDS], classes[k : k + _STEP_WORDS]
                    slope = np.exp(class_weights(own, part))
                    slope *= -1 / slope.sum(1, keepdims=True)
                    slope[np.arange(len(target)), target] += 1
                    own[0] += rate * slope.mean(0)
                    for r in part[1:]:
                        order = np.argsort(r.astype(np.uint16), kind="stable")
                        ranked = r[order]
                        cuts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
                        size = np.diff(np.append(cuts, len(ranked)))
                        own[ranked[cuts]] += rate * np.add.reduceat(slope[order], cuts, axis=0) / (size + 4)[:, None].astype(np.float32)
                seen += len(tokens)
        yield from _blocks(np.column_stack([own * np.float64(seen), np.full(len(own), float(seen))]))

    text = text_or_empty(docs)
    for turn in range(rounds):
        share_of = docs.where(F.pmod(F.xxhash64(text), F.lit(rounds)) == turn).select(text.alias("text"))
        total = _summed(share_of.coalesce(tasks).mapInArrow(run, "block int, data binary"), CLASSES + 1)
        if len(total) and total[0, -1]:
            weights = (total[:, :-1] / total[:, -1:]).astype(np.float32)
    return weights


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``docs`` by a model of all ``training`` texts.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, score
    (the model's log10 probability of the text) and base_score (that of single words
    with one added to each count).  Null and empty texts consist of the end.
    """
    spark = docs.sparkSession
    tasks = spark.sparkContext.defaultParallelism
    counted = written(count_words(training), "words")
    total, distinct = (int(v or 0) for v in counted.agg(F.sum("n"), F.count("*")).first())
    top = counted.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas()
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    words, counts = words[order], top["n"].to_numpy(np.int64)[order]
    known = Vocabulary(words, counts, learn_classes(training, words, counts, tasks), total, distinct)
    weights = train(training, known, tasks)
    in_class, base = known.log_in_class(), np.log10((known.counts + 1) / (total + distinct + 1))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                tokens, first = document_words(piece.column("text"))
                found = known.find(tokens)
                frequent = found >= 0
                classes = np.where(frequent, known.classes[found] if len(words) else 0, 0)
                rows = features(tokens, classes, first)
                model = np.empty(len(tokens))
                for k in range(0, len(tokens), _STEP_WORDS):
                    logits = class_weights(weights, rows[:, k : k + _STEP_WORDS])
                    chosen = logits[np.arange(len(logits)), classes[k : k + _STEP_WORDS]]
                    model[k : k + _STEP_WORDS] = (chosen - np.log(np.exp(logits).sum(1))) / np.log(10)
                plain = np.zeros(len(tokens))
                model[frequent] += in_class[found[frequent]]
                plain[frequent] = base[found[frequent]]
                sums = [np.add.reduceat(v, first[:-1]) for v in (model, plain, frequent.astype(np.int64))]
                rare = np.concatenate([[0], np.cumsum(~frequent)])[first]
                lists = pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(tokens[~frequent].view(np.int64)))
                columns = [piece.column("doc_id"), piece.column("row_key"), pa.array(np.diff(first)), *map(pa.array, sums), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "n_tokens", "model", "plain", "frequent", "rare"])

    text = text_or_empty(docs)
    narrow = docs.select("doc_id", F.xxhash64("doc_id", text).alias("row_key"), text.alias("text"))
    scored = written(narrow.mapInArrow(score, f"doc_id {kind}, row_key long, n_tokens long, model double, plain double, frequent long, rare array<long>"), "scored")

    rare_total, rare_distinct = total - int(counts.sum()), distinct - len(words)
    held = scored.dropDuplicates(["row_key"]).select("row_key", F.explode("rare").alias("word")).groupBy("row_key", "word").agg(F.count("*").alias("times"))
    seen = held.join(counted, "word").groupBy("row_key").agg(
        F.sum("times").alias("seen"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("seen_log")
    )
    log_sum, n_rare = F.coalesce("seen_log", F.lit(0.0)), F.size("rare")
    return scored.join(seen, "row_key", "left").select(
        "doc_id", "n_tokens", (F.col("frequent") + F.coalesce("seen", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("plain") + log_sum - n_rare * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("model") + log_sum - n_rare * float(np.log10(rare_total + rare_distinct + 1))).alias("score"),
    )
