"""Quality classifier: histogram gradient-boosted trees over text statistics.

Trees are grown on binned features of a bounded labelled sample and flattened
into arrays, which score a whole batch of documents with numpy indexing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.llm.statistics import FEATURES, feature_columns, labelled_sample, with_statistics

#: Labelled documents that a model is trained on, at most.
SAMPLE_ROWS = 20_000


@dataclass
class Forest:
    """Complete binary trees of one depth; node k has children 2k+1 and 2k+2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.start)
        inner = self.feature.shape[1]
        every = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def train_forest(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, penalty: float = 1.0) -> Forest:
    """Boost trees on the logistic loss.  Without both classes every score is the smoothed share of label 1."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    inner, start = 2**depth - 1, float(np.log(share / (1 - share)))
    if len(labels) == 0 or labels.min() == labels.max():
        return Forest(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)], axis=1)
    width = bins + 1
    columns = np.arange(rows.shape[1]) * width
    total, found = np.full(len(labels), start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curve = labels - p, p * (1 - p)
        feature, threshold, cut = np.zeros(inner, np.int64), np.full(inner, np.inf), np.full(inner, width)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cells = ((node - first)[:, None] * rows.shape[1] * width + columns + binned).ravel()
            size = count * rows.shape[1] * width
            g = np.bincount(cells, np.repeat(gradient, rows.shape[1]), size).reshape(count, rows.shape[1], width).cumsum(2)
            h = np.bincount(cells, np.repeat(curve, rows.shape[1]), size).reshape(count, rows.shape[1], width).cumsum(2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain.reshape(count, -1).argmax(1)
            for k in np.flatnonzero(gain.reshape(count, -1).max(1) > 1e-6):
                f, b = divmod(int(best[k]), width)
                feature[first + k], cut[first + k], threshold[first + k] = f, b, edges[f][b]
            node = 2 * node + 1 + (binned[np.arange(len(node)), feature[node]] > cut[node])
        at = node - inner
        leaf = rate * np.bincount(at, gradient, inner + 1) / (np.bincount(at, curve, inner + 1) + penalty)
        total += leaf[at]
        found.append((feature, threshold, leaf))
    return Forest(*(np.stack(part) for part in zip(*found)), start)


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Forest:
    """Fit a forest to the ``quality`` of labelled documents, from their texts alone."""
    sample, counts = with_statistics(labelled_sample(docs, labels, "quality", sample_rows), keep_text=False)
    rows = sample.select("label_id", "label", *feature_columns(counts)).toPandas().sort_values(["label_id", "label", "f_words"])
    return train_forest(rows[[f"f_{f}" for f in FEATURES]].to_numpy(float), rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs``; null and empty texts count as texts without words."""
    counted, counts = with_statistics(docs.select("doc_id", "text"), keep_text=False)
    features = [f"f_{f}" for f in FEATURES]

    def score(batches):
        for rows in batches:
            rows["score"] = forest.predict(rows[features].to_numpy(float))
            yield rows[["doc_id", "score"]]

    narrow = counted.select("doc_id", *feature_columns(counts))
    return narrow.mapInPandas(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double").select("doc_id", F.col("score"))
