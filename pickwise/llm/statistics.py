"""Counts that describe a document's text, for rules and classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.llm.text import SpanHash, flat, fresh_name, mix, shingles, slices, word_spans

#: Character classes counted by byte value.
SYMBOLS = "#*$%&|<>"
CHARACTERS = {
    "n_symbols": SYMBOLS,
    "n_upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": "0123456789",
    "n_exclaims": "!",
    "n_stops": ".?",
    "n_commas": ",;:",
    "n_bars": "|",
    "n_brackets": "(){}[]<>",
    "n_slashes": "/\\@_=",
}

COUNTS = ["n_words", "word_chars", "n_lines", "n_dup_lines", "n_repeat_words", "n_echo_words", "n_long_words", *CHARACTERS]

#: Size-free features derived from the counts, as SQL over a struct named ``{s}``.
FEATURES = {
    "words": "cast({s}.n_words as double)",
    "word_length": "{s}.word_chars / greatest({s}.n_words, 1)",
    "words_per_line": "{s}.n_words / {s}.n_lines",
    "dup_lines": "{s}.n_dup_lines / {s}.n_lines",
    "repeat_words": "{s}.n_repeat_words / greatest({s}.n_words, 1)",
    "echo_words": "{s}.n_echo_words / greatest({s}.n_words, 1)",
    "long_words": "{s}.n_long_words / greatest({s}.n_words, 1)",
    "symbols": "{s}.n_symbols / greatest({s}.word_chars, 1)",
    "upper": "{s}.n_upper / greatest({s}.word_chars, 1)",
    "digits": "{s}.n_digits / greatest({s}.word_chars, 1)",
    "exclaims": "{s}.n_exclaims / greatest({s}.n_words, 1)",
    "stops": "{s}.n_stops / greatest({s}.n_words, 1)",
    "commas": "{s}.n_commas / greatest({s}.n_words, 1)",
    "bars": "{s}.n_bars / greatest({s}.n_words, 1)",
    "brackets": "{s}.n_brackets / greatest({s}.word_chars, 1)",
    "slashes": "{s}.n_slashes / greatest({s}.word_chars, 1)",
}


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which entries have an equal elsewhere."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The COUNTS of each text."""
    data, bounds = flat(texts)
    n = len(texts)
    starts, ends, first = word_spans(data, bounds)
    spans = SpanHash(data)
    words = spans(starts, ends)
    doc = np.repeat(np.arange(n), np.diff(first))
    byte_counts = np.zeros((n, 256), np.int64)
    for i in range(n):
        byte_counts[i] = np.bincount(data[bounds[i] : bounds[i + 1]], minlength=256)
    out = {name: byte_counts[:, list(chars.encode())].sum(1) for name, chars in CHARACTERS.items()}
    out["n_words"] = np.diff(first)
    out["word_chars"] = byte_counts.sum(1) - byte_counts[:, 0x80:0xC0].sum(1) - byte_counts[:, [9, 10, 11, 12, 13, 32]].sum(1)

    covered = np.zeros(len(words), dtype=bool)
    if len(words) > 2:
        inner = np.flatnonzero(doc[2:] == doc[:-2])
        again = inner[_repeated(mix(shingles(words, 3)[inner] + doc[inner].astype(np.uint64)))]
        for k in range(3):
            covered[again + k] = True
    out["n_repeat_words"] = _sums(covered, first)
    echo = np.zeros(len(words), dtype=bool)
    echo[1:] = (words[1:] == words[:-1]) & (doc[1:] == doc[:-1])
    out["n_echo_words"] = _sums(echo, first)
    out["n_long_words"] = _sums(ends - starts > 25, first)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(bounds[:-1], breaks + 1) if len(data) else np.zeros(0, np.int64)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    closed = data[line_ends - 1] == 10 if len(data) else np.zeros(0, dtype=bool)
    line_ends = line_ends - closed
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_doc = np.searchsorted(bounds, line_starts, side="right") - 1
    keys = mix(spans(line_starts, line_ends) + line_doc.astype(np.uint64))
    _, kept = np.unique(keys, return_index=True)
    out["n_dup_lines"] = np.bincount(line_doc, minlength=n) - np.bincount(line_doc[kept], minlength=n)
    out["n_lines"] = byte_counts[:, 10] + 1
    return out


def with_statistics(docs: DataFrame, keep_text: bool = True) -> tuple[DataFrame, str]:
    """``docs`` with one more struct column of COUNTS, and that column's name.

    All columns stay as they are, whatever their names; ``text`` goes if
    ``keep_text`` is false.  Null and empty texts have one line and zero for
    everything else.
    """
    name = fresh_name(docs, "text_counts")

    @F.arrow_udf(f"struct<{', '.join(f'{c}: bigint' for c in COUNTS)}>")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            pieces = [count_texts(piece.column("text")) for piece in slices(pa.RecordBatch.from_arrays([batch], ["text"]))] or [count_texts(batch)]
            yield pa.StructArray.from_arrays([pa.array(np.concatenate([p[c] for p in pieces]), pa.int64()) for c in COUNTS], COUNTS)

    counted = docs.withColumn(name, count.asNondeterministic()(F.col("text").cast("string")))
    return (counted if keep_text else counted.drop("text")), name


def feature_columns(struct: str) -> list:
    return [F.expr(sql.format(s=f"`{struct}`")).alias(f"f_{name}") for name, sql in FEATURES.items()]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """The texts of at most ``limit`` labelled documents, with column ``label``.

    Rows are chosen by a hash of their id, so the choice is the same on every
    run.  Of contradicting labels for one id the greater counts; null labels and
    ids don't.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("label_id"), F.col(label).cast("int").alias("label"))
        .where("label_id is not null and label is not null")
        .groupBy("label_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("label_id"), "label_id").limit(limit)
    )
    return docs.select(F.col("doc_id").alias("label_id"), "text").join(F.broadcast(chosen), "label_id")
