"""The language of a text by cross-parsing it against labelled text of each language.

A suffix automaton knows every substring of a language's labelled excerpts.  A text
is cut into phrases, each the longest match from where the last one ended; every
phrase costs as many bits as it takes to name a place in the excerpts.  The
language in which the text takes the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.llm.text import flat, fresh_name, slices

#: Characters of one excerpt, excerpts a language has at most, and all languages together.
EXCERPT_CHARS, EXCERPTS, ALL_EXCERPTS = 512, 64, 2048
#: Languages learned, the most common first.
LANGUAGES = 500
#: Bytes after which a phrase ends in any case, so that long texts are parsed in parallel.
BLOCK_BYTES = 2048
UNKNOWN = "und"

#: Words of letters with their marks, in lower case, with one space between.
_LETTERS = r"trim(lower(regexp_replace({text}, '[^\\p{{L}}\\p{{M}}]+|(?<![\\p{{L}}\\p{{M}}])\\p{{M}}+', ' ')))"


@dataclass(frozen=True)
class Language:
    """An automaton as one table: ``steps[state + code of the next byte]`` is twice the next state, plus 1 if a phrase begins."""

    name: str
    codes: np.ndarray
    steps: np.ndarray
    phrase_bits: float


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """The transitions of each state of the smallest automaton that reads every substring of ``data``; 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for byte in data:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and byte not in moves[at]:
            moves[at][byte] = new
            at = link[at]
        if at >= 0:
            target = moves[at][byte]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and moves[at].get(byte) == target:
                    moves[at][byte] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return moves


def build_language(name: str, excerpts: list[str]) -> Language:
    data = "\n".join(excerpts).encode()
    moves = suffix_automaton(data)
    used = np.unique(np.frombuffer(data, np.uint8))
    codes = np.zeros(256, np.uint8 if len(used) < 256 else np.int16)
    codes[used] = np.arange(1, len(used) + 1)
    width = len(used) + 1
    start = np.ones(width, np.int32)
    for byte, to in moves[0].items():
        start[codes[byte]] = 2 * to * width + 1
    steps = np.tile(start, (len(moves), 1))
    for state, onward in enumerate(moves[1:], 1):
        for byte, to in onward.items():
            steps[state, codes[byte]] = 2 * to * width
    return Language(name, codes, steps.ravel(), float(np.log2(len(data) + 1)))


def learn_languages(docs: DataFrame, excerpts: int = EXCERPTS) -> list[Language]:
    """Automata of the languages in ``docs`` (text, lang), the most common language first.

    Each is built in its own task from at most ``excerpts`` excerpts of
    EXCERPT_CHARS characters, fewer if there are many languages.  Rows and
    places are chosen by a hash of the row, so every run learns the same.  Rows
    without a language or without letters teach nothing.
    """
    labelled = docs.select("lang", "text").where("lang is not null and text is not null")
    common = labelled.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(LANGUAGES)
    known = [(r["lang"], r["n"]) for r in common.collect()]
    if not known:
        return []
    most = min(excerpts, max(1, ALL_EXCERPTS // len(known)))
    sizes = docs.sparkSession.createDataFrame(known, "lang string, n long")
    hashed = [f"`{c}`" for c, kind in docs.dtypes if "map<" not in kind]
    rows = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"), F.xxhash64(*hashed).alias("draw"))
    near = rows.join(F.broadcast(sizes), "lang").where(f"pmod(draw, 1000000007) < 1000000007D * {8 * most} / n")
    place = f"cast(1 + pmod(xxhash64(draw), greatest(length(text) - {EXCERPT_CHARS}, 0) + 1) as int)"
    cut = near.select("lang", "draw", F.expr(f"substring(text, {place}, {EXCERPT_CHARS})").alias("text"))
    cut = cut.select("lang", "draw", F.expr(_LETTERS.format(text="text")).alias("text")).where("text <> ''")
    chosen = cut.withColumn("k", F.expr("row_number() over (partition by lang order by draw, text)")).where(F.col("k") <= most)

    def build(group: pd.DataFrame) -> pd.DataFrame:
        made = build_language(group["lang"].iloc[0], group.sort_values("k")["text"].tolist())
        return pd.DataFrame([{"lang": made.name, "codes": made.codes.astype(np.int16).tobytes(), "steps": made.steps.tobytes(), "bits": made.phrase_bits}])

    built = {r["lang"]: r for r in chosen.groupBy("lang").applyInPandas(build, "lang string, codes binary, steps binary, bits double").collect()}
    found = [built[name] for name, _ in known if name in built]
    return [Language(r["lang"], np.frombuffer(r["codes"], np.int16), np.frombuffer(r["steps"], np.int32), r["bits"]) for r in found]


def count_phrases(texts: pa.Array, language: Language) -> np.ndarray:
    """How many phrases each text takes in a language."""
    data, bounds = flat(texts)
    sizes = np.diff(bounds)
    blocks = -(-sizes // BLOCK_BYTES)
    owner = np.repeat(np.arange(len(sizes)), blocks)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts = bounds[owner] + inner * BLOCK_BYTES
    lengths = np.minimum(BLOCK_BYTES, bounds[owner + 1] - starts)
    order = np.argsort(-lengths, kind="stable")
    starts, owner = starts[order], owner[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    codes = language.codes[data]
    state = np.zeros(len(starts), np.int32)
    phrases = np.zeros(len(starts), np.int32)
    for k, n in enumerate(running):
        step = language.steps[state[:n] + codes[starts[:n] + k]]
        phrases[:n] += step & 1
        state[:n] = step >> 1
    return np.bincount(owner, weights=phrases, minlength=len(sizes))


def judge(texts: pa.Array, languages: list[Language]) -> tuple[np.ndarray, np.ndarray]:
    """The best language of each text (its place in the list, the first of equal ones) and that language's share of probability."""
    bits = np.stack([count_phrases(texts, known) * known.phrase_bits for known in languages])
    best = bits.argmin(0)
    return best, 1 / np.exp2(np.maximum(bits.min(0) - bits, -1000)).sum(0)


def with_language(docs: DataFrame, languages: list[Language]) -> tuple[DataFrame, str]:
    """``docs`` with one more struct column (lang, score), and that column's name.

    Whole texts are parsed.  A text that is null or has no letter, and every text
    if no language is known, is UNKNOWN with score 0.  All other columns and rows,
    repeated ones too, stay as they are.
    """
    name = fresh_name(docs, "language")
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    @F.arrow_udf("struct<lang: string, score: double>")
    def parse(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        names = np.array([k.name for k in known] + [UNKNOWN], object)
        for batch in texts:
            found, scores = [np.zeros(0, object)], [np.zeros(0)]
            for piece in slices(pa.RecordBatch.from_arrays([batch], ["text"]), limit=4 << 20):
                column = piece.column("text")
                empty = np.diff(flat(column)[1]) == 0
                best, score = judge(column, known) if known else (np.zeros(len(column), int), np.zeros(len(column)))
                found.append(names[np.where(empty, -1, best)])
                scores.append(np.where(empty, 0.0, score))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(found), pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"])

    letters = F.expr(_LETTERS.format(text="coalesce(cast(text as string), '')"))
    return docs.withColumn(name, parse.asNondeterministic()(letters)), name
