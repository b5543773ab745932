"""Language identification by cross-parsing.  All texts are made up for the tests."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from pickwise.llm.languages import BLOCK_BYTES, UNKNOWN, build_language, count_phrases, learn_languages, suffix_automaton, with_language

SYLLABLES = {"north": ["thu", "sk", "ar", "ver", "ing"], "south": ["ola", "mi", "ero", "ñu", "ta"], "far": ["漢", "字", "語", "文", "国"]}


def said(rng, language, words):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def longest_phrases(text, known):
    """Phrases of a text by trying every length, begun anew at each block."""
    count = 0
    for start in range(0, len(text), BLOCK_BYTES):
        block = text[start : start + BLOCK_BYTES]
        while block:
            size = 1
            while size < len(block) and block[: size + 1] in known:
                size += 1
            count, block = count + 1, block[size:]
    return count


def test_automaton_reads_exactly_the_substrings():
    data = b"abcbcabcaabbcab"
    moves = suffix_automaton(data)
    found, open_ = set(), [(0, b"")]
    while open_:
        state, text = open_.pop()
        found.add(text)
        open_ += [(to, text + bytes([byte])) for byte, to in moves[state].items()]
    assert found == {data[a:b] for a in range(len(data)) for b in range(a, len(data) + 1)}


def test_phrases_equal_a_plain_search():
    rng = random.Random(2)
    taught = [said(rng, "south", 60), said(rng, "south", 5)]
    texts = [said(rng, "south", 40), said(rng, "north", 30), "", "x", None, said(rng, "south", 900), "漢 ola"]
    counts = count_phrases(pa.array(texts), build_language("south", taught))
    assert counts.tolist() == [longest_phrases((t or "").encode(), "\n".join(taught).encode()) for t in texts]


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(k, said(rng, name, rng.choice([2, 5, 80])), name) for k in range(300) for name in SYLLABLES]
    docs = spark.createDataFrame([*rows, (1, None, "north"), (2, "12", "none"), (3, "thu", None)], "language long, text string, lang string")
    languages = learn_languages(docs.where("language % 4 <> 2"))
    assert sorted(k.name for k in languages) == sorted(SYLLABLES)
    judged, name = with_language(docs.where("language % 4 = 2 and lang is not null"), languages)
    shown = judged.select("text", "lang", F.col(f"{name}.lang").alias("found"), F.col(f"{name}.score").alias("score")).collect()
    known = [r for r in shown if r.lang in SYLLABLES]
    assert len(known) == 225 and sum(r.found == r.lang for r in known) >= 223 and all(0 <= r.score <= 1 for r in shown)
    assert [(r.found, r.score) for r in shown if r.lang == "none"] == [(UNKNOWN, 0.0)]


def test_texts_without_letters_and_long_texts(spark):
    languages = [build_language("north", ["thusk arver"]), build_language("south", ["ola mi ero"])]
    texts = [None, "", " 1 — 2!\n", "́", "ola", "Ola! MI", "thu " * 400_000]
    judged, name = with_language(spark.createDataFrame([(t,) for t in texts], "text string"), languages)
    assert [r[0] for r in judged.select(f"{name}.lang").collect()] == [UNKNOWN] * 4 + ["south", "south", "north"]
    nothing, name = with_language(spark.createDataFrame([("ola",)], "text string"), learn_languages(spark.createDataFrame([], "text string, lang string")))
    assert nothing.select(f"{name}.*").collect() == [(UNKNOWN, 0.0)]
