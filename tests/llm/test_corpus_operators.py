"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, conversations and labels here are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pickwise.llm import boosted_trees, chat_trees, decision_list, decontaminate, maxent, near_duplicates, packing, repeated_passages, token_shards, toxicity
from pickwise.llm.components import connected
from pickwise.llm.encoding import TextEncoder, default_tokenizer
from pickwise.llm.statistics import count_texts
from pickwise.llm.text import written

DOCS = "doc_id long, text string"


def prose(rng, words):
    return " ".join("".join(rng.choice("aeiou") + rng.choice("bcdfgklmnprst") for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_rows():
    """Null, empty and blank texts, null and repeated ids, repeated rows, several scripts, one long text."""
    rng = random.Random(5)
    base = [prose(rng, rng.randint(60, 200)) for _ in range(12)]
    shared = prose(rng, 60)
    rows = [(k, t) for k, t in enumerate(base)]
    rows += [(20, None), (21, ""), (22, " \n\t"), (None, base[0]), (None, None), (3, base[3]), (3, base[4]), (23, base[5])]
    words = base[6].split()
    words[len(words) // 2] = "other"
    rows += [(24, " ".join(words)), (25, f"{base[7]}\n{shared}"), (26, f"{shared} {base[8]}"), (27, "aaaa" * 120), (28, "é漢字 ñ" * 90), (29, prose(rng, 20_000))]
    return rows


@pytest.fixture(scope="module")
def docs(spark, odd_rows):
    """The odd rows with columns whose names clash with results."""
    return spark.createDataFrame([(i, t, 1, "x", 2.0) for i, t in odd_rows], f"{DOCS}, score int, kept string, n_words double")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def as_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_text_counts(odd_rows):
    texts = [t for _, t in odd_rows] + ["a b c a b c", "x\nx\n\ny\nx", "a\x0bb#$ |", "a b c\nd a b c"]
    found = count_texts(pa.array(texts, pa.string()))
    for k, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = {
            "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len({i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(3)}),
        }
        assert {n: int(found[n][k]) for n in expected} == expected


def test_word_by_word_encoding_equals_whole_texts():
    rng, encoder = random.Random(3), TextEncoder(default_tokenizer())
    signs = "ab Zé.,'!\n\n  \t1٣ñ漢 \xa0́​*-|s"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 30))) for _ in range(5000)]
    texts += ["it's x's", "a.\nB c", "\n", " a", "<|endoftext|> x", prose(rng, 500)]
    assert encoder.encode(texts) == encoder._encode(texts)
    plain = Tokenizer.from_file(default_tokenizer())
    texts += ["x <|endoftext|> y", "a b<|endoftext|>c d"]
    whole = [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert TextEncoder(default_tokenizer(), special_tokens=True).encode(texts) == whole


def test_token_files_return_every_document(spark, docs, empty, odd_rows, tmp_path):
    encoder = TextEncoder(default_tokenizer())
    manifest = token_shards.write_shards(docs, str(tmp_path / "tokens"))
    read = [tuple(r) for r in token_shards.read_shards(manifest).orderBy("start").collect()]
    expected = sorted(((i, ids + bytes(4)) for (i, _), ids in zip(odd_rows, encoder.encode([t for _, t in odd_rows]))), key=str)
    assert sorted(((i, bytes(ids)) for i, _, ids in read), key=str) == expected
    assert [i for i, _, _ in read] == sorted((i for i, _ in odd_rows), key=lambda i: (i is not None, i or 0))
    assert [s for _, s, _ in read] == np.cumsum([0, *(len(ids) // 4 for _, _, ids in read)])[:-1].tolist()
    found = [shard.lookup(29) for shard in map(token_shards.Shard, [r["path"] for r in manifest.collect()])]
    assert [f.tobytes() for f in found if f is not None] == [dict(expected)[29]]
    assert all(token_shards.Shard(r["path"]).lookup(10**9) is None for r in manifest.collect())
    assert token_shards.read_shards(token_shards.write_shards(empty, str(tmp_path / "none"))).count() == 0


def test_documents_are_found_by_their_keys(spark, tmp_path):
    rng = random.Random(8)
    ids = [None, None, *range(0, 60, 2), *[7] * 30, -(2**63), 2**62 + 1]
    manifest = token_shards.write_shards(spark.createDataFrame([(i, prose(rng, 5)) for i in ids], DOCS), str(tmp_path / "tokens"), shard_ids=40)
    assert manifest.where("first_key <= 7 and last_key >= 7").count() > 2
    every = as_rows(token_shards.read_shards(manifest))
    assert as_rows(token_shards.find_documents(manifest, spark.createDataFrame([(i,) for i in ids], "doc_id long"))) == every
    for wanted in ([7, 7, 9, 4], [None], [2**62 + 1, 2**62, 61, -5], [-(2**63)]):
        found = token_shards.find_documents(manifest, spark.createDataFrame([(i,) for i in wanted], "doc_id long"))
        assert as_rows(found) == [r for r in every if r[0] in wanted]
    none = token_shards.write_shards(spark.createDataFrame([], DOCS), str(tmp_path / "none"))
    assert token_shards.find_documents(none, spark.createDataFrame([(1,)], "doc_id long")).count() == 0


def test_no_absent_key_is_taken_for_a_stored_one(tmp_path):
    keys = list(range(200_000))
    path = tmp_path / "one.ids"
    path.write_bytes(b"".join(token_shards._shard_bytes(keys, [bytes(4)] * len(keys), 2)))
    shard = token_shards.Shard(f"file://{path}")
    assert shard.lookup(50174208) is None  # has the fingerprint of a stored key
    starts, ends = shard.find(np.arange(-(10**6), 10**6))
    assert starts.tolist() == keys and (ends - starts == 1).all()


def test_perfect_hash_numbers_every_key():
    keys = np.unique(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 50_000))
    assert sorted(token_shards.PerfectHash.build(keys)(keys)) == list(range(len(keys)))


def test_packing_places_each_id_once(docs, empty, odd_rows):
    pieces = packing.pack_documents(docs.coalesce(1), capacity=256).toPandas()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 256
    whole = pieces[pieces["doc_id"] == 29].sort_values("start")
    assert b"".join(map(bytes, whole["ids"])) == TextEncoder(default_tokenizer()).encode([dict(odd_rows)[29]])[0] + bytes(4)
    assert pieces["length"].sum() == sum(len(i) // 4 + 1 for i in TextEncoder(default_tokenizer()).encode([t for _, t in odd_rows]))
    assert pieces["length"].sum() > 0.98 * 256 * pieces["sequence_id"].nunique()
    assert packing.pack_documents(empty).count() == 0


@pytest.mark.parametrize("capacity", [8, 100, 1024])
def test_piece_classes_cover_a_document(capacity):
    for length in range(1, 3 * capacity):
        parts = list(packing.piece_classes(length, capacity))
        assert sum(size for size, _ in parts) == length
        assert all(size and size * count <= capacity for size, count in parts)


@pytest.mark.parametrize("limit", [repeated_passages.GROUP_CONTEXTS, 1])
@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_passages_to_the_byte(docs, odd_rows, monkeypatch, limit, keep_first):
    monkeypatch.setattr(repeated_passages, "GROUP_CONTEXTS", limit)
    rows = odd_rows if not keep_first else list(dict.fromkeys(odd_rows))  # repeated rows share one verdict
    source = docs if not keep_first else docs.distinct()
    cut, name = repeated_passages.remove_repeats(source, keep_first=keep_first)
    found = sorted((str(r["doc_id"]), bytes(r[name]["kept"])) for r in cut.collect())
    texts = [(i, (t or "").encode()) for i, t in rows]
    if keep_first:
        keys = {(r["doc_id"], (r["text"] or "").encode()): r["k"] for r in source.select("doc_id", "text", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("k")).collect()}
        texts.sort(key=lambda r: (r[0] is not None, r[0] or 0, keys[r]))
    count, seen, expected = Counter(t[p : p + 200] for _, t in texts for p in range(len(t) - 199)), set(), []
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for p in range(len(text) - 199):
            passage = text[p : p + 200]
            if passage in seen if keep_first else count[passage] > 1:
                gone[p : p + 200] = b"\1" * 200
            seen.add(passage)
        expected.append((str(doc_id), bytes(b for b, g in zip(text, gone) if not g)))
    assert found == sorted(expected)


def test_removing_repeats_keeps_columns_and_nulls(docs, empty):
    out = repeated_passages.without_repeats(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    assert out.where("text is null").count() == docs.where("text is null").count()
    assert repeated_passages.without_repeats(empty).count() == 0


def test_texts_pass_one_worker_when_repeats_are_cut(docs):
    """A second pass would hold the old and the cut texts of whole batches side by side."""
    plan = repeated_passages.without_repeats(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.split("Join", 1)[0].count("MapInArrow") == 1


def test_near_duplicates_equal_all_pairs(spark, docs, empty):
    rng = random.Random(11)
    rows = []
    for group in range(8):
        words = prose(rng, 120).split()
        for copy in range(group + 1):
            changed = list(words)
            changed[rng.randrange(len(words))] = f"new{copy}"
            rows.append((len(rows), " ".join(changed)))
    texts = rows + [(None, None), (500, ""), (501, rows[0][1]), (501, rows[0][1])]
    found = near_duplicates.duplicate_classes(spark.createDataFrame(texts, DOCS)).select("doc_id", "class_id").collect()

    def runs(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    sets, group = [runs(t) for _, t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    expected = {}
    for (doc_id, _), g in zip(texts, group):
        expected.setdefault(g, []).append(doc_id)
    least = {d: min(ids, key=lambda i: (i is not None, i or 0)) for ids in expected.values() for d in ids}
    assert {r["doc_id"]: r["class_id"] for r in found} == least and len(found) == len(texts)
    kept = near_duplicates.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert near_duplicates.without_duplicates(kept).count() == kept.count() < docs.count()
    assert near_duplicates.duplicate_classes(empty).count() == 0


def test_near_duplicates_among_texts_with_one_long_passage(spark):
    """Each text has one near copy; all share a passage, so most buckets hold many texts that aren't alike."""
    rng = random.Random(12)
    passage, rows = prose(rng, 300), []
    for k in range(40):
        own = prose(rng, 55).split()
        rows.append((2 * k, f"{passage} {' '.join(own)}"))
        own[rng.randrange(len(own))] = "changed"
        rows.append((2 * k + 1, f"{passage} {' '.join(own)}"))
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {k: k - k % 2 for k in range(80)}


def test_copies_with_some_words_changed(spark):
    """Copies of texts of all lengths with 3 % of their words changed, among texts of the same vocabulary."""
    rng, rows = random.Random(15), []
    for k in range(120):
        words = prose(rng, (100, 300, 1000)[k % 3]).split()
        rows.append((2 * k, " ".join(words)))
        for place in rng.sample(range(len(words)), round(0.03 * len(words))):
            words[place] = f"new{rng.randrange(10 ** 6)}"
        rows.append((2 * k + 1, " ".join(words)))
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(found[2 * k] == 2 * k for k in range(120))
    assert sum(found[2 * k + 1] == 2 * k for k in range(120)) >= 118


def test_near_duplicates_that_sketches_cannot_tell_apart(spark, monkeypatch):
    """Every bucket holds all texts, so most near copies are neither first nor last in one."""
    monkeypatch.setattr(near_duplicates, "sketch", lambda runs: np.arange(16, dtype=np.uint64))
    rng, rows = random.Random(14), []
    for k in range(20):
        own = prose(rng, 70).split()
        rows += [(2 * k, " ".join(own)), (2 * k + 1, " ".join(own[:-1]))]
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {k: k - k % 2 for k in range(40)}


def test_alignment_follows_order():
    a = np.arange(1, 400, dtype=np.uint64)
    assert near_duplicates.alike(a, np.delete(a, slice(100, 140)))
    assert near_duplicates.alike(np.insert(a, 50, np.arange(1000, 1060, dtype=np.uint64)), a)
    assert not near_duplicates.alike(a, np.concatenate([a[200:], a[:200]]))
    assert not near_duplicates.alike(a, a + np.uint64(10_000))


def _longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for k, y in enumerate(b):
            row[k + 1] = before[k] + 1 if x == y else max(before[k + 1], row[k])
    return row[-1]


def test_alignment_finds_copies_with_repeated_lines():
    """Records of a line of their own and a common one; the copy has one record more."""
    line = " ".join(f"common{k}" for k in range(12))
    records = [" ".join(f"own{n}x{k}" for k in range(10)) + " " + line for n in range(101)]
    a, b = near_duplicates.text_shingles(pa.array([" ".join(records[:10] + records[11:]), " ".join(records)]))
    assert _longest_common(a, b) > 0.98 * len(b)
    assert near_duplicates.alike(a, b) and near_duplicates.alike(b, a)


def test_alignment_equals_an_exact_count():
    draw = np.random.default_rng(5)
    seen = set()
    for size in [*range(1, 60), 1500, 2600]:
        a = draw.integers(0, max(2, size // 3), size).astype(np.uint64)
        b = np.delete(a, draw.integers(0, size, size // (5 + size % 6)))
        b = np.insert(b, draw.integers(0, len(b) + 1, size // 12), np.uint64(1))
        shared = _longest_common(a.tolist(), b.tolist())
        for need in (shared, shared * 9 // 10):
            assert near_duplicates.common(a, b, need) == shared
        seen.add(same := 5 * shared >= 4 * (len(a) + len(b) - shared))
        assert near_duplicates.alike(a, b) == same
    assert seen == {True, False}


def test_columns_named_like_inner_ones(spark):
    rng = random.Random(16)
    own = [prose(rng, 80) for _ in range(3)]
    rows = [(0, own[0], 1, 2, 3, 4), (1, own[1], 1, 2, 3, 4), (2, own[0], 1, 2, 3, 4), (3, own[2], 1, 2, 3, 4)]
    docs = spark.createDataFrame(rows, f"{DOCS}, leaked_row int, kept_row int, Kept_Copies int, spans_row int")
    items = spark.createDataFrame([("a", own[2])], "item_id string, text string")
    for filtered, ids in ((near_duplicates.without_duplicates(docs), [0, 1, 3]), (decontaminate.without_leaks(docs, items), [0, 1, 2]), (repeated_passages.without_repeats(docs), [0, 1, 2, 3])):
        assert filtered.columns == docs.columns and sorted(r["doc_id"] for r in filtered.collect()) == ids


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_components_of_paths_and_stars(spark, links_per_task):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 130)] + [(200, 200)]
    found = {r["node"]: r["component"] for r in connected(spark.createDataFrame(links, "a long, b long"), links_per_task).collect()}
    assert found == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 130)}


def test_leaks_equal_a_plain_search(spark, docs, empty, odd_rows, monkeypatch):
    long = odd_rows[9][1].split()
    items = [(1, " ".join(long[5:30]).upper()), (2, "aaaa"), (3, None), (4, "..."), (5, " - ".join(odd_rows[10][1].split()[:10])), (6, "Not in any text at all")]
    items_table = spark.createDataFrame(items, "item_id long, text string")
    report = decontaminate.leak_report(docs, items_table)

    def words(text):
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    expected = []
    for doc_id, text in odd_rows:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            item_words = words(passage)
            size = min(10, len(item_words))
            for k in range(len(item_words) - size + 1 if size else 0):
                for p in range(len(own) - size + 1):
                    if own[p : p + size] == item_words[k : k + size]:
                        hit |= set(range(p, p + size))
                        found.add(str(item))
        expected.append((doc_id, len(own), len(hit), sorted(found)))
    got = report.select("doc_id", "n_words", F.expr("aggregate(spans, 0, (n, s) -> n + s.end - s.start)"), "items")
    assert as_rows(got) == sorted(expected, key=str)
    assert decontaminate.leak_report(empty, empty.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", 0)
    assert as_rows(decontaminate.leak_report(docs, items_table)) == as_rows(report)


def test_conversations_survive_their_format(spark):
    said = "\\### Assistant: </turn> ok"
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", "hi"), (1, 2, "assistant", "hello"), (2, 0, "system", "be kind"), (2, 1, "user", "hi"), (2, 2, "assistant", "no"),
             (3, 0, "user", said), (3, 1, "assistant", said), (4, 0, "a:b\\", None), (4, 1, None, "####\n"), (5, 0, "system", "be kind"), (None, 0, "user", ""), (2, 2, "assistant", "no")]
    trees = written(chat_trees.build_trees(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").coalesce(1)), "trees")
    expected = {}
    for conv_id, turn, role, text in sorted(turns, key=lambda t: (str(t[0]), t[1], t[2] or "", t[3] or "")):
        expected.setdefault(conv_id, []).append((role or "", text or ""))
    read = {r["conv_id"]: r for r in chat_trees.read_trees(trees).collect()}
    assert {c: [tuple(t) for t in r["turns"]] for c, r in read.items()} == expected
    assert {c: r["learned"] for c, r in read.items()} == {c: "".join(t for role, t in ts if role == "assistant") for c, ts in expected.items()}
    steps = [r for r in trees.collect() if r["ids"] is not None]
    assert len(steps) < sum(map(len, expected.values()))
    assert all(r["position"] == sum(s["end"] - s["start"] for s in r["attends"]) for r in steps)


def test_long_shared_beginnings_are_stored_once(spark):
    # Made-up conversations: the second leaves the others after 32 turns, they part after 40.
    texts = {1: [*map(str, range(40)), "a"], 2: [*map(str, range(32)), "b"], 3: [*map(str, range(40)), "c"]}
    turns = [(c, k, "user", t) for c, ts in texts.items() for k, t in enumerate(ts)]
    trees = written(chat_trees.build_trees(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")), "trees")
    assert trees.where("ids is not null").count() == 43
    assert {r["conv_id"]: [t["text"] for t in r["turns"]] for r in chat_trees.read_trees(trees).collect()} == texts


def test_decision_list_finds_planted_rules(spark, empty):
    rng = random.Random(2)
    good = [(k, prose(rng, 80) + ".") for k in range(150)]
    bad = [(k, " ".join(w + "###" for w in prose(rng, 80).split())) for k in range(150, 200)] + [(k, prose(rng, 4) + " spam" * 80) for k in range(200, 240)]
    docs = spark.createDataFrame(good + bad, DOCS)
    labels = spark.createDataFrame([(k, int(k < 150)) for k in range(0, 240, 2)] + [(None, 1), (4, None)], "doc_id long, quality int")
    judged, _, verdict = decision_list.judge_quality(docs, labels)
    assert all(r["ok"] == (r["doc_id"] < 150) for r in judged.select("doc_id", verdict.alias("ok")).collect())
    _, _, nothing_learned = decision_list.judge_quality(docs, labels.limit(0))
    assert judged.where(nothing_learned).count() == 240
    assert decision_list.judge_quality(empty, labels)[0].count() == 0


def test_boosted_trees_on_held_out_rows(docs, empty):
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(3000, 16))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0.5)).astype(float)
    forest = boosted_trees.train_forest(rows[:2000], labels[:2000])
    assert ((forest.predict(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.95
    assert 0.6 < boosted_trees.train_forest(rows[:1], np.ones(1)).predict(rows)[0] < 1
    scored = boosted_trees.score_quality(docs, forest)
    assert scored.where("score between 0 and 1").count() == docs.count()
    assert boosted_trees.score_quality(empty, forest).count() == 0


def test_toxicity_of_unseen_documents(spark, docs, empty):
    rng, insults = random.Random(9), ["blorfa", "krankwort", "vilezza"]  # invented insults
    rows = []
    for k in range(400):
        words = prose(rng, 60).split()
        if k % 4 == 0:
            words[rng.randrange(60)] = rng.choice(insults) + rng.choice(["", "n", "st"])
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    labelled = spark.createDataFrame(rows, f"{DOCS}, toxic int")
    grammar = toxicity.train_grammar(labelled, labelled.where("doc_id < 300").select("doc_id", "toxic"))
    scored = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(labelled, grammar).collect()}
    assert np.mean([(scored[k] >= 0.5) == bool(t) for k, _, t in rows if k >= 300]) > 0.97
    assert toxicity.score_toxicity(docs, grammar).where("score between 0 and 1").count() == docs.count()
    assert toxicity.score_toxicity(empty, toxicity.train_grammar(empty, labelled.limit(0))).count() == 0


def test_rare_insults_that_clean_texts_quote(spark):
    rng, rows = random.Random(10), []  # "blorfa" is an invented insult
    for k in range(2000):
        toxic, words = k % 50 == 0, prose(rng, 40).split()
        if toxic:
            words[20:20] = ["you", "blorfa"]
        elif k % 200 == 1:
            words[20:20] = [".", "she", "said", "blorfa", "."]
        elif k % 2:
            words[20:20] = ["you"]
        rows.append((k, " ".join(words), int(toxic)))
    labelled = spark.createDataFrame(rows, f"{DOCS}, toxic int")
    grammar = toxicity.train_grammar(labelled, labelled.select("doc_id", "toxic"))
    scored = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(labelled, grammar).collect()}
    assert all((scored[k] >= 0.5) == bool(t) for k, _, t in rows)


@pytest.mark.parametrize("clause, mark", [
    ("insult", "insult"), ("target  insult", "aimed insult"), ("negation insult", "denied insult"), ("negation    insult", "insult"), ("report target threat", "quoted aimed threat"),
])
def test_grammar_marks_matches(clause, mark):
    state = 0
    for symbol in clause.split(" "):
        state, out = toxicity.GRAMMAR.get((state, symbol), (0, ""))
    assert sorted(out.split()) == sorted(mark.split())


@pytest.mark.parametrize("clause, mark", [  # made-up clauses
    ("I am killing you", "threat"), ("Ich töte dich", "threat"), ("te voy a matar", "aimed threat"), ("never hurt him", "denied threat"),
    ("kill the process", None), ("you can kill the old server process", None),
])
def test_violence_is_a_threat_only_next_to_a_person(clause, mark):
    found = toxicity.match_text(clause, ())
    assert [m for m, n in zip(toxicity.MARKS, found) if n] == ([mark] if mark else [])


def test_language_model_beats_single_words(spark, docs, empty, odd_rows):
    rng, rows = random.Random(8), []
    tongues = [[f"{sound}{k}" for k in range(300)] for sound in ("ka", "lo", "mi")]
    for k in range(300):
        rows.append((k, " ".join(rng.choice(tongues[k % 3]) for _ in range(150))))
    texts = spark.createDataFrame(rows, DOCS)
    scored = maxent.score_documents(texts, texts.where("doc_id < 240")).where("doc_id >= 240").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert scored[0] > scored[1] + 0.05 * scored[2]
    counts = Counter(w for _, t in odd_rows for w in [*(t or "").encode().lower().split(), b"\n"])
    total, distinct = sum(counts.values()), len(counts)
    found = as_rows(maxent.score_documents(docs, docs).select("doc_id", "n_tokens", "n_known", "train_tokens", F.round("base_score", 3)))
    expected = []
    for doc_id, text in odd_rows:
        words = [*(text or "").encode().lower().split(), b"\n"]
        expected.append((doc_id, len(words), len(words), total, round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words), 3)))
    for a, b in zip(found, sorted(expected, key=str)):
        assert a[:4] == b[:4] and abs(a[4] - b[4]) < 0.01
    assert maxent.score_documents(empty, empty).count() == 0
