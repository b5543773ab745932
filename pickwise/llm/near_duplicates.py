"""Near-duplicate documents by order-sensitive sketches and alignment.

A document's sketch holds, for several hash functions, its few smallest
occurrence-labelled five-word shingles in text order (Order MinHash), so that
texts of the same words in another order differ.  Documents with an equal part
of a sketch are candidates.  Inside such a bucket each text is first compared with a
few that all share.  Buckets that then still hold several classes are dealt into
blocks, and tasks compare the texts of different classes until those are known to be one.
A candidate counts if the best alignment has at least 0.8 of all words in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm.components import connected
from pickwise.llm.text import LOWER, SpanHash, flat, fresh_name, mix, shingles, slices, text_or_empty, word_spans, written

SHINGLE_WORDS = 5
#: Parts of a sketch, and shingles in each: of copies with one word in 20 changed, one in 3,500 shares no part, with one in 10, one in 22.
PARTS, PART_SHINGLES = 16, 2
#: Texts of a crowded bucket that one task holds.
BLOCK = 512
#: Shares that the texts compared with one partner are dealt into.
SHARES = 256

_SEEDS = mix(np.arange(1, PARTS + 1, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))
_FACTORS = mix(_SEEDS) | np.uint64(1)


def _all_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin."""
    data, bounds = flat(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, bounds)
    return SpanHash(data)(starts, ends), first


def text_words(texts: pa.Array) -> list[np.ndarray]:
    """Word hashes of each text in order."""
    words, first = _all_words(texts)
    return [words[a:b] for a, b in zip(first[:-1], first[1:])]


def text_shingles(texts: pa.Array) -> list[np.ndarray]:
    """Shingle hashes of each text in order; a text of fewer than five words is one shingle."""
    words, first = _all_words(texts)
    runs = shingles(words, SHINGLE_WORDS)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE_WORDS:
            out.append(runs[a : b - SHINGLE_WORDS + 1])
        else:
            out.append(shingles(words[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out


def label_occurrences(runs: np.ndarray) -> np.ndarray:
    """Make repeats of a shingle distinct: the second is another item than the first."""
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if new.all():
        return runs
    at = np.arange(len(runs))
    count = at - np.maximum.accumulate(np.where(new, at, 0))
    out = runs.copy()
    out[order] = np.where(count, mix(ranked + count.astype(np.uint64)), ranked)
    return out


def sketch(runs: np.ndarray) -> np.ndarray:
    """One hash per part: the part's smallest shingles in text order."""
    if not len(runs):
        return np.zeros(PARTS, np.uint64)
    items = label_occurrences(runs)
    out = np.zeros(PARTS, np.uint64)
    step = max(1, (1 << 20) // len(items))
    for k in range(0, PARTS, step):
        ranks = (items ^ _SEEDS[k : k + step, None]) * _FACTORS[k : k + step, None]
        if len(items) > PART_SHINGLES:
            picked = np.sort(np.argpartition(ranks, PART_SHINGLES - 1, axis=1)[:, :PART_SHINGLES], axis=1)
        else:
            picked = np.broadcast_to(np.arange(len(items)), (len(ranks), len(items)))
        for chosen in items[picked].T:
            out[k : k + step] = mix(out[k : k + step] * np.uint64(31) + chosen)
    return mix(out + np.arange(PARTS, dtype=np.uint64))


def _follows(a: np.ndarray, b: np.ndarray, need: float) -> bool:
    """Whether a quick alignment of two texts' words shares ``need`` of them; if not, a better one still may.

    Follows equal shingles along a diagonal; at a difference it goes on at the
    nearest place where both are alike, in a band no wider than ``need`` allows.
    """
    words_a, words_b = len(a), len(b)
    a, b = shingles(a, SHINGLE_WORDS), shingles(b, SHINGLE_WORDS)
    i = j = shared = end_a = end_b = 0
    while shared + min(words_a - max(i, end_a), words_b - max(j, end_b)) >= need - 1e-9:
        size = min(len(a) - i, len(b) - j)
        if size <= 0:
            break
        step = 64
        run = 0
        while run < size:
            part = min(step, size - run)
            differ = a[i + run : i + run + part] != b[j + run : j + run + part]
            k = int(differ.argmax())
            if differ[k]:
                run += k
                break
            run += part
            step *= 4
        if run:
            # The words of a run that lie behind the last run's end in both texts.
            shared += max(0, run + SHINGLE_WORDS - 1 - max(0, end_a - i, end_b - j))
            end_a, end_b = max(end_a, i + run + SHINGLE_WORDS - 1), max(end_b, j + run + SHINGLE_WORDS - 1)
        i, j = i + run, j + run
        if i == len(a) or j == len(b):
            break
        spare = int(words_a + words_b - i - j - 2 * (need - shared)) + 2 * SHINGLE_WORDS
        band, found = 16, None
        while found is None:
            near_a, near_b = a[i : i + min(band, spare + 1)], b[j : j + min(band, spare + 1)]
            _, at_a, at_b = np.intersect1d(near_a, near_b, return_indices=True)
            if len(at_a):
                k = int((at_a + at_b).argmin())
                found = int(at_a[k]), int(at_b[k])
            elif band > spare or (band >= len(a) - i and band >= len(b) - j):
                return shared >= need - 1e-9
            band *= 4
        i, j = i + found[0], j + found[1]
    return shared >= need - 1e-9


def common(a: np.ndarray, b: np.ndarray, need: int) -> int:
    """Length of the longest common subsequence if that is at least ``need``, otherwise some smaller number.

    A dynamic programme with one bit per place of ``a``: a zero marks where the
    length grows.  Places of ``a`` and ``b`` lie no further apart than the items
    that each may leave out, so only this band is kept.
    """
    width, block = len(a) - need, 1024
    low = high = total = row = 0
    for start in range(0, len(b), block):
        part = b[start : start + block]
        left, right = max(0, start - (len(b) - need)), min(len(a), start + len(part) + width)
        total += left - low - (row & ((1 << (left - low)) - 1)).bit_count()
        row = (row >> (left - low)) | (((1 << (right - high)) - 1) << (high - left))
        low, high = left, right
        items, places = np.unique(part, return_inverse=True)
        window = a[low:high]
        masks = [int.from_bytes(np.packbits(window == item, bitorder="little").tobytes(), "little") for item in items]
        for k in places.tolist():
            met = row & masks[k]
            row = (row + met) | (row - met)
        row &= (1 << (high - low)) - 1
    return total + high - low - row.bit_count()


def alike(a: np.ndarray, b: np.ndarray, least: float = 0.8) -> bool:
    """Whether the best alignment of two texts' words shares at least ``least`` of all their words."""
    if not len(a) or not len(b):
        return len(a) == len(b)
    need = least / (1 + least) * (len(a) + len(b))
    if min(len(a), len(b)) < need - 1e-9:
        return False
    if _follows(a, b, need):
        return True
    items, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
    in_a, in_b = (np.bincount(c, minlength=len(items)) for c in (codes[: len(a)], codes[len(a) :]))
    both = np.minimum(in_a, in_b)
    least_shared = int(np.ceil(need - 1e-9))
    if both.sum() < least_shared:
        return False
    a, b = (c[both[c] > 0] for c in (codes[: len(a)], codes[len(a) :]))
    return common(a, b, least_shared) >= least_shared


def row_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], text_or_empty(docs))


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, row_key, text_id (equal for equal words) and the sketch of every row."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                runs = text_shingles(piece.column("text"))
                parts = np.stack([sketch(r) for r in runs]).view(np.int64)
                ids = np.array([int(shingles(r, len(r))[0]) if 0 < len(r) < 3 else _whole(r) for r in runs], np.uint64).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, parts.size + 1, PARTS), pa.int32()), pa.array(parts.ravel()))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("row_key"), pa.array(ids), lists], ["doc_id", "row_key", "text_id", "parts"])

    narrow = docs.select("doc_id", row_key(docs).alias("row_key"), text_or_empty(docs).alias("text"))
    return narrow.mapInArrow(add, f"doc_id {kind}, row_key long, text_id long, parts array<long>")


def _whole(runs: np.ndarray) -> int:
    """A hash of a row of shingles."""
    weights = mix(np.arange(len(runs), dtype=np.uint64)) | np.uint64(1)
    return int(mix(np.array([(runs * weights).sum(dtype=np.uint64) + np.uint64(len(runs))]))[0])


_OTHER = 0x5DEECE66D1234567
#: The hubs of a bucket: its first and last texts in two unrelated orders.
_HUBS = f"array_distinct(array(min(text_id), max(text_id), min(text_id ^ {_OTHER}L) ^ {_OTHER}L, max(text_id ^ {_OTHER}L) ^ {_OTHER}L)) as hubs"


def _candidates(buckets: DataFrame) -> DataFrame:
    """Distinct pairs text_id, partner of texts in one bucket (text_id, part): each text with the bucket's hubs."""
    hubs = buckets.groupBy("part").agg(F.expr(_HUBS)).where("size(hubs) > 1")
    pairs = buckets.join(hubs, "part").select("text_id", F.explode("hubs").alias("hub")).where("text_id <> hub")
    return pairs.select(F.least("text_id", "hub").alias("partner"), F.greatest("text_id", "hub").alias("text_id")).distinct()


def _with_class(rows: DataFrame, groups: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with the class of the text in column ``text``; a text without links is its own."""
    known = groups.select(F.col("node").alias(text), F.col("component").alias(name))
    return rows.join(known, text, "left").withColumn(name, F.coalesce(name, text))


def _crowded(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of the buckets that hold several classes and texts that weren't compared: bucket, text_id, class, kept.

    A bucket's largest class needs no comparison with itself.  The texts of its
    other classes are kept in blocks (kept true), and all of its texts pass by each block
    in shares, so a task holds BLOCK texts at most, whatever the size of a bucket.
    """
    placed = _with_class(buckets, groups, "text_id", "class")
    own = placed.groupBy("part", "class").agg(F.count("*").alias("n"))
    classes = own.groupBy("part").agg(F.max(F.struct("n", "class")).alias("main"), F.count("*").alias("classes")).where("classes > 1")
    found = placed.groupBy("part").agg(F.count("*").alias("n"), F.expr(_HUBS)).where("n > size(hubs) + 1").join(classes, "part").selectExpr(
        "part", "main.class as main", f"cast(ceil(n / {BLOCK}) as int) as shares", f"cast(ceil((n - main.n) / {BLOCK}) as int) as blocks")
    turn = "cast(pmod(xxhash64(text_id), {}) as int)"
    passing = f"transform(sequence(0, blocks - 1), q -> struct({turn.format('shares')} as share, q as block, false as kept))"
    kept = f"if(class = main, array(), transform(sequence(0, shares - 1), s -> struct(s as share, {turn.format('blocks')} as block, true as kept)))"
    rows = placed.join(found, "part").select("part", "text_id", "class", F.explode(F.expr(f"concat({passing}, {kept})")).alias("to"))
    return rows.select(F.xxhash64("part", "to.share", "to.block").alias("bucket"), "text_id", "class", "to.kept")


class _Block:
    """Texts of a bucket that others are compared with, and the classes found to be one so far."""

    def __init__(self, bucket: int | None):
        self.bucket = bucket
        self.texts: list[tuple[int, int, np.ndarray]] = []
        self.counts: np.ndarray | None = None
        self.into: dict[int, int] = {}

    def root(self, name: int) -> int:
        while name in self.into:
            name = self.into[name]
        return name

    def links(self, text_id: int, name: int, words: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
        """Classes that the text's class turns out to be one with."""
        if not self.texts:
            return
        if self.counts is None:
            self.counts = np.stack([_spectrum(t) for _, _, t in self.texts])
            self.sizes = np.array([len(t) for _, _, t in self.texts])
        # No alignment shares more words than both texts have of each kind.
        most = np.minimum(self.counts, _spectrum(words)).sum(1)
        for k in np.flatnonzero(most >= least / (1 + least) * (self.sizes + len(words)) - 1e-9).tolist():
            other_id, other, theirs = self.texts[k]
            a, b = self.root(name), self.root(other)
            if a != b and text_id != other_id and alike(words, theirs, least):
                self.into[max(a, b)] = min(a, b)
                yield a, b


def _spectrum(words: np.ndarray) -> np.ndarray:
    return np.bincount((words % np.uint64(256)).astype(np.int64), minlength=256)


def _links_between(rows: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The links (a, b) that join the classes of ``rows`` (see _crowded): enough of them to connect all that are alike."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block(None)
        for batch in batches:
            for piece in slices(batch):
                found = []
                columns = (piece.column(c).to_pylist() for c in ("bucket", "text_id", "class", "kept"))
                for bucket, text_id, name, kept, words in zip(*columns, text_words(piece.column("text"))):
                    if bucket != block.bucket:
                        block = _Block(bucket)
                    if kept:
                        block.texts.append((text_id, name, words.copy()))
                    else:
                        found += block.links(text_id, name, words, least)
                yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    dealt = rows.join(texts, "text_id").repartition("bucket").sortWithinPartitions("bucket", F.desc("kept"))
    return dealt.select("bucket", "text_id", "class", "kept", "text").mapInArrow(compare, "a long, b long")


def _groups(rows: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Each text that has links with the smallest text it is connected to: node, component."""
    buckets = rows.select("text_id", F.explode("parts").alias("part")).distinct()
    pairs = written(_candidates(buckets), "pairs")
    wanted = pairs.select(F.explode(F.array("partner", "text_id")).alias("text_id")).distinct()
    sources = rows.join(wanted, "text_id").groupBy("text_id").agg(F.min("row_key").alias("source_row"))
    narrow = docs.select(row_key(docs).alias("source_row"), text_or_empty(docs).alias("text"))
    texts = written(sources.join(narrow, "source_row").select("text_id", "text"), "texts")
    groups = connected(_verified(pairs, texts, least))
    links = _links_between(written(_crowded(buckets, groups), "crowded"), texts, least)
    merged = connected(links)
    moved = groups.join(merged.toDF("component", "into"), "component", "left").select("node", F.coalesce("into", "component").alias("component"))
    return written(moved.union(merged), "groups")


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose texts are alike.  A partner's text comes first and its texts stream past it."""
    shared = pairs.withColumn("share", F.expr(f"cast(pmod(xxhash64(text_id), {SHARES}) as int)"))
    members = shared.join(texts, "text_id").select("partner", "share", "text_id", "text", F.lit(1).alias("place"))
    partners = (
        shared.select("share", F.col("partner").alias("text_id")).distinct().join(texts, "text_id")
        .select(F.col("text_id").alias("partner"), "share", "text_id", "text", F.lit(0).alias("place"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, runs = None, None
        for batch in batches:
            for piece in slices(batch):
                a, b = [], []
                columns = (piece.column(c).to_pylist() for c in ("partner", "text_id", "place"))
                for partner, text_id, place, own in zip(*columns, text_words(piece.column("text"))):
                    if place == 0:
                        current, runs = partner, own.copy()
                    elif partner == current and alike(runs, own, least):
                        a.append(partner), b.append(text_id)
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    rows = members.union(partners).repartition("partner", "share").sortWithinPartitions("partner", "share", "place")
    return rows.mapInArrow(compare, "a long, b long")


def duplicate_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Every row of ``docs`` with its class: doc_id, row_key, class_id, class_docs, first_row.

    class_id is the smallest doc_id of the class, first_row the row_key of that
    document.  Texts that differ only in white space or in the case of A-Z are
    alike; texts without words, null ones too, are one class.  Repeated rows are
    in one class, and null ids count as smallest.
    """
    rows = written(sketches(docs), "sketches")
    groups = _groups(rows, docs, least)
    placed = rows.join(groups, F.col("text_id") == F.col("node"), "left").select("doc_id", "row_key", F.coalesce("component", "text_id").alias("class"))
    classes = placed.groupBy("class").agg(F.min(F.struct("doc_id", "row_key")).alias("first"), F.count("*").alias("class_docs"))
    return placed.join(classes, "class").select("doc_id", "row_key", F.col("first.doc_id").alias("class_id"), "class_docs", F.col("first.row_key").alias("first_row"))


def without_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row of each class, with all its columns."""
    name, copies = fresh_name(docs, "kept_row"), fresh_name(docs, "kept_copies")
    kept = duplicate_classes(docs, least).where("row_key = first_row").groupBy(F.col("row_key").alias(name)).agg(F.count("*").alias(copies))
    joined = docs.join(kept, row_key(docs) == F.col(name))
    single = joined.where(F.col(copies) == 1).drop(name, copies)
    repeated = joined.where(F.col(copies) > 1).dropDuplicates([name]).drop(name, copies)
    return single.union(repeated)
