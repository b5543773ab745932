"""Remove passages that occur more than once, to the byte.

A passage of 200 bytes is found through its anchor: the 32-byte gram with the
smallest hash inside it, which is the same wherever the passage occurs.  All
passages with one anchor lie in a short context around it.  Equal contexts are
counted by Spark; of contexts that share an anchor but differ, the passages are
ranked, and all but the first of equal ones have occurred before.  If an anchor
has very many contexts, their passages are counted by hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm.text import SpanHash, flat, fresh_name, mix, slices, text_or_empty, written

PASSAGE_BYTES, GRAM_BYTES = 200, 32
#: Passage starts handled at once.
_BLOCK = 1 << 20
_PLACE_BITS = np.uint64(21)
#: Different contexts of one anchor that one task sorts; of more, each passage is counted by its hash.
GROUP_CONTEXTS = 4_096


def _smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def contexts(texts: pa.Array, size: int = PASSAGE_BYTES) -> dict[str, np.ndarray]:
    """Runs of passages with one anchor: document, first passage start, count, hashes of anchor and context."""
    data, bounds = flat(texts)
    found: dict[str, list[np.ndarray]] = {k: [] for k in ("doc", "first", "count", "anchor", "context")}
    width = size - GRAM_BYTES + 1
    for low in range(0, len(data) - size + 1, _BLOCK):
        part = data[low : low + _BLOCK + size - 1]
        spans = SpanHash(part)
        grams = mix(spans.fixed(GRAM_BYTES))
        places = np.arange(len(grams), dtype=np.uint64)
        at = _smallest_in_window((grams >> _PLACE_BITS << _PLACE_BITS) | places, width) & np.uint64((1 << int(_PLACE_BITS)) - 1)
        ends = bounds[1:][(bounds[1:] > low) & (bounds[1:] < low + len(part))] - low
        inside = np.ones(len(at), dtype=bool)
        if len(ends):
            edge = np.zeros(len(at) + 1, np.int64)
            np.add.at(edge, np.clip(ends - size + 1, 0, len(at)), 1)
            np.add.at(edge, np.clip(ends, 0, len(at)), -1)
            inside = np.cumsum(edge[:-1]) == 0
        starts = np.flatnonzero(inside)
        if not len(starts):
            continue
        anchors = at[starts]
        new = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)])
        first = starts[new]
        count = np.diff(np.append(np.flatnonzero(new), len(starts)))
        doc = np.searchsorted(bounds, first + low, side="right") - 1
        found["doc"].append(doc)
        found["first"].append(first + low - bounds[doc])
        found["count"].append(count)
        found["anchor"].append(grams[anchors[new].astype(np.int64)])
        found["context"].append(mix(spans(first, first + count + size - 1) + count.astype(np.uint64)))
    return {k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in found.items()}


def prefix_ranks(data: np.ndarray, size: int) -> np.ndarray:
    """The rank of each position's suffix by its first ``size`` bytes; equal prefixes share a rank."""
    padded = np.concatenate([data, np.zeros(size + 8, np.uint8)]).astype(np.uint64)
    key = np.zeros(len(data), np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : k + len(data)]
    ranks, have = np.unique(key, return_inverse=True)[1].astype(np.int64), 8
    while have < size:
        step = min(have, size - have)
        after = np.zeros(len(data), np.int64)
        after[: max(0, len(data) - step)] = ranks[step:] + 1
        ranks = np.unique(ranks * (len(data) + 1) + after, return_inverse=True)[1].astype(np.int64)
        have += step
    return ranks


def earlier_and_other(texts: list[bytes], size: int = PASSAGE_BYTES) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each passage start of each text: does the passage occur before it, and anywhere else?

    Starts are sorted by their next ``size`` bytes, then by position, so equal
    passages are neighbours and all but the first of them occur before.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    starts = np.concatenate([np.arange(a, b - size + 1) for a, b in zip(bounds, bounds[1:])])
    ranks = prefix_ranks(data, size)[starts]
    order = np.argsort(ranks, kind="stable")  # by prefix, then by position
    same = ranks[order[1:]] == ranks[order[:-1]]
    earlier, other = np.zeros(len(starts), dtype=bool), np.zeros(len(starts), dtype=bool)
    earlier[order[1:][same]] = True
    other[order[1:][same]] = other[order[:-1][same]] = True
    cuts = np.cumsum([max(0, len(t) - size + 1) for t in texts])[:-1]
    return list(zip(np.split(earlier, cuts), np.split(other, cuts)))


def _row_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], text_or_empty(docs))


def _runs(docs: DataFrame, size: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                found = contexts(piece.column("text"), size)
                doc = pa.array(found["doc"], pa.int64())
                yield pa.RecordBatch.from_arrays([
                    pa.array(found["anchor"].view(np.int64)), pa.array(found["context"].view(np.int64)), piece.column("doc_order").take(doc), piece.column("row_key").take(doc),
                    pa.array(found["first"], pa.int32()), pa.array(found["count"], pa.int32()),
                ], ["anchor", "context", "doc_order", "row_key", "first", "count"])

    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    narrow = docs.select(order.alias("doc_order"), _row_key(docs).alias("row_key"), text_or_empty(docs).alias("text")).where(F.octet_length("text") >= size)
    return narrow.mapInArrow(scan, "anchor long, context long, doc_order long, row_key long, first int, count int")


def _differing(seen: DataFrame, docs: DataFrame, size: int, keep_first: bool) -> DataFrame:
    """Which passages of contexts with a shared anchor occur in another one: anchor, context, marks (one byte each)."""
    wanted = (
        seen.where("contexts > 1").select("anchor", "context", "contexts", "place.*")
        .groupBy("row_key").agg(F.collect_list(F.struct("anchor", "context", "contexts", "doc_order", "first", "count")).alias("wanted"))
    )
    narrow = docs.select(_row_key(docs).alias("row_key"), text_or_empty(docs).alias("text")).where(F.octet_length("text") >= size)
    cut = (
        narrow.join(wanted, "row_key")
        .select("row_key", F.encode("text", "UTF-8").alias("data"), F.explode("wanted").alias("w"))
        .select("row_key", "w.*", F.expr(f"substring(data, w.first + 1, w.count + {size - 1})").alias("data"))
        .dropDuplicates(["anchor", "context"])
    )
    kind = 0 if keep_first else 1

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def flush(rows: list[tuple]) -> pa.RecordBatch:
            marks = [m[kind].tobytes() for m in earlier_and_other([r[2] for r in rows], size)] if rows else []
            return pa.RecordBatch.from_pydict({
                "anchor": pa.array([r[0] for r in rows], pa.int64()), "context": pa.array([r[1] for r in rows], pa.int64()), "marks": pa.array(marks, pa.binary()),
            })

        held = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "context", "data"))):
                if held > _BLOCK and row[0] != rows[-1][0]:
                    yield flush(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[2])
        yield flush(rows)

    small = cut.where(F.col("contexts") <= GROUP_CONTEXTS).repartition("anchor").sortWithinPartitions("anchor", "doc_order", "row_key", "first")
    sorted_marks = small.select("anchor", "context", "data").mapInArrow(sort, "anchor long, context long, marks binary")

    def hash_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = np.frombuffer(batch.column("data")[row].as_py(), np.uint8)
                keys = mix(SpanHash(data).fixed(size)).view(np.int64)
                one = batch.slice(row, 1).select(["anchor", "context", "doc_order", "row_key", "first"]).take(pa.array(np.zeros(len(keys), np.int64)))
                yield pa.RecordBatch.from_arrays([*one.columns, pa.array(np.arange(len(keys)), pa.int32()), pa.array(keys)], [*one.schema.names, "at", "passage"])

    large = cut.where(F.col("contexts") > GROUP_CONTEXTS).select("anchor", "context", "doc_order", "row_key", "first", "data")
    passages = large.mapInArrow(hash_passages, "anchor long, context long, doc_order long, row_key long, first int, at int, passage long")
    place = F.struct("doc_order", "row_key", F.expr("first + at").alias("byte"))
    counted = passages.groupBy("passage").agg(F.count("*").alias("n"), F.min(place).alias("least")).where("n > 1")
    hits = passages.join(counted, "passage")
    if keep_first:
        hits = hits.where(place != F.col("least"))
    counted_marks = hits.groupBy("anchor", "context").agg(F.array_sort(F.collect_list("at")).alias("at")).select(
        "anchor", "context", F.expr("unhex(array_join(transform(sequence(0, array_max(at)), i -> if(array_contains(at, i), '01', '00')), ''))").alias("marks")
    )
    return sorted_marks.union(counted_marks)


def repeated_spans(docs: DataFrame, size: int = PASSAGE_BYTES, keep_first: bool = False) -> DataFrame:
    """row_key of each document with repeated passages, and their byte spans (start, end), sorted, maybe overlapping."""
    runs = _runs(docs, size)
    counted = runs.groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min(F.struct("doc_order", "row_key", "first", "count")).alias("place"))
    seen = written(counted.withColumn("contexts", F.expr("count(*) over (partition by anchor)")).where("n > 1 or contexts > 1"), "contexts")
    marks = _differing(seen, docs, size, keep_first)
    verdicts = written(seen.join(marks, ["anchor", "context"], "left").where("n > 1 or marks is not null"), "verdicts")
    hits = runs.join(verdicts.select("anchor", "context", "n", "place", "marks"), ["anchor", "context"])
    whole = F.expr("n > 1 and not (place.row_key = row_key and place.first = first)") if keep_first else F.expr("n > 1")
    by_row = hits.select("row_key", "first", "count", F.when(whole, None).otherwise(F.coalesce("marks", F.lit(b""))).alias("marks"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int]] = []
            for key, first, count, marks in zip(*(batch.column(c).to_pylist() for c in ("row_key", "first", "count", "marks"))):
                if marks is None:
                    out.append((key, first, first + count + size - 1))
                    continue
                hit = np.flatnonzero(np.frombuffer(marks, np.uint8))
                if len(hit):
                    cut = np.flatnonzero(np.diff(hit) > 1)
                    out += [(key, first + int(a), first + int(b) + size) for a, b in zip(hit[np.append(0, cut + 1)], hit[np.append(cut, len(hit) - 1)])]
            yield pa.RecordBatch.from_pydict({k: pa.array([o[i] for o in out], t) for i, (k, t) in enumerate([("row_key", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])})

    spans = by_row.mapInArrow(merge, "row_key long, start int, end int")
    return spans.groupBy("row_key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))


def _without_spans(text: str | None, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """The bytes of a text outside of sorted spans, and how many bytes in how many runs went."""
    data = (text or "").encode()
    parts, at, gone, runs = [], 0, 0, 0
    for span in spans or []:
        start, end = max(span["start"], at), span["end"]
        if span["start"] > at or not runs:
            runs += 1
            parts.append(data[at:start])
        gone += max(0, end - start)
        at = max(at, end)
    return b"".join([*parts, data[at:]]), gone, runs


def _with_spans(docs: DataFrame, size: int, keep_first: bool) -> tuple[DataFrame, list[str], str]:
    """``docs`` as columns c0, c1, ... and the repeated spans of each row; those names, and their schema."""
    row = fresh_name(docs, "spans_row")
    spans = repeated_spans(docs, size, keep_first).withColumnRenamed("row_key", row)
    joined = docs.join(spans, _row_key(docs) == F.col(row), "left").drop(row)
    names = [f"c{i}" for i in range(len(docs.columns))]
    return joined.toDF(*names, "spans"), names, ", ".join(f"{c} {f.dataType.simpleString()}" for c, f in zip(names, docs.schema.fields))


def remove_repeats(docs: DataFrame, size: int = PASSAGE_BYTES, keep_first: bool = False) -> tuple[DataFrame, str]:
    """``docs`` and the name of one more column: kept (binary), n_bytes, n_removed, n_spans.

    Removes every byte of each passage of ``size`` bytes that also begins
    elsewhere, or, with ``keep_first``, that has occurred before: in a document
    with a smaller doc_id, or earlier in the same one.  Matches never cross
    documents.  Null and empty texts keep nothing and lose nothing.  Repeated rows
    count as further occurrences, but share one verdict.
    """
    joined, names, schema = _with_spans(docs, size, keep_first)
    name = fresh_name(docs, "passages")
    text_at = docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, names[text_at]):
                found = [_without_spans(text.as_py(), spans.as_py()) for text, spans in zip(piece.column(text_at), piece.column("spans"))]
                kept, removed, count = zip(*found)
                sizes = [len(k) + r for k, r in zip(kept, removed)]
                struct = pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, count))], ["kept", "n_bytes", "n_removed", "n_spans"])
                yield pa.RecordBatch.from_arrays([*piece.columns[:-1], struct], [*names, "passages"])

    cut_docs = joined.mapInArrow(cut, f"{schema}, passages struct<kept: binary, n_bytes: bigint, n_removed: bigint, n_spans: bigint>")
    return cut_docs.toDF(*docs.columns, name), name


def without_repeats(docs: DataFrame, size: int = PASSAGE_BYTES) -> DataFrame:
    """``docs`` with only the first occurrence of each passage left in ``text``; null texts stay null.

    A character that a cut splits goes as a whole.  A column n_chars, if any, stays as it is.
    Texts are cut in the same pass that finds what to keep, a small piece of a batch at a
    time, so a worker never holds several copies of a whole batch.
    """
    joined, names, schema = _with_spans(docs, size, keep_first=True)
    at = docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, names[at]):
                texts = []
                for text, spans in zip(piece.column(at), piece.column("spans")):
                    old = text.as_py()
                    kept, removed, _ = _without_spans(old, spans.as_py()) if spans.is_valid else (b"", 0, 0)
                    texts.append(kept.decode(errors="ignore") if removed else old)
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(piece.columns[:-1])], names)

    return joined.mapInArrow(cut, schema).toDF(*docs.columns)
