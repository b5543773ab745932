"""Token-id files with constant-time access by document key.

A shard is one file: a header, the documents' keys and bounds, a minimal perfect
hash over its keys with a fingerprint for each, and the raw ids.  Shards follow
the order of doc_id, so the ids of a corpus can be read as one long array.  A
manifest table lists the shards that finished tasks wrote, with the keys they span;
files of lost or repeated attempts aren't in it.

Layout, all little-endian: eight int64 (format, documents, keys, nulls, id bytes,
levels, bits, ids), then int64 keys, int64 bounds, int64 level sizes, packed bits
of all levels, then by number of key: int32 fingerprints, int32 first documents,
int32 counts of documents; ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.llm.encoding import default_tokenizer, encoder
from pickwise.llm.text import PIECE_BYTES, mix, slices, text_or_empty

FORMAT = 0x32534B54
#: Ids in one shard; a task starts another file beyond it.
SHARD_IDS = 16 << 20
#: Ids that are read from a shard at once, unless one document has more.
READ_IDS = 1 << 20
#: Tasks that look documents up, at most.
LOOKUP_TASKS = 10_000

DOCUMENTS = "doc_id long, start long, ids binary"


def _level_hash(keys: np.ndarray, level: int) -> np.ndarray:
    return mix(keys.astype(np.int64).view(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_level_hash(keys, 1 << 20) >> np.uint64(40)).astype("<i4")


class PerfectHash:
    """Numbers n distinct int64 keys 0..n-1 without storing them.

    Each level is a bit array in which keys that hash alone set a bit; the others
    move to the next level.  A key's number is the count of set bits before its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self._starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self._rank = np.concatenate([[0], np.cumsum(bits)]).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = 2 * len(keys) + 1
            at = (_level_hash(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, dtype=bool))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; of a key that isn't in the set, any number or -1."""
        out = np.full(len(keys), -1, np.int64)
        for level, size in enumerate(self.sizes):
            left = np.flatnonzero(out < 0)
            at = self._starts[level] + (_level_hash(keys[left], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[at]
            out[left[hit]] = self._rank[at[hit]]
        return out


def _shard_bytes(keys: list, ids: list[bytes], width: int) -> list[bytes]:
    nulls = sum(k is None for k in keys)
    numbers = np.array([k for k in keys if k is not None], "<i8")
    bounds = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype("<i8")
    distinct, first, count = np.unique(numbers, return_index=True, return_counts=True)
    index = PerfectHash.build(distinct)
    order = np.argsort(index(distinct)) if len(distinct) else np.zeros(0, np.int64)
    header = np.array([FORMAT, len(keys), len(distinct), nulls, width, len(index.sizes), len(index.bits), bounds[-1]], "<i8")
    parts = [header, numbers, bounds, index.sizes.astype("<i8"), np.packbits(index.bits), fingerprints(distinct)[order], (first[order] + nulls).astype("<i4"), count[order].astype("<i4")]
    return [*(p.tobytes() for p in parts), *(np.frombuffer(i, "<u4").astype(f"<u{width}").tobytes() for i in ids)]


class Shard:
    """Reads one shard file; only the index is kept in memory."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        self._file = system.open_input_file(path)
        kind, self.documents, keys, self.nulls, self.width, levels, bits, self.ids = np.frombuffer(self._file.read(64), "<i8").tolist()
        if kind != FORMAT:
            raise ValueError(f"{uri} is not a token shard")
        take = lambda count, dtype: np.frombuffer(self._file.read(count * np.dtype(dtype).itemsize), dtype)
        self.keys = take(self.documents - self.nulls, "<i8")
        self.bounds = take(self.documents + 1, "<i8")
        sizes = take(levels, "<i8")
        self._hash = PerfectHash(sizes, np.unpackbits(take(-(-bits // 8), np.uint8), count=bits).astype(bool))
        self._prints, self._first, self._count = take(keys, "<i4"), take(keys, "<i4"), take(keys, "<i4")
        self._payload = self._file.tell()

    def key(self, document: int) -> int | None:
        return None if document < self.nulls else int(self.keys[document - self.nulls])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids of documents start..stop-1 in a row."""
        low, high = int(self.bounds[start]), int(self.bounds[stop])
        self._file.seek(self._payload + low * self.width)
        return np.frombuffer(self._file.read((high - low) * self.width), f"<u{self.width}").astype("<u4")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first document of each key that the shard holds, and one past its last; the others are left out.

        Takes the same time a key for any shard size.  The fingerprint turns most
        absent keys away, the stored key the rest.
        """
        at = self._hash(keys)
        held = np.flatnonzero(at >= 0)
        held = held[self._prints[at[held]] == fingerprints(keys[held])]
        first = self._first[at[held]].astype(np.int64)
        same = self.keys[first - self.nulls] == keys[held]
        return first[same], (first + self._count[at[held]])[same]

    def lookup(self, key: int) -> np.ndarray | None:
        """Ids of the first document with this key, or None."""
        first, _ = self.find(np.array([key], np.int64))
        return self.read(int(first[0]), int(first[0]) + 1) if len(first) else None

    def rows(self, start: int, end: int) -> Iterator[tuple[int | None, int, bytes]]:
        """Key, ids before it in the shard, and ids of documents start..end-1."""
        while start < end:
            stop = int(np.searchsorted(self.bounds, self.bounds[start] + READ_IDS, side="right")) - 1
            stop = min(end, max(start + 1, stop))
            raw, low = self.read(start, stop).tobytes(), int(self.bounds[start])
            for document in range(start, stop):
                a, b = int(self.bounds[document]), int(self.bounds[document + 1])
                yield self.key(document), a, raw[4 * (a - low) : 4 * (b - low)]
            start = stop

    def close(self) -> None:
        self._file.close()


def write_shards(docs: DataFrame, folder: str, end_id: int = 0, tokenizer: str | None = None, shard_ids: int = SHARD_IDS) -> DataFrame:
    """Write the ids of ``docs`` (integer doc_id, text) below ``folder``, a new folder; returns the manifest.

    Documents follow ascending doc_id, null first; rows with one id are ordered by
    a hash of their text.  Null and empty texts consist of the end id.  An empty
    table has an empty manifest.  A special token's string in a text becomes that token.
    """
    path = tokenizer or default_tokenizer()
    data = f"{folder}/shards"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, waiting, orders = [], [], 0, []

        def flush() -> pa.RecordBatch:
            uri = f"{data}/{uuid4().hex}.ids"
            system, target = fs.FileSystem.from_uri(uri)
            system.create_dir(target.rpartition("/")[0], recursive=True)
            with system.open_output_stream(target) as out:
                for part in _shard_bytes(keys, ids, width):
                    out.write(part)
            first, last = pa.array([keys[0]], pa.int64()), pa.array([keys[-1]], pa.int64())
            row = pa.RecordBatch.from_pydict({"path": [uri], "first_key": first, "last_key": last, "first_order": pa.array([orders[0]], pa.int64()), "documents": [len(keys)], "ids": [waiting]})
            keys.clear(), ids.clear(), orders.clear()
            return row

        encode, end = encoder(path, special_tokens=True), np.array([end_id], "<u4").tobytes()
        width = 2 if encode.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        for batch in batches:
            for piece in slices(batch, limit=min(PIECE_BYTES, shard_ids)):
                keys += piece.column("doc_id").to_pylist()
                orders += piece.column("text_order").to_pylist()
                new = [i + end for i in encode.encode(piece.column("text").to_pylist())]
                ids += new
                waiting += sum(len(i) for i in new) // 4
                if waiting >= shard_ids:
                    yield flush()
                    waiting = 0
        if keys:
            yield flush()

    text = text_or_empty(docs)
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_order"))
    ordered = ordered.repartitionByRange("doc_id", "text_order").sortWithinPartitions("doc_id", "text_order")
    ordered.mapInArrow(write, "path string, first_key long, last_key long, first_order long, documents long, ids long").write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def _in_order(manifest: DataFrame) -> DataFrame:
    """The shards of a manifest with their number in the corpus and the ids before them."""
    in_order = Window.orderBy(F.col("first_key").asc_nulls_first(), "first_order")
    before = F.sum("ids").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return manifest.withColumn("shard", F.row_number().over(in_order) - 1).withColumn("before", F.coalesce(before, F.lit(0)))


def _batches(rows: Iterator[tuple[int | None, int, bytes]]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += len(row[2]) + 64
        if size >= 4 * READ_IDS:
            yield _batch(waiting)
            waiting, size = [], 0
    yield _batch(waiting)


def _batch(rows: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "start", "ids"])


def read_shards(manifest: DataFrame) -> DataFrame:
    """Every document of the shards: doc_id, start (ids before it in the corpus), ids."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, int, bytes]]:
        for batch in batches:
            for uri, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                shard = Shard(uri)
                yield from ((key, before + start, ids) for key, start, ids in shard.rows(0, shard.documents))
                shard.close()

    return _in_order(manifest).select("path", "before").repartition("path").mapInArrow(lambda batches: _batches(rows(batches)), DOCUMENTS)


def find_documents(manifest: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose doc_id is in ``keys``, as ``read_shards`` returns them, by the shards' indexes.

    Every document of a repeated id is found, and those without one if ``keys``
    holds a null.  Repeated keys count once; unknown ones find nothing.  Tasks know the
    first and last key of every shard (16 bytes for millions of ids), so a key
    goes only to the shards that can hold it.
    """
    placed = _in_order(manifest)
    spans = placed.orderBy("shard").select("first_key", "last_key").toArrow()
    lowest = np.iinfo(np.int64).min  # stands for null, which comes first
    first, last = (column.fill_null(lowest).to_numpy() for column in spans.columns)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(0)
            values = wanted.fill_null(lowest).to_numpy(zero_copy_only=False)
            low, high = np.searchsorted(last, values, side="left"), np.searchsorted(first, values, side="right")
            count = np.maximum(high - low, 0)
            shard = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int64()), wanted.take(pa.array(np.repeat(np.arange(len(values)), count)))], ["shard", "key"])

    def ranges(shard: Shard, wanted: pa.Array) -> Iterator[tuple[int, int]]:
        """Documents of the keys, neighbours together."""
        starts, ends = shard.find(wanted.drop_null().to_numpy(zero_copy_only=False))
        if wanted.null_count and shard.nulls:
            starts, ends = np.append(starts, 0), np.append(ends, shard.nulls)
        order = np.argsort(starts)
        starts, ends = starts[order], ends[order]
        apart = starts[1:] != ends[:-1]
        return zip(starts[np.append(True, apart)].tolist(), ends[np.append(apart, True)].tolist()) if len(starts) else iter(())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, int, bytes]]:
        shard, uri = None, None
        for batch in batches:
            paths = batch.column("path").dictionary_encode()
            codes = paths.indices.to_numpy()
            cuts = np.flatnonzero(np.diff(codes, prepend=-1, append=-1)) if len(codes) else []
            for a, b in zip(cuts, cuts[1:]):
                if paths[a].as_py() != uri:
                    if shard:
                        shard.close()
                    uri = paths[a].as_py()
                    shard = Shard(uri)
                before = batch.column("before")[a].as_py()
                for start, end in ranges(shard, batch.column("key").slice(a, b - a)):
                    yield from ((key, before + at, ids) for key, at, ids in shard.rows(start, end))
        if shard:
            shard.close()

    routed = keys.select(F.col("doc_id").cast("long").alias("doc_id")).distinct().mapInArrow(route, "shard long, key long")
    found = routed.join(placed.select("shard", "path", "before"), "shard").select("path", "before", "key")
    dealt = found.repartition(max(1, min(len(spans), LOOKUP_TASKS)), "path").sortWithinPartitions("path", "key")
    return dealt.mapInArrow(lambda batches: _batches(rows(batches)), DOCUMENTS)
