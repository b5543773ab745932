"""Pack documents of any length into training sequences of one capacity.

Harmonic packing: the lengths capacity/1, capacity/2, capacity/3, ... are
classes, and a sequence of class k holds exactly k pieces.  A document is cut
into pieces that fit their classes exactly, and a short rest goes whole into the
class that it nearly fills.  Every task packs its own documents; what its last
sequences lack in pieces is laid end to end, so a task pads one sequence at most
by more than a few tokens.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pickwise.llm.encoding import REMEMBERED_WORDS, default_tokenizer, encoder
from pickwise.llm.text import slices

#: Rests up to capacity / WHOLE_RESTS tokens aren't cut.
WHOLE_RESTS = 16

Piece = tuple[int, int, int]


def piece_classes(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Lengths that a document is cut into, and the class of each."""
    for _ in range(length // capacity):
        yield capacity, 1
    rest = length % capacity
    while rest * WHOLE_RESTS > capacity:
        count = -(-capacity // (rest + 1)) if capacity // -(-capacity // (rest + 1)) <= rest else -(-capacity // (rest + 1)) + 1
        yield capacity // count, count
        rest -= capacity // count
    if rest:
        yield rest, capacity // rest


class HarmonicPacker:
    """Places pieces; a placed piece is (document, start, length, sequence, offset)."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self._open: dict[int, list[Piece]] = defaultdict(list)

    def _place(self, pieces: list[Piece]) -> Iterator[tuple[int, int, int, int, int]]:
        offset = 0
        for document, start, length in pieces:
            yield document, start, length, self.sequences, offset
            offset += length
        self.sequences += 1

    def add(self, document: int, length: int) -> Iterator[tuple[int, int, int, int, int]]:
        start = 0
        for size, count in piece_classes(length, self.capacity):
            waiting = self._open[count]
            waiting.append((document, start, size))
            start += size
            if len(waiting) == count:
                yield from self._place(waiting)
                waiting.clear()

    def finish(self) -> Iterator[tuple[int, int, int, int, int]]:
        """Lay the pieces of unfinished sequences end to end, cut where a sequence is full."""
        row, room = [], self.capacity
        for count in sorted(self._open):
            for document, start, length in self._open[count]:
                while length:
                    size = min(length, room)
                    row.append((document, start, size))
                    start, length, room = start + size, length - size, room - size
                    if not room:
                        yield from self._place(row)
                        row, room = [], self.capacity
        if row:
            yield from self._place(row)
        self._open.clear()


SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 0, tokenizer: str | None = None,
                   remembered_words: int = REMEMBERED_WORDS) -> DataFrame:
    """One row per piece of a document: its ids, its sequence and its place there.

    ``docs`` has doc_id and text; other columns are ignored.  Null and empty texts
    consist of the end id.  Repeated rows are documents of their own.  Each
    worker remembers the ids of up to ``remembered_words`` words (200 bytes each): fewer
    take less memory and more time.
    """
    path = tokenizer or default_tokenizer()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(path, remembered_words, special_tokens=True).encode, np.array([end_id], "<u4").tobytes()
        packer, first = HarmonicPacker(capacity), TaskContext.get().partitionId() << 36
        held: dict[int, list] = {}  # documents with pieces that wait for a sequence: id, ids, tokens waiting
        seen = 0

        def rows(placed) -> pa.RecordBatch:
            out = [[] for _ in range(7)]
            for document, start, length, sequence, offset in placed:
                doc = held[document]
                doc[2] -= length
                for column, value in zip(out, (doc[0], start, length, doc[1][4 * start : 4 * (start + length)], len(doc[1]) // 4, first + sequence, offset)):
                    column.append(value)
                if not doc[2]:
                    del held[document]
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.column("doc_id").type
            for piece in slices(batch):
                placed = []
                for doc_id, ids in zip(piece.column("doc_id").to_pylist(), encode(piece.column("text").to_pylist())):
                    held[seen] = [doc_id, ids + end, len(ids) // 4 + 1]
                    placed += packer.add(seen, len(ids) // 4 + 1)
                    seen += 1
                yield rows(placed)
        yield rows(packer.finish())

    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInArrow(pack, f"doc_id {kind}, {SCHEMA}")
