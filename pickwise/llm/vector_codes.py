"""Short codes for vectors: each part of a vector is named by the nearest entry of a codebook.

Codebooks are fitted by rounds over all vectors in whole numbers, so results don't
depend on how rows are spread.  A part's distances to a few fixed pivots are
computed once and stored.  In each round the distances between pivots and codebook
entries then give lower bounds by the triangle inequality: entries are tried in the
order of their bounds, and those that can't win are never evaluated (LAESA).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.llm.text import fresh_name, written

#: Whole-number steps for each unit of a component.
SCALE = 4096
PIVOTS = 3
#: Vectors handled at once.
ROWS = 8192


@dataclass(frozen=True)
class Codebooks:
    """Codebook entries and pivots: for each part an array of (entries or pivots, components)."""

    entries: list[np.ndarray]
    pivots: list[np.ndarray]

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(str(x) for part in self.entries for x in part.ravel().tolist()).encode()).hexdigest()


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``a`` to the matching row of ``b``."""
    step = a - b
    return np.einsum("...i,...i->...", step, step)


def nearest(rows: np.ndarray, marks: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each row, the lower of equal ones, and its squared distance; ``marks`` are the rows' distances to the pivots."""
    reach = np.sqrt(squared(entries[:, None], pivots[None]))
    bound = np.zeros((len(rows), len(entries)))
    for k in range(len(pivots)):
        np.maximum(bound, np.abs(marks[:, k, None] - reach[None, :, k]), out=bound)
    order = np.argsort(bound, axis=1)
    best = np.full(len(rows), np.iinfo(np.int64).max)
    choice = np.zeros(len(rows), np.int64)
    live = np.arange(len(rows))
    for k in range(len(entries)):
        entry = order[live, k]
        # The margin covers rounding, so an entry at the very same distance is still tried.
        open_ = bound[live, entry] <= np.sqrt(best[live]) * (1 + 1e-9) + 1e-3
        live, entry = live[open_], entry[open_]
        if not len(live):
            break
        distance = squared(rows[live], entries[entry])
        better = (distance < best[live]) | ((distance == best[live]) & (entry < choice[live]))
        best[live[better]], choice[live[better]] = distance[better], entry[better]
    return choice, best


def _matrix(lists: pa.Array, kind: type) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(lists), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Components in steps of 1 / SCALE, rounded down; beyond what fits squared sums of 64 bits (32,768 for 64 components) they stay at that limit."""
    limit = int((2**60 / max(1, vectors.shape[1])) ** 0.5)
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -limit, limit).astype(np.int64)


def _spread_out(rows: np.ndarray, count: int) -> np.ndarray:
    """The first row and others, each as far as possible from those before."""
    chosen = [0]
    while len(chosen) < min(count, len(rows)):
        chosen.append(int(squared(rows[:, None], rows[chosen][None]).min(1).argmax()))
    return rows[chosen]


def _measured(vectors: DataFrame, column: str, cuts: list[int], pivots: list[np.ndarray]) -> tuple[DataFrame, str]:
    """Written rows with a struct column instead of ``column``: whole-number components, and distances to each part's pivots."""
    name = fresh_name(vectors, "measured")

    @F.arrow_udf("struct<parts: array<bigint>, marks: array<double>>")
    def measure(lists: pa.Array) -> pa.Array:
        rows = whole_numbers(_matrix(lists, np.float64)) if len(lists) else np.zeros((0, cuts[-1]), np.int64)
        marks = [np.sqrt(squared(rows[:, None, a:b], own[None])) for a, b, own in zip(cuts, cuts[1:], pivots)]
        return pa.StructArray.from_arrays([_lists(rows), _lists(np.concatenate(marks, axis=1))], ["parts", "marks"])

    others = [F.col(f"`{c}`") for c in vectors.columns if c != column]
    return written(vectors.select(*others, measure(F.col(f"`{column}`")).alias(name)), "vectors"), name


def _assign(parts: pa.Array, marks: pa.Array, cuts: list[int], books: Codebooks) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each part: its place, the rows' components, the entries chosen and squared distances."""
    rows, marks = _matrix(parts, np.int64), _matrix(marks, np.float64)
    at = 0
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        own = marks[:, at : at + len(books.pivots[k])]
        at += len(books.pivots[k])
        yield k, rows[:, a:b], *nearest(rows[:, a:b], own, books.entries[k], books.pivots[k])


def _improved(measured: DataFrame, name: str, cuts: list[int], books: Codebooks) -> Codebooks:
    """One round: every entry moves to the mean of the parts nearest to it, rounded down; unused ones stay."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(own), own.shape[1] + 1), np.int64) for own in books.entries]
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                piece = batch.slice(start, ROWS)
                for k, rows, choice, _ in _assign(piece.column(0), piece.column(1), cuts, books):
                    order = np.argsort(choice, kind="stable")
                    used, first = np.unique(choice[order], return_index=True)
                    sums[k][used, 1:] += np.add.reduceat(rows[order], first)
                    sums[k][:, 0] += np.bincount(choice, minlength=len(sums[k]))
        flat = np.concatenate([own.ravel() for own in sums])
        yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(len(flat))), "value": pa.array(flat)})

    totals = measured.select(f"`{name}`.parts", f"`{name}`.marks").mapInArrow(total, "place long, value long")
    found = totals.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    flat = np.zeros(sum(own.size + len(own) for own in books.entries), np.int64)
    flat[found["place"].to_numpy()] = found["value"].to_numpy()
    entries, at = [], 0
    for own in books.entries:
        sums = flat[at : at + own.size + len(own)].reshape(len(own), -1)
        at += sums.size
        count = sums[:, :1]
        entries.append(np.where(count > 0, sums[:, 1:] // np.maximum(count, 1), own))
    return Codebooks(entries, books.pivots)


def compress_vectors(vectors: DataFrame, column: str = "embedding", key: str = "vec_id",
                     parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, str, Codebooks]:
    """``vectors`` with a struct (code, error) instead of ``column``, that column's name, and the codebooks.

    code has two hex digits for each part; error is the squared distance to what
    the code stands for, in steps of 1 / SCALE.  Codebooks start as the vectors
    with the smallest ``key`` (nulls last, ties by components) and are fitted on all
    of them.  Dropped are vectors that are null or empty, hold a null or
    non-finite component, or differ in length from the one with the smallest key.
    Repeated rows stay.  Fewer vectors than ``entries`` give smaller codebooks, none an empty table.
    """
    v = f"`{column}`"
    sound = vectors.where(f"size({v}) > 0 and forall({v}, x -> x is not null and abs(x) < double('infinity'))")
    first = sound.select(F.col(f"`{key}`").alias("key"), F.col(v).cast("array<double>").alias("vector")).orderBy(F.asc_nulls_last("key"), "vector").limit(entries).collect()
    size = len(first[0]["vector"]) if first else parts
    seeds = [r["vector"] for r in first if len(r["vector"]) == size]
    if len(seeds) < len(first):
        same = sound.where(f"size({v}) = {size}").select(F.col(f"`{key}`").alias("key"), F.col(v).cast("array<double>").alias("vector"))
        seeds = [r["vector"] for r in same.orderBy(F.asc_nulls_last("key"), "vector").limit(entries).collect()]
    start = whole_numbers(np.array(seeds, np.float64).reshape(-1, size))
    cuts = [size * k // parts for k in range(parts + 1)]
    books = [start[:, a:b] for a, b in zip(cuts, cuts[1:])]
    codebooks = Codebooks(books, [_spread_out(own, PIVOTS) if len(own) else own for own in books])
    measured, name = _measured(sound.where(f"size({v}) = {size}"), column, cuts, codebooks.pivots)
    for _ in range(rounds if seeds else 0):
        codebooks = _improved(measured, name, cuts, codebooks)

    @F.arrow_udf("struct<code: string, error: bigint>")
    def encode(parts: pa.Array, marks: pa.Array) -> pa.Array:
        codes, errors = np.zeros((len(parts), len(cuts) - 1), np.uint8), np.zeros(len(parts), np.int64)
        for at in range(0, len(parts), ROWS):
            rows = slice(at, at + ROWS)
            for k, _, choice, distance in _assign(parts[rows], marks[rows], cuts, codebooks):
                codes[rows, k] = choice
                errors[rows] += distance
        return pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)], ["code", "error"])

    others = [F.col(f"`{c}`") for c in measured.columns if c != name]
    return measured.select(*others, encode(f"`{name}`.parts", f"`{name}`.marks").alias(name)), name, codebooks
