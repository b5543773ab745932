"""Chat conversations as prefix trees of training tokens.

Conversations that begin with the same turns share them: sorted by their turns,
each emits only what the one before it didn't have, which walks the trees depth
first.  A turn carries its position in its own conversation and the intervals of
the tree that its tokens may attend to, its ancestors.

A turn reads ``### role: text</turn>`` and a line end.  Backslashes, the turn end
and runs of three or more # inside roles and texts are escaped, so they can't be
taken for marks and come back as they were.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.llm.encoding import default_tokenizer, encoder
from pickwise.llm.text import written

_CONTROL = re.compile(r"\\|#{3,}|</turn>")
_TURN = re.compile(r"### ((?:[^:\\]|\\.)*): (.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else "\\#" * len(m[0]) if m[0][0] == "#" else "<\\/turn>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    return f"### {escape(role).replace(':', '\\:')}: ", escape(text), "</turn>\n"


def read_turns(formatted: str) -> list[dict[str, str]]:
    return [{"role": unescape(role), "text": unescape(text)} for role, text in _TURN.findall(formatted)]


_INTERVALS = "array<struct<start: bigint, end: bigint>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
TREE = f"tree_id long, step long, conv_id long, turns int, start long, position long, ids binary, attends {_INTERVALS}, learned {_INTERVALS}"
_FIELDS = pa.schema([
    ("tree_id", pa.int64()), ("step", pa.int64()), ("conv_id", pa.int64()), ("turns", pa.int32()), ("start", pa.int64()),
    ("position", pa.int64()), ("ids", pa.binary()), ("attends", _SPANS), ("learned", _SPANS),
])


def _joined(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in spans:
        if out and out[-1]["end"] == start:
            out[-1]["end"] = end
        else:
            out.append({"start": start, "end": end})
    return out


def build_trees(turns: DataFrame, learn_role: str = "assistant", tokenizer: str | None = None) -> DataFrame:
    """Trees of all conversations in ``turns`` (conv_id, turn, role, text), one row per step.

    A step with ids adds a turn to its tree: ``start`` is its place there,
    ``position`` its first position id, ``attends`` its ancestors, ``learned`` the
    tokens that count in the loss.  A step without ids ends conversation conv_id,
    whose tokens are those in ``attends``.  Null roles and texts are empty; turns
    with one number are ordered by role and text; null conv_ids form one conversation.
    A tree whose conversations are spread over several tasks begins anew in each.
    """
    path = tokenizer or default_tokenizer()
    own = Window.partitionBy("conv_id")
    clean = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    numbered = clean.withColumn("place", F.row_number().over(own.orderBy("turn", "role", "text")))
    # Only 8 bytes a turn are gathered to sort whole conversations; the texts follow by their rank.
    turn = F.struct("place", F.xxhash64("role", "text").alias("hash"))
    paths = numbered.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn))["hash"].alias("path"))
    ranked = written(paths.orderBy("path", "conv_id").select(F.col("conv_id").alias("ranked_id"), F.monotonically_increasing_id().alias("rank")), "ranks")
    placed = numbered.join(ranked, F.col("conv_id").eqNullSafe(F.col("ranked_id")))
    ordered = placed.repartitionByRange("rank").sortWithinPartitions("rank", "place").select("conv_id", "place", "role", "text")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        tree, step, size = (TaskContext.get().partitionId() << 36) - 1, 0, 0
        stack: list[tuple[str, str, int, int]] = []  # role, text, start and end of each turn on the current path
        conversation, depth, same = None, 0, True
        rows: list[dict] = []

        def end() -> None:
            nonlocal step
            del stack[depth:]
            rows.append({"tree_id": tree, "step": step, "conv_id": conversation, "turns": depth, "attends": _joined([s[2:] for s in stack])})
            step += 1

        for batch in batches:
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 1:
                    if depth:
                        end()
                    conversation, depth, same = conv_id, 0, True
                same = same and depth < len(stack) and stack[depth][:2] == (role, text)
                if not same:
                    del stack[depth:]
                    if not depth:
                        tree, step, size = tree + 1, 0, 0
                    head, body, tail = encode(list(turn_parts(role, text)))
                    ids = head + body + tail
                    learned = [{"start": size + len(head) // 4, "end": size + (len(head) + len(body)) // 4}] if role == learn_role else []
                    position = sum(s[3] - s[2] for s in stack)
                    rows.append({"tree_id": tree, "step": step, "start": size, "position": position, "ids": ids, "attends": _joined([s[2:] for s in stack]), "learned": learned})
                    stack.append((role, text, size, size + len(ids) // 4))
                    size, step = size + len(ids) // 4, step + 1
                depth += 1
            yield pa.RecordBatch.from_pylist(rows, _FIELDS)
            rows = []
        if depth:
            end()
        yield pa.RecordBatch.from_pylist(rows, _FIELDS)

    return ordered.mapInArrow(build, TREE)


def read_trees(trees: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every conversation of written trees: conv_id, formatted, turns (role, text), and the learned text, all from the tokens."""
    path = tokenizer or default_tokenizer()
    turns_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(path).tokenizer.decode
        text_of = lambda ids: decode(ids.tolist(), skip_special_tokens=False)
        tree, live = None, []  # start, formatted text and learned text of the turns on the current path
        for batch in batches:
            out: dict[str, list] = {"conv_id": [], "formatted": [], "turns": [], "learned": []}
            for row in batch.to_pylist():
                if row["tree_id"] != tree:
                    tree, live = row["tree_id"], []
                live = [t for t in live if any(s["start"] <= t[0] < s["end"] for s in row["attends"])]
                if row["ids"] is not None:
                    ids = np.frombuffer(row["ids"], "<u4")
                    learned = [unescape(text_of(ids[s["start"] - row["start"] : s["end"] - row["start"]])) for s in row["learned"]]
                    live.append((row["start"], text_of(ids), "".join(learned)))
                    continue
                formatted = "".join(t[1] for t in live)
                for name, value in zip(out, (row["conv_id"], formatted, read_turns(formatted), "".join(t[2] for t in live))):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), (pa.int64(), pa.string(), turns_type, pa.string()))], list(out))

    ordered = trees.repartition("tree_id").sortWithinPartitions("tree_id", "step")
    return ordered.mapInArrow(read, "conv_id long, formatted string, turns array<struct<role: string, text: string>>, learned string")


def conversation_digests(read: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of conversations that ``read_trees`` returns."""
    joined = F.expr("array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
