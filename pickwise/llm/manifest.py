"""A Merkle manifest of a dataset: one digest that proves every row, and each row's proof.

Rows are the leaves of one tree per group, runs of sixteen nodes become their
parent, and the groups' roots are the leaves of a last tree.  Every inner node
first knows the siblings on the way to its parent.  Self-joins then double the
distance: a node appends what its present ancestor knows and points to that
ancestor's ancestor, until all have reached the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise.llm.text import written

RUN = 16
#: Known ways of ancestors that are sent to every task, at most: some kilobytes each.
SMALL = 2000

_NODE = "struct<tree: bigint, level: int, i: bigint>"
_PROOF = "array<struct<before: string, after: string>>"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 in hex of a row's values, each with its length in bytes; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to along its proof."""
    return F.aggregate(proof, leaf, lambda digest, run: F.sha2(F.concat(run["before"], digest, run["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 in hex of all siblings in a proof, from the leaf upwards, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their place i in their group (from 0, by ``order``, nulls first) and the group's size n.

    One sort over all tasks, whose parts are then counted; no group has to fit a task.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = written(ordered.withColumn("spot", F.monotonically_increasing_id()), "ordered").withColumn("task", F.expr("shiftright(spot, 33)"))
    tasks = placed.groupBy(F.col(group).alias("owner"), F.col("task").alias("part")).agg(F.min("spot").alias("start"), F.count("*").alias("rows"))
    whole = Window.partitionBy("owner")
    tasks = tasks.select(
        "owner", "part", (F.sum("rows").over(whole.orderBy("part")) - F.col("rows") - F.col("start")).alias("shift"), F.sum("rows").over(whole).alias("n"))
    joined = placed.join(tasks, F.col(group).eqNullSafe(F.col("owner")) & (F.col("task") == F.col("part")))
    return joined.select(*rows.columns, (F.col("spot") + F.col("shift")).alias("i"), "n")


def _levels(n: int) -> int:
    """Rounds of RUN nodes into one until a single node is left."""
    return 0 if n <= 1 else 1 + _levels(-(-n // RUN))


def _grown(nodes: DataFrame, levels: int, lowest: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Trees over ``nodes`` (tree, i, n, node, digest): their single top nodes, and each node's way to its parent, by level."""
    tops, ways = [], []
    for level in range(lowest, lowest + levels):
        tops.append(nodes.where("n = 1"))
        runs = nodes.where("n > 1").groupBy("tree", F.expr(f"i div {RUN}").alias("i")).agg(
            F.array_sort(F.collect_list(F.struct("i", "digest", "node"))).alias("run"), F.expr(f"ceil(max(n) / {RUN})").alias("n"))
        node = F.expr(f"named_struct('tree', tree, 'level', {level}, 'i', i)").alias("node")
        runs = written(runs.select("tree", "i", "n", node, F.expr("sha2(array_join(run.digest, ''), 256)").alias("digest"), "run"), "runs")
        child = runs.select(F.col("node").alias("ancestor"), F.col("run.digest").alias("run"), F.posexplode("run").alias("k", "child"))
        ways.append(child.select(F.col("child.node").alias("node"), "ancestor", F.array(_siblings("run", "k")).alias("proof")))
        nodes = runs.drop("run")
    return [*tops, nodes.where("n = 1")], ways


def _siblings(run: str, place: str) -> Column:
    """The other digests of a run, joined before and after the one at ``place``."""
    return F.expr(f"named_struct('before', array_join(slice({run}, 1, {place}), ''), 'after', array_join(slice({run}, {place} + 2, {RUN}), ''))")


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for table in tables[1:]:
        out = out.union(table)
    return out


def _to_the_root(ways: DataFrame, longest: int) -> DataFrame:
    """Each node's whole proof, from its way to the parent: the distance covered doubles in each round."""
    covered = 1
    while covered < longest:
        known = ways.where(f"node.tree < 0 or node.level > {covered}").toDF("met", "next", "more")
        if known.limit(SMALL + 1).count() <= SMALL:
            known = F.broadcast(known)
        joined = ways.join(known, F.col("ancestor") == F.col("met"), "left")
        ways = written(joined.select("node", F.col("next").alias("ancestor"), F.expr("if(more is null, proof, concat(proof, more))").alias("proof")), "ways")
        covered *= 2
    return ways


def prove_rows(docs: DataFrame, fields: list[str], group: str = "source", key: str = "doc_id", received: dict[str, str] | None = None) -> DataFrame:
    """Every row's digest and proof: key, leaf, received_leaf, subroot (its group's), root, proof.

    A leaf covers ``fields`` in that order.  ``received`` names, for some fields,
    the columns with the values as they arrived elsewhere; received_leaf is the
    digest with those, and the row is intact if ``folded(received_leaf, proof)`` is the
    root.  Leaves ascend by ``key``, null first, then by digest; groups by their bytes,
    null first.  Repeated rows are leaves of their own.  A row alone in its group is the
    group's root.  No rows give no result.
    """
    arrived = received or {}
    leaf = row_digest([docs[f] for f in fields])
    same = F.lit(True)
    for field, column in arrived.items():
        same = same & docs[field].eqNullSafe(docs[column])
    other = F.when(~same, row_digest([docs[arrived.get(f, f)] for f in fields]))
    leaves = docs.select(docs[group].cast("string").alias("grp"), docs[key].alias("key"), leaf.alias("leaf"), other.alias("changed"), F.monotonically_increasing_id().alias("tie"))
    placed = numbered(written(leaves, "leaves"), "grp", ["key", "leaf", "tie"])
    owned = written(
        placed.groupBy("grp", F.expr(f"i div {RUN}").alias("i")).agg(
            F.array_sort(F.collect_list(F.struct("i", "leaf", "changed", "key"))).alias("rows"), F.max("n").alias("rows_in_group")), "runs")
    groups = numbered(owned.where("i = 0").select("grp", "rows_in_group", F.lit(0).alias("all")), "all", ["grp"])
    groups = written(groups.select(F.col("grp").alias("name"), F.col("i").alias("tree"), F.col("n").alias("trees"), "rows_in_group"), "groups")
    sizes = groups.agg(F.max("rows_in_group"), F.max("trees")).first()
    if sizes[0] is None:
        return owned.select(F.expr("rows[0].key").alias(key), *(F.lit("").alias(c) for c in ("leaf", "received_leaf", "subroot", "root")), F.expr(f"cast(array() as {_PROOF})").alias("proof"))
    below, above = _levels(sizes[0]), _levels(sizes[1])

    named = owned.join(groups.select("name", "tree"), F.col("grp").eqNullSafe(F.col("name")))
    node = F.expr("named_struct('tree', tree, 'level', 1, 'i', i)").alias("node")
    digest = F.expr("if(rows_in_group = 1, rows[0].leaf, sha2(array_join(rows.leaf, ''), 256))").alias("digest")
    runs = written(named.select("tree", "i", F.expr(f"ceil(rows_in_group / {RUN})").alias("n"), node, digest, "rows", "rows_in_group"), "runs")
    subroots, ways = _grown(runs.select("tree", "i", "n", "node", "digest"), max(0, below - 1), 2)
    last = _union(subroots).select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("i"), F.lit(sizes[1]).alias("n"), "node", "digest")
    tops, more = _grown(last, above, 1)
    root = _union(tops).select("node", "digest").first()
    ways = [*ways, *more]
    ways.append(docs.sparkSession.createDataFrame([(tuple(root["node"]), None, [])], f"node {_NODE}, ancestor {_NODE}, proof {_PROOF}"))
    proofs = _to_the_root(written(_union(ways), "ways"), max(0, below - 1) + above).select("node", F.col("proof").alias("onward"))

    own_levels = "case " + " ".join(f"when rows_in_group <= {RUN ** k} then {max(0, k - 1)}" for k in range(below + 1)) + " end"
    known = runs.join(proofs, "node").withColumn("subroot", folded(F.col("digest"), F.expr(f"slice(onward, 1, {own_levels})")))
    each = known.select("subroot", "onward", "rows_in_group", F.col("rows.leaf").alias("run"), F.posexplode("rows").alias("k", "row"))
    return each.select(
        F.col("row.key").alias(key), F.col("row.leaf").alias("leaf"), F.coalesce("row.changed", "row.leaf").alias("received_leaf"), "subroot", F.lit(root["digest"]).alias("root"),
        F.when(F.col("rows_in_group") == 1, F.col("onward")).otherwise(F.concat(F.array(_siblings("run", "k")), F.col("onward"))).alias("proof"))
