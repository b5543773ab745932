"""Connected components of a large graph, as rounds of joins."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.llm.text import written

#: Links that one task writes in each round.
EDGES_PER_FILE = 100_000
#: Links that one task merges: it remembers their nodes.
LINKS_PER_TASK = 500_000


def _merged(links: DataFrame) -> DataFrame:
    """The same components in fewer links: each task hangs the nodes of its links onto the smallest that they lead to."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        into: dict[int, int] = {}

        def root(node: int) -> int:
            while (above := into.setdefault(node, node)) != node:
                into[node] = node = into[above]
            return node

        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                a, b = root(a), root(b)
                into[max(a, b)] = min(a, b)
        nodes = [node for node in into if root(node) != node]
        for k in range(0, len(nodes), EDGES_PER_FILE):
            part = nodes[k : k + EDGES_PER_FILE]
            yield pa.RecordBatch.from_pydict({"a": pa.array(part, pa.int64()), "b": pa.array([root(n) for n in part], pa.int64())})

    return links.mapInArrow(merge, "a long, b long")


def connected(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Each linked node (columns a, b: long) with the smallest node it is connected to: node, component.

    A component's smallest node itself has no row.  Tasks first merge ``links_per_task`` links each.  If there are more, two
    steps alternate that hang each node's neighbours onto the smallest of
    them, until nothing changes: about the logarithm of the longest path in
    rounds.  Each round is a written table, so lost executors cost one round.
    """
    found = written(links.where("a <> b").select("a", "b"), "links")
    tasks = 1 + found.count() // links_per_task
    edges = written(_merged(found.repartition(tasks)), "links")
    if tasks == 1:
        return edges.toDF("node", "component")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.distinct().toDF("node", "component")
        seen = state
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        up = both.where("b > a").join(low, "a").selectExpr("b as a", "least(a, low) as b")
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(low, "a").selectExpr("if(b = low, a, b) as a", "low as b")
        edges = written(down.coalesce(1 + state[0] // EDGES_PER_FILE), "links")
