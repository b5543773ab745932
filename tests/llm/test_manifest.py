"""Dataset manifests against trees built by a plain loop.  All rows are made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from pickwise.llm.manifest import folded, proof_digest, prove_rows

FIELDS = ["doc_id", "source", "text"]


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(nodes):
    """The top of a tree and each leaf's (before, after) siblings."""
    proofs, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(s, min(s + 16, len(nodes))) for s in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in members[k]:
                    proofs[leaf].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        nodes, members = [digest(*(nodes[k] for k in run)) for run in runs], [[leaf for k in run for leaf in members[k]] for run in runs]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], leaf_of(row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [grow([leaf for _, leaf in sorted(groups[name])]) for name in names]
    root, above = grow([top for top, _ in trees])
    return sorted((key, leaf, top, root, digest(*(a + b for a, b in own + further)))
                  for name, (top, proofs), further in zip(names, trees, above) for (key, leaf), own in zip(sorted(groups[name]), proofs))


def proven(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, text string, leaf string, i int").repartition(5)
    return prove_rows(docs, FIELDS, **options)


def test_proofs_equal_a_plain_loop(spark):
    rows = [(k, "hot", f"text {k}") for k in range(600)] + [(k, f"s{k % 20}", "é\n" * (k % 3)) for k in range(1000, 1100)]
    rows += [(2000, None, None), (2001, "", ""), (2002, "alone", "A"), (5, "hot", "text 5"), (5, "hot", "other"), (2003, "Ä", "ä")]
    found = proven(spark, rows)
    shown = found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")))
    assert sorted(map(tuple, shown.collect())) == expected(rows)
    assert found.where(folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0


def test_one_group_one_row_and_none(spark):
    for rows in ([(1, "a", "x")], [(k, "a", "x") for k in range(17)], [(k, f"s{k}", "x") for k in range(17)]):
        found = proven(spark, rows)
        assert sorted(map(tuple, found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof"))).collect())) == expected(rows)
        assert found.where(folded(F.col("leaf"), F.col("proof")) == F.col("root")).count() == len(rows)
    assert proven(spark, []).count() == 0


def test_altered_values_do_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(k, "a", "same", "Same" if k == 3 else None if k == 4 else "same") for k in range(40)], "doc_id long, source string, text string, arrived string")
    checked = prove_rows(docs, FIELDS, received={"text": "arrived"}).where(folded(F.col("received_leaf"), F.col("proof")) != F.col("root"))
    assert sorted(r.doc_id for r in checked.collect()) == [3, 4]
