"""Vector codes against exhaustive search in plain numpy.  All vectors are made up for the tests."""

import numpy as np

from pickwise.llm import queries
from pickwise.llm.vector_codes import compress_vectors, nearest, squared

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def exhaustive(rows, parts, entries, rounds):
    """Codes and errors by trying every entry for every part."""
    rows = sorted(rows, key=lambda r: r[0])
    whole = np.array([np.floor(np.float64(r[1]) * 4096) for r in rows]).astype(int)
    codes, errors = np.zeros((len(rows), parts), np.uint8), np.zeros(len(rows), int)
    for k, part in enumerate(np.split(whole, parts, axis=1)):
        book = part[:entries].copy()
        for _ in range(rounds):
            choice = ((part[:, None] - book) ** 2).sum(2).argmin(1)
            for e in set(choice.tolist()):
                book[e] = part[choice == e].sum(0) // (choice == e).sum()
        distances = ((part[:, None] - book) ** 2).sum(2)
        codes[:, k], errors = distances.argmin(1), errors + distances.min(1)
    return [(r[0], c.tobytes().hex(), int(e)) for r, c, e in zip(rows, codes, errors)]


def some_vectors(count, size=24):
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(12, size))
    return [(k, [float(np.float32(x)) for x in middles[k % 12] + rng.normal(size=size) * (0.2 if k % 5 else 0)], k % 3, "x") for k in range(count)]


def test_codes_equal_exhaustive_search(spark):
    rows = some_vectors(900)
    odd = [(1000, None, 1, ""), (1001, [], 1, ""), (1002, [1.0, None] * 12, 1, ""), (1003, [float("nan")] * 24, 1, ""), (1004, [float("inf")] * 24, 1, ""), (1005, [1.0] * 23, 1, "")]
    coded, name, books = compress_vectors(spark.createDataFrame(odd + rows, SCHEMA).repartition(7), parts=8, entries=16, rounds=4)
    assert coded.columns == ["vec_id", "label", "code", name]
    assert sorted(map(tuple, coded.select("vec_id", f"{name}.code", f"{name}.error").collect())) == exhaustive(rows, 8, 16, 4)
    assert [b.shape for b in books.entries] == [(16, 3)] * 8


def test_few_equal_huge_and_no_vectors(spark):
    same = [(k, [0.5, -0.5, 1e30, 2.0], None, "") for k in range(5)] + [(0, [0.5, -0.5, 1e30, 2.0], 1, "")]
    coded, name, _ = compress_vectors(spark.createDataFrame(same, SCHEMA), parts=2)
    assert [tuple(r) for r in coded.select(f"{name}.code", f"{name}.error").collect()] == [("0000", 0)] * 6
    for rows in ([], [(1, None, 1, "")]):
        assert compress_vectors(spark.createDataFrame(rows, SCHEMA))[0].count() == 0


def test_bounds_never_hide_the_nearest_entry():
    rng = np.random.default_rng(1)
    rows, entries = rng.integers(-6, 6, (3000, 3)), rng.integers(-6, 6, (16, 3))
    pivots = entries[:3]
    choice, distance = nearest(rows, np.sqrt(squared(rows[:, None], pivots[None])), entries, pivots)
    every = squared(rows[:, None], entries[None])
    assert (choice == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_errors_are_summed_over_labels(spark, tmp_path):
    rows = [(i, v, None if label == 0 else label) for i, v, label, _ in some_vectors(200)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.vector_codes(spark, str(tmp_path)).collect()
    labels = {i: label for i, _, label in rows}
    sums = {}
    for r in found:
        sums[labels[r.vec_id]] = sums.get(labels[r.vec_id], 0) + r.error
    assert len(found) == 200 and all(r.label_error == sums[labels[r.vec_id]] for r in found)
