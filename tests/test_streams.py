"""Streams keep their state across batches, stops and repeated tries."""
from pickwise.streaming.batches import BatchResults, RunningTable


def test_running_table_counts_each_batch_once(spark, tmp_path):
    table = RunningTable(spark, str(tmp_path / "state"), ("user",), merge_every=2)
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "user string, n int")
    state = lambda batch=None: {r["user"]: r["n"] for r in table.before(batch).collect()}
    assert table.before() is None
    table.begin(rows(("a", 1), ("b", 1)))
    table.begin(rows(("a", 9)))  # a restart doesn't start anew
    for batch_id, changed in enumerate([("a", 2), ("c", 5), ("a", 3), ("b", 7), ("a", 1)]):
        table.add(batch_id, rows(changed))
        table.add(batch_id, rows(changed))  # tried again after a stop
        assert state(batch_id).get("a") == [1, 2, 2, 3, 3][batch_id]
    assert state() == {"a": 1, "b": 7, "c": 5}
    # One snapshot holds all earlier batches; only the changes since are read beside it.
    assert table.before().inputFiles() and not any("span=0" in f or "span=1" in f for f in table.before().inputFiles())


def test_results_of_a_repeated_batch_count_once(spark, tmp_path):
    results = BatchResults(spark, str(tmp_path / "out"))
    assert results.load("n int").count() == 0
    for batch_id, complete in ((0, True), (1, False), (1, True), (1, True)):
        name, _ = results.stage(spark.createDataFrame([(batch_id,)], "n int"))
        if complete:
            results.commit(batch_id, name)
    assert sorted(r["n"] for r in results.load("n int").collect()) == [0, 1]
