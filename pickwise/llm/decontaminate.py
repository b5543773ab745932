"""Find and remove passages of evaluation items in training documents.

Every run of ten words of an item is a window.  A window can only occur in a
document where its longest word occurs, so documents are scanned word by word
against a hash table of those words, and each hit is verified by comparing the
whole window.  All of it is Spark SQL; documents aren't shuffled to be scanned.
If there are too many windows for every task to hold, hashes of the documents'
own windows are joined with them, and only hits are compared with the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm.text import fresh_name, text_or_empty, written

#: Item windows that are broadcast, at most (about 200 bytes each); more are joined by their hashes.
BROADCAST_WINDOWS = 250_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normal_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def item_windows(items: DataFrame, size: int = 10) -> DataFrame:
    """Distinct windows of all items: words, the ids of items that hold them, and the anchor word with its place."""
    words = items.select("item_id", normal_words(text_or_empty(items)).alias("item_words")).where("size(item_words) > 0")
    windows = words.select(
        "item_id",
        F.explode(F.expr(f"transform(sequence(1, greatest(size(item_words) - {size - 1}, 1)), i -> slice(item_words, i, {size}))")).alias("window"),
    )
    longest = F.expr("array_max(transform(window, (w, i) -> struct(length(w) as size, -i as place)))")
    return (
        windows.groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
        .withColumn("anchor_place", -longest["place"])
        .withColumn("anchor", F.expr("window[anchor_place]"))
    )


def _row_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], text_or_empty(docs))


def _scan(words: DataFrame, windows: DataFrame) -> DataFrame:
    """Hits of broadcast windows: row_key, spans, and lists of items."""
    return (
        words.select("row_key", "doc_words", F.posexplode("doc_words").alias("place", "word"))
        .join(windows, F.col("word") == F.col("anchor"))
        .where("place >= anchor_place and slice(doc_words, place - anchor_place + 1, size(window)) = window")
        .select("row_key", F.expr("struct(place - anchor_place as start, place - anchor_place + size(window) as end)").alias("span"), "items")
        .groupBy("row_key").agg(F.collect_set("span").alias("spans"), F.collect_set("items").alias("found"))
    )


def _join_hashes(words: DataFrame, windows: DataFrame) -> DataFrame:
    """The same for any number of windows.  A word sends one hash for each length of window, its document's text travels once."""
    sizes = [r[0] for r in windows.select(F.size("window")).distinct().collect()]  # at most one for each length up to a whole window's
    own = [
        f"""transform(if(size(doc_words) < {n}, cast(array() as array<int>), sequence(0, size(doc_words) - {n})),
            i -> struct(i as start, i + {n} as end, xxhash64(slice(doc_words, i + 1, {n})) as hash))"""
        for n in sizes
    ]
    placed = words.select("row_key", F.inline(F.expr(f"concat({', '.join(own)})")))
    near = placed.join(windows.select(F.xxhash64("window").alias("hash"), "window", "items"), "hash")
    found = near.groupBy("row_key").agg(F.collect_set(F.struct("start", "end", "window", "items")).alias("near"))
    real = F.expr("filter(near, h -> slice(doc_words, h.start + 1, h.end - h.start) = h.window)")
    checked = words.join(found, "row_key").select("row_key", real.alias("hits")).where("size(hits) > 0").dropDuplicates(["row_key"])
    return checked.select("row_key", F.expr("transform(hits, h -> struct(h.start as start, h.end as end))").alias("spans"), F.col("hits.items").alias("found"))


def find_leaks(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Documents that hold item windows: row_key, word spans (start, end) without overlaps, and items.

    Null texts and texts without words hold nothing; items without words match
    nothing; an item of fewer than ``size`` words is one window.
    """
    windows = item_windows(items, size)
    words = docs.select(_row_key(docs).alias("row_key"), normal_words(text_or_empty(docs)).alias("doc_words"))
    hits = _scan(words, F.broadcast(windows)) if windows.count() <= BROADCAST_WINDOWS else _join_hashes(words, written(windows, "windows"))
    merged = """aggregate(array_sort(spans), cast(array() as array<struct<start: int, end: int>>), (done, s) ->
        if(size(done) > 0 and s.start <= element_at(done, -1).end,
           concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).start as start, greatest(element_at(done, -1).end, s.end) as end))),
           concat(done, array(s))))"""
    return hits.select("row_key", F.expr(merged).alias("spans"), F.array_sort(F.array_distinct(F.flatten("found"))).alias("items"))


def leak_report(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Every row of ``docs``: doc_id, n_words, the word spans that items cover, and the items."""
    leaks = find_leaks(docs, items, size)
    counted = docs.select("doc_id", _row_key(docs).alias("row_key"), F.size(normal_words(text_or_empty(docs))).cast("long").alias("n_words"))
    empty = F.expr("cast(array() as array<struct<start: int, end: int>>)")
    return counted.join(leaks, "row_key", "left").select(
        "doc_id", "n_words", F.coalesce("spans", empty).alias("spans"), F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items")
    )


def without_leaks(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` without the rows that hold a window of any item; all columns stay."""
    name = fresh_name(docs, "leaked_row")
    leaks = find_leaks(docs, items, size).select(F.col("row_key").alias(name))
    return docs.join(leaks, _row_key(docs) == F.col(name), "left_anti")
