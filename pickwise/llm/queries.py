"""The corpus operators applied to the tables of a folder, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm import boosted_trees, decision_list, decontaminate, maxent, packing, token_shards, toxicity
from pickwise.llm.encoding import ids_checksum
from pickwise.llm.languages import learn_languages, with_language
from pickwise.llm.near_duplicates import duplicate_classes as near_duplicate_classes
from pickwise.llm.repeated_passages import remove_repeats
from pickwise.llm.text import written
from pickwise.llm.vector_codes import compress_vectors
from pickwise.operators.spread import join_spread
from pickwise.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _for_training(labels: DataFrame) -> DataFrame:
    """Labels of four fifths of all ids; the others are held out to measure a model."""
    return labels.where(~_held_out(5, 0))


def _held_out(parts: int, part: int):
    return F.expr(f"crc32(coalesce(cast(doc_id as string), '')) % {parts} = {part}").alias("held_out")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the learned rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    judged, counts, verdict = decision_list.judge_quality(docs, _table(spark, folder, "labels"), keep_text=False)
    failed = decision_list.base_failed(counts)
    shown = [F.col(f"{counts}.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *shown, failed.alias("base_failed"), (~failed & verdict).alias("kept"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with boosted trees trained on the labels that aren't held out."""
    docs = _table(spark, folder, "documents")
    forest = boosted_trees.train_quality(docs, _for_training(_table(spark, folder, "labels")))
    scored = boosted_trees.score_quality(docs, forest)
    return scored.select("doc_id", _held_out(5, 0), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as indexed shards, and describe each document as its id finds it there."""
    docs = _table(spark, folder, "documents")
    manifest = token_shards.write_shards(docs, new_work_dir(spark, "tokens"))
    read = token_shards.find_documents(manifest, docs.select("doc_id"))
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), ids_checksum(F.col("ids")).alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; one row per piece."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"))
    return pieces.withColumn("ids_crc32", ids_checksum(F.col("ids"))).drop("ids")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of benchmark items, and of which items."""
    report = decontaminate.leak_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    return report.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the class of near-duplicates it belongs to, named by its smallest doc_id."""
    return near_duplicate_classes(_table(spark, folder, "documents")).select("doc_id", "class_id", "class_docs")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without any 200-byte passage that occurs more than once."""
    cut, name = remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", f"{name}.n_bytes", f"{name}.n_removed", f"{name}.n_spans", F.sha2(F.col(f"{name}.kept"), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a grammar learned from the labels that aren't held out."""
    docs = _table(spark, folder, "documents")
    grammar = toxicity.train_grammar(docs, _for_training(_table(spark, folder, "labels")))
    scored = toxicity.score_toxicity(docs, grammar)
    return scored.select("doc_id", _held_out(5, 0), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model trained on six sevenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _held_out(7, 2)
    scored = maxent.score_documents(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _held_out(4, 2)
    judged, name = with_language(docs.select("doc_id", "text"), learn_languages(docs.where(~held_out)))
    return judged.select("doc_id", held_out, F.col(f"{name}.lang").alias("lang_pred"), F.col(f"{name}.score").alias("score"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of eight codebook entries, with its error and that of all vectors with its label."""
    coded, name, codebooks = compress_vectors(_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    # A struct holds null labels together, as a plain key would not.
    rows = written(coded.select("vec_id", F.struct("label").alias("labelled"), f"{name}.code", f"{name}.error"), "codes")
    total = F.least(F.sum(F.col("error").cast("decimal(20,0)")), F.lit(2**63 - 1)).cast("long")
    joined = join_spread(rows, rows.groupBy("labelled").agg(total.alias("label_error")), "labelled", "vec_id")
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebooks.digest()).alias("codebooks_sha256"))
