"""The feature feed as a CSV drop: positional, unquoted, comma-separated lines.

Lines arrive as a table of ``(line_id, file_name, line)``.  A line is data unless it is blank after trimming or starts with the
header's first name ``customer_id`` (exact case, so a repeated header is
dropped wherever it occurs).  Fields are split on every comma with no
quoting; field i is header column i.  Typing never rejects a line: text
that does not parse becomes null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.functions.features import AFFORDABILITY_SCALE, FEATURE_FIELDS
from pickwise.functions.sqltext import text

N_FIELDS = len(FEATURE_FIELDS)
HEADER_PREFIX = "customer_id"
# Characters trimmed from both ends of a field: everything up to U+0020.
EDGE = r"^[\\x{0000}-\\x{0020}]+|[\\x{0000}-\\x{0020}]+$"


def scan_lines(lines: DataFrame) -> DataFrame:
    """Data lines as ``line_id, file_name, n_fields, fields`` (exactly 69 entries)."""
    data = lines.where(
        (F.regexp_replace("line", EDGE.replace("\\\\", "\\"), "") != "")
        & ~F.col("line").startswith(HEADER_PREFIX))
    parts = F.split("line", ",", -1)
    padded = F.expr(f"transform(sequence(1, {N_FIELDS}), i -> try_element_at(_parts, i))")
    return (data.withColumn("_parts", parts)
            .select("line_id", "file_name", F.size("_parts").cast("int").alias("n_fields"),
                    padded.alias("fields")))


TRIMMED = (f"transform(fields, f -> CASE WHEN regexp_replace(f, '{EDGE}', '') != '' "
           f"THEN regexp_replace(f, '{EDGE}', '') END)")


def with_trimmed(scanned: DataFrame) -> DataFrame:
    """Add ``_t``: every field trimmed once, with empty text as null."""
    return scanned.withColumn("_t", F.expr(TRIMMED))


def _trimmed(i: int) -> str:
    return f"_t[{i}]"


def typed_sql(i: int, kind: str) -> str:
    """SQL typing of field ``i`` (0-based) of kind s/d/i/b."""
    t = _trimmed(i)
    if kind == "i":
        return f"CASE WHEN {t} RLIKE '^[+-]?[0-9]+$' THEN try_cast({t} AS INT) END"
    if kind == "d":
        v = f"try_cast({t} AS DOUBLE)"
        return f"CASE WHEN isnan({v}) OR abs({v}) = double('inf') THEN NULL ELSE {v} END"
    if kind == "b":
        return f"CASE WHEN {t} IS NOT NULL THEN lower({t}) IN ('true', '1') END"
    return t


def type_lines(scanned: DataFrame) -> DataFrame:
    """One typed feature row per data line (``customer_id`` plus 68 features).

    ``fis_affordability_v1`` is divided by 1000; ``line_id`` and
    ``file_name`` are kept.
    """
    cols = []
    for i, (name, kind) in enumerate(FEATURE_FIELDS):
        expr = typed_sql(i, kind)
        if name == "fis_affordability_v1":
            expr = f"({expr}) / {AFFORDABILITY_SCALE!r}D"
        cols.append(f"{expr} AS {name}")
    return with_trimmed(scanned).selectExpr("line_id", "file_name", *cols)


def parse_errors(scanned: DataFrame) -> DataFrame:
    """Fields with text that failed to type, and lines with the wrong field count."""
    items = []
    for i, (name, kind) in enumerate(FEATURE_FIELDS):
        if kind not in ("i", "d"):
            continue
        items.append(f"CASE WHEN {_trimmed(i)} IS NOT NULL AND ({typed_sql(i, kind)}) IS NULL "
                     f"THEN named_struct('column_name', {text(name)}, 'raw_value', fields[{i}]) END")
    items.append(f"CASE WHEN n_fields != {N_FIELDS} THEN named_struct('column_name', "
                 f"'_field_count', 'raw_value', CAST(n_fields AS STRING)) END")
    errs = "array_compact(array(" + ", ".join(items) + "))"
    return with_trimmed(scanned).select("line_id", "file_name", F.inline(F.expr(errs)))


def with_customer_id(scanned: DataFrame) -> DataFrame:
    """Scanned lines plus their typed ``customer_id`` (trimmed, empty as null)."""
    t = f"regexp_replace(fields[0], '{EDGE}', '')"
    return scanned.withColumn("customer_id", F.expr(f"CASE WHEN {t} != '' THEN {t} END"))


def duplicate_customers(scanned: DataFrame) -> DataFrame:
    """Customer ids on two or more data lines, with their line ids and the kept one."""
    return (with_customer_id(scanned).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sort_array(F.collect_list("line_id")).alias("line_ids"),
                 F.max("line_id").alias("kept_line_id"))
            .where(F.col("lines") >= 2))


def users_from_lines(scanned: DataFrame) -> DataFrame:
    """Scoring users from scanned lines: null ids set aside, the last line per id kept.

    The choice is made on the raw fields (one exchange by customer id, cut
    map-side by a partial group limit); only the kept lines are typed.
    """
    w = Window.partitionBy("customer_id").orderBy(F.col("line_id").desc())
    kept = (with_customer_id(scanned).where(F.col("customer_id").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("line_id", "file_name", "n_fields", "fields"))
    return type_lines(kept).drop("file_name").withColumnRenamed("customer_id", "user_id")


def lines_without_customer(scanned: DataFrame) -> DataFrame:
    """Data lines whose customer id is missing: set aside, never scored."""
    return with_customer_id(scanned).where(F.col("customer_id").isNull()) \
        .select("line_id", "file_name", "fields")
