"""Small helpers for writing Spark SQL expression text.

The scoring expressions are compiled from the rule tables into Spark SQL
text and handed to ``F.expr`` once per column.  Building the same
expressions through the Column API costs one JVM round trip per operator,
tens of thousands per plan, which would dominate short jobs.
"""

from __future__ import annotations


def dbl(x: float) -> str:
    """A double literal (plain SQL decimals such as 0.15 would be DECIMAL)."""
    return f"{float(x)!r}D"


def text(s: str) -> str:
    """A string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def z(col: str) -> str:
    """The value, with null read as 0."""
    return f"coalesce({col}, 0)"


def flag(cond: str) -> str:
    """A condition with a null operand counts as not met."""
    return f"coalesce({cond}, false)"


def clamp(x: str, lo: float, hi: float) -> str:
    return f"greatest({dbl(lo)}, least({dbl(hi)}, {x}))"


def date_lit(as_of) -> str:
    """The batch date: a literal 'yyyy-MM-dd' string, or SQL text for a per-row date."""
    s = str(as_of)
    if len(s) == 10 and s[4] == "-" and s[7] == "-":
        return f"DATE'{s}'"
    return s


def ts_lit(instant: str) -> str:
    """A timestamp literal from ISO text such as 2026-04-08T00:00:00Z, or SQL text."""
    if instant and instant[:4].isdigit() and "T" in instant:
        return f"CAST({text(instant)} AS TIMESTAMP)"
    return instant
