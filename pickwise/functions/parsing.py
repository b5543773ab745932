"""Text and time parsing as Spark column expressions.

The feature feed and the serving store carry numbers, dates and instants as
text.  These helpers turn such text into typed values with the strict rules
the scoring logic expects (an integer must be written as one, a date must be
``yyyy-MM-dd`` and real, an instant must carry its zone), and they never fail a
row: text that does not parse becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trim_control: every character up to U+0020 (space),
# which covers tabs, carriage returns and other control characters.
_EDGE_CONTROL = r"^[\x{0000}-\x{0020}]+|[\x{0000}-\x{0020}]+$"

INTEGER_TEXT = r"^[+-]?[0-9]+$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# An ISO-8601 instant: date, 'T', time with optional fraction, then 'Z' or an offset.
ISO_INSTANT_TEXT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?"
                    r"(Z|[+-][0-9]{2}:[0-9]{2})$")


def trim_control(c: Column) -> Column:
    """Remove characters up to U+0020 from both ends of the text."""
    return F.regexp_replace(c, _EDGE_CONTROL, "")


def parse_int(text: Column) -> Column:
    """32-bit integer from already trimmed text; null unless integral and in range."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def finite_or_null(x: Column) -> Column:
    """A double, with NaN and the infinities turned into null."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def iso_date(text: Column) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``; null otherwise."""
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def iso_instant(text: Column) -> Column:
    """Timestamp of an ISO-8601 instant such as ``2026-04-07T14:30:00.512Z``."""
    return F.when(text.rlike(ISO_INSTANT_TEXT),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]XXX")))


def iso_instant_text(ts: Column) -> Column:
    """ISO-8601 UTC text with milliseconds and a trailing Z, e.g. 2026-04-08T02:41:07.512Z.

    Built from the epoch microseconds, so the text is UTC whatever the session
    time zone is.
    """
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(86_400_000_000))
    rem = micros - day * F.lit(86_400_000_000)
    return F.when(ts.isNotNull(), F.format_string(
        "%sT%02d:%02d:%02d.%03dZ",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.floor(rem / F.lit(3_600_000_000)).cast("int"),
        F.floor((rem % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int"),
        F.floor((rem % F.lit(60_000_000)) / F.lit(1_000_000)).cast("int"),
        F.floor((rem % F.lit(1_000_000)) / F.lit(1000)).cast("int")))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
