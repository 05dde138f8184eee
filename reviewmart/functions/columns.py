"""Scalar column helpers.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation. Day and hour boundaries are
computed from epoch arithmetic, which makes them UTC whatever the session
time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000

# White space for word splitting: the characters Python's str.split() treats
# as white space -- tab, line feed, U+000B, U+000C, carriage return,
# U+001C to U+001F, space, U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000. U+200B (zero-width space) is not one.
WHITESPACE_CLASS = (
    "\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
WHITESPACE_RUN = f"[{WHITESPACE_CLASS}]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis_to_timestamp(c: str | Column) -> Column:
    """Epoch milliseconds to an instant, keeping the milliseconds."""
    return F.timestamp_millis(_col(c))


def epoch_millis_to_day(c: str | Column) -> Column:
    """UTC calendar day of an epoch-millisecond value (null stays null)."""
    ms = _col(c)
    days = ((ms - F.pmod(ms, F.lit(MILLIS_PER_DAY))) / F.lit(MILLIS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def timestamp_to_day(c: str | Column) -> Column:
    """UTC calendar day of an instant."""
    seconds = F.unix_seconds(_col(c))
    days = ((seconds - F.pmod(seconds, F.lit(86_400))) / F.lit(86_400)).cast("int")
    return F.date_from_unix_date(days)


def hour_start(c: str | Column, data_type=None) -> Column:
    """A time truncated to its whole UTC hour, keeping its type (zone-less
    ``TIMESTAMP_NTZ`` wall-clock UTC, or a zoned ``TIMESTAMP``)."""
    from pyspark.sql import types as T

    col = _col(c)
    if isinstance(data_type, T.TimestampType):
        seconds = F.unix_seconds(col)
        return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3_600)))
    ms = instant_millis(col, data_type)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", ms - F.pmod(ms, F.lit(3_600_000)), epoch)


def instant_millis(c: str | Column, data_type=None) -> Column:
    """Epoch milliseconds of a time column.

    Landed arrival times are wall-clock UTC without a zone
    (``TIMESTAMP_NTZ``); they are measured from the zone-less epoch, so the
    result does not depend on the session time zone. A zoned ``TIMESTAMP``
    is converted directly.
    """
    from pyspark.sql import types as T

    col = _col(c)
    if isinstance(data_type, T.TimestampType):
        return F.unix_millis(col)
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)


def is_rated(c: str | Column) -> Column:
    """True when a rating is present and a number (neither null nor NaN)."""
    r = _col(c)
    return r.isNotNull() & ~F.isnan(r)


def rating_sentiment(c: str | Column) -> Column:
    """Star-based sentiment label.

    ``Positive`` from 4 stars up, ``Negative`` at 2 or below, otherwise
    ``Neutral`` -- which covers missing ratings, in-between ratings and NaN
    (Spark orders NaN above every number, so it is tested first).
    """
    r = _col(c)
    return (
        F.when(F.isnan(r), F.lit("Neutral"))
        .when(r >= 4, F.lit("Positive"))
        .when(r <= 2, F.lit("Negative"))
        .otherwise(F.lit("Neutral"))
    )


def split_words(c: str | Column) -> Column:
    """Array of the white-space separated words of a text, none empty.

    Case, punctuation and every character outside the white-space set are
    kept. A null text gives null; an empty or all-white text an empty array.
    """
    return F.array_remove(F.split(_col(c), WHITESPACE_RUN), "")
