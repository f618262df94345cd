"""Column parsers for text-typed feed values.

Every parser is a pure Column expression (JVM-side, codegen friendly) that
turns junk into null instead of failing, so they are safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"
_INTEGRAL = r"^[+-]?[0-9]+(\.0*)?$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_TS_SECONDS = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_TS_MINUTES = r"^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2})$"
_DAY = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_YYYYMMDD = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove surrounding spaces, tabs and line breaks (``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c).cast("string"), _EDGE_SPACE, "")


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i).cast("int")


def text_timestamp(c) -> Column:
    """Zone-less timestamp from ``yyyy-MM-dd HH:mm:ss`` or ``yyyy/MM/dd HH:mm`` text.

    Each value is parsed on its own; impossible days or times (such as
    ``0000-00-00 00:00:00``) and any other text give null. The shape is
    checked once with a pattern and the fields are cut with one split, which
    keeps the generated code small for wide feeds.
    """
    s = strip(c)
    parts = (
        F.when(s.rlike(_TS_SECONDS), F.split(s, "[-: ]"))
        .when(s.rlike(_TS_MINUTES), F.split(s, "[/: ]"))
    )
    return F.try_make_timestamp_ntz(
        _field(parts, 0), _field(parts, 1), _field(parts, 2), _field(parts, 3), _field(parts, 4),
        F.coalesce(_field(parts, 5), F.lit(0)),
    )


def _calendar_date(s: Column, pattern: str, starts: tuple[int, int, int]) -> Column:
    y, m, d = (F.substring(s, i, n).cast("int") for i, n in zip(starts, (4, 2, 2)))
    ts = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    return F.when(s.rlike(pattern), ts.cast("date")).otherwise(F.lit(None).cast("date"))


def int_date(c) -> Column:
    """Date from a ``yyyyMMdd`` integer (or its text): exactly 8 digits forming a real day."""
    s = strip(c)
    return _calendar_date(s, _YYYYMMDD, (1, 5, 7))


def text_date(c) -> Column:
    """Date from ``yyyy-MM-dd`` text; anything else is null."""
    return _calendar_date(strip(c), _DAY, (1, 6, 9))


def integer(c, to: str = "bigint") -> Column:
    """Whole number from text: white space ignored, leading zeros and ``9.0`` allowed.

    Non-zero fractions, letters and empty text give null; no range check.
    """
    s = strip(c)
    whole = F.substring_index(s, ".", 1)
    return F.when(s.rlike(_INTEGRAL), whole.try_cast(to)).otherwise(F.lit(None).cast(to))


def number(c, to: str = "double") -> Column:
    """Decimal number from text; ``N/A``, empty, comma decimals, NaN and infinities give null.

    An exponent is only read into a double, not into a decimal type.
    """
    s = strip(c)
    parsed = s.try_cast(to)
    if to == "double":
        parsed = F.when(F.isnan(parsed) | (F.abs(parsed) == float("inf")), F.lit(None)).otherwise(parsed)
    return F.when(s.rlike(_DECIMAL if to == "double" else _PLAIN_DECIMAL), parsed).otherwise(F.lit(None).cast(to))


def flag_label(c) -> Column:
    """0/1 label from a fraud flag: ``1``, ``true``, ``True``, ``TRUE`` or a number equal to 1."""
    s = F.regexp_replace(_col(c).cast("string"), r"^[ \t]+|[ \t]+$", "")
    numeric_one = F.when(s.rlike(_DECIMAL), s.try_cast("double") == F.lit(1.0)).otherwise(F.lit(False))
    hit = s.isin("1", "true", "True", "TRUE") | numeric_one
    return F.when(hit, F.lit(1)).otherwise(F.lit(0)).cast("int")


def outcome_label(c) -> Column:
    """0/1 label from investigation outcome text: 1 when it contains FRAUD in any case."""
    return F.when(F.upper(_col(c)).contains("FRAUD"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def nan_to_null(c) -> Column:
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)
