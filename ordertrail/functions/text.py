"""Text-field expressions.

Lines and message values are comma-separated with no quoting, escaping or
trimming.  Splitting follows the convention of the producing jobs: every
comma separates, and empty fields at the end of a line are dropped, so
``"a,,b,,"`` has three fields and ``",,,"`` has none.  All helpers return
Spark ``Column`` expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money is parsed exactly with ten fractional digits; sums widen to 38 digits.
DECIMAL_IN = DecimalType(28, 10)
DECIMAL_SUM = DecimalType(38, 10)

# A decimal number: optional sign, digits with an optional fraction, and
# optional surrounding spaces.  Exponents, NaN and thousands separators are
# not numbers here.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields(line: Column | str) -> Column:
    """The fields of a line: split at every comma, trailing empty fields dropped."""
    stripped = F.rtrim(_col(line), F.lit(","))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",", -1))


def field_count(parts: Column | str) -> Column:
    """Number of fields of a ``fields`` array (0 for a NULL line)."""
    c = _col(parts)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c)).cast("int")


def field(parts: Column | str, position: int) -> Column:
    """Field ``position`` (1-based) of a ``fields`` array; NULL when absent."""
    return F.get(_col(parts), position - 1)


def is_decimal(text: Column | str) -> Column:
    """True when the text is a decimal number of at most 18 whole digits (NULL text is not).

    Longer ones do not fit the sums; they count as unusable and are reported.
    """
    c = _col(text)
    return F.coalesce(c.rlike(DECIMAL_PATTERN) & F.trim(c).try_cast(DECIMAL_IN).isNotNull(), F.lit(False))


def parse_decimal(text: Column | str) -> Column:
    """Exact decimal value of the text, or NULL when it is not a decimal number."""
    c = _col(text)
    return F.when(is_decimal(c), F.trim(c).try_cast(DECIMAL_IN))


def parse_integer(text: Column | str) -> Column:
    """Integer value of the text (surrounding spaces ignored), or NULL."""
    c = _col(text)
    return F.when(F.coalesce(c.rlike(INTEGER_PATTERN), F.lit(False)), F.trim(c).try_cast("bigint"))


def yyyy_mm_dd(text: Column | str) -> Column:
    """The date in the first ten characters of the text, or NULL if they are not a valid date."""
    head = F.substring(_col(text), 1, 10)
    return F.when(head.rlike(DATE_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def valid_date(text: Column | str) -> Column:
    """True when the whole text is a valid ``YYYY-MM-DD`` date."""
    c = _col(text)
    return F.coalesce(c.rlike(DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
                      F.lit(False))


def valid_timestamp(text: Column | str) -> Column:
    """The instant of a ``YYYY-MM-DD HH:MM:SS`` text read as UTC, or NULL when invalid."""
    c = _col(text)
    return F.when(c.rlike(TIMESTAMP_PATTERN),
                  F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))


def plain_decimal(value: Column | str) -> Column:
    """Render a decimal as plain text without trailing fractional zeros (``15.2500`` -> ``15.25``)."""
    text = _col(value).cast("string")
    trimmed = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", "")
