"""Conversion of delivered field text into typed values, as JVM-side column expressions.

One set of rules serves every source: CSV files (scanned as text first) and tables that
keep each field's raw text. Spark's own CSV number parser accepts Java forms the loan
files must not (`1d`, hex floats, non-ASCII digits), so the rules are stated here once:

* INT: an optional sign and ASCII digits within 32-bit range; no blanks, no decimal point.
* DOUBLE / FLOAT: a decimal or exponent number, surrounding blanks allowed; the reader's
  special texts `NaN`, `Inf` and `-Inf` are accepted. Thousands separators or inner
  hyphens give NULL.
* DATE: `yyyy-MM-dd` text naming a real calendar day.
* STRING: the text itself; empty text is NULL.

A field whose text breaks its rule becomes NULL and its row survives, as in a permissive
CSV read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Characters a text may hold to be read as a number. Spark's cast then checks the
# arrangement; the character test only rules out the Java forms the cast would also take
# (suffixes, hex, `Infinity`). Together they equal the patterns above, but a character
# map is much cheaper than a regular expression on every field.
_DIGITS = "0123456789"
_INT_CHARS = _DIGITS + "+-"
_NUMBER_CHARS = _DIGITS + "+-.eE \t\n\r\f\x0b"


def _only(c: Column, chars: str) -> Column:
    return F.translate(c, chars, "") == F.lit("")


def text_value(c: Column) -> Column:
    """STRING rule: empty text is NULL."""
    return F.when(c != F.lit(""), c)


def int_value(c: Column) -> Column:
    return F.when(_only(c, _INT_CHARS), c.try_cast(T.IntegerType()))


def _floating(c: Column, dtype: T.DataType) -> Column:
    return (
        F.when(_only(c, _NUMBER_CHARS), c.try_cast(dtype))
        .when(c == F.lit("NaN"), F.lit(float("nan")).cast(dtype))
        .when(c == F.lit("Inf"), F.lit(float("inf")).cast(dtype))
        .when(c == F.lit("-Inf"), F.lit(float("-inf")).cast(dtype))
    )


def double_value(c: Column) -> Column:
    return _floating(c, T.DoubleType())


def float_value(c: Column) -> Column:
    return _floating(c, T.FloatType())


def iso_date_value(c: Column) -> Column:
    shaped = (
        (F.length(c) == 10)
        & (F.translate(c, _DIGITS, "") == F.lit("--"))
        & (F.substring(c, 5, 1) == F.lit("-"))
        & (F.substring(c, 8, 1) == F.lit("-"))
    )
    return F.when(shaped, F.try_to_date(c, "yyyy-MM-dd"))


def typed_value(c: Column, dtype: T.DataType) -> Column:
    """Apply the rule for `dtype` to a text column."""
    if isinstance(dtype, T.StringType):
        return text_value(c)
    if isinstance(dtype, T.IntegerType):
        return int_value(c)
    if isinstance(dtype, T.DoubleType):
        return double_value(c)
    if isinstance(dtype, T.FloatType):
        return float_value(c)
    if isinstance(dtype, T.DateType):
        return iso_date_value(c)
    raise TypeError(f"no text rule for {dtype.simpleString()}")


def apply_types(df: DataFrame, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    """Type the named text columns in place; other columns pass through unchanged."""
    return df.withColumns({n: typed_value(F.col(n), t).cast(t) for n, t in fields})


def bad_field(c: Column, dtype: T.DataType) -> Column:
    """True when the text is present but its typed value is NULL (it would be lost)."""
    if isinstance(dtype, T.StringType):
        return F.lit(False)
    return c.isNotNull() & (c != F.lit("")) & typed_value(c, dtype).isNull()
