"""Text keys and sums shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zip_clean(c: Column) -> Column:
    """Postal code text before the first hyphen.

    No trimming, padding or validation; a leading hyphen gives the empty string and NULL
    stays NULL.
    """
    return F.substring_index(c, "-", 1)


def blank_folded(c: Column) -> Column:
    """Upper case, ends trimmed and inner runs of blanks made one space."""
    return F.upper(F.trim(F.regexp_replace(c, " +", " ")))


def name_key(name: Column) -> Column:
    return blank_folded(name)


def address_key(address: Column) -> Column:
    return blank_folded(address)


def zip5(zip_text: Column) -> Column:
    """First five characters of the cleaned postal code."""
    return F.substring(zip_clean(zip_text), 1, 5)


def clean_text(c: Column, upper: bool = True) -> Column:
    """Runs of blanks, tabs and line breaks made one blank, ends trimmed, by default in upper case; empty text is NULL."""
    cleaned = F.trim(F.regexp_replace(c, "[ \\t\\r\\n]+", " "))
    return F.nullif(F.upper(cleaned) if upper else cleaned, F.lit(""))


def postal_code(zip_text: Column) -> Column:
    """A five-digit postal code, or NULL: its first five digits, or three or four with the lost leading zeros."""
    text = clean_text(zip_text)
    code = F.when(text.rlike("^[0-9]{5}"), F.substring(text, 1, 5)).when(text.rlike("^[0-9]{3,4}$"), F.lpad(text, 5, "0"))
    return F.nullif(code, F.lit("00000"))


# Amounts from here on are added as doubles: whole cents of many of them would overflow.
LARGEST_EXACT_AMOUNT = 1e12


def money_parts(c: Column, name: str) -> list[Column]:
    """A sum of dollar amounts in two columns that can be added up further with `parts_total`.

    `<name>_cents` holds amounts as whole cents, `<name>_rest` those too large for that, infinity and NaN.
    """
    amount = c.cast("double")
    ordinary = F.abs(amount) < LARGEST_EXACT_AMOUNT  # false for NaN, which sorts above all numbers
    exact = F.sum(F.when(ordinary, F.round(amount * 100).cast("bigint")))
    return [exact.alias(f"{name}_cents"), F.sum(F.when(~ordinary, amount)).alias(f"{name}_rest")]


def parts_total(cents: Column, rest: Column) -> Column:
    """Dollars of an added up pair of `money_parts`; NULL when neither has a value."""
    exact = cents.cast("double") / 100.0
    return F.coalesce(exact + rest, exact, rest)


def money_sum(c: Column) -> Column:
    """Sum of dollar amounts, exact to the cent and independent of row order.

    Amounts are rounded to whole cents and added as 64-bit integers, then returned as dollars.
    Larger amounts, infinity and NaN are added as doubles, so they show in the sum. Sums skip
    NULL values and are NULL when none remains.
    """
    return parts_total(*money_parts(c, "money")).alias("money_sum")


def count_sum(c: Column) -> Column:
    """Sum of whole numbers as BIGINT; NULL when no value remains."""
    return F.sum(c.cast("bigint"))
