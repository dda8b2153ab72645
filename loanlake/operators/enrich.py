"""Enrichment of typed loan lines: industry title, cleaned postal code, dropped columns.

The lookup is joined with a broadcast hash join when its row count is under a bound that
is checked before broadcasting; a larger lookup falls back to a shuffled join, where
adaptive execution splits a hot industry code. Either way the fact side is never shuffled
for the broadcast case, so the enrichment is one scan-join-project stage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions.dates import parse_date
from loanlake.functions.text import zip_clean
from loanlake.schemas import DROPPED_COLUMNS, ENRICHED_COLUMNS

# Largest lookup, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark `df` for broadcast only when it holds at most `max_rows` rows."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def lookup_left_join(
    facts: DataFrame,
    lookup: DataFrame,
    left_key: str = "NAICSCode",
    right_key: str = "NAICS_code",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left outer equi-join on differently named keys.

    A NULL or unmatched key keeps its row with NULL lookup columns; a key listed k times
    gives k rows. Lookup keys are never deduplicated.
    """
    side = bounded_broadcast(lookup, broadcast_max_rows) if broadcast_max_rows else lookup
    return facts.join(side, facts[left_key] == side[right_key], "left")


def normalize_zip(df: DataFrame, columns: Iterable[str] = ("BorrowerZip",)) -> DataFrame:
    """Replace each postal-code column by its text before the first hyphen, in place."""
    return df.withColumns({c: zip_clean(F.col(c)) for c in columns})


def drop_columns(df: DataFrame, names: Iterable[str] = DROPPED_COLUMNS) -> DataFrame:
    return df.drop(*names)


def parse_date_columns(df: DataFrame, layouts: Iterable[str], columns: Iterable[str]) -> DataFrame:
    """Replace date texts by dates, first matching layout wins (optional enrichment step)."""
    layouts = tuple(layouts)
    return df.withColumns({c: parse_date(F.col(c), layouts) for c in columns})


def enrich(
    typed_lines: DataFrame,
    typed_lookup: DataFrame,
    keep: Iterable[str] = (),
    zip_columns: Iterable[str] = ("BorrowerZip",),
    date_layouts: Iterable[str] | None = None,
    date_columns: Iterable[str] = ("DateApproved", "ForgivenessDate"),
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """The enriched table: 45 kept loan columns in file order, then NAICS_Title.

    `keep` names extra columns of the lines (such as file_id or batch_id) to carry after
    the enriched ones. Dates stay text unless `date_layouts` is given.
    """
    joined = lookup_left_join(typed_lines, typed_lookup, broadcast_max_rows=broadcast_max_rows)
    out = normalize_zip(joined, zip_columns)
    if date_layouts is not None:
        out = parse_date_columns(out, date_layouts, date_columns)
    return out.select(*ENRICHED_COLUMNS, *keep)
