"""Date parsing over a list of accepted layouts.

A layout is a Spark datetime pattern built from `yyyy`, `MM`, `M`, `dd`, `d` and literal
characters. Each layout is also turned into an anchored regular expression, so a text is
accepted only when the whole of it has the layout's shape (no blanks, no time part) and
names a real calendar day. The first layout that accepts a text wins.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DATE_LAYOUTS: tuple[str, ...] = ("yyyy-MM-dd", "M/d/yyyy")

_TOKENS = [("yyyy", "[0-9]{4}"), ("MM", "[0-9]{2}"), ("dd", "[0-9]{2}"), ("M", "[0-9]{1,2}"), ("d", "[0-9]{1,2}")]


def layout_pattern(layout: str) -> str:
    """Anchored regular expression for the text shape of a layout."""
    out, i = [], 0
    while i < len(layout):
        for token, rx in _TOKENS:
            if layout.startswith(token, i):
                out.append(rx)
                i += len(token)
                break
        else:
            if layout[i].isalpha():
                raise ValueError(f"unsupported letter {layout[i]!r} in date layout {layout!r}")
            out.append(re.escape(layout[i]))
            i += 1
    return "^" + "".join(out) + "$"


def parse_date(c: Column, layouts: tuple[str, ...] | list[str] = DEFAULT_DATE_LAYOUTS) -> Column:
    """The date the first matching layout reads from the text, else NULL."""
    parsed = [
        F.when(c.rlike(layout_pattern(layout)), F.try_to_date(c, layout))
        for layout in layouts
    ]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


def week_start(day: Column) -> Column:
    """Monday of the calendar week holding the day."""
    return F.date_trunc("week", day).cast("date")
