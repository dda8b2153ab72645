"""Finding credentials in text.

Three patterns find credentials by their form: values assigned to a name such as `token`,
cloud access keys, and long hexadecimal strings. A fourth search finds strings of unknown
form: a window slides over every long unbroken string, and the window's Shannon entropy is
compared with a threshold for the string's character class. The entropy is updated from
the counts of the one character that enters and the one that leaves. Joined words reach the
entropy of random letters, but most of their neighbouring letters are usual pairs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanlake.llm.rows import map_rows

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG_HEX = re.compile(r"[0-9a-f]{24}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")

WINDOW = 20
# Bits per character that a window must reach. A window of 20 characters has 4.32 at most;
# random hexadecimal strings have about 3.4, random base64 about 4.1, words about 3.4.
THRESHOLDS = {"digits": 2.9, "hex": 3.1, "letters": 3.5, "mixed": 3.7}
# Share of usual pairs among a window's neighbouring letters, above which it counts as words.
WORDS_FROM = {"letters": 0.5, "mixed": 0.65}
CLASSES = (
    ("digits", re.compile(r"[0-9]+")),
    ("hex", re.compile(r"[0-9a-fA-F]+")),
    ("letters", re.compile(r"[A-Z/_=+-]+|(?:[a-z/_=+-]|(?<![A-Za-z])[A-Z])+")),
)
# Strings that look random and are none: identifiers, timestamps, alphabets.
ALLOWED = (
    r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
    r"(?:19|20)\d\d-?\d\d-?\d\d[T_-]?[\d-]*Z?",
    r"(?i:.*(?:abcdefghij|0123456789|1234567890|qwertyuiop).*)",
)
# Pairs of letters that are usual in words, by their first letter.
USUAL = {
    first + second
    for first, seconds in zip(
        "abcdefghijklmnopqrstuvwxyz",
        "bcdgilmnprstuv aeiloru aehiklortu aeiorsu acdegilmnprstuvx aefiortu aehilnoru aeiort acdefglmnoprstvz aeou "
        "aeilnos adefilostuy abeimopsu acdegiknostuv bcdfgilmnoprstuvw aehiloprstu u acdegiklmnorstuvy aceehiklmopstu "
        "aehiloprstuy abcdegilmnprst aeio aehino acepit elmops aeioz".split(),
        strict=True,
    )
    for second in seconds
}

_C_LOG_C = [0.0, 0.0] + [c * math.log2(c) for c in range(2, 512)]


def entropy_spans(text: str, window: int, threshold: float) -> list[tuple[int, int]]:
    """Merged spans of the windows whose entropy reaches the threshold."""
    if len(text) < window:
        return []
    counts: dict[str, int] = {}
    weighted = 0.0  # sum of c * log2(c) over the window's character counts
    spans: list[tuple[int, int]] = []
    # entropy = log2(window) - weighted / window, so the threshold bounds `weighted`
    most = window * (math.log2(window) - threshold) + 1e-9
    for end, char in enumerate(text, 1):
        c = counts.get(char, 0)
        counts[char] = c + 1
        weighted += _C_LOG_C[c + 1] - _C_LOG_C[c]
        if end > window:
            old = text[end - window - 1]
            c = counts[old]
            counts[old] = c - 1
            weighted += _C_LOG_C[c - 1] - _C_LOG_C[c]
        if end >= window and weighted <= most:
            start = end - window
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((start, end))
    return spans


def unlike_words(text: str, window: int, spans: list[tuple[int, int]], most: float) -> list[tuple[int, int]]:
    """Merged parts of the spans where at most this share of a window's neighbouring letters are usual pairs.

    A capital behind a small letter starts a new word, so these two are no pair.
    """
    pairs, usual = [0], [0]
    for a, b in zip(text, text[1:], strict=False):
        pair = a.isalpha() and b.isalpha() and not (a.islower() and b.isupper())
        pairs.append(pairs[-1] + pair)
        usual.append(usual[-1] + (pair and (a + b).lower() in USUAL))
    found: list[tuple[int, int]] = []
    for first, last in spans:
        for start in range(first, last - window + 1):
            end = start + window
            if usual[end - 1] - usual[start] <= most * (pairs[end - 1] - pairs[start]):
                if found and start <= found[-1][1]:
                    found[-1] = (found[-1][0], end)
                else:
                    found.append((start, end))
    return found


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Credentials found by their form, as (kind, start, end), by start and then kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if LONG_HEX.search(text):
        found += [("hex", *m.span()) for m in HEX.finditer(text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(
    text: str | None, allowed: re.Pattern[str], window: int = WINDOW
) -> list[tuple[str, int, int]]:
    """All credentials of a text as (kind, start, end) in code points, end exclusive."""
    if not text:
        return []
    found = pattern_spans(text)
    base = list(found)
    for match in CANDIDATE.finditer(text):
        value, at = match[0], match.start()
        if allowed.fullmatch(value):
            continue
        kind = next((name for name, pattern in CLASSES if pattern.fullmatch(value)), "mixed")
        spans = entropy_spans(value, window, THRESHOLDS[kind])
        if spans and kind in WORDS_FROM:
            spans = unlike_words(value, window, spans, WORDS_FROM[kind])
        for start, end in spans:
            if not any(s < at + end and at + start < e for _, s, e in base):
                found.append(("entropy", at + start, at + end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(
    docs: DataFrame, key: str = "doc_id", text: str = "text", allowed: Sequence[str] = ALLOWED
) -> DataFrame:
    """(key, secrets): per row the credentials of its whole text, in order of their start.

    `secrets` is an array of (kind, start, end); positions count code points and the end is
    exclusive. An entropy span never overlaps a span found by a pattern. `allowed` lists
    regular expressions; a string that one of them matches as a whole is no entropy finding.
    NULL and empty texts have no secrets. Repeated rows give repeated results.
    """
    allow = re.compile("|".join(f"(?:{p})" for p in allowed) or r"(?!)")
    key_type = docs.select(key).schema[0].dataType.simpleString()
    return map_rows(
        docs.select(key, text),
        lambda k, t: (k, [dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t, allow)]),
        f"`{key}` {key_type}, secrets array<struct<kind:string,start:bigint,end:bigint>>",
    )
