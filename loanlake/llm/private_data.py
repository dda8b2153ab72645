"""Finding personal data, and the words that give it away.

Patterns find e-mail addresses, network addresses, card numbers and phone numbers. Removing
them may not be enough: a name or an office that shares texts with one address again and
again reveals it. How much a word reveals of a value is measured over the corpus, as the pointwise
mutual information of the two relative to the information of the value itself:

    log(p(word, value) / (p(word) p(value))) / -log p(value)

It is 1 for a word that occurs only with the value, and 0 or less for an unrelated word.
Words at or above a threshold are marked too, wherever they stand in a text that holds the
value, and `redact` puts a general term in their place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.session import fresh_dir

KINDS = ("email", "ip", "card", "phone", "term")
DISCLOSURE = 0.8
MIN_CONTEXTS = 2  # different texts in which word and value meet; the value's surroundings differ too
CONTEXT = 60  # characters on either side of a value that count as its surroundings

# A match starts where the one before ended or where a run of its characters begins, and
# possessive repeats don't look back, so long runs cost linear time.
LOCAL, DIGITS = r"[A-Za-z0-9._%+-]", r"[0-9]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": rf"(?:\G|(?<!{DIGITS})){DIGITS}++\.{DIGITS}++\.{DIGITS}++\.{DIGITS}++",
    "card": rf"{DIGITS}(?:[\x20-]?{DIGITS})++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold to be searched.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
WORD = r"[\p{L}\p{N}]{3,}+"
BETWEEN_WORDS = r"[^\p{L}\p{N}]+"

_SPANS = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """The matches of a pattern as (start, end, value), in code points with the end exclusive.

    All of them, or those whose value is wanted.
    """
    parts = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")),
    )
    none = F.array().cast(_SPANS)

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + part["gap"]
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        more = F.concat(seen["spans"], F.array(span))
        if wanted:
            more = F.when(wanted(part["value"]), more).otherwise(seen["spans"])
        return F.struct(end.alias("at"), more.alias("spans"))

    return F.aggregate(
        F.filter(parts, lambda p: p["value"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        add,
        lambda seen: seen["spans"],
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check of card numbers."""
    digits = F.filter(F.split(F.reverse(_digits(value)), ""), lambda d: d != "")
    doubled = F.transform(
        F.transform(digits, lambda d: d.cast("int")),
        # A doubled digit counts as the sum of its own digits.
        lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


_FOUND = "array<struct<start:int,kind:int,end:int,value:string>>"


def _values(text: Column, kind: str) -> Column:
    """The values of one kind as (start, kind number, end, value)."""
    number = F.lit(KINDS.index(kind)).alias("kind")
    spans = F.filter(matches(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
    spans = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), number, s["end"].alias("end"), s["value"].alias("value")))
    return F.when(text.rlike(HINTS[kind]), spans).otherwise(F.array().cast(_FOUND))


def _revealing_words(docs: DataFrame, found: DataFrame, different: DataFrame) -> DataFrame:
    """(digest, terms): per text the hashes of the words that reveal one of its values."""
    spans = found.where(F.size("spans") > 0).select("digest", F.explode(F.arrays_zip("spans", "around")).alias("at"))
    held = spans.groupBy("digest", F.xxhash64("at.spans.value").alias("value")).agg(
        F.min("at.around").alias("least"), F.max("at.around").alias("most")
    )
    # A value that always stands in the same surroundings is one statement, however often copied.
    values = held.groupBy("value").agg(F.count("*").alias("n_value"), F.min("least").alias("least"), F.max("most").alias("most"))
    values = values.where((F.col("n_value") >= MIN_CONTEXTS) & (F.col("least") < F.col("most"))).select("value", "n_value")
    held = held.join(values, "value").checkpoint()

    def words_of(texts: DataFrame, *columns: str) -> DataFrame:
        words = texts.select(*columns, F.explode(F.array_distinct(F.split(F.lower("text"), BETWEEN_WORDS))).alias("term"))
        words = words.where((F.length("term") >= 3) & ~F.col("term").rlike("^[0-9]+$"))
        return words.select(*columns, F.xxhash64("term").alias("term"))

    terms = words_of(docs).groupBy("term").agg(F.count("*").alias("n_term")).where(F.col("n_term") >= MIN_CONTEXTS)
    # Copies of a text count once, as they are one statement about the value.
    words = words_of(different.join(held.select("digest").distinct(), "digest", "left_semi"), "digest").join(terms, "term")

    total = docs.count()
    about = F.log(F.lit(total) / F.col("n_value"))

    def reveals(n_both: Column) -> Column:
        # The word's count covers copies of texts too, so it can only lower the estimate.
        told = about + F.log(n_both / F.greatest(F.col("n_term"), n_both))
        return (about > 0) & (told / about >= DISCLOSURE)

    # Word and value meet in n_value texts at most, which rules out most words before they are paired.
    pairs = words.join(held, "digest").where(reveals(F.col("n_value"))).groupBy("term", "value", "n_term", "n_value").agg(
        F.count("*").alias("n_both"), F.min("least").alias("least"), F.max("most").alias("most")
    )
    pairs = pairs.where((F.col("n_both") >= MIN_CONTEXTS) & (F.col("least") < F.col("most")) & reveals(F.col("n_both")))
    return held.join(pairs.select("term", "value"), "value").groupBy("digest").agg(F.collect_set("term").alias("terms"))


def find_private_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, private): per row an array of (kind, start, end) in order of start.

    Positions count code points and the end is exclusive. Kinds are those of KINDS; `term`
    marks words that reveal a value of the same text. A term never overlaps a value. NULL and empty
    texts hold nothing. Repeated rows give repeated results.
    """
    docs = docs.select(F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    path = fresh_dir(docs.sparkSession, "private")

    def around(s: Column) -> Column:
        start = F.greatest(s["start"] - CONTEXT, F.lit(0))
        before = F.substring("text", start + 1, s["start"] - start)
        return F.xxhash64(before, F.substring("text", s["end"] + 1, F.lit(CONTEXT)))

    found = docs.select("doc", "text", F.xxhash64("text").alias("digest"), F.array_sort(F.concat(*(_values(F.col("text"), kind) for kind in PATTERNS))).alias("spans"))
    held = F.when(F.size("spans") > 0, F.col("text")).alias("text")
    found.select("doc", "digest", "spans", F.transform("spans", around).alias("around"), held).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)

    different = found.where("text is not null").select("digest", "text").dropDuplicates(["digest"])
    told = different.join(_revealing_words(docs, found, different), "digest")
    words = matches(F.col("text"), WORD, lambda word: F.array_contains("terms", F.xxhash64(F.lower(word))))
    number = F.lit(KINDS.index("term")).alias("kind")
    terms = told.select(
        "digest", F.transform(words, lambda w: F.struct(w["start"].alias("start"), number, w["end"].alias("end"))).alias("terms")
    )
    spans = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    clear = F.filter(
        "terms", lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    )
    every = F.array_sort(F.concat(spans, F.coalesce(clear, F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(
        every, lambda s: F.struct(F.element_at(names, s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )
    return found.join(terms, "digest", "left").select(F.col("doc").alias(key), named.alias("private"))


def redact(text: Column, private: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(seen: Column, s: Column) -> Column:
        more = F.concat(seen["text"], F.substring(text, seen["at"] + 1, s["start"] - seen["at"]), F.lit("["), s["kind"], F.lit("]"))
        return F.when(s["start"] < seen["at"], seen).otherwise(F.struct(s["end"].alias("at"), more.alias("text")))

    return F.aggregate(private, start, add, lambda seen: F.concat(seen["text"], F.substring(text, seen["at"] + 1, F.length(text))))
