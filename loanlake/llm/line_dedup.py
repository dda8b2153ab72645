"""Removing lines that an earlier line of the corpus repeats, word for word or nearly.

Lines of at least MIN_WORDS words also count as repeated if one word was changed, added or
left out, so a repeat differs in a tenth of its words at most. Only a line that stays can make
another one go: whatever is removed, a line within that bound is still in the corpus. To find such lines without comparing all pairs, every line gives out the variants
that arise when one of its words is deleted. Two lines of equal length that differ in one
word have a variant in common, and a line with an added word has the other line as a
variant. Equal variants meet by their hashes, and the words of both lines then decide.

A line differs in one half at most. So only lines that share a half with another line give
out variants, which spares most lines the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.session import fresh_dir

MIN_WORDS = 10


def _words(line: str) -> Column:
    return F.split(line, " ")


def _half_keys(words: str, size: str) -> Column:
    """Keys of both halves, for partners that are as long or longer, and one word shorter."""
    keys = []
    for shorter in (0, 1):
        least = F.col(size) - shorter
        half = F.floor(least / 2).cast("int")
        keys.append(F.xxhash64(F.lit(1), least, F.slice(words, F.lit(1), half)))
        keys.append(F.xxhash64(F.lit(2), least, F.slice(words, F.col(size) - (least - half) + 1, least - half)))
    return F.array(*keys)


def _one_edit(a: str, b: str) -> Column:
    """Whether two arrays of words differ by one changed, added or missing word at most."""

    def same(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)
        return F.when(differs == 0, F.size(x)).otherwise(differs - 1)

    longest = F.greatest(F.size(a), F.size(b))
    return same(F.col(a), F.col(b)) + same(F.reverse(a), F.reverse(b)) >= longest - 1


def _saved(df: DataFrame) -> DataFrame:
    """The rows, written to the shared folder and read back, as columns take little room there."""
    path = fresh_dir(df.sparkSession, "lines")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _met(df: DataFrame, key: str) -> DataFrame:
    """The rows whose key is not theirs alone."""
    return df.join(df.groupBy(key).count().where("count > 1").select(key), key, "left_semi")


def _near_repeats(docs: DataFrame, kinds: DataFrame) -> DataFrame:
    """(place): lines that differ by one word from an earlier one. kinds: (place, halves) of different lines."""
    likely = _met(kinds.select("place", F.explode("halves").alias("half")), "half").select("place").distinct()
    wanted = likely.groupBy("place.doc", "place.row").agg(F.collect_list("place.line").alias("wanted"))
    lines = docs.join(wanted, ["doc", "row"]).select(
        "doc", "row", "wanted", F.posexplode(F.split("text", "\n")).alias("line", "value")
    )
    lines = lines.where(F.array_contains("wanted", F.col("line"))).select(
        F.struct("doc", "row", "line").alias("place"), _words("value").alias("words")
    )
    lines = _saved(lines.dropDuplicates(["place"]))

    sized = lines.select("place", "words", F.size("words").alias("n"))
    deleted = F.transform(
        F.sequence(F.lit(1), F.col("n")),
        # Hashing two arrays in a row is hashing their words in a row.
        lambda i: F.xxhash64(F.slice("words", F.lit(1), i - 1), F.slice("words", i + 1, F.col("n"))),
    )
    variants = _saved(sized.select("place", "n", F.posexplode(deleted).alias("at", "variant")))

    # Lines that are equal but for the word at one place are all within one word of each other.
    changed = _met(variants.select("place", F.xxhash64("n", "at", "variant").alias("group")), "group")
    # A line with a word more is near the shorter one, but not near others with a word more.
    whole = sized.select(F.col("place").alias("short"), F.xxhash64("words").alias("variant"))
    added = variants.select("place", "variant").join(whole, "variant").select("place", "short").distinct()
    added = added.withColumn("group", F.xxhash64("place", "short"))
    added = added.select("group", F.explode(F.array("place", "short")).alias("place"))

    pairs = _repeats_of_kept(changed.select("group", "place").unionByName(added))
    both = pairs.join(lines, "place").join(lines.toDF("kept", "other"), "kept")
    return both.where(_one_edit("words", "other")).select("place").distinct()


def _repeats_of_kept(near: DataFrame) -> DataFrame:
    """(place, kept): lines that go, each with a line near it that stays. near: (group, place), lines near each other.

    Lines are decided from the first to the last. One stays unless an earlier line near it stays,
    so no line goes because of one that is gone itself. Each round decides every line whose
    earlier neighbours are decided.
    """
    near = _saved(near)
    undecided = near.select("place").distinct().count()
    decided = _saved(near.select("place", F.col("place").alias("kept")).limit(0))
    while undecided:
        # One table a round, as every job costs the driver memory.
        still = near.join(decided, "place", "left_anti")
        first = still.groupBy("group").agg(F.min("place").alias("first"))
        ahead = still.join(first, "group").groupBy("place").agg(F.bool_and(F.col("place") == F.col("first")).alias("stays"))
        stay = ahead.where("stays").select("place")
        keepers = still.join(stay, "place").select("group", F.col("place").alias("kept"))
        gone = still.join(keepers, "group").where("place > kept").groupBy("place").agg(F.min("kept").alias("kept"))
        new = _saved(stay.select("place", F.col("place").alias("kept")).unionByName(gone))
        undecided -= new.count()
        decided = decided.unionByName(new)
    return decided.where("place != kept")


def _row(text: Column) -> Column:
    """Tells apart rows that share a key."""
    return F.hash(text)


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, row, repeated): the numbers, from 0, of the lines that repeat an earlier line.

    Lines come in order of key and then position. Of equal lines the first stays. A line that
    differs by one word from an earlier line that stays goes with all its copies. Blank lines never
    count. Rows that share a key are told apart by `row`, a hash of their text; rows with the same
    key and text count as one. Documents without such lines and NULL texts have no row.
    """
    docs = docs.select(F.col(key).alias("doc"), _row(F.col(text)).alias("row"), F.col(text).alias("text"))
    lines = docs.select("doc", "row", F.posexplode(F.split("text", "\n")).alias("line", "value"))
    lines = lines.where(F.trim("value") != "").select("doc", "row", "line", "value", _words("value").alias("words"))
    lines = lines.select("*", F.size("words").alias("n"))
    lines = lines.select(
        F.struct("doc", "row", "line").alias("place"),
        # 96 bits tell different lines apart.
        F.struct(F.xxhash64("value").alias("a"), F.hash("value").alias("b")).alias("id"),
        F.when(F.col("n") >= MIN_WORDS, _half_keys("words", "n")).alias("halves"),
    )
    lines = _saved(lines)

    first = lines.groupBy("id").agg(F.min("place").alias("place"), F.count("*").alias("copies"), F.first("halves").alias("halves"))
    first = _saved(first)
    near = _near_repeats(docs, first.where("halves is not null").select("place", "halves"))
    near = near.join(first, "place").select("id", F.lit(None).cast(first.schema["place"].dataType).alias("keep"))
    exact = first.where("copies > 1").select("id", F.col("place").alias("keep"))
    exact = exact.join(near.select("id"), "id", "left_anti")
    gone = lines.select("place", "id").join(exact.unionByName(near), "id")
    gone = gone.where(F.col("keep").isNull() | (F.col("place") != F.col("keep")))
    return gone.groupBy(F.col("place.doc").alias(key), F.col("place.row").alias("row")).agg(
        F.array_sort(F.collect_set("place.line")).alias("repeated")
    )


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with all their columns, their texts without the lines that repeat earlier ones.

    A document stays even if none of its lines do; its text is then empty.
    """
    gone = repeated_lines(docs, key, text).toDF("gone_from", "gone_row", "gone")
    kept = F.filter(F.split(docs[text], "\n"), lambda _, i: ~F.array_contains(gone["gone"], i))
    short = F.when(gone["gone"].isNull(), docs[text]).otherwise(F.array_join(kept, "\n"))
    columns = [short.alias(c) if c == text else docs[c] for c in docs.columns]
    same = (docs[key] == gone["gone_from"]) & (_row(docs[text]) == gone["gone_row"])
    return docs.join(gone, same, "left").select(*columns)
