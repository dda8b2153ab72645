"""Scoring texts for toxicity by a weighted lexicon.

Texts are folded first: letters of other scripts that look Latin, accented letters, and
digits or signs that stand for letters all become plain letters. An Aho-Corasick matcher
then finds every entry of the lexicon in one pass. Entries are words or beginnings of words,
so inflected forms count as well. Phrases that use such a word harmlessly cancel it.

The lexicon starts from common insults and learns further entries, and all weights, from
labelled texts. A logistic function of the summed weights, as a whole and relative to the
length of the text, gives the score.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.rows import map_blocks

# Labelled rows that the model is fitted on at most, the first by hash of their keys.
TOXIC_ROWS = 3_000
CLEAN_ROWS = 12_000
# Evidence for an entry: twice this is a likelihood-ratio statistic. High, as very many
# words and beginnings are tried.
LEAST_EVIDENCE = 14.0
STEMS = range(4, 8)  # letters of a beginning of a word

INSULTS = (
    "idiot moron loser stupid scum worthless pathetic disgusting dumbass imbecile retard bastard "
    "asshole bitch whore slut faggot fuck shithead dickhead"
).split()
INSULT_WEIGHT = 3.0
HARMLESS = ("clown fish", "class clown", "trash can", "trash bin", "trash bag", "loser bracket", "stupid simple")

# Letters of the Greek and Cyrillic scripts beside the Latin ones they look like.
LOOKALIKES = dict(zip("аеорсухіјѕԁһвкмнтαεοριυκντ", "aeopcyxijsdhbkmhtaeopiukvt", strict=True))
STAND_INS = dict(zip("013457@$", "oieastas", strict=True))


def _folding() -> dict[int, str]:
    table = {i: " " for i in range(128) if not chr(i).isalnum()}
    for i in (*range(0xC0, 0x250), *range(0xFF21, 0xFF5B)):
        plain = unicodedata.normalize("NFKD", chr(i))[0].lower()
        if plain.isascii() and plain.isalpha():
            table[i] = plain
    table |= {ord(c.upper()): c for c in "abcdefghijklmnopqrstuvwxyz"}
    table |= {ord(f(a)): b for a, b in LOOKALIKES.items() for f in (str.lower, str.upper)}
    table |= {ord(a): b for a, b in STAND_INS.items()}
    # 1 stands for both i and l, so these become one letter.
    table = {i: "i" if c == "l" else c for i, c in table.items()} | {ord("l"): "i"}
    # Marks that don't show: soft hyphen, zero-width characters, combining accents.
    return table | dict.fromkeys((0xAD, *range(0x200B, 0x2010), 0xFEFF, *range(0x300, 0x370)), "")


FOLDING = _folding()


def fold(text: str | None) -> str:
    """The text as plain words between single or more spaces, with a space at both ends."""
    return f" {(text or '').translate(FOLDING)} "


def entries_of(text: str | None) -> set[str]:
    """Possible lexicon entries in a text: words between spaces, and their beginnings after one."""
    found = set()
    for word in set(fold(text).split()):
        if len(word) > 2:
            found.add(f" {word} ")
            found.update(f" {word[:n]}" for n in STEMS if n < len(word))
    return found


@dataclass
class Lexicon:
    """Weights of entries, phrases that cancel them, and the logistic function of the score."""

    weights: dict[str, float]
    harmless: Sequence[str] = HARMLESS
    curve: tuple[float, float, float] = (-3.0, 2.0, 1.0)

    def matcher(self) -> Automaton:
        found = Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.harmless:
            found.add_word(folded := fold(phrase), (len(folded), 0.0))
        found.make_automaton()
        return found


def evidence(text: str | None, matcher: Automaton) -> tuple[float, float]:
    """The weights found in a text, summed and per hundred words, both on a log scale."""
    folded = fold(text)
    best: dict[int, float] = {}
    cancelled: list[tuple[int, int]] = []
    for last, (size, weight) in matcher.iter(folded):
        start = last + 1 - size
        if weight:
            best[start] = max(weight, best.get(start, 0.0))
        else:
            cancelled.append((start, last))
    total = sum(w for at, w in best.items() if not any(a <= at < b for a, b in cancelled))
    if not total:
        return 0.0, 0.0
    return math.log1p(total), math.log1p(100 * total / len(folded.split()))


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            counts: dict[bool, Counter[str]] = {True: Counter(), False: Counter()}
            for text, toxic in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                counts[toxic].update(entries_of(text))
            for toxic, own in counts.items():
                columns = [pa.array(own.keys(), pa.string()), pa.array(own.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [columns[0], *(columns[1] if toxic == t else pa.array([0] * len(own), pa.int64()) for t in (True, False))],
                    names=["entry", "n_toxic", "n_clean"],
                )


def learn_lexicon(texts: DataFrame) -> Lexicon:
    """A lexicon from (text, toxic) rows, a bounded sample; a quarter of them sets the score's curve.

    A text that is labelled both ways counts as toxic.
    """
    aside = F.pmod(F.xxhash64("text", F.lit("curve")), F.lit(4)) == 0
    texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic")).checkpoint()
    kept = texts.where(~aside)
    sizes = {r["toxic"]: r["count"] for r in kept.groupBy("toxic").count().collect()}
    weights = {fold(w): INSULT_WEIGHT for w in INSULTS}
    if len(sizes) == 2:
        share = sizes[True] / sum(sizes.values())
        counts = kept.mapInArrow(_count_entries, "entry string, n_toxic long, n_clean long").groupBy("entry")
        counts = counts.agg(F.sum("n_toxic").alias("t"), F.sum("n_clean").alias("c"))
        n = F.col("t") + F.col("c")
        clean_part = F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / n / (1 - share))).otherwise(0.0)
        counts = counts.withColumn("evidence", F.col("t") * F.log(F.col("t") / n / share) + clean_part)
        odds = F.log((F.col("t") + 0.5) / (sizes[True] + 1)) - F.log((F.col("c") + 0.5) / (sizes[False] + 1))
        telling = counts.where((F.col("t") / n > 2 * share) & (F.col("evidence") >= LEAST_EVIDENCE) & (odds > 2))
        for row in telling.select("entry", odds.alias("odds")).collect():
            weights[row["entry"]] = row["odds"]
    lexicon = Lexicon(weights)
    seen = _evidence(texts.where(aside), "toxic", "boolean", lexicon).collect()
    if len({r["toxic"] for r in seen}) == 2:
        lexicon.curve = _fit_curve(np.array([[r["total"], r["dense"]] for r in seen]), np.array([r["toxic"] for r in seen], float))
    return lexicon


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method; both classes weigh the same."""
    x = np.column_stack([np.ones(len(toxic)), evidence])
    each = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())) / len(toxic)
    curve, penalty = np.zeros(3), np.diag([1e-4, 1e-3, 1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ curve))
        slope = x.T @ (each * (toxic - p)) - penalty @ curve
        curve = curve + np.linalg.solve((x.T * (each * p * (1 - p))) @ x + penalty, slope)
    return tuple(curve.tolist())


def _evidence(docs: DataFrame, key: str, key_type: str, lexicon: Lexicon) -> DataFrame:
    """(key, total, dense) of the rows of (text, key)."""
    matchers: list[Automaton] = []

    def find(keys: list, texts: list) -> tuple[list, list, list]:
        if not matchers:
            matchers.append(lexicon.matcher())
        found = [evidence(t, matchers[0]) for t in texts]
        return keys, [a for a, _ in found], [b for _, b in found]

    return map_blocks(docs.select(key, "text"), find, f"`{key}` {key_type}, total double, dense double")


def held_out(key: Column) -> Column:
    """Rows whose labels are never learned from: a third, by the checksum of their key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(text, toxic) of labelled rows to learn from, at most TOXIC_ROWS and CLEAN_ROWS of them."""
    usable = labels.where(F.col(key).isNotNull() & F.col("toxic").isin(0, 1) & ~held_out(F.col(key)))
    usable = usable.select(F.col(key).alias("labelled"), (F.col("toxic") == 1).alias("toxic"))
    order = F.xxhash64("labelled")
    chosen = usable.where("toxic").orderBy(order, "labelled").limit(TOXIC_ROWS)
    chosen = chosen.unionByName(usable.where("not toxic").orderBy(order, "labelled").limit(CLEAN_ROWS))
    texts = docs.select(F.col(key).alias("labelled"), F.col(text).alias("text")).where("text is not null")
    return texts.join(F.broadcast(chosen), "labelled").select("text", "toxic")


def score_toxicity(docs: DataFrame, lexicon: Lexicon, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score): from 0 to 1, higher for texts that are likelier toxic.

    NULL and empty texts get the score of a text without any finding. Repeated rows give
    repeated results.
    """
    key_type = docs.select(key).schema[0].dataType.simpleString()
    found = _evidence(docs.select(F.col(key), F.col(text).alias("text")), key, key_type, lexicon)
    return found.select(key, _curve(lexicon).alias("score"))


def _curve(lexicon: Lexicon) -> Column:
    start, total, dense = lexicon.curve
    return 1 / (1 + F.exp(-(start + total * F.col("total") + dense * F.col("dense"))))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, key: str = "doc_id", text: str = "text", most: float = 0.7) -> DataFrame:
    """The documents that score below `most`, with all their columns."""
    toxic = score_toxicity(docs, lexicon, key, text).where(F.col("score") >= most)
    return docs.join(toxic.select(key).distinct(), key, "left_anti").select(*docs.columns)
