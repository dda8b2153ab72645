"""Finding benchmark passages in documents, also passages with small edits.

Edit distance is costly to search by. A random walk over a text (the CGK embedding) turns
it into Hamming distance: at every step the walk writes down the character it stands on,
and a random function of step and character says whether it moves on. Texts that differ by
few edits soon walk in step again, so most of what they write down is equal. A few sampled
steps then make a key that near copies share often, and many keys make sure of it.

Windows of a document start at every n-th word and are as long as a benchmark item. An item
enters with a window for each of its first n words at least, so one of them starts where a
window of the document does, wherever the passage lies. Items are grouped by size, and n is
half the word count of the smallest item of a group. Equal keys only propose a place. Where the
sampled steps agree as a whole, the edit distance between item and document decides.

In scripts without spaces between words, such as Chinese or Thai, each character counts as a
word. Items that are too short for this search are looked up as they are, from word to word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 8  # shorter items have to occur without edits
MIN_CHARACTERS = 16  # the same for scripts without spaces
MAX_EDITS = 0.1  # of the item's characters
COMMON = 0.001  # of the documents; a short item whose words are in so many by chance proves nothing
RECALL = 0.95  # of passages with that many edits
STEPS_PER_KEY = 5
# Chance that a passage with MAX_EDITS random edits still shares a given key, measured.
KEY_SURVIVES = 0.055
KEYS = math.ceil(math.log(1 - RECALL) / math.log(1 - KEY_SURVIVES))
MIN_ALIKE = 0.5  # of the sampled steps; unrelated texts agree in a tenth to a third
BLOCK_CHARS = 4_000_000  # benchmark text that one pass over the documents searches for
WINDOWS_AT_A_TIME = 32_768
CHARS_AT_A_TIME = 4_000_000

# Thai to Tibetan, Burmese, Khmer, kana and Chinese characters.
UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
UNIT = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")
# Accents and vowel signs are no letters by themselves and continue a word.
IN_WORD = rf"(?:[^\W{UNSPACED}]|[\u0300-\u036f\u0591-\u05c7\u064b-\u065f\u0900-\u0dff])"
TOKEN = re.compile(rf"{IN_WORD}+|\S")
INSIDE = re.compile(rf"(?<={IN_WORD}){IN_WORD}")


def normalise(text: str | None) -> str:
    """Lower case, with one space between words."""
    return " ".join((text or "").lower().split())


def word_starts(chars: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(chars == 32) + 1])


def unit_starts(text: str) -> np.ndarray:
    """Where words start, and every character of a script without spaces."""
    return np.array([m.start() for m in UNIT.finditer(text)], np.int64)


@dataclass
class Group:
    """Items of similar size: their keys, and the walk that makes the keys."""

    stride: int
    moves: np.ndarray  # step x byte: 1 if the walk moves on
    sampled: np.ndarray  # the steps whose characters are kept, in order
    chosen: np.ndarray  # key x STEPS_PER_KEY: positions in `sampled`
    items: list[tuple[int, int, str]] = field(default_factory=list)  # number, characters before the window, text
    samples: np.ndarray | None = None  # of the items' windows
    table: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)  # per key: sorted values, item windows
    maybe: np.ndarray | None = None  # key x last 16 bits: whether a value can be in the table
    by_character: bool = False  # whether windows start as `unit_starts` says

    def walk(self, chars: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Characters under the walks from the starts, at the sampled steps: step x window."""
        at = starts.copy()
        kept = np.empty((len(self.sampled), len(starts)), np.uint8)
        rows = {int(step): row for row, step in enumerate(self.sampled)}
        for step, moves in enumerate(self.moves):
            here = chars.take(at)
            if step in rows:
                kept[rows[step]] = here
            at += moves.take(here)
        return kept

    def keys(self, samples: np.ndarray) -> Iterator[np.ndarray]:
        packed = np.zeros((samples.shape[1], 8), np.uint8)  # the characters of a key, side by side
        for steps in self.chosen:
            for place, step in enumerate(steps):
                packed[:, place] = samples[step]
            value = packed.view(np.uint64)[:, 0] * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(32)
            yield value


def _bytes(text: str) -> np.ndarray:
    """One byte per character, so that positions are those of the text."""
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint8)


def build_groups(items: list[tuple[int, str]], by_character: bool = False) -> list[Group]:
    """Groups of (number, normalised text), each with items of at most twice the smallest size."""
    sized = sorted((len(unit_starts(t)) if by_character else len(t.split()), n, t) for n, t in items)
    groups: list[Group] = []
    while sized:
        least = sized[0][0]
        own = [x for x in sized if x[0] < 2 * least]
        sized = sized[len(own) :]
        stride = max(1, least // 2)
        starts = {text: unit_starts(text) if by_character else word_starts(_bytes(text)) for _, _, text in own}
        # What is left of every item after a start among its first words: the size of a window.
        size = min(len(text) - int(at[:stride][-1]) for text, at in starts.items())
        windows = [
            (number, int(at), text)
            for _, number, text in own
            for i, at in enumerate(starts[text])
            if i < stride or len(text) - at >= size
        ]
        # The walk moves at every other step on average and has to stay within the item.
        steps = max(STEPS_PER_KEY, int(1.8 * size))
        random = np.random.default_rng(steps)
        moves = random.integers(0, 2, (steps, 256)).astype(np.int64)
        chosen = np.array([random.choice(steps, STEPS_PER_KEY, replace=False) for _ in range(KEYS)])
        sampled, places = np.unique(chosen, return_inverse=True)
        group = Group(stride, moves[: sampled[-1] + 1], sampled, places.reshape(chosen.shape), windows)
        text = "".join(t + "\0" * steps for _, _, t in windows)
        sizes = np.array([0] + [len(t) + steps for _, _, t in windows[:-1]]).cumsum()
        group.samples = group.walk(_bytes(text), sizes + np.array([s for _, s, _ in windows]))
        group.maybe = np.zeros((KEYS, 65536), bool)
        group.by_character = by_character
        for key, values in enumerate(group.keys(group.samples)):
            order = np.argsort(values, kind="stable")
            group.table.append((values[order], order))
            group.maybe[key, (values & np.uint64(0xFFFF)).astype(np.int64)] = True
        groups.append(group)
    return groups


def nearest(item: str, text: str, most: int) -> tuple[int, int] | None:
    """Fewest edits that turn some part of the text into the item, and where that part ends.

    None if there are more than `most`. Bits of one number hold a column of the edit table,
    so each character of the text costs a few operations.
    """
    at = text.find(item)
    if at >= 0:
        return 0, at + len(item)
    # Each edit changes at most four of the item's runs of four characters.
    runs = {text[i : i + 4] for i in range(len(text) - 3)}
    if sum(item[i : i + 4] in runs for i in range(len(item) - 3)) < len(item) - 3 - 4 * most:
        return None
    bits: dict[str, int] = {}
    for i, char in enumerate(item):
        bits[char] = bits.get(char, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits = full, 0, len(item)
    best = (most + 1, 0)
    for end, char in enumerate(text, 1):
        same = bits.get(char, 0) | down
        diagonal = (((same & up) + up) ^ up) | same
        right = down | ~(diagonal | up) & full
        left = up & diagonal
        edits += bool(right & top) - bool(left & top)
        right = right << 1 & full
        up = left << 1 & full | ~(diagonal | right) & full
        down = right & diagonal
        if edits < best[0]:
            best = (edits, end)
    return best if best[0] <= most else None


def _alike(group: Group, samples: np.ndarray) -> Iterator[tuple[int, int]]:
    """(window, item window) pairs that share a key and most of whose sampled steps agree."""
    assert group.maybe is not None and group.samples is not None
    pairs = []
    for key, values in enumerate(group.keys(samples)):
        likely = np.flatnonzero(group.maybe[key].take((values & np.uint64(0xFFFF)).astype(np.int64)))
        known, order = group.table[key]
        low = np.searchsorted(known, values[likely], "left")
        count = np.searchsorted(known, values[likely], "right") - low
        nth = np.arange(count.sum()) - np.repeat(count.cumsum() - count, count)
        pairs.append(np.repeat(likely, count) * len(group.items) + order[np.repeat(low, count) + nth])
    together = np.sort(np.concatenate(pairs))  # much faster here than np.unique
    together = together[np.diff(together, prepend=-1) > 0]
    for some in np.array_split(together, 1 + len(together) // 100_000):
        window, item = np.divmod(some, len(group.items))
        alike = (samples[:, window] == group.samples[:, item]).mean(axis=0) >= MIN_ALIKE
        yield from zip(window[alike].tolist(), item[alike].tolist(), strict=True)


def find_passages(texts: list[str], groups: list[Group], max_edits: float) -> Iterator[tuple[int, int, int]]:
    """(number of the text, number of the item, edits) of every passage; the fewest edits of a pair."""
    pad = max(len(g.moves) for g in groups) + 1
    chars = _bytes("".join(t + "\0" * pad for t in texts))
    begins = np.array([0] + [len(t) + pad for t in texts[:-1]]).cumsum()
    words = [word_starts(_bytes(t)) for t in texts]
    units = [unit_starts(t) for t in texts] if any(g.by_character for g in groups) else words
    found: dict[tuple[int, int], int] = {}
    tried: set[tuple[int, int, int]] = set()
    for group in groups:
        places = units if group.by_character else words
        windows = np.concatenate([b + w[:: group.stride] for b, w in zip(begins, places, strict=True)])
        for first in range(0, len(windows), WINDOWS_AT_A_TIME):
            starts = windows[first : first + WINDOWS_AT_A_TIME]
            for window, item in _alike(group, group.walk(chars, starts)):
                doc = int(np.searchsorted(begins, starts[window], "right")) - 1
                number, before, wanted = group.items[item]
                at = int(starts[window] - begins[doc]) - before
                # Near starts give the same place: look once in each stretch of an eighth.
                place = (doc, number, at // max(1, len(wanted) // 8))
                if place in tried or found.get((doc, number)) == 0:
                    continue
                tried.add(place)
                most = int(max_edits * len(wanted))
                slack = most + len(wanted) // 8 + 1
                part = texts[doc][max(0, at - slack) : max(0, at + len(wanted) + slack)]
                if hit := nearest(wanted, part, most):
                    found[doc, number] = min(hit[0], found.get((doc, number), hit[0]))
    for (doc, number), edits in found.items():
        yield doc, number, edits


def index_short(items: list[tuple[int, str]]) -> dict[str, tuple[set[int], dict[str, int]]]:
    """By their first word: the lengths of the items, and their numbers by text."""
    index: dict[str, tuple[set[int], dict[str, int]]] = {}
    for number, text in items:
        lengths, numbers = index.setdefault(TOKEN.findall(text)[0], (set(), {}))
        lengths.add(len(text))
        numbers[text] = number
    return index


def find_short(texts: list[str], index: dict[str, tuple[set[int], dict[str, int]]]) -> Iterator[tuple[int, int, int]]:
    """(number of the text, number of the item, 0) of every item that stands in a text as it is."""
    for doc, text in enumerate(texts if index else []):
        found = set()
        for token in TOKEN.finditer(text):
            lengths, numbers = index.get(token[0], ((), {}))
            for length in lengths:
                end = token.start() + length
                number = numbers.get(text[token.start() : end])
                if number is not None and not INSIDE.match(text, end):
                    found.add(number)
        for number in found:
            yield doc, number, 0


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    max_edits: float = MAX_EDITS,
) -> DataFrame:
    """(key, item_key, edits): documents that hold a benchmark item, and the fewest edits.

    Letter case and white space don't count. A passage may differ from the item by
    `max_edits` of the item's characters. Items of fewer than MIN_WORDS words, or
    MIN_CHARACTERS characters in scripts without spaces, count only where they stand unchanged
    as whole words; a very short one is found in many documents. NULL texts hold nothing, and
    NULL or empty items are in no document. An item whose text repeats is reported under each
    of its ids; repeated documents give repeated rows.

    The benchmark is read in blocks of a bounded size, and each block is one pass over the
    documents, so a large benchmark costs time and not memory.
    """
    key_type = docs.select(key).schema[0].dataType
    items = benchmark.select(F.col(item_key).alias("item"), F.col(item_text).alias("words")).where("words is not null")
    size = items.agg(F.sum(F.length("words"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    schema = f"`{key}` {key_type.simpleString()}, number int, edits int"
    results = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        rows = [r for r in rows if normalise(r["words"])]
        texts = sorted({normalise(r["words"]) for r in rows})
        numbers = {t: n for n, t in enumerate(texts)}
        spaced, unspaced, short = [], [], []
        for number, wanted in enumerate(texts):
            if len(wanted.split()) >= MIN_WORDS:
                spaced.append((number, wanted))
            elif len(re.findall(f"[{UNSPACED}]", wanted)) >= MIN_CHARACTERS:
                unspaced.append((number, wanted))
            else:
                short.append((number, wanted))
        groups = build_groups(spaced) + build_groups(unspaced, by_character=True)
        index = index_short(short)

        def search(
            batches: Iterator[pa.RecordBatch], groups: list[Group] = groups, index: dict = index
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, held, size = [], [], 0
                for row in range(batch.num_rows + 1):
                    if held and (row == batch.num_rows or size >= CHARS_AT_A_TIME):
                        hits = list(find_passages(held, groups, max_edits)) if groups else []
                        hits += find_short(held, index)
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch.column(0).take(pa.array([ids[d] for d, _, _ in hits], pa.int64())),
                                pa.array([n for _, n, _ in hits], pa.int32()),
                                pa.array([e for _, _, e in hits], pa.int32()),
                            ],
                            names=[key, "number", "edits"],
                        )
                        ids, held, size = [], [], 0
                    if row < batch.num_rows:
                        ids.append(row)
                        held.append(normalise(batch.column(1)[row].as_py()))
                        size += len(held[-1])

        named = docs.sparkSession.createDataFrame(
            [(numbers[normalise(r["words"])], r["item"]) for r in rows],
            f"number int, `{item_key}` {benchmark.select(item_key).schema[0].dataType.simpleString()}",
        )
        hits = docs.select(key, text).mapInArrow(search, schema)
        results.append(hits.join(F.broadcast(named), "number").select(key, item_key, "edits"))
    result = results[0]
    for more in results[1:]:
        result = result.unionAll(more)
    return result


def _distinct_words(text: str) -> Column:
    """The different words of a text in lower case; a run of letters and digits is a word."""
    return F.filter(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+")), lambda w: w != "")


def expected_by_chance(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(item, expected): for items too short to be searched with edits, the share of documents that hold their words anyway.

    That is the product of each word's share, so it doesn't depend on how many documents there are.
    docs: (text), benchmark: (item, text).
    """
    short = F.size(F.split(F.trim("text"), r"\s+")) < MIN_WORDS
    items = benchmark.where(short).select("item", _distinct_words("text").alias("words")).where("size(words) > 0")
    words = items.select("item", F.explode("words").alias("word"))
    if words.isEmpty():
        return words.select("item", F.lit(0.0).alias("expected"))
    number = docs.count()
    held = docs.select(F.explode(_distinct_words("text")).alias("word")).join(words.select("word").distinct(), "word", "left_semi")
    share = held.groupBy("word").agg((F.count("*") / max(1, number)).alias("share"))
    return words.join(share, "word").groupBy("item").agg(F.exp(F.sum(F.log("share"))).alias("expected"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; NULL keys stay.

    A short item, such as "Yes", proves nothing where its words are common. It counts only if a
    share of documents below COMMON would hold its words by chance.
    """
    chance = expected_by_chance(
        docs.select(F.col(text).alias("text")), benchmark.select(F.col("item_id").alias("item"), "text")
    )
    common = chance.where(F.col("expected") >= COMMON).select(F.col("item").alias("item_id"))
    hits = find_benchmark_passages(docs, benchmark, key, text).join(common, "item_id", "left_anti")
    hits = hits.select(F.col(key).alias("held")).distinct()
    return docs.join(hits, docs[key] == hits["held"], "left_anti")
