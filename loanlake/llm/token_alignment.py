"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers cut a text's bytes. Wherever a token of each ends, the text falls into groups
of tokens that cover the same bytes. Most groups hold one token of each side, and within a
stretch of such groups the two lists of token ends are equal, just shifted by a fixed number of
tokens. So the search compares ever longer slices of both lists at the present shift, jumps over
the stretch, settles the next irregular group token by token and goes on with the new shift.

How often an id of one vocabulary ends together with an id of the other, over a whole corpus,
tells which of its links are the usual ones (`link_counts`, `rate_links`).
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loanlake.llm.rows import map_rows

SPACE = "▁"
# White space next to a space or at an end of the text, where tokens can depend on the word before, and
# the character that stands for a space in pieces.
UNEVEN = rf"^\s| \s|\s |\s$|{SPACE}"
# A space and letters or digits, what follows them up to the next space, or a word that starts otherwise.
PART = re.compile(r" [^\W_]+|[^ ]+| [^ ]*")
PARTS_KEPT = 1_000_000
LONGEST_KEPT = 32
# Tokens of a stretch that are compared one by one before whole slices are.
WALKED = 8
# A link's id: the piece id in the upper half, the byte-level id in the lower one.
HALF = 32

# 32-bit ids of both sides, and whether both give back the part's bytes.
Encoded = tuple[bytes, bytes, bool]


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices into both arrays of rising token ends at which the ends are equal.

    Both arrays have to end at the same offset.
    """
    size = a.itemsize
    all_a, all_b = a.tobytes(), b.tobytes()
    ends_a, ends_b = a.tolist(), b.tolist()
    stretches: list[tuple[int, int, int]] = []  # start in a, start in b, number of equal ends
    i = j = 0
    while i < len(ends_a):
        # An irregular group: step on the side that is behind until the ends meet.
        while ends_a[i] != ends_b[j]:
            if ends_a[i] < ends_b[j]:
                i += 1
            else:
                j += 1
        # The stretch that starts there: walk the first tokens, then double the width while the slices
        # are equal, then halve it.
        start, distance = i, j - i
        i += 1
        walked = min(i + WALKED, len(ends_a), len(ends_b) - distance)
        while i < walked and ends_a[i] == ends_b[i + distance]:
            i += 1
        if i == start + 1 + WALKED:
            shift, width = distance * size, WALKED
            while i < len(ends_a) and all_a[i * size : (i + width) * size] == all_b[i * size + shift : (i + width) * size + shift]:
                i, width = i + width, 2 * width
            while width > 1:
                width //= 2
                if all_a[i * size : (i + width) * size] == all_b[i * size + shift : (i + width) * size + shift]:
                    i += width
            i = min(i, len(ends_a))
        stretches.append((start, j, i - start))
        j += i - start
    first_a, first_b, sizes = np.array(stretches, np.int64).reshape(-1, 3).T
    step = np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)
    return np.repeat(first_a, sizes) + step, np.repeat(first_b, sizes) + step


def _byte_of_character() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, others from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _written_ids(count: int) -> np.ndarray:
    """Each id's decimal digits as bytes, filled up with zeros, with room for a mark at the end."""
    width = len(str(count))
    return np.array([str(i) for i in range(count)], f"S{width + 1}").view(np.uint8).reshape(count, width + 1)


class Pair:
    """A byte-level tokenizer and a SentencePiece model, which encode the same texts."""

    def __init__(self, byte_level: str, pieces: str):
        self.byte_level = Tokenizer.from_file(byte_level)
        self.byte_level.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_file=pieces)
        value = _byte_of_character()
        tokens = [b""] * (max(self.byte_level.get_vocab().values()) + 1)
        for token, i in self.byte_level.get_vocab(with_added_tokens=False).items():
            if value.keys() >= set(token):
                tokens[i] = bytes(value[c] for c in token)
        self.bytes_a = tokens
        self.bytes_b = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.sizes_a, self.sizes_b = (np.array([len(b) for b in side]) for side in (self.bytes_a, self.bytes_b))
        self.written_a, self.written_b = _written_ids(len(self.bytes_a)), _written_ids(len(self.bytes_b))

        # Words can be encoded one by one if no token of either side goes on after a space.
        layout = json.loads(self.byte_level.to_str())
        before = layout["pre_tokenizer"] or {}
        usual = layout["normalizer"] is None and before.get("type") == "ByteLevel" and before.get("use_regex", True)
        shown = [self.pieces.id_to_piece(i) for i, b in enumerate(self.bytes_b) if b and not self.pieces.is_byte(i)]
        self.by_word = usual and not any(SPACE in p.lstrip(SPACE) for p in shown)
        # Letters and digits end a part, so texts where a piece reaches from them to a mark are encoded whole.
        joined = {p[i : i + 2] for p in shown for i in range(len(p) - 1) if p[i].isalnum() and not p[i + 1].isalnum()}
        self.by_word &= not any(pair[0] == "a" for pair in joined)
        self.uneven = re.compile("|".join([UNEVEN, *map(re.escape, sorted(joined))]))
        self.seen: dict[str, Encoded] = {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        if self.pieces.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        if self.pieces.is_control(i) or self.pieces.is_unknown(i):
            return b""
        return piece.replace(SPACE, " ").encode()

    def _encoded(self, parts: list[str]) -> Iterator[Encoded]:
        """Ids of parts of a text: words or whole texts, which start with a space, and what follows a word's letters.

        SentencePiece sets a space before every text. Where there is none, a part is encoded behind a
        letter that it can't join.
        """
        letter = len(self.pieces.encode("a", num_threads=1))
        shown = [part[1:] if part[0] == " " else "a" + part for part in parts]
        of_a = [e.ids for e in self.byte_level.encode_batch_fast(parts, add_special_tokens=False)]
        for part, a, b in zip(parts, of_a, self.pieces.encode(shown, num_threads=1), strict=True):
            b = b if part[0] == " " else b[letter:]
            whole = part.encode()
            sides = ((self.bytes_a, a), (self.bytes_b, b))
            same = all(b"".join([bytes_of[i] for i in ids]) == whole for bytes_of, ids in sides)
            yield np.array(a, np.int32).tobytes(), np.array(b, np.int32).tobytes(), same

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, bool]:
        """Ids of a space and the text on both sides, and whether both give them back byte for byte.

        The ids of words seen lately are looked up, and so are those of what followed their letters.
        """
        if not self.by_word or self.uneven.search(text):
            found = list(self._encoded([" " + text]))
        else:
            parts = PART.findall(" " + text)
            found = list(map(self.seen.get, parts))
            if None in found:
                new = list({part for part, known in zip(parts, found, strict=True) if known is None})
                learned = dict(zip(new, self._encoded(new), strict=True))
                found = [known or learned[part] for part, known in zip(parts, found, strict=True)]
                if len(self.seen) > PARTS_KEPT:
                    self.seen.clear()
                self.seen.update((part, known) for part, known in learned.items() if len(part) <= LONGEST_KEPT)
        a, b = (np.frombuffer(b"".join(map(itemgetter(side), found)), np.int32).astype(np.int64) for side in (0, 1))
        return a, b, all(map(itemgetter(2), found))

    def align(self, text: str | None) -> tuple[int, int, int, str, list[int], list[int]]:
        """Numbers of tokens and groups, the groups in writing, and the links with how often each occurs."""
        a, b, whole = self.encode(text) if text else (None, None, False)
        if not whole:
            return 0, 0, 0, "", [], []
        at_a, at_b = common_ends(self.sizes_a[a].cumsum(), self.sizes_b[b].cumsum())
        links, times = np.unique(b[at_b] << HALF | a[at_a], return_counts=True)
        return len(a), len(b), len(at_a), self._written(a, b, at_a, at_b), links.tolist(), times.tolist()

    def _written(self, a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> str:
        """Groups as `a1,a2|b1;a3|b2,b3`: each id with the mark behind it, put at its place."""
        width = max(self.written_a.shape[1], self.written_b.shape[1])
        rows = np.zeros((len(a) + len(b), width), np.uint8)
        sides = ((a, self.written_a, at_a, at_b, 0, b"|"), (b, self.written_b, at_b, at_a, 1, b";"))
        for ids, written, at, other, own, mark in sides:
            last = np.zeros(len(ids), np.int64)
            last[at] = 1
            before = np.concatenate([[0], other + 1])  # tokens of the other side up to each group
            place = np.arange(len(ids)) + before[last.cumsum() - last + own]
            digits = written[ids]
            digits[:, -1] = np.where(last, mark[0], ord(","))
            rows[place, : digits.shape[1]] = digits
        return rows[rows != 0].tobytes()[:-1].decode()


@cache
def _pair(byte_level: str, pieces: str) -> Pair:
    """Read once in each Python worker, which runs on one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Pair(SparkFiles.get(byte_level), SparkFiles.get(pieces))


def align_tokens(
    docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, n_a, n_b, n_groups, groups, links, times): how both vocabularies' tokens of each text meet.

    `byte_level` is a byte-level tokenizer file, `pieces` a SentencePiece model. Both encode a
    space and the whole text, where names of special tokens are plain text. `groups` reads
    `a1,a2|b1;a3|b2,b3`. `links` holds each pair of ids whose tokens end together, once, as
    piece id * 2^32 + byte-level id, and `times` how often the text has it.

    A text that is NULL or empty, or that one side can't give back byte for byte, has no
    tokens: zeros, an empty string and empty arrays. Repeated rows each return a row.
    """
    context = docs.sparkSession.sparkContext
    for path in (byte_level, pieces):
        context.addFile(path)
    names = [path.rstrip("/").rpartition("/")[2] for path in (byte_level, pieces)]
    key_type = docs.select(key).schema[0].dataType.simpleString()
    return map_rows(
        docs.select(key, text),
        lambda k, t: (k, *_pair(*names).align(t)),
        f"`{key}` {key_type}, n_a long, n_b long, n_groups long, groups string, links array<long>, times array<int>",
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, n, best): how often each link occurs in all texts, and whether no other of its piece occurs more often.

    When two tokens end together, the shorter one is the end of the longer one. So there are at
    most as many different links as both vocabularies have bytes, however large the corpus is.
    """
    counts = aligned.select(F.inline(F.arrays_zip("links", "times"))).groupBy(F.col("links").alias("link"))
    of_piece = Window.partitionBy(F.shiftright("link", HALF))
    return counts.agg(F.sum("times").alias("n")).withColumn("best", F.col("n") == F.max("n").over(of_piece))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """`aligned` with n_links, n_best and count_sum instead of links and times.

    n_links counts the links of a text, n_best those that are their piece's most frequent ones in
    the corpus, and count_sum adds up the corpus counts of all its links.
    """
    table = counts.orderBy("link").toArrow()  # bounded by the vocabularies, see link_counts
    known = aligned.sparkSession.sparkContext.broadcast([table.column(i).to_numpy() for i in range(3)])
    kept = [c for c in aligned.columns if c not in ("links", "times")]
    schema = aligned.select(*kept).schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, n, best = known.value
        for batch in batches:
            links, times = batch.column(len(kept)), batch.column(len(kept) + 1).flatten().to_numpy()
            at = np.searchsorted(link, links.flatten().to_numpy())
            ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
            sums = []
            for values in (times, times * best[at], times * n[at]):
                total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[ends]
                sums.append(pa.array(np.diff(total)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], *sums], names=[*kept, "n_links", "n_best", "count_sum"]
            )

    return aligned.select(*kept, "links", "times").mapInArrow(rate, f"{fields}, n_links long, n_best long, count_sum long")
