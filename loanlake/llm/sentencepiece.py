"""Encoding text with a SentencePiece vocabulary by a streaming Viterbi search.

The best segmentation has the highest sum of piece scores. The search keeps only a window
of open positions, bounded by the longest piece. As soon as all surviving paths run through
one boundary, the pieces before it are final and leave the window, so memory doesn't grow
with the length of a text.

In a byte-pair model the scores only order the merges, and a sum of them means nothing. There
the search accepts a piece only behind a piece that the merges leave beside it. One path to each
boundary remains, and it is the model's own encoding.

A vocabulary whose pieces carry the space mark only in front can't join two words. The
start of a word is then such a boundary in every text, so texts are cut there, and the
pieces of words seen lately are kept for reuse.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache

from ahocorasick import Automaton
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentencepiece import SentencePieceProcessor

from loanlake.llm.rows import map_rows

SPACE = "▁"
WORDS_KEPT = 250_000
LONGEST_KEPT = 64
NEIGHBOURS_KEPT = 500_000
UNKNOWN = -1
UNREACHED = -1e300
# Scores below this mark pieces that only complete the vocabulary, such as runs of spaces.
LOWEST_SCORE = -1e8


def _word_pattern(pieces: Iterable[str]) -> re.Pattern[str] | None:
    """Matches the stretches of a text that no piece can leave; None if spaces don't end them.

    A piece may hold space marks only in front. The other marks are characters that no piece
    holds after a letter, such as most punctuation; a run of them after letters is cut off.
    """
    pieces = list(pieces)
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        return None
    marks = {c for p in pieces for c in p if not c.isalpha()} - {SPACE} | set("\n\t")
    while joined := {
        c for p in pieces for i, c in enumerate(p) if c in marks and not marks.issuperset(p[:i].lstrip(SPACE))
    }:
        marks -= joined
    some = re.escape("".join(sorted(marks)))
    return re.compile(f"{SPACE}*(?:[^{SPACE}{some}]+|[{some}]+[^{SPACE}{some}]*)|{SPACE}+")


class Vocabulary:
    """Pieces, scores and special ids of a SentencePiece model file."""

    def __init__(
        self, pieces: dict[str, tuple[int, float]], unknown: int, byte_ids: list[int] | None, merges: bool = False
    ):
        """merges: whether the scores are the order of a byte-pair model's merges."""
        self.merges = merges
        self.scores = {p: score for p, (_, score) in pieces.items()}
        self.piece_of = {i: p for p, (i, _) in pieces.items()} | {UNKNOWN: ""}
        # By both ids in one number, small enough to be quick.
        self.neighbours: dict[int, bool] = {}
        self.ids = max(self.piece_of) + 1
        self.longest = max(map(len, pieces), default=1)
        self.unknown = unknown
        self.byte_ids = byte_ids
        self.bytes_of = {i: p.encode() for p, (i, _) in pieces.items()}
        self.bytes_of |= {i: bytes([b]) for b, i in enumerate(byte_ids or [])} | {unknown: " ⁇ ".encode()}
        # An unknown character costs more than any piece.
        self.unknown_score = min((s for _, s in pieces.values()), default=0.0) - 10.0
        self.word = _word_pattern(pieces)
        # Finds every piece in a text, in order of the pieces' ends.
        self.matcher = Automaton()
        for piece, (i, score) in pieces.items():
            self.matcher.add_word(piece, (len(piece), score, i))
        self.matcher.make_automaton()
        # Pieces of words seen lately; when `words` is full it becomes `older`.
        self.words: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        pieces = {
            model.id_to_piece(i): (i, max(model.get_score(i), LOWEST_SCORE))
            for i in ids
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        }
        byte_ids = [i for i in ids if model.is_byte(i)]
        # Merges are numbered; other models score pieces by the logarithm of their frequency.
        merges = all(score.is_integer() for _, score in pieces.values())
        return cls(pieces, model.unk_id(), byte_ids if len(byte_ids) == 256 else None, merges)

    def merged(self, text: str) -> list[str]:
        """The pieces that remain of a short text after all merges, the best and leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.scores.get(a + b, UNREACHED) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(ranks)
            if best == UNREACHED:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, before: int, piece: int) -> bool:
        """Whether the merges leave both pieces as they are; UNKNOWN stands for no piece before."""
        both = [self.piece_of[before], self.piece_of[piece]]
        if len(self.neighbours) >= NEIGHBOURS_KEPT:
            self.neighbours.clear()
        self.neighbours[before * self.ids + piece] = fits = self.merged("".join(both)) == [p for p in both if p]
        return fits

    def search(self, text: str) -> Iterator[int]:
        """Ids of the best segmentation, given out as soon as they are final."""
        return self._search_merges(text) if self.merges else self._search_scores(text)

    def _search_merges(self, text: str) -> Iterator[int]:
        base = 0  # everything before this boundary was given out
        back: list[tuple[int, int]] = [(0, UNKNOWN)]  # length and id of the only piece that can end there
        reached = 1  # the first boundary without such a piece
        known, ids, window = self.neighbours.get, self.ids, 4 * self.longest
        for last, (size, _, piece) in self.matcher.iter(text):
            end = last + 1 - base
            if end < reached:
                continue
            if end > reached:  # no piece ended there: the characters stand alone
                back += [(1, UNKNOWN)] * (end - reached)
                reached = end
            if end > window:
                shared = self._shared(back, end - 1)
                yield from self._ids(back, shared, text, base)
                base += shared
                end = reached = end - shared
                del back[:shared]
            if size <= end:
                before = back[end - size][1]
                fits = known(before * ids + piece)
                if fits or (fits is None and self._may_follow(before, piece)):
                    back.append((size, piece))
                    reached += 1
        back += [(1, UNKNOWN)] * (len(text) - base + 1 - reached)
        yield from self._ids(back, len(text) - base, text, base)

    def _search_scores(self, text: str) -> Iterator[int]:
        base = 0  # everything before this boundary was given out
        scores: list[float] = [0.0]  # best score up to each boundary from base on
        back: list[tuple[int, int]] = [(0, UNKNOWN)]  # length and id of the last piece on that path
        for last, (size, score, piece) in self.matcher.iter(text):
            at = last - base  # boundary in front of the match's last character
            while len(scores) <= at:  # no piece ends there: the character stands alone
                scores.append(scores[-1] + self.unknown_score)
                back.append((1, UNKNOWN))
            if at >= 4 * self.longest and at + 1 == len(scores):
                shared = self._shared(back, at)
                yield from self._ids(back, shared, text, base)
                base, at = base + shared, at - shared
                del scores[:shared], back[:shared]
            if size > at + 1:
                continue  # would start in front of a final boundary; no surviving path does
            total = scores[at + 1 - size] + score
            if len(scores) == at + 1:
                lone = scores[at] + self.unknown_score
                scores.append(max(total, lone))
                back.append((size, piece) if total >= lone else (1, UNKNOWN))
            elif total > scores[at + 1]:
                scores[at + 1] = total
                back[at + 1] = (size, piece)
        while len(scores) <= len(text) - base:
            scores.append(scores[-1] + self.unknown_score)
            back.append((1, UNKNOWN))
        yield from self._ids(back, len(text) - base, text, base)

    def _shared(self, back: list[tuple[int, int]], at: int) -> int:
        """The last boundary that lies on the paths to all boundaries a new piece can start from."""
        heads = set(range(max(0, at + 1 - self.longest), at + 1))
        while len(heads) > 1:
            last = max(heads)
            heads.remove(last)
            heads.add(last - back[last][0])
        return heads.pop()

    def _ids(self, back: list[tuple[int, int]], end: int, text: str, base: int) -> list[int]:
        """Ids on the path to the boundary `end`, counted from base."""
        found: list[int] = []
        while end > 0:
            size, piece = back[end]
            if piece != UNKNOWN:
                found.append(piece)
            elif self.byte_ids:
                char = text[base + end - 1].encode("utf-8", "replace")
                found += [self.byte_ids[b] for b in reversed(char)]
            else:
                found.append(self.unknown)
            end -= size
        return found[::-1]

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        if self.word is None:
            return list(self.search(SPACE + text.replace(" ", SPACE)))
        ids: list[int] = []
        seen = self.words.get
        # Words parted by more than one space stay together, as a piece may hold several spaces.
        parts = re.findall(" *[^ ]+| +", " " + text) if "  " in f" {text} " else text.split(" ")
        for part in parts:
            if (known := seen(part)) is None:
                known = self._pieces(part)
                seen = self.words.get
            ids += known
        return ids

    def _pieces(self, part: str) -> tuple[int, ...]:
        """Ids of a part of a text: a word without its space, or with all spaces before it.

        What follows a space is kept under its text without that space, and what follows other
        characters under its text and a space behind it, as its pieces differ.
        """
        if part in self.older:
            return self._keep(part, self.older[part])
        if part.isalpha():
            return self._keep(part, tuple(self.search(SPACE + part)))
        found: list[int] = []
        for word in self.word.findall((part if part[:1] == " " else " " + part).replace(" ", SPACE)):
            key = word[1:] if word[0] == SPACE else word + " "
            known = self.words.get(key) or self.older.get(key)
            if not known:
                known = self._keep(key, tuple(self.search(word)))
            found += known
        return self._keep(part, tuple(found))

    def _keep(self, word: str, ids: tuple[int, ...]) -> tuple[int, ...]:
        if len(word) <= LONGEST_KEPT:
            if len(self.words) >= WORDS_KEPT:
                self.older, self.words = self.words, {}
            self.words[word] = ids
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids; the id of unknown characters gives U+2047."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text.replace(SPACE, " ")[1:]


@cache
def _vocabulary(path: str) -> Vocabulary:
    """Read once in each Python worker."""
    return Vocabulary.load(path)


def _local(name: str) -> Vocabulary:
    return _vocabulary(SparkFiles.get(name))


def _share(df: DataFrame, model: str) -> str:
    """Hand the model file to all executors; its name there."""
    df.sparkSession.sparkContext.addFile(model)
    return model.rstrip("/").rpartition("/")[2]


def encode_texts(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids): the piece ids of every whole text under the model file's vocabulary.

    NULL gives NULL, empty text an empty array. Characters without a piece become byte
    pieces where the model has them. No text is normalised, so decoding gives it back, but
    for U+2581, which stands for a space and returns as one. Repeated rows stay.
    """
    name = _share(docs, model)
    key_type = docs.select(key).schema[0].dataType.simpleString()
    return map_rows(
        docs.select(key, text),
        lambda k, t: (k, None if t is None else _local(name).encode(t)),
        f"`{key}` {key_type}, ids array<int>",
    )


def decode_ids(encoded: DataFrame, model: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(key, text): the text of each array of piece ids; NULL gives NULL."""
    name = _share(encoded, model)
    key_type = encoded.select(key).schema[0].dataType.simpleString()
    return map_rows(
        encoded.select(key, ids),
        lambda k, i: (k, None if i is None else _local(name).decode(i)),
        f"`{key}` {key_type}, text string",
    )


def encode_and_verify(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids, n_ids, round_trip): ids of every text and whether decoding restores it.

    Both directions run in one pass. For a NULL text all but the key are NULL.
    """
    name = _share(docs, model)
    key_type = docs.select(key).schema[0].dataType.simpleString()

    def both(k: object, t: str | None) -> tuple:
        if t is None:
            return k, None, None
        vocabulary = _local(name)
        ids = vocabulary.encode(t)
        return k, ids, vocabulary.decode(ids) == t.replace(SPACE, " ")

    return map_rows(
        docs.select(key, text), both, f"`{key}` {key_type}, ids array<int>, round_trip boolean"
    ).select(key, "ids", F.when(F.col("ids").isNotNull(), F.size("ids")).alias("n_ids"), "round_trip")
