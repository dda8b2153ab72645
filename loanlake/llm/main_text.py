"""Extracting the main text of web pages.

A page is cut into leaf blocks: stretches of text that no block element interrupts. A
linear-chain conditional random field labels the blocks in page order as main text or not,
from their ancestor tags, the names of their ancestors' classes and the form of their text.
Labels of neighbours influence each other, so a short line inside an article stays.

The model is trained on labelled pages that `training_pages` composes from common layouts.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame

from loanlake.llm.rows import map_rows

BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th "
    "thead tr ul".split()
)
SKIPPED = set("iframe noscript object script select style svg template textarea title".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# An opening tag of these ends an open element of the same kind that was never closed.
ENDS_ITSELF = set("dd dt li option p td th tr".split())

# What the names of classes, ids and roles say about a part of a page.
NAMES = {
    "good": "article body content entry main post story text",
    "bad": "ad ads adv advert advertisement banner breadcrumb breadcrumbs cookie consent footer gdpr header login "
    "menu meta modal nav navbar navigation newsletter notice pager pagination popup promo promotion related "
    "search share sharing sidebar social sponsor sponsored subscribe tags toolbar widget masthead complementary "
    "contentinfo aside legal copyright disclaimer alert",
    "talk": "comment comments discussion disqus reply replies respond feedback reviews",
}
MEANING = {name: kind for kind, names in NAMES.items() for name in names.split()}
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    text: str
    features: tuple[str, ...]
    main: bool = False  # the label, on training pages only


class _Blocks(HTMLParser):
    """Collects the leaf blocks of a page; unclosed and misplaced tags do no harm."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str], bool]] = []  # tag, features, labelled as main text
        self.skipping = ""
        self.in_head = False
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False
        self.blocks: list[Block] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("head", "body"):
            self.leave_head()
            self.in_head = tag == "head" and not self.skipping
        if self.skipping:
            return
        if tag in SKIPPED:
            self.skipping = tag
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.in_link = True
        elif tag in BLOCKS:
            self.finish()
            if tag in ENDS_ITSELF and self.open and self.open[-1][0] == tag:
                self.open.pop()
            elif self.open and self.open[-1][0] == "p":
                self.open.pop()
            if tag not in VOID:
                named = {f"in:{tag}"}
                labelled = False
                for name, value in attrs:
                    if name in ("class", "id", "role") and value:
                        parts = {p.lower() for p in NAME_PARTS.findall(value)}
                        named |= {f"named:{MEANING[p]}" for p in parts if p in MEANING}
                    labelled |= name == "data-main"
                above = self.open[-1] if self.open else ("", frozenset(), False)
                self.open.append((tag, above[1] | named, above[2] or labelled))

    def handle_endtag(self, tag: str) -> None:
        if tag == "head":
            self.leave_head()
        elif self.skipping:
            self.skipping = "" if tag == self.skipping else self.skipping
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCKS:
            self.finish()
            for depth in range(len(self.open) - 1, -1, -1):
                if self.open[depth][0] == tag:
                    del self.open[depth:]
                    break

    def leave_head(self) -> None:
        """End the page's head, and what was left open in it."""
        if self.in_head:
            self.in_head, self.skipping = False, ""

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)

    def finish(self) -> None:
        """End the block that is open."""
        raw = "".join(self.parts)
        text = " ".join(raw.split())
        if text:
            tag, above, main = self.open[-1] if self.open else ("", frozenset(), False)
            own = {f"tag:{tag}", f"length:{min(8, len(text).bit_length() - 1)}"}
            own.add(f"links:{min(3, 4 * self.linked // max(1, len(raw)))}")
            own.add("ends:sentence" if text[-1] in ".!?:;…\"'”»" else "ends:other")
            if re.match(r"©|\(c\)|copyright", text, re.IGNORECASE):
                own.add("copyright")
            self.blocks.append(Block(text, (*above, *own), main))
        self.parts, self.linked = [], 0


def leaf_blocks(html: str | None) -> list[Block]:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.finish()
    return parser.blocks


@dataclass
class Model:
    """Weights for label 1 of each feature, and of each (label, next label)."""

    weights: dict[str, float]
    steps: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks (Viterbi)."""
        (stay_off, on), (off, stay_on) = self.steps
        zero = one = 0.0
        back: list[tuple[bool, bool]] = []
        for i, block in enumerate(blocks):
            own = sum(self.weights.get(f, 0.0) for f in block.features) + self.weights["always"]
            if i:
                from_one = (one + off > zero + stay_off, one + stay_on > zero + on)
                back.append(from_one)
                zero, one = max(zero + stay_off, one + off), max(zero + on, one + stay_on)
            one += own
        labels = [one > zero]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1] if blocks else []


def train(pages: list[list[Block]], rounds: int = 200, penalty: float = 2e-3) -> Model:
    """Fit by gradient steps on the likelihood of whole label sequences; all pages at once."""
    names = sorted({f for page in pages for b in page for f in b.features} | {"always"})
    number = {f: i for i, f in enumerate(names)}
    longest = max(map(len, pages))
    x = np.zeros((len(pages), longest, len(names)), np.float32)
    y = np.zeros((len(pages), longest), int)
    real = np.zeros((len(pages), longest), bool)
    for p, page in enumerate(pages):
        for i, block in enumerate(page):
            x[p, i, [number[f] for f in {*block.features, "always"}]] = 1
            y[p, i], real[p, i] = block.main, True
    both = real[:, 1:]
    seen_steps = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)])
    w, t = np.zeros(len(names)), np.zeros((2, 2))
    speed = [np.zeros_like(w), np.zeros_like(t)]
    size = [np.full_like(w, 1e-8), np.full_like(t, 1e-8)]
    for _ in range(rounds):
        own = np.stack([np.zeros(real.shape), x @ w], axis=2) * real[:, :, None]
        # Log sums over the labels before and behind each block; padding adds nothing.
        ahead, behind = own.copy(), np.zeros_like(own)
        for i in range(1, longest):
            more = np.logaddexp.reduce(ahead[:, i - 1, :, None] + t, axis=1) + own[:, i]
            ahead[:, i] = np.where(real[:, i, None], more, ahead[:, i - 1])
        for i in range(longest - 2, -1, -1):
            more = np.logaddexp.reduce(t + (own[:, i + 1] + behind[:, i + 1])[:, None, :], axis=2)
            behind[:, i] = np.where(real[:, i + 1, None], more, 0.0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        chance = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * real
        pair = ahead[:, :-1, :, None] + t + (own[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None]
        expected = (np.exp(pair) * both[:, :, None, None]).sum(axis=(0, 1))
        slopes = [
            np.einsum("pif,pi->f", x, y * real - chance) / len(pages) - penalty * w,
            (seen_steps - expected) / len(pages) - penalty * t,
        ]
        for value, slope, v, s in zip((w, t), slopes, speed, size, strict=True):
            v += 0.1 * (slope - v)
            s += 0.02 * (slope**2 - s)
            value += 0.1 * v / np.sqrt(s)
    return Model(dict(zip(names, w.tolist(), strict=True)), tuple(map(tuple, t.tolist())))


def training_pages(count: int = 500, seed: int = 1) -> Iterator[str]:
    """Made-up pages in common layouts; an attribute `data-main` marks their main text."""
    draw = random.Random(seed)
    pick = draw.choice

    def words(least: int, most: int, end: str = "") -> str:
        some = ("".join(pick("bcdfglmnprst") + pick("aeiou") for _ in range(draw.randint(1, 4))) for _ in range(draw.randint(least, most)))
        return " ".join(some).capitalize() + end

    def links(tag: str) -> str:
        items = "".join(f'<li><a href="/x">{words(1, 3)}</a></li>' for _ in range(draw.randint(2, 8)))
        return f"<{tag}><ul>{items}</ul></{tag.split()[0]}>"

    def part(*names: str) -> str:
        return f'div {pick(("class", "id"))}="{pick(names)}"'

    def wrap(tag: str, inner: str) -> str:
        return f"<{tag}>{inner}</{tag.split()[0]}>"

    def text(least: int = 1, most: int = 3) -> str:
        return "".join(f"<p>{words(3, 60, pick('..!?'))}</p>" for _ in range(draw.randint(least, most)))

    def side() -> str:
        return pick((
            lambda: links(pick(("nav", "aside", "div", part("sidebar", "menu", "related", "share-buttons", "tags")))),
            lambda: wrap(pick(("aside", part("ad", "advert", "promo-box", "sponsored", "banner"))), words(3, 20, pick((".", "")))),
            lambda: wrap(part("cookie-notice", "consent", "notice", "newsletter", "alert"), text(1, 2)),
            lambda: wrap("form", f"<label>{words(1, 4)}</label><input name=q><button>{words(1, 2)}</button>"),
            lambda: wrap(pick(("aside", part("sidebar", "widget"))), f"<h3>{words(1, 4)}</h3>" + text()),
        ))()

    def comments() -> str:
        one = "".join(wrap(part("comment", "reply"), f"<b>{words(1, 2)}</b>" + text(1, 2)) for _ in range(draw.randint(1, 4)))
        return wrap(pick(("section ", "div ")) + f'class="{pick(("comments", "discussion", "comment-list", "responses reply"))}"', f"<h3>{words(1, 2)}</h3>" + one)

    def body() -> str:
        parts = [f"<h1>{words(2, 12, pick(('', '.')))}</h1>"] if draw.random() < 0.8 else []
        for _ in range(draw.randint(1, 8)):
            parts.append(pick((
                lambda: text(1, 4), lambda: text(1, 4), lambda: text(1, 4),
                lambda: f"<p>{words(1, 2, '.')}</p>",
                lambda: f"<h2>{words(1, 6)}</h2>" + text(1, 2),
                lambda: "<ul>" + "".join(f"<li>{words(2, 20)}</li>" for _ in range(3)) + "</ul>",
                lambda: f"<blockquote>{words(5, 30, '.')}</blockquote>",
                lambda: f"<p>{words(4, 20)} <a href=/y>{words(1, 4)}</a> {words(3, 9, '.')}</p>",
                lambda: f"<table><tr><td>{words(1, 3)}</td><td>{words(1, 3)}</td></tr></table>",
                lambda: f"<pre>{words(3, 12)}</pre>",
            ))())
        return "".join(f"<div data-main>{p}</div>" if draw.random() < 0.2 else re.sub(r"^<(\w+)", r"<\1 data-main", p) for p in _single(parts))

    for _ in range(count):
        article = body()
        if draw.random() < 0.3:
            article += side()
        if draw.random() < 0.3:
            article += comments()
        article = wrap(pick(("article", "article", "main", "section", "div", part("content", "post-body", "entry", "story", "main"))), article)
        top = wrap(pick(("header", part("header", "masthead"))), f"<a href=/>{words(1, 3)}</a>" + links("nav")) if draw.random() < 0.6 else links("nav")
        foot = wrap(pick(("footer", part("footer"))), f"&copy; {words(1, 4)} &middot; {words(2, 15, '.')}")
        before = "".join(side() for _ in range(draw.randint(0, 3)))
        after = "".join(side() for _ in range(draw.randint(0, 3))) + (comments() if draw.random() < 0.3 else "")
        yield f"<html><head><title>{words(2, 6)}</title></head><body>{top}{before}{article}{after}{foot}</body></html>"


def _single(parts: list[str]) -> Iterator[str]:
    """Top-level elements one by one, so that each can carry its own label."""
    for part in parts:
        yield from re.findall(r"<(?:p|h\d)>.*?</(?:p|h\d)>|<(?:ul|table|blockquote|pre)>.*?</(?:ul|table|blockquote|pre)>", part)


def default_model() -> Model:
    return train([leaf_blocks(page) for page in training_pages()])


def extract_main_text(pages: DataFrame, model: Model | None = None, key: str = "page_id", html: str = "html") -> DataFrame:
    """(key, text): the main text of each page, its blocks parted by an empty line.

    White space within a block becomes one space. Pages without main text and NULL pages
    give an empty text. Repeated rows give repeated results.
    """
    model = model or default_model()
    columns = pages.select(key, html)

    def text(page: object, source: str | None) -> tuple[object, str]:
        blocks = leaf_blocks(source)
        return page, "\n\n".join(b.text for b, main in zip(blocks, model.decode(blocks), strict=True) if main)

    return map_rows(columns, text, f"`{key}` {columns.schema[0].dataType.simpleString()}, text string")
