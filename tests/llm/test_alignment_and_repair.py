"""Token alignment, conversation repair and fingerprints on small made-up rows, against brute force."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from loanlake.llm import conversations, jobs, simhash, token_alignment

# Texts made for the test: marks next to letters, odd white space, names of special tokens, marks of pieces.
ODD_TEXTS = [
    None, "", " ", "a", "don't stop.", "x²; é and é", "two  blanks ", "a \nb\n\n c", "<|endoftext|> <s>", "a▁b",
    "日本語 🙂‍🙂", "tab\there", "It's 12.5 %, isn't it?", "don't stop.",
]


@pytest.fixture(scope="module")
def tokenizers():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in (jobs.BYTE_TOKENIZER, jobs.PIECE_MODEL)]


@pytest.fixture(scope="module")
def pair(tokenizers):
    return token_alignment.Pair(*tokenizers)


def test_common_ends_equal_set_intersection():
    draw = random.Random(1)
    for _ in range(2000):
        last = draw.randint(1, 90)
        a = sorted({v for v in range(1, last) if draw.random() < 0.7} | {last})
        b = sorted({v for v in a if draw.random() < 0.95} | {v for v in range(1, last) if draw.random() < 0.05} | {last})
        shared = sorted(set(a) & set(b))
        at_a, at_b = token_alignment.common_ends(np.array(a), np.array(b))
        assert at_a.tolist() == [a.index(v) for v in shared] and at_b.tolist() == [b.index(v) for v in shared]


def library_ids(pair, text):
    return pair.byte_level.encode(" " + text, add_special_tokens=False).ids, pair.pieces.encode(text, num_threads=1)


def test_looked_up_words_have_the_libraries_ids(pair):
    draw = random.Random(2)
    parts = ["a", "don", "'t", "'", ".", "..", "\n", " ", " ", " ", "  ", "é", "_", "12", "日本", "-", "(", "ll", "St.", "²"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(1, 12)))
        a, b, _ = pair.encode(text)
        assert (a.tolist(), b.tolist()) == library_ids(pair, text)


def plain_groups(pair, text):
    """Groups of tokens by a search for every common end, and their last pairs of ids."""
    a, b = library_ids(pair, text)
    if any(b"".join(of[i] for i in ids) != b" " + text.encode() for of, ids in ((pair.bytes_a, a), (pair.bytes_b, b))):
        return [], [], []
    ends = [np.cumsum([len(of[i]) for i in ids]).tolist() for of, ids in ((pair.bytes_a, a), (pair.bytes_b, b))]
    groups, start = [], (0, 0)
    for end in sorted(set(ends[0]) & set(ends[1])):
        stop = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((a[start[0] : stop[0]], b[start[1] : stop[1]]))
        start = stop
    return a, b, groups


def test_aligned_documents(spark, tokenizers, pair):
    long = "word, and another one. " * 3000 + "end"
    texts = [*ODD_TEXTS, long]
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in enumerate(texts)], "doc_id long, text string, links string, n_a int")
    aligned = token_alignment.align_tokens(docs, *tokenizers).checkpoint()
    rated = {r.doc_id: r for r in token_alignment.rate_links(aligned, token_alignment.link_counts(aligned)).collect()}
    plain = [plain_groups(pair, t or "") if t else ([], [], []) for t in texts]
    counts = Counter((a[-1], b[-1]) for _, _, groups in plain for a, b in groups)
    for i, (a, b, groups) in enumerate(plain):
        links = [(x[-1], y[-1]) for x, y in groups]
        best = [n == max(m for (_, q), m in counts.items() if q == p[1]) for p in links for n in [counts[p]]]
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        expect = (i, len(a), len(b), len(groups), written, len(links), sum(best), sum(counts[p] for p in links))
        assert tuple(rated[i]) == expect
    assert rated[len(texts) - 1].n_links > 10_000
    empty = token_alignment.align_tokens(docs.limit(0), *tokenizers)
    assert token_alignment.rate_links(empty, token_alignment.link_counts(empty)).count() == 0


USABLE = re.compile("(s?(ua)+)?$")


def plain_repair(roles, faults):
    """The best of all ways to edit the turns."""
    best = [(4 * len(roles), "D" * len(roles))]

    def go(i, inserted, audit, cost, order):
        if cost > best[0][0]:
            return
        if i == len(roles):
            if USABLE.match(order):
                best[0] = min(best[0], (cost, audit))
        else:
            go(i + 1, 0, audit + "D", cost + 4, order)
            if faults[i] in "t-":
                more = 3 if faults[i] == "t" else 0
                go(i + 1, 0, audit + "K", cost + more, order + roles[i])
                for role in "ua":
                    go(i + 1, 0, audit + "R", cost + more + 3, order + role)
        if inserted < 3:
            for role in "ua":
                go(i, inserted + 1, audit + "I", cost + 3, order + role)

    go(0, 0, "", 0, "")
    return best[0]


def test_cheapest_edits_are_the_best_of_all():
    draw = random.Random(3)
    for size in range(5):
        for _ in range(150):
            roles = "".join(draw.choice("suaux ") for _ in range(size))
            faults = "".join(draw.choice("---tbd") for _ in range(size))
            cost, audit = conversations.cheapest_edits(roles, faults)
            assert (cost, audit) == plain_repair(roles, faults)
            order = "".join(r[0] for r, _ in conversations.repaired([(r, "") for r in roles], audit))
            assert USABLE.match(order)


def test_repaired_turns(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."),
        (2, 1, "assistant", "Yes."), (2, 4, "user", "And"), (2, 4, "user", "And"),
        (3, None, None, None), (3, None, "system", "Be brief."), (3, 7, "user", "Why?"), (3, 8, "user", "Because."),
        (None, 1, "user", "Who?"),
    ]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    got = {r.conv_id: r for r in conversations.repair_turns(turns).collect()}
    assert tuple(got[1])[1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert tuple(got[2])[1:8] == (2, 0, 1, 1, 1, *plain_repair("auu", "-td"))
    assert tuple(got[3])[1:6] == (0, 1, 0, 0, 2)
    assert [tuple(t) for t in got[3].repaired] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "Because.")]
    assert [tuple(t) for t in got[None].repaired] == [("user", "Who?"), ("assistant", "")]
    assert conversations.repair_turns(turns.limit(0)).count() == 0
    many = spark.createDataFrame([(1, i, "ua"[i % 2], f"{i}.") for i in range(3000)], "conv_id long, turn long, role string, text string")
    assert conversations.repair_turns(many).first().audit == "K" * 3000


def plain_fingerprint(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", words)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups_of(values, radius=3):
    """Each item's smallest linked item, by comparing all pairs."""
    roots = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= radius and roots[i] != roots[j]:
                low, high = sorted((roots[i], roots[j]))
                roots = [low if r == high else r for r in roots]
    return roots


def test_fingerprint_groups(spark):
    draw = random.Random(4)
    texts = ["", None, "One", "one", "two words", "\x0b ", "É é 日本 a"]
    for _ in range(12):
        words = ["".join(draw.choice("abcdefgh") for _ in range(4)) for _ in range(60)]
        texts += [" ".join(words[:k] + ["New"] + words[k:]) for k in (0, 30, 60)] + [" ".join(words).upper()]
    texts += ["same text in many rows"] * 50 + ["long text " * 50_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "One", 1)], "doc_id long, text string, value int")
    values = [plain_fingerprint(t) for t in texts]
    roots = plain_groups_of(values)
    got = simhash.link_fingerprints(docs).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        if r.doc_id is not None:
            assert (r.fingerprint, r.component_id) == (f"{values[r.doc_id]:016x}", roots[r.doc_id])
    assert simhash.link_fingerprints(docs.limit(0)).count() == 0


def test_tiles_lose_no_link(spark):
    draw = random.Random(5)
    values = {draw.getrandbits(64) for _ in range(150)}
    for v in list(values)[:100]:  # chains of neighbours, each a few bits away from the last
        for _ in range(4):
            v ^= sum({1 << draw.randrange(64) for _ in range(draw.randint(1, 4))})
            values.add(v)
    values = sorted(values)
    rows = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "value long")
    place = {int(np.uint64(v).view(np.int64)): i for i, v in enumerate(values)}
    roots = list(range(len(values)))
    for r in simhash.near_pairs(rows, tile=3).collect():
        low, high = sorted((roots[place[r.a]], roots[place[r.b]]))
        roots = [low if x == high else x for x in roots]
    assert roots == plain_groups_of(values)
