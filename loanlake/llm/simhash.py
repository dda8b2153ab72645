"""Groups of documents whose SimHash fingerprints are almost equal.

A fingerprint has 64 bits. Bit i is set if it is set in more than half of the hashes of the
document's three-word shingles, so texts that share most shingles have fingerprints that differ
in few bits.

All different fingerprints are compared exactly, tile by tile, with numpy. Fingerprints whose
numbers of set bits differ by more than the radius can't be within it. That also holds for the
sum over the four quarters of the fingerprint, which rules out far more. So a tile holds
fingerprints with the same four counts, and only tiles whose counts lie within the radius meet:
about one pair in twenty. A tile pair returns no more links than it needs to connect what is
linked in it, so large groups of near copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loanlake.llm.rows import map_rows
from loanlake.operators.components import connected_components
from loanlake.session import fresh_dir

SHINGLE = 3
SEED = 42
RADIUS = 3
QUARTERS = 4
QUARTER_BITS = 16
# Fingerprints per tile, and how many pairs of a tile pair are compared at once.
TILE = 4096
PAIRS_AT_A_TIME = 1 << 20
HASHES_AT_A_TIME = 1 << 16
# A fingerprint that stands for more than one in so many rows is joined back by broadcast.
HOT_SHARE = 1000


def fingerprint(text: str | None) -> int:
    """The text's fingerprint as a signed 64-bit number.

    Words are parted by ASCII white space and compared without the case of A to Z. Repeated
    shingles count each time. A text of fewer than three words is one shingle; without words
    the fingerprint is zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(SHINGLE, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - last)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_A_TIME):
        block = hashes[at : at + HASHES_AT_A_TIME].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def _merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots after linking the items a[i] and b[i]; the smallest item of a group is its root."""
    while len(a):
        low = np.minimum(roots[a], roots[b])
        apart = roots[a] != roots[b]
        np.minimum.at(roots, roots[a], low)
        np.minimum.at(roots, roots[b], low)
        while (roots != roots[roots]).any():
            roots = roots[roots]
        a, b = a[apart], b[apart]
    return roots


def near_links(tile: np.ndarray, other: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever pairs of one fingerprint from each tile within the radius connect."""
    roots = np.arange(len(tile) + len(other))
    step = max(1, PAIRS_AT_A_TIME // len(other))
    for at in range(0, len(tile), step):
        a, b = np.nonzero(np.bitwise_count(tile[at : at + step, None] ^ other[None, :]) <= radius)
        roots = _merge(roots, a + at, b + len(tile))
    linked = np.nonzero(roots != np.arange(len(roots)))[0]
    both = np.concatenate([tile, other])
    return both[linked], both[roots[linked]]


def _quarters(value: str) -> Column:
    """How many bits are set in each quarter of the fingerprint."""
    parts = [F.shiftrightunsigned(value, QUARTER_BITS * i).bitwiseAND(2**QUARTER_BITS - 1) for i in range(QUARTERS)]
    return F.array(*(F.bit_count(p) for p in parts))


def _steps(radius: int) -> Column:
    """Differences between the counts of two tiles that can hold a link, for one of both directions."""
    steps = [s for s in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, s)) <= radius]
    return F.array(*(F.array(*map(F.lit, s)) for s in steps if s >= (0,) * QUARTERS))


def near_pairs(values: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """(a, b): links that connect all fingerprints within the radius of each other. values: (value), each once."""
    counted = values.select("value", _quarters("value").alias("counts"))
    # At most 17^4 rows, as each quarter has 0 to 16 bits set.
    cells = F.broadcast(counted.groupBy("counts").agg(F.ceil(F.count("*") / tile).cast("int").alias("parts")))
    tiles = counted.join(cells, "counts").groupBy("counts", F.pmod(F.xxhash64("value"), "parts").alias("part"))
    tiles = tiles.agg(F.collect_list("value").alias("tile"))
    path = fresh_dir(values.sparkSession, "tiles")
    tiles.write.parquet(path)
    tiles = values.sparkSession.read.parquet(path)

    sent = tiles.select(
        F.col("counts").alias("from_counts"), F.col("part").alias("from_part"), F.col("tile").alias("other"),
        F.explode(_steps(radius)).alias("step"),
    ).withColumn("counts", F.zip_with("from_counts", "step", lambda x, y: x + y))
    sent = sent.join(cells, "counts").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    # Two tiles with the same counts meet once; a tile also meets itself.
    sent = sent.where((F.col("counts") != F.col("from_counts")) | (F.col("part") >= F.col("from_part")))
    met = sent.select("counts", F.col("part").cast("long").alias("part"), "other").join(tiles, ["counts", "part"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                near_links(*(side.values.to_numpy().view(np.uint64) for side in pair), radius)
                for pair in zip(*batch.columns, strict=True)
            ]
            columns = [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b"])

    return met.select("tile", "other").mapInArrow(compare, "a long, b long")


def link_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", radius: int = RADIUS) -> DataFrame:
    """(key, fingerprint, component_id): each document's fingerprint as 16 hex digits, and its group.

    Documents link if their fingerprints differ in at most `radius` bits. component_id is the
    smallest key reachable by links, the own one included. NULL and empty texts have the
    fingerprint zero and link like any other. Rows that repeat a key each return a row; a row
    with a NULL key links too, but can't name a group.
    """
    spark = docs.sparkSession
    key_type = docs.select(key).schema[0].dataType.simpleString()
    path = fresh_dir(spark, "fingerprints")
    map_rows(docs.select(key, text), lambda k, t: (k, fingerprint(t)), f"doc {key_type}, value long").write.parquet(path)
    rows = spark.read.parquet(path)

    values = rows.groupBy("value").agg(F.min("doc").alias("first"), F.count("*").alias("n")).checkpoint()
    groups = connected_components(near_pairs(values.select("value"), radius)).toDF("value", "component")
    groups = values.join(groups, "value", "left").withColumn("component", F.coalesce("component", "value"))
    firsts = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(firsts, "component").select("value", "n", "component_id").checkpoint()

    # Fewer than HOT_SHARE fingerprints can each stand for more than one in HOT_SHARE rows.
    hot = named.where(F.col("n") > rows.count() / HOT_SHARE).select("value", F.struct("component_id").alias("hot"))
    rows = rows.join(F.broadcast(hot), "value", "left")
    of_hot = rows.where("hot is not null").select("doc", "value", "hot.component_id")
    others = rows.where("hot is null").join(named, "value").select("doc", "value", "component_id")
    return of_hot.unionByName(others).select(
        F.col("doc").alias(key), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id"
    )
