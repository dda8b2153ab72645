"""Linking documents whose sets of word shingles are alike (Jaccard join).

Two documents link when their sets of five-word shingles have a Jaccard similarity of 0.8
or more. Shingles are put into one order for all documents, rare ones first. A set of n
shingles can miss at most n/5 of them in a partner, so partners share one of the first
n/5 + 1. Indexing these prefixes finds every link.

A frequent shingle, such as one of a phrase that many pages carry, would propose too many
pairs. Where the rare shingles don't fill the prefix, it is extended by g + 1 shingles:
partners then share g + 1 of them. The frequent ones are dealt into g groups, so two shared
ones meet in a group, and pairs of shingles of one group are indexed in place of single
ones. Which shingles count as frequent changes the work only, never the links.

Before two sets are compared, their parity bitmaps are: every shingle flips one bit, so the
bits that differ bound the shingles that differ, and most unrelated pairs end there.

Documents with equal sets are one node. For each index entry all nodes are first compared
with its smallest node only, which settles groups of near copies in linear time. Pairs that
this leaves in different components are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from loanlake.operators.components import connected_components
from loanlake.session import fresh_dir

WORDS = 5
# Shared shingles per hundred of both sets together.
SIMILARITY = 80
# A shingle is frequent if the blocks that hold it more than once hold it so often in all.
FREQUENT = 4
MOST_FREQUENT = 500_000  # 4 MB for each task; further ones count as rare
PARITY_BITS = 1024
# Large sets also get a larger bitmap, as they would set the small one at random.
LARGE_SET = 1500
LARGE_BITS = 16_384
BLOCK_CHARS = 4_000_000
BROADCAST_ROWS = 1_000_000  # of one id each

_MIX = [np.uint64(x | 1) for x in np.random.default_rng(5).integers(1 << 62, (1 << 63) - 1, 8)]


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * _MIX[5]
    return x ^ x >> np.uint64(29)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; of the whole text if it has fewer words."""
    # bytes.lower() and bytes.split() change and part by ASCII characters only
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = _scramble(total + hashes[i : i + len(total)] * _MIX[i])
    return np.unique(total + np.uint64(size))


def signatures(have: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Index entries of a set; partners have one in common. Sets below four have none."""
    n = len(have)
    missing = n - -(-SIMILARITY * n // 100)
    if 100 * n < SIMILARITY * (n + 1):  # only an equal set is a partner
        return have[:0]
    place = np.searchsorted(frequent, have)
    known = np.zeros(n, bool)
    inside = place < len(frequent)
    known[inside] = frequent[place[inside]] == have[inside]
    rare, common = have[~known], have[known]
    if len(rare) > missing:
        return rare[: missing + 1]
    found = [rare]
    # A pair's number of groups follows the smaller set, which has this set's size or less.
    for groups in {_groups(-(-SIMILARITY * n // 100)), _groups(n)}:
        some = common[: missing + groups + 1 - len(rare)]
        group = _scramble(some) % np.uint64(groups)
        order = np.argsort(group, kind="stable")
        some, group = some[order], group[order]
        for step in range(1, len(some)):
            same = group[step:] == group[:-step]
            if not same.any():
                break
            found.append(_scramble(some[:-step][same] * _MIX[6] + some[step:][same] * _MIX[7] + np.uint64(groups)))
    return np.unique(np.concatenate(found))


def parities(have: np.ndarray, bits: int) -> np.ndarray:
    """Bits as 64-bit numbers; each shingle flips the bit that its hash names."""
    odd = np.bincount((have >> np.uint64(20)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _groups(n: int) -> int:
    """A power of two, at most an eighth of n."""
    return 1 << max(0, (n // 8).bit_length() - 1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of about BLOCK_CHARS characters, with the shingles of each row."""
    for batch in batches:
        first, size, held = 0, 0, []
        for row, text in enumerate(batch.column(batch.num_columns - 1)):
            value = text.as_py()
            held.append(shingles(value))
            size += len(value or "")
            if size >= BLOCK_CHARS or row + 1 == batch.num_rows:
                yield batch.slice(first, row + 1 - first), held
                first, size, held = row + 1, 0, []


def _count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, sets in _blocks(batches):
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        often = counts > 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(values[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "n"]
        )


def frequent_shingles(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Sorted hashes of the most frequent shingles, MOST_FREQUENT at most."""
    counts = docs.select(text).mapInArrow(_count_repeats, "shingle long, n long")
    top = counts.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT)
    found = top.orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).select("shingle").toArrow()
    return np.sort(found.column(0).to_numpy().view(np.uint64))


def link_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id): per row the size of its set and its group of linked documents.

    Words are parted by ASCII white space and compared without the case of A to Z. A text of
    fewer than five words is one shingle; an empty or NULL text has none and links with
    nothing. component_id is the smallest key reachable by links, the own one included.
    Rows that repeat a key are one node and each return a row; a NULL key has component NULL.
    Sets are compared by 64-bit hashes of their shingles.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _blocks(batches):
            entries = [signatures(s, frequent.value).view(np.int64) for s in sets]
            ends = np.array([0] + [len(e) for e in entries]).cumsum()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(entries))),
                    pa.array([parities(s, PARITY_BITS) for s in sets], pa.list_(pa.int64())),
                    pa.array(
                        [parities(s, LARGE_BITS) if len(s) >= LARGE_SET else None for s in sets], pa.list_(pa.int64())
                    ),
                ],
                names=["doc", "n", "digest", "entries", "bits", "more_bits"],
            )

    key_type = docs.schema["doc"].dataType.simpleString()
    path = fresh_dir(spark, "shingles")
    columns = "n long, digest binary, entries array<long>, bits array<long>, more_bits array<long>"
    docs.mapInArrow(describe, f"doc {key_type}, {columns}").write.parquet(path)
    sets = spark.read.parquet(path)

    nodes = sets.where("n > 0 and doc is not null").groupBy("digest").agg(F.min("doc").alias("node"))
    copies = sets.where("n > 0").select("doc", "digest").join(nodes, "digest").checkpoint()
    # Copies have equal entries, so those of the smallest document stand for all.
    later = copies.where("node < doc").select("doc", "digest").distinct()
    single = sets.join(later, ["doc", "digest"], "left_anti")
    index = single.select(F.col("doc").alias("node"), F.explode("entries").alias("entry"))
    shared = index.groupBy("entry").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    members = index.join(shared.select("entry", "first"), "entry").select("entry", "first", "node").checkpoint()
    sizes = sets.select("doc", "n", "bits", "more_bits")

    stars = members.where("node > first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    linked = _verify(docs, stars, sizes).checkpoint()

    groups = connected_components(linked)
    placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_entries = placed.groupBy("entry").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    rest = placed.where("node > first").join(open_entries, "entry", "left_semi")
    rest = rest.join(sizes.select(F.col("doc").alias("node"), "n", "bits"), "node")
    one, two = rest.alias("one"), rest.alias("two")
    pairs = one.join(
        two,
        (F.col("one.entry") == F.col("two.entry"))
        & (F.col("one.node") < F.col("two.node"))
        & (F.col("one.component") != F.col("two.component"))
        & _near("one.n", "two.n", "one.bits", "two.bits"),
    )
    pairs = pairs.select(F.col("one.node").alias("a"), F.col("two.node").alias("b")).distinct()
    same_set = copies.select(F.col("node").alias("a"), F.col("doc").alias("b"))
    links = linked.unionByName(_verify(docs, pairs, sizes)).unionByName(same_set)
    groups = connected_components(links)
    return (
        sets.select(F.col("doc").alias("node"), "n")
        .join(groups, "node", "left")
        .select(
            F.col("node").alias(key),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )


def _flipped(a: str, b: str) -> Column:
    """How many bits of two bitmaps differ."""
    differing = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differing, F.lit(0), lambda total, x: total + x)


def _most(n_a: str, n_b: str) -> Column:
    """In how many shingles sets of these sizes can differ at most and still be alike."""
    return (F.col(n_a) + F.col(n_b)) * (100 - SIMILARITY) / (100 + SIMILARITY)


def _near(n_a: str, n_b: str, bits_a: str, bits_b: str) -> Column:
    """Whether sizes and bitmaps leave it possible that two sets are alike."""
    most = _most(n_a, n_b)
    return (F.abs(F.col(n_a) - F.col(n_b)) <= most) & (_flipped(bits_a, bits_b) <= most)


def _verify(docs: DataFrame, pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """The pairs (a, b) of documents whose shingle sets are alike, by their whole texts."""
    small, large = sizes.select("doc", "n", "bits"), sizes.where("more_bits is not null").select("doc", "more_bits")
    pairs = pairs.join(small.toDF("a", "n_a", "bits_a"), "a").join(small.toDF("b", "n_b", "bits_b"), "b")
    pairs = pairs.where(_near("n_a", "n_b", "bits_a", "bits_b")).select("a", "b", _most("n_a", "n_b").alias("differ"))
    pairs = pairs.join(large.toDF("a", "more_a"), "a", "left").join(large.toDF("b", "more_b"), "b", "left")
    pairs = pairs.where(F.coalesce(_flipped("more_a", "more_b"), F.lit(0)) <= F.col("differ"))
    pairs = pairs.select("a", "b").checkpoint()
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct().checkpoint()
    if needed.count() <= BROADCAST_ROWS:
        needed = F.broadcast(needed)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _blocks(batches):
            ends = np.array([0] + [len(s) for s in sets]).cumsum()
            values = pa.array(np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], names=["doc", "has"]
            )

    key_type = docs.schema["doc"].dataType.simpleString()
    sets = docs.join(needed, "doc", "left_semi").mapInArrow(hashes, f"doc {key_type}, has array<long>")
    left, right = sets.toDF("a", "has_a"), sets.toDF("b", "has_b")
    both = F.size(F.array_intersect("has_a", "has_b"))
    either = F.size("has_a") + F.size("has_b") - both
    return pairs.join(left, "a").join(right, "b").where(both * 100 >= either * SIMILARITY).select("a", "b")


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that are the smallest of their group of linked ones, with all columns."""
    groups = link_documents(docs, key, text)
    copies = groups.where(F.col("component_id") < F.col(key)).select(F.col(key).alias("copy")).distinct()
    return docs.join(copies, docs[key] == copies["copy"], "left_anti")
