"""Exact search for the vectors with the highest inner product, by pivot tables.

Distances from every vector to some pivots are computed once. By the triangle inequality
the distance of query and candidate is at least the difference of their distances to any
pivot, and the largest such difference bounds the inner product from above. Candidates are
scored in the order of that bound until it falls below the k-th best score found, so the
result is exact.

Queries and candidates are dealt into blocks of bounded size, and every pair of blocks is
one group of work. The best of each block then meet by query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanlake.session import fresh_dir

PIVOTS = 32
PIVOT_SAMPLE = 2_000  # vectors that the pivots are chosen from
CANDIDATES = 8_192  # in a block
QUERIES = 4_096
STEP = 128  # candidates scored between two looks at the bound


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next one is the farthest from those chosen."""
    chosen = [0]
    nearest = np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def best(
    queries: np.ndarray, query_rows: np.ndarray, query_far: np.ndarray,
    vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, far: np.ndarray, k: int,
) -> list[tuple[int, int, int]]:
    """(query number, position of the vector, score) of the k best vectors of each query."""
    found = []
    sizes = (vectors.astype(np.float64) ** 2).sum(axis=1)
    for number, query in enumerate(queries):
        size = float((query.astype(np.float64) ** 2).sum())
        apart = np.abs(far - query_far[number]).max(axis=1)
        # The last term covers the rounding of distances.
        bound = (size + sizes - apart**2) / 2 + 1 + 1e-9 * (size + sizes)
        order = np.argsort(-bound, kind="stable")
        order = order[rows[order] != query_rows[number]]
        top: list[tuple[int, int, int]] = []
        for start in range(0, len(order), STEP):
            if len(top) == k and bound[order[start]] < -top[-1][0]:
                break
            some = order[start : start + STEP]
            scores = vectors[some] @ query
            if len(top) == k:
                some, scores = some[scores >= -top[-1][0]], scores[scores >= -top[-1][0]]
            top = sorted(top + list(zip((-scores).tolist(), ids[some].tolist(), some.tolist(), strict=True)))[:k]
        found += [(number, at, -score) for score, _, at in top]
    return found


def top_products(
    vectors: DataFrame, queries: str, k: int = 10, key: str = "vec_id", vector: str = "embedding", scale: int = 1024
) -> DataFrame:
    """(query_id, rank, key, score): for each query row the k other rows with the highest score.

    `queries` is a condition on the columns that says which rows are queries. Components are
    multiplied by `scale` and rounded down, and the score is the integer inner product. Ties
    go to the smaller key. Rows without a vector, or with a component that is NULL or not
    finite, take no part. Vectors of different lengths are never compared. A row is no result
    of its own search, but another row with its key can be.
    """
    spark = vectors.sparkSession
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(usable & F.col(key).isNotNull()).select(
        F.col(key).alias("id"), whole.alias("v"), F.expr(queries).alias("asks")
    )
    rows = rows.withColumns({"size": F.size("v"), "row": F.monotonically_increasing_id()})
    sizes = {r["size"]: r["count"] for r in rows.groupBy("size").count().collect()}
    pivots = {}
    for size in sizes:
        sample = rows.where(F.col("size") == size).select("v").limit(PIVOT_SAMPLE).collect()
        pivots[size] = choose_pivots(np.array([r["v"] for r in sample], np.float64).reshape(len(sample), size), PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = [np.sqrt(((pivots[len(v)] - v) ** 2).sum(axis=1)) for v in batch.column("v").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(far, pa.list_(pa.float64()))], [*batch.schema.names, "far"])

    path = fresh_dir(spark, "pivots")
    kind = rows.schema["id"].dataType.simpleString()
    columns = f"id {kind}, v array<bigint>, asks boolean, size int, row bigint, far array<double>"
    rows.mapInArrow(measure, columns).write.parquet(path)
    table = spark.read.parquet(path)

    total = max(sizes.values(), default=0)
    asked = table.where("asks").count()
    parts, query_parts = 1 + total // CANDIDATES, 1 + asked // QUERIES

    def dealt(table: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        """Each row in its own part, once for every part of the other side."""
        own_part = F.pmod(F.xxhash64("row"), F.lit(own_parts)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other)
        return table.select("size", "id", "row", "v", "far", own_part, every)

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        def arrays(t: pa.Table) -> tuple[np.ndarray, ...]:
            v, far = (t[c].combine_chunks().flatten().to_numpy().reshape(len(t), -1) for c in ("v", "far"))
            return v, far, t["id"].to_numpy(), t["row"].to_numpy()

        hits: list[tuple[int, int, int]] = []
        if len(candidates) and len(queries):
            v, far, ids, rows = arrays(candidates)
            q, query_far, query_ids, query_rows = arrays(queries)
            hits = best(q, query_rows, query_far, v, ids, rows, far, k)
        at = np.array(hits, np.int64).reshape(-1, 3)
        names = ["query_id", "query_row", "id", "score"]
        if not len(at):
            return pa.table([pa.array([], pa.int64())] * 4, names)
        return pa.table([query_ids[at[:, 0]], query_rows[at[:, 0]], ids[at[:, 1]], at[:, 2]], names)

    grid = ["size", "part", "query_part"]
    candidates = dealt(table, "part", parts, "query_part", query_parts).groupBy(*grid)
    asking = dealt(table.where("asks"), "query_part", query_parts, "part", parts).groupBy(*grid)
    found = candidates.cogroup(asking).applyInArrow(search, "query_id long, query_row long, id long, score long")
    order = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
