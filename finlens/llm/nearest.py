"""Nearest neighbours by inner product: vantage-point trees over shards of the vectors.

A vector gains one coordinate that lifts all vectors of a shard to the same
length; the closest lifted vector is then the one with the largest inner
product, so a metric tree applies.  A node splits its vectors at the median
distance from a vantage point, and the triangle inequality tells which halves
can't hold anything nearer than what a query has found.  ``relax`` multiplies
those lower bounds: 1 gives exact search, more gives fewer visits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlens.sources.tables import Tables

SHARD = 8192
LEAF = 256


class VantageTree:
    """A tree over the distinct vectors of one shard; equal vectors share a leaf entry."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        order = np.lexsort((ids, *vectors.T[::-1]))
        ids, vectors = ids[order], vectors[order]
        new = np.ones(len(ids), dtype=bool)
        new[1:] = (vectors[1:] != vectors[:-1]).any(axis=1)
        self.first, self.ids = np.append(np.flatnonzero(new), len(ids)), ids
        self.vectors = vectors[new]
        square = (self.vectors ** 2).sum(axis=1)
        self.square = square.max(initial=0.0)
        self.lifted = np.column_stack([self.vectors, np.sqrt(np.maximum(self.square - square, 0))])
        self.leaf = leaf
        self.root = self._build(np.arange(len(self.vectors)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= self.leaf:
            return rows
        centre = self.lifted[rows[0]]
        distance = np.sqrt(((self.lifted[rows] - centre) ** 2).sum(axis=1))
        order = np.argsort(distance, kind="stable")
        half = len(rows) // 2
        near, far = order[:half], order[half:]
        return centre, distance[near[-1]], distance[far[0]], self._build(rows[near]), self._build(rows[far])

    def search(self, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """The k best entries of each query: products and entry numbers (-1 where there are fewer)."""
        best = np.full((len(queries), k), -np.inf)
        entry = np.full((len(queries), k), -1)
        lifted = np.column_stack([queries, np.zeros(len(queries))])
        reach = self.square + (queries ** 2).sum(axis=1)  # squared distance = reach - 2 * product

        def scan(rows: np.ndarray, who: np.ndarray) -> None:
            products = np.concatenate([best[who], queries[who] @ self.vectors[rows].T], axis=1)
            entries = np.concatenate([entry[who], np.broadcast_to(rows, (len(who), len(rows)))], axis=1)
            top = np.argpartition(-products, k - 1, axis=1)[:, :k] if products.shape[1] > k else np.arange(k)[None].repeat(len(who), 0)
            best[who] = np.take_along_axis(products, top, axis=1)
            entry[who] = np.take_along_axis(entries, top, axis=1)

        def visit(node, who: np.ndarray) -> None:
            """Every query searches the half it lies in first, then the other half if that may hold better entries."""
            if not len(who):
                return
            if isinstance(node, np.ndarray):
                scan(node, who)
                return
            centre, inner, outer, near, far = node
            distance = np.sqrt(((lifted[who] - centre) ** 2).sum(axis=1))
            inside = distance <= (inner + outer) / 2
            visit(near, who[inside])
            visit(far, who[~inside])
            worst = np.sqrt(np.maximum(reach[who] - 2 * best[who].min(axis=1), 0))
            visit(far, who[inside & ((outer - distance) * relax <= worst)])
            visit(near, who[~inside & ((distance - inner) * relax <= worst)])

        visit(self.root, np.arange(len(queries)))
        return best, entry


def search_shard(base_ids: np.ndarray, base: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int, relax: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of query and neighbour with their products: each query's k best of the shard, itself left out.

    Products are summed in one fixed order, so equal vectors tie exactly.
    """
    tree = VantageTree(base_ids, base)
    _, entry = tree.search(queries, k + 1, relax)
    q, slot = np.nonzero(entry >= 0)
    e = entry[q, slot]
    copies = np.minimum(tree.first[e + 1] - tree.first[e], k + 1)  # the smallest ids of equal vectors
    product = (queries[q] * tree.vectors[e]).sum(axis=1).repeat(copies)
    at = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies) + tree.first[e].repeat(copies)
    q, found = q.repeat(copies), tree.ids[at]
    keep = query_ids[q] != found
    q, found, product = q[keep], found[keep], product[keep]
    order = np.lexsort((found, -product, q))
    q, found, product = q[order], found[order], product[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    keep = rank < k
    return query_ids[q[keep]], found[keep], product[keep]


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding without vectors that are NULL, empty, zero, or hold NULL or non-finite parts."""
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), v.cast("array<double>").alias("embedding"))
            .filter(v.isNotNull() & finite & F.exists(v, lambda x: x != 0)))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.0,
                    shard: int = SHARD, block: int = SHARD) -> DataFrame:
    """Each query's k nearest vectors: query_id, rank (from 1), vec_id, score.

    Both inputs hold vec_id and embedding; a query doesn't find its own vec_id,
    and only vectors of the same length meet.  Vectors are dealt into shards of
    about ``shard`` rows and queries into blocks of about ``block``, and one
    task at a time holds one shard and one block.  Ties go to the smaller
    vec_id.  A query without any candidate has no rows.
    """
    base, asked = usable(vectors), usable(queries)
    shards = max(1, -(-base.count() // shard))
    blocks = max(1, -(-asked.count() // block))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .withColumn("width", F.size("embedding")))

    schema = "query_id long, vec_id long, score double"

    def columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table.column("embedding").combine_chunks()
        flat = flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat
        return table.column("vec_id").to_numpy(), flat.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = ([], [], [])
        if len(left) and len(right):
            found = search_shard(*columns(left), *columns(right), k, relax)
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], pa.float64())})

    keys = ("shard", "block", "width")
    pairs = (dealt(base, "shard", shards, "block", blocks).groupBy(*keys)
             .cogroup(dealt(asked, "block", blocks, "shard", shards).groupBy(*keys))
             .applyInArrow(run, schema))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (pairs.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, sf_dir: str, relax: float = 1.1) -> DataFrame:
    """The 20 nearest of every twentieth vector among all vectors."""
    vectors = Tables(spark, sf_dir).embeddings
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 20 == 0), 20, relax)
