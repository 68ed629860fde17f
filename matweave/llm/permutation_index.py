"""Nearest neighbours by permutations of pivots.

A few vectors serve as pivots.  Every vector is described by the order in which it
finds the pivots near, and posted in the file of its nearest one.  A query reads the
files of the pivots nearest to it, and more if these hold few vectors, ranks what it finds by the footrule distance of
the two orders (how far each pivot's place moves), and computes the inner product
for the best ranked only.

The vectors are dealt over shelves of a bounded size by a hash of their id, each with
inverted files of its own, so copies of one vector never fill a single shelf.  Blocks
of queries visit every shelf, and the best of all shelves are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Pivots, and how many of them lead the order that is compared.
PIVOTS, LEADING = 128, 64
#: Share of the files that a query reads, and of their vectors that it scores.
READ, SCORED = 0.875, 0.4
#: Vectors on a shelf and queries in a block, about.
SHELF, BLOCK = 8192, 2048


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null or zero, and only finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector, the place of every pivot in the order of nearness."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    out = np.empty(order.shape, np.int16)
    np.put_along_axis(out, order, np.arange(len(pivots), dtype=np.int16)[None, :], axis=1)
    return out


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest found for each row that ``queries`` selects: ``query_id, rank, vec_id, score``.

    Nearness is the inner product in double precision, ties go to the smaller id.  A
    row is no candidate for itself.  Vectors without a direction or of another length
    than most take no part; of rows with equal ids the smallest vector counts.
    """
    rows = vectors.where(usable(vector_col)).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
    rows = rows.where("id is not null").groupBy("id").agg(F.min("v").alias("v"))
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    kinds = "query_id long, vec_id long, score double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == sizes["n"])
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(4 * PIVOTS).collect()
    pivots = np.unique(np.array([r["v"] for r in sample], float), axis=0)
    pivots = np.random.default_rng(0).permutation(pivots)[:PIVOTS]
    shelves = -(-sizes["count"] // SHELF)
    asked = rows.withColumnRenamed("id", id_col).where(queries).withColumnRenamed(id_col, "id")
    blocks = max(1, -(-asked.count() // BLOCK))

    def visit(shelf: pa.Table, block: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if len(shelf) and len(block):
            shelf = shelf.sort_by("id")  # equal vectors: smaller ids first
            ids, own = shelf["id"].to_numpy(), _matrix(shelf["v"]).astype(float)
            orders = places(own, pivots)
            files, by_pivot = orders.argmin(axis=1), np.ascontiguousarray(orders.T)
            wanted = _matrix(block["v"]).astype(float)
            for query, vector, order in zip(block["id"].to_numpy(), wanted, places(wanted, pivots)):
                near, others = order[files], ids != query
                found = np.flatnonzero((near < np.ceil(READ * len(pivots))) & others)
                if len(found) < 10 * k:  # read on until there are enough to score
                    reach = np.sort(near[others])[: 10 * k].max(initial=-1)
                    found = np.flatnonzero((near <= reach) & others)
                lead = np.argsort(order)[:LEADING]
                moved = np.abs(by_pivot[lead] - order[lead, None]).sum(axis=0, dtype=np.int32)[found]
                best = np.sort(np.argsort(moved, kind="stable")[: max(10 * k, int(SCORED * len(found)))])
                found = found[best]
                scores = (own[found] * vector).sum(axis=1)
                top = np.argsort(-scores, kind="stable")[:k]
                out.append((np.full(len(top), query), ids[found[top]], scores[top]))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [[], [], []]
        types = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(x, t) for x, t in zip(columns, types)], names=["query_id", "vec_id", "score"])

    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = rows.withColumn("shelf", part(shelves)).withColumn("block", every(blocks)).groupBy("shelf", "block")
    right = asked.withColumn("block", part(blocks)).withColumn("shelf", every(shelves)).groupBy("shelf", "block")
    found = left.cogroup(right).applyInArrow(visit, kinds)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
