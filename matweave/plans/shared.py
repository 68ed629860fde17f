"""Matrix jobs over the shared warehouse tables (lineitem, part, nation, embeddings)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.operators.effects import two_way_effects
from matweave.operators.linalg import principal_components
from matweave.operators.products import multiply
from matweave.sources.tables import read_table

#: Region keys that get a column in the part-by-nation pivot.
REGION_KEYS = (0, 1, 2, 3, 4)


def supplier_part_matrices(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Supplier-by-part matrix of returned lines and part-by-supplier matrix of accepted lines."""
    li = read_table(spark, base_dir, "lineitem")
    m = li.where((F.col("l_returnflag") == "R") & (F.col("l_partkey") % 7 != 0)).select(
        F.col("l_suppkey").alias("i"), F.col("l_partkey").alias("j"), F.col("l_quantity").cast("double").alias("v")
    )
    n = li.where((F.col("l_returnflag") == "A") & (F.col("l_partkey") % 11 != 0)).select(
        F.col("l_partkey").alias("i"),
        F.col("l_suppkey").alias("j"),
        (F.col("l_quantity") - 25).cast("double").alias("v"),
    )
    return m, n


def supplier_part_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplier pairs scored by the parts they share (``M . N`` from lineitem)."""
    m, n = supplier_part_matrices(spark, base_dir)
    return multiply(m, n)


def embedding_gram_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """``Xᵀ . X`` of the embedding vectors (one row of X per vector).

    Each vector contributes its outer product, formed by exploding the vector
    twice within its own row (no join); the 64 x 64 sums are combined per task
    before the shuffle, so the shuffle carries one row per position pair and
    task whatever the number of vectors.  Null elements are absent entries.
    """
    emb = read_table(spark, base_dir, "embeddings").where(F.col("embedding").isNotNull()).select("embedding")
    first = emb.select("embedding", F.posexplode("embedding").alias("p", "x")).where(F.col("x").isNotNull())
    pairs = first.select("p", "x", F.posexplode("embedding").alias("q", "y")).where(F.col("y").isNotNull())
    term = F.col("x").cast("double") * F.col("y").cast("double")
    return pairs.groupBy(F.col("p").cast("int").alias("p"), F.col("q").cast("int").alias("q")).agg(
        F.sum(term).alias("v")
    )


def part_nation_dot_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each part's (key, size) row dotted with each nation's (region, key) row, one column per region.

    By bilinearity the sum over part rows with key ``a`` and nation rows with
    region ``r`` of ``a*r + b*d`` is ``a*r*nb*nd + sum(b)*sum(d)`` over the
    pairs with no null operand, so parts are reduced per key and nations per
    region (five rows, inlined) and no row pairs are formed.
    """
    part = read_table(spark, base_dir, "part")
    nation = read_table(spark, base_dir, "nation")
    b, d = F.col("p_size").cast("bigint"), F.col("n_nationkey").cast("bigint")
    regions = (
        nation.where(F.col("n_regionkey").isin(list(REGION_KEYS)))
        .groupBy(F.col("n_regionkey").alias("r"))
        .agg(F.count(d).alias("nd"), F.sum(d).alias("sd"))
        .collect()
    )
    per_region = {row["r"]: (row["nd"], row["sd"]) for row in regions}
    parts = part.groupBy(F.col("p_partkey").cast("bigint").alias("a")).agg(
        F.count(b).alias("nb"), F.sum(b).alias("sb")
    )
    cols = []
    for r in REGION_KEYS:
        nd, sd = per_region.get(r, (0, None))
        if not nd:
            cols.append(F.lit(None).cast("bigint").alias(str(r)))
            continue
        value = F.col("a") * F.lit(r) * F.col("nb") * F.lit(nd) + F.col("sb") * F.lit(sd)
        cols.append(F.when(F.col("nb") > 0, value).cast("bigint").alias(str(r)))
    return parts.select("a", *cols)


def supplier_price_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much dearer each supplier is than others for the same parts, fitted over all order lines.

    Lines with a null, NaN or infinite key, quantity or price, or a quantity of 0 or less, are left out.
    """
    quantity, price = F.col("l_quantity").cast("double"), F.col("l_extendedprice").cast("double")
    infinity = float("inf")
    usable = (quantity > 0) & (quantity < infinity) & (F.abs(price) < infinity)
    lines = read_table(spark, base_dir, "lineitem").where(usable & F.col("l_partkey").isNotNull() & F.col("l_suppkey").isNotNull())
    return two_way_effects(lines.select(F.col("l_partkey").alias("part"), F.col("l_suppkey").alias("supplier"), (price / quantity).alias("value")))


def reduce_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each embedding's coordinates along the eight directions in which all embeddings vary most."""
    return principal_components(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding")


SUPPLIER_PART_COOCCURRENCE_SQL = """
WITH M AS (
  SELECT l_suppkey AS i, l_partkey AS j, CAST(l_quantity AS DOUBLE) AS v FROM lineitem
  WHERE l_returnflag = 'R' AND l_partkey % 7 <> 0),
N AS (
  SELECT l_partkey AS i, l_suppkey AS j, CAST(l_quantity - 25 AS DOUBLE) AS v FROM lineitem
  WHERE l_returnflag = 'A' AND l_partkey % 11 <> 0)
SELECT M.i, N.j, CASE WHEN sum(M.v * N.v) = 0 THEN 0.0 ELSE sum(M.v * N.v) END AS v
FROM M JOIN N ON M.j = N.i GROUP BY M.i, N.j"""

EMBEDDING_GRAM_MATRIX_SQL = """
WITH x AS (
  SELECT vec_id, CAST(unnest(range(len(embedding))) AS INTEGER) AS p, CAST(unnest(embedding) AS DOUBLE) AS v
  FROM embeddings WHERE embedding IS NOT NULL)
SELECT a.p, b.p AS q, sum(a.v * b.v) AS v
FROM x a JOIN x b ON a.vec_id = b.vec_id
WHERE a.v IS NOT NULL AND b.v IS NOT NULL
GROUP BY a.p, b.p"""

PART_NATION_DOT_PIVOT_SQL = """
WITH dots AS (
  SELECT CAST(p_partkey AS BIGINT) AS a, CAST(n_regionkey AS BIGINT) AS c,
    CAST(p_partkey AS BIGINT) * n_regionkey + CAST(p_size AS BIGINT) * n_nationkey AS product
  FROM part CROSS JOIN nation)
SELECT a,
  CAST(sum(product) FILTER (WHERE c = 0) AS BIGINT) AS "0",
  CAST(sum(product) FILTER (WHERE c = 1) AS BIGINT) AS "1",
  CAST(sum(product) FILTER (WHERE c = 2) AS BIGINT) AS "2",
  CAST(sum(product) FILTER (WHERE c = 3) AS BIGINT) AS "3",
  CAST(sum(product) FILTER (WHERE c = 4) AS BIGINT) AS "4"
FROM dots GROUP BY a"""
