"""Sparse product jobs over the coordinate landing lines.

Each public function takes ``(spark, base_dir)``, where ``base_dir`` holds the
tables, runs the job (writing its outputs under the session's work root) and
returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matweave.operators.audit import HUGE
from matweave.operators.dense import top_per_group
from matweave.operators.products import (
    DEFAULT_POLICY,
    SkewPolicy,
    cell_terms,
    column_gram,
    distinct_count_sketch,
    join_pairs,
    key_counts,
    multiply,
    multiply_chain,
    skew_join,
    split_plan,
    sum_cells,
)
from matweave.plans.entry_sql import ENTRIES, PRODUCT
from matweave.plans.ingest import ingest_lines, read_entries, read_quarantine
from matweave.session import fresh_dir, path_exists, touch
from matweave.sources.tables import coordinate_lines, materialized_entries
from matweave.sources.text import (
    read_coo,
    read_coo_nullable,
    read_keyed,
    read_positioned_coo,
    write_coo,
    write_keyed,
    write_order_manifest,
    write_ordered,
)


def product_from_lines(spark: SparkSession, lines: DataFrame, out: str, left: str = "M", right: str = "N") -> DataFrame:
    """Ingest ``lines``, multiply ``left . right`` and write ``i,j,v`` text.

    Writes ``out/ingested`` (typed entries and quarantined lines, one pass over
    the text) and ``out/product`` (the product as text lines); returns the
    product read back from its text.
    """
    ingest_lines(lines, f"{out}/ingested")
    a = read_entries(spark, f"{out}/ingested", [left])
    b = read_entries(spark, f"{out}/ingested", [right])
    write_coo(multiply(a, b, "line_id", "line_id"), f"{out}/product")
    return read_coo(spark, f"{out}/product")


def operands(spark: SparkSession, base_dir: str, job: str, matrices: list[str]) -> dict[str, DataFrame]:
    """Typed entries of ``matrices``, parsed once into the job's work folder."""
    return materialized_entries(spark, base_dir, matrices, f"{fresh_dir(spark, job)}/entries")


def matmul_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship sparse product ``M . N`` from coordinate text lines.

    Duplicates add, zero cells stay, no shape is needed; invalid lines are
    quarantined and the product is written as unquoted ``i,j,v`` lines.
    """
    out = fresh_dir(spark, "matmul_text")
    lines = coordinate_lines(spark, base_dir, ["M", "N"])
    return product_from_lines(spark, lines, out)


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    """Invalid lines set aside by a product job that wrote ``out``."""
    return read_quarantine(spark, f"{out}/ingested")


def join_pairs_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of an M and an N entry with its partial product.

    This is the stored stage of a two-pass product as a table:
    ``m_line_id, n_line_id, i, j, k, lv, rv, term``.
    """
    ops = operands(spark, base_dir, "join_pairs", ["M", "N"])
    pairs = join_pairs(ops["M"], ops["N"], "line_id", "line_id")
    return pairs.select("m_line_id", "n_line_id", "i", "j", "k", "lv", "rv", "term")


def chain_product_mng(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chain product ``(M . N) . G`` over the shared index space."""
    ops = operands(spark, base_dir, "chain_product_mng", ["M", "N", "G"])
    return multiply_chain(ops["M"], ops["N"], ops["G"], a_id="line_id", b_id="line_id", c_id="line_id")


def matrix_square(spark: SparkSession, base_dir: str) -> DataFrame:
    """Self-product ``G . G``, written as ``i,j,v`` text lines."""
    g = operands(spark, base_dir, "matrix_square", ["G"])["G"]
    out = fresh_dir(spark, "matrix_square")
    write_coo(multiply(g, g, "line_id", "line_id"), out)
    return read_coo(spark, out)


def matrix_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Third power ``G . G . G``, summing the square per cell before the last join."""
    g = operands(spark, base_dir, "matrix_cube", ["G"])["G"]
    return multiply_chain(g, g, g, a_id="line_id", b_id="line_id", c_id="line_id")


def gram_of_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column co-occurrence ``Mᵀ . M`` as ``(j1, j2, v)``."""
    m = operands(spark, base_dir, "gram_of_columns", ["M"])["M"]
    return column_gram(m).select(F.col("i").alias("j1"), F.col("j").alias("j2"), "v")


def outer_product(a: DataFrame, b: DataFrame, a_id: str | None = "line_id", b_id: str | None = "line_id") -> DataFrame:
    """``A . B`` plus ``(i, null, null)`` for each row of A with an unmatched entry
    and ``(null, j, null)`` for each column of B with an unmatched entry.

    Unmatched entries are found with anti-joins against the distinct keys of the
    other side, so the product itself keeps its inner join.
    """
    cells = multiply(a, b, a_id, b_id)
    b_rows = b.select(F.col("i").alias("bk")).distinct()
    a_cols = a.select(F.col("j").alias("ak")).distinct()
    spread_a = [a_id] if a_id else None
    spread_b = [b_id] if b_id else None
    a_alone = skew_join(a, b_rows, "j", "bk", "left_anti", spread_left=spread_a)
    b_alone = skew_join(b, a_cols, "i", "ak", "left_anti", spread_left=spread_b)
    null_long = F.lit(None).cast("bigint")
    null_double = F.lit(None).cast("double")
    rows = a_alone.select("i").distinct().select("i", null_long.alias("j"), null_double.alias("v"))
    cols = b_alone.select("j").distinct().select(null_long.alias("i"), "j", null_double.alias("v"))
    return cells.unionByName(rows).unionByName(cols)


def matmul_outer_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outer-join product of M and N, written as ``i,j,v`` lines with empty nulls."""
    ops = operands(spark, base_dir, "matmul_outer_numeric", ["M", "N"])
    out = fresh_dir(spark, "matmul_outer_numeric")
    write_coo(outer_product(ops["M"], ops["N"]), out)
    return read_coo_nullable(spark, out)


def _product_mn(spark: SparkSession, base_dir: str) -> DataFrame:
    ops = operands(spark, base_dir, "product", ["M", "N"])
    return multiply(ops["M"], ops["N"], "line_id", "line_id")


def sort_cells_text_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """``M . N`` written in the order of its text key ``i,j`` with observed positions."""
    out = fresh_dir(spark, "sort_cells_text_order")
    key = F.concat(F.col("i").cast("string"), F.lit(","), F.col("j").cast("string"))
    write_ordered(_product_mn(spark, base_dir), [key], out)
    return read_positioned_coo(spark, out)


def matmul_sorted_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """``M . N`` written in ascending numeric ``(i, j)`` order as ordered text parts.

    The parts are range-partitioned and sorted, and ``_ORDER`` lists them in read
    order, which is the single-file view of the output without funnelling every
    line through one task.  Returns each line with its observed position.
    """
    out = fresh_dir(spark, "matmul_sorted_export")
    write_ordered(_product_mn(spark, base_dir), [F.col("i"), F.col("j")], out)
    write_order_manifest(spark, out)
    return read_positioned_coo(spark, out)


STAGE_COMPLETE = "_STAGE_COMPLETE"


def write_stage(pairs: DataFrame, stage: str, fmt: str = "parquet") -> None:
    """Stage one of a two-pass product: store one term per pair, then mark complete.

    There are more terms than entries or cells, so text is compressed like Parquet.
    """
    terms = pairs.select("i", "j", F.col("term").alias("v"))
    if fmt == "parquet":
        terms.write.mode("errorifexists").parquet(stage)
    elif fmt == "text":
        write_keyed(terms, stage, compression="gzip")
    else:
        raise ValueError(f"unknown stage format {fmt!r}")
    touch(pairs.sparkSession, f"{stage}/{STAGE_COMPLETE}")


def read_stage(spark: SparkSession, stage: str, fmt: str = "parquet") -> DataFrame:
    """Stored terms of a complete stage; fails if the stage is not marked complete."""
    if not path_exists(spark, f"{stage}/{STAGE_COMPLETE}"):
        raise RuntimeError(f"stage {stage} is not complete")
    if fmt == "parquet":
        return spark.read.parquet(stage)
    return read_keyed(spark, stage)


def two_pass_product(
    spark: SparkSession, a: DataFrame, b: DataFrame, stage: str, out: str, fmt: str = "parquet"
) -> DataFrame:
    """``A . B`` in two stages through a caller-named stage folder.

    Stage one writes every partial product; stage two reads only the complete
    stage, sums per cell and writes ``i,j<TAB>v`` lines to ``out``.
    """
    write_stage(join_pairs(a, b, "line_id", "line_id"), stage, fmt)
    summed = sum_cells(read_stage(spark, stage, fmt))
    write_keyed(summed, out)
    return read_keyed(spark, out)


def matmul_two_pass_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """``M . N`` with all partial products stored in a stage folder, then summed."""
    root = fresh_dir(spark, "matmul_two_pass_staged")
    ops = materialized_entries(spark, base_dir, ["M", "N"], f"{root}/entries")
    return two_pass_product(spark, ops["M"], ops["N"], f"{root}/stage", f"{root}/product")


def trace_of_square(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trace of ``G . G`` and the number of mirrored line pairs."""
    return mirrored_trace(operands(spark, base_dir, "trace_of_square", ["G"])["G"])


def mirrored_trace(g: DataFrame) -> DataFrame:
    """``trace``, the sum of ``G[i,k] . G[k,i]`` over all pairs of lines, and ``pairs``, their number.

    Lines are first reduced per coordinate to their sum and count (map-side), so
    the mirror join sees one row per coordinate however many copies it has:
    ``trace = sum s(i,k) * s(k,i)`` and ``pairs = sum c(i,k) * c(k,i)``.  Coordinates with a NaN,
    infinite or huge value can't be summed first; there the distinct values are paired.
    """
    per_cell = g.groupBy("i", "j").agg(
        F.sum("v").alias("s"), F.count(F.lit(1)).alias("c"), F.bool_or(F.abs("v") >= HUGE).alias("huge")
    )
    a = per_cell.select(*[F.col(c).alias(f"a{c}") for c in per_cell.columns])
    b = per_cell.select(*[F.col(c).alias(f"b{c}") for c in per_cell.columns])
    mirrored = a.join(b, (F.col("ai") == F.col("bj")) & (F.col("aj") == F.col("bi")))
    huge = F.col("ahuge") | F.col("bhuge")
    sums = mirrored.select(F.when(~huge, F.col("as") * F.col("bs")).alias("t"), (F.col("ac") * F.col("bc")).alias("n"))
    # Copies of a value are paired once and counted.
    values = g.groupBy("i", "j", "v").agg(F.count("*").alias("c"))
    odd = mirrored.where(huge).select(F.col("ai").alias("i"), F.col("aj").alias("j"))
    x = values.join(odd, ["i", "j"], "left_semi").select("i", "j", "v", "c")
    y = values.select(F.col("i").alias("yj"), F.col("j").alias("yi"), F.col("v").alias("yv"), F.col("c").alias("yc"))
    paired = x.join(y, (F.col("i") == F.col("yi")) & (F.col("j") == F.col("yj")))
    term = F.col("v") * F.col("yv") * (F.col("c") * F.col("yc"))
    agg = sums.unionByName(paired.select(term.alias("t"), F.lit(0).cast("long").alias("n"))).agg(
        F.sum("t").alias("trace"), F.sum("n").alias("pairs")
    )
    return agg.select(
        F.coalesce("trace", F.lit(0.0)).alias("trace"), F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs")
    )


def frobenius_norm_of_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frobenius norm of ``M . N`` with its number of cells and nonzero cells."""
    ops = operands(spark, base_dir, "frobenius_norm", ["M", "N"])
    return product_norm(cell_terms(ops["M"], ops["N"]).withColumnRenamed("v", "term"))


def product_norm(pairs: DataFrame) -> DataFrame:
    """``norm, cells, nonzero_cells`` of the product whose terms are ``pairs``.

    A cell counts as zero if it is within 1e-12 of its terms' absolute sum, so terms that
    cancel give a zero whatever the order of summation leaves.
    """
    cells = pairs.groupBy("i", "j").agg(F.sum("term").alias("v"), F.sum(F.abs("term")).alias("size"))
    finite = F.abs("v") < float("inf")
    agg = cells.agg(
        F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm"),
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(~finite | (F.abs("v") > 1e-12 * F.col("size")), 1)).alias("nonzero_cells"),
    )
    return agg.select(F.coalesce("norm", F.lit(0.0)).alias("norm"), "cells", "nonzero_cells")


TOP_PER_ROW = 10
TOP_GLOBAL = 100


def top_cells_per_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each row of ``M . N``, the ten cells with the largest values."""
    return largest_per_row(_product_mn(spark, base_dir), TOP_PER_ROW)


def largest_per_row(cells: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest cells of each row, without NaN: ``i, rank, j, v``.

    Values that agree in 9 decimals tie, so rounding errors of sums don't decide.  The limit
    on the window lets Spark keep a partial top ``k`` per row before the shuffle, so long rows never move whole.
    """
    order = [F.desc(F.round("v", 9)), F.asc("j")]
    return top_per_group(cells.where(~F.isnan("v")), "i", order, k).select("i", "rank", "j", "v")


def top_cells_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred cells of ``M . N`` with the largest absolute values.

    ``orderBy(...).limit(100)`` runs as a per-partition top 100 and a final
    merge of those candidates.
    """
    cells = _product_mn(spark, base_dir).where(~F.isnan("v"))
    order = [F.desc(F.abs("v")), F.asc("i"), F.asc("j")]
    top = cells.orderBy(*order).limit(TOP_GLOBAL)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "i", "j", "v")


def approx_product_cell_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of cells of ``M . N`` and the exact number of partial products.

    Cells come from a sketch of each output column's rows; partial products from
    per-index entry counts.
    """
    ops = operands(spark, base_dir, "approx_product_cell_count", ["M", "N"])
    m, n = ops["M"], ops["N"]
    estimate = distinct_count_sketch(m, n).agg(F.coalesce(F.sum("estimate"), F.lit(0.0)).alias("cells_estimate"))
    terms = key_counts(m, n, "j", "i").agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("terms"))
    return estimate.select("cells_estimate", terms.scalar().alias("terms"))


def product_split_plan(spark: SparkSession, base_dir: str, rows_per_task: int = 1000) -> DataFrame:
    """How the join of ``M . N`` is split across tasks: its heavy inner indices.

    An index is heavy when it has more than ``rows_per_task`` entries on a side or
    fifty times as many partial products.  One row per heavy index: M and N
    entries, partial products and the bucket grid.
    """
    ops = operands(spark, base_dir, "product_split_plan", ["M", "N"])
    policy = SkewPolicy(rows_per_task=rows_per_task, pairs_per_task=rows_per_task * 50)
    plan = split_plan(ops["M"], ops["N"], "j", "i", policy)
    return plan.select(
        "k",
        F.col("left_rows").alias("m_entries"),
        F.col("right_rows").alias("n_entries"),
        F.col("pairs").alias("terms"),
        F.col("left_buckets").cast("int").alias("m_buckets"),
        F.col("right_buckets").cast("int").alias("n_buckets"),
    )


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

MATMUL_TEXT_SQL = PRODUCT + "\nSELECT i, j, v FROM prod"

JOIN_PAIRS_SQL = (
    ENTRIES
    + """
SELECT m.line_id AS m_line_id, n.line_id AS n_line_id, m.i, n.j, m.j AS k,
       m.v AS lv, n.v AS rv, m.v * n.v AS term
FROM entries m JOIN entries n ON m.j = n.i
WHERE m.matrix = 'M' AND n.matrix = 'N'"""
)

CHAIN_PRODUCT_MNG_SQL = (
    ENTRIES
    + """
SELECT m.i, g.j, CASE WHEN sum(m.v * n.v * g.v) = 0 THEN 0.0 ELSE sum(m.v * n.v * g.v) END AS v
FROM entries m JOIN entries n ON m.j = n.i JOIN entries g ON n.j = g.i
WHERE m.matrix = 'M' AND n.matrix = 'N' AND g.matrix = 'G'
GROUP BY m.i, g.j"""
)

MATRIX_SQUARE_SQL = (
    ENTRIES
    + """
SELECT a.i, b.j, CASE WHEN sum(a.v * b.v) = 0 THEN 0.0 ELSE sum(a.v * b.v) END AS v
FROM entries a JOIN entries b ON a.j = b.i
WHERE a.matrix = 'G' AND b.matrix = 'G'
GROUP BY a.i, b.j"""
)

MATRIX_CUBE_SQL = (
    ENTRIES
    + """
SELECT a.i, c.j, CASE WHEN sum(a.v * b.v * c.v) = 0 THEN 0.0 ELSE sum(a.v * b.v * c.v) END AS v
FROM entries a JOIN entries b ON a.j = b.i JOIN entries c ON b.j = c.i
WHERE a.matrix = 'G' AND b.matrix = 'G' AND c.matrix = 'G'
GROUP BY a.i, c.j"""
)

GRAM_OF_COLUMNS_SQL = (
    ENTRIES
    + """
SELECT a.j AS j1, b.j AS j2, sum(a.v * b.v) AS v
FROM entries a JOIN entries b ON a.i = b.i
WHERE a.matrix = 'M' AND b.matrix = 'M'
GROUP BY a.j, b.j"""
)

MATMUL_OUTER_NUMERIC_SQL = (
    PRODUCT
    + """
SELECT i, j, v FROM prod
UNION ALL
SELECT DISTINCT m.i, NULL, NULL FROM entries m
WHERE m.matrix = 'M' AND NOT EXISTS (SELECT 1 FROM entries n WHERE n.matrix = 'N' AND n.i = m.j)
UNION ALL
SELECT DISTINCT NULL, n.j, NULL FROM entries n
WHERE n.matrix = 'N' AND NOT EXISTS (SELECT 1 FROM entries m WHERE m.matrix = 'M' AND m.j = n.i)"""
)

SORT_CELLS_TEXT_ORDER_SQL = (
    PRODUCT
    + """
SELECT row_number() OVER (ORDER BY CAST(i AS VARCHAR) || ',' || CAST(j AS VARCHAR)) AS pos, i, j, v FROM prod"""
)

MATMUL_SORTED_EXPORT_SQL = PRODUCT + "\nSELECT row_number() OVER (ORDER BY i, j) AS pos, i, j, v FROM prod"

MATMUL_TWO_PASS_STAGED_SQL = MATMUL_TEXT_SQL

TRACE_OF_SQUARE_SQL = (
    ENTRIES
    + """
SELECT coalesce(sum(a.v * b.v), 0.0) AS trace, count(a.v) AS pairs
FROM entries a JOIN entries b ON a.i = b.j AND a.j = b.i
WHERE a.matrix = 'G' AND b.matrix = 'G'"""
)

FROBENIUS_NORM_OF_PRODUCT_SQL = (
    ENTRIES
    + """,
cells AS (
  SELECT m.i, n.j, sum(m.v * n.v) AS v, sum(abs(m.v * n.v)) AS size FROM entries m JOIN entries n ON m.j = n.i
  WHERE m.matrix = 'M' AND n.matrix = 'N' GROUP BY m.i, n.j)
SELECT coalesce(sqrt(sum(v * v)), 0.0) AS norm, count(*) AS cells,
  count(*) FILTER (WHERE NOT isfinite(v) OR abs(v) > 1e-12 * size) AS nonzero_cells
FROM cells"""
)

TOP_CELLS_PER_ROW_SQL = (
    PRODUCT
    + """
SELECT i, CAST(rank AS INTEGER) AS rank, j, v FROM (
  SELECT i, j, v, row_number() OVER (PARTITION BY i ORDER BY round(v, 9) DESC, j ASC) AS rank
  FROM prod WHERE NOT isnan(v))
WHERE rank <= 10"""
)

TOP_CELLS_GLOBAL_SQL = (
    PRODUCT
    + """
SELECT CAST(row_number() OVER (ORDER BY abs(v) DESC, i, j) AS INTEGER) AS rank, i, j, v
FROM prod WHERE NOT isnan(v) ORDER BY abs(v) DESC, i, j LIMIT 100"""
)
