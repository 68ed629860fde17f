"""Entry-level jobs: consolidation, selection, reductions and text export.

Inputs are the valid lines (strict rule) of the numeric matrices in the
``coo_lines`` table; every function takes ``(spark, base_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.functions.formatting import double_text
from matweave.operators import entries as E
from matweave.operators.products import key_counts, skew_join
from matweave.plans.entry_sql import ENTRIES
from matweave.session import fresh_dir
from matweave.sources.tables import (
    NUMERIC_MATRICES,
    coordinate_lines,
    materialized_entries,
    matrix_entries,
    strict_entries,
)
from matweave.sources.text import read_coo, write_lines

#: Shape used by the clipping job: 1000 rows by 5000 columns.
CLIP_ROWS, CLIP_COLS = 1000, 5000
#: Column indices shown by the fixed-column pivot of N.
PIVOT_COLUMNS = (0, 1, 2)
#: Quantile levels reported for entries per row.
ROW_QUANTILES = (0.5, 0.9, 0.99, 0.999)
#: Share of M's entries that makes an inner index heavy.
HEAVY_SHARE = 0.01


def numeric_entries(spark: SparkSession, base_dir: str, carry=("line_id", "matrix")) -> DataFrame:
    return strict_entries(coordinate_lines(spark, base_dir, NUMERIC_MATRICES), carry)


def consolidate_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """One entry per (matrix, i, j) of M, N and G: the sum of repeated values."""
    return E.consolidate(numeric_entries(spark, base_dir), ("matrix", "i", "j"))


def latest_value_per_cell(spark: SparkSession, base_dir: str) -> DataFrame:
    """One value per coordinate: that of the latest line.

    Latest means greatest ``ingested_at``, then ``path``, ``line_no``, ``line_id``.
    """
    lines = numeric_entries(spark, base_dir, ("line_id", "matrix", "ingested_at", "path", "line_no"))
    return E.latest_per_coordinate(
        lines,
        order=("ingested_at", "path", "line_no", "line_id"),
        keys=("matrix", "i", "j"),
        carry=("line_id",),
    )


def duplicate_coordinate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinates of M, N and G on two or more valid lines, with value spread."""
    return E.duplicate_report(numeric_entries(spark, base_dir))


def clip_to_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid M lines inside the 0-based shape of 1000 rows by 5000 columns."""
    m = matrix_entries(spark, base_dir, "M")
    return E.clip_to_shape(m, CLIP_ROWS, CLIP_COLS).select("line_id", "i", "j", "v")


def drop_zero_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid N lines without stored zeros (NaN and infinities kept)."""
    return E.drop_zeros(matrix_entries(spark, base_dir, "N")).select("line_id", "i", "j", "v")


def pivot_sum_fixed_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide view of N for columns 0, 1 and 2: one summed column each per row."""
    return E.pivot_columns(matrix_entries(spark, base_dir, "N"), PIVOT_COLUMNS)


def row_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """``M . 1``: per row, the sum and number of its entries."""
    return E.line_sums(matrix_entries(spark, base_dir, "M"), "i")


def column_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """``1ᵀ . M``: per column, the sum and number of its entries."""
    return E.line_sums(matrix_entries(spark, base_dir, "M"), "j")


def entries_per_row_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distribution of the number of entries per row of M."""
    per_row = E.entries_per_row(matrix_entries(spark, base_dir, "M"))
    return per_row.groupBy(F.col("n").alias("entries")).agg(F.count(F.lit(1)).alias("rows"))


def approx_entries_per_row_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantiles of entries per row of M with rank error well under one percent.

    ``percentile_approx`` merges per-partition sketches, so no task sees all rows.
    """
    per_row = E.entries_per_row(matrix_entries(spark, base_dir, "M"))
    levels = F.array(*[F.lit(q) for q in ROW_QUANTILES])
    q = per_row.agg(
        F.arrays_zip(
            levels.alias("q"), F.percentile_approx("n", levels, 1000).alias("value")
        ).alias("qs")
    )
    return q.select(F.inline("qs")).select(F.col("q").cast("double"), F.col("value").cast("bigint"))


def approx_heavy_inner_indices(
    spark: SparkSession, base_dir: str, sample_rows: int = 200_000, seed: int = 17
) -> DataFrame:
    """Inner indices of M . N holding at least 1% of M's entries, with counts.

    Two passes: a sample of about ``sample_rows`` lines proposes candidate
    columns (estimated share at least 0.75%, so at most 134 of them), then one
    scan counts the candidates exactly.  The candidate table is bounded by
    construction and broadcast; the exact counts make the reported set and
    counts exact unless a heavy column is missed by the sample (a deviation of
    several standard errors).
    """
    m = materialized_entries(spark, base_dir, ["M"], f"{fresh_dir(spark, 'heavy_inner')}/entries")["M"]
    m = m.select("line_id", "j")
    total = m.count()
    if total == 0:
        return spark.createDataFrame([], "k bigint, count bigint")
    fraction = min(1.0, sample_rows / total)
    sampled = m.sample(fraction=fraction, seed=seed) if fraction < 1.0 else m
    cutoff = 0.75 * HEAVY_SHARE * sample_rows if fraction < 1.0 else HEAVY_SHARE * total
    candidates = (
        sampled.groupBy("j").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") >= cutoff).select(F.col("j").alias("k"))
    )
    exact = (
        m.join(F.broadcast(candidates), m.j == candidates.k, "left_semi")
        .groupBy(F.col("j").alias("k"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return exact.where(F.col("count") >= HEAVY_SHARE * total)


def unmatched_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries of M whose column meets no row of N, and entries of N whose row meets no column of M.

    Each side is anti-joined with the distinct keys of the other (one row per
    key after map-side de-duplication), with heavy keys split as in products.
    """
    ops = materialized_entries(spark, base_dir, ["M", "N"], f"{fresh_dir(spark, 'unmatched_entries')}/entries")
    m, n = ops["M"], ops["N"]
    n_rows = n.select(F.col("i").alias("nk")).distinct()
    m_cols = m.select(F.col("j").alias("mk")).distinct()
    m_alone = skew_join(m, n_rows, "j", "nk", "left_anti", spread_left=["line_id"])
    n_alone = skew_join(n, m_cols, "i", "mk", "left_anti", spread_left=["line_id"])
    cols = ["line_id", "i", "j", "v"]
    return m_alone.select(F.lit("M").alias("side"), *cols).unionByName(
        n_alone.select(F.lit("N").alias("side"), *cols)
    )


def join_work_by_inner_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per inner index of M . N: M entries, N entries and partial products."""
    m = matrix_entries(spark, base_dir, "M")
    n = matrix_entries(spark, base_dir, "N")
    work = key_counts(m, n, "j", "i")
    return work.select(
        "k",
        F.col("left_rows").alias("m_entries"),
        F.col("right_rows").alias("n_entries"),
        F.col("pairs").alias("terms"),
    )


def shape_compatibility_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shapes of M and N inferred from their indices, and whether M . N is defined.

    One aggregation over the lines of both matrices; no join.
    """
    lines = strict_entries(coordinate_lines(spark, base_dir, ["M", "N"]), ("matrix",))
    is_m = F.col("matrix") == "M"
    is_n = F.col("matrix") == "N"
    agg = lines.agg(
        (F.max(F.when(is_m, F.col("i"))) + 1).alias("left_rows"),
        (F.max(F.when(is_m, F.col("j"))) + 1).alias("left_cols"),
        (F.max(F.when(is_n, F.col("i"))) + 1).alias("right_rows"),
        (F.max(F.when(is_n, F.col("j"))) + 1).alias("right_cols"),
        F.count(F.when((F.col("i") < 0) | (F.col("j") < 0), 1)).alias("negative_indices"),
    )
    compatible = F.coalesce(
        (F.col("left_cols") == F.col("right_rows")) & (F.col("negative_indices") == 0), F.lit(False)
    )
    return agg.select(
        F.lit("M").alias("left"),
        F.lit("N").alias("right"),
        "left_rows",
        "left_cols",
        "right_rows",
        "right_cols",
        "negative_indices",
        compatible.alias("compatible"),
    )


def export_lines(coo: DataFrame) -> DataFrame:
    """``i,j,v`` text with the shortest round-trip form of ``v``."""
    line = F.concat_ws(",", F.col("i").cast("string"), F.col("j").cast("string"), double_text(F.col("v")))
    return coo.select(line.alias("line"))


def export_coordinate_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the consolidated M as ``i,j,v`` text; returns the written lines."""
    m = E.consolidate(matrix_entries(spark, base_dir, "M"))
    out = fresh_dir(spark, "export_coordinate_text")
    write_lines(export_lines(m).withColumnRenamed("line", "value"), out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def read_back_export(spark: SparkSession, path: str) -> DataFrame:
    """Entries read back from an export folder with the strict rule."""
    return read_coo(spark, path)


CONSOLIDATE_DUPLICATES_SQL = (
    ENTRIES
    + """
SELECT matrix, i, j, CASE WHEN sum(v) = 0 THEN 0.0 ELSE sum(v) END AS v
FROM entries GROUP BY matrix, i, j"""
)

LATEST_VALUE_PER_CELL_SQL = (
    ENTRIES
    + """
SELECT matrix, i, j, v, line_id FROM entries
QUALIFY row_number() OVER (PARTITION BY matrix, i, j
  ORDER BY ingested_at DESC, path DESC, line_no DESC, line_id DESC) = 1"""
)

DUPLICATE_COORDINATE_REPORT_SQL = (
    ENTRIES
    + """
SELECT matrix, i, j, count(*) AS lines,
  count(DISTINCT CASE WHEN isnan(v) THEN 'nan' ELSE CAST(v + 0.0 AS VARCHAR) END) AS distinct_values,
  min(v) FILTER (WHERE NOT isnan(v)) AS min_v, max(v) FILTER (WHERE NOT isnan(v)) AS max_v,
  sum(v) AS sum_v
FROM entries GROUP BY matrix, i, j HAVING count(*) >= 2"""
)

CLIP_TO_SHAPE_SQL = (
    ENTRIES
    + """
SELECT line_id, i, j, v FROM entries
WHERE matrix = 'M' AND i >= 0 AND i < 1000 AND j >= 0 AND j < 5000"""
)

DROP_ZERO_ENTRIES_SQL = ENTRIES + "\nSELECT line_id, i, j, v FROM entries WHERE matrix = 'N' AND NOT (v = 0)"

PIVOT_SUM_FIXED_COLUMNS_SQL = (
    ENTRIES
    + """
SELECT i, sum(v) FILTER (WHERE j = 0) AS "0", sum(v) FILTER (WHERE j = 1) AS "1",
  sum(v) FILTER (WHERE j = 2) AS "2"
FROM entries WHERE matrix = 'N' AND j IN (0, 1, 2) GROUP BY i"""
)

ROW_SUMS_SQL = ENTRIES + "\nSELECT i, sum(v) AS v, count(*) AS entries FROM entries WHERE matrix = 'M' GROUP BY i"

COLUMN_SUMS_SQL = ENTRIES + "\nSELECT j, sum(v) AS v, count(*) AS entries FROM entries WHERE matrix = 'M' GROUP BY j"

ENTRIES_PER_ROW_HISTOGRAM_SQL = (
    ENTRIES
    + """
SELECT n AS entries, count(*) AS rows
FROM (SELECT i, count(*) AS n FROM entries WHERE matrix = 'M' GROUP BY i) GROUP BY n"""
)

UNMATCHED_ENTRIES_SQL = (
    ENTRIES
    + """
SELECT 'M' AS side, line_id, i, j, v FROM entries m
WHERE matrix = 'M' AND NOT EXISTS (SELECT 1 FROM entries n WHERE n.matrix = 'N' AND n.i = m.j)
UNION ALL
SELECT 'N' AS side, line_id, i, j, v FROM entries n
WHERE matrix = 'N' AND NOT EXISTS (SELECT 1 FROM entries m WHERE m.matrix = 'M' AND m.j = n.i)"""
)

JOIN_WORK_BY_INNER_INDEX_SQL = (
    ENTRIES
    + """
SELECT coalesce(a.k, b.k) AS k, coalesce(a.c, 0) AS m_entries, coalesce(b.c, 0) AS n_entries,
  coalesce(a.c, 0) * coalesce(b.c, 0) AS terms
FROM (SELECT j AS k, count(*) AS c FROM entries WHERE matrix = 'M' GROUP BY j) a
FULL JOIN (SELECT i AS k, count(*) AS c FROM entries WHERE matrix = 'N' GROUP BY i) b ON a.k = b.k"""
)

SHAPE_COMPATIBILITY_CHECK_SQL = (
    ENTRIES
    + """
SELECT 'M' AS "left", 'N' AS "right", left_rows, left_cols, right_rows, right_cols, negative_indices,
  coalesce(left_cols = right_rows AND negative_indices = 0, false) AS compatible
FROM (
  SELECT max(i) FILTER (WHERE matrix = 'M') + 1 AS left_rows, max(j) FILTER (WHERE matrix = 'M') + 1 AS left_cols,
    max(i) FILTER (WHERE matrix = 'N') + 1 AS right_rows, max(j) FILTER (WHERE matrix = 'N') + 1 AS right_cols,
    count(*) FILTER (WHERE matrix IN ('M', 'N') AND (i < 0 OR j < 0)) AS negative_indices
  FROM entries WHERE matrix IN ('M', 'N'))"""
)
