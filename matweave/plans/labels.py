"""Jobs over the labelled matrices LM and LN, whose indices are text labels.

Labels are exact text: case, spaces and Unicode form all distinguish labels.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.functions.parsing import lenient_fields
from matweave.operators.indexing import dense_ids
from matweave.operators.products import multiply, skew_join
from matweave.session import fresh_dir, work_root
from matweave.sources.tables import coordinate_lines
from matweave.sources.text import write_coo


def _labelled(spark: SparkSession, base_dir: str, matrix: str) -> DataFrame:
    """Lenient fields of one labelled matrix: text ``i``, ``j``, double ``v``.

    Checkpointed, since the products read each operand several times.
    """
    lines = coordinate_lines(spark, base_dir, [matrix])
    work_root(spark)
    return lines.select("line_id", *[c.alias(n) for n, c in lenient_fields("line").items()]).checkpoint(eager=True)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet once and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def label_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-empty label with its role: LM rows are ``row``, the shared index
    ``inner`` (LM columns and LN rows), LN columns ``col``."""
    lm = _labelled(spark, base_dir, "LM")
    ln = _labelled(spark, base_dir, "LN")
    parts = [
        lm.select(F.lit("row").alias("role"), F.col("i").alias("label")),
        lm.select(F.lit("inner").alias("role"), F.col("j").alias("label")),
        ln.select(F.lit("inner").alias("role"), F.col("i").alias("label")),
        ln.select(F.lit("col").alias("role"), F.col("j").alias("label")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("label").isNotNull())


def label_index_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense 0-based ids per role in ascending code-point order, written as a table."""
    ids = dense_ids(label_roles(spark, base_dir), "role", "label")
    return materialize(spark, ids, fresh_dir(spark, "label_index_mapping"))


def matmul_labelled_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """``LM . LN`` over exact labels, using lines with both labels and a numeric value."""
    usable = F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("v").isNotNull()
    lm = _labelled(spark, base_dir, "LM").where(usable)
    ln = _labelled(spark, base_dir, "LN").where(usable)
    return multiply(lm, ln, "line_id", "line_id")


def multiply_by_ids(lm: DataFrame, ln: DataFrame, mapping: DataFrame) -> DataFrame:
    """``LM . LN`` computed on dense numeric ids from a label mapping.

    Labels are replaced by their ids (``row``, ``inner`` and ``col`` roles), the
    numeric product runs on 64-bit keys, and the ids of the result are mapped
    back to labels.  Equals the product over the labels themselves.
    """

    def ids(role: str, name: str) -> DataFrame:
        return mapping.where(F.col("role") == role).select(F.col("label").alias(name), F.col("id").alias(f"{name}_id"))

    a = (
        lm.join(ids("row", "i"), "i")
        .join(ids("inner", "j"), "j")
        .select("line_id", F.col("i_id").alias("i"), F.col("j_id").alias("j"), "v")
    )
    b = (
        ln.join(ids("inner", "i"), "i")
        .join(ids("col", "j"), "j")
        .select("line_id", F.col("i_id").alias("i"), F.col("j_id").alias("j"), "v")
    )
    numeric = multiply(a, b, "line_id", "line_id")
    rows = mapping.where(F.col("role") == "row").select(F.col("id").alias("i"), F.col("label").alias("row_label"))
    cols = mapping.where(F.col("role") == "col").select(F.col("id").alias("j"), F.col("label").alias("col_label"))
    labelled = numeric.join(rows, "i").join(cols, "j")
    return labelled.select(F.col("row_label").alias("i"), F.col("col_label").alias("j"), "v")


def matmul_labelled_by_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """``LM . LN`` through the written label-id mapping, as a numeric product."""
    usable = F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("v").isNotNull()
    lm = _labelled(spark, base_dir, "LM").where(usable)
    ln = _labelled(spark, base_dir, "LN").where(usable)
    return multiply_by_ids(lm, ln, label_index_mapping(spark, base_dir))


def outer_label_product(lm: DataFrame, ln: DataFrame) -> DataFrame:
    """Lenient outer product: pairs on equal non-null inner labels, plus ``(i, null)``
    for each LM line without a pair and ``(null, j)`` for each LN line without one.
    ``v`` sums the non-null products and is null when there are none."""
    left = lm.select("line_id", "i", F.col("j").alias("k"), F.col("v").alias("a"))
    right = ln.select(F.col("line_id").alias("rid"), F.col("i").alias("rk"), "j", F.col("v").alias("b"))
    pairs = skew_join(left, right, "k", "rk", "inner", spread_left=["line_id"], spread_right=["rid"]).select(
        "i", "j", (F.col("a") * F.col("b")).alias("v")
    )
    right_keys = right.select(F.col("rk").alias("_rk")).where(F.col("_rk").isNotNull()).distinct()
    left_keys = left.select(F.col("k").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    no_string = F.lit(None).cast("string")
    no_value = F.lit(None).cast("double")
    lone_left = skew_join(left, right_keys, "k", "_rk", "left_anti", spread_left=["line_id"]).select(
        "i", no_string.alias("j"), no_value.alias("v")
    )
    lone_right = skew_join(right, left_keys, "rk", "_k", "left_anti", spread_left=["rid"]).select(
        no_string.alias("i"), "j", no_value.alias("v")
    )
    rows = pairs.unionByName(lone_left).unionByName(lone_right)
    return rows.groupBy("i", "j").agg(F.sum("v").alias("v"))


def matmul_outer_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenient ``LM . LN`` with null-index rows for unpaired lines, also written as text."""
    out = fresh_dir(spark, "matmul_outer_labels")
    product = outer_label_product(_labelled(spark, base_dir, "LM"), _labelled(spark, base_dir, "LN"))
    table = materialize(spark, product, f"{out}/table")
    write_coo(table, f"{out}/text")
    return table


def normal_form(label: str) -> str:
    """NFKC form, Unicode white space trimmed at both ends, lower-cased."""
    return unicodedata.normalize("NFKC", label).strip().lower()


def _normal_series(labels: pd.Series) -> pd.Series:
    return labels.map(normal_form)


def near_miss_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inner labels that match nothing exactly but would after normalisation.

    Works on distinct labels with their line counts, so the Python normaliser
    runs once per label, in Arrow batches.
    """
    lm = _labelled(spark, base_dir, "LM").select(F.lit("LM").alias("side"), F.col("j").alias("label"))
    ln = _labelled(spark, base_dir, "LN").select(F.lit("LN").alias("side"), F.col("i").alias("label"))
    counted = lm.unionByName(ln).where(F.col("label").isNotNull()).groupBy("side", "label").agg(
        F.count(F.lit(1)).alias("lines")
    )
    normaliser = F.pandas_udf(_normal_series, "string")
    labels = counted.withColumn("normalized", normaliser("label"))
    other = labels.select(
        F.when(F.col("side") == "LM", "LN").otherwise("LM").alias("o_side"),
        F.col("label").alias("o_label"),
        F.col("normalized").alias("o_norm"),
    )
    exact = (F.col("side") == F.col("o_side")) & (F.col("label") == F.col("o_label"))
    close = (F.col("side") == F.col("o_side")) & (F.col("normalized") == F.col("o_norm"))
    unmatched = labels.join(other, exact, "left_anti")
    return unmatched.join(other.select("o_side", "o_norm").distinct(), close, "left_semi").select(
        "side", "label", "normalized", "lines"
    )


LABEL_INDEX_MAPPING_SQL = """
WITH f AS (SELECT matrix, string_split(line, ',') AS p FROM coo_lines WHERE matrix IN ('LM', 'LN')),
roles AS (
  SELECT 'row' AS role, p[1] AS label FROM f WHERE matrix = 'LM'
  UNION ALL SELECT 'inner', p[2] FROM f WHERE matrix = 'LM'
  UNION ALL SELECT 'inner', p[1] FROM f WHERE matrix = 'LN'
  UNION ALL SELECT 'col', p[2] FROM f WHERE matrix = 'LN')
SELECT role, label, CAST(dense_rank() OVER (PARTITION BY role ORDER BY label) - 1 AS BIGINT) AS id
FROM (SELECT DISTINCT role, label FROM roles WHERE label IS NOT NULL AND label <> '')"""

_LABELLED = """
WITH f AS (
  SELECT line_id, matrix, string_split(line, ',') AS p FROM coo_lines WHERE matrix IN ('LM', 'LN')),
lab AS (
  SELECT line_id, matrix,
    CASE WHEN p[1] <> '' THEN p[1] END AS i,
    CASE WHEN p[2] <> '' THEN p[2] END AS j,
    CASE WHEN regexp_full_match(trim(p[3], ' ' || chr(9) || chr(13) || chr(10)),
        '(?i)[+-]?(?:(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:e[+-]?[0-9]+)?|[+-]?infinity|nan)')
      THEN TRY_CAST(trim(p[3], ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END AS v
  FROM f)"""

MATMUL_LABELLED_INNER_SQL = (
    _LABELLED
    + """
SELECT a.i, b.j, CASE WHEN sum(a.v * b.v) = 0 THEN 0.0 ELSE sum(a.v * b.v) END AS v
FROM lab a JOIN lab b ON a.j = b.i
WHERE a.matrix = 'LM' AND b.matrix = 'LN'
  AND a.i IS NOT NULL AND a.j IS NOT NULL AND a.v IS NOT NULL
  AND b.i IS NOT NULL AND b.j IS NOT NULL AND b.v IS NOT NULL
GROUP BY a.i, b.j"""
)

MATMUL_OUTER_LABELS_SQL = (
    _LABELLED
    + """,
lm AS (SELECT * FROM lab WHERE matrix = 'LM'),
ln AS (SELECT * FROM lab WHERE matrix = 'LN'),
rows_ AS (
  SELECT lm.i, ln.j, lm.v * ln.v AS v FROM lm JOIN ln ON lm.j = ln.i
  UNION ALL
  SELECT lm.i, NULL, NULL FROM lm WHERE NOT EXISTS (SELECT 1 FROM ln WHERE ln.i = lm.j)
  UNION ALL
  SELECT NULL, ln.j, NULL FROM ln WHERE NOT EXISTS (SELECT 1 FROM lm WHERE lm.j = ln.i))
SELECT i, j, sum(v) AS v FROM rows_ GROUP BY i, j"""
)

MATMUL_LABELLED_BY_IDS_SQL = MATMUL_LABELLED_INNER_SQL
