"""Reading the landing tables and turning coordinate lines into typed entries.

All readers take the folder that holds the tables as an argument.  Filters on
``matrix`` are plain predicates, so they reach the Parquet scan as pushed
filters, and only the columns a job uses are read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.functions.parsing import (
    as_double,
    as_long,
    lenient_fields,
    strict_values,
    tabs_as_commas,
    trimmed,
)

#: Matrices whose coordinate lines carry numeric indices.
NUMERIC_MATRICES = ("M", "N", "G")
#: Matrices whose coordinate lines carry text labels.
LABELLED_MATRICES = ("LM", "LN")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def spread_scan(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition a scan by ``key`` when it has fewer partitions than the
    cluster's parallelism (a few large files can be read as a few splits only).

    Text parsing is the costly, embarrassingly parallel step of most jobs; this
    spreads it over every core.  Large inputs already have many splits and are
    left alone.  Hash partitioning is deterministic, so retried tasks see the
    same rows.
    """
    try:
        want = df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the scan as it is
        return df
    if have * 2 <= want:
        return df.repartition(want, key)
    return df


def coordinate_lines(
    spark: SparkSession, base_dir: str, matrices: Iterable[str] | None = None
) -> DataFrame:
    """Rows of ``coo_lines``, optionally only those of the given matrices."""
    lines = read_table(spark, base_dir, "coo_lines")
    if matrices is not None:
        lines = lines.where(F.col("matrix").isin(list(matrices)))
    return spread_scan(lines, "line_id")


def _typed(lines: DataFrame, line: Column) -> DataFrame:
    """Add ``_i``, ``_j`` and ``_v``, null where a field is invalid, and ``_n3``: whether there are three fields.

    Each step is a projection of its own.  In one expression, a line would be split anew for every
    use of a field.
    """
    split = lines.withColumn("_parts", F.split(line, ",", -1))
    fields = {f"_{name}": trimmed(F.get("_parts", F.lit(n))) for n, name in enumerate("ijv")}
    texts = split.withColumns(fields | {"_n3": F.size("_parts") >= 3}).drop("_parts")
    return texts.withColumns({"_i": as_long(F.col("_i")), "_j": as_long(F.col("_j")), "_v": as_double(F.col("_v"))})


_VALID = "_i is not null and _j is not null and _v is not null and coalesce(_n3, false)"


def _with_parse(lines: DataFrame, line: Column) -> DataFrame:
    parsed = _typed(lines, line).withColumn("valid", F.expr(_VALID))
    fields = {c: F.when(F.col("valid"), F.col(f"_{c}")) for c in "ijv"}
    return parsed.select(*lines.columns, *(field.alias(c) for c, field in fields.items()), "valid")


def with_strict_parse(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``i``, ``j``, ``v`` and ``valid`` from the strict rule to ``lines``."""
    return _with_parse(lines, F.col(line_col))


def with_keyed_parse(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``i``, ``j``, ``v`` and ``valid`` from the keyed ``i,j<TAB>v`` rule."""
    return _with_parse(lines, tabs_as_commas(line_col))


def with_lenient_parse(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add text ``i``, ``j`` and double ``v`` from the lenient rule."""
    return lines.withColumns(lenient_fields(line_col))


def strict_entries(
    lines: DataFrame, keep: Iterable[str] = ("line_id", "matrix"), keyed: bool = False
) -> DataFrame:
    """Valid entries of ``lines``: the ``keep`` columns plus typed ``i``, ``j``, ``v``.

    The validity test is a generator that yields the entry or nothing.  A filter on
    parsed columns would be pushed below the projection (and below a repartition of the
    scan) and evaluate the parse twice; the generator keeps it to one evaluation after
    the scan is spread.
    """
    keep = list(keep)
    typed = _typed(lines.select(*dict.fromkeys([*keep, "line"])), tabs_as_commas("line") if keyed else F.col("line"))
    entry = F.struct(F.col("_i").alias("i"), F.col("_j").alias("j"), F.col("_v").alias("v"))
    parsed = typed.select(*keep, F.explode(F.when(F.expr(_VALID), F.array(entry))).alias("_e"))
    return parsed.select(*keep, "_e.i", "_e.j", "_e.v")


def strict_rejects(lines: DataFrame, keep: Iterable[str], keyed: bool = False) -> DataFrame:
    """The ``keep`` columns of lines that fail the strict rule (one parse per line)."""
    keep = list(keep)
    fields, _ = strict_values(tabs_as_commas("line") if keyed else F.col("line"))
    ok = fields["i"].isNotNull() & fields["j"].isNotNull() & fields["v"].isNotNull() & fields["_n3"]
    row = F.struct(*[F.col(c) for c in keep])
    return lines.select(F.explode(F.when(~ok, F.array(row))).alias("_r")).select(*[f"_r.{c}" for c in keep])


def keyed_entries(lines: DataFrame, keep: Iterable[str] = ("line_id",)) -> DataFrame:
    """Valid ``i,j<TAB>v`` lines (commas and tabs separate fields) as typed entries."""
    return strict_entries(lines, keep, keyed=True)


def matrix_entries(
    spark: SparkSession,
    base_dir: str,
    matrix: str,
    keep: Iterable[str] = ("line_id",),
) -> DataFrame:
    """Valid strict entries of one numeric matrix from ``coo_lines``."""
    return strict_entries(coordinate_lines(spark, base_dir, [matrix]), keep)


def materialized_entries(
    spark: SparkSession, base_dir: str, matrices: Iterable[str], path: str
) -> dict[str, DataFrame]:
    """Parse the lines of ``matrices`` once and write the valid entries to ``path``.

    Returns one DataFrame per matrix reading the written table (partition
    pruned, column pruned).  Jobs that use an operand more than once (products
    measure their join keys before joining) then scan typed Parquet instead of
    parsing the text again.
    """
    matrices = list(matrices)
    entries = strict_entries(coordinate_lines(spark, base_dir, matrices), ("line_id", "matrix"))
    entries.write.mode("errorifexists").partitionBy("matrix").parquet(path)
    table = spark.read.schema("line_id long, i long, j long, v double, matrix string").parquet(path)
    return {
        m: table.where(F.col("matrix") == m).select("line_id", "i", "j", "v")
        for m in matrices
    }
