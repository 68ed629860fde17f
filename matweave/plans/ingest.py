"""Ingest coordinate landing lines into a typed entry table.

One pass over the raw lines parses every line with the strict rule and writes a
single Parquet dataset partitioned by ``status`` (``entry`` or ``quarantine``)
and ``matrix``.  Valid lines keep ``line_id``, ``i``, ``j``, ``v``; invalid lines
keep ``line_id``, ``path``, ``line_no`` and the raw ``line`` for inspection.
Later jobs read the ``status=entry`` folders only (partition pruning) and get
typed, column-pruned entries instead of re-parsing text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.sources.tables import NUMERIC_MATRICES, coordinate_lines, with_strict_parse

ENTRY = "entry"
QUARANTINE = "quarantine"


def ingest_lines(lines: DataFrame, path: str) -> None:
    """Parse ``lines`` once and write entries and quarantined lines to ``path``."""
    parsed = with_strict_parse(lines)
    bad = ~F.col("valid")
    rows = parsed.select(
        "line_id",
        "i",
        "j",
        "v",
        F.when(bad, F.col("path")).alias("path"),
        F.when(bad, F.col("line_no")).alias("line_no"),
        F.when(bad, F.col("line")).alias("line"),
        F.when(F.col("valid"), F.lit(ENTRY)).otherwise(F.lit(QUARANTINE)).alias("status"),
        "matrix",
    )
    rows.write.mode("errorifexists").partitionBy("status", "matrix").parquet(path)


#: Layout of an ingested dataset (partition columns last).
INGESTED_SCHEMA = (
    "line_id long, i long, j long, v double, path string, line_no long, line string, status string, matrix string"
)


def _read(spark: SparkSession, path: str) -> DataFrame:
    # An explicit schema: an ingest of no lines writes no files to infer one from.
    return spark.read.schema(INGESTED_SCHEMA).option("basePath", path).parquet(path)


def read_entries(spark: SparkSession, path: str, matrices: list[str] | None = None) -> DataFrame:
    """Typed entries ``(line_id, matrix, i, j, v)`` from an ingested dataset."""
    df = _read(spark, path).where(F.col("status") == ENTRY)
    if matrices is not None:
        df = df.where(F.col("matrix").isin(matrices))
    return df.select("line_id", F.col("matrix").cast("string").alias("matrix"), "i", "j", "v")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined lines ``(line_id, matrix, path, line_no, line)``."""
    df = _read(spark, path).where(F.col("status") == QUARANTINE)
    return df.select("line_id", F.col("matrix").cast("string").alias("matrix"), "path", "line_no", "line")


def ingest_summary(spark: SparkSession, path: str) -> DataFrame:
    """Valid and invalid line counts per matrix of an ingested dataset."""
    df = _read(spark, path)
    return df.groupBy(F.col("matrix").cast("string").alias("matrix")).agg(
        F.count(F.when(F.col("status") == ENTRY, 1)).alias("valid"),
        F.count(F.when(F.col("status") == QUARANTINE, 1)).alias("invalid"),
    )


def ingest_coordinates(spark: SparkSession, base_dir: str, path: str, matrices=NUMERIC_MATRICES) -> None:
    """Ingest the lines of ``matrices`` from the ``coo_lines`` table into ``path``."""
    ingest_lines(coordinate_lines(spark, base_dir, matrices), path)
