"""Matrices stored in buckets of their row index, as tables that Spark knows.

All cells of a row lie in one bucket, whose number depends on the row index and the number
of buckets alone.  Spark reads such a table as already partitioned by ``i``: sums by row
need no shuffle, and neither do joins by row of two matrices with equal numbers of buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = "i BIGINT, j BIGINT, v DOUBLE"


def write_buckets(coo: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Write ``i, j, v`` to ``path`` as ``table``, in ``buckets`` files sorted by cell; returns the table."""
    if buckets < 1:
        raise ValueError(f"the number of buckets must be positive, got {buckets}")
    rows = coo.select("i", "j", "v").repartition(buckets, "i")
    rows.write.format("parquet").bucketBy(buckets, "i").sortBy("i", "j").option("path", path).saveAsTable(table)
    return coo.sparkSession.table(table)


def open_buckets(spark: SparkSession, table: str, path: str, buckets: int) -> DataFrame:
    """The matrix that :func:`write_buckets` wrote to ``path``, in a session that doesn't know its table yet."""
    place = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table} ({COLUMNS}) USING parquet CLUSTERED BY (i) SORTED BY (i, j) INTO {int(buckets)} BUCKETS"
        f" LOCATION '{place}'"
    )
    return spark.table(table)


def with_bucket(table: DataFrame) -> DataFrame:
    """Add ``bucket``: the number of the bucket that a cell was read from, as its file's name has it."""
    number = F.regexp_extract(F.col("_metadata.file_name"), r"_(\d+)(?:\..*)?$", 1)
    return table.select("i", "j", "v", number.cast("int").alias("bucket"))
