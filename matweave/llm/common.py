"""Helpers shared by the corpus operators: stored intermediates and ordered totals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matweave.session import fresh_dir


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Cuts the lineage at files that outlive executors, and fixes values that a
    recomputation could change, such as partition numbers.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and all others in one column ``others``, where their names can't clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*others or [F.lit(0).alias("none")]).alias("others"))


def put_back(docs: DataFrame, columns: Sequence[str], *more: str) -> DataFrame:
    """``columns`` again, from ``docs`` or the ones it has set aside, and the columns ``more``, which replace equal names."""
    aside = docs.schema["others"].dataType.names
    found = [(F.col("others")[c] if c in aside else F.col(c)).alias(c) for c in columns if c not in more]
    return docs.select(*found, *more)


def totals_before(rows: DataFrame, order: Sequence[str], amount: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over all rows that sort before a row.

    Rows are range-partitioned; each partition sums its own rows, and only the
    partitions' totals (one row each) are added up in one place.
    """
    placed = stored(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ordered")
    parts = placed.groupBy("_part").agg(F.sum(amount).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_base") + F.coalesce(F.sum(amount).over(within), F.lit(0))
    return placed.join(bases, "_part").withColumn(out, total.cast("long")).drop("_part", "_base")


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of ``column`` hold about ``most`` bytes each.

    A single longer text makes a batch of its own, so texts stay whole.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > most:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < len(sizes):
            yield batch.slice(start)


def texts_of(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``counts`` of them, one run after another."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)
