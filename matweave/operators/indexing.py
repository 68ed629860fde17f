"""Dense 0-based ids for sorted keys, assigned without a single-task window.

``dense_rank()`` over a window partitioned by a group would move every key of a
group into one task.  Instead the distinct keys are range-partitioned and
sorted (``orderBy``), each partition counts its keys per group, and a key's id
is the number of keys of its group in earlier partitions plus its place in its
own partition.  Only the per-partition counts (one row per partition and
group) are combined in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_ids(keys: DataFrame, group: str, key: str, id_col: str = "id") -> DataFrame:
    """Number distinct ``(group, key)`` rows ``0, 1, 2, ...`` per group in ascending key order.

    The sorted keys are checkpointed so that the counting pass and the numbering
    pass see the same partitions.
    """
    ordered = keys.select(group, key).distinct().orderBy(group, key)
    placed = ordered.select(
        group,
        key,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    ).checkpoint(eager=True)
    per_part = placed.groupBy("_part", group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = placed.join(offsets.select("_part", group, "_offset", "_first"), ["_part", group])
    ident = F.col("_offset") + F.col("_row") - F.col("_first")
    return numbered.select(group, key, ident.cast("bigint").alias(id_col))
