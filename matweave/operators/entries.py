"""Operators on coordinate entries: consolidation, selection and reductions.

All grouped operators use built-in aggregates, which Spark computes partially
before the shuffle; a coordinate repeated on a large share of all lines is
collapsed map-side and never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matweave.functions.parsing import positive_zero


def non_finite(v: Column) -> Column:
    """True for NaN, Infinity and -Infinity."""
    return F.isnan(v) | v.isin(float("inf"), float("-inf"))


def consolidate(coo: DataFrame, keys: Sequence[str] = ("i", "j")) -> DataFrame:
    """One entry per coordinate: the IEEE sum of its values, ``-0.0`` as ``0.0``."""
    return coo.groupBy(*keys).agg(positive_zero(F.sum("v")).alias("v"))


def latest_per_coordinate(
    coo: DataFrame, order: Sequence[str], keys: Sequence[str] = ("i", "j"), carry: Sequence[str] = ()
) -> DataFrame:
    """Keep the value of the latest line per coordinate.

    ``order`` lists the columns that rank lines, most significant first; the
    greatest wins.  ``carry`` names extra columns taken from the winning line.
    ``max_by`` is a partial aggregate, so this costs one shuffle of at most one
    row per coordinate and map task.
    """
    ranking = F.struct(*[F.col(c) for c in order])
    winner = F.max_by(F.struct(F.col("v"), *[F.col(c) for c in carry]), ranking)
    picked = coo.groupBy(*keys).agg(winner.alias("_w"))
    return picked.select(*keys, "_w.v", *[f"_w.{c}" for c in carry])


def clip_to_shape(coo: DataFrame, rows: int, cols: int, i: str = "i", j: str = "j") -> DataFrame:
    """Entries inside the 0-based shape ``rows`` x ``cols``.  Pushed to the scan."""
    if rows <= 0 or cols <= 0:
        raise ValueError(f"shape must be positive, got {rows} x {cols}")
    return coo.where(F.col(i).between(0, rows - 1) & F.col(j).between(0, cols - 1))


def drop_zeros(coo: DataFrame) -> DataFrame:
    """Remove stored zeros of either sign; NaN and infinities stay."""
    return coo.where(F.col("v") != 0.0)


def line_sums(coo: DataFrame, by: str) -> DataFrame:
    """Per value of ``by``: the IEEE sum of ``v`` and the number of entries."""
    return coo.groupBy(by).agg(F.sum("v").alias("v"), F.count(F.lit(1)).alias("entries"))


def entries_per_row(coo: DataFrame) -> DataFrame:
    """Number of entries per row ``i`` (repeated coordinates counted)."""
    return coo.groupBy("i").agg(F.count(F.lit(1)).alias("n"))


def pivot_columns(coo: DataFrame, columns: Sequence[int]) -> DataFrame:
    """Wide view: one row per ``i``, one summed column per listed column index.

    The listed values are passed to ``pivot``, so Spark does not run a job to
    discover them and the width is fixed by the caller.
    """
    listed = list(columns)
    picked = coo.where(F.col("j").isin(listed))
    return picked.groupBy("i").pivot("j", listed).agg(F.sum("v"))


def duplicate_report(coo: DataFrame, keys: Sequence[str] = ("matrix", "i", "j")) -> DataFrame:
    """Coordinates on more than one line and how their values differ."""
    v = F.col("v")
    same_value = F.when(F.isnan(v), F.lit(float("nan"))).otherwise(positive_zero(v))
    finite_or_inf = F.when(~F.isnan(v), v)
    report = coo.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(same_value).alias("distinct_values"),
        F.min(finite_or_inf).alias("min_v"),
        F.max(finite_or_inf).alias("max_v"),
        F.sum(v).alias("sum_v"),
    )
    return report.where(F.col("lines") >= 2)
