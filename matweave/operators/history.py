"""All values that the cells of a product have had while its entries changed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matweave.functions.parsing import positive_zero
from matweave.operators.products import DEFAULT_POLICY, SkewPolicy, skew_join
from matweave.session import work_root


def entry_versions(changes: DataFrame) -> DataFrame:
    """Values ``i, j, at, v`` that entries took: running sums of the changes ``i, j, at, delta``."""
    times = changes.groupBy("i", "j", "at").agg(F.sum("delta").alias("delta"))
    so_far = Window.partitionBy("i", "j").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return times.select("i", "j", "at", F.sum("delta").over(so_far).alias("v"))


def term_versions(a: DataFrame, b: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Values ``i, j, k, at, term`` of each ``A[i, k] · B[k, j]`` from when both exist.

    Each version of an entry meets the other side's entries, not their versions, so two entries that
    change often cost the sum of their changes and not the product.
    """
    left, right = a.select("i", F.col("j").alias("k"), "at", F.col("v").alias("lv")), b.select(F.col("i").alias("rk"), "j", "at", F.col("v").alias("rv"))
    none = F.lit(None).cast("double")
    changed_left = skew_join(left, right.select("rk", "j").distinct(), "k", "rk", policy=policy)
    changed_right = skew_join(left.select("i", "k").distinct(), right, "k", "rk", policy=policy)
    changed = changed_left.select("i", "j", "k", "at", "lv", none.alias("rv")).unionByName(
        changed_right.select("i", "j", "k", "at", none.alias("lv"), "rv")
    )
    # Dealt by cell once: every later step groups by the cell and more, and needs no further shuffle.
    events = changed.repartition("i", "j").groupBy("i", "j", "k", "at").agg(F.max("lv").alias("lv"), F.max("rv").alias("rv"))
    in_order = Window.partitionBy("i", "j", "k").orderBy("at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    known = events.select(
        "i", "j", "k", "at",
        F.last("lv", ignorenulls=True).over(so_far).alias("lv"),
        F.last("rv", ignorenulls=True).over(so_far).alias("rv"),
    )
    return known.where("lv is not null and rv is not null").select("i", "j", "k", "at", (F.col("lv") * F.col("rv")).alias("term"))


def _halved(number: Column, times: Column) -> Column:
    return F.call_function("shiftright", number, times)


def _sizes(number: Column) -> Column:
    """The exponents of all powers of two up to ``number``."""
    return F.sequence(F.lit(0), F.length(F.bin(number)) - 1)


def covering_blocks(first: Column, past: Column, block: Callable[[Column, Column], Column]) -> Column:
    """The aligned blocks of 1, 2, 4, ... numbers that exactly cover ``first`` to ``past - 1``, at most two of a size."""

    def of_size(size: Column) -> Column:
        start = _halved(first + F.call_function("shiftleft", F.lit(1).cast("long"), size) - 1, size)
        stop = _halved(past, size)
        left = F.when((start < stop) & (start % 2 == 1), block(size, start))
        return F.array_compact(F.array(left, F.when((start < stop) & (stop % 2 == 1), block(size, stop - 1))))

    return F.flatten(F.transform(_sizes(past), of_size))


def product_history(left: DataFrame, right: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every value of each cell of a product as ``i, j, valid_from, valid_to, v``, from the changes of its entries.

    ``left`` and ``right`` hold changes ``i, j, at, delta``; an entry exists from its first change on.  A cell gets a
    row whenever an entry of one of its terms changes.  Adding and taking back terms over time would leave
    rounding errors and could not take back NaN or infinity.  So the changes of a cell are numbered, a
    term is added to the few blocks of 1, 2, 4, ... changes that cover its lifetime, and a cell's value at a change
    is the sum over the blocks which that change lies in: sums of living terms only.
    """
    work_root(left.sparkSession)
    versions = [entry_versions(changes).checkpoint(eager=True) for changes in (left, right)]
    terms = term_versions(*versions, policy=policy)
    cell = Window.partitionBy("i", "j")
    marked = terms.withColumn("new", ~F.lag("at").over(cell.orderBy("at", "k")).eqNullSafe(F.col("at")))
    numbered = marked.withColumn("first", F.dense_rank().over(cell.orderBy("at")).cast("long") - 1)
    ends = F.lead("first").over(Window.partitionBy("i", "j", "k").orderBy("at"))
    lives = numbered.withColumn("changes", F.max("first").over(cell) + 1).withColumn("past", F.coalesce(ends, F.col("changes")))

    def row(size: Column, block: Column, term: Column, at: Column) -> Column:
        return F.struct(size.alias("size"), block.alias("block"), term.alias("term"), at.alias("at"))

    no_term, no_time = F.lit(None).cast("double"), F.lit(None).cast("timestamp")
    added = covering_blocks(F.col("first"), F.col("past"), lambda size, block: row(size, block, F.col("term"), no_time))
    asked = F.transform(_sizes(F.col("changes")), lambda size: row(size, _halved(F.col("first"), size), no_term, F.col("at")))
    rows = F.when(F.col("new"), F.concat(added, asked)).otherwise(added)
    blocks = lives.select("i", "j", F.explode(rows).alias("r")).select("i", "j", "r.*")
    blocks = blocks.withColumn("total", F.sum("term").over(Window.partitionBy("i", "j", "size", "block")))
    values = blocks.where("at is not null").groupBy("i", "j", "at").agg(positive_zero(F.sum("total")).alias("v"))
    valid_to = F.lead("at").over(Window.partitionBy("i", "j").orderBy("at"))
    return values.select("i", "j", F.col("at").alias("valid_from"), valid_to.alias("valid_to"), "v")
