"""Figures about a product ``A . B`` that are had without forming it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.operators.entries import non_finite
from matweave.operators.products import DEFAULT_POLICY, HUGE, SkewPolicy, deal_terms, join_pairs, skew_join


def implied_row_totals(a: DataFrame, b: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per row of ``A . B``: the sum of its terms and of their absolute values, as ``i, total, size``.

    The terms of an entry ``A[i, k]`` sum to ``A[i, k]`` times the total of row ``k`` of B, so B is reduced to
    its row totals first.  NaN, infinite and huge entries don't distribute over a sum; they are few, and
    are multiplied with each partner.  Rows of A without any partner have no row.
    """
    huge = F.abs("v") >= HUGE  # NaN is larger than any number
    totals = b.where(~huge).groupBy(F.col("i").alias("rk")).agg(F.sum("v").alias("rv"), F.sum(F.abs("v")).alias("rs"))
    plain = a.where(~huge).select("i", F.col("j").alias("k"), "v")
    summed = skew_join(plain, totals, "k", "rk", policy=policy)
    terms = summed.select("i", (F.col("v") * F.col("rv")).alias("term"), (F.abs("v") * F.col("rs")).alias("size"))
    for left, right in ((a.where(huge), b), (a.where(~huge), b.where(huge))):
        pairs = join_pairs(left, right, policy=policy)
        terms = terms.unionByName(pairs.select("i", "term", F.abs("term").alias("size")))
    return terms.groupBy("i").agg(F.sum("term").alias("total"), F.sum("size").alias("size"))


def audit_rows(written: DataFrame, a: DataFrame, b: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Compare the row totals of ``written`` cells with those that ``A . B`` must have.

    One row per row index with a written cell or a term: ``i, cells, written_total, expected_total, matches``.
    Totals match if they are equal, both NaN, or apart by at most ``tolerance`` times the terms' absolute sum.
    """
    found = written.groupBy("i").agg(F.count("*").alias("cells"), F.sum("v").alias("written_total"))
    both = found.join(implied_row_totals(a, b), "i", "full_outer")
    zero = F.lit(0.0)
    both = both.select(
        "i",
        F.coalesce("cells", F.lit(0)).alias("cells"),
        F.coalesce("written_total", zero).alias("written_total"),
        F.coalesce("total", zero).alias("expected_total"),
        F.coalesce("size", zero).alias("size"),
    )
    written_total, expected = F.col("written_total"), F.col("expected_total")
    infinity = float("inf")
    finite = (F.abs(written_total) < infinity) & (F.abs(expected) < infinity)
    close = finite & (F.abs(written_total - expected) <= tolerance * F.col("size"))
    # Spark takes NaN as equal to NaN.
    return both.withColumn("matches", (written_total == expected) | close).drop("size")


def row_sparsity(a: DataFrame, b: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per row of ``A . B``: its exact number of cells and of terms, as ``i, cells, terms``.

    Each row of B becomes bitmaps of its columns, 64 to a word.  The bitmaps of all inner indices that a row of
    A has are united, in each task first, and their bits counted; so the columns of a word cost one row, not
    one for each pair of entries.
    """
    column = F.expr("shiftleft(1L, cast(j & 63 as int))")
    words = b.groupBy(F.col("i").alias("rk"), F.shiftright("j", 6).alias("word")).agg(
        F.bit_or(column).alias("columns"), F.count("*").alias("lines")
    )
    entries = a.groupBy("i", F.col("j").alias("k")).agg(F.count("*").alias("copies"))
    met = skew_join(entries, words, "k", "rk", policy=policy).withColumnRenamed("word", "j")
    # Tasks follow the number of words met.
    met = deal_terms(met, entries.select("i", F.col("k").alias("j")), words.select(F.col("rk").alias("i"), F.col("word").alias("j")), policy)
    united = met.groupBy("i", "j").agg(
        F.bit_or("columns").alias("columns"), F.sum(F.col("copies") * F.col("lines")).alias("terms")
    )
    cells = F.sum(F.bit_count("columns")).cast("long").alias("cells")
    return united.groupBy("i").agg(cells, F.sum("terms").alias("terms"))


def spoiled_cells(a: DataFrame, b: DataFrame, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """The NaN and infinite entries of A and B that spoil cells of ``A . B``, as ``line_id, cells, alone``.

    Entries carry a unique ``line_id``.  An entry spoils each cell it has a term in; ``alone`` counts those
    that no other entry spoils.  Copies of a coordinate spoil the same cells, so pairs are formed once for each
    coordinate, with the range of its line ids: a cell has a single source if the range is one id wide.
    """
    ids = (F.min("line_id").alias("low"), F.max("line_id").alias("high"))
    sides = (
        (a.select("line_id", F.col("i").alias("own"), F.col("j").alias("k"), "v"), b.select(F.col("i").alias("rk"), F.col("j").alias("other")), ("own", "other")),
        (b.select("line_id", F.col("j").alias("own"), F.col("i").alias("k"), "v"), a.select(F.col("j").alias("rk"), F.col("i").alias("other")), ("other", "own")),
    )
    counted, met = [], []
    for entries, partners, (row, column) in sides:
        spoilt = entries.where(non_finite(F.col("v")))
        partners = partners.distinct()
        numbers = partners.groupBy("rk").agg(F.count("*").alias("cells"))
        counted.append(skew_join(spoilt.select("line_id", "k"), numbers, "k", "rk", policy=policy).select("line_id", "cells"))
        pairs = skew_join(spoilt.groupBy("own", "k").agg(*ids), partners, "k", "rk", policy=policy)
        met.append(pairs.select(F.col(row).alias("i"), F.col(column).alias("j"), "low", "high"))
    cells = met[0].unionByName(met[1]).groupBy("i", "j").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    single = cells.where("low = high").groupBy(F.col("low").alias("line_id")).agg(F.count("*").alias("alone"))
    found = counted[0].unionByName(counted[1]).join(single, "line_id", "left")
    return found.select("line_id", "cells", F.coalesce("alone", F.lit(0)).alias("alone"))
