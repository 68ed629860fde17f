"""Additive effects of two kinds of keys on a value, by penalised least squares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.operators.products import skew_join
from matweave.session import work_root


def two_way_effects(rows: DataFrame, tolerance: float = 1e-7, max_steps: int = 1000) -> DataFrame:
    """Fit ``value = b + p(part) + s(supplier)`` and return ``supplier, effect, lines``.

    ``rows`` has columns ``part``, ``supplier`` and a finite ``value``.  The fit minimises the sum of squared
    errors plus the sums of all ``p²`` and ``s²``.  For given supplier effects the best ``b`` and ``p`` follow
    directly, which leaves a linear system in the supplier effects alone.  Conjugate gradients solve it; each step
    sums over the cells of the part-by-supplier matrix once by part and once by supplier.  No eigenvalue of the
    system is below 1, so the error is at most the length of the residual; steps end when that is below
    ``tolerance`` times the largest effect, and the job fails after ``max_steps``.
    """
    work_root(rows.sparkSession)
    rows = rows.groupBy("part", "supplier").agg(F.count("*").alias("n"), F.sum("value").alias("total")).checkpoint(eager=True)
    lines, total = rows.agg(F.sum("n"), F.sum("total")).first()
    if not lines:
        return rows.select("supplier", F.lit(0.0).alias("effect"), F.col("n").alias("lines"))
    # Adding a constant to every value changes no effect, so values are centred to spare digits.
    cells = rows.select("part", "supplier", "n", (F.col("total") - F.col("n") * F.lit(total / lines)).alias("total"))
    parts = cells.groupBy(F.col("part").alias("own")).agg(F.sum("n").alias("part_n"), F.sum("total").alias("part_total"))
    cells = skew_join(cells, parts, "part", "own")
    weight = F.col("n") / (F.col("part_n") + 1)
    cells = cells.select("part", "supplier", "n", "total", "part_total", weight.alias("weight")).checkpoint(eager=True)

    state = cells.groupBy("supplier").agg(
        F.sum("n").alias("lines"),
        F.sum("weight").alias("c"),
        (F.sum("total") - F.sum(F.col("weight") * F.col("part_total"))).alias("b"),
        (F.sum("n") + 1 - F.sum(F.col("n") * F.col("weight"))).alias("scale"),
    ).checkpoint(eager=True)
    # The constant's own equation, once the part effects are put in: its weight and its right-hand side.
    weights, constant = state.agg(F.sum("c"), F.sum("b")).first()
    state = state.select("supplier", "lines", "c", "scale", F.lit(0.0).alias("x"), (F.col("b") - F.col("c") * F.lit(constant / weights)).alias("r"))
    state = state.withColumn("d", F.col("r") / F.col("scale"))
    fit = state.agg(F.sum(F.col("r") * F.col("d"))).first()[0]
    for _ in range(max_steps):
        if not fit:
            break
        # One row a key joins the cells here, so adaptive execution can split a key that many cells have.
        summed = cells.join(state.select("supplier", "d"), "supplier")
        summed = summed.groupBy(F.col("part").alias("own")).agg(F.sum(F.col("n") * F.col("d")).alias("along"))
        back = cells.join(summed, F.col("part") == F.col("own"))
        back = back.groupBy(F.col("supplier").alias("ds")).agg(F.sum(F.col("weight") * F.col("along")).alias("shared"))
        state = state.join(back, F.col("supplier") == F.col("ds")).drop("ds").checkpoint(eager=True)
        shift = state.agg(F.sum(F.col("c") * F.col("d"))).first()[0] / weights
        image = (F.col("lines") + 1) * F.col("d") - F.col("shared") - F.col("c") * F.lit(shift)
        state = state.withColumn("image", image)
        step = F.lit(fit / state.agg(F.sum(F.col("d") * F.col("image"))).first()[0])
        state = state.withColumns({"x": F.col("x") + step * F.col("d"), "r": F.col("r") - step * F.col("image")})
        figures = state.agg(F.sum(F.col("r") * F.col("r") / F.col("scale")), F.sqrt(F.sum(F.col("r") * F.col("r"))), F.max(F.abs("x")))
        new, residual, largest = figures.first()
        if residual <= tolerance * largest:
            break
        state = state.withColumn("d", F.col("r") / F.col("scale") + F.lit(new / fit) * F.col("d")).drop("shared", "image")
        fit = new
    else:
        raise RuntimeError(f"effects are not within {tolerance} of the best fit after {max_steps} steps")
    return state.select("supplier", F.col("x").alias("effect"), "lines")
