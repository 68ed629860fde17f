"""Mixing sources to target weights by whole copies and Pareto order sampling.

Every source gets a target share of all words.  A source that is to appear r times
gives each document floor(r) certain copies.  The words that are still missing come
from a Pareto order sample: documents are ranked by their random odds divided by
their inclusion odds, and the first ones are taken until the missing words are
reached.  One more document then closes the gap that is left, if one fits.

The outcome is a cut-off for each source, so documents are chosen where they lie,
without moving their texts.  Random numbers come from ids and texts: reruns agree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matweave.llm.common import put_back, set_aside, stored

#: Ranks fall into so many steps before the step with a source's cut-off is sorted.
STEPS = 1 << 16


def words(text: str = "text") -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: Sequence[float], weights: Sequence[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight, but give none over ``most`` times its size.

    What a capped source can't take is shared again among the others.
    """
    out, left, free = [0.0] * len(sizes), float(sum(sizes)), list(range(len(sizes)))
    while free:
        share = left / sum(weights[i] for i in free)
        over = [i for i in free if share * weights[i] > most * sizes[i]]
        for i in over or free:
            out[i] = float(most * sizes[i]) if over else share * weights[i]
        left -= sum(out[i] for i in over)
        free = [i for i in free if i not in over] if over else []
    return out


def mixed(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: int = 3,
    odds: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``_size, _source_size, _target`` and ``_copies``: how often the mix takes a document.

    Sources in code point order (null last) take the ``weights`` in turn; the mix
    has as many words as all documents.  ``odds`` multiplies a document's inclusion
    odds, for example by its quality.  Documents without words are never taken.
    Equal rows are taken together.  What is known of each source (one row) passes
    through the driver and is broadcast.  Other columns stay, but for those named
    like the four new ones.
    """
    columns, new = docs.columns, ("_size", "_source_size", "_target", "_copies")
    weighted = docs if odds is None else docs.withColumn("_odds", odds.cast("double"))
    docs = set_aside(weighted, id_col, source_col, text_col)
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    odds = F.lit(1.0) if odds is None else F.greatest(F.col("others")["_odds"], F.lit(1e-12))
    marked = docs.withColumns({"_size": words(text_col), "_key": key, "_odds": odds})
    rows = stored(marked.select(F.col(source_col), "_size", "_key", "_odds"), "mix_sizes")

    totals = [tuple(r) for r in rows.groupBy(source_col).agg(F.sum("_size")).collect()]
    totals.sort(key=lambda r: (r[0] is None, r[0] or ""))
    goals = targets([n for _, n in totals], [weights[i % len(weights)] for i in range(len(totals))], most)
    plan = {}
    for (source, size), goal in zip(totals, goals):
        plan[source] = {"_source": source, "_source_size": size, "_target": goal, "_whole": 0, "_rest": 0.0}
        plan[source] |= {"_part": 1.0, "_last": STEPS, "_before": 0, "_cut": -1.0, "_fill": None}

    chance = (F.shiftrightunsigned("_key", 11) + 0.5) / float(1 << 53)
    rank = chance / (1 - chance) / (F.col("_part") * F.col("_odds"))
    taken = (F.col("_step") < F.col("_last")) | ((F.col("_step") == F.col("_last")) & (F.col("_rank") <= F.col("_cut")))

    def ranked(df: DataFrame) -> DataFrame:
        kinds = "_source string, _source_size long, _target double, _whole int, _rest double, _part double"
        kinds += ", _last int, _before long, _cut double, _fill long"
        known = df.sparkSession.createDataFrame(list(plan.values()), kinds)
        df = df.join(F.broadcast(known), F.col(source_col).eqNullSafe(F.col("_source")), "left")
        df = df.withColumn("_rank", rank).withColumn("_step", F.floor(F.col("_rank") / (1 + F.col("_rank")) * STEPS))
        return df.withColumn("_first", (F.col("_size") > 0) & (F.col("_size") <= F.col("_rest")) & taken)

    # Whole copies and missing words, without documents that are longer than the target.
    able = ranked(rows).where("_size > 0 and _size <= _target").groupBy("_source").agg(F.sum("_size"))
    for source, size in able.collect():
        goal = plan[source]["_target"]
        whole = min(most, math.floor(goal / size + 1e-9))
        rest = max(0.0, goal - whole * size) if whole < most else 0.0
        part = min(max(rest / size, 1e-9), 1 - 1e-9)
        plan[source] |= {"_whole": whole, "_rest": rest, "_part": part / (1 - part)}
    # The step in which a source's sum passes the missing words.
    sums = ranked(rows).where("_first").groupBy("_source", "_rest", "_step").agg(F.sum("_size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("_source").orderBy("_step"))
    passed = sums.withColumn("upto", upto).where("upto > _rest").groupBy("_source")
    for source, at in passed.agg(F.min(F.struct("_step", F.col("upto") - F.col("words")))).collect():
        plan[source] |= {"_last": at[0], "_before": at[1], "_cut": math.inf}
    # The rank in that step up to which documents fit; equal ranks count together.
    upto = F.col("_before") + F.sum("_size").over(Window.partitionBy("_source").orderBy("_rank"))
    step = ranked(rows).where("_first and _step = _last").withColumn("upto", upto).where("upto <= _rest")
    cuts = {r[0]: r[1] for r in step.groupBy("_source").agg(F.max("_rank")).collect()}
    for source, known in plan.items():
        known["_cut"] = cuts.get(source, -1.0)
    # The document that closes the gap best, if it leaves less than no document would.
    have = F.sum(F.when(F.col("_first"), F.col("_size")).otherwise(0))
    gaps = {r[0]: plan[r[0]]["_rest"] - r[1] for r in ranked(rows).groupBy("_source").agg(have).collect()}
    for source, gap in gaps.items():
        plan[source]["_before"] = round(gap)
    off = F.abs(F.col("_size") - F.col("_before"))
    fits = ranked(rows).where(~F.col("_first") & (F.col("_size") > 0) & (off < F.col("_before")))
    for source, best in fits.groupBy("_source").agg(F.min(F.struct(off, "_key"))).collect():
        plan[source]["_fill"] = best[1]

    more = F.coalesce((F.col("_first") | (F.col("_key") == F.col("_fill"))).cast("int"), F.lit(0))
    whole = F.when(F.col("_size") <= F.col("_target"), F.col("_whole")).otherwise(0)
    copies = F.when(F.col("_size") > 0, F.least(whole + more, F.lit(most))).otherwise(0)
    out = ranked(marked).withColumn("_copies", copies)
    return put_back(out.select(*docs.columns, *new), columns, *new)


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, size, source_size, target, taken``, all in words."""
    taken = (F.col("_size") * F.col("_copies")).alias("taken")
    size, of_source, target = (F.col(f"_{x}").alias(x) for x in ("size", "source_size", "target"))
    return mixed(docs).select("doc_id", size, of_source, target, taken)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, repeated as often as it takes them."""
    repeat = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    found = mixed(set_aside(docs, "doc_id", "source", "text")).where("_copies > 0").withColumn("_copy", repeat)
    return put_back(found, docs.columns)
