"""Removal of repeated runs of lines, by prefix doubling over the corpus' sequence of lines.

Every line gets the rank of its text; a suffix of the corpus starts at every line.
Each round joins the ranks of two neighbouring stretches into the rank of a stretch
twice as long, so that suffixes that agree on 1, 2, 4, ... lines share a rank.  The
suffixes that share one form an interval whose common prefix is at least as long.
A run of lines counts once it holds enough characters; whether it occurs earlier
follows from the two ranks that cover it, and all later copies go.

Ranks name the first place at which a stretch occurs.  Stretches that occur only once
leave at each round, so the work shrinks to the repeated part of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matweave.llm.common import put_back, set_aside, stored, totals_before

#: Characters that a run holds at least, line ends included: blank lines and lines
#: of up to three characters stay unless they lie in a longer run.
LEAST = 5


def _repeated(rows: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose ``key`` occurs more than once, with the first place ``rank`` at which it does.

    The groups are stored, so that both sides of the join come straight from a shuffle: only then does adaptive
    execution split the rows of a very common key over several tasks.
    """
    groups = rows.groupBy(*key).agg(F.min("at").alias("rank"), F.count("*").alias("times")).where("times > 1")
    return rows.join(stored(groups.drop("times"), "repeated_keys"), key)


def repeated_lines(docs: DataFrame, min_chars: int = LEAST) -> DataFrame:
    """Lines to delete, as ``id, body, line``: those in a run that also occurs earlier.

    ``docs`` has ``id``, ``body`` (a hash of the text) and ``text``.  A run is any
    number of neighbouring lines of a document that hold ``min_chars`` characters or
    more, line ends included.  Documents are ordered by id and then by the hash.
    """
    parts = docs.select("id", "body", F.posexplode(F.split("text", "\n")).alias("line", "words"))
    hashes = [F.xxhash64("words").alias("a"), F.xxhash64(F.lit(1), "words").alias("b")]
    lines = stored(parts.select("id", "body", "line", (F.length("words") + 1).alias("chars"), *hashes).distinct(), "lines")
    counts = lines.groupBy("id", "body").agg(F.count("*").alias("lines"))
    bases = totals_before(counts, ["id", "body"], "lines", "base").drop("lines")
    same = (lines["id"].eqNullSafe(bases["id"])) & (lines["body"] == bases["body"])
    placed = lines.join(bases, same).select(
        lines["id"], lines["body"], "line", "chars", "a", "b", (F.col("base") + F.col("line")).alias("at")
    )
    kept = _repeated(placed, ["a", "b"]).select("id", "body", "line", "chars", "at", "rank")
    # Neighbouring repeated lines; a run lies within one stretch of them.
    order = Window.partitionBy("id", "body").orderBy("line")
    kept = kept.withColumn("block", F.col("line") - F.row_number().over(order))
    block = Window.partitionBy("id", "body", "block").orderBy("line")
    kept = stored(kept.withColumn("upto", F.sum("chars").over(block)), "repeated_lines")

    # The shortest run that counts from each line on, and the one up to each line: a
    # sweep over sums of characters meets the nearest edge on the other side.
    inside, none = ["id", "body", "block"], F.lit(None).cast("long")
    begun, stop = F.col("upto") - F.col("chars"), F.col("at") + 1

    def sweep(first: str, start: Column, end: Column, order: Column) -> DataFrame:
        starts = kept.select(*inside, start.alias("sum"), F.col("at").alias("start"), none.alias("stop"))
        ends = kept.select(*inside, end.alias("sum"), none.alias("start"), stop.alias("stop"))
        met = Window.partitionBy(*inside).orderBy(order, F.col(first).isNull()).rowsBetween(Window.unboundedPreceding, 0)
        other = "start" if first == "stop" else "stop"
        return starts.unionByName(ends).withColumn(first, F.last(first, True).over(met)).where(f"{other} is not null")

    runs = sweep("stop", begun + min_chars, F.col("upto"), F.desc("sum"))
    runs = runs.unionByName(sweep("start", begun, F.col("upto") - min_chars, F.asc("sum")))
    runs = runs.where("start is not null and stop is not null")
    runs = runs.select(F.col("start").alias("at"), (F.col("stop") - F.col("start")).alias("lines")).distinct()
    runs = stored(runs, "line_runs")

    # A single line's rank says whether it occurs earlier.  For longer runs, double the
    # ranked stretches while some run holds two of them.
    longest = runs.agg(F.max("lines")).first()[0] or 0
    ranks, size = kept.select("at", "rank"), 1
    later = [runs.where("lines = 1").join(ranks, "at").where("rank < at").select("at", "lines")]
    while 2 * size <= longest:
        second = ranks.select((F.col("at") - size).alias("at"), F.col("rank").alias("second"))
        pairs = ranks.withColumnRenamed("rank", "head").join(second, "at")
        ranks = _repeated(pairs, ["head", "second"]).select("at", "rank").checkpoint()
        size *= 2
        own = runs.where(F.col("lines").between(size, 2 * size - 1))
        second = ranks.select((F.col("at") + size).alias("next"), F.col("rank").alias("second"))
        ends = own.join(ranks, "at").withColumn("next", F.col("at") + F.col("lines"))
        both = ends.join(second, "next").select("at", "lines", "rank", "second")
        groups = both.groupBy("lines", "rank", "second").agg(F.min("at").alias("first"))
        later.append(both.join(groups, ["lines", "rank", "second"]).where("first < at").select("at", "lines").checkpoint())

    copies = kept.select("at").limit(0).withColumn("lines", F.lit(0).cast("long"))
    for found in later:
        copies = copies.unionByName(found)
    copies = copies.groupBy("at").agg(F.max("lines").alias("lines"))
    reach = F.max(F.col("at") + F.coalesce("lines", F.lit(0))).over(block)
    marked = kept.join(copies, "at", "left").withColumn("reach", reach)
    return marked.where("reach > at").select("id", "body", "line").checkpoint()


def without_repeated_runs(
    docs: DataFrame, min_chars: int = LEAST, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``text_col`` freed of repeated runs, ``_lines`` and ``_removed`` (numbers of lines).

    The first copy of a run stays.  Null texts stay null and have no lines; a text
    that loses every line becomes empty.  Rows equal in id and text count as one
    document, so each of them gets the same result.  Other columns stay, but for
    those named like the two new ones.
    """
    columns = docs.columns
    docs = set_aside(docs, id_col, text_col)
    keyed = {"_id": F.col(id_col).cast("long"), "_body": F.xxhash64(text_col)}
    docs = docs.withColumns(keyed)
    source = docs.select(F.col("_id").alias("id"), F.col("_body").alias("body"), F.col(text_col).alias("text"))
    gone = repeated_lines(source.where("text is not null"), min_chars)
    gone = gone.groupBy("id", "body").agg(F.array_sort(F.collect_list("line")).alias("gone"))
    before = F.concat(F.array(F.lit(-1)), F.slice("gone", 1, F.size("gone") - 1))
    gaps = F.arrays_zip(before.alias("before"), F.col("gone").alias("after"))
    keep = F.flatten(
        F.transform(gaps, lambda g: F.concat(F.array_repeat(F.lit(True), g["after"] - g["before"] - 1), F.array(F.lit(False))))
    )
    gone = gone.select(F.col("id").alias("_of"), F.col("body").alias("_hash"), F.size("gone").alias("_removed"), keep.alias("_keep"))
    joined = docs.join(gone, F.col("_id").eqNullSafe(F.col("_of")) & (F.col("_body") == F.col("_hash")), "left")
    lines = F.split(text_col, "\n")
    left = F.array_join(F.filter(lines, lambda _, i: F.coalesce(F.get("_keep", i), F.lit(True))), "\n")
    counts = {
        "_lines": F.when(F.col(text_col).isNull(), 0).otherwise(F.size(lines)),
        "_removed": F.coalesce("_removed", F.lit(0)),
    }
    joined = joined.withColumns(counts).withColumn(text_col, F.when(F.col("_removed") > 0, left).otherwise(F.col(text_col)))
    return put_back(joined.select(*docs.columns[:-2], "_lines", "_removed"), columns, "_lines", "_removed")


def line_report(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, the ``text`` that is left, ``n_lines`` and ``n_removed``."""
    found = without_repeated_runs(docs.select("doc_id", "text"))
    return found.select("doc_id", "text", F.col("_lines").alias("n_lines"), F.col("_removed").alias("n_removed"))
