"""Structured Streaming jobs over additive entry updates.

The source is a folder of Parquet files with the ``entry_updates`` columns.
Copies of an update share its ``update_id``; ``dropDuplicates`` on the stream
keeps the ids seen so far in Spark's checkpointed state store, so a copy is
dropped however late it comes and across restarts (no watermark is assumed,
since nothing bounds how late a copy may come).  Each micro-batch is merged into
stored tables as the version with its batch id, so a replayed batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.functions.parsing import positive_zero
from matweave.operators.entries import non_finite
from matweave.operators.products import join_pairs
from matweave.streaming.store import VersionedTable, list_names

UPDATES_SCHEMA = (
    "update_id long, matrix string, i long, j long, delta double, event_time timestamp, arrival_time timestamp"
)
ENTRY_SCHEMA = "matrix string, i long, j long, v double, updates long"
HOUR_MICROS = 3_600_000_000


def _add(o, n):
    return o + n


def distinct_update_stream(spark: SparkSession, source: str, files_per_batch: int) -> DataFrame:
    """The update stream with copies removed (exactly, with checkpointed state)."""
    stream = (
        spark.readStream.schema(UPDATES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    return stream.dropDuplicates(["update_id"])


def entry_changes(batch: DataFrame) -> DataFrame:
    """Per (matrix, i, j) of one batch: the sum of non-null deltas and their number."""
    counted = batch.where(F.col("delta").isNotNull())
    return counted.groupBy("matrix", "i", "j").agg(F.sum("delta").alias("v"), F.count(F.lit(1)).alias("updates"))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_entry_snapshot_stream(spark: SparkSession, source: str, root: str, files_per_batch: int = 4) -> DataFrame:
    """Maintain the current entry values from the update stream; returns the snapshot."""
    snap = VersionedTable(spark, f"{root}/snapshot", ["matrix", "i", "j"], ENTRY_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        snap.upsert(batch_id, entry_changes(batch), _add)

    _run(distinct_update_stream(spark, source, files_per_batch), merge, f"{root}/_checkpoint")
    return snap.snapshot()


def product_at(cells: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """The cells ``i, j`` of ``A . B`` that ``cells`` lists, each from its own row and column."""
    left = cells.join(a.select("i", F.col("j").alias("k"), F.col("v").alias("lv")), "i")
    pairs = left.join(b.select(F.col("i").alias("k"), "j", F.col("v").alias("rv")), ["k", "j"])
    return pairs.groupBy("i", "j").agg(F.sum(F.col("lv") * F.col("rv")).alias("v"))


def run_incremental_product_stream(
    spark: SparkSession, source: str, root: str, left: str = "M", right: str = "N", files_per_batch: int = 4
) -> DataFrame:
    """Keep ``left . right`` of the accumulated entries current; returns the product.

    A batch changes entries by ``dM`` and ``dN``; the product changes by
    ``dM . N_new + M_old . dN``, formed only from pairs that touch a changed
    entry.  Changed cells that are not finite are computed from the new entries instead.
    Entries and product are versioned by batch id; the product of batch ``b`` reads the
    entries committed before ``b``.
    """
    entries = VersionedTable(spark, f"{root}/entries", ["matrix", "i", "j"], ENTRY_SCHEMA)
    product = VersionedTable(spark, f"{root}/product", ["i", "j"], "i long, j long, v double")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id in product.committed():
            return
        earlier = [v for v in entries.committed() if v < batch_id]
        old = entries.snapshot(earlier[-1]) if earlier else entries.snapshot(None).limit(0)
        changes = entry_changes(batch.where(F.col("matrix").isin(left, right))).persist()
        entries.upsert(batch_id, changes, _add)
        new = entries.snapshot(batch_id)

        def side(df, m):
            return df.where(F.col("matrix") == m).select("i", "j", "v")

        terms = join_pairs(side(changes, left), side(new, right)).select("i", "j", "term").unionByName(
            join_pairs(side(old, left), side(changes, right)).select("i", "j", "term")
        )
        kept = product.snapshot().select("i", "j", "v", F.lit(False).alias("changed"))
        moved = terms.select("i", "j", F.col("term").alias("v"), F.lit(True).alias("changed"))
        cells = kept.unionByName(moved).groupBy("i", "j").agg(F.sum("v").alias("v"), F.bool_or("changed").alias("changed"))
        cells = cells.persist()
        # Nothing can be taken back from NaN or infinity by adding, so such cells are summed anew.
        spoiled = cells.where(F.col("changed") & non_finite(F.col("v"))).select("i", "j")
        exact = product_at(spoiled, side(new, left), side(new, right)).withColumnRenamed("v", "exact")
        value = F.coalesce("exact", "v").alias("v")
        product.replace(batch_id, cells.join(exact, ["i", "j"], "left").select("i", "j", value))
        cells.unpersist()
        changes.unpersist()

    _run(distinct_update_stream(spark, source, files_per_batch), merge, f"{root}/_checkpoint")
    return product.snapshot().select("i", "j", positive_zero(F.col("v")).alias("v"))


WINDOW_SCHEMA = "matrix string, window_start timestamp, updates long, delta_sum double, late_dropped long"


def window_partials(batch: DataFrame, lateness_hours: int = 1) -> DataFrame:
    """Per (matrix, hour window of event time) of one batch: counted updates, their
    delta sum and late updates.  An update is late when it arrived more than
    ``lateness_hours`` after its window closed; this is decided per row."""
    start_us = F.floor(F.unix_micros("event_time") / HOUR_MICROS) * HOUR_MICROS
    close_us = start_us + HOUR_MICROS * (1 + lateness_hours)
    on_time = F.unix_micros("arrival_time") <= close_us
    rows = batch.select("matrix", start_us.alias("_s"), on_time.alias("_ok"), "delta")
    return rows.groupBy("matrix", F.timestamp_micros("_s").alias("window_start")).agg(
        F.count(F.when(F.col("_ok"), 1)).alias("updates"),
        F.sum(F.when(F.col("_ok"), F.col("delta"))).alias("delta_sum"),
        F.count(F.when(~F.col("_ok"), 1)).alias("late_dropped"),
    )


def run_windowed_counts_stream(
    spark: SparkSession, source: str, root: str, lateness_hours: int = 1, files_per_batch: int = 4
) -> DataFrame:
    """Hourly update counts per matrix; finished windows are appended to a table.

    Open windows are the only state: a window is finished, appended to
    ``root/finished`` and dropped from the state once the latest arrival time
    seen passes its close (end plus the lateness).  Updates that come after
    their window was finished are appended to ``root/after`` (they are counted
    as late unless they arrived in time).  Returns all windows, combined.
    """
    pending = VersionedTable(spark, f"{root}/pending", ["matrix", "window_start"], WINDOW_SCHEMA)
    progress = VersionedTable(spark, f"{root}/progress", ["k"], "k int, seen timestamp")
    close_after = HOUR_MICROS * (1 + lateness_hours)

    def closes_by(seen) -> F.Column:
        return (F.unix_micros("window_start") + close_after) <= F.unix_micros(F.lit(seen))

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id in pending.committed():
            return
        seen_row = progress.snapshot().select("seen").first()
        seen = seen_row[0] if seen_row else None
        partial = window_partials(batch, lateness_hours).persist()
        if seen is not None:
            partial.where(closes_by(seen)).write.mode("overwrite").parquet(f"{root}/after/batch={batch_id}")
            partial = partial.where(~closes_by(seen))
        batch_seen = batch.agg(F.max("arrival_time")).first()[0]
        now = max(x for x in (seen, batch_seen) if x is not None) if (seen or batch_seen) else None
        merged = pending.snapshot().unionByName(partial).groupBy("matrix", "window_start").agg(
            F.sum("updates").alias("updates"),
            F.sum("delta_sum").alias("delta_sum"),
            F.sum("late_dropped").alias("late_dropped"),
        )
        merged = merged.persist()
        if now is not None:
            merged.where(closes_by(now)).write.mode("overwrite").parquet(f"{root}/finished/batch={batch_id}")
            still_open = merged.where(~closes_by(now))
        else:
            still_open = merged
        progress.replace(batch_id, spark.createDataFrame([(0, now)], "k int, seen timestamp"))
        pending.replace(batch_id, still_open)
        merged.unpersist()
        partial.unpersist()

    _run(distinct_update_stream(spark, source, files_per_batch), merge, f"{root}/_checkpoint")
    parts = [pending.snapshot()]
    for folder in ("finished", "after"):
        if list_names(spark, f"{root}/{folder}"):
            parts.append(spark.read.schema(WINDOW_SCHEMA).parquet(f"{root}/{folder}/*"))
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    return combined.groupBy("matrix", "window_start").agg(
        F.sum("updates").alias("updates"),
        F.sum("delta_sum").alias("delta_sum"),
        F.sum("late_dropped").alias("late_dropped"),
    )
