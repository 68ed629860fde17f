"""Batch jobs over the stream of additive entry updates.

Rows with the same ``update_id`` are copies of one update.  Filters that only
look at a row's own columns are applied before de-duplication, where they reach
the Parquet scan; de-duplication is a partial aggregate, so copies collapse
per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.operators.history import product_history
from matweave.session import fresh_dir
from matweave.sources.tables import read_table

#: Cut-off of the as-of snapshot.
SNAPSHOT_AT = dt.datetime(2026, 2, 20, tzinfo=dt.timezone.utc)
#: Lag beyond which an update is reported as late.
LATE_AFTER = dt.timedelta(hours=1)


def updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "entry_updates")


def distinct_updates(df: DataFrame) -> DataFrame:
    """One row per ``update_id``."""
    return df.dropDuplicates(["update_id"])


def snapshot(updates_df: DataFrame) -> DataFrame:
    """Per (matrix, i, j): the sum of the deltas of distinct non-null updates and their number."""
    counted = distinct_updates(updates_df.where(F.col("delta").isNotNull()))
    return counted.groupBy("matrix", "i", "j").agg(
        F.sum("delta").alias("v"), F.count(F.lit(1)).alias("updates")
    )


def entry_snapshot_as_of(spark: SparkSession, base_dir: str, at: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """Entry values of M and N as known at ``at`` (happened and arrived before it)."""
    cut = F.lit(at).cast("timestamp")
    known = updates(spark, base_dir).where((F.col("event_time") < cut) & (F.col("arrival_time") < cut))
    return snapshot(known)


def late_updates_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Updates that arrived more than an hour after they happened."""
    u = updates(spark, base_dir)
    lag_us = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    late = distinct_updates(u.where(lag_us > int(LATE_AFTER.total_seconds() * 1_000_000)))
    return late.select(
        "update_id",
        "matrix",
        "i",
        "j",
        "delta",
        "event_time",
        "arrival_time",
        F.floor(lag_us / 1_000_000).cast("bigint").alias("lag_seconds"),
    )


def product_value_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value that the cells of ``M . N`` have had, with the time it held, written as a table."""
    changes = distinct_updates(updates(spark, base_dir).where(F.col("delta").isNotNull()))
    m, n = (changes.where(F.col("matrix") == name).select("i", "j", F.col("event_time").alias("at"), "delta") for name in "MN")
    path = f"{fresh_dir(spark, 'product_value_history')}/history"
    product_history(m, n).write.parquet(path)
    return spark.read.schema("i long, j long, valid_from timestamp, valid_to timestamp, v double").parquet(path)


PRODUCT_VALUE_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM entry_updates),
changes AS (SELECT matrix, i, j, event_time AS since, sum(delta) AS delta FROM u WHERE delta IS NOT NULL GROUP BY ALL),
versions AS (
  SELECT matrix, i, j, since, sum(delta) OVER w AS v, coalesce(lead(since) OVER w, TIMESTAMPTZ 'infinity') AS until
  FROM changes WINDOW w AS (PARTITION BY matrix, i, j ORDER BY since)),
terms AS (
  SELECT m.i, n.j, greatest(m.since, n.since) AS since, least(m.until, n.until) AS until, m.v * n.v AS term
  FROM versions m JOIN versions n ON m.j = n.i AND m.since < n.until AND n.since < m.until
  WHERE m.matrix = 'M' AND n.matrix = 'N'),
cells AS (
  SELECT c.i, c.j, c.since, sum(term) AS v FROM (SELECT DISTINCT i, j, since FROM terms) c
  JOIN terms t ON t.i = c.i AND t.j = c.j AND t.since <= c.since AND c.since < t.until GROUP BY ALL)
SELECT i, j, since AS valid_from, lead(since) OVER (PARTITION BY i, j ORDER BY since) AS valid_to,
  CASE WHEN v = 0 THEN 0.0 ELSE v END AS v
FROM cells"""

ENTRY_SNAPSHOT_AS_OF_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM entry_updates)
SELECT matrix, i, j, sum(delta) AS v, count(*) AS updates FROM u
WHERE delta IS NOT NULL AND event_time < TIMESTAMPTZ '2026-02-20 00:00:00+00'
  AND arrival_time < TIMESTAMPTZ '2026-02-20 00:00:00+00'
GROUP BY matrix, i, j"""

LATE_UPDATES_REPORT_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM entry_updates)
SELECT update_id, matrix, i, j, delta, event_time, arrival_time,
  CAST(floor((epoch_us(arrival_time) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM u WHERE epoch_us(arrival_time) - epoch_us(event_time) > 3600000000"""
