"""Jobs over staged runs: stored partial products and the run log.

A staged run writes one ``i,j<TAB>v`` line per partial product.  An attempt that
fails leaves a cut-off prefix; a later attempt rewrites every term.  The run log
``stage_runs`` has one row per attempt (rows may be exported twice).

The chosen attempt of a run is its highest attempt with status exactly
``SUCCEEDED``.  Only the chosen attempt's lines are ever summed.

Tables derived from the run log have one row per attempt; they are joined
normally and Spark's own size check decides whether to broadcast them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.plans.entry_sql import KEYED
from matweave.session import fresh_dir, path_exists
from matweave.sources.tables import keyed_entries, read_table, spread_scan, strict_rejects, with_keyed_parse

SUCCEEDED, FAILED, RUNNING = "SUCCEEDED", "FAILED", "RUNNING"


def run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The run log with exported copies removed."""
    return read_table(spark, base_dir, "stage_runs").distinct()


def chosen_attempts(runs: DataFrame) -> DataFrame:
    """``(run_id, chosen)``: the highest succeeded attempt of each finished run."""
    return (
        runs.where(F.col("status") == SUCCEEDED)
        .groupBy("run_id")
        .agg(F.max("attempt").alias("chosen"))
    )


def keyed_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """``keyed_lines`` with the keyed rule applied (``i``, ``j``, ``v``, ``valid``)."""
    return with_keyed_parse(read_table(spark, base_dir, "keyed_lines"))


def read_keyed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed terms of every valid stored line; invalid lines are quarantined."""
    out = fresh_dir(spark, "read_keyed_lines")
    lines = spread_scan(read_table(spark, base_dir, "keyed_lines"), "line_id")
    strict_rejects(lines, ("line_id", "path"), keyed=True).write.parquet(f"{out}/quarantine")
    return keyed_entries(lines, ("line_id", "run_id", "attempt"))


def stage_run_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: attempts, last attempt and its status, success, and stored lines of the chosen attempt."""
    runs = run_log(spark, base_dir)
    per_run = runs.groupBy("run_id").agg(
        F.count_distinct("attempt").alias("attempts"),
        F.max("attempt").alias("last_attempt"),
        F.max_by("status", "attempt").alias("last_status"),
        F.bool_or(F.col("status") == SUCCEEDED).alias("succeeded"),
        F.max(F.when(F.col("status") == SUCCEEDED, F.col("attempt"))).alias("chosen"),
    )
    lines = read_table(spark, base_dir, "keyed_lines").groupBy("run_id", "attempt").agg(
        F.count(F.lit(1)).alias("n")
    )
    joined = per_run.join(
        lines.withColumnRenamed("attempt", "chosen"), ["run_id", "chosen"], "left"
    )
    success_lines = F.when(F.col("chosen").isNotNull(), F.coalesce(F.col("n"), F.lit(0)))
    return joined.select(
        "run_id",
        "attempts",
        "last_attempt",
        "last_status",
        "succeeded",
        success_lines.cast("bigint").alias("success_lines"),
    )


def orphan_stage_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage files no restart will use: failed attempts, or attempts other than the chosen one."""
    runs = run_log(spark, base_dir)
    status = runs.select("run_id", "attempt", "status").distinct()
    chosen = chosen_attempts(runs)
    files = read_table(spark, base_dir, "keyed_lines").groupBy("path", "run_id", "attempt").agg(
        F.count(F.lit(1)).alias("lines")
    )
    tagged = files.join(status, ["run_id", "attempt"], "left").join(chosen, "run_id", "left")
    st = F.col("status")
    orphaned = (st == FAILED) | (
        F.col("chosen").isNotNull() & (F.col("attempt") != F.col("chosen")) & (st.isNull() | (st != RUNNING))
    )
    return tagged.where(F.coalesce(orphaned, F.lit(False))).select("path", "run_id", "attempt", "lines")


def _finished_writes(spark: SparkSession, path: str) -> list[str]:
    """Folders under ``path`` whose write was committed as a whole."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    folders = [st.getPath().toString() for st in root.getFileSystem(conf).listStatus(root) if st.isDirectory()]
    return sorted(f for f in folders if path_exists(spark, f"{f}/_SUCCESS"))


def resume_runs(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """Finish staged runs from their chosen attempt's stored terms.

    Each call writes the cell sums of the runs that no earlier call finished to a
    folder of its own under ``out/sums``, with a subfolder ``run_id=<run>`` for each
    run; folders left half-written by a crash don't count.  Runs without a successful attempt go to ``out/recompute``.  Returns all
    finished runs' sums.
    """
    kinds = "i long, j long, v double, run_id long"
    runs = run_log(spark, base_dir)
    chosen = chosen_attempts(runs)
    runs.select("run_id").distinct().join(chosen, "run_id", "left_anti").write.mode("overwrite").parquet(
        f"{out}/recompute"
    )
    sums = spark.createDataFrame([], kinds)
    for folder in _finished_writes(spark, f"{out}/sums"):
        sums = sums.unionByName(spark.read.schema(kinds).parquet(folder))
    todo = chosen.join(sums.select("run_id").distinct(), "run_id", "left_anti")
    # Lines of other attempts leave before any line is parsed.
    lines = spread_scan(read_table(spark, base_dir, "keyed_lines"), "line_id")
    lines = lines.join(todo.withColumnRenamed("chosen", "attempt"), ["run_id", "attempt"], "left_semi")
    used = keyed_entries(lines, ("run_id",))
    new = f"{out}/sums/{uuid.uuid4().hex}"
    used.groupBy("run_id", "i", "j").agg(F.sum("v").alias("v")).write.partitionBy("run_id").parquet(new)
    return sums.unionByName(spark.read.schema(kinds).parquet(new)).select("run_id", "i", "j", "v")


def resume_staged_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restart staged runs: per finished run and cell, the sum of the chosen attempt's terms."""
    return resume_runs(spark, base_dir, fresh_dir(spark, "resume_staged_product"))


READ_KEYED_LINES_SQL = (
    KEYED + "\nSELECT line_id, run_id, attempt, pi AS i, pj AS j, pv AS v FROM checked WHERE valid"
)

_RUNS = """
WITH runs AS (SELECT DISTINCT * FROM stage_runs),
chosen AS (SELECT run_id, max(attempt) AS chosen FROM runs WHERE status = 'SUCCEEDED' GROUP BY run_id)"""

STAGE_RUN_STATUS_SQL = (
    _RUNS
    + """,
per_run AS (
  SELECT run_id, count(DISTINCT attempt) AS attempts, max(attempt) AS last_attempt,
    arg_max(status, attempt) AS last_status, bool_or(status = 'SUCCEEDED') AS succeeded
  FROM runs GROUP BY run_id)
SELECT p.run_id, p.attempts, p.last_attempt, p.last_status, p.succeeded,
  CASE WHEN c.chosen IS NOT NULL THEN
    (SELECT count(*) FROM keyed_lines k WHERE k.run_id = c.run_id AND k.attempt = c.chosen) END AS success_lines
FROM per_run p LEFT JOIN chosen c USING (run_id)"""
)

ORPHAN_STAGE_FILES_SQL = (
    _RUNS
    + """,
status AS (SELECT DISTINCT run_id, attempt, status FROM runs),
files AS (SELECT path, run_id, attempt, count(*) AS lines FROM keyed_lines GROUP BY path, run_id, attempt)
SELECT f.path, f.run_id, f.attempt, f.lines
FROM files f LEFT JOIN status s USING (run_id, attempt) LEFT JOIN chosen c USING (run_id)
WHERE s.status = 'FAILED'
   OR (c.chosen IS NOT NULL AND f.attempt <> c.chosen AND (s.status IS NULL OR s.status <> 'RUNNING'))"""
)

RESUME_STAGED_PRODUCT_SQL = (
    KEYED.replace("WITH", _RUNS.strip() + ",", 1)
    + """
SELECT k.run_id, k.pi AS i, k.pj AS j, sum(k.pv) AS v
FROM checked k JOIN chosen c ON k.run_id = c.run_id AND k.attempt = c.chosen
WHERE k.valid
GROUP BY k.run_id, k.pi, k.pj"""
)
