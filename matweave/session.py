"""Session helpers: a local session for development and the shared work folder.

Jobs that write files (stages, exports, product tables, streaming checkpoints)
put them under the work root.  On a cluster that is the shared folder named by
``spark.checkpoint.dir``; the same folder also receives ``DataFrame.checkpoint``
data, which is how long iterative jobs cut their lineage.
"""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import SparkSession


def local_session(
    app: str = "matweave",
    cores: str = "*",
    shuffle_partitions: int = 8,
    driver_memory: str = "8g",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for files the jobs write.

    Taken from the context's checkpoint folder or ``spark.checkpoint.dir``.  When
    neither is set, a local session uses a folder inside the SQL warehouse and
    registers it as the checkpoint folder; on a cluster this is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            root = warehouse.rstrip("/") + "/matweave-work"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def release_unused(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of frames that are no longer referenced.

    Spark does so when the driver's JVM collects garbage.  A long loop leaves so little
    there that this may not happen for half an hour, while each round adds its files.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to flag a completed stage)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(conf).create(hpath, False).close()
