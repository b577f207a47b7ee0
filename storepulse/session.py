"""Spark session defaults and shared-storage helpers."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps (export times are UTC with
# milliseconds), adaptive execution for skewed keys, Arrow for the HTML pass.
# Python call-site capture is off: the rules build large expression trees and
# recording a stack trace per column operation multiplies planning time. It is
# a static setting, so a cluster sets it in its session configuration.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.legacy.javaCharsets": "true",
}


def build_session(master: str = "local[*]", app_name: str = "storepulse",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above.

    On a cluster the master, shuffle partitions and checkpoint directory come
    from the deployment; this helper is for local runs and tests.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_defaults(spark)
    return spark


def apply_session_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the operators depend on."""
    for key in ("spark.sql.session.timeZone", "spark.sql.legacy.javaCharsets"):
        try:
            spark.conf.set(key, SESSION_DEFAULTS[key])
        except Exception:
            pass


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for stored tables and streaming checkpoints.

    A cluster names it in ``spark.checkpoint.dir``, since only its operator knows a
    place that every executor reaches. A session in one local process gets a new
    folder of its own where none is set.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="storepulse-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below ``checkpoint_base``."""
    return f"{checkpoint_base(spark)}/{purpose}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def materialize(df, purpose: str = "stage"):
    """Cut lineage by writing ``df`` as Parquet under the shared checkpoint folder and reading it back.

    Used between the stages of a run (listings, outcomes): later stages plan
    against a stored table, the data is computed once, and a lost executor
    never re-runs the HTML pass. Each call writes a fresh folder.
    """
    spark = df.sparkSession
    path = shared_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings every storepulse job relies on.

    Sets the session time zone to UTC (published times are UTC), allows the
    Shift-JIS charset for roster files, and makes sure that a shared folder for
    stored tables is known.
    """
    apply_session_defaults(spark)
    checkpoint_base(spark)
    return spark
