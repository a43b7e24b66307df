"""Session settings and the shared work folder.

Jobs that cut lineage or write results use the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without one gets a fresh
folder of its own, so that tests and laptop runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.regsync.outputDir"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "regsync", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    context). A local-mode session without one gets a fresh folder; a cluster
    session without one is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="regsync-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``spark.regsync.outputDir`` or the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/regsync-output"


def new_run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder that no earlier run used, for one job's outputs."""
    rid = run_id or uuid.uuid4().hex[:12]
    return f"{output_root(spark)}/{job}/run={rid}"


def state_root(spark: SparkSession) -> str:
    """Root folder of state that later runs build on.

    The checkpoint folder gets a new name in every session, so a cluster must name
    ``spark.regsync.outputDir``; only a local-mode session does without.
    """
    if not _is_local(spark) and not spark.conf.get(OUTPUT_DIR_CONF, None):
        raise RuntimeError(f"{OUTPUT_DIR_CONF} must name a shared folder for jobs that keep state")
    return output_root(spark)


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as its own type."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whichever store Spark reads it from."""
    fs, found = file_system(spark, path)
    return fs.exists(found)
