"""Spark session and shared-folder helpers.

Jobs that write (lake zones, warehouse tables, streaming checkpoints) place
their files under the shared folder the cluster names in
``spark.checkpoint.dir``, never on a machine-local temporary path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (all distinct post keys, all author ids) outgrows memory at scale.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "postpulse",
                  conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect (UTC, AQE, dynamic partition overwrite)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the folder set with ``SparkContext.setCheckpointDir``.  A
    local-mode session with neither gets a scratch folder of its own (all its
    tasks share one machine); on a cluster an unset folder is an error, since
    writing jobs need a folder every executor can reach.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = sc.getCheckpointDir()
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="postpulse-shared-"))
        value = sc.getCheckpointDir()
    return value.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/postpulse/{job}/{uuid.uuid4().hex}"


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def list_folder_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the sub-folders of ``path`` (one listing call), empty when ``path`` is missing."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return set()
    return {st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()}
