"""Session defaults and the shared work folder.

Jobs that write tables, checkpoints or streaming progress put them under the
folder the cluster names in ``spark.checkpoint.dir``.  That folder must be on
shared storage so that a lost executor or a restarted driver still finds it.
Only a local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are written for: adaptive execution (partition
# coalescing and skew-join splitting at run time), UTC for load timestamps and
# no web UI for batch runs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "starledger", conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a new private folder is made and registered as
    the checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="starledger-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared work folder for one run of ``name``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Is there a file or folder at ``path``, on whatever file system it names?"""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)
