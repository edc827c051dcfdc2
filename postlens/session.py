"""Session helpers: the shared working folder and job output folders.

Jobs that write (models, sinks, checkpoints) place their files under the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that folder must be shared
storage that every executor sees; a machine-local temporary folder is only taken
when the session runs in local mode and no folder is configured.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_WORK: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Return the shared working folder of this session.

    Reads ``spark.checkpoint.dir``, then the context's checkpoint folder.  When neither
    is set and the session runs in local mode, a fresh folder is made and becomes the
    context's checkpoint folder.  On a cluster an unset folder is an error: executors
    would not share a machine-local one.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if sc.applicationId in _LOCAL_WORK:
        return _LOCAL_WORK[sc.applicationId]
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder on shared storage before running postlens jobs"
        )
    folder = tempfile.mkdtemp(prefix="postlens-")
    sc.setCheckpointDir(folder)
    _LOCAL_WORK[sc.applicationId] = folder
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a folder; return the working folder."""
    folder = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the working folder for one run of a job."""
    base = work_dir(spark)
    return "/".join([base, "postlens", *parts, uuid.uuid4().hex])


def stable_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the working folder whose name is fixed by ``parts``."""
    return "/".join([work_dir(spark), "postlens", *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def tables_fingerprint(spark: SparkSession, folder: str, tables: tuple[str, ...]) -> str:
    """A short key that changes when any of the named tables of ``folder`` changes."""
    parts = [folder]
    for t in tables:
        fs, path = _fs(spark, f"{folder.rstrip('/')}/{t}.parquet")
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        parts.append(f"{t}:{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def publish(spark: SparkSession, staged: str, final: str) -> bool:
    """Move a folder this run wrote (``staged``) to ``final`` unless ``final`` exists.

    Returns True when this run's folder became ``final``.  A folder that lost the
    race is removed: it was made by this run.
    """
    fs, src = _fs(spark, staged)
    _, dst = _fs(spark, final)
    if not fs.exists(dst):
        fs.mkdirs(dst.getParent())
        if fs.rename(src, dst):
            return True
    fs.delete(src, True)
    return False
