"""Where jobs write what they hand to later stages: exports, models, tables.

Output goes under the shared folder named by the session's
``spark.checkpoint.dir`` so every executor and the Spark driver see it.  A
cluster session without that setting is refused; a local-mode session
without it gets a fresh folder of its own, which is then registered as the
checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if local and unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_KEY} to a folder shared by all executors before running this job"
        )
    root = tempfile.mkdtemp(prefix="aeromaint-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared root, unique to this call."""
    return f"{checkpoint_root(spark)}/aeromaint/{purpose}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name under the shared root that is stable within this application."""
    return f"{checkpoint_root(spark)}/aeromaint/{purpose}/{spark.sparkContext.applicationId}"


def folder_exists(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder`` and its path there, for tasks that open single files."""
    local = folder.startswith("file:/") and not folder.startswith("file://")  # as Hadoop writes it
    return fs.FileSystem.from_uri(folder.replace("file:", "file://", 1) if local else folder)
