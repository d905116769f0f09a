"""Where jobs keep the files they write: outputs, checkpoints and landed streams.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor sees the same files and a lost executor can be replaced.
Only a local-mode session without that setting gets a fresh scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job files, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new scratch folder, which is
    also registered as the checkpoint folder. Any other session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="tidegate-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    path = f"{work_root(spark)}/tidegate/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
