"""Where jobs put the tables they write between steps.

Intermediate and result tables go under the shared folder the cluster
names in `spark.checkpoint.dir`, so every executor can read them and a
lost executor never takes a job's only copy with it.  A machine-local
temporary folder is used only when the session runs in local mode and
names no checkpoint folder (tests, notebooks).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, setting a local one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="boletim-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of one job under the shared root."""
    root = shared_root(spark)
    path = f"{root}/boletim/{name}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new text file on the file system of the session; an existing one is an error."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on the file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
