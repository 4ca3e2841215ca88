"""Shared working storage for jobs that write intermediate tables.

Jobs that need to write (landed raw files, curated partitions, state tables)
and are not given an explicit location use a fresh folder under the shared
checkpoint directory the cluster names in ``spark.checkpoint.dir``. On a
local master with no checkpoint directory set, a private temporary folder
is created and registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set up for local runs if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="cardledger-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint directory."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/cardledger/{label}-{uuid.uuid4().hex[:12]}"


def list_subdirectories(spark: SparkSession, path: str) -> list[str]:
    """Names of the directories directly under ``path`` (none if it is absent)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def glob_directories(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the directories matching a glob pattern, in one listing call."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hadoop_path)
    if found is None:
        return []
    return sorted(s.getPath().toString() for s in found if s.isDirectory())


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files and folders that match a glob pattern."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.globStatus(hadoop_path) or [])


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, and the folders above it; an existing one stays."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hadoop_path, True).close()


def remove_created(spark: SparkSession, path: str) -> None:
    """Remove a file or folder with all it holds. For paths that the caller itself created in this run, and no others."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
