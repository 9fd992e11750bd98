"""Where jobs write: a folder under the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every executor must be able to read what a job writes, so outputs, stream
    checkpoints and lineage cuts all live there. The setting is read from the
    session (``SparkContext.setCheckpointDir`` counts too). Only a local-mode
    session without the setting gets a fresh scratch folder of its own; on a
    cluster a missing setting is an error rather than a silent fallback to a
    machine-local folder.
    """
    sc = spark.sparkContext
    value = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not value:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        value = sc.getCheckpointDir()
    return value.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared directory, e.g. ``work_dir(spark, "outputs", name)``."""
    return "/".join([shared_dir(spark), "labortide", *parts])


def _file_system(spark: SparkSession, path: str):
    """A path and the file system it names, which need not be the local one."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    found, files = _file_system(spark, path)
    return bool(files.exists(found))


def listed(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it isn't there."""
    found, files = _file_system(spark, path)
    return [x.getPath().getName() for x in files.listStatus(found)] if files.exists(found) else []


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    found, files = _file_system(spark, path)
    files.delete(found, True)
