"""Shared storage for intermediate tables, checkpoints and reports.

Jobs that write intermediate results (stream checkpoints, split tables,
reports) put them under the folder the cluster names in
`spark.checkpoint.dir`, which every executor can reach. Only where Spark runs
in local mode, so that all tasks share one machine, may it be unset; a
temporary folder is taken then.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no shared checkpoint folder."""


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, from `spark.checkpoint.dir` or `setCheckpointDir`."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meterflow-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder that all executors can reach")
    return folder


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "meterflow", purpose, uuid.uuid4().hex)


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching a glob whose write finished, by the marker that Spark leaves last."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(pattern, "_SUCCESS"))
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker) or []
    return sorted(f.getPath().getParent().toString() for f in found)
