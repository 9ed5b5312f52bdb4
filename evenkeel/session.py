"""Where jobs keep what they write.

Jobs that persist tables, checkpoints or stream state write below the folder the
cluster names in ``spark.checkpoint.dir``: a folder every executor can reach. Each
run takes a fresh, uniquely named sub-folder, so a job never overwrites a path that
another run is reading.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    On a cluster the setting is required. In local mode every executor runs on this
    machine, so when nothing is set a fresh temporary folder is used and registered
    as the checkpoint folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        found = tempfile.mkdtemp(prefix="run-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path for one run of a job; nothing exists there yet."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_table_name(label: str) -> str:
    """A catalog table name that no other run uses."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
