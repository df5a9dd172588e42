"""Shared working folders for checkpoints, stream sinks and staged tables.

Everything a job writes for itself goes below the session's
``spark.checkpoint.dir``, which on a cluster names a folder every executor can
reach.  Only when that setting is missing (a local session) is a temporary
folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, set locally if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="tally-")
        log.warning("spark.checkpoint.dir is unset; using %s, which only this machine can see", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder path below the scratch root."""
    return f"{scratch_root(spark)}/tally/{label}-{uuid.uuid4().hex[:12]}"
