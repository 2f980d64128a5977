"""Where jobs write their tables: a run folder under the session's checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names a shared file system that every
executor can reach.  Each run writes into a new folder of its own, so a rerun
never appends to or deletes an earlier run's output.  A job records each run
that it has completed; the newest of these is the current version of its table,
so readers never see a run that failed half-way.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

COMPLETE_RUNS = "finished long, folder string"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint directory; an error if none is configured."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``: ``<shared>/tillsight/<job>/run-<time>-<id>``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_folder(spark)}/tillsight/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def record_complete(spark: SparkSession, job: str, folder: str) -> None:
    """Make ``folder`` the current version of ``job``'s table; called once everything in it is written."""
    done = spark.createDataFrame([(time.time_ns(), folder)], COMPLETE_RUNS)
    done.coalesce(1).write.mode("append").json(f"{shared_folder(spark)}/tillsight/{job}/complete")


def current_run(spark: SparkSession, job: str) -> str:
    """The folder of the newest complete run of ``job``; an error from Spark if none has completed."""
    runs = spark.read.schema(COMPLETE_RUNS).json(f"{shared_folder(spark)}/tillsight/{job}/complete")
    return runs.agg(F.max_by("folder", "finished")).first()[0]
