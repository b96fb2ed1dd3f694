"""Session-level helpers: the shared work folder and tables stored in it."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that store tables, models or streaming progress write below this
    folder, which every executor can reach. Only a local session that has
    none gets a temporary folder; on a cluster the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        base = tempfile.mkdtemp(prefix="emberlens-")
        spark.conf.set("spark.checkpoint.dir", base)
    return base.rstrip("/")


def new_work_path(spark: SparkSession, kind: str) -> str:
    """A fresh, unique path under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/emberlens/{kind}/{uuid.uuid4().hex}"


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write a job's result to a fresh path under the shared folder and return the stored table."""
    path = new_work_path(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
