"""Where jobs put the datasets they write when the caller names no location.

The root is the session's checkpoint folder (``spark.checkpoint.dir``), which a
cluster points at shared storage every executor can reach. Only a local-mode
session without that setting gets a fresh folder of its own, registered as its
checkpoint folder so later calls agree.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidyframe-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_location(spark: SparkSession, job: str) -> str:
    """A location no earlier call returned, for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/tidyframe/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    Cuts the lineage: what follows reads the files, also after an executor is lost. Spark
    knows how large a stored table is, so it sends a small one to the large one it is joined with.
    """
    path = new_location(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
