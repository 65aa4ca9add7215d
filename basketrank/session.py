"""Spark session settings and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; only a local session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app: str = "basketrank", extra: dict | None = None) -> SparkSession:
    """Return a session with the settings every job here assumes."""
    b = SparkSession.builder.master(master).appName(app)
    conf = dict(SESSION_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, so that Python functions run there from any folder."""
    package = Path(__file__).resolve().parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='basketrank-code-')}/{package.name}", "zip",
                                  package.parent, package.name)
    spark.sparkContext.addPyFile(archive)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, else the
    context's checkpoint folder.

    Only a local session with neither gets a new folder of its own (set on the
    context, as the setting itself cannot change once the session runs); any
    other session must be configured with ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="basketrank-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder under the checkpoint root for one job's tables.

    With ``fresh`` each call gets a new folder, so a job never reads what an
    earlier run left behind unless it asks for a fixed name.
    """
    base = checkpoint_root(spark) + "/basketrank/" + name
    return base + "/" + uuid.uuid4().hex if fresh else base


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and read from a new folder under the checkpoint root.

    For tables that several joins read: unlike a checkpoint they are compressed,
    and each reader loads only its own columns.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
