"""Where jobs keep their intermediate tables, checkpoints and fitted models.

A cluster names a shared folder in ``spark.checkpoint.dir``; every job writes its
working state below it, never to a machine-local temporary folder. Each run gets
its own fresh sub-folder, so nothing is cleared or overwritten by a later run.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session.

    A local session without one, as in a trial or a test, gets a new temporary
    folder; a cluster must name its own.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("No shared folder for intermediate data: set spark.checkpoint.dir")
        root = tempfile.mkdtemp(prefix="cinelytics-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/cinelytics/{purpose}/{uuid.uuid4().hex}"


def table(base: str, name: str) -> str:
    """Path of a stored raw table ``name`` below folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"
