"""Where jobs keep checkpoints and intermediate tables.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()`` and
streaming jobs keep their progress under a shared folder. On a cluster that
folder must be one every executor can reach, named by the session's
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises on a cluster session where it is not configured; a local session
    without one is given a new temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="capledger-checkpoints-")
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, computed now and kept under the checkpoint folder, for plans that read them several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def work_folder(spark: SparkSession, name: str) -> str:
    """A named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}"
