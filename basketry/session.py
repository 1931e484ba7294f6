"""Session helpers: where durable intermediate data goes.

Jobs cut long lineages and publish results by writing to a shared folder, never
to a machine-local temporary directory. That folder is the one the cluster names
in ``spark.checkpoint.dir``. Only a local session (tests, a laptop) without that
setting gets a fresh private folder created for it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one up for local sessions only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="basketry-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/basketry/{name}-{uuid.uuid4().hex}"


def output_root(spark: SparkSession, name: str) -> str:
    """Default location for a job's written tables when the caller gives none."""
    return scratch_path(spark, name)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used before a result is read several times (for example three rankings over
    the same customer table), so that a lost executor re-reads the checkpoint
    instead of recomputing the whole upstream plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Unlike a checkpoint, the result has the size of its files rather than one estimated
    from the joins before it, so a later join broadcasts it only if it really is small.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TemporaryTables:
    """Tables of one computation in the shared checkpoint folder, deleted together once nothing reads them."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = scratch_path(spark, "temporary")

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written under a ``name`` of its own and read back; see ``stored``."""
        path = f"{self.folder}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def delete(self) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
