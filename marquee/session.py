"""Session helpers: where shared outputs and checkpoints live.

Jobs never pick a machine-local folder.  Stored tables go under the session's
warehouse directory (``spark.sql.warehouse.dir``) unless ``marquee.store.dir``
names another shared folder; lineage is cut with ``DataFrame.checkpoint`` in
the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import gc
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "marquee.store.dir"


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def store_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared store root for stored tables and exports."""
    base = spark.conf.get(STORE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return _join(base, "marquee", *parts)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    When the session names none, the shared store root is used, so checkpoints
    still land on shared storage rather than a local disk.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf
    return store_dir(spark, "_checkpoints")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir()


def new_run_id() -> str:
    """A sortable, unique id for one run of a job."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Scratch:
    """Intermediate tables of one job, in a new folder under the shared checkpoint folder.

    A stored table cuts the lineage as ``DataFrame.checkpoint`` does, but its
    rows are computed once instead of twice, and it tells later plans its true
    size.  ``remove`` deletes the folder, which this object made itself, once
    no later step reads from it; what is left goes when the session ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = _join(checkpoint_root(spark), f"scratch-{new_run_id()}")
        self._folder = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        self._files.mkdirs(self._folder)
        self._files.deleteOnExit(self._folder)
        self._count = 0

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and continue from the written copy."""
        self._count += 1
        path = _join(self.path, f"t{self._count:04d}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Free the disk that finished steps' shuffles hold; Spark deletes them once their plans are garbage."""
        gc.collect()
        self.spark._jvm.System.gc()

    def remove(self) -> None:
        self._files.delete(self._folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where several consumers share one expensive result: the result is
    computed once, later plans start from files, and a lost executor
    recomputes nothing before this point.
    """
    return Scratch(df.sparkSession).table(df)


def pinned(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder with its partitions and the order in them, and continue from there.

    For models that draw rows by a seed, as their draws depend on where rows lie.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
