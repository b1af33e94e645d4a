"""Session helpers: where durable intermediate data goes, and lineage cutting for loops.

Iterative jobs and write jobs need a folder every executor can reach. That is
the cluster's ``spark.checkpoint.dir``. Only a local-mode session without that
setting gets a private temporary folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative and write jobs need a folder "
            "that all executors share (for example an object-store or HDFS path)"
        )
    local = tempfile.mkdtemp(prefix="velograph-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for tables a job writes; it goes when the application ends."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/velograph-{uuid.uuid4().hex[:12]}"
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(path)
    file_system = folder.getFileSystem(conf)
    file_system.mkdirs(folder)
    file_system.deleteOnExit(folder)
    return f"{path}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(conf).exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(conf)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


class LoopFrames:
    """Keeps the DataFrames of an iterative job materialised and its lineage short.

    Every round's result is persisted (memory, spilling to disk) so the next
    round and the convergence test read it once. Every ``every`` rounds the
    frame is written as a reliable checkpoint instead, which cuts the plan and
    lets a lost executor's blocks be re-read rather than recomputed from the
    first round. Frames from earlier rounds are released as soon as the new
    one is materialised.
    """

    def __init__(self, spark: SparkSession, every: int = 5):
        checkpoint_root(spark)
        self.every = max(1, every)
        self._held: dict[str, DataFrame] = {}
        self._rounds: dict[str, int] = {}
        self.last_count = 0
        self.last_metric = None

    def keep(
        self,
        name: str,
        df: DataFrame,
        force_checkpoint: bool = False,
        count: bool = True,
        metric: Column | None = None,
    ) -> DataFrame:
        """Materialise ``df`` and release the previous frame of the same name.

        The frame is persisted and aggregated once over all its partitions,
        which fills the cache: ``last_count`` holds its row count and
        ``last_metric`` the value of the optional aggregate ``metric`` (such as
        the number of entries improved in a round), so a loop learns whether
        to go on from the same job. Every ``every`` calls, or when forced, the
        frame is also written as a reliable checkpoint, which reads the cached
        blocks and cuts the plan.
        """
        n = self._rounds.get(name, 0) + 1
        self._rounds[name] = n
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        aggs = [F.count(F.lit(1)).alias("n")] + ([metric.alias("m")] if metric is not None else [])
        row = cached.agg(*aggs).first()
        self.last_count = row["n"]
        self.last_metric = row["m"] if metric is not None else None
        if force_checkpoint or n % self.every == 0:
            kept = cached.checkpoint(eager=True)
            cached.unpersist()
        else:
            kept = cached
        old = self._held.get(name)
        self._held[name] = kept
        if old is not None:
            old.unpersist()
        return kept

    def drop(self, name: str) -> None:
        held = self._held.pop(name, None)
        if held is not None:
            held.unpersist()

    def release(self) -> None:
        for df in self._held.values():
            df.unpersist()
        self._held.clear()


def broadcast_row_limit(spark: SparkSession, row_bytes: int = 64) -> int:
    """How many rows of about ``row_bytes`` fit under the session's broadcast threshold."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760") or "10485760"
    try:
        limit = int(raw)
    except ValueError:
        limit = _parse_bytes(raw)
    return max(0, limit // max(1, row_bytes))


def _parse_bytes(text: str) -> int:
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    t = text.strip().lower()
    for u in sorted(units, key=len, reverse=True):
        if t.endswith(u):
            return int(float(t[: -len(u)]) * units[u])
    return int(float(t))
