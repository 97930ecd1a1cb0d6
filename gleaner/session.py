"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  Arrow batches are bounded in bytes as
# well as rows, because a profile page can reach 50 KB and the parser holds
# one batch in memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Static size estimates of filtered or projected scans are unreliable, so
    # broadcasts are decided at run time from measured stage sizes.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(32 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "gleaner", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for staged tables and checkpoints.

    It is ``spark.checkpoint.dir`` when the cluster names one, else the
    SparkContext's checkpoint folder.  Only a local session without either
    gets a fresh private folder, so that tests and notebooks still run.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="gleaner-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root, one per call."""
    return f"{checkpoint_root(spark).rstrip('/')}/gleaner-{label}-{uuid.uuid4().hex}"


def materialize(df, label: str):
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Cuts the lineage like ``checkpoint()``, but computes the input once and
    stores it columnar; used where several branches of a plan read the same
    intermediate result.
    """
    path = fresh_folder(df.sparkSession, label)
    if _INTERMEDIATE:
        _INTERMEDIATE[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_INTERMEDIATE: list[list[str]] = []


@contextmanager
def intermediates(spark: SparkSession):
    """Delete the tables that are materialised inside when the block ends.

    Gives a function like ``materialize`` for the results that are to outlast the block.
    """
    from gleaner.tables import _FS

    made: list[str] = []
    outer = _INTERMEDIATE[-1] if _INTERMEDIATE else []

    def keep(df, label: str):
        kept = materialize(df, label)
        outer.append(made.pop())
        return kept

    _INTERMEDIATE.append(made)
    try:
        yield keep
    finally:
        _INTERMEDIATE.pop()
        for path in made:
            _FS(spark).delete(path)


def spread(df, *keys: str):
    """Hash-partition ``df`` by ``keys`` when its scan would leave cores idle.

    A few large files give a few scan tasks, which would leave CPU-heavy
    per-row work (parsing, tokenising) on a few cores.  Only when the input
    has fewer partitions than the cluster has cores is it repartitioned (to
    the shuffle width, so later per-recipient joins and windows reuse the
    partitioning); with many input splits, the normal case on a large
    input, nothing changes and no shuffle is added.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    target = max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores)
    return df.repartition(target, *keys) if keys else df.repartition(target)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for the few callers that use the local file API."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_fs(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


__all__ = ["RECOMMENDED_CONF", "build_session", "checkpoint_root", "fresh_folder", "intermediates", "materialize", "spread", "local_path",
           "is_local_fs"]
