"""Spark session settings and lineage helpers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution (runtime broadcast of small
# shuffle outputs, partition coalescing and skew splitting), UTC timestamps and
# Arrow for the pandas-based kernels.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state on local disks, so that it may outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoint files of a run are removed once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(master: str | None = None, app_name: str = "fundscope",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above (existing values win on a cluster)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster must name a shared folder. Only a local session without the
    setting gets a fresh folder of its own, which later calls reuse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="fundscope-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the copy.

    Used where one expensive intermediate feeds several outputs, so a lost
    executor re-reads the checkpoint instead of recomputing the whole plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(base: str, name: str) -> str:
    """Path of a parquet table in a folder of tables."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on any Hadoop file system ([] if absent)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def drop_older(spark: SparkSession, written: list[str], keep: int = 2) -> None:
    """Delete all but the newest ``keep`` of the table versions that the caller wrote itself.

    ``written`` lists their folders, oldest first; deleted ones leave it. The version
    before the newest stays for readers that have just opened it, and for a restart.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    while len(written) > keep:
        old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(written.pop(0))
        old.getFileSystem(conf).delete(old, True)


def stream_source(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Folder and reader options to stream the files of ``path``.

    A streaming file source reads a folder; a single file is streamed from its
    folder with a filter on its name.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return os.path.dirname(path), {"pathGlobFilter": os.path.basename(path)}
    return path, {}


def spread(df: DataFrame, *keys: str, most: int | None = None) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into the session's shuffle partition count, or ``most`` if fewer.

    Used before per-series Python fits: their cost is CPU, not bytes, so the
    partition count must follow the cluster's parallelism rather than the
    (small) input size that adaptive coalescing would otherwise go by. The
    following groupBy on the same keys reuses this partitioning.
    """
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    n = int(value) if str(value).isdigit() else df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(min(n, most or n), *keys)
