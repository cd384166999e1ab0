"""Session settings the jobs are designed for, and the shared work folder.

Callers normally bring their own session; :func:`recommended_conf` lists the
settings the plans assume (adaptive execution with skew-join splitting and
partition coalescing, UTC session time zone, RocksDB streaming state).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
        "spark.ui.enabled": "false",
        # Streaming state (one survivor per order id ever seen) lives on disk, not in the heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # All state partitions of an executor share one limit, however many there are.
        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    }


def build_session(master: str = "local[*]", app_name: str = "supply-metrics",
                  shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**recommended_conf(shuffle_partitions), **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        d = spark.sparkContext.getCheckpointDir()
        if d:
            return d
    except Exception:
        pass
    try:
        return spark.conf.get("spark.checkpoint.dir", None) or None
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster: the session's checkpoint directory.

    Layers written by the query-style entry points and checkpoints live there.
    On a cluster it must be set (``spark.checkpoint.dir``); only a local-mode
    session without one gets a fresh private folder, since there the "cluster"
    is this machine.
    """
    d = _checkpoint_dir(spark)
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    d = tempfile.mkdtemp(prefix="supply-metrics-")
    spark.sparkContext.setCheckpointDir(d)
    return _checkpoint_dir(spark).rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, so that later steps neither repeat nor lose it."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
