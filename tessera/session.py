"""Session construction and the shared output location.

Jobs that land data (tables, archives, stream sinks) write under the
cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.  It is
read from the session; this module never invents a machine-local folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every tessera session wants: adaptive execution re-plans joins at
# runtime (broadcast when a side turns out small, split skewed partitions) and
# coalesces small shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.ui.enabled": "false",
}


ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tessera", master: str | None = None,
                  conf: dict[str, str] | None = None, rocksdb_state: bool = False) -> SparkSession:
    """Create (or reuse) a session with the adaptive settings above.

    ``rocksdb_state`` keeps streaming state (replay keys, running counts) in
    RocksDB on local disk instead of executor memory, for long-running
    streams with large state.  A checkpoint keeps the provider it was started
    with, so choose it before a stream's first run.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**DEFAULT_CONF, **(ROCKSDB_STATE if rocksdb_state else {}), **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and landed outputs."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when only the setting names it.

    Spark reads ``spark.checkpoint.dir`` when the context starts; a session
    configured later still has the setting but no checkpoint folder yet.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{shared_root(spark)}/tessera/checkpoints")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A deterministic location under the shared folder, so reruns replace it."""
    return "/".join([shared_root(spark), "tessera", *parts])


def source_key(source_dir: str) -> str:
    """Short stable name for an input folder.

    Tables that merge or stream incrementally keep their state per input, so
    rerunning on the same input is idempotent and other inputs do not mix in.
    """
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
