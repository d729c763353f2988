"""Session construction and the shared working folder.

Jobs that write tables, checkpoint iterations or keep streaming progress do so
under the folder the cluster names in ``spark.checkpoint.dir``. It is read from
the running session; only a local-mode session without one gets a fresh
temporary folder, since a machine-local folder is useless on a cluster.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoint files of iterations are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (per-day and per-artist-day counts) kept in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tessera", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the settings the jobs assume (AQE on, UTC session zone)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir`` of the session.

    A local-mode session without the setting gets a new temporary folder, which
    also becomes its checkpoint folder. A cluster session without it is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path for a job's output under ``<work dir>/tessera-<version>``; a new
    version of the jobs never resumes progress or reads tables of an older one."""
    from tessera import __version__

    return "/".join([work_dir(spark), f"tessera-{__version__}", *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable (it writes under the working folder)."""
    work_dir(spark)


def path_tag(path: str) -> str:
    """A short stable tag for an input folder, to keep outputs of different inputs apart."""
    import hashlib

    norm = os.path.normpath(path)
    base = os.path.basename(norm) or "root"
    return f"{base}-{hashlib.sha1(norm.encode()).hexdigest()[:8]}"
