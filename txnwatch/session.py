"""Session settings the jobs rely on, and where jobs keep their state and outputs."""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import SparkSession

# Settings every job expects; shuffle partitions are left to the cluster's own setting.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "txnwatch", **conf: str) -> SparkSession:
    """A session with the job settings; extra keyword settings are applied as given."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**JOB_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Event times carry no zone; read them as UTC whatever the session default."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def keep_state_on_disk(spark: SparkSession) -> None:
    """Streaming state that never expires goes to RocksDB on the executors' disks, of which
    only changes are checkpointed. A restarted stream keeps the store it began with."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``: checkpoints, serving
    tables and stream state of the jobs live below it.

    On a cluster the setting is required. A single-machine ``local[...]`` session
    without it gets a fresh folder of its own, which then also serves as the
    checkpoint folder of ``DataFrame.checkpoint``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        import tempfile

        root = tempfile.mkdtemp(prefix="txnwatch-")
        spark.sparkContext.setCheckpointDir(root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared root."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def ship_package() -> None:
    """Sends this package's functions to the Python workers inside the tasks that
    call them, so executors need neither an installed copy nor a shared file."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__package__])
