"""Spark session and shared-folder helpers.

Jobs that cut lineage or store intermediate tables write them under the
cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``. The
folder is read from the session; only a local session with no setting gets a
private folder, so that a laptop run works out of the box.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Streaming state (the ids of every article seen) lives on local disk in
    # RocksDB rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "topicnb",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the jobs of this package.

    On a cluster pass no master and let spark-submit decide; the shuffle
    partition count should then follow the data size (AQE coalesces small
    partitions at run time).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job scratch tables.

    Taken from ``spark.checkpoint.dir``. A local session without the setting
    gets a fresh private folder, which is then also set as the checkpoint
    directory. A cluster session without it is an error: a folder on one
    machine's disk is not visible to the executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="topicnb-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_token() -> str:
    """A name that sorts by creation time and never repeats."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/topicnb/{purpose}/{run_token()}"


def delete_scratch(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run has from ``scratch_folder`` and has written itself."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
