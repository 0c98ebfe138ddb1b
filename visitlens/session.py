"""Session construction and the shared work folder jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job here is written for: adaptive execution (coalescing,
# skew-join splitting), UTC session time, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "visitlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs put their outputs, stream checkpoints and lineage cuts under it.
    On a cluster the setting must be present. Only for a local master,
    where every task runs on this machine, an unset value is replaced by a
    fresh temporary folder so that tests and laptops work out of the box.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="visitlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/visitlens/{job}/{uuid.uuid4().hex}"


def input_bytes(df) -> int:
    """Bytes of the files a file-based DataFrame reads (0 when it reads none)."""
    spark = df.sparkSession
    conf = spark._jsc.hadoopConfiguration()
    total = 0
    for name in df.inputFiles():
        path = spark._jvm.org.apache.hadoop.fs.Path(name)
        status = path.getFileSystem(conf).getContentSummary(path)
        total += status.getLength()
    return total


def partitions_for(df, bytes_per_partition: int = 64 << 20) -> int:
    """Partitions for state or cached data derived from ``df``: one per 64 MiB of input.

    Used where a partition count is fixed for many rounds or for a
    stream's lifetime, so that small inputs do not carry hundreds of empty
    partitions and large ones are split finely.
    """
    return max(1, -(-input_bytes(df) // bytes_per_partition))


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply session settings for the jobs run inside the block, then restore them."""
    saved = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and return the saved copy.

    Used where a plan reads the same intermediate result several times:
    later reads scan the saved copy instead of recomputing it, and a lost
    executor does not reach back past it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
