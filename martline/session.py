"""Session construction and shared-storage helpers.

Jobs that write intermediate or output tables put them below the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by all executors and
survives the loss of any one of them, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import atexit
import functools
import tempfile
import uuid
from collections.abc import Callable
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import SparkSession

T = TypeVar("T")

# Settings every job relies on: UTC wall-clock semantics, adaptive execution
# (coalescing small shuffle partitions and splitting skewed ones at run time)
# and a disk-backed state store for streaming state that outgrows memory.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Aim for ~128 MB shuffle partitions after coalescing (fewer, fuller tasks
    # on large inputs) and store layers with zstd (about 30 % smaller than
    # snappy on the session documents, so less I/O for every later read).
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.parquet.compression.codec": "zstd",
    # Remove reliable-checkpoint files once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "martline",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Raises when none is configured on a cluster: writing job state to a
    machine-local folder would not survive the loss of an executor.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local context (remote sessions) expose the
        # setting through the session conf only.
        sc = None
    if sc is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for job output"
            )
        return root.rstrip("/")
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # getCheckpointDir() appends a per-application id folder.
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for job output"
            )
        # A single-machine session has no shared file system to name; a
        # private folder of this process stands in for it.
        root = tempfile.mkdtemp(prefix="martline-")
        _folders.append(root)
        sc.setCheckpointDir(root)
    return root.rstrip("/")


#: Folders for working tables that this process named, removed when it ends.
_folders: list[str] = []


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared root for one run of one job.

    It holds working tables, which results are read from, and goes when the
    process ends.
    """
    path = f"{shared_root(spark)}/martline/{purpose}-{uuid.uuid4().hex[:12]}"
    _folders.append(path)
    return path


@atexit.register
def _remove_working_tables() -> None:
    gateway = SparkContext._gateway
    if gateway is None:
        return
    try:
        context = SparkContext._active_spark_context
        conf = context._jsc.hadoopConfiguration() if context else gateway.jvm.org.apache.hadoop.conf.Configuration()
        for path in reversed(_folders):
            folder = gateway.jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
    except (Py4JError, OSError):
        pass  # the JVM ended first


def utc_job(fn: Callable[..., T]) -> Callable[..., T]:
    """Mark a job entry point ``fn(spark, ...)`` that works in UTC.

    Months, calendar days and the time texts written to CSV and JSON are all
    defined in UTC, so the job sets the session time zone before it builds
    any plan (time-zone-aware expressions take the zone when they are
    resolved), and gives the caller's zone back afterwards.
    """

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        before = spark.conf.get("spark.sql.session.timeZone")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        try:
            return fn(spark, *args, **kwargs)
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)

    return run
