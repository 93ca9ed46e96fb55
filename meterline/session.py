"""Session construction and shared working folders.

Jobs that write intermediate or output data need a folder every executor can
reach.  On a cluster that is the shared folder named by ``spark.checkpoint.dir``;
the helpers here read it from the session and only fall back to a fresh local
folder when Spark runs in local mode and nothing is configured.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "meterline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ``master`` is left to the launcher when None, so the same code runs under
    spark-submit on a cluster and in local mode.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Session settings (dots written as ``__``) for the jobs started within the block."""
    changed = {key.replace("__", "."): value for key, value in values.items()}
    before = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def many_folders(spark: SparkSession):
    """A block whose readers list folders with a few tasks per core.  Spark starts up to
    10,000 tasks for that, one per folder or file, which take longer to start than to run."""
    return settings(spark, spark__sql__sources__parallelPartitionDiscovery__parallelism=str(4 * spark.sparkContext.defaultParallelism))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir``, or else the folder given to
    ``SparkContext.setCheckpointDir``.  When neither is set and Spark runs
    locally, a new private folder is made and registered as the checkpoint
    folder; on a cluster an unset value is an error, because a machine-local
    folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # the context keeps checkpoints in a per-application subfolder
        return current.rstrip("/").rsplit("/", 1)[0]
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="meterline-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


_RUN_IDS: dict[str, str] = {}


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for this application's output under the shared folder.

    The folder is unique per Spark application, so two runs never write into
    each other's tables, while calls within one application share it.
    """
    app = spark.sparkContext.applicationId
    run = _RUN_IDS.setdefault(app, f"{app}-{uuid.uuid4().hex[:8]}")
    return "/".join([shared_dir(spark), "meterline", run, *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under this application's run folder."""
    return run_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def as_uri(spark: SparkSession, folder: str) -> str:
    """A folder as a URI that file systems outside Spark know too."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = system.makeQualified(path).toString()
    return uri.replace("file:/", "file:///", 1) if re.match("file:/[^/]", uri) else uri


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """The file system of a shared folder, and the folder's path there, made if needed."""
    system, path = FileSystem.from_uri(uri)
    system.create_dir(path, recursive=True)
    return system, path
