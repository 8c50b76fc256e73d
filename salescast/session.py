"""Session helpers: a configured local session for tools and tests, and the
shared folder in which jobs write published tables and cut lineage.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "salescast") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE on)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_shared_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local session without it
    gets a fresh private folder; a cluster session without it is an error,
    because a machine-local folder is not visible to other executors.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a shared folder; jobs publish tables and cut lineage there"
            )
        path = tempfile.mkdtemp(prefix="salescast-")
        try:
            spark.conf.set(CHECKPOINT_KEY, path)
        except AnalysisException:
            # Some sessions refuse runtime changes to core settings; the
            # context's checkpoint folder set below then names the folder.
            pass
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder."""
    base = ensure_shared_dir(spark).rstrip("/")
    return f"{base}/salescast/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str | None:
    """The filesystem path of a ``file:`` or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (``addPyFile``).

    The package is zipped into the shared folder once per application, so
    executors on other machines fetch the same archive. Threads wait for the
    first one: Spark refuses a second archive of the same name while it is
    still copying the first.
    """
    with _SHIPPING:
        app = spark.sparkContext.applicationId
        if app not in _SHIPPED:
            _add_archive(spark)
            _SHIPPED.add(app)


def _add_archive(spark: SparkSession) -> None:
    import io
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("salescast", os.path.relpath(full, root)))
    target = f"{run_folder(spark, 'code')}/salescast.zip"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(path, True)
    try:
        stream.write(bytearray(buf.getvalue()))
    finally:
        stream.close()
    spark.sparkContext.addPyFile(target)
