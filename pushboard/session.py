"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", app: str = "pushboard") -> SparkSession:
    """A local session tuned for small runs: few shuffle partitions, AQE, UTC, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for staged tables, receipts and checkpoints.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). A local
    session without one gets a fresh folder under the system temp directory;
    a cluster session without one is an error, because a machine-local folder
    would not be visible to the executors.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="pushboard-")
    sc.setCheckpointDir(path)
    # Spark creates a uniquely named sub-folder; hand out the folder it reports.
    return sc.getCheckpointDir() or path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder, one per call."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, name: str) -> str:
    return os.path.join(sf_dir, f"{name}.parquet")


def read_table(spark: SparkSession, sf_dir: str, name: str):
    """Read one input table ``<sf_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(sf_dir, name))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a configuration value for what starts inside, then restore the session's own."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def checkpointed(df):
    """``df`` materialised in the shared folder with its lineage cut (survives lost executors)."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def staged(df, label: str = "staged"):
    """``df`` as a Parquet table in the shared folder: computed once, and later reads take only the columns they need."""
    folder = fresh_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Executors started from another directory cannot import the package, so it
    is zipped into the shared folder and added with ``addPyFile``.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    target = fresh_dir(spark, "pkg") + "/pushboard.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, False)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
