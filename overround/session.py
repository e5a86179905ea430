"""Session settings the jobs rely on.

All timestamps are UTC instants, so the session time zone must be UTC; the
kickoff dates inside match ids are rendered in it.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
JIT_OPTIONS = "-XX:-DontCompileHugeMethods"

_shipped: set[str] = set()
_ship_lock = threading.Lock()


def build_session(
    master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "overround", driver_memory: str = "8g",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session with UTC time, adaptive execution and no web UI.

    ``driver_memory`` only takes effect when this call starts the JVM (local
    runs); on a cluster the launcher sets executor and driver sizes.  Without
    ``shuffle_partitions`` or ``checkpoint_dir``, the shared folder for stored
    tables, the cluster's own setting holds.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        # Wide parse projections compile to large generated methods; let the
        # JIT compile them instead of interpreting their bytecode.
        .config("spark.driver.extraJavaOptions", JIT_OPTIONS)
        .config("spark.executor.extraJavaOptions", JIT_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; the feeds' timestamps are UTC wall clock."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    On a cluster this is the folder named in ``spark.checkpoint.dir``.  Only
    when it is unset in a local session, as in tests, a fresh scratch folder is
    taken; on a cluster that would not be shared, so it is an error.  The folder
    is also registered as the context's checkpoint directory so that
    ``DataFrame.checkpoint()`` writes there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not root and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="overround-ckpt-"))
    # The setting cannot change once Spark runs; where it is unset, the context remembers the folder.
    root = root or sc.getCheckpointDir()
    return root.rstrip("/")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries made and run in this block remove their shuffle files as they end.

    Otherwise these stay until the driver's JVM happens to collect garbage, and a job of
    many steps fills the disks.  It suits results that are written and read back; a query
    that is run again must shuffle again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would).

    Steps that run pandas code on executors pickle functions of this package
    by reference, so the workers must be able to import it.  The package is
    zipped once per application on the driver and added with ``addPyFile``;
    Spark copies it to every executor.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="overround-lib-")
        archive = os.path.join(out_dir, "overround.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
        sc.addPyFile(archive)
        _shipped.add(sc.applicationId)
