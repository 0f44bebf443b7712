"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "ludoscope",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    Adaptive execution stays on so Spark can coalesce small shuffles, split
    skewed join partitions and turn joins into broadcasts when the measured
    size of a side is small.  Checkpoint files are removed by Spark once the
    checkpointed data is no longer referenced.  Streaming state lives in RocksDB, so exact
    de-duplication state can outgrow executor memory.  The web UI and console
    progress bars are off: jobs are non-interactive.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if master:
        builder = builder.master(master)
    if driver_memory:
        # Only takes effect when this call starts the JVM (local mode runs everything there).
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session with
    no such setting gets a fresh folder of its own, remembered for the
    application so that all of its jobs use the same one.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster run needs a shared folder for "
            "checkpoints and job output")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_DIRS:
        _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="ludoscope-")
    return _LOCAL_DIRS[app]


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the shared folder."""
    return f"{shared_dir(spark)}/ludoscope/{job}/run-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """The lasting folder of a job for one source folder, under the shared folder.

    Every run over the same source finds what earlier ones have stored or how far they came.
    """
    source = hashlib.sha256(os.path.normpath(source_dir).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/ludoscope/{job}/source-{source}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint()`` at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for pandas UDFs).

    The package is zipped once per application into a temporary folder of the
    driver; ``addPyFile`` then serves it to every executor, whatever storage
    the shared folder is on.  Nothing is done when the package was already
    shipped as an archive (``--py-files``).
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    if os.path.isdir(root):
        archive = os.path.join(tempfile.mkdtemp(prefix="ludoscope-package-"), "ludoscope.zip")
        with zipfile.ZipFile(archive, "w") as zf:
            for folder, _, files in os.walk(root):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(root)))
        sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
