"""Session helpers: a sensibly configured SparkSession and the shared work folders.

Jobs in this library write zones (raw, transformation, production), models and
checkpoints.  On a cluster they must live on shared storage, so every folder is
derived from the session's ``spark.checkpoint.dir`` (or an explicit
``lakeworks.lake.root`` setting).  Only a local-mode session that has neither
gets a private temporary folder, as in tests.
"""

from __future__ import annotations

import os
import posixpath
import tempfile
import zipfile

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "lakeworks.lake.root"


def build_session(
    master: str = "local[*]",
    app_name: str = "lakeworks",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with UTC time, adaptive execution and no UI.

    Arrow batches handed to Python workers are capped at 64 MB, so a batch of
    large images cannot exhaust a worker's memory.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing, a local-mode session gets a fresh temporary
    folder; any other session must be configured, because executors on other
    machines cannot see a local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so checkpoints and written zones survive executor loss"
            )
        configured = tempfile.mkdtemp(prefix="lakeworks-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def lake_root(spark: SparkSession) -> str:
    """Root folder of the data lake zones written by the jobs."""
    explicit = spark.conf.get(LAKE_ROOT_CONF, None)
    if explicit:
        return explicit
    return posixpath.join(checkpoint_root(spark), "lake")


def zone_path(spark: SparkSession, zone: str, dataset: str, lake: str | None = None) -> str:
    """Path of ``dataset`` inside ``zone`` (raw, transformation, production, models...)."""
    return posixpath.join(lake or lake_root(spark), zone, dataset)


def writer_tasks(spark: SparkSession) -> int:
    """Tasks that write a table in many folders: enough to keep all cores busy, and more for larger shuffles."""
    return max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``lakeworks`` importable by Python workers, once per application.

    Operators that run Python on executors (Arrow-batched maps) call this.  The
    package's source files are zipped and handed to ``addPyFile``, which Spark
    distributes to every executor.  Set ``lakeworks.ship_package=false`` when
    the package is installed on the cluster already.
    """
    sc = spark.sparkContext
    if spark.conf.get("lakeworks.ship_package", "true").lower() == "false":
        return
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="lakeworks-pyfiles-"), "lakeworks.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, parent))
    sc.addPyFile(target)
    _SHIPPED.add(key)
