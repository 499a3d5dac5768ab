"""Session helpers: building a local session and making intermediates durable."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "segmint") -> SparkSession:
    """A local session configured like the cluster jobs (AQE on, UTC, no UI)."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        # let Spark delete checkpoint files of intermediates no longer referenced
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once so repeated passes over it neither recompute nor
    depend on lineage.

    With a checkpoint folder configured the rows are written there (a reliable
    checkpoint survives lost executors and cuts the lineage back to the scan);
    otherwise they are persisted in memory and on disk.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``.

    Operators that run Python on executors (k-means passes, workbook
    decoding) pickle functions of this package by reference.  When the
    package is not installed on the executors, a zip of it is added to the
    context once (Spark distributes it with the job's files).
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="segmint-pkg-")
    target = os.path.join(folder, "segmint.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("segmint", os.path.relpath(full, root)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
