"""Session helpers: durable materialisation, scratch folders and bounded reads.

Nothing here keeps state of its own; everything is read from, or written to,
the Spark session that the caller passes in.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is used as is. Only a local
    session without one gets a fresh temporary folder; on a cluster a missing
    setting is an error, since executors need a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="piilens-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/piilens-{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create database ``name`` if missing; with an in-memory catalog its folder goes under the checkpoint folder."""
    if spark.catalog.databaseExists(name):
        return
    location = ""
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "in-memory":
        location = f" LOCATION '{scratch_path(spark, 'db-' + name)}'"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{location}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the reliable checkpoint folder and cut its lineage.

    Reliable checkpoints survive executor loss, unlike local checkpoints.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """Collect a small configuration table, refusing one larger than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is read on the driver as configuration")
    return rows


SHIPPED_CONF = "piilens.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on every Python worker, once per session.

    Python UDFs of this package are pickled by reference, so workers must be
    able to import it; the package is zipped on the driver and handed to
    ``addPyFile``, which distributes it with the job's other files.
    """
    if spark.conf.get(SHIPPED_CONF, "") == "1":
        return
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="piilens-package-"), "piilens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("piilens", os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(SHIPPED_CONF, "1")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the session's parallelism).

    Detection is CPU-bound per row, so a small table read as one split would
    run on one core. Large inputs already have many splits and are returned
    unchanged, without a shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
