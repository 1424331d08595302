"""Stored tables: versioned Parquet folders.

A table at ``path`` is a set of immutable version folders whose names sort by
time. The live version is the newest one that Spark has marked as complete
(its ``_SUCCESS`` file), so a failed or stopped write leaves the previous
version readable, and readers never see a half written table. Paths go through
Hadoop's FileSystem API, so the same code works on a local disk, HDFS or an
object store.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


#: Numbers and fingerprints take about half the room that they have in Spark's default codec.
CODEC = "zstd"

#: Setting that names the folder of the stored tables (default: the cluster's checkpoint folder).
TABLES_SETTING = "spark.idstitch.tables.dir"


def tables_root(spark: SparkSession) -> str:
    """The folder that holds all stored tables; it is the same in every session.

    It is the one that ``spark.idstitch.tables.dir`` names, else the folder
    ``idstitch`` in the checkpoint folder (``spark.checkpoint.dir``), which
    every executor can reach. Nothing is written to a machine-local temporary
    path.
    """
    named = spark.conf.get(TABLES_SETTING, None)
    if named:
        return named.rstrip("/")
    # Spark gives each session a new folder inside the one that was set.
    session_dir = spark.sparkContext.getCheckpointDir()
    base = session_dir.rstrip("/").rsplit("/", 1)[0] if session_dir else spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "No checkpoint folder is set: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder shared by the cluster."
        )
    return f"{base.rstrip('/')}/idstitch"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for tables that only this call needs."""
    return f"{tables_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


#: With it, Spark removes the shuffle files of a query as soon as the query has ended.
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to a new folder and let its shuffle files go.

    They would stay until the driver happens to collect garbage, so a job of many
    steps would hold the shuffles of all of them on disk at once.
    """
    conf = df.sparkSession.conf
    before = conf.get(_REMOVE_SHUFFLES, "false")
    conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").parquet(path, partitionBy=partition_by, compression=CODEC)
    finally:
        conf.set(_REMOVE_SHUFFLES, before)


def as_files(df: DataFrame, folder: str | None = None) -> DataFrame:
    """``df`` written once into a new folder (below ``folder``, if given) and read back.

    Cuts the lineage like a checkpoint. But a checkpoint computes its last stage
    twice, and keeps the size estimate of its plan: in a loop of joins estimates
    are multiplied in every round, until planning takes longer than the work.
    Files have their true size.
    """
    path = f"{folder}/{uuid.uuid4().hex[:12]}" if folder else work_dir(df.sparkSession, "steps")
    _write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller got from ``work_dir`` and no longer reads."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def job_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder of a job's tables and state over ``tables_dir``, which later sessions find again.

    It stays the same when the input changes: tables are replaced there, and
    jobs that load each file or row once go on from what they have.
    """
    key = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{tables_root(spark)}/{name}/{key}"


def input_key(df: DataFrame, **params) -> str:
    """A short name that changes with the parameters or with the files that ``df`` reads."""
    spark = df.sparkSession
    facts = [f"{k}={v}" for k, v in sorted(params.items())]
    for name in sorted(df.inputFiles()):
        fs, jpath = _fs(spark, name)
        status = fs.getFileStatus(jpath)
        facts.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(facts).encode()).hexdigest()[:16]


def publish(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> str:
    """Replace the table at ``path`` in full with ``df``; returns the version name."""
    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    _write(df, f"{path}/{version}", partition_by)
    return version


def current_version(spark: SparkSession, path: str) -> str | None:
    """The newest complete version of the table, or None."""
    versions = (name for name in reversed(list_names(spark, path)) if name.startswith("v"))
    return next((v for v in versions if path_exists(spark, f"{path}/{v}/_SUCCESS")), None)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read the live version of a published table."""
    version = current_version(spark, path)
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no published table at {path}")
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{path}/{version}")
