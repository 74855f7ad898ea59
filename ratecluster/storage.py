"""Where jobs keep their durable state: the cluster's shared checkpoint folder.

Resumable jobs (sweeps, streams, incremental merges) write their progress as
tables under ``spark.checkpoint.dir``. The folder is read from the session; a
local session without one gets a private folder, a cluster session must name it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the SparkContext if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="ratecluster-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str, *key_parts: object) -> str:
    """A folder for one job's state; the same key parts give the same folder, also
    in a later session, so a rerun on the same input resumes where it stopped.

    Spark puts every session's checkpoints into a subfolder of its own, so this is
    under the configured folder itself."""
    digest = hashlib.sha1(repr(key_parts).encode("utf-8")).hexdigest()[:16]
    base = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    return f"{(base or checkpoint_dir(spark)).rstrip('/')}/ratecluster/{job}/{digest}"


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/ratecluster/{job}/run-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def table_signature(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and change time of every file of a table: another list means other data."""
    fs, hpath = _fs_path(spark, path)
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        found.append((str(status.getPath().getName()), int(status.getLen()), int(status.getModificationTime())))
    return sorted(found)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file that records a finished step."""
    fs, hpath = _fs_path(spark, path)
    fs.create(hpath, True).close()


def persist_spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread a DataFrame that several passes will read over ``partitions``
    (default: the session's ``spark.sql.shuffle.partitions``) and persist it.
    The number of cores plays no part, so randomized fits don't depend on it."""
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions).persist(StorageLevel.MEMORY_AND_DISK)


def drop_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate results that the caller made in this run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def write_table(df: DataFrame, path: str) -> None:
    """Write a new table; an existing path is an error, nothing is replaced."""
    df.write.mode("errorifexists").parquet(path)


def materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as a table in a new folder under the checkpoint folder
    and read it back: later passes read the table instead of recomputing
    ``df``, and the plan's lineage ends there."""
    path = fresh_folder(spark, job)
    write_table(df, path)
    return spark.read.parquet(path)


DONE_PREFIX = "_DONE-"


def write_committed(spark: SparkSession, folder: str, df: DataFrame) -> str:
    """Write ``df`` as a new attempt under ``folder`` and then mark it committed.

    Every attempt gets its own subfolder, so a step redone after a failure never
    replaces or removes earlier output; readers take the committed attempt.
    """
    attempt = uuid.uuid4().hex
    target = f"{folder}/{attempt}"
    write_table(df, target)
    write_marker(spark, f"{folder}/{DONE_PREFIX}{attempt}")
    return target


def committed(spark: SparkSession, folder: str) -> str | None:
    """The committed attempt under ``folder`` (the first by name when a step was
    redone; redone steps write the same rows), or None."""
    done = sorted(n[len(DONE_PREFIX):] for n in list_names(spark, folder) if n.startswith(DONE_PREFIX))
    return f"{folder}/{done[0]}" if done else None


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


class VersionedTable:
    """A table kept as numbered snapshots ``v=<n>`` under one folder.

    A snapshot counts once committed (:func:`write_committed`). Writing version
    n again, as a re-run step with the same input does, adds an attempt and
    leaves the same table behind.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def versions(self) -> list[int]:
        done = []
        for name in list_names(self.spark, self.path):
            if name.startswith("v=") and committed(self.spark, f"{self.path}/{name}"):
                done.append(int(name[2:]))
        return sorted(done)

    def latest(self, before: int | None = None) -> int | None:
        found = [v for v in self.versions() if before is None or v < before]
        return found[-1] if found else None

    def read(self, version: int, schema: str) -> DataFrame:
        path = committed(self.spark, self._version_path(version))
        if path is None:
            raise FileNotFoundError(f"version {version} of {self.path} is not committed")
        return self.spark.read.schema(schema).parquet(path)

    def read_latest(self, schema: str, before: int | None = None) -> DataFrame | None:
        version = self.latest(before)
        return None if version is None else self.read(version, schema)

    def write(self, version: int, df: DataFrame) -> None:
        write_committed(self.spark, self._version_path(version), df)
