"""Where jobs keep their outputs, and tables replaced by whole versions.

Outputs go under the shared folder that the session names in
``spark.checkpoint.dir``, so every executor sees them and a lost executor
loses nothing. A versioned table is a folder of ``v=<n>`` subfolders, each a
complete Parquet table; readers take the highest committed version (one with
Spark's ``_SUCCESS`` marker), so a failed write leaves the table as it was.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")
_OWN_FOLDERS: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session without one gets a fresh temporary folder, remembered for
    the life of the application; a cluster session must name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    if context.applicationId not in _OWN_FOLDERS:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = f"file://{tempfile.mkdtemp(prefix='playlog-')}"
        context.setCheckpointDir(folder)
        _OWN_FOLDERS[context.applicationId] = folder
    return _OWN_FOLDERS[context.applicationId]


def new_output(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under :func:`work_dir`, for one run."""
    return f"{work_dir(spark)}/playlog/{name}-{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that Spark itself would use for ``path``, and the path."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def folder_path(spark: SparkSession, path: str) -> str:
    """The path without its scheme and host, as it stands in the names of the files below."""
    fs, jpath = file_system(spark, path)
    return fs.makeQualified(jpath).toUri().getPath()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, empty when it does not exist."""
    fs, jpath = file_system(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return bool(fs.exists(jpath))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run, from :func:`new_output`."""
    fs, jpath = file_system(spark, path)
    fs.delete(jpath, True)


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers of a versioned table whose write finished."""
    versions = []
    for name in list_dir(spark, path):
        match = _VERSION.match(name)
        if match and exists(spark, f"{path}/{name}/_SUCCESS"):
            versions.append(int(match.group(1)))
    return sorted(versions)


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The given or latest committed version of a versioned table."""
    versions = committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed version under {path}")
    chosen = versions[-1] if version is None else version
    return spark.read.parquet(f"{path}/v={chosen}")


def write_version(df: DataFrame, path: str) -> int:
    """Write ``df`` as the next version of the table; readers switch only on success.

    ``df`` may read the current version: the new one goes to its own folder,
    so nothing is overwritten while it is read.
    """
    spark = df.sparkSession
    versions = [int(m.group(1)) for m in map(_VERSION.match, list_dir(spark, path)) if m]
    version = (max(versions) + 1) if versions else 0
    df.write.mode("errorifexists").parquet(f"{path}/v={version}")
    return version
