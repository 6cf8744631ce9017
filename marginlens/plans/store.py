"""Stored tables on shared storage, replaced atomically by versions.

A stored table is a folder of versions ``v<number>``; a version becomes
visible when Spark's job commit writes its ``_SUCCESS`` marker, and readers
take the newest visible version.  Replacing a table therefore never
overwrites the files a running query may still read, a rerun that stopped
midway leaves no half-written table behind, and the same code works on HDFS
or object stores through Hadoop's FileSystem API.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession

from marginlens.session import checkpoint_root, compiled_rows


#: Names the folder of stored tables.
TABLES_SETTING = "spark.marginlens.tables.dir"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it is missing."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; an older one stays until the rename replaces it."""
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".tmp-{time.time_ns()}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    replace = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    replace[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    files.rename(files.makeQualified(tmp), files.makeQualified(jpath), replace)


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has just made and no longer needs."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
    )
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def tables_root(spark: SparkSession) -> str:
    """Where stored tables live, the same folder for every application.

    It is the setting ``spark.marginlens.tables.dir``, or else a subfolder of the
    folder set in ``spark.checkpoint.dir``.  Only sessions with neither keep their
    tables in their own checkpoint folder, for as long as that lasts.
    """
    settings = spark.sparkContext.getConf()
    own = settings.get(TABLES_SETTING, None)
    shared = settings.get("spark.checkpoint.dir", None)
    return own or os.path.join(shared or checkpoint_root(spark), "marginlens", "tables")


def table_folder(spark: SparkSession, name: str, root: str | None = None) -> str:
    return os.path.join(root or tables_root(spark), name)


def _versions(spark: SparkSession, folder: str) -> list[int]:
    found = []
    for child in list_children(spark, folder):
        if child.startswith("v") and child[1:].isdigit():
            if path_exists(spark, os.path.join(folder, child, "_SUCCESS")):
                found.append(int(child[1:]))
    return sorted(found)


def current_version_path(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    """Folder of the newest committed version of a stored table, if any."""
    folder = table_folder(spark, name, root)
    versions = _versions(spark, folder)
    return os.path.join(folder, f"v{versions[-1]}") if versions else None


def save_table(
    df: DataFrame,
    name: str,
    root: str | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Replace stored table ``name`` with ``df`` and return the stored rows.

    The new version is written beside the old one and becomes current when
    its write commits, so reading the table while replacing it is safe.
    """
    spark = df.sparkSession
    folder = table_folder(spark, name, root)
    versions = _versions(spark, folder)
    number = max([time.time_ns(), (versions[-1] + 1) if versions else 0])
    target = os.path.join(folder, f"v{number}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with compiled_rows(spark):
        writer.parquet(target)
    return spark.read.parquet(target)


def load_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame | None:
    """The current version of stored table ``name``, or None if never stored."""
    path = current_version_path(spark, name, root)
    return spark.read.parquet(path) if path else None
