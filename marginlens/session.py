"""Spark session settings and the shared work folder for stored tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: exact decimals, UTC dates and adaptive plans.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.decimalOperations.allowPrecisionLoss": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "marginlens", **conf: str) -> SparkSession:
    """Create or reuse a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on, on an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


#: Least number of splits that Spark aims at for a scan under ``steady_splits``.
STEADY_SPLITS = 1024

#: Bytes of code in one method that Java still compiles; longer ones are interpreted.
COMPILED_BYTES = 8000


@contextmanager
def _setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Split scanned files alike in every job, however many executors there are.

    By default Spark sizes splits by the cores that it has at the moment, so two
    passes over a table may differ when executors come or go between them.
    """
    with _setting(spark, "spark.sql.files.minPartitionNum", STEADY_SPLITS):
        yield


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """List many folders in a few tasks for each core.

    By default Spark starts one task for each of up to 10,000 folders, and starting
    it takes longer than listing a folder.
    """
    with _setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism):
        yield


@contextmanager
def compiled_rows(spark: SparkSession) -> Iterator[None]:
    """Keep the code for wide rows in methods that Java compiles.

    Typing a whole ledger row in one generated method makes it too long for that.
    """
    with _setting(spark, "spark.sql.codegen.hugeMethodLimit", COMPILED_BYTES):
        yield


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored work tables.

    It is read from the session: the checkpoint folder set on the Spark
    context, else the ``spark.checkpoint.dir`` setting.  Only a local-mode
    session without either gets a fresh private folder, as tests do; on a
    cluster a missing setting is an error, because a machine-local folder is
    not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored-table jobs")
    folder = tempfile.mkdtemp(prefix="marginlens-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, "marginlens", f"{name}-{uuid.uuid4().hex[:12]}")
