"""Spark session setup and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cap the size of generated methods, since the JVM doesn't JIT-compile larger ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming and iterative jobs rerun more stages than the default 100 cache entries can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike the default INT96, this type has statistics, so filters on load time skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for these jobs. The settings don't affect job results."""
    builder = SparkSession.builder.appName("lodgelens").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lodgelens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    app_dir = f"{get_shared_folder(spark).rstrip('/')}/lodgelens/{spark.sparkContext.applicationId}"
    return f"{app_dir}/{prefix}_{uuid.uuid4().hex}"
