"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from curbtime.session import default_settings, is_local
from curbtime.storage.folders import Folder, literal_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="curbtime-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_dir()


def new_workspace(spark: SparkSession, label: str) -> str:
    """Return an unused path under the checkpoint root, cleaned up on application exit."""
    return (
        Folder(spark, get_checkpoint_root(spark)).add_temporary(f"{label}-") + "/work"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch table and read it back, releasing upstream shuffle files.

    Unlike a checkpoint, the table supports column pruning and gives the planner an accurate size.
    """
    spark = df.sparkSession
    path = new_workspace(spark, label)
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(literal_path(path))


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage. The checkpoint survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_root(df.sparkSession))
    return df.checkpoint()
