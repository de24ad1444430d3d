"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from commitlake.sources.files import Folder

# Session config key under which ``temporary_scratch`` stores its folder path.
_RUN_FOLDER_CONF_KEY = "spark.commitlake.runFolder"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    parent = spark.conf.get(_RUN_FOLDER_CONF_KEY, None) or _get_shared_folder(spark)
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession, apart: bool = False) -> Iterator[None]:
    """Store the session's intermediate results in a temporary subfolder that is deleted on exit.

    DataFrames created inside the block may read from that folder, so they must be consumed before it exits.
    A nested block reuses the outer block's folder unless ``apart`` is True.
    """
    outer_folder = spark.conf.get(_RUN_FOLDER_CONF_KEY, None)
    if outer_folder and not apart:
        yield
        return
    with Folder(spark, _get_shared_folder(spark)).temporary_child() as folder:
        spark.conf.set(_RUN_FOLDER_CONF_KEY, folder)
        try:
            yield
        finally:
            spark.conf.set(_RUN_FOLDER_CONF_KEY, outer_folder or "")


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed once and survives executor loss.

    This truncates the lineage, gives the planner accurate size statistics so it can broadcast small results,
    and enables column pruning downstream. ``compression`` overrides the session's codec.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_count(
    df: DataFrame, count_expr: str = "count(*)"
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and compute the SQL aggregate ``count_expr`` in the same pass (0 for empty input)."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.expr(count_expr).alias("count"))
    )
    return materialized_df, observation.get["count"] or 0


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master == "local" or sc.master.startswith(("local[", "local-cluster[")):
        return _get_local_folder()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


@functools.cache
def _get_local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="commitlake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
