"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Nothing is kept on an executor's own disk, so a job survives the loss of any executor.
"""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.folders import escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(
            checkpoint_dir or tempfile.mkdtemp(prefix="fleetlens-")
        )
    return context.getCheckpointDir()


def get_scratch_folder(spark: SparkSession, name: str) -> str:
    """Return the path of `name` under the shared checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage, for plans that reuse it."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, for iterative self-joins.

    A checkpoint (see `materialize`) retains Spark's size estimate, which every join multiplies.
    After a dozen iterations, planning alone takes minutes. A written table reports its actual size.
    """
    path = get_scratch_folder(df.sparkSession, f"rows_{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
