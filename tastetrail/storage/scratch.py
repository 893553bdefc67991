"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tastetrail.errors import ConfigError
from tastetrail.session import settings
from tastetrail.storage.location import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Once a DataFrame is written, its shuffle files only waste executor disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder; only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if scratch_root is None:
        if sc.master.partition("[")[0] != "local":
            raise ConfigError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        scratch_root = _create_folder(spark, tempfile.gettempdir())
    if checkpoint_dir is None:
        sc.setCheckpointDir(scratch_root)
    return scratch_root


def _create_folder(spark: SparkSession, parent_dir: str) -> str:
    folder = Location(spark, parent_dir) / f"tastetrail-{uuid.uuid4().hex}"
    folder.create_temporary()
    return folder.path


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch folder that is deleted on application exit."""
    return _create_folder(spark, _get_scratch_root(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, truncating its lineage so downstream steps do not recompute it."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and also return named metrics observed in the same pass."""
    observation = Observation()
    return materialize(df.observe(observation, *metrics)), observation.get


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but via Parquet so the optimiser gets accurate size statistics.

    A checkpoint inherits its plan's size estimate, which multiplies with each iterative self-join.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
