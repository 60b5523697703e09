"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimforge.session import session_config

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session may leave the setting out and gets a temporary folder. A cluster may not, as no
    folder of a single machine is visible to all executors.
    """
    context = spark.sparkContext
    with _checkpoint_dir_lock:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(
                spark.conf.get(CHECKPOINT_SETTING, None)
                or _create_local_checkpoint_dir(context.master)
            )
        return context.getCheckpointDir()


def _create_local_checkpoint_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors of {master} can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="claimforge-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` eagerly, truncating its lineage. All columns are stored, so drop unused ones first."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Call :func:`materialize` and count the rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, F.expr("count(*) AS rows")))
    return materialized_df, observation.get["rows"]


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, for results that are large or benefit from column pruning.

    Upstream shuffle files are removed immediately, so a pipeline only needs disk space for its largest step.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "table")
    with session_config(spark, SHUFFLE_CLEANUP_CONFIG):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitioned(df: DataFrame, column: str) -> DataFrame:
    """Materialize ``df`` as Parquet partitioned by ``column`` to enable partition pruning."""
    path = new_scratch_path(df.sparkSession, f"by-{column}")
    df.write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
