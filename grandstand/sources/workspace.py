"""Materialize intermediate results in shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from grandstand.sources.tables import store

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Opening a small file takes about as long as parsing this much JSON.
FILE_OPEN_COST = "64k"
# The JVM interprets methods with more bytecode than this instead of JIT-compiling them.
HUGE_METHOD_LIMIT_BYTES = "8000"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="grandstand-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint that survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark SQL setting for the duration of the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete an action's shuffle files as soon as it finishes. Intended for actions whose result is stored."""
    return session_setting(spark, SHUFFLE_CLEANUP, "true")


def small_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Pack more small files into each task. The default open cost of 4 MB limits a task to 32 files."""
    return session_setting(spark, "spark.sql.files.openCostInBytes", FILE_OPEN_COST)


def codegen_method_limit(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable whole-stage codegen for stages whose generated method is too large for the JVM to JIT-compile."""
    return session_setting(
        spark, "spark.sql.codegen.hugeMethodLimit", HUGE_METHOD_LIMIT_BYTES
    )


def materialize_columns(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet so that readers of a wide DataFrame benefit from column pruning."""
    with eager_shuffle_cleanup(df.sparkSession):
        return store(df, new_temp_path(df.sparkSession, "columns"))
