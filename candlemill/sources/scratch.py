"""Scratch storage for intermediate results that survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from candlemill.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder, which is removed
    when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = _get_temp_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _get_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="candlemill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, which defaults to the shared directory."""
    return folders.join(
        parent or get_shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so it can be reused without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``materialize``, but use Parquet for smaller files and column and row group pruning."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, purpose))


def materialize_numeric_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``materialize_parquet``, but skip dictionary encoding for high-cardinality numbers."""
    options = {"parquet.enable.dictionary": "false"}
    return _write_and_read(df, new_scratch_path(df.sparkSession, purpose), **options)


@dataclass(frozen=True)
class ScratchWorkspace:
    """A scratch directory for intermediate tables that are not needed after their job ends."""

    path: str

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame for the lifetime of the workspace."""
        return _write_and_read(df, folders.join(self.path, uuid.uuid4().hex))


@contextmanager
def workspace(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[ScratchWorkspace]:
    """Create a scratch workspace, and delete it and its tables on exit."""
    scratch_dir = new_scratch_path(spark, purpose, parent)
    folders.make_folder(spark, scratch_dir)
    try:
        yield ScratchWorkspace(scratch_dir)
    finally:
        fs, hadoop_path = folders.resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def _write_and_read(df: DataFrame, path: str, **options: str) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
