"""Materialize intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flowwarden.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    with _shared_folder_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="flowwarden-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, job_name: str, output_folder: str | None = None
) -> str:
    """Return ``output_folder`` if set, otherwise a unique path for the job under the shared folder."""
    return (
        output_folder
        or f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder for data that is only needed while this application runs."""
    return files.make_scratch_folder(spark, get_shared_folder(spark))


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint. Best for narrow DataFrames."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan with few files across all cores before several expensive passes.

    Parquet cannot be split within a row group, so such a scan may run on a single core. A scan with more
    partitions than cores is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.rdd.getNumPartitions() > parallelism
        or 2 * len(df.inputFiles()) > parallelism
    ):
        return df
    return checkpoint_df(df.repartition(parallelism))


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(
        files.literal_path(f"{folder}/rows")
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a scratch Parquet table so that later reads benefit from column pruning."""
    return _materialize_to_parquet(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``stage``, but delete the files on exit so that they do not accumulate in a long-running stream."""
    with files.temporary_folder(
        rows.sparkSession, get_shared_folder(rows.sparkSession)
    ) as folder:
        yield _materialize_to_parquet(rows, folder)
