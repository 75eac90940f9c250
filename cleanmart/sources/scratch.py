"""Scratch space in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from contextlib import AbstractContextManager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cleanmart.session import freeing_shuffles
from cleanmart.sources.files import interim_subfolder, make_temporary_folder

# zstd halves the size of hex IDs, which dominate fact table storage and Snappy cannot compress.
PARQUET_CODEC = "zstd"


def get_shared_folder(spark: SparkSession) -> str:
    """Find the folder that all executors can reach: the one named in ``spark.checkpoint.dir``.

    Only a single-machine session may do without, and falls back on its temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"


@cache
def _get_session_folder(spark: SparkSession, parent: str) -> str:
    session_dir = f"{parent}/cleanmart-{uuid.uuid4().hex}"
    make_temporary_folder(spark, session_dir)
    return session_dir


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique shared scratch path that is cleaned up when the application exits."""
    return f"{_get_session_folder(spark, get_shared_folder(spark))}/{uuid.uuid4().hex}"


def interim_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a shared directory for intermediate results, deleted when the context exits."""
    return interim_subfolder(
        spark, _get_session_folder(spark, get_shared_folder(spark))
    )


def materialize(df: DataFrame, parent: str | None = None) -> DataFrame:
    """Write ``df`` to scratch space, or under the temp directory ``parent``, and read it back.

    This truncates the lineage in a way that survives executor loss, lets multiple consumers
    share one computation, and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    location = f"{parent}/{uuid.uuid4().hex}" if parent else new_scratch_folder(spark)
    with freeing_shuffles(spark):
        df.write.parquet(location, compression=PARQUET_CODEC)
    return spark.read.schema(df.schema).parquet(location)
