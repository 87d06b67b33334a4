"""Spark runtime helpers for shared scratch space, partitioning and size-limited broadcasts."""

from __future__ import annotations

import atexit
import pickle
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tuneprep.filesystem import input_bytes

# Typical size of a Parquet row group, the smallest unit of a file that one task can read.
ROW_GROUP_BYTES = 128 << 20

# Tasks below this on-disk input size or row count are not worth splitting further.
SMALL_TASK_BYTES = 32 << 20
SMALL_TASK_ROWS = 2000

MAX_BROADCAST_ROWS = 100_000
MAX_MODEL_BYTES = 1 << 30


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder, which is removed
    when the program ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tuneprep-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, label: str) -> DataFrame:
    """Stage ``df`` as Parquet. Like ``materialize``, but later reads benefit from column pruning."""
    staging_path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the block for reuse across writes. Partitions lost with an executor are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _is_small_input(df: DataFrame, bytes_per_core: int) -> bool:
    """Return whether ``df`` reads fewer files than there are cores, and less than ``bytes_per_core`` per core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(df, max_files=n_cores - 1)
    return size_bytes is not None and size_bytes < n_cores * bytes_per_core


def choose_partition_count(df: DataFrame) -> int:
    """Return the core count for small inputs, otherwise the larger of the core and shuffle partition counts."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        n_cores
        if shuffle_partitions <= n_cores or _is_small_input(df, SMALL_TASK_BYTES)
        else shuffle_partitions
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    An input with less than one row group per core would otherwise leave cores idle. Larger inputs and those
    not read from files are returned unchanged to avoid a shuffle.
    """
    return (
        df.repartition(choose_partition_count(df), *keys)
        if _is_small_input(df, ROW_GROUP_BYTES)
        else df
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a table of model parameters to the driver, failing fast if it exceeds ``max_rows`` rows."""
    table = df.coalesce(1).limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(
            f"{description} has more than {max_rows:,} rows, too many to hold in every worker"
        )
    return table


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast join hint if ``df`` has at most ``max_rows`` rows; otherwise return it unchanged."""
    rows = df.limit(max_rows + 1).toArrow()
    if rows.num_rows > max_rows:
        return df
    return broadcast(df.sparkSession.createDataFrame(rows, df.schema))


@dataclass(frozen=True)
class _PickledPayload:
    """Wrapper that unpickles to the object in ``payload``.

    The payload includes the object's class, which a plain broadcast would only pickle by reference.
    """

    payload: bytes

    def __reduce__(self):
        return pickle.loads, (self.payload,)


def broadcast_model(
    spark: SparkSession, model: object, max_bytes: int = MAX_MODEL_BYTES
) -> Broadcast:
    """Broadcast a tokenizer, model or encoder of at most ``max_bytes``, to be deserialised once per worker."""
    payload = cloudpickle.dumps(model)
    if len(payload) > max_bytes:
        raise ValueError(
            f"{type(model).__name__} is larger than {max_bytes:,} bytes; "
            "let it hold a path instead and load its weights from shared storage on first use"
        )
    return spark.sparkContext.broadcast(_PickledPayload(payload))
