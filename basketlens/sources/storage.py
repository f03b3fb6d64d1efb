"""Shared storage utilities: checkpoints, scratch paths and directory listings."""

from __future__ import annotations

import posixpath
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    count,
    lit,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

_FIELD_BYTES = 16
_NUMBER_BYTES = 8
_OBSERVATION_NAME = "stored_rows"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Metrics collected so far for each checkpointed DataFrame.
_materialized_stats: WeakKeyDictionary[DataFrame, dict[str, int]] = WeakKeyDictionary()
# Checkpoint directory of each checkpointed DataFrame.
_storage_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Per-session stack of settings saved by active ``releasing_shuffles`` contexts. Threads may exit in any order.
_previous_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)
_cleanup_lock = threading.Lock()
# Checkpoint directories created in the innermost active ``temporary_tables`` context.
_temporary_tables: ContextVar[list[str] | None] = ContextVar(
    "temporary_tables", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out: on a cluster, no temporary folder is visible to
    all executors or outlives them.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="basketlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return posixpath.join(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value within a row, in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(0),
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = array_size(value).cast("long") * _NUMBER_BYTES
    elif isinstance(data_type, ArrayType):
        zero = lit(0).cast("long")
        payload_bytes = aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        payload_bytes = octet_length(value.cast("string"))
    else:
        return lit(_FIELD_BYTES)
    return zeroifnull(payload_bytes).cast("long") + _FIELD_BYTES


def _total_bytes(df: DataFrame, metric: str) -> Column:
    if metric == "rows":
        return count("*").alias(metric)
    return F.sum(
        sum(
            _estimate_value_bytes(col(f"`{field.name}`"), field.dataType)
            for field in df.schema
        )
    ).alias(metric)


def _checkpoint(df: DataFrame, *requested_metrics: str) -> DataFrame:
    """Checkpoint ``df`` unless it is already checkpointed, collecting the requested metrics during the write."""
    if df not in _materialized_stats:
        get_shared_dir(df.sparkSession)
        metric_names = sorted({"rows", *requested_metrics})
        observed_df = df.observe(
            _OBSERVATION_NAME, *(_total_bytes(df, name) for name in metric_names)
        )
        df = observed_df.checkpoint()
        _storage_paths[df] = (
            df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        if (temp_paths := _temporary_tables.get()) is not None:
            temp_paths.append(_storage_paths[df])
        # Read metrics from the plan: an Observation blocks on a listener event that a busy session may drop.
        metrics = (
            observed_df._jdf.queryExecution().observedMetrics().get(_OBSERVATION_NAME)
        )
        _materialized_stats[df] = (
            {name: metrics.get().get(i) for i, name in enumerate(metric_names)}
            if metrics.isDefined()
            else {}
        )
    if missing_metrics := [
        name for name in requested_metrics if name not in _materialized_stats[df]
    ]:
        _materialized_stats[df] |= (
            df.agg(*(_total_bytes(df, name) for name in missing_metrics))
            .first()
            .asDict()
        )
    return df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in this context. Retries do not need them after a checkpoint."""
    with _cleanup_lock:
        _previous_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(
                _SHUFFLE_CLEANUP_CONF, _previous_cleanup_settings[spark].pop()
            )


def _delete_checkpoint(spark: SparkSession, checkpoint_dir: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the checkpoints that this thread and its concurrent steps created in this context.

    Yields a ``materialize`` function for results that must outlive the context.
    """
    outer_context, temp_paths = copy_context(), []
    token = _temporary_tables.set(temp_paths)
    try:
        yield lambda df: outer_context.copy().run(materialize, df.select("*"))
    finally:
        _temporary_tables.reset(token)
        for checkpoint_dir in temp_paths:
            _delete_checkpoint(spark, checkpoint_dir)


def materialize_and_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then delete its intermediate checkpoints and shuffle files."""
    with temporary_tables(spark) as materialize_result, releasing_shuffles(spark):
        return materialize_result(build())


class IterationCheckpoint:
    """Checkpoints the state of an iterative algorithm, keeping only the latest version on disk."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, which may depend on the previous version, then delete the previous checkpoint."""
        checkpointed_df = materialize(df.select("*"))
        if self._folder is not None:
            _delete_checkpoint(df.sparkSession, self._folder)
        self._folder = _storage_paths[checkpointed_df]
        return checkpointed_df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and checkpoint it to the shared directory, so it survives executor loss."""
    return _checkpoint(df)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    checkpointed_df = _checkpoint(df, "rows")
    return checkpointed_df, _materialized_stats[checkpointed_df]["rows"]


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its estimated size in bytes."""
    checkpointed_df = _checkpoint(df, "bytes")
    return checkpointed_df, _materialized_stats[checkpointed_df]["bytes"] or 0


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, on any file system that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [match.getPath().toString() for match in matches or []]


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return bool(glob_paths(spark, posixpath.join(path, "_SUCCESS")))


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` does not exist."""
    if not glob_paths(spark, path):
        raise FileNotFoundError(f"no such file or folder: {path}")
