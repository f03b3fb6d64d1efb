"""Persist intermediate tables so that an interrupted job can resume."""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from basketlens.sources.storage import is_write_complete, materialize, require_path
from basketlens.sources.tables import write_parquet

# A stage store takes a table name and a builder function, and returns the materialized table.
StageStore = Callable[[str, Callable[[], DataFrame]], DataFrame]


def checkpointed(_name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Build and checkpoint a table. This is the stage store for jobs that do not need to resume."""
    return materialize(build())


def create_resumable_store(spark: SparkSession, base_dir: str) -> StageStore:
    """Return a stage store that builds a table only if ``base_dir`` has no complete copy of it."""

    def load_or_build(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = posixpath.join(base_dir, name)
        return (
            spark.read.parquet(path)
            if is_write_complete(spark, path)
            else write_parquet(build(), base_dir, name)
        )

    return load_or_build


def compute_input_fingerprint(
    spark: SparkSession, path: str, *parameters: object
) -> str:
    """Return a short hash of the files at ``path`` and the parameters, so changed input never reuses stale stages.

    Only file metadata is read: paths, sizes and modification times.
    """
    require_path(spark, path)
    files_df = spark.read.format("binaryFile").load(path)
    metadata_hash = files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return hashlib.sha256(repr((metadata_hash, parameters)).encode()).hexdigest()[:16]
