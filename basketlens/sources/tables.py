"""Readers and writers for Parquet and CSV tables.

Each writer takes an output directory and a table name. It overwrites that table and leaves the rest
of the directory untouched.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketlens.concurrency import run_concurrently

MAX_STOP_WORDS = 10_000

_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# With the default null marker, the reader would also parse the quoted empty string "" as null.
_UNUSED_NULL_MARKER = "\x00"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archive of text files as ``(file_name, line_no, line_text)``.

    Text compresses so well that an archive may be too small to split yet still slow to parse.
    The lines are repartitioned only if there are fewer partitions than cores.
    """
    lines_df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        lines_df
        if lines_df.rdd.getNumPartitions() >= parallelism
        else lines_df.repartition(parallelism, "file_name", "line_no")
    )


def collect_stop_words(words_df: DataFrame) -> list[str]:
    """Collect the ``word`` column into a sorted list, which the text operators inline in their query plans."""
    rows = words_df.select("word").dropna().take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"a stop list holds at most {MAX_STOP_WORDS} words")
    return sorted(row.word for row in rows)


def write_parquet(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Snappy-compressed Parquet and return a DataFrame that reads the output."""
    path = posixpath.join(folder, name)
    df.write.parquet(path, mode="overwrite", compression="snappy")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as CSV with a header and return a DataFrame that reads the output.

    Preserves surrounding whitespace, line breaks and the distinction between null and empty strings.
    For a sorted table, the part file names follow the sort order.
    """
    path = posixpath.join(folder, name)
    writer = df.write.options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **_CSV_FORMAT
    )
    writer.csv(path, mode="overwrite")
    return read_csv(df.sparkSession, path, df.schema, line_breaks=True)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV with a header, as strings unless a schema is given. ``line_breaks`` makes files non-splittable."""
    reader = spark.read.options(nullValue=_UNUSED_NULL_MARKER, **_CSV_FORMAT)
    return (
        reader.options(multiLine=True, lineSep="\n") if line_breaks else reader
    ).csv(path, schema)


def write_tables(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    folder: str,
    writer: Callable[[DataFrame, str, str], DataFrame] = write_parquet,
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, and return the written tables by name."""

    def build_and_write(name: str) -> DataFrame:
        return writer(builders[name](), folder, name)

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, *(partial(build_and_write, name) for name in builders)
            ),
        )
    )


def load_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Load Parquet tables written by an earlier run."""
    return {name: spark.read.parquet(posixpath.join(folder, name)) for name in names}
