"""Streaming ingestion of dump files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketlens.jobs.dumps import parse_dump
from basketlens.schema import DUMP_MEASURES, DUMP_STRING_COLUMNS, ORDER_TIME_COL
from basketlens.sources.storage import require_path
from basketlens.sources.text_files import FILE, LINE_NO, number_lines, with_origin
from basketlens.streaming.sinks import NO_AGE_LIMIT, AppendTable, start

_SCHEMA = ", ".join(
    [f"{name} string" for name in (FILE, *DUMP_STRING_COLUMNS)]
    + [f"{name} double" for name in DUMP_MEASURES]
    + [f"{ORDER_TIME_COL} timestamp_ntz"]
)


class DumpIngest:
    """Watches a directory and appends each new dump file to the typed table ``dump_lines`` exactly once.

    Files must arrive atomically, for example by being moved into the directory.
    """

    name = "dump_lines"

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark, self._output = spark, output
        self.table = AppendTable(spark, posixpath.join(output, self.name), _SCHEMA)

    def start(
        self, input_dir: str, files_per_batch: int = 1000, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query that watches ``input_dir``."""
        require_path(self._spark, input_dir)
        reader = self._spark.readStream.option(
            "maxFilesPerTrigger", files_per_batch
        ).option("maxFileAge", NO_AGE_LIMIT)
        return start(
            with_origin(reader.text(input_dir)),
            self.store,
            self._output,
            self.name,
            every,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Parse each file in a micro-batch using its own column layout, and append the rows."""
        self.table.append(parse_dump(number_lines(batch_df)).drop(LINE_NO), batch_id)

    def read(self) -> DataFrame:
        """Return the lines ingested so far, with their source file names."""
        return self.table.read()
