"""Parallel JDBC reader for the shop database's order table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from basketlens.functions.text import to_snake_case

_ROWS_PER_FETCH = 50_000


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str = "OrderGroupId",
    connections: int = 16,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table partitioned by ranges of the integer ``partition_column``, with snake_case column names.

    Spark pushes downstream filters and projections down to the database. ``table`` and
    ``partition_column`` are interpolated into SQL unescaped, so they must come from configuration,
    never from user input. ``options`` holds additional JDBC options, such as credentials.
    """

    def read_jdbc(**source_options: object) -> DataFrame:
        return spark.read.load(
            format="jdbc",
            url=url,
            **{"fetchsize": _ROWS_PER_FETCH, **(options or {}), **source_options},
        )

    min_id, max_id = read_jdbc(
        query=f"SELECT MIN({partition_column}) AS low_id, MAX({partition_column}) AS high_id FROM {table}"
    ).first()
    if min_id is None:
        df = read_jdbc(dbtable=table)
    else:
        bounds = {"lowerBound": int(min_id), "upperBound": int(max_id)}
        df = read_jdbc(
            dbtable=table,
            partitionColumn=partition_column,
            numPartitions=connections,
            **bounds,
        )
    return df.toDF(*map(to_snake_case, df.columns))
