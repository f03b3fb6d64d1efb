"""Tables that are updated incrementally from a stream of order lines.

Orders can arrive months late, so no job sets a watermark and late data is never dropped. State is
keyed by line, order or aggregation group, never held as a per-customer list, so a high-volume
customer cannot overload a task.
"""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_add,
    date_sub,
    desc,
    explode,
    month,
    sequence,
    sort_array,
    struct,
    to_date,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from basketlens import limits
from basketlens.functions.dates import coalesce_to_epoch
from basketlens.functions.numbers import hash_bucket, rounded_sum, sum_or_zero
from basketlens.operators.cleaning import filter_purchases, filter_valid_lines
from basketlens.operators.interactions import interaction_scores
from basketlens.operators.joins import lookup_join
from basketlens.operators.products import TRENDING_DAYS
from basketlens.operators.ranking import top_k_per_group
from basketlens.operators.sales import monthly_sales
from basketlens.recommenders.hybrid import NUM_BEST_SELLERS, HISTORY_LENGTH
from basketlens.schema import (
    CUSTOMER_ID_COL,
    ITEM_ID_COL,
    LINE_ID_COL,
    ORDER_ID_COL,
    ORDER_TIME_COL,
)
from basketlens.sources.storage import materialize, require_path
from basketlens.streaming.sinks import NO_AGE_LIMIT, UpsertTable, start

_PROFILE_PARTITIONS = 256

STREAM_COLUMNS = {
    LINE_ID_COL: "bigint",
    ORDER_ID_COL: "bigint",
    CUSTOMER_ID_COL: "string",
    ITEM_ID_COL: "string",
    "quantity": "double",
    "extended_price": "double",
    ORDER_TIME_COL: "timestamp_ntz",
    "order_status": "string",
}


def read_order_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream order lines from the Parquet files that arrive in ``input_dir``."""
    require_path(spark, input_dir)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch).option(
        "maxFileAge", NO_AGE_LIMIT
    )
    return reader.schema(", ".join(map(" ".join, STREAM_COLUMNS.items()))).parquet(
        input_dir
    )


class StreamingTable(ABC):
    """Base class for a keyed table under ``output`` that is updated from a stream of order lines."""

    name: str
    keys: Sequence[str]

    def __init__(
        self, spark: SparkSession, output: str, part: Column | int = 0
    ) -> None:
        self._output = output
        self.table = UpsertTable(
            spark, posixpath.join(output, self.name), self.keys, part=part
        )

    @abstractmethod
    def changes(self, lines_df: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``store``."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch into the table."""
        self.table.upsert(batch_df, batch_id)

    def start(self, lines_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query over ``lines_df``."""
        return start(self.changes(lines_df), self.store, self._output, self.name, every)

    def read(self) -> DataFrame | None:
        """Return the table as of the last committed batch, or None if there is none yet."""
        return self.table.read()


class MonthlySales(StreamingTable):
    """Line count and revenue per month. Lines are deduplicated by id, and late lines count toward their order month."""

    name, keys = "monthly_sales", ["order_month"]

    def changes(self, lines_df: DataFrame) -> DataFrame:
        return monthly_sales(
            filter_valid_lines(lines_df)
            .select(LINE_ID_COL, ORDER_TIME_COL, "extended_price")
            .dropDuplicates([LINE_ID_COL])
        )


class Interactions(StreamingTable):
    """Feedback score, units and spend per customer and item."""

    name, keys = "interactions", [CUSTOMER_ID_COL, ITEM_ID_COL]

    def changes(self, lines_df: DataFrame) -> DataFrame:
        return interaction_scores(filter_purchases(lines_df))


class TrendingItems(StreamingTable):
    """Best sellers over the trailing 30-day window ending on each trading day.

    The streaming state holds units per day and item. Each micro-batch recomputes only the rankings
    whose window contains an updated day.
    """

    name, keys = "trending_items", ["as_of_date", "rank"]

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        year_month = year("day") * 100 + month("day")
        self._daily = UpsertTable(
            spark,
            posixpath.join(output, "daily_units"),
            ["day", ITEM_ID_COL],
            part=year_month,
        )

    def changes(self, lines_df: DataFrame) -> DataFrame:
        valid_df = filter_valid_lines(lines_df).dropna(
            subset=[ORDER_TIME_COL, ITEM_ID_COL]
        )
        return valid_df.groupBy(to_date(ORDER_TIME_COL).alias("day"), ITEM_ID_COL).agg(
            sum_or_zero("quantity").alias("units")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        self._daily.upsert(batch_df, batch_id)
        offset_days = TRENDING_DAYS - 1
        required_days = explode(
            sequence(date_sub("day", offset_days), date_add("day", offset_days))
        ).alias("day")
        daily_df = materialize(
            self._daily.read(
                batch_id + 1,
                batch_df.select("day").distinct().select(required_days).distinct(),
            )
        )

        window_ends = explode(sequence("day", date_add("day", offset_days))).alias(
            "as_of_date"
        )
        trading_days_df = daily_df.select(col("day").alias("as_of_date")).distinct()
        affected_dates_df = (
            batch_df.select("day")
            .distinct()
            .select(window_ends)
            .intersect(trading_days_df)
        )
        # Each item has at most one row per day. Partition by item to explode and aggregate without another shuffle.
        by_item_df = daily_df.repartition(
            limits.default_partition_count(daily_df), ITEM_ID_COL
        )
        totals_df = (
            lookup_join(
                by_item_df.select(window_ends, ITEM_ID_COL, "units"),
                affected_dates_df,
                "as_of_date",
                "left_semi",
            )
            .groupBy("as_of_date", ITEM_ID_COL)
            .agg(rounded_sum("units").alias("units"))
        )
        top_items_df = top_k_per_group(
            totals_df, ["as_of_date"], [desc("units"), ITEM_ID_COL], NUM_BEST_SELLERS
        )
        self.table.upsert(
            top_items_df.select(*self.keys, ITEM_ID_COL, "units"), batch_id
        )


class CustomerProfiles(StreamingTable):
    """Last purchase time, distinct order count, spend and most recent items (oldest first) per customer.

    The stream emits a marker row for the first occurrence of each order. Each micro-batch adds its
    totals to the existing profiles of its customers and keeps the most recent lines from both.
    """

    name, keys = "customer_profiles", [CUSTOMER_ID_COL]

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(
            spark, output, hash_bucket(_PROFILE_PARTITIONS, CUSTOMER_ID_COL)
        )

    def changes(self, lines_df: DataFrame) -> DataFrame:
        purchases_df = filter_purchases(lines_df)
        new_orders_df = (
            purchases_df.select(CUSTOMER_ID_COL, ORDER_ID_COL).dropna().dropDuplicates()
        )
        new_lines_df = purchases_df.select(
            CUSTOMER_ID_COL, LINE_ID_COL, ITEM_ID_COL, ORDER_TIME_COL, "extended_price"
        )
        return new_lines_df.unionByName(new_orders_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        line_struct = struct(
            coalesce_to_epoch(ORDER_TIME_COL).alias("time"), LINE_ID_COL, ITEM_ID_COL
        )
        partial_profiles_df = materialize(
            batch_df.select(
                CUSTOMER_ID_COL,
                col(ORDER_TIME_COL).alias("last_purchase"),
                col(ORDER_ID_COL).isNotNull().cast("long").alias("frequency"),
                col("extended_price").alias("spend"),
                when(col(ITEM_ID_COL).isNotNull(), array(line_struct)).alias("recent"),
            )
        )
        existing_df = self.table.read(
            batch_id, partial_profiles_df.select(CUSTOMER_ID_COL).distinct()
        )
        if existing_df is not None:
            partial_profiles_df = partial_profiles_df.unionByName(existing_df)

        totals_df = partial_profiles_df.groupBy(CUSTOMER_ID_COL).agg(
            F.max("last_purchase").alias("last_purchase"),
            F.sum("frequency").alias("frequency"),
            sum_or_zero("spend").alias("spend"),
        )
        lines_df = partial_profiles_df.select(
            CUSTOMER_ID_COL, explode("recent").alias("line")
        )
        latest_lines_df = top_k_per_group(
            lines_df, [CUSTOMER_ID_COL], [desc("line")], HISTORY_LENGTH
        )
        history_df = latest_lines_df.groupBy(CUSTOMER_ID_COL).agg(
            sort_array(collect_list("line")).alias("recent")
        )
        self.table.upsert(
            totals_df.join(history_df.hint("merge"), CUSTOMER_ID_COL), batch_id
        )

    def read(self) -> DataFrame | None:
        profiles_df = self.table.read()
        if profiles_df is None:
            return None
        return profiles_df.select(
            CUSTOMER_ID_COL,
            "last_purchase",
            "frequency",
            F.round("spend", 2).alias("monetary"),
            col(f"recent.{ITEM_ID_COL}").alias("recent_items"),
        )
