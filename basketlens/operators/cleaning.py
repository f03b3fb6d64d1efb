"""Standardize, filter and clean order lines."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    nanvl,
    posexplode,
    struct,
    try_divide,
    when,
)

from basketlens.functions.dates import EPOCH
from basketlens.functions.numbers import sum_or_zero
from basketlens.functions.parsing import parse_number, parse_timestamp
from basketlens.functions.text import split_first_word, strip, to_snake_case
from basketlens.operators.features import add_calendar_features
from basketlens.operators.quantiles import compute_quantile
from basketlens.operators.ranking import Ordering, first_per_group
from basketlens.schema import (
    CUSTOMER_ID_COL,
    ITEM_ID_COL,
    LINE_ID_COL,
    ORDER_ID_COL,
    SOLD_STATUSES,
    ORDER_TIME_COL,
    VALID_STATUSES,
    require_columns,
)

# Default values for nulls in the order lines used as recommender input.
LINE_DEFAULTS = {
    CUSTOMER_ID_COL: "0",
    ITEM_ID_COL: "Unknown",
    "product_name": "Unknown",
    "quantity": 0.0,
    "placed_price": 0.0,
    "list_price": 0.0,
    "extended_price": 0.0,
    "order_status": "Unknown",
    ORDER_TIME_COL: EPOCH,
}

OUTLIER_QUANTILE = 0.99


def standardize_columns(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select ``columns`` if given, apply the ``rename`` mapping and convert the other names to snake_case."""
    selected = df.select(*columns) if columns else df
    return selected.toDF(
        *((rename or {}).get(name, to_snake_case(name)) for name in selected.columns)
    )


def split_merged_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Split each column named ``A B`` into columns ``A`` and ``B`` at the first run of whitespace."""
    for name in names:
        parts = split_first_word(strip(name))
        df = df.withColumns(
            {
                new_name: get(parts, i)
                for i, new_name in enumerate(name.split(maxsplit=1))
            }
        ).drop(name)
    return df


def drop_separator_rows(df: DataFrame, column: str = ORDER_ID_COL) -> DataFrame:
    """Drop dashed separator rows, identified by a hyphen in ``column``. Rows where it is null are kept."""
    return df.filter(~coalesce(col(column).contains("-"), lit(False)))


def coerce_numeric(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Cast the given columns, if present, to double. Unparseable strings and NaN become null."""
    dtypes = dict(df.dtypes)

    def to_double(name: str) -> Column:
        value = col(name)
        return (
            parse_number(value)
            if dtypes[name] == "string"
            else nanvl(value.cast("double"), lit(None))
        )

    return df.withColumns({name: to_double(name) for name in names if name in dtypes})


def coerce_timestamp(df: DataFrame, name: str = ORDER_TIME_COL) -> DataFrame:
    """Cast the column, if present, to ``timestamp_ntz``. Unparseable strings become null."""
    data_type = dict(df.dtypes).get(name)
    if data_type is None:
        return df
    value = col(name)
    return df.withColumn(
        name,
        (
            parse_timestamp(value)
            if data_type == "string"
            else value.cast("timestamp_ntz")
        ),
    )


def parse_raw_fields(
    raw_df: DataFrame,
    numeric_cols: Iterable[str],
    null_values: Sequence[str] = ("", "NULL"),
) -> DataFrame:
    """Convert column names to snake_case, parse numbers and the order time, and replace ``null_values`` with null."""
    typed_df = coerce_timestamp(
        coerce_numeric(standardize_columns(raw_df), numeric_cols)
    )
    string_cols = [name for name, dtype in typed_df.dtypes if dtype == "string"]
    return typed_df.replace(list(null_values), None, string_cols)


def normalize_strings(
    df: DataFrame, trim: Iterable[str], upper: Iterable[str] = ()
) -> DataFrame:
    """Trim the ``trim`` columns and uppercase the ``upper`` columns, if present. Nulls are preserved."""
    trimmed = df.withColumns({name: strip(name) for name in trim if name in df.columns})
    return trimmed.withColumns(
        {name: F.upper(name) for name in upper if name in df.columns}
    )


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, object] = LINE_DEFAULTS
) -> DataFrame:
    """Fill nulls with ``defaults``, preserving column types and skipping missing columns."""
    return df.withColumns(
        {
            name: coalesce(name, lit(defaults[name]).cast(dtype))
            for name, dtype in df.dtypes
            if name in defaults
        }
    )


def filter_valid_lines(
    lines: DataFrame, statuses: Sequence[str] = VALID_STATUSES
) -> DataFrame:
    """Return lines whose status exactly matches one of ``statuses``."""
    return lines.filter(col("order_status").isin(list(statuses)))


def filter_purchases(lines: DataFrame) -> DataFrame:
    """Return valid lines with non-null customer and item ids."""
    return filter_valid_lines(lines).filter(
        col(CUSTOMER_ID_COL).isNotNull() & col(ITEM_ID_COL).isNotNull()
    )


def filter_sold_lines(lines: DataFrame) -> DataFrame:
    """Return completed or shipped lines with non-null customer and item ids and a positive quantity."""
    return filter_valid_lines(lines, SOLD_STATUSES).filter(
        col(CUSTOMER_ID_COL).isNotNull()
        & col(ITEM_ID_COL).isNotNull()
        & (col("quantity") > 0)
    )


@dataclass(frozen=True)
class CleaningRule:
    """A named filter that retains the lines for which the ``keeps`` predicate is true."""

    name: str
    keeps: Column
    cutoff: float | None = None


def _filter_by_rules(lines: DataFrame, rules: Sequence[CleaningRule]) -> DataFrame:
    return lines.filter(reduce(and_, (rule.keeps for rule in rules)))


def _get_dedup_keys(lines: DataFrame) -> list[str]:
    return [
        name
        for name in (ORDER_ID_COL, CUSTOMER_ID_COL, ITEM_ID_COL)
        if name in lines.columns
    ]


def fit_cleaning_rules(
    lines: DataFrame,
    statuses: Sequence[str] | None = None,
    quantile: float = OUTLIER_QUANTILE,
    exact: bool = True,
) -> list[CleaningRule]:
    """Return the cleaning rules in the order they apply, with outlier cutoffs fitted on ``lines``.

    Each cutoff is a quantile of the lines that pass all preceding rules, so the price cutoff depends on
    the quantity cutoff. ``exact=False`` uses approximate quantiles for both.
    """
    require_columns(lines, [CUSTOMER_ID_COL, ITEM_ID_COL, "quantity", "placed_price"])
    rules = (
        [CleaningRule("status", col("order_status").isin(list(statuses)))]
        if statuses
        else []
    )
    rules += [
        CleaningRule("missing_customer", col(CUSTOMER_ID_COL).isNotNull()),
        CleaningRule("missing_item", col(ITEM_ID_COL).isNotNull()),
        CleaningRule("missing_quantity", col("quantity").isNotNull()),
        CleaningRule("missing_price", col("placed_price").isNotNull()),
        CleaningRule(
            "out_of_range", (col("quantity") > 0) & (col("placed_price") >= 0)
        ),
    ]
    for name, column in (
        ("quantity_outlier", "quantity"),
        ("price_outlier", "placed_price"),
    ):
        cutoff = compute_quantile(
            _filter_by_rules(lines, rules), column, quantile, exact
        )
        rules.append(CleaningRule(name, col(column) <= lit(cutoff), cutoff))
    return rules


def apply_cleaning_rules(
    lines: DataFrame, rules: Sequence[CleaningRule], order: Ordering = (LINE_ID_COL,)
) -> DataFrame:
    """Filter by ``rules``, deduplicate, normalize strings and add calendar features.

    Deduplication keeps the first line, sorted by ``order``, for each order id, customer and item.
    """
    deduped = first_per_group(
        _filter_by_rules(lines, rules), _get_dedup_keys(lines), order
    )
    normalized = normalize_strings(
        deduped, trim=["product_name", "market_id"], upper=["market_id"]
    )
    return (
        add_calendar_features(
            normalized, ["order_year", "order_month", "order_dayofweek"]
        )
        if ORDER_TIME_COL in normalized.columns
        else normalized
    )


def clean_lines(
    lines: DataFrame,
    statuses: Sequence[str] | None = None,
    order: Ordering = (LINE_ID_COL,),
) -> DataFrame:
    """Fit the cleaning rules on typed lines and apply them."""
    return apply_cleaning_rules(lines, fit_cleaning_rules(lines, statuses), order)


def cleaning_audit(lines: DataFrame, rules: Sequence[CleaningRule]) -> DataFrame:
    """Count input, removed and output rows for each rule and the final deduplication in a single scan."""
    steps = [(rule.name, rule.cutoff) for rule in rules] + [("duplicate", None)]
    first_failed_rule = coalesce(
        *(when(~coalesce(rule.keeps, lit(False)), i) for i, rule in enumerate(rules))
    )
    # Rejected lines collapse into one group per rule, so only the keys of valid lines are shuffled.
    group_counts = (
        lines.withColumn("_broken", first_failed_rule)
        .groupBy(
            "_broken", when(col("_broken").isNull(), struct(*_get_dedup_keys(lines)))
        )
        .agg(count("*").alias("n"))
    )
    n_rules_passed = coalesce("_broken", lit(len(rules)))
    input_counts = [
        sum_or_zero(when(n_rules_passed >= i, col("n"))) for i in range(len(steps))
    ]
    funnel = group_counts.agg(
        array(*input_counts, count_if(col("_broken").isNull())).alias("reaching")
    )

    labels = [
        struct(lit(name).alias("rule"), lit(cutoff).cast("double").alias("cutoff"))
        for name, cutoff in steps
    ]
    rows_in = get("reaching", "no")
    rows_out = get("reaching", col("no") + 1)
    return funnel.select(
        "reaching", posexplode(array(*labels)).alias("no", "label")
    ).select(
        (col("no") + 1).alias("step"),
        "label.rule",
        rows_in.alias("rows_in"),
        (rows_in - rows_out).alias("rows_removed"),
        rows_out.alias("rows_out"),
        "label.cutoff",
        try_divide(rows_out, get("reaching", 0)).alias("retained_share"),
    )
