"""Row-level business rules for order lines and customers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, log1p, when

# Price bands and their inclusive upper bounds. The last band is unbounded.
PRICE_BANDS = {
    "low": 50.0,
    "medium": 200.0,
    "high": 500.0,
    "premium": 1000.0,
    "luxury": float("inf"),
}

# Weight of each purchased unit in an order line's implicit feedback score.
_SCORE_PER_UNIT = 0.2


def price_category(price: Column) -> Column:
    """Return the price band, or null if the price is null or negative."""
    category = when(price < 0, lit(None))
    for name, upper_bound in PRICE_BANDS.items():
        category = category.when(price <= upper_bound, name)
    return category


def customer_segment(n_orders: Column) -> Column:
    """Return ``one_time`` for customers with exactly one order, otherwise ``active``."""
    return when(n_orders == 1, "one_time").otherwise("active")


def line_score(amount: Column | str, quantity: Column | str) -> Column:
    """Compute an order line's implicit feedback: 1 for the purchase, plus log-scaled spend and weighted quantity."""
    zero = lit(0.0)
    return (
        1 + log1p(greatest(amount, zero)) + _SCORE_PER_UNIT * coalesce(quantity, zero)
    )
