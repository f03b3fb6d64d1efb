"""Column names, order statuses and file schemas for the source data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from basketlens.functions.text import to_snake_case

LINE_ID_COL = "line_item_id"
ORDER_ID_COL = "order_group_id"
CUSTOMER_ID_COL = "customer_id"
ITEM_ID_COL = "catalog_entry_id"
ORDER_TIME_COL = "line_item_ordering"

# Order statuses that count as a sale in reports, and the narrower set that is extracted for models.
VALID_STATUSES = ("Completed", "Shipped", "Delivered", "Paid")
SOLD_STATUSES = ("Completed", "Shipped")

# Header fields of a fixed-width order dump. A field whose name contains a space holds two concatenated values.
DUMP_FIELDS = (
    "OrderGroupId CustomerId",
    "OrderStatus",
    "OrderTotal",
    "SubTotal",
    "ShippingTotal",
    "TaxTotal",
    "MarketId LineItemId",
    "CatalogEntryId",
    "ProductName",
    "Quantity",
    "PlacedPrice",
    "ListPrice",
    "LineItemDiscountAmount",
    "OrderLevelDiscountAmount",
    "ExtendedPrice",
    "LineItemOrdering",
    "WarehouseCode",
    "Epi_TaxCategoryId OrderCount",
    "TotalQuantity",
    "AvgPricePerItem",
)
OPTIONAL_DUMP_FIELDS = ("WarehouseCode",)

# String and numeric columns of a parsed dump.
DUMP_STRING_COLUMNS = (
    ORDER_ID_COL,
    CUSTOMER_ID_COL,
    "market_id",
    LINE_ID_COL,
    "epi_tax_category_id",
    ITEM_ID_COL,
    "product_name",
    "order_status",
    "warehouse_code",
)
DUMP_MEASURES = (
    "quantity",
    "placed_price",
    "list_price",
    "extended_price",
    "order_total",
    "sub_total",
    "shipping_total",
    "tax_total",
    "line_item_discount_amount",
    "order_level_discount_amount",
    "order_count",
    "total_quantity",
    "avg_price_per_item",
)
DUMP_COLUMNS = (*DUMP_STRING_COLUMNS, *DUMP_MEASURES, ORDER_TIME_COL)

# Header fields of an order extract.
EXTRACT_FIELDS = (
    "OrderGroupId",
    "CustomerId",
    "CatalogEntryId",
    "ProductName",
    "Quantity",
    "ExtendedPrice",
    "PlacedPrice",
    "MarketId",
    "LineItemOrdering",
    "OrderStatus",
)
EXTRACT_COLUMNS = tuple(map(to_snake_case, EXTRACT_FIELDS))
EXTRACT_MEASURES = ("quantity", "extended_price", "placed_price")

# Header fields read from a review crawl.
CRAWL_FIELDS = (
    "Uniq Id",
    "Product Id",
    "Product Rating",
    "Product Reviews Count",
    "Product Category",
    "Product Brand",
    "Product Name",
    "Product Image Url",
    "Product Description",
    "Product Tags",
)
CRAWL_MEASURES = ("product_rating", "product_reviews_count")


class MissingColumnsError(ValueError):
    """Raised when a table or file is missing required columns."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` if ``df`` is missing any of the given columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
