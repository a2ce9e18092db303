"""Typing of landed lines, shared by the cleaning profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleskiln.functions.parse import parse_date, parse_decimal, parse_int, parse_long

TEXT_FIELDS = ["customer_id", "gender", "product_id", "product_category", "city",
               "state", "payment_type", "order_status"]
LINEAGE = ["_source_file", "_ingested_at", "file_id"]


def typed_lines(lines: DataFrame, price: tuple[int, int], discount: tuple[int, int],
                trim_text: bool = True, carry=()) -> DataFrame:
    """Parse numbers and dates of landed lines; text is trimmed or left as landed.

    Keeps the lineage columns present on the input, plus any ``carry`` columns
    (for example raw text under another name).
    """
    text = {c: (F.trim(F.col(c)) if trim_text else F.col(c)) for c in TEXT_FIELDS}
    cols = [
        parse_long("transaction_id").alias("transaction_id"),
        parse_date("order_date").alias("order_date"),
        parse_date("ship_date").alias("ship_date"),
        text["customer_id"].alias("customer_id"),
        parse_int("customer_age").alias("customer_age"),
        text["gender"].alias("gender"),
        text["product_id"].alias("product_id"),
        text["product_category"].alias("product_category"),
        parse_int("quantity").alias("quantity"),
        parse_decimal("unit_price", *price).alias("unit_price"),
        parse_decimal("discount_pct", *discount).alias("discount_pct"),
        text["city"].alias("city"),
        text["state"].alias("state"),
        text["payment_type"].alias("payment_type"),
        text["order_status"].alias("order_status"),
        parse_date("ingestion_date").alias("ingestion_date"),
    ]
    keep = [c for c in LINEAGE if c in lines.columns]
    return lines.select(*cols, *keep, *carry)
