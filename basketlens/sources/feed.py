"""Parsing of the landed sales feed (all text) into typed purchase rows.

Parsing never fails the job: text that does not match a rule becomes NULL
(ids, dates, quantity) or 0.00 (amounts).  Everything is a built-in
expression (``rlike`` guards plus ``try_cast`` / ``try_to_date``), so a feed
of any size parses inside one map stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.sources.tables import MONEY, PURCHASE_COLUMNS

ID_TEXT = r"^[0-9]+$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
QUANTITY_TEXT = r"^-?[0-9]+(\.0+)?$"
MONEY_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?$"
MONEY_COLUMNS = ["unit_price", "total_amount", "discount_amount", "shipping_cost"]


def parse_id(c: str) -> Column:
    t = F.trim(F.col(c))
    return F.when(t.rlike(ID_TEXT), t.try_cast("bigint"))


def parse_date(c: str) -> Column:
    t = F.trim(F.col(c))
    return (F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
            .when(t.rlike(US_DATE), F.try_to_date(t, "MM/dd/yyyy")))


def parse_quantity(c: str) -> Column:
    """Integer text, or decimal text with a zero fraction ('2.0' gives 2)."""
    t = F.trim(F.col(c))
    return F.when(t.rlike(QUANTITY_TEXT), F.regexp_extract(t, r"^(-?[0-9]+)", 1).try_cast("int"))


def parse_money(c: str) -> Column:
    """Plain decimal text with at most two places, else 0.00."""
    t = F.trim(F.col(c))
    return F.coalesce(F.when(t.rlike(MONEY_TEXT), t.try_cast(MONEY)), F.lit(0).cast(MONEY))


def clean_text(c: str) -> Column:
    """Each CR and each LF becomes one space."""
    return F.translate(F.col(c), "\r\n", "  ")


def parse_feed(feed: DataFrame) -> DataFrame:
    """Typed purchase columns plus ``source_file`` and ``loaded_at``."""
    return feed.select(
        parse_id("sale_id").alias("sale_id"),
        parse_id("product_id").alias("product_id"),
        parse_id("customer_id").alias("customer_id"),
        parse_date("order_date").alias("order_date"),
        parse_quantity("quantity").alias("quantity"),
        *[parse_money(c).alias(c) for c in MONEY_COLUMNS],
        F.col("payment_method"),
        clean_text("shipping_address").alias("shipping_address"),
        F.col("order_status"),
        F.col("source_file"),
        F.col("loaded_at"),
    ).select(*PURCHASE_COLUMNS, "source_file", "loaded_at")
