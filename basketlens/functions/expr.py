"""Column expressions shared by the jobs: rounding, safe means, business
rules and tier labels.  All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETED = "completed"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, places: int = 2) -> Column:
    """Round a number half-up at ``places`` decimals and return a double.

    Doubles are first taken to a 12-place decimal so that a value printed as
    ``2.675`` rounds to 2.68, as written, rather than by its binary value.
    """
    return F.round(col_(c).cast("decimal(38,12)"), places).cast("double")


def mean_of(c) -> Column:
    """Mean of the non-NULL values as a double: exact sum, one division.

    Summing decimals exactly and dividing once keeps the result independent
    of partitioning and equal to what a SQL engine gives for the same data.
    """
    x = col_(c)
    return F.try_divide(F.sum(x).cast("double"), F.count(x).cast("double"))


def share_pct(part, whole) -> Column:
    """``part / whole * 100`` as a double, NULL when the whole is zero."""
    return F.try_divide(col_(part).cast("double") * 100.0, col_(whole).cast("double"))


def is_completed() -> Column:
    """Revenue counts only sales whose status is exactly 'completed'."""
    return F.col("order_status") == F.lit(COMPLETED)


def expected_amount() -> Column:
    """The amount identity: unit price times quantity, minus discount, plus shipping."""
    return (F.col("unit_price") * F.col("quantity")
            - F.col("discount_amount") + F.col("shipping_cost"))


def amount_mismatch() -> Column:
    """True when all operands are present and the stored total is more than
    one cent away from the identity, compared exactly in decimal."""
    operands = ["unit_price", "quantity", "discount_amount", "shipping_cost", "total_amount"]
    present = F.lit(True)
    for c in operands:
        present = present & F.col(c).isNotNull()
    gap = F.abs(expected_amount() - F.col("total_amount"))
    return present & (gap > F.lit(0.01).cast("decimal(3,2)"))


def tier(c, cuts, default: str, strict_last: bool = False) -> Column:
    """First-match label chain: ``cuts`` is [(threshold, label), ...] tested
    with ``>=`` in order (the last one with ``>`` when ``strict_last``)."""
    x = col_(c)
    expr = None
    for i, (th, label) in enumerate(cuts):
        cond = (x > th) if (strict_last and i == len(cuts) - 1) else (x >= th)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


# Lifetime-value tiers on total value (currency units).
CLV_TIERS = [(5000, "Platinum"), (2000, "Gold"), (1000, "Silver"), (500, "Bronze")]


def clv_tier(c) -> Column:
    return tier(c, CLV_TIERS, "Basic")


# Churn risk categories on the churn probability.
RISK_CATEGORIES = [(0.8, "Critical"), (0.6, "High"), (0.4, "Medium"), (0.2, "Low")]


def risk_category(c) -> Column:
    return tier(c, RISK_CATEGORIES, "Very Low")


# Product performance tiers on completed revenue; the last test is strict.
PERFORMANCE_TIERS = [(100000, "Top Performer"), (50000, "High Performer"),
                     (10000, "Medium Performer"), (0, "Low Performer")]

# Product rating tiers on mean rating; the last test is strict.
RATING_TIERS = [(4.5, "Excellent"), (4, "Good"), (3.5, "Average"),
                (3, "Below Average"), (0, "Poor")]


def performance_category(c, cuts=None) -> Column:
    return tier(c, cuts or PERFORMANCE_TIERS, "No Sales", strict_last=True)


def rating_category(c) -> Column:
    return tier(c, RATING_TIERS, "No Ratings", strict_last=True)


# Country market tiers on completed revenue.
MARKET_TIERS = [(1000000, "Top Market"), (500000, "Major Market"), (100000, "Growth Market")]


def market_category(c, cuts=None) -> Column:
    return tier(c, cuts or MARKET_TIERS, "Emerging Market")


def half_up_sql(expr: str, places: int = 2) -> str:
    """SQL text (DuckDB dialect) of :func:`round_half_up`, for the oracle
    statements that check the jobs: the double's decimal text, rounded
    half-up."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,12)), {places}) AS DOUBLE)"
