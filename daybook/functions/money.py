"""Exact decimal arithmetic for monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.schemas import TOTAL

COMMISSION_RATE = Decimal("0.10")


def line_value() -> Column:
    """Return an order line's quantity times its unit price, or null if either is null."""
    return F.col("quantity") * F.col("item_price")


def coalesce_to_zero(amount: Column | str) -> Column:
    """Cast the amount to the ``TOTAL`` type, replacing null with 0.00."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def total(amount: Column | str) -> Column:
    """Sum the amounts with 38-digit precision, returning null if there are none."""
    return F.sum(_to_column(amount).cast(TOTAL))


def fits_decimal_type(column: str, decimal_type: str) -> Column:
    """Check whether the amount fits the narrower decimal type. Returns false for null."""
    return F.col(column).try_cast(decimal_type).isNotNull()


def commission(sales: Column | str, rate: Decimal = COMMISSION_RATE) -> Column:
    """Compute the commission on a sales total, rounded once to cents (half away from zero)."""
    return F.round(_to_column(sales) * F.lit(rate), 2).cast(TOTAL)


def _to_column(amount: Column | str) -> Column:
    return F.col(amount) if isinstance(amount, str) else amount
