"""Money expressions. Amounts are stored as integer cents of lei (bigint)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bloomcart.functions.text import col_

LEI = "decimal(18,2)"

# Plain decimal text with a point as separator, e.g. 45, 45.50, .5
PLAIN_DECIMAL_RE = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def cents_to_lei(c) -> Column:
    """Exact lei amount with two decimals."""
    return (col_(c).cast("decimal(20,0)") / F.lit(100)).cast(LEI)


def lei_to_cents_half_up(amount) -> Column:
    """``Math.round(amount * 100)`` in doubles: floor(x * 100 + 0.5); 1.005 gives 100."""
    return F.floor(col_(amount).cast("double") * F.lit(100.0) + F.lit(0.5)).cast("bigint")


def plain_decimal(text) -> Column:
    """Double value of plain decimal text, NULL when the text is not such a number."""
    t = col_(text)
    return F.when(t.rlike(PLAIN_DECIMAL_RE), t.try_cast("double"))


def ro_amount(cents) -> Column:
    """Romanian number format of a cents amount: '.' groups thousands, ',' before decimals,
    at most two decimals with trailing zeros dropped (12345 -> '123,45', 150000 -> '1.500')."""
    formatted = F.call_function("format_number", cents_to_lei(cents), F.lit("#,##0.##"))
    return F.translate(formatted, ",.", ".,")


def ro_price_label(cents) -> Column:
    """Price label shown in the shop, e.g. '1.500 lei'."""
    return F.concat(ro_amount(cents), F.lit(" lei"))


def shipping_fee(subtotal_cents, free_from_cents: int = 50_000, fee_cents: int = 2_500) -> Column:
    """Shipping is free from the threshold up, else a flat fee (both in cents)."""
    return F.when(col_(subtotal_cents) >= free_from_cents, F.lit(0).cast("bigint")).otherwise(
        F.lit(fee_cents).cast("bigint"))
