"""Exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(15,2)"
MONEY_LIMIT = 10**13
MONEY_TOTAL = "decimal(38,2)"


def sale_amount() -> Column:
    """Return quantity times unit price at sale, in a type wide enough to avoid overflow."""
    return F.col("quantity_sold") * F.col("unit_price_at_sale")


def money_sum(amount: Column | str) -> Column:
    return F.sum(amount).cast(MONEY_TOTAL)


def cast_money_or_fail(amount: Column) -> Column:
    """Cast ``amount`` to ``MONEY``, failing the job on overflow regardless of ANSI mode."""
    message = F.concat(F.lit(f"amount does not fit {MONEY}: "), amount.cast("string"))
    return F.when(F.abs(amount) >= MONEY_LIMIT, F.raise_error(message)).otherwise(
        amount.cast(MONEY)
    )


def clamp_to_zero(value: Column) -> Column:
    """Replace negative values with 0. Preserves nulls, which ``greatest`` would turn into 0."""
    return F.when(value < 0, 0).otherwise(value)


def rounded_ratio(numerator: Column, denominator: Column, places: int = 0) -> Column:
    """Divide two monetary amounts or counts, rounding the exact quotient half away from zero.

    Returns null if the denominator is 0. Uses integer arithmetic to avoid double rounding: Spark
    reduces wide decimal quotients to six places, and rounding again would turn 0.4999996 into 1.
    """
    dividend = F.abs(_to_cents(numerator)) * 10**places
    divisor = F.nullifzero(F.abs(_to_cents(denominator)))
    adjusted = dividend * 2 + divisor
    quotient = (adjusted - adjusted % (divisor * 2)) / (divisor * 2)
    sign = F.when((numerator < 0) == (denominator < 0), 1).otherwise(-1)
    return (quotient * sign / 10**places).cast(f"decimal(38,{places})")


def percent_change(new: Column, old: Column) -> Column:
    """Return the percent change from ``old`` to ``new``, to two places; null if ``old`` is 0."""
    return rounded_ratio((new - old) * 100, old, places=2)


def _to_cents(amount: Column) -> Column:
    return (amount.cast(MONEY_TOTAL) * 100).cast("decimal(38,0)")
