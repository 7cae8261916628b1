"""Numeric parsing and arithmetic without precision loss.

Prices span ten orders of magnitude, and Spark silently reduces the scale of a decimal result that
would exceed 38 digits. Sums and differences therefore stay decimal, with operands downcast first,
while ratios use doubles, which preserve relative precision for the lowest-priced symbols.
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.functions.columns import ColumnOrName, column

# Types for stored measures and for trade price and quantity, sized so that price * quantity just fits in 38 digits.
AMOUNT_TYPE = "decimal(38,12)"
TRADE_SCALE = 8
PRICE_TYPE = f"decimal(18,{TRADE_SCALE})"
QUANTITY_TYPE = f"decimal(19,{TRADE_SCALE})"

PLAIN_DECIMAL_PATTERN = r"-?[0-9]{1,26}(?:\.[0-9]+)?"
INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,4})?\z"


def is_plain_decimal(text: ColumnOrName) -> Column:
    """Check whether `text` is an optional minus, up to 26 digits and an optional fraction. Nulls propagate."""
    return column(text).rlike(rf"\A{PLAIN_DECIMAL_PATTERN}\z")


def decimal_sort_key(text: ColumnOrName) -> Column:
    """Return a full-precision numeric sort key for `text`, or null if it is not a plain decimal.

    The key is the amount truncated to 12 decimal places, then the remaining digits as text, complemented if negative.
    """
    text = column(text)
    cutoff = F.instr(F.concat(text, F.lit(".")), ".") + 12
    extra_digits = F.rtrim(F.substr(text, cutoff + 1), F.lit("0"))
    negative_suffix = F.concat(
        F.lit("-"), F.translate(extra_digits, "0123456789", "9876543210"), F.lit(":")
    )
    suffix = F.when(
        text.startswith("-") & (extra_digits != ""), negative_suffix
    ).otherwise(F.concat(F.lit("0"), extra_digits))
    amount = F.left(text, cutoff).try_cast(AMOUNT_TYPE)
    return F.when(
        is_plain_decimal(text), F.struct(amount.alias("amount"), suffix.alias("rest"))
    )


def parse_long(text: Column) -> Column:
    """Parse `text` as a 64-bit integer, or return null if it is invalid."""
    return F.when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast("bigint"))


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse plain or scientific notation, rounding to `decimal_type`. Return null if invalid or out of range."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(decimal_type))


def _significant_digits(text: Column) -> Column:
    return F.btrim(F.regexp_replace(text, "[eE].*|[^0-9]", ""), F.lit("0"))


def parse_exact_decimal(text: Column, decimal_type: str) -> Column:
    """Parse like `parse_decimal`, but also return null if rounding would change the value."""
    value = parse_decimal(text, decimal_type)
    return F.when(
        _significant_digits(value.cast("string")) == _significant_digits(text), value
    )


def is_finite(value: ColumnOrName) -> Column:
    """Check that `value` is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null unless the denominator is positive."""
    divisor = column(denominator)
    return F.when(
        divisor > 0, column(numerator).cast("double") / divisor.cast("double")
    )


def to_unscaled(value: Column, scale: int) -> Column:
    """Return the unscaled integer `value * 10**scale`. Integers retain all 38 digits in decimal arithmetic."""
    integer_part = F.when(value < 0, F.ceil(value)).otherwise(F.floor(value))
    return integer_part * 10**scale + (value % 1 * 10**scale).cast("bigint")


def from_unscaled(unscaled: Column) -> Column:
    """Convert an unscaled integer to an amount with scale 12, or return null on overflow."""
    return F.concat(unscaled.cast("string"), F.lit("E-12")).try_cast(AMOUNT_TYPE)


def subtract_amounts(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the exact difference `left - right`, or null if it overflows `AMOUNT_TYPE`."""
    left, right = column(left), column(right)
    narrow_type = "decimal(37,12)"
    wide_diff = from_unscaled(
        F.try_subtract(to_unscaled(left, 12), to_unscaled(right, 12))
    )
    return F.coalesce(
        left.try_cast(narrow_type) - right.try_cast(narrow_type), wide_diff
    )


def add_amounts(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return `left + right` with the same precision as `subtract_amounts`."""
    return subtract_amounts(left, F.negative(right))


def compare_to_share(amount: Column, total: Column, share: Fraction) -> Column:
    """Return the sign of `amount - share * total`, which is 0 exactly at the threshold."""
    operand_type = (
        f"decimal({37 - len(str(max(share.numerator, share.denominator)))},12)"
    )
    left = amount.try_cast(operand_type) * share.denominator
    right = total.try_cast(operand_type) * share.numerator
    exact_sign = F.when(left > right, 1).when(left < right, -1).when(left == right, 0)
    # Split larger amounts into integer and fractional parts. The fractions only matter if the integer parts are close.
    integer_diff = (
        F.floor(amount) * share.denominator - F.floor(total) * share.numerator
    )
    fraction_diff = (
        F.pmod(amount, 1) * share.denominator - F.pmod(total, 1) * share.numerator
    )
    return F.coalesce(
        exact_sign,
        F.signum(integer_diff.try_cast("decimal(20,0)") + fraction_diff),
        F.signum(integer_diff),
    )


def percentage(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `100 * count / total`, rounded half up to 2 decimal places using integer arithmetic."""
    count, total = column(count), column(total)
    return F.call_function("div", count * 20_000 + total, total * 2) / 100
