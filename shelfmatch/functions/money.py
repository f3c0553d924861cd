"""Parse prices as exact decimals and format them at their currency's scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    ltrim,
    regexp_extract,
    rtrim,
    when,
)

from shelfmatch.functions.columns import ColumnOrName, as_column

MAX_INTEGER_DIGITS = 15
MAX_DECIMALS = 3
AMOUNT_TYPE = f"decimal({MAX_INTEGER_DIGITS + MAX_DECIMALS},{MAX_DECIMALS})"

_PLAIN_NUMBER_PATTERN = (
    rf"\A\d{{1,{MAX_INTEGER_DIGITS}}}(?:\.\d{{1,{MAX_DECIMALS}}})?\z"
)
# Capture groups: sign, integer part, fractional part, exponent.
_GENERAL_NUMBER_PATTERN = (
    r"\A *+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))? *+\z"
)


def parse_amount(price: ColumnOrName) -> Column:
    """Parse a price without rounding; null if it is not numeric or does not fit ``AMOUNT_TYPE``."""
    text = as_column(price)
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast(AMOUNT_TYPE)).when(
        text.rlike(_GENERAL_NUMBER_PATTERN), _parse_general_number(text)
    )


def _parse_general_number(text: Column) -> Column:
    """Parse a number as significant digits and a power of ten, since a direct cast would round."""
    sign, integer_part, fractional_part, exponent = (
        regexp_extract(text, _GENERAL_NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    zero = lit("0")
    rtrimmed_digits = rtrim(concat(integer_part, fractional_part), zero)
    digits = ltrim(rtrimmed_digits, zero)
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    power = shift + length(integer_part) - length(rtrimmed_digits)
    fits_type = (power >= -MAX_DECIMALS) & (
        power + length(digits) <= MAX_INTEGER_DIGITS
    )
    sci_notation = concat(sign, digits, lit("E"), power.cast("string"))
    return when(digits == "", zero).when(fits_type, sci_notation).try_cast(AMOUNT_TYPE)


def fits_currency_scale(amount: ColumnOrName, scale: ColumnOrName) -> Column:
    """Check whether the amount can be represented exactly at its currency's scale."""
    minor_units = F.pow(lit(10), scale).cast("int")
    return as_column(amount) * minor_units % 1 == 0


def format_amount(amount: ColumnOrName, scale: ColumnOrName) -> Column:
    """Format the amount as a fixed-point string with exactly ``scale`` decimal places."""
    text = as_column(amount).cast(AMOUNT_TYPE).cast("string")
    scale_col = as_column(scale)
    trim_length = when(scale_col == 0, MAX_DECIMALS + 1).otherwise(
        MAX_DECIMALS - scale_col
    )
    return left(text, length(text) - trim_length)
