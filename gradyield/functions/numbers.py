"""Numeric parsing and arithmetic helpers.

Formats are validated before casting because a plain cast accepts '30d' and 'NaN', and a failed cast
incurs the cost of an exception per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER_PATTERN = rf"\A{_DECIMAL_PATTERN}\z"
_SCIENTIFIC_NUMBER_PATTERN = rf"\A{_DECIMAL_PATTERN}(?:[eE][+-]?\d++)?\z"
_LONG_BOUND = 2.0**63


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_float(text: Column) -> Column:
    """Parse a finite decimal with optional sign, fraction and exponent; return null otherwise."""
    return F.when(
        text.rlike(_SCIENTIFIC_NUMBER_PATTERN), finite_or_null(text.cast("double"))
    )


def parse_whole(text: Column) -> Column:
    """Parse like ``parse_float`` and round half away from zero; null on 64-bit overflow."""
    return F.when(text.rlike(_SCIENTIFIC_NUMBER_PATTERN), _to_long(text))


def parse_amount(text: Column | str) -> Column:
    """Parse an amount such as ' 1,234.5 ' as a double; null unless it is a plain decimal number."""
    numeric_text = _strip_thousands_separators(text)
    return F.when(
        numeric_text.rlike(_PLAIN_NUMBER_PATTERN), numeric_text.try_cast("double")
    )


def parse_whole_amount(text: Column | str) -> Column:
    """Parse like ``parse_amount`` and round half away from zero; null on 64-bit overflow."""
    numeric_text = _strip_thousands_separators(text)
    return F.when(numeric_text.rlike(_PLAIN_NUMBER_PATTERN), _to_long(numeric_text))


def whole_amount_sql(column: str) -> str:
    """Return the SQL equivalent of ``parse_whole_amount``, for use in catalog views."""
    numeric_text_sql = f"trim(replace({column}, ','))"
    cast_sql = f"try_cast(try_cast({numeric_text_sql} AS decimal(38,0)) AS bigint)"
    return f"CASE WHEN {numeric_text_sql} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN {cast_sql} END"


def round_to_long(number: Column) -> Column:
    """Round a double half away from zero; null on 64-bit overflow.

    Doubling and truncating the fractional part gives the exact rounding carry, which avoids the
    BigDecimal that round() allocates for every row.
    """
    integer_part = number.try_cast("bigint")
    carry = ((number - integer_part) * 2).try_cast("bigint")
    return F.when(
        (number >= -_LONG_BOUND) & (number < _LONG_BOUND), integer_part + carry
    )


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate the weighted mean of ``value`` over non-null rows with a positive weight."""
    valid_weight = F.when(value.isNotNull() & (weight > 0), weight.cast("double"))
    return F.try_divide(F.sum(value * valid_weight), F.sum(valid_weight))


def _strip_thousands_separators(text: Column | str) -> Column:
    return F.trim(F.replace(text, F.lit(",")))


def _to_long(numeric_text: Column) -> Column:
    """Round to bigint via decimal, avoiding the precision loss of a double."""
    return numeric_text.try_cast("decimal(38,0)").try_cast("bigint")
