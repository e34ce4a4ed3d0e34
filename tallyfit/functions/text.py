"""String matching, slicing and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    greatest,
    left,
    length,
    lit,
    regexp_replace,
    repeat,
    rpad,
    substr,
    substring,
    substring_index,
    when,
)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def substring_between(text: Column, start: int, end: int) -> Column:
    """Return the substring from ``start`` to ``end`` (one-based, both inclusive)."""
    return substring(text, start, end - start + 1)


def plain_decimal(number: Column) -> Column:
    """Format a double as its shortest decimal string, with digits on both sides of the point and no exponent."""
    formatted = number.cast("string")
    return when(formatted.contains("E"), _format_plain_decimal(number)).otherwise(
        formatted
    )


def _format_plain_decimal(number: Column) -> Column:
    magnitude = F.abs(number)
    # Before Java 19, some doubles are formatted with extra digits, such as 2e23 as 1.9999999999999998E23.
    rounded = format_string("%.14E", magnitude)
    scientific = when(rounded.cast("double") == magnitude, rounded).otherwise(
        magnitude.cast("string")
    )
    digits = regexp_replace(scientific, r"\.|0*E.*", "")
    n_integer_digits = substring_index(scientific, "E", -1).cast("int") + 1
    padded = rpad(digits, greatest(length(digits), n_integer_digits + 1), "0")
    large_form = concat(
        left(padded, n_integer_digits), lit("."), substr(padded, n_integer_digits + 1)
    )
    small_form = concat(lit("0."), repeat(lit("0"), -n_integer_digits), digits)
    return concat(
        when(number < 0, "-").otherwise(""),
        when(magnitude >= 1, large_form).otherwise(small_form),
    )
