"""Cast strings to a column's declared type, returning null for invalid values."""

from __future__ import annotations

from pyspark.sql.types import DecimalType

from tillhouse.schema import DATE, TEXT, Field

# Accepted number and date formats. Spark's built-in casts are more permissive: they accept tabs,
# exponents, non-ASCII digits and dates without a day.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

TOO_LONG = "too_long"
BAD_NUMBER = "bad_number"
BAD_DATE = "bad_date"


def cast_to_field_sql(expr: str, field: Field) -> str:
    """Build SQL that casts the string expression `expr` to the field's type.

    Strings that exceed the length limit only by trailing spaces are truncated to it. Numbers and
    dates may have surrounding spaces, and decimals are rounded half away from zero. A value is
    invalid if and only if the input is non-null and the result is null.
    """
    if field.type == TEXT:
        within_limit = f"char_length(rtrim({expr})) <= {field.limit}"
        return f"IF({within_limit}, substring({expr}, 1, {field.limit}), NULL)"
    if field.type == DATE:
        pattern = _DATE_PATTERN
    else:
        pattern = (
            _DECIMAL_PATTERN
            if isinstance(field.type, DecimalType)
            else _INTEGER_PATTERN
        )
    cast_expr = f"try_cast(trim({expr}) AS {field.type.simpleString()})"
    return rf"IF({expr} RLIKE r'\A *{pattern} *\z', {cast_expr}, NULL)"


def get_cast_error_code(field: Field) -> str:
    """Return the error code for a value that cannot be cast to the field's type."""
    return {TEXT: TOO_LONG, DATE: BAD_DATE}.get(field.type, BAD_NUMBER)
