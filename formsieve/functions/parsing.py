"""Lenient readers for text typed by people or exported by spreadsheets. What cannot be read is null.

Times are ``timestamp_ntz`` values that mean UTC, so no result depends on the session's time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from formsieve.functions.columns import ColumnOrName, col
from formsieve.functions.dates import epoch_seconds, from_epoch_micros

PADDING = " \t"

# Numeric strings such as 12, -12.7, .5 and 1e+05, and a variant with thousands separators, such as 1,234.5.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
GROUPED_NUMBER_PATTERN = r"-?(?:[0-9][0-9,]*(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Timestamp strings: year, month and day, optionally followed by hour, minute and second. Year 0 is rejected.
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}(?:[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?"

# Spreadsheet serial dates count days from 1899-12-30. These are the first valid day, 1970-01-01 and 9999-12-31.
FIRST_SERIAL_DAY = 1
EPOCH_SERIAL_DAY = 25569
LAST_SERIAL_DAY = 2958465

_MILLISECONDS_PER_DAY = 86_400_000
_BIGINT_DIGITS = 19


def trim_padding(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces and tabs from ``text``, preserving line breaks."""
    return F.btrim(col(text), F.lit(PADDING))


def cell_text(text: ColumnOrName) -> Column:
    """Trim ``text``, returning null if the result is empty."""
    return F.nullif(trim_padding(text), F.lit(""))


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether ``text`` fully matches ``pattern`` after trimming."""
    return F.rlike(trim_padding(text), F.lit(rf"\A(?:{pattern})\z"))


def to_integer(value: ColumnOrName, data_type: str | DataType = "bigint") -> Column:
    """Truncate a number or numeric string toward zero, returning null for non-numeric text or on overflow."""

    def to_integer_string(text: Column) -> Column:
        is_integer = text.rlike(r"\A[+-]?[0-9]+\z")
        return F.when(is_integer, text).when(
            is_full_match(text, NUMBER_PATTERN), _extract_integer_digits(text)
        )

    # Bind the text to a lambda variable so it is evaluated once. Inlining it at every use makes
    # Spark generate a method that is too large for the JVM to compile.
    return F.get(
        F.transform(
            F.array(trim_padding(col(value).cast("string"))), to_integer_string
        ),
        0,
    ).try_cast(data_type)


def _extract_integer_digits(number: Column) -> Column:
    """Apply the exponent to the digit string, since a double would round 64-bit ids and round 0.999... up."""
    integer_part, fraction, exponent = (
        F.regexp_extract(number, r"[+-]?([0-9]*)\.?([0-9]*)[eE]?(.*)", group)
        for group in (1, 2, 3)
    )
    zero = F.lit("0")
    sign = F.regexp_extract(number, "^-?", 0)
    digits = F.ltrim(F.concat(integer_part, fraction), zero)
    shift = F.when(exponent == "", zero).otherwise(exponent).try_cast("double")
    width = F.length(digits) - F.length(fraction) + shift
    return F.when((digits == "") | (width <= 0), zero).when(
        width <= _BIGINT_DIGITS,
        F.concat(sign, F.rpad(digits, width.try_cast("int"), zero)),
    )


def to_number(text: ColumnOrName) -> Column:
    """Parse a numeric string as a double."""
    return F.when(is_full_match(text, NUMBER_PATTERN), trim_padding(text)).try_cast(
        "double"
    )


def parse_number(text: ColumnOrName) -> Column:
    """Extract the first number in ``text`` as a double, ignoring surrounding text and thousands separators."""
    return F.replace(
        F.regexp_substr(col(text), F.lit(GROUPED_NUMBER_PATTERN)), F.lit(",")
    ).try_cast("double")


def first_whole_number(text: ColumnOrName) -> Column:
    """Extract the first number in ``text`` as an exact bigint, truncated toward zero: ``row 12 (2nd)`` returns 12."""
    return to_integer(F.regexp_substr(col(text), F.lit(NUMBER_PATTERN)))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a string such as ``2024/3/1 9:05:07`` as a timestamp. Date-only values default to midnight."""
    normalized = F.replace(trim_padding(text), F.lit("/"), F.lit("-"))
    return F.when(is_full_match(text, TIMESTAMP_PATTERN), normalized).try_cast(
        "timestamp_ntz"
    )


def serial_to_timestamp(serial: ColumnOrName) -> Column:
    """Convert a spreadsheet serial date to a timestamp.

    The result is rounded to the millisecond, because whole seconds are rarely exactly representable as
    a fraction of a day and could otherwise come out one second early.
    """
    days = col(serial).cast("double")
    epoch_days = F.when(
        days.between(FIRST_SERIAL_DAY, LAST_SERIAL_DAY), days - EPOCH_SERIAL_DAY
    )
    return from_epoch_micros(F.floor(epoch_days * _MILLISECONDS_PER_DAY + 0.5) * 1000)


def timestamp_to_serial(time: ColumnOrName) -> Column:
    """Convert a timestamp to a spreadsheet serial date."""
    return epoch_seconds(time) * 1000 / _MILLISECONDS_PER_DAY + EPOCH_SERIAL_DAY


def parse_cell_timestamp(text: ColumnOrName) -> Column:
    """Parse a cell containing either a timestamp string or a serial date as a timestamp."""
    return F.coalesce(parse_timestamp(text), serial_to_timestamp(to_number(text)))


def as_timestamp(field: StructField) -> Column:
    """Convert the column ``field`` to ``timestamp_ntz`` from a string, serial date or datetime type."""
    if isinstance(field.dataType, StringType):
        return parse_timestamp(field.name)
    if isinstance(field.dataType, NumericType):
        return serial_to_timestamp(field.name)
    if isinstance(field.dataType, TimestampType):
        return from_epoch_micros(F.unix_micros(col(field.name)))
    return col(field.name).cast("timestamp_ntz")
