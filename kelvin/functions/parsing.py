"""Column expressions for reading lines and for rendering numbers as text.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set a JVM String.trim() removes.
CONTROL_CHARS = "".join(chr(c) for c in range(0x21))
# A timestamp: optional sign and decimal digits (range is checked by the cast).
TIMESTAMP_PATTERN = r"^[+-]?[0-9]+\z"
# A temperature: signed decimal with optional fraction and exponent, or NaN / Infinity.
TEMPERATURE_PATTERN = r"^[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\z"

TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"
BAD_TEMPERATURE = "bad_temperature"


def control_trim(c: Column) -> Column:
    """Strip U+0000..U+0020 from both ends; no-break space and byte-order mark stay."""
    return F.trim(c, F.lit(CONTROL_CHARS))


def split_fields(line: Column) -> Column:
    """Split at every comma, dropping empty fields at the end of the list."""
    return F.split(F.rtrim(line, F.lit(",")), ",", -1)


def valid_timestamp(text: Column) -> Column:
    """The trimmed timestamp field as a bigint, or null when it isn't a signed 64-bit integer."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("bigint"))


def valid_temperature(text: Column) -> Column:
    """The trimmed temperature field as a double, or null when it isn't a number."""
    return F.when(text.rlike(TEMPERATURE_PATTERN), text.try_cast("double"))


def failure_reason(n_fields: Column, ts: Column, temperature: Column) -> Column:
    """The first rule a line breaks, or null for a valid line."""
    return (
        F.when(n_fields.isNull() | (n_fields < 3), F.lit(TOO_FEW_FIELDS))
        .when(ts.isNull(), F.lit(BAD_TIMESTAMP))
        .when(temperature.isNull(), F.lit(BAD_TEMPERATURE))
    )


def _shorter(c: Column, digits: int) -> tuple[Column, Column]:
    """``c`` with so many significant digits: whether they read back to ``c``, and the text."""
    scientific = F.format_string(f"%.{digits - 1}e", c)
    plain = F.regexp_replace(scientific.try_cast("decimal(38,24)").cast("string"), "0+$", "")
    mantissa = F.regexp_replace(F.substring_index(scientific, "e", 1), "0+$", "")
    exponent = F.substring_index(scientific, "e", -1).cast("int").cast("string")
    small = (F.abs(c) >= 1e-3) & (F.abs(c) < 1e7)
    whole = [F.regexp_replace(x, r"\.$", ".0") for x in (plain, mantissa)]
    return scientific.try_cast("double") == c, F.when(small, whole[0]).otherwise(F.concat(whole[1], F.lit("E"), exponent))


def render_number(c: Column) -> Column:
    """A double as text: shortest round-trip digits, JVM style (23.45, 30.0, 1.0E7, NaN).

    Some JVMs write more digits than a number needs, such as 1.9999999999999998E23,
    so long texts are tried with fewer. One digit too many stays in about one of a
    thousand random bit patterns, where the JVM's last digit is off by one.
    """
    text, number = c.cast("string"), c.cast("double")
    (fifteen, short), (sixteen, longer) = (_shorter(number, n) for n in (15, 16))
    is_long = (F.length(text) >= 17) & ~F.isnan(number)
    return F.when(is_long & fifteen, short).when(is_long & sixteen, longer).otherwise(text)


def render_reading(sensor_id: Column, ts: Column, temperature: Column) -> Column:
    """``SensorReading(<id>,<ts>,<temperature>)`` with no spaces; a null field reads null."""
    return F.concat(
        F.lit("SensorReading("),
        F.coalesce(sensor_id, F.lit("null")),
        F.lit(","),
        F.coalesce(ts.cast("string"), F.lit("null")),
        F.lit(","),
        F.coalesce(render_number(temperature), F.lit("null")),
        F.lit(")"),
    )


def is_finite(c: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
