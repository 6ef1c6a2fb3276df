"""Column expressions shared by the operators: tokens and line parsers.

Everything here returns ``pyspark.sql.Column`` objects built from Spark
built-ins, so the work stays in the JVM and inside whole-stage code generation.
"""

from linewise.functions.text import TOKEN_PATTERN, tokens
from linewise.functions.parsing import (
    ACCEPTED_QUALITY_CODES,
    MISSING_TEMPERATURE,
    WEATHER_MIN_LENGTH,
    delimited_fields,
    fixed_width_fields,
    has_markers,
    integer_value,
    is_integer_line,
    plant_address_route,
    plant_factory_route,
    weather_fields,
)

__all__ = [
    "TOKEN_PATTERN",
    "tokens",
    "ACCEPTED_QUALITY_CODES",
    "MISSING_TEMPERATURE",
    "WEATHER_MIN_LENGTH",
    "delimited_fields",
    "fixed_width_fields",
    "has_markers",
    "integer_value",
    "is_integer_line",
    "plant_address_route",
    "plant_factory_route",
    "weather_fields",
]
