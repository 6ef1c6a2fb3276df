"""Parsers for the line layouts: integers, edges, plant records, weather records.

Each parser is a set of column expressions over a string column.  A parser
never raises on bad input; it exposes a well-formedness test so that callers
can quarantine, drop or reject malformed lines (see ``operators.parsing``).
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ----------------------------------------------------------------- integers

# An optional sign and ASCII digits, anchored at both ends of the line.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def is_integer_line(line: Column | str) -> Column:
    """True when the line is a well-formed signed 32-bit integer."""
    c = _col(line)
    return c.rlike(INTEGER_PATTERN) & c.try_cast("int").isNotNull()


def integer_value(line: Column | str) -> Column:
    """The integer value of a well-formed line, NULL otherwise."""
    c = _col(line)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


# --------------------------------------------------------- general layouts


@dataclass(frozen=True)
class Fields:
    """Columns of a line by name; ``well_formed`` is false where the line doesn't have the layout."""

    well_formed: Column
    columns: dict[str, Column]

    def named(self) -> list[Column]:
        return [column.alias(name) for name, column in self.columns.items()]


def delimited_fields(line: Column | str, names: Sequence[str], sep: str = " ") -> Fields:
    """Split at every single ``sep`` (one character) after removing trailing ones.

    A line needs a field for each name; later fields are ignored and adjacent separators
    give empty fields.
    """
    parts = F.split(F.rtrim(_col(line), F.lit(sep)), re.escape(sep))
    return Fields(F.size(parts) >= len(names), {name: F.get(parts, i) for i, name in enumerate(names)})


# What the text of a field must look like, by type; None takes any text.
FIELD_PATTERNS = {"string": None, "int": r"\A[+-]?[0-9]+\z", "signed": r"\A[+-][0-9]+\z"}


def fixed_width_fields(line: Column | str, layout: Sequence[tuple[str, int, int, str]]) -> Fields:
    """Cut fields ``(name, start, length, type)`` at fixed character positions, ``start`` from 0.

    ``type`` is ``string``, ``int`` (ASCII digits that fill the field, after an optional sign) or
    ``signed`` (the sign is needed).  A line that ends before the last field does, or with a
    number that doesn't parse, is not well-formed.
    """
    c = _col(line)
    # "Has a last character" reads no further, where length() would walk whole lines.
    well_formed = F.substring(c, max(start + length for _, start, length, _ in layout), 1) != F.lit("")
    columns = {}
    for name, start, length, kind in layout:
        if kind not in FIELD_PATTERNS:
            raise ValueError(f"unsupported field type {kind!r}")
        columns[name] = F.substring(c, start + 1, length)
        if kind != "string":
            number = columns[name].try_cast("int")
            well_formed = well_formed & columns[name].rlike(FIELD_PATTERNS[kind]) & number.isNotNull()
            columns[name] = number
    return Fields(well_formed, columns)


# ----------------------------------------------------------- plant records

# Both header markers must occur for a line to count as the factory header.
PLANT_HEADER_MARKERS = ("factoryname", "addressed")

# Address layout: leading ASCII digits, one space, then the name.
ADDRESS_PATTERN = r"(?s)\A([0-9]+) (.*)\z"
# Factory layout: the name, one space, then trailing ASCII digits.
FACTORY_PATTERN = r"(?s)\A(.*) ([0-9]+)\z"


def has_markers(line: Column | str, markers: Sequence[str]) -> Column:
    """True when the line holds all markers, anywhere."""
    found = F.lit(True)
    for marker in markers:
        found = found & _col(line).contains(marker)
    return found


@dataclass(frozen=True)
class Route:
    """Id and name of one layout; ``applies`` is false when it does not match."""

    applies: Column
    id: Column
    name: Column


def plant_address_route(line: Column | str) -> Route:
    """``<id> <name>``; the name loses trailing spaces and must not be empty."""
    c = _col(line)
    name = F.rtrim(F.regexp_extract(c, ADDRESS_PATTERN, 2))
    applies = c.rlike(ADDRESS_PATTERN) & (F.length(name) > 0)
    return Route(applies, F.regexp_extract(c, ADDRESS_PATTERN, 1), name)


def plant_factory_route(line: Column | str) -> Route:
    """``<name> <id>``; the name is everything before the last space."""
    c = _col(line)
    name = F.regexp_extract(c, FACTORY_PATTERN, 1)
    applies = c.rlike(FACTORY_PATTERN) & (F.length(name) > 0)
    return Route(applies, F.regexp_extract(c, FACTORY_PATTERN, 2), name)


# ----------------------------------------------------------- weather records

# Fields of an observation line: name, zero-based position, length and type.
WEATHER_LAYOUT = (("station", 4, 11, "string"), ("year", 15, 4, "string"), ("temperature", 87, 5, "signed"), ("quality", 92, 1, "string"))
# Where the station lies, in thousandths of a degree.
POSITION_LAYOUT = (("latitude", 28, 6, "signed"), ("longitude", 34, 7, "signed"))
WEATHER_MIN_LENGTH = 93
OBSERVED_AT_RANGE = (15, 27)
# +9999 marks a missing reading.
MISSING_TEMPERATURE = 9999
# Quality codes that mark an accepted reading.
ACCEPTED_QUALITY_CODES = ("0", "1", "4", "5", "9")


def _cut(c: Column, start_end: tuple[int, int]) -> Column:
    start, end = start_end
    return F.substring(c, start + 1, end - start)


@dataclass(frozen=True)
class WeatherFields:
    """Columns of a fixed-width weather line."""

    long_enough: Column
    well_formed: Column
    station: Column
    year: Column
    temperature: Column
    quality: Column
    observed_at: Column
    valid: Column
    reason: Column


def weather_fields(line: Column | str) -> WeatherFields:
    """Parse a weather line.

    A line is well-formed when it has at least 93 characters and its
    temperature field is a sign and four digits.  A reading is valid when it
    is not +9999 and its quality code is accepted.  ``reason`` names why a
    malformed line was rejected (``short`` or ``bad_temperature``).
    """
    c = _col(line)
    long_enough = F.substring(c, WEATHER_MIN_LENGTH, 1) != F.lit("")
    fields = fixed_width_fields(c, WEATHER_LAYOUT)
    well_formed, quality = fields.well_formed, fields.columns["quality"]
    temperature = F.when(well_formed, fields.columns["temperature"])
    stamp = _cut(c, OBSERVED_AT_RANGE)
    observed_at = F.when(
        stamp.rlike(r"\A[0-9]{12}\z"),
        F.try_make_timestamp_ntz(
            F.substring(stamp, 1, 4).cast("int"),
            F.substring(stamp, 5, 2).cast("int"),
            F.substring(stamp, 7, 2).cast("int"),
            F.substring(stamp, 9, 2).cast("int"),
            F.substring(stamp, 11, 2).cast("int"),
            F.lit(0).cast("decimal(16,6)"),
        ),
    )
    valid = well_formed & (fields.columns["temperature"] != MISSING_TEMPERATURE) & quality.isin(*ACCEPTED_QUALITY_CODES)
    reason = (
        F.when(~long_enough, F.lit("short"))
        .when(~well_formed, F.lit("bad_temperature"))
    )
    return WeatherFields(
        long_enough=long_enough,
        well_formed=well_formed,
        station=fields.columns["station"],
        year=fields.columns["year"],
        temperature=temperature,
        quality=quality,
        observed_at=observed_at,
        valid=valid,
        reason=reason,
    )
