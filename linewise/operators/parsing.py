"""Table-level parsing: turn line tables into typed records.

Every parser comes in three forms, chosen by the caller:

* keep only well-formed lines (``parse_*``),
* list the malformed lines with their location (``quarantine_*``),
* fail the job on the first malformed line (``reject_malformed``), which is
  how the original line jobs behaved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.parsing import (
    PLANT_HEADER_MARKERS,
    WEATHER_LAYOUT,
    delimited_fields,
    fixed_width_fields,
    has_markers,
    integer_value,
    is_integer_line,
    plant_address_route,
    plant_factory_route,
    weather_fields,
)
from linewise.functions.text import tokens

LOCATION = ("path", "byte_offset")


def reject_malformed(df: DataFrame, well_formed: Column, what: str, line: str = "line") -> DataFrame:
    """Fail the job on the first row where ``well_formed`` is not true.

    The guard is a filter on every row, placed before any other filter of the
    caller, so a malformed line fails the job whatever else it holds.
    """
    guard = F.when(well_formed, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(f"malformed {what}: "), F.coalesce(F.col(line), F.lit("<null>"))))
    )
    return df.where(guard)


# ---------------------------------------------------------- general layouts
#
# These take the layout as arguments; the parsers of the shipped line tables below
# are built on them.  ``on_error`` is ``"drop"`` (leave malformed lines out) or
# ``"fail"`` (fail the job on the first one).


def _apply_errors(df: DataFrame, well_formed: Column, on_error: str, what: str, line: str) -> DataFrame:
    if on_error == "drop":
        return df.where(well_formed)
    if on_error == "fail":
        return reject_malformed(df, well_formed, what, line)
    raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")


def parse_delimited(
    df: DataFrame, line: str, names: Sequence[str], sep: str = " ", on_error: str = "fail", keep: Sequence[str | Column] = ()
) -> DataFrame:
    """``*keep`` and the first ``len(names)`` fields between single separators (see ``delimited_fields``)."""
    fields = delimited_fields(line, names, sep)
    return _apply_errors(df, fields.well_formed, on_error, "delimited line", line).select(*keep, *fields.named())


def parse_fixed_width(
    df: DataFrame, line: str, layout: Sequence[tuple[str, int, int, str]], on_error: str = "fail", keep: Sequence[str | Column] = ()
) -> DataFrame:
    """``*keep`` and fields ``(name, start, length, type)`` at fixed positions (see ``fixed_width_fields``)."""
    fields = fixed_width_fields(line, layout)
    return _apply_errors(df, fields.well_formed, on_error, "fixed-width line", line).select(*keep, *fields.named())


def parse_keyed_names(
    df: DataFrame, line: str, id_at: str = "start", on_error: str = "fail", keep: Sequence[str | Column] = ()
) -> DataFrame:
    """``*keep, id, name`` from ``<id> <name>`` (``id_at="start"``) or ``<name> <id>`` (``"end"``).

    The id is a whole all-digit token; the name is the rest and must not be
    empty (trailing spaces are removed from a name that follows the id).
    """
    routes = {"start": plant_address_route, "end": plant_factory_route}
    if id_at not in routes:
        raise ValueError("id_at must be 'start' or 'end'")
    route = routes[id_at](line)
    return _apply_errors(df, route.applies, on_error, "keyed line", line).select(*keep, route.id.alias("id"), route.name.alias("name"))


def route_records(df: DataFrame, routes: dict[str, Column], name: str = "route") -> DataFrame:
    """One row per route whose predicate holds: all columns plus ``route``.

    The predicates are independent, so a row can take several routes or none.
    """
    labels = F.array_compact(F.array(*[F.when(pred, F.lit(label)) for label, pred in routes.items()]))
    return df.select("*", F.explode(labels).alias(name))


def drop_lines_with_markers(df: DataFrame, markers: Sequence[str], line: str = "line") -> DataFrame:
    """Drop every line that contains all of ``markers``."""
    return df.where(~has_markers(line, markers))


# ------------------------------------------------------------------ tokens


def tokenize(df: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence: ``*keep, token_index, word``.

    Tokens break on space, tab, LF, CR and form feed only; case and
    punctuation are kept.
    """
    return df.select(*keep, F.posexplode(tokens(line)).alias("token_index", "word"))


def words(df: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence: ``*keep, word`` (no index)."""
    return df.select(*keep, F.explode(tokens(line)).alias("word"))


# ---------------------------------------------------------------- integers


def parse_integers(df: DataFrame, line: str = "line", keep: Sequence[str] = LOCATION) -> DataFrame:
    """Well-formed signed 32-bit integer lines as ``*keep, value``."""
    return df.where(is_integer_line(line)).select(*keep, integer_value(line).alias("value"))


def quarantine_integers(df: DataFrame, line: str = "line") -> DataFrame:
    """Lines that are not well-formed integers: ``path, byte_offset, line``."""
    return df.where(~is_integer_line(line)).select(*LOCATION, line)


def strict_integers(df: DataFrame, line: str = "line") -> DataFrame:
    """All lines as integers, failing the job on a malformed one."""
    checked = reject_malformed(df, is_integer_line(line), "integer line", line)
    return checked.select(integer_value(line).alias("value"))


# ------------------------------------------------------------------- edges


EDGE_FIELDS = ("child", "parent")


def parse_edges(df: DataFrame, line: str = "line", keep: Sequence[str] = LOCATION) -> DataFrame:
    """``child parent`` lines with at least two fields as ``*keep, child, parent``."""
    return parse_delimited(df, line, EDGE_FIELDS, on_error="drop", keep=keep)


def quarantine_edges(df: DataFrame, line: str = "line") -> DataFrame:
    """Edge lines with fewer than two fields: ``path, byte_offset, line``."""
    return df.where(~delimited_fields(line, EDGE_FIELDS).well_formed).select(*LOCATION, line)


# ------------------------------------------------------------------ plants


def drop_header_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Drop every line that holds both factory-header markers, wherever it is."""
    return drop_lines_with_markers(df, PLANT_HEADER_MARKERS, line)


def route_plant_records(df: DataFrame, line: str = "line", keep: Sequence[str] = LOCATION) -> DataFrame:
    """Split the mixed plant lines into records: ``*keep, route, id, name``.

    Header lines are dropped first.  A line can take the address route
    (leading id), the factory route (trailing id), both, or neither; one row
    is produced per route that applies.
    """
    address, factory = plant_address_route(line), plant_factory_route(line)
    routed = route_records(drop_header_lines(df, line), {"address": address.applies, "factory": factory.applies}, "route")
    by_route = lambda a, f: F.when(F.col("route") == "address", a).otherwise(f)
    return routed.select(*keep, "route", by_route(address.id, factory.id).alias("id"), by_route(address.name, factory.name).alias("name"))


def plant_records(df: DataFrame, line: str = "line", keep_cols: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(addresses, factories) as ``*keep_cols, id, name`` records; a line can be in both or neither."""
    body = drop_header_lines(df, line)
    return parse_keyed_names(body, line, "start", "drop", keep_cols), parse_keyed_names(body, line, "end", "drop", keep_cols)


# ----------------------------------------------------------------- weather


def parse_weather(df: DataFrame, line: str = "line", keep: Sequence[str] = LOCATION) -> DataFrame:
    """Well-formed weather lines as typed readings (invalid readings kept).

    Columns: ``*keep, station, year, temperature, quality, observed_at``.
    """
    observed_at = weather_fields(line).observed_at.alias("observed_at")
    fields = parse_fixed_width(df, line, WEATHER_LAYOUT, "drop", [*keep, observed_at])
    return fields.select(*keep, "station", "year", "temperature", "quality", "observed_at")


def valid_readings(df: DataFrame, line: str = "line", keep: Sequence[str] = LOCATION) -> DataFrame:
    """Usable readings only: ``*keep, year, temperature, quality``."""
    w = weather_fields(line)
    return df.where(w.valid).select(
        *keep, w.year.alias("year"), w.temperature.alias("temperature"), w.quality.alias("quality")
    )


def quarantine_weather(df: DataFrame, line: str = "line") -> DataFrame:
    """Malformed weather lines with the reason: ``path, byte_offset, line, reason``."""
    w = weather_fields(line)
    return df.where(~w.well_formed).select(*LOCATION, line, w.reason.alias("reason"))


def strict_valid_readings(df: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Valid readings, failing the job on any malformed line whatever its quality."""
    w = weather_fields(line)
    checked = reject_malformed(df, w.well_formed, "weather line", line)
    return checked.where(w.valid).select(
        *keep, w.year.alias("year"), w.temperature.alias("temperature"), w.quality.alias("quality")
    )
