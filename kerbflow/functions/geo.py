"""Geospatial expressions for grid cells, distances and ``"lat, lon"`` labels."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    concat,
    cos,
    least,
    lit,
    radians,
    regexp_replace,
    repeat,
    sin,
    sqrt,
    struct,
    substring_index,
    when,
)

from kerbflow.functions.clock import floor_div

EARTH_RADIUS_M = 6_371_000
MICRO_DEGREES = 1_000_000

# A decimal number with an optional minus sign and an optional fractional part.
DECIMAL_PATTERN = r"-?\d++(?:\.\d++)?"


def grid_cell(size: int | Column) -> dict[str, Column]:
    """Compute ``cell_y`` and ``cell_x`` from ``lat`` and ``lon``; ``size`` is in micro-degrees.

    Rounding to integer micro-degrees first avoids floating-point errors that would assign
    boundary values such as 29.08 to the wrong cell.
    """

    def cell_index(column: str) -> Column:
        return floor_div(F.round(col(column) * MICRO_DEGREES).cast("long"), size)

    return {"cell_y": cell_index("lat"), "cell_x": cell_index("lon")}


def cell_size(degrees: float) -> int:
    """Convert a cell's side length from degrees to micro-degrees."""
    size = round(degrees * MICRO_DEGREES)
    if size < 1:
        raise ValueError(
            f"a grid cell must span at least a micro-degree, not {degrees}"
        )
    return size


def distance_m(a: Column, b: Column) -> Column:
    """Return the haversine distance in metres between two structs with ``lat`` and ``lon``."""

    def haversine(axis: str) -> Column:
        return F.pow(sin(radians(b[axis] - a[axis]) / 2), 2)

    cos_lat_product = cos(radians(a["lat"])) * cos(radians(b["lat"]))
    half_chord = sqrt(haversine("lat") + cos_lat_product * haversine("lon"))
    return 2 * EARTH_RADIUS_M * asin(least(half_chord, lit(1.0)))


def to_cartesian() -> Column:
    """Convert ``lat`` and ``lon`` to a struct of Earth-centred ``x``, ``y``, ``z`` in metres.

    A 3D grid needs no special cases at the poles or the antimeridian.
    """
    lat, lon = radians("lat"), radians("lon")
    return struct(
        (EARTH_RADIUS_M * cos(lat) * cos(lon)).alias("x"),
        (EARTH_RADIUS_M * cos(lat) * sin(lon)).alias("y"),
        (EARTH_RADIUS_M * sin(lat)).alias("z"),
    )


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to the corresponding chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def format_coordinates(lat: Column, lon: Column) -> Column:
    """Format coordinates using the shortest round-trip decimals, e.g. ``"-33.5, 20.0"``."""
    return concat(_format_plain_decimal(lat), lit(", "), _format_plain_decimal(lon))


def parse_coordinates(label: Column) -> Column:
    """Parse a label into a struct of ``lat`` and ``lon``, or null if malformed or out of range."""
    lat = substring_index(label, ", ", 1).try_cast("double")
    lon = substring_index(label, ", ", -1).try_cast("double")
    is_well_formed = label.rlike(rf"\A{DECIMAL_PATTERN}, {DECIMAL_PATTERN}\z")
    is_in_range = (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    return when(
        is_well_formed & is_in_range, struct(lat.alias("lat"), lon.alias("lon"))
    )


def _format_plain_decimal(degrees: Column) -> Column:
    """Format degrees without scientific notation; Spark renders 0.0005 as ``5.0E-4``."""
    text = degrees.cast("string")
    digits = regexp_replace(text, r"[-.]|0?E.*", "")
    zeros = repeat(lit("0"), substring_index(text, "E-", -1).try_cast("int") - 1)
    prefix = when(degrees < 0, "-0.").otherwise("0.")
    return when(text.contains("E-"), concat(prefix, zeros, digits)).otherwise(text)
