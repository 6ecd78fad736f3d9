"""Coordinate parsing, validation and distance conversions using a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    lit,
    radians,
    regexp_extract,
    regexp_replace,
    sin,
    trim,
    when,
)

EARTH_RADIUS_M = 6_371_000.0

# Degrees, minutes and optional seconds (DMS) as written on specimen labels, such as 9°30'15".
SEXAGESIMAL_PATTERN = (
    r"""([0-9]{1,3})° ?([0-5]?[0-9])['′] ?(?:([0-5]?[0-9](?:\.[0-9]+)?)["″] ?)?"""
)


def to_decimal_degrees(text: Column | str, hemispheres: str) -> Column:
    """Convert decimal-comma notation, or DMS with a hemisphere, to a decimal degrees string.

    ``hemispheres`` holds the positive and negative hemisphere letters, in that order, such as "NS".
    Values in any other notation are only trimmed.
    """
    text, dms_pattern = trim(text), rf"\A{SEXAGESIMAL_PATTERN}[{hemispheres}]\z"
    degrees, minutes, seconds = (
        regexp_extract(text, dms_pattern, group).try_cast("double")
        for group in (1, 2, 3)
    )
    sign = when(text.endswith(hemispheres[1]), -1).otherwise(1)
    decimal_degrees = sign * (degrees + minutes / 60 + coalesce(seconds, lit(0)) / 3600)
    with_decimal_point = regexp_replace(text, r"\A(-?[0-9]+),([0-9]+)\z", "$1.$2")
    return coalesce(
        decimal_degrees.cast("decimal(10,6)").cast("string"), with_decimal_point
    )


def coordinate_status(latitude: Column, longitude: Column) -> Column:
    """Return 'located' for valid coordinates in degrees, or the reason they are invalid."""
    return (
        when(latitude.isNull() | longitude.isNull(), "unreadable")
        .when((F.abs(latitude) > 90) | (F.abs(longitude) > 180), "out_of_range")
        .when((latitude == 0) & (longitude == 0), "placeholder")
        .otherwise("located")
    )


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates in metres.

    This avoids special cases at the poles and the antimeridian.
    """
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": cos(lat_rad) * cos(lon_rad) * EARTH_RADIUS_M,
        "y": cos(lat_rad) * sin(lon_rad) * EARTH_RADIUS_M,
        "z": sin(lat_rad) * EARTH_RADIUS_M,
    }


def arc_to_chord_metres(arc_metres: float) -> float:
    """Convert a great-circle distance to a straight-line chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_metres / EARTH_RADIUS_M, math.pi) / 2)


def chord_to_arc_km(chord_metres: Column) -> Column:
    """Convert a straight-line chord length in metres to a great-circle distance in kilometres."""
    sin_half_angle = chord_metres / (2 * EARTH_RADIUS_M)
    return (
        asin(when(sin_half_angle > 1, 1.0).otherwise(sin_half_angle))
        * 2
        * EARTH_RADIUS_M
        / 1000
    )
