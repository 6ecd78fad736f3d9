"""Parse site coordinates, which are stored as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from accessio.functions.conversions import plain_number
from accessio.functions.geo import to_cartesian, coordinate_status, to_decimal_degrees
from accessio.model.specimens import SITE

# Maps each coordinate column to its positive and negative hemisphere letters.
COORDINATE_HEMISPHERES = {"latitude": "NS", "longitude": "EW"}


def site_degrees(sites: DataFrame) -> DataFrame:
    """Return each ``site_id`` with its parsed ``latitude_deg``, ``longitude_deg`` and ``status``."""
    degree_cols = {f"{name}_deg": plain_number(name) for name in COORDINATE_HEMISPHERES}
    status = coordinate_status(*map(col, degree_cols)).alias("status")
    return sites.withColumns(degree_cols).select(SITE.id, *degree_cols, status)


def located_sites(sites: DataFrame) -> DataFrame:
    """Return ``site_degrees`` for the sites with valid coordinates."""
    return site_degrees(sites).filter("status = 'located'").drop("status")


def site_positions(sites: DataFrame) -> DataFrame:
    """Return each located ``site_id`` with its Cartesian ``x``, ``y`` and ``z`` in metres."""
    cartesian_cols = to_cartesian(col("latitude_deg"), col("longitude_deg"))
    return (
        located_sites(sites)
        .withColumns(cartesian_cols)
        .select(SITE.id, *cartesian_cols)
    )


def repaired_sites(sites: DataFrame) -> DataFrame:
    """Return the sites whose coordinates are valid only after conversion to decimal degrees.

    The result contains the converted coordinates, with the original values in ``old_*`` columns.
    """
    converted = {
        name: to_decimal_degrees(name, hemispheres)
        for name, hemispheres in COORDINATE_HEMISPHERES.items()
    }
    status = coordinate_status(*map(plain_number, COORDINATE_HEMISPHERES))
    return (
        sites.filter(status == "unreadable")
        .withColumns(
            {f"old_{name}": col(name) for name in COORDINATE_HEMISPHERES} | converted
        )
        .filter(status == "located")
    )
