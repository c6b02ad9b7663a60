"""Plot points from location texts (x is longitude, y latitude, no CRS), and distances on the globe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from windmark.functions.numbers import coerce_numeric


def shortest_decimal(x: Column) -> Column:
    """A double as its shortest round-trip decimal text (``44.2071``, ``10.0``).

    Values from 1e-4 up to 1e16 are written positionally; others keep the JVM's
    scientific form.
    """
    plain = F.regexp_replace(x.cast("string").cast("decimal(38,18)").cast("string"), r"0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    positional = (F.abs(x) < F.lit(1e16)) & ((x == 0) | (F.abs(x) >= F.lit(1e-4)))
    return F.when(x.isNull(), None).when(positional, plain).otherwise(x.cast("string"))


def point_geometry(latitude: Column | str, longitude: Column | str) -> dict[str, Column]:
    """x, y and ``POINT (x y)`` text for a location; all null when a text is not a number."""
    lat = F.col(latitude) if isinstance(latitude, str) else latitude
    lon = F.col(longitude) if isinstance(longitude, str) else longitude
    x = coerce_numeric(lon)
    y = coerce_numeric(lat)
    wkt = F.when(x.isNotNull() & y.isNotNull(),
                 F.concat(F.lit("POINT ("), shortest_decimal(x), F.lit(" "), shortest_decimal(y), F.lit(")")))
    return {"x": x, "y": y, "wkt": wkt}


EARTH_RADIUS_KM = 6371.0


def degrees(latitude: Column | str, longitude: Column | str) -> dict[str, Column]:
    """``y`` and ``x`` of a location on the globe; both null unless its texts are numbers within 90 and 180 degrees."""
    y, x = coerce_numeric(latitude), coerce_numeric(longitude)
    valid = (F.abs(y) <= 90) & (F.abs(x) <= 180)
    return {"y": F.when(valid, y), "x": F.when(valid, x)}


def great_circle_km(y1: Column, x1: Column, y2: Column, x2: Column) -> Column:
    """Distance between two points given in degrees, by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(y1, y2) + F.cos(F.radians(y1)) * F.cos(F.radians(y2)) * half(x1, x2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def cube(y: Column, x: Column, side_km: float) -> list[Column]:
    """The cube of a grid through the globe that holds a point given in degrees.

    Points at most ``side_km`` apart lie in the same or in touching cubes, also across the
    date line and around the poles.
    """
    level = F.cos(F.radians(y))
    axes = (level * F.cos(F.radians(x)), level * F.sin(F.radians(x)), F.sin(F.radians(y)))
    return [F.floor(axis * EARTH_RADIUS_KM / side_km).cast("int") for axis in axes]
