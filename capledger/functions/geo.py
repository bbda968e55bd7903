"""GeoJSON geometry helpers on JSON text columns.

Spark has no general geometry type, so geometries stay GeoJSON strings. Each
function parses the ``coordinates`` member at the nesting depth its ``type``
implies and rebuilds or summarises it with higher-order array functions, all
inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capledger.functions.text import _c

EARTH_RADIUS_M = 6378137.0

# Nesting depth of the coordinate array for each GeoJSON geometry type.
DEPTH_BY_TYPE = {
    "Point": 1,
    "MultiPoint": 2,
    "LineString": 2,
    "Polygon": 3,
    "MultiLineString": 3,
    "MultiPolygon": 4,
}

# Geometry type levels in ascending order, used for ranking.
GEOMETRY_TYPE_LEVELS = [
    "GEOMETRY", "POINT", "LINESTRING", "POLYGON", "MULTIPOINT",
    "MULTILINESTRING", "MULTIPOLYGON", "GEOMETRYCOLLECTION",
]


def _array_type(depth: int) -> T.DataType:
    t: T.DataType = T.DoubleType()
    for _ in range(depth):
        t = T.ArrayType(t)
    return t


def geometry_type_name(geometry) -> Column:
    """The GeoJSON ``type`` member as written."""
    return F.get_json_object(_c(geometry), "$.type")


def geometry_type(geometry) -> Column:
    """Upper-case geometry type of a GeoJSON geometry."""
    return F.upper(geometry_type_name(geometry))


def _parsed_coordinates(geometry, depth: int) -> Column:
    """The ``coordinates`` member parsed at ``depth``, reading the geometry text once."""
    schema = T.StructType([T.StructField("coordinates", _array_type(depth))])
    return F.from_json(_c(geometry), schema).getField("coordinates")


def _map_positions(arr: Column, depth: int, fn) -> Column:
    if depth == 1:
        return fn(arr)
    return F.transform(arr, lambda a: _map_positions(a, depth - 1, fn))


def _positions(arr: Column, depth: int) -> Column:
    """Flatten a coordinate array of ``depth`` to an array of positions."""
    if depth == 1:
        return F.array(arr)
    out = arr
    for _ in range(depth - 2):
        out = F.flatten(out)
    return out


def _members(geometry) -> Column:
    """The member geometries of a GeometryCollection, as GeoJSON texts."""
    return F.from_json(_c(geometry), "geometries array<string>").getField("geometries")


def _transform_geometry(geometry, fx, fy) -> Column:
    """Change every position, also in the members of a collection (which are no collections themselves)."""
    members = F.transform(_members(geometry), lambda g: _transform_simple(g, fx, fy))
    whole = F.concat(F.lit('{"type":"GeometryCollection","geometries":['), F.array_join(members, ","), F.lit("]}"))
    readable = members.isNotNull() & ~F.exists(members, lambda g: g.isNull())
    return F.when(geometry_type_name(geometry) == "GeometryCollection", F.when(readable, whole)).otherwise(
        _transform_simple(geometry, fx, fy))


def _transform_simple(geometry, fx, fy) -> Column:
    g = _c(geometry)
    t = geometry_type_name(g)

    def position_fn(p: Column) -> Column:
        return F.transform(p, lambda v, i: F.when(i == 0, fx(v)).when(i == 1, fy(v)).otherwise(v))

    out = None
    for name, depth in DEPTH_BY_TYPE.items():
        parsed = _parsed_coordinates(g, depth)
        rebuilt = F.concat(
            F.lit('{"type":"' + name + '","coordinates":'),
            F.to_json(_map_positions(parsed, depth, position_fn)),
            F.lit("}"),
        )
        # Coordinates that can't be read make the whole text null, so they are parsed once and not tested first.
        out = F.when(t == name, rebuilt) if out is None else out.when(t == name, rebuilt)
    return out


def to_web_mercator(geometry) -> Column:
    """Project every position of a degree-based GeoJSON geometry to EPSG:3857 metres.

    Null or unreadable geometry gives null.
    """
    return _transform_geometry(
        geometry,
        lambda lon: F.lit(EARTH_RADIUS_M) * F.radians(lon),
        lambda lat: F.lit(EARTH_RADIUS_M) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2)),
    )


def from_web_mercator(geometry) -> Column:
    """Convert every position of a Web Mercator GeoJSON geometry back to degrees."""
    return _transform_geometry(
        geometry,
        lambda x: F.degrees(x / F.lit(EARTH_RADIUS_M)),
        lambda y: F.degrees(F.lit(2.0) * F.atan(F.exp(y / F.lit(EARTH_RADIUS_M))) - F.lit(math.pi / 2)),
    )


def positions(geometry) -> Column:
    """All positions of a GeoJSON geometry as ``array<array<double>>``, those of a collection's members one after another.

    Null for null or unreadable geometry. A polygon's closing position is kept.
    """
    return F.when(geometry_type_name(geometry) == "GeometryCollection",
                  F.flatten(F.transform(_members(geometry), _simple_positions))).otherwise(_simple_positions(geometry))


def _simple_positions(geometry) -> Column:
    g = _c(geometry)
    t = geometry_type_name(g)
    out = None
    for name, depth in DEPTH_BY_TYPE.items():
        parsed = _parsed_coordinates(g, depth)
        flat = _positions(parsed, depth)
        out = F.when(t == name, flat) if out is None else out.when(t == name, flat)
    return out


def is_valid_geometry(geometry) -> Column:
    """True when the text is a GeoJSON object with a known type and readable coordinates."""
    p = positions(geometry)
    return F.coalesce(p.isNotNull() & (F.size(p) > 0), F.lit(False))


def geometry_type_rank(geom_type) -> Column:
    """Rank of an upper-case geometry type in ``GEOMETRY_TYPE_LEVELS`` (1-based, 0 if unknown)."""
    return F.array_position(F.array(*[F.lit(v) for v in GEOMETRY_TYPE_LEVELS]), _c(geom_type))
