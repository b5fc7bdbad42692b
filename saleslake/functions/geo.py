"""Geographic column expressions: the bounding box, state lookups, distance."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from saleslake.schema import BRAZIL_BOX, EARTH_RADIUS_KM, OTHER_REGION, SAO_PAULO, STATES


def in_box(lat: Column, lon: Column, box: tuple[float, float, float, float] = BRAZIL_BOX) -> Column:
    """True when both coordinates are set and inside the box, ends included."""
    lat_min, lat_max, lon_min, lon_max = box
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & lat.between(lat_min, lat_max)
        & lon.between(lon_min, lon_max)
    )


def _state_map(states: list[tuple[str, str, float, float]]) -> Column:
    # A literal map from state code to (region, lat, lon).  The table has a fixed
    # size, so a map lookup inside the projection replaces a join altogether.
    pairs = []
    for code, region, lat, lon in states:
        pairs += [F.lit(code), F.struct(F.lit(region).alias("region"), F.lit(lat).alias("lat"), F.lit(lon).alias("lon"))]
    return F.create_map(*pairs)


def state_info(state: Column, states: list[tuple[str, str, float, float]] = STATES) -> Column:
    """Struct (region, lat, lon) of the state's upper-case code, or NULL if unknown."""
    return F.try_element_at(_state_map(states), F.upper(state))


def region_of(state: Column, states: list[tuple[str, str, float, float]] = STATES) -> Column:
    """Region of the state's upper-case code; ``Outros`` for anything else, NULL included."""
    return F.coalesce(state_info(state, states).getField("region"), F.lit(OTHER_REGION))


def haversine_km(
    lat: Column,
    lon: Column,
    origin: tuple[float, float] = SAO_PAULO,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance in km from ``origin``; NULL when a coordinate is NULL.

    The haversine term is clamped at 1 with a ``when`` rather than ``least``,
    because ``least`` skips NULL and would turn a missing point into a distance.
    """
    lat0, lon0 = origin
    dlat = F.radians(lat - F.lit(lat0))
    dlon = F.radians(lon - F.lit(lon0))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(F.lit(lat0))) * F.cos(F.radians(lat)) * F.pow(
        F.sin(dlon / 2), 2
    )
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(a))
