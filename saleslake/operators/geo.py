"""Coordinate repair, region lookup and distance as row-local projections.

The 27-state table is a literal map inside the projection, so none of these
operators shuffles or joins; each stays inside one whole-stage-codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from saleslake.functions.geo import haversine_km, in_box, region_of, state_info
from saleslake.schema import BRAZIL_BOX, SAO_PAULO, STATES


def repair_coordinates(
    df: DataFrame,
    states: list[tuple[str, str, float, float]] = STATES,
    box: tuple[float, float, float, float] = BRAZIL_BOX,
) -> DataFrame:
    """Replace missing or out-of-box coordinates with the state's centre when the state is known.

    Both coordinates are replaced together and ``coords_approximate`` is set.
    Rows of an unknown or NULL state keep their coordinates, unflagged.
    Repairing the output again changes nothing.
    """
    info = state_info(F.col("state"), states)
    fix = ~in_box(F.col("lat"), F.col("lon"), box) & info.isNotNull()
    return df.withColumns(
        {
            "lat": F.when(fix, info.getField("lat")).otherwise(F.col("lat")),
            "lon": F.when(fix, info.getField("lon")).otherwise(F.col("lon")),
            "coords_approximate": fix,
        }
    )


def lookup_region(df: DataFrame, states: list[tuple[str, str, float, float]] = STATES) -> DataFrame:
    """Add ``region`` from the state's upper-case code, ``Outros`` when unknown; never NULL."""
    return df.withColumn("region", region_of(F.col("state"), states))


def add_distance(df: DataFrame, origin: tuple[float, float] = SAO_PAULO) -> DataFrame:
    """Add ``distance_km`` from ``origin`` to the (repaired) point; NULL for a missing point."""
    return df.withColumn("distance_km", haversine_km(F.col("lat"), F.col("lon"), origin))


def enrich_geography(df: DataFrame) -> DataFrame:
    """Coordinate repair, then region and distance: the geography of a silver row."""
    return add_distance(lookup_region(repair_coordinates(df)))


def in_box_rows(df: DataFrame, box: tuple[float, float, float, float] = BRAZIL_BOX) -> DataFrame:
    """Rows whose coordinates are set and inside the box; repaired rows count too."""
    return df.where(in_box(F.col("lat"), F.col("lon"), box))
