"""Great-circle distance as a Spark column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for all distances, in kilometres.
EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lng1, lat2, lng2, *, swap_axes: bool = False) -> Column:
    """Haversine distance in km between two positions given in degrees.

    ``swap_axes=True`` reads each latitude as a longitude and vice versa, which
    reproduces figures computed with the two axes exchanged. A null or NaN
    coordinate gives null, never a spurious antipodal distance.
    """
    lat1, lng1, lat2, lng2 = (F.col(c) if isinstance(c, str) else c for c in (lat1, lng1, lat2, lng2))
    if swap_axes:
        lat1, lng1, lat2, lng2 = lng1, lat1, lng2, lat2
    a = F.pow(F.sin((F.radians(lat2) - F.radians(lat1)) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * F.pow(F.sin((F.radians(lng2) - F.radians(lng1)) / 2), 2)
    clamped = F.when(F.isnan(a), F.lit(None).cast("double")).when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.asin(F.sqrt(clamped)) * 2 * EARTH_RADIUS_KM
