"""Web-Mercator projection as Spark column expressions.

Slippy-map tiles are 256 pixels wide; at zoom ``z`` the whole world is
``256 * 2^z`` pixels across. These expressions turn latitude and longitude into
global pixel coordinates at a zoom level, entirely inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web-Mercator is undefined at the poles; maps clamp latitude to this value.
MAX_LATITUDE = 85.0511


def world_pixels(zoom: Column | int) -> Column:
    return F.lit(256.0) * F.pow(F.lit(2.0), zoom if isinstance(zoom, Column) else F.lit(zoom))


def pixel_x(lon: Column, zoom: Column | int) -> Column:
    return world_pixels(zoom) * (lon + F.lit(180.0)) / F.lit(360.0)


def pixel_y(lat: Column, zoom: Column | int) -> Column:
    clamped = F.greatest(F.least(lat, F.lit(MAX_LATITUDE)), F.lit(-MAX_LATITUDE))
    merc = F.asinh(F.tan(F.radians(clamped)))
    return world_pixels(zoom) * (F.lit(1.0) - merc / F.lit(math.pi)) / F.lit(2.0)
