"""Distance-based marker clustering of map points, as an interactive map does it.

At each zoom level, markers within a pixel radius of a cluster's centre join
that cluster. The heaviest marker is a centre first, then the heaviest of those
out of its reach, and so on; every marker joins the nearest centre.

Run marker by marker, that is a sequential pass over the whole map. Here all
zoom levels and the whole map are clustered at once, in rounds: a marker that
outweighs all undecided ones in reach becomes a centre, and those in its reach
are decided. The centres are exactly those of the sequential pass, and no block
or tile edge keeps neighbours apart.

Points are first folded into fine cells of a fraction of the radius, from the
finest zoom to the coarser ones. A cell is one weighted marker, so the rounds
are bounded by the area of the map, not by the number of points.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geo import pixel_x, pixel_y
from blotter.session import ensure_checkpoint_dir

# Fine cells along a radius.
CELLS_PER_RADIUS = 4


def _in_reach(markers: DataFrame, others: DataFrame, radius_px: float, how: str, *conditions: Column) -> DataFrame:
    """Join markers with those of ``others`` (with the prefix ``other_``) at most a radius apart at their zoom.

    Both sides grow with the map, so both are shuffled and none is sent whole to all executors.
    """
    tile = [F.floor(F.col(c) / radius_px) for c in ("px", "py")]
    looking = markers.withColumn("_tile", F.struct("zoom", tile[0].alias("x"), tile[1].alias("y")))
    around = F.expr("flatten(transform(sequence(-1, 1), i -> transform(sequence(-1, 1), j -> struct(zoom, x + i as x, y + j as y))))")
    held = others.select("*", tile[0].alias("x"), tile[1].alias("y")).select(
        F.explode(around).alias("_other_tile"), *[F.col(c).alias(f"other_{c}") for c in ("fx", "fy", "count", "px", "py")]
    )
    near = F.hypot(F.col("px") - F.col("other_px"), F.col("py") - F.col("other_py")) <= radius_px
    return looking.join(held.hint("merge"), [F.col("_tile") == F.col("_other_tile"), near, *conditions], how).drop("_tile", "_other_tile")


def _fine_cells(points: DataFrame, lat: str, lon: str, zooms: list[int], radius_px: float) -> DataFrame:
    """Weighted markers per zoom, with centroids in pixels; coarser zooms fold the cells of the finest."""
    finest, fine = max(zooms), radius_px / CELLS_PER_RADIUS
    at = points.select(
        F.col(lat).alias("lat"), F.col(lon).alias("lon"),
        pixel_x(F.col(lon), finest).alias("px"), pixel_y(F.col(lat), finest).alias("py"),
    )
    sums = ["lat", "lon", "px", "py"]
    cells = at.groupBy(F.floor(F.col("px") / fine).alias("fx"), F.floor(F.col("py") / fine).alias("fy")).agg(
        F.count(F.lit(1)).alias("count"), *[F.sum(c).alias(c) for c in sums]
    )
    folded = cells.withColumn("zoom", F.explode(F.array(*map(F.lit, zooms))))
    shrunk = F.pow(F.lit(2.0), finest - F.col("zoom"))
    folded = folded.groupBy("zoom", F.floor(F.col("fx") / shrunk).alias("fx"), F.floor(F.col("fy") / shrunk).alias("fy")).agg(
        F.sum("count").alias("count"), *[F.sum(c).alias(c) for c in sums]
    )
    return folded.withColumns({c: F.col(c) / F.col("count") / shrunk for c in ("px", "py")})


def marker_clusters(
    points: DataFrame, lat: str = "Latitude", lon: str = "Longitude", zooms: Iterable[int] = range(19), radius_px: float = 80.0
) -> DataFrame:
    """Clusters per zoom: ``zoom, cluster_x, cluster_y, count, lat, lon``.

    ``cluster_x`` and ``cluster_y`` name the fine cell of the centre, ``lat``
    and ``lon`` are the mean place of the cluster's points.
    """
    ensure_checkpoint_dir(points.sparkSession)
    markers = _fine_cells(points, lat, lon, sorted(set(zooms)), radius_px).checkpoint()
    # Ties go by cell, so that one of any two markers always outweighs the other.
    heavier = F.struct("other_count", "other_fx", "other_fy") > F.struct("count", "fx", "fy")
    undecided, centres = markers, markers.limit(0)
    while not undecided.isEmpty():
        new = _in_reach(undecided, undecided, radius_px, "left_anti", heavier).checkpoint()
        undecided = _in_reach(undecided, new, radius_px, "left_anti").checkpoint()
        centres = centres.unionByName(new)
    distance = F.hypot(F.col("px") - F.col("other_px"), F.col("py") - F.col("other_py"))
    nearest = Window.partitionBy("zoom", "fx", "fy").orderBy(distance, "other_fx", "other_fy")
    joined = _in_reach(markers, centres, radius_px, "inner").withColumn("_rank", F.row_number().over(nearest)).where("_rank = 1")
    return joined.groupBy("zoom", F.col("other_fx").alias("cluster_x"), F.col("other_fy").alias("cluster_y")).agg(
        F.sum("count").alias("count"), (F.sum("lat") / F.sum("count")).alias("lat"), (F.sum("lon") / F.sum("count")).alias("lon")
    )
