"""Shooting records: cleaning and reports.

One raw row is one victim of a shooting incident, so an incident with three
victims has three rows sharing ``INCIDENT_KEY``. Reports say whether they count
victims (rows) or incidents (distinct keys). Distinct counts per group run as
Spark's two-stage distinct aggregate: rows are first grouped by (group, key),
which spreads a hot group such as one busy precinct over many tasks, before
the per-group totals are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter import rules
from blotter.functions.cleaning import (
    nullify_sentinels,
    nullify_values,
    parse_date,
    recode,
    strict_date,
)
from blotter.functions.geo import pixel_x, pixel_y
from blotter.operators.relational import (
    count_by,
    dense_counts,
    fill_from_dimension,
    hour_of,
    months_without_gaps,
)
from blotter.operators.sketches import approx_distinct

KEY = "INCIDENT_KEY"


def clean_shootings(raw: DataFrame) -> DataFrame:
    """Parse dates, unify race, drop invalid age groups, expand sex codes, null placeholders.

    Keeps every row and every column in order. Idempotent: cleaning the output
    again changes nothing.
    """
    df = parse_date(raw, "OCCUR_DATE")
    df = recode(df, ["PERP_RACE", "VIC_RACE"], rules.SHOOTING_RACE_RECODE)
    df = nullify_values(
        df,
        {"PERP_AGE_GROUP": rules.SHOOTING_INVALID_AGE_GROUPS, "VIC_AGE_GROUP": rules.SHOOTING_INVALID_AGE_GROUPS},
    )
    df = recode(df, ["PERP_SEX", "VIC_SEX"], rules.SHOOTING_SEX_RECODE)
    return nullify_sentinels(df, rules.SHOOTING_PLACEHOLDERS, exclude=["OCCUR_DATE"])


def by_perp_race(clean: DataFrame) -> DataFrame:
    return count_by(clean.where(F.col("PERP_RACE").isNotNull()), "PERP_RACE")


def by_borough(clean: DataFrame) -> DataFrame:
    return count_by(clean, "BORO")


def by_year_borough(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.year("OCCUR_DATE").alias("year"), "BORO").agg(
        F.count(F.lit(1)).alias("victims"), F.countDistinct(KEY).alias("incidents")
    )


def monthly_series(clean: DataFrame) -> DataFrame:
    """Incidents and victims per calendar month from the first to the last dated month."""
    dated = clean.where(F.col("OCCUR_DATE").isNotNull())
    m = (F.year("OCCUR_DATE") * 12 + F.month("OCCUR_DATE") - 1).alias("m")
    counts = dated.groupBy(m).agg(
        F.countDistinct(KEY).alias("incidents"), F.count(F.lit(1)).alias("victims")
    )
    return months_without_gaps(counts, "m", ["incidents", "victims"])


def victim_race_by_sex(clean: DataFrame) -> DataFrame:
    return dense_counts(count_by(clean, ["VIC_RACE", "VIC_SEX"]), "VIC_RACE", "VIC_SEX")


def murder_share_by_borough(clean: DataFrame) -> DataFrame:
    murder = F.lower(F.col("STATISTICAL_MURDER_FLAG")) == "true"
    agg = clean.groupBy("BORO").agg(
        F.count(F.lit(1)).alias("victims"), F.count(F.when(murder, 1)).alias("murders")
    )
    return agg.withColumn("share", F.col("murders") / F.col("victims"))


def victims_per_incident(raw: DataFrame) -> DataFrame:
    """How many incidents have 1, 2, ... distinct victim rows (exact repeats count once)."""
    per_incident = raw.distinct().groupBy(KEY).agg(F.count(F.lit(1)).alias("victims"))
    return per_incident.groupBy("victims").agg(F.count(F.lit(1)).alias("incidents"))


def perp_victim_race_matrix(clean: DataFrame) -> DataFrame:
    return count_by(clean, ["PERP_RACE", "VIC_RACE"])


def by_hour(raw: DataFrame) -> DataFrame:
    """Distinct incidents and victims per hour of day: 24 rows, zero-filled."""
    hour = hour_of(F.col("OCCUR_TIME"))
    counts = (
        raw.where(hour.isNotNull())
        .groupBy(hour.alias("hour"))
        .agg(F.countDistinct(KEY).alias("incidents"), F.count(F.lit(1)).alias("victims"))
    )
    hours = raw.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return fill_from_dimension(hours, counts, ["hour"], ["incidents", "victims"]).orderBy("hour")


def by_precinct(raw: DataFrame) -> DataFrame:
    agg = raw.groupBy("PRECINCT").agg(
        F.countDistinct(KEY).alias("incidents"), F.count(F.lit(1)).alias("victims")
    )
    return agg.orderBy(F.col("incidents").desc(), F.col("PRECINCT").asc_nulls_first())


def top_locations(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` location descriptions with the most distinct incidents, ranked 1..n."""
    counts = (
        clean.where(F.col("LOCATION_DESC").isNotNull())
        .groupBy("LOCATION_DESC")
        .agg(F.countDistinct(KEY).alias("incidents"))
    )
    order = [F.col("incidents").desc(), F.col("LOCATION_DESC").asc()]
    top = counts.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "LOCATION_DESC", "incidents").orderBy("rank")


def date_status(raw_date) -> F.Column:
    """``valid``, ``missing`` or ``invalid`` for a raw MM/dd/yyyy date text."""
    return (
        F.when(raw_date.isNull(), F.lit("missing"))
        .when(strict_date(raw_date).isNotNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )


def date_audit(raw: DataFrame) -> DataFrame:
    return count_by(raw.withColumn("status", date_status(F.col("OCCUR_DATE"))), "status")


def invalid_dates(raw: DataFrame) -> DataFrame:
    """Raw rows whose date text is present but not a valid MM/dd/yyyy date."""
    return raw.where(date_status(F.col("OCCUR_DATE")) == "invalid")


def approx_incidents_by_year_borough(clean: DataFrame) -> DataFrame:
    return approx_distinct(clean, [F.year("OCCUR_DATE").alias("year"), "BORO"], KEY, "incidents_est")


def map_points(clean: DataFrame, *more: str) -> DataFrame:
    """One labelled point per row with both coordinates present (NaN counts as missing), and ``more`` columns."""
    lat, lon = F.col("Latitude"), F.col("Longitude")
    has_both = lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    return clean.where(has_both).select(KEY, "Latitude", "Longitude", F.col("LOCATION_DESC").alias("label"), *more)


def near_repeats(clean: DataFrame, metres: float = 400.0, days: int = 14) -> DataFrame:
    """For each located and dated incident, the other incidents near it in the ``days`` before.

    Places become points in space, whose straight distance is never above the
    one along the ground. Each earlier incident is dealt to its cell of space and
    time, and each incident looks only into the cells that its reach touches, so
    no neighbour is missed at a cell's edge, a borough's or the date line.
    """
    radius = 6_371_000.0
    lat, lon = F.radians("Latitude"), F.radians("Longitude")
    day = F.unix_date("OCCUR_DATE")
    located = map_points(clean.where("OCCUR_DATE IS NOT NULL"), "OCCUR_DATE").select(
        KEY, day.alias("day"), (radius * F.cos(lat) * F.cos(lon)).alias("x"), (radius * F.cos(lat) * F.sin(lon)).alias("y"),
        (radius * F.sin(lat)).alias("z"),
    ).distinct()
    size = {"x": 2 * metres, "y": 2 * metres, "z": 2 * metres, "day": 2 * days}
    cell = {f"cell_{c}": F.floor(F.col(c) / width) for c, width in size.items()}
    earlier = located.select(*[F.col(c).alias(f"other_{c}") for c in located.columns], *[v.alias(k) for k, v in cell.items()])
    looking = located
    for axis, (before, after) in {**dict.fromkeys("xyz", (metres, metres)), "day": (days, -1)}.items():
        first, last = F.floor((F.col(axis) - before) / size[axis]), F.floor((F.col(axis) + after) / size[axis])
        looking = looking.withColumn(f"cell_{axis}", F.explode(F.sequence(first, last)))
    straight = F.sqrt(sum((F.col(c) - F.col(f"other_{c}")) ** 2 for c in "xyz"))
    along_ground = 2 * radius * F.asin(F.least(straight / (2 * radius), F.lit(1.0)))
    apart = F.col("day") - F.col("other_day")
    found = (
        looking.join(earlier, list(cell))
        .where((F.col(KEY) != F.col(f"other_{KEY}")) & apart.between(1, days) & (along_ground <= metres))
        .groupBy(KEY).agg(F.countDistinct(f"other_{KEY}").alias("earlier_incidents"), F.min(apart).alias("days_since_last"))
    )
    return located.select(KEY).distinct().join(found, KEY, "left").select(
        KEY, F.coalesce("earlier_incidents", F.lit(0)).cast("bigint").alias("earlier_incidents"),
        F.col("days_since_last").cast("int").alias("days_since_last"),
    )


def hot_spots(points: DataFrame, zoom: int = 14, cell_px: int = 64) -> DataFrame:
    """Map cells whose surroundings hold more incidents than chance explains (Getis-Ord statistic).

    Each cell hands its incidents to itself and its eight neighbours, so one
    aggregate finds every neighbourhood without a join.
    """
    cells = points.groupBy(
        F.floor(pixel_x(F.col("Longitude"), zoom) / cell_px).cast("bigint").alias("cell_x"),
        F.floor(pixel_y(F.col("Latitude"), zoom) / cell_px).cast("bigint").alias("cell_y"),
    ).agg(F.countDistinct(KEY).alias("incidents"))
    near = cells.select("*", F.explode(F.sequence(F.lit(-1), F.lit(1))).alias("dx")).select(
        "*", F.explode(F.sequence(F.lit(-1), F.lit(1))).alias("dy")
    )
    summed = near.groupBy((F.col("cell_x") + F.col("dx")).alias("cell_x"), (F.col("cell_y") + F.col("dy")).alias("cell_y")).agg(
        F.max(F.expr("if(dx = 0 and dy = 0, incidents, null)")).alias("incidents"),
        F.sum("incidents").alias("nearby"), F.count(F.lit(1)).cast("double").alias("w"),
    ).where("incidents is not null")
    incidents = F.col("incidents").cast("double")
    totals = cells.agg(
        F.struct(F.count(F.lit(1)).cast("double").alias("n"), F.sum(incidents).alias("t"), F.sum(incidents**2).alias("q"))
    ).scalar()
    spread = F.expr("sqrt((all.n * all.q - all.t * all.t) * w * (all.n - w) / nullif(all.n - 1, 0))")
    return (
        summed.withColumn("all", totals)
        .withColumn("z_score", F.expr("all.n * nearby - w * all.t") / F.nullif(spread, F.lit(0.0)))
        .select("cell_x", "cell_y", "incidents", "nearby", "z_score", F.coalesce(F.col("z_score") > 1.96, F.lit(False)).alias("hot"))
    )


def map_clusters(
    points: DataFrame, zooms=(10, 12, 14), cell_px: int = 64, lat: str = "Latitude", lon: str = "Longitude"
) -> DataFrame:
    """Points grouped into square screen cells at each zoom, with counts and centroids.

    The zoom levels are generated per row, so one scan and one aggregate cover
    every zoom; each task pre-aggregates its cells before the shuffle.
    """
    z = F.col("zoom")
    per_zoom = points.select(
        F.col(lat).alias("_lat"), F.col(lon).alias("_lon"),
        F.explode(F.array(*[F.lit(int(v)) for v in zooms])).alias("zoom"),
    )
    cells = per_zoom.select(
        "zoom",
        "_lat",
        "_lon",
        F.floor(pixel_x(F.col("_lon"), z) / cell_px).cast("bigint").alias("cell_x"),
        F.floor(pixel_y(F.col("_lat"), z) / cell_px).cast("bigint").alias("cell_y"),
    )
    return cells.groupBy("zoom", "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("_lat").alias("lat"),
        F.avg("_lon").alias("lon"),
    )


def marker_clusters(points: DataFrame) -> DataFrame:
    """Distance-based marker clusters of the map points at every zoom of the interactive map (80-pixel radius)."""
    from blotter.operators.geo import marker_clusters as cluster

    return cluster(points)
