"""Shooting jobs: each reads the raw shooting table from a folder and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter import rules
from blotter.plans import shootings as plan
from blotter.session import workspace
from blotter.sources import tables
from blotter.sources.files import csv_scan, read_raw
from blotter.sources.schemas import SHOOTING_INCIDENTS


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "shooting_incidents")


def clean(spark: SparkSession, folder: str) -> DataFrame:
    return plan.clean_shootings(_raw(spark, folder))


def shootings_clean_load(spark: SparkSession, folder: str, load_id: str | None = None) -> DataFrame:
    """Clean the raw records and append them to the clean shootings table.

    Only files that no earlier run has loaded are cleaned and stored; the rows
    of the whole delivery are returned. With a ``load_id`` of one's own, the
    delivery is one load, which replaces an earlier one of that id.
    """
    target = f"{workspace(spark, folder)}/shootings_clean"
    if load_id:
        return tables.append_batch(clean(spark, folder), target, load_id)
    source = f"{folder.rstrip('/')}/shooting_incidents.parquet"
    reader = spark.read.schema(SHOOTING_INCIDENTS)
    return tables.append_new_files(spark, source, lambda files: plan.clean_shootings(reader.parquet(*files)), target)


def shootings_csv_load(spark: SparkSession, extract: str, line_breaks: bool = True) -> DataFrame:
    """Clean the shooting extract, a folder of CSV files with headers, and append it to the clean shootings table.

    As for the Parquet delivery, files that are already stored aren't loaded again. See
    :func:`blotter.sources.files.csv_scan` for ``line_breaks``.
    """
    def read(files: list[str]) -> DataFrame:
        return plan.clean_shootings(csv_scan(spark, files, SHOOTING_INCIDENTS, line_breaks))

    return tables.append_new_files(spark, extract, read, f"{workspace(spark, extract)}/shootings_clean")


def shootings_idempotent_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the distinct cleaned rows into a deduplicated clean shootings table.

    Rows that are stored already change nothing, so reruns and restarts converge on the same table.
    """
    return tables.merge_by_range(
        clean(spark, folder), f"{workspace(spark, folder)}/shootings_dedup", plan.KEY, DataFrame.distinct
    )


def shootings_near_repeats(spark, folder):
    return plan.near_repeats(clean(spark, folder))


def shooting_hot_spots(spark, folder):
    return plan.hot_spots(plan.map_points(clean(spark, folder)))


def shootings_by_perp_race(spark, folder):
    return plan.by_perp_race(clean(spark, folder))


def shootings_by_borough(spark, folder):
    return plan.by_borough(clean(spark, folder))


def shootings_by_year_borough(spark, folder):
    return plan.by_year_borough(clean(spark, folder))


def shootings_monthly_series(spark, folder):
    return plan.monthly_series(clean(spark, folder))


def shootings_victim_race_by_sex(spark, folder):
    return plan.victim_race_by_sex(clean(spark, folder))


def shootings_murder_share_by_borough(spark, folder):
    return plan.murder_share_by_borough(clean(spark, folder))


def shootings_victims_per_incident(spark, folder):
    return plan.victims_per_incident(_raw(spark, folder))


def shootings_perp_victim_race_matrix(spark, folder):
    return plan.perp_victim_race_matrix(clean(spark, folder))


def shootings_by_hour(spark, folder):
    return plan.by_hour(_raw(spark, folder))


def shootings_by_precinct(spark, folder):
    return plan.by_precinct(_raw(spark, folder))


def shootings_top_locations(spark, folder):
    return plan.top_locations(clean(spark, folder))


def shootings_date_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid, missing and invalid dates; quarantine the invalid rows for review."""
    raw = _raw(spark, folder)
    tables.replace_versioned(plan.invalid_dates(raw), f"{workspace(spark, folder)}/shootings_invalid_dates")
    return plan.date_audit(raw)


def shootings_approx_distinct_incidents(spark, folder):
    return plan.approx_incidents_by_year_borough(clean(spark, folder))


def shooting_map_points(spark, folder):
    return plan.map_points(clean(spark, folder))


def shooting_map_clusters(spark, folder):
    return plan.map_clusters(plan.map_points(clean(spark, folder)))


def shooting_marker_clusters(spark, folder):
    return plan.marker_clusters(plan.map_points(clean(spark, folder)))


# Expected-result SQL (DuckDB dialect) over a view named ``shooting_incidents``.

def _nullify(expr: str, tokens) -> str:
    quoted = ", ".join(f"'{t}'" for t in tokens)
    return f"CASE WHEN ({expr}) IN ({quoted}) THEN NULL ELSE ({expr}) END"


_T = rules.SHOOTING_PLACEHOLDERS
_RACE = "CASE {c} WHEN 'ASIAN / PACIFIC ISLANDER' THEN 'ASIAN/PACIFIC ISLANDER' ELSE {c} END"
_AGE = "CASE WHEN {c} IN ('224', '1020', '940', '1022') THEN NULL ELSE {c} END"
_SEX = "CASE {c} WHEN 'M' THEN 'MALE' WHEN 'F' THEN 'FEMALE' ELSE {c} END"
_DATE = (
    "CASE WHEN regexp_full_match(OCCUR_DATE, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "THEN CAST(try_strptime(OCCUR_DATE, '%m/%d/%Y') AS DATE) END"
)

CLEAN_SHOOTINGS_SQL = f"""
SELECT INCIDENT_KEY, {_DATE} AS OCCUR_DATE,
  {_nullify('OCCUR_TIME', _T)} AS OCCUR_TIME, {_nullify('BORO', _T)} AS BORO,
  {_nullify('LOC_OF_OCCUR_DESC', _T)} AS LOC_OF_OCCUR_DESC, PRECINCT, JURISDICTION_CODE,
  {_nullify('LOC_CLASSFCTN_DESC', _T)} AS LOC_CLASSFCTN_DESC, {_nullify('LOCATION_DESC', _T)} AS LOCATION_DESC,
  {_nullify('STATISTICAL_MURDER_FLAG', _T)} AS STATISTICAL_MURDER_FLAG,
  {_nullify(_AGE.format(c='PERP_AGE_GROUP'), _T)} AS PERP_AGE_GROUP,
  {_nullify(_SEX.format(c='PERP_SEX'), _T)} AS PERP_SEX,
  {_nullify(_RACE.format(c='PERP_RACE'), _T)} AS PERP_RACE,
  {_nullify(_AGE.format(c='VIC_AGE_GROUP'), _T)} AS VIC_AGE_GROUP,
  {_nullify(_SEX.format(c='VIC_SEX'), _T)} AS VIC_SEX,
  {_nullify(_RACE.format(c='VIC_RACE'), _T)} AS VIC_RACE,
  {_nullify('X_COORD_CD', _T)} AS X_COORD_CD, {_nullify('Y_COORD_CD', _T)} AS Y_COORD_CD,
  CASE WHEN isnan(Latitude) THEN NULL ELSE Latitude END AS Latitude,
  CASE WHEN isnan(Longitude) THEN NULL ELSE Longitude END AS Longitude,
  {_nullify('Lon_Lat', _T)} AS Lon_Lat
FROM shooting_incidents
"""

_C = f"({CLEAN_SHOOTINGS_SQL}) c"

SHOOTINGS_IDEMPOTENT_RELOAD_SQL = f"SELECT DISTINCT * FROM {_C}"

SHOOTINGS_BY_PERP_RACE_SQL = f"SELECT PERP_RACE, count(*) AS count FROM {_C} WHERE PERP_RACE IS NOT NULL GROUP BY 1"

SHOOTINGS_BY_BOROUGH_SQL = f"SELECT BORO, count(*) AS count FROM {_C} GROUP BY 1"

SHOOTINGS_BY_YEAR_BOROUGH_SQL = f"""
SELECT CAST(year(OCCUR_DATE) AS INT) AS year, BORO, count(*) AS victims,
       count(DISTINCT INCIDENT_KEY) AS incidents
FROM {_C} GROUP BY 1, 2
"""

SHOOTINGS_MONTHLY_SERIES_SQL = f"""
WITH d AS (SELECT year(OCCUR_DATE) * 12 + month(OCCUR_DATE) - 1 AS m, INCIDENT_KEY
           FROM {_C} WHERE OCCUR_DATE IS NOT NULL),
n AS (SELECT m, count(DISTINCT INCIDENT_KEY) AS incidents, count(*) AS victims FROM d GROUP BY m),
span AS (SELECT unnest(range(min(m), max(m) + 1)) AS m FROM d)
SELECT CAST(span.m // 12 AS INT) AS year, CAST(span.m % 12 + 1 AS INT) AS month,
       CAST(coalesce(incidents, 0) AS BIGINT) AS incidents, CAST(coalesce(victims, 0) AS BIGINT) AS victims
FROM span LEFT JOIN n USING (m) ORDER BY 1, 2
"""

SHOOTINGS_VICTIM_RACE_BY_SEX_SQL = f"""
WITH c AS (SELECT * FROM {_C}),
r AS (SELECT DISTINCT VIC_RACE FROM c), s AS (SELECT DISTINCT VIC_SEX FROM c),
n AS (SELECT VIC_RACE, VIC_SEX, count(*) AS k FROM c GROUP BY ALL)
SELECT r.VIC_RACE, s.VIC_SEX, CAST(coalesce(n.k, 0) AS BIGINT) AS count
FROM r CROSS JOIN s LEFT JOIN n
  ON n.VIC_RACE IS NOT DISTINCT FROM r.VIC_RACE AND n.VIC_SEX IS NOT DISTINCT FROM s.VIC_SEX
"""

SHOOTINGS_MURDER_SHARE_BY_BOROUGH_SQL = f"""
SELECT BORO, count(*) AS victims,
       count(*) FILTER (WHERE lower(STATISTICAL_MURDER_FLAG) = 'true') AS murders,
       count(*) FILTER (WHERE lower(STATISTICAL_MURDER_FLAG) = 'true') / count(*) AS share
FROM {_C} GROUP BY 1
"""

SHOOTINGS_VICTIMS_PER_INCIDENT_SQL = """
SELECT victims, count(*) AS incidents FROM (
  SELECT INCIDENT_KEY, count(*) AS victims FROM (SELECT DISTINCT * FROM shooting_incidents) d GROUP BY 1
) v GROUP BY 1
"""

SHOOTINGS_PERP_VICTIM_RACE_MATRIX_SQL = f"SELECT PERP_RACE, VIC_RACE, count(*) AS count FROM {_C} GROUP BY ALL"

_HOUR_OK = (
    "regexp_full_match(OCCUR_TIME, '[0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND CAST(substr(OCCUR_TIME, 1, 2) AS INT) <= 23"
)

SHOOTINGS_BY_HOUR_SQL = f"""
WITH n AS (SELECT CAST(substr(OCCUR_TIME, 1, 2) AS INT) AS hour,
                  count(DISTINCT INCIDENT_KEY) AS incidents, count(*) AS victims
           FROM shooting_incidents WHERE {_HOUR_OK} GROUP BY 1)
SELECT CAST(h.hour AS INT) AS hour, CAST(coalesce(incidents, 0) AS BIGINT) AS incidents,
       CAST(coalesce(victims, 0) AS BIGINT) AS victims
FROM (SELECT unnest(range(24)) AS hour) h LEFT JOIN n USING (hour) ORDER BY 1
"""

SHOOTINGS_BY_PRECINCT_SQL = """
SELECT PRECINCT, count(DISTINCT INCIDENT_KEY) AS incidents, count(*) AS victims
FROM shooting_incidents GROUP BY 1 ORDER BY incidents DESC, PRECINCT NULLS FIRST
"""

SHOOTINGS_TOP_LOCATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY incidents DESC, LOCATION_DESC) AS INT) AS rank,
       LOCATION_DESC, incidents
FROM (SELECT LOCATION_DESC, count(DISTINCT INCIDENT_KEY) AS incidents FROM {_C}
      WHERE LOCATION_DESC IS NOT NULL GROUP BY 1) t
ORDER BY rank LIMIT 10
"""

SHOOTINGS_DATE_AUDIT_SQL = """
SELECT status, count(*) AS count FROM (
  SELECT CASE WHEN OCCUR_DATE IS NULL THEN 'missing'
              WHEN regexp_full_match(OCCUR_DATE, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                   AND try_strptime(OCCUR_DATE, '%m/%d/%Y') IS NOT NULL THEN 'valid'
              ELSE 'invalid' END AS status
  FROM shooting_incidents) s GROUP BY 1
"""

SHOOTING_MAP_POINTS_SQL = f"""
SELECT INCIDENT_KEY, Latitude, Longitude, LOCATION_DESC AS label FROM {_C}
WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL
"""

SHOOTING_MAP_CLUSTERS_SQL = f"""
WITH p AS ({SHOOTING_MAP_POINTS_SQL}),
z AS (SELECT CAST(unnest([10, 12, 14]) AS INT) AS zoom),
c AS (
  SELECT zoom, Latitude, Longitude,
    CAST(floor(256 * pow(2, zoom) * (Longitude + 180) / 360 / 64) AS BIGINT) AS cell_x,
    CAST(floor(256 * pow(2, zoom) * (1 - asinh(tan(radians(greatest(least(Latitude, 85.0511), -85.0511)))) / pi()) / 2 / 64) AS BIGINT) AS cell_y
  FROM p CROSS JOIN z)
SELECT zoom, cell_x, cell_y, count(*) AS count, avg(Latitude) AS lat, avg(Longitude) AS lon
FROM c GROUP BY 1, 2, 3
"""

SHOOTINGS_NEAR_REPEATS_SQL = f"""
WITH p AS (SELECT DISTINCT INCIDENT_KEY AS k, OCCUR_DATE AS d, radians(Latitude) AS a, radians(Longitude) AS o FROM {_C}
           WHERE OCCUR_DATE IS NOT NULL AND Latitude IS NOT NULL AND Longitude IS NOT NULL),
near AS (SELECT p.k, q.k AS other, p.d - q.d AS days FROM p JOIN p q ON p.k <> q.k AND p.d - q.d BETWEEN 1 AND 14
         AND 2 * 6371000 * asin(sqrt(sin((p.a - q.a) / 2) ^ 2 + cos(p.a) * cos(q.a) * sin((p.o - q.o) / 2) ^ 2)) <= 400)
SELECT k AS INCIDENT_KEY, count(DISTINCT other) AS earlier_incidents, CAST(min(days) AS INT) AS days_since_last
FROM (SELECT DISTINCT k FROM p) LEFT JOIN near USING (k) GROUP BY 1
"""

SHOOTING_HOT_SPOTS_SQL = f"""
WITH p AS (SELECT INCIDENT_KEY, CAST(floor(256 * 2 ^ 14 * (Longitude + 180) / 360 / 64) AS BIGINT) AS x,
  CAST(floor(256 * 2 ^ 14 * (1 - asinh(tan(radians(greatest(least(Latitude, 85.0511), -85.0511)))) / pi()) / 2 / 64) AS BIGINT) AS y
  FROM {_C} WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL),
c AS (SELECT x, y, count(DISTINCT INCIDENT_KEY) AS i FROM p GROUP BY 1, 2),
t AS (SELECT CAST(count(*) AS DOUBLE) AS n, CAST(sum(i) AS DOUBLE) AS s, CAST(sum(i * i) AS DOUBLE) AS q FROM c),
l AS (SELECT c.x, c.y, c.i, CAST(sum(d.i) AS BIGINT) AS near, count(*) AS w FROM c JOIN c d
      ON abs(c.x - d.x) <= 1 AND abs(c.y - d.y) <= 1 GROUP BY 1, 2, 3),
z AS (SELECT *, (n * near - w * s) / nullif(sqrt((n * q - s * s) * w * (n - w) / nullif(n - 1, 0)), 0) AS z FROM l, t)
SELECT x AS cell_x, y AS cell_y, i AS incidents, near AS nearby, z AS z_score, coalesce(z > 1.96, FALSE) AS hot FROM z
"""
