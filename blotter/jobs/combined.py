"""Jobs that read more than one of the raw datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter import rules
from blotter.jobs.force import CURRENT_FORCE_INCIDENTS_SQL, PATROL_BOROUGH_CASE
from blotter.jobs.shootings import CLEAN_SHOOTINGS_SQL
from blotter.jobs.stops import CURRENT_STOPS_SQL
from blotter.jobs import force, shootings, stops
from blotter.plans import combined as plan
from blotter.session import workspace
from blotter.sources import tables
from blotter.sources.files import read_raw


def borough_summary(spark: SparkSession, folder: str) -> DataFrame:
    return plan.borough_summary(
        read_raw(spark, folder, "shooting_incidents"),
        read_raw(spark, folder, "stop_reports"),
        read_raw(spark, folder, "force_incidents"),
    )


def monthly_summary_2023(spark: SparkSession, folder: str) -> DataFrame:
    return plan.monthly_summary(
        read_raw(spark, folder, "shooting_incidents"),
        read_raw(spark, folder, "stop_reports"),
        read_raw(spark, folder, "force_incidents"),
        year=2023,
    )


def stored_tables_report_book(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the three datasets once, store them, and make all count reports from the stored tables.

    Each table is written beside its earlier version and then takes its place.
    """
    stored = f"{workspace(spark, folder)}/report_book"
    return plan.report_book(
        tables.replace_versioned(shootings.clean(spark, folder), f"{stored}/shootings"),
        tables.replace_versioned(stops.clean(spark, folder), f"{stored}/stops"),
        force.force_merge_load(spark, folder),
    )


def stops_around_shootings(spark: SparkSession, folder: str) -> DataFrame:
    """Stops per day in the precinct of a shooting, from two weeks before it to two weeks after."""
    return plan.stops_around_shootings(shootings.clean(spark, folder), stops.current(spark, folder))


def placeholder_audit(spark: SparkSession, folder: str) -> DataFrame:
    return plan.placeholder_audit(
        read_raw(spark, folder, "shooting_incidents"),
        read_raw(spark, folder, "stop_reports"),
        read_raw(spark, folder, "force_subjects"),
    )


# Expected-result SQL (DuckDB dialect) over views named after the raw tables.

_BOROUGHS = "SELECT * FROM (VALUES " + ", ".join(f"('{b}')" for b in rules.BOROUGHS) + ") t(borough)"

BOROUGH_SUMMARY_SQL = f"""
WITH s AS (SELECT BORO AS borough, count(DISTINCT INCIDENT_KEY) AS n FROM ({CLEAN_SHOOTINGS_SQL}) c GROUP BY 1),
t AS (SELECT STOP_LOCATION_PATROL_BORO_NAME AS borough, count(*) AS n FROM ({CURRENT_STOPS_SQL}) c GROUP BY 1),
f AS (SELECT {PATROL_BOROUGH_CASE} AS borough, count(*) AS n FROM ({CURRENT_FORCE_INCIDENTS_SQL}) c GROUP BY 1)
SELECT b.borough, CAST(coalesce(s.n, 0) AS BIGINT) AS shooting_incidents,
       CAST(coalesce(t.n, 0) AS BIGINT) AS stops, CAST(coalesce(f.n, 0) AS BIGINT) AS force_incidents
FROM ({_BOROUGHS}) b LEFT JOIN s USING (borough) LEFT JOIN t USING (borough) LEFT JOIN f USING (borough)
ORDER BY 1
"""

MONTHLY_SUMMARY_2023_SQL = f"""
WITH s AS (SELECT month(OCCUR_DATE) AS month, count(DISTINCT INCIDENT_KEY) AS n FROM ({CLEAN_SHOOTINGS_SQL}) c
           WHERE year(OCCUR_DATE) = 2023 GROUP BY 1),
t AS (SELECT month(STOP_FRISK_DATE) AS month, count(*) AS n FROM ({CURRENT_STOPS_SQL}) c
      WHERE year(STOP_FRISK_DATE) = 2023 GROUP BY 1),
fd AS (SELECT CASE WHEN regexp_full_match(Occurrence_Date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                   THEN CAST(try_strptime(Occurrence_Date, '%m/%d/%Y') AS DATE) END AS d
       FROM ({CURRENT_FORCE_INCIDENTS_SQL}) c),
f AS (SELECT month(d) AS month, count(*) AS n FROM fd WHERE year(d) = 2023 GROUP BY 1)
SELECT CAST(m.month AS INT) AS month, CAST(coalesce(s.n, 0) AS BIGINT) AS shooting_incidents,
       CAST(coalesce(t.n, 0) AS BIGINT) AS stops, CAST(coalesce(f.n, 0) AS BIGINT) AS force_incidents
FROM (SELECT unnest(range(1, 13)) AS month) m
LEFT JOIN s USING (month) LEFT JOIN t USING (month) LEFT JOIN f USING (month) ORDER BY 1
"""


def _audit_sql(table: str, tokens, exclude: str | None, only: str | None = None) -> str:
    cols = [
        c
        for c, kind in _columns(table)
        if kind == "string" and c != exclude and (only is None or c == only)
    ]
    quoted = ", ".join(f"'{t}'" for t in tokens)
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS token, count(*) AS count "
        f"FROM {table} WHERE {c} IN ({quoted}) GROUP BY {c}"
        for c in cols
    ]
    return "\nUNION ALL\n".join(parts)


def _columns(table: str):
    from blotter.sources.schemas import RAW_TABLES

    for part in RAW_TABLES[table].split(","):
        name, kind = part.strip().split(" ", 1)
        yield name, kind


PLACEHOLDER_AUDIT_SQL = "\nUNION ALL\n".join(
    [
        _audit_sql("shooting_incidents", rules.SHOOTING_PLACEHOLDERS, "OCCUR_DATE"),
        _audit_sql("stop_reports", rules.STOP_PLACEHOLDERS, "STOP_FRISK_DATE"),
        _audit_sql("force_subjects", rules.FORCE_UNKNOWN_GENDER, None, only="Subject_Gender"),
    ]
)


def _book_page(report: str, sql: str, category: str, series: str = "NULL") -> str:
    return f"SELECT '{report}' AS report, {category} AS category, CAST({series} AS VARCHAR) AS series, count FROM ({sql}) r"


STORED_TABLES_REPORT_BOOK_SQL = "\nUNION ALL\n".join([
    _book_page("shootings_by_perp_race", shootings.SHOOTINGS_BY_PERP_RACE_SQL, "PERP_RACE"),
    _book_page("shootings_by_borough", shootings.SHOOTINGS_BY_BOROUGH_SQL, "BORO"),
    _book_page("arrests_by_month", stops.ARRESTS_BY_MONTH_SQL, "month"),
    _book_page("arrests_by_borough", stops.ARRESTS_BY_BOROUGH_SQL, "STOP_LOCATION_BORO_NAME"),
    _book_page("stops_by_month", stops.STOPS_BY_MONTH_SQL, "month"),
    _book_page("force_by_basis", force.FORCE_BY_BASIS_SQL, "ForceType", "BasisForEncounter"),
    _book_page("force_suspicious", force.FORCE_SUSPICIOUS_SQL, "ForceType"),
    _book_page("force_black_crime_in_progress", force.FORCE_BLACK_CRIME_IN_PROGRESS_SQL, "ForceType"),
    _book_page("force_hispanic_suspicious", force.FORCE_HISPANIC_SUSPICIOUS_SQL, "ForceType"),
    _book_page("force_asian_suspicious", force.FORCE_ASIAN_SUSPICIOUS_SQL, "ForceType"),
])

STOPS_AROUND_SHOOTINGS_SQL = f"""
WITH t AS (SELECT STOP_LOCATION_PRECINCT AS p, STOP_FRISK_DATE AS d FROM ({CURRENT_STOPS_SQL}) c WHERE STOP_FRISK_DATE IS NOT NULL),
s AS (SELECT DISTINCT INCIDENT_KEY, PRECINCT AS p, OCCUR_DATE AS d FROM ({CLEAN_SHOOTINGS_SQL}) c
      WHERE OCCUR_DATE - 14 >= (SELECT min(d) FROM t) AND OCCUR_DATE + 14 <= (SELECT max(d) FROM t)),
o AS (SELECT CAST(unnest(generate_series(-14, 14)) AS INT) AS day_offset),
n AS (SELECT day_offset, count(*) AS stops FROM o, s JOIN t ON s.p = t.p WHERE t.d = s.d + day_offset GROUP BY 1)
SELECT day_offset, (SELECT count(*) FROM s) AS shootings, coalesce(stops, 0) AS stops,
  coalesce(stops, 0) / nullif((SELECT count(*) FROM s), 0) AS stops_per_shooting
FROM o LEFT JOIN n USING (day_offset) ORDER BY 1
"""
