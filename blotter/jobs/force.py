"""Use-of-force jobs: each reads the raw tables from a folder and returns its result.

Jobs that store a table write it under the session's shared folder (see
:func:`blotter.session.workspace`) and return the stored rows read back, which
also cuts the lineage of anything built on top of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import force as plan
from blotter.session import workspace
from blotter.sources import tables
from blotter.sources.files import csv_sink, read_raw


def _incidents(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "force_incidents")


def _subjects(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "force_subjects")


def merged_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned incident-subject pairs, computed from the raw tables."""
    return plan.merge_force(_incidents(spark, folder), _subjects(spark, folder))


def merged_table(spark: SparkSession, folder: str) -> str:
    """Where the versions of the merged force table lie."""
    return f"{workspace(spark, folder)}/force_pairs"


def force_merge_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean both tables, join them and replace the merged force table."""
    return tables.replace_versioned(merged_pairs(spark, folder), merged_table(spark, folder))


def force_pairs_keyless(spark: SparkSession, folder: str) -> DataFrame:
    """The merged pairs without the incident number."""
    return plan.merge_force(_incidents(spark, folder), _subjects(spark, folder), keep_key=False)


def force_clean_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Export cleaned incidents, subjects and pairs as CSV folders; return the cleaned incidents."""
    out = f"{workspace(spark, folder)}/exports"
    incidents = plan.clean_incidents(_incidents(spark, folder))
    csv_sink(incidents, f"{out}/incidents")
    csv_sink(plan.clean_subjects(_subjects(spark, folder)), f"{out}/subjects")
    csv_sink(merged_pairs(spark, folder), f"{out}/pairs")
    return incidents


def force_incidents_upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the incident versions into the current incidents table, newest version per key."""
    target = f"{workspace(spark, folder)}/force_incidents_current"
    return tables.merge_by_range(_incidents(spark, folder), target, plan.KEY, plan.current_incidents)


def force_unmatched_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine subject rows that join no incident into their own table."""
    target = f"{workspace(spark, folder)}/force_subjects_quarantine"
    rows = plan.unmatched_subjects(_incidents(spark, folder), _subjects(spark, folder))
    return tables.replace_versioned(rows, target)


def force_by_basis(spark: SparkSession, folder: str) -> DataFrame:
    return plan.force_by_basis(merged_pairs(spark, folder))


def force_suspicious(spark: SparkSession, folder: str) -> DataFrame:
    return plan.cohort_by_force_type(merged_pairs(spark, folder), "SUSPICIOUS ACTIVITY")


def force_black_crime_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    return plan.cohort_by_force_type(merged_pairs(spark, folder), "CRIME/VIOLATION IN PROGRESS", "BLACK")


def force_hispanic_suspicious(spark: SparkSession, folder: str) -> DataFrame:
    return plan.cohort_by_force_type(merged_pairs(spark, folder), "SUSPICIOUS ACTIVITY", "HISPANIC")


def force_asian_suspicious(spark: SparkSession, folder: str) -> DataFrame:
    return plan.cohort_by_force_type(
        merged_pairs(spark, folder), "SUSPICIOUS ACTIVITY", "ASIAN/PACIFIC ISLANDER"
    )


def force_cohort_counts(spark: SparkSession, folder: str) -> DataFrame:
    return plan.cohort_counts(merged_pairs(spark, folder))


def force_gender_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return plan.gender_by_type(merged_pairs(spark, folder))


def force_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return plan.value_profile(_incidents(spark, folder))


def force_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return plan.distinct_bases_and_mos(_incidents(spark, folder), merged_pairs(spark, folder))


def force_subjects_per_incident(spark: SparkSession, folder: str) -> DataFrame:
    return plan.subjects_per_incident(_incidents(spark, folder), _subjects(spark, folder))


def force_injury_by_force_type(spark: SparkSession, folder: str) -> DataFrame:
    return plan.injury_by_force_type(_incidents(spark, folder), _subjects(spark, folder))


def force_by_borough_and_type(spark: SparkSession, folder: str) -> DataFrame:
    return plan.by_borough_and_type(_incidents(spark, folder))


def force_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return plan.by_month(_incidents(spark, folder))


# Expected-result SQL (DuckDB dialect) stating what each job returns, over views named
# after the raw tables. Tests compare the jobs with these.

PATROL_BOROUGH_CASE = (
    "CASE Patrol_Borough WHEN 'PBBX' THEN 'BRONX' WHEN 'PBSI' THEN 'STATEN ISLAND' "
    "WHEN 'PBMN' THEN 'MANHATTAN' WHEN 'PBMS' THEN 'MANHATTAN' WHEN 'PBBN' THEN 'BROOKLYN' "
    "WHEN 'PBBS' THEN 'BROOKLYN' WHEN 'PBQN' THEN 'QUEENS' WHEN 'PBQS' THEN 'QUEENS' "
    "ELSE Patrol_Borough END"
)

CLEAN_FORCE_INCIDENTS_SQL = f"""
SELECT TRI_Incident_Number, ForceType, Occurrence_Date, Incident_Pct,
       {PATROL_BOROUGH_CASE} AS Patrol_Borough, BasisForEncounter, ingested_at
FROM force_incidents WHERE Patrol_Borough IS NOT NULL
"""

FORCE_PAIRS_SQL = f"""
WITH inc AS (
  SELECT TRI_Incident_Number, ForceType, Occurrence_Date, Incident_Pct,
         {PATROL_BOROUGH_CASE} AS Patrol_Borough, BasisForEncounter
  FROM force_incidents WHERE Patrol_Borough IS NOT NULL),
sub AS (
  SELECT TRI_Incident_Number, Subject_Age,
         CASE WHEN Subject_Gender = 'UNK' THEN NULL ELSE Subject_Gender END AS Subject_Gender,
         CASE Subject_Race WHEN 'ASIAN' THEN 'ASIAN/PACIFIC ISLANDER'
              WHEN 'AMER INDIAN' THEN 'AMERICAN INDIAN/ALASKAN NATIVE' ELSE Subject_Race END AS Subject_Race,
         Force_Against_MOS
  FROM force_subjects)
SELECT i.TRI_Incident_Number, i.ForceType, i.Occurrence_Date, i.Incident_Pct, i.Patrol_Borough,
       i.BasisForEncounter, s.Subject_Age, s.Subject_Gender, s.Subject_Race, s.Force_Against_MOS
FROM inc i JOIN sub s ON i.TRI_Incident_Number = s.TRI_Incident_Number
"""

FORCE_PAIRS_KEYLESS_SQL = f"""
SELECT ForceType, Occurrence_Date, Incident_Pct, Patrol_Borough, BasisForEncounter,
       Subject_Age, Subject_Gender, Subject_Race, Force_Against_MOS
FROM ({FORCE_PAIRS_SQL}) p
"""

FORCE_BY_BASIS_SQL = f"""
WITH p AS ({FORCE_PAIRS_SQL}),
t AS (SELECT DISTINCT ForceType FROM p),
b AS (SELECT DISTINCT BasisForEncounter FROM p),
c AS (SELECT ForceType, BasisForEncounter, count(*) AS n FROM p GROUP BY ALL)
SELECT t.ForceType, b.BasisForEncounter, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM t CROSS JOIN b LEFT JOIN c
  ON c.ForceType IS NOT DISTINCT FROM t.ForceType
 AND c.BasisForEncounter IS NOT DISTINCT FROM b.BasisForEncounter
"""


def _cohort_sql(basis: str, race: str | None = None) -> str:
    race_term = f" AND Subject_Race = '{race}'" if race else ""
    return f"""
SELECT ForceType, count(*) AS count FROM ({FORCE_PAIRS_SQL}) p
WHERE BasisForEncounter = '{basis}'{race_term}
GROUP BY ForceType ORDER BY count, ForceType
"""


FORCE_SUSPICIOUS_SQL = _cohort_sql("SUSPICIOUS ACTIVITY")
FORCE_BLACK_CRIME_IN_PROGRESS_SQL = _cohort_sql("CRIME/VIOLATION IN PROGRESS", "BLACK")
FORCE_HISPANIC_SUSPICIOUS_SQL = _cohort_sql("SUSPICIOUS ACTIVITY", "HISPANIC")
FORCE_ASIAN_SUSPICIOUS_SQL = _cohort_sql("SUSPICIOUS ACTIVITY", "ASIAN/PACIFIC ISLANDER")

FORCE_COHORT_COUNTS_SQL = f"""
SELECT Subject_Race, BasisForEncounter, ForceType, count(*) AS count
FROM ({FORCE_PAIRS_SQL}) p GROUP BY ALL
"""

FORCE_GENDER_BY_TYPE_SQL = f"""
SELECT ForceType, Subject_Gender, count(*) AS count FROM ({FORCE_PAIRS_SQL}) p GROUP BY ALL
"""

FORCE_VALUE_PROFILE_SQL = f"""
WITH c AS ({CLEAN_FORCE_INCIDENTS_SQL})
SELECT 'ForceType' AS column_name, ForceType AS value, count(*) AS count FROM c GROUP BY ALL
UNION ALL
SELECT 'Patrol_Borough', Patrol_Borough, count(*) FROM c GROUP BY ALL
ORDER BY column_name, count DESC, value NULLS FIRST
"""

FORCE_DISTINCT_VALUES_SQL = f"""
SELECT DISTINCT 'BasisForEncounter' AS column_name, BasisForEncounter AS value FROM force_incidents
UNION ALL
SELECT DISTINCT 'Force_Against_MOS', Force_Against_MOS FROM ({FORCE_PAIRS_SQL}) p
"""

FORCE_SUBJECTS_PER_INCIDENT_SQL = """
WITH k AS (SELECT DISTINCT TRI_Incident_Number FROM force_incidents),
s AS (SELECT TRI_Incident_Number, count(*) AS n
      FROM (SELECT DISTINCT * FROM force_subjects WHERE TRI_Incident_Number IS NOT NULL) d
      GROUP BY TRI_Incident_Number)
SELECT CAST(coalesce(s.n, 0) AS BIGINT) AS subjects, count(*) AS incidents
FROM k LEFT JOIN s USING (TRI_Incident_Number) GROUP BY 1
"""

FORCE_UNMATCHED_SUBJECTS_SQL = """
SELECT s.*, CASE WHEN s.TRI_Incident_Number IS NULL THEN 'null_key' ELSE 'no_incident' END AS reason
FROM force_subjects s
WHERE s.TRI_Incident_Number IS NULL
   OR s.TRI_Incident_Number NOT IN (SELECT TRI_Incident_Number FROM force_incidents)
"""

CURRENT_FORCE_INCIDENTS_SQL = """
SELECT * FROM force_incidents
QUALIFY row_number() OVER (PARTITION BY TRI_Incident_Number ORDER BY ingested_at DESC) = 1
"""

FORCE_INJURY_BY_FORCE_TYPE_SQL = f"""
WITH cur AS ({CURRENT_FORCE_INCIDENTS_SQL}),
s AS (SELECT DISTINCT * FROM force_subjects WHERE TRI_Incident_Number IS NOT NULL)
SELECT ForceType, count(*) AS subjects,
       CAST(count(*) FILTER (WHERE Subject_Injured = 'Y') AS BIGINT) AS injured,
       count(*) FILTER (WHERE Subject_Injured = 'Y') / count(*) AS share
FROM cur JOIN s USING (TRI_Incident_Number) GROUP BY ForceType
"""

FORCE_BY_BOROUGH_AND_TYPE_SQL = f"""
SELECT {PATROL_BOROUGH_CASE} AS Patrol_Borough, ForceType, count(*) AS incidents
FROM ({CURRENT_FORCE_INCIDENTS_SQL}) c GROUP BY ALL
"""

FORCE_BY_MONTH_SQL = f"""
WITH c AS (
  SELECT CAST(substr(YearMonthShort, 1, 4) AS INT) * 12 + CAST(substr(YearMonthShort, 5, 2) AS INT) - 1 AS m
  FROM ({CURRENT_FORCE_INCIDENTS_SQL}) x
  WHERE regexp_full_match(YearMonthShort, '[0-9]{{6}}')
    AND CAST(substr(YearMonthShort, 5, 2) AS INT) BETWEEN 1 AND 12),
n AS (SELECT m, count(*) AS incidents FROM c GROUP BY m),
span AS (SELECT unnest(range(min(m), max(m) + 1)) AS m FROM c)
SELECT CAST(span.m // 12 AS INT) AS year, CAST(span.m % 12 + 1 AS INT) AS month,
       CAST(coalesce(n.incidents, 0) AS BIGINT) AS incidents
FROM span LEFT JOIN n USING (m) ORDER BY 1, 2
"""

FORCE_INCIDENTS_UPSERT_LATEST_SQL = CURRENT_FORCE_INCIDENTS_SQL
