"""Use-of-force records: cleaning, the incident-subject merge, and its reports.

Incidents and subjects arrive as two tables keyed by ``TRI_Incident_Number``.
An incident may be re-sent with corrections (a later ``ingested_at``), and a
subject row may name no incident at all. The merged table pairs every subject
with its incident; most reports count those pairs, so an incident with three
subjects counts three times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import rules
from blotter.functions.cleaning import nullify_values, recode
from blotter.operators.relational import (
    count_by,
    dense_counts,
    distinct_values,
    frequency_profile,
    inner_join,
    months_without_gaps,
    sort_by_count,
)
from blotter.operators.versions import latest_per_key

KEY = "TRI_Incident_Number"


def clean_incidents(raw: DataFrame) -> DataFrame:
    """Drop the year-month column, require a patrol borough and fold codes into boroughs."""
    cleaned = raw.drop(*rules.FORCE_INCIDENT_DROPPED).where(F.col("Patrol_Borough").isNotNull())
    return recode(cleaned, ["Patrol_Borough"], rules.PATROL_BOROUGH_RECODE)


def clean_subjects(raw: DataFrame) -> DataFrame:
    """Gender ``UNK`` becomes NULL, race spellings are unified, injury columns dropped."""
    cleaned = nullify_values(raw, {"Subject_Gender": rules.FORCE_UNKNOWN_GENDER})
    cleaned = recode(cleaned, ["Subject_Race"], rules.FORCE_RACE_RECODE)
    return cleaned.drop(*rules.FORCE_SUBJECT_DROPPED)


def merge_force(incidents: DataFrame, subjects: DataFrame, keep_key: bool = True) -> DataFrame:
    """Pair each cleaned subject with each cleaned incident row of the same number.

    Repeated incident or subject rows multiply pairs; unmatched and NULL keys
    vanish. Arrival times are dropped from both sides.
    """
    left = clean_incidents(incidents).drop("ingested_at")
    right = clean_subjects(subjects).drop("ingested_at")
    return inner_join(left, right, KEY, keep_key=keep_key)


def current_incidents(incidents: DataFrame) -> DataFrame:
    """The latest version of each incident, all columns unchanged."""
    return latest_per_key(incidents, KEY)


def force_by_basis(pairs: DataFrame) -> DataFrame:
    """Force type by encounter basis, long form, zero for unseen combinations."""
    counts = count_by(pairs, ["ForceType", "BasisForEncounter"])
    return dense_counts(counts, "ForceType", "BasisForEncounter")


def cohort_by_force_type(pairs: DataFrame, basis: str, race: str | None = None) -> DataFrame:
    """Pairs per force type for one encounter basis (and optionally one race), smallest first."""
    cond = F.col("BasisForEncounter") == basis
    if race is not None:
        cond = cond & (F.col("Subject_Race") == race)
    return sort_by_count(count_by(pairs.where(cond), "ForceType"), "ForceType", descending=False)


def cohort_counts(pairs: DataFrame) -> DataFrame:
    """Pairs per observed (race, basis, force type); every cohort report is a slice of it."""
    return count_by(pairs, ["Subject_Race", "BasisForEncounter", "ForceType"])


def gender_by_type(pairs: DataFrame) -> DataFrame:
    return count_by(pairs, ["ForceType", "Subject_Gender"])


def value_profile(incidents: DataFrame) -> DataFrame:
    """Frequencies of force type and patrol borough in cleaned incidents, most common first."""
    profile = frequency_profile(clean_incidents(incidents), ["ForceType", "Patrol_Borough"])
    return profile.orderBy("column_name", F.col("count").desc(), F.col("value").asc_nulls_first())


def distinct_bases_and_mos(incidents: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct raw encounter bases and distinct force-against-officer values of the pairs."""
    bases = distinct_values(incidents, "BasisForEncounter").select(
        F.lit("BasisForEncounter").alias("column_name"), F.col("BasisForEncounter").alias("value")
    )
    mos = distinct_values(pairs, "Force_Against_MOS").select(
        F.lit("Force_Against_MOS").alias("column_name"), F.col("Force_Against_MOS").alias("value")
    )
    return bases.unionByName(mos)


def subjects_per_incident(incidents: DataFrame, subjects: DataFrame) -> DataFrame:
    """How many incidents have 0, 1, 2, ... distinct subject rows.

    Both sides are reduced to one row per key before they meet, and both come
    out hash-partitioned on the key, so the join adds no further shuffle.
    """
    keys = incidents.select(KEY).distinct()
    per_key = subjects.where(F.col(KEY).isNotNull()).distinct().groupBy(KEY).agg(
        F.count(F.lit(1)).alias("subjects")
    )
    joined = keys.join(per_key, KEY, "left").select(
        F.coalesce(F.col("subjects"), F.lit(0)).cast("bigint").alias("subjects")
    )
    return joined.groupBy("subjects").agg(F.count(F.lit(1)).alias("incidents"))


def unmatched_subjects(incidents: DataFrame, subjects: DataFrame) -> DataFrame:
    """Subject rows that cannot join an incident, with the reason.

    Rows with a NULL key bypass the join entirely (they would otherwise all
    hash to one shuffle partition); the others are anti-joined to the distinct
    incident numbers.
    """
    keys = incidents.select(KEY).distinct()
    null_key = subjects.where(F.col(KEY).isNull()).withColumn("reason", F.lit("null_key"))
    orphan = (
        subjects.where(F.col(KEY).isNotNull())
        .join(keys, KEY, "left_anti")
        .withColumn("reason", F.lit("no_incident"))
    )
    return null_key.unionByName(orphan.select(*null_key.columns))


def injury_by_force_type(incidents: DataFrame, subjects: DataFrame) -> DataFrame:
    """Subjects and injured subjects per force type over current incidents."""
    current = current_incidents(incidents).select(KEY, "ForceType")
    distinct_subjects = subjects.where(F.col(KEY).isNotNull()).distinct().select(KEY, "Subject_Injured")
    pairs = current.join(distinct_subjects, KEY, "inner")
    agg = pairs.groupBy("ForceType").agg(
        F.count(F.lit(1)).alias("subjects"),
        F.count(F.when(F.col("Subject_Injured") == "Y", 1)).alias("injured"),
    )
    return agg.withColumn("share", F.col("injured") / F.col("subjects"))


def by_borough_and_type(incidents: DataFrame) -> DataFrame:
    current = recode(current_incidents(incidents), ["Patrol_Borough"], rules.PATROL_BOROUGH_RECODE)
    return count_by(current, ["Patrol_Borough", "ForceType"], name="incidents")


def by_month(incidents: DataFrame) -> DataFrame:
    """Current incidents per ``YearMonthShort`` month, every month of the span, zero-filled."""
    ym = F.col("YearMonthShort")
    year = F.substring(ym, 1, 4).try_cast("int")
    month = F.substring(ym, 5, 2).try_cast("int")
    valid = ym.rlike("^[0-9]{6}$") & month.between(1, 12)
    counts = (
        current_incidents(incidents)
        .where(valid)
        .groupBy((year * 12 + month - 1).alias("m"))
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    return months_without_gaps(counts, "m", ["incidents"])
