"""Reports that combine the three datasets, and the raw-input placeholder audit.

Each dataset is first reduced to a handful of rows (one per borough or
month) by its own aggregate, restricted to the keys of a fixed dimension, so
the final joins only ever meet tables of at most a dozen rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import rules
from blotter.functions.cleaning import recode, strict_date
from blotter.operators.relational import fill_from_dimension
from blotter.plans import force as force_plan
from blotter.plans import shootings as shooting_plan
from blotter.plans import stops as stop_plan


def _borough_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(b,) for b in rules.BOROUGHS], "borough string")


def report_book(shootings: DataFrame, stops: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ten count reports over clean shootings, clean stops and merged force pairs, as one long table.

    ``report`` names the report, ``category`` and ``series`` what it counts by.
    """
    progress, suspicious = "CRIME/VIOLATION IN PROGRESS", "SUSPICIOUS ACTIVITY"
    reports = {
        "shootings_by_perp_race": (shooting_plan.by_perp_race(shootings), "PERP_RACE"),
        "shootings_by_borough": (shooting_plan.by_borough(shootings), "BORO"),
        "arrests_by_month": (stop_plan.arrests_by_month(stops), "month"),
        "arrests_by_borough": (stop_plan.arrests_by_borough(stops), "STOP_LOCATION_BORO_NAME"),
        "stops_by_month": (stop_plan.stops_by_month(stops), "month"),
        "force_by_basis": (force_plan.force_by_basis(pairs), "ForceType"),
        "force_suspicious": (force_plan.cohort_by_force_type(pairs, suspicious), "ForceType"),
        "force_black_crime_in_progress": (force_plan.cohort_by_force_type(pairs, progress, "BLACK"), "ForceType"),
        "force_hispanic_suspicious": (force_plan.cohort_by_force_type(pairs, suspicious, "HISPANIC"), "ForceType"),
        "force_asian_suspicious": (
            force_plan.cohort_by_force_type(pairs, suspicious, "ASIAN/PACIFIC ISLANDER"), "ForceType"
        ),
    }
    return reduce(DataFrame.unionAll, [
        counts.select(
            F.lit(name).alias("report"), F.col(category).alias("category"),
            (F.col("BasisForEncounter") if name == "force_by_basis" else F.lit(None).cast("string")).alias("series"),
            "count",
        )
        for name, (counts, category) in reports.items()
    ])


def stops_around_shootings(shootings: DataFrame, stops: DataFrame, days: int = 14) -> DataFrame:
    """Stops in a shooting's precinct on each day around it, summed over all shootings.

    Only shootings whose whole window lies within the dates of the stops are
    used. Both sides are counted per precinct and day before they meet, so a busy
    precinct joins as many rows as a quiet one.
    """
    stopped = stops.where(F.col("STOP_FRISK_DATE").isNotNull())
    span = stopped.agg(F.struct(F.min("STOP_FRISK_DATE").alias("first"), F.max("STOP_FRISK_DATE").alias("last"))).scalar()
    daily = stopped.groupBy(
        F.col("STOP_LOCATION_PRECINCT").alias("_precinct"), F.col("STOP_FRISK_DATE").alias("_day")
    ).agg(F.count(F.lit(1)).alias("_stops"))
    used = (
        shootings.select("INCIDENT_KEY", "PRECINCT", "OCCUR_DATE").distinct()
        .withColumn("_span", span)
        .where(
            (F.date_sub("OCCUR_DATE", days) >= F.col("_span.first")) & (F.date_add("OCCUR_DATE", days) <= F.col("_span.last"))
        )
        .groupBy("PRECINCT", "OCCUR_DATE").agg(F.count(F.lit(1)).alias("_shootings"))
    )
    offsets = used.withColumn("day_offset", F.explode(F.sequence(F.lit(-days), F.lit(days))))
    near = offsets.join(
        daily, (F.col("PRECINCT") == F.col("_precinct")) & (F.date_add("OCCUR_DATE", F.col("day_offset")) == F.col("_day")), "left"
    )
    counts = near.groupBy("day_offset").agg(
        F.sum("_shootings").alias("shootings"), F.sum(F.col("_shootings") * F.col("_stops")).alias("stops")
    )
    every = shootings.sparkSession.range(-days, days + 1).select(F.col("id").cast("int").alias("day_offset"))
    return fill_from_dimension(every, counts, ["day_offset"], ["shootings", "stops"]).select(
        F.col("day_offset").cast("int").alias("day_offset"), "shootings", "stops",
        F.when(F.col("shootings") > 0, F.col("stops") / F.col("shootings")).alias("stops_per_shooting"),
    ).orderBy("day_offset")


def borough_summary(shootings_raw: DataFrame, stops_raw: DataFrame, incidents_raw: DataFrame) -> DataFrame:
    """Per borough: distinct shooting incidents, current stops and current force incidents."""
    spark = shootings_raw.sparkSession
    names = list(rules.BOROUGHS)
    shootings = (
        shooting_plan.clean_shootings(shootings_raw)
        .where(F.col("BORO").isin(*names))
        .groupBy(F.col("BORO").alias("borough"))
        .agg(F.countDistinct(shooting_plan.KEY).alias("shooting_incidents"))
    )
    stops = (
        stop_plan.current_stops(stops_raw)
        .where(F.col(stop_plan.BORO).isin(*names))
        .groupBy(F.col(stop_plan.BORO).alias("borough"))
        .agg(F.count(F.lit(1)).alias("stops"))
    )
    current = recode(force_plan.current_incidents(incidents_raw), ["Patrol_Borough"], rules.PATROL_BOROUGH_RECODE)
    force = (
        current.where(F.col("Patrol_Borough").isin(*names))
        .groupBy(F.col("Patrol_Borough").alias("borough"))
        .agg(F.count(F.lit(1)).alias("force_incidents"))
    )
    out = _borough_dimension(spark)
    for part in (shootings, stops, force):
        out = out.join(F.broadcast(part), "borough", "left")
    return out.select(
        "borough",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("shooting_incidents", "stops", "force_incidents")],
    ).orderBy("borough")


def monthly_summary(
    shootings_raw: DataFrame, stops_raw: DataFrame, incidents_raw: DataFrame, year: int = 2023
) -> DataFrame:
    """Twelve rows for one year: distinct shooting incidents, current stops, current force incidents."""
    spark = shootings_raw.sparkSession
    clean = shooting_plan.clean_shootings(shootings_raw)
    shootings = (
        clean.where(F.year("OCCUR_DATE") == year)
        .groupBy(F.month("OCCUR_DATE").alias("month"))
        .agg(F.countDistinct(shooting_plan.KEY).alias("shooting_incidents"))
    )
    stops = (
        stop_plan.current_stops(stops_raw)
        .where(F.year("STOP_FRISK_DATE") == year)
        .groupBy(F.month("STOP_FRISK_DATE").alias("month"))
        .agg(F.count(F.lit(1)).alias("stops"))
    )
    occurred = strict_date(F.col("Occurrence_Date"))
    force = (
        force_plan.current_incidents(incidents_raw)
        .where(F.year(occurred) == year)
        .groupBy(F.month(occurred).alias("month"))
        .agg(F.count(F.lit(1)).alias("force_incidents"))
    )
    out = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    for part in (shootings, stops, force):
        out = out.join(F.broadcast(part), "month", "left")
    return out.select(
        "month",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("shooting_incidents", "stops", "force_incidents")],
    ).orderBy("month")


def placeholder_counts(df: DataFrame, table: str, tokens: Iterable[str], columns: Iterable[str] | None = None,
                       exclude: Iterable[str] = ()) -> DataFrame:
    """Cells per (column, token) whose whole text equals a placeholder token.

    Each row is turned into the array of its (column, value) cells, filtered
    to the cells holding a token, and only those are exploded; the counts are
    then a small partial aggregate. One scan, no per-column passes.
    """
    tokens = tuple(tokens)
    skip = {c.lower() for c in exclude}
    names = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
        and f.name.lower() not in skip
        and (columns is None or f.name in set(columns))
    ]
    cells = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("token")) for n in names])
    token_set = F.array(*[F.lit(t) for t in tokens])
    hits = df.select(F.inline(F.filter(cells, lambda c: F.array_contains(token_set, c["token"]))))
    return hits.groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("count")).select(
        F.lit(table).alias("table_name"), "column_name", "token", "count"
    )


def placeholder_audit(shootings_raw: DataFrame, stops_raw: DataFrame, subjects_raw: DataFrame) -> DataFrame:
    return (
        placeholder_counts(shootings_raw, "shooting_incidents", rules.SHOOTING_PLACEHOLDERS, exclude=["OCCUR_DATE"])
        .unionByName(
            placeholder_counts(stops_raw, "stop_reports", rules.STOP_PLACEHOLDERS, exclude=["STOP_FRISK_DATE"])
        )
        .unionByName(
            placeholder_counts(subjects_raw, "force_subjects", rules.FORCE_UNKNOWN_GENDER, columns=["Subject_Gender"])
        )
    )
