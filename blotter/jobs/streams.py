"""Streaming jobs over the raw tables of a folder.

Each job runs its stream until everything available has been processed (a
bounded run with ``availableNow``), then returns the maintained result read
from its sink. Checkpoints and sinks live under the shared folder, so running
a job again resumes from its checkpoint and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter import rules
from blotter.jobs.force import FORCE_PAIRS_SQL, merged_pairs, merged_table
from blotter.jobs.shootings import CLEAN_SHOOTINGS_SQL
from blotter.jobs.stops import CURRENT_STOPS_SQL
from blotter.session import workspace
from blotter.sources import schemas, tables
from blotter.streaming import incremental as inc


def _paths(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    root = f"{workspace(spark, folder)}/streams/{name}"
    return f"{root}/checkpoint", f"{root}/table"


def _stream(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """The raw table ``<folder>/<name>.parquet`` read as a stream of arriving files.

    The table may be one file or a folder of part files. As a pattern, its path
    stands for either; a stream can't start from the plain path of a file.
    """
    return inc.read_stream(spark, f"{folder.rstrip('/')}/{{{name}}}.parquet", schema)


def _sink(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows a stream has written so far (none yet if it has not written a batch)."""
    if tables.exists(spark, table):
        return spark.read.schema(schema).parquet(table)
    return spark.createDataFrame([], schema)


def shootings_stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint, table = _paths(spark, folder, "shootings_daily")
    stream = _stream(spark, folder, "shooting_incidents", schemas.SHOOTING_INCIDENTS)
    inc.shootings_daily_stream(stream, checkpoint, table)
    partials = _sink(spark, table, "OCCUR_DATE date, INCIDENT_KEY bigint, victims bigint, batch_id bigint")
    return inc.shootings_daily_counts(partials)


def stops_stream_arrests_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Arrests per month over the latest stop versions; every micro-batch publishes the refreshed counts."""
    checkpoint, published = _paths(spark, folder, "stop_arrests")
    stream = _stream(spark, folder, "stop_reports", schemas.STOP_REPORTS)
    inc.stop_arrests_stream(stream, checkpoint, f"{published}_current", published)
    return inc.latest_arrest_counts(_sink(spark, published, inc.MONTH_COUNTS))


def force_stream_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Append arriving incident-subject pairs to the merged force table.

    A new stream starts a new version of that table and keeps adding to it.
    """
    checkpoint, noted = _paths(spark, folder, "force_pairs")
    if not tables.exists(spark, f"{noted}/_SUCCESS"):
        version = tables.open_version(spark, merged_table(spark, folder))
        spark.createDataFrame([(version,)], "version string").write.mode("overwrite").parquet(noted)
    table = spark.read.schema("version string").parquet(noted).first()["version"]
    incidents = _stream(spark, folder, "force_incidents", schemas.FORCE_INCIDENTS)
    subjects = _stream(spark, folder, "force_subjects", schemas.FORCE_SUBJECTS)
    inc.force_pairs_stream(incidents, subjects, checkpoint, table)
    tables.publish_version(spark, table)
    return spark.read.schema(merged_pairs(spark, folder).schema).parquet(table)


def stops_stream_windowed_watermark(spark: SparkSession, arrivals: str, checkpoint: str, table: str) -> DataFrame:
    """Daily stop counts from stop reports arriving as files under ``arrivals``, one file per trigger."""
    stream = inc.read_stream(spark, arrivals, schemas.STOP_REPORTS, max_files=1)
    inc.daily_stops_with_watermark_stream(stream, checkpoint, table)
    return inc.latest_day_counts(_sink(spark, table, "event_date date, stops bigint, batch_id bigint"))


# Expected-result SQL (DuckDB dialect): the final state each stream converges to.

SHOOTINGS_DAILY_COUNTS_SQL = f"""
SELECT OCCUR_DATE, count(*) AS victims, count(DISTINCT INCIDENT_KEY) AS incidents
FROM ({CLEAN_SHOOTINGS_SQL}) c WHERE OCCUR_DATE IS NOT NULL GROUP BY 1
"""

_MONTHS = ", ".join(f"({i + 1}, '{m}')" for i, m in enumerate(rules.MONTH_NAMES))

STOPS_STREAM_ARRESTS_BY_MONTH_SQL = f"""
WITH n AS (SELECT MONTH2 AS month, count(*) AS k FROM ({CURRENT_STOPS_SQL}) c
           WHERE SUSPECT_ARRESTED_FLAG = 'Y' GROUP BY 1),
m AS (SELECT * FROM (VALUES {_MONTHS}) t(month_no, month))
SELECT CAST(m.month_no AS INT) AS month_no, m.month, CAST(coalesce(n.k, 0) AS BIGINT) AS count
FROM m LEFT JOIN n USING (month) ORDER BY 1
"""

FORCE_STREAM_PAIRS_SQL = FORCE_PAIRS_SQL
