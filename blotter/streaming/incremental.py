"""Incremental loads and reports with Structured Streaming.

Every stream keeps its progress in a checkpoint folder and writes its output
idempotently, so a restart after a crash neither loses nor repeats rows:

* ``foreachBatch`` sinks write each micro-batch into its own ``batch_id``
  partition with dynamic partition overwrite -- a replayed batch replaces
  what it wrote before instead of adding to it;
* the file sink used for the stream-stream join commits files through its
  own metadata log, which readers honour.

Row-wise cleaning is the same code the batch jobs use; only the aggregation
strategy differs. Partial results are pre-aggregated per micro-batch before
they are written, so what is stored grows with the number of distinct keys,
not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import rules
from blotter.operators.relational import fill_from_dimension, month_dimension
from blotter.operators.versions import latest_per_key
from blotter.plans import force as force_plan
from blotter.plans import shootings as shooting_plan
from blotter.plans import stops as stop_plan
from blotter.sources import tables

BATCH = "batch_id"


def read_stream(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over the folder (or glob) ``path`` with a declared schema.

    ``max_files`` bounds the files per micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def batch_writer(path: str, prepare: Callable[[DataFrame], DataFrame], files: int | None = None):
    """A ``foreachBatch`` function writing each prepared batch as partition ``batch_id``.

    ``files`` caps the files written per batch, for outputs known to be small
    (a few rows per day or month), so the sink does not collect many tiny files.
    The rows are dealt anew for that, so what computes them keeps all its tasks.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch)
        if files:
            out = out.repartition(files)
        (
            out.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(path)
        )

    return write


def run_to_completion(stream_writer) -> None:
    """Process everything available now, then stop (a bounded run of an unbounded job)."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Shooting victims and incidents per day ---------------------------------------------------------

def shootings_daily_stream(raw_stream: DataFrame, checkpoint: str, table: str) -> None:
    """Maintain (date, incident, victims) partial counts from arriving shooting rows."""

    def prepare(batch: DataFrame) -> DataFrame:
        return (
            batch.where(F.col("OCCUR_DATE").isNotNull())
            .groupBy("OCCUR_DATE", shooting_plan.KEY)
            .agg(F.count(F.lit(1)).alias("victims"))
        )

    cleaned = shooting_plan.clean_shootings(raw_stream).select("OCCUR_DATE", shooting_plan.KEY)
    run_to_completion(
        cleaned.writeStream.foreachBatch(batch_writer(table, prepare)).option("checkpointLocation", checkpoint)
    )


def shootings_daily_counts(partials: DataFrame) -> DataFrame:
    """Fold the stored partial counts into victims and distinct incidents per date."""
    return partials.groupBy("OCCUR_DATE").agg(
        F.sum("victims").cast("bigint").alias("victims"),
        F.countDistinct(shooting_plan.KEY).alias("incidents"),
    )


# Arrests per month over the latest version of each stop ----------------------------------------

MONTH_COUNTS = f"month string, count long, {BATCH} long"


def stop_arrests_stream(raw_stream: DataFrame, checkpoint: str, current: str, published: str) -> None:
    """Keep arrests per month up to date as stop versions arrive, in any order.

    ``current`` holds each stop's latest version. A micro-batch merges its own
    stops into it, and the ranges it touches give the change of each month's
    count. Added to the counts of the batch before, that is the snapshot which
    the batch publishes. A batch that is run again starts from the same state.
    """
    month = F.when(stop_plan.arrested() & F.col("MONTH2").isin(*rules.MONTH_NAMES), F.col("MONTH2"))
    versions = stop_plan.clean_stops(raw_stream).select(stop_plan.KEY, "ingested_at", month.alias("month"))

    def write(batch: DataFrame, batch_id: int) -> None:
        before, after = tables.merge_ranges(
            batch, current, stop_plan.KEY, lambda rows: latest_per_key(rows, stop_plan.KEY), version=batch_id + 1
        )
        changes = after.select("month", F.lit(1).alias("n")).unionAll(before.select("month", F.lit(-1)))
        if batch_id and tables.exists(batch.sparkSession, published):
            earlier = batch.sparkSession.read.schema(MONTH_COUNTS).parquet(published).where(F.col(BATCH) < batch_id)
            changes = changes.unionAll(latest_arrest_counts(earlier).select("month", "count"))
        # At most twelve rows, stored first because they are written where the earlier ones are read.
        counts = changes.where("month is not null").groupBy("month").agg(F.sum("n").alias("count")).collect()
        snapshot = batch.sparkSession.createDataFrame(counts, "month string, count long")
        batch_writer(published, latest_arrest_counts, files=1)(snapshot.withColumn(BATCH, F.lit(batch_id).cast("long")), batch_id)

    run_to_completion(versions.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def latest_arrest_counts(published: DataFrame) -> DataFrame:
    """The newest snapshot of the published counts, as twelve months in calendar order."""
    newest = published.groupBy("month").agg(F.max_by("count", BATCH).alias("count"))
    dimension = month_dimension(published.sparkSession)
    return fill_from_dimension(dimension, newest, ["month"], ["count"]).orderBy("month_no")


# Incident-subject pairs from two streams ---------------------------------------------------------

def force_pairs_stream(
    incidents_stream: DataFrame,
    subjects_stream: DataFrame,
    checkpoint: str,
    table: str,
) -> None:
    """Join arriving incidents and subjects; each pair is emitted once, whichever side came first.

    Either side may arrive arbitrarily late, so the join keeps both sides in
    its state store (checkpointed) with no watermark. The file sink commits
    pairs exactly once.
    """
    pairs = force_plan.merge_force(incidents_stream, subjects_stream)
    run_to_completion(
        pairs.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    )


# Daily stop counts by event date with a lateness bound -----------------------------------------

def daily_stops_with_watermark_stream(
    raw_stream: DataFrame, checkpoint: str, table: str, lateness: str = "7 days"
) -> None:
    """Stops per event day; rows arriving after the watermark has passed their day are dropped.

    The watermark trails the latest event time seen by ``lateness``; state for
    days behind it is evicted, so the state store holds only recent days.
    Each micro-batch writes the updated day counts. Rows are pre-aggregated per
    day inside each task before the shuffle. Day windows follow UTC, so a day is
    placed at its start in UTC and read back from there, in any session time zone.
    """
    day = 24 * 60 * 60
    events = raw_stream.where(F.col("STOP_FRISK_DATE").isNotNull()).select(
        F.timestamp_seconds(F.unix_date("STOP_FRISK_DATE").cast("long") * day).alias("event_time")
    )
    counts = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("stops"))
        .select(
            F.date_from_unix_date((F.unix_seconds("window.start") / day).cast("int")).alias("event_date"), "stops"
        )
    )
    run_to_completion(
        counts.writeStream.outputMode("update")
        .foreachBatch(batch_writer(table, lambda b: b, files=1))
        .option("checkpointLocation", checkpoint)
    )


def latest_day_counts(updates: DataFrame) -> DataFrame:
    """The last written count of each day (later batches supersede earlier ones)."""
    return updates.groupBy("event_date").agg(
        F.max_by("stops", BATCH).cast("bigint").alias("stops")
    )
