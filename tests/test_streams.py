import pytest

from blotter.jobs import streams as jobs
from blotter.plans import shootings as shooting_plan
from tests.oracle import assert_same

CASES = [
    ("shootings_stream_daily_counts", jobs.SHOOTINGS_DAILY_COUNTS_SQL, False),
    ("stops_stream_arrests_by_month", jobs.STOPS_STREAM_ARRESTS_BY_MONTH_SQL, True),
    ("force_stream_pairs", jobs.FORCE_STREAM_PAIRS_SQL, False),
]


def test_stream_pairs_are_the_merged_force_table(spark, odd):
    from blotter.jobs import force
    from blotter.sources import tables

    streamed = jobs.force_stream_pairs(spark, odd)
    stored = tables.read_current(spark, force.merged_table(spark, odd))
    assert stored.exceptAll(streamed).count() == 0 and stored.count() == streamed.count() > 0


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_converges_to_batch_result_and_restart_changes_nothing(spark, request, which, name, sql, ordered):
    folder = request.getfixturevalue(which)
    first = getattr(jobs, name)(spark, folder)
    assert_same(first, folder, sql, ordered=ordered)
    again = getattr(jobs, name)(spark, folder)
    assert_same(again, folder, sql, ordered=ordered)


def _write_parts(spark, rows, schema, folder, parts):
    """Write ``rows`` as ``parts`` consecutive files in ``folder`` (arrival order)."""
    n = len(rows)
    for i in range(parts):
        chunk = rows[i * n // parts:(i + 1) * n // parts]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{folder}/{i:03d}")


def test_latest_version_wins_whatever_the_arrival_order(spark, tmp_path):
    import datetime as dt

    from blotter.sources.schemas import STOP_REPORTS
    from blotter.streaming import incremental as inc

    names = [p.strip().split(" ")[0] for p in STOP_REPORTS.split(",")]
    base = {n: None for n in names}

    def row(stop_id, day, arrested, month):
        r = dict(base, STOP_ID=stop_id, YEAR2=2023, SUSPECTED_CRIME_DESCRIPTION="X", STOP_LOCATION_PRECINCT=1,
                 SUSPECT_ARRESTED_FLAG=arrested, MONTH2=month, ingested_at=dt.datetime(2023, 1, day))
        return tuple(r[n] for n in names)

    # Made-up versions: stop 1 is corrected from arrest to no arrest, but the
    # correction arrives first; stop 2 moves from March to April.
    rows = [row(1, 9, "N", "March"), row(2, 3, "Y", "March"), row(1, 2, "Y", "March"),
            row(2, 8, "Y", "April"), row(3, 4, "(null)", "May")]
    src = str(tmp_path / "arrivals")
    _write_parts(spark, rows, STOP_REPORTS, src, 3)
    stream = inc.read_stream(spark, f"{src}/*/*.parquet", STOP_REPORTS, max_files=1)
    inc.stop_arrests_stream(stream, str(tmp_path / "ck"), str(tmp_path / "current"), str(tmp_path / "out"))
    published = spark.read.parquet(str(tmp_path / "out"))
    assert published.select("batch_id").distinct().count() == 3
    got = {r["month"]: r["count"] for r in inc.latest_arrest_counts(published).collect()}
    assert got["March"] == 0 and got["April"] == 1 and got["May"] == 0
    assert sum(got.values()) == 1 and len(got) == 12


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_watermark_drops_rows_later_than_seven_days(spark, tmp_path, zone):
    import datetime as dt

    from blotter.sources.schemas import STOP_REPORTS

    names = [p.strip().split(" ")[0] for p in STOP_REPORTS.split(",")]

    def row(i, day):
        r = {n: None for n in names}
        r.update(STOP_ID=i, STOP_FRISK_DATE=dt.date(2023, 1, day), ingested_at=dt.datetime(2023, 2, 1))
        return tuple(r[n] for n in names)

    src = str(tmp_path / "arrivals")
    # Made-up arrivals: day 20 first, then day 15 (5 days late: kept), then day 2 (18 days late: dropped).
    for i, chunk in enumerate([[row(1, 20)], [row(2, 21)], [row(3, 15)], [row(4, 2)]]):
        spark.createDataFrame(chunk, STOP_REPORTS).coalesce(1).write.parquet(f"{src}/{i:03d}")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        out = jobs.stops_stream_windowed_watermark(
            spark, f"{src}/*/*.parquet", str(tmp_path / "ck"), str(tmp_path / "t")
        )
        got = {r["event_date"].day: r["stops"] for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {20: 1, 21: 1, 15: 1}


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_a_table_of_any_number_of_files_and_take_up_new_ones(spark, sf001, tmp_path, parts):
    rows = spark.read.parquet(f"{sf001}/shooting_incidents.parquet")
    table = tmp_path / "raw" / "shooting_incidents.parquet"
    first, second = rows.where("INCIDENT_KEY % 2 = 0"), rows.where("INCIDENT_KEY % 2 = 1")
    first.repartition(parts).write.parquet(str(table))
    for arrived in (first, rows):
        counts = jobs.shootings_stream_daily_counts(spark, str(tmp_path / "raw"))
        want = shooting_plan.clean_shootings(arrived).where("OCCUR_DATE is not null").count()
        assert counts.agg({"victims": "sum"}).first()[0] == want
        second.write.mode("append").parquet(str(table))


def test_a_first_batch_without_arrests_publishes_zeros(spark, sf001, tmp_path):
    quiet = spark.read.parquet(f"{sf001}/stop_reports.parquet").where("SUSPECT_ARRESTED_FLAG = 'N'")
    quiet.write.parquet(str(tmp_path / "stop_reports.parquet"))
    counts = [r["count"] for r in jobs.stops_stream_arrests_by_month(spark, str(tmp_path)).collect()]
    assert counts == [0] * 12


def test_arrest_counts_are_published_per_batch(spark, sf001):
    from pyspark.sql import functions as F

    from blotter.session import workspace

    final = {r["month"]: r["count"] for r in jobs.stops_stream_arrests_by_month(spark, sf001).collect()}
    published = spark.read.parquet(f"{workspace(spark, sf001)}/streams/stop_arrests/table")
    last = published.where(F.col("batch_id") == published.agg(F.max("batch_id")).first()[0])
    assert {r["month"]: r["count"] for r in last.collect()} == final
