import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.jobs import shootings as jobs
from tests.oracle import assert_same, duck

CASES = [
    ("shootings_clean_load", jobs.CLEAN_SHOOTINGS_SQL, False),
    ("shootings_near_repeats", jobs.SHOOTINGS_NEAR_REPEATS_SQL, False),
    ("shooting_hot_spots", jobs.SHOOTING_HOT_SPOTS_SQL, False),
    ("shootings_idempotent_reload", jobs.SHOOTINGS_IDEMPOTENT_RELOAD_SQL, False),
    ("shootings_by_perp_race", jobs.SHOOTINGS_BY_PERP_RACE_SQL, False),
    ("shootings_by_borough", jobs.SHOOTINGS_BY_BOROUGH_SQL, False),
    ("shootings_by_year_borough", jobs.SHOOTINGS_BY_YEAR_BOROUGH_SQL, False),
    ("shootings_monthly_series", jobs.SHOOTINGS_MONTHLY_SERIES_SQL, True),
    ("shootings_victim_race_by_sex", jobs.SHOOTINGS_VICTIM_RACE_BY_SEX_SQL, False),
    ("shootings_murder_share_by_borough", jobs.SHOOTINGS_MURDER_SHARE_BY_BOROUGH_SQL, False),
    ("shootings_victims_per_incident", jobs.SHOOTINGS_VICTIMS_PER_INCIDENT_SQL, False),
    ("shootings_perp_victim_race_matrix", jobs.SHOOTINGS_PERP_VICTIM_RACE_MATRIX_SQL, False),
    ("shootings_by_hour", jobs.SHOOTINGS_BY_HOUR_SQL, True),
    ("shootings_by_precinct", jobs.SHOOTINGS_BY_PRECINCT_SQL, True),
    ("shootings_top_locations", jobs.SHOOTINGS_TOP_LOCATIONS_SQL, True),
    ("shootings_date_audit", jobs.SHOOTINGS_DATE_AUDIT_SQL, False),
    ("shooting_map_points", jobs.SHOOTING_MAP_POINTS_SQL, False),
    ("shooting_map_clusters", jobs.SHOOTING_MAP_CLUSTERS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shooting_job_matches_sql(spark, request, which, name, sql, ordered):
    folder = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, folder, sql, ordered=ordered)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_incidents_within_tolerance(spark, request, which):
    folder = request.getfixturevalue(which)
    est = {
        (r["year"], r["BORO"]): r["incidents_est"]
        for r in jobs.shootings_approx_distinct_incidents(spark, folder).collect()
    }
    exact = dict(
        ((y, b), n)
        for y, b, n in duck(folder)
        .execute(
            f"SELECT CAST(year(OCCUR_DATE) AS INT), BORO, count(DISTINCT INCIDENT_KEY) "
            f"FROM ({jobs.CLEAN_SHOOTINGS_SQL}) c GROUP BY 1, 2"
        )
        .fetchall()
    )
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(0.05 * n, 2), (k, est[k], n)


def test_clean_load_appends_and_rerun_replaces(spark, sf001):
    first = jobs.shootings_clean_load(spark, sf001, load_id="Lfixed").count()
    again = jobs.shootings_clean_load(spark, sf001, load_id="Lfixed").count()
    assert first == again


def test_cleaning_is_idempotent(spark, odd):
    once = jobs.clean(spark, odd)
    twice = jobs.plan.clean_shootings(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_idempotent_reload_converges(spark, odd):
    a = jobs.shootings_idempotent_reload(spark, odd)
    n = a.count()
    b = jobs.shootings_idempotent_reload(spark, odd)
    assert b.count() == n == a.distinct().count()


def test_cluster_counts_sum_to_points(spark, sf001):
    points = jobs.shooting_map_points(spark, sf001).count()
    per_zoom = jobs.shooting_map_clusters(spark, sf001).groupBy("zoom").agg(F.sum("count")).collect()
    assert sorted(r[0] for r in per_zoom) == [10, 12, 14]
    assert all(r[1] == points for r in per_zoom)


def _brute_marker_clusters(points, zoom, finest=18, radius=80.0):
    """Sizes of the clusters at one zoom, found marker by marker over the whole map."""
    cells = {}
    for lat, lon in points:
        world = 256 * 2**finest
        px = world * (lon + 180) / 360
        py = world * (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2
        size = radius / 4 * 2 ** (finest - zoom)
        n, x, y = cells.get(key := (math.floor(px / size), math.floor(py / size)), (0, 0.0, 0.0))
        cells[key] = (n + 1, x + px / 2 ** (finest - zoom), y + py / 2 ** (finest - zoom))
    markers = sorted(((n, key, x / n, y / n) for key, (n, x, y) in cells.items()), reverse=True)
    centres = []
    for marker in markers:
        if all(math.hypot(marker[2] - c[2], marker[3] - c[3]) > radius for c in centres):
            centres.append(marker)
    sizes = Counter()
    for n, _, x, y in markers:
        sizes[min((math.hypot(x - c[2], y - c[3]), c[1]) for c in centres)[1]] += n
    return sizes


def test_marker_clusters_equal_a_pass_over_the_whole_map(spark, sf001):
    points = [(r[0], r[1]) for r in jobs.shooting_map_points(spark, sf001).select("Latitude", "Longitude").collect()]
    got = jobs.shooting_marker_clusters(spark, sf001).collect()
    assert {r["zoom"] for r in got} == set(range(19))
    for zoom in (3, 10, 12, 14, 17):
        found = {(r["cluster_x"], r["cluster_y"]): r["count"] for r in got if r["zoom"] == zoom}
        assert found == _brute_marker_clusters(points, zoom) and sum(found.values()) == len(points)


def test_two_markers_a_pixel_apart_share_a_cluster_wherever_they_lie(spark):
    from blotter.operators.geo import marker_clusters

    # Made-up pairs, each on its own and half a pixel to either side of a line where tiles of the map meet.
    step = 360 / (256 * 2**12)
    pairs = [(0.0, (k * 640 * step) + side * step / 2) for k in range(-20, 20) for side in (-1, 1)]
    found = marker_clusters(spark.createDataFrame(pairs, "lat double, lon double"), "lat", "lon", zooms=[12]).collect()
    assert len(found) == 40 and {r["count"] for r in found} == {2}


def test_marker_clusters_send_no_table_through_the_driver(spark, monkeypatch):
    from blotter.operators.geo import marker_clusters

    plans, frame = [], type(spark.range(1))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df: plans.append(df._jdf.queryExecution().toString()) or checkpoint(df))
    # So few points that Spark would rather send them to all executors.
    points = spark.range(2).selectExpr("40.7 + id / 10 as lat", "id / 10 - 74 as lon")
    plans.append(marker_clusters(points, "lat", "lon", zooms=[3, 12])._jdf.queryExecution().toString())
    assert len(plans) > 3 and "SortMergeJoin" in plans[-1]
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_rerunning_the_same_delivery_does_not_duplicate(spark, odd):
    from blotter.session import workspace

    jobs.shootings_clean_load(spark, odd)
    jobs.shootings_clean_load(spark, odd)
    stored = spark.read.parquet(f"{workspace(spark, odd)}/shootings_clean")
    assert stored.count() == jobs.clean(spark, odd).count()
