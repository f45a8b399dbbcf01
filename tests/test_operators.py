"""Edge cases of the building blocks, on small rows built here."""

import datetime as dt
import math

from pyspark.sql import functions as F

from blotter import rules
from blotter.functions import cleaning as c
from blotter.operators import relational as r
from blotter.operators.versions import latest_per_key, merge_latest


def test_parse_date_is_strict(spark):
    df = spark.createDataFrame([(1, "01/27/2006"), (2, "02/30/2020"), (3, "1/5/2020"), (4, None),
                                (5, "2020-01-05"), (6, " 01/05/2020"), (7, "01/05/20200")], "i int, d string")
    got = [x["d"] for x in c.parse_date(df, "d").orderBy("i").collect()]
    assert got == [dt.date(2006, 1, 27), None, None, None, None, None, None]
    # Already a date: unchanged, so cleaning can run on its own output.
    again = c.parse_date(c.parse_date(df, "d"), "d")
    assert [x["d"] for x in again.orderBy("i").collect()] == got


def test_placeholders_match_whole_values_only(spark):
    df = spark.createDataFrame(
        [("U", 7, float("nan")), ("u", 8, 1.5), ("U ", None, None), ("UNKNOWN", 9, 2.0)], "s string, n int, x double"
    )
    out = c.nullify_sentinels(df, rules.SHOOTING_PLACEHOLDERS).collect()
    assert [o["s"] for o in out] == [None, "u", "U ", None]
    assert [o["n"] for o in out] == [7, 8, None, 9]
    assert [o["x"] for o in out] == [None, 1.5, None, 2.0]
    # Stop tokens spell NaN too; a NaN double becomes NULL, text 'nan' stays.
    stops = c.nullify_sentinels(spark.createDataFrame([("nan", float("nan"))], "s string, x double"),
                                rules.STOP_PLACEHOLDERS).first()
    assert stops["s"] == "nan" and stops["x"] is None


def test_excluded_column_keeps_placeholders(spark):
    df = spark.createDataFrame([("(null)", "(null)")], "a string, OCCUR_DATE string")
    out = c.nullify_sentinels(df, rules.SHOOTING_PLACEHOLDERS, exclude=["occur_date"]).first()
    assert out["a"] is None and out["OCCUR_DATE"] == "(null)"


def test_invalid_codes_only_in_chosen_columns(spark):
    df = spark.createDataFrame([("224", "224")], "PERP_AGE_GROUP string, other string")
    out = c.nullify_values(df, {"PERP_AGE_GROUP": rules.SHOOTING_INVALID_AGE_GROUPS}).first()
    assert out["PERP_AGE_GROUP"] is None and out["other"] == "224"


def test_recode_resolves_names_ignoring_case_and_never_chains(spark):
    df = spark.createDataFrame([("PBMS",), ("TRANSIT",), (None,), ("pbbx",)], "`Patrol Borough` string")
    out = [x[0] for x in c.recode(df, ["PATROL BOROUGH"], rules.PATROL_BOROUGH_RECODE).collect()]
    assert out == ["MANHATTAN", "TRANSIT", None, "pbbx"]
    chain = spark.createDataFrame([("a",), ("b",)], "v string")
    assert [x[0] for x in c.recode(chain, ["v"], {"a": "b", "b": "c"}).collect()] == ["b", "c"]


def test_flags_and_indicators(spark):
    df = spark.createDataFrame([("Y",), ("N",), (None,), ("y",), ("(null)",)], "f string")
    assert [x[0] for x in c.normalize_flags(df, ["f"]).collect()] == [1, 0, 0, None, None]
    assert [x[0] for x in c.encode_indicator(df, ["f"]).collect()] == [1, 0, 0, 0, 0]


def test_lenient_integer(spark):
    df = spark.createDataFrame([("25",), ("25.7",), ("adult",), ("NaN",), ("-3.9",), ("1e20",), (None,)], "a string")
    assert [x[0] for x in c.cast_integer(df, ["a"]).collect()] == [25, 25, None, None, -3, None, None]


def test_inner_join_multiplies_and_drops_unmatched(spark):
    inc = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k bigint, x string")
    sub = spark.createDataFrame([(1, "s1"), (1, "s2"), (None, "s3"), (9, "s4")], "K bigint, y string")
    rows = sorted(tuple(x) for x in r.inner_join(inc, sub, "k").collect())
    assert rows == [(1, "a", "s1"), (1, "a", "s2")]
    assert r.inner_join(inc, sub, "k", keep_key=False).columns == ["x", "y"]


def test_dense_counts_fill_zeros_and_keep_null(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), ("b", "x"), ("b", "x"), (None, "null")], "r string, c string")
    got = {(x[0], x[1]): x[2] for x in r.dense_counts(r.count_by(df, ["r", "c"]), "r", "c").collect()}
    assert got == {
        ("a", "x"): 1, ("a", None): 1, ("a", "null"): 0,
        ("b", "x"): 2, ("b", None): 0, ("b", "null"): 0,
        (None, "x"): 0, (None, None): 0, (None, "null"): 1,
    }


def test_dense_counts_take_any_number_of_categories(spark):
    df = spark.range(20_000).selectExpr("id % 2 as r", "cast(id as string) as c")
    grid = r.dense_counts(r.count_by(df, ["r", "c"]), "r", "c")
    assert grid.count() == 40_000 and grid.agg(F.sum("count")).first()[0] == 20_000


def test_count_by_month_on_empty_and_odd_spellings(spark):
    empty = spark.createDataFrame([], "MONTH2 string")
    rows = r.count_by_month(empty, "MONTH2").collect()
    assert [x["month_no"] for x in rows] == list(range(1, 13)) and all(x["count"] == 0 for x in rows)
    odd = spark.createDataFrame([("Jan",), (None,), ("march",), ("March",)], "MONTH2 string")
    got = {x["month"]: x["count"] for x in r.count_by_month(odd, "MONTH2").collect()}
    assert got["March"] == 1 and got["January"] == 0 and sum(got.values()) == 1


def test_hour_of(spark):
    df = spark.createDataFrame([("00:10:00",), ("23:59:59",), ("24:00:00",), ("7:00:00",), (None,)], "t string")
    assert [x[0] for x in df.select(r.hour_of(F.col("t"))).collect()] == [0, 23, None, None, None]


def test_latest_version_is_order_independent(spark):
    rows = [(1, dt.datetime(2023, 1, 1), "old"), (1, dt.datetime(2023, 2, 1), "new"), (2, dt.datetime(2023, 1, 5), "only")]
    df = spark.createDataFrame(rows, "k bigint, ingested_at timestamp_ntz, v string")
    want = {(1, "new"), (2, "only")}
    assert {(x["k"], x["v"]) for x in latest_per_key(df, "k").collect()} == want
    first = latest_per_key(df.where("v != 'old'"), "k")
    merged = merge_latest(first, df.where("v = 'old'"), "k")
    assert {(x["k"], x["v"]) for x in merged.collect()} == want


def test_category_modes_skip_null_and_break_ties_low(spark):
    from blotter.plans.stops import category_modes

    df = spark.createDataFrame([("b", None), ("a", None), (None, None), (None, None)], "x string, y string")
    got = {x["column_name"]: (x["value"], x["count"]) for x in category_modes(df, ["x", "y"]).collect()}
    assert got == {"x": ("a", 1), "y": (None, 0)}


def test_geo_points_drop_missing_coordinates(spark):
    from blotter.plans.shootings import map_points

    df = spark.createDataFrame(
        [(1, None, -73.9, "A"), (2, 40.7, float("nan"), "B"), (3, 40.7, -73.9, None)],
        "INCIDENT_KEY bigint, Latitude double, Longitude double, LOCATION_DESC string",
    )
    assert [tuple(x) for x in map_points(df).collect()] == [(3, 40.7, -73.9, None)]


def test_pixel_projection_matches_formula(spark):
    from blotter.functions.geo import pixel_x, pixel_y

    row = spark.range(1).select(pixel_x(F.lit(-74.0), 10).alias("x"), pixel_y(F.lit(40.7), 10).alias("y")).first()
    w = 256 * 2 ** 10
    assert math.isclose(row["x"], w * (-74.0 + 180) / 360)
    assert math.isclose(row["y"], w * (1 - math.asinh(math.tan(math.radians(40.7))) / math.pi) / 2)


def test_frequency_profile_counts_every_column_in_one_pass(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 1)], "x string, y int")
    got = {(x["column_name"], x["value"]): x["count"] for x in r.frequency_profile(df, ["x", "y"]).collect()}
    assert got == {("x", "a"): 2, ("x", None): 1, ("y", "1"): 2, ("y", None): 1}


def test_sorts_and_first_rows(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), (None, 2), ("c", 5)], "k string, count bigint")
    assert [x["k"] for x in r.sort_by_count(df, "k", descending=False).collect()] == [None, "a", "b", "c"]
    assert [x["k"] for x in r.sort_by_count(df, "k", descending=True).collect()] == ["c", None, "a", "b"]
    assert [x["k"] for x in r.first_rows(df, 2, F.col("count").desc(), F.col("k")).collect()] == ["c", None]


def test_distinct_values_keep_null_and_case(spark):
    df = spark.createDataFrame([("A",), ("a",), (None,), ("A",)], "v string")
    assert sorted(r.distinct_values(df, "V").collect(), key=repr) == sorted([("A",), ("a",), (None,)], key=repr)


def test_wide_pivot_names_a_null_column(spark):
    df = spark.createDataFrame([("t", None), ("t", "x"), ("u", "x")], "r string, c string")
    rows = {x["r"]: x.asDict() for x in r.pivot_counts(df, "r", "c").collect()}
    assert rows["t"]["null"] == 1 and rows["t"]["x"] == 1 and rows["u"]["null"] == 0
