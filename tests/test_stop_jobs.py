import math
from collections import Counter

import pytest
import regex

from blotter.jobs import stops as jobs
from tests.oracle import assert_same, duck

CASES = [
    ("stops_clean_load", jobs.CLEAN_STOPS_SQL, False),
    ("stop_change_log", jobs.STOP_CHANGE_LOG_SQL, False),
    ("stops_frisk_disparity_adjusted", jobs.STOPS_FRISK_DISPARITY_ADJUSTED_SQL, False),
    ("stops_monthly_figures_as_known", jobs.STOPS_MONTHLY_FIGURES_AS_KNOWN_SQL, False),
    ("stops_upsert_latest", jobs.CURRENT_STOPS_SQL, False),
    ("arrests_by_month", jobs.ARRESTS_BY_MONTH_SQL, True),
    ("stops_by_month", jobs.STOPS_BY_MONTH_SQL, True),
    ("arrests_by_borough", jobs.ARRESTS_BY_BOROUGH_SQL, True),
    ("stops_by_precinct", jobs.STOPS_BY_PRECINCT_SQL, False),
    ("stops_arrest_rate_by_crime", jobs.STOPS_ARREST_RATE_BY_CRIME_SQL, False),
    ("stops_frisk_search_rates_by_race", jobs.STOPS_FRISK_SEARCH_RATES_BY_RACE_SQL, False),
    ("stops_weapon_hit_rate_by_race", jobs.STOPS_WEAPON_HIT_RATE_BY_RACE_SQL, False),
    ("stops_physical_force_by_borough", jobs.STOPS_PHYSICAL_FORCE_BY_BOROUGH_SQL, False),
    ("stops_duration_summary_by_borough", jobs.STOPS_DURATION_SUMMARY_BY_BOROUGH_SQL, False),
    ("stops_by_weekday_hour", jobs.STOPS_BY_WEEKDAY_HOUR_SQL, True),
    ("stops_flag_totals", jobs.STOPS_FLAG_TOTALS_SQL, False),
    ("stops_arrival_delay", jobs.STOPS_ARRIVAL_DELAY_SQL, False),
    ("stop_category_modes", jobs.STOP_CATEGORY_MODES_SQL, False),
    ("demeanor_polarity", jobs.DEMEANOR_POLARITY_SQL, False),
    ("demeanor_sentiment", jobs.DEMEANOR_SENTIMENT_SQL, False),
    ("stops_sentiment_by_arrest", jobs.STOPS_SENTIMENT_BY_ARREST_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stop_job_matches_sql(spark, request, which, name, sql, ordered):
    folder = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, folder, sql, ordered=ordered)


def _lexicon(folder):
    return dict(duck(folder).execute(jobs.SENTIMENT_LEXICON_WORDS_SQL).fetchall())


def brute_polarity(text, lex):
    toks = regex.findall(r"\p{L}+", text.lower())
    s = n = 0
    for i, w in enumerate(toks):
        if w in lex:
            sign = -1 if i > 0 and toks[i - 1] in ("not", "no", "never") else 1
            s += sign * lex[w]
            n += 1
    return s, n


def brute_score(text, lex):
    if text is None or text == "":
        return 3
    s, n = brute_polarity(text, lex)
    return 5 if n == 0 else (s + 100 * n) // (20 * n)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_polarity_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    lex = _lexicon(folder)
    got = {r["text"]: (r["matches"], r["polarity"]) for r in jobs.demeanor_polarity(spark, folder).collect()}
    texts = {r[0] for r in duck(folder).execute(f"SELECT DEMEANOR_OF_PERSON_STOPPED FROM ({jobs.CLEAN_STOPS_SQL}) c "
                                                 "WHERE DEMEANOR_OF_PERSON_STOPPED IS NOT NULL").fetchall()}
    assert set(got) == texts
    for t in texts:
        s, n = brute_polarity(t, lex)
        assert got[t][0] == n
        assert math.isclose(got[t][1], 0.0 if n == 0 else s / (100 * n), abs_tol=1e-12)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sentiment_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    lex = _lexicon(folder)
    got = Counter((r[0], r[1]) for r in jobs.demeanor_sentiment(spark, folder).collect())
    rows = duck(folder).execute(f"SELECT STOP_ID, DEMEANOR_OF_PERSON_STOPPED FROM ({jobs.CLEAN_STOPS_SQL}) c").fetchall()
    want = Counter((i, brute_score(t, lex)) for i, t in rows)
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_quantiles_within_rank_tolerance(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r[0]: r for r in jobs.stops_approx_duration_quantiles(spark, folder).collect()}
    values = {}
    for boro, d in duck(folder).execute(
        f"SELECT STOP_LOCATION_PATROL_BORO_NAME, STOP_DURATION_MINUTES FROM ({jobs.CURRENT_STOPS_SQL}) c "
        "WHERE STOP_DURATION_MINUTES IS NOT NULL"
    ).fetchall():
        values.setdefault(boro, []).append(d)
    assert set(got) == set(values)
    for boro, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[boro]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[boro][name]
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, (boro, name, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (boro, name, v)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_frequent_demeanors_meet_tolerance(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r[0]: r[1] for r in jobs.stops_frequent_demeanors(spark, folder).collect()}
    rows = duck(folder).execute(
        f"SELECT DEMEANOR_OF_PERSON_STOPPED FROM ({jobs.CLEAN_STOPS_SQL}) c WHERE DEMEANOR_OF_PERSON_STOPPED IS NOT NULL"
    ).fetchall()
    true = Counter(r[0].strip().upper() for r in rows)
    n = len(rows)
    for text, c in true.items():
        if c >= 0.01 * n:
            assert text in got, text
    for text, est in got.items():
        assert true[text] >= 0.009 * n
        assert abs(est - true[text]) <= 0.001 * n


def test_frequent_items_small_capacity_bound(spark):
    from pyspark.sql import functions as F

    from blotter.operators.sketches import frequent_items

    # Heavy items plus a long tail of singletons, spread over several partitions.
    rows = [("a",)] * 300 + [("b",)] * 150 + [(f"t{i}",) for i in range(550)]
    df = spark.createDataFrame(rows, "v string").repartition(4)
    got = {r[0]: r[1] for r in frequent_items(df, F.col("v"), support=0.1, error=0.05).collect()}
    assert set(got) == {"a", "b"}
    assert abs(got["a"] - 300) <= 50 and abs(got["b"] - 150) <= 50
