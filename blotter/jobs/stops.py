"""Street-stop jobs: each reads the raw stop reports from a folder and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter import rules
from blotter.operators.text import text_polarity, sentiment_score
from blotter.operators.versions import latest_per_key
from blotter.plans import stops as plan
from blotter.session import workspace
from blotter.sources import tables
from blotter.sources.files import read_raw
from blotter.sources.schemas import STOP_REPORTS, STOP_WORKBOOKS
from blotter.sources.workbook import parse_workbooks


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "stop_reports")


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "sentiment_lexicon")


def clean(spark: SparkSession, folder: str) -> DataFrame:
    return plan.clean_stops(_raw(spark, folder))


def current(spark: SparkSession, folder: str) -> DataFrame:
    return plan.current_stops(_raw(spark, folder))


def stops_clean_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every stop report version and append them to the clean stops table.

    As for shootings, only files that no earlier run has loaded are stored.
    """
    source, target = f"{folder.rstrip('/')}/stop_reports.parquet", f"{workspace(spark, folder)}/stops_clean"
    reader = spark.read.schema(STOP_REPORTS)
    return tables.append_new_files(spark, source, lambda files: plan.clean_stops(reader.parquet(*files)), target)


def stops_workbook_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load stop reports delivered as ``.xlsx`` workbooks: parse, clean and append them.

    ``stop_workbooks`` holds one workbook per row. The workbooks name no
    arrival time, so ``ingested_at`` stays NULL. Files that are already stored
    aren't loaded again.
    """
    source, target = f"{folder.rstrip('/')}/stop_workbooks.parquet", f"{workspace(spark, folder)}/stops_from_workbooks"

    def read(files: list[str]) -> DataFrame:
        books = spark.read.schema(STOP_WORKBOOKS).parquet(*files)
        return plan.clean_stops(parse_workbooks(books, STOP_REPORTS))

    return tables.append_new_files(spark, source, read, target)


def stops_upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge cleaned stop versions into the current stops table, newest version per stop."""
    target = f"{workspace(spark, folder)}/stops_current"
    return tables.merge_by_range(clean(spark, folder), target, plan.KEY, lambda rows: latest_per_key(rows, plan.KEY))


def stop_change_log(spark, folder):
    return plan.change_log(_raw(spark, folder))


def stops_frisk_disparity_adjusted(spark, folder):
    return plan.frisk_disparity(current(spark, folder))


def stops_monthly_figures_as_known(spark, folder):
    return plan.monthly_figures_as_known(clean(spark, folder))


def arrests_by_month(spark, folder):
    return plan.arrests_by_month(clean(spark, folder))


def arrests_by_borough(spark, folder):
    return plan.arrests_by_borough(clean(spark, folder))


def stops_by_month(spark, folder):
    return plan.stops_by_month(clean(spark, folder))


def stops_by_precinct(spark, folder):
    return plan.by_precinct(current(spark, folder))


def stops_arrest_rate_by_crime(spark, folder):
    return plan.arrest_rate_by_crime(current(spark, folder))


def stops_frisk_search_rates_by_race(spark, folder):
    return plan.frisk_search_rates_by_race(current(spark, folder))


def stops_weapon_hit_rate_by_race(spark, folder):
    return plan.weapon_hit_rate_by_race(current(spark, folder))


def stops_physical_force_by_borough(spark, folder):
    return plan.physical_force_by_borough(current(spark, folder))


def stops_duration_summary_by_borough(spark, folder):
    return plan.duration_summary_by_borough(current(spark, folder))


def stops_by_weekday_hour(spark, folder):
    return plan.by_weekday_hour(current(spark, folder))


def stops_sentiment_by_arrest(spark, folder):
    return plan.sentiment_by_arrest(current(spark, folder), lexicon(spark, folder))


def stops_flag_totals(spark, folder):
    return plan.flag_totals(clean(spark, folder))


def stops_arrival_delay(spark, folder):
    return plan.arrival_delay(_raw(spark, folder))


def stops_approx_duration_quantiles(spark, folder):
    return plan.approx_duration_quantiles(current(spark, folder))


def stops_frequent_demeanors(spark, folder):
    return plan.frequent_demeanors(clean(spark, folder))


def stop_category_modes(spark, folder):
    return plan.category_modes(clean(spark, folder))


def demeanor_polarity(spark, folder):
    return text_polarity(clean(spark, folder), "DEMEANOR_OF_PERSON_STOPPED", lexicon(spark, folder))


def demeanor_sentiment(spark, folder):
    scored = sentiment_score(
        clean(spark, folder), "DEMEANOR_OF_PERSON_STOPPED", lexicon(spark, folder), "DEMEANOR_SENTIMENT"
    )
    return scored.select("STOP_ID", "DEMEANOR_SENTIMENT")


# Expected-result SQL (DuckDB dialect) over views named after the raw tables.

def _nullify(expr: str) -> str:
    quoted = ", ".join(f"'{t}'" for t in rules.STOP_PLACEHOLDERS)
    return f"CASE WHEN ({expr}) IN ({quoted}) THEN NULL ELSE ({expr}) END"


def _case(col: str, mapping) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {col} {whens} ELSE {col} END"


_STRING_COLUMNS = (
    "STOP_FRISK_TIME", "MONTH2", "DAY2", "STOP_WAS_INITIATED", "ISSUING_OFFICER_RANK",
    "SUSPECTED_CRIME_DESCRIPTION", "SUSPECT_ARRESTED_FLAG", "SUMMONS_ISSUED_FLAG",
    "DEMEANOR_OF_PERSON_STOPPED", "SUSPECT_REPORTED_AGE", "SUSPECT_SEX", "SUSPECT_HEIGHT",
    "SUSPECT_WEIGHT", "SUSPECT_BODY_BUILD_TYPE", "STOP_LOCATION_SECTOR_CODE",
    "STOP_LOCATION_STREET_NAME", "STOP_LOCATION_BORO_NAME",
)


def _clean_select() -> str:
    cols = []
    for name in (
        "STOP_ID", "STOP_FRISK_DATE", "STOP_FRISK_TIME", "YEAR2", "MONTH2", "DAY2", "STOP_WAS_INITIATED",
        "ISSUING_OFFICER_RANK", "ISSUING_OFFICER_COMMAND_CODE", "OBSERVED_DURATION_MINUTES",
        "SUSPECTED_CRIME_DESCRIPTION", "STOP_DURATION_MINUTES", "SUSPECT_ARRESTED_FLAG", "SUMMONS_ISSUED_FLAG",
        *rules.STOP_FLAGS,
        "DEMEANOR_OF_PERSON_STOPPED", "SUSPECT_REPORTED_AGE", "SUSPECT_SEX", "SUSPECT_RACE_DESCRIPTION",
        "SUSPECT_HEIGHT", "SUSPECT_WEIGHT", "SUSPECT_BODY_BUILD_TYPE", "STOP_LOCATION_PRECINCT",
        "STOP_LOCATION_SECTOR_CODE", "STOP_LOCATION_X", "STOP_LOCATION_Y", "STOP_LOCATION_STREET_NAME",
        "STOP_LOCATION_PATROL_BORO_NAME", "STOP_LOCATION_BORO_NAME", "ingested_at",
    ):
        if name in rules.STOP_FLAGS:
            v = _nullify(name)
            cols.append(f"CAST(CASE WHEN ({v}) = 'Y' THEN 1 WHEN ({v}) IS NULL OR ({v}) = 'N' THEN 0 END AS INT) AS {name}")
        elif name == "SUSPECT_RACE_DESCRIPTION":
            cols.append(f"{_nullify(_case(name, rules.STOP_RACE_RECODE))} AS {name}")
        elif name == "STOP_LOCATION_PATROL_BORO_NAME":
            cols.append(f"{_nullify(_case(name, rules.STOP_PATROL_BOROUGH_RECODE))} AS {name}")
        elif name in _STRING_COLUMNS:
            cols.append(f"{_nullify(name)} AS {name}")
        else:
            cols.append(name)
    return ",\n  ".join(cols)


CLEAN_STOPS_SQL = f"SELECT\n  {_clean_select()}\nFROM stop_reports"

CURRENT_STOPS_SQL = f"""
SELECT * FROM ({CLEAN_STOPS_SQL}) c
QUALIFY row_number() OVER (PARTITION BY STOP_ID ORDER BY ingested_at DESC) = 1
"""

_CLEAN = f"({CLEAN_STOPS_SQL}) c"
_CURRENT = f"({CURRENT_STOPS_SQL}) c"

_MONTHS = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{m}')" for i, m in enumerate(rules.MONTH_NAMES)
) + ") AS t(month_no, month)"


def _by_month(where: str) -> str:
    return f"""
WITH n AS (SELECT MONTH2 AS month, count(*) AS k FROM {_CLEAN} WHERE {where} GROUP BY 1)
SELECT CAST(m.month_no AS INT) AS month_no, m.month, CAST(coalesce(n.k, 0) AS BIGINT) AS count
FROM ({_MONTHS}) m LEFT JOIN n USING (month) ORDER BY 1
"""


ARRESTS_BY_MONTH_SQL = _by_month("SUSPECT_ARRESTED_FLAG = 'Y'")
STOPS_BY_MONTH_SQL = _by_month("TRUE")

ARRESTS_BY_BOROUGH_SQL = f"""
SELECT STOP_LOCATION_BORO_NAME, count(*) AS count FROM {_CLEAN}
WHERE SUSPECT_ARRESTED_FLAG = 'Y' GROUP BY 1 ORDER BY count DESC, STOP_LOCATION_BORO_NAME NULLS FIRST
"""


def _stops_and_arrests(key: str) -> str:
    return f"""
SELECT {key}, count(*) AS stops, count(*) FILTER (WHERE SUSPECT_ARRESTED_FLAG = 'Y') AS arrests,
       count(*) FILTER (WHERE SUSPECT_ARRESTED_FLAG = 'Y') / count(*) AS arrest_rate
FROM {_CURRENT} GROUP BY 1
"""


STOPS_BY_PRECINCT_SQL = _stops_and_arrests("STOP_LOCATION_PRECINCT")
STOPS_ARREST_RATE_BY_CRIME_SQL = _stops_and_arrests("SUSPECTED_CRIME_DESCRIPTION")

STOPS_FRISK_SEARCH_RATES_BY_RACE_SQL = f"""
SELECT SUSPECT_RACE_DESCRIPTION, count(*) AS stops,
       count(*) FILTER (WHERE FRISKED_FLAG = 1) AS frisked, count(*) FILTER (WHERE SEARCHED_FLAG = 1) AS searched,
       count(*) FILTER (WHERE FRISKED_FLAG = 1) / count(*) AS frisk_rate,
       count(*) FILTER (WHERE SEARCHED_FLAG = 1) / count(*) AS search_rate
FROM {_CURRENT} GROUP BY 1
"""

STOPS_WEAPON_HIT_RATE_BY_RACE_SQL = f"""
SELECT SUSPECT_RACE_DESCRIPTION, count(*) AS checked, count(*) FILTER (WHERE WEAPON_FOUND_FLAG = 1) AS weapons,
       count(*) FILTER (WHERE WEAPON_FOUND_FLAG = 1) / count(*) AS hit_rate
FROM {_CURRENT} WHERE FRISKED_FLAG = 1 OR SEARCHED_FLAG = 1 GROUP BY 1
"""

STOPS_PHYSICAL_FORCE_BY_BOROUGH_SQL = f"""
WITH c AS (SELECT * FROM {_CURRENT})
""" + "\nUNION ALL\n".join(
    f"SELECT STOP_LOCATION_PATROL_BORO_NAME, '{f}' AS force_kind, count(*) FILTER (WHERE {f} = 1) AS stops "
    f"FROM c GROUP BY 1"
    for f in rules.PHYSICAL_FORCE_FLAGS
)

STOPS_DURATION_SUMMARY_BY_BOROUGH_SQL = f"""
SELECT STOP_LOCATION_PATROL_BORO_NAME, count(*) AS stops, count(STOP_DURATION_MINUTES) AS timed,
       min(STOP_DURATION_MINUTES) AS min_minutes, max(STOP_DURATION_MINUTES) AS max_minutes,
       avg(STOP_DURATION_MINUTES) AS mean_minutes
FROM {_CURRENT} GROUP BY 1
"""

STOPS_BY_WEEKDAY_HOUR_SQL = f"""
WITH n AS (
  SELECT CAST(isodow(STOP_FRISK_DATE) AS INT) AS weekday, CAST(substr(STOP_FRISK_TIME, 1, 2) AS INT) AS hour,
         count(*) AS k
  FROM {_CURRENT}
  WHERE STOP_FRISK_DATE IS NOT NULL AND regexp_full_match(STOP_FRISK_TIME, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND CAST(substr(STOP_FRISK_TIME, 1, 2) AS INT) <= 23
  GROUP BY 1, 2),
g AS (SELECT CAST(d AS INT) AS weekday, CAST(h AS INT) AS hour FROM range(1, 8) t(d), range(24) u(h))
SELECT g.weekday, g.hour, CAST(coalesce(n.k, 0) AS BIGINT) AS stops
FROM g LEFT JOIN n USING (weekday, hour) ORDER BY 1, 2
"""

STOPS_FLAG_TOTALS_SQL = f"WITH c AS (SELECT * FROM {_CLEAN})\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS flag, count(*) FILTER (WHERE {f} = 1) AS ones, count(*) FILTER (WHERE {f} = 0) AS zeros, "
    f"count(*) FILTER (WHERE {f} IS NULL) AS nulls FROM c"
    for f in rules.STOP_FLAGS
)

STOPS_ARRIVAL_DELAY_SQL = """
SELECT CAST(year(STOP_FRISK_DATE) AS INT) AS year, CAST(month(STOP_FRISK_DATE) AS INT) AS month,
       count(*) AS rows,
       count(*) FILTER (WHERE CAST(ingested_at AS DATE) - STOP_FRISK_DATE > 7) AS late_rows,
       CAST(max(CAST(ingested_at AS DATE) - STOP_FRISK_DATE) AS INT) AS max_delay_days
FROM stop_reports WHERE STOP_FRISK_DATE IS NOT NULL GROUP BY 1, 2
"""

STOP_CATEGORY_MODES_SQL = f"""
WITH c AS (SELECT * FROM {_CLEAN}),
v AS (
  SELECT 'SUSPECT_RACE_DESCRIPTION' AS column_name, SUSPECT_RACE_DESCRIPTION AS value, count(*) AS n
  FROM c WHERE SUSPECT_RACE_DESCRIPTION IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'SUSPECT_SEX', SUSPECT_SEX, count(*) FROM c WHERE SUSPECT_SEX IS NOT NULL GROUP BY 2),
best AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) = 1)
SELECT k.column_name, best.value, CAST(coalesce(best.n, 0) AS BIGINT) AS count
FROM (VALUES ('SUSPECT_RACE_DESCRIPTION'), ('SUSPECT_SEX')) k(column_name) LEFT JOIN best USING (column_name)
"""

SENTIMENT_LEXICON_WORDS_SQL = "SELECT word, weight FROM sentiment_lexicon"


def _scored_text_sql(source: str, text: str, keep: dict[str, str]) -> str:
    """Rows of ``source`` with ``_n`` matched lexicon words and their signed sum ``_s``.

    ``keep`` maps output names to expressions over ``source`` carried along.
    """
    negations = ", ".join(f"'{w}'" for w in rules.NEGATION_WORDS)
    carried = ", ".join(f"{expr} AS {name}" for name, expr in keep.items())
    names = ", ".join(keep)
    return f"""
WITH lex AS (SELECT map(list(word), list(weight)) AS m FROM sentiment_lexicon),
k AS (SELECT {carried}, {text} AS _text, regexp_extract_all(lower({text}), '\\p{{L}}+') AS toks, lex.m AS m
      FROM ({source}) src CROSS JOIN lex),
w AS (SELECT *, list_filter(list_transform(toks, lambda x, i:
        m[x] * CASE WHEN i > 1 AND toks[i - 1] IN ({negations}) THEN -1 ELSE 1 END), lambda y: y IS NOT NULL) AS ws
      FROM k)
SELECT {names}, _text, CAST(len(ws) AS INT) AS _n, CAST(coalesce(list_sum(ws), 0) AS BIGINT) AS _s FROM w
"""


def _score_sql(text: str = "_text") -> str:
    return (
        f"CAST(CASE WHEN {text} IS NULL OR {text} = '' THEN 3 WHEN _n = 0 THEN 5 "
        f"ELSE (_s + 100 * _n) // (20 * _n) END AS INT)"
    )


DEMEANOR_POLARITY_SQL = f"""
SELECT _text AS text, _n AS matches,
       CASE WHEN _n = 0 THEN 0.0 ELSE CAST(_s AS DOUBLE) / (100.0 * _n) END AS polarity
FROM ({_scored_text_sql(
    f"SELECT DISTINCT DEMEANOR_OF_PERSON_STOPPED FROM {_CLEAN} WHERE DEMEANOR_OF_PERSON_STOPPED IS NOT NULL",
    "DEMEANOR_OF_PERSON_STOPPED", {"_one": "1"})}) s
"""

DEMEANOR_SENTIMENT_SQL = f"""
SELECT STOP_ID, {_score_sql()} AS DEMEANOR_SENTIMENT
FROM ({_scored_text_sql(f"SELECT * FROM {_CLEAN}", "DEMEANOR_OF_PERSON_STOPPED", {"STOP_ID": "STOP_ID"})}) s
"""

STOPS_SENTIMENT_BY_ARREST_SQL = f"""
SELECT CAST(arrested AS INT) AS arrested, {_score_sql()} AS score, count(*) AS stops
FROM ({_scored_text_sql(f"SELECT * FROM {_CURRENT}", "DEMEANOR_OF_PERSON_STOPPED",
                        {"arrested": "CASE WHEN SUSPECT_ARRESTED_FLAG = 'Y' THEN 1 ELSE 0 END"})}) s
GROUP BY 1, 2
"""

_COMPARED = [c.split()[0] for c in STOP_REPORTS.split(", ") if c.split()[0] not in ("STOP_ID", "ingested_at")]

STOP_CHANGE_LOG_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM stop_reports),
n AS (SELECT *, row_number() OVER (PARTITION BY STOP_ID ORDER BY ingested_at) AS k FROM v),
both_versions AS (SELECT a AS old, b AS new FROM n a JOIN n b ON a.STOP_ID = b.STOP_ID AND a.k + 1 = b.k)
""" + "\nUNION ALL\n".join(
    f"""SELECT new.STOP_ID AS STOP_ID, new.ingested_at AS ingested_at, '{c}' AS column_name,
  CAST(old."{c}" AS VARCHAR) AS old_value, CAST(new."{c}" AS VARCHAR) AS new_value
FROM both_versions WHERE old."{c}" IS DISTINCT FROM new."{c}\""""
    for c in _COMPARED
)

STOPS_FRISK_DISPARITY_ADJUSTED_SQL = f"""
WITH s AS (SELECT SUSPECT_RACE_DESCRIPTION AS r, STOP_LOCATION_PRECINCT AS p, SUSPECTED_CRIME_DESCRIPTION AS c,
  count(*) AS n, count(*) FILTER (FRISKED_FLAG = 1) AS f FROM ({CURRENT_STOPS_SQL}) x WHERE r IS NOT NULL GROUP BY ALL),
j AS (SELECT s.r, sum(s.f * w.n / (s.n + w.n)) AS a, sum(w.f * s.n / (s.n + w.n)) AS b
      FROM s JOIN s w ON w.r = 'WHITE' AND s.p IS NOT DISTINCT FROM w.p AND s.c IS NOT DISTINCT FROM w.c GROUP BY 1),
t AS (SELECT r, CAST(sum(n) AS BIGINT) AS stops, CAST(sum(f) AS BIGINT) AS frisked FROM s GROUP BY 1)
SELECT t.r AS SUSPECT_RACE_DESCRIPTION, t.stops, t.frisked,
  (t.frisked / t.stops) / nullif((SELECT frisked / stops FROM t WHERE r = 'WHITE'), 0) AS crude_ratio, a / nullif(b, 0) AS adjusted_ratio
FROM t LEFT JOIN j ON t.r = j.r
"""

STOPS_MONTHLY_FIGURES_AS_KNOWN_SQL = f"""
WITH v AS (SELECT DISTINCT STOP_ID, ingested_at, STOP_FRISK_DATE, SUSPECT_ARRESTED_FLAG FROM {_CLEAN}),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(ingested_at)), date_trunc('month', max(ingested_at)), INTERVAL 1 MONTH)) AS DATE)
      AS known_month FROM v),
k AS (SELECT m.known_month, v.* FROM m JOIN v ON v.ingested_at < m.known_month + INTERVAL 1 MONTH
      QUALIFY row_number() OVER (PARTITION BY m.known_month, STOP_ID ORDER BY ingested_at DESC) = 1)
SELECT CAST(date_trunc('month', STOP_FRISK_DATE) AS DATE) AS stop_month, known_month, count(*) AS stops,
  count(*) FILTER (SUSPECT_ARRESTED_FLAG = 'Y') AS arrests
FROM k WHERE STOP_FRISK_DATE IS NOT NULL GROUP BY 1, 2
"""
