"""Street-stop reports: cleaning, current versions and reports.

A stop may be re-sent as a corrected version (later ``ingested_at``) or sent
twice. "Clean stops" keep every version; "current stops" keep the latest
version of each ``STOP_ID``. Cleaning runs race and patrol-borough recodes
first, then nulls placeholders, then turns the 33 yes/no flags into 1/0 -- in
that order, so a placeholder flag ends as 0 rather than NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter import rules
from blotter.functions.cleaning import indicator, normalize_flags, nullify_sentinels, recode, sql_name
from blotter.operators.relational import (
    count_by,
    count_by_month,
    fill_from_dimension,
    frequency_profile,
    hour_of,
    sort_by_count,
)
from blotter.operators.sketches import approx_quantiles, frequent_items
from blotter.operators.text import sentiment_score
from blotter.operators.versions import latest_per_key

KEY = "STOP_ID"
BORO = "STOP_LOCATION_PATROL_BORO_NAME"
RACE = "SUSPECT_RACE_DESCRIPTION"


def arrested() -> F.Column:
    """True for reports whose arrest flag is exactly ``Y``."""
    return F.col("SUSPECT_ARRESTED_FLAG") == "Y"


def clean_stops(raw: DataFrame) -> DataFrame:
    """Recode race and patrol borough, null placeholders, then normalise the 33 flags."""
    df = recode(raw, [RACE], rules.STOP_RACE_RECODE)
    df = recode(df, [BORO], rules.STOP_PATROL_BOROUGH_RECODE)
    df = nullify_sentinels(df, rules.STOP_PLACEHOLDERS, exclude=["STOP_FRISK_DATE"])
    return normalize_flags(df, rules.STOP_FLAGS)


def current_stops(raw: DataFrame) -> DataFrame:
    """Latest version of each stop, cleaned."""
    return clean_stops(latest_per_key(raw, KEY))


def _rate(num: str, den: str) -> F.Column:
    return F.col(num) / F.col(den)


def _is_one(col: str) -> F.Column:
    return F.col(col) == 1


def arrests_by_month(clean: DataFrame) -> DataFrame:
    return count_by_month(clean.where(arrested()), "MONTH2")


def arrests_by_borough(clean: DataFrame) -> DataFrame:
    counts = count_by(clean.where(arrested()), "STOP_LOCATION_BORO_NAME")
    return sort_by_count(counts, "STOP_LOCATION_BORO_NAME", descending=True)


def stops_by_month(clean: DataFrame) -> DataFrame:
    return count_by_month(clean, "MONTH2")


def _stops_and_arrests(current: DataFrame, key: str) -> DataFrame:
    agg = current.groupBy(key).agg(
        F.count(F.lit(1)).alias("stops"), F.count(F.when(arrested(), 1)).alias("arrests")
    )
    return agg.withColumn("arrest_rate", _rate("arrests", "stops"))


def by_precinct(current: DataFrame) -> DataFrame:
    return _stops_and_arrests(current, "STOP_LOCATION_PRECINCT")


def arrest_rate_by_crime(current: DataFrame) -> DataFrame:
    return _stops_and_arrests(current, "SUSPECTED_CRIME_DESCRIPTION")


def frisk_search_rates_by_race(current: DataFrame) -> DataFrame:
    agg = current.groupBy(RACE).agg(
        F.count(F.lit(1)).alias("stops"),
        F.count(F.when(_is_one("FRISKED_FLAG"), 1)).alias("frisked"),
        F.count(F.when(_is_one("SEARCHED_FLAG"), 1)).alias("searched"),
    )
    return agg.withColumns({"frisk_rate": _rate("frisked", "stops"), "search_rate": _rate("searched", "stops")})


def weapon_hit_rate_by_race(current: DataFrame) -> DataFrame:
    checked = current.where(_is_one("FRISKED_FLAG") | _is_one("SEARCHED_FLAG"))
    agg = checked.groupBy(RACE).agg(
        F.count(F.lit(1)).alias("checked"), F.count(F.when(_is_one("WEAPON_FOUND_FLAG"), 1)).alias("weapons")
    )
    return agg.withColumn("hit_rate", _rate("weapons", "checked"))


def physical_force_by_borough(current: DataFrame) -> DataFrame:
    """Stops with each kind of physical force per patrol borough: 8 rows per borough.

    One aggregate counts all eight flags at once; the eight counts of each
    borough row are then unpivoted, so every borough gets all eight kinds.
    """
    agg = current.groupBy(BORO).agg(
        *[F.count(F.when(_is_one(f), 1)).alias(f) for f in rules.PHYSICAL_FORCE_FLAGS]
    )
    cells = F.array(
        *[F.struct(F.lit(f).alias("force_kind"), F.col(f).alias("stops")) for f in rules.PHYSICAL_FORCE_FLAGS]
    )
    return agg.select(BORO, F.inline(cells))


def duration_summary_by_borough(current: DataFrame) -> DataFrame:
    d = F.col("STOP_DURATION_MINUTES")
    return current.groupBy(BORO).agg(
        F.count(F.lit(1)).alias("stops"),
        F.count(d).alias("timed"),
        F.min(d).alias("min_minutes"),
        F.max(d).alias("max_minutes"),
        F.avg(d).alias("mean_minutes"),
    )


def by_weekday_hour(current: DataFrame) -> DataFrame:
    """Stops per ISO weekday (1 Monday) and hour: the full 7 x 24 grid with zeros."""
    weekday = (F.weekday("STOP_FRISK_DATE") + 1).cast("int")
    hour = hour_of(F.col("STOP_FRISK_TIME"))
    counts = (
        current.where(F.col("STOP_FRISK_DATE").isNotNull() & hour.isNotNull())
        .groupBy(weekday.alias("weekday"), hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("stops"))
    )
    grid = current.sparkSession.range(7 * 24).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    return fill_from_dimension(grid, counts, ["weekday", "hour"], ["stops"]).orderBy("weekday", "hour")


def sentiment_by_arrest(current: DataFrame, lexicon: DataFrame) -> DataFrame:
    scored = sentiment_score(current, "DEMEANOR_OF_PERSON_STOPPED", lexicon, "score")
    flag = indicator(F.col("SUSPECT_ARRESTED_FLAG")).alias("arrested")
    return scored.groupBy(flag, "score").agg(F.count(F.lit(1)).alias("stops"))


def flag_totals(clean: DataFrame) -> DataFrame:
    """Rows with 1, 0 and NULL for each of the 33 flags, from one aggregate over the table."""
    aggs = []
    for f in rules.STOP_FLAGS:
        q = sql_name(f)
        aggs += [
            F.expr(f"count(CASE WHEN {q} = 1 THEN 1 END)").alias(f"{f}__1"),
            F.expr(f"count(CASE WHEN {q} = 0 THEN 1 END)").alias(f"{f}__0"),
            F.expr(f"count(CASE WHEN {q} IS NULL THEN 1 END)").alias(f"{f}__null"),
        ]
    wide = clean.agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(f).alias("flag"),
                F.col(f"{f}__1").alias("ones"),
                F.col(f"{f}__0").alias("zeros"),
                F.col(f"{f}__null").alias("nulls"),
            )
            for f in rules.STOP_FLAGS
        ]
    )
    return wide.select(F.inline(cells))


def arrival_delay(raw: DataFrame) -> DataFrame:
    """Per stop month: rows, rows arriving more than 7 days late, and the longest delay."""
    dated = raw.where(F.col("STOP_FRISK_DATE").isNotNull())
    delay = F.datediff(F.to_date("ingested_at"), F.col("STOP_FRISK_DATE"))
    return (
        dated.withColumn("_delay", delay)
        .groupBy(F.year("STOP_FRISK_DATE").alias("year"), F.month("STOP_FRISK_DATE").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_delay") > 7, 1)).alias("late_rows"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
    )


def approx_duration_quantiles(current: DataFrame) -> DataFrame:
    return approx_quantiles(
        current, [BORO], "STOP_DURATION_MINUTES", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]
    )


def normalized_demeanor(col: F.Column) -> F.Column:
    """Upper-cased text with leading and trailing (Unicode) white space removed."""
    return F.upper(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def frequent_demeanors(clean: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    items = frequent_items(clean, normalized_demeanor(F.col("DEMEANOR_OF_PERSON_STOPPED")), support, error)
    return items.withColumnRenamed("item", "demeanor")


def category_modes(clean: DataFrame, cols=rules.ARREST_CATEGORIES) -> DataFrame:
    """Most frequent non-NULL value of each column (ties to the smallest) and its count.

    All columns are profiled in one aggregate; a column with no values keeps a
    row with NULL value and count 0.
    """
    profile = frequency_profile(clean, cols).where(F.col("value").isNotNull())
    best = profile.groupBy("column_name").agg(
        F.min_by(F.struct(F.col("value"), F.col("count")), F.struct(-F.col("count"), F.col("value"))).alias("m")
    )
    names = clean.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(best, "column_name", "left").select(
        "column_name",
        F.col("m.value").alias("value"),
        F.coalesce(F.col("m.count"), F.lit(0)).cast("bigint").alias("count"),
    )


def change_log(raw: DataFrame) -> DataFrame:
    """Every field that a later version of a stop changed, with its old and new value as text.

    Few stops are ever corrected. They are found from their ids and arrival
    times alone, and only their versions are compared column by column.
    """
    arrivals = raw.groupBy(KEY).agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"))
    corrected = arrivals.where("first < last").select(KEY)
    versions = raw.join(corrected, KEY, "left_semi").dropDuplicates([KEY, "ingested_at"])
    compared = [c for c in raw.columns if c not in (KEY, "ingested_at")]
    before = Window.partitionBy(KEY).orderBy("ingested_at")
    texts = versions.select(KEY, "ingested_at", F.array(*[F.col(sql_name(c)).cast("string") for c in compared]).alias("new"))
    both = texts.withColumn("old", F.lag("new").over(before)).where("old is not null")
    fields = both.select(KEY, "ingested_at", "old", F.posexplode("new").alias("k", "new_value"))
    return fields.select(
        KEY, "ingested_at", F.array(*map(F.lit, compared))[F.col("k")].alias("column_name"),
        F.col("old")[F.col("k")].alias("old_value"), "new_value",
    ).where("not old_value <=> new_value")


def frisk_disparity(current: DataFrame) -> DataFrame:
    """Frisk rates per race against those of white people: overall, and among like stops.

    Like stops share their precinct and suspected crime; the adjusted ratio is
    the Mantel-Haenszel ratio of frisk rates over them.
    """
    stopped = current.where(F.col(RACE).isNotNull())
    like = stopped.groupBy("STOP_LOCATION_PRECINCT", "SUSPECTED_CRIME_DESCRIPTION", RACE).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_is_one("FRISKED_FLAG")).alias("f")
    )
    together = Window.partitionBy("STOP_LOCATION_PRECINCT", "SUSPECTED_CRIME_DESCRIPTION")
    white = F.col(RACE) == "WHITE"
    paired = like.withColumns({"m": F.max(F.when(white, F.col("n"))).over(together), "g": F.max(F.when(white, F.col("f"))).over(together)})
    by_race = paired.groupBy(RACE).agg(
        F.sum("n").alias("stops"), F.sum("f").alias("frisked"),
        F.sum(F.expr("f * m / (n + m)")).alias("a"), F.sum(F.expr("g * n / (n + m)")).alias("b"),
    )
    # One row per race is left, so all of them fit one window.
    rate = F.max(F.when(white, F.col("frisked") / F.col("stops"))).over(Window.partitionBy())
    return by_race.select(
        RACE, "stops", "frisked",
        (F.col("frisked") / F.col("stops") / F.nullif(rate, F.lit(0.0))).alias("crude_ratio"),
        (F.col("a") / F.nullif("b", F.lit(0.0))).alias("adjusted_ratio"),
    )


def monthly_figures_as_known(clean: DataFrame) -> DataFrame:
    """Stops and arrests of each month as they were known at the end of each month since.

    A version adds its stop to a month's figures when it arrives, and takes it
    away again when the next one does. Summing these changes gives every
    state without comparing versions with months.
    """
    version = F.struct(F.trunc("STOP_FRISK_DATE", "month").alias("stop_month"), F.coalesce(arrested(), F.lit(False)).cast("int").alias("arrest"))
    known = clean.groupBy(KEY, F.trunc("ingested_at", "month").alias("known_month")).agg(F.max_by(version, "ingested_at").alias("v"))
    following = F.lead("known_month").over(Window.partitionBy(KEY).orderBy("known_month"))
    changes = known.withColumn("next", following).where("v.stop_month is not null").select(
        F.col("v.stop_month").alias("stop_month"), F.col("v.arrest").alias("arrest"),
        F.explode(F.expr("map_filter(map(1, known_month, -1, next), (k, m) -> m is not null)")).alias("change", "known_month"),
    )
    monthly = changes.groupBy("stop_month", "known_month").agg(
        F.sum("change").alias("stops"), F.sum(F.col("change") * F.col("arrest")).alias("arrests")
    )
    # From here on there is at most one row per pair of months.
    series = Window.partitionBy("stop_month").orderBy("known_month")
    last = clean.agg(F.trunc(F.max("ingested_at"), "month")).scalar()
    states = monthly.withColumns({
        "until": F.coalesce(F.add_months(F.lead("known_month").over(series), -1), last),
        **{c: F.sum(c).over(series).cast("bigint") for c in ("stops", "arrests")},
    })
    months = F.explode(F.sequence("known_month", "until", F.expr("interval 1 month"))).alias("known_month")
    return states.where("stops > 0").select("stop_month", months, "stops", "arrests")
