"""Relational building blocks: filters, the incident-subject join, counts and dense grids.

Each function returns a lazy DataFrame. Counts are plain ``groupBy`` aggregates,
which Spark runs as a partial (map-side) aggregate followed by a shuffle of at
most one row per group per task, so a hot key costs one row per task rather
than all its rows in one task. Dense grids that must show zero for unseen
combinations are built without a cross join: either from a fixed dimension of
known, small size, or by unfolding one array of category values per row value.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import ensure_checkpoint_dir, resolve, resolve_all


def inner_join(left: DataFrame, right: DataFrame, key: str, keep_key: bool = True) -> DataFrame:
    """Equi-join on one key, keeping one key column (or none with ``keep_key=False``).

    Unmatched and NULL keys vanish and repeated keys multiply rows. Spark infers
    ``key IS NOT NULL`` on both sides, so NULL keys never reach the shuffle and
    cannot pile up in one task.
    """
    lkey, rkey = resolve(left, key), resolve(right, key)
    if lkey != rkey:
        right = right.withColumnRenamed(rkey, lkey)
    joined = left.join(right, on=lkey, how="inner")
    return joined if keep_key else joined.drop(lkey)


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "count") -> DataFrame:
    """Rows per observed combination of values; NULL is a group of its own."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = resolve_all(df, keys)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def sort_by_count(df: DataFrame, key: str, descending: bool, count: str = "count") -> DataFrame:
    """Order groups by count, ties broken by the key ascending (NULL first)."""
    order = F.col(count).desc() if descending else F.col(count).asc()
    return df.orderBy(order, F.col(key).asc_nulls_first())


def first_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """The first ``n`` rows in an explicit order (a top-n, run as TakeOrderedAndProject)."""
    return df.orderBy(*order_by).limit(n)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """A column's distinct values, NULL included, compared exactly."""
    return df.select(resolve(df, col)).distinct()


def frequency_profile(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Value frequencies of several columns in one pass: ``column_name, value, count``.

    Values are cast to text, unpivoted into one (column, value) stream and
    counted with a single aggregate, so profiling k columns costs one scan and
    one shuffle, not k. NULL counts as a value.
    """
    names = resolve_all(df, cols)
    long = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("column_name"), F.col(n).cast("string").alias("value"))
                    for n in names
                ]
            )
        )
    )
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def dense_counts(counts: DataFrame, row: str, col: str, value: str = "count") -> DataFrame:
    """Long-form cross-tab with zero for unseen (row, col) pairs, NULL a value on both axes.

    ``counts`` holds one row per observed pair. The values of ``col`` are
    gathered into one array inside the plan, which every ``row`` value unfolds
    and then looks up its counts, so any number of categories works. The counts
    are stored in the shared folder first, as both axes and the cells need them.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint()
    values = counts.select(F.struct(col).alias("_value")).distinct().agg(F.collect_list("_value"))
    rows = counts.select(F.struct(row).alias("_row")).distinct()
    grid = rows.select("_row", F.explode(values.scalar()).alias("_value"))
    cells = counts.select(F.struct(row).alias("_r"), F.struct(col).alias("_c"), F.col(value).alias("_n"))
    filled = grid.join(cells, (F.col("_row") == F.col("_r")) & (F.col("_value") == F.col("_c")), "left")
    return filled.select(
        F.col(f"_row.`{row}`").alias(row), F.col(f"_value.`{col}`").alias(col),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias(value),
    )


def pivot_counts(df: DataFrame, row: str, col: str, values: list | None = None) -> DataFrame:
    """Wide cross-tab: one row per ``row`` value, one count column per ``col`` value, 0 when empty.

    Pass ``values`` to fix the columns; otherwise Spark finds the distinct
    values of ``col`` (a NULL category becomes a column named ``null``). For
    many categories use the long form, ``dense_counts``.
    """
    r, c = resolve(df, row), resolve(df, col)
    wide = df.groupBy(r).pivot(c, values).count()
    return wide.fillna(0, subset=[x for x in wide.columns if x != r])


def months_without_gaps(counts: DataFrame, month: str, values: Sequence[str]) -> DataFrame:
    """Counts per running month number (year * 12 + month - 1) with zero rows for the months between.

    Each month also yields the empty months up to the next one, so the counts
    are computed once. They are one row per month, few enough for one window.
    """
    following = F.coalesce(F.lead(month).over(Window.orderBy(month)), F.col(month) + 1)
    ranges = counts.withColumn("_last", following - 1)
    spread = ranges.withColumn("_month", F.explode(F.sequence(month, "_last")))
    return spread.select(
        F.floor(F.col("_month") / 12).cast("int").alias("year"),
        (F.col("_month") % 12 + 1).cast("int").alias("month"),
        *[F.when(F.col("_month") == F.col(month), F.col(v)).otherwise(0).cast("bigint").alias(v) for v in values],
    ).orderBy("year", "month")


def fill_from_dimension(dim: DataFrame, counts: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Left-join counts onto a complete dimension and turn missing counts into 0.

    ``counts`` must be restricted to keys of the dimension, so its size is
    bounded by the dimension's and it is safe to broadcast.
    """
    joined = dim.join(F.broadcast(counts), on=list(keys), how="left")
    return joined.select(
        *[F.col(k) for k in dim.columns],
        *[F.coalesce(F.col(v), F.lit(0)).cast("bigint").alias(v) for v in values],
    )


def month_dimension(spark) -> DataFrame:
    """Twelve rows, ``month_no`` 1-12 with the English month name, in calendar order."""
    from blotter.rules import MONTH_NAMES

    return spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(MONTH_NAMES)], "month_no int, month string"
    )


def count_by_month(df: DataFrame, month_col: str, name: str = "count") -> DataFrame:
    """Rows per English month name: exactly twelve rows, zero for empty months.

    Only exact, case-sensitive full month names count; NULL and other
    spellings are left out. Years are pooled.
    """
    from blotter.rules import MONTH_NAMES

    month = resolve(df, month_col)
    counts = (
        df.where(F.col(month).isin(*MONTH_NAMES))
        .groupBy(F.col(month).alias("month"))
        .agg(F.count(F.lit(1)).alias(name))
    )
    dim = month_dimension(df.sparkSession)
    return fill_from_dimension(dim, counts, ["month"], [name]).orderBy("month_no")


def hour_of(text: Column) -> Column:
    """Hour 0-23 from ``HH:mm:ss`` text; NULL when the text has another shape or hour."""
    hour = F.substring(text, 1, 2).try_cast("int")
    ok = text.rlike("^[0-9]{2}:[0-9]{2}:[0-9]{2}$") & (hour <= 23)
    return F.when(ok, hour)
