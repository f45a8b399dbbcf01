"""Helpers shared by the corpus operators: durable intermediate tables and global running totals."""

from __future__ import annotations

import functools
import inspect
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.session import shared_folder

# What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder, so that lost executors cost no recomputation."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no earlier run has used."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Like ``checkpointed``, but as compressed columns: for large tables of which later steps read a few columns."""
    folder = fresh_folder(df.sparkSession, "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def keeps_columns(*arguments: str) -> Callable:
    """For operators that add columns to a table: keep its other columns, whatever their names.

    ``arguments`` are those that name columns of the table, as a text or as the
    keys of a mapping. Inside the operator all columns have other names, so none clashes
    with a name that it uses. A column that it adds replaces one of the same name.
    """

    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(operator)
        def run(df: DataFrame, *args, **kwargs) -> DataFrame:
            inside = {name: f"column_{k}" for k, name in enumerate(df.columns)}
            call = inspect.signature(operator).bind(df.toDF(*inside.values()), *args, **kwargs)
            for argument in arguments:
                named = call.arguments[argument]
                call.arguments[argument] = (
                    inside[named] if isinstance(named, str) else {inside[name]: value for name, value in named.items()}
                )
            result = operator(*call.args, **call.kwargs)
            added = [name for name in result.columns if name not in inside.values()]
            kept = [F.col(own).alias(name) for name, own in inside.items() if name not in added]
            return result.select(*kept, *added)

        return run

    return wrap


def running_totals(
    df: DataFrame, order: Sequence[Column | str], totals: Mapping[str, Column], position: str = "position",
    exact: bool = True,
) -> DataFrame:
    """Add each row's position in the global order, and for each of ``totals`` the sum over all earlier rows.

    The sum over all rows is added too, as ``<name>_total``.

    The rows are dealt into ranges of the order, each range is summed, and the
    ranges' totals (one row per range) become the offsets of the running sums
    within ranges. No task ever sees more than one range. ``order`` should end
    in a column that makes it total; rows equal in all of it may swap places.
    Totals are whole numbers, or doubles if ``exact`` is false.
    """
    ranges = checkpointed(
        df.repartitionByRange(*order)
        .select("*", F.spark_partition_id().alias("_range"))
    )
    sums = {"_rows": F.lit(1), **{f"_sum_{name}": value for name, value in totals.items()}}
    by_range = ranges.groupBy("_range").agg(*[F.sum(v).alias(n) for n, v in sums.items()])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_range.select(
        "_range",
        *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"{n}_before") for n in sums],
        *[F.sum(f"_sum_{name}").over(Window.partitionBy()).alias(f"{name}_total") for name in totals],
    )
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.join(F.broadcast(offsets), "_range")
    running = {position: "_rows", **{name: f"_sum_{name}" for name in totals}}
    return placed.select(
        *df.columns,
        *[
            (F.col(f"{n}_before") + F.coalesce(F.sum(sums[n]).over(within), F.lit(0))).cast("long" if exact or name == position else "double").alias(name)
            for name, n in running.items()
        ],
        *[f"{name}_total" for name in totals],
    )
