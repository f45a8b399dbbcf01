"""File sources and sinks: raw tables, CSV in and out.

Every reader takes an explicit schema when one is known so that no inference
pass runs over the data; CSV inference is only a fallback for ad-hoc files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.schemas import RAW_TABLES

# Quotes inside a text are doubled, as spreadsheets and databases write them, and lines end in a line feed.
CSV_DIALECT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n"}

# What a field without any characters reads as before it becomes NULL; a quoted empty text stays a text.
_NO_FIELD = "\x00null"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table, ``<folder>/<name>.parquet``, with its declared schema."""
    reader = spark.read
    if name in RAW_TABLES:
        reader = reader.schema(RAW_TABLES[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def csv_scan(spark: SparkSession, path: str, schema: str | None = None, line_breaks: bool = True, **options) -> DataFrame:
    """Read CSV files with a header row each, without losing anything that :func:`csv_sink` wrote.

    With ``schema`` the types are declared, no inference job runs, and files
    whose header names other columns are refused. Without it Spark infers types
    from the contents, which costs a full extra pass. If no text holds a line
    break, ``line_breaks=False`` lets Spark split large files over several tasks.
    """
    options = {**CSV_DIALECT, "multiLine": line_breaks, "nullValue": _NO_FIELD, **options}
    if schema is None:
        return spark.read.options(inferSchema=True, **options).csv(path)
    return spark.read.schema(schema).options(**{"enforceSchema": False, "mode": "FAILFAST", **options}).csv(path)


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as a folder of CSV part files with a header, replacing earlier exports.

    Each task writes its own part file, so the export is as parallel as the
    table; nothing is gathered into one file on one machine. Leading and
    trailing spaces are kept (Spark trims them on write by default), so a
    padded code such as ``'PBQS '`` survives the round trip.
    """
    (
        df.write.mode(mode)
        .options(**CSV_DIALECT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
