"""Database tables over JDBC: partitioned reads and bounded-parallelism writes.

Connection settings (URL, user, password, driver) always come from the
caller; nothing here names a server or holds a credential.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partitioning: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read a whole table, optionally split into range partitions read in parallel.

    ``partitioning`` holds ``column``, ``lowerBound``, ``upperBound`` and
    ``numPartitions``: each task then reads one range of a numeric, date or
    timestamp column over its own connection. Without it the table is read by
    a single task, which only suits small tables.
    """
    props = dict(properties)
    if partitioning:
        return spark.read.jdbc(
            url,
            table,
            column=str(partitioning["column"]),
            lowerBound=partitioning["lowerBound"],
            upperBound=partitioning["upperBound"],
            numPartitions=int(partitioning["numPartitions"]),
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def jdbc_write(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    mode: str = "append",
    max_connections: int | None = None,
    batch_size: int = 10_000,
) -> None:
    """Append to (creating if needed) or overwrite a table; the mode is always explicit.

    Appending the same rows twice stores them twice; use a keyed merge in the
    database, or the versioned Parquet tables, where reruns must not
    duplicate. ``max_connections`` caps how many tasks write at once, so a
    large cluster cannot flood the database with connections.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    writer = df.write.mode(mode).option("batchsize", batch_size)
    if max_connections:
        writer = writer.option("numPartitions", int(max_connections))
    writer.jdbc(url, table, mode=mode, properties=dict(properties))


def jdbc_append(df: DataFrame, url: str, table: str, properties: Mapping[str, str], **kw) -> None:
    jdbc_write(df, url, table, properties, mode="append", **kw)


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: Mapping[str, str], **kw) -> None:
    jdbc_write(df, url, table, properties, mode="overwrite", **kw)
