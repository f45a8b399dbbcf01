"""Keep the latest version of each record.

Stop reports and force incidents are re-sent with corrections. The current
table holds, per key, the version with the greatest arrival time. The result
depends only on the set of versions, not on their order or batching, so an
older version arriving late never replaces a newer one, and merging a table
with its own input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import resolve


def latest_per_key(df: DataFrame, key: str, order: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Versions equal in key and arrival time are identical copies, so which copy
    survives does not matter. Spark plans ``row_number() = 1`` as a partial
    group limit before the shuffle, so each task ships at most one row per key,
    and a key that holds many versions cannot swamp one task.
    """
    k, o = resolve(df, key), resolve(df, order)
    w = Window.partitionBy(k).orderBy(F.col(o).desc_nulls_last())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def merge_latest(current: DataFrame | None, incoming: DataFrame, key: str, order: str = "ingested_at") -> DataFrame:
    """Upsert ``incoming`` into ``current``: the newer version of each key wins."""
    if current is None:
        return latest_per_key(incoming, key, order)
    return latest_per_key(current.unionByName(incoming.select(*current.columns)), key, order)
