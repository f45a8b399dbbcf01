"""URL filtering by the list entries that were in force when a page was fetched.

Filter lists change: a host is listed one day and cleared another. Each dated
change becomes an interval that lasts until the next change of the same entry,
and every capture is joined with the intervals that hold its fetch time. So a
crawl of last year is judged by last year's lists, and reruns agree.

Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def entry_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated changes (pattern, action, changed_at) into (pattern, action, since, until).

    ``action`` is ``block``, ``allow`` or ``remove``; a removal ends what was in
    force and starts nothing. Of changes at the same moment, block wins over
    allow, and allow over remove. Rows with a null are left out. ``until`` is
    null for what is still in force. Patterns are lower-cased.
    """
    known = entries.select(F.lower(F.trim("pattern")).alias("pattern"), "action", F.col("changed_at").alias("since"))
    strength = F.expr("case action when 'block' then 3 when 'allow' then 2 when 'remove' then 1 end")
    changes = known.dropna().groupBy("pattern", "since").agg(F.max_by("action", strength).alias("action"))
    following = Window.partitionBy("pattern").orderBy("since")
    return changes.withColumn("until", F.lead("since").over(following)).where("action != 'remove'")


def filter_urls(captures: DataFrame, key: str, url: str, fetched_at: str, entries: DataFrame) -> DataFrame:
    """Return (key, url, fetched_at, blocked, pattern, since) for every capture.

    A pattern is a domain, which covers its subdomains, or a host with the
    beginning of a path, in whole segments. The longest pattern in force at the
    fetch time decides; ``pattern`` and ``since`` name it, and are null if there
    is none. Scheme, user, port, query, fragment and the host's case don't
    matter. A null or malformed URL and a null fetch time are never blocked.
    Repeated captures are judged alike. A hot host only makes its side of the
    join larger, which adaptive execution splits.
    """
    shape = r"'^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]+)(?::[0-9]*)?([^?#]*)'"
    visits = captures.select(F.col(url).alias("_url"), F.col(fetched_at).alias("_at")).dropna().distinct()
    parts = visits.withColumns({
        "_host": F.expr(f"lower(regexp_extract(trim(_url), r{shape}, 1))"),
        "_path": F.expr(f"filter(split(regexp_extract(trim(_url), r{shape}, 2), '/'), p -> p != '')"),
    }).where("_host != ''").withColumn("_labels", F.split("_host", r"\."))
    covering = parts.select("_url", "_at", F.explode(F.expr(
        "concat(transform(sequence(1, size(_labels)), i -> array_join(slice(_labels, i, size(_labels)), '.')),"
        " if(size(_path) = 0, array(), transform(sequence(1, size(_path)),"
        " i -> concat(_host, '/', lower(array_join(slice(_path, 1, i), '/'))))))"
    )).alias("pattern"))
    active = (F.col("since") <= F.col("_at")) & (F.col("until").isNull() | (F.col("_at") < F.col("until")))
    matched = covering.join(entry_intervals(entries), "pattern").where(active)
    decided = matched.groupBy("_url", "_at").agg(
        F.max_by(F.struct("pattern", "action", "since"), F.struct(F.length("pattern"), "pattern")).alias("_entry")
    )
    judged = captures.select(key, url, fetched_at).join(
        decided, (F.col(url) == F.col("_url")) & (F.col(fetched_at) == F.col("_at")), "left"
    )
    return judged.select(
        key, url, fetched_at,
        F.coalesce(F.col("_entry.action") == "block", F.lit(False)).alias("blocked"),
        F.col("_entry.pattern").alias("pattern"), F.col("_entry.since").alias("since"),
    )
