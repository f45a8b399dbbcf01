"""Session-level helpers: the shared folder for durable state, and name resolution.

Durable state (written tables, stream checkpoints, saved models) must live in
a folder every executor can reach. The cluster names that folder in
``spark.checkpoint.dir``; an application may also set one at runtime with
``SparkContext.setCheckpointDir``. Only a single-machine (``local``) session
with neither setting gets a fresh temporary folder; on a cluster a missing
setting is an error, never a silent machine-local folder.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder for checkpoints and written tables."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    runtime = spark.sparkContext.getCheckpointDir()
    if runtime:
        return runtime.rstrip("/")
    if spark.sparkContext.master == "local" or spark.sparkContext.master.startswith("local["):
        # A single-machine session: its own disk is shared by every executor thread.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-shared-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder all executors can reach."
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder; return that folder."""
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{folder}/rdd-checkpoints")
    return folder


def workspace(spark: SparkSession, source: str) -> str:
    """Folder under the shared folder that holds the outputs derived from ``source``.

    Outputs of different source folders never mix, so loading two data sets
    side by side keeps their clean tables apart.
    """
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", source.rstrip("/").rsplit("/", 1)[-1]) or "root"
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]
    return f"{shared_folder(spark)}/blotter/{tag}-{digest}"


def resolve(df: DataFrame, name: str) -> str:
    """Return the column of ``df`` whose name equals ``name`` ignoring case.

    Source files spell the same column in several cases, and
    ``DataFrame.replace`` silently ignores a ``subset`` name whose case differs,
    so every operator resolves names through here first.
    """
    if name in df.columns:
        return name
    matches = [c for c in df.columns if c.lower() == name.lower()]
    if len(matches) != 1:
        raise KeyError(f"column {name!r} not found (or ambiguous) in {df.columns}")
    return matches[0]


def resolve_all(df: DataFrame, names) -> list[str]:
    return [resolve(df, n) for n in names]


def resolve_present(df: DataFrame, names) -> list[str]:
    """Resolve the names that exist in ``df`` and skip the others."""
    lowered = {c.lower(): c for c in df.columns}
    return [lowered[n.lower()] for n in names if n.lower() in lowered]
