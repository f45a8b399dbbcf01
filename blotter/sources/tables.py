"""Parquet tables in a shared folder: append, versioned replacement, and merging.

The clean tables are plain Parquet folders so that any Spark job (or other
engine) can read them. Three write disciplines cover the jobs:

* ``append_new_files`` adds what the new files of a delivery hold as one
  ``load_id`` partition, and notes which files it has loaded. Running it again
  loads nothing twice, and a file that joins a delivery adds only its own rows.
* ``replace_versioned`` writes a complete new version beside the old ones and
  makes it current only once Spark has committed it (its ``_SUCCESS`` marker
  exists). A job that dies half way leaves the previous version current, so a
  rerun after a crash yields the same table as one clean run. Readers always
  see a whole version, and results handed out earlier stay as they are.
* ``merge_by_range`` merges new and corrected records into a table of current
  ones, and rewrites only the ranges of record numbers that they belong to.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_ID = "load_id"
KEY_RANGE = "key_range"

# So many record numbers share a folder. The latest versions of that many records fit a few files.
KEYS_PER_RANGE = 1_000_000
_NOTED_FILES = f"file string, {LOAD_ID} string"
_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """All version folders under ``path`` as (number, committed)."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        m = _VERSION.match(status.getPath().getName())
        if status.isDirectory() and m:
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(m.group(1)), bool(done)))
    return sorted(found)


def source_files(spark: SparkSession, path: str) -> dict[str, str]:
    """The data files of a source by an id made of each one's path, size and modification time.

    ``path`` is a file, a folder or a glob. A rewritten file gets another id.
    """
    fs, hpath, _ = _fs(spark, path)
    files = {}
    for root in fs.globStatus(hpath) or []:
        found = fs.listFiles(root.getPath(), True)
        while found.hasNext():
            f = found.next()
            if not f.getPath().getName().startswith(("_", ".")):
                files[f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}"] = str(f.getPath())
    return files


def _id_of(files) -> str:
    # A letter first, so a partition value is never read back as a number.
    return "L" + hashlib.sha1("\n".join(sorted(files)).encode()).hexdigest()[:16]


def source_fingerprint(spark: SparkSession, path: str) -> str:
    """An id of a source's contents, which changes with every new, rewritten or removed file."""
    return _id_of(source_files(spark, path))


def current_version_path(spark: SparkSession, path: str) -> str | None:
    committed = [n for n, done in _versions(spark, path) if done]
    return f"{path}/v={committed[-1]}" if committed else None


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest committed version of a versioned table, or None if there is none."""
    current = current_version_path(spark, path)
    return spark.read.parquet(current) if current else None


def replace_versioned(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and return it read back.

    The version number is above every existing folder, committed or not, so an
    interrupted earlier attempt is never mixed into the new version.
    """
    spark = df.sparkSession
    numbers = [n for n, _ in _versions(spark, path)]
    target = f"{path}/v={(max(numbers) + 1) if numbers else 1}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def open_version(spark: SparkSession, path: str) -> str:
    """Make the folder of the next version of the table at ``path``, for a job that fills it step by step."""
    fs, _, jvm = _fs(spark, path)
    target = f"{path}/v={max([0, *(n for n, _ in _versions(spark, path))]) + 1}"
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(target))
    return target


def publish_version(spark: SparkSession, version: str) -> None:
    """Let readers of its table see a version that was filled step by step."""
    fs, _, jvm = _fs(spark, version)
    fs.create(jvm.org.apache.hadoop.fs.Path(version, "_SUCCESS"), True).close()


def append_batch(df: DataFrame, path: str, load_id: str | None = None) -> DataFrame:
    """Append ``df`` to the table at ``path`` as partition ``load_id``; return that batch.

    With dynamic partition overwrite, rerunning a load with the same id
    replaces its partition instead of adding its rows a second time.
    """
    spark = df.sparkSession
    load_id = load_id or f"L{uuid.uuid4().hex}"
    (
        df.withColumn(LOAD_ID, F.lit(load_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD_ID)
        .parquet(path)
    )
    return _stored(spark, path, df).where(F.col(LOAD_ID) == load_id).select(*df.columns)


def _stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table of all loads; its schema is declared, since loads without rows leave no file to read it from."""
    return spark.read.schema(T.StructType([*like.schema.fields, T.StructField(LOAD_ID, T.StringType())])).parquet(path)


def merge_by_range(
    incoming: DataFrame, path: str, key: str, settle: Callable[[DataFrame], DataFrame], keys: int = KEYS_PER_RANGE
) -> DataFrame:
    """Merge rows into a table kept in ranges of its whole-number ``key``; return the table.

    ``settle`` decides which rows of one key stay, given those stored and those
    that came in. Only ranges with incoming keys are read and written, to new
    folders; the others keep their files. Record numbers rise over time, so a
    delivery touches the latest ranges and the few that its corrections belong to.

    The table at ``path`` lists each range's folder. Its next version makes all
    new folders current at once, so a job that dies before changes nothing.
    """
    merge_ranges(incoming, path, key, settle, keys)
    listed = read_current(incoming.sparkSession, path)
    folders = [r["folder"] for r in listed.collect()] if listed else []
    return _read_folders(incoming, folders)


def merge_ranges(
    incoming: DataFrame, path: str, key: str, settle: Callable[[DataFrame], DataFrame], keys: int = KEYS_PER_RANGE,
    version: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """As :func:`merge_by_range`, but return the rows of the touched ranges before and after.

    With a ``version``, the merge starts from the one before it and writes
    exactly that one, so that a step which is run again gives the same.
    """
    spark = incoming.sparkSession
    key_range = F.coalesce(F.expr(f"`{key}` div {keys}"), F.lit(-1)).alias(KEY_RANGE)
    earlier = [n for n, done in _versions(spark, path) if done and (version is None or n < version)]
    listed = spark.read.parquet(f"{path}/v={earlier[-1]}").collect() if earlier else []
    folders = dict(map(tuple, listed))
    touched = [r[KEY_RANGE] for r in incoming.select(key_range).distinct().collect()]
    stored = _read_folders(incoming, [folders[r] for r in touched if r in folders])
    if not touched:
        return stored, stored
    written = f"{path}_ranges/{uuid.uuid4().hex}"
    merged = settle(incoming.unionByName(stored)).select("*", key_range)
    merged.repartition(KEY_RANGE).write.partitionBy(KEY_RANGE).parquet(written)
    new = {r: f"{written}/{KEY_RANGE}={r}" for r in touched}
    listing = spark.createDataFrame(sorted((folders | new).items()), f"{KEY_RANGE} long, folder string").coalesce(1)
    if version is None:
        replace_versioned(listing, path)
    else:
        listing.write.mode("overwrite").parquet(f"{path}/v={version}")
    return stored, _read_folders(incoming, [*new.values()])


def _read_folders(like: DataFrame, folders: list[str]) -> DataFrame:
    spark = like.sparkSession
    return spark.read.schema(like.schema).parquet(*folders) if folders else spark.createDataFrame([], like.schema)


def append_new_files(
    spark: SparkSession, source: str, read: Callable[[list[str]], DataFrame], path: str
) -> DataFrame:
    """Append the files of ``source`` that the table at ``path`` lacks; return the rows of all its files.

    ``read`` gives the rows of some files. New files are noted under
    ``<path>_files`` once their rows are stored. A load that died before that
    is not read from there, and running it again replaces it.
    """
    files, noted = source_files(spark, source), f"{path}_files"
    loads: dict[str, str] = {}
    if exists(spark, noted):
        loads = dict(map(tuple, spark.read.schema(_NOTED_FILES).parquet(noted).collect()))
    if new := sorted(files.keys() - loads.keys()):
        load_id = _id_of(new)
        append_batch(read([files[f] for f in new]), path, load_id)
        spark.createDataFrame([(f, load_id) for f in new], _NOTED_FILES).coalesce(1).write.mode("append").parquet(noted)
        loads |= dict.fromkeys(new, load_id)
    rows = read([*files.values()])
    wanted = sorted({loads[f] for f in files})
    return _stored(spark, path, rows).where(F.col(LOAD_ID).isin(wanted)).select(*rows.columns) if wanted else rows
