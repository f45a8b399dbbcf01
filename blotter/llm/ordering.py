"""Token sequences written to disk in training order, for sequential and resumable reads.

Texts become sequences of a fixed number of token ids. A keyed permutation
gives every sequence a slot: a Feistel network over the next power of four,
walked on until it lands inside the number of sequences. No table of the order
is stored, and the slot of any sequence can be computed on its own. Ranges of
slots are written as shards in which every sequence takes the same number of
bytes, so a reader finds slot n by arithmetic and can resume anywhere.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import checkpointed, fresh_folder
from blotter.llm.tokens import TextEncoder

END_OF_DOCUMENT = 0
ROUNDS = 4
LAYOUT = "layout.json"

# How hard sequences are compressed on their way into the shards, which aren't compressed themselves.
ZSTD_LEVEL = 6

# Bytes of staged sequences that are compressed together; sequences share many ids.
PAGE_BYTES = 8 << 20

# Texts that are tokenized before their sequences are handed on.
TEXTS_AT_ONCE = 1_000


def _scrambled(half: np.ndarray, key: int, turn: int) -> np.ndarray:
    mixed = (half + np.uint64((key * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(31)


def permuted(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slots of the given numbers in a keyed permutation of 0 to ``total`` - 1."""
    bits = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(bits)) - 1)
    slots = numbers.astype(np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> bits, slots[walking] & low
        for turn in range(ROUNDS):
            left, right = right, left ^ (_scrambled(right, key, turn) & low)
        slots[walking] = left << bits | right
        walking = walking[slots[walking] >= total]
    return slots.astype(np.int64)


def token_sequences(docs: DataFrame, key: str, text: str, vocabulary: str, length: int) -> DataFrame:
    """Cut the token stream of each task into sequences: (part, number, doc_ids, ids).

    Every document ends with id 0. ``ids`` holds little-endian unsigned 16-bit
    ids; the last sequence of a part is filled up with id 0. ``doc_ids`` lists
    the keys of the documents that a sequence has tokens of.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = TextEncoder(vocabulary)
        number, waiting, owners = 0, np.zeros(0, "<u2"), []
        for batch in batches:
            keys = batch["key"].astype("Int64")
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                texts = batch["text"].iloc[start : start + TEXTS_AT_ONCE]
                docs_ids = [np.append(encode(t), np.uint16(END_OF_DOCUMENT)) for t in texts]
                stream = np.concatenate([waiting, *docs_ids])
                ends = np.cumsum([len(waiting), *map(len, docs_ids)])
                owned = [*owners, *((k, a, b) for k, a, b in zip(keys.iloc[start:], ends, ends[1:]))]
                full = len(stream) // length
                yield rows(stream[: full * length], owned, number)
                number, waiting = number + full, stream[full * length :]
                owners = [(k, a - full * length, b - full * length) for k, a, b in owned if b > full * length]
        if len(waiting):
            yield rows(np.pad(waiting, (0, length - len(waiting))), owners, number)

    def rows(stream: np.ndarray, owned: list, number: int) -> pd.DataFrame:
        count = len(stream) // length
        lists: list[list] = [[] for _ in range(count)]
        for key_, a, b in owned:
            for k in range(max(a, 0) // length, min((b - 1) // length + 1, count)):
                lists[k].append(None if key_ is pd.NA else int(key_))
        ids = stream.astype("<u2").reshape(count, length)
        return pd.DataFrame({
            "number": np.arange(number, number + count), "doc_ids": lists, "ids": [row.tobytes() for row in ids]
        })

    named = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    cut_up = named.mapInPandas(cut, "number long, doc_ids array<long>, ids binary")
    return cut_up.select(F.spark_partition_id().alias("part"), "*")


def write_training_order(
    docs: DataFrame, key: str, text: str, vocabulary: str, folder: str, seed: int, length: int = 1024,
    sequences_per_shard: int = 16_384,
) -> DataFrame:
    """Write all texts as shards in training order; return (slot, shard, position, bytes_crc32, doc_ids).

    ``folder`` is a new folder that all executors and readers can reach. A task
    writes a shard under a name of its own and then moves it into place, so a
    repeated task leaves the same file. An empty table writes a layout without
    shards. Null texts hold only the end of the document.
    """
    spark = docs.sparkSession
    staged = fresh_folder(spark, "sequences")
    compressed = {
        "compression": "zstd", "parquet.compression.codec.zstd.level": ZSTD_LEVEL, "parquet.page.size": PAGE_BYTES,
    }
    token_sequences(docs, key, text, vocabulary, length).write.options(**compressed).parquet(staged)
    sequences = spark.read.parquet(staged)
    parts = dict(sequences.groupBy("part").count().collect())
    before = dict(zip(sorted(parts), np.cumsum([0, *(parts[p] for p in sorted(parts))]).tolist()))
    total = sum(parts.values())
    layout = {"sequences": total, "length": length, "per_shard": sequences_per_shard, "bytes_per_id": 2}

    @F.pandas_udf("long")
    def slot(part: pd.Series, number: pd.Series) -> pd.Series:
        return pd.Series(permuted((part.map(before) + number).to_numpy(np.int64), total, seed))

    @F.pandas_udf("binary")
    def compress(ids: pd.Series) -> pd.Series:
        codec = pa.Codec("zstd", ZSTD_LEVEL)
        return ids.map(lambda sequence: codec.compress(sequence, asbytes=True))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        codec, stride = pa.Codec("zstd"), length * layout["bytes_per_id"]
        store, path = fs.FileSystem.from_uri(folder if "://" in folder or folder[0] == "/" else f"file://{folder}")
        store.create_dir(path)
        shard, out, temporary = None, None, ""

        def close() -> None:
            if out is not None:
                out.close()
                store.move(temporary, posixpath.join(path, _shard_name(shard)))

        for batch in batches:
            for number, rows in batch.groupby("shard", sort=False):
                if number != shard:
                    close()
                    shard, temporary = number, posixpath.join(path, f".{uuid.uuid4().hex}")
                    out = store.open_output_stream(temporary)
                out.write(b"".join(codec.decompress(ids, stride, asbytes=True) for ids in rows["ids"]))
            yield batch[["slot", "shard", "position", "bytes_crc32", "doc_ids"]]
        close()

    shards = -(-total // sequences_per_shard)
    placed = sequences.select(slot("part", "number").alias("slot"), "doc_ids", "ids").select(
        "slot", F.floor(F.col("slot") / sequences_per_shard).cast("int").alias("shard"),
        (F.col("slot") % sequences_per_shard).alias("position"), F.crc32("ids").alias("bytes_crc32"), "doc_ids",
        compress("ids").alias("ids"),
    )
    ranges = placed.repartitionById(max(shards, 1), "shard").sortWithinPartitions("slot")
    written = checkpointed(
        ranges.mapInPandas(write, "slot long, shard int, position long, bytes_crc32 long, doc_ids array<long>")
    )
    _write_text(spark, posixpath.join(folder, LAYOUT), json.dumps(layout))
    return written


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, True)
    out.write(text.encode())
    out.close()


def read_training_order(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """The sequences from ``first_slot`` on, in order; each shard is read from front to back."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(posixpath.join(path, LAYOUT)) as source:
        layout = json.loads(source.read())
    stride = layout["length"] * layout["bytes_per_id"]
    slot = first_slot
    while slot < layout["sequences"]:
        shard, position = divmod(slot, layout["per_shard"])
        with store.open_input_file(posixpath.join(path, _shard_name(shard))) as source:
            source.seek(position * stride)
            for _ in range(position, min(layout["per_shard"], layout["sequences"] - shard * layout["per_shard"])):
                yield np.frombuffer(source.read(stride), "<u2")
                slot += 1
