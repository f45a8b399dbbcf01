"""The corpus operators applied to whole tables of a folder, as functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.bpe import decode_column, encode_column
from blotter.llm.edits import edit_duplicates, edit_fingerprint_column, likeness_column, next_in_order
from blotter.llm.mixing import mix_to_targets, weighted_targets
from blotter.llm.negatives import hard_negatives
from blotter.llm.ordering import write_training_order
from blotter.llm.packing import pack_documents
from blotter.llm.quality import order_rules, passes_rules, text_statistics
from blotter.llm.search import rank_documents
from blotter.llm.sharding import balanced_shards
from blotter.llm.simhash import near_duplicates
from blotter.llm.tables import WORD, checkpointed, fresh_folder
from blotter.llm.toxicity import toxicity_column, train_toxicity

NEAR_DUPLICATE_SHINGLE_WORDS = 3
NEAR_DUPLICATE_MAX_BITS = 3
SHARDS = 24
VOCABULARY = "byte_bpe_50k.tiktoken"
BYTE_PAIR_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
ORDER_SEED = 20_240_601
TOXIC_SCORE = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3

# What rejects a document beyond too few words and too much repetition, as SQL conditions.
QUALITY_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "repeated lines": "2 * n_dup_lines > n_lines",
    "shouting": "10 * length(regexp_replace(text, r'\\P{Lu}+', '')) > 3 * word_chars",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, folder, "documents")
    groups = near_duplicates(docs, "doc_id", "text", NEAR_DUPLICATE_SHINGLE_WORDS, NEAR_DUPLICATE_MAX_BITS)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot; equal texts stand side by side, so a shard compresses well."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    cut = balanced_shards(docs, F.col("size"), ["text_hash", "doc_id"], SHARDS)
    return cut.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def retrieval_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = pack_documents(read_table(spark, folder, "documents"), "doc_id", "text", VOCABULARY, SEQUENCE_TOKENS)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def held_out(key: str):
    """Marks a fixed quarter of all documents, whose labels are kept for testing."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def deobfuscated_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id"))
    model = train_toxicity(docs, labels, "doc_id", "text", "toxic")
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity_column("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def edit_distance_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of a copy whose last third comes from the next document.

    Shows how fingerprints follow edits, and groups the documents by them.
    """
    docs = next_in_order(read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id", "text")
    text, following = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    replaced = F.floor(F.char_length("text") / 3).cast("int")
    edited = F.concat(
        F.expr("substring(text, 1, char_length(text) - replaced)"), F.expr("substring(next_text, 1, replaced)")
    )
    docs = docs.withColumns({"text": text, "next_text": following}).withColumn("replaced", replaced)
    marked = checkpointed(
        docs.withColumn("edited", edited).select(
            "doc_id",
            F.char_length("text").cast("long").alias("n_chars"),
            F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
            edit_fingerprint_column("text").alias("fingerprint"),
            edit_fingerprint_column("edited").alias("edited_fingerprint"),
        )
    )
    compared = next_in_order(marked, "doc_id", "fingerprint").select(
        *marked.columns,
        likeness_column("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness_column("fingerprint", "next_text").alias("near_next"),
    )
    return edit_duplicates(compared, "doc_id", "fingerprint").withColumns(
        {name: F.lower(F.hex(name)) for name in ("fingerprint", "edited_fingerprint")}
    )


def entropy_balanced_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    )
    docs = checkpointed(docs)
    sizes = docs.groupBy("source").agg(F.sum("size").alias("size"))
    targets = checkpointed(weighted_targets(sizes, "source", SOURCE_WEIGHTS, MAX_REPEATS))
    mixed = mix_to_targets(docs, "doc_id", "size", {"source": targets}, MAX_REPEATS)
    of_source = targets.select(F.col("source").alias("_source"), F.col("size").alias("source_size"), "target")
    return mixed.join(F.broadcast(of_source), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it passes the quality rules."""
    docs = read_table(spark, folder, "documents")
    order = order_rules(docs, "text", QUALITY_RULES)
    counted = text_statistics(docs, "text")
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return counted.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), F.lit(False)).otherwise(passes_rules(order, QUALITY_RULES)).alias("kept"),
    )


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Where each token sequence of the documents lies in shards written in training order."""
    docs = read_table(spark, folder, "documents")
    return write_training_order(
        docs, "doc_id", "text", VOCABULARY, fresh_folder(spark, "training-order"), ORDER_SEED, SEQUENCE_TOKENS
    )


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", encode_column("text", BYTE_PAIR_VOCABULARY).alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_column("ids", BYTE_PAIR_VOCABULARY), 256).alias("decoded_sha256"),
    )


def labelled_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, for each of its five nearest of the same label.

    A seventh of the rows moves on to the next label first, so that near vectors of another label exist.
    """
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = read_table(spark, folder, "embeddings").where(finite).select(
        "vec_id",
        F.expr("if(vec_id % 7 = 0, (label + 1) % 10, label)").alias("label"),
        F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector"),
    )
    return hard_negatives(rows, "vec_id", "label", "vector", F.col("vec_id") % 50 == 0, 5, 3, 50, 95)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return rank_documents(docs, "doc_id", "text", items, "item_id", "text")
