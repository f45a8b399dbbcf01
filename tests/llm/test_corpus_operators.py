"""The corpus operators on small tables built here; all texts are made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from blotter.llm import components, edits, mixing, ordering, packing, quality, sharding, simhash, tokens, toxicity, urls

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(LETTERS, k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, repeated, nearly equal, blank, null and long texts, and a column that operators also use inside."""
    long = words(1, 9_000)
    texts = [words(k, 60) for k in range(2, 30)] + [long, long + " end", long, "", "  \n ", None, None, "one", "a\tb  c\n d"]
    rows = [(k, t, f"s{k % 3}" if k % 7 else None, k) for k, t in enumerate(texts)] + [(None, "no key", "s1", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long").repartition(3)


def test_near_duplicates_equal_comparing_all_pairs(docs):
    rows = docs.select("doc_id", "text").collect()
    prints = {r.doc_id: simhash.fingerprint(r.text, 3) for r in rows}
    groups = {k: {k} for k in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 3 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for member in groups[b]:
                    groups[member] = groups[a]
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs, "doc_id", "text", 3, 3).collect()}
    assert found == {k: min((m for m in groups[k] if m is not None), default=None) for k in prints}
    assert simhash.near_duplicates(docs.limit(0), "doc_id", "text", 3, 3).count() == 0


@pytest.mark.parametrize("bits", [1, 3, 5])
def test_every_close_pair_shares_an_anchor(bits):
    rng = np.random.default_rng(bits)
    for value in rng.integers(0, 2**63, 50, dtype=np.uint64):
        other = value
        for place in rng.choice(64, bits, replace=False):
            other ^= np.uint64(1) << np.uint64(place)
        row, ids = simhash.anchors(np.array([value, other], np.uint64), bits)
        assert set(ids[row == 0]) & set(ids[row == 1])


def test_text_statistics_equal_a_plain_count(docs):
    def plain(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(found, found[1:], found[2:]))
        counts = Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if counts[w] > 1 for d in range(3)}
        held = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(found), sum(map(len, found)), len(held) - len(set(held)), len(covered)

    more = docs.sparkSession.createDataFrame([(99, "x y z w x y z\nx y z\n\nx y z\n#$", None, 1)], docs.schema)
    for r in quality.text_statistics(docs.union(more), "text").collect():
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == plain(r.text)


def test_packing_places_every_token_once(docs):
    encode = tokens.TextEncoder("byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(docs, "doc_id", "text", "byte_bpe_50k.tiktoken", 128).toPandas()
    for r in docs.collect():
        own = pieces[pieces.doc_id.isna() if r.doc_id is None else pieces.doc_id == r.doc_id].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*encode(r.text).tolist(), 0]
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()


def test_all_terms_of_a_seed_are_searched():
    rare = np.arange(1, 2 * packing.QUERY_TERMS)
    index = packing.NeighbourIndex([np.append(rare, 99), rare, np.array([99, 70]), np.array([99, 71]), np.array([72])])
    index.unused[:2] = False
    assert sorted(index.neighbours(0)) == [2, 3]


def test_word_by_word_encoding_equals_whole_text_encoding(docs):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = tokens.TextEncoder("byte_bpe_50k.tiktoken")
    odd = ["a  b", "a\n b", "a \nb", "x \n \n y", " lead", "tail ", "it's 12,5 €", "a  b", "   "]
    for text in odd + [r.text or "" for r in docs.collect()]:
        assert encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_disguised_words_are_restored(spark):
    # Made-up sentences; the insults are the smallest set that shows the restoration.
    texts = ["you are an idiot and a loser my friend", "what a kind and helpful person you are"] * 20
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = toxicity.character_model(rows, "text")
    for disguised in ("1d10t", "idiooooot", "i.d.i.o.t", "!diot"):
        assert "idiot" in toxicity._words(disguised, model)
    assert "idiot" in toxicity._tokens("an I D I O T")
    long = "-".join(["what", "a", "kind", "person"] * 4)
    for text, word in [
        ("you are a l o s e r", "loser"), ("1 d 1 0 t", "idiot"), ("an id-iot", "idiot"), ("i d  i o t", "idiot"),
        ("lo-ser", "loser"), ("id i o t", "idiot"), (f"{long}-1d10t", "idiot"),
    ]:
        assert word in {w for token in toxicity._tokens(text) for w in toxicity._words(token, model)}, text
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(40)], "doc_id long, toxic int")
    empty = toxicity.train_toxicity(rows, labels.limit(0), "doc_id", "text", "toxic")
    assert rows.select(toxicity.toxicity_column("text", empty).alias("s")).agg({"s": "max"}).first()[0] == 0


def test_mix_nears_its_targets(spark):
    rng = random.Random(3)
    rows = [(k, None if k % 4 == 3 else f"s{k % 4}", int(rng.paretovariate(1.2) * 20)) for k in range(2_000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    sizes = table.groupBy("source").agg({"size": "sum"}).withColumnRenamed("sum(size)", "size")
    targets = mixing.weighted_targets(sizes, "source", (5, 2, 1), 3)
    mixed = mixing.mix_to_targets(table, "doc_id", "size", {"source": targets}, 3)
    taken = {r[0]: r[1] for r in mixed.selectExpr("source", "size * copies as t").groupBy("source").sum("t").collect()}
    for r in targets.collect():
        assert r.target <= 3 * r["size"] and abs(taken[r.source] - r.target) <= 0.01 * r.target + 20
    assert mixed.agg({"copies": "max"}).first()[0] <= 3


def test_shards_are_contiguous_and_balanced(docs):
    cut = sharding.balanced_shards(docs.withColumn("slot_size", docs["size"]), docs["size"], ["size", "doc_id"], 4)
    found = cut.toPandas()
    assert len(found) == docs.count()
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert found.groupby("shard")["size"].sum().max() <= found["size"].sum() / 4 + found["size"].max()


@pytest.mark.parametrize("total", [1, 2, 17, 1_000])
def test_the_training_order_is_a_permutation(total):
    assert sorted(ordering.permuted(np.arange(total), total, 7)) == list(range(total))


def test_training_order_reads_back_from_any_slot(docs, tmp_path):
    folder = f"file://{tmp_path}/ordered"
    placed = ordering.write_training_order(docs, "doc_id", "text", "byte_bpe_50k.tiktoken", folder, 7, 64, 100)
    want = [r.bytes_crc32 for r in placed.orderBy("slot").collect()]
    for first in (0, 150):
        assert [zlib.crc32(ids.tobytes()) for ids in ordering.read_training_order(folder, first)] == want[first:]


def test_fingerprint_digits_follow_edits():
    text = words(8, 800)
    half = text[: len(text) // 2] + words(9, 800)[: len(text) // 2]
    shifted = text[:1_000] + "x" + text[1_000:]
    prints = edits.edit_fingerprints([text, text, shifted, half, words(10, 800), None, ""])
    near = [float(edits.likeness(prints[0], p)) for p in prints[1:5]]
    assert near[0] == 1 and near[1] > 0.6 and 0.35 < near[2] < 0.65 and near[3] < 0.2
    assert (prints[5] == prints[6]).all()
    assert (edits.unpacked(edits.packed(prints)) == prints).all()


def test_alike_texts_share_a_band_and_few_others_do():
    """With eight equally likely digits, unrelated texts agree as often as real ones do."""
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 8, (40_000, edits.SAMPLES), np.uint8)
    bands = edits._bands(len(prints), 0.8)
    met = np.zeros(len(prints), bool)
    for band in bands:
        _, at, times = np.unique(prints[:, band] @ (8 ** np.arange(len(band))), return_inverse=True, return_counts=True)
        met |= times[at] > 1
    assert met.mean() < 0.1
    agreeing = rng.random(prints.shape) < 0.8 + 0.2 * edits.CHANCE
    assert np.any([agreeing[:, band].all(axis=1) for band in bands], axis=0).mean() > 0.99


def test_urls_are_judged_by_the_entries_of_their_day(spark):
    entries = spark.createDataFrame(
        [("bad.example", "block", 10), ("bad.example", "remove", 20), ("bad.example/ok", "allow", 5), (None, "block", 1)],
        "pattern string, action string, changed_at int",
    )
    visits = [
        (1, "https://www.BAD.example/x", 9, False), (2, "https://www.BAD.example/x", 10, True),
        (3, "http://bad.example:80/ok/y?q", 12, False), (4, "http://bad.example/okay", 12, True),
        (5, "http://bad.example/", 20, False), (6, None, 12, False), (7, "no url", 12, False), (8, "http://notbad.example/", 12, False),
    ]
    captures = spark.createDataFrame([v[:3] for v in visits], "page_id int, url string, fetched_at int")
    found = {r.page_id: r.blocked for r in urls.filter_urls(captures, "page_id", "url", "fetched_at", entries).collect()}
    assert found == {v[0]: v[3] for v in visits}


@pytest.mark.parametrize("shape", ["chain", "scattered", "star", "settled", "none"])
def test_connected_groups_equal_a_plain_search(spark, shape):
    rng = random.Random(3)
    ids = rng.sample(range(-1_000, 1_000), 80)
    links = {
        "chain": list(zip(ids, ids[1:])), "scattered": [(rng.randrange(90), rng.randrange(90)) for _ in range(60)],
        "star": [(99, k) for k in range(20)], "settled": [(5, 1), (1, 5), (6, 1), (7, 7)], "none": [],
    }[shape]
    expected = {node: node for link in links if link[0] != link[1] for node in link}
    for _ in expected:
        for a, b in links:
            if a != b:
                expected[a] = expected[b] = min(expected[a], expected[b])
    found = components.connected_groups(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert sorted(map(tuple, found)) == sorted(expected.items())
