"""Byte-pair encoding, hard negatives and ranked search against plain versions; all texts and vectors are made up."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from blotter.llm import bpe, negatives, search

VOCABULARY = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def test_fragments_encode_like_whole_texts(tokenizer):
    parts = ["a", "the", " ", "  ", "\n", "\n\n", "\r\n", "\t", "\x00", "\x85", "\xa0", " ", "'", "'s", "'re", "ll", "’", "é", "ß"]
    parts += ["中", "🙂", "́", "1", "23", "~", "(", ".", "_", "<|endoftext|>", "<|", "|>"]
    encoder, rng = bpe.FragmentEncoder(VOCABULARY), random.Random(11)
    for _ in range(5_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
    assert len(encoder.fragments("one two, three")) >= 3


def test_ids_equal_the_tokenizers_library_and_decode_to_the_text(spark, tokenizer):
    texts = ["Hello  world's <|endoftext|> end", "", None, "x" * 50_000 + " y" * 50_000, "déjà vu\n\n 中文 🙂", "same", "same"]
    # Columns that share names with what the functions use inside.
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = docs.select("doc_id", "ids", bpe.encode_column("text", VOCABULARY).alias("found"))
    found = found.withColumn("back", bpe.decode_column("found", VOCABULARY)).orderBy("doc_id").collect()
    assert [r.ids for r in found] == ["kept"] * len(texts)
    for row, text in zip(found, texts):
        assert row.found == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row.back == tokenizer.decode(row.found, skip_special_tokens=False) == (text or "")
    assert docs.limit(0).select(bpe.encode_column("text", VOCABULARY)).count() == 0


def test_decoding_skips_unknown_ids_and_marks_broken_characters(spark, tokenizer):
    first_byte = tokenizer.encode("🙂", add_special_tokens=False).ids[:1]
    rows = spark.createDataFrame([(0, None), (1, []), (2, [-1, 10**6]), (3, first_byte)], "k int, ids array<int>")
    texts = rows.select("k", bpe.decode_column("ids", VOCABULARY).alias("text")).orderBy("k").collect()
    assert [r.text for r in texts] == ["", "", "", tokenizer.decode(first_byte)]


def plain_negatives(rows, is_anchor, positives, negatives_, low, high):
    rows = sorted(rows)
    found = set()
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), k, other) for k, other, v in rows if k != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            reach = [s for s in scored if s[2] != label and low * -score <= 100 * -s[0] <= high * -score]
            found |= {(anchor, positive, n + 1, s[1], -score, -s[0]) for n, s in enumerate(reach[:negatives_])}
    return found


@pytest.mark.parametrize("largest, block", [(3, 50_000), (256, 40), (2**28, 50_000)])
def test_hard_negatives_equal_comparing_all_pairs(spark, monkeypatch, largest, block):
    # Few values give many ties, small blocks several groups, and large values scores beyond doubles.
    monkeypatch.setattr(negatives, "BLOCK", block)
    rng = np.random.default_rng(largest)
    vectors = rng.integers(-largest, largest + 1, (160, 20)) + rng.integers(0, largest + 1, (160, 1))
    rows = [(k, int(rng.integers(0, 3)), v.tolist()) for k, v in enumerate(vectors)]
    rows[7] = (7, 9, rows[6][2])
    rows[8] = (8, 1, rows[8][2][:5])
    odd = [(None, 1, [1]), (200, None, [1]), (201, 1, None), (202, 1, [1, None]), rows[3], rows[3]]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows + odd], "vec_id long, label int, v array<long>, id string, segments int")
    found = negatives.hard_negatives(table, "vec_id", "label", "v", F.col("vec_id") % 5 == 0, 4, 3, 50, 95)
    expected = plain_negatives(rows, lambda k: k % 5 == 0, 4, 3, 50, 95)
    result = found.collect()
    assert len(result) == len(expected) > 20 and set(map(tuple, result)) == expected


def test_hard_negatives_of_empty_tables_and_without_anchors(spark):
    table = spark.createDataFrame([(1, 1, [1]), (2, 2, [1])], "vec_id long, label int, v array<long>")
    for rows, anchor in ((table.limit(0), F.lit(True)), (table, F.lit(None).cast("boolean")), (table, F.lit(True))):
        assert negatives.hard_negatives(rows, "vec_id", "label", "v", anchor, 5, 3, 50, 95).count() == 0


def test_segments_rule_out_far_vectors_and_keep_near_ones(monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.integers(-200, 200, (8, 4)).repeat(16, 1)
    vectors = (centres.repeat(50, 0) + rng.integers(-9, 10, (400, 64))).astype(np.int16)
    table = next(negatives._with_segments(64, np.int16)([pd.DataFrame({"vector": [*vectors]})]))
    block = negatives._Vectors(table, np.int16, np.float64)
    scores = vectors.astype(int) @ vectors.astype(int).T
    low, high, everyone = np.full(400, np.quantile(scores, 0.95)), np.full(400, 1e18), np.arange(400)
    a, r, score = negatives._scores_between(block, block, everyone, everyone, low, high)
    assert set(zip(a, r)) == set(zip(*np.nonzero(scores >= low[0]))) and (score == scores[a, r]).all()
    # For one anchor, most rows are ruled out before exact scoring.
    scored = []
    monkeypatch.setattr(np, "nonzero", lambda x, f=np.nonzero: (scored.append(x.shape), f(x))[1])
    negatives._scores_between(block, block, everyone[:1], everyone, low * 0 + 0.9 * scores[0, 0], high)
    assert 50 <= scored[-1][1] < 200


def plain_ranking(docs, items, limit):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counted = [(k, Counter(terms(t))) for k, t in docs]
    n, length = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scores = []
        for key, c in counted:
            m = 100 - 50 + (50 * c.total() * n) // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m))
                for t in set(terms(text)) if c[t]
            )
            if score > 0:
                scores.append((-score, key is None, key))
        found += [(item, rank + 1, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:limit])]
    return Counter(found)


@pytest.mark.parametrize("places, batch", [(4_096, 20_000), (16, 5)])
def test_ranked_search_equals_scoring_every_document(spark, monkeypatch, places, batch):
    # With few places, most terms share one and bounds are far too high; results must not change.
    monkeypatch.setattr(search, "PLACES", places)
    monkeypatch.setattr(search, "BATCH_TERMS", batch)
    rng = random.Random(places)
    vocabulary = ["Été", "naïve", "x1", "A", "b", *("".join(rng.choices("abcde", k=3)) for _ in range(80))]
    docs = [(k, rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, k=rng.randint(1, 60)))) for k in range(400)]
    docs += [(400 + k, docs[0][1]) for k in range(30)]
    docs += [(500, None), (501, ""), (502, "..."), (503, "abc " * 20_000), (None, docs[0][1])]
    items = [(1, docs[0][1]), (2, "ÉTÉ été Naïve X1 a"), (3, "nothing shared"), (4, None), (5, ""), (2, "b b b"), (1, docs[0][1])]
    table = spark.createDataFrame([(*d, "s", 1) for d in docs], "doc_id long, text string, item string, score int").repartition(5)
    asked = spark.createDataFrame(items, "item_id int, text string")
    found = search.rank_documents(table, "doc_id", "text", asked, "item_id", "text", 20).collect()
    assert Counter(map(tuple, found)) == plain_ranking(docs, items[:-1], 20)


def test_ranked_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    for left, right in ((docs.limit(0), docs), (docs, docs.limit(0))):
        assert search.rank_documents(left, "doc_id", "text", right, "doc_id", "text").count() == 0
