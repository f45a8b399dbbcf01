"""Corpus operators against plain versions, and with clashing names, repeated rows and empty tables; all texts are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from blotter.llm import edits, mixing, packing, quality, queries, simhash, tokens, toxicity
from tests.llm.test_corpus_operators import words

# Names that the operators use themselves, inside or in their results.
CLASHING = ("_doc", "_order", "_words", "_range", "_size", "_row", "_class", "_lot", "_lent", "removed", "slot", "shard", "copies", "n_words", "next_text")


@pytest.fixture(scope="module")
def crowded(spark):
    """Documents with repeated rows, nulls and columns named like those that operators use."""
    texts = [*(words(k, 40 + k) for k in range(12)), words(3, 43), "", None]
    rows = [(k, t, 10 * k, *["mine"] * len(CLASHING)) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:2], f"doc_id long, text string, size long, {', '.join(f'{c} string' for c in CLASHING)}")


def test_fingerprints_equal_counting_bits(spark):
    import xxhash

    def plain(text):
        found = text.lower().split()
        shingles = [" ".join(found[k : k + 3]) for k in range(max(len(found) - 2, 1))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    for text in ["a", "one two", "A b c D e f", "", "x y z x y z x y z", words(5, 300)]:
        assert int(simhash.fingerprint(text, 3)) == plain(text)


def test_the_next_document_is_the_one_with_the_next_lower_key(spark):
    rows = [(k, f"text {k}") for k in random.Random(1).sample(range(1_000), 300)]
    found = edits.next_in_order(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), "doc_id", "text").collect()
    ordered = sorted(rows, reverse=True)
    expected = {key: following[1] for (key, _), following in zip(ordered, [*ordered[1:], ordered[0]])}
    assert {r.doc_id: r.next_text for r in found} == expected


def test_edited_texts_and_groups_of_the_fingerprint_query(spark, tmp_path):
    base = words(50, 400)
    texts = [base, words(51, 300), base, base[:-3] + "xyz", "ab", "", None, "é中🙂" * 30]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in queries.edit_distance_fingerprints(spark, str(tmp_path)).collect()}
    for k, text in enumerate(texts):
        text, following = text or "", texts[k - 1] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert found[k].n_chars == len(text) and found[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[0].fingerprint == found[2].fingerprint and found[5].fingerprint == found[6].fingerprint
    assert found[0].group_id == found[2].group_id == found[3].group_id == 0 and found[1].group_id == 1
    assert 0.4 < found[1].near_edited < 0.9 > 0.2 > found[1].near_next


def test_a_trained_model_tells_insults_from_other_texts_and_disguised_ones_too(spark):
    rng, insults = random.Random(8), ["idiot", "loser", "moron"]
    texts, labels = [], []
    for k in range(600):
        found = words(10_000 + k % 40, 30).split()
        if k % 3 == 0:
            found.insert(rng.randrange(30), rng.choice(insults))
        texts.append((k, " ".join(found)))
        labels.append((k, int(k % 3 == 0)))
    hidden = {1_000: "id-iot", 1_001: "m0r0n", 1_002: "L O S E R", 1_003: "table", 1_004: "i d i o t"}
    texts += [(k, words(10_000 + k % 40, 12) + f" {word} " + words(10_001 + k % 40, 12)) for k, word in hidden.items()]
    docs = spark.createDataFrame([*texts, (2_000, ""), (2_001, None)], "doc_id long, text string")
    known = spark.createDataFrame([x for x in labels if x[0] % 4], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, known, "doc_id", "text", "toxic")
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity_column("text", model)).collect()}
    unseen = [k for k in range(600) if k % 4 == 0]
    assert sum((scores[k] >= 0.3) == (k % 3 == 0) for k in unseen) >= 0.95 * len(unseen)
    assert all((scores[k] >= 0.3) == (k != 1_003) for k in hidden), {k: scores[k] for k in hidden}
    assert 0 <= scores[2_000] < 0.3 and 0 <= scores[2_001] < 0.3


def test_no_sequence_holds_two_copies_while_others_are_left(spark):
    rows = [(k, words(k % 200, 60)) for k in range(600)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), "doc_id", "text", "byte_bpe_50k.tiktoken", 1_024)
    held = defaultdict(list)
    for r in pieces.select("doc_id", "sequence_id").collect():
        held[r.sequence_id].append(r.doc_id % 200)
    twice = {k for k, found in held.items() if len(found) > len(set(found))}
    # Only the last documents of a task may have no others beside their copies.
    assert len(held) > 50 and twice <= {*sorted(held)[-2:]}


def test_a_spelled_out_special_token_is_one_id():
    import os

    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = tokens.TextEncoder("byte_bpe_50k.tiktoken")
    for text in ["<|endoftext|>", "a \n <|endoftext|>  b", "it's<|endoftext|>'s <|endoftext"]:
        assert encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_rules_run_in_any_order_with_the_same_verdict(spark):
    rules = {"few": "n < 3", "odd": "n % 2 = 1", "unknown": "m > 1"}
    rows = spark.createDataFrame([(n, None if n % 3 else n) for n in range(12)], "n int, m int")
    expected = {n for n in range(12) if not (n < 3 or n % 2 or (n % 3 == 0 and n > 1))}
    for order in (["few", "odd", "unknown"], ["unknown", "odd", "few"]):
        assert {r.n for r in rows.where(quality.passes_rules(order, rules)).collect()} == expected


@pytest.mark.parametrize("sizes", [{"a": 1_000, "b": 1_000, None: 1_000}, {"a": 10_000, "b": 10, None: 100}, {"a": 0, "b": 5}])
def test_targets_share_all_words_by_weight_up_to_three_times_a_source(spark, sizes):
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, total = dict(zip(ordered, (5, 2, 1))), sum(sizes.values())
    full, targets = set(), {}
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        free = sum(weight[s] for s in ordered if s not in full)
        targets = {s: 3 * sizes[s] if s in full else left * weight[s] / free for s in ordered}
        above = {s for s in ordered if targets[s] > 3 * sizes[s] + 1e-9}
        if not above:
            break
        full |= above
    table = spark.createDataFrame(list(sizes.items()), "source string, size long")
    found = {r.source: r.target for r in mixing.weighted_targets(table, "source", (5, 2, 1), 3).collect()}
    assert found == pytest.approx(targets) and np.isclose(sum(found.values()), total)
