"""Operators that treat documents one by one or by counts, on made-up rows with odd cases."""

import functools
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from valuelens.llm import context_tree, length_buckets, rule_ledger, secret_scan, source_mix, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
KEY = "f3a9c1d27b604e85"  # made up for the test


def made_up_texts():
    draw = random.Random(2)
    vocabulary = ["the", "of", "and", "été", "Straße", "naïve", "word", "x", "Don't", "日本語", "a-b", "3.14"]
    texts = [" ".join(draw.choices(vocabulary, k=draw.choice([1, 20, 90]))) for _ in range(40)]
    return texts + [None, "", " \t\n", "one", "same line\nsame line\n\nsame line", "a b c a b c a b c", "#*$ %& |<> " * 20,
                    f'token = "{KEY}{KEY}" and', f"PASSWORD: abc, secret: {KEY}", "AKIA" + "Q7" * 9, "word " * 30000, texts[0]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i // 2, t, None if i % 7 == 0 else f"s{i % 3}", "x") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_rule_measurements(docs, nothing):
    expected = []
    for i, text in enumerate(made_up_texts()):
        words = WORD.findall(text or "")
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        count = Counter(runs)
        twice = {k + j for k, run in enumerate(runs) if count[run] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        expected.append((i // 2, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice)))
    found = rule_ledger.ledger(docs)
    assert sorted(map(tuple, found.select("doc_id", *rule_ledger.MEASURES[:5]).collect())) == sorted(expected)
    verdicts = rule_ledger.apply_policy(found, "v1")
    kept = verdicts.where("kept").count()
    assert 0 < kept < len(expected) and rule_ledger.accepted(docs).count() == kept
    assert rule_ledger.ledger(nothing).count() == 0
    rows = {r.rule: r for r in rule_ledger.ablation(found, "v1").collect()}
    assert rows["too_few_words"].n_failed == sum(e[1] < 50 for e in expected)
    others = F.col("failed").bitwiseAND(F.lit(rule_ledger.mask_of("v1") - rule_ledger.BITS["too_few_words"])) == 0
    assert rows["too_few_words"].n_only == found.where(others).count() - kept


def test_secrets(docs, nothing):
    found = {r.spans: r for r in secret_scan.scan(docs).collect() if r.spans}
    assert set(found) == {"assign:0:41,hex:9:41", "assign:15:39", "access:0:22"}
    assert found["access:0:22"].base_sha256 == hashlib.sha256(b"access:0:22").hexdigest()
    clean = [r.text for r in secret_scan.redact(docs).collect()]
    assert len(clean) == len(made_up_texts()) and not any(KEY in (t or "") for t in clean)
    assert sum(a != b for a, b in zip(clean, made_up_texts())) == 3
    assert secret_scan.scan(nothing).count() == 0


def test_novel_strings_need_context_and_new_content():
    novelty = secret_scan.Novelty()
    made_up = "q8Zr2LwX9vTnB4kYs7Hd"
    assert [s[0] for s in secret_scan.find(f"the credential is {made_up} today", novelty)] == ["novel"]
    assert secret_scan.find(f"the parcel is {made_up} today", novelty) == []
    assert secret_scan.find("the credential is 0123456789012345 abcd", novelty) == []


def test_every_string_near_an_announcing_word_is_measured():
    novelty = secret_scan.Novelty()
    keys = ["q8Zr2LwX9vTnB4kYs7Hd", "Jm5Wc1RbU6xPf3GtEo0K", "hV9dNz4QyA7sLk2MiXw8", "T3gBp6CjF1rZu5DeOq0Y"]  # made up for the test

    def found(text):
        return [text[s:e] for kind, s, e, _ in secret_scan.find(text, novelty) if kind == "novel"]

    assert found("API keys: " + " ".join(keys)) == keys
    assert found(f"private key for deployment-environment: {keys[0]}") == keys[:1]
    assert found(f"token: {'0a1b2c3d' * 4} {keys[1]}") == keys[1:2]
    assert found(f"the key\n{keys[0]}") == found("key " + "so " * 20 + keys[0]) == []


def test_mix_meets_targets(spark, nothing):
    draw = random.Random(1)
    rows = [(i, "w " * draw.choice([0, 3, 20, 70]), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = source_mix.mix(docs).toPandas()
    assert len(found) == 3000 and found.copies.between(0, 2).all()
    total = found["size"].sum()
    per = found.assign(taken=found["size"] * found.copies, source=found.source.fillna("~")).groupby("source").agg(
        size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert math.isclose(per.target.sum(), 1.5 * total)
    assert (abs(per.taken - per.target) <= 2).all()
    assert per.target["a"] <= 2 * per["size"]["a"] and per.target["~"] == 2 * per["size"]["~"]
    again = source_mix.mix(docs.repartition(7)).toPandas()
    assert dict(zip(found.doc_id, found.copies)) == dict(zip(again.doc_id, again.copies))
    assert source_mix.mixed(docs).count() == found.copies.sum()
    assert source_mix.mix(nothing).count() == 0 and source_mix.mixed(nothing).count() == 0


def test_flight_keeps_sums():
    size, chance = np.arange(1, 500), np.full(499, 0.3)
    moved = source_mix.flight(chance, size, np.random.default_rng(0))
    assert ((moved > 0) & (moved < 1)).sum() <= 2
    assert math.isclose(moved.sum(), chance.sum(), abs_tol=1e-4) and math.isclose(moved @ size, chance @ size, rel_tol=1e-6)


def test_best_boundaries_against_all_choices():
    import itertools

    tops, counts = np.array([1, 2, 5, 6, 9, 20, 21]), np.array([5, 1, 7, 2, 2, 1, 3])

    def cost(ends):
        return sum(n * min(e for e in ends if e >= t) for t, n in zip(tops, counts))

    for buckets in range(1, 8):
        best = min(cost((*c, 21)) for k in range(buckets) for c in itertools.combinations(tops[:-1].tolist(), k))
        ends = length_buckets.best_boundaries(tops, counts, buckets)
        assert len(ends) <= buckets and cost(ends) == best


def test_batches(docs, nothing):
    found = length_buckets.pack(docs, buckets=3, budget=400).toPandas()
    assert sorted(found.length) == sorted(len(WORD.findall(t or "")) + 1 for t in made_up_texts())
    assert (found.length <= found.padded_length).all()
    batches = found.groupby(["bucket", "batch"]).agg(n=("slot", "size"), top=("slot", "max"), padded=("padded_length", "first"))
    assert (batches.n == batches.top + 1).all() and ((batches.n * batches.padded <= 400) | (batches.n == 1)).all()
    assert length_buckets.pack(nothing).count() == 0


def test_token_files(spark, docs, nothing, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write(docs, str(tmp_path / "ids"), path)
    found = token_files.read(spark, str(tmp_path / "ids")).orderBy("start").collect()
    direct, start = Tokenizer.from_file(path), 0
    for row, (_, text) in zip(found, sorted((i // 2, t or "") for i, t in enumerate(made_up_texts()))):
        ids = [*direct.encode(text, add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids)) and np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    assert len(found) == len(made_up_texts())
    token_files.write(nothing, str(tmp_path / "none"), path)
    assert token_files.read(spark, str(tmp_path / "none")).count() == 0


def test_pieces_of_words_encode_like_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    direct, encoder, draw = Tokenizer.from_file(path), token_files.WordEncoder(path), random.Random(3)
    parts = ["a", "B", "s", "'", "'s", "'RE", "J", "\u030c", "\u0301", "\u0338", ">", "<", "1", "0", "é", "ß", "İ", "Σ", " ", "\n", "\x00", "\x7f",
             "\u00a0", "\u2028", ".", ",", "-", "_", "漢", "\u1100", "\u1161", "I", "\u0307", "Word", "|", "😀", "²", "\x85", "\x1c"]
    for k in range(60):
        texts = ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(50)] + [None, ""]
        texts += ["x<|EndOfText|>y A,b", "<|endoftext|> Zz"] if k % 5 == 0 else []
        ids, sizes = encoder.encode(pa.array(texts))
        found = [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])]
        assert found == [[*direct.encode(x or "", add_special_tokens=False).ids, 2] for x in texts]


def test_blocks_round_trip():
    draw = np.random.default_rng(0)
    for ids in (np.zeros(1), np.full(9, 7), draw.integers(0, 50000, 4096), np.append(np.zeros(99), 2**32 - 1), np.array([2**32 - 1, 0])):
        ids = ids.astype(np.uint32)
        assert (token_files.decode_block(token_files.encode_block(ids)) == ids).all()


def test_scores(spark, docs, nothing):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    unique = spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string")
    found = {r.doc_id: r for r in context_tree.score(unique, held_out).collect()}
    lower = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
    tokens = [(i, [*WORD.findall((t or "").translate(lower)), "\n"]) for i, t in enumerate(made_up_texts())]
    out = {i for i, _ in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    count = Counter(w for i, t in tokens if i not in out for w in t)
    for i, text in tokens:
        row = found[i]
        base = sum(math.log10((count[w] + 1) / (count.total() + len(count) + 1)) for w in text)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.n_tokens == len(text) and row.n_known == sum(count[w] > 0 for w in text)
        assert row.held_out == (i in out) and row.train_tokens == count.total() and row.score < 0
    assert context_tree.score(nothing, held_out).count() == 0
    untrained = context_tree.score(docs, F.lit(True)).agg(F.max("train_tokens"), F.min("bits_per_byte"), F.max("bits_per_byte")).first()
    assert untrained[0] == 0 and math.isclose(untrained[1], 8, rel_tol=1e-6) and math.isclose(untrained[2], 8, rel_tol=1e-6)


def test_chances_are_a_distribution(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "TOGETHER", 100)
    data = np.random.default_rng(3).choice(np.frombuffer(b"abcab \n", np.uint8), 5000)
    keys, n = np.unique(context_tree.grams(data, np.array([0, 5000])), return_counts=True)
    context = np.append(np.unique(keys >> 8)[::40], int.from_bytes(b"abzzzz", "big"))
    asked = np.unique((context[:, None] << 8 | np.arange(256)).ravel())
    rows = [(block, *piece) for block, part in enumerate([(keys, n), (asked, np.zeros(len(asked), np.int64))]) for piece in context_tree.pieces(*part, 5)]
    found = context_tree.chances(spark.createDataFrame(rows, "block long, branch long, content binary"), np.float64).where("block = 1").collect()
    keys, logs = map(np.concatenate, zip(*(context_tree.unpack(r.content, np.float64) for r in found)))
    assert sorted(keys) == asked.tolist()
    _, place = np.unique(keys >> 8, return_inverse=True)
    total = np.bincount(place, 10.0 ** logs)
    assert len(total) == len(context) and np.allclose(total, 1, atol=1e-9)


def plain_context_tree(trained, asked):
    """log10 probability of each asked text under context-tree weighting, written out node by node."""
    seen = {}

    def walk(text):
        data = b"\n" * context_tree.DEPTH + text
        for at in range(context_tree.DEPTH, len(data)):
            for step in range(8):
                done = (256 | data[at]) >> 8 - step
                yield [(data[at - depth:at], done) for depth in range(context_tree.DEPTH + 1)], data[at] >> 7 - step & 1

    for text in trained:
        for nodes, bit in walk(text):
            for node in nodes:
                seen.setdefault(node, [0, 0])[bit] += 1
    below = {}
    for context, done in seen:
        if context:
            below.setdefault((context[1:], done), []).append((context, done))

    def own(node):
        a, b = seen[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @functools.cache
    def weighted(node):
        if len(node[0]) == context_tree.DEPTH:
            return own(node)
        return np.logaddexp(own(node), sum(map(weighted, below[node]))) - math.log(2)

    def chance_of_one(nodes):
        mixed, left, chance = 0.0, 1.0, 0.5
        for node in nodes:
            if node not in seen:
                break
            a, b = seen[node]
            estimate = (b + 0.5) / (a + b + 1)
            share = 1 if len(node[0]) == context_tree.DEPTH else math.exp(own(node) - math.log(2) - weighted(node))
            chance = mixed + left * estimate
            mixed, left = mixed + left * share * estimate, left * (1 - share)
        return chance

    return [sum(math.log10(p if bit else 1 - p) for nodes, bit in walk(text) for p in [chance_of_one(nodes)]) for text in asked]


def test_scores_equal_a_plain_context_tree(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices(["the", "cat", "Sat", "on", "été", "mat,", "x1"], k=draw.randrange(12))) for _ in range(30)]
    plain = [("".join(w + " " for w in WORD.findall(t)) + "\n").replace("S", "s").encode() for t in texts]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.score for r in context_tree.score(rows, F.col("doc_id") >= 20).collect()}
    assert np.allclose([found[k] for k in range(30)], plain_context_tree(plain[:20], plain), rtol=1e-5)


def test_rare_contexts_count_in_a_large_corpus(spark):
    rows = [(k, "the of and " * 10000) for k in range(10)] + [(k, "vexing quartz blimp") for k in range(10, 13)]
    rows += [(20, "vexing quartz blimp"), (21, "gnixev ztrauq pmilb")]
    found = {r.doc_id: r.bits_per_byte for r in context_tree.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 20).collect()}
    assert found[20] < 3 < 8 < found[21]
