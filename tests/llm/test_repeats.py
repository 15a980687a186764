"""Removed words and bytes against a direct count of all windows."""

import hashlib
import random
import re
from collections import Counter

import pytest

from valuelens.llm import repeated_bytes, repeated_passages, repeats

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def removed(rows, window):
    seen = Counter(tuple(r[i:i + window]) for r in rows for i in range(len(r) - window + 1))
    out = []
    for r in rows:
        gone = [False] * len(r)
        for i in range(len(r) - window + 1):
            if seen[tuple(r[i:i + window])] > 1:
                gone[i:i + window] = [True] * window
        out.append(gone)
    return out


def made_up_texts():
    draw = random.Random(3)
    vocabulary = [f"wörd{i}" for i in range(200)]
    passages = [draw.choices(vocabulary, k=draw.choice([8, 12, 30])) for _ in range(12)]
    texts = [None, "", " ", "a b", "ha " * 300, "x" * 500]
    for _ in range(60):
        words = draw.choices(vocabulary, k=draw.choice([0, 5, 40]))
        for _ in range(draw.choice([0, 1, 3])):
            passage = draw.choice(passages)
            at, a, b = draw.randrange(len(words) + 1), draw.randrange(3), draw.randrange(3)
            words[at:at] = passage[a:len(passage) - b]
        texts.append(draw.choice([" ", "\n"]).join(words))
    return texts + texts[8:14]


@pytest.fixture(params=[50_000, 2], ids=["compared", "counted"])
def docs(request, spark, monkeypatch):
    monkeypatch.setattr(repeats, "NODE_STRETCHES", request.param)
    return spark.createDataFrame([(i // 2, t, [1]) for i, t in enumerate(made_up_texts())], "doc_id long, text string, cuts array<int>")


def test_words(docs):
    texts = [WORD.findall((t or "").encode()) for t in made_up_texts()]
    expected = []
    for i, (words, gone) in enumerate(zip(texts, removed(texts, 7))):
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        expected.append((i // 2, len(words), sum(gone), kept.decode(), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, repeated_passages.remove(docs, 7, 2).collect())) == sorted(expected)


def test_bytes(docs):
    texts = [(t or "").encode() for t in made_up_texts()]
    expected = []
    for i, (text, gone) in enumerate(zip(texts, removed(texts, 40))):
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected.append((i // 2, len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, repeated_bytes.remove(docs, 40, 12).drop("kept").collect())) == sorted(expected)
