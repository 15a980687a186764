"""Suffix sorting against plain sorting, and repeated windows against a count of all windows."""

import random
from collections import Counter

import numpy as np
import pytest

from valuelens.llm.suffix_order import repeated_windows, sort_strings, suffix_order


@pytest.mark.parametrize("letters", [1, 2, 3, 20])
def test_suffixes_are_sorted(letters):
    draw = random.Random(letters)
    for length in [*range(12)] * 20 + [300, 2000]:
        text = [draw.randint(1, letters) for _ in range(length)] + [0]
        assert suffix_order(np.array(text)) == sorted(range(len(text)), key=lambda i: text[i:])


def test_strings_are_sorted():
    draw = random.Random(5)
    strings = [bytes(draw.choices(b"\0ab", k=draw.randrange(12))) for _ in range(500)]
    assert [strings[k] for k in sort_strings(strings, block=3)] == sorted(strings)


def test_windows_shared_around_an_anchor():
    draw = random.Random(6)
    pieces, anchors = [], []
    for _ in range(300):
        left = bytes(draw.choices(b"\0a", k=draw.randrange(6)))
        pieces.append(left + b"|" + bytes(draw.choices(b"\0a", k=draw.randrange(6))))
        anchors.append(len(left))
    pieces, anchors = zip(*sorted(set(zip(pieces, anchors))))
    for window in (1, 4, 7):
        places = [(k, i) for k, p in enumerate(pieces) for i in range(len(p) - window + 1) if i <= anchors[k] < i + window]
        seen = Counter(pieces[k][i:i + window] for k, i in places)
        rows, at = repeated_windows(list(pieces), np.array(anchors), window)
        assert sorted(zip(rows.tolist(), at.tolist())) == [(k, i) for k, i in places if seen[pieces[k][i:i + window]] > 1]
