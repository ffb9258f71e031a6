"""Suffix sorting and removal of repeated passages against plain versions."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from vitrine.llm.repeated_passages import _portions, passages_of, remove_repeated_passages
from vitrine.llm.suffix_array import repeated_strings, suffix_array
from vitrine.llm.texts import from_arrow


def test_suffixes_are_in_order_as_deep_as_asked():
    rng = np.random.default_rng(3)
    for trial in range(200):
        depth = int(rng.choice([3, 8, 13, 20]))
        data = rng.integers(0, rng.integers(1, 5), int(rng.integers(0, 300))).astype(np.uint8)
        if trial % 3 == 0:
            data[len(data) // 2:] = 1
        text, order = data.tobytes(), suffix_array(data, depth).tolist()
        assert sorted(order) == list(range(len(data)))
        strings = [text[i:i + depth] for i in order if i + depth <= len(data)]
        assert strings == sorted(strings)
        starts = np.array([i for i in range(len(data) - depth + 1) if rng.random() < 0.8], int)
        count = Counter(text[i:i + depth] for i in starts)
        assert repeated_strings(data, starts, depth).tolist() == [
            count[text[i:i + depth]] > 1 for i in starts]


def without_repeats(texts):
    """Kept bytes, size, removed bytes and spans of each text, one string after the other."""
    count = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if count[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        spans = sum(x and not y for x, y in zip(gone, b"\0" + gone, strict=False))
        out.append((bytes(c for c, g in zip(t, gone, strict=True) if not g), len(t), sum(gone),
                    spans))
    return out


@pytest.fixture(scope="module")
def passages():
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("aeiourstnlé"), rng.integers(1, 8))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(words, n))

    common, texts = prose(60), []
    for k in range(40):
        texts.append(f"{prose(20)} {common[k:]} {prose(30)}")
    texts += [texts[0], texts[0], prose(300), None, "", "x" * 3000, "ab" * 700, common[:199],
              "é" * 300, prose(50) * 2, common[:200]]
    return texts


@pytest.mark.parametrize("key_passages", [4096, 3])
def test_removal_equals_a_plain_one(spark, documents, passages, key_passages):
    docs = documents(list(enumerate(passages))).repartition(3)
    got = remove_repeated_passages(docs, key_passages=key_passages).collect()
    want = without_repeats([(t or "").encode() for t in passages])
    assert {r["id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"])
            for r in got} == dict(enumerate(want))


def test_repeated_rows_count_as_documents(documents):
    text = " ".join(f"word{i}" for i in range(80))
    got = remove_repeated_passages(documents([(1, text), (1, text), (1, text)])).collect()
    assert [(r["id"], r["kept"], r["n_spans"]) for r in got] == [(1, b"", 1)] * 3


def test_empty_table(documents):
    assert remove_repeated_passages(documents([])).collect() == []


def test_long_texts_in_portions_have_the_same_strings(passages):
    text = " ".join(t for t in passages if t) * 40
    whole = from_arrow(pa.array([text]))
    strings = []
    for _, offset, part in _portions(whole):
        _, at, size, *_ = passages_of(part)
        strings += [offset + a + k for a, n in zip(at, size, strict=True) for k in range(n - 199)]
    assert len(text.encode()) > 1 << 20
    assert sorted(strings) == list(range(len(text.encode()) - 199))
