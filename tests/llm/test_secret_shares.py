"""Random strings are told from identifiers alike in small and in large tables."""

from __future__ import annotations

import random
import string

import numpy as np
import pyarrow as pa

from vitrine.llm import secret_scan
from vitrine.llm.texts import from_arrow


def test_the_number_of_counts_does_not_change_the_spans():
    # All secrets here are made up for the test; the labelled ones are hexadecimal.
    rng = random.Random(11)
    words = ["".join(rng.choices("aeiourstnl", k=rng.randint(6, 18))) for _ in range(20_000)]
    known = ["token=" + "".join(rng.choices("0123456789abcdef", k=32)) for _ in range(50)]
    hidden = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(200)]
    labelled = pa.RecordBatch.from_arrays([pa.array([" ".join(words + known)])], ["text"])
    found = next(secret_scan._transitions(iter([labelled])))
    label, pair, n = (c.to_numpy() for c in found.columns)
    size = len(secret_scan.ALPHABET)
    counts = np.zeros((2, size * size))
    counts[label, pair] = n
    texts = from_arrow(pa.array(hidden + words))
    expected = [[(3, 0, 40)]] * len(hidden) + [[]] * len(words)
    for times in (1, 10, 1000, 100_000):
        ratio = secret_scan.transition_ratio(times * counts.reshape(2, size, size))
        assert secret_scan.find_spans(texts, ratio) == expected
