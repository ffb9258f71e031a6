"""Line deduplication against a comparison of all pairs of lines."""

from __future__ import annotations

import random

from vitrine.llm import similar_lines
from vitrine.llm.line_dedup import deduplicate_lines
from vitrine.llm.similar_lines import SHINGLE, likely_entries, line_links


def shingles(line):
    return {line[i:i + SHINGLE] for i in range(len(line) - SHINGLE + 1)}


def removed_by_all_pairs(lines):
    """Positions of the lines that are linked, directly or not, with an earlier one."""
    sets = [shingles(x) for x in lines]
    root = list(range(len(lines)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return {i for i in range(len(lines)) if top(i) != i}


def test_the_same_lines_go_as_when_all_pairs_are_compared(documents):
    """Invented lines, each with copies that differ in none to twelve characters."""
    rng = random.Random(5)
    lines = []
    for _ in range(40):
        line = "".join(rng.choice("abcdefgh éß") for _ in range(rng.randint(6, 200))) + "x"
        for _ in range(5):
            copy = list(line)
            for _ in range(rng.choice((0, 1, 2, 4, 12))):
                copy[rng.randrange(len(copy))] = rng.choice("klmno")
            lines.append("".join(copy))
    rng.shuffle(lines)
    out = deduplicate_lines(documents(list(enumerate(lines)))).collect()
    found = {r.doc_id for r in out if r.removed_lines}
    assert found == removed_by_all_pairs(lines)


def test_lines_that_share_a_key_give_no_more_links_than_lines(spark):
    """Invented lines of one template: every two are alike, but few links connect them."""
    rng = random.Random(8)
    template = "".join(rng.choice("abcdefgh") for _ in range(150))
    lines = [f"{template[:i]}X{template[i + 1:]}" for i in range(100)]
    other = ["".join(rng.choice("klmnop") for _ in range(150)) for _ in range(100)]
    entries = spark.createDataFrame([(k, i) for k in (1, 2) for i in range(200)], "key long, set long")
    bodies = spark.createDataFrame([(i, x.encode()) for i, x in enumerate(lines + other)],
                                   "set long, body binary")
    links = [(r.a, r.b) for r in line_links(entries, bodies, 80).collect()]
    assert len(links) == 99 and {x for link in links for x in link} == set(range(100))


def test_a_very_common_key_is_dealt_in_blocks(spark, monkeypatch):
    """Invented lines; the two of a pair are in different blocks as often as not."""
    monkeypatch.setattr(similar_lines, "BLOCK", 7)
    rng = random.Random(9)
    lines = ["".join(rng.choice("abcdefgh") for _ in range(60)) for _ in range(40)]
    entries = spark.createDataFrame([(1, i) for i in range(80)], "key long, set long")
    bodies = spark.createDataFrame([(i, f"{lines[i % 40]}{i // 40}".encode()) for i in range(80)],
                                   "set long, body binary")
    links = {(r.a, r.b) for r in line_links(entries, bodies, 80).collect()}
    assert links == {(i, i + 40) for i in range(40)}


def test_only_lines_with_a_likely_partner_go_on(spark):
    """Invented sketches: two pairs that differ in four least hashes, among unlike lines.

    Both keys bring the first pair together, which makes one group and not two.
    """
    rng = random.Random(11)
    sketches = [rng.getrandbits(63) for _ in range(12)]
    sketches += [x ^ 0b01010101 for x in sketches[:2]]
    keys = [(1, i) for i in range(14)] + [(2, 0), (2, 12), (2, 7)]
    entries = spark.createDataFrame([(k, i, sketches[i]) for k, i in keys],
                                    "key long, set long, sketch long")
    groups = {}
    for r in likely_entries(entries).collect():
        groups.setdefault(r.key, []).append(r.set)
    assert sorted(sorted(g) for g in groups.values()) == [[0, 12], [1, 13]]
