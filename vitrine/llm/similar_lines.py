"""Links between similar lines that share a key.

In a large corpus most lines share some key with lines that are nothing like them.  So
lines first meet with sketches of eight bytes, and only those with a likely partner go on.

These are brought together with their characters and compared on the spot,
so no table of pairs is ever written.  Maps of ``MAP_BITS`` bits rule out nearly all
dissimilar pairs, a few dozen nanoseconds each; the others are compared by their exact
sets of shingles.  Only links that hold similar lines together are returned.

Keys with the same lines count once.  A key with very many lines is dealt in blocks, and
every two blocks meet in a group of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.candidates import buckets_for
from vitrine.llm.frames import written
from vitrine.llm.texts import between, from_arrow, mix, ranges

#: Characters of a shingle.
SHINGLE = 5

#: Bits of a line's map, a power of two.
MAP_BITS = 2048

#: Lines of one block of a very common key, and rows compared in one group of keys.
BLOCK, GROUP_ROWS = 8192, 50_000

#: Characters whose shingles are held at a time, and pairs whose maps are.
CHARS, PAIRS = 1 << 20, 1 << 14

#: Groups of up to so many lines are compared all at once, larger ones line by line.
SMALL = 32

#: Least hashes in a sketch, two bits of each, and how many must agree.  Of pairs with a
#: similarity of 0.8 this misses 4 in a million, and it lets 1 in 1000 unlike ones pass.
SKETCH, AGREE = 32, 17

#: Sketches compared in one group of keys, and side by side.
SKETCH_ROWS, SKETCHES = 400_000, 1 << 16

_HASH = np.uint64((1 << 44) - 1)
_LOW_BITS = np.uint64(0x5555555555555555)


def shingle_hashes(chars: np.ndarray, factor: int, kind: type) -> np.ndarray:
    """A hash of the ``SHINGLE`` characters from every character on."""
    value = np.zeros(max(0, len(chars) - SHINGLE + 1), kind)
    for k in range(SHINGLE):
        value = value * kind(factor) + chars[k:k + len(value)]
    return value


class Shingles:
    """The sets of shingles of some lines, and which of them are similar enough."""

    def __init__(self, lines: pa.Array, percent: int):
        texts = from_arrow(lines)
        low = int(texts.start[0])
        data = texts.data[low:int(texts.end[-1])]
        place = np.concatenate([[0], np.cumsum(~between(data, 0x80, 0xBF))])
        start, end = place[texts.start - low], place[texts.end - low]
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        count = np.maximum(end - start - SHINGLE + 1, 0)
        hashes = mix(shingle_hashes(chars, 0x9E3779B97F4A7C15, np.uint64))
        row = np.repeat(np.arange(len(start), dtype=np.uint64), count)
        found = np.sort((row << np.uint64(44))
                        | (hashes[ranges(start, start + count)] >> np.uint64(20)))
        self.all = found[np.append(True, found[1:] != found[:-1])[:len(found)]]
        row = (self.all >> np.uint64(44)).astype(np.int64)
        self.size = np.bincount(row, minlength=len(start))
        self.first = np.cumsum(self.size) - self.size
        bits = np.zeros((len(start), MAP_BITS), bool)
        bits[row, ((self.all & _HASH) >> np.uint64(44 - MAP_BITS.bit_length() + 1)).astype(np.int64)] = True
        self.maps = np.packbits(bits, axis=1).view(np.uint64)
        self.filled = np.bitwise_count(self.maps).sum(axis=1, dtype=np.int64)
        self.percent = percent

    def enough(self, common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sets with ``common`` elements in common are similar enough."""
        return (100 + self.percent) * common >= self.percent * (self.size[a] + self.size[b])

    def similar(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether lines ``a[i]`` and ``b[i]`` are similar, for every i."""
        out = np.zeros(len(a), bool)
        at = np.flatnonzero(self.enough(np.minimum(self.size[a], self.size[b]), a, b))
        for i in range(0, len(at), PAIRS):
            some = at[i:i + PAIRS]
            x, y = a[some], b[some]
            both = np.bitwise_count(self.maps[x] & self.maps[y]).sum(axis=1, dtype=np.int64)
            # A bit that only one line has stands for a shingle that the other lacks.
            most = np.minimum(self.size[x] - self.filled[x], self.size[y] - self.filled[y]) + both
            some = some[self.enough(most, x, y)]
            ends = np.cumsum(self.size[a[some]])
            while len(some):
                n = max(1, int(np.searchsorted(ends, ends[0] + CHARS)))
                x, y = a[some[:n]], b[some[:n]]
                out[some[:n]] = self.enough(self._common(x, y), x, y)
                some, ends = some[n:], ends[n:]
        return out

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        size = self.size[a]
        wanted = ((self.all[ranges(self.first[a], self.first[a] + size)] & _HASH)
                  | np.repeat(b.astype(np.uint64) << np.uint64(44), size))
        place = np.minimum(np.searchsorted(self.all, wanted), len(self.all) - 1)
        return np.add.reduceat((self.all[place] == wanted).astype(np.int64), np.cumsum(size) - size)


class Sketches:
    """Two bits of each of ``SKETCH`` least hashes a line, to tell unlike lines apart."""

    def __init__(self, values: np.ndarray):
        self.values = values.view(np.uint64)

    def similar(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether lines ``a[i]`` and ``b[i]`` may be similar, for every i."""
        other = self.values[a] ^ self.values[b]
        return np.bitwise_count(~(other | (other >> np.uint64(1))) & _LOW_BITS) >= AGREE


def group_links(sets: Shingles | Sketches, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the similar ones among the lines of one large group."""
    part, a, b = np.arange(len(line)), [], []
    for i in range(len(line) - 1):
        others = np.flatnonzero(part[i + 1:] != part[i]) + i + 1
        near = others[sets.similar(np.full(len(others), line[i]), line[others])]
        if len(near):
            joined, at = np.unique(part[near], return_index=True)
            a.append(np.full(len(at), line[i]))
            b.append(line[near[at]])
            part[np.isin(part, joined)] = part[i]
    return (np.concatenate(a), np.concatenate(b)) if a else (line[:0], line[:0])


def least_connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` lines the least one that the links ``a``, ``b`` connect it with."""
    least = np.arange(n)
    while True:
        low, before = np.minimum(least[a], least[b]), least.copy()
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        least = least[least]
        if np.array_equal(least, before):
            return least


def pairs_within(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places in each of the groups ``low[i]:high[i]``."""
    row = ranges(low, high)
    after = np.repeat(high, high - low)
    return np.repeat(row, after - row - 1), ranges(row + 1, after)


def _likely(table: pa.Table) -> pa.Table:
    """The lines of ``table`` with a likely partner, and as key the least line of their group."""
    table = table.sort_by([("key", "ascending"), ("set", "ascending")])
    key, name = table["key"].to_numpy(), table["set"].to_numpy()
    sketches = Sketches(table["sketch"].to_numpy())
    low = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    high = np.append(low[1:], len(key))
    small = high - low <= SMALL
    found = [group_links(sketches, np.arange(i, j))
             for i, j in zip(low[~small], high[~small], strict=True)]
    low, high = low[small], high[small]
    for part in np.split(np.arange(len(low)), np.flatnonzero(np.diff(low // SKETCHES)) + 1):
        x, y = pairs_within(low[part], high[part])
        near = sketches.similar(x, y)
        found.append((x[near], y[near]))
    least = least_connected(len(key), *(np.concatenate(c) for c in zip(*found, strict=True)))
    kept = np.bincount(least, minlength=len(key))[least] > 1
    return pa.table({"key": name[least[kept]], "set": name[kept]})


def likely_entries(entries: DataFrame) -> DataFrame:
    """``key``, ``set`` of the lines that resemble another one under a key of ``entries``.

    ``entries`` has the lines (``set``) of every ``key``, each with its ``sketch``.  The new
    key is the least line of a group, so groups that several old keys bring together are one.
    """
    common = written(entries.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
                     .where("blocks > 1"), "common-keys")
    dealt = entries.join(common, "key", "left_anti").union(
        in_blocks(entries.join(common, "key"), "sketch"))
    parts = max(buckets_for(entries), entries.count() // SKETCH_ROWS)
    return (dealt.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)))
            .groupBy("part").applyInArrow(lambda t: _likely(t.drop(["part"])), "key long, set long")
            .distinct())


def in_blocks(entries: DataFrame, *more: str) -> DataFrame:
    """Entries of very common keys, once for every other block of lines they are to meet."""
    own = F.pmod(F.xxhash64("set"), "blocks").cast("int")
    return (entries.withColumn("own", own)
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).where("own != other")
            .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"),
                    "set", *more))


def _compared(table: pa.Table, percent: int) -> pa.Table:
    """The links among the lines of every key in ``table``."""
    table = table.sort_by([("key", "ascending"), ("set", "ascending")]).combine_chunks()
    key, name = table["key"].to_numpy(), table["set"].to_numpy()
    body = table["body"].combine_chunks()
    body = body.chunk(0) if isinstance(body, pa.ChunkedArray) else body
    size = np.diff(np.frombuffer(body.buffers()[1], np.int32, len(body) + 1, 4 * body.offset))
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    last, total = np.append(first[1:], len(key)), np.append(0, np.cumsum(size, dtype=np.int64))
    out, g = [], 0
    while g < len(first):
        a = first[g]
        h = max(g + 1, int(np.searchsorted(total[last], total[a] + CHARS, "right")))
        lines, at, line = np.unique(name[a:last[h - 1]], return_index=True, return_inverse=True)
        sets = Shingles(body.take(pa.array(at + a)), percent)
        low, high = first[g:h] - a, last[g:h] - a
        small = high - low <= SMALL
        low_small, high_small = low[small], high[small]
        # Lines that are similar to the first one of their group are connected already.
        x = np.repeat(low_small, high_small - low_small - 1)
        y = ranges(low_small + 1, high_small)
        near = sets.similar(line[x], line[y])
        led = np.zeros(len(line), bool)
        led[low_small] = led[y[near]] = True
        found = [(line[x[near]], line[y[near]])]
        x, y = pairs_within(low_small, high_small)
        rest = ~(led[x] & led[y])
        x, y = line[x[rest]], line[y[rest]]
        near = sets.similar(x, y)
        found.append((x[near], y[near]))
        found += [group_links(sets, line[i:j]) for i, j in zip(low[~small], high[~small], strict=True)]
        least = least_connected(len(lines), *(np.concatenate(c) for c in zip(*found, strict=True)))
        linked = np.flatnonzero(least != np.arange(len(lines)))
        out.append((lines[least[linked]], lines[linked]))
        g = h
    a, b = (np.concatenate(c) for c in zip(*out, strict=True))
    return pa.table({"a": a, "b": b})


def line_links(entries: DataFrame, bodies: DataFrame, percent: int,
               at_once: int | None = None) -> DataFrame:
    """``a``, ``b``: links that connect all similar lines with a common key.

    ``entries`` has the lines (``set``) of every ``key``, ``bodies`` the UTF-8 text of each.
    About ``at_once`` texts are moved at a time, by default half as many as ``bodies`` has.
    """
    keys = entries.groupBy("key").agg(
        F.count("*").alias("n"), F.min("set").alias("low"), F.max("set").alias("high"),
        F.sum(F.pmod(F.xxhash64("set"), F.lit(1 << 31))).alias("total"))
    keys = (keys.groupBy("n", "low", "high", "total").agg(F.min("key").alias("key"))
            .select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    dealt = entries.join(keys, "key").select("key", "set", "blocks")
    dealt = written(dealt.where("blocks = 1").select("key", "set")
                    .union(in_blocks(dealt.where("blocks > 1"))), "line-groups")
    rows = dealt.count()
    # The texts move in rounds, so their space does not follow the number of keys.
    at_once = at_once or bodies.count() / 2
    rounds = max(1, min(round(rows / max(1, at_once)), rows // GROUP_ROWS))
    parts = max(buckets_for(entries), rows // rounds // GROUP_ROWS)
    links = None
    for i in range(rounds):
        chosen = dealt.where(F.pmod("key", F.lit(rounds)) == i)
        found = written(
            chosen.join(bodies, "set")
            .select("key", "set", "body", F.pmod(F.xxhash64("key"), F.lit(parts)).alias("part"))
            .groupBy("part").applyInArrow(lambda t: _compared(t.drop(["part"]), percent), "a long, b long"),
            "line-links")
        links = found if links is None else links.union(found)
    return links
