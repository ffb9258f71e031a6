"""Finding similar sets through shared keys, without comparing all pairs.

A *set* (of word or character shingles) is entered under several keys.  Two
similar sets share a key, so only sets under one key are ever compared.  Entries
whose key no other set has are dropped in a packed exchange of numpy arrays; the
few that remain are ordinary rows.

Under each key every set is first compared with one leader.  In a large group of
near copies nearly all sets link to it, and connected sets need no comparison with
each other.  What is left are pairs of sets that share a key but are not connected
yet; these are all compared, so no link between two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.frames import written
from vitrine.llm.texts import mix

#: Bits of the filter that picks the sets to compare.
FILTER_BITS = 24

#: Entries a task holds before it passes them on.
FLUSH_ENTRIES = 2_000_000

#: Hash values that cut both sets into parts for the suffix filter.
_CUTS = np.arange(1, 16, dtype=np.uint64) << np.uint64(60)

#: An entry: key, set, size of the set, elements of the set before this key's, and
#: whether another set is already known to have the key.
ENTRY = np.dtype([("key", "i8"), ("set", "i8"), ("size", "i4"), ("pos", "i4"), ("sure", "?")])


def buckets_for(df: DataFrame) -> int:
    """Buckets of the packed exchange, in proportion to the session's shuffle partitions."""
    return 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def shared_entries(packs: DataFrame, kind: np.dtype = ENTRY) -> DataFrame:
    """The entries (``bucket``, ``entries``) whose key more than one set has."""
    columns = [f"{n} {'int' if kind[n].itemsize == 4 else 'long'}" for n in kind.names if n != "sure"]
    return packs.groupBy("bucket").applyInArrow(lambda table: shared(table, kind), ", ".join(columns))


def _as_hashes(body: pa.Scalar) -> np.ndarray:
    return np.frombuffer(body.as_buffer(), np.uint64)


def link_components(entries: DataFrame, maps: DataFrame, bodies: Callable[[DataFrame], DataFrame],
                    percent: int) -> DataFrame:
    """``node``, ``component`` of all sets that link with another one.

    ``maps`` has the number of elements ``n`` and the parity ``map`` of every set in ``entries``.
    ``bodies`` returns a ``body``, the sorted hashes, for each ``set`` of a table.
    """
    led = written(leader_pairs(entries, percent), "leader-pairs")
    links = written(verified(led, maps, bodies, percent), "links")
    rest = unconnected_pairs(entries, connected_components(links), percent)
    more = verified(rest.join(led, ["a", "b"], "left_anti"), maps, bodies, percent)
    return connected_components(links.union(more))


def parity_map(hashes: np.ndarray) -> np.ndarray:
    """About a bit per element: whether an odd number of the distinct ``hashes`` falls on it.

    Common elements change the maps of two sets alike, so each bit in which the maps
    differ stands for an element that only one set has.
    """
    bits = max(64, 1 << (len(hashes) - 1).bit_length())
    count = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(count & 1 == 1).view(np.uint64)


def may_link(x: np.ndarray, y: np.ndarray, total: int, percent: int) -> bool:
    """Whether sets with these maps and ``total`` elements together can be similar enough."""
    if len(x) < len(y):
        x, y = y, x
    while len(x) > len(y):
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return (100 + percent) * int(np.bitwise_count(x ^ y).sum()) <= (100 - percent) * total


def likely_pairs(pairs: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that their parity maps do not rule out."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely = [may_link(_as_hashes(x), _as_hashes(y), n, percent) for x, y, n in
                      zip(batch.column(2), batch.column(3), batch.column(4).to_pylist(), strict=True)]
            yield batch.select([0, 1]).filter(pa.array(likely, pa.bool_()))

    x = maps.select(F.col("set").alias("a"), F.col("map").alias("x"), F.col("n").alias("nx"))
    y = maps.select(F.col("set").alias("b"), F.col("map").alias("y"), F.col("n").alias("ny"))
    return (pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y", F.expr("nx + ny"))
            .mapInArrow(check, "a long, b long"))


def packed(held: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """Entries by the bucket of their key.

    A key that several sets of this task share is known to be shared.  Only one of
    its entries goes to the key's own bucket; the others are spread, so that a very
    common key sends one entry a task to any one place.
    """
    entries = np.concatenate(held)
    entries = entries[np.argsort(entries["key"], kind="stable")]
    key = entries["key"]
    again = np.concatenate([[False], key[1:] == key[:-1]])
    entries["sure"] = again
    entries["sure"][:-1] |= again[1:]
    place = mix(np.where(again, entries["set"] ^ key, key).view(np.uint64)) % np.uint64(buckets)
    order = np.argsort(place, kind="stable")
    entries, place = entries[order], place[order]
    cuts = np.flatnonzero(np.diff(place)) + 1
    return pa.RecordBatch.from_arrays(
        [pa.array(place[np.concatenate([[0], cuts])].astype(np.int32)),
         pa.array([e.tobytes() for e in np.split(entries, cuts)], pa.binary())],
        ["bucket", "entries"])


def shared(table: pa.Table, kind: np.dtype = ENTRY) -> pa.Table:
    """The entries of one bucket whose key more than one set has."""
    entries = np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in table["entries"]])
    entries = entries[np.lexsort((~entries["sure"], entries["set"], entries["key"]))]
    key, name = entries["key"], entries["set"]
    entries = entries[np.concatenate([[True], (key[1:] != key[:-1]) | (name[1:] != name[:-1])])]
    same = np.concatenate([[False], entries["key"][1:] == entries["key"][:-1], [False]])
    entries = entries[entries["sure"] | same[1:] | same[:-1]]
    return pa.table({n: np.ascontiguousarray(entries[n]) for n in kind.names if n != "sure"})


def can_link(a: str, b: str, percent: int) -> str:
    """Whether sets whose first shared shingle is this one can be similar enough.

    The overlap is at most what either set has from this shingle on; sizes that
    differ too much fail the same bound.
    """
    return (f"{100 + percent} * least({a}.size - {a}.pos, {b}.size - {b}.pos)"
            f" >= {percent} * ({a}.size + {b}.size)")


def with_partner(entries: DataFrame, percent: int) -> DataFrame:
    """The entries that can link with another set at their shingle.

    Sets with the same size and position behave alike, so classes of them are
    compared, whose number per shingle does not grow with the number of sets.
    """
    kinds = entries.groupBy("key", "size", "pos").agg(
        (F.min("set") != F.max("set")).alias("several"))
    alive = kinds.alias("x").join(
        kinds.alias("y"),
        F.expr("x.key = y.key AND (x.several OR x.size != y.size OR x.pos != y.pos) AND "
               + can_link("x", "y", percent)), "left_semi")
    return entries.join(alive.select("key", "size", "pos"), ["key", "size", "pos"], "left_semi")


def leader_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Each set with the leader of its shingle among sets of about its size.

    Two overlapping scales of sizes are used, so similar sets share at least one.
    """
    step = float(np.log(100 / percent)) or 1.0
    sized = entries.withColumn("shift", F.explode(F.array(F.lit(0.0), F.lit(0.5)))).withColumn(
        "band", F.floor(F.log("size") / step + F.col("shift")))
    leaders = sized.groupBy("key", "shift", "band").agg(
        F.min(F.struct("pos", "size", "set")).alias("y"))
    return (sized.alias("x").join(leaders, ["key", "shift", "band"])
            .where("x.set != y.set AND " + can_link("x", "y", percent))
            .select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b"))
            .distinct())


def unconnected_pairs(entries: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """The pairs that can link but lie in different components so far."""
    known = (entries.join(components, entries["set"] == components["node"], "left")
             .select("key", "set", "size", "pos", F.coalesce("component", "set").alias("part")))
    mixed = known.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    known = written(known.join(mixed.where("low != high").select("key"), "key", "left_semi"),
                    "unconnected")
    kinds = known.select("key", "part", "size", "pos").distinct()
    pairs = kinds.alias("x").join(
        kinds.alias("y"),
        F.expr("x.key = y.key AND x.part < y.part AND " + can_link("x", "y", percent)))
    return (pairs.select(F.struct("x.*").alias("x"), F.struct("y.*").alias("y"))
            .join(known.alias("p"), F.expr(_same("x", "p")))
            .join(known.alias("q"), F.expr(_same("y", "q")))
            .select(F.least("p.set", "q.set").alias("a"), F.greatest("p.set", "q.set").alias("b"))
            .distinct())


def _same(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{c} = {b}.{c}" for c in ("key", "part", "size", "pos"))


def filter_place(id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(1 << FILTER_BITS))


def bit_filter(places: DataFrame) -> np.ndarray:
    """A bit per place ``p``, of fixed size: what is not wanted mostly has none."""
    rows = (places.groupBy(F.expr("p DIV 64").cast("int").alias("w"))
            .agg(F.expr("bit_or(shiftleft(1L, int(p % 64)))").alias("bits")).toPandas())
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[rows["w"].to_numpy(int)] = rows["bits"].to_numpy(np.int64)
    return out


def verified(pairs: DataFrame, maps: DataFrame, bodies: Callable[[DataFrame], DataFrame],
             percent: int) -> DataFrame:
    """The pairs whose sets are similar enough, by their exact overlap.

    ``maps`` and ``bodies`` are those of :func:`link_components`.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [similar(_as_hashes(x), _as_hashes(y), percent)
                      for x, y in zip(batch.column(2), batch.column(3), strict=True)]
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    pairs = written(likely_pairs(pairs, maps, percent), "likely-pairs")
    found = bodies(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct())
    x = found.select(F.col("set").alias("a"), F.col("body").alias("x"))
    y = found.select(F.col("set").alias("b"), F.col("body").alias("y"))
    return (pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y")
            .mapInArrow(check, "a long, b long"))


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, for sorted arrays of distinct hashes."""
    needed = percent * (len(x) + len(y))
    parts = [np.diff(np.searchsorted(s, _CUTS), prepend=0, append=len(s)) for s in (x, y)]
    if (100 + percent) * np.minimum(*parts).sum() < needed:
        return False
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    return (100 + percent) * int(np.count_nonzero(both[1:] == both[:-1])) >= needed
