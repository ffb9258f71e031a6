"""Exact similarity join of documents on their sets of word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at least
``percent`` / 100.  The join finds every component of linked documents without
comparing all pairs:

* Equal sets are one set from the start, so exact copies cost nothing.
* Shingles are ordered rarest first, and two similar sets must share a shingle
  among their first ones (the prefix filter).  Rarity comes from a counting
  sketch of fixed size; any order gives the same result, a rough one only costs
  more candidates.
* A shared shingle's positions and the set sizes bound the overlap that is still
  possible (length and positional filters).  Parity maps of about a bit per shingle
  bound it again before any set is moved, and counts of both sets between fixed hash
  values after that (suffix filter).
* Per shared shingle, every set is first compared with one leader, the set with
  the fewest rarer shingles.  In a large group of near copies nearly all link to
  it.  Only pairs that are not yet connected are compared after that, so a group
  costs about as many comparisons as it has members, and no link between two
  components is lost.

Sets are identified by a 64-bit hash of their sorted shingle hashes.

Defined results: a null, empty or blank text has no shingles and links with
nothing; fewer words than a shingle make one shingle of the whole text; rows with
a repeated id are documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.candidates import (
    ENTRY,
    FLUSH_ENTRIES,
    bit_filter,
    buckets_for,
    filter_place,
    link_components,
    packed,
    parity_map,
    shared_entries,
    with_partner,
)
from vitrine.llm.frames import written
from vitrine.llm.texts import from_arrow, mix, shingle_sets, slices

#: Counters of the rarity sketch (one byte each) and slots they are summed in.
SKETCH_BITS, SLOT_BITS = 22, 6



def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       width: int = 5, percent: int = 75) -> DataFrame:
    """Per document: id, ``n_shingles`` and ``component_id``, the least id it links to."""
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("id"),
                         F.col(text_col).cast("string").alias("text"))
    first_pass = written(source.mapInArrow(
        lambda batches: _sets_and_counts(batches, width),
        "id long, n_shingles long, set long, map binary, slot int, counts binary"), "shingle-sets")
    known = first_pass.where("slot IS NULL")
    sets = known.select("id", "n_shingles", "set")
    rarity = spark.sparkContext.broadcast(_rarity(first_pass.where("slot IS NOT NULL")))

    buckets = buckets_for(docs)
    entries = written(shared_entries(source.mapInArrow(
        lambda batches: _prefixes(batches, rarity.value, width, percent, buckets),
        "bucket int, entries binary")), "shared-shingles")
    entries = written(with_partner(entries, percent), "candidate-shingles")

    maps = written(entries.select("set").distinct().join(
        known.groupBy("set").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"),
                                 F.first("map").alias("map")), "set"), "set-maps")

    def bodies(chosen: DataFrame) -> DataFrame:
        places = maps.join(chosen, "set", "left_semi").select(filter_place("id").alias("p"))
        wanted = spark.sparkContext.broadcast(bit_filter(places))
        return written(
            source.select(filter_place("id"), "text")
            .mapInArrow(lambda batches: _bodies(batches, wanted.value, width),
                        "set long, body binary")
            .join(chosen, "set", "left_semi").dropDuplicates(["set"]), "set-bodies")

    roots = link_components(entries, maps, bodies, percent)
    rooted = (sets.join(roots, sets["set"] == roots["node"], "left")
              .select("id", "n_shingles", F.coalesce("component", "set").alias("root")))
    least = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("least"))
    return rooted.join(least, "root", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("least", "id").alias("component_id"))


def _set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit identity of a sorted set of shingle hashes."""
    places = np.arange(1, len(shingles) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    total = mix(shingles + places).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].astype(np.int64))


def _sets_and_counts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """A row per document, then the partition's shingle counts in slots."""
    counts = np.zeros(1 << SKETCH_BITS, np.uint8)
    names = ["id", "n_shingles", "set", "map", "slot", "counts"]
    for batch in batches:
        found = [s for _, _, part in slices(from_arrow(batch.column(1)))
                 for s in shingle_sets(part, width)]
        for a in range(0, len(found), 1000):
            seen = np.bincount(np.concatenate(found[a:a + 1000]) >> np.uint64(64 - SKETCH_BITS))
            known = counts[:len(seen)]
            known[:] = np.minimum(known + seen, 255)
        n = len(found)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([len(s) for s in found], pa.int64()),
            pa.array([_set_id(s) if len(s) else None for s in found], pa.int64()),
            pa.array([parity_map(s).tobytes() if len(s) else None for s in found], pa.binary()),
            pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
    slots = counts.reshape(1 << SLOT_BITS, -1)
    if counts.any():
        n = len(slots)
        yield pa.RecordBatch.from_arrays([
            *[pa.nulls(n, pa.int64())] * 3, pa.nulls(n, pa.binary()), pa.array(range(n), pa.int32()),
            pa.array([s.tobytes() for s in slots], pa.binary())], names)


def _rarity(counts: DataFrame) -> np.ndarray:
    """The sketch summed over all partitions, on a scale of 0 to 255 (one byte a counter)."""
    def add(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        total = 0
        for value in table["counts"]:
            raw = np.frombuffer(value.as_buffer(), np.uint8 if key[1].as_py() >= 0 else np.int64)
            total = total + raw.astype(np.int64)
        return pa.table({"slot": [key[0].as_py()], "part": pa.array([-1], pa.int32()),
                         "counts": pa.array([total.tobytes()], pa.binary())},
                        schema=pa.schema([("slot", pa.int32()), ("part", pa.int32()),
                                          ("counts", pa.binary())]))

    schema = "slot int, part int, counts binary"
    # In groups of partitions first: no task sums more than a few hundred arrays.
    parts = counts.select("slot", F.pmod(F.xxhash64("counts"), F.lit(64)).cast("int").alias("part"), "counts")
    # Written, so that the shuffled arrays leave the disk before the shingles are shuffled.
    sums = written(parts.groupBy("slot", "part").applyInArrow(add, schema)
                   .groupBy("slot", "part").applyInArrow(add, schema), "shingle-counts").collect()
    out = np.zeros((1 << SLOT_BITS, 1 << (SKETCH_BITS - SLOT_BITS)), np.uint8)
    for row in sums:
        total = np.frombuffer(row["counts"], np.int64)
        out[row["slot"]] = np.minimum(8 * np.log2(total + 1.0), 255)
    return out.reshape(-1)


def _prefixes(batches: Iterator[pa.RecordBatch], rarity: np.ndarray, width: int, percent: int,
              buckets: int) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of every distinct set of a task, packed for the exchange."""
    held, size, known = [], 0, set()
    for batch in batches:
        for _, _, part in slices(from_arrow(batch.column(1))):
            for shingles in shingle_sets(part, width):
                n = len(shingles)
                if not n or (name := _set_id(shingles)) in known:
                    continue
                known.add(name)
                first = n - (percent * n + 99) // 100 + 1
                order = np.argsort(rarity[shingles >> np.uint64(64 - SKETCH_BITS)],
                                   kind="stable")[:first]
                entries = np.empty(first, ENTRY)
                entries["key"], entries["set"] = shingles[order].view(np.int64), name
                entries["size"], entries["pos"], entries["sure"] = n, np.arange(first), False
                held.append(entries)
                size += first
            if size >= FLUSH_ENTRIES:
                yield packed(held, buckets)
                held, size, known = [], 0, set()
    if held:
        yield packed(held, buckets)


def _bodies(batches: Iterator[pa.RecordBatch], wanted: np.ndarray,
            width: int) -> Iterator[pa.RecordBatch]:
    """The shingle sets of the documents that pass the filter."""
    for batch in batches:
        place = batch.column(0).to_numpy(zero_copy_only=False)
        chosen = batch.filter(pa.array((wanted[place >> 6] >> (place & 63)) & 1 == 1))
        for _, _, part in slices(from_arrow(chosen.column(1))):
            found = [s for s in shingle_sets(part, width) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(s) for s in found], pa.int64()),
                 pa.array([s.tobytes() for s in found], pa.binary())], ["set", "body"])
