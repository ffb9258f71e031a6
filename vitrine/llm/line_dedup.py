"""Fuzzy removal of repeated lines across all documents.

Lines are compared as sets of five-character shingles.  MinHash signatures, cut
into bands, bring similar lines under common keys.  Lines under one key that resemble each
other by a sketch are compared by exact Jaccard similarity; distributed union-find joins
linked lines.
Of each component the first line, by document id and position, stays.

Lines that differ in A-Z case alone are one line from the start, as are lines of
fewer characters than a shingle only when they are equal.  With 11 bands of 4 rows a
pair at the threshold of 0.8 is found with a probability of 99.7 %, closer pairs
almost surely.

Defined results: null texts stay null; lines without a word are never removed; a
document whose lines are all held elsewhere keeps an empty text; rows that repeat
both id and text count as one document and keep the same lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.candidates import (
    FILTER_BITS,
    FLUSH_ENTRIES,
    bit_filter,
    buckets_for,
    packed,
    shared_entries,
)
from vitrine.llm.components import connected_components
from vitrine.llm.frames import written
from vitrine.llm.similar_lines import (
    SHINGLE,
    SKETCH,
    likely_entries,
    line_links,
    shingle_hashes,
)
from vitrine.llm.texts import (
    Texts,
    between,
    from_arrow,
    hash_spans,
    is_white,
    lines,
    lower_case,
    mix,
    ranges,
    slices,
)

BANDS, ROWS, PERCENT = 11, 4, 80

#: A line under a key, with its sketch; ``sure`` if another one is known to have the key.
LINE = np.dtype([("key", "i8"), ("set", "i8"), ("sketch", "i8"), ("sure", "?")])

#: Shingles whose least hashes are found side by side.
WINDOW = 16

_FACTORS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)


class Lines:
    """The lines with a word of a batch of texts, and their characters."""

    def __init__(self, texts: Texts):
        found = lines(texts)
        solid = np.concatenate([[0], np.cumsum(~is_white(texts.data))])
        filled = solid[found.end] > solid[found.start]
        start, end = found.start[filled], found.end[filled]
        self.row = found.row[filled]
        self.number = (np.arange(len(found.row)) - found.first[found.row])[filled]
        self.name = hash_spans(texts.data, start, end, lower=True).view(np.int64)
        chars = np.concatenate([[0], np.cumsum(~between(texts.data, 0x80, 0xBF))])
        self.start, self.end = chars[start], chars[end]
        self.data = texts.data

    @cached_property
    def chars(self) -> np.ndarray:
        """The characters of all texts, in lower case."""
        return np.frombuffer(
            lower_case(self.data).tobytes().decode("utf-8", "replace").encode("utf-32-le"),
            np.uint32)


def deduplicate_lines(docs: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """All columns of ``docs``, the text without repeated lines, and ``removed_lines``."""
    spark = docs.sparkSession
    key = F.xxhash64(F.col(id_col).cast("string"), F.col(text_col))
    source = docs.select(F.col(id_col).alias("id"), key.alias("doc"),
                         F.col(text_col).cast("string").alias("text"))
    places = written(source.mapInArrow(_places, f"{_kind(source, 'id')}, doc long, line long, "
                                                "number int"), "line-places")

    buckets = buckets_for(docs)
    entries = written(shared_entries(source.select("text").mapInArrow(
        lambda batches: _bands(batches, buckets), "bucket int, entries binary"), LINE), "line-bands")
    entries = written(likely_entries(entries), "likely-lines")

    wanted = spark.sparkContext.broadcast(bit_filter(
        entries.select(F.pmod("set", F.lit(1 << FILTER_BITS)).alias("p"))))
    bodies = written(
        source.select("text").mapInArrow(lambda batches: _bodies(batches, wanted.value),
                                         "set long, body binary")
        .join(entries.select("set").distinct(), "set", "left_semi").dropDuplicates(["set"]),
        "line-bodies")
    same = written(connected_components(
        line_links(entries, bodies, PERCENT, places.count() // 2)), "line-components")

    # Most lines occur once and resemble no other; only the rest are sorted and joined.
    copied = places.groupBy("line").agg(F.count("*").alias("n")).where("n > 1").select("line")
    involved = written(copied.union(same.select("node")).distinct(), "line-copies")
    rooted = places.join(involved, "line", "left_semi").join(
        same, F.col("line") == same["node"], "left").withColumn(
        "root", F.coalesce("component", "line"))
    first = rooted.groupBy("root").agg(
        F.min(F.struct("id", "doc", "number")).alias("first"), F.count("*").alias("n"))
    repeats = written(rooted.join(first.where("n > 1"), "root")
                      .where("NOT (doc = first.doc AND number = first.number)")
                      .groupBy("doc").agg(F.collect_set("number").alias("__drop")), "line-repeats")
    return _without(docs.withColumn("__doc", key), repeats, text_col)


def _kind(df: DataFrame, name: str) -> str:
    return f"{name} {df.schema[name].dataType.simpleString()}"


def in_windows(hashes: np.ndarray, start: np.ndarray,
               count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` values from each start on, in columns of ``WINDOW``, and each first column.

    Values may repeat, which changes no minimum; minima of whole rows are quick to find.
    """
    columns = -(-count // WINDOW)
    first = np.cumsum(columns) - columns
    begin = np.repeat(start, columns) + WINDOW * ranges(np.zeros_like(columns), columns)
    last = np.repeat(start + count - 1, columns)
    return hashes[np.minimum(begin + np.arange(WINDOW)[:, None], last)], first


def _bands(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The distinct lines of a task under the keys of their signature bands."""
    held, size, known = [], 0, set()
    for batch in batches:
        for _, _, part in slices(from_arrow(batch.column(0))):
            line = Lines(part)
            name, at = np.unique(line.name, return_index=True)
            new = np.fromiter((x not in known for x in name.tolist()), bool, len(name))
            at = at[new & (line.end[at] - line.start[at] >= SHINGLE)]
            if not len(at):
                continue
            known.update(line.name[at].tolist())
            at.sort()
            n = line.end[at] - line.start[at] - SHINGLE + 1
            hashes = shingle_hashes(line.chars, 0x9E3779B1, np.uint32)
            hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            hashes ^= hashes >> np.uint32(13)
            hashes, first = in_windows(hashes, line.start[at], n)
            entries, sketch = np.zeros((BANDS, len(at)), LINE), np.zeros(len(at), np.uint64)
            for band in range(BANDS):
                key = np.full(len(at), band, np.uint64)
                for i in range(band * ROWS, (band + 1) * ROWS):
                    least = np.minimum.reduceat((hashes * _FACTORS[i]).min(axis=0), first)
                    key = mix(key + least)
                    if i < SKETCH:
                        sketch |= (mix(least) >> np.uint64(62)) << np.uint64(2 * i)
                entries["key"][band] = key.view(np.int64)
            entries["set"], entries["sketch"] = line.name[at], sketch.view(np.int64)
            held.append(entries.reshape(-1))
            size += entries.size
        if size >= FLUSH_ENTRIES:
            yield packed(held, buckets)
            held, size, known = [], 0, set()
    if held:
        yield packed(held, buckets)


def _bodies(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The lines that pass the filter, in lower case."""
    for batch in batches:
        for _, _, part in slices(from_arrow(batch.column(0))):
            line = Lines(part)
            place = line.name & ((1 << FILTER_BITS) - 1)
            name, at = np.unique(line.name, return_index=True)
            at = at[((wanted[place >> 6] >> (place & 63)) & 1 == 1)[at]
                    & (line.end[at] - line.start[at] >= SHINGLE)]
            bodies = [line.chars[a:b].tobytes().decode("utf-32-le").encode()
                      for a, b in zip(line.start[at].tolist(), line.end[at].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(line.name[at]), pa.array(bodies, pa.binary())], ["set", "body"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line with a word: its document, identity and number."""
    for batch in batches:
        for a, b, part in slices(from_arrow(batch.column(2))):
            line = Lines(part)
            row = pa.array(line.row)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a).take(row),
                 batch.column(1).slice(a, b - a).take(row),
                 pa.array(line.name), pa.array(line.number.astype(np.int32))],
                ["id", "doc", "line", "number"])


def _without(docs: DataFrame, repeats: DataFrame, text_col: str) -> DataFrame:
    """``docs`` without the lines whose numbers ``repeats`` lists."""
    # Otherwise a filter on the new text would have the planner work it out twice.
    kept = F.udf(_remaining, "string", useArrow=True).asNondeterministic()
    joined = docs.join(repeats, docs["__doc"] == repeats["doc"], "left")
    columns = [kept(docs[c], "__drop").alias(c) if c == text_col else docs[c]
               for c in docs.columns if c not in ("__doc", "removed_lines")]
    return joined.select(*columns, F.coalesce(F.array_size("__drop"), F.lit(0))
                         .alias("removed_lines"))


def _remaining(text: str | None, drop: list[int] | None) -> str | None:
    if text is None or drop is None:
        return text
    gone = set(drop)
    return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
