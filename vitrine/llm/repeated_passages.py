"""Exact removal of passages that occur more than once, in one document or across many.

Every byte goes that is covered by a string of 200 bytes that also starts elsewhere.

Suffixes are sorted where strings can be equal, not over all texts at once.  Every
200-byte string has a *key*, the least hash among the 48-byte strings inside it.  Equal
strings have equal keys, and neighbouring strings mostly share theirs, so a text falls
into passages of strings with one key.  Passages whose key occurs nowhere else, not even
twice within them, are done.  The others are gathered by key, at most two copies of each, and their suffixes are
sorted; adjacent suffixes with a common prefix of 200 bytes are repeats.  A key with very
many different passages would be too much for one task, so there the single 200-byte
strings are counted by hash instead.

Defined results: null and empty texts have no bytes; texts under 200 bytes stay whole;
rows that repeat an id or a text are documents of their own; long texts are read in parts.
What is left need not be valid UTF-8, so it is returned as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.frames import written
from vitrine.llm.suffix_array import repeated_strings
from vitrine.llm.texts import SLICE_BYTES, SpanHashes, Texts, from_arrow, ranges, slices

#: Bytes of a string that may occur only once, and of the strings that keys are made of.
LENGTH, GRAM = 200, 48

#: Strings in a passage at most, so that passages stay short in monotonous texts.
PASSAGE_STRINGS = 512

#: Different passages of one key that are sorted together, and bytes sorted at a time.
KEY_PASSAGES, SORT_BYTES = 4096, 1 << 19


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             key_passages: int = KEY_PASSAGES) -> DataFrame:
    """``id``, ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans`` of every row."""
    text = F.col(text_col).cast("string")
    source = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                         F.xxhash64(F.col(id_col).cast("string"), text).alias("doc"))
    passages = written(source.select("doc", "text").mapInArrow(
        _passages, "doc long, at int, size int, key long, name long, found int"), "passages")
    shared = passages.groupBy("key").agg(F.sum("found").alias("n")).where("n > 1")
    passages = written(passages.drop("found").join(shared, "key", "left_semi"), "shared-passages")

    kinds = passages.groupBy("key", "name").agg(
        F.min(F.struct("doc", "at", "size")).alias("one"),
        F.max(F.struct("doc", "at", "size")).alias("other"), F.count("*").alias("n"))
    copies = F.when(F.col("n") > 1, F.array("one", "other")).otherwise(F.array("one"))
    places = kinds.select("key", "name", F.explode(copies).alias("p")).select("p.*", "key", "name")
    bodies = written(_bodies(source, places), "passage-texts")

    crowded = (bodies.groupBy("key").agg(F.count("*").alias("n"))
               .where(F.col("n") > key_passages).select("key"))
    tasks = 1 + (bodies.agg(F.sum(F.octet_length("body"))).first()[0] or 0) // SORT_BYTES
    sorted_ = (bodies.join(crowded, "key", "left_anti")
               .groupBy(F.pmod(F.xxhash64("key"), F.lit(tasks)).alias("part"))
               .applyInArrow(_repeats, "key long, name long, low int, high int"))
    repeats = written(sorted_.union(_counted(bodies.join(crowded, "key", "left_semi"))), "repeats")

    spans = (passages.join(repeats, ["key", "name"])
             .select("doc", (F.col("at") + F.col("low")).alias("low"),
                     (F.col("at") + F.col("high")).alias("high"))
             .groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("low", "high"))).alias("spans")))
    out = source.join(spans, "doc", "left").select("id", "text", "spans")
    kind = out.schema["id"].dataType.simpleString()
    return out.mapInArrow(_removed, f"id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")


def _portions(texts: Texts) -> Iterator[tuple[int, int, Texts]]:
    """Slices of texts with their first row; those of a long text overlap, with their offset."""
    for a, _, part in slices(texts):
        for at in range(0, max(1, len(part.data) - LENGTH + 1), SLICE_BYTES):
            if len(part) > 1 or len(part.data) <= SLICE_BYTES:
                yield a, 0, part
                break
            data = part.data[at:at + SLICE_BYTES + LENGTH - 1]
            yield a, at, Texts(data, np.array([0]), np.array([len(data)]))


def passages_of(texts: Texts) -> tuple[np.ndarray, ...]:
    """Row, start, size, key, name and number of keys of all passages.

    The name stands for the bytes, and a key is counted wherever it occurs in a passage.
    """
    n = len(texts.data) - LENGTH + 1
    long = texts.end - texts.start >= LENGTH
    if not long.any():
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    hashes = SpanHashes(texts.data)
    at = np.arange(len(texts.data) - GRAM + 1)
    width = LENGTH - GRAM + 1
    grams = np.full(-(-len(at) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    grams[:len(at)] = hashes.of(at, at + GRAM)
    grams = grams.reshape(-1, width)
    upto = np.minimum.accumulate(grams, 1).reshape(-1)
    onward = np.minimum.accumulate(grams[:, ::-1], 1)[:, ::-1].reshape(-1)
    key = np.minimum(onward[:n], upto[width - 1:width - 1 + n])

    start, end = texts.start[long], texts.end[long] - LENGTH + 1
    new = np.append(True, key[1:] != key[:-1])
    new[start] = True
    first = np.flatnonzero(new)
    new[ranges(first, np.append(first[1:], n))[_every(first, n)]] = True
    new[end[end < n]] = True
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, n)) + LENGTH - 1
    row = np.searchsorted(start, first, "right") - 1
    own = (row >= 0) & (first < end[row])
    first, size, row = first[own], size[own], np.flatnonzero(long)[row[own]]
    key, counts = key[first], size - GRAM + 1
    equal = grams.reshape(-1)[ranges(first, first + counts)] == np.repeat(key, counts)
    return (row, first - texts.start[row], size, key.view(np.int64),
            hashes.of(first, first + size).view(np.int64),
            np.add.reduceat(equal, np.cumsum(counts) - counts, dtype=np.int32))


def _every(first: np.ndarray, n: int) -> np.ndarray:
    """Where in ``first[0] .. n - 1`` a run that starts at one of ``first`` has to be cut."""
    sizes = np.diff(np.append(first, n))
    long = np.flatnonzero(sizes > PASSAGE_STRINGS)
    cuts = [np.arange(first[i] - first[0], first[i] - first[0] + sizes[i], PASSAGE_STRINGS)
            for i in long.tolist()]
    return np.concatenate([np.zeros(0, np.int64), *cuts])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, offset, texts in _portions(from_arrow(batch.column(1))):
            row, at, size, key, name, found = passages_of(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(a + row)), pa.array((at + offset).astype(np.int32)),
                 pa.array(size.astype(np.int32)), pa.array(key), pa.array(name),
                 pa.array(found.astype(np.int32))],
                ["doc", "at", "size", "key", "name", "found"])


def _bodies(source: DataFrame, places: DataFrame) -> DataFrame:
    """The bytes at ``places``, with their key and name."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, wanted = from_arrow(batch.column(0)), batch.column(1)
            for a, b, part in slices(texts):
                some = wanted.slice(a, b - a)
                row = np.repeat(np.arange(b - a), np.asarray(some.value_lengths()))
                at, size, key, name = some.flatten().flatten()
                low = part.start[row] + at.to_numpy()
                high = low + size.to_numpy()
                data = part.data[ranges(low, high)]
                ends = np.append(0, np.cumsum(high - low)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([key, name, pa.Array.from_buffers(
                    pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(data)])],
                    ["key", "name", "body"])

    listed = places.groupBy("doc").agg(
        F.collect_list(F.struct("at", "size", "key", "name")).alias("places"))
    return source.join(listed, "doc").select("text", "places").mapInArrow(
        cut, "key long, name long, body binary")


def _repeats(table: pa.Table) -> pa.Table:
    """The parts of passages that are made of strings that occur twice or more."""
    key, name = table["key"].to_numpy(), table["name"].to_numpy()
    order = np.lexsort((name, key))
    key, name = key[order], name[order]
    same = np.append(False, (key[1:] == key[:-1]) & (name[1:] == name[:-1]))
    third = same & np.append(False, same[:-1])  # rows that repeat id and text give more copies
    key, name, same = key[~third], name[~third], same[~third]
    texts = from_arrow(table["body"].take(pa.array(order[~third])))
    starts = ranges(texts.start, texts.end - LENGTH + 1)
    on = repeated_strings(texts.data, starts, LENGTH)
    row = np.repeat(np.arange(len(key)), texts.end - texts.start - LENGTH + 1)
    return _runs(key, name, row, starts - texts.start[row], on & ~same[row])


def _runs(key: np.ndarray, name: np.ndarray, row: np.ndarray, at: np.ndarray,
          on: np.ndarray) -> pa.Table:
    """The bytes that neighbouring strings cover, for the strings that are ``on``."""
    row, at = row[on], at[on]
    new = np.append(True, (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1))[:len(row)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row))[:len(first)] - 1
    return pa.table({"key": key[row[first]], "name": name[row[first]],
                     "low": at[first].astype(np.int32),
                     "high": (at[last] + LENGTH).astype(np.int32)})


def _counted(bodies: DataFrame) -> DataFrame:
    """The repeats among the passages of crowded keys, by counting their strings' hashes."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = from_arrow(batch.column(2))
            start = ranges(texts.start, texts.end - LENGTH + 1)
            row = np.repeat(np.arange(len(texts)), texts.end - texts.start - LENGTH + 1)
            at = pa.array((start - texts.start[row]).astype(np.int32))
            row = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row), at,
                 pa.array(SpanHashes(texts.data).of(start, start + LENGTH).view(np.int64))],
                ["key", "name", "low", "string"])

    found = written(bodies.mapInArrow(strings, "key long, name long, low int, string long"),
                    "strings")
    often = found.groupBy("key", "string").agg(F.count("*").alias("n")).where("n > 1")
    return (found.join(often, ["key", "string"], "left_semi").distinct()
            .select("key", "name", "low", (F.col("low") + LENGTH).alias("high")))


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the bytes that their spans cover."""
    for batch in batches:
        texts, spans = from_arrow(batch.column(1)), batch.column(2)
        kept, removed, number = [], [], []
        for i, span in enumerate(spans):
            text = texts.text(i)
            low, high = merged(*(x.to_numpy() for x in span.values.flatten())
                               ) if span.is_valid else (np.zeros(0, int),) * 2
            cuts = np.concatenate([[0], np.column_stack([low, high]).reshape(-1), [len(text)]])
            kept.append(b"".join(text[a:b] for a, b in cuts.reshape(-1, 2).tolist()))
            removed.append(int((high - low).sum()))
            number.append(len(low))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, pa.binary()), pa.array(texts.end - texts.start),
             pa.array(removed, pa.int64()), pa.array(number, pa.int64())],
            ["id", "kept", "n_bytes", "n_removed", "n_spans"])


def merged(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans sorted by their start, with those that touch or overlap made one."""
    reach = np.maximum.accumulate(high)
    first = np.append(True, low[1:] > reach[:-1])
    return low[first], reach[np.append(first[1:], True)]
