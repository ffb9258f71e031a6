"""Training passages that repeat benchmark items, edited copies included.

Every benchmark item is cut into three-word seeds.  Documents that contain a seed are
aligned with the item around it by Smith-Waterman local alignment over words, which
tolerates changed, missing and inserted words.  All seeds count, however frequent: an
item that leaked into many documents makes its own seeds frequent.

The benchmark is used in blocks of bounded size, each against all documents, so a
large benchmark costs more passes and never more memory.

Defined results: null, empty or blank texts and items match nothing, nor do items
with fewer words than a seed; repeated rows are reported each; a document with
several copies of an item is reported once for it, with its best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import Texts, from_arrow, hash_spans, hash_windows, slices, words

SEED = 3

#: Benchmark text bytes that are broadcast at a time.
BLOCK_BYTES = 8 << 20

MATCH, MISMATCH, GAP = 2, -1, -1

#: Share of the best possible alignment score from which a passage counts as a copy.
MIN_SCORE = 0.4

#: Cells of the alignment table that are computed together.
BATCH_CELLS = 4_000_000


@dataclass
class Block:
    """Benchmark items as word hashes, and their seeds in order of their hash."""

    ids: list
    items: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    near: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Positions in ``hashes`` that hold a seed."""
        maybe = np.flatnonzero(self.near[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.seeds, hashes[maybe]), len(self.seeds) - 1)
        return maybe[self.seeds[at] == hashes[maybe]]


def benchmark_copies(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text", item_id_col: str = "item_id",
                     item_text_col: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """``id_col``, ``item_id_col``, ``score`` (0 to 1) and ``last_word`` of every copy found.

    ``last_word`` is the position in the document of the last word aligned.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id_col).alias("item_id"),
                             F.col(item_text_col).cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kinds = [f"{df.schema[c].dataType.simpleString()}" for df, c in ((source, "id"),
                                                                    (items, "item_id"))]
    names = [id_col, item_id_col if item_id_col != id_col else "item_id", "score", "last_word"]
    schema = ", ".join(f"`{n}` {k}" for n, k in zip(names, [*kinds, "double", "int"], strict=True))
    found = spark.createDataFrame([], schema)
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number)
        block = _block(part.toArrow())
        if not len(block.seeds):
            continue
        everything = spark.sparkContext.broadcast(block)
        found = found.union(source.mapInArrow(
            lambda b, e=everything: _align(b, e.value, min_score, names), schema))
    return found


def _block(table: pa.Table) -> Block:
    texts = from_arrow(table["text"])
    span = words(texts)
    hashes = hash_spans(texts.data, span.start, span.end, lower=True)
    items = [hashes[a:b] for a, b in zip(span.first[:-1], span.first[1:], strict=True)]
    seeds = [hash_windows(i, SEED) for i in items]
    flat = np.concatenate([*seeds, np.zeros(0, np.uint64)])
    order = np.argsort(flat, kind="stable")
    item = np.repeat(np.arange(len(items)), [len(s) for s in seeds])
    place = np.concatenate([*(np.arange(len(s)) for s in seeds), np.zeros(0, int)])
    near = np.zeros(1 << 20, bool)
    near[flat >> np.uint64(44)] = True
    return Block(table["item_id"].to_pylist(), items, flat[order], item[order],
                 place[order].astype(int), near)


def _hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, seed hashes (0 across texts) and the first word of every text."""
    span = words(texts)
    hashes = hash_spans(texts.data, span.start, span.end, lower=True)
    seeds = hash_windows(hashes, SEED)
    seeds[span.row[:len(seeds)] != span.row[SEED - 1:]] = 0
    return hashes, seeds, span.first


def _align(batches: Iterator[pa.RecordBatch], block: Block, min_score: float,
           names: list[str]) -> Iterator[pa.RecordBatch]:
    """The copies in the documents of a task."""
    ids = pa.array(block.ids)
    for batch in batches:
        for a, b, part in slices(from_arrow(batch.column(1))):
            row, item, score, last = _copies(part, block, min_score)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a).take(pa.array(row)), ids.take(pa.array(item)),
                 pa.array(score), pa.array(last.astype(np.int32))], names)


def _copies(texts: Texts, block: Block, min_score: float) -> tuple[np.ndarray, ...]:
    hashes, seeds, first = _hashes(texts)
    at = block.find(seeds) if len(block.seeds) else np.zeros(0, int)
    low = np.searchsorted(block.seeds, seeds[at])
    times = np.searchsorted(block.seeds, seeds[at], "right") - low
    hit = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times,
                                                                     times)
    at = np.repeat(at, times)
    row = np.searchsorted(first, at, "right") - 1
    item, begin = block.item[hit], at - block.place[hit]
    order = np.lexsort((begin, item, row))
    row, item, begin = row[order], item[order], begin[order]
    lengths = np.array([len(i) for i in block.items])

    # Seeds that place the item within half its length of each other share a window.
    bin_of = begin // np.maximum(1, lengths[item] // 2)
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(item) != 0) | (np.diff(bin_of) != 0)
    row, item, begin = row[new], item[new], begin[new]
    n = lengths[item]
    start = np.maximum(begin - n // 4 - 2, first[row])
    end = np.minimum(begin + 2 * n + 2, first[row + 1])

    score, last = np.zeros(len(row)), np.zeros(len(row), int)
    order, a = np.argsort(n, kind="stable"), 0
    while a < len(order):
        b = min(len(order), a + max(1, BATCH_CELLS // (3 * int(n[order[-1]]) ** 2)))
        some = order[a:b]
        score[some], last[some] = smith_waterman(
            [block.items[i] for i in item[some]],
            [hashes[s:e] for s, e in zip(start[some], end[some], strict=True)])
        a = b
    score /= MATCH * n
    last += start - first[row]
    good = np.flatnonzero(score >= min_score)
    good = good[np.lexsort((-score[good], item[good], row[good]))]
    best = np.ones(len(good), bool)
    best[1:] = (np.diff(row[good]) != 0) | (np.diff(item[good]) != 0)
    good = good[best]
    return row[good], item[good], score[good], last[good]


def smith_waterman(items: list[np.ndarray],
                   passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each item with its passage, and where it ends.

    All pairs advance together by one item word at a time; gaps within a row follow
    from a running maximum.
    """
    n, rows, width = len(items), max(map(len, items)), max(map(len, passages))
    a, b = np.zeros((n, rows), np.uint64), np.full((n, width), 1, np.uint64)
    for k, (x, y) in enumerate(zip(items, passages, strict=True)):
        a[k, :len(x)], b[k, :len(y)] = x, y
    steps = np.arange(width, dtype=np.int32) * -GAP
    table = np.zeros((n, width + 1), np.int32)
    best, end = np.zeros(n, np.int32), np.zeros(n, np.int64)
    for i in range(rows):
        score = table[:, :-1] + np.where(b == a[:, i, None], np.int32(MATCH), np.int32(MISMATCH))
        np.maximum(score, table[:, 1:] + np.int32(GAP), out=score)
        np.maximum(score, 0, out=score)
        score = np.maximum.accumulate(score + steps, axis=1) - steps
        table[:, 1:] = score
        top = score.argmax(axis=1)
        value = score[np.arange(n), top]
        end, best = np.where(value > best, top, end), np.maximum(best, value)
    return best, end
