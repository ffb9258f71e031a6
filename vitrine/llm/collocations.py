"""Collocations: phrases whose words occur together more often than apart.

A phrase is two to four words in a row within a piece of text between punctuation
marks.  Its score compares how often it occurs with how often the two parts do that it
is easiest to cut into.  Everything is counted within a group, a language.

A phrase is only as frequent as its rarest part, so candidates grow word by word: what
follows a frequent phrase is summed up by hash, and only continuations that occur often
enough become candidates.  While one trie holds all phrases of a length, only those are
summed up whose last words are a frequent phrase as well.  The candidates then go into double-array tries, which every
task walks from all words at once; the accepted phrases of the tasks are summed up.
A trie holds a bounded number of phrases.  More candidates make more tries, each sent
out and counted by itself.

Defined results: null and empty texts have no words; documents without a group belong to
``und``; repeated documents count each time; phrases with equal scores and counts are
ranked by their bytes; an empty table has no phrases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.frames import written
from vitrine.llm.phrase_trie import PhraseTrie
from vitrine.llm.texts import SpanHashes, Texts, between, from_arrow, lower_case, mix, runs, slices

#: Words of a phrase at most, and occurrences at least.
LONGEST, LEAST = 4, 30

#: Percent of a phrase's occurrences inside one longer phrase from which it is a mere part of it.
WITHIN = 80

#: Phrases in one trie, about 60 MB of arrays.
TRIE_PHRASES = 1 << 20

#: Phrases whose counts travel together, and tasks whose counts are added up at a time.
SEGMENT, TASKS = 1 << 14, 64

#: Text bytes and pairs of hashes that a task handles at a time.
PART_BYTES, HELD = 1 << 19, 1 << 20


class PhraseWords:
    """The lower-cased words of texts, hashed with their group, and which ones adjoin."""

    def __init__(self, texts: Texts, groups: np.ndarray):
        self.data = lower_case(texts.data)
        marks = between(self.data, 10, 13) | np.isin(self.data, np.frombuffer(b".,;:!?", np.uint8))
        found = runs(texts, ~(marks | (self.data == 32) | (self.data == 9)))
        self.start, self.end, self.row = found.start, found.end, found.row
        self.hash = mix(SpanHashes(self.data).of(self.start, self.end)
                        ^ groups.view(np.uint64)[self.row]).view(np.int64)
        piece = np.append(np.cumsum(marks), 0)[self.start]
        self.follows = np.zeros(len(piece), bool)
        self.follows[:-1] = (piece[1:] == piece[:-1]) & (self.row[1:] == self.row[:-1])


def parts(batch: pa.RecordBatch, group: int, text: int,
          size: int = PART_BYTES) -> Iterator[tuple[int, PhraseWords, int]]:
    """The words of a batch, part by part: the first row, the words, and how many begin here.

    A text longer than ``size`` is cut between words.  The next words follow in the same
    part, so that phrases across the cut are whole, but no phrase begins with them.
    """
    groups = batch.column(group).to_numpy(zero_copy_only=False)
    for a, b, texts in slices(from_arrow(batch.column(text)), size):
        at, total = 0, len(texts.data)
        while total - at > 2 * size:
            reach, own = 2 * size, 0
            while True:
                some = np.array([0]), np.array([min(reach, total - at)])
                words = PhraseWords(Texts(texts.data[at:at + reach], *some), groups[a:b])
                own = int(np.searchsorted(words.start, size))
                if len(words.start) > own + LONGEST or at + reach >= total:
                    break
                reach *= 2
            yield a, words, own
            at += int(words.start[own]) if own < len(words.start) else total - at
        rest = texts if not at else Texts(texts.data[at:], np.array([0]), np.array([total - at]))
        words = PhraseWords(rest, groups[a:b])
        yield a, words, len(words.start)


def collocations(docs: DataFrame, text_col: str = "text", group_col: str = "lang",
                 least: int = LEAST, top: int = 2000, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of every group: ``grp``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a``, ``l`` and ``r`` are the occurrences of the phrase and of its two parts, ``n``
    those of all words of the group.
    """
    group = F.coalesce(F.col(group_col).cast("string"), F.lit("und"))
    source = docs.select(group.alias("grp"), F.xxhash64(group).alias("key"),
                         F.col(text_col).cast("string").alias("text"))
    words = written(source.mapInArrow(_words, "grp string, word string, hash long, n long")
                    .groupBy("grp", "word", "hash").agg(F.sum("n").alias("n")), "words")
    frequent = words.where(F.col("n") >= least)
    level = written(frequent.select("grp", F.col("word").alias("phrase"),
                                    F.array("hash").alias("path"), F.xxhash64("hash").alias("id")),
                    "phrases")
    candidates = level
    for _ in range(LONGEST - 1):
        more = _through_tries(source, level, trie_phrases, _continued, "id long, next long, n long")
        more = more.groupBy("id", "next").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        path = F.concat("path", F.array("next"))
        level = written(
            more.join(level, "id").join(frequent.select(F.col("hash").alias("next"), "word"), "next")
            .select("grp", F.concat_ws(" ", "phrase", "word").alias("phrase"), path.alias("path"),
                    F.xxhash64(path).alias("id")), "phrases")
        candidates = candidates.union(level)

    counts = _through_tries(source, candidates, trie_phrases, _accepted,
                            "tasks int, segment int, counts binary", _added)
    counted = written(candidates.join(counts.groupBy("id").agg(F.sum("n").alias("a")), "id")
                      .where(F.col("a") >= least)
                      .select("grp", "phrase", F.size("path").alias("words"), "a"), "counted")
    best = _ranked(_scored(counted), top)
    totals = words.groupBy("grp").agg(F.sum("n").alias("n"))
    return best.join(totals, "grp").select("grp", "rank", "phrase", "a", "l", "r", "n", "score")


def _through_tries(source: DataFrame, phrases: DataFrame, limit: int, count: Callable,
                   schema: str, add: Callable | None = None) -> DataFrame:
    """What ``count`` finds in the texts with tries of all phrases, at most ``limit`` in each.

    ``add`` makes the function that sums up arrays of counts of a segment into ``id`` and ``n``.
    Every trie's result is written before the next trie is built, so that one is held at a time.
    """
    spark = source.sparkSession
    number = -(-phrases.count() // limit)
    out = spark.createDataFrame([], "id long, n long" if add else schema)
    for k in range(number):
        some = phrases.where(F.pmod("id", F.lit(number)) == k).select("id", "path").toArrow()
        paths = some["path"].combine_chunks()
        trie = PhraseTrie(np.split(paths.flatten().to_numpy(), paths.offsets.to_numpy()[1:-1]))
        sent = spark.sparkContext.broadcast((trie, some["id"].to_numpy(), number == 1))
        found = source.select("key", "text").mapInArrow(
            lambda batches, sent=sent: count(batches, *sent.value), schema)
        if add:
            found = found.groupBy("tasks", "segment").applyInArrow(add(sent), "id long, n long")
        out = out.union(written(found, "trie-counts"))
        sent.destroy()
    return out


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of every part of the texts and how often they occur."""
    for batch in batches:
        for a, words, own in parts(batch, 1, 2, 2 * PART_BYTES):
            name, at, n = np.unique(words.hash[:own], return_index=True, return_counts=True)
            texts = [words.data[i:j].tobytes() for i, j in
                     zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(a + words.row[at])),
                 pa.array(texts, pa.binary()).cast(pa.string()), pa.array(name), pa.array(n)],
                ["grp", "word", "hash", "n"])


def _continued(batches: Iterator[pa.RecordBatch], trie: PhraseTrie, ids: np.ndarray,
               whole: bool) -> Iterator[pa.RecordBatch]:
    """Which words follow the phrases of a trie, and how often."""
    held, size = [], 0

    def summed() -> pa.RecordBatch:
        phrase, word = np.concatenate(held, axis=1)
        _, at, n = np.unique(mix(phrase) + word.view(np.uint64), return_index=True,
                             return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(phrase[at]), pa.array(word[at]), pa.array(n)],
                                          ["id", "next", "n"])

    for batch in batches:
        for _, words, own in parts(batch, 0, 1):
            n = len(words.hash)
            for k, (at, state) in enumerate(trie.walk(words.hash, words.follows, n)):
                on = trie.number[state] >= 0
                frequent = np.full(n + 1, not whole)
                frequent[at[on]] = True
                on &= (at < own) & words.follows[at + k] & frequent[at + 1]
                held.append(np.stack([ids[trie.number[state[on]]], words.hash[at[on] + k + 1]]))
                size += held[-1].shape[1]
            if size >= HELD:
                yield summed()
                held, size = [], 0
    if size:
        yield summed()


def _accepted(batches: Iterator[pa.RecordBatch], trie: PhraseTrie, ids: np.ndarray,
              whole: bool) -> Iterator[pa.RecordBatch]:
    """How often each phrase of a trie occurs in a task's texts, in arrays of ``SEGMENT`` counts."""
    total = np.zeros(len(ids), np.int64)
    for batch in batches:
        for _, words, own in parts(batch, 0, 1):
            for _, state in trie.walk(words.hash, words.follows, own):
                number = trie.number[state]
                total += np.bincount(number[number >= 0], minlength=len(ids))
    segments = [s.tobytes() for s in np.split(total, range(SEGMENT, len(total), SEGMENT))]
    tasks = np.full(len(segments), TaskContext.get().partitionId() // TASKS, np.int32)
    yield pa.RecordBatch.from_arrays(
        [pa.array(tasks), pa.array(np.arange(len(segments), dtype=np.int32)),
         pa.array(segments, pa.binary())], ["tasks", "segment", "counts"])


def _added(sent: Broadcast) -> Callable[[pa.Table], pa.Table]:
    """Sums up one segment's counts over some tasks, for the phrases that occur."""
    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer(), np.int64) for c in table["counts"])
        found = np.flatnonzero(total)
        ids = sent.value[1][table["segment"][0].as_py() * SEGMENT:]
        return pa.table({"id": ids[found], "n": total[found]})

    return add


def _scored(counted: DataFrame) -> DataFrame:
    """The phrases of several words with the cut that gives the lowest score."""
    def part(phrase: str, n: str) -> DataFrame:
        return counted.select("grp", F.col("phrase").alias(phrase), F.col("a").alias(n))

    cuts = (counted.where("words > 1")
            .select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .withColumn("head", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("tail", F.expr("substring_index(phrase, ' ', k - words)")))
    score = F.expr("2000000 * CAST(a AS DECIMAL(20, 0)) DIV CAST(l + r AS DECIMAL(20, 0))")
    return (cuts.join(part("head", "l"), ["grp", "head"]).join(part("tail", "r"), ["grp", "tail"])
            .groupBy("grp", "phrase", "words", "a")
            .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("grp", "phrase", "words", "a", "cut.score", "cut.l", "cut.r"))


def _ranked(scored: DataFrame, top: int) -> DataFrame:
    """The best phrases of each group, without mere parts of longer ones."""
    longer = scored.where("words > 2").select(
        "grp", F.col("a").alias("whole"), F.split("phrase", " ").alias("w"), "words")
    inner = (longer.select("*", F.explode(F.expr("sequence(2, words - 1)")).alias("size"))
             .select("*", F.explode(F.expr("sequence(1, words - size + 1)")).alias("from"))
             .select("grp", F.expr("array_join(slice(w, from, size), ' ')").alias("phrase"), "whole")
             .groupBy("grp", "phrase").agg(F.max("whole").alias("whole")))
    order = Window.partitionBy("grp").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(inner, ["grp", "phrase"], "left")
            .where(f"whole IS NULL OR 100 * whole < {WITHIN} * a")
            .withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= top))
