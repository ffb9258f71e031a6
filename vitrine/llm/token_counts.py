"""Token counts of texts as a SentencePiece BPE model gives them, merged in numpy.

Byte-pair merging works on all distinct pre-tokens of a batch at once.  They lie
in one ragged array of symbols; in each step every pre-token merges its pair of
lowest rank, wherever the pair occurs in it, until no pair is left.  The symbols
that survive are counted, unknown characters as their bytes.

Counts equal the library's, without begin, end or added special tokens; the text
of a special token is ordinary text.  Defined results: null and empty texts have no
tokens; repeated rows are counted each; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.frames import per_text
from vitrine.llm.pieces import Vocabulary, pre_tokens, read_vocabulary
from vitrine.llm.texts import Texts, ranges

_NONE = np.int32(2**31 - 1)


@dataclass
class Merges:
    """Symbol of every character, and rank and result of every pair that merges."""

    symbol: np.ndarray
    known: np.ndarray
    joins: np.ndarray
    pair: np.ndarray
    rank: np.ndarray
    result: np.ndarray
    tied: np.ndarray

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        hit = self.pair[at] == key
        return np.where(hit, self.rank[at], _NONE), self.result[at]


def merge_table(vocabulary: Vocabulary) -> Merges:
    """All pairs of symbols whose joined text is a piece; the best score has rank 0.

    Pieces with one and the same score are tied, and so are pieces that score better
    than a part of theirs: these merge one at a time, from the left.
    """
    pieces = vocabulary.text
    ids = dict(pieces)
    for piece in pieces:
        for char in piece:
            ids.setdefault(char, len(vocabulary.score) + len(ids))
    symbol = np.full(0x110000, -1, np.int64)
    known, joins = np.zeros(0x110000, bool), np.zeros(0x110000, bool)
    for text, i in ids.items():
        if len(text) == 1:
            symbol[ord(text)], known[ord(text)] = i, text in pieces
    scores, rank = np.unique(-vocabulary.score[list(pieces.values())], return_inverse=True)
    ranks = dict(zip(pieces, rank.tolist(), strict=True))
    tied = np.bincount(rank, minlength=len(scores)) > 1
    rows = []
    for text, i in pieces.items():
        joins[[ord(c) for c in text]] |= len(text) > 1
        for k in range(1, len(text)):
            left, right = text[:k], text[k:]
            if left in ids and right in ids:
                rows.append(((ids[left] << 32) | ids[right], ranks[text], i))
                tied[ranks[text]] |= any(len(p) > 1 and ranks[p] >= ranks[text]
                                         for p in (left, right))
    pair, rank, result = np.array(sorted(rows)).T
    return Merges(symbol, known, joins, pair, rank.astype(np.int32), result, tied)


def count_tokens(texts: Texts, merges: Merges) -> np.ndarray:
    """The number of tokens of every text."""
    parts = pre_tokens(texts, merges.joins)
    at = ranges(parts.start, parts.end)
    chars = parts.chars[at]
    length = parts.end - parts.start
    utf8 = 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000)
    weight = np.where(merges.known[chars], 1, utf8)
    first = np.cumsum(length) - length
    tokens = np.add.reduceat(weight, first) if len(first) else np.zeros(0, np.int64)

    owner = np.repeat(np.arange(len(length)), length)
    symbol = merges.symbol[chars]
    rank, result = np.full(len(symbol), _NONE, np.int32), np.zeros(len(symbol), np.int64)
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    rank[inner], result[inner] = merges.look_up(symbol[inner], symbol[inner + 1])
    while len(symbol):
        first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        size = np.diff(np.append(first, len(owner)))
        lowest = np.minimum.reduceat(rank, first)
        alive = np.repeat(lowest != _NONE, size)
        if not alive.all():  # finished pre-tokens leave
            symbol, owner, rank, result, weight = (x[alive] for x in (symbol, owner, rank, result,
                                                                      weight))
            lowest, size = lowest[lowest != _NONE], size[lowest != _NONE]
            if not len(symbol):
                break
        at = np.flatnonzero(rank == np.repeat(lowest, size))
        new = np.ones(len(at), bool)
        new[1:] = owner[at[1:]] != owner[at[:-1]]
        # Of overlapping occurrences every second one merges, from the left.
        run = np.maximum.accumulate(np.where(
            new | np.concatenate([[True], np.diff(at) != 1]), np.arange(len(at)), 0))
        at = at[np.where(merges.tied[rank[at]], new, (np.arange(len(at)) - run) % 2 == 0)]

        np.subtract.at(tokens, owner[at], weight[at] + weight[at + 1] - 1)
        symbol[at], weight[at] = result[at], 1
        stays = np.ones(len(symbol), bool)
        stays[at + 1] = False
        place = (np.cumsum(stays) - 1)[at]
        symbol, owner, rank, result, weight = (x[stays] for x in (symbol, owner, rank, result,
                                                                  weight))
        changed = np.union1d(place, place[place > 0] - 1)
        ends = (changed == len(symbol) - 1) | (owner[np.minimum(changed + 1, len(owner) - 1)]
                                               != owner[changed])
        rank[changed[ends]] = _NONE
        changed = changed[~ends]
        rank[changed], result[changed] = merges.look_up(symbol[changed], symbol[changed + 1])
    total = np.concatenate([[0], np.cumsum(tokens[parts.which])])
    return total[parts.first[1:]] - total[parts.first[:-1]]


def token_counts(docs: DataFrame, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text", model: str | None = None) -> DataFrame:
    """Per document: id, UTF-8 bytes, tokens, and whether it has more than ``limit``."""
    merges = docs.sparkSession.sparkContext.broadcast(merge_table(read_vocabulary(model)))
    results = T.StructType([T.StructField("n_bytes", T.LongType()),
                            T.StructField("n_tokens", T.LongType())])
    counted = per_text(docs, text_col, [id_col], results,
                       lambda texts: (texts.end - texts.start, count_tokens(texts, merges.value)))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
