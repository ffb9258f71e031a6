"""Sampled segmentations of texts into SentencePiece pieces, and their exact decoding.

All ways to cut a text into pieces form a lattice.  A forward pass sums the weight
of all paths to every character; sampling backwards from the end then draws a whole
segmentation with its exact probability (forward filtering, backward sampling).
Pieces do not span words, so the forward pass runs once per distinct word of a
batch, and every occurrence draws its own path.

The draws come from a hash of the row's key and the position in the text: a row
gets the same pieces in every run, on any partition and in any batch.

A piece's weight follows its rank in the vocabulary by Zipf's law, raised to
``1 / temperature``: low values favour the likeliest segmentation, and higher ones mix
more.  Below 0.3 the weights of long words would leave the range of numbers.  Characters without a piece become byte pieces, so decoding gives
back every text exactly.

Defined results: a null text has null pieces, an empty one none; rows with equal
keys and texts get equal pieces; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.frames import per_text
from vitrine.llm.pieces import SPACE, PreTokens, Vocabulary, pre_tokens, read_vocabulary
from vitrine.llm.texts import SpanHashes, Texts, hash_spans, mix, ranges

#: Stands for a text's own character U+2581, which pieces use for a space.
LITERAL = 0x110000

#: Shift of Zipf's law; rank r has weight 1 / (r + SHIFT).
SHIFT = 2.7

LEAST_TEMPERATURE = 0.3

#: Upper bits of a hash that lead to its place in the lattice's table.
TOP_BITS = 20

#: Log factor per character that keeps path weights near one.
PER_CHARACTER = 3.0


@dataclass
class Lattice:
    """Every beginning of a piece by its hash, and decoding tables.

    ``first`` has the place in ``hashes`` of each value of their upper bits.  A
    beginning that is no piece itself has the piece -1.
    """

    hashes: np.ndarray
    first: np.ndarray
    piece: np.ndarray
    weight: np.ndarray
    longest: int
    joins: np.ndarray
    byte: np.ndarray
    decoded: pa.Array

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are there, and their places."""
        top = (hashes >> np.uint64(64 - TOP_BITS)).astype(np.int64)
        which = np.flatnonzero(self.first[top + 1] > self.first[top])
        wanted, top = hashes[which], top[which]
        at, last = self.first[top], self.first[top + 1] - 1
        while len(late := np.flatnonzero((self.hashes[at] < wanted) & (at < last))):
            at[late] += 1
        hit = self.hashes[at] == wanted
        return which[hit], at[hit]


def piece_lattice(vocabulary: Vocabulary, temperature: float = 1.0) -> Lattice:
    if temperature < LEAST_TEMPERATURE:
        raise ValueError(f"temperature must be at least {LEAST_TEMPERATURE}")
    pieces = list(vocabulary.text)
    chars = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
    length = np.array([len(p) for p in pieces])
    start = np.cumsum(length) - length
    ids = np.array([vocabulary.text[p] for p in pieces], np.int32)
    rank = np.unique(-vocabulary.score[ids], return_inverse=True)[1]
    weight = -np.log((rank + SHIFT) * np.log(len(pieces) / SHIFT)) / temperature

    begun = np.repeat(np.arange(len(pieces)), length)
    size = ranges(np.ones_like(length), length + 1)
    names = hash_spans(chars, start[begun], start[begun] + size)
    hashes = np.unique(names)
    whole = size == length[begun]
    at = np.searchsorted(hashes, names[whole])
    piece, weights = np.full(len(hashes), -1, np.int32), np.full(len(hashes), weight.min())
    piece[at], weights[at] = ids, weight
    tops = np.arange((1 << TOP_BITS) + 1)
    first = np.searchsorted((hashes >> np.uint64(64 - TOP_BITS)).astype(np.int64), tops)

    joins = np.zeros(LITERAL + 1, bool)
    joins[chars[np.repeat(length > 1, length)]] = True
    decoded = [b""] * len(vocabulary.score)
    for text, i in vocabulary.text.items():
        decoded[i] = text.replace(chr(SPACE), " ").encode()
    for value, i in enumerate(vocabulary.byte):
        decoded[i] = bytes([value])
    return Lattice(hashes, first.astype(np.int32), piece, weights, int(length.max()), joins,
                   vocabulary.byte, pa.array(decoded, pa.binary()))


def sample_pieces(texts: Texts, seeds: np.ndarray, lattice: Lattice) -> tuple[np.ndarray,
                                                                              np.ndarray]:
    """The drawn piece ids of all texts, and where each text's begin, plus the end."""
    parts = pre_tokens(texts, lattice.joins, LITERAL)
    if not len(parts.which):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    paths = _filtered(parts, lattice)

    row = np.repeat(np.arange(len(texts)), np.diff(parts.first))
    number = np.arange(len(row)) - parts.first[row]
    key = mix(mix(seeds.astype(np.int64).view(np.uint64))[row] + number.astype(np.uint64))
    part, left = paths.part[parts.which], (parts.end - parts.start)[parts.which]
    active = _ascending(part)  # equal parts read the same memory
    drawn, total, step = [], np.zeros(len(row), np.int64), 0
    while len(active):
        at = paths.column[left[active] - 1] + part[active]
        draw = (mix(key[active] + np.uint64(step + 1)) >> np.uint64(32)) * 2.0**-32 * paths.total[at]
        size, ids = np.empty(len(at), np.int64), np.empty(len(at), np.int64)
        undrawn, ending = np.arange(len(at)), 1
        for upto, piece in zip(paths.upto, paths.piece, strict=True):
            fits = upto[at] > draw
            here = undrawn[fits]
            size[here], ids[here] = ending, piece[at[fits]]
            further = ~fits
            undrawn, at, draw, ending = undrawn[further], at[further], draw[further], ending + 1
            if not len(undrawn):
                break
        bare = np.flatnonzero(ids < 0)  # a negative id stands for a character that becomes bytes
        owner = active[bare]
        ids[bare] = -1 - parts.chars[parts.start[parts.which[owner]] + left[owner] - 1].astype(
            np.int64)
        drawn.append((active, ids))
        total[active] += 1
        left[active] -= size
        active, step = active[left[active] > 0], step + 1
    out = np.zeros(int(total.sum()), np.int64)
    last = np.cumsum(total) - 1
    for back, (owner, ids) in enumerate(drawn):
        out[last[owner] - back] = ids
    bounds = np.concatenate([[0], np.cumsum(total)])[parts.first]
    return _with_bytes(out, bounds, lattice)


def _ascending(values: np.ndarray) -> np.ndarray:
    """The stable order of numbers from 0 on; numpy is quickest with the smallest type."""
    return np.argsort(values.astype(np.min_scalar_type(int(values.max()))), kind="stable")


@dataclass
class Paths:
    """The pieces that can end at each character, and the weights of the paths there.

    The first characters of all parts come first, then all second ones, and so on,
    longer parts before shorter ones: character k of a part is at
    ``column[k] + part``.  ``upto[s - 1]`` has the weight of all paths that end with a
    piece of at most s characters, ``total`` that of all paths.
    """

    part: np.ndarray
    column: np.ndarray
    upto: np.ndarray
    total: np.ndarray
    piece: np.ndarray


def _filtered(parts: PreTokens, lattice: Lattice) -> Paths:
    """The forward pass over all distinct parts, which advance together."""
    length = parts.end - parts.start
    longest, order = min(lattice.longest, int(length.max())), _ascending(length.max() - length)
    part = np.empty(len(order), np.int64)
    part[order] = np.arange(len(order))
    alive = len(length) - np.cumsum(np.bincount(length))[:-1]  # parts with a character k
    column = np.cumsum(alive) - alive

    n = int(length.sum())
    upto, piece = np.zeros((longest, n)), np.full((longest, n), -1, np.int32)
    step = ranges(np.zeros_like(length), length)
    place = column[step] + np.repeat(part, length)
    used = np.zeros((len(alive), longest), bool)
    start, rest = np.arange(n), np.repeat(length, length) - step
    weight = np.exp(lattice.weight)
    hashes = SpanHashes(parts.chars[ranges(parts.start, parts.end)])
    for size in range(1, longest + 1):
        start = start[rest[start] >= size]
        which, found = lattice.find(hashes.of(start, start + size))
        start = start[which]  # longer pieces begin with these
        whole = lattice.piece[found] >= 0
        end, found = start[whole] + size - 1, found[whole]
        at = place[end]
        # The same factor for every character leaves the odds between paths unchanged.
        upto[size - 1][at] = weight[found] * np.exp(PER_CHARACTER * size)
        piece[size - 1][at] = lattice.piece[found]
        used[step[end], size - 1] = True
    upto[0][piece[0] < 0] = weight.min() * np.exp(PER_CHARACTER)
    used[:, 0] = True

    total, forward = np.empty(n), np.empty(n)
    low, many = column.tolist(), alive.tolist()
    for k, s in zip(*(x.tolist() for x in np.nonzero(used)), strict=True):
        a, m = low[k], many[k]
        if s == 0:
            if k and k % lattice.longest == 0:  # keep the weights of long parts within range
                recent = [forward[b:b + m] for b in low[k - lattice.longest:k]]
                scale = recent[-1].copy()
                for weights in recent:
                    weights /= scale
            total[a:a + m] = 0
        paths = upto[s, a:a + m]
        if s < k:
            paths *= forward[low[k - s - 1]:low[k - s - 1] + m]
        paths += total[a:a + m]
        total[a:a + m] = forward[a:a + m] = paths
    return Paths(part, column, upto, total, piece)


def _with_bytes(ids: np.ndarray, bounds: np.ndarray,
                lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
    """The ids with characters replaced by their byte pieces."""
    at = np.flatnonzero(ids < 0)
    if not len(at):
        return ids.astype(np.int32), bounds
    codes = np.where(-1 - ids[at] == LITERAL, SPACE, -1 - ids[at])
    raw = np.frombuffer(codes.astype(np.uint32).tobytes().decode("utf-32-le").encode(), np.uint8)
    size = np.ones(len(ids), np.int64)
    size[at] = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
    out = np.repeat(ids, size)
    out[out < 0] = lattice.byte[raw]
    return out.astype(np.int32), np.concatenate([[0], np.cumsum(size)])[bounds]


def decode_pieces(lists: pa.ListArray, lattice: Lattice) -> pa.Array:
    """The texts that lists of pieces stand for, without the space added in front."""
    parts = pa.ListArray.from_arrays(lists.offsets, lattice.decoded.take(lists.values))
    texts = pc.utf8_slice_codeunits(pc.binary_join(parts, b"").cast(pa.string()), 1)
    return pc.if_else(lists.is_valid(), texts, None)


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     temperature: float = 1.0, model: str | None = None) -> DataFrame:
    """Per document: id, ``pieces`` (ids of one sampled segmentation) and ``n_pieces``."""
    lattice = docs.sparkSession.sparkContext.broadcast(
        piece_lattice(read_vocabulary(model), temperature))

    def encode(texts: Texts, seeds: np.ndarray, missing: np.ndarray) -> tuple:
        ids, bounds = sample_pieces(texts, seeds, lattice.value)
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids),
                                         mask=pa.array(missing.astype(bool)))
        return lists, np.diff(bounds)

    results = T.StructType([T.StructField("pieces", T.ArrayType(T.IntegerType())),
                            T.StructField("n_pieces", T.LongType())])
    return per_text(docs, text_col, [id_col], results, encode,
                    [F.xxhash64(F.col(id_col).cast("string")), F.col(text_col).isNull()])


def decode_documents(encoded: DataFrame, pieces_col: str = "pieces",
                     model: str | None = None) -> DataFrame:
    """``encoded`` with the column ``text`` that its pieces stand for, null for null pieces."""
    lattice = encoded.sparkSession.sparkContext.broadcast(piece_lattice(read_vocabulary(model)))
    columns = [c for c in encoded.columns if c.lower() != "text"]
    source = encoded.select(*columns)
    where = columns.index(pieces_col)
    schema = T.StructType([*source.schema, T.StructField("text", T.StringType())])

    def decode(batches):
        for batch in batches:
            texts = decode_pieces(batch.column(where), lattice.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], schema.names)

    return source.mapInArrow(decode, schema)
