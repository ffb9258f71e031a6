"""Secrets in texts: known patterns, and strings that look random.

Assigned passwords and tokens, access keys and hexadecimal digests are found by
pattern.  Other secrets are found by how their characters follow each other: one
character Markov model describes random strings and another ordinary identifiers,
and a string is reported when the first explains it much better.  Both models are
trained on labelled strings of the corpus itself, the values of pattern matches
against all other strings of the same characters; only transition counts leave a
task, so every document takes part.

Defined results: a null text is an empty one and has no spans; repeated rows are
scanned each; an empty table gives an empty result.  Positions count characters.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.frames import per_text
from vitrine.llm.texts import Texts, between, from_arrow, runs, slices

#: Kinds of span, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    rb"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
ASSIGN_LENGTH, ACCESS_LENGTH, HEX_LENGTH = 12, 18, 16

#: Without one of these in lower case, no assignment can match.
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")

#: Characters of the Markov models; strings are their longest runs.
ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

#: A string of at least this length is reported from this log-likelihood ratio on.
RANDOM_LENGTH, RANDOM_RATIO = 16, 12.0

#: Weight of the expected characters in either model, as a share of all its transitions,
#: and the part of them that is spread evenly over the alphabet in identifiers.
RANDOM_TRUST, USUAL_TRUST, UNSEEN = 0.05, 0.015, 0.001

_SIZE = len(ALPHABET)
_CODE = np.full(256, -1, np.int64)
_CODE[list(ALPHABET)] = np.arange(_SIZE)

Span = tuple[int, int, int]


def pattern_spans(texts: Texts) -> list[list[Span]]:
    """Per text, the pattern matches as (kind, first byte, byte after the last)."""
    out: list[list[Span]] = []
    for i in range(len(texts)):
        text = texts.text(i)
        spans = []
        lower = text.lower()
        if any(name in lower for name in NAMES):
            spans += [(0, *m.span()) for m in ASSIGN.finditer(text)
                      if len(m[2]) >= ASSIGN_LENGTH]
        if b"AKIA" in text:
            spans += [(1, *m.span()) for m in ACCESS.finditer(text)
                      if m.end() - m.start() >= ACCESS_LENGTH]
        out.append(spans)
    digits = runs(texts, between(texts.data, 48, 57) | between(texts.data, 97, 102))
    for j in np.flatnonzero(digits.end - digits.start >= HEX_LENGTH):
        row = digits.row[j]
        out[row].append((2, int(digits.start[j] - texts.start[row]),
                         int(digits.end[j] - texts.start[row])))
    return out


def _strings(texts: Texts, found: list[list[Span]]) -> tuple:
    """The strings of a batch, and whether each overlaps a pattern match."""
    codes = _CODE[texts.data]
    strings = runs(texts, codes >= 0)
    inside = np.zeros(len(codes) + 1, np.int64)
    for row, spans in enumerate(found):
        for _, a, b in spans:
            inside[texts.start[row] + a] += 1
            inside[texts.start[row] + b] -= 1
    inside = np.concatenate([[0], np.cumsum(np.cumsum(inside[:-1]) > 0)])
    return codes, strings, inside[strings.end] > inside[strings.start]


def _transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, _SIZE * _SIZE), np.int64)
    for batch in batches:
        for _, _, part in slices(from_arrow(batch.column(0))):
            codes, strings, secret = _strings(part, pattern_spans(part))
            long = strings.end - strings.start >= 6
            edge = np.zeros(len(codes) + 1, np.int8)
            for mark, which in ((1, ~secret & long), (2, secret & long)):
                edge[strings.start[which]] += mark
                np.subtract.at(edge, strings.end[which], mark)
            label = np.cumsum(edge[:-1], dtype=np.int8) - 1
            pair = codes[:-1] * _SIZE + codes[1:]
            inner = (label[:-1] >= 0) & (codes[1:] >= 0)
            for k in (0, 1):
                counts[k] += np.bincount(pair[inner & (label[:-1] == k)],
                                         minlength=_SIZE * _SIZE)
    label, pair = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(label.astype(np.int32)), pa.array(pair.astype(np.int32)),
         pa.array(counts[label, pair])], ["label", "pair", "n"])


def train_ratio(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log ratio of each character transition in random strings and in identifiers."""
    rows = (docs.select(F.col(text_col).cast("string"))
            .mapInArrow(_transitions, "label int, pair int, n long")
            .groupBy("label", "pair").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((2, _SIZE * _SIZE))
    counts[rows["label"], rows["pair"]] = rows["n"]
    counts = counts.reshape(2, _SIZE, _SIZE)
    return transition_ratio(counts.reshape(2, _SIZE, _SIZE))


def transition_ratio(counts: np.ndarray) -> np.ndarray:
    """The log ratio from the transition counts of identifiers and of secrets.

    Only shares of the counts matter, so a string is judged alike in a small table and
    in a large one.  Labelled secrets may use few characters; where they say nothing,
    all characters are equally likely in a random string.
    """
    even = np.full(_SIZE, 1 / _SIZE)
    single = counts[0].sum(axis=0) / max(1, counts[0].sum())
    usual = (1 - UNSEEN) * single + UNSEEN * even
    # Trust in character frequencies keeps rare strings from explaining themselves.
    return np.log(_transition_shares(counts[1], RANDOM_TRUST, even)
                  / _transition_shares(counts[0], USUAL_TRUST, usual))


def _transition_shares(counts: np.ndarray, trust: float, expected: np.ndarray) -> np.ndarray:
    """Transition probabilities, leaning on ``expected`` after characters of a small share."""
    shares = counts / max(1, counts.sum())
    return (shares + trust * expected) / (shares.sum(axis=1)[:, None] + trust)


def find_spans(texts: Texts, ratio: np.ndarray) -> list[list[Span]]:
    """Per text, all secrets in characters, by start and kind."""
    found = pattern_spans(texts)
    codes, strings, secret = _strings(texts, found)
    chosen = np.flatnonzero(~secret & (strings.end - strings.start >= RANDOM_LENGTH))
    for j in chosen.tolist():
        a, b, row = int(strings.start[j]), int(strings.end[j]), strings.row[j]
        if ratio[codes[a:b - 1], codes[a + 1:b]].sum() >= RANDOM_RATIO:
            found[row].append((3, a - int(texts.start[row]), b - int(texts.start[row])))
    for row, spans in enumerate(found):
        if spans:
            raw = texts.data[texts.start[row]:texts.end[row]]
            at = np.concatenate([[0], np.cumsum(~between(raw, 0x80, 0xBF))]).tolist()
            found[row] = sorted(((k, at[a], at[b]) for k, a, b in spans),
                                key=lambda s: (s[1], s[0]))
    return found


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def secret_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, matches per pattern, a digest of them, and all ``spans``.

    ``spans`` lists ``kind:start:end``; ``base_sha256`` is the SHA-256 of the same
    list of the pattern matches alone.
    """
    ratio = docs.sparkSession.sparkContext.broadcast(train_ratio(docs, text_col))

    def scan(texts: Texts) -> tuple:
        found = find_spans(texts, ratio.value)
        counts = [[sum(s[0] == k for s in spans) for spans in found] for k in range(3)]
        known = [listed([s for s in spans if s[0] < 3]) for spans in found]
        return (*counts, [hashlib.sha256(x.encode()).hexdigest() for x in known],
                [listed(spans) for spans in found])

    results = T.StructType(
        [T.StructField(n, T.LongType()) for n in ("n_assign", "n_access", "n_hex")]
        + [T.StructField(n, T.StringType()) for n in ("base_sha256", "spans")])
    return per_text(docs, text_col, [id_col], results, scan)
