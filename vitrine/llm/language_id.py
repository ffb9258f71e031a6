"""Language identification in two steps: first the family, then the language in it.

Texts are described by how often each three-byte sequence occurs in their words, in
a fixed number of hashed features.  A linear support vector machine per family picks
the language family; within it, one machine per pair of languages votes, so closely
related languages are only ever told apart from each other.

The machines are fitted on a sample of labelled texts of bounded size
(``sample_size``, spread evenly over the languages); every text is then scored whole.

Defined results: null texts and texts without a letter are ``und`` with score 0;
rows without a language are never learned from; repeated rows are scored each.
Without any labelled text everything is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.frames import per_text
from vitrine.llm.texts import Texts, between, from_arrow, is_white, lower_case, slices

FEATURES = 4096
SAMPLE_SIZE = 4000
UNKNOWN = "und"

#: Language families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "Germanic": "af da de en is nl no sv",
    "Romance": "ca es fr gl it pt ro",
    "Slavic": "be bg cs hr mk pl ru sk sl sr uk",
}
_FAMILY = {code: name for name, codes in FAMILIES.items() for code in codes.split()}


@dataclass
class Model:
    """One column of ``weights`` per machine: families first, then pairs of languages."""

    families: list[str]
    languages: list[list[str]]
    weights: np.ndarray
    bias: np.ndarray


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The feature of the three bytes from every byte on, and which count."""
    data = lower_case(texts.data)
    blank = is_white(data) | between(data, 33, 64) | between(data, 91, 96)
    data = np.where(blank, np.uint8(32), data).astype(np.uint32)
    value = data.copy()
    value[:-1] += data[1:] << np.uint32(8)
    value[:-2] += data[2:] << np.uint32(16)
    place = (value * np.uint32(0x9E3779B1)) >> np.uint32(20)
    counts = np.ones(len(data), bool)
    counts[:-1] = ~(blank[:-1] & blank[1:])
    for back in (1, 2):
        ends = texts.end - back
        counts[ends[ends >= texts.start]] = False
    return place, counts


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, part in slices(from_arrow(batch.column(0))):
            place, counts = _features(part)
            shares = []
            for start, end in zip(part.start.tolist(), part.end.tolist(), strict=True):
                x = np.bincount(place[start:end][counts[start:end]], minlength=FEATURES)
                shares.append((x / max(1, x.sum())).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).slice(a, b - a), pa.array(shares, pa.binary())],
                ["lang", "features"])


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
          sample_size: int = SAMPLE_SIZE) -> Model:
    """Fit the machines on about ``sample_size`` of the labelled texts."""
    labelled = docs.select(F.col(text_col).cast("string").alias("text"),
                           F.col(lang_col).alias("lang")).where("text != '' AND lang IS NOT NULL")
    counts = labelled.groupBy("lang").count().toPandas()
    share = F.lit(0.0)
    for lang, n in zip(counts["lang"], counts["count"], strict=True):
        share = F.when(F.col("lang") == lang, sample_size / len(counts) / n).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    rows = chosen.mapInArrow(_sample, "lang string, features binary").toPandas()
    rows = rows.sort_values(["lang", "features"], ignore_index=True)
    x = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(-1, FEATURES)
    lang = rows["lang"].to_numpy(str)
    family = np.array([_FAMILY.get(v, v) for v in lang])
    families = sorted(set(family))
    languages = [sorted(set(lang[family == f])) for f in families]
    machines = [fit_machine(x, family == f) for f in families]
    for group in languages:
        for one, other in combinations(group, 2):
            pair = (lang == one) | (lang == other)
            machines.append(fit_machine(x[pair], lang[pair] == one))
    if not machines:
        return Model([], [], np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    return Model(families, languages, np.stack([w for w, _ in machines], 1).astype(np.float32),
                 np.array([b for _, b in machines]))


def fit_machine(x: np.ndarray, positive: np.ndarray, cost: float = 10.0,
                steps: int = 150) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by accelerated descent."""
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    if positive.all():
        return np.zeros(x.shape[1], np.float32), 1.0
    scale = np.float32(np.sqrt(1 / np.mean((x * x).sum(axis=1))))
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    w, b = np.zeros(x.shape[1], np.float32), np.float32(0)
    last_w, last_b, rate = w, b, 1 / (1 / cost + 4.0)
    for step in range(steps):
        push = step / (step + 3)
        ahead_w, ahead_b = w + push * (w - last_w), b + push * (b - last_b)
        slack = np.maximum(0, 1 - sign * (x @ ahead_w * scale + ahead_b))
        pull = 2 * share * slack * sign
        last_w, last_b = w, b
        w = ahead_w - rate * (ahead_w / (cost * 100) - (pull @ x) * scale)
        b = ahead_b + rate * pull.sum()
    return w * scale, float(b)


def has_letter(texts: Texts) -> np.ndarray:
    plain = texts.count(between(lower_case(texts.data), 97, 122)) > 0
    for i in np.flatnonzero(~plain):
        plain[i] = any(c.isalpha() for c in texts.text(i).decode())
    return plain


def predict(texts: Texts, model: Model) -> tuple[list[str], np.ndarray]:
    """The language of every text and a confidence from 0 to 1."""
    n = len(texts)
    langs, scores = np.full(n, UNKNOWN, object), np.zeros(n)
    if not model.families:
        return langs.tolist(), scores
    place, counts = _features(texts)
    each = model.weights[place] * counts[:, None]
    margin = np.tile(model.bias, (n, 1))
    filled = np.flatnonzero(texts.end > texts.start)
    if len(filled):
        total = np.add.reduceat(counts, texts.start[filled], dtype=np.int64)
        margin[filled] += (np.add.reduceat(each, texts.start[filled], axis=0, dtype=np.float64)
                           / np.maximum(1, total)[:, None])
    family = margin[:, :len(model.families)].argmax(axis=1)
    sure = _confidence(margin[np.arange(n), family])
    known, column = has_letter(texts), len(model.families)
    for f, group in enumerate(model.languages):
        votes = np.zeros((n, len(group)))
        for one, other in combinations(range(len(group)), 2):
            yes = _confidence(margin[:, column])
            votes[:, one] += yes
            votes[:, other] += 1 - yes
            column += 1
        chosen = known & (family == f)
        best = votes.argmax(axis=1)
        langs[chosen] = np.array(group, object)[best[chosen]]
        share = votes.max(axis=1) / max(1, len(group) - 1) if len(group) > 1 else np.ones(n)
        scores[chosen] = (sure * share)[chosen]
    return langs.tolist(), scores


def _confidence(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(3 * margin, -50, 50)))


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", lang_col: str = "lang",
                       sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Per document of ``docs``: id, ``lang_pred`` and ``score``, learned from ``labelled``."""
    model = docs.sparkSession.sparkContext.broadcast(
        train(labelled, text_col, lang_col, sample_size))
    results = T.StructType([T.StructField("lang_pred", T.StringType()),
                            T.StructField("score", T.DoubleType())])
    return per_text(docs, text_col, [id_col], results, lambda x: predict(x, model.value))
