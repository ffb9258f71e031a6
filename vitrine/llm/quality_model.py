"""A byte-level convolutional network that tells good texts from junk.

A text is cut into overlapping chunks of 16 bytes, one every 8 bytes, from its first
byte to its last.  Learned filters score every chunk; of each filter the highest
score in the whole text counts, and these are combined into one probability.  Bytes
enter through a learned embedding.

The network is trained in numpy on a sample of labelled texts of bounded size
(``SAMPLE_SIZE`` texts, half of each label where there are enough).  Scoring reads
every text whole, in one pass without a shuffle.

Defined results: a null text scores like an empty one; rows whose label is missing
are never learned from; repeated rows are scored each.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.frames import per_text
from vitrine.llm.texts import Texts, from_arrow

STEP, DIMENSIONS, FILTERS = 8, 8, 32
SAMPLE_SIZE = 2000

#: The byte that fills a text up to whole chunks; it never occurs in UTF-8.
FILL = 255


@dataclass
class Network:
    """Embedding, filters over the two halves of a chunk, and the final combination."""

    embedding: np.ndarray
    early: np.ndarray
    late: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray


def chunks(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``STEP`` bytes, each text filled up with one more, and each text's first."""
    size = texts.end - texts.start
    blocks = np.maximum(1, -(-size // STEP)) + 1
    first = np.concatenate([[0], np.cumsum(blocks)])
    data = np.full(int(first[-1]) * STEP, FILL, np.uint8)
    to = first[:-1] * STEP
    for a, b, c in zip(texts.start.tolist(), texts.end.tolist(), to.tolist(), strict=True):
        data[c:c + b - a] = texts.data[a:b]
    return data.reshape(-1, STEP), first


def responses(data: np.ndarray, net: Network) -> np.ndarray:
    """Every filter's score for the chunk that starts at each block but the last."""
    x = net.embedding[data].reshape(len(data), -1)
    return x[:-1] @ net.early + x[1:] @ net.late


def pooled(texts: Texts, net: Network) -> np.ndarray:
    """Each filter's highest score in every text."""
    data, first = chunks(texts)
    scores = responses(data, net)
    scores[first[1:-1] - 1] = -np.inf  # a chunk never spans two texts
    return np.maximum.reduceat(scores, first[:-1], axis=0)


def score(texts: Texts, net: Network) -> np.ndarray:
    """The probability that each text is good."""
    hidden = np.maximum(pooled(texts, net) + net.bias, 0)
    return 1 / (1 + np.exp(-np.clip((hidden @ net.output + net.offset).astype(float), -50, 50)))


def train_network(texts: Texts, labels: np.ndarray, epochs: int = 10, batch: int = 32,
                  rate: float = 0.01, seed: int = 1) -> Network:
    """Fit the network by Adam; a filter learns from its highest chunk of each text."""
    rng = np.random.default_rng(seed)
    width = STEP * DIMENSIONS
    net = Network(rng.normal(0, 0.5, (256, DIMENSIONS)), rng.normal(0, 0.15, (width, FILTERS)),
                  rng.normal(0, 0.15, (width, FILTERS)), np.zeros(FILTERS),
                  rng.normal(0, 0.2, FILTERS), np.zeros(1))
    names = [f.name for f in fields(Network)]
    for n in names:
        setattr(net, n, getattr(net, n).astype(np.float32))
    first = {n: np.zeros_like(getattr(net, n)) for n in names}
    second = {n: np.zeros_like(getattr(net, n)) for n in names}
    weight = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()),
                      0.5 / max(1, (labels != 1).sum())) * len(labels)
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(labels))
        for a in range(0, len(order), batch):
            some = order[a:a + batch]
            step += 1
            slopes = _slopes(Texts(texts.data, texts.start[some], texts.end[some]),
                             labels[some], weight[some], net)
            now = rate * 0.5 * (1 + np.cos(np.pi * epoch / epochs))
            for n, g in zip(names, slopes, strict=True):
                first[n] += 0.1 * (g - first[n])
                second[n] += 0.001 * (g * g - second[n])
                move = first[n] / (1 - 0.9**step) / (np.sqrt(second[n] / (1 - 0.999**step)) + 1e-7)
                setattr(net, n, (getattr(net, n) - now * move).astype(np.float32))
    return net


def _slopes(texts: Texts, labels: np.ndarray, weight: np.ndarray,
            net: Network) -> tuple[np.ndarray, ...]:
    """Gradients of the weighted log loss, in the order of the network's fields."""
    data, first = chunks(texts)
    scores = responses(data, net)
    best = np.stack([a + scores[a:b - 1].argmax(axis=0)
                     for a, b in zip(first[:-1], first[1:], strict=True)])
    top = scores[best, np.arange(FILTERS)] + net.bias
    hidden = np.maximum(top, 0)
    chance = 1 / (1 + np.exp(-np.clip(hidden @ net.output + net.offset, -50, 50)))
    error = (chance - labels) * weight / len(labels)
    back = error[:, None] * net.output * (top > 0)
    early, late = data[best], data[best + 1]  # text, filter, byte
    embedding = np.zeros_like(net.embedding)
    slopes = []
    for part, filters in ((early, net.early), (late, net.late)):
        x = net.embedding[part].reshape(*best.shape, -1)
        slopes.append(np.einsum("tf,tfw->wf", back, x))
        np.add.at(embedding, part.reshape(-1),
                  (back[:, :, None] * filters.T[None]).reshape(-1, DIMENSIONS))
    return (embedding, *slopes, back.sum(axis=0), error @ hidden, error.sum(keepdims=True))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "quality",
                    size: int = SAMPLE_SIZE) -> DataFrame:
    """About ``size`` labelled texts, as evenly from both labels as there are."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = known.where("id IS NOT NULL AND label IN (0, 1)")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, size / 2 / counts.get(1, 1)).otherwise(
        size / 2 / counts.get(0, 1))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")
                       ).join(F.broadcast(chosen), "id").select("text", "label")


def score_quality(docs: DataFrame, sample: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per document: id and ``score``, learned from ``sample`` (``text``, ``label``)."""
    table = sample.orderBy(F.xxhash64("text"), "label").toArrow()
    net = docs.sparkSession.sparkContext.broadcast(
        train_network(from_arrow(table["text"]), table["label"].to_numpy()))
    return per_text(docs, text_col, [id_col],
                    T.StructType([T.StructField("score", T.DoubleType())]),
                    lambda texts: (score(texts, net.value).astype(np.float64),))
