"""A hidden Markov language model over words, trained and applied by Spark.

Every text is a sequence of lower-cased words and one end.  A hidden state emits a
word class (words with the same last letters), and the class emits the word by its
frequency in the training texts, so the model knows any number of words while its
own tables keep a fixed size.

*Training.*  Tasks count the words of their documents; the counts are merged by
ranges of word hashes and sent back to the documents that need them.  Baum-Welch then
runs a fixed number of rounds: each task computes the expected transitions and
emissions of its training documents, and only their sums leave it.

*Scoring.*  The likelihood of a text is exact: texts are cut into segments, each
segment's transitions are multiplied into one matrix for all segments at once, and
the scaled forward recursion runs over the segments of each text.

Defined results: a null text is an empty one, which still has its end; repeated rows
are scored each; without training texts every word is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.candidates import buckets_for
from vitrine.llm.frames import summed, to_arrow, written
from vitrine.llm.texts import Texts, from_arrow, hash_spans, lower_case, mix, slices, words

STATES, CLASSES, ROUNDS = 7, 1024, 4

#: Every text starts in this state, which emits nothing and is never entered again.
START = 0

#: Words held together as one group, and words whose states are worked out at once.
GROUP_WORDS, BATCH_WORDS = 1_000_000, 250_000

#: Words of a segment.
SEGMENT = 32

#: Length of the array of expected counts.
SUMS = STATES * (STATES + CLASSES) + 1

#: The end of a text: its hash and its class.
END_HASH, END_CLASS = np.uint64(1), CLASSES - 1


@dataclass
class Model:
    """Probabilities of the next state and of the class that each state emits."""

    moves: np.ndarray
    emits: np.ndarray


def start_model(seed: int = 3) -> Model:
    rng = np.random.default_rng(seed)
    moves = rng.gamma(5, size=(STATES, STATES))
    moves[1:, 1:] += np.eye(STATES - 1) * 20 * STATES  # states that last tell kinds of text apart
    return _normal(moves, rng.gamma(2, size=(STATES, CLASSES)))


def _normal(moves: np.ndarray, emits: np.ndarray) -> Model:
    moves[:, START] = 0
    emits = emits / emits.sum(axis=1, keepdims=True)
    emits[START] = 0
    return Model(moves / moves.sum(axis=1, keepdims=True), emits)


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every token of the texts, and each text's number of tokens."""
    span = words(texts)
    data = lower_case(texts.data).astype(np.uint64)
    size = span.end - span.start
    ending = np.zeros(len(size), np.uint64)
    for back in (1, 2, 3):
        here = size >= back
        ending[here] += data[span.end[here] - back] << np.uint64(8 * back)
    at = span.first[1:]
    classes = np.insert((mix(ending) % np.uint64(END_CLASS)).astype(np.int16), at, END_CLASS)
    hashes = hash_spans(texts.data, span.start, span.end, lower=True)
    return np.insert(hashes, at, END_HASH), classes, np.diff(span.first) + 1


_GROUP = ("grp long, bucket int, ids array<{id}>, trained binary, lengths binary, "
          "words binary, classes binary, hashes binary, counts binary")


def _groups(batches: Iterator[pa.RecordBatch], buckets: int,
            id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Documents in groups, each word as a place in the group's dictionary.

    A group is one row, followed by its dictionary with the counts in its training
    texts, one row per range of hashes.
    """
    held, number = [], TaskContext.get().partitionId() << 24
    for batch in batches:
        for a, b, part in slices(from_arrow(batch.column(1))):
            held.append((batch.column(0).slice(a, b - a),
                         batch.column(2).slice(a, b - a).to_numpy(zero_copy_only=False),
                         *tokens(part)))
            if sum(len(h[2]) for h in held) >= GROUP_WORDS:
                yield _group(held, number, buckets, id_type)
                held, number = [], number + 1
    if held:
        yield _group(held, number, buckets, id_type)


def _group(held: list[tuple], number: int, buckets: int, id_type: pa.DataType) -> pa.RecordBatch:
    ids = pa.concat_arrays([h[0] for h in held])
    trained, hashes, classes, lengths = (np.concatenate([h[i] for h in held]) for i in (1, 2, 3, 4))
    trained = trained.astype(bool)
    known, at, place = np.unique(hashes, return_index=True, return_inverse=True)
    counts = np.bincount(place[np.repeat(trained, lengths)], minlength=len(known))
    bucket = ((known >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    parts = [[x.tobytes() for x in np.split(y, cuts)]
             for y in (classes[at], known, counts.astype(np.int32))]
    n = len(parts[0])
    body = [trained.tobytes(), lengths.astype(np.int32).tobytes(),
            place.astype(np.int32).tobytes()]
    return pa.RecordBatch.from_arrays([
        pa.array([number] * (n + 1)),
        pa.array([None, *bucket[np.concatenate([[0], cuts])].tolist()], pa.int32()),
        pa.array([ids.to_pylist(), *[None] * n], pa.list_(id_type)),
        *[pa.array([x, *[None] * n], pa.binary()) for x in body],
        pa.array([classes[at].tobytes(), *parts[0]], pa.binary()),
        *[pa.array([None, *p], pa.binary()) for p in parts[1:]]],
        ["grp", "bucket", "ids", "trained", "lengths", "words", "classes", "hashes", "counts"])


def _merged(table: pa.Table) -> pa.Table:
    """For one range of hashes: every group's words with their counts over all groups.

    A last row without a group has the words and different words of each class.
    """
    hashes, counts, classes = ([np.frombuffer(v.as_buffer(), t) for v in table[c]] for c, t in (
        ("hashes", np.uint64), ("counts", np.int32), ("classes", np.int16)))
    _, at, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    total = np.bincount(place, np.concatenate(counts)).astype(np.int64)
    kind = np.concatenate(classes)[at]
    sizes = np.array([np.bincount(kind, total, CLASSES), np.bincount(kind, total > 0, CLASSES)])
    answers = np.split(total[place], np.cumsum([len(h) for h in hashes])[:-1])
    return pa.table([
        pa.array([*table["grp"].to_pylist(), None], pa.int64()),
        pa.array([*table["bucket"].to_pylist(), None], pa.int32()),
        pa.array([*(a.tobytes() for a in answers), sizes.tobytes()], pa.binary())],
        names=["grp", "bucket", "counts"])


def _segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of every segment, longest first, and each text's segment ranks."""
    per_text = -(-lengths // SEGMENT)
    text = np.repeat(np.arange(len(lengths)), per_text)
    rank = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    start = np.repeat(np.cumsum(lengths) - lengths, per_text) + rank * SEGMENT
    size = np.minimum(SEGMENT, lengths[text] - rank * SEGMENT)
    return start, size, per_text


def _products(emitted: np.ndarray, start: np.ndarray, size: np.ndarray,
              moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per segment, the product of its transitions and emissions, and its log scale."""
    order = np.argsort(-size, kind="stable")
    first, length = start[order], size[order]
    out = np.tile(np.eye(STATES, dtype=emitted.dtype), (len(start), 1, 1))
    scale = np.zeros(len(start))
    for step in range(int(length[0])):
        n = int(np.searchsorted(-length, -step, "left"))
        now = (out[:n].reshape(-1, STATES) @ moves).reshape(n, STATES, STATES)
        now *= emitted[first[:n] + step][:, None, :]
        if step % 4 == 3 or step == length[0] - 1:
            top = now.max(axis=(1, 2))
            scale[:n] += np.log(top)
            now /= top[:, None, None]
        out[:n] = now
    back = np.empty(len(order), int)
    back[order] = np.arange(len(order))
    return out[back], scale[back]


def _forward(emitted: np.ndarray, lengths: np.ndarray, model: Model) -> tuple:
    """Log likelihood of every text, and the state weights before each segment."""
    # Relative to the likeliest state, so that rare words in a row do not vanish.
    most = emitted.max(axis=1)
    emitted = emitted / most[:, None]
    start, size, per_text = _segments(lengths)
    product, scale = _products(emitted, start, size, model.moves)
    first = np.cumsum(per_text) - per_text
    before = np.zeros((len(start), STATES), emitted.dtype)
    state = np.zeros((len(lengths), STATES), emitted.dtype)
    logs = np.add.reduceat(np.log(most, dtype=np.float64), np.cumsum(lengths) - lengths)
    state[:, START] = 1
    for some, at in _ranks(first, per_text):
        before[at] = state[some]
        now = np.einsum("ni,nij->nj", state[some], product[at])
        total = now.sum(axis=1)
        logs[some] += np.log(total) + scale[at]
        state[some] = now / total[:, None]
    return logs, before, product, start, size, per_text


def _ranks(first: np.ndarray, per_text: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The texts that have a first, second, ... segment, and that segment."""
    order = np.argsort(-per_text, kind="stable")
    many = np.searchsorted(-per_text[order], -np.arange(int(per_text.max())), "left")
    return [(order[:n], first[order[:n]] + rank) for rank, n in enumerate(many)]


def expected_counts(classes: np.ndarray, lengths: np.ndarray, model: Model) -> np.ndarray:
    """Baum-Welch sums of texts: transitions, emissions and log likelihood, in one array.

    Single precision is enough for sums that only estimate the next model.
    """
    model = Model(model.moves.astype(np.float32), model.emits.astype(np.float32))
    emitted = np.ascontiguousarray(model.emits.T)[classes]
    logs, before, product, start, size, per_text = _forward(emitted, lengths, model)
    after = np.ones((len(start), STATES), np.float32)  # weight of all that follows a segment
    for _, at in _ranks(np.cumsum(per_text) - per_text, per_text)[:0:-1]:
        value = np.einsum("nij,nj->ni", product[at], after[at])
        after[at - 1] = value / value.max(axis=1, keepdims=True)

    # Within the segments, all of them one word at a time: forward, then backward.
    order = np.argsort(-size, kind="stable")
    begin, length, before, ahead = start[order], size[order], before[order], after[order]
    many = np.searchsorted(-length, -np.arange(int(length[0])), "left")
    state, states = before.copy(), np.zeros((len(classes), STATES), np.float32)
    for step, n in enumerate(many):
        now = (state[:n] @ model.moves) * emitted[begin[:n] + step]
        state[:n] = now / now.sum(axis=1, keepdims=True)
        states[begin[:n] + step] = state[:n]
    pairs = np.zeros((STATES, STATES))
    for step, n in reversed(list(enumerate(many))):
        at = begin[:n] + step
        posterior = states[at] * ahead[:n]
        states[at] = posterior / posterior.sum(axis=1, keepdims=True)
        here = emitted[at] * ahead[:n]
        back = here @ model.moves.T
        left = states[at - 1] if step else before
        pairs += (left / np.einsum("ni,ni->n", left, back)[:, None]).T @ here
        ahead[:n] = back / back.max(axis=1, keepdims=True)
    emits = [np.bincount(classes, states[:, k], CLASSES) for k in range(STATES)]
    return np.concatenate([(model.moves * pairs).reshape(-1), *emits, [logs.sum()]])


def next_model(sums: np.ndarray) -> Model:
    """The model that expected counts give, with a little weight for the unseen."""
    moves, emits = np.split(sums[:-1], [STATES * STATES])
    return _normal(moves.reshape(STATES, STATES) + 0.1, emits.reshape(STATES, CLASSES) + 0.1)


def log_likelihoods(classes: np.ndarray, lengths: np.ndarray, model: Model) -> np.ndarray:
    """Natural log probability of the class sequence of every text."""
    return _forward(model.emits.T[classes], lengths, model)[0]


def _batches(lengths: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Runs of texts ``a:b`` of about ``BATCH_WORDS`` words, and their words ``c:d``."""
    end = np.cumsum(lengths)
    a = 0
    while a < len(lengths):
        c = int(end[a] - lengths[a])
        b = max(a + 1, int(np.searchsorted(end, c + BATCH_WORDS, "right")))
        yield a, b, c, int(end[b - 1])
        a = b


def _expect(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SUMS)
    for batch in batches:
        for row in batch.to_pylist():
            trained, lengths, place, kinds = (np.frombuffer(row[c], t) for c, t in (
                ("trained", bool), ("lengths", np.int32), ("words", np.int32),
                ("classes", np.int16)))
            classes = kinds[place[np.repeat(trained, lengths)]]
            lengths = lengths[trained].astype(np.int64)
            for a, b, c, d in _batches(lengths):
                total += expected_counts(classes[c:d], lengths[a:b], model)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])


def score_likelihood(docs: DataFrame, trained: Column, id_col: str = "doc_id",
                     text_col: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """Score every text by a model learned from the rows where ``trained`` holds.

    Columns: id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (single-word model) and ``score``; both scores are log10.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                         F.coalesce(trained, F.lit(False)).alias("trained"))
    kind, buckets = source.schema["id"].dataType, buckets_for(docs)
    id_type = to_arrow(kind)
    groups = written(source.mapInArrow(lambda b: _groups(b, buckets, id_type),
                                       _GROUP.format(id=kind.simpleString())), "word-groups")
    bodies = groups.where("bucket IS NULL")
    counts = written(groups.where("bucket IS NOT NULL")
                     .select("grp", "bucket", "classes", "hashes", "counts").groupBy("bucket")
                     .applyInArrow(_merged, "grp long, bucket int, counts binary"), "word-counts")
    sizes = summed(counts.where("grp IS NULL").select("counts"), 2 * CLASSES).reshape(2, CLASSES)

    model = start_model()
    for _ in range(rounds):
        sums = bodies.select("trained", "lengths", "words", "classes").mapInArrow(
            lambda b, m=model: _expect(b, m), "total binary")
        model = next_model(summed(sums, SUMS))

    names = [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        rows, answers = left.to_pylist(), right.sort_by("bucket")["counts"]
        known = np.concatenate([np.frombuffer(v.as_buffer(), np.int64) for v in answers])
        columns = _scores(rows[0], known, sizes, model)
        return pa.table([pa.array(rows[0]["ids"], id_type), *map(pa.array, columns)], names=names)

    schema = (f"`{id_col}` {kind.simpleString()}, n_tokens long, n_known long, "
              "train_tokens long, base_score double, score double")
    return (bodies.select("grp", "ids", "lengths", "words", "classes").groupBy("grp")
            .cogroup(counts.where("grp IS NOT NULL").groupBy("grp")).applyInArrow(finish, schema))


def _scores(row: dict, known: np.ndarray, sizes: np.ndarray, model: Model) -> list[np.ndarray]:
    lengths, place, kinds = (np.frombuffer(row[c], t) for c, t in (
        ("lengths", np.int32), ("words", np.int32), ("classes", np.int16)))
    lengths = lengths.astype(np.int64)
    total, different = sizes.sum(axis=1)
    single = np.log10((known + 0.5) / (total + 0.5 * (different + 1)))
    in_class = np.log10((known + 0.5) / (sizes[0] + 0.5 * (sizes[1] + 1))[kinds])
    first = np.cumsum(lengths) - lengths
    seen, base, own = (np.add.reduceat(v[place], first) for v in (
        (known > 0).astype(np.int64), single, in_class))
    classes = kinds[place]
    logs = np.concatenate([log_likelihoods(classes[c:d], lengths[a:b], model)
                           for a, b, c, d in _batches(lengths)])
    return [lengths, seen, np.full(len(lengths), int(total)), base, own + logs / np.log(10)]
