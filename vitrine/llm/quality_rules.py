"""Document quality rules, kept as a ledger of measurements and failure bits.

Every rule is evaluated once per document.  The ledger stores what was measured
and one bit per failed rule, so a policy is only a set of bits: a new version, or
the effect of leaving a rule out, is worked out from the stored bits without
reading a text again.

Defined results: a null or empty text has zero words and fails ``too_short``;
repeated rows are measured each on its own; an empty table gives an empty ledger.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.frames import per_text
from vitrine.llm.texts import (
    Texts,
    between,
    hash_spans,
    hash_windows,
    is_white,
    lines,
    mix,
    words,
)

WINDOW = 5

#: What is measured of every text.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_upper", "n_lower")

#: Rule name to its failure condition over the measures.  The position is its bit:
#: append new rules, never reorder, so that stored ledgers stay readable.
RULES: dict[str, str] = {
    "too_short": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "upper_case": "n_upper + n_lower >= 20 AND n_upper > n_lower",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 30 * n_words",
}

#: Versioned policies: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_short", "repeated_words"),
    "2026-1": ("too_short", "repeated_words", "symbols", "upper_case"),
    "2026-2": tuple(RULES),
}

CURRENT_POLICY = "2026-2"

_SYMBOLS = b"#*$%&|<>"


def mask(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(r) for r in set(rules))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which equal an earlier one."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    later, any_of = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_of[order[1:]] = same
    any_of[order[:-1]] |= same
    return any_of, later


def measure(texts: Texts) -> list[np.ndarray]:
    """The ``MEASURES`` of every text."""
    data = texts.data

    found = words(texts)
    hashes = hash_spans(data, found.start, found.end)
    row_key = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))

    n = len(found.start)
    covered = np.zeros(n + 1, np.int64)
    if n >= WINDOW:
        at = np.flatnonzero(found.row[WINDOW - 1:] == found.row[:n - WINDOW + 1])
        twice, _ = repeated(hash_windows(hashes, WINDOW)[at] ^ row_key[found.row[at]])
        np.add.at(covered, at[twice], 1)
        np.add.at(covered, at[twice] + WINDOW, -1)
    in_repeat = np.concatenate([[0], np.cumsum(np.cumsum(covered[:n]) > 0)])
    repeat_words = in_repeat[found.first[1:]] - in_repeat[found.first[:-1]]

    line = lines(texts)
    filled = np.searchsorted(found.start, line.end) > np.searchsorted(found.start, line.start)
    start, end, row = line.start[filled], line.end[filled], line.row[filled]
    _, again = repeated(hash_spans(data, start, end) ^ row_key[row])
    n_lines = np.bincount(row, minlength=len(texts))
    dup_lines = np.bincount(row[again], minlength=len(texts))

    symbols = np.zeros(len(data), bool)
    for symbol in _SYMBOLS:
        symbols |= data == symbol
    return [np.diff(found.first),
            texts.count(~is_white(data) & ~between(data, 0x80, 0xBF)),  # continuation bytes
            texts.count(symbols), dup_lines, repeat_words, n_lines,
            texts.count(between(data, 65, 90)), texts.count(between(data, 97, 122))]


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: Iterable[str] = ()) -> DataFrame:
    """One row per document: id, ``keep`` columns, the measures and ``failed_rules`` (bits)."""
    results = T.StructType([T.StructField(m, T.LongType()) for m in MEASURES])
    measured = per_text(docs, text_col, [id_col, *keep], results, measure)
    bits = sum((F.when(F.expr(failure), F.lit(1 << i)).otherwise(F.lit(0))
                for i, failure in enumerate(RULES.values())), F.lit(0))
    return measured.withColumn("failed_rules", bits.cast("long"))


def passes(policy: str = CURRENT_POLICY, ledger_col: str = "failed_rules") -> Column:
    """Whether a document passes every rule of a policy."""
    return F.col(ledger_col).bitwiseAND(mask(POLICIES[policy])) == 0


def policy_ablation(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects."""
    bits = F.col("failed_rules").bitwiseAND(mask(POLICIES[policy]))
    counts = ledger.groupBy(bits.alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit"))
                                for r in POLICIES[policy]])).alias("r")
    fails = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (counts.select("bits", "count", rules)
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(fails, F.col("count")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0))
                 .alias("rejected_by_it_alone")))
