"""The vocabulary of a SentencePiece model, and texts as its characters."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import sentencepiece

from vitrine.llm.texts import Texts, between, hash_spans

#: The character that stands for a space inside pieces.
SPACE = 0x2581

MODEL_FILE = "piece_bpe_32k.model"


def model_path(path: str | None = None) -> str:
    """``path``, or the standard model in the folder that TOKENIZER_DIR names."""
    return path or str(Path(os.environ["TOKENIZER_DIR"]) / MODEL_FILE)


@dataclass
class Vocabulary:
    """Ordinary pieces by id, with their scores, and the ids of the 256 byte pieces."""

    text: dict[str, int]
    score: np.ndarray
    byte: np.ndarray


def read_vocabulary(path: str | None = None) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_file=model_path(path))
    size = model.vocab_size()
    text, byte = {}, np.full(256, model.unk_id(), np.int32)
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte[int(piece[1:-1], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i)):
            text[piece] = i
    return Vocabulary(text, np.array([model.get_score(i) for i in range(size)]), byte)


@dataclass
class PreTokens:
    """Texts cut where no piece can span, each distinct part once.

    Part k is ``chars[start[k]:end[k]]``; text i consists of the parts
    ``which[first[i]:first[i + 1]]``, in order.
    """

    chars: np.ndarray
    start: np.ndarray
    end: np.ndarray
    which: np.ndarray
    first: np.ndarray


def characters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts and where each text starts, plus the end."""
    chars = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.concatenate([[0], np.cumsum(~between(texts.data, 0x80, 0xBF))])
    return chars, np.append(at[texts.start], len(chars))


def pre_tokens(texts: Texts, joins: np.ndarray, literal: int = SPACE) -> PreTokens:
    """The pre-tokens of texts, each text after one added space, as the model has it.

    A part starts at a space after another character and around every character
    that no longer piece has (``joins`` is false).  ``literal`` is what stands for
    the space character of pieces where a text itself has it.
    """
    chars, first = characters(texts)
    chars = np.where(chars == SPACE, np.uint32(literal), chars)
    chars[chars == 32] = SPACE
    filled = np.diff(first) > 0
    chars = np.insert(chars, first[:-1][filled], SPACE)
    first = first + np.concatenate([[0], np.cumsum(filled)])
    if not len(chars):
        none = np.zeros(0, np.int64)
        return PreTokens(chars, none, none, none, first)
    gap, joined = chars == SPACE, joins[chars]
    opens = np.ones(len(chars), bool)
    opens[1:] = (gap[1:] & ~gap[:-1]) | ~joined[1:] | ~joined[:-1]
    opens[first[:-1][filled]] = True
    start = np.flatnonzero(opens)
    end = np.append(start[1:], len(chars))
    _, at, which = np.unique(hash_spans(chars, start, end), return_index=True,
                             return_inverse=True)
    return PreTokens(chars, start[at], end[at], which, np.searchsorted(start, first))
