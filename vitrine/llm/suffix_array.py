"""Two-stage suffix sorting in numpy, as deep as repeated strings of a given length need.

A suffix is *rising* if it is smaller than the suffix that starts one byte later, else
*falling*.  Rising suffixes are sorted directly.  The place of a falling one follows from
its successor's, which is smaller: buckets of suffixes with one first byte are scanned in
order, and what precedes their members is appended to the buckets it belongs to.

Suffixes that agree in their first ``depth`` bytes may stand in any order; more is not
needed to find equal strings of that length side by side.
"""

from __future__ import annotations

import numpy as np

_STEPS = np.uint64(256) ** np.arange(1, 8, dtype=np.uint64)


def repeated_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which ``starts`` (positions in order) begin ``length`` bytes that another one begins too."""
    words = _words(data, length)
    order = suffix_array(data, length, words)
    wanted = np.zeros(len(data), bool)
    wanted[starts] = True
    order = order[wanted[order]]
    equal = _compare(words, order[:-1], order[1:], length)[0] >= length
    wanted[:] = False
    wanted[order[:-1][equal]] = True
    wanted[order[1:][equal]] = True
    return wanted[starts]


def suffix_array(data: np.ndarray, depth: int, words: np.ndarray | None = None) -> np.ndarray:
    """The positions of ``data`` in the order of the ``depth`` bytes from them on."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int64)
    ends = np.flatnonzero(data[1:] != data[:-1])
    sizes = np.diff(np.concatenate([[-1], ends, [n - 1]]))
    rising = np.repeat(np.append(data[ends] < data[ends + 1], False), sizes)

    first = np.concatenate([[0], np.cumsum(np.bincount(data, minlength=256))])
    falling = np.bincount(data[~rising], minlength=256)
    out = np.empty(n, np.int64)
    direct = _sorted_directly(_words(data, depth) if words is None else words,
                              np.flatnonzero(rising), depth)
    symbol = data[direct]
    out[np.arange(len(direct)) + np.cumsum(falling)[symbol]] = direct
    head = first[:-1].copy()

    def append(members: np.ndarray) -> None:
        symbols = data[members]
        order = np.argsort(symbols, kind="stable")
        count = np.bincount(symbols, minlength=256)
        shift = head - np.cumsum(count) + count
        out[np.arange(len(members)) + shift[symbols[order]]] = members[order]
        head[:] += count

    append(np.array([n - 1]))
    for byte in np.flatnonzero(np.diff(first)).tolist():
        done, last = first[byte], first[byte] + falling[byte]
        for _ in range(depth):
            before = out[done:head[byte]] - 1
            done = head[byte]
            if done == last:
                break
            append(before[(before >= 0) & (data[before] == byte)])
        if head[byte] < last:  # what starts deeper in runs of this byte
            left = np.repeat(sizes, sizes) - np.arange(n) + np.repeat(np.cumsum(sizes) - sizes, sizes)
            append(np.flatnonzero((data == byte) & ~rising & (left > depth + 1)))
        before = out[first[byte]:first[byte + 1]] - 1
        append(before[(before >= 0) & (data[before] > byte)])
    return out


def _words(data: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from every position on as a number; zeros follow the data."""
    padded = np.concatenate([data, np.zeros(depth + 16, np.uint8)])
    value = np.zeros(len(data) + depth + 8, np.uint64)
    for k in range(8):
        value = (value << np.uint64(8)) | padded[k:k + len(value)]
    return value


def _compare(words: np.ndarray, x: np.ndarray, y: np.ndarray,
             depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Common prefix of the strings at x and y, the byte of x after it, and whether x is less."""
    common, after = np.full(len(x), depth), np.zeros(len(x), np.int64)
    less, live = np.zeros(len(x), bool), np.arange(len(x))
    x, y = x.copy(), y.copy()
    for k in range(0, depth, 8):
        a, b = words.take(x), words.take(y)
        if depth - k < 8:
            rest = np.uint64(8 * (8 - depth + k))
            a, b = a >> rest << rest, b >> rest << rest
        differs = a != b
        if differs.any():
            a, b, i = a[differs], b[differs], live[differs]
            right = np.searchsorted(_STEPS, a ^ b, "right")
            common[i] = k + 7 - right
            after[i] = a >> (8 * right).astype(np.uint64) & np.uint64(255)
            less[i] = a < b
            live, x, y = live[~differs], x[~differs], y[~differs]
        if not len(live):
            break
        x += 8
        y += 8
    return common, after, less


def _sorted_directly(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the strings there.

    Strings that agree in eight bytes are compared with the first of them: how far they
    agree with it, and on which side they lie, orders them or leaves smaller groups.
    """
    keys = words[at]
    order = np.argsort(keys)
    at, keys = at[order], keys[order]
    new = np.append(True, keys[1:] != keys[:-1])[:len(at)]
    group = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    tied = np.flatnonzero(~new | np.append(~new[1:], False)[:len(at)])
    while len(tied):
        own = group[tied]
        common, after, less = _compare(words, at[tied], at[own], depth)
        rank = np.where(less, common * 256 + after, (2 * depth + 1 - common) * 256 + after)
        rank[common >= depth] = depth * 256
        code = own << 24 | rank
        order = np.argsort(code, kind="stable")
        code = code[order]
        at[tied] = at[tied][order]
        new = np.append(True, code[1:] != code[:-1])
        group[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        tied = tied[(~new | np.append(~new[1:], False)) & (code & 0xFFFFFF != depth * 256)]
    return at
