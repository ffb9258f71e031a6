"""A double-array trie of word sequences that numpy walks from all words at once.

A word is known by a 64-bit hash and has a short code in its trie, written as up to
three bytes.  A state is a place in two arrays: from state ``s`` the byte ``b`` leads
to ``t = base[s] + b`` if ``check[t] == s``.  One step moves every text position that is
still on a path, so a level of the trie costs a few array operations however many
positions there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from vitrine.llm.texts import ranges

#: Children from which a state gets places of its own.
_LARGE = 12


class PhraseTrie:
    """The sequences ``paths`` of word hashes; sequence i is accepted as number i."""

    def __init__(self, paths: Sequence[np.ndarray]):
        sizes = np.fromiter(map(len, paths), np.int64, len(paths))
        flat = np.concatenate([*paths, np.zeros(0, np.int64)]).astype(np.int64)
        self.words, codes = np.unique(flat, return_inverse=True)
        self.bytes = 1 + (len(self.words) > 1 << 8) + (len(self.words) > 1 << 16)
        if len(self.words) > 1 << 24:
            raise ValueError("a trie holds at most 2**24 words; build several")
        first = np.cumsum(sizes) - sizes
        node = np.zeros(len(paths), np.int64)
        number = np.full(1, -1, np.int64)
        parent, symbol = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for k in range(int(sizes.max(initial=0))):
            on = np.flatnonzero(sizes > k)
            code = codes[first[on] + k]
            for shift in range(8 * (self.bytes - 1), -1, -8):
                edges, inverse = np.unique(node[on] * 256 + (code >> shift & 255),
                                           return_inverse=True)
                node[on] = len(number) + inverse
                parent.append(edges // 256)
                symbol.append(edges % 256)
                number = np.append(number, np.full(len(edges), -1))
            ends = np.flatnonzero(sizes == k + 1)
            number[node[ends]] = ends
        self._place(np.concatenate(parent), np.concatenate(symbol), number)

    def _place(self, parent: np.ndarray, symbol: np.ndarray, number: np.ndarray) -> None:
        """Give every state a place.

        States with many children get 256 places each, whose gaps the others may use.
        States with few try places at random, all at once, until none is left; those with
        one child fit anywhere and come last.
        """
        first = np.flatnonzero(np.diff(parent, prepend=-1))
        count = np.diff(np.append(first, len(parent)))
        large = np.flatnonzero(count >= _LARGE)
        free = np.ones(2 * len(number) + 256 * (len(large) + 4), bool)
        free[0] = False
        base = np.zeros(len(first), np.int64)
        base[large] = 1 + 256 * np.arange(len(large))
        free[np.repeat(base[large], count[large]) + symbol[ranges(first[large], (first + count)[large])]
             ] = False
        rng = np.random.default_rng(0)
        for size in range(_LARGE - 1, 1, -1):
            left = np.flatnonzero(count == size)
            while len(left):
                tries = rng.integers(1, len(free) - 256, len(left))
                places = tries[:, None] + symbol[first[left][:, None] + np.arange(size)]
                own = np.zeros(places.size, bool)
                own[np.unique(places, return_index=True)[1]] = True
                fits = (own.reshape(places.shape) & free[places]).all(1)
                base[left[fits]] = tries[fits]
                free[places[fits]] = False
                left = left[~fits]
        alone = count == 1
        places = np.flatnonzero(free)[:np.count_nonzero(alone)]
        base[alone] = places - symbol[first[alone]]

        place = np.zeros(len(number), np.int64)
        place[1:] = np.repeat(base, count) + symbol
        size = int(place.max()) + 257
        self.base = np.zeros(size, np.int32)
        self.check = np.full(size, -1, np.int32)
        self.number = np.full(size, -1, np.int32)
        self.base[place[parent[first]]] = base
        self.check[place[1:]] = place[parent]
        self.number[place] = number

    def walk(self, words: np.ndarray, follows: np.ndarray,
             starts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """After one word, two words, ...: the positions still on a path, and their states.

        ``follows[i]`` says whether word i + 1 continues a phrase with word i.  Only the
        first ``starts`` words begin a path.
        """
        if not len(self.words) or not len(words):
            return
        code = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[code] == words
        at = np.flatnonzero(known[:starts])
        state, k = np.zeros(len(at), np.int64), 0
        while len(at):
            for shift in range(8 * (self.bytes - 1), -1, -8):
                to = self.base[state] + (code[at + k] >> shift & 255)
                on = self.check[to] == state
                at, state = at[on], to[on]
            yield at, state
            on = follows[at + k]
            at, state, k = at[on], state[on], k + 1
            on = known[at + k]
            at, state = at[on], state[on]
