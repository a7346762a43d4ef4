"""A minimal acyclic transducer from frequent words to their token ids.

Words share prefixes and suffixes in one automaton. Each arc carries the
number of words that sort before those it leads to, so the weights along a
word's path add up to its position in the sorted list, and that position
selects its ids. The compiled form is one file of int32 arrays that worker
processes map into memory, so the workers of a machine share its pages.
"""

from __future__ import annotations

import numpy as np

from pricelab.llm.bpe import KeyIndex, by_length


class Lexicon:
    """Compiled transducer; ``lookup`` walks many words side by side."""

    def __init__(self, arrays: list[np.ndarray]):
        self.arrays = arrays
        slots, positions, self.target, self.weight, self.final, self.flat, self.counts = arrays
        self.arcs = KeyIndex(slots.view(np.uint32), positions)

    @classmethod
    def compile(cls, words: list[str], flat: np.ndarray, counts: np.ndarray) -> Lexicon:
        """Build from distinct ``words`` in ascending order of their UTF-8 bytes.

        ``flat`` and ``counts`` are the words' ids in a row and how many each has.
        """
        states, register = [_State()], {}
        path = [0]  # states along the previous word

        def freeze(depth: int) -> None:
            """Replace the previous word's states below ``depth`` by equal known ones."""
            while len(path) > depth + 1:
                child = path.pop()
                arcs = states[path[-1]].arcs
                byte = next(reversed(arcs))
                key = (states[child].final, tuple(arcs_of(child)))
                arcs[byte] = register.setdefault(key, child)

        def arcs_of(state: int):
            return states[state].arcs.items()

        previous = b""
        for word in (w.encode() for w in words):
            shared = next((i for i, (a, b) in enumerate(zip(previous, word)) if a != b),
                          min(len(previous), len(word)))
            freeze(shared)
            for byte in word[shared:]:
                states.append(_State())
                states[path[-1]].arcs[byte] = len(states) - 1
                path.append(len(states) - 1)
            states[path[-1]].final = True
            previous = word
        freeze(0)

        # Number the states that are left, children before parents, and count their words.
        number = {state: i for i, state in enumerate([0, *register.values()])}
        below = {}
        for state in [*register.values(), 0]:
            below[state] = states[state].final + sum(below[t] for _, t in arcs_of(state))
        keys, target, weight = [], [], []
        for state, i in number.items():
            before = int(states[state].final)
            for byte, to in arcs_of(state):
                keys.append(i << 8 | byte)
                target.append(number[to])
                weight.append(before)
                before += below[to]
        index = KeyIndex.build(np.array(keys, np.uint32))
        final = np.array([states[s].final for s in number], np.int32)
        return cls([index.slots.view(np.int32), index.positions, np.array(target, np.int32),
                    np.array(weight, np.int32), final, flat.astype(np.int32),
                    counts.astype(np.int32)])

    def lookup(self, words: list[str]) -> np.ndarray:
        """Position of each word in the sorted list, -1 for a word that is not in it."""
        found = np.full(len(words), -1, np.int64)
        if not self.target.size:
            return found
        for rows, matrix in by_length(words):
            state, position = np.zeros(rows.size, np.int64), np.zeros(rows.size, np.int64)
            for place in range(matrix.shape[0]):
                arc = self.arcs.find(state.astype(np.uint32) << np.uint32(8) | matrix[place])
                alive = arc >= 0
                rows, arc = rows[alive], arc[alive]
                if not rows.size:
                    break
                state, position = self.target[arc], position[alive] + self.weight[arc]
                matrix = matrix[:, alive]
            else:
                ends = self.final[state] > 0
                found[rows[ends]] = position[ends]
        return found

    def save(self, path: str) -> None:
        sizes = np.array([a.size for a in self.arrays], np.int32)
        np.save(path, np.concatenate([sizes, *self.arrays]))

    @classmethod
    def load(cls, path: str) -> Lexicon:
        """Map a saved lexicon into memory."""
        data = np.load(path, mmap_mode="r")
        ends = 7 + np.cumsum(data[:7])
        return cls([data[end - size:end] for size, end in zip(data[:7], ends)])


class _State:
    __slots__ = ("arcs", "final")

    def __init__(self):
        self.arcs: dict[int, int] = {}
        self.final = False
