"""Periodic runs of words: stretches that say the same few words over and over.

A run is a stretch of at least 24 words in which words one period apart are the
same, with three periods or more, that cannot be extended. Its period is the
smallest that the stretch has.

Runs are found by multi-scale minimizers. For periods of one scale, grams as long
as the longest of them are hashed, and each window of half the shortest keeps its
least gram. Within a run these minima repeat one period apart, and no gram occurs
twice within a period, so the next occurrence of a minimum gives the period. Each
such pair is extended by comparing words. Periods too short for windows are found
by comparing all words with those one, two, ... places on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelab.llm.repeats import SECOND, least, mix, runs
from pricelab.llm.texts import pieces

LEAST_WORDS, LEAST_PERIODS = 24, 3
DIRECT = 8  # periods up to this are compared directly; three of the next fill 24 words


def number_words(lists: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Equal words get equal numbers; behind each list comes a number of its own. Also where lists end."""
    numbers: dict[bytes, int] = {}
    flat = np.fromiter((number for i, words in enumerate(lists) for number in (
        *[numbers.setdefault(w, len(numbers)) for w in words], -1 - i)), np.int64)
    return flat, np.cumsum([len(words) + 1 for words in lists]) - 1


def scales(longest: int) -> Iterator[tuple[int, int]]:
    """Ranges of periods (over, up to) that a text of ``longest`` words can repeat."""
    over = DIRECT
    while over < longest // LEAST_PERIODS:
        yield over, over * 3 // 2
        over = over * 3 // 2


def minimizer_pairs(words: np.ndarray, over: int, up_to: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, distance) of equal neighbouring minimizers, for distances in one scale."""
    size, width = up_to, over // 2
    if words.size < size + width:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams, done = mix(words.astype(np.uint64)), 1
    while done < size:  # a gram's hash comes from two shorter ones that cover it
        step = min(done, size - done)
        grams = mix(grams[:-step] * SECOND + mix(grams[step:]))
        done += step
    low = least(grams, width)
    # A gram is a minimizer if it is the least of any window over it.
    ends = np.full(width - 1, 0, np.uint64)
    chosen = np.flatnonzero(~least(~np.concatenate([ends, low, ends]), width) == grams)
    order = np.lexsort((chosen, grams[chosen]))
    at = chosen[order]
    apart = np.diff(at)
    fits = (grams[at[1:]] == grams[at[:-1]]) & (apart > over) & (apart <= up_to)
    return at[:-1][fits], apart[fits]


def reach(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, in the direction of ``step``, equal those a period on."""
    done, size = 0, 64
    while True:
        start = at + step * done
        if step > 0:
            left = words[start:min(start + size, words.size - period)]
            right = words[start + period:start + period + left.size]
        else:
            low = max(start - size + 1, 0)
            left, right = words[low:start + 1][::-1], words[low + period:start + period + 1][::-1]
        differ = np.flatnonzero(left != right)
        if differ.size:
            return done + int(differ[0])
        done += left.size
        if left.size < size:
            return done
        size *= 2


def has_smaller_period(words: np.ndarray, start: int, period: int) -> bool:
    """Whether a run's first period is itself made of equal parts."""
    one = words[start:start + period]
    return any(period % d == 0 and np.array_equal(one[d:], one[:-d]) for d in range(1, period // 2 + 1))


def find_runs(lists: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of all runs of each list of words, by start and period."""
    order = sorted(range(len(lists)), key=lambda i: -len(lists[i]))
    words, ends = number_words([lists[i] for i in order])
    longest = len(lists[order[0]]) if order else 0
    found: list[tuple[int, int, int]] = []
    for period in range(1, min(DIRECT, longest) + 1):
        same = words[period:] == words[:-period]
        starts, lengths = runs(same, same)
        long = lengths >= LEAST_WORDS - period
        found += [(int(s), int(n) + period, period) for s, n in zip(starts[long], lengths[long])
                  if not has_smaller_period(words, s, period)]
    for over, up_to in scales(longest):
        # Texts come longest first: those too short for the scale are all behind.
        count = int(np.searchsorted(-np.diff(ends, prepend=-1), -LEAST_PERIODS * over))
        part = words[:ends[count - 1] + 1] if count else words[:0]
        at, apart = minimizer_pairs(part, over, up_to)
        done: tuple[int, int] = (0, 0)  # period and end of the last stretch looked at
        for period, i in sorted(zip(apart.tolist(), at.tolist())):
            if done[0] == period and i < done[1]:
                continue
            ahead = reach(part, i, period, 1)
            start = i - reach(part, i - 1, period, -1) if i else 0
            done = period, i + max(ahead, 1)
            length = i + ahead + period - start
            if length >= max(LEAST_WORDS, LEAST_PERIODS * period) and not has_smaller_period(part, start, period):
                found.append((start, length, period))
    out: list[list[tuple[int, int, int]]] = [[] for _ in lists]
    heads = np.concatenate([[0], ends + 1])
    for start, length, period in sorted(found):
        text = int(np.searchsorted(ends, start))
        out[order[text]].append((start - int(heads[text]), length, period))
    return out


def collapse(words: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    """The words without the repeats of each run, joined by one space."""
    kept, done = [], 0
    for start, end in sorted((s + p, s + n) for s, n, p in found):
        kept += words[done:max(done, start)]
        done = max(done, end)
    return b" ".join(kept + words[done:])


def strongest(found: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with the most periods; of equals the first, then that of the shorter period."""
    best = None
    for run in found:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN)),
                      T.StructField("strongest", RUN), T.StructField("collapsed", T.StringType())])


def word_runs(text: Column) -> Column:
    """The runs of a text column, by start and period, and the text without their repeats.

    Words are what stands between spaces and the controls 9 to 13, and are compared
    as they are. ``strongest`` is the run with the greatest length in periods (null
    without runs). A null text has no words; texts of any length are taken whole.
    """
    run = pa.struct([(c, pa.int64()) for c in RUN.names])

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            columns: list[list] = [[], [], [], []]
            for piece in pieces(texts):
                lists = [t.encode().split() for t in piece]
                for words, found in zip(lists, find_runs(lists)):
                    top = strongest(found)
                    for column, value in zip(columns, (
                            len(words), [dict(zip(RUN.names, r)) for r in found],
                            top and dict(zip(RUN.names, top)), collapse(words, found).decode())):
                        column.append(value)
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.list_(run), run, pa.string()))],
                FOUND.names)

    return find(text)


def without_word_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, runs, strongest, collapsed) of every document, repeated rows included."""
    return docs.select(key, word_runs(F.col(text)).alias("found")).select(key, "found.*")
