"""Removal of word passages that a document repeats of an earlier one.

A window is 50 consecutive words. Pass one counts windows in a merged count-min
sketch, which can only overestimate; pass two groups exactly those windows that
the sketch takes for repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelab.llm.repeats import (
    SECOND, WINDOW, Powers, count_sketch, covered, inside, least, mix, remove_repeats, resolve,
    runs, text_bytes)
from pricelab.llm.texts import read_corpus

# A window is counted through the least of its grams of this many words.
GRAM = 26
SHORT_GRAM = 6  # of these, the least in each half of a window decides on its bucket
LONG_WORD = 64  # bytes
SKETCH_ROWS, LOG_CELLS = 2, 27  # 2 x 16 MB on each worker
# Words are separated by the space and the controls 9 to 13.
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
BYTE_SYMBOLS = np.random.default_rng(20).integers(0, 2**64, 256, np.uint64)


def word_bounds(flat: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions where words start and end, and each document's last word + 1."""
    letter = ~IS_SPACE[flat]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    last = letter.copy()
    last[:-1] &= ~letter[1:]
    heads = ends[:-1][ends[:-1] < flat.size]  # words do not run on into the next document
    first[heads] = letter[heads]
    tails = ends[(ends > 0)] - 1
    last[tails] = letter[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, ends)


def _windows(flat: np.ndarray, ends: np.ndarray):
    """Word hashes, each document's last word + 1, least grams and which windows exist."""
    starts, stops, ends = word_bounds(flat, ends)
    words = Powers.slices(Powers.prefix(BYTE_SYMBOLS[flat]), starts, stops)
    # Long words made of a few patterns can share such a hash, whatever the symbols.
    for i in np.flatnonzero(stops - starts > LONG_WORD):
        words[i] = xxhash.xxh3_64_intdigest(flat[starts[i]:stops[i]])
    count = words.size - WINDOW + 1
    if count <= 0:
        return words, ends, np.empty(0, np.uint64), np.empty(0, bool)
    sums = Powers.prefix(words)
    grams = Powers.slices(sums, slice(None, -GRAM), slice(GRAM, None))
    return words, ends, least(grams, WINDOW - GRAM + 1), inside(ends, words.size)[:count]


def counted(flat: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What a piece adds to the sketch: the least gram of each run of windows."""
    _, _, grams, ok = _windows(flat, ends)
    return grams[runs(grams, ok)[0]] if grams.size else grams


def _bucket(words: np.ndarray, at: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of the windows that start at ``at``, by the least short gram of either half.

    Equal windows share a bucket and neighbours mostly do, so a passage goes to few
    buckets. A common line goes to many, as its surroundings differ.
    """
    half = WINDOW // 2
    grams = Powers.slices(Powers.prefix(words), slice(None, -SHORT_GRAM), slice(SHORT_GRAM, None))
    low = least(grams, half - SHORT_GRAM + 1)
    return (mix(low[at] + mix(low[at + half], SECOND)) % np.uint64(buckets)).astype(np.int64)


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, spans): the word spans of each document that start in one with a smaller id.

    Rows with a null key neither match nor are matched; a null text has no words.
    """
    pairs = docs.select(key, text)
    sketch = docs.sparkSession.sparkContext.broadcast(
        count_sketch(pairs, counted, SKETCH_ROWS, LOG_CELLS))

    def candidates(ids, flat, ends, buckets):
        words, ends, grams, ok = _windows(flat, ends)
        starts, lengths = runs(grams, ok) if grams.size else (np.empty(0, np.int64),) * 2
        maybe = sketch.value.repeated(grams[starts])
        starts, lengths = starts[maybe], lengths[maybe]
        at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        one = Powers.slices(Powers.prefix(words), at, at + WINDOW)
        two = Powers.slices(Powers.prefix(mix(words, SECOND)), at, at + WINDOW).astype(np.uint32)
        owner = ids[np.searchsorted(ends, at, "right")]
        later, smallest = resolve([one, two], owner)
        first = np.concatenate([[0], ends])[np.searchsorted(ends, at, "right")]
        settled = owner[later], (at - first)[later], (at - first)[later] + WINDOW
        keep = np.flatnonzero(smallest)
        bucket = _bucket(words, at[keep], buckets)
        order = np.argsort(bucket, kind="stable")
        keep, bucket = keep[order], bucket[order]
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        columns = one[keep], two[keep], owner[keep].astype(np.int64), (at - first)[keep].astype(np.int32)
        return settled, {int(bucket[a]): [c[a:b] for c in columns]
                         for a, b in zip(cuts, np.append(cuts[1:], keep.size))}

    def later(arrays):
        one, two, owner, at = map(np.frombuffer, arrays, ("u8", "u4", "i8", "i4"))
        found, _ = resolve([one, two], owner)
        return owner[found], at[found], at[found] + WINDOW

    return remove_repeats(pairs, candidates, later, key, text)


CUT = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()),
                    T.StructField("n_removed", T.LongType())])


@F.arrow_udf(CUT)
def cut_words(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The words of a text outside its spans, joined by single spaces."""
    for texts, spans in columns:
        flat, ends = text_bytes(texts)
        kept, counts, removed = [], [], []
        for lo, hi, own in zip(np.concatenate([[0], ends[:-1]]), ends, spans.to_pylist()):
            data = flat[lo:hi]
            starts, stops, _ = word_bounds(data, np.array([hi - lo]))
            gone = covered(own, starts.size)
            # Copy the kept words, each with the byte behind it turned into a space.
            out = np.append(data, np.uint8(32))
            out[stops] = 32
            step = np.zeros(out.size + 1, np.int8)
            step[starts[~gone]] += 1
            step[stops[~gone] + 1] -= 1
            kept.append(out[np.cumsum(step[:-1], dtype=np.int8) > 0].tobytes()[:-1].decode())
            counts.append(starts.size)
            removed.append(int(gone.sum()))
        yield pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(counts, pa.int64()),
             pa.array(removed, pa.int64())], ["text", "n_words", "n_removed"])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text, n_words, n_removed): each document without its repeated passages.

    Words are judged on the input: a word goes if any window over it also
    starts in a document with a smaller key. Rows that share a key count as
    copies of one document.
    """
    spans = repeated_spans(docs, key, text).withColumnRenamed("id", key)
    cut: Column = cut_words(F.col(text), F.col("spans"))
    return (docs.select(key, text).join(spans, key, "left")
            .select(key, cut.alias("cut")).select(key, "cut.*"))


def word_repeat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts before and after removal for every document, and a digest of what is kept."""
    return (without_repeats(read_corpus(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
