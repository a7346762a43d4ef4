"""Removal of byte strings that a document repeats of an earlier one, by suffix sorting.

Every 50-byte string that may repeat is a suffix start to sort. Suffixes that
could be equal meet in one bucket, together with the stretch of text they lie
in; strings around a common line meet by all their bytes, so that it does not load
one bucket. There they are ordered deep-shallow: multikey quicksort on eight-byte
symbols to a depth of 16 bytes, then blind tries for the groups whose common
prefix is longer. Only the first 50 bytes matter, so the order ends there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelab.llm.repeats import (
    FIRST, SECOND, WINDOW, Powers, Sketch, count_sketch, covered, inside, least, mix, remove_repeats,
    resolve, runs, text_bytes, text_pieces)
from pricelab.llm.texts import read_corpus
from pricelab.llm.word_repeats import BYTE_SYMBOLS

# A string is counted through the least of its grams of this many bytes.
GRAM = 24
SKETCH_ROWS, LOG_CELLS = 1, 28  # 32 MB on each worker
# Common grams are looked for in one of so many documents, and are in so many of those at least.
SAMPLED, COMMON = 64, 32
SHALLOW = 16
# Eight-byte symbols that cover a 50-byte string from the shallow depth on.
DEEPER = (16, 24, 32, 40, WINDOW - 8)


def symbols(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, in the order of the bytes."""
    return np.ndarray(max(0, data.size - 7), ">u8", data, strides=(1,))


def _windows(flat: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least grams of the 50-byte strings, and which of them lie in one document."""
    count = flat.size - WINDOW + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, bool)
    eight = symbols(flat).astype(np.uint64)
    grams = eight[:-16] * FIRST
    grams ^= grams >> np.uint64(31)
    grams += eight[8:-8]
    grams *= SECOND
    grams ^= grams >> np.uint64(30)
    grams += eight[16:]
    return least(mix(grams), WINDOW - GRAM + 1), inside(ends, flat.size)[:count]


def counted(flat: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What a piece adds to the sketch: the least gram of each run of strings."""
    grams, ok = _windows(flat, ends)
    return grams[runs(grams, ok)[0]] if grams.size else grams


def sort_suffixes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first 50 bytes.

    Returns the order and, for each place in it, whether its 50 bytes differ
    from those of the place before.
    """
    eight = symbols(data)
    order = np.argsort(eight[starts].astype(np.uint64))
    new = _changes(eight[starts[order]])

    def refine(places: np.ndarray, depth: np.ndarray | int) -> None:
        """Sort the suffixes at ``places``, whole groups, by the symbol at ``depth``."""
        group = np.cumsum(new)[places]
        key = eight[starts[order[places]] + depth].astype(np.uint64)
        inner = np.lexsort((key, group))
        order[places] = order[places[inner]]
        new[places] |= _changes(key[inner])

    # Shallow: one more symbol for the groups that are still together.
    places = np.flatnonzero(_in_group(new))
    refine(places, 8)
    # Deep: each remaining group is a blind trie. Its members are compared with the
    # first; the trie branches at the first symbol in which any differs, and skips
    # all before it. A group in which none differs is a leaf.
    places = np.flatnonzero(_in_group(new))
    while places.size:
        heads = np.flatnonzero(new[places])
        group = np.cumsum(new[places]) - 1
        own, first = starts[order[places]], starts[order[places[heads]]][group]
        branch = np.full(places.size, WINDOW)
        for depth in reversed(DEEPER):
            branch[eight[own + depth] != eight[first + depth]] = depth
        branch = np.minimum.reduceat(branch, heads)[group]
        open_ = branch < WINDOW
        places = places[open_]
        refine(places, branch[open_])
        places = places[_in_group(new)[places]]
    return order, new


def _changes(values: np.ndarray) -> np.ndarray:
    new = np.ones(values.size, bool)
    new[1:] = values[1:] != values[:-1]
    return new


def _in_group(new: np.ndarray) -> np.ndarray:
    """Places that share their group with another one."""
    return ~(new & np.append(new[1:], True))


def common_grams(docs: DataFrame) -> np.ndarray:
    """Least grams that would load a bucket with much more than its share, in order.

    Any choice gives the same repeats, so a sample of the documents (id, text) is enough.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, flat, ends in text_pieces(batches):
            grams, n = np.unique(counted(flat, ends), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], ["gram", "n"])

    sample = docs.filter(F.pmod(F.xxhash64(docs.columns[0]), F.lit(SAMPLED)) == 0)
    counts = sample.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    # One gram in 16 buckets' worth of them: what is collected stays a small multiple of the buckets.
    share = counts.agg((F.sum("n") / (16 * buckets)).alias("share"))
    found = counts.filter(F.col("n") >= COMMON).join(F.broadcast(share), F.col("n") >= F.col("share"))
    return np.sort(np.array([r.gram for r in found.select("gram").collect()], np.int64).view(np.uint64))


def deal(ids: np.ndarray, flat: np.ndarray, ends: np.ndarray, buckets: int, sketch: Sketch,
         common: np.ndarray) -> tuple[tuple, dict[int, list[np.ndarray]]]:
    """Spans of a piece that it settles itself, and by bucket the stretches that it does not.

    A stretch is a run of strings with one least gram, which decides on its bucket.
    Strings whose least gram is ``common`` are stretches of their own and dealt by all
    their bytes: what surrounds a common line spreads them.
    """
    grams, ok = _windows(flat, ends)
    starts, lengths = runs(grams, ok) if grams.size else (np.empty(0, np.int64),) * 2
    maybe = sketch.repeated(grams[starts])
    starts, lengths = starts[maybe], lengths[maybe]
    single = np.isin(grams[starts], common)
    each = lengths[single]
    inner = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    starts = np.concatenate([starts[~single], np.repeat(starts[single], each) + inner])
    lengths = np.concatenate([lengths[~single], np.ones(inner.size, np.int64)])
    stops = starts + lengths + WINDOW - 1
    place = np.searchsorted(ends, starts, "right")
    owner, first = ids[place].astype(np.int64), np.concatenate([[0], ends])[place]
    # Whole stretches that an earlier document of this piece has are settled here.
    whole = Powers.slices(Powers.prefix(BYTE_SYMBOLS[flat]), starts, stops)
    later, smallest = resolve([whole, lengths], owner)
    settled = owner[later], (starts - first)[later], (stops - first)[later]
    by = grams[starts]
    by[by.size - inner.size:] = whole[by.size - inner.size:]
    bucket = (mix(by, SECOND) % np.uint64(buckets)).astype(np.int64)
    keep = np.flatnonzero(smallest)
    keep = keep[np.argsort(bucket[keep], kind="stable")]
    sizes = lengths[keep] + WINDOW - 1
    edges = np.concatenate([[0], np.cumsum(sizes)])
    data = flat[np.repeat(starts[keep] - edges[:-1], sizes) + np.arange(edges[-1])]
    cuts = np.flatnonzero(np.diff(bucket[keep], prepend=-1))
    return settled, {
        int(bucket[keep[a]]): [data[edges[a]:edges[b]], sizes[a:b].astype(np.int32),
                               owner[keep[a:b]], (starts - first)[keep[a:b]].astype(np.int32)]
        for a, b in zip(cuts, np.append(cuts[1:], keep.size))}


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, spans): the byte spans of each document that start in one with a smaller id.

    Rows with a null key neither match nor are matched; a null text is empty.
    """
    pairs = docs.select(key, text)
    context = docs.sparkSession.sparkContext
    sketch = context.broadcast(count_sketch(pairs, counted, SKETCH_ROWS, LOG_CELLS))
    common = common_grams(pairs)

    def candidates(ids, flat, ends, buckets):
        return deal(ids, flat, ends, buckets, sketch.value, common)

    return remove_repeats(pairs, candidates, _later, key, text)


def _later(arrays: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of a bucket's stretches that also start in a smaller document."""
    data, sizes, owner, at = map(np.frombuffer, arrays, ("u1", "i4", "i8", "i4"))
    counts = sizes.astype(np.int64) - WINDOW + 1
    stretch = np.repeat(np.arange(counts.size), counts)
    inner = np.arange(stretch.size) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = (np.cumsum(sizes, dtype=np.int64) - sizes)[stretch] + inner
    order, new = sort_suffixes(data, starts)
    owners = owner[stretch[order]]
    smallest = np.minimum.reduceat(owners, np.flatnonzero(new))
    found = np.sort(order[owners > smallest[np.cumsum(new) - 1]])
    # Neighbouring starts of one stretch make one span.
    stretch, inner = stretch[found], inner[found]
    head = np.ones(found.size, bool)
    head[1:] = (np.diff(inner) != 1) | (np.diff(stretch) != 0)
    tail = np.append(head[1:], True)[:found.size]
    return (owner[stretch[head]], at[stretch[head]] + inner[head],
            at[stretch[tail]] + inner[tail] + WINDOW)


CUT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_bytes", T.LongType()),
                    T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())])


@F.arrow_udf(CUT)
def cut_bytes(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The bytes of a text outside its spans."""
    for texts, spans in columns:
        flat, ends = text_bytes(texts)
        rows = []
        for lo, hi, own in zip(np.concatenate([[0], ends[:-1]]), ends, spans.to_pylist()):
            data = flat[lo:hi]
            gone = covered(own, data.size)
            begins = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].any())
            rows.append((data[~gone].tobytes(), data.size, int(gone.sum()), begins))
        kept, *numbers = zip(*rows) if rows else ((),) * 4
        yield pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), *(pa.array(n, pa.int64()) for n in numbers)],
            [field.name for field in CUT])


@F.arrow_udf(T.StringType())
def cut_text(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """A text without the characters that its spans touch."""
    for texts, spans in columns:
        out = []
        for text, own in zip(texts, spans.to_pylist()):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            character = np.cumsum((data & 0xC0) != 0x80)  # of each byte; a cut takes all its bytes
            cut = np.zeros(data.size + 1, bool)
            cut[character[covered(own, data.size)]] = True
            out.append(data[~cut[character]].tobytes().decode())
        yield pa.array(out, pa.string())


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, kept, n_bytes, n_removed, n_spans): documents without their repeated bytes.

    Strings are judged on the input: a byte goes if any 50-byte string over it
    also starts in a document with a smaller key. ``kept`` is binary, as a cut
    may fall inside a character. Rows that share a key count as copies of one
    document.
    """
    spans = repeated_spans(docs, key, text).withColumnRenamed("id", key)
    return (docs.select(key, text).join(spans, key, "left")
            .select(key, cut_bytes(F.col(text), F.col("spans")).alias("cut")).select(key, "cut.*"))


def byte_repeat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte counts before and after removal for every document, and a digest of what is kept."""
    return (without_repeats(read_corpus(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans",
                    F.sha2("kept", 256).alias("kept_sha256")))
