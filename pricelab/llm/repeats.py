"""Finding the windows of texts that may repeat in other documents.

Both repeat removers work on windows of symbols (words or bytes). A window is
represented by its least gram: the smallest hash of the shorter grams inside
it. Equal windows have equal least grams, and neighbouring windows mostly share
one, so counting least grams costs a fraction of counting windows and never
gives less than a window's own count.

The counts are kept as a count-min sketch. Each piece of the corpus adds its
cells; the cells are merged by ranges, and what workers get back is one bit a
cell: seen at least twice. Its size is fixed. On a corpus so large that most
cells fill up, more windows pass the filter, but none is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.llm.texts import PIECE_CHARS

WINDOW = 50
FIRST, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
NONE = np.uint64(2**64 - 1)


def mix(values: np.ndarray, by: np.uint64 = FIRST) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    values = (values ^ (values >> np.uint64(32))) * by
    return values ^ (values >> np.uint64(29))


def text_pieces(batches: Iterator[pa.RecordBatch], limit: int = PIECE_CHARS):
    """(doc_ids, UTF-8 bytes, ends) of documents in pieces of about ``limit`` bytes.

    Columns 0 and 1 of the batches are the id and the text; rows without an id
    are left out, a null text is empty.
    """
    for batch in batches:
        ids, flat, ends = _binary(batch)
        start = 0
        while start < ids.size:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield ids[start:stop], flat[before:ends[stop - 1]], ends[start:stop] - before
            start = stop


def _binary(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    batch = batch.filter(batch.column(0).is_valid())
    flat, ends = text_bytes(batch.column(1))
    return batch.column(0).to_numpy(), flat, ends


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column in a row, and where each text ends."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets[1:] - offsets[0]


def inside(ends: np.ndarray, size: int, window: int = WINDOW) -> np.ndarray:
    """Which of ``size`` positions start a window that stays within its document."""
    ok = np.ones(size, bool)
    for back in range(1, window):
        at = ends - back
        ok[at[at >= 0]] = False
    # A document shorter than a window starts none; the loop has covered it whole.
    return ok


def least(grams: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    out, done = grams, 1
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[:-step], out[step:])
        done += step
    return out


def runs(values: np.ndarray, ok: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and length of each run of equal values among positions that are ok."""
    change = np.flatnonzero((values[1:] != values[:-1]) | (ok[1:] != ok[:-1])) + 1
    starts = np.concatenate([[0], change]).astype(np.int64) if values.size else change
    lengths = np.diff(np.append(starts, values.size))
    keep = ok[starts]
    return starts[keep], lengths[keep]


class Sketch:
    """One bit for each cell of a count-min sketch: counted at least twice."""

    def __init__(self, bits: list[np.ndarray], log_cells: int):
        self.bits, self.log_cells = bits, log_cells

    @staticmethod
    def cells(values: np.ndarray, row: int, log_cells: int) -> np.ndarray:
        return (mix(values, (FIRST, SECOND)[row]) >> np.uint64(64 - log_cells)).astype(np.uint32)

    def repeated(self, values: np.ndarray) -> np.ndarray:
        """Whether each value may have been counted more than once."""
        found = np.ones(values.size, bool)
        for row, bits in enumerate(self.bits):
            cell = self.cells(values, row, self.log_cells)
            found &= (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
        return found


def count_sketch(docs: DataFrame, values_of: Callable, rows: int, log_cells: int) -> Sketch:
    """Count what ``values_of(flat, ends)`` lists for each piece of (id, text) rows."""
    ranges = 64  # each is merged by one task

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, flat, ends in text_pieces(batches):
            values = values_of(flat, ends)
            for row in range(rows):
                cells = np.sort(Sketch.cells(values, row, log_cells))
                cuts = np.searchsorted(cells, np.arange(ranges + 1) << (log_cells - 6))
                parts = [cells[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(ranges) + row * ranges, pa.int32()),
                     pa.array(parts, pa.binary())], ["part", "cells"])

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 1 << (log_cells - 6)
        first = (key[0].as_py() % ranges) * size
        once, twice = np.zeros(size, bool), np.zeros(size, bool)
        for batch in batches:
            for cells in batch.column("cells"):
                at = np.frombuffer(cells.as_py(), np.uint32).astype(np.int64) - first
                twice[at[1:][at[1:] == at[:-1]]] = True  # cells are sorted
                twice[at[once[at]]] = True
                once[at] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()], pa.int32()),
             pa.array([np.packbits(twice).tobytes()], pa.binary())], ["part", "bits"])

    found = {r.part: r.bits for r in docs.mapInArrow(add, "part int, cells binary")
             .groupBy("part").applyInArrow(merge, "part int, bits binary").collect()}
    empty = bytes(1 << (log_cells - 9))
    return Sketch([np.frombuffer(b"".join(
        bytes(found.get(row * ranges + i, empty)) for i in range(ranges)), np.uint8)
        for row in range(rows)], log_cells)


def resolve(keys: list[np.ndarray], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal keys (compared by all arrays, sorted by the first).

    Returns which entries have a smaller document in their group, and which
    belong to the group's smallest document.
    """
    order = np.argsort(keys[0])
    docs_in_order = docs[order]
    new = np.zeros(order.size, bool)
    new[:1] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    smallest = np.minimum.reduceat(docs_in_order, np.flatnonzero(new)) if order.size else docs
    later = np.empty(order.size, bool)
    later[order] = docs_in_order > smallest[np.cumsum(new) - 1]
    return later, ~later


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of spans given in ascending order of their starts."""
    if not starts.size:
        return starts, ends
    reach = np.maximum.accumulate(ends)
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, starts.size - 1)]


def spans_by_document(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """One row for each document: its spans, merged, as int32 pairs (start, end)."""
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order].astype(np.int64), ends[order].astype(np.int64)
    first = np.flatnonzero(np.diff(docs, prepend=docs[:1] - 1)) if docs.size else docs
    group = np.cumsum(np.isin(np.arange(docs.size), first)) - 1
    far = group << 32  # keeps the spans of different documents apart while they are merged
    starts, ends = merge_spans(starts + far, ends + far)
    pairs = np.stack([starts, ends], 1) & 0xFFFFFFFF
    cuts = np.searchsorted(starts >> 32, np.arange(first.size + 1))
    data = [pairs[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array(docs[first], pa.int64()), pa.array(data, pa.binary())], ["id", "spans"])


def covered(spans: list[bytes] | None, size: int) -> np.ndarray:
    """Mask of the positions that the spans of one document cover."""
    step = np.zeros(size + 1, np.int32)
    for data in spans or []:
        pairs = np.minimum(np.frombuffer(data, np.int32).reshape(-1, 2), size)
        np.add.at(step, pairs[:, 0], 1)
        np.add.at(step, pairs[:, 1], -1)
    return np.cumsum(step[:-1]) > 0


class Powers:
    """Polynomial hashes of any slice of an array of 64-bit symbols."""

    base = np.uint64(0x9E3779B97F4A7C15)
    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    @classmethod
    def prefix(cls, symbols: np.ndarray) -> np.ndarray:
        """Running sums from which ``slices`` takes hashes."""
        if cls.powers.size <= symbols.size:
            size = 2 * symbols.size + 2
            inverse = np.uint64(pow(int(cls.base), -1, 2**64))
            cls.powers = np.cumprod(np.full(size, cls.base, np.uint64))
            cls.inverses = np.cumprod(np.full(size, inverse, np.uint64))
        sums = np.zeros(symbols.size + 1, np.uint64)
        np.cumsum(symbols * cls.powers[:symbols.size], out=sums[1:])
        return sums

    @classmethod
    def slices(cls, sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * cls.inverses[:sums.size][starts])


def remove_repeats(docs: DataFrame, candidates_of: Callable, later_of: Callable,
                   key: str, text: str) -> DataFrame:
    """(id, spans) of what documents repeat of documents with smaller ids.

    ``candidates_of(ids, flat, ends, buckets)`` works on a piece of the corpus.
    It returns the spans that a smaller document of the same piece settles, as
    (ids, starts, ends), and for the others a dict of bucket to arrays; equal
    windows go to one bucket. ``later_of(arrays)`` gets a bucket's arrays
    joined, and returns the spans that a smaller document settles there. A hot
    window reaches its bucket once from each piece, not once from each document.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "bucket int, id long, spans binary, arrays array<binary>"

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, flat, ends in text_pieces(batches, PIECE_CHARS // 2):
            settled, others = candidates_of(ids, flat, ends, buckets)
            spans = spans_by_document(*settled)
            yield pa.RecordBatch.from_arrays([
                pa.array(spans.column(0).to_numpy() % buckets, pa.int32()), *spans.columns,
                pa.nulls(len(spans), pa.list_(pa.binary()))], ["bucket", "id", "spans", "arrays"])
            yield pa.RecordBatch.from_arrays([
                pa.array(list(others), pa.int32()), pa.nulls(len(others), pa.int64()),
                pa.nulls(len(others), pa.binary()),
                pa.array([[zstandard.compress(a.tobytes(), 1) for a in arrays]
                          for arrays in others.values()],
                         pa.list_(pa.binary()))], ["bucket", "id", "spans", "arrays"])

    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            own = batch.filter(batch.column("id").is_valid())
            yield own.select(["id", "spans"])
            parts += [a for a in batch.column("arrays").to_pylist() if a is not None]
        if parts:
            yield spans_by_document(*later_of(
                [b"".join(map(zstandard.decompress, arrays)) for arrays in zip(*parts)]))

    return (docs.select(key, text).mapInArrow(settle, schema)
            .groupBy("bucket").applyInArrow(compare, "id long, spans binary")
            .groupBy("id").agg(F.collect_list("spans").alias("spans")))
