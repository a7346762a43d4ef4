"""Near-duplicate documents by SimHash, with pigeonring candidate filtering.

A document's fingerprint holds, for each of 64 bits, whether more than half of
its word shingles' hashes have that bit. Two fingerprints within the allowed
distance must, read as a ring of segments, have a segment from which on every
chain of 1, 2, 3, ... segments differs in no more bits than its share of the
distance. With 4 segments and a distance of 3 that means: one segment is equal,
and it and the next differ in at most one bit, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.llm.components import connected_components, smallest_reachable
from pricelab.llm.texts import read_corpus
from pricelab.session import checkpoint_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEGMENTS, SEGMENT_BITS = 4, 16
PAIRS_AT_ONCE = 1_000_000


def text_fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's lower-cased (A-Z) word shingles; 0 without words."""
    found = text.encode().lower().split()
    if not found:
        return 0
    runs = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], ">u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, 1 + hashes.size // 65536):
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > hashes.size).tobytes(), "big", signed=True)


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a 64-bit number; null counts as empty."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([text_fingerprint(t.as_py() or "", words) for t in texts], pa.int64())

    return simhash(text)


def link(prints: np.ndarray, segment: int, max_distance: int = MAX_DISTANCE) -> np.ndarray:
    """Smallest position linked to each distinct fingerprint over pairs that agree in ``segment``.

    The next segment may differ in one bit, so each fingerprint looks up the 17
    values that allows; what is found passes the longer chains, then the full check.
    """
    ring = np.stack([(prints >> np.uint64(SEGMENT_BITS * ((segment + i) % SEGMENTS))) & np.uint64(0xFFFF)
                     for i in range(SEGMENTS)])
    # The equal segment and the next one, as one number to look up.
    ring = np.concatenate([[ring[0] << np.uint64(SEGMENT_BITS) | ring[1]], ring[2:]])
    order = np.argsort(ring[0], kind="stable")
    ring, values = ring[:, order], prints[order]
    label = np.arange(values.size)
    for flip in [0, *(1 << b for b in range(SEGMENT_BITS))]:
        wanted = ring[0] ^ np.uint64(flip)
        lo, hi = np.searchsorted(ring[0], wanted), np.searchsorted(ring[0], wanted, "right")
        lo = np.maximum(lo, np.arange(values.size) + 1)  # each pair once
        sizes = np.maximum(hi - lo, 0)
        ends = np.cumsum(sizes)
        at = 0
        while at < values.size:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
            size = sizes[at:to]
            left = np.repeat(np.arange(at, to), size)
            right = np.arange(left.size) - np.repeat(np.cumsum(size) - size, size) + lo[left]
            chain = np.bitwise_count(ring[0, left] ^ ring[0, right]).astype(np.int64)
            near = np.ones(left.size, bool)
            for i in range(1, SEGMENTS - 1):
                chain += np.bitwise_count(ring[i, left] ^ ring[i, right])
                near &= chain * SEGMENTS <= max_distance * (i + 2)
            near &= np.bitwise_count(values[left] ^ values[right]) <= max_distance
            if near.any():
                old = np.arange(values.size)
                label = smallest_reachable(values.size, np.concatenate([left[near], old]),
                                           np.concatenate([right[near], label]))
            at = to
    # Positions in the caller's order: name each component by its first member.
    first = np.full(values.size, values.size)
    np.minimum.at(first, label, order)
    out = np.empty(values.size, np.int64)
    out[order] = first[label]
    return out


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id): documents linked over fingerprints at most 3 bits apart.

    component_id is the smallest key reachable over links. Documents with equal
    fingerprints are linked, those without words too. Only distinct fingerprints
    are compared, and each bucket answers with one edge a fingerprint, not with
    pairs.
    """
    checkpoint_dir(docs.sparkSession)
    marked = docs.select(key, fingerprint(F.col(text)).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min(key).alias("first"))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segment = F.explode(F.array(*(
        F.struct(F.lit(i).alias("i"), F.pmod(F.xxhash64(
            F.shiftrightunsigned("fingerprint", SEGMENT_BITS * i).bitwiseAND(0xFFFF)), F.lit(buckets)).alias("bucket"))
        for i in range(SEGMENTS))))

    def edges_of(key_: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = np.concatenate([b.column("fingerprint").to_numpy() for b in batches])
        prints.sort()
        near = link(prints.view(np.uint64), key_[0].as_py())
        linked = np.flatnonzero(near != np.arange(near.size))
        yield pa.RecordBatch.from_arrays(
            [pa.array(prints[linked]), pa.array(prints[near[linked]])], ["a", "b"])

    edges = (distinct.select("fingerprint", segment.alias("s")).select("fingerprint", "s.*")
             .groupBy("i", "bucket").applyInArrow(edges_of, "a long, b long"))
    parts = connected_components(edges).withColumnRenamed("node", "fingerprint")
    joined = distinct.join(parts, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = joined.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    return near_duplicates(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
