"""Document fingerprints that compare like edit distance.

A random walk, shared by all texts, embeds each text: at every step it writes
the character it stands on and then moves on or stays, as a random table says
for that step and character. Texts a few edits apart fall into step again after
each edit, so their embeddings differ in few places. The fingerprint samples
one bit each of a fixed number of places. Bands of its bits tell which pairs
are worth comparing, be it two given texts or all of a corpus; the whole
fingerprint verifies those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelab.llm.texts import pieces, read_corpus, whole_text
from pricelab.llm.vectors import hash_sizes, near_duplicates

SAMPLES = 256
# Bands of a fingerprint: so many, each of so many of its bits.
BANDS, BAND_BITS = 64, 8
LEAST_LIKENESS = 0.8  # of documents that count as near each other
PERIOD = 2048  # steps after which the walk's random table repeats
PIECE_CHARS = 8_000_000
# With fewer texts than this still walking, one at a time is faster than side by side.
SIDE_BY_SIDE = 48


def _tables():
    rng = np.random.default_rng(11)
    moves = rng.integers(0, 2, (256, PERIOD)).astype(bool)
    moves[:, -1] = True
    # For each character and step, how many steps the walk spends on the character.
    steps = np.arange(PERIOD)
    spent = np.empty((256, PERIOD), np.uint8)
    for c in range(256):
        nexts = np.flatnonzero(moves[c])
        spent[c] = np.minimum(nexts[np.searchsorted(nexts, steps)] - steps + 1, 255)
    # Sampled places: of all places before an embedding's end, each sample takes the one
    # with the least random rank. It changes only at ever rarer records, listed here, so
    # texts of similar length sample the same places.
    records = np.zeros((SAMPLES, 40), np.int64)
    for k in range(1, 40):
        with np.errstate(over="ignore"):
            records[:, k] = np.minimum((records[:, k - 1] + 1) / (1 - rng.random(SAMPLES)), 2.0**60)
    bits = rng.integers(0, 2, (SAMPLES, 256)).astype(bool)
    bands = np.array([rng.permutation(SAMPLES)[:BAND_BITS] for _ in range(BANDS)])
    return spent.ravel(), records, bits, bands


SPENT, RECORDS, BITS, BAND_PLACES = _tables()


def walk(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each character of the texts, the place in the embedding where the walk leaves it."""
    left = np.zeros(codes.size, np.int32)
    order = np.argsort(-sizes, kind="stable")
    active, place = starts[order], np.zeros(order.size, np.int32)
    ordered = sizes[order]
    longest = int(ordered[0]) if order.size else 0
    # How many texts are still walking at each step.
    alive = order.size - np.searchsorted(ordered[::-1], np.arange(longest), "right")
    step = 0
    while step < longest and alive[step] >= SIDE_BY_SIDE:
        n = int(alive[step])
        at = active[:n] + step
        now = place[:n]
        now += SPENT[(codes[at].astype(np.int32) << 11) + (now & (PERIOD - 1))]
        left[at] = now
        step += 1
    spent = SPENT.tobytes()
    for i in range(int(alive[step]) if step < longest else 0):
        here, out = int(place[i]), []
        for code in codes[active[i] + step:active[i] + ordered[i]].tolist():
            here += spent[(code << 11) + (here & (PERIOD - 1))]
            out.append(here)
        left[active[i] + step:active[i] + ordered[i]] = out
    return left


def text_fingerprints(texts: list[str]) -> list[str]:
    """Hex fingerprints; all zeros for an empty text."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    codes = np.empty(int(sizes.sum()), np.uint8)
    for text, a, n in zip(texts, starts, sizes):
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        codes[a:a + n] = (points * np.uint32(2654435769)) >> np.uint32(24)
    left = walk(codes, starts, sizes)
    out = []
    samples = np.arange(SAMPLES)
    for a, n in zip(starts, sizes):
        if not n:
            out.append("0" * (SAMPLES // 4))
            continue
        own = left[a:a + n]
        record = (RECORDS < own[-1]).sum(axis=1) - 1
        character = codes[a + np.searchsorted(own, RECORDS[samples, record], "right")]
        out.append(np.packbits(BITS[samples, character]).tobytes().hex())
    return out


@F.arrow_udf(T.StringType())
def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Fingerprint of a text column; null counts as empty."""
    for texts in batches:
        found = [f for piece in pieces(texts, PIECE_CHARS) for f in text_fingerprints(piece)]
        yield pa.array(found, pa.string())


@F.arrow_udf(T.DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Likeness of two fingerprints: 1 for equal ones, about 0 for unrelated texts.

    Pairs without a common band are not near and get 0. The others are verified
    on all bits: the share that agrees, scaled so that agreement by chance, half
    of the bits, counts as 0.
    """
    one, two = (np.unpackbits(np.frombuffer(bytes.fromhex("".join(side.to_pylist())), np.uint8))
                .reshape(-1, SAMPLES) for side in (left, right))
    same = one == two
    candidate = same[:, BAND_PLACES].all(axis=2).any(axis=1)
    return pa.array(np.where(candidate, np.maximum(0, 2 * same.mean(axis=1) - 1), 0.0))


@F.arrow_udf(T.ArrayType(T.FloatType()))
def bit_vector(prints: pa.Array) -> pa.Array:
    """A fingerprint's bits as 1 and -1: the cosine of two such vectors is their likeness."""
    bits = np.unpackbits(np.frombuffer(bytes.fromhex("".join(prints.to_pylist())), np.uint8))
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(prints) + 1) * SAMPLES, pa.int32()), pa.array(bits * np.float32(2) - 1))


def by_bands(vector: Column, prints: int, least: float) -> Column:
    """The value of each band of a fingerprint's bits; bands get wider and more as the corpus grows."""
    bands, width = hash_sizes(prints, (1 + least) / 2)
    rng = np.random.default_rng(12)
    places = np.array([rng.permutation(SAMPLES)[:width] for _ in range(bands)])

    @F.arrow_udf("array<long>")
    def values(vectors: pa.Array) -> pa.Array:
        bits = vectors.flatten().to_numpy().reshape(-1, SAMPLES) > 0
        found = np.stack([bits[:, own] @ (1 << np.arange(width)) for own in places], axis=1)
        return pa.ListArray.from_arrays(
            pa.array(np.arange(len(vectors) + 1) * bands, pa.int32()), pa.array(found.ravel()))

    return values(vector)


def near_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   least: float = LEAST_LIKENESS) -> DataFrame:
    """(key, n_links, component_id, kept): documents linked at a likeness of ``least`` or more.

    Documents that share a band are candidates; all bits of their fingerprints
    decide. component_id is the smallest key reachable over links. Null and empty
    texts are equal, so they link with each other.
    """
    prints = docs.select(key, bit_vector(fingerprint(F.col(text))).alias("bits"), F.lit(0).alias("all"))
    return near_duplicates(prints, key, "bits", "all", least, by_bands)


def in_order(docs: DataFrame, key: str) -> tuple[DataFrame, Window]:
    """Rows dealt into ranges of ``key``, and a window over a range's rows in order.

    Each range also gets a copy (``copied``) of the first row behind it, and the
    last range one of the very first row, so that every row finds its successor
    in its own range.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.col(key).cast("double")
    cuts = docs.select(number.alias("n")).approxQuantile("n", [i / ranges for i in range(1, ranges)],
                                                         0.1 / ranges)
    split = Bucketizer(splits=[-float("inf"), *sorted({0.0, *cuts}), float("inf")],
                       inputCol="_number", outputCol="_range")
    dealt = split.transform(docs.withColumn("_number", number)).drop("_number")
    # One row a range: at most as many as there are cuts.
    firsts = sorted(tuple(r) for r in dealt.groupBy("_range").agg(F.min(key)).collect())
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    copies = docs.sparkSession.createDataFrame(before, f"{key} long, _range double")
    edges = docs.join(F.broadcast(copies), key)
    rows = dealt.withColumn("copied", F.lit(False)).unionByName(edges.withColumn("copied", F.lit(True)))
    return rows, Window.partitionBy("_range").orderBy("copied", key)


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare them.

    The edited copy has its last quarter replaced by the beginning of the next
    document. near_edited and near_next are the likeness of a document's
    fingerprint to that of its edited copy and of the next document. Rows
    without an id have no place in the order and are left out.
    """
    docs = (read_corpus(spark, data_dir, "documents").filter("doc_id IS NOT NULL")
            .select("doc_id", whole_text().alias("text")))
    rows, window = in_order(docs, "doc_id")
    size = F.length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), size - cut),
                      F.lead("text").over(window).substr(F.lit(1), cut))
    return (rows.withColumn("edited", F.coalesce(edited, F.lit("")))
            .select("doc_id", "_range", "copied", size.cast("long").alias("n_chars"),
                    F.sha2("edited", 256).alias("edited_sha256"),
                    fingerprint("text").alias("fingerprint"),
                    fingerprint("edited").alias("edited_fingerprint"))
            .withColumn("next", F.lead("fingerprint").over(window)).filter(~F.col("copied"))
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                    likeness("fingerprint", "next").alias("near_next")))
