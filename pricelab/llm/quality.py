"""Text quality classifier: averaged subword embeddings with a softmax output.

A document is the average of learned vectors of its words, word pairs and
character n-grams, each found by hashing. Stochastic gradient descent in NumPy
learns the vectors and the output layer from a bounded sample of labelled rows.
For scoring, vectors and output layer fold into one weight for each hash
bucket, as the average passes through a linear layer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelab.llm.repeats import Powers, mix
from pricelab.llm.texts import pieces, read_corpus

LOG_BUCKETS = 18
DIMENSIONS = 8
CHARACTER_GRAMS = (3, 4)
REPEATED = np.uint64(1 << (64 - LOG_BUCKETS))  # bucket 1
# Labelled documents to learn from: those with the smallest hashed ids.
SAMPLE_DOCUMENTS = 4000
EPOCHS, RATE = 6, 0.5


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all features of the texts in a row, and each feature's text.

    Every text has one feature of its own in bucket 0, so empty texts have a
    score too.
    """
    codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    symbols = mix(codes.astype(np.uint64) + np.uint64(1))
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
    starts, stops = edge[::2], edge[1::2]
    words = Powers.slices(Powers.prefix(symbols), starts, stops)
    found, at = [np.zeros(len(texts), np.uint64), words], [ends, starts]
    same = np.searchsorted(ends, starts[1:]) == np.searchsorted(ends, starts[:-1])
    # A pair that repeats its word is one feature, whatever the word.
    pairs = np.where(words[:-1] == words[1:], REPEATED, mix(words[:-1] * np.uint64(3) + words[1:]))
    found.append(pairs[same])
    at.append(starts[:-1][same])
    border = np.zeros(codes.size, bool)  # nothing runs on into the next text
    border[ends] = True
    for n in CHARACTER_GRAMS:  # within a word, or with the space at either end of it
        if codes.size < n:
            continue
        size = codes.size - n + 1
        gram, inner = symbols[:size].copy(), border[:size].copy()
        for i in range(1, n):
            gram = gram * np.uint64(0x9E3779B97F4A7C15) + symbols[i:size + i]
            if i < n - 1:
                inner |= space[i:size + i]
        place = np.flatnonzero(~inner)
        found.append(mix(gram[place]))
        at.append(place)
    buckets = [(f >> np.uint64(64 - LOG_BUCKETS)).astype(np.int32) for f in found]
    return np.concatenate(buckets), np.searchsorted(ends, np.concatenate(at))


def train(texts: list[str], labels: list[int]) -> np.ndarray:
    """Learn from labelled texts; returns the weight of each bucket towards label 1."""
    rng = np.random.default_rng(7)
    vectors = rng.uniform(-1, 1, (1 << LOG_BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output = np.zeros((DIMENSIONS, 2), np.float32)
    rows = []
    for text in texts:
        bucket, counts = np.unique(features([text])[0], return_counts=True)
        rows.append((bucket, (counts / counts.sum()).astype(np.float32)))
    steps, step = EPOCHS * len(rows), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            bucket, share = rows[i]
            rate = RATE * (1 - step / steps)
            step += 1
            hidden = share @ vectors[bucket]
            odds = np.exp((logits := hidden @ output) - logits.max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= rate * np.outer(hidden, error)
            # Scaled by the root of the shares' squares, long texts teach as much as short ones.
            vectors[bucket] -= rate * np.outer(share / np.sqrt(share @ share), back)
    return (vectors @ (output[:, 1] - output[:, 0])).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "quality") -> np.ndarray:
    """Train on documents that ``labels`` (key, label 0 or 1) covers; at most SAMPLE_DOCUMENTS.

    Where it covers none, all weights are 0 and every text scores 0.5.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        weights = train([t or "" for _, t, _ in rows], [q for _, _, q in rows])
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    sample = (labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull())
              .groupBy(key).agg(F.max(label).alias("_label"))
              .orderBy(F.xxhash64(key), key).limit(SAMPLE_DOCUMENTS))
    # The sample is bounded, so it may be broadcast, and one task may learn from it.
    rows = docs.select(key, text).join(F.broadcast(sample), key).select(key, text, "_label")
    model = rows.repartition(1).mapInArrow(learn, "weights binary")
    learned = model.first()
    return np.frombuffer(learned.weights, np.float32) if learned else np.zeros(1 << LOG_BUCKETS, np.float32)


def score(text: Column, weights: np.ndarray, spark: SparkSession) -> Column:
    """Probability of label 1 for a text column; null counts as the empty text."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf(T.DoubleType())
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for piece in pieces(texts, 1_000_000):
                bucket, owner = features(piece)
                total = np.bincount(owner, shared.value[bucket], len(piece))
                out.append(1 / (1 + np.exp(-total / np.bincount(owner, minlength=len(piece)))))
            yield pa.array(np.concatenate(out) if out else [], pa.float64())

    return probability(text)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a third of the ids, by checksum, is held out from learning."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    weights = fit(docs, labels)
    return (docs.select("doc_id", held_out.alias("held_out"),
                        score(F.col("text"), weights, spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
