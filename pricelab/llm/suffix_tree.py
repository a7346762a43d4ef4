"""Language-model scores from a probabilistic suffix tree, beside those of word counts.

The tree predicts the next byte of a text from the few bytes before it. A context
becomes a state only if what follows it diverges enough from what follows its own
longest suffix state; its distribution is smoothed with that state's. A text is
scored from the longest suffix state at each byte.

All counting is done by Spark over the whole corpus. Contexts and words of which
the corpus holds less than a millionth are not carried to the workers: there are
at most a million others of each length, whatever the corpus, so those may be
broadcast. The counts of rare words are joined instead, and no rare word can
crowd a partition.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelab.llm.texts import pieces, read_corpus, whole_text
from pricelab.session import checkpoint_dir

DEPTH = 5  # longest context, in bytes
LEAST_SHARE = 1e-6
END = b"\n"  # ends a text; words hold no white space
COUNTS_AT_ONCE = 2_000_000


def split_words(text: str) -> list[bytes]:
    """Words of a text with A-Z in lower case, and an end mark."""
    return [*text.encode().lower().split(), END]


def byte_grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the bytes before it, as one number, and where texts end.

    The lowest byte is the one to predict. Words are joined by one space. Before
    a text stand end marks.
    """
    parts = [END * DEPTH + b" ".join(words[:-1]) + END for words in texts]
    grams, done = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64), 1
    while done <= DEPTH:  # each byte's gram joins the one some bytes before
        step = min(done, DEPTH + 1 - done)
        grams[step:] |= grams[:-step] << 8 * step
        done += step
    ends = np.cumsum([len(part) for part in parts])
    own = np.ones(grams.size, bool)
    for i in range(DEPTH):
        own[ends - [len(part) for part in parts] + i] = False
    return grams[own], ends - DEPTH * np.arange(1, len(parts) + 1)


def count_corpus(docs: DataFrame) -> DataFrame:
    """(word, gram, n, n_all) of (text, learn) rows: one of word and gram is null.

    n counts the rows to learn from, n_all all of them (grams: only the former).
    """

    def flush(words: Counter, learned: Counter, grams: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([*words, *[None] * grams.size], pa.binary()),
             pa.array(np.concatenate([np.zeros(len(words), np.int64), grams]),
                      mask=np.arange(len(words) + grams.size) < len(words)),
             pa.array(np.concatenate([np.fromiter((learned[w] for w in words), np.int64), times])),
             pa.array(np.concatenate([np.fromiter(words.values(), np.int64), times]))],
            ["word", "gram", "n", "n_all"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, learned = Counter(), Counter()
        grams = times = np.empty(0, np.int64)
        for batch in batches:
            learn, done = batch.column(1).to_pylist(), 0
            for piece in pieces(batch.column(0)):
                texts = [split_words(text) for text in piece]
                taught = [t for t, use in zip(texts, learn[done:]) if use]
                done += len(piece)
                for text in texts:
                    words.update(text)
                if taught:
                    for text in taught:
                        learned.update(text)
                    new, counts = np.unique(byte_grams(taught)[0], return_counts=True)
                    grams, place = np.unique(np.concatenate([grams, new]), return_inverse=True)
                    times = np.bincount(place, np.concatenate([times, counts]), grams.size).astype(np.int64)
                if len(words) + grams.size > COUNTS_AT_ONCE:
                    yield flush(words, learned, grams, times)
                    words, learned = Counter(), Counter()
                    grams = times = np.empty(0, np.int64)
        yield flush(words, learned, grams, times)

    return (docs.mapInArrow(count, "word binary, gram long, n long, n_all long")
            .groupBy("word", "gram").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all")))


class Level(NamedTuple):
    """States of one depth: sorted contexts with the share left to shorter ones, and
    sorted grams with their log10 probability."""

    contexts: np.ndarray
    spare: np.ndarray
    grams: np.ndarray
    scores: np.ndarray


def grow_tree(grams: DataFrame) -> tuple[np.ndarray, list[Level]]:
    """Log10 probabilities of single bytes, and the states of each depth, from (gram, n).

    A context is kept if its count times the divergence of what follows it from
    what follows its longest suffix state exceeds what describing it costs: half
    the logarithm of the corpus for each of its next bytes.
    """
    counts = [grams.select("gram", "n")]
    for depth in range(DEPTH - 1, -1, -1):
        shorter = F.col("gram").bitwiseAND((1 << 8 * (depth + 1)) - 1)
        counts.insert(0, counts[0].groupBy(shorter.alias("gram")).agg(F.sum("n").alias("n")))
    single = np.ones(256)
    for row in counts[0].collect():
        single[row.gram] += row.n
    total = single.sum() - 256
    spark, levels = grams.sparkSession, []
    single /= single.sum()
    parents = spark.createDataFrame(enumerate(single.tolist()), "parent long, before double")
    context = Window.partitionBy("context")
    cost = 0.5 * np.log(max(total, 2.0))
    for depth in range(1, DEPTH + 1):
        n, before, whole, kinds = map(F.col, ("n", "before", "whole", "kinds"))
        pairs = (counts[depth].withColumn("context", F.shiftright("gram", 8))
                 .withColumn("whole", F.sum("n").over(context)).filter(n >= LEAST_SHARE * total)
                 .withColumn("parent", F.col("gram").bitwiseAND((1 << 8 * depth) - 1))
                 .join(parents, "parent")
                 .withColumn("kinds", F.count("*").over(context))
                 .withColumn("spare", whole - F.sum("n").over(context) + kinds)
                 .withColumn("kept", F.sum(n * F.log(n / whole / before)).over(context) > cost * kinds)
                 .withColumn("chance", F.when(F.col("kept"), (n + F.col("spare") * before) / (whole + kinds))
                             .otherwise(before))
                 .withColumn("spare", F.col("spare") / (whole + kinds))
                 .select("gram", "context", "spare", "kept", "chance").checkpoint())
        parents = pairs.select(F.col("gram").alias("parent"), F.col("chance").alias("before"))
        # Bounded: the counts of a depth add up to the corpus, so at most a million reach the least share.
        states = pairs.filter("kept").drop("kept").toArrow().sort_by("gram")
        found, first = np.unique(states["context"].to_numpy(), return_index=True)
        levels.append(Level(found, np.log10(states["spare"].to_numpy()[first]),
                            states["gram"].to_numpy(), np.log10(states["chance"].to_numpy())))
    return np.log10(single), levels


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the sorted ``keys``, and where those are."""
    if not keys.size:
        return np.zeros(wanted.size, bool), np.empty(0, np.int64)
    place = np.minimum(np.searchsorted(keys, wanted), keys.size - 1)
    found = keys[place] == wanted
    return found, place[found]


def gram_scores(grams: np.ndarray, single: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Log10 probability of the last byte of each gram after the longest state before it."""
    scores, left = np.zeros(grams.size), np.arange(grams.size)
    for depth in range(len(levels), 0, -1):
        level, own = levels[depth - 1], grams[left] & (1 << 8 * (depth + 1)) - 1
        found, place = look_up(level.grams, own)
        scores[left[found]] += level.scores[place]
        left, own = left[~found], own[~found]
        state, place = look_up(level.contexts, own >> 8)
        scores[left[state]] += level.spare[place]
    scores[left] += single[grams[left] & 255]
    return scores


SCORED = ("key {}, n_tokens long, score double, n_known long, base double, rare array<binary>, times array<long>")


def language_scores(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs``.

    ``learn`` marks the rows to learn from. Tokens are the words of a text (A-Z in
    lower case) and its end. base_score sums log10((c + 1) / (N + V + 1)) over them,
    c being the token's count in what was learned, N that of all tokens
    (train_tokens) and V the number of different ones; n_known counts those with
    c > 0. score is the tree's log10 probability of the text. Null texts are empty;
    without rows to learn from all bytes are equally likely.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/language-{uuid.uuid4().hex}"
    count_corpus(docs.select(text, F.coalesce(learn, F.lit(False)))).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    words = counts.filter("word IS NOT NULL")
    total, known, everywhere = words.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.sum("n_all")).first()
    total = total or 0
    common = words.filter(F.col("n_all") >= LEAST_SHARE * (everywhere or 0))  # at most a million
    table = {row.word: row.value for row in common.select(
        F.col("word"), F.log10(F.col("n") + 1).alias("value")).toLocalIterator()}
    shared = spark.sparkContext.broadcast((table, *grow_tree(counts.filter("gram IS NOT NULL"))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, single, levels = shared.value
        for batch in batches:
            done = 0
            for piece in pieces(batch.column(1)):
                texts = [split_words(t) for t in piece]
                grams, ends = byte_grams(texts)
                place, different = pd.factorize(grams)
                sums = np.add.reduceat(gram_scores(different, single, levels)[place], np.append(0, ends[:-1]))
                rows = []
                for own in texts:
                    values = list(map(table.get, own))
                    rare = Counter(w for w, v in zip(own, values) if v is None)
                    found = [v for v in values if v]
                    rows.append((len(own), len(found), sum(found), list(rare), list(rare.values())))
                n, n_known, base, rare, times = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(piece)), pa.array(n, pa.int64()), pa.array(sums),
                     pa.array(n_known, pa.int64()), pa.array(base, pa.float64()),
                     pa.array(rare, pa.list_(pa.binary())), pa.array(times, pa.list_(pa.int64()))],
                    ["key", "n_tokens", "score", "n_known", "base", "rare", "times"])
                done += len(piece)

    (docs.select(key, text).mapInArrow(score, SCORED.format(docs.schema[key].dataType.simpleString()))
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scored"))
    scored = spark.read.parquet(f"{folder}/scored")
    rare = (scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w"))
            .select("row", F.col("w.rare").alias("word"), "w.times")
            .join(words.filter("n > 0").select("word", "n"), "word")
            .groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rest")))
    base = F.col("base") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total + known + 1))
    return scored.drop("rare", "times").join(rare, "row", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a seventh of the ids, by checksum, is held out from learning."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", whole_text().alias("text"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_scores(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
