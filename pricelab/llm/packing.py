"""Packing tokenised documents into as few fixed-length sequences as possible.

How many pieces there are of each length is all that the packing depends on, and
that is a small table whatever the size of the corpus. Bin completion solves it:
a branch-and-bound search that fills sequences around the longest piece left,
starting from a best-fit solution. What comes out are patterns, each used many
times; pieces then take their places by their rank among those of their length.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelab.llm.texts import pieces as text_pieces
from pricelab.llm.texts import read_corpus
from pricelab.llm.word_codec import encode_texts
from pricelab.session import checkpoint_dir

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
# Fillings tried by the search before it settles for its best solution so far. It is the
# search's only limit; most corpora need none, as best fit already reaches the lower bound.
SEARCH_STEPS = 4_000

# A pattern is the lengths in one sequence and how many sequences have them.
Pattern = tuple[tuple[int, ...], int]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, piece, start, length, ids): each document's ids and an end mark, cut where too long.

    Only the first piece of a document may be shorter than ``capacity``. ``ids``
    are little-endian 32-bit numbers. A null text has just the end mark.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_pieces(batch.column(1)):
                keys = batch.column(0).slice(done, len(texts))
                done += len(texts)
                lists = encode_texts(texts, tokenizer_path, None)
                values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
                rows = []
                for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                    ids = np.append(values[a:b], END_OF_TEXT).astype("<u4")
                    first = (ids.size - 1) % capacity + 1
                    edges = [0, *range(first, ids.size + 1, capacity)]
                    rows += [(i, k, lo, hi - lo, ids[lo:hi].tobytes())
                             for k, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]))]
                owner, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(owner)), *(pa.array(c, t) for c, t in zip(columns, (
                        pa.int32(), pa.int64(), pa.int64(), pa.binary())))],
                    ["key", "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(key, text)
            .mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids binary")
            .withColumnRenamed("key", key))


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Longest first, each piece into the fullest sequence that has room for it."""
    open_: dict[int, list[Pattern]] = {capacity: []}
    for length in sorted(counts, reverse=True):
        left, placed = counts[length], []
        for room in sorted(r for r in open_ if r >= length):
            while left and open_[room]:
                # Those opened for this length take more of it while they have room.
                pattern, times = open_[room].pop()
                each = min(room // length, max(1, left // times))
                use = min(times, left // each)
                if times > use:
                    open_[room].append((pattern, times - use))
                placed.append((room - each * length, (pattern + (length,) * each, use)))
                left -= use * each
        each = capacity // length
        for size, use in ((each, left // each), (left % each, 1)):
            if size and use:
                placed.append((capacity - size * length, ((length,) * size, use)))
        for room, pattern in placed:
            open_.setdefault(room, []).append(pattern)
    return [pattern for patterns in open_.values() for pattern in patterns]


def least_sequences(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that any packing needs.

    For each length up to half a sequence: pieces of more than half never share one,
    and only what they leave free is there for the shorter pieces from that length on.
    """
    n = np.bincount(list(counts), list(counts.values()), capacity + 1).astype(np.int64)
    tokens = n * np.arange(capacity + 1)
    half = capacity // 2
    best = -(-int(tokens.sum()) // capacity)
    for shortest in range(1, half + 1):
        shared = slice(half + 1, capacity - shortest + 1)
        free = int(n[shared].sum()) * capacity - int(tokens[shared].sum())
        rest = max(0, int(tokens[shortest:half + 1].sum()) - free)
        best = max(best, int(n[half + 1:].sum()) - (-rest // capacity))
    return best


def fillings(counts: dict[int, int], room: int) -> Iterator[tuple[int, ...] | None]:
    """All undominated ways to fill ``room`` with pieces, least waste first.

    A table of the sums that the shorter pieces can make leads straight to those
    that exist. A filling is dominated if another piece fits in its waste, or a
    longer one does in place of one of its own; for each of these comes a None.
    """
    lengths = sorted((k for k in counts if k <= room), reverse=True)
    whole = (1 << room + 1) - 1
    sums = [1]  # bit x: the pieces from here on can make x
    for length in reversed(lengths):
        made, copies, step = sums[-1], min(counts[length], room // length), 1
        while copies:
            step = min(step, copies)
            made |= made << step * length & whole
            copies -= step
            step *= 2
        sums.append(made)
    sums.reverse()

    def making(total: int, start: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
            return
        for i in range(start, len(lengths)):
            if not sums[i] >> total & 1:
                return
            for copies in range(min(counts[lengths[i]], total // lengths[i]), 0, -1):
                left = total - copies * lengths[i]
                if sums[i + 1] >> left & 1:
                    for rest in making(left, i + 1):
                        yield (lengths[i],) * copies + rest

    def dominated(chosen: tuple[int, ...], waste: int) -> bool:
        own = Counter(chosen)
        spare = [k for k in lengths if counts[k] > own[k]]
        return any(0 < k - piece <= waste for piece in (0, *own) for k in spare)

    for waste in range(room + 1):
        for chosen in making(room - waste, 0):
            yield None if waste and dominated(chosen, waste) else chosen


def complete_bins(counts: dict[int, int], capacity: int, steps: int = SEARCH_STEPS) -> list[Pattern]:
    """Patterns that hold ``counts`` pieces of each length in as few sequences as found.

    Each step fills a sequence around the longest piece left, as often as the
    pieces allow at first, then half as often and so on. Steps that waste too much
    for a better solution, or leave the same pieces as one before, are given up.
    """
    left = {length: n for length, n in sorted(counts.items()) if n}
    total = sum(length * n for length, n in left.items())
    best = best_fit(left, capacity)
    used, least = sum(n for _, n in best), least_sequences(left, capacity) if left else 0
    wasted: dict[int, int] = {}  # least waste so far of the steps that left these pieces

    def ways(left: dict[int, int]) -> Iterator[Pattern | None]:
        longest = max(left)
        others = {**left, longest: left[longest] - 1}
        for chosen in fillings({k: n for k, n in others.items() if n}, capacity - longest):
            if chosen is None:
                yield None
                continue
            pattern = (longest, *chosen)
            times = min(left[k] // n for k, n in Counter(pattern).items())
            while times:
                yield pattern, times
                times //= 2

    stack: list[tuple[dict[int, int], int, Iterator[Pattern], Pattern | None]] = []
    if used > least:
        stack.append((left, 0, ways(left), None))
    while stack and steps and used > least:
        left, waste, options, _ = stack[-1]
        steps -= 1
        found = next(options, ())
        if found is None:
            continue  # dominated
        if not found:
            stack.pop()
            continue
        pattern, times = found
        gap = capacity - sum(pattern)
        if waste + gap > (used - 1) * capacity - total:
            stack.pop()  # the fillings to come waste no less
            continue
        waste += times * gap
        need = Counter(pattern)
        rest = {k: n - times * need[k] for k, n in left.items() if n > times * need[k]}
        state = hash(tuple(rest.items()))
        if waste > (used - 1) * capacity - total or wasted.get(state, waste + 1) <= waste:
            continue
        wasted[state] = waste
        if rest:
            stack.append((rest, waste, ways(rest), (pattern, times)))
        else:
            best = [p for *_, p in stack if p] + [(pattern, times)]
            used = sum(n for _, n in best)
    return best


def pack(pieces: DataFrame, order: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which have a ``length`` of 1 to ``capacity``.

    ``order`` names columns that tell the pieces apart. ``pieces`` is read more
    than once, so it should be a written or checkpointed table.
    """
    spark = pieces.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Pieces of one length may be most of the corpus: they are ranked in groups.
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = dealt.groupBy("length", "_group").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # For each length: the first rank of each run of places, and where the run begins.
    runs, sequence, taken = [], 0, Counter()
    for lengths, times in complete_bins(counts, capacity):
        offset = 0
        for length in lengths:
            runs.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    runs.sort()
    table = spark.sparkContext.broadcast(np.array(runs, np.int64).reshape(-1, 4))
    place_type = T.StructType([T.StructField("sequence_id", T.LongType()),
                               T.StructField("offset", T.LongType())])

    @F.arrow_udf(place_type)
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, first, sequence, offset = table.value.T
        rank = ranks.to_numpy()
        run = np.searchsorted((length << 48) + first, (lengths.to_numpy() << 48) + rank, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(sequence[run] + rank - first[run]), pa.array(offset[run])],
            ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    ranked = dealt.withColumn("_rank", F.row_number().over(
        Window.partitionBy("length", "_group").orderBy(*order)) - 1)
    return (ranked.join(starts, ["length", "_group"])
            .withColumn("_place", place("length", F.col("_start") + F.col("_rank")))
            .select(*pieces.columns, "_place.*"))


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids.

    ``tokenizer_path`` defaults to the byte-level tokenizer in the folder that
    TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, path).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).checkpoint()
    return pack(pieces, ["doc_id", "piece"])


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packed_documents(read_corpus(spark, data_dir, "documents"))
