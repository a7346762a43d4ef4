"""Near-duplicate embeddings: hashing by random hyperplanes, exact cosines, components.

Several tables each put a vector into the bucket of its signs towards a few
random hyperplanes. Their number grows with the logarithm of the vectors, so buckets
stay small, and more tables make up for it. Vectors that meet in a bucket are compared
exactly, block by block; the pairs of blocks of a large bucket are spread over tasks.
Each answers with one row a vector: how many links it has found that no earlier table
has, and the smallest vector it is connected to.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.llm.components import connected_components, smallest_reachable
from pricelab.llm.texts import read_corpus
from pricelab.session import checkpoint_dir

LEAST_COSINE = 0.98
# Hyperplanes split the vectors into buckets of about so many each.
PER_BUCKET, LEAST_HYPERPLANES, MOST_HYPERPLANES = 16, 10, 48
# Probability that two vectors at the least likeness never share a bucket; nearer ones do so more surely.
MISSED = 0.0002
PRODUCTS_AT_ONCE = 2_000_000
# A call compares about so many vectors: small buckets together, and a bucket with more
# than SMALL of them alone, in blocks if need be.
BLOCK, SMALL = 4096, 128
# Rows about large buckets that may be broadcast: a few MB.
BROADCAST_ROWS = 100_000


def hash_sizes(vectors: int, agree: float = 1 - math.acos(LEAST_COSINE) / math.pi) -> tuple[int, int]:
    """Number of tables and of bits (hyperplanes) in each, for so many vectors.

    ``agree`` is the probability that a bit is the same for two vectors that should just meet.
    """
    # A fifth more than halving would need: unrelated vectors still agree on some signs.
    planes = math.ceil(1.2 * math.log2(max(1, vectors / PER_BUCKET)))
    planes = min(max(planes, LEAST_HYPERPLANES), MOST_HYPERPLANES)
    shared = agree ** planes
    return (1 if shared == 1 else math.ceil(math.log(MISSED) / math.log(1 - shared))), planes


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of doubles, scaled to length 1."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def signs(vector: Column, tables: int, planes: int) -> Column:
    """The bucket of a vector in each table."""

    @F.arrow_udf("array<long>")
    def buckets(vectors: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
        out = np.empty((len(vectors), tables), np.int64)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            normals = np.random.default_rng(int(size)).normal(size=(int(size), tables * planes))
            side = _matrix(vectors.take(pa.array(rows))) @ normals > 0
            out[rows] = side.reshape(-1, tables, planes) @ (1 << np.arange(planes))
        return pa.ListArray.from_arrays(
            pa.array(np.arange(len(vectors) + 1) * tables, pa.int32()), pa.array(out.ravel()))

    return buckets(vector)


def by_planes(vector: Column, vectors: int, least: float) -> Column:
    """Buckets that vectors at a cosine of ``least`` share in one table at least."""
    return signs(vector, *hash_sizes(vectors, 1 - math.acos(min(1.0, least)) / math.pi))


def link(matrix: np.ndarray, codes: np.ndarray, table: int, copies: np.ndarray,
         least: float, split: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row that ``table`` is the first to find, and the smallest row reachable.

    With ``split`` only rows before it are compared with rows from it on.
    """
    n = matrix.shape[0]
    links, label = np.zeros(n, np.int64), np.arange(n)
    end, behind = (n, 0) if split is None else (split, split)
    block = max(1, PRODUCTS_AT_ONCE // n)
    for at in range(0, end, block):
        left, right = np.nonzero(matrix[at:min(at + block, end)] @ matrix[behind:].T >= least)
        left, right = left + at, right + behind
        new = left != right
        if not new.any():
            continue
        for earlier in range(table):
            new &= codes[left, earlier] != codes[right, earlier]
        left, right = left[new], right[new]
        np.add.at(links, left, copies[right])
        if split is not None:
            np.add.at(links, right, copies[left])
        label = smallest_reachable(n, np.concatenate([left, np.arange(n)]), np.concatenate([right, label]))
    return links, label


CALL = ["table", "part", "alone", "size", "one", "two"]


def in_blocks(dealt: DataFrame, vectors: int) -> DataFrame:
    """Deal rows of (first, table, code, grp, size) to the calls (``CALL``) that compare them.

    Small buckets share a call. Large ones have calls of their own, named ``alone`` by their
    group, and are cut into blocks by hashed id. Each pair of blocks (one, two) is a call, so
    a row comes once for each block of its bucket, and ``own`` is its block.
    """
    bucket = ["table", "code", "grp", "size"]
    large = (dealt.groupBy(*bucket).agg(F.count("*").alias("n")).filter(F.col("n") > min(SMALL, BLOCK))
             .select(*bucket, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")).checkpoint())
    if large.count() <= BROADCAST_ROWS:
        large = F.broadcast(large)
    small, blocks = F.col("blocks").isNull(), F.coalesce("blocks", F.lit(1))
    calls = F.lit(1 + vectors // BLOCK)
    return (dealt.join(large, bucket, "left")
            .withColumn("alone", F.when(~small, F.col("grp")))
            .withColumn("part", F.when(small, F.pmod(F.xxhash64("grp", "code"), calls)).otherwise(F.col("code")))
            .withColumn("own", F.pmod(F.xxhash64("first"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("one", F.least("own", "other")).withColumn("two", F.greatest("own", "other"))
            .drop("blocks", "other"))


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    group: str = "label", least: float = LEAST_COSINE,
                    buckets: Callable[[Column, int, float], Column] = by_planes) -> DataFrame:
    """(key, n_links, component_id, kept): vectors linked at a cosine of ``least`` or more.

    Only vectors with the same ``group`` are compared. Vectors that have no
    group, are null, zero or hold a null or non-finite number, link with
    nothing. Equal vectors are compared as one and link with each other.
    ``buckets(vector, rows, least)`` lists a vector's bucket in each table.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(key).alias("key"), F.col(group).alias("grp"), F.col(vector).alias("vec"))
    usable = F.coalesce(
        F.col("grp").isNotNull() & F.forall("vec", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vec", lambda x: x != 0), F.lit(False))
    n = rows.count()
    distinct = (rows.filter(usable).groupBy("grp", "vec").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
                .withColumn("codes", buckets(F.col("vec"), n, least)).checkpoint())

    def compare(key_: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = pa.Table.from_batches(batches).sort_by(
            [(c, "ascending") for c in ("grp", "code", "own", "first")]).combine_chunks()
        first, copies, code = (data[c].to_numpy() for c in ("first", "copies", "code"))
        matrix = _matrix(data["vec"].combine_chunks())
        codes = data["codes"].combine_chunks().flatten().to_numpy().reshape(len(first), -1)
        links, label = np.zeros(first.size, np.int64), np.arange(first.size)
        grp = data["grp"].combine_chunks().dictionary_encode().indices.to_numpy()
        starts = np.flatnonzero((np.diff(code, prepend=-1) != 0) | (np.diff(grp, prepend=-1) != 0))
        table, *_, one, two = (k.as_py() for k in key_)
        split = None if one == two else int(np.count_nonzero(data["own"].to_numpy() == one))
        ends = np.append(starts[1:], first.size)
        several = ends - starts > 1
        for a, b in zip(starts[several], ends[several]):  # a bucket of the table, or two blocks of one
            links[a:b], own = link(matrix[a:b], codes[a:b], table, copies[a:b], least, split)
            label[a:b] = a + own
        found = np.flatnonzero((links > 0) | (label != np.arange(label.size)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(first[found]), pa.array(first[label[found]]), pa.array(links[found])],
            ["a", "b", "links"])

    dealt = (distinct.select("*", F.posexplode("codes").alias("table", "code"))
             .withColumn("size", F.size("vec")))
    found = (in_blocks(dealt, n).groupBy(*CALL)
             .applyInArrow(compare, "a long, b long, links long").checkpoint())
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("a", "b")).select(F.col("node").alias("first"), "component")
    result = (distinct.drop("codes").join(links, "first", "left").join(parts, "first", "left")
              .select("grp", "vec", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "first").alias("component_id")))
    joined = rows.filter(usable).join(result, ["grp", "vec"]).select("key", "n_links", "component_id")
    alone = rows.filter(~usable).select("key", F.lit(0).cast("long"), "key")
    return joined.union(alone).select(
        F.col("key").alias(key), "n_links", "component_id",
        F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link count and near-duplicate group of every embedding."""
    return near_duplicates(read_corpus(spark, data_dir, "embeddings"))
