import numpy as np
import pytest

from pricelab.llm import vectors


@pytest.mark.parametrize("block, broadcast", [(vectors.BLOCK, vectors.BROADCAST_ROWS), (3, 0)])
def test_links_and_groups_equal_brute_force(spark, tmp_path, monkeypatch, block, broadcast):
    monkeypatch.setattr(vectors, "BLOCK", block)
    monkeypatch.setattr(vectors, "BROADCAST_ROWS", broadcast)
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(12, 16))
    near = [c + rng.normal(size=16) * s for c in centres for s in (0.02, 0.05, 0.1, 0.12) for _ in range(3)]
    data = [np.float32(v).tolist() for v in [*centres, *near]]
    data += [data[0], data[0], [2 * x for x in data[0]]]  # copies and a longer vector of one direction
    rows = [(i, v, int(i % 12 > 8)) for i, v in enumerate(data)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(500 + i, v, 0) for i, v in enumerate(odd)] + [(600, data[0], None)]
    spark.createDataFrame([(*r, True) for r in rows], "vec_id long, embedding array<float>, label int, kept boolean"
                          ).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r.vec_id: r for r in vectors.embedding_groups(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    matrix = np.array(data, np.float64)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    labels = np.array([q for *_, q in rows[:len(data)]])
    linked = (matrix @ matrix.T >= 0.98) & (labels[:, None] == labels)
    reach = linked.copy()
    for _ in range(8):
        reach = reach @ reach
    for i in range(len(data)):
        assert (got[i].n_links, got[i].component_id) == (linked[i].sum() - 1, np.flatnonzero(reach[i])[0])
        assert got[i].kept == (got[i].component_id == i)
    for i in [500 + k for k in range(len(odd))] + [600]:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_comparisons_stay_level_as_the_table_grows():
    rng = np.random.default_rng(3)
    each = {}
    for n in (10_000, 100_000):
        tables, planes = vectors.hash_sizes(n)
        sides = rng.normal(size=(n, 64)) @ rng.normal(size=(64, tables * planes)) > 0
        codes = sides.reshape(n, tables, planes) @ (1 << np.arange(planes))
        each[n] = sum((np.unique(codes[:, t], return_counts=True)[1] ** 2).sum() for t in range(tables)) / n
    assert each[100_000] < 2 * each[10_000]


@pytest.mark.parametrize("n", [1000, 10**6, 10**9])
def test_pairs_at_the_least_cosine_meet(n):
    rng = np.random.default_rng(4)
    tables, planes = vectors.hash_sizes(n)
    one, other = np.linalg.qr(rng.normal(size=(500, 32, 2)))[0].transpose(2, 0, 1)
    other = 0.98 * one + np.sqrt(1 - 0.98**2) * other
    normals = rng.normal(size=(32, tables * planes))
    same = ((one @ normals > 0) == (other @ normals > 0)).reshape(500, tables, planes)
    assert same.all(axis=2).any(axis=1).mean() > 0.99


def test_large_bucket_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 50)
    bucket = spark.range(1000).selectExpr("id AS first", "0 AS table", "7 AS code", "1 AS grp", "16 AS size")
    tasks = vectors.in_blocks(bucket, 1000).groupBy(*vectors.CALL).count().collect()
    assert len(tasks) == 20 * 21 // 2
    assert max(r["count"] for r in tasks) < 200


def test_small_buckets_share_calls(spark):
    rows = spark.range(30_000).selectExpr("id AS first", "0 AS table", "id % 9000 AS code", "id % 50 AS grp", "16 AS size")
    sizes = [r["count"] for r in vectors.in_blocks(rows, 30_000).groupBy(*vectors.CALL).count().collect()]
    assert len(sizes) <= 8 and sum(sizes) == 30_000


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_duplicates(frame).count() == 0
