import random

import numpy as np
from pyspark.sql import functions as F

from pricelab.llm import quality


def made_up(rng, good):
    """Made-up text: sentences, or words with junk behind each."""
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(rng.randint(3, 200))]
    return " ".join(words) if good else "### ".join(words)


def test_scores_separate_held_out_texts(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, made_up(rng, i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    rows += [(600, None, None), (601, "", 1), (602, "x", None), (603, "long " * 50_000, None)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, score double")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, q, 0) for i, _, q in rows], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    got = {r.doc_id: r for r in quality.quality_scores(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert got[600].score == got[601].score
    held = [(r.predicted, rows[i][2]) for i, r in got.items() if r.held_out and i < 600]
    assert 150 < len(held) < 250
    assert np.mean([p == q for p, q in held]) > 0.97


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    weights = np.zeros(1 << quality.LOG_BUCKETS, np.float32)
    assert docs.select(quality.score(F.col("text"), weights, spark)).count() == 0


def test_without_labels_nothing_is_known(spark, tmp_path):
    spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert [r.score for r in quality.quality_scores(spark, str(tmp_path)).collect()] == [0.5, 0.5]
