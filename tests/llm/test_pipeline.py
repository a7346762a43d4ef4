import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F

from pricelab.llm import byte_repeats


def test_stages_keep_the_columns_and_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.schema.names == before.schema.names
        seen.append(docs.count())
    assert seen[0] > seen[1] > seen[2] == seen[3]
    assert docs.agg(F.sum("n_chars")).first()[0] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == seen[3]


def test_cuts_inside_characters_leave_valid_text(spark):
    long = "é日" * 30
    docs = spark.createDataFrame(
        [(1, "x" + long, "de", "s", 61), (2, "ê" + long[1:] + "ü", "de", "s", 61), (3, None, None, None, None)],
        "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_strings(spark, docs, "").collect()}
    assert got == {1: ("x" + long, 61), 2: ("ê", 1), 3: (None, None)}


def test_cuts_invent_no_characters_and_keep_other_columns(spark):
    # The passage ends and begins within a character; what is left of both would make a third.
    line = "x" * 60
    docs = spark.createDataFrame(
        [(1, "\u0451" + line + "\u0440", "en", "s", 62, "a"),
         (2, "\u0411" + "y" * 3 + "\u0451" + line + "\u0440" + "z", "en", "s", 67, "b")],
        "doc_id long, text string, lang string, source string, n_chars long, spans string")
    got = corpus_pipeline.cut_repeated_strings(spark, docs, "")
    assert got.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars, r.spans) for r in got.collect()} == {
        1: ("\u0451" + line + "\u0440", 62, "a"), 2: ("\u0411yyyz", 5, "b")}


def test_a_cut_takes_whole_characters(spark):
    rows = [("\u0440\u0451k", [bytes(np.array([[1, 3]], np.int32))]), ("ab\u00e9", [bytes(np.array([[0, 1]], np.int32))])]
    table = spark.createDataFrame(rows, "text string, cuts array<binary>")
    got = table.select(byte_repeats.cut_text("text", "cuts").alias("t")).collect()
    assert [r.t for r in got] == ["k", "b\u00e9"]
