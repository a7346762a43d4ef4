import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from pricelab.llm import suffix_tree


def tokens(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def plain_model(texts):
    """Next-byte chance after any history, by dictionaries and recursion."""
    nexts = {}
    for text in texts:
        line = b"\n" * 5 + b" ".join(tokens(text)[:-1]) + b"\n"
        for i in range(5, len(line)):
            for depth in range(6):
                nexts.setdefault(line[i - depth:i], Counter())[line[i]] += 1
    total = sum(nexts.get(b"", Counter()).values())

    def state(context):
        while context and not kept(context):
            context = context[1:]
        return context

    memo = {}

    def kept(context):
        if context not in memo:
            counts = nexts.get(context, {})
            whole = sum(counts.values())
            gain = sum(n * math.log(n / whole / chance(context[1:], b)) for b, n in counts.items())
            memo[context] = gain > len(counts) * math.log(max(total, 2)) / 2
        return memo[context]

    def chance(context, byte):
        context = state(context)
        counts = nexts.get(context, {})
        if not context:
            return (counts.get(byte, 0) + 1) / (total + 256)
        return (counts.get(byte, 0) + len(counts) * chance(context[1:], byte)) / (sum(counts.values()) + len(counts))

    return chance


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    parts = ["ba", "Na", "ne", " ", "é", "rst", ". ", "\t", "the "]
    return [None, "", " \n", "x" * 3000, "never\x00seen Ünique",
            *("".join(rng.choices(parts, k=rng.randint(1, 400))) for _ in range(60))]


def test_scores_equal_plain_model(spark, tmp_path, corpus):
    spark.createDataFrame([(i, t, 0) for i, t in enumerate(corpus)], "doc_id long, text string, n_tokens int"
                          ).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(suffix_tree.document_scores(spark, str(tmp_path)).collect())
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(corpus))]
    assert [r.held_out for r in got] == held and any(held)
    learned = [t for t, out in zip(corpus, held) if not out]
    counts = Counter(t for text in learned for t in tokens(text))
    total, chance = sum(counts.values()), plain_model(learned)
    for row, text in zip(got, corpus):
        own = tokens(text)
        assert (row.n_tokens, row.train_tokens, row.n_known) == (len(own), total, sum(t in counts for t in own))
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
        line = b"\n" * 5 + b" ".join(own[:-1]) + b"\n"
        assert row.score == pytest.approx(
            sum(math.log10(chance(line[i - 5:i], line[i])) for i in range(5, len(line))))


def test_rare_words_are_joined(spark, monkeypatch, corpus):
    docs = spark.createDataFrame([(i % 50, t, i % 3 > 0) for i, t in enumerate(corpus)], "id long, text string, use boolean")
    whole = suffix_tree.language_scores(docs, docs.use, "id").collect()
    monkeypatch.setattr(suffix_tree, "LEAST_SHARE", 0.01)
    joined = suffix_tree.language_scores(docs, docs.use, "id").collect()
    for a, b in zip(sorted(whole, key=lambda r: (r.id, r.base_score)), sorted(joined, key=lambda r: (r.id, r.base_score))):
        assert (a.id, a.n_known, a.n_tokens) == (b.id, b.n_known, b.n_tokens)
        assert a.base_score == pytest.approx(b.base_score)


def test_chances_of_all_bytes_add_up(spark):
    text = "the other then them " * 50 + "there " * 20
    grams, _ = suffix_tree.byte_grams([tokens(text)])
    counts = spark.createDataFrame([(int(g), 1) for g in grams], "gram long, n long").groupBy("gram").sum("n")
    model = suffix_tree.grow_tree(counts.withColumnRenamed("sum(n)", "n"))
    for gram in {int(g) >> 8 for g in grams}:
        chances = 10 ** suffix_tree.gram_scores((gram << 8) + np.arange(256), *model)
        assert chances.sum() == pytest.approx(1)


def test_tables_without_rows_or_lessons(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_tree.language_scores(docs, docs.doc_id > 0).count() == 0
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in suffix_tree.language_scores(docs, docs.doc_id < 0).collect()}
    assert rows[1].score == pytest.approx(-4 * math.log10(256))
    assert (rows[None].n_tokens, rows[None].n_known, rows[None].base_score) == (1, 0, 0)
