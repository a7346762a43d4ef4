import hashlib
import random

import numpy as np
import pytest

from pricelab.llm import edit_prints


def plain_walk(codes):
    """The walk step by step."""
    out, place = [], 0
    for c in codes:
        place += int(edit_prints.SPENT[int(c) * edit_prints.PERIOD + place % edit_prints.PERIOD])
        out.append(place)
    return out


def test_walk_equals_single_steps():
    rng = np.random.default_rng(1)
    sizes = np.array([*rng.integers(0, 300, 80), 5000, 0, 1])
    codes = rng.integers(0, 256, sizes.sum()).astype(np.uint8)
    starts = np.cumsum(sizes) - sizes
    left = edit_prints.walk(codes, starts, sizes)
    for a, n in zip(starts, sizes):
        assert left[a:a + n].tolist() == plain_walk(codes[a:a + n])


def test_few_edits_keep_the_fingerprint_near():
    rng = random.Random(1)
    text = "".join(rng.choices("abcdefgh ", k=4000))
    edited = text[:700] + "xyz" + text[700:2500] + text[2510:]
    other = "".join(rng.choices("abcdefgh ", k=4000))
    one, two, three = (np.unpackbits(np.frombuffer(bytes.fromhex(f), np.uint8))
                       for f in edit_prints.text_fingerprints([text, edited, other]))
    assert (one == two).mean() > 0.85 > 0.7 > (one == three).mean()


@pytest.mark.parametrize("step", [1, 1000])
def test_edited_texts_and_likeness(spark, tmp_path, step):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abé日 ", k=rng.randint(0, 900))) for _ in range(60)] + [None, "", "ab", "x"]
    rows = [(i * step - 5, t, False) for i, t in enumerate(texts)]
    spark.createDataFrame(rows[::-1], "doc_id long, text string, copied boolean").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = sorted(edit_prints.edit_fingerprints(spark, str(tmp_path)).collect())
    assert [r.doc_id for r in got] == [i for i, *_ in rows]
    for i, row in enumerate(got):
        text, after = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert [row.fingerprint, row.edited_fingerprint] == edit_prints.text_fingerprints([text, edited])
    long = [r for r in got if r.n_chars > 200]
    assert np.mean([r.near_edited > r.near_next for r in long]) > 0.95


def test_tables_of_one_and_no_rows(spark, tmp_path):
    one = spark.createDataFrame([(3, "abcdefgh")], "doc_id long, text string")
    one.write.parquet(str(tmp_path / "one" / "documents.parquet"))
    row = edit_prints.edit_fingerprints(spark, str(tmp_path / "one")).first()
    assert row.edited_sha256 == hashlib.sha256(b"abcdefab").hexdigest() and row.near_next == 1
    one.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert edit_prints.edit_fingerprints(spark, str(tmp_path / "none")).count() == 0


def test_near_documents_of_a_corpus_are_found(spark):
    # Made-up texts: each of 150 has a copy with a few characters changed; the last rows are odd.
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdefgh ", k=rng.randint(600, 1500))) for _ in range(150)]
    edited = [t[:200] + "xy" + t[203:] for t in texts]
    rows = [*enumerate(texts + edited + [texts[0], None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS bits").repartition(5)
    got = {r.doc_id: r for r in edit_prints.near_documents(docs).collect()}
    prints = edit_prints.text_fingerprints([t or "" for _, t in rows])
    bits = np.unpackbits(np.frombuffer(bytes.fromhex("".join(prints)), np.uint8)).reshape(len(rows), -1)
    linked = 2 * (bits[:, None] == bits).mean(axis=2) - 1 >= edit_prints.LEAST_LIKENESS
    links = linked.sum(axis=1) - 1
    assert links[:150].astype(bool).mean() > 0.9
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum()
    assert got[300].component_id == 0 and got[302].component_id == 301
    assert edit_prints.near_documents(docs.limit(0)).count() == 0
