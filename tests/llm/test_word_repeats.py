import hashlib
import random
import re

import pytest

from pricelab.llm import word_repeats


def brute_force(rows, window=50):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k:k + window])] < i:
                gone.update(range(k, k + window))
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        out[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def odd_rows():
    """Made-up documents: shared passages, copies, repeated words, nulls and short texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdé日", k=rng.randint(1, 4)))
    words = lambda n: [word() for _ in range(n)]
    shared, other = words(80), words(50)
    texts = [
        " ".join(words(30) + shared + words(20)), "\t".join(shared), "\n ".join(words(7) + shared[5:56]),
        " ".join(shared[:49]), " ".join(words(9) + other), " ".join(other + other[:20]), "x " * 400,
        "y " + "x " * 130, None, "", " \n ", "\x00 a b", " ".join(other), " ".join(other),
        " ".join(words(3000) + shared)]
    return [(i * 7 - 20, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("parts", [1, 6])
def test_equals_brute_force(spark, tmp_path, parts):
    rows = odd_rows()
    frame = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, spans int")
    frame.repartition(parts).write.parquet(str(tmp_path / "documents.parquet"))
    got = word_repeats.word_repeat_digests(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == brute_force(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert word_repeats.without_repeats(docs).count() == 0


def test_long_patterned_words_are_told_apart(spark):
    # Two words that polynomial hashes modulo a power of two cannot tell apart.
    pattern = "a"
    for _ in range(12):
        pattern += pattern.translate({97: "b", 98: "a"})
    swapped = pattern.translate({97: "b", 98: "a"})
    rest = " " + " ".join(f"w{i}" for i in range(49))
    docs = spark.createDataFrame([(1, pattern + rest), (2, swapped + rest), (3, pattern + rest)], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in word_repeats.without_repeats(docs).collect()}
    assert got == {1: 0, 2: 0, 3: 50}
