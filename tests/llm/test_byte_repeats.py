import hashlib
import random

import numpy as np
import pytest

from pricelab.llm import byte_repeats


def brute_force(rows, window=50):
    data = {i: (t or "").encode() for i, t in rows}
    first = {}
    for i in sorted(data):
        for k in range(len(data[i]) - window + 1):
            first.setdefault(data[i][k:k + window], i)
    out = {}
    for i, own in data.items():
        gone = bytearray(len(own))
        for k in range(len(own) - window + 1):
            if first[own[k:k + window]] < i:
                gone[k:k + window] = b"\x01" * window
        kept = bytes(b for b, g in zip(own, gone) if not g)
        spans = sum(1 for part in bytes(gone).split(b"\x00") if part)
        out[i] = (len(own), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def odd_rows():
    """Made-up documents: shared strings, copies, periodic texts, nulls and short texts."""
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choices("abé ", k=n))
    shared, other = letters(200), letters(45)
    texts = [
        letters(40) + shared, shared[20:90] + letters(300), shared[:49], "日本" * 60, "x" + "日本" * 60,
        "a" * 700, "b" + "a" * 80, other + "q" * 30, "z" + other + "q" * 6, None, "", "é",
        shared, shared, letters(20000) + shared[100:160] + letters(9) + shared[3:77]]
    return [(i * 5 - 11, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("parts", [1, 6])
def test_equals_brute_force(spark, tmp_path, parts):
    rows = odd_rows()
    frame = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, kept int")
    frame.repartition(parts).write.parquet(str(tmp_path / "documents.parquet"))
    got = byte_repeats.byte_repeat_digests(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
            for r in got} == brute_force(rows)


def lined_rows(n):
    """Made-up documents that share a line of 40 bytes, each in surroundings of its own."""
    rng = random.Random(8)
    letters = lambda k: "".join(rng.choices("abcdefgh ", k=k))
    line = letters(40)
    return [(i, letters(60) + line + letters(60)) for i in range(n)]


def test_common_line_spreads_over_buckets(spark, monkeypatch):
    monkeypatch.setattr(byte_repeats, "SAMPLED", 1)
    rows = lined_rows(600)
    common = byte_repeats.common_grams(spark.createDataFrame(rows, "doc_id long, text string"))
    flat = np.frombuffer("".join(t for _, t in rows).encode(), np.uint8)
    bits = np.full(1 << 7, 255, np.uint8)  # every gram may be repeated
    _, dealt = byte_repeats.deal(np.arange(600), flat, np.arange(1, 601) * 160, 32,
                                 byte_repeats.Sketch([bits], 10), common)
    strings = [int((sizes - 49).sum()) for _, sizes, _, _ in dealt.values()]
    assert sum(strings) == 600 * 111
    assert max(strings) < 1.5 * sum(strings) / 32


def test_common_line_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(byte_repeats, "SAMPLED", 1)
    rows = lined_rows(300)
    rows += [(1000 + i, "xyz" + t[20 + i % 7:140]) for i, t in rows[::3]] + odd_rows()[:3]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = byte_repeats.without_repeats(frame).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
            for r in got} == brute_force(rows)


def test_suffix_order_equals_plain_sorting():
    rng = np.random.default_rng(3)
    base = rng.integers(97, 99, 400, np.uint8)
    data = np.concatenate([base, base[50:300], base[:90], np.full(200, 97, np.uint8)])
    starts = rng.permutation(data.size - 49)
    order, new = byte_repeats.sort_suffixes(data, starts)
    strings = [data[s:s + 50].tobytes() for s in starts[order]]
    assert strings == sorted(strings)
    assert new.tolist() == [True] + [a != b for a, b in zip(strings, strings[1:])]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_repeats.without_repeats(docs).count() == 0
