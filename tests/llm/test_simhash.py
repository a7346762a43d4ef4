import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from pricelab.llm import simhash
from pricelab.llm.components import connected_components, smallest_reachable


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    names = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and names[i] != names[j]:
                low, high = sorted((names[i], names[j]))
                names = [low if n == high else n for n in names]
    return names


def test_fingerprints_and_groups_equal_brute_force(spark, tmp_path):
    rng = random.Random(2)
    base = ["".join(rng.choices("abcé", k=3)) for _ in range(400)]
    texts = [None, "", " \t", "A b", "a B", "a", "ÀB c D"]
    for _ in range(40):  # made-up near copies: one word of many changed
        words = base.copy()
        words[rng.randrange(400)] = "Zz"
        texts.append(" ".join(words))
    texts += [" ".join(rng.choices(base, k=30)) for _ in range(20)]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, component_id int").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = sorted(simhash.simhash_groups(spark, str(tmp_path)).collect())
    prints = [plain_fingerprint(t) for t in texts]
    assert [r.fingerprint for r in got] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in got] == plain_components(prints)


def test_pigeonring_links_all_near_fingerprints():
    rng = np.random.default_rng(4)
    prints = [int(x) for x in rng.integers(0, 2**63, 60)]
    for p in prints[:50]:
        for n in (1, 2, 3, 4):
            prints.append(p ^ sum(1 << int(b) for b in rng.choice(64, n, replace=False)))
    prints = sorted(set(prints))
    values = np.array(prints, np.uint64)
    left, right = [], []
    for s in range(4):
        part = values >> np.uint64(16 * s) & np.uint64(0xFFFF)
        for v in np.unique(part):
            rows = np.flatnonzero(part == v)
            near = simhash.link(values[rows], s)
            left += rows.tolist()
            right += rows[near].tolist()
    names = smallest_reachable(len(prints), np.array(left), np.array(right))
    assert names.tolist() == plain_components(prints)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 60)] + [(3, 3), (70, 71)]
    got = connected_components(spark.createDataFrame(edges + edges[:9], "a long, b long"))
    rows = {r.node: r.component for r in got.collect()}
    assert got.count() == len(rows)
    assert rows == ({i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 60)} | {70: 70, 71: 70})


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).agg(F.count("*")).first()[0] == 0
