import random

from pricelab.llm import word_runs


def plain_runs(words):
    """All runs, by trying every period from every start."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            n = 0
            while i + n + period < len(words) and words[i + n] == words[i + n + period]:
                n += 1
            # The stretch is maximal, as the word before it broke the period.
            if n + period >= max(24, 3 * period):
                found.setdefault((i, n + period), period)  # periods ascend: the smallest stays
            i += n + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def texts_with_runs(rng):
    yield []
    for size in (23, 24, 25, 26):
        yield [b"ha"] * size
    for _ in range(250):
        words = []
        while rng.random() < 0.8:
            pool = [b"w%d" % rng.randrange(4 ** rng.randint(1, 6)) for _ in range(rng.choice([1, 2, 5, 9, 13, 30, 70]))]
            words += (pool * rng.randint(1, 6))[:rng.randint(1, 400)]
            words += [b"x%d" % rng.randrange(3) for _ in range(rng.randrange(5))]
        yield words


def test_runs_equal_brute_force():
    rng = random.Random(12)
    lists = list(texts_with_runs(rng))
    expected = [plain_runs(words) for words in lists]
    assert sum(map(len, expected)) > 200
    assert word_runs.find_runs(lists) == expected
    assert [word_runs.find_runs([words])[0] for words in lists[:60]] == expected[:60]


def test_columns(spark):
    line = "A b  c\td e f g h i "
    rows = [(1, None, 0), (2, "", 0), (3, "one " + line * 3 + "A end", 0), (3, "ja\n" * 30, 0), (None, "a b", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = word_runs.without_word_runs(table).collect()
    assert len(got) == len(rows)
    by_text = {(r.doc_id, r.collapsed): ([tuple(x) for x in r.runs], r.strongest and tuple(r.strongest)) for r in got}
    assert by_text == {
        (None, "a b"): ([], None), (1, ""): ([], None), (2, ""): ([], None),
        (3, "ja"): ([(0, 30, 1)], (0, 30, 1)), (3, "one A b c d e f g h i end"): ([(1, 28, 9)], (1, 28, 9))}


def test_strongest_is_exact():
    assert word_runs.strongest([(5, 30, 10), (1, 30, 9), (0, 60, 18), (9, 40, 12)]) == (1, 30, 9)
