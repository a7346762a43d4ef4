import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from pricelab.llm import packing


def test_every_piece_has_its_place(spark, tmp_path):
    rng = random.Random(8)
    texts = [None, "", "a<|endoftext|>b", "one two three", "one two three",
             *(" ".join(rng.choices(["on", "the", "Haus", "déjà", "\n"], k=rng.randint(1, 5000)))
               for _ in range(40))]
    spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)],
                          "doc_id long, text string, length int").write.parquet(
        str(tmp_path / "documents.parquet"))
    rows = packing.packing_plan(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_document[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert len(by_document) == len(texts)
    for i, own in by_document.items():
        ids = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0], "<u4")
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert all(r.length == 2048 for r in own[1:])
        assert sum(r.length for r in own) == ids.size
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(by_sequence) <= 1 + -(-sum(r.length for r in rows) // 2048)


def sequences(patterns, counts, capacity):
    """Number of sequences, after checking that they hold exactly ``counts``."""
    held = Counter()
    for lengths, times in patterns:
        assert sum(lengths) <= capacity
        held.update({k: n * times for k, n in Counter(lengths).items()})
    assert held == Counter(counts)
    return sum(n for _, n in patterns)


def fewest_sequences(pieces, capacity):
    """By trying every place for every piece."""
    best = len(pieces)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(pieces):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= pieces[i]:
                rest = [*rooms]
                rest.remove(room)
                place(i + 1, [*rest, room - pieces[i]])
        place(i + 1, [*rooms, capacity - pieces[i]])

    place(0, [])
    return best


def test_search_improves_on_best_fit():
    counts = {7: 6, 5: 6, 4: 6}
    assert sequences(packing.best_fit(counts, 16), counts, 16) == 7
    assert sequences(packing.complete_bins(counts, 16), counts, 16) == 6


def test_full_fillings_are_found_among_many_longer_pieces():
    for n in (1, 100):
        counts = {1034: 18 * n, 522: 18 * n, 492: 36 * n} | {k: n for k in range(523, 542) if k != 532}
        assert sequences(packing.complete_bins(counts, 2048), counts, 2048) == 27 * n


def test_small_cases_equal_exhaustive_search():
    rng = random.Random(7)
    for _ in range(400):
        capacity = rng.randint(5, 30)
        pieces = sorted(rng.choices(range(1, capacity + 1), [1 / k for k in range(1, capacity + 1)],
                                    k=rng.randint(0, 9)), reverse=True)
        fewest = fewest_sequences(pieces, capacity)
        counts = Counter(pieces)
        assert packing.least_sequences(counts, capacity) <= fewest if pieces else True
        assert sequences(packing.complete_bins(counts, capacity), counts, capacity) == fewest


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed_documents(docs).count() == 0
