import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelab.llm import word_codec
from pricelab.llm.bpe import vocabulary
from pricelab.llm.lexicon import Lexicon

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up: odd characters, added tokens, long and repeated words.
ODD_TEXTS = [
    None, "", " \n\t", "The cat sat on the mat.", "The cat sat on the mat.", "don't WE'RE 12345",
    "ΑΣ Σ İstanbul é 日本語 \x00\x01 🙂", "a<|endoftext|>b <|startoftext|>", "ab" * 700,
    "'''s!!!???", "word " * 3000,
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_bulk_merges_equal_the_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [t or "" for t in ODD_TEXTS]
    own = word_codec.encode_texts(texts, path, None).to_pylist()
    assert own == [e.ids for e in Tokenizer.from_file(path).encode_batch(
        texts, add_special_tokens=False)]


def test_lexicon_finds_its_words_and_no_others():
    words = sorted({"", "a", "ab", "abc", "b", "bc", "tops", "top", "stops", "é", "日本"} - {""},
                   key=str.encode)
    lexicon = Lexicon.compile(words, *vocabulary(PATH).merge_words(words))
    asked = [*words, "", "ac", "to", "stop", "abcd", "\x00"]
    assert lexicon.lookup(asked).tolist() == [*range(len(words)), *[-1] * 6]
    # "tops" and "stops" share the states of their common end.
    assert lexicon.final.size < 1 + sum(len(w.encode()) for w in words)


def test_saved_lexicon_is_the_same(tmp_path):
    words = ["on", "the"]
    lexicon = Lexicon.compile(words, *vocabulary(PATH).merge_words(words))
    lexicon.save(str(tmp_path / "words.npy"))
    loaded = Lexicon.load(str(tmp_path / "words.npy"))
    assert all(np.array_equal(a, b) for a, b in zip(lexicon.arrays, loaded.arrays))


def test_digests_equal_the_tokenizer(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in word_codec.codec_digests(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    tokenizer = Tokenizer.from_file(PATH)
    for i, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == (
            len(ids), sha(" ".join(map(str, ids))),
            sha(tokenizer.decode(ids, skip_special_tokens=False)))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    assert word_codec.codec_digests(spark, str(tmp_path)).count() == 0


def test_frequent_words_come_first(spark):
    docs = spark.createDataFrame([("the the the cat cat",), (None,), ("the dog",)], "text string")
    assert word_codec.frequent_words(docs.coalesce(1), PATH, limit=2) == ["the", "cat"]
    assert docs.select(F.size(word_codec.encode(
        F.col("text"), PATH, word_codec.share_lexicon(spark, [], PATH))).alias("n")
    ).agg(F.sum("n")).first()[0] == 7


def test_letters_newer_than_the_tables():
    # Characters of recent versions of Unicode, and one that none has.
    texts = ["plain Text", "aᲉb Ɤx", "", "Été ͸ fin", "\U000105c0́ ok"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        own = Tokenizer.from_file(path)
        assert word_codec.encode_texts(texts, path, None).to_pylist() == [
            own.encode(t, add_special_tokens=False).ids for t in texts]
