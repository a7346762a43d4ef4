"""Encode texts to token ids, and decode them, with a lexicon of frequent words.

A first pass over all texts finds the corpus's frequent words. Their ids are
compiled into a minimal acyclic transducer (``lexicon``) that every worker maps
into memory; only words outside it go through the tokenizer's merges. The ids
are the same with any lexicon, or none.
"""

from __future__ import annotations

import os
import tempfile
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.llm.bpe import gather, vocabulary
from pricelab.llm.lexicon import Lexicon
from pricelab.llm.texts import pieces, read_corpus, whole_text

# A word is frequent if it makes up this share of the words of some piece of
# the corpus. A word with that share of the whole corpus has it in some piece.
FREQUENT_SHARE = 1e-5
# The lexicon keeps this many of them, the most frequent first.
LEXICON_WORDS = 50_000

_lexicons: dict[str, Lexicon] = {}


def frequent_words(docs: DataFrame, tokenizer_path: str, text: str = "text",
                   share: float = FREQUENT_SHARE, limit: int = LEXICON_WORDS) -> list[str]:
    """The corpus's most frequent words as the tokenizer splits them; at most ``limit``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = vocabulary(tokenizer_path).words
        for batch in batches:
            for piece in pieces(batch.column(0)):
                counts: Counter = Counter()
                for value in piece:
                    counts.update(words_of(value))
                least = max(2, share * counts.total())
                top = [(w, n) for w, n in counts.items() if n >= least]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w for w, _ in top], pa.string()),
                     pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    top = (docs.select(whole_text(text)).mapInArrow(count, "word string, n long")
           .groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(limit))
    return [row.word for row in top.collect()]


def share_lexicon(spark: SparkSession, words: list[str], tokenizer_path: str) -> str:
    """Compile ``words`` and hand the file to every executor; returns the file's name."""
    ordered = sorted(set(words), key=str.encode)
    lexicon = Lexicon.compile(ordered, *vocabulary(tokenizer_path).merge_words(ordered))
    # Spark serves this file to each executor, which maps its own copy.
    folder = tempfile.mkdtemp(prefix="lexicon-")
    name = os.path.basename(folder) + ".npy"
    lexicon.save(os.path.join(folder, name))
    spark.sparkContext.addFile(os.path.join(folder, name))
    return name


def encode(text: Column, tokenizer_path: str, lexicon_file: str) -> Column:
    """Token ids of a text column, without special tokens added; null encodes as empty."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if lexicon_file not in _lexicons:
            _lexicons[lexicon_file] = Lexicon.load(SparkFiles.get(lexicon_file))
        for texts in batches:
            parts = [encode_texts(piece, tokenizer_path, _lexicons[lexicon_file])
                     for piece in pieces(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return ids(text)


def encode_texts(texts: list[str], tokenizer_path: str, lexicon: Lexicon | None) -> pa.ListArray:
    """Token ids of each text."""
    vocab = vocabulary(tokenizer_path)
    words: list[str] = []
    ends = [0]
    for text in texts:
        words += vocab.words(text)
        ends.append(len(words))
    distinct = {word: i for i, word in enumerate(dict.fromkeys(words))}
    picks = np.fromiter(map(distinct.__getitem__, words), np.int64, len(words))
    names = list(distinct)
    # Characters that Unicode assigned after the tables here were made may be letters to the tokenizer.
    new = {c for name in names if not name.isprintable() for c in name if unicodedata.category(c) == "Cn"}
    if new:
        return _encode_new_letters(texts, new, tokenizer_path, lexicon)
    del words, distinct
    known = lexicon.lookup(names) if lexicon else np.full(len(names), -1)
    unseen = np.flatnonzero(known < 0)
    flat, counts = vocab.merge_words([names[i] for i in unseen])
    if lexicon:  # the unseen words' ids stand behind those of the lexicon
        known[unseen] = lexicon.counts.size + np.arange(unseen.size)
        flat = np.concatenate([lexicon.flat, flat])
        counts = np.concatenate([lexicon.counts, counts]).astype(np.int64)
        picks = known[picks]
    ids, sizes = gather(flat, counts, picks)
    offsets = np.concatenate([[0], np.cumsum(sizes)])[ends]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def _encode_new_letters(texts: list[str], new: set[str], tokenizer_path: str,
                        lexicon: Lexicon | None) -> pa.ListArray:
    """Token ids of each text; those with a character of ``new`` go through the tokenizer whole."""
    odd = [i for i, text in enumerate(texts) if not new.isdisjoint(text)]
    own = vocabulary(tokenizer_path).tokenizer.encode_batch([texts[i] for i in odd], add_special_tokens=False)
    others, places = texts.copy(), np.arange(len(texts))
    for k, i in enumerate(odd):
        others[i], places[i] = "", len(texts) + k
    ids = pa.array([e.ids for e in own], pa.list_(pa.int32()))
    return pa.concat_arrays([encode_texts(others, tokenizer_path, lexicon), ids]).take(pa.array(places))


def decode(ids: Column, tokenizer_path: str) -> Column:
    """Text of a column of token ids: their tokens, special ones too, joined by spaces.

    That is what the tokenizer, which has no decoder of its own, makes of them.
    """

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(vocabulary(tokenizer_path).tokens)
        for lists in batches:
            joined = [pc.binary_join(pa.ListArray.from_arrays(
                _offsets(part), tokens.take(part.flatten())), " ")
                for part in (lists.slice(at, 500) for at in range(0, len(lists), 500))]
            yield pa.concat_arrays(joined) if joined else pa.array([], pa.string())

    return text(ids)


def _offsets(lists: pa.ListArray) -> pa.Array:
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())


def codec_digests(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode every document: token count and digests of ids and decoded text.

    ``tokenizer_path`` defaults to the lower-case word tokenizer in the folder
    that TOKENIZER_DIR names. A null text counts as empty: no tokens, and the
    digests of the empty string.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    lexicon_file = share_lexicon(spark, frequent_words(docs, path), path)
    coded = docs.select("doc_id", encode(F.col("text"), path, lexicon_file).alias("ids"))
    return (coded.withColumn("decoded", decode(F.col("ids"), path))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
                    .alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
